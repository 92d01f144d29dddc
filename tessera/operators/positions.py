"""Exact row positions in a sort order, computed without a single-task window.

``row_number()`` over a window without ``partitionBy`` moves every row into
one task, and ``partitionBy(group)`` puts a hot group into one task.  Here
the rows are range-partitioned on the order keys instead, so even a group
holding a third of the table is spread over many tasks:

1. range-partition and sort within partitions on (group keys, order keys);
2. number rows inside each partition (``monotonically_increasing_id`` minus
   the partition's base) and checkpoint, which fixes the numbering and cuts
   the lineage;
3. count rows per partition (one row per partition reaches the driver) and
   turn the counts into start offsets, passed back as a literal array;
4. for group-relative positions subtract the group's first global position,
   a one-row-per-group table joined back on the group keys.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir
from .joins import join_small

_PID = "__pid"
_LOCAL = "__local"


def _as_cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def with_positions(df: DataFrame, order_by: list, group_by: list[str] | None = None,
                   name: str = "pos", partitions: int | None = None) -> DataFrame:
    """Add column ``name``: the 0-based position of each row in ``order_by``
    order, counted within ``group_by`` groups when given (nulls in group
    keys form their own group).  Rows equal in all keys are numbered in an
    arbitrary but fixed order."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    group_by = list(group_by or [])
    keys = _as_cols(group_by) + _as_cols(order_by)
    n = partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    numbered = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_LOCAL, F.monotonically_increasing_id() - F.col(_PID).cast("long") * F.lit(1 << 33))
        .checkpoint(eager=True)
    )
    counts = dict(numbered.groupBy(_PID).count().collect())
    sizes = [counts.get(i, 0) for i in range(max(counts, default=-1) + 1)]
    starts = [0] + list(accumulate(sizes))[:-1]
    offsets = F.array(*[F.lit(s).cast("long") for s in starts]) if starts else F.array().cast("array<long>")
    placed = numbered.withColumn(name, F.element_at(offsets, F.col(_PID) + 1) + F.col(_LOCAL)).drop(_PID, _LOCAL)
    if not group_by:
        return placed
    firsts = placed.groupBy(*group_by).agg(F.min(name).alias("__first"))
    joined = join_small(placed, firsts, group_by, null_safe=True)
    return joined.withColumn(name, F.col(name) - F.col("__first")).drop("__first")


def with_running_totals(df: DataFrame, order_by: list, value: str, name: str) -> DataFrame:
    """Add column ``name``: the sum of ``value`` over all rows before each one
    in ``order_by`` order.  As above, rows are summed within range partitions,
    and only one total per partition reaches the driver."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    keys = _as_cols(order_by)
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    parts = df.repartitionByRange(n, *keys).withColumn(_PID, F.spark_partition_id()).checkpoint(eager=True)
    totals = dict(parts.groupBy(_PID).agg(F.sum(value)).collect())
    starts = [0] + list(accumulate(totals.get(i, 0) for i in range(max(totals, default=-1) + 1)))
    before = Window.partitionBy(_PID).orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    start = F.element_at(F.array(*[F.lit(s).cast("long") for s in starts]), F.col(_PID) + 1)
    return parts.withColumn(name, start + F.coalesce(F.sum(value).over(before), F.lit(0))).drop(_PID)


def rows_at(df: DataFrame, order_by: list[str], positions: list[int], name: str = "pos", block: int = 1) -> DataFrame:
    """The rows at the given 0-based positions of ``order_by`` order.

    The first ``block`` columns, never null, name blocks of rows (an image, say).
    Blocks are counted first, and only those that hold a wanted position are
    sorted, so at most as many blocks as positions."""
    keys = list(order_by[:block])
    wanted = sorted(set(int(p) for p in positions))
    if not wanted:
        return df.limit(0).withColumn(name, F.lit(0).cast("long"))
    blocks = with_running_totals(df.groupBy(*keys).agg(F.count("*").alias("__rows")), keys, "__rows", "__start")
    holds = F.exists(F.array(*[F.lit(p).cast("long") for p in wanted]), lambda p: (p >= F.col("__start")) & (p < F.col("__start") + F.col("__rows")))
    some = df.join(F.broadcast(blocks.filter(holds).select(*keys, "__start")), keys)
    placed = with_positions(some, order_by[block:], group_by=keys, name=name)
    return placed.withColumn(name, F.col(name) + F.col("__start")).filter(F.col(name).isin(wanted)).drop("__start")
