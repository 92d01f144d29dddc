"""Shards along a Hilbert curve over document metadata.

Source, language and text size are quantised and form a cube of cells.  Sorting
documents by the cell's place on the curve keeps neighbours in all three
dimensions together, so the runs cut from this order have narrow minimum and
maximum values in every dimension and a filter on any of them skips files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.positions import with_positions
from .storage import table

SHARDS = 16
BITS = 6

# Both work through the bits of all axes from the highest: step k looks at bit k div n of axis k % n.
# The first undoes the turns and mirrors of the curve's sub-cubes, the last joins the bits to one number.
_UNTURN = """aggregate(sequence(0, {last}), {axes}, (x, k) -> transform(x, (v, j) -> CASE
  WHEN (x[k % {n}] & shiftleft(1, {high} - int(k div {n}))) != 0 THEN if(j = 0, v ^ (shiftleft(1, {high} - int(k div {n})) - 1), v)
  WHEN k % {n} != 0 AND (j = 0 OR j = k % {n}) THEN v ^ ((x[0] ^ x[k % {n}]) & (shiftleft(1, {high} - int(k div {n})) - 1))
  ELSE v END))"""
_GRAY = "transform({axes}, (v, i) -> aggregate(slice({axes}, 1, i + 1), 0, (a, b) -> a ^ b))"
_FLIP = """aggregate(sequence(0, {high} - 1), 0, (t, k) -> if((element_at({axes}, -1) & shiftleft(1, {high} - k)) != 0,
  t ^ (shiftleft(1, {high} - k) - 1), t))"""
_JOIN = """aggregate(sequence(0, {last}), 0L, (d, k) -> d * 2 +
  (shiftright({axes}[k % {n}] ^ {flip}, {high} - int(k div {n})) & 1))"""


def with_curve(df: DataFrame, axes: list[str], bits: int = BITS, name: str = "curve") -> DataFrame:
    """Add the place on the Hilbert curve of the cell with the integer
    coordinates ``axes``, each from 0 to ``2 ** bits - 1``."""
    facts = {"n": len(axes), "high": bits - 1, "last": bits * len(axes) - 1}
    df = df.withColumn("_axes", F.array(*[F.col(a).cast("int") for a in axes]))
    df = df.withColumn("_axes", F.expr(_UNTURN.format(axes="_axes", **facts)))
    df = df.withColumn("_axes", F.expr(_GRAY.format(axes="_axes")))
    flip = F.expr(_FLIP.format(axes="_axes", **facts)) if bits > 1 else F.lit(0)
    return df.withColumn("_flip", flip).withColumn(name, F.expr(_JOIN.format(axes="_axes", flip="_flip", **facts))).drop("_axes", "_flip")


def _cell(value: str, bits: int) -> Column:
    """Values in order, dealt evenly over the cells; null comes first."""
    rank = F.dense_rank().over(Window.orderBy(F.col(value).asc_nulls_first())) - 1
    distinct = F.size(F.collect_set(F.coalesce(F.concat(F.lit("="), value), F.lit("null"))).over(Window.partitionBy()))
    return F.floor(rank * (1 << bits) / distinct).cast("int")


def shard(docs: DataFrame, shards: int = SHARDS, bits: int = BITS) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``size`` (UTF-8 bytes of the
    text plus 1), ``text_crc32``, ``shard`` and ``slot`` in the shard.

    Shards are runs of the curve whose row counts differ by one at most.
    Null sources and languages are values of their own; null texts have no
    bytes.  Rows of one cell follow each other by identifier, so a cell may
    fill several shards.  An empty table gives no rows.
    """
    body = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = docs.select("doc_id", "source", "lang", (F.length(body) + 1).cast("long").alias("size"), F.crc32(body).alias("text_crc32"))
    # One row for each pair of values that occurs: metadata, not documents.
    cells = rows.groupBy("source", "lang").count().select(
        F.col("source").alias("_source"), F.col("lang").alias("_lang"), _cell("source", bits).alias("x"), _cell("lang", bits).alias("y"))
    placed = rows.join(cells, F.col("source").eqNullSafe(F.col("_source")) & F.col("lang").eqNullSafe(F.col("_lang")))
    placed = placed.withColumn("z", F.least(F.lit((1 << bits) - 1), F.floor(F.log2("size") * 2)).cast("int"))
    curved = with_curve(placed, ["x", "y", "z"], bits).select("doc_id", "size", "text_crc32", "curve")
    ordered = with_positions(curved, ["curve", "doc_id", "text_crc32", "size"], name="place")
    total = ordered.count()
    run = F.expr(f"place * {shards} div {max(total, 1)}")
    start = F.expr(f"(shard * {total}L + {shards - 1}) div {shards}")
    return ordered.withColumn("shard", run.cast("int")).withColumn("slot", F.col("place") - start).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``documents`` in 16 shards of equal row counts."""
    return shard(table(spark, tables_dir, "documents"))
