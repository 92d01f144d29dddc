"""Source mixtures by weighted fair queueing.

Every source is a queue of shuffled documents and a document's virtual finish
time is the number of words its source has sent by its end, divided by the
source's target.  Sending all documents in order of finish time until the
budget is spent gives each source its share.  A source that must send more
than it has starts over with the same order, up to ``epochs`` times.

Running totals need no single task: shuffle keys and finish times are cut into
slices, the slice totals give each slice its starting point, and only rows of
one slice are summed in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .storage import stored, table

WEIGHTS = (5.0, 2.0, 1.0)
SLICES = 1024
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of runs without ASCII white space; null has none."""
    # Each run is cut to one letter, and the white space removed.
    return F.length(F.regexp_replace(F.regexp_replace(F.coalesce(text, F.lit("")), WORD, "x"), r"[\x20\x09-\x0D]+", "")).cast("long")


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = 1.5, epochs: int = 2) -> DataFrame:
    """Words to take from each source, from rows (``source``, ``source_size``).

    Sources take the weights in code point order, repeating, null last.
    Together they get ``share`` times all words.  No target exceeds ``epochs``
    times its source; what is cut off goes to the others by weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(by_name) - 1) % len(weights) + 1
    # Sources fill up in the order of cap per weight, so one pass finds the level at which the rest stay.
    rows = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), place.cast("int")))
    rows = rows.withColumn("cap", F.col("source_size") * float(epochs)).withColumn("fill", F.col("cap") / F.col("weight"))
    filled = Window.orderBy("fill", F.col("source").asc_nulls_last())
    before, after = filled.rowsBetween(Window.unboundedPreceding, -1), filled.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    rows = rows.withColumn("level", (F.sum("source_size").over(everything) * share - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
                           / F.sum("weight").over(after))
    rows = rows.withColumn("final", F.min(F.when(F.col("level") <= F.col("fill"), F.struct("fill", "level"))).over(everything)["level"])
    return rows.select("source", "source_size", F.least("cap", F.coalesce(F.col("final"), F.col("fill")) * F.col("weight")).alias("target"))


def _running(rows: DataFrame, keys: list[str], order: list, size: str, name: str, facts: DataFrame | None = None) -> DataFrame:
    """Add ``name``: the total of ``size`` up to and including each row, within
    equal ``keys[:-1]``, by slice ``keys[-1]`` and then ``order``.  ``facts``
    (one row per ``keys[0]``) is joined to the small table of slices, so that a
    key with many rows is never joined by itself."""
    totals = rows.groupBy(*keys).agg(F.sum(size).alias("slice_total"))
    ahead = Window.partitionBy(*keys[:-1]).orderBy(keys[-1]).rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(*[F.col(k).alias(f"_{k}") for k in keys], F.coalesce(F.sum("slice_total").over(ahead), F.lit(0)).alias("_start"))
    if facts is not None:
        starts = starts.join(facts, F.col(f"_{keys[0]}").eqNullSafe(F.col(keys[0]))).drop(keys[0])
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (rows.withColumn("_within", F.sum(size).over(inside)).join(starts, same)
            .withColumn(name, F.col("_start") + F.col("_within")).drop("_start", "_within", *[f"_{k}" for k in keys]))


def mix(docs: DataFrame, weights=WEIGHTS, share: float = 1.5, epochs: int = 2, seed: int = 17,
        slices: int = SLICES, with_rows: bool = False) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``size`` in words,
    ``source_size``, ``target`` of its source and ``taken`` (words the mix
    takes, a multiple of ``size``).  ``with_rows`` adds the input row as ``row``.

    Texts that are null or have no words have size 0 and none taken.  A null
    source is a source.  Repeated rows are documents of their own.  The same
    rows and seed give the same mix in any partitioning.
    """
    row = [F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")] if with_rows else []
    sized = stored(docs.select(
        F.monotonically_increasing_id().alias("place"), "doc_id", "source", word_count(F.col("text")).alias("size"),
        F.xxhash64(F.lit(seed), "doc_id").alias("ticket"), F.xxhash64("text").alias("tie"), *row), "mixing-sizes")
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, epochs)
    queue = sized.drop("row").withColumn("slice", F.pmod(F.shiftrightunsigned("ticket", 33), F.lit(slices)))
    # Tickets order the slices only through their slice number, which is as random.
    queue = _running(queue, ["source", "slice"], ["ticket", "doc_id", "tie", "place"], "size", "sent", targets)
    finish = (F.col("epoch") * F.col("source_size") + F.col("sent")) / F.col("target")
    sends = (queue.filter("size > 0").select("*", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))).alias("epoch"))
             .select("place", "size", "source", "ticket", "doc_id", "tie", finish.alias("finish"))
             .withColumn("time", F.floor(F.col("finish") * slices)))
    budget = targets.agg(F.sum("target").alias("budget"))
    order = ["finish", "source", "ticket", "doc_id", "tie", "place"]
    sent = _running(sends, ["time"], order, "size", "total").crossJoin(F.broadcast(budget))  # one row
    copies = sent.filter(F.col("total") <= F.col("budget") + 1e-6).groupBy(F.col("place").alias("_place")).agg(F.count("*").alias("copies"))
    return queue.join(copies, F.col("place") == F.col("_place"), "left").select(
        "place", "doc_id", "size", "source_size", "target", (F.coalesce("copies", F.lit(0)) * F.col("size")).alias("taken"),
    ).transform(lambda out: out.join(sized.select("place", "row"), "place") if with_rows else out).drop("place")


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` as the mix sends them: left out, once or repeated."""
    sent = mix(docs, with_rows=True, **settings).filter("taken > 0")
    return sent.select("row", F.explode(F.sequence(F.lit(1), (F.col("taken") / F.col("size")).cast("int")))).select("row.*")


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``documents`` mixed to one and a half times their words."""
    return mix(table(spark, tables_dir, "documents"))
