"""What depends on what in spreadsheets: the cells to recompute after an edit,
and the cells that are to blame for missing values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.graph import bfs_distances, reachable_pairs
from ..operators.joins import shuffled_if_large
from ..session import checkpoint_dir
from ..sources.tables import read_table
from .sheets import evaluate, many, with_inputs


def read_names(formulas: DataFrame, *keep: str) -> DataFrame:
    """``sheet_id, *keep, read``: the names that formulas read, known or not."""
    op = F.col("op")
    refs = F.when(op == "lit", F.array().cast("array<string>")).when(op == "ref", F.array("left_ref")).otherwise(F.array("left_ref", "right_ref"))
    return formulas.select("sheet_id", *keep, F.explode(F.array_distinct(refs)).alias("read")).filter("read IS NOT NULL")


def dependents(formulas: DataFrame) -> DataFrame:
    """``sheet_id, name, dependent, steps``: every cell that reads ``name``,
    directly or through others, with the fewest steps between them.  Formulas
    that share a name are one cell."""
    cells = formulas.select("sheet_id", "name").distinct()
    reads = read_names(formulas, F.col("name").alias("dependent")).withColumnRenamed("read", "name")
    return reachable_pairs(reads.join(cells, ["sheet_id", "name"], "left_semi").distinct(), "sheet_id", "name", "dependent")


def sheet_dependents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every cell of every sheet, the cells to recompute when it changes."""
    return dependents(read_table(spark, tables_dir, "formulas"))


def evaluate_edited(formulas: DataFrame, edited: DataFrame, inputs: DataFrame, values: DataFrame) -> DataFrame:
    """New values of the cells that ``edited`` ones (``sheet_id, name``) reach.

    ``inputs`` has the value of every cell that was ever edited and ``values``
    that of every formula before the edit.  Cells out of reach are taken from
    there instead of being computed."""
    key = ["sheet_id", "name"]
    # A cell that was edited has a value of its own and reads no other any more.
    reads = read_names(formulas.join(inputs, key, "left_anti"), F.col("name").alias("to_name")).withColumnRenamed("read", "from_name").distinct().checkpoint()
    reached = bfs_distances(reads, edited.select(*key), "sheet_id", ["name"], undirected=False).select(*key).checkpoint()
    cells = with_inputs(formulas.join(reached, key, "left_semi"), inputs)
    first = values.groupBy(*key).agg(F.min_by("value", "formula_id").alias("known"), F.lit(True).alias("fixed"))
    fixed = first.join(reached, key, "left_anti")
    for side in ("left", "right"):
        ref, value = f"{side}_ref", f"{side}_value"
        cells = cells.join(fixed.withColumnRenamed("name", ref), ["sheet_id", ref], "left")
        known = F.coalesce("known", F.lit(float("nan")))
        cells = cells.withColumn(value, F.when(F.col("fixed"), known).otherwise(F.col(value)))
        if side == "left":
            cells = cells.withColumn("op", F.when(F.col("fixed") & (F.col("op") == "ref"), "lit").otherwise(F.col("op")))
        cells = cells.withColumn(ref, F.when(F.col("fixed"), None).otherwise(F.col(ref))).drop("known", "fixed")
    return evaluate(cells)


def error_causes(formulas: DataFrame) -> DataFrame:
    """``formula_id, sheet_id, name, cause_id, cause_name, reason`` for every
    cell without a value and every cell that it depends on, itself included,
    that has none by its own fault.

    A missing value spreads to all that read it, so only cells without a value
    are searched.  Where formulas share a name, the one with the lowest
    ``formula_id`` is read, as in evaluation."""
    checkpoint_dir(formulas.sparkSession)
    known = formulas.groupBy("sheet_id", F.col("name").alias("read")).agg(F.min("formula_id").alias("read_id"))
    empty = formulas.join(evaluate(formulas).filter("status = 'nan'").select("formula_id"), "formula_id", "left_semi").checkpoint()
    reads = read_names(empty, "formula_id").join(shuffled_if_large(known, many(formulas)), ["sheet_id", "read"], "left").checkpoint()
    spread = reads.join(empty.select(F.col("formula_id").alias("read_id")), "read_id", "left_semi")
    paths = reachable_pairs(spread.select("sheet_id", "read_id", "formula_id").distinct(), "sheet_id", "read_id", "formula_id").checkpoint()

    op = F.col("op")
    no_literal = lambda side: F.col(f"{side}_value").isNull() | F.isnan(f"{side}_value")
    no_operand = lambda side: F.col(f"{side}_ref").isNull() & no_literal(side)
    missing = F.when(op == "lit", no_literal("left")).when(op == "ref", F.col("left_ref").isNull()).otherwise(no_operand("left") | no_operand("right"))
    fault = lambda ids, reason: ids.select("formula_id").distinct().withColumn("reason", F.lit(reason))
    faults = (fault(paths.filter("read_id = formula_id"), "cycle").unionByName(fault(reads.filter("read_id IS NULL"), "unknown name"))
              .unionByName(fault(empty.filter(missing), "missing value")))
    # Nothing wrong with it and all operands have values, so the operation itself gave none.
    sums = empty.join(faults, "formula_id", "left_anti").join(spread, "formula_id", "left_anti")
    causes = faults.unionByName(fault(sums, "arithmetic")).join(empty.select("formula_id", "name"), "formula_id").select(
        F.col("formula_id").alias("cause_id"), F.col("name").alias("cause_name"), "reason")
    pairs = paths.select("formula_id", F.col("read_id").alias("cause_id")).unionByName(
        empty.select("formula_id", F.col("formula_id").alias("cause_id"))).distinct()
    return pairs.join(causes, "cause_id").join(empty.select("formula_id", "sheet_id", "name"), "formula_id").select(
        "formula_id", "sheet_id", "name", "cause_id", "cause_name", "reason")


def sheet_error_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why cells have no value, for every such cell of every sheet."""
    return error_causes(read_table(spark, tables_dir, "formulas"))
