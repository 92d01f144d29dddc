"""The quadtree of point masses: cells are split where bodies are dense.

Several levels are counted in one round, and only bodies in cells that must be
split further take part in the next.  Cells near the root hold many bodies, but
each task adds up its own first, so no cell is gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.joins import join_small
from ..session import checkpoint_dir
from ..sources.tables import read_table
from .bodies import box_of

LEAST_SIDE = 0.00001
DEEPEST = 62
LEVELS_PER_ROUND = 6


def tree_cells(bodies: DataFrame, least_side: float = LEAST_SIDE, levels_per_round: int = LEVELS_PER_ROUND) -> DataFrame:
    """Every cell of the tree that holds a body: place, side, count, mass, centre
    of mass (the cell's centre if the mass is 0), and whether it is a ``leaf``.

    A cell is split while it holds several bodies and its side is longer than
    ``least_side``."""
    checkpoint_dir(bodies.sparkSession)
    box = box_of(bodies)
    size = box["size"]
    deepest = next((level for level in range(DEEPEST) if size / 2 ** level <= least_side), DEEPEST)

    def place(axis: str, level) -> F.Column:
        # The share of the square is halved exactly from level to level, so a cell's quarters lie within it.
        share = (F.col(axis) - F.lit(box[f"min_{axis}"])) / F.lit(size or 1.0)
        cells = F.pow(F.lit(2.0), level)
        return F.least(F.floor(share * cells), cells.cast("long") - 1)

    active, found, first = bodies.select("mass", "x", "y"), [], 0
    while first <= deepest:
        last = min(first + levels_per_round - 1, deepest)
        per_level = active.withColumn("level", F.explode(F.sequence(F.lit(first), F.lit(last))))
        cells = per_level.groupBy("level", place("x", F.col("level")).alias("cell_x"), place("y", F.col("level")).alias("cell_y")).agg(
            F.count("*").alias("n"), F.sum("mass").alias("mass"), F.sum(F.col("mass") * F.col("x")).alias("mx"), F.sum(F.col("mass") * F.col("y")).alias("my"))
        # The quarters of a cell hold its bodies; they exist only if there are several.
        parent = Window.partitionBy("level", F.shiftright("cell_x", 1), F.shiftright("cell_y", 1))
        cells = cells.withColumn("around", F.sum("n").over(parent)).filter((F.col("around") > 1) | (F.col("level") == first)).drop("around").checkpoint()
        found.append(cells)
        crowded = cells.filter((F.col("level") == last) & (F.col("n") > 1)).select("cell_x", "cell_y")
        if last == deepest or crowded.isEmpty():
            break
        at = F.lit(last)
        active = join_small(active.withColumn("cell_x", place("x", at)).withColumn("cell_y", place("y", at)), crowded, ["cell_x", "cell_y"]).select(
            "mass", "x", "y").checkpoint()
        first = last + 1
    cells = found[0]
    for more in found[1:]:
        cells = cells.unionByName(more)
    side = F.lit(size) / F.pow(F.lit(2.0), F.col("level"))
    centre = lambda axis: F.when(F.col("mass") != 0, F.try_divide(f"m{axis}", "mass")).otherwise(
        F.lit(box[f"min_{axis}"]) + (F.col(f"cell_{axis}") + 0.5) * side).alias(f"mass_{axis}")
    return cells.select("level", "cell_x", "cell_y", side.alias("side"), "n", "mass", centre("x"), centre("y"),
                        ((F.col("n") == 1) | (F.col("level") == deepest)).alias("leaf"))


def quad_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quadtree of all bodies, split until each cell holds one."""
    return tree_cells(read_table(spark, tables_dir, "bodies"))
