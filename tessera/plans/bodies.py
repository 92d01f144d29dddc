"""Spatial summaries of point masses: extent, sector grids, a quad summary,
a density raster and an escape filter.

The extent and the mass totals are single-row aggregates; they reach the
tasks as literals, so no body is ever joined to a statistics row.  Cell
summaries are partial aggregations keyed by small cell ids, and the full
grids of cells (64, or 85 over four levels) are tiny generated tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_folder
from ..sources.tables import read_table, write_parquet

SECTORS = 8
RASTER = 256
GRAVITY = 100.0


def box_of(bodies: DataFrame) -> dict:
    """Extent and side of the bounding square; without bodies, a point at the origin."""
    row = bodies.agg(F.min("x").alias("min_x"), F.max("x").alias("max_x"),
                     F.min("y").alias("min_y"), F.max("y").alias("max_y")).collect()[0].asDict()
    row = {side: value or 0.0 for side, value in row.items()}
    row["size"] = max(row["max_x"] - row["min_x"], row["max_y"] - row["min_y"])
    return row


def bounding_box(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extent of all bodies, its centre and the side of the enclosing square."""
    b = read_table(spark, tables_dir, "bodies")
    ext = b.agg(F.min("x").alias("min_x"), F.max("x").alias("max_x"),
                F.min("y").alias("min_y"), F.max("y").alias("max_y"))
    return ext.select(
        "min_x", "max_x", "min_y", "max_y",
        ((F.col("min_x") + F.col("max_x")) / 2).alias("centre_x"),
        ((F.col("min_y") + F.col("max_y")) / 2).alias("centre_y"),
        F.greatest(F.col("max_x") - F.col("min_x"), F.col("max_y") - F.col("min_y")).alias("size"),
    )


def cell_index(v: Column, lo: float, size: float, cells: int) -> Column:
    """floor((v - lo) / (size / cells)) clamped to 0..cells-1; 0 when size is 0."""
    if size == 0:
        return F.lit(0)
    raw = F.floor((v - F.lit(lo)) / F.lit(size / cells))
    return F.least(F.greatest(raw, F.lit(0)), F.lit(cells - 1)).cast("int")


def with_cells(bodies: DataFrame, box: dict, cells: int = SECTORS) -> DataFrame:
    return bodies.withColumn("cell_x", cell_index(F.col("x"), box["min_x"], box["size"], cells)).withColumn(
        "cell_y", cell_index(F.col("y"), box["min_y"], box["size"], cells))


def _all_cells(spark: SparkSession, cells: int) -> DataFrame:
    return spark.range(cells * cells).select(
        (F.col("id") % cells).cast("int").alias("cell_x"), (F.col("id") / cells).cast("int").alias("cell_y")
    )


def sector_counts(spark: SparkSession, tables_dir: str, cells: int = SECTORS) -> DataFrame:
    """Bodies per sector of an 8 x 8 grid over the bounding square; all 64 cells."""
    b = read_table(spark, tables_dir, "bodies")
    counts = with_cells(b, box_of(b), cells).groupBy("cell_x", "cell_y").agg(F.count("*").alias("n"))
    # The cell grid has cells^2 rows, a fixed bound.
    return _all_cells(spark, cells).join(F.broadcast(counts), ["cell_x", "cell_y"], "left").select(
        "cell_x", "cell_y", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def _mass_summary(grouped, keys):
    return grouped.agg(F.count("*").alias("n"), F.sum("mass").alias("mass"),
                       F.sum(F.col("mass") * F.col("x")).alias("mx"), F.sum(F.col("mass") * F.col("y")).alias("my"))


def _centroid_cols(box: dict, side: Column):
    empty = F.col("n").isNull() | (F.col("n") == 0)
    cx = F.lit(box["min_x"]) + (F.col("cell_x") + 0.5) * side
    cy = F.lit(box["min_y"]) + (F.col("cell_y") + 0.5) * side
    return (
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        F.coalesce("mass", F.lit(0.0)).alias("mass"),
        F.when(empty, cx).otherwise(F.col("mx") / F.col("mass")).alias("mass_x"),
        F.when(empty, cy).otherwise(F.col("my") / F.col("mass")).alias("mass_y"),
    )


def sector_centroids(spark: SparkSession, tables_dir: str, cells: int = SECTORS) -> DataFrame:
    """Mass, mass-weighted centre and count of each of the 64 sectors."""
    b = read_table(spark, tables_dir, "bodies")
    box = box_of(b)
    summ = _mass_summary(with_cells(b, box, cells).groupBy("cell_x", "cell_y"), None)
    full = _all_cells(spark, cells).join(F.broadcast(summ), ["cell_x", "cell_y"], "left")
    return full.select("cell_x", "cell_y", *_centroid_cols(box, F.lit(box["size"] / cells)))


def quad_summary(spark: SparkSession, tables_dir: str, depth: int = 3) -> DataFrame:
    """Mass, centre and count for every cell of every level 0..depth."""
    b = read_table(spark, tables_dir, "bodies")
    box = box_of(b)
    levels = F.array(*[
        F.struct(F.lit(lv).alias("level"),
                 cell_index(F.col("x"), box["min_x"], box["size"], 2 ** lv).alias("cell_x"),
                 cell_index(F.col("y"), box["min_y"], box["size"], 2 ** lv).alias("cell_y"))
        for lv in range(depth + 1)
    ])
    per_level = b.select("mass", "x", "y", F.explode(levels).alias("c")).select("mass", "x", "y", "c.*")
    summ = _mass_summary(per_level.groupBy("level", "cell_x", "cell_y"), None)
    grid = spark.createDataFrame(
        [(lv, cx, cy) for lv in range(depth + 1) for cy in range(2 ** lv) for cx in range(2 ** lv)],
        "level int, cell_x int, cell_y int",
    )
    full = grid.join(F.broadcast(summ), ["level", "cell_x", "cell_y"], "left")
    side = F.lit(box["size"]) / F.pow(F.lit(2.0), F.col("level"))
    return full.select("level", "cell_x", "cell_y", side.alias("side"), *_centroid_cols(box, side))


def density_raster(spark: SparkSession, tables_dir: str, pixels: int = RASTER) -> DataFrame:
    """Bodies per pixel of a 256 x 256 raster over the bounding square."""
    b = read_table(spark, tables_dir, "bodies")
    box = box_of(b)

    def pix(v, lo):
        if box["size"] == 0:
            return F.lit(0)
        raw = F.floor((v - F.lit(lo)) / F.lit(box["size"]) * pixels)
        return F.least(F.greatest(raw, F.lit(0)), F.lit(pixels - 1)).cast("int")

    counts = b.groupBy(pix(F.col("x"), box["min_x"]).alias("px"), pix(F.col("y"), box["min_y"]).alias("py")).agg(
        F.count("*").alias("n"))
    return counts.select("px", "py", "n", F.least(F.lit(255), 70 + 50 * F.col("n")).cast("int").alias("intensity"))


def escape_flags(bodies: DataFrame, cells: int = SECTORS, gravity: float = GRAVITY) -> DataFrame:
    """Bodies with ``d``, ``outward`` and ``escaping``: in a border sector,
    farther than half the square from the centre of mass, and moving
    outward faster than twice the escape speed."""
    box = box_of(bodies)
    tot = bodies.agg(F.sum("mass").alias("m"), F.sum(F.col("mass") * F.col("x")).alias("mx"),
                     F.sum(F.col("mass") * F.col("y")).alias("my")).collect()[0]
    mass = tot.m or 0.0
    cx, cy = (tot.mx / mass, tot.my / mass) if mass else (0.0, 0.0)
    c = with_cells(bodies, box, cells)
    dx, dy = F.col("x") - F.lit(cx), F.col("y") - F.lit(cy)
    d = F.sqrt(dx * dx + dy * dy)
    c = c.withColumn("d", d).withColumn(
        "outward", F.when(F.col("d") > 0, (F.col("vx") * dx + F.col("vy") * dy) / F.col("d")).otherwise(F.lit(0.0)))
    border = F.col("cell_x").isin(0, cells - 1) | F.col("cell_y").isin(0, cells - 1)
    fast = F.col("outward") > 2 * F.sqrt(F.lit(2 * gravity * mass) / F.col("d"))
    return c.withColumn("escaping", F.coalesce(border & (F.col("d") > box["size"] / 2) & fast, F.lit(False)))


def escaping_bodies(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Escaping bodies; the body table without them is stored alongside."""
    run = run_folder(spark, "escaping_bodies", out_dir)
    b = read_table(spark, tables_dir, "bodies")
    flagged = escape_flags(b)
    write_parquet(flagged.filter(~F.col("escaping")).select(*b.columns), os.path.join(run, "bodies_kept"))
    return flagged.filter("escaping").select("body_id", "d", "outward")


# Reference SQL (DuckDB) over the raw ``bodies`` table.
_BOX = """box AS (SELECT min(x) AS min_x, max(x) AS max_x, min(y) AS min_y, max(y) AS max_y,
                 greatest(max(x) - min(x), max(y) - min(y)) AS size FROM bodies)"""
BOUNDING_BOX_SQL = f"""WITH {_BOX}
SELECT min_x, max_x, min_y, max_y, (min_x + max_x) / 2 AS centre_x, (min_y + max_y) / 2 AS centre_y, size FROM box"""
_CELLS = f"""{_BOX},
c AS (SELECT b.*, CASE WHEN size = 0 THEN 0 ELSE CAST(least(greatest(floor((x - min_x) / (size / 8)), 0), 7) AS INTEGER) END AS cell_x,
                  CASE WHEN size = 0 THEN 0 ELSE CAST(least(greatest(floor((y - min_y) / (size / 8)), 0), 7) AS INTEGER) END AS cell_y
      FROM bodies b, box),
g AS (SELECT CAST(i % 8 AS INTEGER) AS cell_x, CAST(i // 8 AS INTEGER) AS cell_y FROM range(64) t(i))"""
SECTOR_COUNTS_SQL = f"""WITH {_CELLS}
SELECT g.cell_x, g.cell_y, count(c.body_id) AS n FROM g LEFT JOIN c USING (cell_x, cell_y) GROUP BY 1, 2"""
SECTOR_CENTROIDS_SQL = f"""WITH {_CELLS},
s AS (SELECT cell_x, cell_y, count(*) AS n, sum(mass) AS mass, sum(mass * x) AS mx, sum(mass * y) AS my FROM c GROUP BY 1, 2)
SELECT g.cell_x, g.cell_y, coalesce(s.n, 0) AS n, coalesce(s.mass, 0.0) AS mass,
       CASE WHEN s.n IS NULL THEN box.min_x + (g.cell_x + 0.5) * (box.size / 8) ELSE s.mx / s.mass END AS mass_x,
       CASE WHEN s.n IS NULL THEN box.min_y + (g.cell_y + 0.5) * (box.size / 8) ELSE s.my / s.mass END AS mass_y
FROM g LEFT JOIN s USING (cell_x, cell_y), box"""
DENSITY_RASTER_SQL = f"""WITH {_BOX},
p AS (SELECT CASE WHEN size = 0 THEN 0 ELSE CAST(least(greatest(floor((x - min_x) / size * 256), 0), 255) AS INTEGER) END AS px,
             CASE WHEN size = 0 THEN 0 ELSE CAST(least(greatest(floor((y - min_y) / size * 256), 0), 255) AS INTEGER) END AS py
      FROM bodies, box)
SELECT px, py, count(*) AS n, CAST(least(255, 70 + 50 * count(*)) AS INTEGER) AS intensity FROM p GROUP BY 1, 2"""
ESCAPING_BODIES_SQL = f"""WITH {_CELLS},
m AS (SELECT sum(mass) AS mt, sum(mass * x) / sum(mass) AS cx, sum(mass * y) / sum(mass) AS cy FROM bodies),
e AS (SELECT c.body_id, c.cell_x, c.cell_y, sqrt((x - cx) * (x - cx) + (y - cy) * (y - cy)) AS d, x, y, vx, vy, cx, cy, mt, size
      FROM c, m, box)
SELECT body_id, d, (vx * (x - cx) + vy * (y - cy)) / d AS outward FROM e
WHERE (cell_x IN (0, 7) OR cell_y IN (0, 7)) AND d > size / 2 AND d > 0
  AND (vx * (x - cx) + vy * (y - cy)) / d > 2 * sqrt(2 * 100 * mt / d)"""
