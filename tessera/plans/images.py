"""Pixel tables: channels, box blur, colour seeds, colour k-means and
per-image palettes.

Scale notes:
* The blur is separable: a window along x within each (image, row), then
  one along y within each (image, column).  Window partitions hold one row
  or column of one image, never a whole image or table.
* Seeds are found by counting pixels per image; only images that hold a seed
  are sorted.
* k-means works on distinct colours with pixel counts as weights, built by
  a partial aggregation, so a round scans at most 2^24 colours per image
  group or for the whole table, however many pixels there are.
"""

from __future__ import annotations

import os
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.pixels import alpha, blue, green, pack, red, to_byte
from ..operators import kmeans as K
from ..operators.positions import rows_at
from ..session import run_folder
from ..sources.tables import read_table, write_parquet

PIXEL_ORDER = ["image_id", "x", "y"]
CHANNELS = ["a", "r", "g", "b"]
SEEDS = 32
PALETTE = 16
CELL = 32


def channels(pixels: DataFrame) -> DataFrame:
    argb = F.col("argb")
    return pixels.select("image_id", "x", "y", alpha(argb).alias("a"), red(argb).alias("r"),
                         green(argb).alias("g"), blue(argb).alias("b"))


def _pixels(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "pixels")


def unpack_pixels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alpha, red, green and blue bytes of every packed pixel."""
    return channels(_pixels(spark, tables_dir))


def blur(ch: DataFrame, radius: int) -> DataFrame:
    """Per-channel mean over the square of side 2*radius+1 clipped at the
    image edges, rounded down; ``argb`` repacked."""
    along_x = Window.partitionBy("image_id", "y").orderBy("x").rangeBetween(-radius, radius)
    along_y = Window.partitionBy("image_id", "x").orderBy("y").rangeBetween(-radius, radius)
    rows = ch.select("image_id", "x", "y", F.count("*").over(along_x).alias("n"),
                     *[F.sum(c).over(along_x).alias(c) for c in CHANNELS])
    sq = rows.select("image_id", "x", "y", F.sum("n").over(along_y).alias("n"),
                     *[F.sum(c).over(along_y).alias(c) for c in CHANNELS])
    out = sq.select("image_id", "x", "y", *[F.expr(f"CAST({c} DIV n AS INT)").alias(c) for c in CHANNELS])
    return out.withColumn("argb", pack(F.col("a"), F.col("r"), F.col("g"), F.col("b")))


def box_blur(spark: SparkSession, tables_dir: str, radius: int = 3) -> DataFrame:
    """Every image blurred with a clipped square box filter, channel by channel."""
    return blur(unpack_pixels(spark, tables_dir), radius)


def systematic_positions(n: int, k: int) -> list[int]:
    """Positions i*(n div k), i < k; none when n < k."""
    return [] if n < k else [i * (n // k) for i in range(k)]


def sample_pixels_systematic(spark: SparkSession, tables_dir: str, k: int = SEEDS) -> DataFrame:
    """k evenly strided pixels in (image_id, x, y) order."""
    px = _pixels(spark, tables_dir).select("image_id", "x", "y", "argb")
    n = px.count()
    wanted = systematic_positions(n, k)
    picked = rows_at(px, PIXEL_ORDER, wanted)
    stride = max(n // k, 1)
    return picked.select((F.col("pos") / stride).cast("int").alias("i"), "image_id", "x", "y", "argb")


def sample_with_replacement(spark: SparkSession, tables_dir: str, k: int = SEEDS, seed: int = 7) -> DataFrame:
    """k independent draws from all pixels.

    Draw i takes the pixel with the smallest hash of seed, i and its place, so
    one scan makes all draws, and they depend on no order or partitioning."""
    row = ["image_id", "x", "y", "argb"]
    draws = [F.min(F.struct(F.xxhash64(F.lit(seed), F.lit(i), *row).alias("ticket"), *row)) for i in range(k)]
    drawn = _pixels(spark, tables_dir).agg(F.array(*draws).alias("draws")).select(F.posexplode("draws").alias("i", "d"))
    return drawn.filter("d IS NOT NULL").select("i", *[f"d.{c}" for c in row])


def density_plan(cell_counts: dict[tuple, int], n: int, k: int) -> list[tuple[int, tuple, int]]:
    """``(i, cell, in-cell position)`` of the k density seeds.

    A cell with c of n pixels gets q = min(c, floor(3 k c / n)) pixels at
    in-cell positions j * (c div q); the taken pixels are listed by cell and
    then j, and seed i is the one at position floor(i * s / k)."""
    taken = []
    for cell in sorted(cell_counts):
        c = cell_counts[cell]
        q = min(c, (3 * k * c) // n) if n else 0
        if q >= 1:
            taken.extend((cell, j * (c // q)) for j in range(q))
    s = len(taken)
    return [] if s == 0 else [(i,) + taken[(i * s) // k] for i in range(k)]


def sample_colours_by_density(spark: SparkSession, tables_dir: str, k: int = SEEDS) -> DataFrame:
    """k colour seeds spread over 8x8x8 colour cells in proportion to their pixel counts."""
    ch = unpack_pixels(spark, tables_dir).withColumn("cr", F.expr(f"r DIV {CELL}")).withColumn(
        "cg", F.expr(f"g DIV {CELL}")).withColumn("cb", F.expr(f"b DIV {CELL}"))
    counts = {(int(r.cr), int(r.cg), int(r.cb)): int(r.n)
              for r in ch.groupBy("cr", "cg", "cb").agg(F.count("*").alias("n")).collect()}
    plan = density_plan(counts, sum(counts.values()), k)
    # In the order of cells, then pixels, each cell starts where the ones before it end.
    starts = dict(zip(sorted(counts), accumulate((counts[c] for c in sorted(counts)), initial=0)))
    schema = "i int, pos long"
    wanted = spark.createDataFrame([(i, starts[c] + p) for i, c, p in plan], schema)
    placed = rows_at(ch, ["cr", "cg", "cb", *PIXEL_ORDER], [starts[c] + p for _, c, p in plan], block=4)
    # At most k wanted rows: a fixed bound.
    return placed.join(F.broadcast(wanted), "pos").select("i", "image_id", "x", "y", "r", "g", "b")


def colour_points(pixels: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Distinct colours as unit-interval points with pixel counts ``w``."""
    keys = list(keys or [])
    ch = channels(pixels)
    return ch.groupBy(*keys, "r", "g", "b").agg(F.count("*").alias("w")).select(
        *keys, F.col("r").alias("rb"), F.col("g").alias("gb"), F.col("b").alias("bb"),
        (F.col("r") / 256.0).alias("pr"), (F.col("g") / 256.0).alias("pg"), (F.col("b") / 256.0).alias("pb"), "w")


DIMS = ["pr", "pg", "pb"]


def systematic_seeds(pixels: DataFrame, k: int) -> list[tuple[float, float, float]]:
    """Start centres: the points at positions i*(n div k) in pixel order."""
    n = pixels.count()
    if n == 0:
        return []
    stride = n // k
    wanted = [i * stride for i in range(k)]
    rows = rows_at(channels(pixels).select(*PIXEL_ORDER, "r", "g", "b"), PIXEL_ORDER, wanted).collect()
    by_pos = {int(r.pos): (r.r / 256.0, r.g / 256.0, r.b / 256.0) for r in rows}
    return [by_pos[p] for p in wanted]


def _fit_all(spark, tables_dir, k, eta, max_rounds):
    px = _pixels(spark, tables_dir)
    pts = colour_points(px).persist(StorageLevel.MEMORY_AND_DISK)
    centres, rounds = K.fit(pts, systematic_seeds(px, k), DIMS, eta=eta, max_rounds=max_rounds)
    return pts, centres, rounds


def kmeans_points(spark: SparkSession, tables_dir: str, k: int = SEEDS, eta: float = K.ETA,
                  max_rounds: int = K.MAX_ROUNDS) -> DataFrame:
    """Floating k-means over all pixel colours from systematic seeds."""
    pts, centres, rounds = _fit_all(spark, tables_dir, k, eta, max_rounds)
    sizes = {int(r.cluster): int(r.n) for r in K.assign(pts, centres, DIMS).groupBy("cluster")
             .agg(F.sum("w").alias("n")).collect()} if centres else {}
    pts.unpersist()
    rows = [(i, float(c[0]), float(c[1]), float(c[2]), sizes.get(i, 0), rounds) for i, c in enumerate(centres)]
    return spark.createDataFrame(rows, "cluster int, r double, g double, b double, size bigint, rounds int")


def clustering_snr(spark: SparkSession, tables_dir: str, k: int = SEEDS) -> DataFrame:
    """Total point length over total distance to the nearest returned centre."""
    pts, centres, _ = _fit_all(spark, tables_dir, k, K.ETA, K.MAX_ROUNDS)
    if not centres:
        pts.unpersist()
        return spark.createDataFrame([(None, 0)], "snr double, n_points bigint")
    norm = F.sqrt(F.col("pr") ** 2 + F.col("pg") ** 2 + F.col("pb") ** 2)
    out = K.assign(pts, centres, DIMS).agg(
        F.sum(F.col("w") * norm).alias("signal"), F.sum(F.col("w") * F.sqrt("d2")).alias("noise"),
        F.sum("w").alias("n_points"))
    row = out.collect()[0]
    pts.unpersist()
    snr = row.signal / row.noise if row.noise else None
    return spark.createDataFrame([(snr, int(row.n_points or 0))], "snr double, n_points bigint")


def lattice_seeds(k: int) -> np.ndarray:
    """Start centres on a colour lattice of step max(1, 256 div ceil(cbrt k)),
    red outermost, thinned to k points at floor(i * L / k)."""
    side = 1
    while side ** 3 < k:
        side += 1
    step = max(1, 256 // side)
    vals = list(range(0, 256, step))
    lattice = [(r, g, b) for r in vals for g in vals for b in vals]
    n = len(lattice)
    return np.array([lattice[(i * n) // k] for i in range(k)], dtype=float) / 256.0


def _palette_fn(k: int, eta: float, max_rounds: int):
    seeds = lattice_seeds(k)

    def fit_image(pdf: pd.DataFrame) -> pd.DataFrame:
        xyz = pdf[DIMS].to_numpy(float)
        centres, _ = K.fit_local(xyz, pdf["w"].to_numpy(float), seeds, eta, max_rounds)
        lab, _ = K.nearest_local(xyz, centres)
        q = np.clip(np.floor(centres[lab] * 256), 0, 255).astype("int32")
        return pd.DataFrame({"image_id": pdf["image_id"].to_numpy(), "rb": pdf["rb"].to_numpy("int32"),
                             "gb": pdf["gb"].to_numpy("int32"), "bb": pdf["bb"].to_numpy("int32"),
                             "qr": q[:, 0], "qg": q[:, 1], "qb": q[:, 2]})

    return fit_image


def quantize(pixels: DataFrame, k: int = PALETTE, eta: float = K.ETA, max_rounds: int = K.MAX_ROUNDS) -> DataFrame:
    """Each pixel replaced by its image's nearest palette colour, opaque."""
    pts = colour_points(pixels, ["image_id"])
    schema = "image_id long, rb int, gb int, bb int, qr int, qg int, qb int"
    mapping = pts.groupBy("image_id").applyInPandas(_palette_fn(k, eta, max_rounds), schema)
    ch = channels(pixels).select("image_id", "x", "y", F.col("r").alias("rb"), F.col("g").alias("gb"),
                                 F.col("b").alias("bb"))
    joined = ch.join(mapping, ["image_id", "rb", "gb", "bb"])
    return joined.select("image_id", "x", "y", pack(F.lit(255), F.col("qr"), F.col("qg"), F.col("qb")).alias("argb"))


def quantize_palette(spark: SparkSession, tables_dir: str, k: int = PALETTE, out_dir: str | None = None) -> DataFrame:
    """Per-image 16-colour palettes; the quantized pixels are stored by image."""
    run = run_folder(spark, "quantize_palette", out_dir)
    out = quantize(_pixels(spark, tables_dir), k).hint("rebalance", "image_id")
    return write_parquet(out, os.path.join(run, "quantized"), partition_by=["image_id"])


# Reference SQL (DuckDB) over the raw ``pixels`` table.
_CHANNELS_SQL = """SELECT image_id, x, y, CAST((argb >> 24) & 255 AS INTEGER) AS a, CAST((argb >> 16) & 255 AS INTEGER) AS r,
       CAST((argb >> 8) & 255 AS INTEGER) AS g, CAST(argb & 255 AS INTEGER) AS b FROM pixels"""
UNPACK_PIXELS_SQL = _CHANNELS_SQL
BOX_BLUR_SQL = f"""
WITH c AS ({_CHANNELS_SQL}),
s AS (SELECT p.image_id, p.x, p.y, CAST(sum(q.a) // count(*) AS INTEGER) AS a, CAST(sum(q.r) // count(*) AS INTEGER) AS r,
             CAST(sum(q.g) // count(*) AS INTEGER) AS g, CAST(sum(q.b) // count(*) AS INTEGER) AS b
      FROM c p JOIN c q ON p.image_id = q.image_id AND abs(p.x - q.x) <= 3 AND abs(p.y - q.y) <= 3
      GROUP BY p.image_id, p.x, p.y),
v AS (SELECT *, (CAST(a AS BIGINT) << 24) + (r << 16) + (g << 8) + b AS u FROM s)
SELECT image_id, x, y, a, r, g, b, CAST(CASE WHEN u >= 2147483648 THEN u - 4294967296 ELSE u END AS INTEGER) AS argb FROM v
"""
SAMPLE_PIXELS_SYSTEMATIC_SQL = """
WITH o AS (SELECT *, row_number() OVER (ORDER BY image_id, x, y) - 1 AS pos, count(*) OVER () AS n FROM pixels)
SELECT CAST(pos // (n // 32) AS INTEGER) AS i, image_id, x, y, argb FROM o
WHERE n >= 32 AND pos % (n // 32) = 0 AND pos < 32 * (n // 32)
"""
