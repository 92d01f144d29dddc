"""Map tiles: a pyramid of 256-pixel images per year.

The task that computes a tile's pixels also draws its PNG file and returns the
pixel rows, so pixels are never shuffled.  A repeated task writes the same
files again.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.geo import tile_corner
from ..operators.png import colours, encode_png, write_bytes
from ..operators.tilesums import TileSums
from ..session import qualified, run_folder
from ..sources.tables import write_parquet
from . import climate

ZOOMS = (0, 1, 2, 3)
SIZE = 256
ALPHA = 127
COLUMNS = ["year", "zoom", "tile_x", "tile_y", "px", "py", "r", "g", "b", "a"]
SCHEMA = ", ".join(f"{c} int" for c in COLUMNS)
YEAR_PARTS = 8


def tile_axes(spark: SparkSession, zooms=ZOOMS) -> list:
    """Every tile with the latitudes of its pixel rows and the longitudes of its
    pixel columns: pixel (px, py) of tile (zoom, x, y) sits at the top-left
    corner of tile (zoom + 8, 256 x + px, 256 y + py).  85 rows for four zooms."""
    tiles = spark.createDataFrame([(z, x, y) for z in zooms for x in range(2 ** z) for y in range(2 ** z)], "zoom int, tile_x int, tile_y int")

    def corner(k: int, tile: str):
        return F.transform(F.sequence(F.lit(0), F.lit(SIZE - 1)), lambda p: tile_corner(
            F.col("zoom") + 8, F.col(tile) * SIZE + p, F.col(tile) * SIZE + p)[k])

    return tiles.select("*", corner(0, "tile_y").alias("lat"), corner(1, "tile_x").alias("lon")).orderBy("zoom", "tile_x", "tile_y").collect()


def draw(folder: str, year: int, tile, values: np.ndarray, scale) -> pa.RecordBatch:
    """Write the image of a tile's ``values`` and return its pixel rows."""
    rgba = np.full((SIZE, SIZE, 4), ALPHA, dtype=np.uint8)
    rgba[..., :3] = colours(values.reshape(SIZE, SIZE), scale)
    write_bytes(f"{folder}/year={year}/zoom={tile.zoom}/tile_x={tile.tile_x}/tile_y={tile.tile_y}/image.png", encode_png(rgba))
    py, px = np.divmod(np.arange(SIZE * SIZE, dtype=np.int32), SIZE)
    fixed = [np.full(SIZE * SIZE, v, dtype=np.int32) for v in (year, tile.zoom, tile.tile_x, tile.tile_y)]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in (*fixed, px, py, *rgba.reshape(-1, 4).T.astype(np.int32))], COLUMNS)


def sample_tiles(samples: DataFrame, folder: str, zooms=ZOOMS, scale=climate.TEMPERATURE_SCALE) -> DataFrame:
    """Tiles coloured by the temperature at each pixel's own location, weighted
    from the ``samples`` (``year, lat, lon, temperature``) of each year.

    Every tile gets all locations, each with its values of all years, and adds
    them up batch by batch, so memory does not grow with their number."""
    spark = samples.sparkSession
    tiles, folder = tile_axes(spark, zooms), qualified(spark, folder)
    years = sorted(r.year for r in samples.select("year").distinct().collect())
    if not years:
        return spark.createDataFrame([], SCHEMA)
    by_year = F.map_from_entries(F.collect_list(F.struct("year", "temperature")))
    places = samples.groupBy("lat", "lon").agg(by_year.alias("m")).select(
        "lat", "lon", F.array(*[F.try_element_at("m", F.lit(y)) for y in years]).alias("temperatures"),
        F.explode(F.sequence(F.lit(0), F.lit(len(tiles) - 1))).alias("tile"))

    def render(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = tiles[key[0].as_py()]
        sums = TileSums(tile.lat, tile.lon, len(years))
        for batch in batches:
            values = batch["temperatures"].flatten().to_numpy(zero_copy_only=False).reshape(-1, len(years))
            sums.add(batch["lat"].to_numpy(), batch["lon"].to_numpy(), values)
        found = sums.values()
        for k, year in enumerate(years):
            yield draw(folder, year, tile, found[..., k], scale)

    # More partitions than groups, because groups that meet in one wait for each other.
    return places.repartition(2 * len(tiles), "tile").groupBy("tile").applyInArrow(render, SCHEMA)


def grid_tiles(grid: DataFrame, value: str, folder: str, zooms=ZOOMS, scale=climate.DEVIATION_SCALE) -> DataFrame:
    """Tiles coloured bilinearly between the cells of one-degree yearly grids
    (``year, lat, lon`` and ``value``).  A task holds one year's 64,800 cells and
    draws an eighth of its tiles."""
    spark = grid.sparkSession
    tiles, folder = tile_axes(spark, zooms), qualified(spark, folder)
    cells = grid.select("year", "lat", "lon", F.col(value).cast("double").alias("value"),
                        F.explode(F.sequence(F.lit(0), F.lit(YEAR_PARTS - 1))).alias("part"))

    def render(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        year, part = (k.as_py() for k in key)
        held = np.full((180, 360), np.nan)
        for batch in batches:
            held[batch["lat"].to_numpy() + 89, batch["lon"].to_numpy() + 180] = batch["value"].to_numpy(zero_copy_only=False)
        for tile in tiles[part::YEAR_PARTS]:
            lat, lon = np.array(tile.lat)[:, None], np.array(tile.lon)[None, :]
            up, down = (np.clip(edge(lat).astype(int), -89, 90) + 89 for edge in (np.ceil, np.floor))
            left = np.floor(lon).astype(int) + 180
            u, v, left, right = lon - np.floor(lon), np.ceil(lat) - lat, left % 360, (left + 1) % 360
            values = (1 - u) * (1 - v) * held[up, left] + u * (1 - v) * held[up, right] + (1 - u) * v * held[down, left] + u * v * held[down, right]
            yield draw(folder, year, tile, values, scale)

    # More partitions than groups, because groups that meet in one wait for each other.
    years = grid.select("year").distinct().count()
    return cells.repartition(max(1, 2 * YEAR_PARTS * years), "year", "part").groupBy("year", "part").applyInArrow(render, SCHEMA)


def temperature_tiles(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Zoom 0 to 3 tiles per year straight from the station samples: the pixel
    table, and images in year and zoom folders."""
    run = run_folder(spark, "temperature_tiles", out_dir)
    pixels = sample_tiles(climate.yearly_samples(spark, tables_dir), os.path.join(run, "tiles"))
    return write_parquet(pixels, os.path.join(run, "pixels"))


def deviation_tiles(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                    normal_years: tuple[int, int] = climate.NORMAL_YEARS,
                    recent_years: tuple[int, int] = climate.RECENT_YEARS) -> DataFrame:
    """Zoom 0 to 3 tiles of each recent year's deviation grid: the pixel table,
    and images in year and zoom folders."""
    run = run_folder(spark, "deviation_tiles", out_dir)
    deviations = climate.stored_deviations(spark, tables_dir, run, normal_years, recent_years)
    return write_parquet(grid_tiles(deviations, "deviation", os.path.join(run, "tiles")), os.path.join(run, "pixels"))
