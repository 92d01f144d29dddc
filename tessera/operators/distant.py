"""Approximate inverse-distance weighting, with distant samples summed in blocks.

Targets lie in tiles of latitude and longitude, samples in a tree of blocks that
halve in size.  A tile walks down the tree until a block is far enough away,
compared with its size, and then takes the block's sums instead of its samples.

A block's sums belong to a few fixed nodes.  Every sample is spread over the
nodes by the polynomials that interpolate a function from them, which makes the
weight of each sample wrong by less than ``WEIGHT_ERROR`` of itself.  A result
is therefore off by at most that share of the widest gap between it and any
sample: 0.04 degrees if they differ by 100.

Samples of near blocks, and of those with fewer locations than nodes, are taken
as they are.  So the work per target stops growing with the samples, but for
those in its neighbourhood and opposite it on the globe, where distances have a kink.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .interpolate import LOCATIONS_PER_GROUP, WeightedSums, _unit, merged, partial_rows, partial_schema

TILE = 30  # degrees
LEVELS = (20, 10, 5)  # block sizes in degrees, each half the one before
NODES = 6  # in each direction
APART = 2.0  # least distance of a summed block, in block sizes
WEIGHT_ERROR = 4e-4


def nodes(n: int = NODES) -> np.ndarray:
    return np.cos(np.pi * (2 * np.arange(n) + 1) / (2 * n))


def shares(x: np.ndarray, n: int = NODES) -> np.ndarray:
    """How a sample at ``x`` (-1 to 1 across a block) is spread over the ``n`` nodes of that direction."""
    k = np.arange(n)
    at_nodes = np.cos(np.outer(np.arccos(nodes(n)), k)) * np.where(k, 2, 1) / n
    return np.cos(np.outer(np.arccos(np.clip(x, -1, 1)), k)) @ at_nodes.T


def _centres(size: int) -> tuple[np.ndarray, np.ndarray]:
    lat, lon = np.meshgrid(np.arange(-90, 90, size) + size / 2, np.arange(-180, 180, size) + size / 2, indexing="ij")
    return lat.ravel(), lon.ravel()


def _square(size: int) -> Column:
    """Number of the square of ``size`` degrees that holds (lat, lon)."""
    row = F.least(F.floor((F.col("lat") + 90) / size), F.lit(180 // size - 1))
    return (row * (360 // size) + F.pmod(F.floor((F.col("lon") + 180) / size), F.lit(360 // size))).cast("int")


def visited() -> pd.DataFrame:
    """The blocks (``level``, ``block``) that each ``tile`` takes.  They cover
    the globe once; level ``len(LEVELS)`` stands for samples taken as they are."""
    found = []
    edge = np.linspace(-TILE / 2, TILE / 2, TILE + 1)
    for tile, (lat, lon) in enumerate(zip(*_centres(TILE))):
        centre = _unit(np.array([lat]), np.array([lon]))[0]
        inside = _unit(np.repeat(lat + edge, len(edge)), np.tile(lon + edge, len(edge)))
        radius = np.degrees(np.arccos(np.clip(inside @ centre, -1, 1).min()))
        left = np.ones((180 // LEVELS[0], 360 // LEVELS[0]), dtype=bool)
        for level, size in enumerate(LEVELS):
            angle = np.degrees(np.arccos(np.clip(_unit(*_centres(size)) @ centre, -1, 1))).reshape(left.shape)
            apart = (angle - radius > APART * size) & (angle + radius < 180 - APART * size)
            found.append((tile, level, np.flatnonzero(left & apart)))
            left &= ~apart
            if level + 1 < len(LEVELS):
                left = left.repeat(2, axis=0).repeat(2, axis=1)
        found.append((tile, len(LEVELS), np.flatnonzero(left)))
    return pd.concat([pd.DataFrame({"tile": t, "level": k, "block": blocks}) for t, k, blocks in found], ignore_index=True).astype("int32")


def _spread(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sums at the nodes of each block, over the samples of one frame."""
    for frame in frames:
        for (level, block), rows in frame.groupby(["level", "block"]):
            half = LEVELS[level] / 2
            lat, lon = (c[block] for c in _centres(LEVELS[level]))
            across = (rows["lon"].to_numpy() + 180) % 360 - 180
            share = shares((rows["lat"].to_numpy() - lat) / half)[:, :, None] * shares((across - lon) / half)[:, None, :]
            sums = share.reshape(len(rows), -1).T @ np.stack(rows["sums"].to_numpy())
            yield pd.DataFrame({"level": level, "block": block, "lat": np.repeat(lat + half * nodes(), NODES),
                                "lon": np.tile(lon + half * nodes(), NODES), "sums": list(sums)})


def summed_blocks(samples: DataFrame, years: list[int]) -> DataFrame:
    """What stands for each block: ``level, block, lat, lon, sums``, where
    ``sums`` has the sum of temperatures and then the number of samples, each by year."""
    of_year = F.map_from_entries(F.collect_list(F.struct("year", "temperature")))
    places = samples.groupBy("lat", "lon").agg(of_year.alias("t")).select("lat", "lon", F.array(
        *[F.coalesce(F.col("t")[y], F.lit(0.0)) for y in years], *[F.col("t")[y].isNotNull().cast("double") for y in years]).alias("sums"))
    placed = places.select("*", F.posexplode(F.array(*[_square(size) for size in (*LEVELS, LEVELS[-1])])).alias("level", "block"))
    # At most as many rows as there are blocks on the globe.
    full = F.broadcast(placed.filter(F.col("level") < len(LEVELS)).groupBy("level", "block").count().filter(F.col("count") > NODES ** 2).drop("count"))
    columns = ["level", "block", "lat", "lon", "sums"]
    spread = placed.join(full, ["level", "block"]).select(*columns).mapInPandas(_spread, "level int, block int, lat double, lon double, sums array<double>")
    nodes = spread.groupBy(*columns[:4]).agg(F.array(*[F.sum(F.col("sums")[i]) for i in range(2 * len(years))]).alias("sums"))
    return placed.join(full, ["level", "block"], "left_anti").select(*columns).unionByName(nodes)


def approximate_every_year(targets: DataFrame, samples: DataFrame, locations_per_group: int = LOCATIONS_PER_GROUP) -> DataFrame:
    """``year, lat, lon, temperature`` for every target (``lat, lon``; no
    repeats) in every year that has ``samples`` (``year, lat, lon, temperature``;
    one for each year and place).  A sample under 1 km away is returned as is."""
    samples = samples.select(F.col("year").cast("int").alias("year"), *[F.col(c).cast("double").alias(c) for c in ("lat", "lon", "temperature")]).checkpoint()
    years = sorted(r.year for r in samples.select("year").distinct().collect())
    parts = max(1, math.ceil(samples.select("lat", "lon").distinct().count() / locations_per_group))
    taken = targets.sparkSession.createDataFrame(visited())  # depends on the constants above alone
    terms = summed_blocks(samples, years).join(F.broadcast(taken), ["level", "block"]).withColumn("part", F.pmod(F.xxhash64("lat", "lon"), F.lit(parts)).cast("int"))
    groups = targets.select(F.col("lat").cast("double").alias("lat"), F.col("lon").cast("double").alias("lon")).select(
        "lat", "lon", _square(TILE).alias("tile"), F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))

    def fit(key, here: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        if here.empty or found.empty:
            return partial_rows(here, [], np.zeros(0), None)
        sums, both = WeightedSums(here["lat"].to_numpy(), here["lon"].to_numpy(), len(years)), np.stack(found["sums"].to_numpy())
        sums.add(found["lat"].to_numpy(), found["lon"].to_numpy(), both[:, :len(years)], both[:, len(years):])
        return partial_rows(here, [], np.array(years), sums)

    return merged(groups.groupBy("tile", "part").cogroup(terms.groupBy("tile", "part")).applyInPandas(fit, partial_schema([])), [], parts)
