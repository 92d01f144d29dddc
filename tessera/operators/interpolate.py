"""Inverse-distance weighting of point samples on the sphere.

For each target the value is sum(v / d^3) / sum(1 / d^3) over all samples
of the same year, with great-circle distance d in km; a sample under 1 km
away is returned as is (the nearest one, ties by latitude then longitude).

The work is targets x locations, so no pair is ever emitted as a row.
Targets are dealt into chunks and locations into parts; each pair of them
meets in one cogrouped pandas step that does the distance work as a NumPy
matrix product in bounded blocks, and the sums over the parts are added up.
Groups stay small however many targets or locations there are.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.geo import EARTH_RADIUS_KM

NEAR_KM = 1.0
TARGETS_PER_GROUP = 4096
LOCATIONS_PER_GROUP = 50_000
_BLOCK = 2048


def _unit(lat_deg: np.ndarray, lon_deg: np.ndarray) -> np.ndarray:
    la, lo = np.radians(lat_deg), np.radians(lon_deg)
    return np.stack([np.cos(la) * np.cos(lo), np.cos(la) * np.sin(lo), np.sin(la)], axis=1)


class WeightedSums:
    """Inverse-distance sums at targets, a column per year, from samples that
    may come in any number of parts."""

    def __init__(self, lat: np.ndarray, lon: np.ndarray, years: int) -> None:
        self.units = _unit(lat, lon)
        self.weighted, self.weight = np.zeros((len(lat), years)), np.zeros((len(lat), years))
        # (target, year) -> distance, latitude, longitude and value of the nearest sample under NEAR_KM.
        self.near: dict[tuple[int, int], tuple[float, float, float, float]] = {}

    def add(self, lat: np.ndarray, lon: np.ndarray, values: np.ndarray, counts: np.ndarray | None = None) -> None:
        """``values`` has a row per location and a column per year, NaN where
        there is no sample.  With ``counts``, it holds sums of that many samples."""
        units, years = _unit(lat, lon), values.shape[1]
        counts = ~np.isnan(values) if counts is None else counts
        both = np.hstack([np.nan_to_num(values), counts])
        for i in range(0, len(self.units), _BLOCK // 2):
            for j in range(0, len(units), _BLOCK):
                d = self.units[i:i + _BLOCK // 2] @ units[j:j + _BLOCK].T
                np.arccos(np.clip(d, -1.0, 1.0, out=d), out=d)
                d *= EARTH_RADIUS_KM
                if d.min() < NEAR_KM:
                    for t, k in zip(*np.nonzero(d < NEAR_KM)):
                        for y in np.flatnonzero(counts[j + k]):
                            found = (d[t, k], lat[j + k], lon[j + k], values[j + k, y])
                            self.near[i + t, y] = min(found, self.near.get((i + t, y), found))
                        d[t, k] = np.inf
                sums = (1.0 / (d * d * d)) @ both[j:j + _BLOCK]
                self.weighted[i:i + len(d)] += sums[:, :years]
                self.weight[i:i + len(d)] += sums[:, years:]

    def values(self) -> np.ndarray:
        with np.errstate(invalid="ignore"):
            out = self.weighted / self.weight
        for at, found in self.near.items():
            out[at] = found[3]
        return out


def partial_rows(targets: pd.DataFrame, keep: list[str], years: np.ndarray, sums: WeightedSums | None) -> pd.DataFrame:
    """Sums of a group of targets as rows, to be merged by ``merged``; none without ``sums``."""
    columns = ["lat", "lon", *keep, "year", "weighted", "weight", "near_km", "near_lat", "near_lon", "near"]
    if sums is None:
        return pd.DataFrame({c: [] for c in columns})
    near, n = np.zeros((4, *sums.weight.shape)), len(years)
    near[0] = np.inf
    for at, found in sums.near.items():
        near[(slice(None), *at)] = found
    out = {c: np.repeat(targets[c].to_numpy(), n) for c in ["lat", "lon", *keep]}
    out |= {"year": np.tile(years, len(targets)), "weighted": sums.weighted.ravel(), "weight": sums.weight.ravel(),
            **dict(zip(columns[-4:], near.reshape(4, -1)))}
    return pd.DataFrame(out)[columns]


def partial_schema(keep: list[str]) -> str:
    return "lat double, lon double, " + "".join(f"{c} int, " for c in keep) + "year int, weighted double, weight double, near_km double, near_lat double, near_lon double, near double"


def merged(sums: DataFrame, keep: list[str], parts: int) -> DataFrame:
    """``year, lat, lon, *keep, temperature`` from partial sums over ``parts`` groups of samples."""
    ids = ["lat", "lon", *keep, "year"]
    if parts > 1:
        sums = sums.groupBy(*ids).agg(F.sum("weighted").alias("weighted"), F.sum("weight").alias("weight"),
                                      F.min(F.struct("near_km", "near_lat", "near_lon", "near")).alias("n")).select(*ids, "weighted", "weight", "n.*")
    # A target may have no sample of a year in reach of any weight only if there is none at all.
    value = F.when(F.col("near_km") < NEAR_KM, F.col("near")).otherwise(F.try_divide("weighted", "weight"))
    return sums.select("year", "lat", "lon", *keep, value.alias("temperature"))


def _partial_fn(keep: list[str]):
    """Weighted sums of one group of targets over one group of locations."""
    def fit(key, targets: pd.DataFrame, samples: pd.DataFrame) -> pd.DataFrame:
        if targets.empty or samples.empty:
            return partial_rows(targets, keep, np.zeros(0), None)
        places = samples.pivot(index=["lat", "lon"], columns="year", values="temperature").sort_index()
        sums = WeightedSums(targets["lat"].to_numpy(float), targets["lon"].to_numpy(float), places.shape[1])
        sums.add(*(places.index.get_level_values(c).to_numpy(float) for c in ("lat", "lon")), places.to_numpy(float))
        return partial_rows(targets, keep, places.columns.to_numpy(), sums)

    return fit


def idw_every_year(targets: DataFrame, samples: DataFrame, targets_per_group: int = TARGETS_PER_GROUP,
                   locations_per_group: int = LOCATIONS_PER_GROUP, keep: list[str] | None = None) -> DataFrame:
    """``year, lat, lon, *keep, temperature`` for every target (``lat, lon`` and
    whole numbers ``keep``; no repeats) in every year that has ``samples``
    (``year, lat, lon, temperature``).  Distances do not depend on the year, so
    each is computed once and its weight serves all years.  Locations beyond
    ``locations_per_group`` are summed in parts."""
    keep = list(keep or [])
    chunks = max(1, math.ceil(targets.count() / targets_per_group))
    parts = max(1, math.ceil(samples.select("lat", "lon").distinct().count() / locations_per_group))
    groups = targets.select(
        F.col("lat").cast("double").alias("lat"), F.col("lon").cast("double").alias("lon"), *[F.col(c).cast("int").alias(c) for c in keep],
        F.pmod(F.xxhash64("lat", "lon"), F.lit(chunks)).cast("int").alias("chunk"), F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    s = samples.select(
        F.col("year").cast("int").alias("year"), F.col("lat").cast("double").alias("lat"), F.col("lon").cast("double").alias("lon"),
        F.col("temperature").cast("double").alias("temperature"), F.pmod(F.xxhash64("lat", "lon"), F.lit(parts)).cast("int").alias("part"),
        F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))).alias("chunk"))
    sums = groups.groupBy("chunk", "part").cogroup(s.groupBy("chunk", "part")).applyInPandas(_partial_fn(keep), partial_schema(keep))
    return merged(sums, keep, parts)
