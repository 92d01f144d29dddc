"""Floating k-means over weighted points.

Points that coincide (equal colours, say) are first collapsed into one row
with a weight, by a partial aggregation.  A round assigns every weighted
point to the nearest centre (least squared distance, ties to the lowest
index) and moves each non-empty centre to the weighted mean of its members;
an empty centre stays.  Rounds stop after the first one in which every
centre moved by a squared distance of at most ``eta``, or after
``max_rounds``; the centres of that last round are returned.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ETA = 0.01
MAX_ROUNDS = 100


def nearest_index(centres: list[tuple[float, ...]], dims: list[Column]) -> Column:
    """``struct(d, cluster)`` of the nearest centre (squared distance)."""
    cands = []
    for i, c in enumerate(centres):
        d = None
        for col, v in zip(dims, c):
            term = (col - F.lit(float(v))) * (col - F.lit(float(v)))
            d = term if d is None else d + term
        cands.append(F.struct(d.alias("d"), F.lit(i).alias("cluster")))
    return cands[0] if len(cands) == 1 else F.least(*cands)


def assign(points: DataFrame, centres, dims: list[str]) -> DataFrame:
    pick = nearest_index(centres, [F.col(d) for d in dims])
    return points.withColumn("__n", pick).withColumn("cluster", F.col("__n.cluster")).withColumn(
        "d2", F.col("__n.d")).drop("__n")


def update(points: DataFrame, centres, dims: list[str], weight: str = "w"):
    """One round: new centres and cluster weights."""
    sums = assign(points, centres, dims).groupBy("cluster").agg(
        F.sum(weight).alias("__w"), *[F.sum(F.col(weight) * F.col(d)).alias(f"__s{i}") for i, d in enumerate(dims)]
    ).collect()
    got = {int(r.cluster): r for r in sums}
    moved = []
    for i, c in enumerate(centres):
        r = got.get(i)
        moved.append(tuple(r[f"__s{j}"] / r["__w"] for j in range(len(dims))) if r and r["__w"] else tuple(c))
    return moved


def fit(points: DataFrame, centres, dims: list[str], weight: str = "w", eta: float = ETA,
        max_rounds: int = MAX_ROUNDS):
    """Run rounds from ``centres``; returns (centres, rounds)."""
    centres = [tuple(float(v) for v in c) for c in centres]
    if not centres:
        return centres, 0
    rounds = 0
    while True:
        rounds += 1
        moved = update(points, centres, dims, weight)
        shifts = [sum((a - b) ** 2 for a, b in zip(p, q)) for p, q in zip(centres, moved)]
        centres = moved
        if all(s <= eta for s in shifts) or rounds >= max_rounds:
            return centres, rounds


def nearest_local(xyz: np.ndarray, centres: np.ndarray, block: int = 1 << 16) -> tuple[np.ndarray, np.ndarray]:
    """Index of and squared distance to the nearest centre of each point, in
    blocks, so that memory doesn't grow with points times centres."""
    index, d2 = np.empty(len(xyz), dtype=np.int64), np.empty(len(xyz))
    for at in range(0, len(xyz), block):
        d = ((xyz[at:at + block, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
        index[at:at + block], d2[at:at + block] = np.argmin(d, axis=1), d.min(axis=1)
    return index, d2


def means_local(xyz: np.ndarray, w: np.ndarray, index: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Weighted mean of the points at each centre; an empty one stays."""
    total = np.bincount(index, weights=w, minlength=len(centres))
    moved = centres.copy()
    for j in range(xyz.shape[1]):
        s = np.bincount(index, weights=w * xyz[:, j], minlength=len(centres))
        moved[:, j] = np.where(total > 0, s / np.where(total > 0, total, 1), centres[:, j])
    return moved


def fit_local(xyz: np.ndarray, w: np.ndarray, centres: np.ndarray, eta: float = ETA,
              max_rounds: int = MAX_ROUNDS) -> tuple[np.ndarray, int]:
    """The same rounds on one group's weighted points held in memory."""
    centres = centres.astype(float)
    for rounds in range(1, max_rounds + 1):
        moved = means_local(xyz, w, nearest_local(xyz, centres)[0], centres)
        shift = ((moved - centres) ** 2).sum(axis=1)
        centres = moved
        if np.all(shift <= eta):
            break
    return centres, rounds


def fit_to_snr(xyz: np.ndarray, w: np.ndarray, centres: np.ndarray, least_snr: float,
               max_rounds: int = MAX_ROUNDS) -> tuple[np.ndarray, int, float | None]:
    """Rounds until the length of all points is ``least_snr`` times their
    distance to the nearest centre, that distance is 0, or no centre moves.
    Returns centres, rounds and the ratio reached (``None`` for distance 0)."""
    centres = centres.astype(float)
    length = w @ np.sqrt((xyz ** 2).sum(axis=1))
    index, _ = nearest_local(xyz, centres)
    for rounds in range(1, max_rounds + 1):
        moved = means_local(xyz, w, index, centres)
        still = np.array_equal(moved, centres)
        centres = moved
        index, d2 = nearest_local(xyz, centres)
        noise = w @ np.sqrt(d2)
        snr = float(length / noise) if noise else None
        if still or snr is None or snr >= least_snr:
            break
    return centres, rounds, snr
