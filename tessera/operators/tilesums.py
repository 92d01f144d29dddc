"""Inverse-distance sums at the pixels of a Web Mercator map tile.

Away from a sample, and from the point opposite it on the globe, its weight is a
smooth function of the pixel.  So a block of pixels adds up distant samples at
``NODES`` x ``NODES`` points only, and polynomials through these give the sums at
all its pixels, as exactly as doubles hold them.  Samples nearby, or near the
opposite point, are left to the quarters of the block, for most of which they are
distant again.  Only the smallest blocks add them at every pixel.
"""

from __future__ import annotations

import numpy as np

from .distant import nodes, shares
from .interpolate import WeightedSums

LEAST = 32  # pixels a side of the smallest blocks
AT_ONCE = 128  # samples
NODES = 20
# A polynomial through n points converges like r^-n, where an ellipse around the
# block of half axes (r + 1/r) / 2 and (r - 1/r) / 2 half sides is free of singular points.
APART = 3.0  # least long half axis


def _mercator(lat: np.ndarray) -> np.ndarray:
    return np.arcsinh(np.tan(np.radians(np.clip(lat, -89.999, 89.999))))


def _add(sums: WeightedSums, lat: np.ndarray, lon: np.ndarray, values: np.ndarray) -> None:
    """Add samples a few at a time, so that their distances stay in the processor's cache."""
    for i in range(0, len(lat), AT_ONCE):
        sums.add(lat[i:i + AT_ONCE], lon[i:i + AT_ONCE], values[i:i + AT_ONCE])


def _half_axis(along: np.ndarray, across: np.ndarray) -> np.ndarray:
    """Long half axis of the ellipse with foci -1 and 1 through a point."""
    return (np.hypot(along - 1, across) + np.hypot(along + 1, across)) / 2


class _Block:
    """Pixels at all pairs of ``lat`` and ``lon``, evenly spaced on the map."""

    def __init__(self, lat: np.ndarray, lon: np.ndarray, years: int) -> None:
        self.y, self.x = _mercator(lat), np.radians(lon)
        self.centre, self.half = zip(*(((v[0] + v[-1]) / 2, abs(v[-1] - v[0]) / 2) for v in (self.y, self.x)))
        self.at_y, self.at_x = (c + h * nodes(NODES) for c, h in zip(self.centre, self.half))
        self.nodes = WeightedSums(np.repeat(np.degrees(np.arctan(np.sinh(self.at_y))), NODES), np.tile(np.degrees(self.at_x), NODES), years)
        self.quarters = []
        if min(len(lat), len(lon)) > LEAST:
            self.quarters = [[_Block(a, b, years) for b in np.array_split(lon, 2)] for a in np.array_split(lat, 2)]
        else:
            self.pixels = WeightedSums(np.repeat(lat, len(lon)), np.tile(lon, len(lat)), years)

    def distant(self, lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
        """Which samples are smooth enough over the block."""
        # The map itself is singular a quarter turn off the real latitudes.
        out = np.full(len(lat), _half_axis(0.0, np.pi / 2 / self.half[0]) >= APART)
        y, x = _mercator(lat), np.radians(lon)
        for there_y, there_x in ((y, x), (-y, x + np.pi)):  # the sample and the point opposite
            gap = np.abs(there_y - self.centre[0]), np.abs((there_x - self.centre[1] + np.pi) % (2 * np.pi) - np.pi)
            for a, b in ((0, 1), (1, 0)):
                out &= _half_axis(gap[a] / self.half[a], np.maximum(gap[b] - self.half[b], 0) / self.half[a]) >= APART
        return out

    def add(self, lat: np.ndarray, lon: np.ndarray, values: np.ndarray) -> None:
        distant = self.distant(lat, lon)
        _add(self.nodes, lat[distant], lon[distant], values[distant])
        near = lat[~distant], lon[~distant], values[~distant]
        if not self.quarters:
            _add(self.pixels, *near)
        for row in self.quarters:
            for quarter in row:
                quarter.add(*near)

    def _spread(self, to: WeightedSums, y: np.ndarray, x: np.ndarray) -> None:
        """Add the sums of distant samples to those at all pairs of ``y`` and ``x``."""
        by_y, by_x = (shares((v - c) / h, NODES) for v, c, h in zip((y, x), self.centre, self.half))
        for name in ("weighted", "weight"):
            at_nodes = getattr(self.nodes, name).reshape(NODES, NODES, -1)
            # A year without distant samples has sums of exactly 0.
            getattr(to, name)[:] += np.einsum("ya,abk,xb->yxk", by_y, at_nodes, by_x, optimize=True).reshape(-1, at_nodes.shape[2])

    def values(self) -> np.ndarray:
        """Temperatures, once all samples are added."""
        if not self.quarters:
            self._spread(self.pixels, self.y, self.x)
            return self.pixels.values().reshape(len(self.y), len(self.x), -1)
        for row in self.quarters:
            for quarter in row:
                self._spread(quarter.nodes, quarter.at_y, quarter.at_x)
        return np.concatenate([np.concatenate([quarter.values() for quarter in row], axis=1) for row in self.quarters])


class TileSums:
    """Inverse-distance sums at all pairs of a tile's latitudes and longitudes,
    from samples that may come in any number of parts."""

    def __init__(self, lat: np.ndarray, lon: np.ndarray, years: int) -> None:
        self.block = _Block(np.asarray(lat), np.asarray(lon), years)

    def add(self, lat: np.ndarray, lon: np.ndarray, values: np.ndarray) -> None:
        """``values`` has a row per location and a column per year, NaN where there is no sample."""
        self.block.add(lat, lon, values)

    def values(self) -> np.ndarray:
        """Temperatures by latitude, longitude and year."""
        return self.block.values()
