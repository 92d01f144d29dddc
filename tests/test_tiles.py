import math
import os

import numpy as np

from tessera.operators.interpolate import WeightedSums
from tessera.operators.tilesums import TileSums
from tessera.plans import climate as C
from tessera.plans import tiles as T


def _corner(z, x, y):
    n = 2.0 ** z
    return math.degrees(math.atan(math.sinh(math.pi * (1 - 2 * y / n)))), x * 360.0 / n - 180


def _ramp(v, stops):
    stops = sorted(stops)
    if v <= stops[0][0]:
        return stops[0][1]
    if v >= stops[-1][0]:
        return stops[-1][1]
    for (v0, c0), (v1, c1) in zip(stops, stops[1:]):
        if v <= v1:
            t = (v - v0) / (v1 - v0)
            return tuple(math.floor(a + (b - a) * t + 0.5) for a, b in zip(c0, c1))


def _idw(lat, lon, samples):
    ds = []
    for s_lat, s_lon, val in sorted(samples):
        a, b = math.radians(lat), math.radians(s_lat)
        c = math.sin(a) * math.sin(b) + math.cos(a) * math.cos(b) * math.cos(math.radians(lon - s_lon))
        ds.append((6371.0 * math.acos(max(-1.0, min(1.0, c))), val))
    near = min(ds, key=lambda d: d[0])
    if near[0] < 1.0:
        return near[1]
    return sum(v / d ** 3 for d, v in ds) / sum(1 / d ** 3 for d, v in ds)


def _close(a, b):
    """Channels equal up to one step: evaluation order can move a value
    sitting exactly on a rounding boundary."""
    return len(a) == len(b) and all(abs(x - y) <= 1 for x, y in zip(a, b))


def test_sample_tiles_brute_force(spark, scratch):
    # Made-up station samples for two years.
    samples = [(2001, 10.0, 20.0, 15.0), (2001, -40.0, -70.0, -5.0), (2001, 60.0, 100.0, 2.0), (2002, 0.0, 0.0, 30.0)]
    df = spark.createDataFrame(samples, "year int, lat double, lon double, temperature double")
    got = {tuple(r[:6]): tuple(r[6:]) for r in T.sample_tiles(df, f"{scratch}/sample-tiles", zooms=(0, 1)).toPandas().to_numpy().tolist()}
    assert len(got) == 2 * (1 + 4) * 256 * 256
    assert os.path.exists(f"{scratch}/sample-tiles/year=2002/zoom=1/tile_x=1/tile_y=0/image.png")
    by_year = {y: [(a, b, v) for yy, a, b, v in samples if yy == y] for y in (2001, 2002)}
    for key in [(2001, 0, 0, 0, 0, 0), (2001, 0, 0, 0, 17, 200), (2001, 1, 1, 0, 255, 3), (2002, 1, 0, 1, 128, 64),
                (2001, 1, 0, 1, 0, 0), (2002, 0, 0, 0, 255, 255)]:
        y, z, x, ty, px, py = key
        lat, lon = _corner(z + 8, 256 * x + px, 256 * ty + py)
        want = (*_ramp(_idw(lat, lon, by_year[y]), C.TEMPERATURE_SCALE), 127)
        assert _close(got[key], want), (key, got[key], want)


def test_grid_tiles_bilinear(spark, scratch):
    # A made-up deviation grid: value = lat / 10 + lon / 100 on every cell of one year.
    cells = spark.range(180 * 360).selectExpr("2015 AS year", "CAST(-89 + id DIV 360 AS INT) AS lat",
                                              "CAST(-180 + id % 360 AS INT) AS lon")
    grid = cells.selectExpr("year", "lat", "lon", "lat / 10.0 + lon / 100.0 AS deviation")
    got = {tuple(r[1:6]): tuple(r[6:9])
           for r in T.grid_tiles(grid, "deviation", f"{scratch}/grid-tiles", zooms=(0, 1)).toPandas().to_numpy().tolist()}
    assert len(got) == 5 * 256 * 256

    def cell(la, lo):
        la = max(-89, min(90, la))
        lo = (lo + 180) % 360 - 180
        return la / 10.0 + lo / 100.0

    for key in [(0, 0, 0, 0, 0), (0, 0, 0, 255, 128), (1, 1, 1, 13, 250), (1, 0, 0, 100, 100), (0, 0, 0, 128, 255)]:
        z, x, y, px, py = key
        lat, lon = _corner(z + 8, 256 * x + px, 256 * y + py)
        u, v = lon - math.floor(lon), math.ceil(lat) - lat
        a, b = cell(math.ceil(lat), math.floor(lon)), cell(math.ceil(lat), math.floor(lon) + 1)
        c, d = cell(math.floor(lat), math.floor(lon)), cell(math.floor(lat), math.floor(lon) + 1)
        val = (1 - u) * (1 - v) * a + u * (1 - v) * b + (1 - u) * v * c + u * v * d
        assert _close(got[key], _ramp(val, C.DEVIATION_SCALE)), key


def test_distant_samples_are_not_added_at_every_pixel(monkeypatch):
    rng = np.random.default_rng(4)
    lat, lon = np.degrees(np.arcsin(rng.uniform(-1, 1, 600))), rng.uniform(-180, 180, 600)
    lat[:2], values = (90, -90), rng.uniform(-40, 40, (600, 2))
    values[rng.random(600) < 0.5, 1] = np.nan
    at = np.arange(256)
    rows, columns = np.degrees(np.arctan(np.sinh(np.pi * (1 - (256 + at) / 1024)))), (512 + at) / 2048 * 360 - 180
    lat[2], lon[2] = rows[70], columns[130]  # on a pixel
    plain = WeightedSums(np.repeat(rows, 256), np.tile(columns, 256), 2)
    plain.add(lat, lon, values)
    pairs = []
    monkeypatch.setattr(WeightedSums, "add", lambda self, *a, add=WeightedSums.add: (pairs.append(len(self.units) * len(a[0])), add(self, *a)))
    sums = TileSums(rows, columns, 2)
    for part in (slice(0, 250), slice(250, 600)):
        sums.add(lat[part], lon[part], values[part])
    assert np.allclose(sums.values().reshape(-1, 2), plain.values(), rtol=0, atol=1e-9)
    assert sum(pairs) < 0.25 * 256 * 256 * 600


def test_samples_near_a_tile_are_distant_from_most_of_its_blocks(monkeypatch):
    rng = np.random.default_rng(5)
    lat, lon, values = rng.uniform(41, 66, 500), rng.uniform(0, 45, 500), rng.uniform(-40, 40, (500, 1))  # made-up samples, all within the tile
    rows, columns = zip(*(_corner(11, 1024 + i, 512 + i) for i in range(256)))
    plain = WeightedSums(np.repeat(rows, 256), np.tile(columns, 256), 1)
    plain.add(lat, lon, values)
    pairs = []
    monkeypatch.setattr(WeightedSums, "add", lambda self, *a, add=WeightedSums.add: (pairs.append(len(self.units) * len(a[0])), add(self, *a)))
    sums = TileSums(rows, columns, 1)
    sums.add(lat[:0], lon[:0], values[:0])
    sums.add(lat, lon, values)
    assert np.allclose(sums.values().reshape(-1, 1), plain.values(), rtol=0, atol=1e-9)
    assert sum(pairs) < 0.4 * 256 * 256 * 500
