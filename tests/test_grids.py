"""Interpolated grids against plain sums, and the images drawn from them."""

import math
import os
import struct
import zlib

import numpy as np
import pytest

from tessera.operators import distant
from tessera.operators.interpolate import idw_every_year
from tessera.operators.png import write_png_per_group
from tessera.plans import climate as C


def kilometres(a, b):
    (la, lo), (lb, lp) = (tuple(map(math.radians, p)) for p in (a, b))
    return 6371.0 * math.acos(max(-1.0, min(1.0, math.sin(la) * math.sin(lb) + math.cos(la) * math.cos(lb) * math.cos(lo - lp))))


def plain(target, samples):
    near = sorted((kilometres(target, s[:2]), s) for s in samples)
    if near[0][0] < 1:
        return near[0][1][2]
    weights = [1 / d ** 3 for d, _ in near]
    return sum(w * s[2] for w, (_, s) in zip(weights, near)) / sum(weights)


@pytest.mark.parametrize("per_group", [50_000, 3])
def test_every_year_matches_plain_sums(spark, per_group):
    rng = np.random.default_rng(2)
    places = [(float(a), float(b)) for a, b in zip(rng.integers(-80, 80, 12), rng.integers(-170, 170, 12))] + [(10.0, 10.0), (10.001, 10.0)]
    samples = [(y, *p, float(rng.normal())) for y in (1999, 2000, 2003) for p in places if rng.random() < 0.7 or p == (10.001, 10.0)]
    targets = [(float(a), float(b)) for a in range(-60, 61, 30) for b in range(-150, 151, 75)] + [(10.0, 10.0)]
    found = idw_every_year(spark.createDataFrame(targets, "lat double, lon double"),
                           spark.createDataFrame(samples, "year int, lat double, lon double, temperature double"),
                           targets_per_group=7, locations_per_group=per_group).collect()
    assert len(found) == 3 * len(targets)
    for r in found:
        assert r.temperature == pytest.approx(plain((r.lat, r.lon), [s[1:] for s in samples if s[0] == r.year]), abs=1e-6)


@pytest.mark.parametrize("per_group", [50_000, 900])
def test_distant_samples_summed_in_blocks_keep_the_bound(spark, per_group):
    rng = np.random.default_rng(4)
    crowds = [(50, 8), (-88, 0), (2, 179), (-40, -100)]  # over a pole and the date line too
    places = {(round(min(90.0, max(-90.0, a + rng.normal() * 6)), 3), round(float(b + rng.normal() * 6 + 180) % 360 - 180, 3)) for a, b in crowds for _ in range(500)}
    places |= {(90.0, 180.0), (0.0, 0.0), (-90.0, -180.0)}
    samples = [(y, *p, float(rng.uniform(-50, 50))) for y in (2001, 2002) for p in sorted(places) if y == 2001 or rng.random() < 0.3 or p == (0.0, 0.0)]
    samples = spark.createDataFrame(samples, "year int, lat double, lon double, temperature double")
    targets = spark.createDataFrame([(float(a), float(b)) for a in range(-90, 91, 6) for b in range(-180, 180, 9)], "lat double, lon double")
    exact = {(r.year, r.lat, r.lon): r.temperature for r in idw_every_year(targets, samples).collect()}
    found = {(r.year, r.lat, r.lon): r.temperature for r in distant.approximate_every_year(targets, samples, per_group).collect()}
    assert found.keys() == exact.keys() and found[2002, 0.0, 0.0] == exact[2002, 0.0, 0.0]
    assert 0 < max(abs(found[k] - exact[k]) for k in exact) < 0.04
    assert distant.approximate_every_year(targets, samples.limit(0)).count() == 0


def test_blocks_cover_the_globe_once_for_every_tile():
    taken = distant.visited()
    sizes = np.array([*distant.LEVELS, distant.LEVELS[-1]])
    assert ((sizes[taken["level"]] ** 2).astype(int)).sum() == 72 * 180 * 360
    assert not taken.duplicated().any()


def test_grid_normals_and_deviations_agree(spark, sf_small):
    grid = {(r.year, r.lat, r.lon): r.temperature for r in C.temperature_grid(spark, sf_small).collect()}
    years = sorted({k[0] for k in grid})
    assert len(grid) == len(years) * 180 * 360
    samples = [tuple(r) for r in C.yearly_samples(spark, sf_small).filter(f"year = {years[0]}").select("lat", "lon", "temperature").collect()]
    for lat, lon in [(0, 0), (90, -180), (-89, 179), (45, 7)]:
        assert grid[years[0], lat, lon] == pytest.approx(plain((lat, lon), samples), abs=1e-6)
    normal = {(r.lat, r.lon): r.temperature for r in C.climate_normals(spark, sf_small).collect()}
    first, last = C.NORMAL_YEARS
    cell = (12, 34)
    assert normal[cell] == pytest.approx(np.mean([grid[y, *cell] for y in years if first <= y <= last]))
    some = C.temperature_deviations(spark, sf_small).filter("lat = 12 AND lon = 34").collect()
    assert some and all(r.deviation == pytest.approx(grid[r.year, *cell] - normal[cell]) for r in some)


@pytest.mark.parametrize("scheme", ["", "file:", "file://"])
def test_png_files_hold_the_pixels(spark, scratch, scheme):
    rows = [(7, x, y, 10 * x, 20 * y, 5, 255) for x in range(4) for y in range(3)]
    pixels = spark.createDataFrame(rows, "image int, x int, y int, r int, g int, b int, a int")
    folder = f"{scheme}{scratch}/png-{len(scheme)}"
    written = write_png_per_group(pixels, ["image"], "x", "y", 4, 3, folder).collect()
    with open(os.path.join(scratch, f"png-{len(scheme)}", "image=7", "image.png"), "rb") as file:
        data = file.read()
    assert [w.bytes for w in written] == [len(data)] and struct.unpack(">II", data[16:24]) == (4, 3)
    at = data.index(b"IDAT")
    lines = np.frombuffer(zlib.decompress(data[at + 4: at + 4 + struct.unpack(">I", data[at - 4: at])[0]]), dtype=np.uint8).reshape(3, 17)[:, 1:]
    assert all(tuple(lines[y, 4 * x: 4 * x + 4]) == (r, g, b, a) for _, x, y, r, g, b, a in rows)
