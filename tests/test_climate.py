import glob
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.functions.geo import colour_ramp, is_calendar_date, tile_corner
from tessera.operators.interpolate import idw_every_year
from tessera.plans import climate

from .oracle import assert_same_rows, duck_rows

CASES = [
    (climate.load_readings_by_year, climate.LOAD_READINGS_BY_YEAR_SQL),
    (climate.located_temperatures, climate.LOCATED_TEMPERATURES_SQL),
    (climate.yearly_location_averages, climate.YEARLY_LOCATION_AVERAGES_SQL),
    (climate.bottom_k_readings, climate.BOTTOM_K_READINGS_SQL),
    (climate.reporting_station_sets, climate.REPORTING_STATION_SETS_SQL),
    (climate.distinct_celsius_degrees, climate.DISTINCT_CELSIUS_DEGREES_SQL),
    (climate.station_year_lists, climate.STATION_YEAR_LISTS_SQL),
    (climate.segment_max_slope, climate.SEGMENT_MAX_SLOPE_SQL),
    (climate.running_max_slope, climate.RUNNING_MAX_SLOPE_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_tables(spark, odd_dir, fn, sql):
    assert_same_rows(fn(spark, odd_dir), odd_dir, sql)


def test_running_max_with_tiny_segments(spark, odd_dir):
    from tessera.plans.climate import running_max_slope
    small = running_max_slope(spark, odd_dir, size=7)
    assert_same_rows(small, odd_dir, climate.RUNNING_MAX_SLOPE_SQL)


def test_reload_replaces_year(spark, odd_dir, scratch):
    import os
    target = os.path.join(scratch, "readings-reload")
    once = climate.load_readings_by_year(spark, odd_dir, target=target).count()
    climate.load_readings_by_year(spark, odd_dir, years=[1991], target=target)
    assert climate.load_readings_by_year(spark, odd_dir, years=[1991], target=target).count() == once


def test_dates_and_celsius(spark):
    df = spark.createDataFrame([(2020, 2, 29), (2019, 2, 29), (2021, 4, 31), (2021, 13, 1), (2021, 12, 31)],
                               "y int, m int, d int")
    got = [r[0] for r in df.select(is_calendar_date(F.col("y"), F.col("m"), F.col("d"))).collect()]
    assert got == [True, False, False, False, True]


def test_null_safe_station_join(spark):
    st = spark.createDataFrame([("007", None, 1.0, 2.0)], "stn string, wban string, latitude double, longitude double")
    rd = spark.createDataFrame([("007", None, 2000, 1, 1, 50.0), ("007", None, 2000, 1, 2, 9999.9),
                                ("007", "1", 2000, 1, 3, 50.0)],
                               "stn string, wban string, year int, month int, day int, temperature double")
    got = climate.locate(rd, st).collect()
    assert len(got) == 1 and got[0].temperature == 10.0


def test_idw_hand_case(spark):
    samples = spark.createDataFrame([(2000, 0.0, -1.0, 10.0), (2000, 0.0, 2.0, 20.0)],
                                    "year int, lat double, lon double, temperature double")
    targets = spark.createDataFrame([(0.0, 0.0), (0.0, 2.0)], "lat double, lon double")
    got = {(r.year, r.lat, r.lon): r.temperature for r in idw_every_year(targets, samples, targets_per_group=1).collect()}
    assert set(got) == {(2000, 0.0, 0.0), (2000, 0.0, 2.0)}
    assert abs(got[2000, 0.0, 0.0] - 100 / 9) < 1e-9 and got[2000, 0.0, 2.0] == 20.0


@pytest.mark.parametrize("per_group", [50_000, 1])
def test_equally_near_samples(spark, per_group):
    # Of equally near ones the first by latitude, then longitude counts, whatever part of the samples it is in.
    samples = [(2000, -0.004, 0.0, 30.0), (2000, 0.004, 0.0, 10.0), (2000, 50.0, 0.004, 1.0), (2000, 50.0, -0.004, 2.0), (2000, 70.0, 9.0, 5.0)]
    targets = spark.createDataFrame([(0.0, 0.0), (50.0, 0.0)], "lat double, lon double")
    got = idw_every_year(targets, spark.createDataFrame(samples, "year int, lat double, lon double, temperature double"), locations_per_group=per_group)
    assert {(r.lat, r.temperature) for r in got.collect()} == {(0.0, 30.0), (50.0, 2.0)}


def colour_at(celsius):
    """The world image's colour between 12 and 32 degrees, and at 0."""
    return (0, 255, 255, 255) if celsius == 0 else (255, round(255 * (32 - celsius) / 20), 0, 255)


def _brute(tlat, tlon, samples):
    best, num, den = None, 0.0, 0.0
    for la, lo, v in sorted(samples):
        f1, f2 = math.radians(tlat), math.radians(la)
        c = math.sin(f1) * math.sin(f2) + math.cos(f1) * math.cos(f2) * math.cos(math.radians(tlon - lo))
        d = 6371 * math.acos(max(-1.0, min(1.0, c)))
        if d < 1 and (best is None or d < best[0]):
            best = (d, v)
        if d > 0:
            num, den = num + v / d ** 3, den + 1 / d ** 3
    return best[1] if best else num / den


def test_fill_silent_stations_brute_force(spark, odd_dir):
    got = climate.fill_silent_stations(spark, odd_dir).collect()
    _, avgs = duck_rows(odd_dir, climate.YEARLY_LOCATION_AVERAGES_SQL)
    by_year = {}
    for y, la, lo, t, n in avgs:
        by_year.setdefault(y, []).append((la, lo, t))
    assert got
    for r in got[:200]:
        assert (r.latitude, r.longitude) not in {(a, b) for a, b, _ in by_year[r.year]}
        assert abs(r.temperature - _brute(r.latitude, r.longitude, by_year[r.year])) < 1e-6


def test_colour_ramp_and_tiles(spark):
    df = spark.createDataFrame([(5.0,), (-1.0,), (11.0,), (0.0,)], "v double")
    c = df.select(colour_ramp(F.col("v"), [(10.0, (255, 0, 1)), (0.0, (0, 0, 0))]).alias("c")).collect()
    assert [tuple(r.c) for r in c] == [(128, 0, 1), (0, 0, 0), (255, 0, 1), (0, 0, 0)]
    lat, lon = tile_corner(F.lit(1), F.lit(1), F.lit(1))
    r = spark.range(1).select(lat.alias("lat"), lon.alias("lon")).collect()[0]
    assert abs(r.lat) < 1e-9 and abs(r.lon) < 1e-9
