"""Station readings to located temperatures, yearly averages, interpolated
grids, normals, deviations and world images.  Map tiles are in ``tiles``.

Scale notes:
* Stations are a reference table; they are broadcast only after their row
  count is checked, otherwise the null-safe join shuffles and adaptive
  execution splits the station that holds a tenth of all readings.
* Averages are partial aggregations; per-year top-k keeps k rows per year
  per task before the shuffle.
* Series positions are exact and range-partitioned, and running maxima are
  computed per fixed-size segment plus a carry, so one very long station
  series runs on many tasks.
* Interpolation never emits (target, sample) pairs as rows; see
  ``operators.interpolate``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.geo import colour_ramp, to_celsius
from ..operators.distant import approximate_every_year
from ..operators.interpolate import idw_every_year
from ..operators.joins import join_small
from ..operators.png import write_png_per_group
from ..operators.positions import with_positions
from ..session import checkpoint_dir, run_folder
from ..sources import readings as R
from ..sources.tables import read_table, write_parquet

# Temperature colour scale of the world image: (degrees Celsius, (r, g, b)).
TEMPERATURE_SCALE = [
    (60.0, (255, 255, 255)), (32.0, (255, 0, 0)), (12.0, (255, 255, 0)), (0.0, (0, 255, 255)),
    (-15.0, (0, 0, 255)), (-27.0, (255, 0, 255)), (-50.0, (33, 0, 107)), (-60.0, (0, 0, 0)),
]
# Colour scale of deviation maps: (degrees Celsius, (r, g, b)).
DEVIATION_SCALE = [
    (7.0, (0, 0, 0)), (4.0, (255, 0, 0)), (2.0, (255, 255, 0)), (0.0, (255, 255, 255)),
    (-2.0, (0, 255, 255)), (-7.0, (0, 0, 255)),
]
NORMAL_YEARS = (1991, 2010)
RECENT_YEARS = (2011, 2020)


def _readings(spark, tables_dir):
    return read_table(spark, tables_dir, "readings")


def _stations(spark, tables_dir):
    return read_table(spark, tables_dir, "stations")


def load_readings_by_year(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          years: list[int] | None = None, target: str | None = None) -> DataFrame:
    """Store readings partitioned by year, quarantining impossible dates.

    Only the partitions of the loaded years are replaced, so loading a year
    again replaces its rows instead of adding to them.  ``target`` names an
    existing table folder to load into."""
    run = run_folder(spark, "load_readings_by_year", out_dir)
    raw = _readings(spark, tables_dir)
    if years is not None:
        raw = raw.filter(F.col("year").isin(list(years)))
    cols = ["stn", "wban", "year", "month", "day", "temperature"]
    R.impossible_dates(raw).select(*cols).write.mode("append").parquet(os.path.join(run, "quarantine"))
    path = target or os.path.join(run, "readings")
    good = R.dated(raw).select(*cols).hint("rebalance", "year")
    (good.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("year").parquet(path))
    return spark.read.schema(good.schema).parquet(path).select(*cols)


def locate(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """``date, latitude, longitude, temperature`` (Celsius): usable readings
    joined to located stations on the null-safe station key."""
    r = R.usable(readings).select("stn", "wban", "year", "month", "day", "temperature")
    s = R.located_stations(stations).select("stn", "wban", "latitude", "longitude")
    joined = join_small(r, s, R.KEY, null_safe=True)
    return joined.select(
        F.make_date("year", "month", "day").alias("date"), "latitude", "longitude",
        to_celsius(F.col("temperature")).alias("temperature"),
    )


def located_temperatures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return locate(_readings(spark, tables_dir), _stations(spark, tables_dir))


def yearly_averages(located: DataFrame) -> DataFrame:
    return located.groupBy(F.year("date").alias("year"), "latitude", "longitude").agg(
        F.avg("temperature").alias("temperature"), F.count("*").alias("n")
    )


def yearly_location_averages(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mean Celsius temperature per year and location, stored by year."""
    run = run_folder(spark, "yearly_location_averages", out_dir)
    table = yearly_averages(located_temperatures(spark, tables_dir)).hint("rebalance", "year")
    return write_parquet(table, os.path.join(run, "averages"), partition_by=["year"])


def bottom_k_readings(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k coldest usable readings of each year, repeats kept."""
    u = R.usable(_readings(spark, tables_dir))
    order = Window.partitionBy("year").orderBy(
        F.asc("temperature"), F.asc_nulls_first("stn"), F.asc_nulls_first("wban"), F.asc("month"), F.asc("day")
    )
    return u.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "year", F.col("rank").cast("int"), "stn", "wban", "month", "day", "temperature"
    )


def reporting_station_sets(spark: SparkSession, tables_dir: str, year_a: int = 1991,
                           year_b: int = 2020) -> DataFrame:
    """Union, intersection and difference of the station keys reporting in
    two years, from one scan (nulls in a key compare as equal)."""
    u = R.usable(_readings(spark, tables_dir)).filter(F.col("year").isin(year_a, year_b))
    keys = u.groupBy(*R.KEY).agg(F.bool_or(F.col("year") == year_a).alias("a"), F.bool_or(F.col("year") == year_b).alias("b"))
    sets = F.array(F.lit("union"), F.when(F.col("a") & F.col("b"), "intersection"), F.when(~F.col("b"), "difference"))
    return keys.select(F.explode(F.array_compact(sets)).alias("set_name"), *R.KEY)


def distinct_celsius_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole Celsius degrees observed: distinct floor of every usable reading."""
    u = R.usable(_readings(spark, tables_dir))
    return u.select(F.floor(to_celsius(F.col("temperature"))).cast("bigint").alias("degree")).distinct()


def station_year_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station key, its reporting years printed as ``{y1,y2,...}``."""
    u = R.usable(_readings(spark, tables_dir))
    years = u.groupBy(*R.KEY).agg(F.sort_array(F.collect_set("year")).alias("ys"))
    return years.select(
        *R.KEY, F.concat(F.lit("{"), F.array_join("ys", ","), F.lit("}")).alias("years"),
        F.size("ys").cast("int").alias("n_years"),
    )


SEGMENT_SIZE = 10000


def _series(spark, tables_dir) -> DataFrame:
    """Usable readings numbered per station series in date order."""
    u = R.usable(_readings(spark, tables_dir)).select(*R.KEY, "year", "month", "day", "temperature")
    placed = with_positions(u, ["year", "month", "day", "temperature"], group_by=R.KEY)
    slope = F.when(F.col("pos") == 0, F.lit(0.0)).otherwise(F.col("temperature") / F.col("pos"))
    return placed.withColumn("slope", slope)


def segment_maxima(series: DataFrame, size: int) -> DataFrame:
    return series.groupBy(*R.KEY, (F.col("pos") / size).cast("long").alias("segment")).agg(
        F.max("slope").alias("max_slope")
    )


def segment_max_slope(spark: SparkSession, tables_dir: str, size: int = SEGMENT_SIZE) -> DataFrame:
    """Per station series, the maximum slope within each segment of ``size`` positions."""
    return segment_maxima(_series(spark, tables_dir), size)


def running_max_slope(spark: SparkSession, tables_dir: str, size: int = SEGMENT_SIZE) -> DataFrame:
    """Per station series, the running maximum of temperature / position.

    Each segment of ``size`` positions is scanned on its own (a window of at
    most ``size`` rows) and combined with the maximum of all earlier
    segments, so a series of any length spreads over many tasks."""
    series = _series(spark, tables_dir).withColumn("segment", (F.col("pos") / size).cast("long"))
    seg = segment_maxima(series, size)
    before = Window.partitionBy(*R.KEY).orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    carry = seg.select(*R.KEY, "segment", F.max("max_slope").over(before).alias("carry"))
    within = Window.partitionBy(*R.KEY, "segment").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    joined = join_small(series.withColumn("run", F.max("slope").over(within)), carry, R.KEY + ["segment"],
                        null_safe=True)
    return joined.select(
        *R.KEY, "pos",
        F.greatest(F.lit(0.0), F.coalesce("carry", F.lit(0.0)), F.col("run")).alias("running_max"),
    )


# --- interpolation -------------------------------------------------------

def yearly_samples(spark, tables_dir, years: tuple[int, int] | None = None) -> DataFrame:
    """Mean temperature per year and location, as samples to interpolate from."""
    readings = _readings(spark, tables_dir)
    if years is not None:
        readings = readings.filter(F.col("year").between(*years))
    avg = yearly_averages(locate(readings, _stations(spark, tables_dir)))
    samples = avg.select("year", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), "temperature")
    checkpoint_dir(spark)
    return samples.checkpoint()  # read for the years, their number and the interpolation itself


def fill_silent_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """IDW estimates at station sites without a sample in a year that has samples."""
    samples = yearly_samples(spark, tables_dir)
    reported = samples.groupBy("lat", "lon").count()
    sites = R.located_stations(_stations(spark, tables_dir)).select(F.col("latitude").alias("lat"), F.col("longitude").alias("lon")).distinct()
    years = samples.select("year").distinct().count()
    # A site that is silent in some year is estimated for all: its distances are the costly part, and serve every year.
    silent = sites.join(reported, ["lat", "lon"], "left").filter(F.coalesce("count", F.lit(0)) < years).select("lat", "lon")
    estimates = idw_every_year(silent, samples).join(samples.select("year", "lat", "lon"), ["year", "lat", "lon"], "left_anti")
    return estimates.select("year", F.col("lat").alias("latitude"), F.col("lon").alias("longitude"), "temperature")


def grid_cells(spark: SparkSession) -> DataFrame:
    """Integer cells lat -89..90, lon -180..179."""
    return spark.range(180 * 360).select(
        (F.lit(-89) + (F.col("id") / 360).cast("int")).alias("lat"),
        (F.lit(-180) + F.pmod(F.col("id"), F.lit(360))).cast("int").alias("lon"),
    )


def interpolate_grid(spark: SparkSession, tables_dir: str, years: tuple[int, int] | None = None) -> DataFrame:
    """``year, lat, lon, temperature`` for every cell of every year with samples."""
    samples = yearly_samples(spark, tables_dir, years)
    est = idw_every_year(grid_cells(spark), samples)
    return est.select("year", F.col("lat").cast("int"), F.col("lon").cast("int"), "temperature")


def _stored_grid(spark, tables_dir, run, years=None) -> DataFrame:
    grid = interpolate_grid(spark, tables_dir, years).hint("rebalance", "year")
    return write_parquet(grid, os.path.join(run, "grid"), partition_by=["year"])


def temperature_grid(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The one-degree grid for every year with samples, stored by year."""
    return _stored_grid(spark, tables_dir, run_folder(spark, "temperature_grid", out_dir))


def temperature_grid_approx(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The grid of ``temperature_grid`` within 0.1 degrees, with distant samples
    summed in blocks, stored by year."""
    est = approximate_every_year(grid_cells(spark), yearly_samples(spark, tables_dir))
    grid = est.select("year", F.col("lat").cast("int"), F.col("lon").cast("int"), "temperature").hint("rebalance", "year")
    return write_parquet(grid, os.path.join(run_folder(spark, "temperature_grid_approx", out_dir), "grid"), partition_by=["year"])


def normals(grid: DataFrame, first: int, last: int) -> DataFrame:
    return grid.filter(F.col("year").between(first, last)).groupBy("lat", "lon").agg(
        F.avg("temperature").alias("temperature")
    )


def climate_normals(spark: SparkSession, tables_dir: str, first_year: int = NORMAL_YEARS[0],
                    last_year: int = NORMAL_YEARS[1]) -> DataFrame:
    """Per cell, the unweighted mean of the yearly grid values of the period."""
    return normals(interpolate_grid(spark, tables_dir, (first_year, last_year)), first_year, last_year)


def deviations(grid: DataFrame, norm: DataFrame, first: int, last: int) -> DataFrame:
    recent = grid.filter(F.col("year").between(first, last))
    n = norm.withColumnRenamed("temperature", "normal")
    # One normal per cell: at most 180 x 360 rows, whatever the input size.
    return recent.join(F.broadcast(n), ["lat", "lon"]).select(
        "year", "lat", "lon", (F.col("temperature") - F.col("normal")).alias("deviation")
    )


def stored_deviations(spark, tables_dir, run, normal_years, recent_years) -> DataFrame:
    span = (min(normal_years[0], recent_years[0]), max(normal_years[1], recent_years[1]))
    grid = _stored_grid(spark, tables_dir, run, span)
    dev = deviations(grid, normals(grid, *normal_years), *recent_years).hint("rebalance", "year")
    return write_parquet(dev, os.path.join(run, "deviations"), partition_by=["year"])


def temperature_deviations(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           normal_years: tuple[int, int] = NORMAL_YEARS,
                           recent_years: tuple[int, int] = RECENT_YEARS) -> DataFrame:
    """Each recent year's grid minus the normals, stored by year."""
    run = run_folder(spark, "temperature_deviations", out_dir)
    return stored_deviations(spark, tables_dir, run, normal_years, recent_years)


def world_pixels(grid: DataFrame, scale=TEMPERATURE_SCALE, alpha: int = 255) -> DataFrame:
    """Pixel (x, y) of a 360 x 180 image shows cell (90 - y, x - 180)."""
    colour = colour_ramp(F.col("temperature"), scale)
    return grid.select(
        "year", (F.col("lon") + 180).cast("int").alias("x"), (F.lit(90) - F.col("lat")).cast("int").alias("y"),
        colour.alias("c"),
    ).select("year", "x", "y", "c.r", "c.g", "c.b", F.lit(alpha).alias("a"))


def world_temperature_image(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """A 360 x 180 coloured world image per year; one PNG per year."""
    run = run_folder(spark, "world_temperature_image", out_dir)
    grid = _stored_grid(spark, tables_dir, run)
    pixels = write_parquet(world_pixels(grid), os.path.join(run, "pixels"))
    write_png_per_group(pixels, ["year"], "x", "y", 360, 180, os.path.join(run, "images")).collect()
    return pixels


# Reference SQL (DuckDB) over the raw ``readings`` and ``stations`` tables.
_DATED = ("month BETWEEN 1 AND 12 AND day BETWEEN 1 AND "
          "day(last_day(make_date(year, CASE WHEN month BETWEEN 1 AND 12 THEN month ELSE 1 END, 1)))")
USABLE_READINGS_SQL = f"""
SELECT * FROM readings WHERE {_DATED} AND temperature IS NOT NULL AND temperature <> 9999.9
"""
LOAD_READINGS_BY_YEAR_SQL = f"SELECT stn, wban, year, month, day, temperature FROM readings WHERE {_DATED}"
LOCATED_TEMPERATURES_SQL = f"""
SELECT make_date(r.year, r.month, r.day) AS date, s.latitude, s.longitude, (r.temperature - 32) * 5 / 9 AS temperature
FROM ({USABLE_READINGS_SQL}) r
JOIN (SELECT * FROM stations WHERE latitude IS NOT NULL AND longitude IS NOT NULL) s
  ON r.stn IS NOT DISTINCT FROM s.stn AND r.wban IS NOT DISTINCT FROM s.wban
"""
YEARLY_LOCATION_AVERAGES_SQL = f"""
SELECT CAST(year(date) AS INTEGER) AS year, latitude, longitude, avg(temperature) AS temperature, count(*) AS n
FROM ({LOCATED_TEMPERATURES_SQL}) l GROUP BY 1, 2, 3
"""
BOTTOM_K_READINGS_SQL = f"""
SELECT year, CAST(rank AS INTEGER) AS rank, stn, wban, month, day, temperature FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY temperature, stn NULLS FIRST, wban NULLS FIRST,
                                month, day) AS rank
  FROM ({USABLE_READINGS_SQL}) u) t WHERE rank <= 10
"""
REPORTING_STATION_SETS_SQL = f"""
WITH u AS ({USABLE_READINGS_SQL}),
a AS (SELECT DISTINCT stn, wban FROM u WHERE year = 1991),
b AS (SELECT DISTINCT stn, wban FROM u WHERE year = 2020)
SELECT 'union' AS set_name, * FROM (SELECT * FROM a UNION SELECT * FROM b)
UNION ALL SELECT 'intersection', * FROM (SELECT * FROM a INTERSECT SELECT * FROM b)
UNION ALL SELECT 'difference', * FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
"""
DISTINCT_CELSIUS_DEGREES_SQL = f"""
SELECT DISTINCT CAST(floor((temperature - 32) * 5 / 9) AS BIGINT) AS degree FROM ({USABLE_READINGS_SQL}) u
"""
STATION_YEAR_LISTS_SQL = f"""
SELECT stn, wban, '{{' || string_agg(CAST(year AS VARCHAR), ',' ORDER BY year) || '}}' AS years,
       CAST(count(*) AS INTEGER) AS n_years
FROM (SELECT DISTINCT stn, wban, year FROM ({USABLE_READINGS_SQL}) u) d GROUP BY stn, wban
"""
_SERIES_SQL = f"""
SELECT stn, wban, temperature,
       row_number() OVER (PARTITION BY stn, wban ORDER BY year, month, day, temperature) - 1 AS pos
FROM ({USABLE_READINGS_SQL}) u
"""
SEGMENT_MAX_SLOPE_SQL = f"""
SELECT stn, wban, CAST(pos // 10000 AS BIGINT) AS segment,
       max(CASE WHEN pos = 0 THEN 0.0 ELSE temperature / pos END) AS max_slope
FROM ({_SERIES_SQL}) s GROUP BY 1, 2, 3
"""
RUNNING_MAX_SLOPE_SQL = f"""
SELECT stn, wban, CAST(pos AS BIGINT) AS pos,
       greatest(0.0, max(CASE WHEN pos = 0 THEN 0.0 ELSE temperature / pos END)
                OVER (PARTITION BY stn, wban ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
       AS running_max
FROM ({_SERIES_SQL}) s
"""
