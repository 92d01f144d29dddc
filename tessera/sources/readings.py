"""Weather stations and daily readings.

A station key is the pair (stn, wban); either part may be null and a null
matches only a null.  Readings carry year, month and day separately and
use 9999.9 for a missing temperature.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.geo import MISSING_TEMPERATURE, is_calendar_date

KEY = ["stn", "wban"]


def dated(readings: DataFrame) -> DataFrame:
    """Readings whose (year, month, day) is a real calendar date."""
    return readings.filter(is_calendar_date(F.col("year"), F.col("month"), F.col("day")))


def impossible_dates(readings: DataFrame) -> DataFrame:
    return readings.filter(~is_calendar_date(F.col("year"), F.col("month"), F.col("day")))


def usable(readings: DataFrame) -> DataFrame:
    """Dated readings with a temperature that is neither null nor the sentinel."""
    return dated(readings).filter(F.col("temperature").isNotNull() & (F.col("temperature") != MISSING_TEMPERATURE))


def located_stations(stations: DataFrame) -> DataFrame:
    """Stations with both coordinates; (0, 0) is a real place."""
    return stations.dropna(subset=["latitude", "longitude"])
