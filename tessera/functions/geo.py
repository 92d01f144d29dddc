"""Column expressions for dates, temperatures, map tiles and colours."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Readings use this value for a missing temperature.
MISSING_TEMPERATURE = 9999.9

EARTH_RADIUS_KM = 6371.0


def is_calendar_date(year: Column, month: Column, day: Column) -> Column:
    """True when (year, month, day) names a real date; never fails."""
    month_ok = month.between(1, 12) & year.between(1, 9999)
    last = F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1))))
    return F.coalesce(F.when(month_ok, day.between(F.lit(1), last)), F.lit(False))


def to_celsius(fahrenheit: Column) -> Column:
    return (fahrenheit - 32) * 5 / 9


def tile_corner(zoom: Column, x: Column, y: Column) -> tuple[Column, Column]:
    """(lat, lon) of the top-left corner of web-Mercator tile (zoom, x, y)."""
    n = F.pow(F.lit(2.0), zoom)
    lon = x * 360.0 / n - 180.0
    lat = F.degrees(F.atan(F.sinh(F.lit(math.pi) * (1.0 - 2.0 * y / n))))
    return lat, lon


def colour_ramp(value: Column, stops: list[tuple[float, tuple[int, int, int]]]) -> Column:
    """``struct(r, g, b)`` for ``value`` on a colour scale.

    Stops may come in any order.  Between two neighbouring stops each
    channel is interpolated linearly and rounded as floor(c + 0.5); beyond
    the ends the end colour holds."""
    stops = sorted(stops, key=lambda s: s[0])

    def channel(k: int) -> Column:
        lo_v, lo_c = stops[0]
        hi_v, hi_c = stops[-1]
        expr = F.when(value <= lo_v, F.lit(lo_c[k])).when(value >= hi_v, F.lit(hi_c[k]))
        for (v0, c0), (v1, c1) in zip(stops, stops[1:]):
            t = (value - v0) / (v1 - v0)
            expr = expr.when(value <= v1, F.floor(c0[k] + (c1[k] - c0[k]) * t + 0.5))
        return expr.cast("int")

    return F.struct(channel(0).alias("r"), channel(1).alias("g"), channel(2).alias("b"))
