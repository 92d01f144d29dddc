"""Packed 32-bit ARGB pixels: channel extraction and repacking."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def channel(argb: Column, shift: int) -> Column:
    """Unsigned byte at bit ``shift`` of a signed 32-bit packed pixel."""
    return F.shiftrightunsigned(argb.cast("int"), shift).bitwiseAND(F.lit(255)).cast("int")


def alpha(argb: Column) -> Column:
    return channel(argb, 24)


def red(argb: Column) -> Column:
    return channel(argb, 16)


def green(argb: Column) -> Column:
    return channel(argb, 8)


def blue(argb: Column) -> Column:
    return channel(argb, 0)


def pack(a: Column, r: Column, g: Column, b: Column) -> Column:
    """Signed 32-bit int holding the four bytes, alpha in the top byte."""
    v = (F.shiftleft(a.cast("long"), 24) + F.shiftleft(r.cast("long"), 16)
         + F.shiftleft(g.cast("long"), 8) + b.cast("long"))
    return F.when(v >= 2 ** 31, v - 2 ** 32).otherwise(v).cast("int")


def to_byte(v: Column) -> Column:
    """A unit-interval channel value back to a byte: clamp(floor(256 v), 0, 255)."""
    return F.least(F.greatest(F.floor(v * 256), F.lit(0)), F.lit(255)).cast("int")
