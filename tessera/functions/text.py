"""Column expressions over text: tokens, code points, signatures, brackets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def space_tokens(text: Column) -> Column:
    """Tokens of ``text`` split on the single space character.  Empty tokens
    from repeated or edge spaces are kept; an empty text gives no token."""
    return F.split(text, " ", -1)


def code_points(text: Column) -> Column:
    """The characters of ``text`` as an array, one element per Unicode code
    point (a character above U+FFFF is one element).  An empty text gives an
    empty array (a plain split would give one empty string)."""
    return F.when(F.length(text) == 0, F.array().cast("array<string>")).otherwise(F.split(text, "", -1))


def code_point_length(text: Column) -> Column:
    """Number of Unicode code points in ``text``."""
    return F.length(text)


def lower_each(text: Column) -> Column:
    """Lower-case character by character, keeping the length: a character
    whose lower case would be longer than one code point keeps its first."""
    return F.array_join(
        F.transform(code_points(text), lambda c: F.substring(F.lower(c), 1, 1)), ""
    )


def letter_signature(text: Column) -> Column:
    """Lower-cased code points of ``text`` sorted ascending and concatenated:
    words share a signature exactly when they are anagrams of each other."""
    return F.array_join(F.array_sort(code_points(lower_each(text))), "")


def bracket_scan(text: Column) -> Column:
    """``struct(depth, low)`` after reading ``text`` left to right, where ``(``
    adds one and ``)`` subtracts one; ``low`` is the lowest depth reached,
    never above 0.  Other characters are dropped before the scan."""
    brackets = code_points(F.regexp_replace(text, r"[^()]", ""))
    steps = F.transform(brackets, lambda c: F.when(c == "(", F.lit(1)).otherwise(F.lit(-1)))
    start = F.struct(F.lit(0).alias("depth"), F.lit(0).alias("low"))
    return F.aggregate(
        steps,
        start,
        lambda acc, step: F.struct(
            (acc["depth"] + step).alias("depth"),
            F.least(acc["low"], acc["depth"] + step).alias("low"),
        ),
    )
