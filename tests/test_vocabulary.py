import pytest
from pyspark.sql import functions as F

from tessera.functions.text import letter_signature


def _sig(w):
    return "".join(sorted(w.lower()))


def test_signature_hand_case(spark):
    r = spark.range(1).select(letter_signature(F.lit("Robert")).alias("s")).collect()[0]
    assert r.s == "beorrt"
