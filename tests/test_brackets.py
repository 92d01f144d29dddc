import os
import random

import pytest
from pyspark.sql import functions as F

from tessera.plans import brackets


def lone_by_hand(text):
    open_places, lone = [], []
    for i, c in enumerate(text):
        if c == "(":
            open_places.append(i)
        elif c == ")":
            if open_places:
                open_places.pop()
            else:
                lone.append((i, ")"))
    return lone + [(i, "(") for i in open_places]


def cut(text, size):
    return [(i, text[i: i + size]) for i in range(0, len(text), size)]


@pytest.mark.parametrize("text", ["())(", "((a)𝄞)))((b(c)"])
def test_every_way_to_cut(spark, text):
    pieces = [(size, start, part) for size in range(1, len(text) + 1) for start, part in cut(text, size)]
    for size in (1, 2, 3, len(text)):
        df = spark.createDataFrame([(i, t) for s, i, t in pieces if s == size], "at int, text string")
        assert sorted((r.at + r.position, r.bracket) for r in brackets.lone_brackets(df, ["at"]).collect()) == sorted(lone_by_hand(text))


@pytest.mark.parametrize("lean", [0.3, 0.5, 0.7])
def test_long_text(spark, lean):
    rng = random.Random(lean)
    text = "".join(rng.choice("ab[ ") if rng.random() < 0.5 else "(" if rng.random() < lean else ")" for _ in range(20_000))
    rows = [(i // 3, i % 3, t) for i, (_, t) in enumerate(cut(text, 37))]
    rng.shuffle(rows)
    df = spark.createDataFrame([*rows, (-1, 0, None)], "line long, part int, text string")
    got = brackets.lone_brackets(df, ["line", "part"]).collect()
    assert sorted(((r.line * 3 + r.part) * 37 + r.position, r.bracket) for r in got) == sorted(lone_by_hand(text))


@pytest.mark.parametrize("size", ["odd", "sf0.01"])
def test_article_dump(spark, data_root, size):
    folder = os.path.join(data_root, size)
    lines = spark.read.parquet(f"{folder}/articles.parquet").orderBy("doc_id").collect()
    starts, text = {}, ""
    for r in lines:
        starts[r.doc_id] = len(text)
        text += r.line
    got = sorted((starts[r.doc_id] + r.position, r.bracket) for r in brackets.unmatched_brackets(spark, folder).collect())
    assert got == sorted(lone_by_hand(text)) and got


def test_empty_table(spark):
    assert brackets.lone_brackets(spark.createDataFrame([], "at int, text string"), ["at"]).count() == 0
