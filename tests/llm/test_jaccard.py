"""The similarity join against comparing all pairs."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tessera.llm import jaccard
from tessera.llm.words import shingles_of, words_of


def plain_shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < width:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)}


def plain_components(rows, width, percent):
    sets = [(i, plain_shingles(t, width)) for i, t in rows]
    root = {i: i for i, _ in rows}
    for (i, a), (j, b) in combinations(sets, 2):
        if a and b and 100 * len(a & b) >= percent * len(a | b) and root[i] != root[j]:
            keep, gone = sorted((root[i], root[j]))
            root = {k: keep if r == gone else r for k, r in root.items()}
    return {i: (len(s), root[i]) for i, s in sets}


def edited_copies(seed, bases=12, copies=14):
    """Made-up texts of very different lengths, with copies changed in a few words."""
    rng, rows = random.Random(seed), []
    for b in range(bases):
        base = [rng.choice("abcdefghijklmnopqrstuvwxyz") + str(rng.randrange(60)) for _ in range(rng.choice([2, 3, 8, 12, 25, 40, 90, 300]))]
        for _ in range(copies):
            words = list(base)
            for _ in range(rng.randrange(0, 2 + len(words) // 25)):
                k = rng.randrange(len(words))
                words[k:k + rng.randrange(2)] = [f"new{rng.randrange(9)}"]
            rows.append((len(rows) * 3, " ".join(words)))
    return rows


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80)])
def test_components_match_all_pairs(spark, width, percent, monkeypatch):
    rows = edited_copies(width) + [(5000, None), (5001, ""), (5002, " \t\n"), (5003, "One"), (5004, "one"), (5005, "x y Z"),
                                   (5006, "a b a b " * 3000), (5007, "A b a b " * 3001)]
    found = jaccard.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), width, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == plain_components(rows, width, percent)


def test_large_tiles_are_cut_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "TILE_SHINGLES", 500)
    rows = edited_copies(7, bases=3, copies=60)
    found = jaccard.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), 3, 90).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == plain_components(rows, 3, 90)


def test_linked_sets_share_a_tile():
    rng = np.random.default_rng(3)
    for _ in range(1500):
        n = int(rng.integers(1, 900))
        a = rng.integers(0, 1 << 63, n, dtype=np.uint64) * np.uint64(2)
        cut = int(rng.integers(0, n // 5 + 2))
        b = np.concatenate([a[cut:], rng.integers(0, 1 << 63, int(rng.integers(0, n // 9 + 2)), dtype=np.uint64)])
        a, b = np.unique(a), np.unique(b)
        shared = len(np.intersect1d(a, b))
        if 100 * shared >= 80 * (len(a) + len(b) - shared) and not np.array_equal(a, b):
            assert len(np.intersect1d(jaccard.tile_keys(a, 80), jaccard.tile_keys(b, 80)))


def test_words_and_shingles_of_batches():
    texts = [None, "", "a", "A  b\tc", "a b c", "b c", " a b c d a b c ", "é\x85x y", "y" * 3_000_000 + " z"] * 2
    seen = {}
    for words in words_of(pa.array(texts)):
        for i, s in enumerate(shingles_of(words, 3)):
            expect = plain_shingles(texts[words.first + i], 3)
            assert len(s) == len(expect)
            assert seen.setdefault(frozenset(expect), s.tobytes()) == s.tobytes()
    assert len(set(seen.values())) == len(seen)


def test_empty_table_repeated_rows_and_other_columns(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert jaccard.similar_documents(docs).count() == 0
    text = "one two three four five six seven"
    rows = [(1, text, "x", 1), (1, text, "x", 1), (2, text, None, 2), (None, text, "y", 3), (4, None, "z", 4), (5, None, "z", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, keys string, component_id long")
    kept = jaccard.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 1, 4, 5]
