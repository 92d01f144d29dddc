"""The block-max index against cosines with every example."""

import random

import numpy as np
import pyarrow as pa

from tessera.llm import toxicity
from tessera.llm.words import words_of


def test_nearest_examples_equal_those_of_all_cosines():
    rng = random.Random(5)  # made-up texts on a few subjects, some repeated
    subjects = [["".join(rng.choice("abcdefgh") for _ in range(rng.randrange(2, 9))) for _ in range(80)] for _ in range(6)]
    texts = [" ".join(rng.choice(rng.choice(subjects[:2]) if rng.random() < 0.2 else subjects[i % 6]) for _ in range(rng.randrange(0, 90))) for i in range(500)]
    texts += texts[:20]
    words = next(words_of(pa.array(texts)))
    terms = np.unique(toxicity._counts(*toxicity.terms_of(words))[1])
    index = toxicity.Index(terms, np.random.default_rng(1).uniform(0.1, 3, len(terms)), 0.3)
    first, term, weight = index.vectors(words)
    index.add(np.arange(len(texts)) * 7, np.arange(len(texts)) % 2, first, term, weight)
    dense = np.zeros((len(texts), len(terms)))
    dense[np.repeat(np.arange(len(texts)), np.diff(first)), term] = weight
    cosines = dense @ dense.T
    skipped = 0
    for at in range(0, len(texts), 100):
        scores = index.cosines(first[at: at + 101], term, weight, toxicity.NEIGHBOURS)
        skipped += (scores == 0).sum()
        _, nearest = index.votes(first[at: at + 101], term, weight)
        for i, near in enumerate(nearest, at):
            expect = np.sort(cosines[i])[::-1][: toxicity.NEIGHBOURS]
            assert np.allclose(cosines[i][index.ids[near] // 7], expect[expect > 1e-5][: len(near)], atol=2e-5)
            assert len(near) == (expect > 1e-5).sum()
    assert skipped > 0.3 * len(texts) ** 2


def test_blocks_do_not_grow_in_number_with_the_examples():
    rng = np.random.default_rng(2)
    n, terms = 3000, 400
    term = np.sort(np.argsort(rng.random((n, terms)), axis=1)[:, :6], axis=1).ravel()
    first, weight = np.arange(0, 6 * n + 1, 6), np.full(6 * n, 6 ** -0.5)
    index = toxicity.Index(np.arange(terms), np.ones(terms), 0.3)
    index.add(np.arange(n), np.arange(n) % 2, first, term, weight)
    _, nearest = index.votes(first[:51], term, weight)
    assert index.block.max() < 64
    dense = np.zeros((n, terms))
    dense[np.repeat(np.arange(n), 6), term] = weight
    for i, near in enumerate(nearest):
        cosines = dense @ dense[i]
        assert index.ids[near].tolist() == np.lexsort((np.arange(n), -cosines.round(5)))[: toxicity.NEIGHBOURS].tolist()


def test_common_terms_are_read_only_where_they_can_matter():
    # Every example has all the common terms, at a low weight, and a rare one of its subject.
    n, common, subjects = 2000, 40, 100
    rng = np.random.default_rng(3)
    weight = np.hstack([rng.uniform(0.001, 0.01, (n, common)), np.ones((n, 1))])
    weight /= np.sqrt((weight ** 2).sum(axis=1, keepdims=True))
    term = np.hstack([np.tile(np.arange(common), (n, 1)), common + np.arange(n)[:, None] % subjects])
    index = toxicity.Index(np.arange(common + subjects), np.ones(common + subjects), 0.3)
    first = np.arange(0, n * (common + 1) + 1, common + 1)
    index.add(np.arange(n), np.arange(n) % 2, first, term.ravel(), weight.ravel())
    scores = index.cosines(first[:101], term.ravel(), weight.ravel(), toxicity.NEIGHBOURS)
    assert (scores > 0).mean() < 0.2
    dense = np.zeros((n, common + subjects))
    np.put_along_axis(dense, term, weight, axis=1)
    expect = np.sort(dense[:100] @ dense.T, axis=1)[:, -toxicity.NEIGHBOURS:]
    assert np.allclose(np.sort(scores, axis=1)[:, -toxicity.NEIGHBOURS:], expect, atol=2e-5)


def test_votes_on_examples_are_found_in_tasks(spark, monkeypatch):
    # Made-up documents; the process that trains must not search the index itself.
    rows = [(i, ("rude nasty awful" if i % 3 == 0 else "kind gentle nice") + f" word{i % 7}") for i in range(200)]
    docs = spark.createDataFrame([*rows, (200, None), (201, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(202)], "doc_id long, toxic int")
    searched = []
    monkeypatch.setattr(toxicity.Index, "_open", lambda self, found=toxicity.Index._open: (searched.append(1), found(self)))
    knots = toxicity.train(docs, labels).knots
    assert not searched
    assert len(knots) > 1 and (np.diff(knots[:, 1]) > 0).all()
    assert knots[0, 1] < 0.1 and knots[-1, 1] > 0.9
