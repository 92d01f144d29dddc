import numpy as np
import pytest

from tessera.llm import small_worlds

SCHEMA = "vec_id long, embedding array<double>, `node` string, copies int"


def by_hand(rows, least):
    """Links and components from all cosines; ``rows`` maps vec_id to a usable vector."""
    ids = sorted(rows)
    x = np.array([rows[i] for i in ids], dtype=float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = x @ x.T >= least
    np.fill_diagonal(linked, False)
    component = np.arange(len(ids))
    while True:
        new = np.where(linked, component, len(ids)).min(axis=1, initial=len(ids))
        new = np.minimum(component, new)
        if (new == component).all():
            return {i: (int(n), ids[c]) for i, n, c in zip(ids, linked.sum(axis=1), component)}
        component = new


def made_up_vectors(n, width=24, seed=2):
    """Loose vectors, chains of near ones, one crowd and one group of copies."""
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, width))
    for i in range(0, n // 4):
        x[i] = x[i - 1] + 0.28 * rng.normal(size=width) if i % 5 else x[i]
    x[n // 4: n // 2] = x[n // 4] + 0.22 * rng.normal(size=(n // 2 - n // 4, width))
    x[n // 2: n // 2 + n // 10] = x[n // 2]
    return {int(i): x[k].tolist() for k, i in enumerate(rng.permutation(n) - 7)}


@pytest.mark.parametrize("shard_rows,least", [(10_000, 0.9), (500, 0.9), (700, 0.95)])
def test_equals_all_cosines(spark, shard_rows, least):
    rows = made_up_vectors(1500)
    odd = {5000: None, 5001: [0.0] * 24, 5002: [float("nan")] * 24, 5003: [1.0] * 3, 5004: [None] * 24, 5005: [float("inf")] * 24}
    df = spark.createDataFrame([(i, v, "x", 1) for i, v in (rows | odd).items()] + [(None, rows[0], None, None)], SCHEMA)
    got = small_worlds.near_copies(df, least, shard_rows).collect()
    expect = by_hand(rows, least)
    assert len(got) == len(rows) + len(odd) + 1
    wrong = 0
    for r in got:
        if r.vec_id in rows:
            wrong += (r.n_links, r.component_id) != expect[r.vec_id]
            assert r.kept == (r.vec_id == r.component_id)
        else:
            assert (r.n_links, r.component_id, r.kept) == (0, r.vec_id, True)
    assert wrong <= 3  # found by searching, so that a few may be missed


def test_tables_of_few_vectors(spark):
    assert small_worlds.near_copies(spark.createDataFrame([], SCHEMA)).count() == 0
    one = spark.createDataFrame([(3, [1.0, 2.0], None, None)], SCHEMA)
    assert [tuple(r) for r in small_worlds.near_copies(one).collect()] == [(3, 0, 3, True)]
    # Very large and very small numbers, and one vector under two identifiers.
    rows = [(3, [1e300, 1e300], None, None), (9, [1e-300, 1e-300], None, None), (7, [1.0, -1.0], None, None), (5, [1.0, -1.0], None, None)]
    got = sorted(tuple(r) for r in small_worlds.near_copies(spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == [(3, 1, 3, True), (5, 1, 5, True), (7, 1, 5, False), (9, 1, 3, False)]
