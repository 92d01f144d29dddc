import math
import os
from collections import defaultdict, deque

import pytest

from tessera.operators import graph


def refs(r):
    used = [] if r["op"] == "lit" else [r["left_ref"]] if r["op"] == "ref" else [r["left_ref"], r["right_ref"]]
    return [x for x in used if x is not None]


def reached(readers):
    """A breadth-first search from every node: (node, reached node) -> steps."""
    out = {}
    for start in list(readers):
        todo, seen = deque([(start, 0)]), {}
        while todo:
            node, steps = todo.popleft()
            for other in readers.get(node, ()):
                if other not in seen:
                    seen[other] = steps + 1
                    todo.append((other, steps + 1))
        out.update({(start, node): steps for node, steps in seen.items()})
    return out


def expected_dependents(rows):
    cells, readers = {(r["sheet_id"], r["name"]) for r in rows}, defaultdict(set)
    for r in rows:
        for ref in refs(r):
            if (r["sheet_id"], ref) in cells:
                readers[r["sheet_id"], ref].add((r["sheet_id"], r["name"]))
    return {(a[0], a[1], b[1], steps) for (a, b), steps in reached(readers).items()}


CELLS = [
    (1, 1, "a", "lit", None, 2.0, None, None), (2, 1, "b", "*", "a", None, None, 3.0), (3, 1, "c", "+", "b", None, "a", None),
    (4, 1, "x", "+", "y", None, None, 1.0), (5, 1, "y", "ref", "z", None, None, None), (6, 1, "z", "-", "x", None, "a", None),
    (7, 1, "s", "ref", "s", None, None, None), (8, 1, "t", "+", "s", None, "gone", None), (9, 1, "A", "+", None, 1.0, None, None),
    (10, 1, "n", "/", None, 0.0, "o", None), (11, 1, "o", "lit", None, 0.0, None, None), (12, 1, "p", "-", "n", None, "A", None),
    (13, 2, "a", "ref", "a ", None, None, None), (14, 2, "q", "lit", "a", float("nan"), None, None), (15, 1, "b", "ref", "c", None, None, None),
]


@pytest.mark.parametrize("large", [0.5, 5, graph.LARGE_FOR_PAIRS])
def test_searches_in_tasks_and_by_joins_agree(spark, monkeypatch, large):
    monkeypatch.setattr(graph, "LARGE_FOR_PAIRS", large)
    monkeypatch.setattr(graph, "SOURCES_AT_ONCE", 2)
    edges = [(1, "a", "b"), (1, "b", "a"), (1, "b", None), (1, "a", None), (1, "b", "c"), (1, "c", "d"), (2, "a", "a"), (2, "a", "d")]
    df = spark.createDataFrame(edges, "sheet_id long, name string, dependent string")
    got = sorted((tuple(r) for r in graph.reachable_pairs(df, "sheet_id", "name", "dependent").collect()), key=str)
    # Nothing equals a null name, so it has a row for each length.
    assert got == sorted([
        (1, "a", "b", 1), (1, "a", "a", 2), (1, "a", "c", 2), (1, "a", "d", 3), (1, "a", None, 1), (1, "a", None, 2), (1, "a", None, 3),
        (1, "b", "a", 1), (1, "b", "b", 2), (1, "b", "c", 1), (1, "b", "d", 2), (1, "b", None, 1), (1, "b", None, 2), (1, "b", None, 3),
        (1, "c", "d", 1), (2, "a", "a", 1), (2, "a", "d", 1)], key=str)
