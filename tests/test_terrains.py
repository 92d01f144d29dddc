from collections import deque

import pytest

from tessera.operators import graph
from tessera.plans import terrains as T

from .oracle import assert_same_rows

CASES = [
    (T.parse_terrain_masks, T.PARSE_TERRAIN_MASKS_SQL),
    (T.block_transitions, T.BLOCK_TRANSITIONS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, odd_dir, fn, sql):
    assert_same_rows(fn(spark, odd_dir), odd_dir, sql)


def _lines(mask):
    parts = mask.split("\n")
    parts = [p[:-1] if i < len(parts) - 1 and p.endswith("\r") else p for i, p in enumerate(parts)]
    return parts[:-1] if parts[-1] == "" else parts


def _moves(state):
    r1, c1, r2, c2 = state
    if (r1, c1) == (r2, c2):
        return [("Left", (r1, c1 - 2, r1, c1 - 1)), ("Right", (r1, c1 + 1, r1, c1 + 2)),
                ("Up", (r1 - 2, c1, r1 - 1, c1)), ("Down", (r1 + 1, c1, r1 + 2, c1))]
    if r1 == r2:
        return [("Left", (r1, c1 - 1, r1, c1 - 1)), ("Right", (r1, c2 + 1, r1, c2 + 1)),
                ("Up", (r1 - 1, c1, r1 - 1, c2)), ("Down", (r1 + 1, c1, r1 + 1, c2))]
    return [("Left", (r1, c1 - 1, r2, c1 - 1)), ("Right", (r1, c1 + 1, r2, c1 + 1)),
            ("Up", (r1 - 1, c1, r1 - 1, c1)), ("Down", (r2 + 1, c1, r2 + 1, c1))]


def _solve(mask):
    lines = _lines(mask)
    open_ = {(r, c) for r, ln in enumerate(lines) for c, ch in enumerate(ln) if ch != "-"}
    first = lambda sym: next(((r, c) for r, ln in enumerate(lines) for c, ch in enumerate(ln) if ch == sym), None)
    s, t = first("S"), first("T")
    legal = lambda st: (st[0], st[1]) in open_ and (st[2], st[3]) in open_
    if s is None:
        return {}, None
    start = (s[0], s[1], s[0], s[1])
    dist, prev = {start: 0}, {start: ""}
    q = deque([start])
    while q:  # breadth-first, moves tried in Left, Right, Up, Down order: first found is smallest
        cur = q.popleft()
        for name, nxt in _moves(cur):
            if legal(nxt) and nxt not in dist:
                dist[nxt] = dist[cur] + 1
                prev[nxt] = prev[cur] + ("," if prev[cur] else "") + name
                q.append(nxt)
    goal = None if t is None else (t[0], t[1], t[0], t[1])
    return dist, (prev.get(goal) if goal is not None else None)


def test_reachable_and_solutions_brute_force(spark, odd_dir):
    masks = {r.grid_id: r.mask for r in spark.read.parquet(f"{odd_dir}/terrains.parquet").collect()}
    want_reach, want_sol = set(), {}
    for g, m in masks.items():
        dist, path = _solve(m)
        want_reach |= {(g, *st, d) for st, d in dist.items()}
        want_sol[g] = path
    got = {tuple(r) for r in T.reachable_states(spark, odd_dir).collect()}
    assert got == want_reach
    sol = {r.grid_id: r for r in T.solutions(spark.read.parquet(f"{odd_dir}/terrains.parquet")).collect()}
    assert set(sol) == set(masks)
    for g, path in want_sol.items():
        r = sol[g]
        if path is None:
            assert (r.solved, r.n_moves, r.moves) == (False, None, None), g
        else:
            assert (r.solved, r.moves) == (True, path), g
            assert r.n_moves == (0 if path == "" else path.count(",") + 1)


def test_hand_terrain(spark):
    # A made-up terrain with a carriage return, a ragged row and an empty last line.
    masks = [(1, "S-oo\r\nooooT\noooo\n"), (2, "S\n"), (3, "SooT\r\n"), (4, "oTo\noSo\n")]
    df = spark.createDataFrame(masks, "grid_id long, mask string")
    sol = {r.grid_id: r for r in T.solutions(df).collect()}
    assert (sol[1].solved, sol[1].n_moves, sol[1].moves) == (False, None, None)
    assert (sol[2].solved, sol[2].n_moves, sol[2].moves) == (False, None, None)
    assert (sol[3].solved, sol[3].n_moves, sol[3].moves) == (True, 2, "Right,Right")
    assert sol[4].moves == _solve(masks[3][1])[1]
    cells = T.cells(df).filter("grid_id = 1").collect()
    assert max(c.col for c in cells if c.row == 1) == 4 and {c.row for c in cells} == {0, 1, 2}


@pytest.mark.parametrize("large", [100, graph.LARGE_PARTITION])
def test_searches_in_groups_and_by_joins(spark, monkeypatch, large):
    # Made-up terrains: corridors of several lengths.  With the low limit the longer ones are searched by joins.
    monkeypatch.setattr(graph, "LARGE_PARTITION", large)
    monkeypatch.setattr(graph, "GROUP_EDGES", 60)
    masks = [(i, "S" + "o" * n + "T\n" + "o" * (n + 2)) for i, n in enumerate([2, 5, 11, 14])]
    df = spark.createDataFrame(masks, "grid_id long, mask string")
    assert {r.grid_id: r.moves for r in T.solutions(df).collect()} == {i: _solve(m)[1] for i, m in masks}
    c, moves = T.move_graph(df)
    distances = graph.bfs_distances(moves, T.first_symbol(c, "S"), "grid_id", T.STATE)
    assert {tuple(r) for r in distances.collect()} == {(i, *s, d) for i, m in masks for s, d in _solve(m)[0].items()}


def test_long_ways_take_no_more_jobs(spark):
    def jobs(n: int) -> int:
        group = f"corridor-{n}"
        spark.sparkContext.setJobGroup(group, "a made-up corridor")
        T.solutions(spark.createDataFrame([(1, "S" + "o" * n + "T")], "grid_id long, mask string")).collect()
        spark.sparkContext.setJobGroup("", "")
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    assert 0 < jobs(32) <= jobs(5) + 2
