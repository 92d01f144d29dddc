"""Searches in graphs that fall into partitions, such as one terrain each.

Partitions are dealt into groups of a bounded number of edges.  A task holds one
group and searches all its partitions at once, so edges are shuffled once
however long the search runs.

A partition with more than ``LARGE_PARTITION`` edges is searched level by level,
as joins: each level is one join of the current frontier with the edges,
followed by anti-joins that drop states already seen, and is stored as a
checkpoint so the lineage stays one level deep.  These joins are keyed on the
partition column and the whole state, so they spread over many tasks.  For an
undirected graph (every edge has its reverse) the neighbours of level ``d`` all
lie in levels ``d - 1``, ``d`` and ``d + 1``, so only the two latest levels are
needed to recognise seen states.  Directed graphs keep and join all of them.

A search stops when a level comes out empty, so cycles end it rather than loop.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir

GROUP_EDGES = 50_000
LARGE_PARTITION = 500_000
# Pairs of nodes can grow with the square of a partition.
LARGE_FOR_PAIRS = 5_000
SOURCES_AT_ONCE = 256


def _dealt(edges: DataFrame, part: str, most: int | None = None) -> tuple[DataFrame | None, int]:
    """The partitions too large for one task (None without any), and the number
    of groups for the others."""
    most = most or LARGE_PARTITION
    sizes = edges.groupBy(part).count().checkpoint()
    small = sizes.filter(F.col("count") <= most).agg(F.sum("count")).first()[0] or 0
    large = sizes.filter(F.col("count") > most).select(part)
    return None if large.isEmpty() else large, max(1, math.ceil(small / GROUP_EDGES))


def _grouped(rows: DataFrame, part: str, groups: int):
    group = F.pmod(F.xxhash64(part), F.lit(groups)).cast("int")
    # More partitions than groups, because groups that meet in one wait for each other.
    return rows.withColumn("__group", group).repartition(2 * groups, "__group").groupBy("__group")


def _numbered(rows: pd.DataFrame, part: str, state: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Numbers of the states that ``rows`` come from and lead to, and for each
    number a place where it occurs, counted through the first and then the second."""
    number = np.zeros(2 * len(rows), dtype=np.int64)
    for a, b in [(part, part), *((s, f"__to_{s}") for s in state)]:
        code, values = pd.factorize(pd.concat([rows[a], rows[b]], ignore_index=True), use_na_sentinel=False)
        number = pd.factorize(number * len(values) + code)[0]
    place = np.zeros(number.max() + 1, dtype=np.int64)
    place[number] = np.arange(len(number))
    return number[:len(rows)], number[len(rows):], place


def _fewest_edges(a: np.ndarray, b: np.ndarray, level: np.ndarray, n: int) -> np.ndarray:
    """Fewest edges ``a -> b`` from any node of ``level`` to each of ``n`` nodes; -1 out of reach."""
    order = np.argsort(a, kind="stable")
    b, first = b[order], np.searchsorted(a[order], np.arange(n + 1))
    steps, length = np.full(n, -1), 0
    while len(level):
        steps[level] = length
        length += 1
        sizes = first[level + 1] - first[level]
        found = b[np.arange(sizes.sum()) + np.repeat(first[level] - np.cumsum(sizes) + sizes, sizes)]
        level = np.unique(found[steps[found] < 0])
    return steps


def bfs_distances(edges: DataFrame, sources: DataFrame, part: str, state: list[str],
                  undirected: bool = True) -> DataFrame:
    """``part, *state, distance``: every state reachable from a source state
    of the same partition and its least number of edges from one.

    ``edges`` holds ``part``, ``from_<s>`` and ``to_<s>`` for each state
    column ``s`` and is read twice, so it should be stored; ``sources`` holds
    ``part`` and the state columns.
    """
    checkpoint_dir(sources.sparkSession)
    keys = [part, *state]
    step = edges.select(part, *[F.col(f"from_{s}").alias(s) for s in state], *[F.col(f"to_{s}").alias(f"__to_{s}") for s in state])
    large, groups = _dealt(step, part)
    if large is not None:
        by_level = _distances_by_level(step.join(large, part, "left_semi"), sources.join(large, part, "left_semi"), keys, state, undirected)
        step, sources = step.join(large, part, "left_anti"), sources.join(large, part, "left_anti")

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        a, b, place = _numbered(rows, part, state)
        source = rows["__source"].to_numpy(bool)
        steps = _fewest_edges(a[~source], b[~source], np.unique(a[source]), len(place))
        found = np.flatnonzero(steps >= 0)
        at, turned = place[found] % len(rows), place[found] >= len(rows)
        out = {part: rows[part].to_numpy()[at]}
        out |= {s: np.where(turned, rows[f"__to_{s}"].to_numpy()[at], rows[s].to_numpy()[at]) for s in state}
        return pd.DataFrame(out | {"distance": steps[found]})

    # A source is a row that leads to itself.
    rows = step.withColumn("__source", F.lit(False)).unionByName(
        sources.select(*keys, *[F.col(s).alias(f"__to_{s}") for s in state], F.lit(True).alias("__source")))
    types = dict(sources.dtypes)
    out = _grouped(rows, part, groups).applyInPandas(search, ", ".join(f"`{k}` {types[k]}" for k in keys) + ", distance int")
    return out if large is None else out.unionByName(by_level)


def _distances_by_level(step: DataFrame, sources: DataFrame, keys: list[str], state: list[str], undirected: bool) -> DataFrame:
    """Distances in partitions of any size."""
    part = keys[0]
    step = step.repartition(*keys).checkpoint(eager=True)
    level = sources.select(*keys).distinct().checkpoint(eager=True)
    levels = [level.withColumn("distance", F.lit(0))]
    previous = None
    visited = level
    distance = 0
    while True:
        distance += 1
        nxt = level.join(step, keys).select(part, *[F.col(f"__to_{s}").alias(s) for s in state]).distinct()
        if undirected:
            seen = level if previous is None else level.unionByName(previous)
            nxt = nxt.join(seen, keys, "left_anti")
        else:
            nxt = nxt.join(visited, keys, "left_anti")
        nxt = nxt.checkpoint(eager=True)
        if nxt.isEmpty():
            break
        levels.append(nxt.withColumn("distance", F.lit(distance)))
        previous, level = level, nxt
        if not undirected:
            visited = visited.unionByName(nxt).checkpoint(eager=True)
    out = levels[0]
    for lv in levels[1:]:
        out = out.unionByName(lv)
    return out.withColumn("distance", F.col("distance").cast("int"))


def smallest_shortest_walks(edges: DataFrame, starts: DataFrame, to_goal: DataFrame, part: str,
                            state: list[str], label: str, rank: str) -> DataFrame:
    """``part, path``: per partition, the shortest walk from its start to its
    goal that is smallest comparing edge labels in ``rank`` order, as an
    array of labels.

    ``to_goal`` holds ``part, *state, distance`` with each state's distance
    to the goal (a search from the goal over reversed edges).  The walk
    moves, at every step, along the lowest ranked edge that brings it one step
    closer to the goal; that greedy choice gives the smallest walk because
    every choice keeps a shortest completion available.  Starts not connected
    to their goal give no row.  ``edges`` is read twice, as in a search.
    """
    keys, to = [part, *state], [f"__to_{s}" for s in state]
    step = edges.select(part, *[F.col(f"from_{s}").alias(s) for s in state], *[F.col(f"to_{s}").alias(f"__to_{s}") for s in state], label, rank)
    large, groups = _dealt(step, part)
    if large is not None:
        of_large = [x.join(large, part, "left_semi") for x in (step, starts, to_goal)]
        by_step = _walks_by_step(*of_large, part, state, label, rank)
        step, starts, to_goal = (x.join(large, part, "left_anti") for x in (step, starts, to_goal))

    def walk(rows: pd.DataFrame) -> pd.DataFrame:
        a, b, place = _numbered(rows, part, state)
        kind, left = rows["__kind"].to_numpy(), np.full(len(place), -1)
        left[a[kind == 1]] = rows["__left"].to_numpy()[kind == 1]
        closer = np.flatnonzero((kind == 0) & (left[b] >= 0) & (left[b] == left[a] - 1))
        best = rows.iloc[closer].assign(__from=a[closer], __next=b[closer]).sort_values(["__from", rank, label, *to]).drop_duplicates("__from")
        next_node, labels = np.full(len(place), -1), np.full(len(place), None, dtype=object)
        next_node[best["__from"]], labels[best["__from"]] = best["__next"], best[label]
        found = []
        for at in np.flatnonzero((kind == 2) & (left[a] >= 0)):
            node, path = a[at], []
            while left[node] > 0:
                path.append(labels[node])
                node = next_node[node]
            found.append((rows[part].iloc[at], path))
        return pd.DataFrame(found, columns=[part, "path"])

    def marked(df: DataFrame, kind: int, left) -> DataFrame:
        """States as rows that lead to themselves, beside the edges (kind 0)."""
        return df.select(*keys, *[F.col(s).alias(f"__to_{s}") for s in state], F.lit("").alias(label), F.lit(0).alias(rank),
                         F.lit(kind).alias("__kind"), left.cast("int").alias("__left"))

    rows = step.withColumns({"__kind": F.lit(0), "__left": F.lit(0)}).unionByName(
        marked(to_goal, 1, F.col("distance"))).unionByName(marked(starts, 2, F.lit(0)))
    out = _grouped(rows, part, groups).applyInPandas(walk, f"`{part}` {dict(starts.dtypes)[part]}, path array<string>")
    return out if large is None else out.unionByName(by_step)


def _walks_by_step(step: DataFrame, starts: DataFrame, to_goal: DataFrame, part: str, state: list[str], label: str, rank: str) -> DataFrame:
    """Walks in partitions of any size, a step of all of them at a time."""
    keys = [part, *state]
    dist = to_goal.select(part, *[F.col(s).alias(f"__to_{s}") for s in state],
                          F.col("distance").alias("__to_d"))
    step = step.repartition(*keys).checkpoint(eager=True)
    dist = dist.repartition(part, *[f"__to_{s}" for s in state]).checkpoint(eager=True)
    cur = starts.select(*keys).join(to_goal, keys).select(
        *keys, "distance", F.array().cast("array<string>").alias("path")).checkpoint(eager=True)
    done = [cur.filter(F.col("distance") == 0)]
    cur = cur.filter(F.col("distance") > 0)
    while not cur.isEmpty():
        cand = cur.join(step, keys).join(dist, [part, *[f"__to_{s}" for s in state]]).filter(
            F.col("__to_d") == F.col("distance") - 1)
        best = cand.groupBy(part).agg(F.min(F.struct(
            rank, label, *[f"__to_{s}" for s in state], "__to_d", "path")).alias("b"))
        cur = best.select(part, *[F.col(f"b.__to_{s}").alias(s) for s in state],
                          F.col("b.__to_d").alias("distance"),
                          F.concat("b.path", F.array(F.col(f"b.{label}"))).alias("path")).checkpoint(eager=True)
        done.append(cur.filter(F.col("distance") == 0))
        cur = cur.filter(F.col("distance") > 0)
    out = done[0]
    for d in done[1:]:
        out = out.unionByName(d)
    return out.select(part, "path")


def _pairs_of(a: np.ndarray, b: np.ndarray, sources: np.ndarray, n: int, null: np.ndarray) -> tuple[np.ndarray, ...]:
    """Every node that ``sources`` reach over edges ``a -> b`` (sorted by ``a``)
    among ``n`` nodes: numbers of source and node, and the fewest edges.  A
    ``null`` node equals no other, so it is found again at every length."""
    first, seen = np.searchsorted(a, np.arange(n + 1)), np.zeros((len(sources), n), dtype=bool)
    row, node, found = np.arange(len(sources)), sources, []
    while len(node):
        sizes = first[node + 1] - first[node]
        after = b[np.arange(sizes.sum()) + np.repeat(first[node] - np.cumsum(sizes) + sizes, sizes)]
        row, node = np.divmod(np.unique(np.repeat(row, sizes) * n + after), n)
        new = ~seen[row, node]
        row, node = row[new], node[new]
        seen[row, node] = ~null[node]
        found.append((sources[row], node, np.full(len(node), len(found) + 1, dtype=np.int32)))
    return tuple(np.concatenate(x) for x in zip(*found))


def reachable_pairs(edges: DataFrame, group: str, source: str, target: str, steps: str = "steps") -> DataFrame:
    """Every pair of nodes of a directed graph with a path from the first to the
    second, and the length of the shortest one.

    ``edges`` are distinct, lie within a ``group`` and come from a node that is
    not null.  A node on a cycle reaches itself."""
    checkpoint_dir(edges.sparkSession)
    edges = edges.select(group, source, target).checkpoint()
    large, groups = _dealt(edges, group, LARGE_FOR_PAIRS)
    if large is not None:
        by_length = _pairs_by_length(edges.join(large, group, "left_semi"), group, source, target, steps)
        edges = edges.join(large, group, "left_anti")
    types = dict(edges.dtypes)
    schema = f"`{group}` {types[group]}, `{source}` {types[source]}, `{target}` {types[target]}, `{steps}` int"

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches)
        parts, names = (pa.chunked_array([c for x in pair for c in rows[x].chunks]).combine_chunks() for pair in ((group, group), (source, target)))
        code = [x.dictionary_encode(null_encoding="encode").indices.to_numpy() for x in (parts, names)]
        # Nodes are numbered by group, so those within reach of a few sources have numbers close to theirs.
        ids, place, number = np.unique(code[0].astype(np.int64) * len(names) + code[1], return_index=True, return_inverse=True)
        part_of, null = ids // len(names), names.is_null().to_numpy(zero_copy_only=False)[place]
        order = np.argsort(number[:len(rows)], kind="stable")
        a, b = number[:len(rows)][order], number[len(rows):][order]
        sources = np.unique(a)
        for i in range(0, len(sources), SOURCES_AT_ONCE):
            some = sources[i:i + SOURCES_AT_ONCE]
            low, high = np.searchsorted(part_of, part_of[some[0]]), np.searchsorted(part_of, part_of[some[-1]], "right")
            near = slice(*np.searchsorted(a, (low, high)))
            start, end, length = _pairs_of(a[near] - low, b[near] - low, some - low, high - low, null[low:high])
            columns = parts.take(place[low + start]), names.take(place[low + start]), names.take(place[low + end]), length
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [group, source, target, steps])

    out = _grouped(edges, group, groups).applyInArrow(search, schema)
    return out if large is None else out.unionByName(by_length)


def _pairs_by_length(edges: DataFrame, group: str, source: str, target: str, steps: str) -> DataFrame:
    """Pairs in groups of any size.  Each round extends only the pairs found in
    the round before, from all sources at once, so there are as many rounds as
    the longest shortest path has edges."""
    keys = [group, source, target]
    step = edges.select(group, F.col(source).alias(target), F.col(target).alias("__next")).checkpoint()
    found = newest = step.select(group, F.col(target).alias(source), F.col("__next").alias(target), F.lit(1).alias(steps))
    length = 1
    while not newest.isEmpty():
        length += 1
        longer = newest.join(step, [group, target]).select(group, source, F.col("__next").alias(target)).distinct()
        newest = longer.join(found.select(*keys), keys, "left_anti").withColumn(steps, F.lit(length)).checkpoint()
        found = found.unionByName(newest)
    return found
