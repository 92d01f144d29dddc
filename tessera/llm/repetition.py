"""Runs of repeated words: stretches of a text that have a period.

All runs of a text are found from its Lyndon roots.  In one of the two orders
of words (the given one and its reverse), the root of every run is the longest
Lyndon word that starts somewhere in it, and that word ends where the next
smaller suffix starts.  Each such word is extended to both sides by longest
common extensions.  They come from the suffix trees of the text and of its
reversal: the extension of two positions is the depth of the lowest common
ancestor of their leaves, a minimum over a range of the tree's Euler tour.

Words of a run are covered by sequences of a few words that come twice within
it.  The trees are therefore built only for stretches of a text that such
sequences cover, which loses no run and passes over ordinary prose.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_LENGTH = 12


class SuffixTree:
    """Ukkonen's suffix tree of a sequence of whole numbers from 0, and common
    extensions of its positions in constant time."""

    def __init__(self, items: list[int]) -> None:
        text = [*items, -1]  # the end is smaller than every item
        self.size = n = len(text)
        starts, ends, links, children = [0], [0], [0], [{}]  # of nodes; an edge is named by the node it leads to
        node = edge = length = waiting = 0
        for i, item in enumerate(text):
            waiting += 1
            above = 0  # the inner node made last, which still lacks its link
            while waiting:
                if not length:
                    edge = i
                below = children[node].get(text[edge])
                if below is None:
                    children[node][text[edge]] = len(starts)
                    starts.append(i)
                    ends.append(n)
                    links.append(0)
                    children.append(None)
                    if above:
                        links[above] = node
                        above = 0
                else:
                    at = starts[below]
                    span = (ends[below] if ends[below] < n else i + 1) - at
                    if length >= span:
                        edge += span
                        length -= span
                        node = below
                        continue
                    if text[at + length] == item:
                        length += 1
                        if above:
                            links[above] = node
                        break
                    inner = len(starts)
                    starts += [at, i]
                    ends += [at + length, n]
                    links += [0, 0]
                    children += [{text[at + length]: below, item: inner + 1}, None]
                    children[node][text[edge]] = inner
                    starts[below] = at + length
                    if above:
                        links[above] = inner
                    above = inner
                waiting -= 1
                if node:
                    node = links[node]
                elif length:
                    length -= 1
                    edge = i - waiting + 1
        self._tour(starts, ends, children)

    def _tour(self, starts: list[int], ends: list[int], children: list[dict | None]) -> None:
        """Visit leaves from the smallest suffix to the largest.  Between two of
        them, the tour turns at their lowest common ancestor."""
        n, order, turns = self.size, [], []
        todo, turn = [(0, 0, 0)], 0
        while todo:
            node, depth, parent = todo.pop()
            turn = min(turn, parent)
            below = children[node]
            if below is None:
                order.append(n - depth - (n - starts[node]))
                turns.append(turn)
                turn = n
                continue
            depth += ends[node] - starts[node]
            todo += [(below[item], depth, depth) for item in sorted(below, reverse=True)]
        self.ranks = np.empty(n, dtype=np.int64)
        self.ranks[order] = np.arange(n)
        self.lowest = [np.array(turns, dtype=np.int32)]  # minima over 1, 2, 4, ... turns
        while 2 << (len(self.lowest) - 1) <= n:
            last, half = self.lowest[-1], 1 << (len(self.lowest) - 1)
            self.lowest.append(np.minimum(last[:-half], last[half:]))

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many items from positions ``a`` on equal those from ``b`` on (``a`` and ``b`` differ)."""
        x, y = self.ranks[a], self.ranks[b]
        first, last = np.minimum(x, y) + 1, np.maximum(x, y) + 1
        level = np.frexp(last - first)[1] - 1
        out = np.empty(len(first), dtype=np.int64)
        for k in np.unique(level).tolist():
            at = level == k
            out[at] = np.minimum(self.lowest[k][first[at]], self.lowest[k][last[at] - (1 << k)])
        return out


def _next_smaller(ranks: list[int]) -> list[int]:
    """For each place the next one with a smaller number (the last place has none)."""
    found, open_places = [0] * len(ranks), []
    for i, rank in enumerate(ranks):
        while open_places and ranks[open_places[-1]] > rank:
            found[open_places.pop()] = i
        open_places.append(i)
    for i in open_places:
        found[i] = len(ranks)
    return found


def all_runs(items: list[int], least: int = LEAST_LENGTH) -> set[tuple[int, int, int]]:
    """Start, length and smallest period of every run of at least ``least``
    items and twice its period."""
    n = len(items)
    tree, back = SuffixTree(items), SuffixTree(items[::-1])
    found = set()
    for ranks in (tree.ranks, n - tree.ranks):
        at = np.arange(n)
        after = np.minimum(np.array(_next_smaller(ranks.tolist()))[:n], n)
        at, after = at[after < n], after[after < n]
        right = tree.common(at, after)
        left = np.zeros(len(at), dtype=np.int64)
        inner = at > 0
        left[inner] = back.common(n - at[inner], n - after[inner])
        length = left + after - at + right
        kept = length >= np.maximum(least, 2 * (after - at))
        found.update(zip((at - left)[kept].tolist(), length[kept].tolist(), (after - at)[kept].tolist()))
    return found


def repetitive_stretches(items: np.ndarray, least: int = LEAST_LENGTH) -> list[tuple[int, int]]:
    """Stretches (start, end) that hold every run.

    A run is covered by sequences of half of ``least`` items that recur in it
    after one period, hence at most half a stretch away."""
    width = least // 2
    if len(items) < least:
        return []
    keys = np.zeros(len(items) - width + 1, dtype=np.uint64)
    for k in range(width):
        keys = (keys ^ (keys >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + items[k: k + len(keys)].astype(np.uint64)
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    if not same.any():
        return []
    gaps = np.where(same, np.diff(order), len(items))
    nearest = np.full(len(keys), len(items))
    nearest[order[1:]] = gaps
    nearest[order[:-1]] = np.minimum(nearest[order[:-1]], gaps)
    at = np.flatnonzero(nearest <= len(items) // 2)
    while len(at):
        first = np.flatnonzero(np.concatenate([[True], at[1:] > at[:-1] + width]))
        last = np.concatenate([first[1:], [len(at)]]) - 1
        sizes = at[last] + width - at[first]
        near = 2 * nearest[at] <= np.repeat(sizes, last - first + 1)
        if near.all():
            return [(a, a + size) for a, size in zip(at[first].tolist(), sizes.tolist()) if size >= least]
        at = at[near]
    return []


def runs_of_words(words: list[bytes], least: int = LEAST_LENGTH) -> list[tuple[int, int, int]]:
    """Runs of a text by start and period."""
    numbers: dict[bytes, int] = {}
    items = np.array([numbers.setdefault(w, len(numbers)) for w in words], dtype=np.int64)
    found = {(a + start, length, period) for a, b in repetitive_stretches(items, least)
             for start, length, period in all_runs(items[a:b].tolist(), least)}
    return sorted(found, key=lambda run: (run[0], run[2]))


def _scan(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 256):
            part = batch.slice(at, 256)
            runs, texts = [], []
            for text in part["text"].cast(pa.large_binary()):
                words = (text.as_py() or b"").split()  # at ASCII white space
                found = runs_of_words(words, least)
                if found:
                    kept = np.ones(len(words), dtype=bool)
                    for start, length, period in found:
                        kept[start + period: start + length] = False
                    words = [words[i] for i in np.flatnonzero(kept)]
                runs.append([{"start": s, "length": n, "period": p} for s, n, p in found])
                texts.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays([
                part["doc_id"], pa.array(runs, pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))),
                pa.array(texts, pa.binary())], ["doc_id", "runs", "collapsed"])


def periodic_runs(docs: DataFrame, least: int = LEAST_LENGTH) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` for every row of ``docs``.

    ``runs`` lists the start (from 0), length and smallest period, in words, of
    every stretch that repeats itself at least twice over ``least`` words or
    more and can't be extended, by start and period.  ``collapsed`` is the text
    with only the first period of each run, its words joined by one space.
    Null, empty and short texts have no runs; repeated rows each give a row."""
    schema = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed binary"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(partial(_scan, least=least), schema).withColumn(
        "collapsed", F.col("collapsed").cast("string"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: the number of runs, the longest one (of equally long
    ones the first, then that of the smallest period; nulls without a run), and
    SHA-256 digests of the list of runs and of the collapsed text."""
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    return periodic_runs(docs).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), "longest.length",
        (-F.col("longest.period")).alias("period"), F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
