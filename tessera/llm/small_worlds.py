"""Near-copies among vectors, by hierarchical navigable small-world graphs.

Vectors are dealt into shards of bounded size, and each shard gets a graph: a
layer of links between near vectors, below ever sparser layers that lead to the
right neighbourhood.  Every shard is searched with the vectors of every other,
and each pair of shards meets once.  How widely a graph must be searched is
found by audits: vectors made at exactly the wanted similarity to random members
have to find them again.  A vector whose search ends in a crowd, with all that
it holds linked or nearly so, is compared with the whole shard instead, so no
group is cut off.

A task reports components and counts of links, never the links themselves, so
its output stays in proportion to its vectors however large a group is.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import components
from .storage import stored, table

LEAST = 0.9
SHARD_ROWS = 16_000
LINKS = 16
BEAM = 48
RECALL = 0.99
AUDITS = 512
_BATCH = 1024
CROWD = 0.05  # how far below a link the last vector of a full beam may be
_MARGIN = 1e-4  # of similarities in single precision


def _unit(x: np.ndarray) -> np.ndarray:
    x = x.astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)  # squares of very large and small numbers stay in range
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _best(ids: np.ndarray, near: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``n`` nearest of each row's candidates, nearest first."""
    if near.shape[1] > n:
        at = np.argpartition(-near, n - 1, axis=1)[:, :n]
        ids, near = np.take_along_axis(ids, at, 1), np.take_along_axis(near, at, 1)
    at = np.argsort(-near, axis=1, kind="stable")
    return np.take_along_axis(ids, at, 1), np.take_along_axis(near, at, 1)


class Graph:
    """A graph over unit vectors, with those of the sparser layers first."""

    def __init__(self, x: np.ndarray, layers: list[np.ndarray], beam: int) -> None:
        self.x, self.layers, self.beam = np.ascontiguousarray(x, dtype=np.float32), layers, beam

    @classmethod
    def build(cls, x: np.ndarray, least: float = LEAST, links: int = LINKS, beam: int = BEAM, seed: int = 5) -> tuple[Graph, np.ndarray]:
        """A graph and the order in which it holds the vectors."""
        rng = np.random.default_rng(seed)
        level = np.floor(-np.log(1 - rng.random(len(x))) / math.log(links)).astype(int)
        order = np.argsort(-level, kind="stable")
        graph = cls(x[order], [], beam)
        for lowest in range(level.max(initial=0), -1, -1):
            n = int((level >= lowest).sum())
            graph.layers.append(np.full((n, links if lowest else 2 * links), -1, dtype=np.int32))
            at = 0
            while at < n:
                to = min(n, at + max(min(at, _BATCH), _BATCH // 4))
                graph._insert(at, to)
                at = to
        graph._audit(rng, least)
        return graph, order

    def _insert(self, at: int, to: int) -> None:
        """Link vectors ``at`` to ``to`` with those before them and each other."""
        links, q = self.layers[-1], self.x[at:to]
        own = q @ q.T
        np.fill_diagonal(own, -np.inf)
        ids, near = _best(np.broadcast_to(np.arange(at, to), own.shape), own, min(self.beam, to - at))
        if at:
            found = self.search(q, at)
            ids, near = np.hstack([ids, found[0]]), np.hstack([near, found[1]])
        ids, near = _best(ids, near, self.beam)
        chosen = self._spread(ids, near, links.shape[1] // 2)
        row, column = np.nonzero(chosen)
        new, old = row + at, ids[row, column]
        links[at:to] = -1
        links[new, (np.cumsum(chosen, axis=1) - 1)[row, column]] = old
        # The same links from the other side; a vector with too many keeps the most useful ones.
        by_old = np.lexsort((-near[row, column], old))
        old, new = old[by_old], new[by_old]
        ends, first, count = np.unique(old, return_index=True, return_counts=True)
        place = np.arange(len(old)) - np.repeat(first, count)
        fits = place < 2 * links.shape[1]
        more = np.full((len(ends), 2 * links.shape[1]), -1, dtype=np.int32)
        more[np.repeat(np.arange(len(ends)), count)[fits], place[fits]] = new[fits]
        for a in range(0, len(ends), _BATCH):
            end = ends[a: a + _BATCH]
            all_ids = np.sort(np.hstack([links[end], more[a: a + _BATCH]]), axis=1)
            all_ids[:, 1:][all_ids[:, 1:] == all_ids[:, :-1]] = -1
            near = np.where(all_ids < 0, -np.inf, np.einsum("nkd,nd->nk", self.x[all_ids], self.x[end]))
            all_ids, near = _best(all_ids, near, all_ids.shape[1])
            kept = np.isfinite(near)
            full = kept.sum(axis=1) > links.shape[1]
            kept[full] = self._spread(all_ids[full], near[full], links.shape[1])
            row, column = np.nonzero(kept)
            links[end] = -1
            links[end[row], (np.cumsum(kept, axis=1) - 1)[row, column]] = all_ids[row, column]

    def _spread(self, ids: np.ndarray, near: np.ndarray, most: int) -> np.ndarray:
        """Which candidates to link: those nearer to the vector than to any
        candidate linked before them, so that links lead in all directions."""
        chosen, covered = np.zeros(ids.shape, dtype=bool), np.full(ids.shape, -np.inf, dtype=np.float32)
        between = np.matmul(self.x[ids], self.x[ids].transpose(0, 2, 1))
        for k in range(ids.shape[1]):
            chosen[:, k] = (covered[:, k] < near[:, k]) & np.isfinite(near[:, k]) & (chosen.sum(axis=1) < most)
            np.maximum(covered, np.where(chosen[:, k, None], between[:, k], -np.inf), out=covered)
        return chosen

    def search(self, q: np.ndarray, size: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The vectors found nearest to each row of ``q``, nearest first, and
        their similarities; -1 stands for none."""
        entry = np.zeros(len(q), dtype=np.int32)
        for links in self.layers[:-1]:
            entry = self._walk(q, links, entry, 1, len(links))[0][:, 0]
        size = size or len(self.layers[-1])
        entry[entry >= size] = 0  # not inserted yet
        return self._walk(q, self.layers[-1], entry, self.beam, size)

    def _walk(self, q: np.ndarray, links: np.ndarray, entry: np.ndarray, beam: int, size: int) -> tuple[np.ndarray, np.ndarray]:
        """All searches take a step together: each follows the links of the
        nearest vector that it has not left yet, until none of the ``beam``
        nearest is left."""
        n = len(q)
        ids, near, left = np.full((n, beam), -1, dtype=np.int32), np.full((n, beam), -np.inf, dtype=np.float32), np.zeros((n, beam), dtype=bool)
        ids[:, 0], near[:, 0] = entry, np.einsum("nd,nd->n", self.x[entry], q)
        seen = np.zeros((n, size), dtype=bool)
        seen[np.arange(n), entry] = True
        on = np.arange(n)
        while True:
            waiting = np.where(left[on], -np.inf, near[on])
            pick = waiting.argmax(axis=1)
            go = np.isfinite(waiting[np.arange(len(on)), pick])
            on, pick = on[go], pick[go]
            if not len(on):
                return _best(ids, near, beam)
            left[on, pick] = True
            to = links[ids[on, pick]]
            new = (to >= 0) & ~seen[on[:, None], to]
            row, column = np.nonzero(new)
            seen[on[row], to[row, column]] = True
            found = np.full(to.shape, -np.inf, dtype=np.float32)
            found[row, column] = np.einsum("nd,nd->n", self.x[to[row, column]], q[on[row]])
            # Only searches that found something nearer than the last of their beam change.
            better = found.max(axis=1) > near[on].min(axis=1)
            at = on[better]
            all_near = np.hstack([near[at], found[better]])
            keep = np.argpartition(-all_near, beam - 1, axis=1)[:, :beam]
            near[at] = np.take_along_axis(all_near, keep, 1)
            ids[at] = np.take_along_axis(np.hstack([ids[at], to[better]]), keep, 1)
            left[at] = np.take_along_axis(np.hstack([left[at], np.zeros(to[better].shape, dtype=bool)]), keep, 1)

    def _audit(self, rng: np.random.Generator, least: float) -> None:
        """Widen the beam until vectors at the wanted similarity are found."""
        members = rng.integers(0, len(self.x), min(AUDITS, len(self.x)))
        x = self.x[members]
        aside = rng.normal(size=x.shape)
        aside -= (aside * x).sum(axis=1, keepdims=True) * x
        length = np.linalg.norm(aside, axis=1, keepdims=True)
        probes = (least * x + math.sqrt(1 - least ** 2) * aside / np.where(length > 0, length, 1)).astype(np.float32)
        while self.beam < len(self.x):
            ids, near = self.search(probes)
            # Vectors that end in a crowd are compared with the whole shard.
            if ((ids == members[:, None]).any(axis=1) | (near[:, -1] >= least - CROWD)).mean() >= RECALL:
                break
            self.beam *= 2


def _merged(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels (each the place of one member) after linking places ``a`` and ``b``."""
    while True:
        low, high = np.minimum(labels[a], labels[b]), np.maximum(labels[a], labels[b])
        if (low == high).all():
            return labels
        to = np.arange(len(labels))
        np.minimum.at(to, high, low)
        while (to[to] != to).any():
            to = to[to]
        labels = to[labels]


def _links(asked: np.ndarray, asked_copies: np.ndarray, held: np.ndarray, held_copies: np.ndarray, graph: Graph, least: float, same: bool):
    """Linked vectors of each side, copies counted, and labels of what is linked
    over both sides.  ``same``: both sides are one shard."""
    n, m = len(asked), len(held)
    counts, labels = np.zeros(n + m, dtype=np.int64), np.arange(n + m)
    full, pairs = np.zeros(n, dtype=bool), []
    for at in range(0, n, _BATCH):
        ids, near = graph.search(asked[at: at + _BATCH].astype(np.float32))
        full[at: at + _BATCH] = near[:, -1] >= least - CROWD
        row, column = np.nonzero((near >= least - _MARGIN) & ~full[at: at + _BATCH, None])
        a, b = row + at, ids[row, column]
        sure = np.einsum("nd,nd->n", asked[a], held[b]) >= least
        pairs.append(np.stack([a[sure], b[sure]]))
    a, b = np.hstack(pairs)
    if same:  # found from either side; vectors that are compared with all count theirs below
        fair = (a != b) & ~full[a] & ~full[b]
        a, b = np.unique(np.sort(np.stack([a[fair], b[fair]]), axis=0), axis=1)
    np.add.at(counts, a, held_copies[b])
    np.add.at(counts, n + b, asked_copies[a])
    labels = _merged(labels, a, n + b)
    rest = np.flatnonzero(full)
    for at in range(0, len(rest), _BATCH // 8):
        a = rest[at: at + _BATCH // 8]
        linked = asked[a] @ held.T >= least
        if same:
            linked[np.arange(len(a)), a] = False
        counts[a] += linked @ held_copies
        counts[n:] += np.where(full, 0, asked_copies[a] @ linked) if same else asked_copies[a] @ linked
        row, column = np.nonzero(linked)
        labels = _merged(labels, a[row], n + column)
    return counts, labels


def _numbers(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


_SHARD = "shard int, ids binary, copies binary, vectors binary, layers array<binary>, beam int"


def _shard(rows: pa.Table, least: float) -> pa.Table:
    """One row with a shard's vectors and graph."""
    raw = _numbers(rows["embedding"])
    graph, order = Graph.build(_unit(raw), least)
    single = raw.astype(np.float32)
    raw = single if (single == raw).all() else raw  # half the size where nothing is lost
    return pa.table({
        "shard": rows["shard"][:1].cast(pa.int32()), "ids": [rows["node"].to_numpy()[order].tobytes()],
        "copies": [rows["copies"].to_numpy()[order].tobytes()], "vectors": [raw[order].tobytes()],
        "layers": pa.array([[layer.tobytes() for layer in graph.layers]], pa.list_(pa.binary())), "beam": pa.array([graph.beam], pa.int32())})


def _meet(shards: pa.Table, width: int, least: float) -> pa.Table:
    """Links within a shard, or between two: per vector its number of links and
    another member of its component."""
    def opened(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ids = np.frombuffer(row["ids"], dtype=np.int64)
        kind = np.float32 if len(row["vectors"]) == 4 * width * len(ids) else np.float64
        return ids, np.frombuffer(row["copies"], dtype=np.int64), _unit(np.frombuffer(row["vectors"], dtype=kind).reshape(len(ids), width))

    rows = shards.sort_by("shard").to_pylist()
    ids, copies, x = opened(rows[0])
    other_ids, other_copies, y = opened(rows[-1]) if len(rows) > 1 else (ids, copies, x)
    layers = [np.frombuffer(layer, dtype=np.int32) for layer in rows[-1]["layers"]]
    layers = [layer.reshape(-1, LINKS if k < len(layers) - 1 else 2 * LINKS) for k, layer in enumerate(layers)]
    counts, labels = _links(x, copies, y, other_copies, Graph(y, layers, rows[-1]["beam"]), least, len(rows) == 1)
    nodes = np.concatenate([ids, other_ids])
    found = np.flatnonzero(counts)
    return pa.table({"node": nodes[found], "other": nodes[labels[found]], "n": counts[found]})


def near_copies(vectors: DataFrame, least: float = LEAST, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Per row of ``vectors`` (``vec_id``, ``embedding``): ``vec_id``, the number
    of other rows with a cosine of ``least`` or more (``n_links``), the smallest
    ``vec_id`` reachable by such links (``component_id``), and whether the row is
    that one (``kept``).

    Vectors that are null, zero, of another length than most, or hold null or
    non-finite components link with nothing; neither do rows without ``vec_id``,
    which are kept.  Equal vectors are compared once, for all their rows.  A
    ``vec_id`` with several vectors has the links of all of them.
    """
    v = F.col("embedding")
    usable = F.col("vec_id").isNotNull() & v.isNotNull() & ~F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists(v, lambda x: x != 0)
    rows = vectors.select("vec_id", "embedding")
    width = rows.filter(usable).groupBy(F.size(v).alias("n")).count().orderBy(F.desc("count"), "n").first()
    if width is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    usable = F.coalesce(usable & (F.size(v) == width.n), F.lit(False))
    groups = stored(rows.filter(usable).groupBy("embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), "vectors")
    n = math.ceil(groups.count() / shard_rows)
    shards = stored(groups.withColumn("shard", F.pmod(F.xxhash64("node", "embedding"), F.lit(n)).cast("int")).groupBy("shard")
                    .applyInArrow(lambda rows: _shard(rows, least), _SHARD), "shards")
    pair = F.explode(F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda k: F.struct(F.least("shard", k).alias("a"), F.greatest("shard", k).alias("b"))))
    met = stored(shards.select(pair.alias("pair"), "*").select("pair.*", *shards.columns).groupBy("a", "b")
                 .applyInArrow(lambda pair: _meet(pair, width.n, least), "node long, other long, n long"), "links")
    # Copies of one vector are linked too.  A vec_id with several vectors is one node.
    group = groups.select(F.col("embedding").alias("e"), "node", "copies")
    placed = rows.filter(usable).join(group, F.col("embedding") == F.col("e")).select("vec_id", "node", "copies")
    placed = stored(placed, "placed")
    found = components(met.select(F.col("node").alias("a"), F.col("other").alias("b")).unionByName(
        placed.filter("copies > 1").select(F.col("vec_id").alias("a"), F.col("node").alias("b"))))
    linked = met.groupBy("node").agg(F.sum("n").alias("n"))
    result = (placed.join(linked, "node", "left").join(found.select(F.col("node").alias("vec_id"), "component"), "vec_id", "left")
              .select("vec_id", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id")))
    rest = rows.filter(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return result.unionByName(rest).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def near_copies_of_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-copies among all ``embeddings``."""
    return near_copies(table(spark, tables_dir, "embeddings"))
