"""Toxicity from the nearest labelled examples.

Examples and documents are TF-IDF vectors over all terms of the examples; a term
weighs more the more it says about the label, for or against.  Terms of few
examples come first, from an inverted index.  Similar examples share a block,
which keeps the highest weight of each term that many examples have.  These
bound the cosines in a block from above, so only blocks that may hold one of the
nearest are read for such terms, and the nearest are exact.  They vote with their
similarity, and votes are calibrated on the examples themselves, each leaving
itself out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .labelled import held_out, training_texts
from .storage import stored, table
from .words import _POWERS, _VALUES, Words, mixed, words_of

MAX_LABELLED = 8000
LEAST_GAIN = 1e-4
PREFIXES = (4, 5, 6, 8)
NEIGHBOURS = 15
COMMON = 1 / 24
BLOCK = 16  # least examples in a block
MOST_BLOCKS = 64
PIVOTS = 48
TEXT_BITS = 20
THRESHOLD = 0.3


def terms_of(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Terms of all texts as 64-bit hashes, and the text of each: the word
    without punctuation around it, and its first bytes at several lengths."""
    data, up = words.data, _POWERS.to(len(words.data) + 1)
    letter = np.append(((data >= 97) & (data <= 122)) | (data >= 128), False)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_VALUES[data] * up[0][: len(data)], dtype=np.uint64)])
    edges = np.flatnonzero(np.diff(np.concatenate([[False], letter]).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    text = np.searchsorted(words.text_bounds, starts, side="right") - 1
    # A run of letters over the seam of two texts is cut there.
    ends = np.minimum(ends, words.text_bounds[text + 1])
    hashes, owners = [], []
    for n in (*PREFIXES, None):
        long = slice(None) if n is None else ends - starts > n
        a, b = starts[long], ends[long] if n is None else starts[long] + n
        hashes.append(mixed((sums[b] - sums[a]) * up[1][a] + np.uint64(n or 0)))
        owners.append(text[long])
    return np.concatenate(hashes), np.concatenate(owners)


def _counts(hashes: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (text, term) pairs by text, and how often each occurs.  Terms
    keep 44 bits of their hash, to be sorted in one number with the text; a
    batch has far less than a million texts."""
    low = np.uint64((1 << TEXT_BITS) - 1)
    both = np.sort((hashes & ~low) | owners.astype(np.uint64))
    new = np.flatnonzero(np.concatenate([[True], both[1:] != both[:-1]])) if len(both) else np.zeros(0, int)
    count, both = np.diff(np.append(new, len(both))), both[new]
    owner = (both & low).astype(np.int64)
    order = np.argsort(owner.astype(np.uint16) if len(owner) and owner.max() < 1 << 16 else owner, kind="stable")
    return owner[order], (both >> np.uint64(TEXT_BITS)).astype(np.int64)[order], count[order]


def _runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size says."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def _kth_largest(scores: np.ndarray, k: int) -> np.ndarray:
    """The k-th largest number of each row.  It is at least the k-th largest
    maximum of groups of columns, so few numbers are left to be ordered."""
    n = scores.shape[1]
    tops = np.maximum.reduceat(scores, np.arange(0, n, max(1, n // (4 * k))), axis=1)
    floors = np.partition(tops, -k, axis=1)[:, -k]
    return np.array([np.partition(row[row >= floor], -k)[-k] for row, floor in zip(scores, floors)], dtype=scores.dtype)


def _term_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        labels = batch["label"].to_numpy()
        for words in words_of(batch["text"]):
            owner, term, _ = _counts(*terms_of(words))
            distinct, at = np.unique(term, return_inverse=True)
            toxic = np.bincount(at, labels[words.first + owner], len(distinct)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(distinct), pa.array(toxic), pa.array(np.bincount(at, minlength=len(distinct)))],
                                             ["term", "ones", "docs"])


class Index:
    """Labelled examples in an inverted index."""

    def __init__(self, terms: np.ndarray, idf: np.ndarray, base: float) -> None:
        order = np.argsort(terms)
        self.terms, self.idf = terms[order], idf[order]
        self.base = self.bare = base
        self.ids, self.labels, self.matrix = np.zeros(0, np.int64), np.zeros(0), None

    def vectors(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Unit vectors of all texts: where each starts, its terms, their weights."""
        owner, term, count = _counts(*terms_of(words))
        at = np.minimum(np.searchsorted(self.terms, term), len(self.terms) - 1)
        known = self.terms[at] == term if len(self.terms) else np.zeros(len(term), dtype=bool)
        owner, term, count = owner[known], at[known], count[known]
        weight = (1 + np.log(count)) * self.idf[term]
        n = len(words.bounds) - 1
        length = np.sqrt(np.bincount(owner, weight ** 2, n))
        return np.searchsorted(owner, np.arange(n + 1)), term, weight / length[owner]

    def add(self, ids: np.ndarray, labels: np.ndarray, first: np.ndarray, term: np.ndarray, weight: np.ndarray) -> None:
        """Take the examples; the vector of number i is ``first[i]`` to ``first[i + 1]``."""
        sizes = np.diff(first)
        bare = labels[sizes == 0]
        self.bare = (bare.sum() + self.base) / (len(bare) + 1)
        ids, labels, sizes = ids[sizes > 0], labels[sizes > 0].astype(float), sizes[sizes > 0]
        if not len(ids):
            return
        # Each example goes next to others that are closest to the same one of a few.
        starts, like = np.cumsum(sizes) - sizes, []
        for i in np.linspace(0, len(ids) - 1, min(PIVOTS, len(ids))).astype(int):
            one = np.zeros(len(self.terms), dtype=np.float32)
            one[term[starts[i]: starts[i] + sizes[i]]] = weight[starts[i]: starts[i] + sizes[i]]
            like.append(np.add.reduceat(one[term] * weight, starts))
        order = np.lexsort((-np.max(like, axis=0), np.argmax(like, axis=0)))
        self.ids, self.labels = ids[order], labels[order]
        example = np.repeat(np.argsort(order).astype(np.int32), sizes)
        by_term = np.argsort(term.astype(np.int64) * len(ids) + example)
        self.example, self.weight = example[by_term], weight[by_term].astype(np.float32, copy=False)
        self.held = np.append(0, np.cumsum(np.bincount(term, minlength=len(self.terms))))
        self.matrix = self.row = self.block = self.high = self.length = None  # made again where they are used, not sent

    def _open(self) -> None:
        """Put terms that many examples share in a matrix for each block."""
        held = np.diff(self.held)
        self.size = max(BLOCK, -(-len(self.ids) // MOST_BLOCKS))
        blocks = -(-len(self.ids) // self.size)
        self.block = np.arange(blocks * self.size) // self.size  # of each example
        self.example = self.example.astype(np.intp)  # as NumPy counts places
        common = held > max(1, COMMON * len(self.ids))
        self.row = np.where(common, np.cumsum(common) - 1, -1)
        here = np.repeat(common, held)
        example, weight = self.example[here], self.weight[here]
        self.matrix = np.zeros((blocks, int(common.sum()), self.size), dtype=np.float32)
        self.matrix[self.block[example], np.repeat(self.row[common], held[common]), example % self.size] = weight
        self.high = self.matrix.max(axis=2).T.copy()  # highest weight of each term in each block
        self.length = np.sqrt(np.bincount(example, weight.astype(float) ** 2, len(self.block))).astype(np.float32)

    def cosines(self, first: np.ndarray, term: np.ndarray, weight: np.ndarray, k: int) -> np.ndarray:
        """Cosine of each vector (a row) with each example (a column), right for
        the ``k`` nearest; 0 in blocks that can't hold one of them."""
        if self.matrix is None:
            self._open()
        vector = np.repeat(np.arange(len(first) - 1), np.diff(first))
        term, weight = term[first[0]: first[-1]], weight[first[0]: first[-1]].astype(np.float32)
        row = self.row[term]
        dense = np.zeros((len(first) - 1, len(self.high)), dtype=np.float32)
        dense[vector[row >= 0], row[row >= 0]] = weight[row >= 0]
        vector, term, weight = vector[row < 0], term[row < 0], weight[row < 0]
        bounds = np.searchsorted(vector, np.arange(len(dense) + 1))
        scores = np.empty((len(dense), len(self.block)), dtype=np.float32)
        for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
            scores[i] = self._rare(term[a:b], weight[a:b])
        # Common terms only add to these sums, so the k nearest reach at least the k-th largest of them.
        k = min(k, scores.shape[1])
        least = _kth_largest(scores, k)[:, None] - np.float32(2e-5)
        # They add no more than the highest weights of the block would, nor than the product of both lengths.
        most = np.sqrt(np.einsum("ij,ij->i", dense, dense))[:, None] * self.length
        most = np.minimum(most, (dense @ self.high)[:, self.block], out=most)
        most += scores
        by_block = scores.reshape(len(scores), -1, self.size)
        read = (most >= least).reshape(by_block.shape).any(axis=2)
        for block, matrix in enumerate(self.matrix):
            of = np.flatnonzero(read[:, block])
            by_block[of, block] += dense[of] @ matrix
        by_block[~read] = 0
        return scores[:, :len(self.ids)].round(5)

    def _rare(self, term: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """What terms outside the matrix add to the cosines of one vector."""
        sizes = self.held[term + 1] - self.held[term]
        place = _runs(self.held[term], sizes)
        return np.bincount(self.example[place], np.repeat(weight, sizes) * self.weight[place], len(self.block))

    def votes(self, first: np.ndarray, term: np.ndarray, weight: np.ndarray, leave: np.ndarray | None = None) -> tuple[np.ndarray, list[np.ndarray]]:
        """Share of label 1 among the nearest examples of each vector, each by
        its similarity, and these examples, ties to the smaller identifier.  The
        base share counts as one distant neighbour.  With ``leave``, the vectors
        are the examples at these places, and none is its own neighbour."""
        scores = self.cosines(first, term, weight, NEIGHBOURS + (leave is not None))
        if leave is not None:
            scores[np.arange(len(scores)), leave] = 0
        k = min(NEIGHBOURS, scores.shape[1])
        votes, nearest = np.zeros(len(scores)), []
        for i, (row, least) in enumerate(zip(scores, _kth_largest(scores, k))):
            near = np.flatnonzero(row >= max(least, 1e-5))
            near = near[np.lexsort((self.ids[near], -row[near]))][:k]
            votes[i] = (row[near] @ self.labels[near] + 0.05 * self.base) / (row[near].sum() + 0.05)
            nearest.append(near)
        return votes, nearest

    def score(self, first: np.ndarray, term: np.ndarray, weight: np.ndarray, knots: np.ndarray) -> tuple[np.ndarray, list[list[int]]]:
        """Calibrated scores and the examples they rest on."""
        scores, evidence = np.full(len(first) - 1, float(self.bare)), []
        for at in range(0, len(scores) if len(self.ids) else 0, 256):
            part = first[at: at + 257]
            votes, nearest = self.votes(part, term, weight)
            scores[at: at + 256] = np.where(np.diff(part) > 0, np.interp(votes, *knots.T), self.bare)
            evidence += [self.ids[near[:3]].tolist() for near in nearest]
        return scores, evidence or [[]] * len(scores)


@dataclass
class Model:
    """An index, sent to the executors once, and the curve from votes to scores."""

    index: Broadcast[Index]
    knots: np.ndarray


def _rising(votes: np.ndarray, labels: np.ndarray, base: float) -> np.ndarray:
    """Knots (vote, share of label 1) of a rising curve through the examples:
    neighbouring groups that fall are pooled."""
    groups: list[list[float]] = []
    for part in np.array_split(np.argsort(votes, kind="stable"), max(1, len(votes) // 10)):
        if len(part):
            groups.append([votes[part].sum(), labels[part].sum() + base, len(part) + 1.0, float(len(part))])
        while len(groups) > 1 and groups[-2][1] / groups[-2][2] >= groups[-1][1] / groups[-1][2]:
            last = groups.pop()
            groups[-1] = [x + y for x, y in zip(groups[-1], last)]
    return np.array([[g[0] / g[3], g[1] / g[2]] for g in groups] or [[0.0, base]])


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", most: int = MAX_LABELLED) -> Model:
    """Index at most ``most`` labelled documents over all their terms."""
    sample = stored(training_texts(docs, labels, label, most), "labelled")
    total, ones = sample.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    base = (ones + 1) / (total + 2)
    known = (sample.mapInArrow(_term_classes, "term long, ones long, docs long").groupBy("term").agg(F.sum("ones").alias("ones"), F.sum("docs").alias("docs"))).toArrow()
    term, ones, held = (known[c].to_numpy() for c in ("term", "ones", "docs"))
    # How much likelier the label of a document with the term is at the term's own share than at the base share.
    share = (ones + 2 * base) / (held + 2)
    gain = share * np.log(share / base) + (1 - share) * np.log((1 - share) / (1 - base))
    index = Index(term, np.log((total + 1) / held) * np.sqrt(np.maximum(gain, LEAST_GAIN)), base)

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(batch["text"]):
                first, term, weight = index.vectors(words)
                lists = [pa.ListArray.from_arrays(first.astype(np.int32), pa.array(x)) for x in (term.astype(np.int32), weight.astype(np.float32))]
                yield pa.RecordBatch.from_arrays([*[batch[c].slice(words.first, len(first) - 1) for c in ("doc_id", "label")], *lists],
                                                 ["doc_id", "label", "terms", "weights"])

    found = sample.mapInArrow(vectors, "doc_id long, label int, terms array<int>, weights array<float>").toArrow()
    found = found.sort_by([("doc_id", "ascending"), ("label", "ascending")]).combine_chunks()
    terms, weights = (pa.concat_arrays(found[c].chunks) if found[c].num_chunks else pa.array([], found[c].type) for c in ("terms", "weights"))
    first = np.concatenate([[0], np.cumsum(terms.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
    index.add(found["doc_id"].to_numpy(), found["label"].to_numpy(), first, *(x.flatten().to_numpy(zero_copy_only=False) for x in (terms, weights)))
    del found, terms, weights
    shared = docs.sparkSession.sparkContext.broadcast(index)
    return Model(shared, _calibrated(shared, sample) if len(index.ids) else np.array([[0.0, base], [1.0, base]]))


def _calibrated(shared: Broadcast[Index], sample: DataFrame) -> np.ndarray:
    """The curve from votes to scores.  Tasks find the votes on the examples,
    which takes more memory than the index itself."""
    def votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        by_id = np.argsort(index.ids, kind="stable")
        for batch in batches:
            for words in words_of(batch["text"]):
                first, term, weight = index.vectors(words)
                ids = batch["doc_id"].slice(words.first, len(first) - 1).to_numpy()
                place = by_id[np.minimum(np.searchsorted(index.ids, ids, sorter=by_id), len(by_id) - 1)]
                for at in range(0, len(ids), 256):
                    part = first[at: at + 257]
                    known = np.diff(part) > 0  # texts without terms are no examples
                    found, _ = index.votes(part, term, weight, place[at: at + 256])
                    yield pa.RecordBatch.from_arrays([pa.array(place[at: at + 256][known]), pa.array(found[known])], ["place", "vote"])

    found = sample.select("doc_id", "text").mapInArrow(votes, "place long, vote double").toArrow().sort_by("place")
    return _rising(found["vote"].to_numpy(), shared.value.labels[found["place"].to_numpy()], shared.value.base)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``score`` and ``evidence`` (identifiers
    of the nearest examples).  Whole texts are read.  Null texts and texts
    without a known term get the share of label 1 among such examples."""
    shared, knots = model.index, model.knots

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            for words in words_of(batch["text"]):
                first, term, weight = index.vectors(words)
                scores, evidence = index.score(first, term, weight, knots)
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"].slice(words.first, len(scores)), pa.array(scores, pa.float64()),
                    pa.array(evidence, pa.list_(pa.int64()))], ["doc_id", "score", "evidence"])

    return docs.select("doc_id", "text").mapInArrow(scored, "doc_id long, score double, evidence array<long>")


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every row of ``documents``, learned from ``labels.toxic``."""
    docs = table(spark, tables_dir, "documents")
    return score(docs, train(docs, table(spark, tables_dir, "labels"))).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "evidence")
