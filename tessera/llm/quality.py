"""Document quality by attention over passages.

A document is a bag of passages of which only the whole has a label.  Every
passage is encoded from its letters, symbols and repetitions; gated attention
(a tanh branch times a sigmoid branch) learns from the document labels how much
each passage says, and the weighted mean of the encodings is scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .labelled import held_out, training_texts
from .storage import table
from .words import Words, words_of

PASSAGE_WORDS = 64
MAX_LABELLED = 4000
MAX_PASSAGES = 64
THRESHOLD = 0.7
_CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b"\n", b" \t", b".,;:", b"!?", b"|<>{}[]\\/=_",
            b"#$%&*@^~+", b"'\"()-", bytes(range(0xC2, 0xF5))]
_CLASS = np.full(256, len(_CLASSES), dtype=np.uint8)
for _k, _chars in enumerate(_CLASSES):
    _CLASS[list(_chars)] = _k


def passages(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages, and where each text's passages start (plus
    the end).  A text without words has no passage."""
    counts = np.diff(words.bounds)
    per_text = -(-counts // PASSAGE_WORDS)
    first = np.concatenate([[0], np.cumsum(per_text)])
    if not first[-1]:
        return np.zeros((0, len(_CLASSES) + 6)), first
    text = np.repeat(np.arange(len(counts)), per_text)
    begin = words.bounds[text] + (np.arange(first[-1]) - first[text]) * PASSAGE_WORDS
    end = np.append(begin[1:], len(words.starts))
    size = end - begin
    start, stop = words.starts[begin], words.ends[end - 1]
    n = (stop - start).astype(float)
    kind = _CLASS[words.raw]
    columns = []
    for k in range(len(_CLASSES)):
        held = np.concatenate([[0], np.cumsum(kind == k, dtype=np.int32)])
        columns.append((held[stop] - held[start]) / n)
    of = np.repeat(np.arange(len(begin)), size)
    h = words.hashes
    again = np.concatenate([[False], (h[1:] == h[:-1]) & (of[1:] == of[:-1])])
    keys = np.sort((of.astype(np.uint64) << np.uint64(40)) | (h >> np.uint64(24)))
    twice = keys[1:][keys[1:] == keys[:-1]] >> np.uint64(40)
    columns += [np.bincount(of, again, len(begin)) / size, np.bincount(twice.astype(np.int64), minlength=len(begin)) / size,
                size / PASSAGE_WORDS, n / size / 10, np.log1p(counts[text]) / 8, np.log1p(per_text[text]) / 8]
    return np.stack(columns, axis=1), first


@dataclass
class Attention:
    """Weights of the encoder, the two attention branches and the final score."""

    centre: np.ndarray
    scale: np.ndarray
    encode: np.ndarray
    encode_0: np.ndarray
    tanh: np.ndarray
    gate: np.ndarray
    gate_0: np.ndarray
    weigh: np.ndarray
    score: np.ndarray
    score_0: np.ndarray
    base: float  # share of label 1, the score of a text without words

    def forward(self, x: np.ndarray, first: np.ndarray) -> dict:
        """All steps for bags ``first[i]`` to ``first[i + 1]``, none empty."""
        bag = np.repeat(np.arange(len(first) - 1), np.diff(first))
        x = np.clip((x - self.centre) / self.scale, -8, 8)
        h = np.tanh(x @ self.encode + self.encode_0)
        t, g = np.tanh(h @ self.tanh), 1 / (1 + np.exp(-(h @ self.gate + self.gate_0)))
        e = (t * g) @ self.weigh
        e = np.exp(e - np.maximum.reduceat(e, first[:-1])[bag])
        a = e / np.add.reduceat(e, first[:-1])[bag]
        z = np.add.reduceat(a[:, None] * h, first[:-1])
        return {"bag": bag, "x": x, "h": h, "t": t, "g": g, "a": a, "z": z, "p": 1 / (1 + np.exp(-(z @ self.score + self.score_0[0])))}

    def scores(self, x: np.ndarray, first: np.ndarray) -> np.ndarray:
        out, full = np.full(len(first) - 1, self.base), np.diff(first) > 0
        if full.any():
            out[full] = self.forward(x, np.append(first[:-1][full], first[-1]))["p"]
        return out


def fit(x: np.ndarray, first: np.ndarray, labels: np.ndarray, hidden: int = 16, steps: int = 400, rate: float = 0.02, seed: int = 5) -> Attention:
    """Learn from bags with a label each, by Adam on the mean log loss."""
    full = np.diff(first) > 0
    y, first = labels[full].astype(float), np.append(first[:-1][full], first[-1])
    base = float(labels.mean()) if len(labels) else 0.5
    rng, d = np.random.default_rng(seed), x.shape[1]
    draw = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[0]), shape)
    m = Attention(x.mean(0) if len(x) else np.zeros(d), (x.std(0) if len(x) else np.zeros(d)) + 1e-3, draw(d, hidden), np.zeros(hidden), draw(hidden, hidden),
                  draw(hidden, hidden), np.zeros(hidden), draw(hidden), draw(hidden), np.array([np.log((base + 1e-3) / (1 - base + 1e-3))]), base)
    learned = [f.name for f in fields(m) if f.name not in ("centre", "scale", "base")]
    mean, square = ({k: np.zeros_like(getattr(m, k)) for k in learned} for _ in range(2))
    for step in range(1, steps + 1 if len(y) else 1):
        s = m.forward(x, first)
        bag, h, a = s["bag"], s["h"], s["a"]
        dp = (s["p"] - y) / len(y)
        dz = dp[:, None] * m.score
        da = (dz[bag] * h).sum(1)
        de = a * (da - np.add.reduceat(a * da, first[:-1])[bag])
        dtg = de[:, None] * m.weigh
        dt, dg = dtg * s["g"] * (1 - s["t"] ** 2), dtg * s["t"] * s["g"] * (1 - s["g"])
        dh = (a[:, None] * dz[bag] + dt @ m.tanh.T + dg @ m.gate.T) * (1 - h ** 2)
        slope = {"encode": s["x"].T @ dh, "encode_0": dh.sum(0), "tanh": h.T @ dt, "gate": h.T @ dg, "gate_0": dg.sum(0),
                 "weigh": (s["t"] * s["g"]).T @ de, "score": s["z"].T @ dp, "score_0": dp.sum(keepdims=True)}
        for k in learned:
            g = slope[k] + 1e-4 * getattr(m, k)
            mean[k] = 0.9 * mean[k] + 0.1 * g
            square[k] = 0.99 * square[k] + 0.01 * g * g
            getattr(m, k)[...] -= rate * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)
    return m


def _sampled_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in words_of(batch["text"]):
            x, first = passages(words)
            rows = []
            for a, b in zip(first[:-1], first[1:]):
                at = np.arange(a, b) if b - a <= MAX_PASSAGES else np.linspace(a, b - 1, MAX_PASSAGES).astype(int)
                rows.append(x[at].astype(np.float32).tobytes())
            yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(words.first, len(rows)), batch["label"].slice(words.first, len(rows)),
                                              pa.array(rows, pa.binary())], ["doc_id", "label", "passages"])


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", most: int = MAX_LABELLED) -> Attention:
    """Fit on at most ``most`` labelled documents; of a longer one,
    ``MAX_PASSAGES`` evenly spaced passages are learned from."""
    sample = training_texts(docs, labels, label, most).mapInArrow(_sampled_passages, "doc_id long, label int, passages binary")
    rows = sorted(sample.collect(), key=lambda r: (r.doc_id, r.label, r.passages))
    width = len(_CLASSES) + 6
    bags = [np.frombuffer(r.passages, dtype=np.float32).reshape(-1, width) for r in rows]
    return fit(np.concatenate([np.zeros((0, width)), *bags]), np.cumsum([0, *map(len, bags)]), np.array([r.label for r in rows]))


def score(docs: DataFrame, model: Attention, name: str = "score") -> DataFrame:
    """``docs`` with column ``name`` added or replaced, from whole texts.  Null
    texts and texts without words get the share of label 1 among the labelled
    documents."""
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(batch["text"]):
                found = model.scores(*passages(words))
                part = batch.slice(words.first, len(found))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found)], [*part.schema.names, name])

    others = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c != name])
    return others.mapInArrow(scored, T.StructType([*others.schema.fields, T.StructField(name, T.DoubleType())]))


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every row of ``documents``, learned from ``labels.quality``."""
    docs = table(spark, tables_dir, "documents")
    found = score(docs.select("doc_id", "text"), train(docs, table(spark, tables_dir, "labels")))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the documents whose score is below ``threshold``."""
    name = max(docs.columns, key=len) + "_score"  # no column of ``docs`` has it
    return score(docs, train(docs, labels), name).filter(F.col(name) >= threshold).drop(name)
