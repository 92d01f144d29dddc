"""Byte-pair encoding as a streaming transducer, and incremental decoding.

What a merge does at one place depends on later characters only through merges
of higher priority next to it.  Following the merge list once gives the number
of characters after which nothing to the left can change: the sufficient
lookahead.  A run of characters is therefore encoded block by block, and tokens
that end before the lookahead are emitted at once, so memory does not grow with
the run.  Decoding feeds the bytes of each token to a UTF-8 state machine that
emits characters as they become complete.

The rules by which a tokenizer file normalises a text and splits it into runs
are applied by the ``tokenizers`` library; merges and decoding are done here.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from itertools import accumulate, chain, islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from .storage import table

WORD_FILE = "word_bpe_49k.json"
BLOCK = 512
CACHED_WORDS = 300_000
_SHIFT = 20
_LOW = (1 << _SHIFT) - 1
_NEVER = 1 << 62


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level
    vocabularies: itself where printable in Latin-1, else the next from 256."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


def sufficient_lookahead(merges: Iterable[tuple[str, str]], suffix: str = "") -> int:
    """Characters to read after a token before it is certain.

    ``seen[x]`` is how far past a token ``x`` one must read to know whether it
    is formed and still free.  Merging ``a`` and ``b`` needs that of both; from
    then on ``a`` and ``b`` are free only if that merge did not happen."""
    seen: dict[str, int] = {}
    length = lambda x: len(x) - (len(suffix) if suffix and x.endswith(suffix) else 0)
    for a, b in merges:
        past = 0 if suffix and b.endswith(suffix) else max(seen.get(b, 0), seen.get(a, 0) - length(b))
        seen[a + b] = max(seen.get(a + b, 0), past)
        seen[a] = max(seen.get(a, 0), length(b) + past)
        seen[b] = max(seen.get(b, 0), past)
    return max(seen.values(), default=0)


def _with_room(known: dict, most: int) -> dict:
    """``known`` without its older half, if it is full."""
    if len(known) >= most:
        for key in list(islice(known, most // 2)):
            del known[key]
    return known


class Codec:
    """Encoder and decoder of one tokenizer file, given as its JSON text."""

    def __init__(self, spec: str) -> None:
        from tokenizers import Tokenizer

        rules, model = json.loads(spec), json.loads(spec)["model"]
        self.library = Tokenizer.from_str(spec)
        self.vocabulary: dict[str, int] = model["vocab"]
        self.suffix = model.get("end_of_word_suffix") or ""
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.lookahead = sufficient_lookahead(merges, self.suffix)
        v = self.vocabulary
        # Pair of ids -> rank and id of what they merge to, in one number.
        self.pairs = {v[a] << _SHIFT | v[b]: rank << _SHIFT | v[a + b] for rank, (a, b) in reversed(list(enumerate(merges)))}
        added = {t["content"]: t["id"] for t in rules["added_tokens"]}
        self.added = added
        self.added_pattern = re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        self.lengths = {i: len(t) - (len(self.suffix) if self.suffix and t.endswith(self.suffix) else 0) for t, i in v.items()}
        tokens = {i: t for t, i in (v | added).items()}
        self.numbers = {i: str(i) for i in tokens}
        # Without a decoder in the file, tokens are written as they are with a space between them.
        self.spaced = rules.get("decoder") is None
        alphabet = byte_characters()
        self.bytes = {i: t.encode() if self.spaced or t in added else bytes(alphabet[c] for c in t) for i, t in tokens.items()}
        # Where white space only separates, words can be encoded, and remembered, one by one.
        self.by_word = self._runs(" a  b") == self._runs("a") + self._runs("b")
        self.words: dict[str, tuple[int, ...]] = {}
        self.runs: dict[str, tuple[int, ...]] = {}

    def _runs(self, text: str) -> list[str]:
        if self.library.normalizer is not None:
            text = self.library.normalizer.normalize_str(text)
        return [run for run, _ in self.library.pre_tokenizer.pre_tokenize_str(text)]

    def _merge(self, ids: list[int]) -> list[int]:
        """Apply merges, the highest priority and then the leftmost first."""
        get = self.pairs.get
        due = [get(a << _SHIFT | b, _NEVER) for a, b in zip(ids, ids[1:])]
        while due and (best := min(due)) != _NEVER:
            at = due.index(best)
            ids[at: at + 2] = [best & _LOW]
            del due[at]
            if at < len(due):
                due[at] = get(ids[at] << _SHIFT | ids[at + 1], _NEVER)
            if at:
                due[at - 1] = get(ids[at - 1] << _SHIFT | ids[at], _NEVER)
        return ids

    def stream(self, run: Iterable[str], block: int = BLOCK) -> Iterator[int]:
        """Ids of one run of characters, each emitted once it is certain."""
        held: list[int] = []
        last = None
        for character in run:
            if last is not None:
                held.append(self.vocabulary[last])
                if len(held) >= block + self.lookahead:
                    done = 0
                    for token in self._merge(list(held)):
                        if done + self.lengths[token] + self.lookahead > len(held):
                            break
                        done += self.lengths[token]
                        yield token
                    del held[:done]
            last = character
        if last is not None:
            yield from self._merge([*held, self.vocabulary[last + self.suffix]])

    def _ids(self, text: str) -> Iterator[int]:
        for part in self.added_pattern.split(text) if self.added_pattern else [text]:
            if part in self.added:
                yield self.added[part]
            elif part:
                for run in self._runs(part):
                    yield from self.stream(run)

    def _new_words(self, words: list[str]) -> Iterator[tuple[int, ...]]:
        """Ids of each word.  The words are split into runs in one call, and runs are remembered too."""
        text = " ".join(words)
        known = _with_room(self.runs, CACHED_WORDS)
        special = bool(self.added and self.added_pattern.search(text))
        if self.library.normalizer is not None:
            text = self.library.normalizer.normalize_str(text)
        parts = text.split(" ")
        if special or len(parts) != len(words):
            yield from (tuple(self._ids(word)) for word in words)
            return
        runs = iter(self.library.pre_tokenizer.pre_tokenize_str(text))
        run, (start, _) = next(runs, ("", (len(text), 0)))
        for end in accumulate(len(part) + 1 for part in parts):
            found: tuple[int, ...] = ()
            while start < min(end, len(text)):
                ids = known.get(run)
                if ids is None:
                    ids = known[run] = tuple(self.stream(run))
                found += ids
                run, (start, _) = next(runs, ("", (len(text), 0)))
            yield found

    def encode(self, text: str) -> list[int]:
        """Ids of a text; literal special tokens in it become their ids."""
        if not self.by_word:
            return list(self._ids(text))
        # str.split() also splits at the separators U+001C to U+001F, which are no white space here.
        words = re.split(r"[^\S\x1c-\x1f]+", text) if re.search("[\x1c-\x1f]", text) else text.split()
        known = _with_room(self.words, CACHED_WORDS)
        new = [word for word in dict.fromkeys(words) if word not in known]
        long = {word: tuple(self._ids(word)) for word in new if len(word) > 64}
        short = [word for word in new if word not in long] if long else new
        if short:
            known.update(zip(short, self._new_words(short)))
        return list(chain.from_iterable([long[w] if w in long else known[w] for w in words] if long else map(known.__getitem__, words)))

    def decode(self, ids: Iterable[int], step: int = 4096) -> Iterator[str]:
        """The text of ids, in pieces; invalid bytes become U+FFFD."""
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        table, gap, ids = self.bytes, b" " if self.spaced else b"", list(ids)
        for at in range(0, len(ids), step):
            yield machine.decode((gap if at else b"") + gap.join([table[i] for i in ids[at: at + step]]))
        yield machine.decode(b"", final=True)


@lru_cache(2)
def codec(spec: str) -> Codec:
    """One codec per Python worker, with the words it has seen."""
    return Codec(spec)


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer file's JSON text, by default ``word_bpe_49k.json`` in the
    folder that ``TOKENIZER_DIR`` names.  It is read once, where the job is
    planned, and goes to the executors with the tasks."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], WORD_FILE), encoding="utf-8") as file:
        return file.read()


def _encode(batches: Iterator[pa.RecordBatch], spec: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 256):
            part = batch.slice(at, 256)
            ids = [codec(spec).encode(t or "") for t in part["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])


def _decode(batches: Iterator[pa.RecordBatch], spec: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = ["".join(codec(spec).decode(ids or [])) for ids in batch["ids"].to_pylist()]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.string())], ["doc_id", "text"])


def _digests(batches: Iterator[pa.RecordBatch], spec: str) -> Iterator[pa.RecordBatch]:
    own = codec(spec)
    numbers = own.numbers
    for batch in batches:
        counts, encoded, decoded = [], [], []
        for text in batch["text"]:
            ids = own.encode(text.as_py() or "")
            counts.append(len(ids))
            encoded.append(hashlib.sha256(" ".join([numbers[i] for i in ids]).encode()).hexdigest())
            digest = hashlib.sha256()
            for piece in own.decode(ids):
                digest.update(piece.encode())
            decoded.append(digest.hexdigest())
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(counts, pa.int64()), pa.array(encoded), pa.array(decoded)],
                                         ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])


def encode(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``doc_id`` and ``ids`` of each row; null texts and empty ones have no ids."""
    return docs.select("doc_id", "text").mapInArrow(partial(_encode, spec=read_tokenizer(tokenizer)), "doc_id long, ids array<int>")


def decode(encoded: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``doc_id`` and ``text`` of each row of ids; null ids give an empty text."""
    return encoded.select("doc_id", "ids").mapInArrow(partial(_decode, spec=read_tokenizer(tokenizer)), "doc_id long, text string")


def digest_tokens(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_tokens`` and SHA-256 digests of the
    ids (decimal, with spaces between) and of the text decoded from them.
    Null texts count as empty; repeated rows each give a row."""
    return docs.select("doc_id", "text").mapInArrow(
        partial(_digests, spec=read_tokenizer(tokenizer)), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token digests of every row of ``documents``."""
    return digest_tokens(table(spark, tables_dir, "documents"))
