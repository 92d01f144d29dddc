"""Set-similarity join of documents over word shingles, with every link checked exactly.

Two sets link when ``|A and B| * 100 >= percent * |A or B|``.  The work runs in
tiles that hold only documents that may link:

1. Of every set, several groups of minimal hashes are taken.  Sets that share
   one whole group and a band of sizes, and those connected through others,
   share a tile.  There are so many groups that a pair at the threshold misses
   all of them less than once in a billion.
2. A tile with many shingles is cut into pairs of blocks.
3. Within a tile every set has a parity bitmap.  The bits in which two bitmaps
   differ bound the overlap from above; only pairs that may still link have
   their sorted shingle arrays intersected.  Pairs that are already connected
   are skipped, so a tile yields fewer links than it has members.

Equal sets are merged before the first step and only one of them is compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import components
from .storage import stored, table
from .words import mixed, shingles_of, words_of

ROWS = 5
MISSED = 1e-9
TILE_SHINGLES = 1_000_000
BITMAP_WORDS = 16


@lru_cache(16)
def _hashers(percent: int) -> np.ndarray:
    """Odd factors, ``ROWS`` for each group of minimal hashes."""
    groups = math.ceil(math.log(MISSED) / math.log1p(-min(percent / 100, 0.999) ** ROWS))
    return np.random.default_rng(11).integers(0, 1 << 63, (groups, ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def tile_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Keys of a sorted set; linked sets share one.

    Sizes fall into bands that double.  A set also has keys for the band below
    if a smaller partner may lie there."""
    n, factors = len(shingles), _hashers(percent)
    if not n:
        return shingles
    core = np.arange(len(factors), dtype=np.uint64)
    for row in range(ROWS):
        least = [(shingles * f).min() for f in factors[:, row]] if n > 4096 else np.multiply.outer(factors[:, row], shingles).min(axis=1)
        core = mixed(core ^ np.asarray(least))
    bands = range((-(-n * percent // 100)).bit_length(), n.bit_length() + 1)
    return np.concatenate([mixed(core + np.uint64(band)) for band in bands])


def _sets(batches: Iterator[pa.RecordBatch], width: int, percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in words_of(batch["text"]):
            sizes, digests, keys = [], [], []
            for s in shingles_of(words, width):
                sizes.append(len(s))
                digests.append(s.sum(dtype=np.uint64).tobytes() + mixed(s + np.uint64(1)).sum(dtype=np.uint64).tobytes())
                keys.append(tile_keys(s, percent).view(np.int64))
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"].slice(words.first, len(sizes)), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                pa.ListArray.from_arrays(np.cumsum([0, *map(len, keys)]).astype(np.int32), np.concatenate(keys)),
            ], ["doc_id", "n_shingles", "digest", "keys"])


def _shingle_arrays(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in words_of(batch["text"]):
            made = [s.tobytes() for s in shingles_of(words, width)]
            yield pa.RecordBatch.from_arrays([
                batch["component"].slice(words.first, len(made)), batch["node"].slice(words.first, len(made)), pa.array(made, pa.binary()),
            ], ["tile", "rep", "shingles"])


def _parity(s: np.ndarray) -> np.ndarray:
    """A bitmap with a bit set where an odd number of shingles hashes to it."""
    odd = np.bincount((s & np.uint64(64 * BITMAP_WORDS - 1)).astype(np.int64), minlength=64 * BITMAP_WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def tile_links(ids: np.ndarray, sets: list[np.ndarray], percent: int, blocks: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links that connect what is connected in a tile.  With ``blocks``, only
    pairs from two different blocks are compared."""
    order = np.argsort([len(s) for s in sets], kind="stable")
    ids, sets = ids[order], [sets[i] for i in order]
    sizes = np.array([len(s) for s in sets])
    maps = np.stack([_parity(s) for s in sets])
    block = None if blocks is None else blocks[order]
    group, found = np.arange(len(ids)), []
    for i in range(len(ids) - 1):
        to = int(np.searchsorted(sizes, sizes[i] * 100 // percent, side="right"))
        others = np.arange(i + 1, to)
        others = others[group[others] != group[i]]
        if block is not None:
            others = others[block[others] != block[i]]
        if not len(others):
            continue
        both = sizes[others] + sizes[i]
        apart = np.bitwise_count(maps[others] ^ maps[i]).sum(axis=1)
        near = apart <= both - 2 * -(-percent * both // (100 + percent))
        for j in others[near][np.argsort(apart[near], kind="stable")]:
            if group[j] == group[i]:
                continue
            shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * shared >= percent * (sizes[i] + sizes[j] - shared):
                found.append((int(ids[i]), int(ids[j])))
                group[group == group[j]] = group[i]
    return found


def _solve(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by tile; a tile may run over several batches."""
    held, tile = [], None

    def links() -> pa.RecordBatch:
        sets = [np.frombuffer(s, dtype=np.uint64) for _, _, s in held]
        blocks = np.array([b for _, b, _ in held])
        cut = blocks if tile[1] != tile[2] else None
        pairs = tile_links(np.array([r for r, _, _ in held], dtype=np.int64), sets, percent, cut)
        return pa.RecordBatch.from_arrays([pa.array([p[k] for p in pairs], pa.int64()) for k in (0, 1)], ["a", "b"])

    for batch in batches:
        columns = [batch[c].to_pylist() for c in ("tile", "low", "high")]
        for *key, rep, block, shingles in zip(*columns, batch["rep"].to_pylist(), batch["block"].to_pylist(), batch["shingles"].to_pylist()):
            if key != tile:
                if len(held) > 1:
                    yield links()
                held, tile = [], key
            held.append((rep, block, shingles))
    if len(held) > 1:
        yield links()


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest ``doc_id`` that can be
    reached over links.

    Words are lower-cased A to Z and split at ASCII white space.  A text of
    fewer than ``width`` words is one shingle; null texts and texts without
    words have none and link with nothing.  Rows that repeat an identifier
    count as one document where their sets are equal, and share a component
    anyway.  Rows without identifier come back with their own size and no
    component.
    """
    sets = stored(docs.select("doc_id", "text").mapInArrow(
        partial(_sets, width=width, percent=percent), "doc_id long, n_shingles long, digest binary, keys array<long>"), "shingle-sets")
    full = sets.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = stored(full.groupBy("digest").agg(F.min("doc_id").alias("rep")), "shingle-classes")
    first = full.join(classes, (full["digest"] == classes["digest"]) & (full["doc_id"] == classes["rep"]), "left_semi")
    keyed = first.select(F.explode("keys").alias("key"), F.col("doc_id").alias("rep"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("n"), F.min("rep").alias("least")).filter("n > 1").drop("n")
    tiles = stored(components(keyed.join(shared, "key").select(F.col("rep").alias("a"), F.col("least").alias("b"))), "tiles")
    texts = docs.select(F.col("doc_id").alias("node"), "text").join(tiles, "node").select("component", "node", "text")
    arrays = stored(texts.mapInArrow(partial(_shingle_arrays, width=width), "tile long, rep long, shingles binary"), "tile-sets")
    weights = arrays.groupBy("tile").agg(F.ceil(F.sum(F.length("shingles")) / (8 * TILE_SHINGLES)).cast("int").alias("cuts"))
    tiled = (arrays.join(weights, "tile").withColumn("block", F.pmod(F.xxhash64("rep"), F.col("cuts")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("cuts") - 1)))
             .select("tile", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "rep", "block", "shingles"))
    keys = ["tile", "low", "high"]
    links = tiled.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(partial(_solve, percent=percent), "a long, b long")
    joined = components(links)
    named = classes.join(joined, classes["rep"] == joined["node"], "left").select("digest", F.coalesce("component", "rep").alias("component_id"))
    alone = sets.filter("n_shingles = 0 OR doc_id IS NULL").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return full.join(named, "digest").select("doc_id", "n_shingles", "component_id").unionByName(alone)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of ``documents`` that share nine tenths of their three-word shingles."""
    return similar_documents(table(spark, tables_dir, "documents"), width=3, percent=90)


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each component: that with the smallest
    ``doc_id``.  Rows without identifier stay."""
    found = similar_documents(docs, width, percent)
    dropped = found.filter("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
