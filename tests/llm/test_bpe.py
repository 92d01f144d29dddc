"""Encoding and decoding against the tokenizers library."""

import hashlib
import os
import random

import pytest

from tessera.llm import bpe

tokenizers = pytest.importorskip("tokenizers")
FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
ODD = [
    "", " ", "Hello there, it's é!!! don't", "ÉCOLE ΣΑΣ İstanbul straße", "a\x1cb \x85c d　e\x00f", "x<|endoftext|>y <|startoftext|>z",
    "é ạ́ ́", "12345 ½ ٣ 日本語テキスト", "emoji 👩‍👩‍👧 \U0001f600!", "tab\tline\r\n\n  end ", "'S 'LL can'T", "<|endoftext", "﻿bom �",
]


def pair(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return bpe.Codec(bpe.read_tokenizer(path)), tokenizers.Tokenizer.from_file(path)


@pytest.mark.parametrize("name", FILES)
def test_ids_and_texts_match_the_library(name):
    own, library = pair(name)
    rng = random.Random(4)
    letters = "aaeeiiooutthhnnssrrdlcm"
    runs = ["".join(rng.choice(letters) for _ in range(n)) for n in (40, 900, 3000, 9000)]
    runs += ["".join(rng.choice(["ing", "tion", "the", "er", "a", "an"]) for _ in range(2500)), "a" * 4001, "!" * 2999, "ab" * 1500, "é" * 1700]
    for text in ODD + runs + [" ".join(runs[:2] + ODD)]:
        ids = library.encode(text, add_special_tokens=False).ids
        assert own.encode(text) == ids, text[:60]
        assert "".join(own.decode(ids, step=7)) == library.decode(ids, skip_special_tokens=False), text[:60]


@pytest.mark.parametrize("name", FILES)
def test_small_blocks_give_the_same_tokens(name):
    own, _ = pair(name)
    rng = random.Random(9)
    for _ in range(60):
        run = "".join(rng.choice("etaoinshrdlu") for _ in range(700))
        assert list(own.stream(run, block=1)) == list(own.stream(run, block=10_000))


def test_byte_level_round_trip_of_a_table(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = [(i, t) for i, t in enumerate(ODD)] + [(99, None), (99, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    back = {r.doc_id: r.text for r in bpe.decode(bpe.encode(docs, path), path).collect()}
    assert back == {i: t or "" for i, t in rows}


def test_digests(spark):
    docs = spark.createDataFrame([(1, "Hello there", "x"), (2, None, "y"), (2, None, "y"), (None, "a", None)], "doc_id long, text string, ids string")
    found = bpe.digest_tokens(docs).collect()
    _, library = pair(FILES[0])
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    ids = library.encode("Hello there", add_special_tokens=False).ids
    assert len(found) == 4
    assert (found[0].n_tokens, found[0].ids_sha256, found[0].decoded_sha256) == (len(ids), sha(" ".join(map(str, ids))), sha(library.decode(ids)))
    assert (found[1].n_tokens, found[1].ids_sha256) == (0, sha(""))
    assert bpe.digest_tokens(docs.limit(0)).count() == 0
