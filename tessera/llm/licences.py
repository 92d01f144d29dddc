"""Licence notices and their families.

A logistic regression over sparse word n-grams judges every stretch of every
paragraph.  It is trained on the notices below, whole and damaged, and on short
statements made of licence names, against paragraphs of the corpus; its margins
are calibrated.  Where it sees a licence, the wording is compared with the
notices of that family.  What no notice confirms is reported as ``unknown``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import table
from .words import _POWERS, _VALUES, Words, mixed, words_of

# Usual notices of each family.
NOTICES = {
    "agpl": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License"],
    "apache": ["you may not use this file except in compliance with the License. You may obtain a copy of the License at"],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
            "Use of this source code is governed by a BSD-style license."],
    "cc": ["This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "epl": ["This program and the accompanying materials are made available under the terms of the Eclipse Public License"],
    "gpl": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"],
    "isc": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "lgpl": ["This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License"],
    "mit": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "reserved": ["All rights reserved.", "No part may be reproduced without permission."],
    "unlicense": ["This is free and unencumbered software released into the public domain."],
}
# Names by which short statements call the families.
NAMES = {
    "agpl": ["GNU Affero General Public License", "AGPL", "AGPL-3.0"],
    "apache": ["Apache License, Version 2.0", "Apache 2.0 license", "Apache License", "Apache-2.0"],
    "bsd": ["BSD License", "BSD-3-Clause", "BSD-2-Clause", "3-clause BSD license"],
    "cc": ["CC BY 4.0", "CC BY-SA 4.0", "CC BY-NC 4.0", "Creative Commons Attribution License"],
    "epl": ["Eclipse Public License", "EPL-2.0"],
    "gpl": ["GNU General Public License", "GPL", "GPL-3.0", "GPL-2.0", "GPLv3"],
    "isc": ["ISC License", "ISC"],
    "lgpl": ["GNU Lesser General Public License", "LGPL", "LGPL-2.1"],
    "mit": ["MIT License", "MIT"],
    "mpl": ["Mozilla Public License", "MPL-2.0", "MPL 2.0"],
    "unlicense": ["Unlicense"],
}
STATEMENTS = ["Licensed under the {}", "Released under the {}", "licensed under {}", "Distributed under the terms of the {}", "SPDX-License-Identifier: {}"]
FAMILIES = ["unknown", *NOTICES]
# Words that confirm nothing, as they are everywhere.
COMMON = ["a", "and", "in", "is", "it", "of", "or", "that", "the", "this", "to"]
# A notice that nothing confirms must use two words of licensing.
SUBJECTS = ["licence", "license", "licenced", "licensed", "copyright", "redistribution", "permission", "permitted", "granted", "released", "distributed"]
FEATURES = 1 << 16
BACKGROUND = 2000
WORDING = 0.75
SURE = 0.9
WIDTHS = (4, 6, 10, 16, 28)


def _tokens(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Runs of letters and digits: hashes, and where each starts."""
    data = words.data
    up, down = _POWERS.to(len(data) + 1)
    kept = ((data >= 97) & (data <= 122)) | ((data >= 48) & (data <= 57)) | (data >= 128)
    edges = np.flatnonzero(np.diff(np.concatenate([[False], kept, [False]]).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    # A run over the seam of two texts is cut there.
    ends = np.minimum(ends, words.text_bounds[np.searchsorted(words.text_bounds, starts, side="right")])
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_VALUES[data] * up[: len(data)], dtype=np.uint64)])
    return mixed((sums[ends] - sums[starts]) * down[starts]), starts


def _hashes(text: str) -> np.ndarray:
    return _tokens(next(words_of(pa.array([text]))))[0]


def _places(words: Words, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every token its text, its line (number among the text's lines with
    words, from 0) and the first token of its paragraph, which ends at a blank line."""
    line_of = np.concatenate([[0], np.cumsum(words.data == 10)])
    text_of = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    new_text, breaks = np.diff(text_of, prepend=-1) > 0, np.diff(line_of[words.starts], prepend=0)
    line = np.cumsum(new_text | (breaks > 0))
    word = np.searchsorted(words.starts, starts, side="right") - 1
    paragraph = np.cumsum(new_text | (breaks > 1))[word]
    first = np.maximum.accumulate(np.where(np.diff(paragraph, prepend=-1) > 0, np.arange(len(starts)), 0))
    return text_of[word], (line - line[words.bounds[text_of]])[word], first


def _grams(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features of each token: itself, and with the token before it."""
    before = np.concatenate([np.zeros(1, np.uint64), hashes])[: len(hashes)]
    return tuple((h >> np.uint64(48)).astype(np.int64) for h in (hashes, mixed(before * np.uint64(3) + hashes)))


class Classifier:
    """Weights for each feature and family, and the words of every notice."""

    def __init__(self, background: list[str], seed: int = 8, rounds: int = 80) -> None:
        rng = np.random.default_rng(seed)
        notices = [(k, n) for k, family in enumerate(NOTICES, 1) for n in [*NOTICES[family], *[s.format(n) for n in NAMES.get(family, []) for s in STATEMENTS]]]
        common = np.concatenate([_hashes(w) for w in COMMON])
        self.wording = [(k, np.setdiff1d(h, common), len(h)) for k, h in ((k, _hashes(n)) for k, n in notices)]
        self.known = np.unique(np.concatenate([h for _, h, _ in self.wording]))
        self.families = sum(np.isin(self.known, np.concatenate([h for f, h, _ in self.wording if f == k])).astype(int) for k in range(1, len(FAMILIES)))
        self.subjects = np.concatenate([_hashes(s) for s in SUBJECTS])
        prose, pieces, labels = [h for h in map(_hashes, background) if len(h)], [], []
        for h in prose:  # whole paragraphs, in stretches as short as those to be judged
            cuts = np.cumsum(rng.choice(WIDTHS, len(h) // WIDTHS[0] + 1))
            pieces += np.split(h, cuts[cuts < len(h)])
        labels += [0] * len(pieces)
        for k, notice in notices:
            h = _hashes(notice)
            for _ in range(12):  # a notice as it may occur: with words lost, and with text around it
                kept = h[rng.random(len(h)) > 0.1 * rng.random()]
                around = prose[rng.integers(len(prose))][: rng.integers(0, 4)] if prose and rng.random() < 0.5 else h[:0]
                pieces.append(np.concatenate([kept, around] if rng.random() < 0.5 else [around, kept]))
                labels.append(k)
        y, sizes = np.array(labels), np.array([len(p) for p in pieces])
        y, ends = y[sizes > 0], np.cumsum(sizes[sizes > 0])
        starts = np.concatenate([[0], ends[:-1]])
        one, two = _grams(np.concatenate(pieces))
        self.weights = np.zeros((2, FEATURES, len(FAMILIES)), dtype=np.float32)
        self.bias, self.scale = np.zeros(len(FAMILIES), dtype=np.float32), 1.0
        # Only features that occur are learned.
        used, at = np.unique(np.concatenate([one, two + FEATURES]), return_inverse=True)
        inside = np.ones(len(one), dtype=bool)
        inside[starts] = False  # the pair with a token before the piece doesn't count
        row = np.repeat(np.arange(len(y)), ends - starts)
        at, row = at[np.concatenate([np.ones_like(inside), inside])], np.concatenate([row, row[inside]])
        order = np.argsort(at, kind="stable")
        at, row = at[order], row[order]
        begins = np.searchsorted(at, np.arange(at.max() + 1))
        used = used[np.unique(at)]
        begins = begins[np.diff(np.append(begins, len(at))) > 0]
        seen, held = np.full((len(used), 1), 1e-6), rng.random(len(y)) < 0.2  # the held part is for calibration
        share = np.where(held, 0, 1 / np.bincount(y, minlength=len(FAMILIES))[y])[:, None]
        flat, truth = self.weights.reshape(-1, len(FAMILIES)), np.eye(len(FAMILIES))[y]
        for _ in range(rounds):
            error = (truth - self._probabilities(one, two, starts, ends)) * share
            slope = np.add.reduceat((error / np.sqrt(ends - starts)[:, None])[row], begins, axis=0)
            seen += (slope ** 2).sum(axis=1, keepdims=True)
            flat[used] += 0.5 * slope / np.sqrt(seen)
            self.bias += 0.1 * error.sum(axis=0)
        losses = {}
        for scale in (0.25, 0.5, 1.0, 2.0, 4.0):
            self.scale = scale
            losses[scale] = -np.log(self._probabilities(one, two, starts, ends)[held, y[held]] + 1e-9).mean() if held.any() else 0
        self.scale = min(losses, key=losses.get)
        # The most that a feature can speak for any family over ``unknown``.
        self.most = (self.weights[:, :, 1:] - self.weights[:, :, :1]).max(axis=2).astype(float)

    def _probabilities(self, one: np.ndarray, two: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Of each family, for stretches of tokens."""
        sizes = ends - starts
        offsets = np.cumsum(sizes) - sizes
        place = np.arange(sizes.sum()) + np.repeat(starts - offsets, sizes)
        pairs = self.weights[1][two[place]]
        pairs[offsets] = 0
        sums = np.add.reduceat(self.weights[0][one[place]] + pairs, offsets, axis=0)
        z = self.scale * (sums / np.sqrt(sizes)[:, None] + self.bias)
        e = np.exp(z - z.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)

    def _likely(self, one: np.ndarray, two: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens in stretches that look like a licence, and the probability of the likeliest."""
        n, chance = len(one), np.zeros(len(one))
        end = np.append(np.flatnonzero(np.diff(first)) + 1, n)
        end = end[np.searchsorted(end, np.arange(n), side="right")]  # of the paragraph
        singles, pairs = (np.concatenate([[0.0], np.cumsum(m[x])]) for m, x in zip(self.most, (one, two)))
        least = -float((self.bias[1:] - self.bias[0]).max())
        for width in WIDTHS:
            a, b = np.arange(n), np.minimum(np.arange(n) + width, end)
            # No family can win where even the sum of the highest weights is too low.
            open_ = np.flatnonzero((singles[b] - singles[a] + pairs[b] - pairs[a + 1]) / np.sqrt(b - a) > least)
            for part in np.array_split(open_, len(open_) // 20_000 + 1) if len(open_) else []:
                licence = 1 - self._probabilities(one, two, a[part], b[part])[:, 0]
                for s, e, p in zip(a[part][licence > 0.5], b[part][licence > 0.5], licence[licence > 0.5]):
                    chance[s:e] = np.maximum(chance[s:e], p)
        return np.flatnonzero(chance), chance

    def _windows(self, hashes: np.ndarray, first: np.ndarray) -> list[tuple[int, int, int, float]]:
        """Runs of words that hold most of a notice and of its telling words: first word, end, family and
        share of the notice's words.  All windows of a paragraph are compared
        that are a little longer than the notice, as comment signs come between
        its lines."""
        at = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        places = np.flatnonzero(self.known[at] == hashes)
        at, found = at[places], []
        for family, notice, length in self.wording:
            of = np.isin(self.known, notice)[at]
            families = self.families[np.searchsorted(self.known, notice)]
            telling = notice[families == families.min()]  # words that the fewest other families use
            p, word = places[of], at[of]
            least, width = WORDING * len(notice), length + length // 4 + 2
            if len(p) < least:
                continue
            # A word counts once in a window: for those that begin after the same word before it.
            order = np.argsort(word, kind="stable")
            before = np.full(len(p), -1)
            same = word[order][1:] == word[order][:-1]
            before[order[1:][same]] = p[order[:-1][same]]
            begins = np.maximum(np.maximum(p - width, before) + 1, first[p])
            held = np.searchsorted(np.sort(begins), p, side="right") - np.searchsorted(p, p)
            starts, held = p[held >= least], held[held >= least]
            done = i = 0
            while i < len(starts):
                if starts[i] < done:
                    i += 1
                    continue
                to = np.searchsorted(starts, starts[i] + width)
                spans = []
                for s in starts[i:to][held[i:to] == held[i:to].max()].tolist():
                    here = slice(*np.searchsorted(p, [s, s + width]))
                    here = slice(here.start, here.start + int((first[p[here]] == first[s]).sum()))
                    spans.append((int(p[here][np.unique(word[here], return_index=True)[1].max()]) + 1 - s, s))
                size, start = min(spans)
                if np.isin(telling, hashes[start:start + size]).sum() > len(telling) / 2:
                    found.append((start, start + size, family, float(held[i:to].max() / len(notice))))
                done = start + size
        return found

    def classify(self, words: Words) -> list[tuple[int, int, int, float, float]]:
        """Licence notices: text, line on which it begins, family, probability
        and the share of the best notice's words that it holds (0 for ``unknown``)."""
        hashes, starts = _tokens(words)
        if not len(hashes):
            return []
        text, line, first = _places(words, starts)
        one, two = _grams(hashes)
        likely, chance = self._likely(one, two, first)
        if not len(likely):
            return []
        # Stretches that look like a licence, each taken as a paragraph of its own.
        new = np.concatenate([[True], (np.diff(likely) > 1) | (np.diff(first[likely]) > 0)])
        region = np.maximum.accumulate(np.where(new, np.arange(len(likely)), 0))
        windows, taken, found = self._windows(hashes[likely], region), np.zeros(len(likely), dtype=bool), []
        if windows:
            p = self._probabilities(one, two, *(likely[[w[k] - k for w in windows]] + k for k in (0, 1)))
            sure = [(match, float(p[i, k]), a, b, k) for i, (a, b, k, match) in enumerate(windows) if p[i].argmax() == k]
            for match, p_k, a, b, k in sorted(sure, key=lambda x: (-x[0], x[2] - x[3], -x[1], x[2])):
                if not taken[a:b].any():
                    taken[a:b] = True
                    found.append((int(text[likely[a]]), int(line[likely[a]]), k, p_k, match))
        subject = np.isin(hashes[likely], self.subjects)
        bounds = np.append(np.flatnonzero(new), len(likely))
        for a, b in zip(bounds[:-1], bounds[1:]):
            if not taken[a:b].any() and subject[a:b].sum() > 1 and chance[likely[a:b]].max() >= SURE:
                found.append((int(text[likely[a]]), int(line[likely[a]]), 0, float(chance[likely[a:b]].max()), 0.0))
        return sorted(found)


def train(docs: DataFrame, most: int = BACKGROUND) -> Classifier:
    """Fit on the notices and on one whole paragraph of each of ``most``
    documents, chosen by a hash of their identifier; repeated rows count once.
    Paragraphs that speak of licences are not used as background."""
    lines = F.filter(F.split("text", "\n"), lambda x: F.length(x) > 0)
    one = F.pmod(F.xxhash64("doc_id"), F.greatest(F.size(lines), F.lit(1))).cast("int")
    fit = docs.filter("doc_id IS NOT NULL").select("doc_id", F.get(lines, one).alias("line")).filter(
        F.col("line").isNotNull() & ~F.col("line").rlike("(?i)licen[cs]e|rights reserved|copyright"))
    # Every task sends its first ``most`` rows to be compared, so identifiers are chosen first and only then are lines fetched.
    chosen = fit.select("doc_id").distinct().orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id").limit(most)
    rows = fit.join(F.broadcast(chosen), "doc_id").groupBy("doc_id").agg(F.min("line").alias("line"))
    return Classifier(sorted(r.line for r in rows.collect()))


def find_licences(docs: DataFrame, model: Classifier) -> DataFrame:
    """Licence notices in ``docs``: ``doc_id``, ``paragraph`` (number of the line
    on which it begins, among those with words, from 0), ``family``, ``probability`` and ``wording``.
    Whole texts are read; null and empty ones have none."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(batch["text"]):
                text, place, family, p, match = zip(*rows) if (rows := model.classify(words)) else ((),) * 5
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"].take(pa.array([words.first + t for t in text], pa.int64())), pa.array(place, pa.int32()),
                    pa.array([FAMILIES[k] for k in family], pa.string()), pa.array(p, pa.float64()), pa.array(match, pa.float64()),
                ], ["doc_id", "paragraph", "family", "probability", "wording"])

    return docs.select("doc_id", "text").mapInArrow(found, "doc_id long, paragraph int, family string, probability double, wording double")


def scan_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in every row of ``documents``."""
    docs = table(spark, tables_dir, "documents")
    return find_licences(docs, train(docs))
