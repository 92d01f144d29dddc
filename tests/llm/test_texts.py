"""Classifiers on held-out rows, licence scans and quotation linking."""

import os

import pytest
from pyspark.sql import functions as F

from tessera.llm import licences, quality, quotes, toxicity


@pytest.mark.parametrize("score, label, least", [(quality.score_quality, "quality", 0.95), (toxicity.score_toxicity, "toxic", 0.95)])
def test_held_out_accuracy(spark, data_root, score, label, least):
    folder = os.path.join(data_root, "sf0.1")
    found = score(spark, folder)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert found.count() == docs.count() and found.filter("score IS NULL OR score < 0 OR score > 1").isEmpty()
    tested = found.filter("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    right, total = tested.agg(F.sum((F.col("predicted") == F.col(label)).cast("int")), F.count("*")).first()
    assert right / total >= least


def test_toxic_documents_are_found_in_every_language(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    toxic = spark.read.parquet(f"{folder}/labels.parquet").filter("toxic = 1").select("doc_id").distinct()
    langs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = toxicity.score_toxicity(spark, folder).filter("held_out").join(toxic, "doc_id").join(langs, "doc_id")
    recall = {r.lang: r.recall for r in found.groupBy("lang").agg(F.avg("predicted").alias("recall")).collect()}
    print(recall)
    assert len(recall) == 4 and min(recall.values()) >= 0.8


def odd_rows(spark):
    rows = [(1, None, "x", 0.5), (2, "", None, None), (3, " \n ", "x", 1.0), (None, "word", "x", 1.0), (4, "a " * 50_000, "x", 1.0), (4, "a " * 50_000, "x", 1.0)]
    return spark.createDataFrame(rows, "doc_id long, text string, label string, score double")


@pytest.mark.parametrize("module, label", [(quality, "quality"), (toxicity, "toxic")])
def test_odd_rows_get_scores(spark, module, label):
    docs = odd_rows(spark)
    for labels in ([], [(1, 1), (2, 0), (3, None), (4, 1), (None, 1)]):
        model = module.train(docs, spark.createDataFrame(labels, f"doc_id long, {label} int"), label)
        scores = [r.score for r in module.score(docs, model).collect()]
        assert len(scores) == 6 and all(0 <= s <= 1 for s in scores)
        assert module.score(docs.limit(0), model).count() == 0


def test_good_documents_keep_their_columns(spark):
    docs = odd_rows(spark)
    kept = quality.keep_good(docs, spark.createDataFrame([(1, 1), (4, 1)], "doc_id long, quality int"), threshold=0.0)
    assert kept.schema == docs.schema and kept.count() == 6


def test_licence_paragraphs(spark):
    text = "Some words here\n\nReleased under the MIT license.\nmore words"
    rows = [(1, text), (2, None), (3, ""), (4, "The licence to print was lost under the sofa."), (5, "x " * 9000 + "\nLicensed under the Apache License, Version 2.0."), (5, text)]
    rows += [(10 + i, f"plain line {i} about nothing\nand the {i} next of them") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = licences.find_licences(docs, licences.train(docs))
    assert sorted((r.doc_id, r.paragraph, r.family) for r in found.collect()) == [(1, 1, "mit"), (5, 1, "apache"), (5, 1, "mit")]
    assert licences.find_licences(docs.limit(0), licences.train(docs.limit(0))).count() == 0


def test_wrapped_licence_notices(spark):
    bsd = """ * Copyright (c) 2020, the authors
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:"""
    gpl = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or"""
    prose = "the boat went in and out of the harbour with the tide " * 40
    rows = [(1, bsd), (2, gpl), (3, prose + "Released under the MIT License. " + prose), (4, prose), (5, "Released under the\n\nMIT License."),
            (6, "Released under the MIT License.\nReleased under the MIT License.")]
    rows += [(10 + i, f"plain line {i} about nothing\nand the {i} next of them") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = licences.find_licences(docs, licences.train(docs)).collect()
    assert sorted((r.doc_id, r.paragraph, r.family) for r in found) == [(1, 2, "bsd"), (2, 0, "gpl"), (3, 0, "mit"), (6, 0, "mit"), (6, 1, "mit")]


def test_families_of_short_notices(spark):
    notices = {
        "Code released under Apache 2.0 license.": "apache", "Licensed under the Apache 2.0 license": "apache", "SPDX-License-Identifier: MIT": "mit",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by": "lgpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by": "agpl",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted": "isc",
        "All of this is made available under the terms of the Eclipse Public License v2.0": "epl",
        "This is free and unencumbered software released into the public domain.": "unlicense",
        "Licensed under the Quite Permissive License": "unknown",  # made up for this test
    }
    rows = [(i, text) for i, text in enumerate(notices)]
    rows += [(100 + i, f"plain line {i} about nothing under the sun\nand the {i} next of them in use for free") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.family for r in licences.find_licences(docs, licences.train(docs)).collect()}
    assert found == dict(enumerate(notices.values()))


def test_conversations(spark):
    # Made-up mail: 3 answers 2, which answers 1; 4 answers 1; 5 quotes nothing known.
    rows = [(1, 10, "Shall we meet on Monday?\nBring the maps."), (2, 20, "> Shall we meet on Monday?\n> Bring the maps.\nYes, at noon."),
            (3, 30, ">> shall we  meet on monday?\n> Yes, at noon.\nFine."), (4, 25, "> Bring the maps.\n\nWhich maps?"), (5, 40, "> Never said.\nHello"),
            (6, 50, None), (None, 60, "lost"), (1, 70, "> Fine.\nrepeated identifier")]
    found = quotes.conversations(spark.createDataFrame(rows, "message_id long, sent int, text string")).collect()
    assert sorted((r.conversation_id, r.position, r.message_id, r.parent_id, r.depth, r.text) for r in found) == [
        (1, 0, 1, None, 0, "Shall we meet on Monday?\nBring the maps."), (1, 1, 2, 1, 1, "Yes, at noon."), (1, 2, 4, 1, 1, "Which maps?"),
        (1, 3, 3, 2, 2, "Fine."), (5, 0, 5, None, 0, "Hello"), (6, 0, 6, None, 0, "")]
    assert quotes.conversations(spark.createDataFrame([], "message_id long, sent int, text string")).count() == 0


def test_repeated_messages_stay_in_their_conversations(spark):
    # Made-up mail: two conversations share the middle message "ok", and later ones repeat whole passages.
    rows = [(1, "Hi"), (2, "Yo"), (3, "> Yo\nok"), (4, "> Hi\nok"), (5, ">> Yo\n> ok\nz"), (6, ">> Hi\n> ok\nx"),
            (7, ">> Yo\nonly the older quotation is left"),
            (8, "Hi"), (9, "> Hi\nok"), (10, ">> Hi\n> ok\nlate"),  # as 1 and 4: the latest counts
            (11, "Yo\nand more"), (12, "> Yo\n> and more\nok"), (13, "> Hi\nok"), (14, ">> and more\n> ok\nquoted in part")]
    mail = spark.createDataFrame([(i, i, text) for i, text in rows], "message_id long, sent int, text string")
    for slots in ("3", "40"):  # keys within one slot, and over several
        before = spark.conf.get("spark.sql.shuffle.partitions")
        spark.conf.set("spark.sql.shuffle.partitions", slots)
        try:
            links = {r.message_id: r.parent_id for r in quotes.link_quotes(mail).collect()}
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", before)
        assert links == {3: 2, 4: 1, 5: 3, 6: 4, 7: 2, 9: 8, 10: 9, 12: 11, 13: 8, 14: 12}
