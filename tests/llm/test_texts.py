"""Scans, counts, packing, models and archives on small texts made up for the tests."""

from __future__ import annotations

import gzip
import hashlib
import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from martlet.llm import language, toxicity
from martlet.llm.archives import read_archives, resolve_revisits, write_archives
from martlet.llm.contamination import find_benchmark_text, without_benchmark_text
from martlet.llm.licenses import find_licenses, find_notices, identify_notice
from martlet.llm.packing import pack
from martlet.llm.storage import new_folder
from martlet.llm.token_counts import count_tokens
from martlet.llm.tokens import WordEncoder

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = [(1, "Hello  world\n\nagain"), (2, None), (3, ""), (4, "x" * 3000), (5, "word " * 4000), (None, "a  b"),
         (6, "<|endoftext|> and more"), (7, "Hello  world\n\nagain"), (7, "other text"), (8, " \t\r\n ")]


@pytest.mark.parametrize("path", [BYTES, WORDS])
def test_ids_equal_the_tokenizers(path):
    rng, own = random.Random(5), Tokenizer.from_file(path)
    parts = [" ", " ", "\n", "\t", "a", "'s", "don't", "23", "é", "!?", "  ", "<|endoftext|>", "word", " ", "ß"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(15))) for _ in range(3000)]
    expected = [e.ids for e in own.encode_batch(texts, add_special_tokens=False)]
    encoder = WordEncoder(path)
    for _ in range(2):  # the second time from its table
        assert [x.tolist() for x in encoder.encode([t.encode() for t in texts])] == expected


def test_packing_keeps_every_token_once(documents):
    own, rows = Tokenizer.from_file(BYTES), pack(documents(TEXTS), BYTES).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r.ids) == 4 * r.length
        pieces[r.doc_id, r.doc_tokens].append((r.start, r.ids))
        sequences[r.sequence_id].append((r.offset, r.length))
    got = sorted(b"".join(ids for _, ids in sorted(p)) for p in pieces.values())
    wanted = [np.array([*own.encode(t or "", add_special_tokens=False).ids, 0], "<u4").tobytes() for _, t in TEXTS]
    assert got == sorted(wanted)
    for sequence in sequences.values():
        end = 0
        for offset, length in sorted(sequence):
            assert offset == end
            end += length
        assert end == 1024 or end & (end - 1) == 0  # no padding


def test_counts_are_stored_and_used_again(spark, documents):
    own, store = Tokenizer.from_file(WORDS), new_folder(spark, "counts")
    expected = sorted(((i, len((t or "").encode()), len(own.encode(t or "", add_special_tokens=False).ids))
                       for i, t in TEXTS), key=repr)
    for _ in range(2):
        assert sorted(map(tuple, count_tokens(documents(TEXTS), WORDS, store).collect()), key=repr) == expected
        stored = spark.read.parquet(f"{store}/*")
        assert stored.count() == stored.select("content").distinct().count()


def test_benchmark_text_equals_brute_force(spark, documents):
    rng = random.Random(2)
    items = [(k, " ".join(rng.choice("abcdefgh") for _ in range(n))) for k, n in enumerate([30, 12, 10, 4, 2, 1])]
    items += [(9, None), (10, "!?"), (1, "e é e"), (None, "q q q")]
    texts = [(k, " ".join(rng.choice("abcdefgh") for _ in range(40)) + " - " + (rng.choice(items)[1] or ""))
             for k in range(60)] + [(100, None), (101, ""), (102, "Q-q, Q"), (None, "e É e é e")]
    word, windows = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), defaultdict(set)
    for item, text in items:
        words = word.findall((text or "").encode().lower())
        for p in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[p : p + 10])].add("" if item is None else str(item))
    expected = []
    for doc_id, text in texts:
        words, hit, found = word.findall((text or "").encode().lower()), set(), set()
        for w, names in windows.items():
            for p in range(len(words) - len(w) + 1):
                if tuple(words[p : p + len(w)]) == w:
                    hit.update(range(p, p + len(w)))
                    found |= names
        expected.append((doc_id, len(words), len(hit), sorted(found)))
    benchmark, docs = spark.createDataFrame(items, "item_id long, text string"), documents(texts)
    for size in (1 << 20, 60):  # in one step and in several
        got = find_benchmark_text(docs, benchmark, block_bytes=size).select("row.doc_id", "n_words", "n_hit", "items")
        assert sorted(map(tuple, got.collect()), key=repr) == sorted(expected, key=repr)
    assert without_benchmark_text(docs, benchmark).columns == docs.columns
    assert find_benchmark_text(docs, benchmark.limit(0)).agg(F.sum("n_hit")).first()[0] == 0


def test_license_notices(documents):
    assert identify_notice(b"Licensed under the Apache License, Version 1.1.") is None
    rows = [(1, "intro\nReleased under the MIT License.\nmore"), (2, "Licensed under CC BY-NC 4.0."), (3, None),
            (4, "she licensed the song"), (5, "Licensed under CC BY 4.0."), (6, "x" * 99_999)]
    got = find_licenses(documents(rows)).selectExpr("row.doc_id", "notices.license", "notices.line").collect()
    assert {r.doc_id: (r.license, r.line) for r in got} == {
        1: (["MIT"], [1]), 2: (["CC-BY-NC-4.0"], [0]), 3: ([], []), 4: ([], []), 5: (["CC-BY-4.0"], [0]), 6: ([], [])}


#: Headers as they stand in source files; the names in them are made up.
GPL = ("# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General "
       "Public License as published by\n# the Free Software Foundation, either version 3 of the License, or\n# (at your "
       "option) any later version.")
MIT = (" * Permission is hereby granted, free of charge, to any person obtaining a copy\n * of this software and associated "
       'documentation files (the "Software"), to deal\n * in the Software without restriction, including without '
       "limitation the rights\n * to use, copy, modify, merge, publish, distribute, sublicense, and/or sell\n * copies of "
       "the Software, and to permit persons to whom the Software is\n * furnished to do so, subject to the following "
       "conditions:")
BSD = ("Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the "
       "following conditions are met:\n\n1. Redistributions of source code must retain the above copyright notice, this\n"
       "   list of conditions and the following disclaimer.\n\n2. Redistributions in binary form must reproduce the above "
       "copyright notice,\n   this list of conditions and the following disclaimer in the documentation\n   and/or other "
       "materials provided with the distribution.\n\n")
NAMES = ("3. Neither the name of Apache Widgets Inc. nor the names of its\n   contributors may be used to endorse or promote "
         "products derived from\n   this software without specific prior written permission.\n\n")
AS_IS = 'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS "AS IS" AND ANY EXPRESS\nOR IMPLIED WARRANTIES ARE DISCLAIMED.'


@pytest.mark.parametrize(("text", "expected"), [
    (f"/*\n * Copyright\n{MIT}\n */", [("MIT", 2)]), (f"#!/bin/sh\n{GPL}", [("GPL-3.0-or-later", 2)]),
    ("// Licensed under the GNU General Public License,\n// version 2.", [("GPL-2.0", 0)]),
    ("-- Licensed under the Apache\n-- License, Version\n-- 2.0 (the", [("Apache-2.0", 0)]),
    (BSD + AS_IS, [("BSD-2-Clause", 0)]), (BSD + NAMES + AS_IS, [("BSD-3-Clause", 0)])])
def test_license_notices_wrapped_over_lines(documents, text, expected):
    notices = find_licenses(documents([(1, text)])).first().notices
    assert [(n.license, n.line) for n in notices] == expected


@pytest.mark.parametrize(("text", "expected"), [
    ("Released under the MIT License. Do not remove this notice.", ["MIT"]), (" ".join(MIT.replace("*", "").split()), ["MIT"]),
    ("Licensed under the Apache License, Version 2.0 and the MIT License, without any warranty.", ["Apache-2.0", "MIT"]),
    ("sky " * 3000 + "Licensed under CC BY-NC 4.0. " + "not any " * 3000 + "sky. Released under the MIT License.",
     ["CC-BY-NC-4.0", "MIT"]),
    ("// SPDX-License-Identifier: MIT", ["MIT"]),
    ("SPDX-License-Identifier: (GPL-2.0-only OR Apache-2.0)", ["GPL-2.0", "Apache-2.0"]),
    ("DO NOT EDIT\nReleased under the MIT License.", ["MIT"]), ("This is not released under the MIT License.", []),
    ("GNU General Public License, version 2.1", [])])
def test_license_notices_among_other_words(documents, text, expected):
    assert [n.license for n in find_licenses(documents([(1, text)])).first().notices] == expected


def test_many_license_notices_in_one_text():
    """A file of third-party notices: every notice is found, in its place."""
    notices = [(BSD + NAMES + AS_IS, "BSD-3-Clause"), (MIT, "MIT"), (GPL, "GPL-3.0-or-later"),
               ("Licensed under the Apache License, Version 2.0.", "Apache-2.0"), ("sky " * 700, None)]
    rng = random.Random(2)
    chosen = [rng.choice(notices) for _ in range(600)]
    found = find_notices("\n\n".join(f"Part {k}, by its authors\n\n{text}" for k, (text, _) in enumerate(chosen)))
    assert [n.license for n in found] == [license_id for _, license_id in chosen if license_id]


def test_long_clean_text_is_not_toxic(spark, documents):
    """The insult is made up. Some toxic documents hold no telling word."""
    rows = [(k, "sun and moon. " * 5 + "you blorgface. " * (k % 4 == 0)) for k in range(400)]
    labels = spark.createDataFrame([(k, int(k % 4 == 0 or k % 40 == 1)) for k in range(400)], "doc_id long, toxic int")
    model = toxicity.train(documents(rows), labels)
    long = [(1, "sun and moon. " * 50_000), (2, "sun and moon. " * 50_000 + "you blorgface.")]
    scores = {r.row.doc_id: r.score for r in toxicity.score_toxicity(documents(long), model).collect()}
    assert scores[1] < 0.2 and scores[2] >= toxicity.THRESHOLD


def test_many_different_clean_words_are_not_toxic(spark, documents, data_root):
    """The words are random letters."""
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(4, 10))) for _ in range(100_000)]
    rows = [(n, " ".join(w + "." * (k % 12 == 11) for k, w in enumerate(words[:n]))) for n in (1_000, 20_000, 100_000)]
    scores = toxicity.score_toxicity(documents(rows), toxicity.train(docs, labels)).collect()
    assert max(r.score for r in scores) < 0.2


def test_toxicity_finds_the_sentence(spark, documents):
    """The insult is made up."""
    rng = random.Random(4)

    def sentence(insult: bool) -> str:
        words = [rng.choice("sun moon star sky rain wind".split()) for _ in range(8)]
        return " ".join(words + ["blorgface"] * insult) + "."

    toxic = [k % 4 == 0 for k in range(400)]
    rows = [(k, " ".join(sentence(t and s == 2) for s in range(5))) for k, t in enumerate(toxic)]
    labels = spark.createDataFrame([(k, int(t)) for k, t in enumerate(toxic) if k < 300], "doc_id long, toxic int")
    docs = documents([*rows, (900, None), (901, "")])
    scores = toxicity.score_toxicity(docs, toxicity.train(docs, labels)).collect()
    for r in scores:
        assert (r.score >= 0.7) == (r.row.doc_id < 400 and toxic[r.row.doc_id])
        assert all("blorgface" in s.text for s in r.sentences)


def test_language_on_held_out_documents(spark, data_root):
    found = language.language_from_folder(spark, f"{data_root}/sf0.01").where("held_out")
    right = found.join(spark.read.parquet(f"{data_root}/sf0.01/documents.parquet"), "doc_id").where("lang = lang_pred")
    assert right.count() >= 0.98 * found.count()


def test_language_of_texts_without_letters(documents):
    docs = documents([(1, "the cat and the dog"), (2, "der Hund und die Katze"), (3, None), (4, "12 !"), (5, "the dog")])
    known = docs.withColumn("lang", F.when(F.col("doc_id") == 1, "en").when(F.col("doc_id") == 2, "de"))
    got = language.identify_language(docs, language.train(known)).select("row.doc_id", "lang_pred").collect()
    assert dict(map(tuple, got)) == {1: "en", 2: "de", 3: "und", 4: "und", 5: "en"}


def test_archives_round_trip(spark):
    record = "x\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n" * 9  # a page that quotes an archive
    rows = [(1, "http://a\r\nb", record), (2, None, record), (None, "u", record), (3, "é", "ü" * 60), (4, "x", None),
            (5, "x", ""), (6, "x", "ü" * 60), (6, "x", "ü" * 60), (8, "y", "short"), (9, "y", "short")]
    first = {record: 1, "ü" * 60: 3}
    expected = []
    for page_id, _, html in rows:
        data, original = (html or "").encode(), first.get(html)
        revisit = original is not None and page_id != original
        expected.append((page_id, len(data), hashlib.sha256(data).hexdigest(), "revisit" if revisit else "response",
                         original if revisit else None))
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    write_archives(pages, folder := new_folder(spark, "archive"))
    got = resolve_revisits(read_archives(spark, folder)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(expected, key=repr)

    os.makedirs(zipped := new_folder(spark, "zipped"))
    for k, file in enumerate(spark.read.format("binaryFile").load(folder).collect()):
        with gzip.open(f"{zipped}/{k}.warc.gz", "wb") as out:
            out.write(file.content)
    assert sorted(read_archives(spark, zipped).collect(), key=repr) == sorted(read_archives(spark, folder).collect(), key=repr)


def test_texts_without_doc_ids_are_fetched_once(documents):
    """Made-up texts, all without doc_id: as many are encoded as there are different ones."""
    from pyspark.sql import functions as F

    from martlet.llm.token_counts import texts_of

    hashed = documents([(None, f"text number {k}") for k in range(300)]).select("doc_id", "text", F.xxhash64("text").alias("raw"))
    assert texts_of(hashed, hashed.withColumn("content", F.col("text"))).count() == 300


def test_number_signs_are_no_letters():
    assert not any(language._has_letter(t.encode()) for t in ("½", "²", "Ⅷ", "12_3", "")) and language._has_letter("x½".encode())
