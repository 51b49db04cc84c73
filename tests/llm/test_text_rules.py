"""Line rules and licence scans against plain walks over each text."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from clickflow.llm import licenses, line_rules
from tests.llm.conftest import DOCUMENTS, rows, same_multiset

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LICENCE_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
TO_LOWER = {c: c + 32 for c in range(65, 91)}


def figures(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in (i, i + 1, i + 2)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated), len(words) < 50 or 2 * len(repeated) > len(words))


def test_figures_of_each_text(docs):
    found = line_rules.judge_documents(docs.withColumn("n_words", F.lit("clash")).withColumn("lines", F.lit(1)))
    same_multiset(
        [(r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
         for r in found.collect()],
        [(row[0], *figures(row[1])) for row in rows()])


def test_documents_of_shared_lines_are_depleted(spark):
    menu = " ".join(f"menu{i}" for i in range(60))
    # Digits count as one, so the documents' own words are spelled with letters.
    own = lambda n: " ".join(f"own{n}x{i}".translate({48 + d: "abcdefghij"[d] for d in range(10)}) for i in range(55))
    table = [(n, menu if n % 10 == 0 else f"{menu[:20]}\n{own(n)}", "en", "shop", 0) for n in range(100)]
    # The same menu on another host stands in too few documents to count there.
    table += [(1000 + n, menu, "en", "rare", 0) for n in range(3)]
    documents = spark.createDataFrame(table, DOCUMENTS)
    kept = {r.doc_id: r.kept for r in line_rules.judge_documents(documents, min_documents=5, max_share=0.05).collect()}
    assert [n for n in range(100) if not kept[n]] == list(range(0, 100, 10))
    assert all(kept[1000 + n] for n in range(3))
    cleaned = {r.doc_id: r.text for r in line_rules.clean_documents(documents, min_documents=5, max_share=0.05).collect()}
    assert cleaned == {n: own(n) for n in range(100) if n % 10} | {1000 + n: menu for n in range(3)}


def test_long_lines_are_frequent_on_a_host_of_any_size(spark):
    notice = "This passage is long enough that documents share it only if it was copied into them."
    letters = lambda n: "".join("abcdefghij"[int(d)] for d in str(n))
    table = [(n, f"{notice}\nRead more\nown {letters(n)}" if n < 20 else f"own {letters(n)}", "en", "large", 0) for n in range(1_100)]
    found = line_rules.judge_documents(spark.createDataFrame(table, DOCUMENTS)).collect()
    # The short line stands in as many documents, too few for a host of this size.
    assert {r.doc_id: r.n_frequent_words for r in found} == {n: len(notice.split()) * (n < 20) for n in range(1_100)}


def licence_places(text):
    words = LICENCE_WORD.findall((text or "").translate(TO_LOWER))
    places = [(i, s.label) for s in licenses.STATEMENTS if s.base for i in range(len(words))
              if words[i:i + len(s.phrase.split())] == s.phrase.split()]
    starts = [i for i, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in places})))


def test_base_phrases_stand_where_a_walk_finds_them(spark):
    texts = [r[1] for r in rows()] + [
        "under the mit license " * 5 + "Licensed under the GNU General Public License, version 3.",
        "UNDER the MIT\nLICENSE apache license version 20 apache license version 2 cc by nc by nc cc",
        "cc by ncé", "Kelvin under the mit license"]
    found = licenses.scan_licences(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string"))
    got = {r.doc_id: r for r in found.collect()}
    for i, text in enumerate(texts):
        r = got[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == licence_places(text), text
        assert 0 <= r.score <= 1 and (r.score > 0) == bool(r.labels)
    assert got[len(rows())].labels == "gpl,gpl-3,mit"


NOTICES = {
    "bsd,bsd-3": "Copyright (c) 2020, The Authors. All rights reserved.\nRedistribution and use in source and binary forms, with or "
                 "without modification, are permitted. Neither the name of the holder nor the names of its contributors may be used to "
                 "endorse or promote products derived from this software.",
    "apache-2": "# SPDX-License-Identifier: Apache-2.0",
    "mit": "The MIT License (MIT)\n\nPermission is hereby granted, free of charge, to any person obtaining a copy of this software",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
           "provided that the above copyright notice and this permission notice appear in all copies.",
    "gpl,gpl-3": "This work is licensed under the GNU General Public License, version 3.",
    "proprietary": "Copyright 2021. All rights reserved.",
    "": "The license plate was issued for a copy of the software, and all the authors were granted a fee.",
}


def test_licence_notices_get_their_labels(spark):
    found = licenses.scan_licences(spark.createDataFrame([(i, t) for i, t in enumerate(NOTICES.values())], "doc_id long, text string"))
    assert [r.labels for r in found.orderBy("doc_id").collect()] == list(NOTICES)


def test_statements_are_found_wherever_their_words_stand(spark):
    """Against a walk through each text, on random words of all statements."""
    rng = random.Random(3)
    phrases = [s.phrase for s in licenses.STATEMENTS]
    texts = [" ".join(rng.choice(phrases) if rng.random() < 0.3 else rng.choice(rng.choice(phrases).split()) for _ in range(40))
             for _ in range(60)]
    found = licenses.scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    for r in found.collect():
        there = [s for s in licenses.STATEMENTS if f" {s.phrase} " in f" {texts[r.doc_id]} "]
        labels = {s.label for s in there if not s.alone} or {s.label for s in there}
        assert r.labels == ",".join(sorted(labels))


def test_empty_tables(no_docs):
    assert line_rules.judge_documents(no_docs).count() == 0
    assert line_rules.clean_documents(no_docs).count() == 0
    assert licenses.scan_licences(no_docs).count() == 0
