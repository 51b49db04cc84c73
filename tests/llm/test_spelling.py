"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import re
from collections import Counter
from itertools import product

import pytest

from clickflow.llm import spelling


def edits(word, letters):
    """All texts one letter away from ``word``."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters} | {
        a + c + b[1:] for a, b in cuts if b for c in letters} - {word}


def plain_variants(texts, min_length, min_count, ratio):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(lower)))
    words = {w: n for w, n in counts.items() if len(w) >= min_length and n >= min_count}
    letters = set("".join(words))
    near = {w: edits(w, letters) & words.keys() - {w} for w in words}
    form = {w: min(near[w], key=lambda v: (-words[v], v)) for w in words if near[w]}
    form = {w: f for w, f in form.items() if words[f] >= ratio * words[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()}


# Words made up for the test: all of a few letters, so that many are near each other and share their counts.
CLOSE = ["".join(p) for p in product("aboé", repeat=5)]
TEXTS = [" ".join(w for i, w in enumerate(CLOSE) for _ in range(1 + i * 7919 % 31)),
         "Separate SEPARATE separate, seperate; separate×x Études études. naïve naive\tnaives " * 6,
         "x" * 5_000 + " " + "x" * 5_001 + " " + "y" * 40 + " " + "y" * 20 + "z" + "y" * 19, None, "", "1 2 ЖЖЖЖЖЖ"]


@pytest.mark.parametrize("rows,cell", [(60_000, 20_000), (300, 40)])
def test_equals_all_pairs(spark, monkeypatch, rows, cell):
    monkeypatch.setattr(spelling, "ROWS", rows)
    monkeypatch.setattr(spelling, "CELL_WORDS", cell)
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string").repartition(3)
    found = spelling.group_variants(docs, min_length=5, min_count=1, ratio=3).collect()
    assert len(found) == len({r.word for r in found})
    assert {tuple(r) for r in found} == plain_variants(TEXTS, 5, 1, 3)


def test_full_cells_are_searched_in_parts(spark, monkeypatch):
    monkeypatch.setattr(spelling, "CELL_WORDS", 3)
    docs = spark.createDataFrame([(t,) for t in TEXTS], "text string")
    assert {tuple(r) for r in spelling.group_variants(docs, 5, 2, 2).collect()} == plain_variants(TEXTS, 5, 2, 2)


def test_odd_tables(docs, no_docs):
    assert spelling.group_variants(no_docs).collect() == []
    found = {r.word: r for r in spelling.group_variants(docs.selectExpr("*", "1 AS word", "2 AS n")).collect()}
    assert found["longer"].n == 4_000 and found["longer"].root == "longer"
