"""The class-based language model: plain counts, classes that make sense, and probabilities that add up."""

from __future__ import annotations

import random
from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickflow.llm import class_lm


def plain_base(rows):
    """(doc_id, trained, n_tokens, n_known, train_tokens, base_score) of (doc_id, text, trained) rows."""
    def tokens(text):
        return [*(text or "").encode().lower().split(), None]

    seen = Counter(t for _, text, trained in rows if trained for t in tokens(text))
    total, different = sum(seen.values()), len(seen)
    return [(i, trained, len(tokens(text)), sum(seen[t] > 0 for t in tokens(text)), total,
             sum(log10((seen[t] + 1) / (total + different + 1)) for t in tokens(text))) for i, text, trained in rows]


def check_base(docs, training, **other):
    found = class_lm.score_texts(docs, training, **other).collect()
    expected = plain_base([(r.doc_id, r.text, bool(r.t)) for r in docs.select("doc_id", "text", training.alias("t")).collect()])
    found.sort(key=repr)
    for row, plain in zip(found, sorted(expected, key=repr), strict=True):
        assert row[:5] == plain[:5] and row.base_score == pytest.approx(plain[5])
        assert row.score < 0 and row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))
    return found


@pytest.mark.parametrize("common", [2**-20, 0.004])
def test_odd_documents(docs, no_docs, monkeypatch, common):
    """The second share leaves most words to the join."""
    monkeypatch.setattr(class_lm, "COMMON", common)
    monkeypatch.setattr(class_lm, "CLUSTERED", 0.01)
    check_base(docs.withColumn("word", F.lit(1)).withColumn("_trained", F.lit(1)), F.col("doc_id") % 3 != 0)
    assert class_lm.score_texts(no_docs, F.lit(True)).collect() == []


def test_nothing_to_learn_from(docs):
    check_base(docs, F.lit(False))


@pytest.fixture(scope="module")
def prose(spark):
    """Made-up sentences: articles, then nouns, then verbs, of which each text uses one language's."""
    rng = random.Random(4)
    kinds = [[[f"{kind}{n}{tongue}" for n in range(12)] for kind in ("the", "noun", "verb")] for tongue in "xy"]
    rows = [(i, " ".join(rng.choice(kind) for _ in range(40) for kind in kinds[i % 2])) for i in range(300)]
    return spark.createDataFrame(rows, "doc_id long, text string")


def test_classes_predict_held_out_texts(prose):
    rows = [r for r in class_lm.score_texts(prose, F.col("doc_id") % 7 != 2).collect() if not r.trained]
    # Twelve words can follow each word, and the end only one; a model without order chooses among 72.
    assert len(rows) == 43 and all(11 < r.perplexity < 16 for r in rows)
    assert all(r.score > r.base_score + 60 for r in rows)


def test_moving_a_unit_raises_the_likelihood_as_predicted():
    """The chosen class is the best of all, by counting anew for each."""
    rng = np.random.default_rng(1)
    text = rng.integers(0, 30, 2_000) // rng.integers(1, 3, 2_000)
    text = np.r_[0, text, 0]
    names = rng.integers(0, 6, 30)
    names[0] = 0

    def counted(classes):
        counts = np.zeros((class_lm.CLASSES, class_lm.CLASSES))
        np.add.at(counts, (classes[text[:-1]], classes[text[1:]]), 1)
        return counts

    def likelihood(classes):
        counts = counted(classes)
        return class_lm.xlogx(counts).sum() - 2 * class_lm.xlogx(counts.sum(axis=1)).sum()

    for unit in range(1, 30):
        after = np.bincount(names[text[1:][text[:-1] == unit]], minlength=class_lm.CLASSES).astype(float)
        before = np.bincount(names[text[:-1][text[1:] == unit]], minlength=class_lm.CLASSES).astype(float)
        itself = float(((text[:-1] == unit) & (text[1:] == unit)).sum())
        moved = [np.where(np.arange(30) == unit, c, names) for c in range(class_lm.CLASSES)]
        best = class_lm.best_class(names[unit], after, before, itself, counted(names))
        assert likelihood(moved[best]) == pytest.approx(max(map(likelihood, moved)))


def test_probabilities_add_up():
    """Over all words that can follow, seen or not, of every unit."""
    sizes = np.zeros(class_lm.ENDINGS + 3)
    sizes[[0, 98, 99, -3, -2, -1]] = 5, 10, 4, 20, 30, 40
    classes = np.arange(len(sizes)) % class_lm.CLASSES
    counts = np.random.default_rng(0).integers(0, 9, (class_lm.CLASSES, class_lm.CLASSES)).astype(float)
    tokens, words = np.zeros((2, class_lm.ENDINGS))
    tokens[98], words[98], tokens[99], words[99] = 10, 4, 4, 4
    model = class_lm.build(classes, counts, sizes, tokens, words, 0.6)
    assert (10**model.steps).sum(axis=1) == pytest.approx(1)
    assert np.bincount(classes, 10**model.units) == pytest.approx(1)
    seen = 10**model.within(np.full(4, 98), np.array([1, 2, 3, 4]))
    assert seen.sum() + 10**model.within(np.array([98]), np.array([0]))[0] == pytest.approx(1)
