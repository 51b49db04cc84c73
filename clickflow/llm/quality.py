"""Quality classifier by co-training.

Two classifiers look at a document from different sides: one at its text, by characters,
words and layout, one at what is known about the page without reading it (source,
language and length). Both start from the labelled documents. In each round each of them labels
the unlabelled documents it is surest of, and the other learns from these.
Both are then calibrated on labelled documents that neither has seen, and their
odds are multiplied to score every document.

All documents take part: Spark scores them in each round and adds up the gradients
and curvatures that the classifiers are fitted from. No document's features leave
the executors.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.llm.ngrams import hashed_ngrams, slices, sums
from clickflow.llm.tables import free_name, store

GRAM, BITS = 3, 9
SOURCES, LANGUAGES = 32, 16
# Features of the content view and of the page view.
WIDTHS = ((1 << BITS) + 7, SOURCES + LANGUAGES + 1)


def content_view(texts: list[str]) -> np.ndarray:
    """Shares of hashed character n-grams, of different words, and of line ends, spaces, capitals, digits and signs; mean word length."""
    found = [np.empty((0, WIDTHS[0]), np.float32)]
    for part in slices(texts):
        own = texts[part]
        grams, starts = hashed_ngrams(own, GRAM, BITS)
        row = np.repeat(np.arange(len(own)), np.diff(starts))
        counts = np.bincount((row << BITS) + grams, minlength=len(own) << BITS).reshape(len(own), -1)
        words = [t.split() for t in own]
        more = [[len(set(w)) / max(len(w), 1), len(t) / max(len(w), 1)] for t, w in zip(own, words)]
        codes = np.frombuffer("".join(f"{t} " for t in own).encode("utf-32-le", "surrogatepass"), "<u4")
        ends = np.concatenate([[0], np.cumsum([len(t) + 1 for t in own])])
        capital, digit = (codes >= 65) & (codes <= 90), (codes >= 48) & (codes <= 57)
        sign = (codes > 32) & (codes < 127) & ~capital & ~digit & ~((codes >= 97) & (codes <= 122))
        layout = np.stack([sums(x, ends) / np.diff(ends) for x in (codes == 10, codes == 32, capital, digit, sign)], axis=1)
        found.append(np.hstack([np.sqrt(counts / np.diff(starts)[:, None]), more, layout]).astype(np.float32))
    return np.concatenate(found)


def page_view(lengths: list[int], sources: list, languages: list) -> np.ndarray:
    """Source and language as hashed indicators, and the logarithm of the length."""
    known = np.zeros((len(lengths), WIDTHS[1]), np.float32)
    place = lambda value, size: zlib.crc32(str(value).encode()) % size
    for row, source, language in zip(known, sources, languages):
        row[place(source, SOURCES)] = row[SOURCES + place(language, LANGUAGES)] = 1
    known[:, -1] = np.log1p(lengths)
    return known


@dataclass(frozen=True)
class Logistic:
    """A logistic regression; ``odds`` are log-odds of class 1."""

    weights: np.ndarray
    bias: float

    def odds(self, inputs: np.ndarray) -> np.ndarray:
        return inputs @ self.weights + self.bias

    @staticmethod
    def fit(inputs: np.ndarray, labels: np.ndarray, penalty: float = 1e-2, steps: int = 300) -> Logistic:
        mean, scale = inputs.mean(axis=0), inputs.std(axis=0) + 1e-6
        x = np.c_[(inputs - mean) / scale, np.ones(len(inputs))].astype(np.float32)
        # The largest curvature bounds the step; a few power iterations estimate it.
        v = np.ones(x.shape[1], np.float32)
        for _ in range(10):
            v = x.T @ (x @ v)
            size = np.linalg.norm(v)
            v /= size
        rate = 1.0 / (0.3 * size / len(x) + penalty)
        w = ahead = np.zeros(x.shape[1], np.float32)
        for i in range(steps):
            gap = 1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30))) - labels
            new = ahead - rate * (x.T @ gap / len(x) + penalty * np.r_[ahead[:-1], 0])
            w, ahead = new.astype(np.float32), (new + i / (i + 3) * (new - w)).astype(np.float32)
        weights = w[:-1] / scale
        return Logistic(weights, float(w[-1] - mean @ weights))


@dataclass(frozen=True)
class QualityModel:
    """Both views' classifiers, calibrated, and the log-odds of class 1 before anything is known."""

    content: Logistic
    page: Logistic
    prior: float

    def score(self, content: np.ndarray, page: np.ndarray) -> np.ndarray:
        odds = self.content.odds(content) + self.page.odds(page) - self.prior
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def _views(batch: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    texts = batch["text"].fillna("").tolist()
    return content_view(texts), page_view(list(map(len, texts)), batch["source"].tolist(), batch["lang"].tolist())


def document_views(text: str = "text", source: str = "source", language: str = "lang") -> Column:
    """What both views are made from."""
    return F.struct(F.col(text).alias("text"), F.col(source).cast("string").alias("source"),
                    F.col(language).cast("string").alias("lang"))


@dataclass(frozen=True)
class Lesson:
    """What view number ``teacher`` taught the other: rows up to the log-odds ``low`` are poor, those from ``high`` on good."""

    teacher: int
    model: Logistic
    low: float
    high: float


def _unpacked(batch: pd.DataFrame) -> list[np.ndarray]:
    """Both views of stored rows."""
    both = np.frombuffer(b"".join(batch["views"]), np.float16).reshape(len(batch), sum(WIDTHS)).astype(np.float32)
    return np.split(both, [WIDTHS[0]], axis=1)


def _sureness(model: Logistic, view: np.ndarray, batch: pd.DataFrame) -> np.ndarray:
    """Log-odds, those of equal rows told apart by a little."""
    return model.odds(view) + 1e-3 * (batch["hash"].to_numpy() % 1000) / 1000


def _known(views: list[np.ndarray], batch: pd.DataFrame, lessons: list[Lesson]) -> list[np.ndarray]:
    """For each view the labels it learns from: those given and those the other view taught it; -1 for none."""
    known = [batch["label"].to_numpy().copy() for _ in views]
    for lesson in lessons:
        odds, taught = _sureness(lesson.model, views[lesson.teacher], batch), known[1 - lesson.teacher]
        free = taught < 0
        taught[free & (odds <= lesson.low)] = 0
        taught[free & (odds >= lesson.high)] = 1
    return known


def _total(rows: DataFrame, size: int, part: Callable[[pd.DataFrame], np.ndarray], kind: type = np.float32) -> np.ndarray:
    """Sum of ``part`` (``size`` numbers) over all batches of ``rows``, added up by the executors."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size)
        for batch in batches:
            if len(batch):
                total += part(batch)
        yield pd.DataFrame({"total": [total.astype(kind).tobytes()]})

    parts = rows.mapInPandas(run, "total binary").rdd.map(lambda r: np.frombuffer(r["total"], kind))
    return parts.treeAggregate(np.zeros(size, kind), add, add).astype(float)


def _fit(rows: DataFrame, lessons: list[Lesson], mean: np.ndarray, scale: np.ndarray, weights: list[np.ndarray],
         trust: float, penalty: float = 1e-2, steps: int = 12) -> list[np.ndarray]:
    """Newton's method for both views at once, from ``weights`` on; inputs are standardised, the last weight is the bias."""
    sizes = [width + 1 for width in WIDTHS]
    corners = [np.triu_indices(size) for size in sizes]
    # For each view: weight of the rows, loss, gradient and the upper half of the curvature.
    lengths = [2 + size + len(corner[0]) for size, corner in zip(sizes, corners)]
    means, scales = np.split(mean, [WIDTHS[0]]), np.split(scale, [WIDTHS[0]])
    last: list[tuple[float, np.ndarray] | None] = [None, None]
    weights, done = list(weights), [False, False]
    for _ in range(steps):
        at = list(weights)

        def part(batch: pd.DataFrame) -> np.ndarray:
            views, found = _unpacked(batch), []
            for view, known, w, m, s, corner in zip(views, _known(views, batch, lessons), at, means, scales, corners):
                used = known >= 0
                # A document counts in full if its label was given, else by how far taught labels are trusted.
                counts = np.where(batch["label"].to_numpy()[used] >= 0, 1.0, trust).astype(np.float32)
                x = np.c_[(view[used] - m) / s, np.ones(used.sum())].astype(np.float32)
                z = x @ w
                p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
                curved = (x * (counts * p * (1 - p))[:, None].astype(np.float32)).T @ x
                found += [[counts.sum(), counts @ (np.logaddexp(0, z) - known[used] * z)], x.T @ (counts * (p - known[used])),
                          curved[corner]]
            return np.concatenate(found)

        for i, sums_of in enumerate(np.split(_total(rows, sum(lengths), part), [lengths[0]])):
            if done[i]:
                continue
            size, w = sizes[i], weights[i]
            count, pull = max(sums_of[0], 1), np.r_[np.full(size - 1, penalty), 1e-6]
            loss = sums_of[1] / count + (pull * w * w).sum() / 2
            if last[i] and loss > last[i][0] + 1e-6:
                # Too far: half the way back.
                weights[i] = (w + last[i][1]) / 2
                continue
            done[i] = bool(last[i]) and last[i][0] - loss < 1e-4
            last[i] = loss, w
            curve = np.zeros((size, size))
            curve[corners[i]] = sums_of[2 + size:] / count
            curve += np.triu(curve, 1).T + np.diag(pull)
            weights[i] = w - np.linalg.solve(curve, sums_of[2:2 + size] / count + pull * w)
        if all(done):
            break
    return weights


def co_train(rows: DataFrame, good: float, rounds: int = 3, share: float = 0.1, sure: float = 0.95,
             trust: float = 0.3) -> list[Logistic]:
    """Fit both views on all of ``rows``: views, hash, and label (1, 0, or -1 for an unlabelled row).

    In each round each view hands over the ``share`` of the unlabelled rows it is surest of, in the classes'
    proportions: ``good`` is the share of class 1. A view that gives some of these less than ``sure`` to be right, in
    either class, hands over none in that round, since one class alone would shift the other view towards it. All taught
    labels together count at most ``trust`` times as much as all given ones, however many rows have no label.
    """
    width = sum(WIDTHS)

    def moments(batch: pd.DataFrame) -> np.ndarray:
        both = np.hstack(_unpacked(batch)).astype(float)
        return np.r_[len(both), (batch["label"] < 0).sum(), both.sum(axis=0), (both * both).sum(axis=0)]

    count, unlabelled, *moment = _total(rows, 2 + 2 * width, moments, np.float64)
    mean, square = np.split(np.array(moment) / max(count, 1), 2)
    scale = np.sqrt(np.maximum(square - mean * mean, 0)) + 1e-6

    def models(weights: list[np.ndarray]) -> list[Logistic]:
        parts = zip(weights, np.split(mean, [WIDTHS[0]]), np.split(scale, [WIDTHS[0]]))
        return [Logistic(w[:-1] / s, float(w[-1] - m @ (w[:-1] / s))) for w, m, s in parts]

    lessons: list[Lesson] = []
    weights = _fit(rows, lessons, mean, scale, [np.zeros(width + 1) for width in WIDTHS], 0.0)
    limit = float(np.log(sure / (1 - sure)))
    for done in range(rounds if unlabelled else 0):
        now, before = models(weights), list(lessons)

        def free_odds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                views = _unpacked(batch)
                known = _known(views, batch, before)
                yield pd.DataFrame({f"by{i}": pd.Series(_sureness(now[i], views[i], batch)).where(known[1 - i] < 0)
                                    for i in (0, 1)})

        # The shares are of all unlabelled rows; earlier rounds have taken some of them.
        left = 1 - done * share
        cuts = [share * (1 - good) / left, 1 - share * good / left]
        found = rows.filter("label < 0").mapInPandas(free_odds, "by0 double, by1 double").agg(
            *(F.percentile_approx(f"by{i}", cuts, 10_000) for i in (0, 1))).first()
        lessons += [Lesson(i, now[i], *found[i]) for i in (0, 1) if found[i] and found[i][0] <= -limit and found[i][1] >= limit]
        taught = (done + 1) * share * unlabelled
        weights = _fit(rows, lessons, mean, scale, weights, min(1.0, trust * (count - unlabelled) / taught))
    return models(weights)


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", calibration_rows: int = 100_000) -> QualityModel:
    """Co-train on all documents, but for a third of the labelled ones, picked by a hash of doc_id.

    Both views are calibrated on these, on about ``calibration_rows`` of them at most: two numbers are fitted for each view.
    """
    known = labels.filter(F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.min(label).cast("int").alias("label"))

    @F.pandas_udf("binary")
    def views(batch: pd.DataFrame) -> pd.Series:
        # Longer words than half precision can hold are as odd as the longest it can.
        both = np.minimum(np.hstack(_views(batch)), 60_000).astype(np.float16)
        return pd.Series([row.tobytes() for row in both], dtype=object)

    rows = store(docs.select("doc_id", views(document_views()).alias("views")).join(known, "doc_id", "left").select(
        "views", F.coalesce("label", F.lit(-1)).alias("label"), F.xxhash64("doc_id").alias("hash")), "document-views")
    third = F.pmod("hash", F.lit(3)) == 0
    sizes = {(r["label"], r["third"]): r["count"]
             for r in rows.filter("label >= 0").groupBy("label", third.alias("third")).count().collect()}
    of = lambda label: sum(n for (own, _), n in sizes.items() if own == label)
    good = (of(1) + 1) / (of(0) + of(1) + 2)
    prior = float(np.log(good / (1 - good)))
    if not (of(0) and of(1)):
        return QualityModel(*(Logistic(np.zeros(width), prior) for width in WIDTHS), prior)
    # Few labels serve for both.
    apart = len(sizes) == 4 and of(0) + of(1) >= 30
    held = (F.col("label") >= 0) & (third if apart else F.lit(True))
    models = co_train(rows.filter(~held) if apart else rows, good)

    def odds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"label": batch["label"]} | {
                f"by{i}": model.odds(view) for i, (model, view) in enumerate(zip(models, _unpacked(batch)))})

    part = min(1.0, calibration_rows / sum(n for (_, own), n in sizes.items() if own or not apart))
    seen = rows.filter(held & (F.pmod(F.xxhash64("hash"), F.lit(1 << 20)) < part * (1 << 20))).mapInPandas(
        odds, "label int, by0 double, by1 double").toPandas()
    calibrated = []
    for i, model in enumerate(models):
        by = Logistic.fit(seen[[f"by{i}"]].to_numpy(), seen["label"].to_numpy(np.float32), penalty=1e-3)
        calibrated.append(Logistic(model.weights * by.weights[0], float(model.bias * by.weights[0] + by.bias)))
    return QualityModel(*calibrated, prior)


def quality_score(model: QualityModel, docs: DataFrame) -> Column:
    """Probability that a document of ``docs`` (text, source, lang) is of good quality."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def run(batch: pd.DataFrame) -> pd.Series:
        return pd.Series(shared.value.score(*_views(batch)).astype(float))

    return run(document_views())


def classify(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """doc_id, ``score`` (probability of good quality) and ``kept`` (at least ``threshold``) of every document.

    NULL texts count as empty; without labels all documents score 0.5 and are kept. One row per input row.
    """
    return docs.select("doc_id", quality_score(train(docs, labels), docs).alias("score")).withColumn(
        "kept", F.col("score") >= threshold)


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``docs`` without the documents of poor quality; all columns stay as they are."""
    score = free_name(docs, "_score")
    scored = docs.withColumn(score, quality_score(train(docs, labels), docs))
    return scored.filter(F.col(score) >= threshold).select(*docs.columns)
