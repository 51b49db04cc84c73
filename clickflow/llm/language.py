"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts how often each bucket of n-grams occurs in each language. The
counts are summed by Spark and make a matrix of log-probabilities, languages by
buckets, that is broadcast to all tasks. A text's score for a language is the
sum of the matrix entries of its n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.llm.ngrams import hashed_ngrams, slices, sums
from clickflow.llm.tables import free_name

UNDETERMINED = "und"
GRAM, BITS = 3, 16
# N-grams of a text overlap and depend on each other, so they count as no more pieces of evidence than these.
EVIDENCE = 30


@dataclass(frozen=True)
class LanguageModel:
    """``log_probability[i]`` has the buckets of ``languages[i]``; ``prior[i]`` is its share of training texts."""

    languages: tuple[str, ...]
    log_probability: np.ndarray
    prior: np.ndarray

    def score(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Index of the best language and its probability, for each text."""
        found, sure = [np.empty(0, int)], [np.empty(0)]
        for part in slices(texts):
            grams, starts = hashed_ngrams([t.lower() for t in texts[part]], GRAM, BITS)
            total = np.stack([sums(row[grams], starts) for row in self.log_probability])
            weight = np.minimum(1.0, EVIDENCE / np.diff(starts))
            odds = total * weight + np.log(self.prior)[:, None]
            odds = np.exp(odds - odds.max(axis=0))
            found.append(odds.argmax(axis=0))
            sure.append(odds.max(axis=0) / odds.sum(axis=0))
        return np.concatenate(found), np.concatenate(sure)


def train(texts: DataFrame, text: str = "text", language: str = "lang", smoothing: float = 0.1) -> LanguageModel:
    """Fit a model on all rows that have a text and a language.

    Only sums per language and bucket reach the driver: 2**BITS numbers a language.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: dict[str, np.ndarray] = {}
        rows: dict[str, int] = {}
        for batch in batches:
            for name, group in batch.groupby("lang"):
                held = seen.setdefault(name, np.zeros(1 << BITS, np.int64))
                rows[name] = rows.get(name, 0) + len(group)
                own = group["text"].tolist()
                for part in slices(own):
                    held += np.bincount(hashed_ngrams([t.lower() for t in own[part]], GRAM, BITS)[0], minlength=1 << BITS)
        for name, held in seen.items():
            buckets = np.flatnonzero(held)
            # Bucket -1 holds the number of texts.
            yield pd.DataFrame({"lang": name, "bucket": np.append(buckets, -1), "n": np.append(held[buckets], rows[name])})

    known = texts.select(F.col(language).cast("string").alias("lang"), F.col(text).alias("text")).dropna()
    counts = (known.mapInPandas(count, "lang string, bucket int, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = tuple(sorted(counts["lang"].unique()))
    matrix = np.zeros((len(languages), 1 << BITS))
    prior = np.zeros(len(languages))
    for i, name in enumerate(languages):
        own = counts[counts["lang"] == name]
        grams = own[own["bucket"] >= 0]
        matrix[i, grams["bucket"]] = grams["n"]
        prior[i] = own.loc[own["bucket"] < 0, "n"].sum()
    matrix += smoothing
    return LanguageModel(languages, np.log(matrix / matrix.sum(axis=1, keepdims=True)).astype(np.float32),
                         prior / max(prior.sum(), 1))


def predicted(model: LanguageModel, text: Column, docs: DataFrame) -> Column:
    """Struct (lang, score) for each text: ``und`` and 0 if it is NULL, has no letter, or nothing was learned."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def run(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = np.array([*shared.value.languages, UNDETERMINED], object)
        for batch in texts:
            lettered = batch.notna().to_numpy() & np.array([t is not None and any(map(str.isalpha, t)) for t in batch], bool)
            best, score = np.full(len(batch), -1), np.zeros(len(batch))
            if len(names) > 1 and lettered.any():
                best[lettered], score[lettered] = shared.value.score(batch[lettered].tolist())
            yield pd.DataFrame({"lang": names[best], "score": score})

    return run(text)


def identify_languages(docs: DataFrame, training: DataFrame, text: str = "text") -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every document, learned from ``training`` (text, lang).

    Returns one row per input row. ``lang_pred`` is a language of ``training``, or ``und`` with score 0 for a text that is
    NULL or has no letter, and for all texts if ``training`` has no usable row.
    """
    model = train(training)
    return docs.select("doc_id", predicted(model, F.col(text), docs).alias("p")).select(
        "doc_id", F.col("p.lang").alias("lang_pred"), "p.score")


def keep_identified(docs: DataFrame, least: float = 0.5, text: str = "text") -> DataFrame:
    """``docs`` without those whose language can't be told: no letters, or a probability below ``least``.

    Learns from the documents' own ``lang``; if none has one, only texts without letters go. All columns stay as they are.
    """
    model = train(docs)
    found = free_name(docs, "_found")
    told = docs.withColumn(found, predicted(model, F.col(text), docs))
    if not model.languages:
        return told.filter(F.col(text).rlike(r"\p{L}")).select(*docs.columns)
    return told.filter((F.col(f"{found}.lang") != UNDETERMINED) & (F.col(f"{found}.score") >= least)).select(*docs.columns)
