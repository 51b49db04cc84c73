"""How likely texts are under a class-based bigram model learned from a corpus.

Words are put into classes by the exchange algorithm: every word moves to the class that raises the likelihood of the
training text most, until few moves are left. A word's probability is that of its class after the class before, times that of
the word within its class. The counts come from all training texts.

Words with a fair share of the text are clustered as units of their own. The others share a unit with the
words of the same last byte, and known ones are told apart within it by their own counts. A share bounds how many words
can have it, so the tables that every task holds are bounded, however large the corpus. Counts of rarer words are joined.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.llm.tables import free_name, store

# Words with at least this share of the training tokens are clustered, so there are no more than 16384.
CLUSTERED = 2**-14
# Words with at least this share of all tokens are looked up in each task, so there are no more than about a million.
COMMON = 2**-20
CLASSES = 64
ROUNDS = 6
# The end of a text is unit 0; unclustered words have their last byte plus one.
ENDINGS = 257
# Different words, and pairs of words, counted by one task before it sends them on.
COUNTED = 500_000
PAIRS = 4_000_000


def words_of(text: str | None) -> list[bytes]:
    """Runs of other characters than ASCII white space, A-Z in lower case."""
    return (text or "").encode().lower().split()


def count_words(docs: DataFrame, text: str, trained: str) -> DataFrame:
    """``word``, ``seen`` (its occurrences in all texts) and ``n`` (those in the training texts)."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tallies: dict[bool, Counter] = {True: Counter(), False: Counter()}

        def rows() -> Iterator[pd.DataFrame]:
            for learned, tally in tallies.items():
                if tally:
                    seen = np.fromiter(tally.values(), np.int64, len(tally))
                    yield pd.DataFrame({"word": list(tally), "seen": seen, "n": seen * learned})
                    tally.clear()

        for batch in batches:
            for value, learned in zip(batch[text], batch[trained]):
                tallies[bool(learned)].update(words_of(value))
                if len(tallies[True]) + len(tallies[False]) > COUNTED:
                    yield from rows()
        yield from rows()

    return docs.select(text, trained).mapInPandas(count, "word binary, seen long, n long").groupBy("word").agg(
        F.sum("seen").alias("seen"), F.sum("n").alias("n"))


def unit_ids(words: list[bytes], units: dict[bytes, int]) -> np.ndarray:
    """The units of a text, with the end of a text before and after it."""
    return np.array([0, *[units.get(w) or w[-1] + 1 for w in words], 0], np.int64)


def contexts(docs: DataFrame, text: str, units: dict[bytes, int]) -> DataFrame:
    """For each unit, the units before (``left``) and after it (``right``) with their counts.

    There is a bounded number of units, so each row is bounded too.
    """
    held, size = docs.sparkSession.sparkContext.broadcast(units), ENDINGS + len(units)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: list[np.ndarray] = []
        room = PAIRS

        def rows() -> pd.DataFrame:
            pairs, n = np.unique(np.concatenate(waiting), return_counts=True)
            waiting.clear()
            return pd.DataFrame({"a": pairs // size, "b": pairs % size, "n": n})

        for batch in batches:
            for value in batch[text]:
                ids = unit_ids(words_of(value), held.value)
                waiting.append(ids[:-1] * size + ids[1:])
                room -= len(ids)
                if room < 0:
                    yield rows()
                    room = PAIRS
        if waiting:
            yield rows()

    pairs = docs.select(text).mapInPandas(count, "a int, b int, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))
    sides = pairs.select(F.explode(F.array(
        F.struct(F.col("a").alias("unit"), F.lit(True).alias("right"), F.col("b").alias("other"), "n"),
        F.struct(F.col("b").alias("unit"), F.lit(False).alias("right"), F.col("a").alias("other"), "n"))).alias("side"))
    gathered = [F.collect_list(F.when(F.col("side.right") == right, F.col(f"side.{c}"))).alias(f"{name}_{c}")
                for name, right in (("right", True), ("left", False)) for c in ("other", "n")]
    return sides.groupBy("side.unit").agg(*gathered)


def xlogx(x: np.ndarray | float) -> np.ndarray:
    return x * np.log(np.maximum(x, 1e-300))


def class_counts(units: DataFrame, classes: np.ndarray) -> np.ndarray:
    """How often each class follows each other one."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = np.zeros((CLASSES, CLASSES))
        for batch in batches:
            for unit, others, n in zip(batch["unit"], batch["right_other"], batch["right_n"]):
                found[classes[unit]] += np.bincount(classes[others], n, CLASSES)
        a, b = found.nonzero()
        yield pd.DataFrame({"a": a, "b": b, "n": found[a, b]})

    counts = np.zeros((CLASSES, CLASSES))
    rows = units.select("unit", "right_other", "right_n").mapInPandas(count, "a int, b int, n double")
    for row in rows.groupBy("a", "b").agg(F.sum("n").alias("n")).collect():
        counts[row["a"], row["b"]] = row["n"]
    return counts


def best_class(own: int, after: np.ndarray, before: np.ndarray, itself: float, counts: np.ndarray) -> int:
    """The class in which a unit makes the text most likely.

    ``after`` and ``before`` count the classes next to it, ``itself`` how often it follows itself.
    """
    rest, total = counts.copy(), after.sum()
    rest[own] -= after
    rest[:, own] -= before
    rest[own, own] += itself
    after, before = after.copy(), before.copy()
    after[own] -= itself
    before[own] -= itself
    rows, columns = xlogx(rest + after) - xlogx(rest), xlogx(rest.T + before) - xlogx(rest.T)
    inner = rest.diagonal()
    gains = (rows.sum(axis=1) - rows.diagonal() + columns.sum(axis=1) - columns.diagonal()
             + xlogx(inner + after + before + itself) - xlogx(inner))
    sizes = counts.sum(axis=1)
    sizes[own] -= total
    gains -= 2 * (xlogx(sizes + total) - xlogx(sizes))
    best = int(gains.argmax())
    return best if gains[best] > gains[own] + 1e-6 else own


def moves(units: DataFrame, classes: np.ndarray, counts: np.ndarray, part: int) -> list:
    """(unit, class) of every second unit that should change its class; the end of a text keeps its own."""

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for row in batch.itertuples(index=False):
                after = np.bincount(classes[row.right_other], row.right_n, CLASSES)
                before = np.bincount(classes[row.left_other], row.left_n, CLASSES)
                itself = float(row.right_n[row.right_other == row.unit].sum())
                best = best_class(classes[row.unit], after, before, itself, counts)
                if best and best != classes[row.unit]:
                    found.append((row.unit, best))
            yield pd.DataFrame(found, columns=["unit", "class"])

    return units.filter(F.col("unit") > 0).filter(F.pmod(F.xxhash64("unit"), F.lit(2)) == part).mapInPandas(
        choose, "unit int, class int").collect()


def exchange(units: DataFrame, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Classes of all units, and how often the classes follow each other.

    Units move in two halves by turns, each judged against the same counts; the most likely state found is returned.
    """
    classes = np.zeros(len(sizes), np.int64)
    order = np.argsort(-sizes[1:], kind="stable") + 1
    classes[order] = np.arange(len(order)) % (CLASSES - 1) + 1
    best = None
    for turn in range(2 * ROUNDS + 1):
        counts = class_counts(units, classes)
        likelihood = xlogx(counts).sum() - xlogx(counts.sum(axis=0)).sum() - xlogx(counts.sum(axis=1)).sum()
        if best is None or likelihood > best[0]:
            best = likelihood, classes.copy(), counts
        if turn == 2 * ROUNDS or not (found := moves(units, classes, counts, turn % 2)) and turn:
            break
        for unit, name in found:
            classes[unit] = name
    return best[1:]


@dataclass
class Model:
    """Log10 probabilities of units within their classes and of steps between classes, and what tells unclustered words apart."""

    units: np.ndarray
    steps: np.ndarray
    classes: np.ndarray
    # Per ending: tokens and different words of its unclustered words, and what a seen word gives up for unseen ones.
    tokens: np.ndarray
    words: np.ndarray
    discount: float

    def within(self, endings: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Of unclustered words with ``n`` training occurrences among those of the same last byte; 0 is any unseen word."""
        seen = np.where(n > 0, n - self.discount, self.discount * self.words[endings] + 1)
        return np.log10(seen / (self.tokens[endings] + 1))


def build(classes: np.ndarray, counts: np.ndarray, sizes: np.ndarray, tokens: np.ndarray, words: np.ndarray,
          discount: float) -> Model:
    """Smoothed probabilities from the classes, how often they follow each other, and the units' training tokens."""
    totals = np.bincount(classes, sizes, CLASSES)
    members = np.bincount(classes, minlength=CLASSES)
    # Classes without units are never reached.
    share = np.where(members > 0, totals + 1, 0) / (totals.sum() + (members > 0).sum())
    # The more different classes follow one, the more weight unseen successors get.
    kinds = np.maximum((counts > 0).sum(axis=1, keepdims=True), 1)
    steps = (counts + kinds * share) / (counts.sum(axis=1, keepdims=True) + kinds)
    with np.errstate(divide="ignore"):
        return Model(np.log10((sizes + 1) / (totals + members)[classes]), np.log10(steps), classes, tokens, words, discount)


def learn(units: DataFrame, sizes: np.ndarray, endings: list) -> Model:
    """``sizes`` are the units' training tokens, ``endings`` the unclustered words' counts by last byte."""
    tokens, words, once, twice = np.zeros((4, ENDINGS))
    for row in endings:
        at = row["ending"]
        tokens[at], words[at], once[at], twice[at] = row["tokens"], row["words"], row["once"], row["twice"]
    # Between bounds, so that small corpora too leave something to seen and to unseen words.
    discount = min(max(once.sum() / max(once.sum() + 2 * twice.sum(), 1), 0.1), 0.9)
    return build(*exchange(units, sizes), sizes, tokens, words, discount)


def score_texts(docs: DataFrame, training: Column, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Score every text under the model learned from the rows where ``training`` is true.

    Returns one row for each of ``docs``: ``key``, trained, n_tokens (its words and one end), n_known (tokens that the training texts
    hold), train_tokens, base_score (log10 probability under a unigram model with one added to each count), score (the
    class model's) and perplexity (per token). A NULL text is empty: its end is its only token. Without training
    rows every word is unseen. Other columns play no part.
    """
    trained, row = free_name(docs, "_trained"), "_row"
    docs = docs.withColumn(trained, F.coalesce(training, F.lit(False)))
    counts = store(count_words(docs, text, trained), "word-counts")
    texts = docs.filter(trained).count()
    known = F.col("n") > 0
    seen, learned, different = counts.agg(F.sum("seen"), F.sum("n"), F.count(F.when(known, 1))).first()
    learned, different = (learned or 0) + texts, different + bool(texts)

    # Both lists are bounded, as each word on them has at least the named share of the tokens.
    clustered = known & (F.col("n") >= CLUSTERED * learned)
    common = store(counts.filter(clustered | (F.col("seen") >= COMMON * (seen or 0))).withColumn("clustered", clustered), "common-words")
    names = [(bytes(r["word"]), r["n"]) for r in common.filter("clustered").orderBy(F.desc("n"), "word").collect()]
    units = {word: ENDINGS + i for i, (word, _) in enumerate(names)}
    last = F.conv(F.expr("right(hex(word), 2)"), 16, 10).cast("int") + 1
    endings = counts.filter(known & ~clustered).groupBy(last.alias("ending")).agg(
        F.sum("n").alias("tokens"), F.count(F.lit(1)).alias("words"), F.count(F.when(F.col("n") == 1, 1)).alias("once"),
        F.count(F.when(F.col("n") == 2, 1)).alias("twice")).collect()
    sizes = np.zeros(ENDINGS + len(units))
    sizes[0], sizes[ENDINGS:] = texts, [n for _, n in names]
    for r in endings:
        sizes[r["ending"]] = r["tokens"]
    model = learn(store(contexts(docs.filter(trained), text, units), "contexts"), sizes, endings)

    # Per common word: its unit, whether it is known, and its scores.
    entries = [(bytes(r["word"]), r["n"]) for r in common.select("word", "n").collect()]
    table = {word: i for i, (word, _) in enumerate(entries)}
    n = np.array([n for _, n in entries], np.int64)
    unit = np.array([units.get(word) or word[-1] + 1 for word, _ in entries], np.int64)
    inner = np.where(unit < ENDINGS, model.within(np.minimum(unit, ENDINGS - 1), n), 0.0)
    held = docs.sparkSession.sparkContext.broadcast((table, n, unit, inner, model))
    every = np.log10(learned + different + 1)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table, n, unit, inner, model = held.value
        unseen = model.within(np.arange(ENDINGS), np.zeros(ENDINGS))
        for batch in batches:
            found, rare = [], []
            for name, number, learned_from, value in zip(batch[key], batch[row], batch[trained], batch[text]):
                words = words_of(value)
                at = np.fromiter((table.get(w, -1) for w in words), np.int64, len(words))
                there = at[at >= 0]
                ids = np.zeros(len(words) + 2, np.int64)
                others = [words[i] for i in np.flatnonzero(at < 0)]
                ends = np.fromiter((w[-1] + 1 for w in others), np.int64, len(others))
                ids[1:-1][at >= 0], ids[1:-1][at < 0] = unit[there], ends
                classes = model.classes[ids]
                total = (model.steps[classes[:-1], classes[1:]].sum() + model.units[ids[1:]].sum() + inner[there].sum()
                         + unseen[ends].sum())
                base = np.log10(n[there] + 1).sum() + np.log10(texts + 1) - every * (len(words) + 1)
                # Rarer words count as unseen here; the join makes up for those that are known. No word holds a space.
                found.append((number, b" %d" % number, 1, name, learned_from, len(words) + 1,
                              int((n[there] > 0).sum()) + bool(texts), base, total))
                rare += [(number, w, times, None, None, 0, 0, 0.0, 0.0) for w, times in Counter(others).items()]
            yield pd.DataFrame(found + rare, columns=[row, "word", "times", "name", "trained", "n_tokens", "n_known", "base", "score"])

    @F.pandas_udf("double")
    def gain(ends: pd.Series, n: pd.Series) -> pd.Series:
        model, ends = held.value[-1], ends.to_numpy()
        return pd.Series(model.within(ends, n.to_numpy()) - model.within(ends, np.zeros(len(ends))))

    numbered = docs.select(F.col(key).cast("string").alias(key), text, trained, F.monotonically_increasing_id().alias(row))
    scored = numbered.mapInPandas(
        score, f"{row} long, word binary, times long, name string, trained boolean, n_tokens long, n_known long, base double, score double")
    rarer = counts.filter(known & ~clustered & (F.col("seen") < COMMON * (seen or 0))).select(
        "word", F.log10(F.col("n") + 1).alias("_base"), gain(last, "n").alias("_gain"))
    summed = scored.join(rarer, "word", "left").groupBy(row).agg(
        F.max("name").alias("name"), F.max("trained").alias("trained"), F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("n_known") + F.when(F.col("_base").isNotNull(), F.col("times")).otherwise(0)).alias("n_known"),
        F.sum(F.col("base") + F.coalesce(F.col("_base") * F.col("times"), F.lit(0.0))).alias("base_score"),
        F.sum(F.col("score") + F.coalesce(F.col("_gain") * F.col("times"), F.lit(0.0))).alias("score"))
    return summed.select(
        F.col("name").cast(docs.schema[key].dataType).alias(key), "trained", "n_tokens", "n_known",
        F.lit(learned).cast("long").alias("train_tokens"), "base_score", "score",
        F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity"))
