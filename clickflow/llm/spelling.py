"""Words of a corpus that differ in one letter, and the usual spelling of each.

A word's letters are counted in a few groups. One letter inserted, deleted or replaced changes the counts by one too
many in at most one group and one too few in at most one. Words stand in a trie by their successive counts; a depth-first
search follows a word's own counts and may once go to one more (a surplus) and then once to one less (a deficit), so every pair
is found from one side only. The words at the leaves reached are compared letter by letter.

The first counts name a cell, and every task searches some cells. A word is stored in its own cell and looked up in those
that a surplus and a deficit can lead to, which is a number that doesn't depend on the corpus.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.tables import store

# Letters a word may hold: a-z and the Latin-1 letters above them; only A-Z change to lower case.
LETTERS = bytes([*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)])
LOWER = bytes(b + 32 if 65 <= b <= 90 else b if b in LETTERS else 32 for b in range(256))
GROUPS = 14
# Different words counted by one task before it sends them on.
COUNTED = 500_000
# Words stored in one cell at most, and rows searched in one go.
CELL_WORDS = 8_000
ROWS = 60_000
# Pairs compared in one go, and letters compared at once; longer words are compared one by one.
PAIRS = 200_000
WIDTH = 32
# What one more letter of each group adds to the name of a cell. All sums and differences of two are different.
STEPS = np.random.default_rng(12).integers(1, 2**62, GROUPS)


def words_of(text: str | None) -> list[bytes]:
    """The words of a text as Latin-1 bytes: longest runs of letters, A-Z in lower case."""
    return (text or "").encode("latin-1", "replace").translate(LOWER).split()


def count_words(docs: DataFrame, min_length: int, text: str = "text") -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, of every word of at least ``min_length`` letters."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()

        def rows() -> pd.DataFrame:
            return pd.DataFrame({"word": [w.decode("latin-1") for w in seen], "n": list(seen.values())})

        for batch in batches:
            for value in batch[text]:
                seen.update([w for w in words_of(value) if len(w) >= min_length])
                if len(seen) > COUNTED:
                    yield rows()
                    seen.clear()
        if seen:
            yield rows()

    return docs.select(text).mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def letter_counts(words: list[bytes]) -> np.ndarray:
    """Each word's letters counted by group."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    groups = np.frombuffer(b"".join(words), np.uint8) % GROUPS
    at = np.repeat(np.arange(len(words)), lengths) * GROUPS + groups
    return np.bincount(at, minlength=len(words) * GROUPS).reshape(-1, GROUPS)


def encoded(words: Iterable[str]) -> list[bytes]:
    return [w.encode("latin-1") for w in words]


def cell_depth(words: DataFrame) -> int:
    """How many counts must name a cell so that none holds more than CELL_WORDS words, if any number does."""

    @F.pandas_udf("array<long>")
    def cells(batch: pd.Series) -> pd.Series:
        return pd.Series(list(np.cumsum(letter_counts(encoded(batch)) * STEPS, axis=1)))

    sizes = words.select(F.posexplode(cells("word")).alias("depth", "cell")).groupBy("depth", "cell").count()
    largest = sizes.groupBy("depth").agg(F.max("count").alias("words")).collect()
    return min((r["depth"] + 1 for r in largest if r["words"] <= CELL_WORDS), default=GROUPS)


def deal(words: DataFrame, depth: int) -> DataFrame:
    """(cell, part, sought, word, n): every word stored in its own cell, and sought in all that may hold a near word.

    A cell that is too full at any depth is stored in parts, each of which is searched for all its words.
    """

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = letter_counts(encoded(batch["word"]))[:, :depth]
            own = (counts * STEPS[:depth]).sum(axis=1)
            moves = [(own, None)]
            for more in range(depth):
                moves.append((own + STEPS[more], None))
                moves += [(own + STEPS[more] - STEPS[less], counts[:, less] > 0) for less in range(more + 1, depth)]
            yield batch.assign(cell=own, sought=False)
            for cell, there in moves:
                found = batch.assign(cell=cell, sought=True)
                yield found if there is None else found[there]

    dealt = words.mapInPandas(rows, "word string, n long, cell long, sought boolean")
    if depth < GROUPS:
        return dealt.withColumn("part", F.lit(0))
    full = store(dealt.filter("not sought").groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / CELL_WORDS).cast("int").alias("parts"))
                 .filter("parts > 1"), "full-cells")
    part = F.when(F.col("sought"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(
        F.array(F.pmod(F.xxhash64("word"), "parts").cast("int")))
    return dealt.join(full, "cell", "left").fillna({"parts": 1}).withColumn("part", F.explode(part)).drop("parts")


class Trie:
    """Words by their cell and successive letter counts; every level is a sorted array of (parent, count)."""

    def __init__(self, places: np.ndarray) -> None:
        self.order = np.lexsort(places.T[::-1])
        places = places[self.order]
        self.base = int(places.max(initial=0)) + 2
        self.levels = []
        parent = np.zeros(len(places), np.int64)
        for counts in places.T:
            keys = parent * self.base + counts
            first = np.r_[True, keys[1:] != keys[:-1]]
            self.levels.append(keys[first])
            parent = np.cumsum(first) - 1
        self.starts = np.r_[np.flatnonzero(first), len(places)]

    def search(self, places: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
        """(seekers, stored words, whether their counts are equal) for all leaves that the budget reaches."""
        waiting = [(0, np.arange(len(places)), np.zeros(len(places), np.int64), 0)]
        while waiting:
            level, seekers, nodes, spent = waiting.pop()
            if level == len(self.levels):
                sizes = self.starts[nodes + 1] - self.starts[nodes]
                ends = np.cumsum(sizes)
                inner = np.arange(ends[-1]) - np.repeat(ends - sizes, sizes)
                yield np.repeat(seekers, sizes), self.order[np.repeat(self.starts[nodes], sizes) + inner], not spent
                continue
            # First the surplus, then the deficit; the first level is the cell, which must be the same.
            for change in (0, 1) if level and not spent else (0, -1) if spent == 1 else (0,):
                keys = nodes * self.base + places[seekers, level] + change
                at = np.minimum(np.searchsorted(self.levels[level], keys), len(self.levels[level]) - 1)
                there = self.levels[level][at] == keys
                if there.any():
                    waiting.append((level + 1, seekers[there], at[there], spent + abs(change)))


def one_letter_apart(a: bytes, b: bytes) -> bool:
    """Whether two different words, ``b`` as long as ``a`` or one letter longer, differ in one letter."""
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)):] == b[at + 1:]


def near_pairs(seekers: list[bytes], stored: list[bytes], seeker_cells: np.ndarray, cells: np.ndarray) -> Iterator[tuple]:
    """Positions (seeker, stored word) of all pairs in one cell that differ in one letter, found from one side only."""
    names, own = np.unique(cells, return_inverse=True)
    at = np.minimum(np.searchsorted(names, seeker_cells), len(names) - 1)
    there = np.flatnonzero(names[at] == seeker_cells)
    if not len(there):
        return
    trie = Trie(np.column_stack([own, letter_counts(stored)]))
    places = np.column_stack([at, letter_counts(seekers)])[there]
    left, right = np.array(seekers, f"S{WIDTH}"), np.array(stored, f"S{WIDTH}")
    letters = [w.view(np.uint8).reshape(-1, WIDTH) for w in (left, right)]
    backwards = [np.array([w[::-1] for w in words], f"S{WIDTH}").view(np.uint8).reshape(-1, WIDTH) for words in (seekers, stored)]
    lengths = np.fromiter(map(len, stored), np.int64, len(stored))
    for found, others, same_counts in trie.search(places):
        found = there[found]
        for start in range(0, len(found), PAIRS):
            a, b = found[start:start + PAIRS], others[start:start + PAIRS]
            if same_counts:
                once = left[a] < right[b]
                long = np.flatnonzero(lengths[b] > WIDTH)
                once[long] = [seekers[i] < stored[j] for i, j in zip(a[long], b[long])]
                a, b = a[once], b[once]
            # Equal letters from the front and from the back must cover all but one letter.
            front = (letters[0][a] != letters[1][b]).argmax(axis=1)
            near = front + (backwards[0][a] != backwards[1][b]).argmax(axis=1) >= lengths[b] - 1
            long = np.flatnonzero(lengths[b] > WIDTH)
            near[long] = [one_letter_apart(seekers[i], stored[j]) for i, j in zip(a[long], b[long])]
            yield a[near], b[near]


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n) for every two of the different ``words`` that are one letter apart, both ways round."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: list[pd.DataFrame] = []

        def found() -> Iterator[pd.DataFrame]:
            rows = pd.concat(waiting, ignore_index=True)
            waiting.clear()
            sought = rows["sought"].to_numpy(bool)
            seekers, stored = rows[sought], rows[~sought]
            # The last cell's stored words may be sought by rows still to come.
            last = rows.iloc[-1]
            waiting.append(stored[(stored["cell"] == last["cell"]) & (stored["part"] == last["part"])])
            if seekers.empty or stored.empty:
                return
            cells = [side["cell"].to_numpy() + side["part"].to_numpy() for side in (seekers, stored)]
            names, counts = zip(*[(side["word"].to_numpy(object), side["n"].to_numpy()) for side in (seekers, stored)])
            for pair in near_pairs(encoded(names[0]), encoded(names[1]), *cells):
                for word, near in ((0, 1), (1, 0)):
                    yield pd.DataFrame({"word": names[word][pair[word]], "near": names[near][pair[near]],
                                        "near_n": counts[near][pair[near]]})

        for batch in batches:
            waiting.append(batch)
            if sum(map(len, waiting)) >= ROWS:
                yield from found()
        if sum(map(len, waiting)):
            yield from found()

    dealt = deal(words, cell_depth(words))
    return dealt.repartition("cell", "part").sortWithinPartitions("cell", "part", "sought").mapInPandas(
        search, "word string, near string, near_n long")


def follow(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word that forms lead to, for every word that has a ``form``.

    A form is always more frequent than its word, so there is no cycle; each turn doubles the steps taken.
    """
    ways = store(forms.filter("form IS NOT NULL").select("word", F.col("form").alias("root")), "roots")
    while True:
        further = ways.select(F.col("word").alias("_word"), F.col("root").alias("_root"))
        longer = store(ways.join(further, F.col("root") == F.col("_word"), "left").select(
            "word", F.coalesce("_root", "root").alias("root"), F.col("_root").isNotNull().alias("moved")), "roots")
        ways = longer.select("word", "root")
        if longer.filter("moved").isEmpty():
            return ways


def group_variants(docs: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5, text: str = "text") -> DataFrame:
    """The usual spelling of every word of at least ``min_length`` letters that occurs ``min_count`` times or more.

    Words are the longest runs of Latin letters up to U+00FF in whole texts, A-Z in lower case; a NULL or empty text has none.
    Two words are near if one inserted, deleted or replaced letter makes one the other. A word's ``form`` is its most
    frequent near word (the first in code-point order among equals) if that is ``ratio`` times as frequent as the word or more, else NULL.
    Returns word, form, root (where forms lead in the end, or the word), n, n_near (its near words) and
    form_n (the form's n). No words give no rows.
    """
    words = store(count_words(docs, min_length, text).filter(F.col("n") >= min_count), "words")
    best = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    usual = -F.col("best.n") >= ratio * F.col("n")
    forms = store(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("best.near")).alias("form"),
        F.when(usual, -F.col("best.n")).alias("form_n")), "forms")
    return forms.join(follow(forms), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
