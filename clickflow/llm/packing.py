"""Packing documents into as few fixed-length token sequences as possible.

Only documents longer than a sequence are cut. What is left is bin packing,
where pieces of equal length are interchangeable: the whole corpus is
described by how many pieces there are of each length, a table no longer than a
sequence. Fillings are planned on that table by bin completion, a
branch-and-bound search over ways to complete the bin of the largest piece, with
best-fit and fullest-fit packings as the plans to beat. Spark tokenises the texts, numbers the
pieces of each length and looks up every piece's place in the plan.
"""

from __future__ import annotations

import os
import unicodedata
import zlib
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.llm.tables import place_in_group, store

# Words whose ids a task remembers; it starts afresh beyond them.
REMEMBERED = 600_000
# Pieces numbered in one task at most.
NUMBERED = 100_000


class WordIds(dict):
    """Token ids (little-endian bytes) of texts without spaces, remembered by text.

    The tokenizer never joins characters across a space, so a text's ids are
    those of its space-separated parts. Parts that are a word with full stops or commas
    behind it are looked up by the bare lower-case word.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.words: dict[str, bytes] = {}
        self.as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)

    def __missing__(self, part: str) -> bytes:
        bare = part.rstrip(".,")
        word = bare.lower()
        plain = word.isalpha() and "Σ" not in bare and (word.isascii() or unicodedata.is_normalized("NFC", bare))
        if plain and len(bare) < len(part):
            ids = self.word(word) + self[part[len(bare):]]
        elif plain:
            ids = self.word(word)
        else:
            ids = self.encoded(part)
        if len(self) >= REMEMBERED:
            self.clear()
        self[part] = ids
        return ids

    def word(self, word: str) -> bytes:
        if (ids := self.words.get(word)) is None:
            if len(self.words) >= REMEMBERED:
                self.words.clear()
            letters = word if word.isascii() else self.as_bytes.pre_tokenize_str(word)[0][0]
            ids = np.array([t.id for t in self.tokenizer.model.tokenize(letters)], "<u4").tobytes()
            self.words[word] = ids
        return ids

    def encoded(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def of_text(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


def cut_documents(docs: DataFrame, tokenizer: str, length: int, end_id: int = 0, text: str = "text") -> DataFrame:
    """The pieces of every document: doc_id, piece, start, length and ids_crc32.

    A document is its text's ids and ``end_id``; a NULL text has no ids. Only the
    last piece of a document is shorter than ``length``.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = WordIds(tokenizer)
        for batch in batches:
            rows = []
            for row, text in enumerate(batch["text"]):
                ids = words.of_text(text or "") + end
                rows += [(row, n, at // 4, min(len(ids) - at, 4 * length) // 4, zlib.crc32(ids[at:at + 4 * length]))
                         for n, at in enumerate(range(0, len(ids), 4 * length))]
            pieces = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            pieces["doc_id"] = batch["doc_id"].take(pieces["doc_id"]).to_numpy()
            yield pieces

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select(F.col("doc_id").cast("string"), F.col(text).alias("text")).mapInPandas(
        cut, "doc_id string, piece int, start long, length long, ids_crc32 long"
    ).withColumn("doc_id", F.col("doc_id").cast(kind))


# A filling is a tuple of lengths, largest first; a plan says how many sequences get each filling.
Plan = Counter


def best_fit(counts: dict[int, int], capacity: int) -> Plan:
    """Largest pieces first, each into the fullest sequence that has room for it; equal sequences go together."""
    open_bins: dict[int, Counter] = {capacity: Counter()}
    gaps: list[int] = []
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect_left(gaps, length)
            gap = gaps[at] if at < len(gaps) else capacity
            each = gap // length
            filling, there = next(iter(open_bins[gap].items())) if at < len(gaps) else ((), left)
            if left >= each:
                bins = min(there, left // each)
            else:
                each, bins = left, 1
            if at < len(gaps):
                open_bins[gap][filling] -= bins
                if not open_bins[gap][filling]:
                    del open_bins[gap][filling]
                if not open_bins[gap]:
                    del gaps[at]
            rest = gap - each * length
            if not open_bins.setdefault(rest, Counter()) and rest:
                insort(gaps, rest)
            open_bins[rest][filling + (length,) * each] += bins
            left -= bins * each
    return Plan({filling: n for bins in open_bins.values() for filling, n in bins.items() if filling})


def fullest_fit(counts: dict[int, int], capacity: int) -> Plan:
    """Around the largest piece left, always the pieces that fill its sequence most; larger ones are taken first."""
    left = {x: counts[x] for x in sorted(counts, reverse=True) if counts[x]}
    plan = Plan()
    while left:
        largest = next(iter(left))
        gap = capacity - largest
        # Bit i of ``sums`` says whether some pieces are i long together.
        sums, taken = 1, []
        for x, n in left.items():
            for _ in range(min(n - (x == largest), gap // x)):
                taken.append((x, sums))
                sums |= sums << x & (2 << gap) - 1
            if sums >> gap:
                break
        rest, filling = sums.bit_length() - 1, []
        for x, before in reversed(taken):
            if not before >> rest & 1:
                filling.append(x)
                rest -= x
        whole = (largest, *reversed(filling))
        used = Counter(whole)
        times = min(left[x] // n for x, n in used.items())
        plan[whole] += times
        for x, n in used.items():
            left[x] -= times * n
            if not left[x]:
                del left[x]
    return plan


def completions(counts: dict[int, int], gap: int, width: int, steps: int = 2_000) -> list[tuple[int, ...]]:
    """Up to ``width`` undominated ways to fill ``gap``, fullest first.

    A filling is dominated if a piece left out is larger than one in it (or several together)
    and still fits in their place: the smaller pieces are easier to place elsewhere.
    """
    lengths = sorted((x for x, n in counts.items() if n and x <= gap), reverse=True)
    found: list[tuple[int, tuple[int, ...]]] = []

    def fill(at: int, room: int, chosen: tuple[int, ...]) -> None:
        nonlocal steps
        steps -= 1
        fits = [i for i in range(at, len(lengths)) if lengths[i] <= room][:width]
        used = Counter(chosen)
        for i in fits:
            if steps <= 0 or sum(r == 0 for r, _ in found) >= width:
                return
            if used[lengths[i]] < counts[lengths[i]]:
                fill(i, room - lengths[i], (*chosen, lengths[i]))
        if not any(used[x] < counts[x] for x in lengths if x <= room):
            found.append((room, chosen))

    fill(0, gap, ())
    found.sort(key=lambda f: (f[0], len(f[1])))

    def dominated(room: int, chosen: tuple[int, ...]) -> bool:
        used = Counter(chosen)
        sums = {*chosen, *(a + b for i, a in enumerate(chosen) for b in chosen[i + 1:])}
        return any(used[x] < counts[x] and any(s < x <= s + room for s in sums) for x in lengths)

    return [chosen for room, chosen in dict.fromkeys(found) if not dominated(room, chosen)][:width] or [()]


def complete_bins(counts: dict[int, int], capacity: int, nodes: int | None = None, width: int = 3, steps: int = 2_000) -> Plan:
    """A plan of as few sequences as the search finds; best-fit and fullest-fit plans are the ones to beat.

    Each step takes the largest piece left and tries the undominated fillings around it,
    each for as many sequences as there are pieces for. A branch ends when the tokens
    left over so far leave no way to fewer sequences than the best plan known. The
    search ends at the lower bound, or after ``nodes`` steps with the best plan so far. By default
    these are enough for several branches to end, since a branch takes at most about one for each length.
    ``width`` and ``steps`` limit the fillings tried around one piece and the search for them. With all three limits out of
    reach the search is exact, which only few pieces allow.
    """
    nodes = nodes or max(400, 2 * len(counts))
    total = sum(x * n for x, n in counts.items())
    bound = -(-total // capacity)
    best = best_fit(counts, capacity)
    if best.total() > bound:
        best = min(best, fullest_fit(counts, capacity), key=Plan.total)
    stack = [(dict(counts), Plan(), total)]
    while stack and nodes and best.total() > bound:
        nodes -= 1
        left, plan, tokens = stack.pop()
        largest = max((x for x, n in left.items() if n), default=None)
        if largest is None:
            if plan.total() < best.total():
                best = plan
            continue
        if plan.total() + -(-tokens // capacity) >= best.total():
            continue
        if nodes % 50 == 0:
            rest = plan + best_fit({x: n for x, n in left.items() if n}, capacity)
            best = rest if rest.total() < best.total() else best
        one = {**left, largest: left[largest] - 1}
        for filling in reversed(completions(one, capacity - largest, width, steps)):
            whole = (largest, *filling)
            times = min(left[x] // n for x, n in Counter(whole).items())
            after = dict(left)
            for x in whole:
                after[x] -= times
            stack.append((after, plan + Plan({whole: times}), tokens - times * sum(whole)))
    return best


def places(plan: Plan) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For runs of equal pieces: their first (length, number) as one key, first sequence and offset, in key order."""
    taken: Counter = Counter()
    runs, sequence = [], 0
    for filling, times in sorted(plan.items(), reverse=True):
        offset = 0
        for length in filling:
            runs.append((length << 44 | taken[length], sequence, offset))
            taken[length] += times
            offset += length
        sequence += times
    return tuple(np.array(sorted(runs) or [(0, 0, 0)], np.int64).T)


def cell_of(counts: dict[int, int]) -> Column:
    """A cell for each piece, such that no cell of one length has more than about a thousandth of all pieces or NUMBERED."""
    most = max(1, min(sum(counts.values()) // 1000, NUMBERED))
    cells = ",".join(str(-(-counts.get(n, 1) // most)) for n in range(max(counts, default=0) + 1))
    return F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.get(F.split(F.lit(cells), ",").cast("array<int>"), F.col("length").cast("int")))


def pack_documents(docs: DataFrame, tokenizer: str | None = None, length: int = 2048, text: str = "text",
                   nodes: int | None = None, width: int = 3, steps: int = 2_000) -> DataFrame:
    """Pack all documents into sequences of at most ``length`` tokens.

    Returns one row per piece: doc_id, piece, start (the document's tokens before it), length,
    ids_crc32, sequence_id and offset (where it stands in the sequence). ``tokenizer`` is the path of a
    tokenizer file that all executors can read, by default word_bpe_49k.json in $TOKENIZER_DIR.
    A NULL or empty text is one piece of the end token. Empty input gives an empty result. ``nodes``, ``width`` and
    ``steps`` say how long to search for fewer sequences, as in :func:`complete_bins`.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = store(cut_documents(docs, tokenizer, length, text=text), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    keys, sequences, offsets = places(complete_bins(counts, length, nodes, width, steps))
    celled = pieces.withColumn("_cell", cell_of(counts))
    numbered = place_in_group(celled, "length", "_cell", ["doc_id", "piece", "start", "ids_crc32"], "_number")

    @F.pandas_udf("sequence_id long, offset long")
    def look_up(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        key = length.to_numpy() << 44 | number.to_numpy()
        run = np.searchsorted(keys, key, side="right") - 1
        return pd.DataFrame({"sequence_id": sequences[run] + key - keys[run], "offset": offsets[run]})

    return numbered.withColumn("_place", look_up("length", "_number")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "_place.sequence_id", "_place.offset")
