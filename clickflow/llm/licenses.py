"""Licence scans with a positional index of rare words.

Licence statements are short word sequences. Of each document only the words
that occur in some statement are kept, with their places. The corpus itself
says how rare each of these words is, and every statement is filed under its rarest one. A document looks up only
those of its words under which something is filed. The place of the word, less its place in the statement, is where the
statement would start; there, the whole key phrase must stand. So a document's cost depends on the rare licence words it
has, not on the number of statements.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.llm.tables import once, store

# Separates words: ASCII other than letters and digits.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Statement:
    """A licence statement; ``phrase`` must stand in it word for word, ``before`` and ``after`` support it.

    One that counts only ``alone`` gives no label to a document that has another.
    """

    label: str
    phrase: str
    before: str = ""
    after: str = ""
    base: bool = False
    alone: bool = False


# Identifiers of the SPDX licence list, as source files name them in their first lines.
SPDX = {
    "mit": "MIT", "isc": "ISC", "apache-2": "Apache-2.0", "bsd": "BSD-2-Clause", "bsd-3": "BSD-3-Clause", "gpl-2": "GPL-2.0",
    "gpl-3": "GPL-3.0", "lgpl": "LGPL-3.0", "agpl": "AGPL-3.0", "mpl-2": "MPL-2.0", "epl-2": "EPL-2.0", "zlib": "Zlib",
    "boost": "BSL-1.0", "unlicense": "Unlicense", "cc0": "CC0-1.0", "cc-by": "CC-BY-4.0", "cc-by-sa": "CC-BY-SA-4.0",
}

# Words that the licences' own texts and the usual notices have and others lack.
STATEMENTS = (
    Statement("mit", "under the mit license", before="released", base=True),
    Statement("apache-2", "apache license version 2", before="licensed under the", after="0", base=True),
    Statement("cc-by-nc", "cc by nc", before="licensed under", after="4 0", base=True),
    Statement("mit", "the mit license"),
    Statement("mit", "permission is hereby granted free of charge to any person obtaining a copy", after="of this software"),
    Statement("isc", "for any purpose with or without fee is hereby granted provided that the above copyright notice",
              before="permission to use copy modify and or distribute this software"),
    Statement("isc", "isc license"),
    Statement("bsd", "redistribution and use in source and binary forms", after="with or without modification"),
    Statement("bsd-3", "may be used to endorse or promote products derived from this software", before="the names of its contributors"),
    Statement("gpl", "gnu general public license", before="licensed under the", after="version 3"),
    Statement("gpl-2", "gnu general public license version 2", before="licensed under the"),
    Statement("gpl-3", "gnu general public license version 3", before="licensed under the"),
    Statement("lgpl", "gnu lesser general public license", before="licensed under the"),
    Statement("agpl", "gnu affero general public license", before="licensed under the"),
    Statement("mpl-2", "mozilla public license", before="subject to the terms of the", after="v 2 0"),
    Statement("epl-2", "eclipse public license v 2", before="under the terms of the"),
    Statement("zlib", "in no event will the authors be held liable for any damages arising from the use of this software"),
    Statement("boost", "boost software license version 1", after="0"),
    Statement("unlicense", "this is free and unencumbered software released into the public domain"),
    Statement("cc-by", "creative commons attribution 4", before="licensed under", after="0"),
    Statement("cc-by-sa", "cc by sa", before="licensed under", after="4 0"),
    Statement("cc-by-sa", "creative commons attribution sharealike", before="licensed under"),
    Statement("cc-by-nc", "creative commons attribution noncommercial", before="licensed under"),
    Statement("cc0", "creative commons zero", before="under"),
    Statement("proprietary", "all rights reserved", before="copyright", alone=True),
    *(Statement(label, f"spdx license identifier {name.lower().replace('-', ' ').replace('.', ' ')}") for label, name in SPDX.items()),
)
# A word's code is its hash within this range, a prime. A hit is the word's place times this, plus its code.
CODES = 16_777_213


def word_codes(words: Iterable[str]) -> dict[str, int]:
    """The codes of licence words. Two words of equal code would be mistaken for each other, so there must be none."""
    codes = {w: xxhash.xxh64_intdigest(w, 42) for w in words}
    codes = {w: (h - (h >> 63 << 64)) % CODES for w, h in codes.items()}
    if len(set(codes.values())) < len(codes):
        raise ValueError("two licence words have the same code: choose another CODES")
    return codes


def licence_words(docs: DataFrame, vocabulary: Iterable[str], text: str = "text") -> DataFrame:
    """doc_id, n_words and ``found``: the hits of licence words, in order."""
    # The Kelvin sign is the one character outside ASCII whose lower case is an ASCII letter.
    lower = F.lower(F.replace(F.coalesce(F.col(text), F.lit("")), F.lit("\u212a"), F.lit("\u0138")))
    hit = lambda w, i: i.cast("long") * CODES + F.pmod(F.xxhash64(w), F.lit(CODES))
    return docs.select("doc_id", F.array_remove(F.split(lower, BETWEEN_WORDS), "").alias("words")).select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.array_compact(F.transform("words", lambda w, i: F.when(w.isin(*vocabulary), hit(w, i)))).alias("found"))


def word_rarity(scanned: DataFrame, codes: Iterable[int]) -> dict[int, float]:
    """Inverse document frequency of each licence word over all documents."""
    words = F.array_distinct(F.transform("found", lambda hit: hit % CODES))
    holders = scanned.select(F.explode(words).alias("word")).groupBy("word").count().collect()
    frequency = {r["word"]: r["count"] for r in holders}
    documents = scanned.count()
    return {code: math.log((documents + 1) / (frequency.get(code, 0) + 0.5)) for code in codes}


INDEX = ("array<struct<word: bigint, at: int, label: string, base: boolean, alone: boolean, phrase: array<bigint>, weight: double, "
         "lead: int, span: int, context: array<struct<hit: bigint, rarity: double>>, total: double>>")


def statement_index(statements: Sequence[Statement], codes: dict[str, int], rarity: dict[int, float]) -> tuple[Column, list[int]]:
    """The statements as a constant, each filed under its rarest ``word`` at place ``at``, and the codes of those words.

    ``phrase`` and ``context`` are hits as they would be if the phrase started at place 0.
    """
    entries = []
    for s in statements:
        phrase, before, after = ([codes[w] for w in part.split()] for part in (s.phrase, s.before, s.after))
        at = max(range(len(phrase)), key=lambda i: (rarity[phrase[i]], -i))
        context = [*enumerate(before, -len(before)), *enumerate(after, len(phrase))]
        weight = sum(rarity[code] for code in phrase)
        entries.append({
            "word": phrase[at], "at": at, "label": s.label, "base": s.base, "alone": s.alone, "weight": weight,
            "phrase": [i * CODES + code for i, code in enumerate(phrase)],
            "lead": len(before), "span": len(before) + len(phrase) + len(after),
            "context": [{"hit": i * CODES + code, "rarity": rarity[code]} for i, code in context],
            "total": weight + sum(rarity[code] for _, code in context)})
    return F.from_json(F.lit(json.dumps(entries)), INDEX), sorted({e["word"] for e in entries})


def statement_at(found: Column, n: Column, statement: Column) -> Column:
    """The statement if its phrase stands around the ``n``-th hit, else NULL: label, base, alone, ``start`` and ``score``.

    All words of a phrase are licence words, so their hits follow each other without a gap.
    """
    first = n - statement["at"]
    start = F.floor(F.get(found, n) / CODES) - statement["at"]
    shifted = lambda hits: F.transform(hits, lambda hit: hit + start * CODES)
    stands = (first >= 0) & (F.slice(found, F.greatest(first, F.lit(0)) + 1, F.size(statement["phrase"])) == shifted(statement["phrase"]))
    near = F.slice(found, F.greatest(first - statement["lead"], F.lit(0)) + 1, statement["span"])
    there = F.aggregate(statement["context"], F.lit(0.0), lambda sum, word: sum + F.when(
        F.array_contains(near, word["hit"] + start * CODES), word["rarity"]).otherwise(0.0))
    return F.when(stands, F.struct(
        statement["label"].alias("label"), statement["base"].alias("base"), statement["alone"].alias("alone"),
        start.alias("start"), ((statement["weight"] + there) / statement["total"]).alias("score")))


def statements_in(found: Column, index: Column, filed: list[int]) -> Column:
    """All statements in a document, looked up by those of its words that some statement is filed under."""
    places = F.array_compact(F.transform(found, lambda hit, n: F.when((hit % CODES).isin(*filed), n)))
    return F.flatten(F.transform(places, lambda n: F.array_compact(F.transform(
        F.filter(index, lambda s: s["word"] == F.get(found, n) % CODES), lambda s: statement_at(found, n, s)))))


def scan_licences(docs: DataFrame, statements: Sequence[Statement] = STATEMENTS, text: str = "text") -> DataFrame:
    """The licence statements of every document.

    Returns doc_id, n_words, n_base (places of base phrases), first_word and
    last_word (smallest and largest start of one, in words from 0; else NULL),
    base_labels and labels (distinct, sorted, comma-joined; empty if none) and
    score: how much of a found statement stands around its key phrase, each
    word weighed by its rarity (0 if nothing is found, 1 for a whole statement).
    A NULL text is empty. One row per input row, repeated rows included.
    """
    codes = word_codes({w for s in statements for w in f"{s.before} {s.phrase} {s.after}".split()})
    scanned = store(licence_words(docs, codes, text), "licence-words")
    index, filed = statement_index(statements, codes, word_rarity(scanned, codes.values()))
    joined = lambda found: F.array_join(F.sort_array(F.array_distinct(F.transform(found, lambda m: m["label"]))), ",")

    def summary(found: Column) -> Column:
        base = F.filter(found, lambda m: m["base"])
        others = F.filter(found, lambda m: ~m["alone"])
        return F.struct(
            F.size(base).cast("long").alias("n_base"), F.array_min(F.transform(base, lambda m: m["start"])).alias("first_word"),
            F.array_max(F.transform(base, lambda m: m["start"])).alias("last_word"), joined(base).alias("base_labels"),
            F.when(F.size(others) > 0, joined(others)).otherwise(joined(found)).alias("labels"),
            F.coalesce(F.array_max(F.transform(found, lambda m: m["score"])), F.lit(0.0)).alias("score"))

    return scanned.select("doc_id", "n_words", once(statements_in(F.col("found"), index, filed), summary).alias("s")).select(
        "doc_id", "n_words", "s.*")
