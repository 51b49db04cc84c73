"""Small tables of documents made up for the tests, odd rows included."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"

PROSE = " ".join(f"word{i % 97} stands{i % 89} here{i % 83}" for i in range(60))


def rows():
    """Repeated rows, equal texts, NULLs in every column, empty, wordless and long texts."""
    return [
        (1, PROSE, "en", "a", len(PROSE)),
        (2, PROSE, "en", "a", len(PROSE)),
        (2, PROSE, "en", "a", len(PROSE)),
        (3, PROSE.replace("word5 ", "other "), "en", None, 0),
        (4, None, "en", "a", None),
        (5, "", None, "b", 0),
        (6, " \n\t ", "fr", "b", 4),
        (7, "L'été, où êtes-vous ? Ça va très bien, merci à tous.\nL'été, où êtes-vous ?", "fr", "b", 1),
        (8, "one two three " * 40 + "&&& $$$", "en", "a", 7),
        (9, "Released under the MIT License.\nmit license; Apache License, Version 2.0 CC-BY-NC 4.0", None, "c", 3),
        (None, "no id at all", None, None, None),
        (10, "x" * 70_000 + " " + "longer text than most. " * 4_000, "en", "c", 9),
    ]


@pytest.fixture
def docs(spark):
    return spark.createDataFrame(rows(), DOCUMENTS).repartition(3)


@pytest.fixture
def no_docs(spark):
    return spark.createDataFrame([], DOCUMENTS)


def same_multiset(left, right):
    assert sorted(map(repr, left)) == sorted(map(repr, right))
