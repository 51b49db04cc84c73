"""What the queries over stored tables add to their operators: which rows are held out, and figures of each row."""

from __future__ import annotations

from collections import defaultdict
from zlib import crc32

import pytest

from clickflow.llm import queries
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def texts(spark, folder):
    found = defaultdict(list)
    for row in spark.read.parquet(f"{folder}/documents.parquet").collect():
        found[row.doc_id].append(row)
    return found


def rest(doc_id, parts):
    return crc32(str(doc_id).encode()) % parts


def test_languages_are_judged_on_documents_not_learned_from(spark, folder, texts):
    found = queries.languages(spark, folder).collect()
    assert len(found) == sum(map(len, texts.values()))
    assert all(r.held_out == (rest(r.doc_id, 4) == 2) and 0 <= r.score <= 1 for r in found)
    judged = [(r.lang_pred, texts[r.doc_id][0].lang) for r in found if r.held_out and len(texts[r.doc_id]) == 1]
    known = [(a, b) for a, b in judged if b and a != "und"]
    assert len(known) > 20 and sum(a == b for a, b in known) > 0.95 * len(known)


def test_likelihoods_rank_held_out_documents_better_than_word_counts(spark, folder, texts):
    found = queries.text_likelihoods(spark, folder).collect()
    assert found[0].__fields__[:7] == ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    assert len(found) == sum(map(len, texts.values()))
    assert all(r.held_out == (rest(r.doc_id, 7) == 2) for r in found)
    assert sum(r.score for r in found if r.held_out) > sum(r.base_score for r in found if r.held_out)
    assert found[0].train_tokens == sum(r.n_tokens for r in found if not r.held_out)


def test_shards_hold_nearly_equal_bytes(spark, folder, texts):
    found = queries.shard_documents(spark, folder).collect()
    assert found[0].__fields__[:7] == ["doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"]
    figures = sorted((r.doc_id, r.size, r.text_crc32) for r in found)
    assert figures == sorted((i, len((d.text or "").encode()) + 1, crc32((d.text or "").encode())) for i, own in texts.items() for d in own)
    shards = defaultdict(list)
    for r in found:
        shards[r.shard].append(r)
    assert set(shards) == set(range(8))
    assert all(sorted(r.slot for r in own) == list(range(len(own))) for own in shards.values())
    sizes = [sum(r.size for r in own) for own in shards.values()]
    assert max(sizes) - min(sizes) <= max(r.size for r in found)
