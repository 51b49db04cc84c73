"""Near-duplicate groups against comparing every pair."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from clickflow.llm import simhash
from clickflow.llm.components import connected_components
from clickflow.llm.tables import join_groups
from tests.llm.conftest import rows, same_multiset


def plain_fingerprint(text, shingle=4):
    words = (text or "").translate({c: c + 32 for c in range(65, 91)})
    words = re.findall(r"[^\x20\x09-\x0D]+", words)
    shingles = [" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, max_bits):
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= max_bits and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def test_groups_of_odd_documents(docs):
    found = simhash.near_duplicates(docs.withColumn("fp", F.lit(0)))
    table = rows()
    groups = plain_groups([plain_fingerprint(r[1]) for r in table], 4)
    first = {g: min((r[0] for r, h in zip(table, groups) if h == g and r[0] is not None), default=None) for g in groups}
    same_multiset([tuple(r) for r in found.collect()], [
        (r[0], f"{plain_fingerprint(r[1]):016x}", first[g]) for r, g in zip(table, groups)])


@pytest.mark.parametrize("block", [20_000, 40])
def test_chains_and_crowds_of_fingerprints(spark, monkeypatch, block):
    monkeypatch.setattr(simhash, "BLOCK", block)
    rng = random.Random(5)
    prints = [rng.getrandbits(64) for _ in range(150)]
    for centre in prints[:3]:
        prints += [centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5))) for _ in range(90)]
    for _ in range(40):
        prints.append(prints[-1] ^ sum(1 << b for b in rng.sample(range(64), 4)))
    prints = list(dict.fromkeys(prints))
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    roots = {r.fp: r.root for r in simhash.group_fingerprints(spark.createDataFrame(signed, "fp long"), 4).collect()}
    groups = plain_groups(prints, 4)
    pairs = {(g, roots[s]) for g, (s,) in zip(groups, signed)}
    assert len(pairs) == len(set(groups)) == len(set(roots.values()))


def test_any_thresholds_find_the_same_links(spark):
    rng = np.random.default_rng(3)
    sample = rng.integers(0, 2**63, 500, dtype=np.uint64)
    for count in range(1, 6):
        groups = simhash.bit_groups(sample, count)
        assert sorted(b for g in groups for b in g) == list(range(64))
        _, thresholds = simhash.choose_thresholds(sample, groups, 4, 10**6)
        assert sum(t + 1 for t in thresholds) == 5


def test_one_of_each_group_stays(docs, no_docs):
    kept = simhash.one_of_each(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    groups = {r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert sorted(ids, key=str) == sorted(groups, key=str)
    # 1 and both rows of 2 are copies, and so are the texts without words.
    assert not groups & {2, 5, 6}
    assert simhash.one_of_each(no_docs).count() == simhash.near_duplicates(no_docs).count() == 0


def test_large_and_small_groups_are_joined(spark):
    rows = spark.range(5_000).selectExpr("id", "if(id < 3000, 0, id) AS g")
    groups = rows.groupBy("g").agg(F.count("*").alias("n"), F.max("id").alias("last"))
    found = join_groups(rows, groups, "g", "n")
    assert {(r.id, r.g, r.n, r["last"]) for r in found.collect()} == {
        (i, 0, 3_000, 2_999) if i < 3_000 else (i, i, 1, i) for i in range(5_000)}
    assert found.count() == 5_000


def test_components_of_a_long_chain(spark):
    order = random.Random(1).sample(range(200), 200)
    edges = [(a, b) for a, b in zip(order, order[1:]) if a != 100 and b != 100]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    cut = order.index(100)
    low = {n: min(part) for part in (order[:cut], order[cut + 1:]) for n in part}
    assert {r.node: r.root for r in found} == {n: r for n, r in low.items()}
