"""Classifiers and vector search: held-out accuracy and recall."""

from __future__ import annotations

import random
import zlib

import numpy as np
from pyspark.sql import functions as F

from clickflow.llm import language, neighbors, quality
from tests.llm.conftest import DOCUMENTS, rows

WORDS = {
    "en": "the of and that with have this from they which would there their what about water people other were after".split(),
    "fr": "les des une dans pour que qui sur avec sont mais nous vous cette tout comme être aussi leur très".split(),
    "de": "der die und das nicht ist ein sich mit auf für dass werden auch eine noch nach wird über schon".split(),
}


def sentences(seed, count):
    """Made-up sentences of common words."""
    rng = random.Random(seed)
    return [(i, " ".join(rng.choices(WORDS[lang], k=rng.randint(4, 30))), lang, None, None)
            for i, lang in enumerate(rng.choices(list(WORDS), k=count))]


def test_languages_of_unseen_texts(spark):
    known, unseen = (spark.createDataFrame(sentences(s, 400), DOCUMENTS) for s in (1, 2))
    found = language.identify_languages(unseen, known).collect()
    truth = {i: lang for i, _, lang, *_ in sentences(2, 400)}
    assert sum(truth[r.doc_id] == r.lang_pred for r in found) >= 396
    assert all(0 <= r.score <= 1 for r in found)


def test_undetermined_languages(spark, docs, no_docs):
    found = language.identify_languages(docs, docs)
    assert found.count() == len(rows())
    assert {r.doc_id for r in found.filter("lang_pred = 'und'").collect()} == {4, 5, 6}
    assert {r.lang_pred for r in language.identify_languages(docs, no_docs).collect()} == {"und"}
    assert language.identify_languages(no_docs, no_docs).count() == 0
    kept = language.keep_identified(docs.withColumn("_found", F.lit(1)))
    assert "_found" in kept.columns and not {4, 5, 6} & {r.doc_id for r in kept.collect()}


def test_quality_of_unseen_documents(spark):
    rng = random.Random(4)

    def text(good):
        words = rng.choices(WORDS["en"], k=40)
        return " ".join(words) if good else " ".join(f"{w.upper()}!!" for w in words)

    table = [(i, text(i % 3 > 0), "en", f"s{i % 4}", None) for i in range(900)]
    docs = spark.createDataFrame(table, DOCUMENTS)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(0, 450)], "doc_id long, quality int")
    judged = quality.classify(docs, labels).filter("doc_id >= 450").collect()
    assert sum(r.kept == (r.doc_id % 3 > 0) for r in judged) >= 445
    assert quality.keep_good(docs, labels).columns == docs.columns


def test_quality_is_learned_from_all_unlabelled_documents(spark):
    rng = random.Random(5)
    text = lambda good: " ".join(w if good else f"{w.upper()}!!" for w in rng.choices(WORDS["en"], k=8))
    ids = [r.id for r in spark.range(4_000).orderBy(F.xxhash64("id")).collect()]
    # A source whose documents come last in hashed order, none of them labelled.
    table = [(i, text(i % 3 > 0), "en", "late" if at >= 3_600 else "early", None) for at, i in enumerate(ids)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in ids[:300]], "doc_id long, quality int")
    model = quality.train(spark.createDataFrame(table, DOCUMENTS), labels)
    assert model.page.weights[zlib.crc32(b"late") % quality.SOURCES] != 0


def test_quality_without_usable_labels(spark, docs, no_docs):
    none = spark.createDataFrame([], "doc_id long, quality int")
    odd = spark.createDataFrame([(1, 1), (1, 1), (7, None), (None, 0), (8, 1), (99, 0)], "doc_id long, quality int")
    for labels in (none, odd):
        judged = quality.classify(docs, labels)
        assert judged.count() == judged.filter("kept").count() == len(rows())
    assert quality.classify(no_docs, none).count() == 0


def exact(table, query, k):
    own = np.array(table[query][0], float)
    apart = [(float(np.sqrt(((np.array(v, float) - own) ** 2).sum())), i) for i, (v,) in table.items() if i != query]
    return sorted(apart)[:k]


def test_recall_of_vector_search(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(20, 16))
    table = {i: ((centres[i % 20] + 0.3 * rng.normal(size=16)).astype("float32").tolist(),) for i in range(3_000)}
    # One vector that many rows share.
    table |= {i: (table[0][0],) for i in range(3_000, 3_400)}
    vectors = spark.createDataFrame([(i, v) for i, (v,) in table.items()], "vec_id long, embedding array<float>")
    found = neighbors.search(vectors, F.col("vec_id") % 100 == 0, k=10).collect()
    by = {}
    for r in sorted(found, key=lambda r: r["rank"]):
        by.setdefault(r.query_id, []).append((r.score, r.vec_id))
    hits = 0
    for query in range(0, 3_400, 100):
        truth = exact(table, query, 10)
        hits += len({i for _, i in truth} & {i for _, i in by[query]})
        assert len(by[query]) == 10 and by[query] == sorted(by[query])
    assert hits >= 0.9 * 340
    assert [i for _, i in by[3_000]] == [0, *range(3_001, 3_010)]


def test_larger_tables_are_cut_finer(spark):
    rng = np.random.default_rng(1)
    centres = 2 * rng.normal(size=(300, 12))
    shares = []
    for count in (2_000, 16_000):
        table = (centres[rng.integers(300, size=count)] + 0.5 * rng.normal(size=(count, 12))).astype("float32")
        vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(table)], "vec_id long, embedding array<float>")
        limits = {"partitions": 8, "part_rows": 250, "sample_rows": 2_000}
        _, index = neighbors.build_index(vectors.selectExpr("vec_id", "CAST(embedding AS array<double>) AS vector"), **limits)
        assert index.sizes.sum() == count
        asking = np.arange(0, count, count // 50)
        shares.append(np.mean([index.sizes[p].sum() / count for p in index.probes(table[asking].astype(float), 0.95, 10)]))
        found = {}
        for r in neighbors.search(vectors, F.col("vec_id") % (count // 50) == 0, **limits).collect():
            found.setdefault(r.query_id, set()).add(r.vec_id)
        hits = 0
        for query in asking:
            apart = ((table.astype(float) - table[query]) ** 2).sum(axis=1)
            apart[query] = np.inf
            hits += len(found[query] & set(np.argsort(apart)[:10].tolist()))
        assert hits >= 0.9 * 10 * len(asking)
    assert shares[1] < 0.6 * shares[0]


def test_a_vector_shared_by_most_rows_is_cut_into_parts(spark):
    vectors = spark.range(3_000).selectExpr("id AS vec_id", "if(id % 3 = 0, array(cos(id), sin(id)), array(1D, 1D)) AS embedding")
    found = neighbors.search(vectors, F.col("vec_id") == 1, partitions=4, part_rows=300, sample_rows=900).collect()
    assert [(r.vec_id, r.score) for r in sorted(found, key=lambda r: r["rank"])] == [(i, 0.0) for i in (2, 4, 5, 7, 8, 10, 11, 13, 14, 16)]


def test_vectors_that_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    table = [(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 1.0]), (2, [1.0, 1.0]), (3, None), (4, [0.0, 0.0]), (5, [nan, 1.0]),
             (6, [inf, 1.0]), (7, [None, 1.0]), (8, []), (9, [1.0, 2.0, 3.0]), (None, [1.0, 0.0])]
    vectors = spark.createDataFrame(table, "vec_id long, embedding array<float>")
    found = neighbors.search(vectors, F.lit(True)).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r["rank"], r.vec_id) for r in found] == [(0, 1, 2), (0, 2, 1), (1, 1, 2), (1, 2, 0), (2, 1, 0), (2, 2, 1)]
    assert neighbors.search(vectors.limit(0), F.lit(True)).count() == 0
