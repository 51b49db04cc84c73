"""The Merkle manifest against a plain one built in memory."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from clickflow.llm.manifest import audit

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def h(*parts) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row, text="text"):
    values = [row[f] for f in FIELDS[:-1]] + [row[text]]
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(nodes):
    """The root of ``nodes`` and, for each of them, its siblings as (left, right) from the lowest level up."""
    ways, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 16, len(nodes))) for i in range(0, len(nodes), 16)]
        for run in runs:
            for n in run:
                for i in under[n]:
                    ways[i].append(("".join(nodes[run[0]:n]), "".join(nodes[n + 1:run[-1] + 1])))
        under = [[i for n in run for i in under[n]] for run in runs]
        nodes = [h(*nodes[run[0]:run[-1] + 1]) for run in runs]
    return nodes[0], ways


def plain_audit(rows):
    """What ``audit`` returns for rows with a ``text`` and a ``got`` copy of it."""
    sources = {}
    for row in rows:
        sources.setdefault(row["source"], []).append(row)
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    groups = []
    for source in order:
        members = sorted(sources[source], key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, leaf(r)))
        groups.append((members, *tree([leaf(r) for r in members])))
    root, tops = tree([subroot for _, subroot, _ in groups])
    found = []
    for (members, subroot, ways), top in zip(groups, tops):
        for row, way in zip(members, ways):
            value = leaf(row, "got")
            for left, right in way + top:
                value = h(left, value, right)
            proof = h(*[left + right for left, right in way + top])
            found.append((row["doc_id"], leaf(row), subroot, root, proof, value, value == root))
    return found


def check(docs):
    docs = docs.withColumn("got", F.when(F.col("doc_id") % 3 == 0, F.upper("text")).otherwise(F.col("text")))
    found = audit(docs, FIELDS, [*FIELDS[:-1], "got"])
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    found = [tuple(r) for r in found.collect()]
    assert sorted(map(repr, found)) == sorted(map(repr, plain_audit(docs.collect())))
    return found


def test_odd_documents(docs):
    found = check(docs)
    assert {True, False} == {r[-1] for r in found}
    assert found[0][3] == audit(docs.withColumn("leaf", F.lit(1)).repartition(5), FIELDS).first().root


@pytest.mark.parametrize("sizes", [[1], [16], [17, 1], [4096, 4097, 300], [1] * 4200])
def test_trees_of_every_height(spark, sizes):
    rows = [(i * 100_000 + n, f"t{n}", None, f"s{i}", n) for i, size in enumerate(sizes) for n in range(size)]
    check(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long"))


def test_no_documents(no_docs):
    assert audit(no_docs, FIELDS).collect() == []
