"""A Merkle manifest of a corpus: one digest for all documents, and a proof for each.

Every document is a leaf. Runs of sixteen nodes are hashed into their parent, within each source
and then over the sources, until one root is left. Whoever knows the root can check a single document
with its proof, the digests of the other nodes on its way up.

Both directions are time-forward processing. Nodes are labelled so that children come before
their parent; a node's digest waits in a priority queue under the parent's label until the sweep gets there.
The sweep back visits parents first and sends each child what its proof has beyond the child's own run. A task
sweeps blocks of 4096 leaves in order and holds only the messages on their way. Messages that leave a block
are tables, sorted by label in the next round's shuffle, so that no source has to fit into one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from heapq import heappop, heappush

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.llm.tables import store

FAN = 16
DIGEST = 64
# Levels that one task climbs at once, and the leaves below them.
LEVELS = 3
BLOCK = FAN**LEVELS

NODES = "tree string, block long, size long, last long, level int, children string, digest string, top boolean"
PATHS = "tree string, pos long, key string, digest string, group_root string, path string"
PROOFS = "key string, leaf string, group_root string, proof string, folded string"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def record_digest(*fields: Column) -> Column:
    """SHA-256 of the fields, each as its length in UTF-8 bytes and its value, or ``-`` where it is NULL."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def place(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Add ``pos``, each leaf's place in its ``tree`` (from 0, NULLs first), and ``size``, the leaves of that tree."""
    ranged = leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    stored = store(ranged.select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_row")),
                   "leaves")
    parts = stored.groupBy("tree", "_part").agg(F.count(F.lit(1)).alias("_rows"), F.min("_row").alias("_first"))
    tree = Window.partitionBy("tree")
    starts = parts.select(
        "tree", "_part", "_first", F.sum("_rows").over(tree).alias("size"),
        (F.sum("_rows").over(tree.orderBy("_part")) - F.col("_rows")).alias("_start"))
    return stored.join(starts, ["tree", "_part"]).withColumn("pos", F.col("_start") + F.col("_row") - F.col("_first")).drop(
        "_part", "_row", "_first", "_start")


def height(size: int) -> int:
    """Levels above the leaves of a tree of ``size`` leaves that one block holds."""
    levels = 0
    while FAN**levels < size:
        levels += 1
    return levels


def hash_upwards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The inner nodes of each block, from its leaves in order; a block's topmost node is marked."""
    queue: list[tuple[int, int, int, str]] = []
    for batch in batches:
        found = []
        for tree, pos, size, value in zip(*(batch[c].tolist() for c in ("tree", "pos", "size", "digest"))):
            block, at = divmod(pos, BLOCK)
            leaves = min(size - block * BLOCK, BLOCK)
            top = LEVELS if size > BLOCK else height(size)
            level, children = 0, ""
            while True:
                if level or not top:
                    found.append((tree, block, size, at, level, children, value, level == top))
                if level < top:
                    # The parent's turn comes after the last leaf below it.
                    span = FAN ** (level + 1)
                    heappush(queue, (min(at // span * span + span, leaves) - 1, level + 1, at, value))
                if not queue or queue[0][0] != at:
                    break
                level, parts = queue[0][1], []
                while queue and queue[0][:2] == (at, level):
                    parts.append(heappop(queue)[3])
                children = "".join(parts)
                value = digest(children)
        yield pd.DataFrame(found, columns=["tree", "block", "size", "last", "level", "children", "digest", "top"])


def climb(leaves: DataFrame) -> tuple[list[tuple[DataFrame, DataFrame]], DataFrame]:
    """Leaves and inner nodes of every round, lowest first, and ``tree`` with its root ``digest``."""
    largest = leaves.agg(F.max("size")).first()[0] or 0
    rounds = []
    while True:
        dealt = leaves.select("tree", "pos", "size", "digest").repartition("tree", F.floor(F.col("pos") / BLOCK))
        nodes = store(dealt.sortWithinPartitions("tree", "pos").mapInPandas(hash_upwards, NODES), "nodes")
        rounds.append((leaves, nodes))
        tops = nodes.filter("top")
        if largest <= BLOCK:
            return rounds, tops.select("tree", "digest")
        largest = -(-largest // BLOCK)
        leaves = tops.select("tree", F.col("block").alias("pos"), F.ceil(F.col("size") / BLOCK).alias("size"), "digest",
                             F.lit(None).cast("string").alias("key"))


def ways_down(batch: pd.DataFrame, queue: list) -> Iterator[tuple]:
    """(row, steps, siblings) of every leaf in a batch sorted from the root down.

    ``steps`` are the digests left and right of the way, lowest level first, and ``siblings`` all
    of them in a row. ``queue`` holds the messages on their way to nodes not reached yet.
    """
    for row in batch.itertuples(index=False):
        if row.path is not None:
            # What the round above found for this block's topmost node, which comes next.
            steps = tuple(tuple(step.split(".")) for step in row.path.split(",") if step)
            heappush(queue, (-BLOCK, 0, row.group_root, steps, "".join(left + right for left, right in steps)))
            continue
        _, _, group_root, steps, siblings = heappop(queue)
        if not row.level:
            yield row, group_root, steps, siblings
            continue
        span = FAN ** (row.level - 1)
        first = row.last // (span * FAN) * FAN
        for n in range(len(row.children) // DIGEST):
            left, right = row.children[:n * DIGEST], row.children[(n + 1) * DIGEST:]
            last = min((first + n + 1) * span - 1, row.last)
            heappush(queue, (-last, 1 - row.level, group_root, ((left, right), *steps), left + right + siblings))


def send_paths(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each leaf's way up as text, for the tree or block below it."""
    queue: list = []
    for batch in batches:
        yield pd.DataFrame([
            (row.tree, row.pos, row.key, row.digest, group_root, ",".join(f"{left}.{right}" for left, right in steps))
            for row, group_root, steps, _ in ways_down(batch, queue)
        ], columns=["tree", "pos", "key", "digest", "group_root", "path"])


def fold(value: str, steps: tuple) -> str:
    """The root that a leaf gives with the digests beside its way."""
    for left, right in steps:
        value = digest(left + value + right)
    return value


def send_proofs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each document's proof, and the root that its received copy gives."""
    queue: list = []
    for batch in batches:
        yield pd.DataFrame([
            (row.key, row.digest, group_root, digest(siblings), fold(row.received, steps))
            for row, group_root, steps, siblings in ways_down(batch, queue)
        ], columns=["key", "leaf", "group_root", "proof", "folded"])


def descend(leaves: DataFrame, nodes: DataFrame, above: DataFrame, send, schema: str) -> DataFrame:
    """One sweep from the blocks' topmost nodes, whose paths ``above`` holds (tree, block, group_root, path), to the leaves."""
    block = F.floor(F.col("pos") / BLOCK).alias("block")
    rows = (
        above.select("tree", "block", "group_root", "path", F.lit(BLOCK).cast("long").alias("last"), F.lit(0).alias("level"))
        .unionByName(nodes.filter("level > 0").select("tree", "block", "last", "level", "children"), allowMissingColumns=True)
        .unionByName(leaves.select("*", block, (F.col("pos") % BLOCK).alias("last"), F.lit(0).alias("level")).drop("size"),
                     allowMissingColumns=True)
        # Only leaves have a place; a column with gaps would reach pandas as floats.
        .fillna({"pos": -1})
    )
    dealt = rows.repartition("tree", "block").sortWithinPartitions("tree", "block", F.desc("last"), F.desc("level"))
    return dealt.mapInPandas(send, schema)


def paths_to_leaves(rounds: list[tuple[DataFrame, DataFrame]], above: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Sweep down all rounds but the lowest; returns that round with the paths of its blocks."""
    above = above.withColumn("block", F.lit(0).cast("long"))
    for leaves, nodes in reversed(rounds[1:]):
        above = store(descend(leaves, nodes, above, send_paths, PATHS), "paths").select(
            "tree", F.col("pos").alias("block"), "group_root", "path")
    return *rounds[0], above


def audit(docs: DataFrame, fields: list[str], received: list[str] | None = None, key: str = "doc_id",
          group: str = "source") -> DataFrame:
    """The manifest of ``docs``, and whether the received copy of each document belongs to it.

    ``fields`` are the columns that a document's leaf covers, and ``received`` the columns that hold their received
    values (default: the same). Leaves ascend by ``key`` within each ``group``, groups by their UTF-8 bytes, NULLs first
    in both; rows of equal keys ascend by their digests. Returns one row for each of ``docs``: ``key``, leaf, subroot
    (the group's), root, proof_sha256 (of the digests beside the document's way to the root, lowest level
    first), folded_root (what the received copy gives with them) and verified. Other columns play no part; no rows give no rows.
    """
    leaves = place(docs.select(
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"), F.col(key).alias("_key"),
        record_digest(*[F.col(f) for f in fields]).alias("digest"),
        record_digest(*[F.col(f) for f in received or fields]).alias("received"),
    ), ["_key", "digest"]).withColumn("_key", F.col("_key").cast("string")).withColumnRenamed("_key", "key")
    rounds, groups = climb(leaves)
    top_rounds, roots = climb(place(groups.select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest"), ["key"]))
    root = (roots.first() or [None, None])[1]

    start = roots.select("tree", F.lit(None).cast("string").alias("group_root"), F.lit("").alias("path"))
    ways = store(descend(*paths_to_leaves(top_rounds, start), send_paths, PATHS), "paths")
    below = ways.select(F.col("key").alias("tree"), F.col("digest").alias("group_root"), "path")
    proofs = descend(*paths_to_leaves(rounds, below), send_proofs, PROOFS)
    return proofs.select(
        F.col("key").cast(docs.schema[key].dataType).alias(key), "leaf", F.col("group_root").alias("subroot"),
        F.lit(root).cast("string").alias("root"), F.col("proof").alias("proof_sha256"), F.col("folded").alias("folded_root"),
        (F.col("folded") == F.lit(root)).alias("verified"))
