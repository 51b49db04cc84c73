"""Near-duplicate groups by SimHash, searched with a general pigeonhole index.

Two 64-bit fingerprints that differ in few bits must, in at least one of
several groups of bits, differ in no more than that group's threshold, as
long as the thresholds add up to (allowed bits - groups + 1). Bits that vary together
are put into one group, and the thresholds are chosen by dynamic programming on the
number of candidates that each group and threshold is estimated to give. Each
fingerprint is stored under its own value of every group and looks up the
values within the threshold; fingerprints that meet are compared in full.

Equal fingerprints are searched once. Where many different fingerprints meet,
only as many links are kept as connect them, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.llm.components import connected_components
from clickflow.llm.tables import free_name, join_groups, store

BITS = 64
# Fingerprints compared in one go at most; fuller buckets are split into pairs of parts.
BLOCK = 20_000
# Cost of comparing two fingerprints that meet, relative to storing one under one value.
PAIR_COST = 0.01


def fingerprint(text: str | None, shingle: int) -> int:
    """The text's SimHash: a bit is set where it is set in more than half of the shingles' hashes.

    Words are runs of non-white-space with A-Z in lower case; shorter texts are one
    shingle, texts without words give 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    last = max(len(words) - shingle, 0)
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle]), 42) for i in range(last + 1)),
                         np.uint64, last + 1)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 65_536):
        part = hashes[at:at + 65_536].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint_column(text: Column, shingle: int) -> Column:
    """The fingerprint as a signed BIGINT; a NULL text is empty."""

    @F.pandas_udf("long")
    def run(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            values = np.fromiter((fingerprint(t, shingle) for t in batch), np.uint64, len(batch))
            yield pd.Series(values.view(np.int64))

    return run(text)


def bit_groups(sample: np.ndarray, count: int) -> list[list[int]]:
    """Split the bits into ``count`` groups of nearly equal size, correlated bits together."""
    bits = np.unpackbits(sample.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(float)
    spread = bits - bits.mean(axis=0)
    scale = np.sqrt((spread**2).sum(axis=0)) + 1e-9
    together = np.abs(spread.T @ spread) / np.outer(scale, scale)
    left, groups = set(range(BITS)), []
    for n in range(count):
        size = -(-len(left) // (count - n))
        group = [min(left)]
        left.remove(group[0])
        while len(group) < size:
            group.append(max(left, key=lambda b: (together[b, group].sum(), -b)))
            left.remove(group[-1])
        groups.append(sorted(group))
    return groups


def choose_thresholds(sample: np.ndarray, groups: list[list[int]], max_bits: int, total: int) -> tuple[float, list[int]]:
    """Thresholds per group (-1: not searched) of the least cost for ``total`` fingerprints, and that cost.

    The cost of a group is its stored and looked-up values, and a small part
    of the pairs that meet, estimated from pairs of the sample.
    """
    need = max_bits - len(groups) + 1
    rng = np.random.default_rng(0)
    left, right = rng.integers(0, len(sample), (2, 200_000))
    differ = (sample[left] ^ sample[right])[left != right]
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for group in groups:
        apart = np.bitwise_count(differ & np.uint64(sum(1 << b for b in group)))
        costs = {-1: 0.0}
        for t in range(max_bits + 1):
            lookups = sum(comb(len(group), k) for k in range(t + 1))
            # Pairs of equal values: as in the sample, and no fewer than evenly spread values would give.
            equal = max((apart == 0).mean() if len(apart) else 0.0, 2.0 ** -len(group))
            costs[t] = total * lookups + PAIR_COST * (total * lookups) ** 2 / 2 * equal
        step: dict[int, tuple[float, list[int]]] = {}
        for spent, (cost, chosen) in best.items():
            for t, more in costs.items():
                # Thresholds count from -1, so that leaving a group out frees a bit for the others.
                if (now := spent + t + 1) <= need + len(groups) and (now not in step or cost + more < step[now][0]):
                    step[now] = (cost + more, [*chosen, t])
        best = step
    return best[need + len(groups)]


def plan_search(prints: DataFrame, max_bits: int, sample_rows: int = 4_000) -> list[tuple[list[int], int]]:
    """Groups of bits with their thresholds, planned on a bounded sample; any plan finds the same links."""
    total = prints.count()
    rows = prints.orderBy(F.xxhash64("fp"), "fp").limit(sample_rows).collect()
    sample = np.array([r["fp"] for r in rows] or [0], np.int64).view(np.uint64)
    plans = []
    for count in range(1, max_bits + 2):
        groups = bit_groups(sample, count)
        cost, thresholds = choose_thresholds(sample, groups, max_bits, total)
        plans.append((cost, count, list(zip(groups, thresholds))))
    return [(group, t) for group, t in min(plans)[2] if t >= 0]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def buckets(prints: DataFrame, plan: list[tuple[list[int], int]]) -> DataFrame:
    """(part, value, fp): each fingerprint under all values within the threshold of its own, group by group."""
    entries = None
    for part, (group, threshold) in enumerate(plan):
        flips = [sum(1 << b for b in bits) for k in range(threshold + 1) for bits in combinations(group, k)]
        flip = F.explode(F.split(F.lit(",".join(str(_signed(f)) for f in flips)), ",").cast("array<bigint>"))
        own = F.col("fp").bitwiseAND(F.lit(_signed(sum(1 << b for b in group))))
        entry = prints.select(F.lit(part).alias("part"), own.alias("own"), "fp", flip.alias("flip")).select(
            "part", F.col("own").bitwiseXOR(F.col("flip")).alias("value"), "fp")
        entries = entry if entries is None else entries.union(entry)
    return entries


def spanning_links(points: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect whatever chains of points within ``max_bits`` connect, one for each point at most.

    Walks outward from one point at a time; points reached are not compared again with each other.
    """
    left, a, b = points, [], []
    while len(left) > 1:
        root, left = left[0], left[1:]
        frontier = np.array([root], left.dtype)
        while len(frontier) and len(left):
            near = np.zeros(len(left), bool)
            for at in range(0, len(frontier), 64):
                near |= (np.bitwise_count(frontier[at:at + 64, None] ^ left) <= max_bits).any(axis=0)
            frontier, left = left[near], left[~near]
            a.append(np.full(len(frontier), root))
            b.append(frontier)
    nothing = points[:0]
    return np.concatenate([nothing, *a]), np.concatenate([nothing, *b])


def bucket_links(group: np.ndarray, fp: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links among fingerprints of equal ``group``; both arrays are sorted by group."""
    edges = np.flatnonzero(np.r_[True, group[1:] != group[:-1], True])
    starts, sizes = edges[:-1], np.diff(edges)
    a, b = [], []
    small = np.repeat(sizes <= 64, sizes)
    rows = np.flatnonzero(small)
    step = 1
    while len(rows):
        # Compare each row with the one ``step`` further on, as long as that is in its group.
        rows = rows[rows + step < len(group)]
        rows = rows[group[rows] == group[rows + step]]
        near = rows[np.bitwise_count(fp[rows] ^ fp[rows + step]) <= max_bits]
        a.append(fp[near])
        b.append(fp[near + step])
        step += 1
    for start, size in zip(starts[sizes > 64], sizes[sizes > 64]):
        x, y = spanning_links(fp[start:start + size], max_bits)
        a.append(x)
        b.append(y)
    return np.concatenate([fp[:0], *a]), np.concatenate([fp[:0], *b])


def find_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints which chains of ``max_bits`` steps connect.

    Buckets of more than BLOCK fingerprints are dealt out as pairs of parts, so
    that every two members still meet and no task holds more than two parts.
    """
    entries = buckets(prints, plan_search(prints, max_bits))
    full = store(entries.groupBy("part", "value").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > BLOCK)
                 .select("part", "value", F.ceil(F.col("n") / (BLOCK // 2)).cast("int").alias("parts")), "full-buckets")
    own, other = F.col("own"), F.col("other")
    met = (
        entries.join(full, ["part", "value"], "left")
        .withColumn("parts", F.coalesce("parts", F.lit(1)))
        .withColumn("own", F.pmod(F.xxhash64("fp"), F.col("parts")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select(F.xxhash64("part", "value", F.least(own, other), F.greatest(own, other)).alias("bucket"), "fp")
    )

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bucket, fp = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in batches:
            bucket = np.concatenate([bucket, batch["bucket"].to_numpy()])
            fp = np.concatenate([fp, batch["fp"].to_numpy().view(np.uint64)])
            if not len(bucket):
                continue
            # The last bucket may go on in the next batch.
            whole = np.searchsorted(bucket, bucket[-1])
            a, b = bucket_links(bucket[:whole], fp[:whole], max_bits)
            yield pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})
            bucket, fp = bucket[whole:], fp[whole:]
        a, b = bucket_links(bucket, fp, max_bits)
        yield pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    return met.repartition("bucket").sortWithinPartitions("bucket").mapInPandas(compare, "a long, b long")


def group_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """``fp`` and ``root``: the distinct fingerprints, equal roots for those connected by links."""
    distinct = store(prints.select("fp").distinct(), "fingerprints")
    roots = connected_components(find_links(distinct, max_bits))
    return distinct.join(roots, F.col("fp") == F.col("node"), "left").select("fp", F.coalesce("root", "fp").alias("root"))


def firsts_of_groups(rows: DataFrame, max_bits: int) -> DataFrame:
    """For each fingerprint of ``rows`` (fp, key): its ``copies`` and ``first``, the smallest key that its links reach."""
    own = rows.groupBy("fp").agg(F.min("key").alias("own"), F.count(F.lit(1)).alias("copies"))
    members = store(own.join(group_fingerprints(rows, max_bits), "fp"), "fingerprint-groups")
    groups = store(members.groupBy("root").agg(F.min("own").alias("first"), F.count(F.lit(1)).alias("members")), "groups")
    return store(join_groups(members, groups, "root", "members").select("fp", "copies", "first"), "classes")


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4, text: str = "text") -> DataFrame:
    """The near-duplicate group of every document, one row per input row.

    Returns doc_id, fingerprint (16 hexadecimal digits) and component_id, the smallest
    doc_id that chains of fingerprints within ``max_bits`` bits reach, itself included.
    Texts without words have fingerprint 0 and are linked like any other. Documents without a
    doc_id belong to groups but never name one; a group of only such rows has a NULL id.
    """
    prints = store(docs.select(F.col("doc_id").alias("key"), fingerprint_column(F.col(text), shingle).alias("fp")),
                   "document-fingerprints")
    return join_groups(prints, firsts_of_groups(prints, max_bits), "fp", "copies").select(
        F.col("key").alias("doc_id"), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), F.col("first").alias("component_id"))


def one_of_each(docs: DataFrame, shingle: int = 4, max_bits: int = 4, text: str = "text") -> DataFrame:
    """``docs`` with one document of each near-duplicate group, that of the smallest doc_id.

    Among rows of equal doc_id one is kept. All columns stay as they are.
    """
    row, fp = free_name(docs, "_row"), free_name(docs, "_fp")
    stored = store(docs.withColumn(fp, fingerprint_column(F.col(text), shingle))
                   .withColumn(row, F.monotonically_increasing_id()), "fingerprinted")
    rows = stored.select(F.struct(F.col("doc_id").isNull(), "doc_id", row).alias("key"), F.col(fp).alias("fp"))
    grouped = join_groups(rows, firsts_of_groups(rows, max_bits), "fp", "copies")
    others = store(grouped.filter(F.col("key") != F.col("first")).select(F.col(f"key.{row}").alias("_other")), "other-copies")
    return stored.join(others, F.col(row) == F.col("_other"), "left_anti").select(*docs.columns)
