"""Approximate nearest neighbours with learned partitions.

On a bounded sample, every vector is joined to its nearest neighbours, and this
graph is cut into partitions of equal size that keep neighbours together. A small
classifier learns how the neighbours of a vector spread over the partitions. Partitions
that hold many rows are cut again in the same way, each by a classifier learned from its
own sample, so that the number of parts follows the size of the table. Every vector lies
in its likeliest part, and each query goes to as many of the most probable parts as are
expected to hold its neighbours. There the query is compared exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.llm.tables import store

# Vectors and queries compared in one task at most.
VECTORS, QUERIES = 20_000, 2_000
# Queries routed at a time.
SPREAD = 500
# Sampled rows for each part of a partition that is cut again.
SAMPLED = 200


@dataclass(frozen=True)
class Router:
    """Weights of the classifier: one column per partition, the last row is the bias."""

    weights: np.ndarray

    def spread(self, vectors: np.ndarray) -> np.ndarray:
        """How a vector's neighbours are expected to spread over the partitions; rows add up to 1."""
        odds = vectors @ self.weights[:-1] + self.weights[-1]
        odds = np.exp(odds - odds.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class Index:
    """A router to the partitions, and for each partition one to its parts. Parts are numbered through; ``sizes`` are their rows."""

    top: Router
    inner: list[Router]
    sizes: np.ndarray

    def part_of(self, vectors: np.ndarray, partitions: np.ndarray) -> np.ndarray:
        """The likeliest part of each vector within its partition."""
        first = np.cumsum([0, *(own.weights.shape[1] for own in self.inner)])
        found = first[partitions]
        for p in np.unique(partitions):
            found[partitions == p] += self.inner[p].spread(vectors[partitions == p]).argmax(axis=1)
        return found

    def probes(self, vectors: np.ndarray, coverage: float, k: int) -> list[np.ndarray]:
        """For each query the most probable parts that together hold ``coverage`` of its neighbours and more than ``k`` rows."""
        found = []
        for at in range(0, len(vectors), SPREAD):
            own = vectors[at:at + SPREAD]
            over = self.top.spread(own)
            spread = np.hstack([over[:, [p]] * router.spread(own) for p, router in enumerate(self.inner)])
            ranked = np.argsort(-spread, axis=1)
            covered = np.cumsum(np.take_along_axis(spread, ranked, axis=1), axis=1)
            enough = (covered >= coverage) & (np.cumsum(self.sizes[ranked], axis=1) > k)
            count = np.where(enough.any(axis=1), enough.argmax(axis=1) + 1, spread.shape[1])
            found += [row[:n].astype("int32") for row, n in zip(ranked, count)]
        return found


def graph_of(vectors: np.ndarray, degree: int) -> np.ndarray:
    """Indices of the ``degree`` nearest other vectors of each vector."""
    squares, found = (vectors**2).sum(axis=1), []
    for at in range(0, len(vectors), 200):
        apart = squares - 2 * vectors[at:at + 200] @ vectors.T
        apart[np.arange(len(apart)), np.arange(at, at + len(apart))] = np.inf
        found.append(np.argpartition(apart, degree - 1, axis=1)[:, :degree])
    return np.concatenate(found)


def balanced(preference: np.ndarray) -> np.ndarray:
    """The partition of each row by ``preference``, none larger than an equal share; the surest rows choose first."""
    rows, parts = preference.shape
    room, chosen = np.full(parts, -(-rows // parts)), np.empty(rows, int)
    best = np.sort(preference, axis=1)
    ranked = np.argsort(-preference, axis=1)
    for row in np.argsort(best[:, -2] - best[:, -1], kind="stable"):
        part = next(p for p in ranked[row] if room[p])
        chosen[row] = part
        room[part] -= 1
    return chosen


def learn_partitions(vectors: np.ndarray, partitions: int, degree: int = 20, turns: int = 12, seed: int = 0) -> Router:
    """Cut the neighbour graph of a sample into equal partitions and fit the router to them."""
    partitions = max(1, min(partitions, len(vectors) // (2 * degree)))
    if partitions == 1:
        return Router(np.zeros((vectors.shape[1] + 1, 1)))
    scale = np.sqrt((vectors**2).sum(axis=1).mean())
    unit = vectors / scale
    graph = graph_of(unit, degree)
    rng = np.random.default_rng(seed)
    centres = unit[rng.choice(len(unit), partitions, replace=False)]
    squares = (unit**2).sum(axis=1)[:, None]
    for _ in range(turns):
        near = 2 * unit @ centres.T - (centres**2).sum(axis=1) - squares
        part = balanced(near)
        centres = np.stack([unit[part == p].mean(axis=0) for p in range(partitions)])
    votes = lambda part: np.stack([(part[graph] == p).mean(axis=1) for p in range(partitions)], axis=1)
    for _ in range(turns):
        part = balanced(votes(part) + 0.01 * near)
    target, inputs = votes(part), np.c_[unit, np.ones(len(unit))]
    weights, speed = np.zeros((inputs.shape[1], partitions)), 0.0
    for _ in range(300):
        gap = Router(weights).spread(unit) - target
        speed = 0.9 * speed + inputs.T @ gap / len(unit)
        weights = weights - 10 * speed
    return Router(np.r_[weights[:-1] / scale, weights[-1:]])


def usable(vector: Column) -> Column:
    """Whether a vector takes part: not NULL or all zero, and all components finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(query: np.ndarray, ids: np.ndarray, vectors: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` rows nearest to one query without its own, ties by smaller id, and their exact distances."""
    rough = (vectors**2).sum(axis=1) - 2 * (vectors @ query)
    rough[ids == own] = np.inf
    if len(ids) > k:
        # Rounding may misplace near ties; all rows within the error take part in the exact comparison.
        limit = np.partition(rough, k - 1)[k - 1]
        rows = np.flatnonzero(rough <= limit + 1e-9 * (1 + abs(limit) + query @ query))
    else:
        rows = np.arange(len(ids))
    rows = rows[ids[rows] != own]
    apart = np.sqrt(((vectors[rows] - query) ** 2).sum(axis=1))
    order = np.lexsort((ids[rows], apart))[:k]
    return ids[rows][order], apart[order]


def cut_again(placed: DataFrame, held: list[int], dimensions: int, part_rows: int, sample_rows: int) -> list[Router]:
    """For each partition a router to parts of about ``part_rows`` rows, learned in a task of its own.

    ``placed`` is a stored table of vec_id, vector and partition, ``held`` the partitions' rows. A sample has 200 rows for each
    part and about ``sample_rows`` at most, which limits a partition to a fortieth as many parts.
    """
    parts = [-(-n // part_rows) for n in held]
    routers = [Router(np.zeros((dimensions + 1, 1))) for _ in held]
    if max(parts) <= 1:
        return routers
    shares = [min(1.0, SAMPLED * n / rows, sample_rows / rows) if n > 1 else 0.0 for n, rows in zip(parts, held)]
    share = F.get(F.array(*map(F.lit, shares)), F.col("partition"))
    # A repeated row counts once, so that no sample outgrows its share.
    sample = placed.filter(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) < share * (1 << 20)).dropDuplicates(["partition", "vec_id"])

    def learn(rows: pd.DataFrame) -> pd.DataFrame:
        own = int(rows["partition"].iloc[0])
        weights = learn_partitions(np.stack(rows.sort_values("vec_id")["vector"]), parts[own]).weights
        return pd.DataFrame({"partition": [own], "weights": [weights.astype(np.float32).tobytes()]})

    for r in sample.select("partition", "vec_id", "vector").groupBy("partition").applyInPandas(
            learn, "partition int, weights binary").collect():
        routers[r["partition"]] = Router(np.frombuffer(r["weights"], np.float32).reshape(dimensions + 1, -1).astype(float))
    return routers


def build_index(valid: DataFrame, partitions: int, part_rows: int, sample_rows: int) -> tuple[DataFrame, Index]:
    """``valid`` (vec_id and vector, all of one length) stored with each row's ``part``, and the index that leads there."""
    spark = valid.sparkSession
    rows = valid.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).select("vector").collect()
    sample = np.array([r["vector"] for r in rows], float).reshape(len(rows), -1) if rows else np.zeros((0, 1))
    top = learn_partitions(sample, partitions)
    shared = spark.sparkContext.broadcast(top)

    @F.pandas_udf("int")
    def home(batch: pd.Series) -> pd.Series:
        return pd.Series(shared.value.spread(np.stack(batch)).argmax(axis=1).astype("int32")) if len(batch) else pd.Series([], dtype="int32")

    def sizes(table: DataFrame, by: str, count: int) -> list[int]:
        found = {r[by]: r["count"] for r in table.groupBy(by).count().collect()}
        return [found.get(n, 0) for n in range(count)]

    placed = store(valid.withColumn("partition", home("vector")), "partitioned-vectors")
    held = sizes(placed, "partition", top.weights.shape[1])
    inner = cut_again(placed, held, len(top.weights) - 1, part_rows, sample_rows)
    if all(own.weights.shape[1] == 1 for own in inner):
        return placed.withColumnRenamed("partition", "part"), Index(top, inner, np.array(held))
    routers = spark.sparkContext.broadcast(Index(top, inner, np.array(held)))

    @F.pandas_udf("int")
    def part(batch: pd.Series, partition: pd.Series) -> pd.Series:
        if not len(batch):
            return pd.Series([], dtype="int32")
        return pd.Series(routers.value.part_of(np.stack(batch), partition.to_numpy()).astype("int32"))

    indexed = store(placed.withColumn("part", part("vector", "partition")).drop("partition"), "indexed-vectors")
    return indexed, Index(top, inner, np.array(sizes(indexed, "part", sum(own.weights.shape[1] for own in inner))))


def search(vectors: DataFrame, queries: Column, k: int = 10, partitions: int = 32, coverage: float = 0.95,
           sample_rows: int = 6_000, part_rows: int = 5_000, vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest rows found for every row of ``vectors`` that meets the condition ``queries``.

    Returns query_id, rank (from 1), vec_id and score, the Euclidean distance in double
    precision. Rows without vec_id, or whose vector is NULL, zero, not finite or
    not of the commonest length, take no part. Rows of a query's own vec_id are no
    candidates, and a repeated row is found once. The routers are learned from ``sample_rows`` vectors each; all
    are searched. Partitions of more than ``part_rows`` rows are cut into parts of about that size.
    ``coverage`` is the share of neighbours that the probed parts are expected to hold.
    """
    valid = store(vectors.filter(F.col("vec_id").isNotNull() & usable(F.col(vector))).select(
        F.col("vec_id").cast("long"), F.col(vector).cast("array<double>").alias("vector"),
        F.coalesce(queries, F.lit(False)).alias("asks")), "vectors")
    lengths = valid.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    indexed, index = build_index(valid.filter(F.size("vector") == (lengths["n"] if lengths else 1)), partitions, part_rows, sample_rows)
    router = vectors.sparkSession.sparkContext.broadcast(index)

    @F.pandas_udf("array<int>")
    def probes(batch: pd.Series) -> pd.Series:
        return pd.Series(router.value.probes(np.stack(batch), coverage, k) if len(batch) else [], dtype=object)

    held, parts = index.sizes.tolist(), len(index.sizes)
    asked = store(indexed.filter("asks").select(F.col("vec_id").alias("query_id"), "vector", F.explode(probes("vector")).alias("part")),
                  "routed-queries")
    calls = {r["part"]: r["count"] for r in asked.groupBy("part").count().collect()}
    # Large parts, and queries that many share, are dealt out in blocks that all meet.
    blocks = lambda counts, most: F.split(F.lit(",".join(str(-(-max(n, 1) // most)) for n in counts)), ",").cast("array<int>")
    vector_blocks = F.get(blocks(held, VECTORS), F.col("part"))
    query_blocks = F.get(blocks([calls.get(p, 0) for p in range(parts)], QUERIES), F.col("part"))
    every = lambda count: F.explode(F.sequence(F.lit(0), count - 1))
    left = indexed.select("vec_id", "vector", "part", F.pmod(F.xxhash64("vec_id"), vector_blocks).cast("int").alias("block"),
                          every(query_blocks).alias("turn"))
    right = asked.select("query_id", "vector", "part", F.pmod(F.xxhash64("query_id"), query_blocks).cast("int").alias("turn"),
                         every(vector_blocks).alias("block"))

    def compare(rows: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(rows) and len(asking):
            ids, stacked = rows["vec_id"].to_numpy(), np.stack(rows["vector"])
            for own, query in zip(asking["query_id"], asking["vector"]):
                near, apart = nearest(np.asarray(query), ids, stacked, own, k)
                found.append(pd.DataFrame({"query_id": own, "vec_id": near, "score": apart}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    key = ["part", "block", "turn"]
    found = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInPandas(compare, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
