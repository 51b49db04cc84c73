"""Mixing sources to target weights by Poisson replication.

Each source gets a mean repetition rate, the target share of the output over
the share it has now. A document's number of copies is drawn from the Poisson
distribution of that mean by inverting it at a uniform number hashed from the
seed and the document, so a rerun, a retried task or another cluster size
gives the same copies. The copies are then shuffled globally.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.llm.tables import free_name, store, without

# A Poisson draw of a large mean is the sum of draws of means up to this one,
# which keeps each inverted distribution short and exact in double precision.
LARGEST_MEAN = 32.0
# Copies of one document that a task makes at most, where sources are repeated that often.
COPIES = 1000


def source_rates(docs: DataFrame, weights: Mapping[str, float] | None = None, temperature: float = 2.0,
                 total_chars: int | None = None, most: float | None = None, by: str = "source", text: str = "text") -> DataFrame:
    """One row per source: its characters, target share and mean repetition ``rate``.

    ``weights`` names target weights (missing sources weigh 0); without it a
    source weighs its size to the power 1/``temperature``, which lifts small
    sources. The output is to hold ``total_chars`` characters, by default as
    many as ``docs``. With ``most``, no rate is larger, and what small sources
    cannot fill goes to the others by their weights. A source without any character has rate 0. A NULL source
    is a source of its own, addressed in ``weights`` by the key None.
    """
    sizes = store(
        docs.groupBy(F.col(by).alias("source")).agg(
            F.sum(F.coalesce(F.length(text), F.lit(0)).cast("double")).alias("chars"),
            F.count(F.lit(1)).alias("documents"),
        ),
        "source-sizes",
    )
    if weights is None:
        weight = F.pow("chars", F.lit(1.0 / temperature))
    else:
        weight = F.lit(0.0)
        for source, value in weights.items():
            weight = F.when(F.col("source").eqNullSafe(F.lit(source)), F.lit(float(value))).otherwise(weight)
    weighed = sizes.withColumn("weight", F.when(F.col("chars") > 0, weight).otherwise(F.lit(0.0)))
    sums = weighed.agg(F.sum("chars").alias("chars"), F.sum("weight").alias("weight")).first()
    total = float(total_chars if total_chars is not None else sums["chars"] or 0)
    share = F.col("weight") / F.lit(sums["weight"] or 1.0)
    if most is not None and total:
        share = _limited(weighed, total, most)
    rate = F.when(F.col("chars") > 0, share * F.lit(total) / F.col("chars")).otherwise(F.lit(0.0))
    return store(weighed.select("source", "documents", "chars", share.alias("share"), rate.alias("rate")), "rates")


def _limited(weighed: DataFrame, total: float, most: float) -> Column:
    """Shares of ``total`` in proportion to the weights, but for sources that ``most`` repetitions limit."""
    scale, limit = 0.0, F.col("chars") * most
    while True:
        full = F.col("weight") * scale > limit
        sums = weighed.filter("weight > 0").agg(F.sum(F.when(full, limit)).alias("full"), F.sum(F.when(~full, F.col("weight"))).alias("free")).first()
        wider = (total - (sums["full"] or 0.0)) / sums["free"] if sums["free"] else scale
        # Each turn limits more sources, which widens the share of the others.
        if wider <= scale * (1 + 1e-12):
            return F.least(F.col("weight") * scale, limit) / total
        scale = wider


def _distribution(mean: Column) -> Column:
    """P(X <= k) for k = 0, 1, ... of a Poisson variable, far enough that the rest is below 2^-53."""
    first = F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("upto"))
    steps = F.sequence(F.lit(1), F.ceil(mean + 10 * F.sqrt(mean) + 25).cast("int"))

    def step(state, k):
        p = state["p"] * mean / k
        return F.struct(p.alias("p"), F.concat(state["upto"], F.array(F.element_at(state["upto"], -1) + p)).alias("upto"))

    return F.aggregate(steps, first, step, lambda state: state["upto"])


def uniform(*keys: Column) -> Column:
    """A number in [0, 1) hashed from ``keys``."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11).cast("double") * F.lit(2.0**-53)


def mix_sources(docs: DataFrame, rates: DataFrame, seed: int = 42, by: str = "source", key: str = "doc_id",
                text: str = "text") -> DataFrame:
    """Every document as often as its source's Poisson draw says, in a globally shuffled order.

    Returns the columns of ``docs`` and ``copy`` (1, 2, ...; an input column of
    that name is replaced). Documents drawn 0 times are absent. Rows equal in
    ``key`` and ``text`` get equal draws. Empty input gives an empty result.
    """
    mean, identity, count, order, mixed = (free_name(docs, n) for n in ("_mean", "_identity", "_count", "_order", "_mixed"))
    pieces = F.greatest(F.ceil(F.col("rate") / LARGEST_MEAN), F.lit(1)).cast("int")
    drawn = rates.select(
        F.col("source").alias(mixed),
        F.struct(pieces.alias("pieces"), _distribution(F.col("rate") / pieces).alias("upto")).alias(mean),
    )
    draws = F.transform(F.sequence(F.lit(1), F.col(f"{mean}.pieces")),
                        lambda piece: uniform(F.lit(seed), piece, F.col(identity)))
    copies = F.aggregate(draws, F.lit(0), lambda n, u: n + F.size(F.filter(F.col(f"{mean}.upto"), lambda p: p <= u)))
    kept = without(docs, "copy")
    counted = (
        docs.join(drawn, F.col(by).eqNullSafe(F.col(mixed)))
        .withColumn(identity, F.xxhash64(F.lit(seed), F.col(key), F.col(text)))
        .withColumn(count, copies)
        .filter(F.col(count) > 0)
    )
    repeated = lambda rows, first, last: rows.select(*kept, identity, F.explode(F.sequence(first, last)).alias("copy"))
    copied = repeated(counted, F.lit(1), F.col(count))
    if not rates.filter(F.col("rate") > COPIES / 2).isEmpty():
        # Documents repeated very often are dealt out first, so that many tasks share their copies.
        start = free_name(docs, "_start")
        parts = counted.filter(F.col(count) > COPIES).select(
            *kept, identity, count, F.explode(F.sequence(F.lit(1), F.col(count), F.lit(COPIES))).alias(start)).repartition(identity, start)
        copied = repeated(counted.filter(F.col(count) <= COPIES), F.lit(1), F.col(count)).unionByName(
            repeated(parts, F.col(start), F.least(F.col(count), F.col(start) + COPIES - 1)))
    return (
        copied.withColumn(order, F.xxhash64(F.lit(seed + 1), identity, "copy"))
        .repartition(F.col(order))
        .sortWithinPartitions(order)
        .drop(order, identity)
    )
