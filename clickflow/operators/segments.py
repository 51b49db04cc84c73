"""Buyers grouped by how recently, how often and for how much they bought."""

from __future__ import annotations

from itertools import count

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions.money import exact_sum
from clickflow.session import work_dir
from clickflow.sources.tables import read_table, write_table

PLACE = ["recency_days", "purchases", "worth"]


def _buyers(silver: DataFrame) -> DataFrame:
    """One row per user with a dated purchase: recency_days, purchases and revenue."""
    bought = silver.filter("event_type = 'purchase' AND event_date IS NOT NULL")
    latest = F.lit(bought.agg(F.max("event_date")).first()[0]).cast("date")
    return bought.groupBy("user_id").agg(
        F.date_diff(latest, F.max("event_date")).alias("recency_days"),
        F.count(F.lit(1)).alias("purchases"),
        F.coalesce(exact_sum("revenue"), F.lit(0.0)).alias("revenue"),
    )


def _standardised(buyers: DataFrame) -> DataFrame:
    """Add ``position``: recency, logarithm of purchases and of revenue, each with mean 0 and standard deviation 1."""
    sides = [F.col("recency_days").cast("double"), F.ln("purchases"), F.log1p("worth")]
    figures = [f(side) for side in sides for f in (F.min, F.max, F.avg, F.stddev_pop)]
    found = buyers.agg(*[f.alias(f"f{n}") for n, f in enumerate(figures)]).first()
    scaled = []
    for n, side in enumerate(sides):
        low, high, mean, deviation = found[4 * n:4 * n + 4]
        scaled.append(((side - mean) / deviation if low != high else F.lit(0.0)).alias(f"side{n}"))
    return VectorAssembler(inputCols=["side0", "side1", "side2"], outputCol="position").transform(buyers.select("*", *scaled))


def _fit(positions: DataFrame, segments: int, starts: int) -> KMeansModel:
    """The tightest of several k-means fits that leave no segment empty."""

    def fit(seed: int, start: str) -> KMeansModel:
        return KMeans(k=segments, featuresCol="position", predictionCol="cluster", weightCol="users", initMode=start, seed=seed,
                      maxIter=200, tol=1e-6).fit(positions)

    full = lambda model: all(model.summary.clusterSizes)
    fits = [model for seed in range(starts) if full(model := fit(seed, "k-means||"))]
    # The parallel start may pick too few centres from few positions; a random one picks as many as there are segments.
    return min(fits, key=lambda m: m.summary.trainingCost) if fits else next(
        model for seed in count(starts) if full(model := fit(seed, "random")))


def customer_segments(silver: DataFrame, segments: int = 5, starts: int = 3) -> DataFrame:
    """Every buyer with the segment of buyers most like them, 1 being the one with the highest mean revenue.

    Buyers are compared by the days since their last purchase, the number of purchases and their revenue, the last two as
    logarithms, all standardised; revenue below 0 counts as 0 there. k-means runs on the distinct positions, weighted by
    their users. If there are no more positions than ``segments``, each is a segment.
    """
    path = work_dir(silver.sparkSession, "buyers")
    write_table(_buyers(silver), path)
    buyers = read_table(silver.sparkSession, path).withColumn("worth", F.greatest("revenue", F.lit(0.0)))
    places = buyers.groupBy(*PLACE).agg(F.count(F.lit(1)).alias("users"))
    if len(places.take(segments + 1)) <= segments:
        grouped = buyers.withColumn("cluster", F.struct(*PLACE))
    else:
        placed = _standardised(buyers)
        positions = placed.groupBy(*PLACE).agg(F.first("position").alias("position"), F.count(F.lit(1)).cast("double").alias("users"))
        grouped = _fit(positions, segments, starts).transform(placed)
    # One row per segment.
    ranked = grouped.groupBy("cluster").agg(F.avg("revenue").alias("mean")).select(
        "cluster", F.row_number().over(Window.orderBy(F.desc("mean"), "cluster")).alias("segment"))
    return grouped.join(F.broadcast(ranked), "cluster").select("user_id", "recency_days", "purchases", "revenue", "segment")
