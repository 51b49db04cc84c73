"""Reporting aggregates over clean events: KPIs, type and product metrics.

All are single ``groupBy`` aggregations: partial aggregates are combined in
each map task before the shuffle, so a hot key (one very active user or
day) costs one row per task, not one row per event. Distinct counts are
exact; ``*_approx`` variants use mergeable HyperLogLog sketches instead.
Revenue is summed exactly (:mod:`clickflow.functions.money`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.functions.money import exact_sum, exact_sum_sql, round_money
from clickflow.operators.ranking import with_position


def daily_kpis(silver: DataFrame) -> DataFrame:
    """Per ``event_date`` (NULL is one day): rows, distinct users and sessions, revenue."""
    return silver.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("total_events"),
        F.countDistinct("user_id").alias("active_users"),
        F.countDistinct("session_id").alias("sessions"),
        exact_sum("revenue").alias("total_revenue"),
    )


def funnel_metrics(silver: DataFrame, ordered: bool = True) -> DataFrame:
    """Per exact ``event_type``: rows and distinct users, with ``position`` by volume.

    A histogram of types, not an in-order journey (see ``session_funnel``).
    """
    counts = silver.groupBy("event_type").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.countDistinct("user_id").alias("unique_users"),
    )
    if not ordered:
        return counts
    order = [F.col("event_count").desc(), F.col("event_type").asc_nulls_last()]
    return with_position(counts, order).withColumn("position", F.col("position").cast("int"))


def _revenue_rank_order(keys):
    return [F.col("revenue").desc_nulls_last(), F.col("total_interactions").desc()] + [
        F.col(k).asc_nulls_last() for k in keys
    ]


def revenue_by(silver: DataFrame, keys) -> DataFrame:
    """Per group of ``keys`` (NULL a value): rows of any type and exact revenue."""
    return silver.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_interactions"),
        exact_sum("revenue").alias("revenue"),
    )


def product_metrics(silver: DataFrame, ordered: bool = True) -> DataFrame:
    """Per (product_id, category): interactions and revenue, ranked by revenue."""
    keys = ["product_id", "category"]
    metrics = revenue_by(silver, keys)
    if not ordered:
        return metrics
    return with_position(metrics, _revenue_rank_order(keys)).withColumn("position", F.col("position").cast("int"))


def category_revenue(silver: DataFrame) -> DataFrame:
    """Per exact category: interactions and revenue, ranked by revenue."""
    metrics = revenue_by(silver, ["category"])
    return with_position(metrics, _revenue_rank_order(["category"])).withColumn(
        "position", F.col("position").cast("int")
    )


def audience_totals(silver: DataFrame) -> DataFrame:
    """True distinct users and sessions over the whole period (one row)."""
    return silver.agg(
        F.countDistinct("user_id").alias("users"),
        F.countDistinct("session_id").alias("sessions"),
    )


def kpi_cards(daily: DataFrame) -> DataFrame:
    """Headline figures: sums of the daily KPI rows; no row for an empty input.

    ``active_users`` and ``sessions`` are user-days and session-days: a user
    active on two days counts twice (``audience_totals`` gives true counts).
    """
    cards = daily.agg(
        F.count(F.lit(1)).alias("_days"),
        F.sum("total_events").cast("bigint").alias("total_events"),
        F.sum("active_users").cast("bigint").alias("active_users"),
        F.sum("sessions").cast("bigint").alias("sessions"),
        exact_sum("total_revenue").alias("total_revenue"),
    )
    return cards.filter(F.col("_days") > 0).drop("_days")


# Sketch size of the approximate counts: 2^12 registers give a relative
# standard error of about 1.6%, and counts below a few hundred are exact.
HLL_LG_K = 12


def daily_kpis_approx(silver: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Daily KPIs with HyperLogLog estimates of distinct users and sessions.

    Each task keeps one fixed-size sketch per day instead of shuffling every
    distinct user, so the cost no longer grows with distinct values. Event
    counts and revenue stay exact.
    """
    return silver.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("total_events"),
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).alias("active_users"),
        F.hll_sketch_estimate(F.hll_sketch_agg("session_id", lg_k)).alias("sessions"),
        exact_sum("revenue").alias("total_revenue"),
    )


def audience_totals_approx(silver: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """HyperLogLog estimates of distinct users and sessions over the whole period."""
    return silver.agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).alias("users"),
        F.hll_sketch_estimate(F.hll_sketch_agg("session_id", lg_k)).alias("sessions"),
    )


__all__ = [
    "audience_totals",
    "audience_totals_approx",
    "category_revenue",
    "daily_kpis",
    "daily_kpis_approx",
    "funnel_metrics",
    "kpi_cards",
    "product_metrics",
    "revenue_by",
    "round_money",
]


# SQL stating the expected result (DuckDB, over tables registered under their names).

def daily_kpis_sql(silver_sql: str = "silver_events") -> str:
    return f"""
SELECT event_date, count(*) AS total_events, count(DISTINCT user_id) AS active_users,
       count(DISTINCT session_id) AS sessions, {exact_sum_sql('revenue')} AS total_revenue
FROM {silver_sql} GROUP BY event_date
"""


DAILY_KPIS_SQL = daily_kpis_sql()

FUNNEL_METRICS_SQL = """
SELECT event_type, event_count, unique_users,
       CAST(row_number() OVER (ORDER BY event_count DESC, event_type ASC NULLS LAST) AS INTEGER) AS position
FROM (SELECT event_type, count(*) AS event_count, count(DISTINCT user_id) AS unique_users
      FROM silver_events GROUP BY event_type)
"""

PRODUCT_METRICS_SQL = f"""
SELECT product_id, category, total_interactions, revenue,
       CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, total_interactions DESC,
                               product_id ASC NULLS LAST, category ASC NULLS LAST) AS INTEGER) AS position
FROM (SELECT product_id, category, count(*) AS total_interactions, {exact_sum_sql('revenue')} AS revenue
      FROM silver_events GROUP BY product_id, category)
"""

CATEGORY_REVENUE_SQL = f"""
SELECT category, total_interactions, revenue,
       CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, total_interactions DESC,
                               category ASC NULLS LAST) AS INTEGER) AS position
FROM (SELECT category, count(*) AS total_interactions, {exact_sum_sql('revenue')} AS revenue
      FROM silver_events GROUP BY category)
"""

AUDIENCE_TOTALS_SQL = "SELECT count(DISTINCT user_id) AS users, count(DISTINCT session_id) AS sessions FROM silver_events"


def kpi_cards_sql(daily_sql: str) -> str:
    return f"""
SELECT CAST(sum(total_events) AS BIGINT) AS total_events, CAST(sum(active_users) AS BIGINT) AS active_users,
       CAST(sum(sessions) AS BIGINT) AS sessions, {exact_sum_sql('total_revenue')} AS total_revenue
FROM ({daily_sql}) HAVING count(*) > 0
"""


KPI_CARDS_SQL = kpi_cards_sql(DAILY_KPIS_SQL)
