"""Dashboard and analyst reports over clean events: top-k lists, previews and
per-session, per-user and per-product summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.functions.money import as_money, exact_sum, exact_sum_sql, round_money
from clickflow.functions.stages import load_stages, stage_index
from clickflow.functions.timeparse import utc_day, utc_day_sql
from clickflow.model import REVENUE_EVENT
from clickflow.operators.metrics import daily_kpis, daily_kpis_sql, revenue_by
from clickflow.operators.ranking import top_n, top_n_per_group


def funnel_by_volume(funnel: DataFrame) -> DataFrame:
    """Event-type metrics sorted by volume, largest first; ties by type, NULL last."""
    return funnel.orderBy(F.col("event_count").desc(), F.col("event_type").asc_nulls_last())


def products_by_revenue(products: DataFrame) -> DataFrame:
    """Product metrics by revenue then interactions, both descending with NULLs last; ties by keys."""
    return products.orderBy(
        F.col("revenue").desc_nulls_last(),
        F.col("total_interactions").desc(),
        F.col("product_id").asc_nulls_last(),
        F.col("category").asc_nulls_last(),
    )


def top_products(silver: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` (product_id, category) pairs with the highest revenue, positions 1..n.

    Ties fall to more interactions, then product and category ascending.
    """
    metrics = revenue_by(silver, ["product_id", "category"])
    order = [
        F.col("revenue").desc_nulls_last(),
        F.col("total_interactions").desc(),
        F.col("product_id").asc_nulls_last(),
        F.col("category").asc_nulls_last(),
    ]
    return top_n(metrics, order, n).withColumn("position", F.col("position").cast("int"))


def top_products_per_category(silver: DataFrame, n: int = 10) -> DataFrame:
    """Within each category (NULL one), the ``n`` products with the highest revenue."""
    metrics = revenue_by(silver, ["category", "product_id"])
    order = [
        F.col("revenue").desc_nulls_last(),
        F.col("total_interactions").desc(),
        F.col("product_id").asc_nulls_last(),
    ]
    ranked = top_n_per_group(metrics, ["category"], order, n)
    return ranked.select("category", F.col("rank").cast("int").alias("rank"), "product_id",
                         "total_interactions", "revenue")


def preview(df: DataFrame, order, n: int = 20) -> DataFrame:
    """The leading ``n`` rows in ``order``, as a console preview shows them."""
    return df.orderBy(*order).limit(n)


def preview_daily_kpis(silver: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` days of the daily KPIs, oldest first, the NULL day last."""
    return preview(daily_kpis(silver), [F.col("event_date").asc_nulls_last()], n)


def session_summary(silver: DataFrame, stages=None, revenue_event: str = REVENUE_EVENT) -> DataFrame:
    """One row per session: users, events, time span, days, deepest stage, purchases, revenue."""
    st = load_stages(stages)
    return silver.groupBy("session_id").agg(
        F.countDistinct("user_id").alias("users"),
        F.count(F.lit(1)).alias("events"),
        F.min("event_timestamp").alias("first_event_at"),
        F.max("event_timestamp").alias("last_event_at"),
        F.countDistinct("event_date").alias("days"),
        F.max(stage_index("event_type", st)).alias("max_stage"),
        F.count_if(F.col("event_type") == revenue_event).alias("purchases"),
        exact_sum("revenue").alias("revenue"),
    )


def user_activity(silver: DataFrame) -> DataFrame:
    """One row per user: active days, sessions, events, revenue, first and last activity."""
    per_user = silver.groupBy("user_id").agg(
        F.countDistinct("event_date").alias("active_days"),
        F.countDistinct("session_id").alias("sessions"),
        F.count(F.lit(1)).alias("events"),
        exact_sum("revenue").alias("revenue"),
        F.min("event_timestamp").alias("first_seen"),
        F.max("event_timestamp").alias("last_seen"),
    )
    return per_user.withColumn("returning", F.col("active_days") >= 2)


def product_category_conflicts(silver: DataFrame) -> DataFrame:
    """Products recorded under two or more categories, with their most common one.

    Two aggregations: rows per (product, category), pre-aggregated in each
    task, then per product; a popular product never gathers its raw rows.
    """
    pairs = (
        silver.filter(F.col("product_id").isNotNull() & F.col("category").isNotNull())
        .groupBy("product_id", "category")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    per_product = pairs.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("categories"),
        F.sum("_n").alias("interactions"),
        # The category with most rows; ties go to the smallest name.
        F.min_by("category", F.struct(-F.col("_n"), F.col("category"))).alias("top_category"),
    )
    return per_product.filter(F.col("categories") >= 2).select(
        "product_id", "categories", F.col("interactions").cast("bigint").alias("interactions"), "top_category"
    )



def cart_abandonment(silver: DataFrame, cart_event: str = "add_to_cart",
                     revenue_event: str = REVENUE_EVENT) -> DataFrame:
    """Per category (NULL one): carts started, carts bought, carts abandoned and their value.

    A cart is a (session_id, category) pair with at least one ``add_to_cart``
    row; it is bought when the same pair has a ``purchase`` row at or after
    its first add, else abandoned. A purchase without a time buys no cart; a cart
    without any time counts as filled before all purchases. ``abandoned_value`` sums price x quantity of the add-to-cart
    rows of abandoned carts, exactly, rounded to cents. Two aggregations, the
    first per cart, each combined in its tasks before shuffling.
    """
    is_cart = F.col("event_type") == cart_event
    per_cart = silver.groupBy("session_id", "category").agg(
        F.count_if(is_cart).alias("_cart_rows"),
        F.min(F.when(is_cart, F.col("event_timestamp"))).alias("_filled"),
        F.max(F.when(F.col("event_type") == revenue_event, F.col("event_timestamp"))).alias("_bought"),
        F.sum(F.when(is_cart, as_money(F.col("price") * F.col("quantity")))).alias("_value"),
    ).filter(F.col("_cart_rows") > 0)
    abandoned = F.col("_bought").isNull() | F.coalesce(F.col("_bought") < F.col("_filled"), F.lit(False))
    per_category = per_cart.groupBy("category").agg(
        F.count(F.lit(1)).alias("carts"),
        F.count_if(~abandoned).alias("converted"),
        F.count_if(abandoned).alias("abandoned"),
        round_money(F.sum(F.when(abandoned, F.col("_value")))).alias("abandoned_value"),
    )
    return per_category.withColumn("abandonment_rate", F.col("abandoned") / F.col("carts"))


def hourly_traffic(silver: DataFrame, revenue_event: str = REVENUE_EVENT) -> DataFrame:
    """Per UTC hour of day (0-23, NULL for unknown times) and device: events, sessions, purchases, revenue."""
    hour = F.pmod(F.floor(F.unix_micros("event_timestamp") / F.lit(3_600_000_000)), F.lit(24)).cast("int")
    return silver.groupBy(hour.alias("hour"), "device").agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("session_id").alias("sessions"),
        F.count_if(F.col("event_type") == revenue_event).alias("purchases"),
        exact_sum("revenue").alias("revenue"),
    )


def repeat_purchase_rate(silver: DataFrame, window_days: int = 30,
                         revenue_event: str = REVENUE_EVENT) -> DataFrame:
    """Per first-purchase week: buyers, buyers who bought again within ``window_days``, and the rate.

    A buyer's first purchase is their earliest timed ``purchase`` row; they
    repeat when another purchase follows strictly later but at most
    ``window_days`` days after it. Weeks start on Monday (UTC). Only each
    buyer's two earliest distinct purchase times are needed: a per-buyer limit
    of two rows runs before the shuffle, so a very active buyer moves at most
    two rows per task.
    """
    times = (
        silver.filter((F.col("event_type") == revenue_event) & F.col("event_timestamp").isNotNull())
        .select("user_id", F.col("event_timestamp").alias("_t"))
        .distinct()
    )
    first_two = top_n_per_group(times, ["user_id"], [F.col("_t").asc()], 2, name="_n")
    per_buyer = first_two.groupBy("user_id").agg(F.min("_t").alias("_first"), F.max("_t").alias("_second"),
                                                  F.count(F.lit(1)).alias("_times"))
    day = utc_day("_first")
    week = F.date_sub(day, F.pmod(F.dayofweek(day) + 5, F.lit(7)).cast("int"))
    window = F.lit(window_days * 86_400_000_000)
    repeated = (F.col("_times") == 2) & (F.unix_micros("_second") - F.unix_micros("_first") <= window)
    return per_buyer.groupBy(week.alias("cohort_week")).agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count_if(repeated).alias("repeat_buyers"),
    ).withColumn("repeat_rate", F.col("repeat_buyers") / F.col("buyers"))


def session_duration_quantiles(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC day of a session's first event: sessions and approximate median, 90th and 99th
    percentile of session length in seconds (last minus first timed event).

    Session spans come from one aggregation per session; the quantiles from a
    mergeable sketch per day (rank error at most n / ``accuracy``), so no
    day's sessions are ever sorted in one task.
    """
    spans = silver.filter(F.col("event_timestamp").isNotNull()).groupBy("session_id").agg(
        F.min("event_timestamp").alias("_first"), F.max("event_timestamp").alias("_last")
    )
    seconds = ((F.unix_micros("_last") - F.unix_micros("_first")) / F.lit(1_000_000.0)).alias("_seconds")
    per_day = spans.select(utc_day("_first").alias("event_date"), seconds).groupBy("event_date").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.percentile_approx("_seconds", F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99)), accuracy).alias("_q"),
    )
    return per_day.select(
        "event_date", "sessions",
        F.col("_q")[0].alias("p50_seconds"), F.col("_q")[1].alias("p90_seconds"), F.col("_q")[2].alias("p99_seconds"),
    )

# SQL stating the expected result (DuckDB, over tables registered under their names).

_PRODUCT_REVENUE_SQL = f"""
SELECT product_id, category, count(*) AS total_interactions, {exact_sum_sql('revenue')} AS revenue
FROM silver_events GROUP BY product_id, category
"""

TOP_PRODUCTS_SQL = f"""
SELECT *, CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, total_interactions DESC,
                                  product_id ASC NULLS LAST, category ASC NULLS LAST) AS INTEGER) AS position
FROM ({_PRODUCT_REVENUE_SQL})
ORDER BY position LIMIT 10
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = f"""
SELECT category, rank, product_id, total_interactions, revenue FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY category ORDER BY revenue DESC NULLS LAST,
                                    total_interactions DESC, product_id ASC NULLS LAST) AS INTEGER) AS rank
  FROM ({_PRODUCT_REVENUE_SQL})
) WHERE rank <= 10
"""

PREVIEW_DAILY_KPIS_SQL = f"""
SELECT * FROM ({daily_kpis_sql()}) ORDER BY event_date ASC NULLS LAST LIMIT 20
"""

SESSION_SUMMARY_SQL = f"""
SELECT s.session_id, count(DISTINCT s.user_id) AS users, count(*) AS events,
       min(s.event_timestamp) AS first_event_at, max(s.event_timestamp) AS last_event_at,
       count(DISTINCT s.event_date) AS days, max(f.stage_index) AS max_stage,
       count(*) FILTER (WHERE s.event_type = 'purchase') AS purchases, {exact_sum_sql('s.revenue')} AS revenue
FROM silver_events s LEFT JOIN funnel_stages f ON s.event_type = f.event_type
GROUP BY s.session_id
"""

USER_ACTIVITY_SQL = f"""
SELECT user_id, count(DISTINCT event_date) AS active_days, count(DISTINCT session_id) AS sessions,
       count(*) AS events, {exact_sum_sql('revenue')} AS revenue,
       min(event_timestamp) AS first_seen, max(event_timestamp) AS last_seen,
       count(DISTINCT event_date) >= 2 AS returning
FROM silver_events GROUP BY user_id
"""

PRODUCT_CATEGORY_CONFLICTS_SQL = """
WITH pairs AS (
  SELECT product_id, category, count(*) AS n FROM silver_events
  WHERE product_id IS NOT NULL AND category IS NOT NULL GROUP BY product_id, category
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY n DESC, category ASC) AS r FROM pairs
)
SELECT product_id, count(*) AS categories, CAST(sum(n) AS BIGINT) AS interactions,
       max(category) FILTER (WHERE r = 1) AS top_category
FROM ranked GROUP BY product_id HAVING count(*) >= 2
"""

CART_ABANDONMENT_SQL = """
WITH carts AS (
  SELECT session_id, category,
         coalesce(max(event_timestamp) FILTER (WHERE event_type = 'purchase')
                  >= coalesce(min(event_timestamp) FILTER (WHERE event_type = 'add_to_cart'), '-infinity'), false) AS bought,
         sum(CASE WHEN event_type = 'add_to_cart' AND isfinite(price * quantity)
                  THEN CAST(price * quantity AS DECIMAL(28,6)) END) AS value
  FROM silver_events GROUP BY session_id, category
  HAVING count(*) FILTER (WHERE event_type = 'add_to_cart') > 0
)
SELECT category, count(*) AS carts, count(*) FILTER (WHERE bought) AS converted,
       count(*) FILTER (WHERE NOT bought) AS abandoned,
       CAST(round(sum(value) FILTER (WHERE NOT bought), 2) AS DOUBLE) AS abandoned_value,
       count(*) FILTER (WHERE NOT bought) / count(*) AS abandonment_rate
FROM carts GROUP BY category
"""

HOURLY_TRAFFIC_SQL = f"""
SELECT CAST((floor(epoch_us(event_timestamp) / 3600000000) % 24 + 24) % 24 AS INTEGER) AS hour, device,
       count(*) AS events, count(DISTINCT session_id) AS sessions,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases, {exact_sum_sql('revenue')} AS revenue
FROM silver_events GROUP BY 1, device
"""

REPEAT_PURCHASE_RATE_SQL = f"""
WITH times AS (
  SELECT DISTINCT user_id, event_timestamp AS t FROM silver_events
  WHERE event_type = 'purchase' AND event_timestamp IS NOT NULL
), buyers AS (
  SELECT user_id, min(t) AS first_t,
         min(t) FILTER (WHERE t > first_t_all) AS second_t
  FROM (SELECT *, min(t) OVER (PARTITION BY user_id) AS first_t_all FROM times)
  GROUP BY user_id
), cohorts AS (
  SELECT {utc_day_sql('first_t')} AS first_day, first_t, second_t FROM buyers
)
SELECT CAST(first_day - CAST((dayofweek(first_day) + 6) % 7 AS INTEGER) AS DATE) AS cohort_week,
       count(*) AS buyers,
       count(*) FILTER (WHERE second_t IS NOT NULL
                        AND epoch_us(second_t) - epoch_us(first_t) <= 30 * 86400000000) AS repeat_buyers,
       count(*) FILTER (WHERE second_t IS NOT NULL
                        AND epoch_us(second_t) - epoch_us(first_t) <= 30 * 86400000000) / count(*) AS repeat_rate
FROM cohorts GROUP BY 1
"""
