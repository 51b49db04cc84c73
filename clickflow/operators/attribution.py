"""Which earlier or later event belongs to an event: joins on the nearest time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def nearest_in_time(rows: DataFrame, others: DataFrame, by: Sequence[str], order: Sequence[str] = (), later: bool = False,
                    time: str = "event_timestamp", name: str = "match") -> DataFrame:
    """Add to each of ``rows`` the latest of ``others`` with equal ``by`` that is not after it, as a struct ``name``.

    With ``later`` it is the earliest that is not before it. Among equal times the greatest ``order`` counts (with ``later``
    the smallest). The struct is NULL where there is none; a NULL in ``by`` or ``time``, on either side, never matches.

    Rows are sorted within each hour of a key, and what earlier hours left behind is carried over from one
    row per hour. So no pairs are formed, and a key that holds a third of all rows is spread over as many tasks as it has hours.
    """
    whole = F.lit(True)
    for column in (*by, time):
        whole &= F.col(column).isNotNull()
    keys = [*by, "_hour"]
    found = F.struct(time, *order, *[c for c in others.columns if c not in (time, *order)])
    hour = F.date_trunc("hour", F.col(time)).alias("_hour")
    mine = rows.filter(whole).select(*by, hour, F.col(time).alias("_time"), F.lit(1).alias("_side"), F.struct("*").alias("_row"))
    theirs = others.filter(whole).select(*by, hour, F.col(time).alias("_time"), F.lit(0).alias("_side"), found.alias("_found"))
    both = mine.unionByName(theirs, allowMissingColumns=True)

    way = F.desc if later else F.asc
    within = Window.partitionBy(*keys).orderBy(way("_time"), "_side", way("_found"))
    sorted_rows = both.select(*keys, "_row", F.last("_found", ignorenulls=True).over(within).alias("_same_hour")).filter(
        F.col("_row").isNotNull())
    hours = both.groupBy(*keys).agg((F.min if later else F.max)("_found").alias("_best"))
    before = Window.partitionBy(*by).orderBy(way("_hour")).rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select(*keys, F.last("_best", ignorenulls=True).over(before).alias("_carried")).filter(
        F.col("_carried").isNotNull())
    matched = sorted_rows.join(carried, keys, "left").select("_row.*", F.coalesce("_same_hour", "_carried").alias(name))
    return matched.unionByName(rows.filter(~whole), allowMissingColumns=True)


VIEW_COLUMNS = {"event_id": "view_event_id", "session_id": "view_session_id", "device": "view_device",
                "event_timestamp": "view_timestamp"}


def purchase_attribution(silver: DataFrame) -> DataFrame:
    """Every purchase with the last view of its product by its user, in whatever session, so that the view gets the credit.

    Among views at the same time the one with the greatest event_id counts. A purchase without such a
    view, without a product or without a time has NULLs there.
    """
    purchases = silver.filter("event_type = 'purchase'").select("event_id", "user_id", "product_id", "event_timestamp", "revenue")
    views = silver.filter("event_type = 'product_view'").select("user_id", "product_id", *VIEW_COLUMNS)
    credited = nearest_in_time(purchases, views, ["user_id", "product_id"], ["event_id"], name="view")
    return credited.select(*purchases.columns, *[F.col(f"view.{c}").alias(name) for c, name in VIEW_COLUMNS.items()])


PURCHASE_ATTRIBUTION_SQL = """
SELECT event_id, user_id, product_id, event_timestamp, revenue, view_event_id, view_session_id, view_device, view_timestamp
FROM (
  SELECT p.*, v.event_id AS view_event_id, v.session_id AS view_session_id, v.device AS view_device,
    v.event_timestamp AS view_timestamp,
    row_number() OVER (PARTITION BY p.event_id ORDER BY v.event_timestamp DESC NULLS LAST, v.event_id DESC NULLS LAST) AS place
  FROM silver_events p LEFT JOIN silver_events v ON v.event_type = 'product_view' AND v.user_id = p.user_id
    AND v.product_id = p.product_id AND v.event_timestamp <= p.event_timestamp
  WHERE p.event_type = 'purchase'
) WHERE place = 1
"""
