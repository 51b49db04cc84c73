"""Carts left without a purchase, kept current while clean events stream in.

Each micro-batch stores its carts and purchases, then looks for the purchase that follows each cart. Only
stored events near the new ones in time are read again. What it finds is stored as well, so the list of
abandoned carts is the carts minus those bought. A purchase only ever takes carts off the list, and so the order in which
events arrive makes no difference, however late they are. Both tables are written by micro-batch and can be
compacted (:mod:`clickflow.streaming.batches`).
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickflow.operators.attribution import nearest_in_time
from clickflow.streaming.batches import read_batches, save_batch

WAIT = timedelta(hours=1)
CART_COLUMNS = ("event_id", "session_id", "user_id", "product_id", "event_timestamp")


def _seen(folder: str) -> str:
    return f"{folder.rstrip('/')}/seen"


def _bought(folder: str) -> str:
    return f"{folder.rstrip('/')}/bought"


def _save(folder: str, wait: timedelta, batch: DataFrame, batch_id: int) -> None:
    spark = batch.sparkSession
    timed = batch.filter("event_timestamp IS NOT NULL")
    steps = timed.filter(F.col("event_type").isin("add_to_cart", "purchase")).select("event_type", *CART_COLUMNS)
    # The latest event of any type tells how far the stream has come.
    latest = timed.agg(F.max("event_timestamp").alias("event_timestamp")).filter("event_timestamp IS NOT NULL")
    save_batch(steps.unionByName(latest, allowMissingColumns=True).withColumn("batch", F.lit(batch_id).cast("long")),
               _seen(folder), batch_id)

    seen = read_batches(spark, _seen(folder)).filter("event_type IS NOT NULL")
    first, last = seen.filter(F.col("batch") == batch_id).agg(F.min("event_timestamp"), F.max("event_timestamp")).first()
    if first is None:
        return
    near = seen.filter(F.col("event_timestamp").between(F.lit(first) - F.lit(wait), F.lit(last) + F.lit(wait)))
    carts = near.filter("event_type = 'add_to_cart'")
    purchases = near.filter("event_type = 'purchase'").select("session_id", "event_timestamp", F.col("batch").alias("arrived"))
    sold = nearest_in_time(carts, purchases, ["session_id"], later=True, name="sale").filter(
        F.col("sale.event_timestamp") <= F.col("event_timestamp") + F.lit(wait))
    # Where neither is new, an earlier batch has stored it.
    new = sold.filter((F.col("batch") == batch_id) | (F.col("sale.arrived") == batch_id))
    save_batch(new.select("event_id"), _bought(folder), batch_id)


def track_carts(clean_stream: DataFrame, folder: str, checkpoint: str, wait: timedelta = WAIT,
                available_now: bool = True) -> StreamingQuery:
    """Start keeping the carts of a stream of clean events in ``folder``. One folder has one checkpoint and one ``wait``."""
    writer = clean_stream.writeStream.foreachBatch(
        lambda batch, batch_id: _save(folder, wait, batch, batch_id)).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()


def abandoned_carts(spark: SparkSession, folder: str, wait: timedelta = WAIT) -> DataFrame:
    """The carts now abandoned: no purchase of their session followed within ``wait``, and the stream is past that time.

    A purchase at the cart's own time or exactly ``wait`` later still counts. One row for each
    ``add_to_cart`` event; events without a time play no part.
    """
    seen = read_batches(spark, _seen(folder), "event_type string, event_id string, session_id string, user_id string, "
                        "product_id string, event_timestamp timestamp, batch long")
    bought = read_batches(spark, _bought(folder), "event_id string")
    now = seen.agg(F.max("event_timestamp")).first()[0]
    late = seen.filter("event_type = 'add_to_cart'").filter(F.col("event_timestamp") + F.lit(wait) < F.lit(now))
    return late.join(bought, "event_id", "left_anti").select(*CART_COLUMNS)


LIVE_ABANDONED_CARTS_SQL = """
SELECT event_id, session_id, user_id, product_id, event_timestamp FROM silver_events c
WHERE event_type = 'add_to_cart'
  AND event_timestamp + INTERVAL 1 HOUR < (SELECT max(event_timestamp) FROM silver_events)
  AND NOT EXISTS (
    SELECT 1 FROM silver_events p WHERE p.session_id = c.session_id AND p.event_type = 'purchase'
      AND p.event_timestamp BETWEEN c.event_timestamp AND c.event_timestamp + INTERVAL 1 HOUR)
"""
