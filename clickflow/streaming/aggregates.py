"""Continuously maintained KPIs over a stream of clean events.

Streaming aggregations cannot count distinct values directly, so each KPI is
kept as a rollup at a finer grain in the checkpointed state store: per
(event_date, user_id, session_id) for the daily KPIs and per (event_type,
user_id) for the funnel counts. In update mode every micro-batch emits the
current value of each rollup key it touched; those rows are written to a
changelog partitioned by micro-batch id, overwriting only that batch's
folder, so a retried batch replaces its own output and a restart never
double counts. The KPI tables are then one small aggregation over the latest
value of each rollup key; late rows for an earlier day simply update that
day's keys.

Every so many batches the latest values are written whole as a snapshot next
to the changelog. Readers start from the newest snapshot and read only later
batches, so the cost of a result does not grow with the stream's age. Older batches
and snapshots are no longer read and may be deleted at any time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.functions.money import as_money, round_money
from clickflow.operators.cleaning import keep_first
from clickflow.session import durable_state
from clickflow.sources.tables import folder_numbers
from clickflow.streaming.ingest import StreamRun, drain

_BATCH = "batch_id"

DAILY_ROLLUP_KEYS = ("event_date", "user_id", "session_id")
FUNNEL_ROLLUP_KEYS = ("event_type", "user_id")


def daily_rollup(clean_stream: DataFrame) -> DataFrame:
    """Per (day, user, session): rows, exact revenue sum (NULL if none)."""
    return clean_stream.groupBy(*DAILY_ROLLUP_KEYS).agg(
        F.count(F.lit(1)).alias("events"),
        F.sum(as_money("revenue")).alias("revenue_exact"),
    )


def funnel_rollup(clean_stream: DataFrame) -> DataFrame:
    """Per (event type, user): rows."""
    return clean_stream.groupBy(*FUNNEL_ROLLUP_KEYS).agg(F.count(F.lit(1)).alias("events"))


def write_changelog(rollup_stream: DataFrame, changelog: str, checkpoint: str, keys: Sequence[str],
                    available_now: bool = True, snapshot_every: int = 50):
    """Start writing each micro-batch's updated rollup rows to ``changelog/batch_id=N``.

    Every ``snapshot_every`` batches the latest row of all ``keys`` is written as a snapshot.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn(_BATCH, F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(_BATCH)
            .parquet(changelog)
        )
        if batch_id and batch_id % snapshot_every == 0:
            latest = _latest_rows(batch.sparkSession, changelog, keys)
            latest.write.mode("overwrite").parquet(f"{_snapshots(changelog)}/upto={batch_id}")

    writer = rollup_stream.writeStream.outputMode("update").foreachBatch(write_batch).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    with durable_state(rollup_stream.sparkSession):
        return writer.start()


def maintain(rollup_stream: DataFrame, changelog: str, checkpoint: str, keys: Sequence[str],
             snapshot_every: int = 50) -> StreamRun:
    """Run a rollup stream over its available input and wait for it."""
    return drain(write_changelog(rollup_stream, changelog, checkpoint, keys, snapshot_every=snapshot_every))


def _snapshots(changelog: str) -> str:
    return f"{changelog.rstrip('/')}_snapshots"


def _latest_rows(spark: SparkSession, changelog: str, keys: Sequence[str]) -> DataFrame:
    """Each key's row of the latest micro-batch, from the newest snapshot and the batches after it."""
    done = folder_numbers(spark, _snapshots(changelog), "upto", finished=True)[-1:]
    later = [n for n in folder_numbers(spark, changelog, _BATCH) if not done or n > done[0]]
    rows = [spark.read.parquet(f"{_snapshots(changelog)}/upto={n}") for n in done]
    if later or not done:
        folders = [f"{changelog}/{_BATCH}={n}" for n in later] or [changelog]
        rows.append(spark.read.option("basePath", changelog).parquet(*folders))
    log = rows[0] if len(rows) == 1 else rows[0].unionByName(rows[1])
    return keep_first(log, list(keys), [F.col(_BATCH).desc()])


def latest_rollup(spark: SparkSession, changelog: str, keys: Sequence[str]) -> DataFrame:
    """The current value of every rollup key."""
    return _latest_rows(spark, changelog, keys).drop(_BATCH)


def daily_kpis_from_rollup(rollup: DataFrame) -> DataFrame:
    """Daily KPIs from the (day, user, session) rollup."""
    return rollup.groupBy("event_date").agg(
        F.sum("events").cast("bigint").alias("total_events"),
        F.countDistinct("user_id").alias("active_users"),
        F.countDistinct("session_id").alias("sessions"),
        round_money(F.sum("revenue_exact")).alias("total_revenue"),
    )


def funnel_counts_from_rollup(rollup: DataFrame) -> DataFrame:
    """Per event type: rows and distinct users, from the (type, user) rollup."""
    return rollup.groupBy("event_type").agg(
        F.sum("events").cast("bigint").alias("event_count"),
        F.count("user_id").alias("unique_users"),
    )
