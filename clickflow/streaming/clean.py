"""Streaming clean events: each valid event emitted once, however late its copies.

Rows pass the same stateless cleaning steps as in batch (required keys,
parsed time, UTC day, revenue). Deduplication is a streaming aggregation per
event id kept in the checkpointed state store: it holds the preferred copy
(smallest ``ingestion_timestamp``, then the batch survivor order) and the
times of the first and latest micro-batch that carried the id. Each
micro-batch emits only ids first seen in that batch, so a copy that arrives
later is never emitted again and emitted rows are never retracted.

Partial aggregation combines copies inside each task before the shuffle, so
an id with very many copies costs one row per task. Emitted rows go to
``<sink>/batch_id=N``, replacing only that batch's folder: a retried batch
rewrites its own output and never duplicates rows. The state is kept in RocksDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickflow.model import SILVER_COLUMNS, SURVIVOR_TIEBREAK
from clickflow.operators.cleaning import parse_event_time, require_keys, with_event_date, with_revenue
from clickflow.session import durable_state

BATCH_COLUMN = "batch_id"

# Which copy of an event is emitted: earliest ingested, then the usual survivor order.
PICK_ORDER = ("ingestion_timestamp", "event_timestamp") + tuple(
    c for c in SURVIVOR_TIEBREAK if c != "ingestion_timestamp"
)


def _pick_struct() -> F.Column:
    """A struct whose natural order is PICK_ORDER with NULLs last, carrying the whole row."""
    fields = []
    for c in PICK_ORDER:
        fields += [F.col(c).isNull().alias(f"{c}__null"), F.col(c)]
    fields += [F.col(c) for c in SILVER_COLUMNS if c not in PICK_ORDER and c != "event_id"]
    return F.struct(*fields)


def first_copies(raw_stream: DataFrame) -> DataFrame:
    """Per event id: the preferred copy so far and the first and latest batch times."""
    enriched = with_revenue(with_event_date(parse_event_time(require_keys(raw_stream))))
    # The micro-batch's own time, one value per batch.
    tagged = enriched.withColumn("_batch_time", F.current_timestamp())
    return tagged.groupBy("event_id").agg(
        F.min(_pick_struct()).alias("_pick"),
        F.min("_batch_time").alias("_first_seen"),
        F.max("_batch_time").alias("_last_seen"),
    )


def new_events(updates: DataFrame) -> DataFrame:
    """From one micro-batch of updated ids, the silver rows of ids first seen in it."""
    fresh = updates.filter(F.col("_first_seen") == F.col("_last_seen"))
    return fresh.select(*[F.col("event_id") if c == "event_id" else F.col(f"_pick.{c}").alias(c)
                          for c in SILVER_COLUMNS])


def stream_clean_events(raw_stream: DataFrame, sink: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Start cleaning a raw stream into the append-only clean table at ``sink``."""

    def emit(updates: DataFrame, batch_id: int) -> None:
        (
            new_events(updates)
            .withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH_COLUMN)
            .parquet(sink)
        )

    writer = first_copies(raw_stream).writeStream.outputMode("update").foreachBatch(emit).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    with durable_state(raw_stream.sparkSession):
        return writer.start()
