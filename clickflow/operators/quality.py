"""Data-quality reports over raw events: what cleaning drops and why, which
copies and texts are bad, how the two raw paths agree and how late rows land."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.functions.timeparse import iso_instant_sql, utc_day, utc_day_sql
from clickflow.model import CORRUPT_COLUMN, EVENT_FIELDS, REQUIRED_KEYS
from clickflow.operators.cleaning import parse_event_time

# Reasons a raw row does not reach the clean layer, in the order they are checked.
DROP_REASONS = tuple(f"missing_{key}" for key in REQUIRED_KEYS)


def dropped_row_summary(bronze: DataFrame) -> DataFrame:
    """Rows per fate: missing a required key (first missing wins), duplicate, or kept.

    ``kept`` is the number of distinct valid event ids and ``duplicate`` the
    remaining valid rows, so one aggregation with one distinct count suffices.
    """
    reason = F.lit(None).cast("string")
    for key in reversed(REQUIRED_KEYS):
        reason = F.when(F.col(key).isNull(), F.lit(f"missing_{key}")).otherwise(reason)
    tagged = bronze.select(reason.alias("_reason"), "event_id")
    per_reason = tagged.groupBy("_reason").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.countDistinct("event_id").alias("_ids"),
    )
    rows = F.when(
        F.col("_reason").isNotNull(),
        F.array(F.struct(F.col("_reason").alias("reason"), F.col("_rows").alias("row_count"))),
    ).otherwise(
        F.array(
            F.struct(F.lit("duplicate").alias("reason"), (F.col("_rows") - F.col("_ids")).alias("row_count")),
            F.struct(F.lit("kept").alias("reason"), F.col("_ids").alias("row_count")),
        )
    )
    return per_reason.select(F.inline(rows)).filter(F.col("row_count") > 0)


def unparsable_event_times(bronze: DataFrame) -> DataFrame:
    """Each distinct non-NULL event_time text that does not parse, with its row count."""
    parsed = parse_event_time(bronze.filter(F.col("event_time").isNotNull()), target="_instant")
    bad = parsed.filter(F.col("_instant").isNull())
    return bad.groupBy("event_time").agg(F.count(F.lit(1)).alias("row_count"))


def duplicate_event_report(bronze: DataFrame) -> DataFrame:
    """Each event id seen twice or more: copies, distinct versions, files, invalid copies.

    Most ids occur once; they are sorted out by id alone, and only the rows of
    repeated ids are compared.
    """
    fields = F.struct(*[F.col(c) for c in EVENT_FIELDS])
    invalid = F.col("user_id").isNull() | F.col("session_id").isNull() | F.col("event_type").isNull()
    repeated = bronze.filter(F.col("event_id").isNotNull()).groupBy("event_id").agg(F.count(F.lit(1)).alias("_n")).filter(
        F.col("_n") >= 2)
    return bronze.join(repeated, "event_id", "left_semi").groupBy("event_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.countDistinct(fields).alias("versions"),
        F.countDistinct("source_file").alias("files"),
        F.count_if(invalid).alias("invalid_copies"),
    )


def corrupt_rows(bronze: DataFrame) -> DataFrame:
    """The raw rows whose source line was malformed or held a wrongly typed value."""
    return bronze.filter(F.col(CORRUPT_COLUMN).isNotNull())


def quarantine_summary(quarantined: DataFrame) -> DataFrame:
    """Per (source_file, corrupt text): copies, and whether the line was not a JSON object."""
    no_keys = F.col("event_id").isNull() & F.col("user_id").isNull() & F.col("session_id").isNull() & F.col(
        "event_type"
    ).isNull()
    return quarantined.groupBy("source_file", F.col(CORRUPT_COLUMN).alias("corrupt_record")).agg(
        F.count(F.lit(1)).alias("copies"),
        F.bool_and(no_keys).alias("malformed"),
    )


def bronze_reconciliation(batch: DataFrame, stream: DataFrame) -> DataFrame:
    """Per event id of either raw table: copies on each path and whether they agree.

    ``same_fields`` compares the sets of distinct event-field tuples. The first
    aggregation collapses identical copies inside each task, so an id with
    many copies moves only its distinct versions.
    """
    fields = F.struct(*[F.col(c) for c in EVENT_FIELDS]).alias("_fields")

    def side(df: DataFrame, is_batch: int) -> DataFrame:
        return df.filter(F.col("event_id").isNotNull()).select(
            "event_id", fields, F.lit(is_batch).alias("_b"), F.lit(1 - is_batch).alias("_s")
        )

    per_version = (
        side(batch, 1).unionByName(side(stream, 0))
        .groupBy("event_id", "_fields")
        .agg(F.sum("_b").alias("_bc"), F.sum("_s").alias("_sc"))
    )
    per_id = per_version.groupBy("event_id").agg(
        F.sum("_bc").cast("bigint").alias("batch_copies"),
        F.sum("_sc").cast("bigint").alias("stream_copies"),
        F.count_if((F.col("_bc") > 0) != (F.col("_sc") > 0)).alias("_one_sided"),
    )
    in_both = (F.col("batch_copies") > 0) & (F.col("stream_copies") > 0)
    return per_id.select(
        "event_id",
        "batch_copies",
        "stream_copies",
        in_both.alias("in_both"),
        F.when(in_both, F.col("_one_sided") == 0).alias("same_fields"),
    )


def _lag_micros() -> F.Column:
    return F.unix_micros("ingestion_timestamp") - F.unix_micros("_instant")


def ingestion_lag_by_day(bronze: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per UTC event day: rows, rows ingested more than ``late_after_seconds`` late, max lag."""
    timed = parse_event_time(bronze.select("ingestion_timestamp", "event_time"), target="_instant").filter(
        F.col("_instant").isNotNull()
    )
    lag = _lag_micros()
    return timed.groupBy(utc_day("_instant").alias("event_date")).agg(
        F.count(F.lit(1)).alias("rows_seen"),
        F.count_if(lag > late_after_seconds * 1_000_000).alias("late_rows"),
        (F.max(lag) / F.lit(1_000_000.0)).alias("max_lag_seconds"),
    )


def ingestion_lag_quantiles(bronze: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate lag quantiles in seconds (one row per q), from a mergeable sketch.

    The rank error is at most n / ``accuracy``; each value is a lag from the data.
    """
    timed = parse_event_time(bronze.select("ingestion_timestamp", "event_time"), target="_instant").filter(
        F.col("_instant").isNotNull()
    )
    lag = (_lag_micros() / F.lit(1_000_000.0)).alias("_lag")
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    est = timed.select(lag).agg(F.percentile_approx("_lag", qs, accuracy).alias("_values"))
    return est.select(F.inline(F.arrays_zip(qs.alias("q"), F.col("_values").alias("lag_seconds")))).select(
        F.col("q").cast("double").alias("q"), F.col("lag_seconds").cast("double").alias("lag_seconds")
    )


def file_manifest(bronze: DataFrame) -> DataFrame:
    """Each source file that fed the raw table, with the rows it gave."""
    return bronze.groupBy("source_file").agg(F.count(F.lit(1)).alias("row_count"))


# SQL stating the expected result (DuckDB, over tables registered under their names).

_INSTANT_SQL = iso_instant_sql("event_time")
_FIELDS_SQL = ", ".join(EVENT_FIELDS)

DROPPED_ROW_SUMMARY_SQL = """
WITH tagged AS (
  SELECT CASE WHEN event_id IS NULL THEN 'missing_event_id' WHEN user_id IS NULL THEN 'missing_user_id'
              WHEN session_id IS NULL THEN 'missing_session_id' WHEN event_type IS NULL THEN 'missing_event_type'
         END AS reason, event_id
  FROM bronze_events
), counted AS (
  SELECT reason, count(*) AS row_count FROM tagged WHERE reason IS NOT NULL GROUP BY reason
  UNION ALL SELECT 'kept', count(DISTINCT event_id) FROM tagged WHERE reason IS NULL
  UNION ALL SELECT 'duplicate', count(*) - count(DISTINCT event_id) FROM tagged WHERE reason IS NULL
)
SELECT reason, row_count FROM counted WHERE row_count > 0
"""

UNPARSABLE_EVENT_TIMES_SQL = f"""
SELECT event_time, count(*) AS row_count FROM bronze_events
WHERE event_time IS NOT NULL AND {_INSTANT_SQL} IS NULL GROUP BY event_time
"""

DUPLICATE_EVENT_REPORT_SQL = f"""
SELECT event_id, count(*) AS copies, count(DISTINCT ({_FIELDS_SQL})) AS versions,
       count(DISTINCT source_file) AS files,
       count(*) FILTER (WHERE user_id IS NULL OR session_id IS NULL OR event_type IS NULL) AS invalid_copies
FROM bronze_events WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) >= 2
"""

QUARANTINE_SUMMARY_SQL = """
SELECT source_file, _corrupt_record AS corrupt_record, count(*) AS copies,
       bool_and(event_id IS NULL AND user_id IS NULL AND session_id IS NULL AND event_type IS NULL) AS malformed
FROM bronze_events WHERE _corrupt_record IS NOT NULL GROUP BY source_file, _corrupt_record
"""

BRONZE_RECONCILIATION_SQL = f"""
WITH b AS (SELECT event_id, ({_FIELDS_SQL}) AS f FROM bronze_events WHERE event_id IS NOT NULL),
     s AS (SELECT event_id, ({_FIELDS_SQL}) AS f FROM stream_bronze_events WHERE event_id IS NOT NULL),
     bc AS (SELECT event_id, count(*) AS n FROM b GROUP BY event_id),
     sc AS (SELECT event_id, count(*) AS n FROM s GROUP BY event_id),
     bv AS (SELECT DISTINCT event_id, f FROM b),
     sv AS (SELECT DISTINCT event_id, f FROM s),
     one_sided AS (
       SELECT event_id FROM (SELECT * FROM bv EXCEPT SELECT * FROM sv)
       UNION SELECT event_id FROM (SELECT * FROM sv EXCEPT SELECT * FROM bv)
     ),
     ids AS (SELECT event_id FROM bc UNION SELECT event_id FROM sc)
SELECT ids.event_id, coalesce(bc.n, 0) AS batch_copies, coalesce(sc.n, 0) AS stream_copies,
       coalesce(bc.n, 0) > 0 AND coalesce(sc.n, 0) > 0 AS in_both,
       CASE WHEN coalesce(bc.n, 0) > 0 AND coalesce(sc.n, 0) > 0
            THEN ids.event_id NOT IN (SELECT event_id FROM one_sided) END AS same_fields
FROM ids LEFT JOIN bc ON bc.event_id = ids.event_id LEFT JOIN sc ON sc.event_id = ids.event_id
"""

INGESTION_LAG_BY_DAY_SQL = f"""
SELECT {utc_day_sql('t')} AS event_date, count(*) AS rows_seen,
       count(*) FILTER (WHERE epoch_us(ingestion_timestamp) - epoch_us(t) > 3600000000) AS late_rows,
       max(epoch_us(ingestion_timestamp) - epoch_us(t)) / 1000000.0 AS max_lag_seconds
FROM (SELECT ingestion_timestamp, {_INSTANT_SQL} AS t FROM bronze_events) WHERE t IS NOT NULL
GROUP BY 1
"""

FILE_MANIFEST_SQL = "SELECT source_file, count(*) AS row_count FROM bronze_events GROUP BY source_file"

UNION_BRONZE_SQL = "SELECT * FROM bronze_events UNION ALL BY NAME SELECT * FROM stream_bronze_events"
