"""Queries over a warehouse folder that holds one Parquet table per name.

``root`` holds ``bronze_events``, ``stream_bronze_events``, ``silver_events``
and ``funnel_stages`` as ``<root>/<name>.parquet``. Each function takes
``(spark, root)`` and returns the DataFrame of one report; those that must
write (rebuilds, merges, exports) write under the session's shared
checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from clickflow.functions.ordering import survivor_order_sql
from clickflow.model import SILVER_COLUMNS, SURVIVOR_TIEBREAK
from clickflow.operators import (attribution, audience, cleaning, drift, funnel, journeys, metrics, overlap, quality, ranking,
                                 related, repair, reports, segments)
from clickflow.operators.cleaning import CLEAN_EVENTS_SQL, clean_events_sql, enriched_valid_sql, keep_first_sql
from clickflow.operators.metrics import daily_kpis_sql
from clickflow.plans import jobs
from clickflow.plans.layout import Layout
from clickflow.session import work_dir
from clickflow.sources import by_user, tables
from clickflow.streaming import aggregates, carts, clean, ingest


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The stored table ``name`` under ``root``."""
    return tables.read_table(spark, f"{root.rstrip('/')}/{name}.parquet")


def _bronze(spark, root):
    return table(spark, root, "bronze_events")


def _stream_bronze(spark, root):
    return table(spark, root, "stream_bronze_events")


def _silver(spark, root):
    return table(spark, root, "silver_events")


def _stages(spark, root):
    return table(spark, root, "funnel_stages")


# Cleaning, one step at a time, over the raw table.

def require_keys(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.require_keys(_bronze(spark, root))


def parse_event_time(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.parse_event_time(_bronze(spark, root)).select("event_id", "event_time", "event_timestamp")


def with_event_date(spark: SparkSession, root: str) -> DataFrame:
    parsed = cleaning.parse_event_time(_bronze(spark, root))
    return cleaning.with_event_date(parsed).select("event_id", "event_time", "event_date")


def with_revenue(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.with_revenue(_bronze(spark, root)).select("event_id", "event_type", "price", "quantity", "revenue")


def deduplicate_events(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.deduplicate_events(_bronze(spark, root))


def clean_events(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_events(_bronze(spark, root))


def bronze_daily_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Daily KPIs straight from raw events in one job: clean on the way, aggregate."""
    return metrics.daily_kpis(cleaning.clean_events(_bronze(spark, root)))


# Data quality over the raw tables.

def dropped_row_summary(spark: SparkSession, root: str) -> DataFrame:
    return quality.dropped_row_summary(_bronze(spark, root))


def unparsable_event_times(spark: SparkSession, root: str) -> DataFrame:
    return quality.unparsable_event_times(_bronze(spark, root))


def duplicate_event_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_event_report(_bronze(spark, root))


def file_manifest(spark: SparkSession, root: str) -> DataFrame:
    return quality.file_manifest(_bronze(spark, root))


def ingestion_lag_by_day(spark: SparkSession, root: str) -> DataFrame:
    return quality.ingestion_lag_by_day(_bronze(spark, root))


def ingestion_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return quality.ingestion_lag_quantiles(_bronze(spark, root))


def bronze_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return quality.bronze_reconciliation(_bronze(spark, root), _stream_bronze(spark, root))


def union_bronze(spark: SparkSession, root: str) -> DataFrame:
    return tables.union_tables(_bronze(spark, root), _stream_bronze(spark, root))


def quarantine_corrupt_rows(spark: SparkSession, root: str) -> DataFrame:
    """Write the corrupt raw rows to a quarantine table, then summarise that table."""
    path = Layout(work_dir(spark, "quarantine")).quarantine
    tables.write_table(quality.corrupt_rows(_bronze(spark, root)), path)
    return quality.quarantine_summary(tables.read_table(spark, path))


# Reports over the clean table.

def daily_kpis(spark: SparkSession, root: str) -> DataFrame:
    return metrics.daily_kpis(_silver(spark, root))


def daily_kpis_approx(spark: SparkSession, root: str) -> DataFrame:
    return metrics.daily_kpis_approx(_silver(spark, root))


def preview_daily_kpis(spark: SparkSession, root: str) -> DataFrame:
    return reports.preview_daily_kpis(_silver(spark, root))


def funnel_metrics(spark: SparkSession, root: str) -> DataFrame:
    return metrics.funnel_metrics(_silver(spark, root))


def product_metrics(spark: SparkSession, root: str) -> DataFrame:
    return metrics.product_metrics(_silver(spark, root))


def kpi_cards(spark: SparkSession, root: str) -> DataFrame:
    return metrics.kpi_cards(metrics.daily_kpis(_silver(spark, root)))


def category_revenue(spark: SparkSession, root: str) -> DataFrame:
    return metrics.category_revenue(_silver(spark, root))


def audience_totals(spark: SparkSession, root: str) -> DataFrame:
    return metrics.audience_totals(_silver(spark, root))


def audience_totals_approx(spark: SparkSession, root: str) -> DataFrame:
    return metrics.audience_totals_approx(_silver(spark, root))


def top_products(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_products(_silver(spark, root))


def top_products_per_category(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_products_per_category(_silver(spark, root))


def session_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.session_summary(_silver(spark, root), _stages(spark, root))


def user_activity(spark: SparkSession, root: str) -> DataFrame:
    return reports.user_activity(_silver(spark, root))


def product_category_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return reports.product_category_conflicts(_silver(spark, root))


def cart_abandonment(spark: SparkSession, root: str) -> DataFrame:
    return reports.cart_abandonment(_silver(spark, root))


def repeat_purchase_rate(spark: SparkSession, root: str) -> DataFrame:
    return reports.repeat_purchase_rate(_silver(spark, root))


def session_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return reports.session_duration_quantiles(_silver(spark, root))


def hourly_traffic(spark: SparkSession, root: str) -> DataFrame:
    return reports.hourly_traffic(_silver(spark, root))


def shuffle_events(spark: SparkSession, root: str) -> DataFrame:
    return ranking.shuffle_events(_silver(spark, root))


def country_revenue(spark: SparkSession, root: str) -> DataFrame:
    return audience.country_revenue(_silver(spark, root), table(spark, root, "country_aliases"))


def new_and_returning_users(spark: SparkSession, root: str) -> DataFrame:
    return audience.new_and_returning_users(_silver(spark, root))


def weekly_retention(spark: SparkSession, root: str) -> DataFrame:
    return audience.weekly_retention(_silver(spark, root))


def infer_visits(spark: SparkSession, root: str) -> DataFrame:
    return audience.infer_visits(_silver(spark, root))


def stage_transition_times(spark: SparkSession, root: str) -> DataFrame:
    return audience.stage_transition_times(_silver(spark, root), _stages(spark, root))


def audience_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Store a summary of each day's users, and compare all weeks from the summaries."""
    path = f"{work_dir(spark, 'overlap')}/daily_users"
    overlap.store_daily_users(_silver(spark, root), path)
    return overlap.weekly_overlap(tables.read_partitioned(spark, path))


def related_products(spark: SparkSession, root: str) -> DataFrame:
    return related.related_products(_silver(spark, root))


def customer_segments(spark: SparkSession, root: str) -> DataFrame:
    return segments.customer_segments(_silver(spark, root))


def landing_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    return drift.schema_drift(table(spark, root, "event_landing"))


def frequent_journeys(spark: SparkSession, root: str) -> DataFrame:
    return journeys.frequent_journeys(_silver(spark, root))


def purchase_attribution(spark: SparkSession, root: str) -> DataFrame:
    return attribution.purchase_attribution(_silver(spark, root))


def with_stage_index(spark: SparkSession, root: str) -> DataFrame:
    return funnel.with_stage_index(_silver(spark, root), _stages(spark, root))


def funnel_by_stage(spark: SparkSession, root: str) -> DataFrame:
    return funnel.funnel_by_stage(_silver(spark, root), _stages(spark, root))


def funnel_dropoff(spark: SparkSession, root: str) -> DataFrame:
    return funnel.funnel_dropoff(_silver(spark, root), _stages(spark, root))


def session_funnel(spark: SparkSession, root: str) -> DataFrame:
    return funnel.session_funnel(_silver(spark, root), _stages(spark, root))


def category_session_funnel(spark: SparkSession, root: str) -> DataFrame:
    return funnel.category_session_funnel(_silver(spark, root), _stages(spark, root))


def daily_funnel(spark: SparkSession, root: str) -> DataFrame:
    return funnel.daily_funnel(_silver(spark, root), _stages(spark, root))


# Jobs that write, run under a fresh folder of the shared checkpoint root.

def build_silver(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild silver from the raw table and return the written table, read back."""
    layout = Layout(work_dir(spark, "silver"))
    jobs.build_silver(spark, f"{root.rstrip('/')}/bronze_events.parquet", layout.silver)
    return tables.read_partitioned(spark, layout.silver).select(*SILVER_COLUMNS)


def build_silver_combined(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild silver from batch and streaming raw tables together."""
    layout = Layout(work_dir(spark, "silver"))
    base = root.rstrip("/")
    jobs.build_silver(spark, [f"{base}/bronze_events.parquet", f"{base}/stream_bronze_events.parquet"],
                      layout.silver)
    return tables.read_partitioned(spark, layout.silver).select(*SILVER_COLUMNS)


def silver_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild silver and count the rows stored in each day folder."""
    layout = Layout(work_dir(spark, "silver"))
    jobs.build_silver(spark, f"{root.rstrip('/')}/bronze_events.parquet", layout.silver)
    return jobs.partition_counts(spark, layout.silver)


def layer_row_counts(spark: SparkSession, root: str) -> DataFrame:
    layout = Layout(work_dir(spark, "layers"))
    written = jobs.layer_row_counts(spark, _bronze(spark, root), layout.silver)
    return spark.createDataFrame([(w.name, w.rows) for w in written], "layer STRING, row_count BIGINT")


def build_gold(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the three gold tables from the clean table; one row per table written."""
    layout = Layout(work_dir(spark, "gold"))
    written = jobs.build_gold(spark, _silver(spark, root), layout.gold)
    return spark.createDataFrame([(w.name, w.rows) for w in written], "gold_table STRING, row_count BIGINT")


def validate_layers(spark: SparkSession, root: str) -> DataFrame:
    layout = Layout(work_dir(spark, "validate"))
    return jobs.validate_layers(spark, _bronze(spark, root), layout, _stages(spark, root))


def load_table_or_empty(spark: SparkSession, root: str) -> DataFrame:
    """Load a written copy of silver and a path with no data yet; the second gives no rows."""
    base = work_dir(spark, "display")
    silver = _silver(spark, root)
    tables.write_table(silver, f"{base}/present")
    present = tables.read_table_or_empty(spark, f"{base}/present", silver.schema)
    absent = tables.read_table_or_empty(spark, f"{base}/absent", silver.schema)
    return present.unionByName(absent)


def export_json_shards(spark: SparkSession, root: str) -> DataFrame:
    """Export silver as shuffled JSON Lines shards and read them back."""
    silver = _silver(spark, root)
    path = f"{work_dir(spark, 'export')}/json"
    tables.export_json_shards(silver, path)
    return tables.read_json_export(spark, path, silver.schema)


def merge_into_silver(spark: SparkSession, root: str) -> DataFrame:
    """Copy silver, upsert the raw table into the copy, return the merged table."""
    base = work_dir(spark, "merge")
    silver_path = f"{base}/silver"
    tables.write_partitioned(_silver(spark, root), silver_path)
    jobs.merge_into_silver(spark, silver_path, _bronze(spark, root))
    return tables.read_partitioned(spark, silver_path).select(*SILVER_COLUMNS)


def refresh_daily_kpis_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Daily KPIs of silver, then an upsert of the raw table, then a refresh of touched days."""
    base = work_dir(spark, "refresh")
    silver_path, kpis_path = f"{base}/silver", f"{base}/daily_kpis"
    tables.write_partitioned(_silver(spark, root), silver_path)
    tables.write_table(metrics.daily_kpis(tables.read_partitioned(spark, silver_path)), kpis_path)
    merged = jobs.merge_into_silver(spark, silver_path, _bronze(spark, root))
    jobs.refresh_daily_kpis(spark, kpis_path, silver_path, merged["days"])
    return tables.read_table(spark, kpis_path)


def repair_mistyped_rows(spark: SparkSession, root: str) -> DataFrame:
    """Write the raw table with prices and quantities sent as text mended, and return it."""
    path = Layout(work_dir(spark, "repair")).bronze
    tables.write_table(repair.repair_mistyped_rows(_bronze(spark, root)), path)
    return tables.read_table(spark, path)


def erase_users(spark: SparkSession, root: str, users: Sequence[str] = ("user_1",)) -> DataFrame:
    """Write every layer without the rows about ``users``; one row per layer with what it lost and kept."""
    target = Layout(work_dir(spark, "erase"))
    return jobs.erase_users(spark, _bronze(spark, root), _stream_bronze(spark, root), _silver(spark, root), users, target)


def user_history(spark: SparkSession, root: str, users: Sequence[str] = ("user_1",)) -> DataFrame:
    """Store the clean table for look-up by user, and look ``users`` up in it."""
    path = f"{work_dir(spark, 'history')}/by_user"
    by_user.store_by_user(_silver(spark, root), path)
    return by_user.user_history(spark, path, users)


# SQL stating the expected result (DuckDB, over the tables registered under their names) for
# the reports that combine several steps.

BRONZE_DAILY_KPIS_SQL = daily_kpis_sql(f"({CLEAN_EVENTS_SQL})")

KPI_CARDS_OVER_SILVER_SQL = metrics.KPI_CARDS_SQL

BUILD_SILVER_SQL = CLEAN_EVENTS_SQL

BUILD_SILVER_COMBINED_SQL = clean_events_sql(
    "(SELECT * FROM bronze_events UNION ALL BY NAME SELECT * FROM stream_bronze_events)"
)

SILVER_PARTITIONS_SQL = f"SELECT event_date, count(*) AS row_count FROM ({CLEAN_EVENTS_SQL}) GROUP BY event_date"

LAYER_ROW_COUNTS_SQL = f"""
SELECT 'bronze' AS layer, count(*) AS row_count FROM bronze_events
UNION ALL SELECT 'silver', count(*) FROM ({CLEAN_EVENTS_SQL})
"""

BUILD_GOLD_SQL = """
SELECT 'daily_kpis' AS gold_table, count(*) AS row_count FROM (SELECT DISTINCT event_date FROM silver_events)
UNION ALL SELECT 'funnel_metrics', count(*) FROM (SELECT DISTINCT event_type FROM silver_events)
UNION ALL SELECT 'product_metrics', count(*) FROM (SELECT DISTINCT product_id, category FROM silver_events)
"""

VALIDATE_LAYERS_SQL = f"""
WITH clean AS ({CLEAN_EVENTS_SQL}),
stage_counts AS (
  SELECT f.stage_index, count(c.event_id) AS n
  FROM funnel_stages f LEFT JOIN clean c ON c.event_type = f.event_type GROUP BY f.stage_index
)
SELECT 'bronze_has_rows' AS check_name, (SELECT count(*) FROM bronze_events) > 0 AS passed
UNION ALL SELECT 'silver_partitions_match_dates', true
UNION ALL SELECT 'gold_tables_present', (SELECT count(*) FROM clean) > 0
UNION ALL SELECT 'funnel_strictly_decreasing',
  (SELECT coalesce(bool_and(c.n < p.n), true) FROM stage_counts c JOIN stage_counts p ON p.stage_index = c.stage_index - 1)
"""

LOAD_TABLE_OR_EMPTY_SQL = "SELECT * FROM silver_events"

EXPORT_JSON_SHARDS_SQL = "SELECT * FROM silver_events"

MERGE_INTO_SILVER_SQL = keep_first_sql(
    f"(SELECT * FROM silver_events UNION ALL BY NAME ({enriched_valid_sql('bronze_events')}))"
)

REFRESH_DAILY_KPIS_INCREMENTAL_SQL = daily_kpis_sql(f"({MERGE_INTO_SILVER_SQL})")


# Streams over the stored tables: each reads a table as a stream, runs until
# the available input is processed, and returns what its sink holds.

def _stream_of(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A stored table as a stream; a table stored as one file is read through its folder."""
    path = f"{root.rstrip('/')}/{name}.parquet"
    schema = tables.read_table(spark, path).schema
    reader = spark.readStream.schema(schema)
    if os.path.isfile(path.split(":", 1)[-1] if path.startswith("file:") else path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(os.path.dirname(path))
    return reader.parquet(path)


def stream_clean_events(spark: SparkSession, root: str) -> DataFrame:
    """Clean the streaming raw table as a stream into an append-only clean table."""
    base = work_dir(spark, "stream-clean")
    raw = _stream_of(spark, root, "stream_bronze_events")
    ingest.drain(clean.stream_clean_events(raw, f"{base}/silver", f"{base}/_checkpoint"))
    return tables.read_table(spark, f"{base}/silver").select(*SILVER_COLUMNS)


def stream_daily_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Daily KPIs kept current from a stream of the clean table."""
    base = work_dir(spark, "stream-kpis")
    rollup = aggregates.daily_rollup(_stream_of(spark, root, "silver_events"))
    aggregates.maintain(rollup, f"{base}/changelog", f"{base}/_checkpoint", aggregates.DAILY_ROLLUP_KEYS)
    latest = aggregates.latest_rollup(spark, f"{base}/changelog", aggregates.DAILY_ROLLUP_KEYS)
    return aggregates.daily_kpis_from_rollup(latest)


def stream_funnel_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per-type event counts and distinct users kept current from a stream of the clean table."""
    base = work_dir(spark, "stream-funnel")
    rollup = aggregates.funnel_rollup(_stream_of(spark, root, "silver_events"))
    aggregates.maintain(rollup, f"{base}/changelog", f"{base}/_checkpoint", aggregates.FUNNEL_ROLLUP_KEYS)
    latest = aggregates.latest_rollup(spark, f"{base}/changelog", aggregates.FUNNEL_ROLLUP_KEYS)
    return aggregates.funnel_counts_from_rollup(latest)


def live_abandoned_carts(spark: SparkSession, root: str) -> DataFrame:
    """The abandoned carts after a stream of the clean table."""
    base = work_dir(spark, "carts")
    ingest.drain(carts.track_carts(_stream_of(spark, root, "silver_events"), f"{base}/carts", f"{base}/_checkpoint"))
    return carts.abandoned_carts(spark, f"{base}/carts")


STREAM_CLEAN_EVENTS_SQL = f"""
SELECT {', '.join(SILVER_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingestion_timestamp ASC NULLS LAST,
    {survivor_order_sql('event_timestamp', [c for c in SURVIVOR_TIEBREAK if c != 'ingestion_timestamp'])}) AS _rank
  FROM ({enriched_valid_sql('stream_bronze_events')})
) WHERE _rank = 1
"""

STREAM_DAILY_KPIS_SQL = metrics.DAILY_KPIS_SQL

STREAM_FUNNEL_COUNTS_SQL = """
SELECT event_type, count(*) AS event_count, count(DISTINCT user_id) AS unique_users
FROM silver_events GROUP BY event_type
"""
