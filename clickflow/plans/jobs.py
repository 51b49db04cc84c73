"""Batch jobs: landing -> bronze -> silver -> gold, and incremental upkeep.

Each job reads the table the previous one wrote, so every stage starts from
a durable copy (a lost executor never forces a rerun of earlier stages) and
reports the rows it wrote, counted while writing.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql.types import StructType
from pyspark.sql import functions as F

from clickflow.functions.ordering import survivor_order
from clickflow.functions.stages import load_stages
from clickflow.functions.timeparse import utc_day
from clickflow.model import RAW_SCHEMA, SILVER_COLUMNS, SURVIVOR_TIEBREAK
from clickflow.operators import cleaning, erasure, metrics, reports
from clickflow.plans.layout import Layout
from clickflow.session import scratch_folder
from clickflow.sources import json_events, lineage, swaps, tables

GOLD_TABLES = ("daily_kpis", "funnel_metrics", "product_metrics")


@dataclass(frozen=True)
class Written:
    """A table a job wrote and the rows it holds."""

    name: str
    path: str
    rows: int


def build_bronze(spark: SparkSession, landing: str, bronze: str, schema=RAW_SCHEMA, glob: str | None = None) -> Written:
    """Replace bronze with every record of the landing folder, plus lineage.

    No row is dropped: malformed lines keep their text in ``_corrupt_record``.
    ``schema=None`` infers the schema and keeps unknown fields as columns.
    """
    raw = json_events.read_json_events(spark, landing, schema=schema, glob=glob)
    rows = tables.write_table(lineage.with_lineage(raw), bronze)
    return Written("bronze", bronze, rows)


def build_silver(spark: SparkSession, bronze_paths, silver: str) -> Written:
    """Replace silver with the clean events of one or more raw tables.

    Several raw tables (batch and streaming bronze) are stacked by column
    name first, so events both paths saw come out once.
    """
    paths = [bronze_paths] if isinstance(bronze_paths, str) else list(bronze_paths)
    raw = tables.union_tables(*[tables.read_table(spark, p) for p in paths])
    rows = tables.write_partitioned(cleaning.clean_events(raw), silver)
    return Written("silver", silver, rows)


def build_gold(spark: SparkSession, silver, gold_path) -> list[Written]:
    """Replace the three reporting tables computed from the silver table.

    ``silver`` is the silver table's path or a DataFrame of it; ``gold_path(name)``
    gives each table's path. Funnel metrics are written in volume order and
    product metrics in revenue order.
    """
    clean = tables.read_partitioned(spark, silver) if isinstance(silver, str) else silver
    outputs = {
        "daily_kpis": metrics.daily_kpis(clean),
        "funnel_metrics": reports.funnel_by_volume(metrics.funnel_metrics(clean, ordered=False)),
        "product_metrics": reports.products_by_revenue(metrics.product_metrics(clean, ordered=False)),
    }
    return [Written(name, gold_path(name), tables.write_table(df, gold_path(name))) for name, df in outputs.items()]


def refresh_all_layers(spark: SparkSession, layout: Layout) -> list[Written]:
    """Landing files -> bronze -> silver -> gold, each stage reading what the last wrote."""
    bronze = build_bronze(spark, layout.landing, layout.bronze)
    silver = build_silver(spark, layout.bronze, layout.silver)
    return [bronze, silver, *build_gold(spark, layout.silver, layout.gold)]


def layer_row_counts(spark: SparkSession, bronze: DataFrame, silver: str) -> list[Written]:
    """Rebuild silver from ``bronze`` and count both layers in the same run.

    The bronze rows are counted as they are read by the very job that writes
    silver, so both figures describe one consistent run.
    """
    read_obs = Observation("bronze_rows")
    observed = bronze.observe(read_obs, F.count(F.lit(1)).alias("rows"))
    rows = tables.write_partitioned(cleaning.clean_events(observed), silver)
    return [Written("bronze", "", int(read_obs.get["rows"])), Written("silver", silver, rows)]


def partition_counts(spark: SparkSession, silver: str) -> DataFrame:
    """Rows stored in each partition folder of a written silver table."""
    return tables.read_partitioned(spark, silver).groupBy("event_date").agg(F.count(F.lit(1)).alias("row_count"))


def merge_into_silver(spark: SparkSession, silver: str, batch: DataFrame) -> dict:
    """Upsert raw events into an existing silver table, rewriting only changed days.

    The batch is cleaned once, and its event ids are looked up in silver. Only rows of ids that are in both are
    compared: one window ranks the rows of each such id by the usual order, present rows first
    among equals. Days where a present row loses or a new row wins are rebuilt beside
    the table and swapped in with a dynamic partition overwrite, so all
    other day folders stay untouched. If the swap fails half-way, the rebuilt days stay, and the next merge
    (or :func:`finish_merges`) swaps them in first. Merging the same batch again changes nothing.
    Returns the affected days (a DataFrame of ``event_date``), those of a merge finished first
    included, and the rows written.
    """
    earlier = finish_merges(spark, silver)
    with scratch_folder(spark, "merge") as staging, swaps.replacing(spark, silver, partial(_put_days, spark, silver)) as swap:
        days, rows = _rebuild_days(spark, silver, batch, staging, swap)
    days = days.unionByName(earlier).distinct()
    return {"days": spark.createDataFrame(days.collect(), days.schema), "rows": rows}


def finish_merges(spark: SparkSession, silver: str) -> DataFrame:
    """Swap in the days that an interrupted merge has rebuilt; returns them (``event_date``)."""
    found = []
    for folder in swaps.finish(spark, silver, partial(_put_days, spark, silver)):
        found += tables.read_table(spark, f"{folder}/days").collect()
    return spark.createDataFrame(found, "event_date DATE")


def _rebuild_days(spark: SparkSession, silver: str, batch: DataFrame, staging: str, swap: str) -> tuple[DataFrame, int]:
    current = tables.read_partitioned(spark, silver).select(*SILVER_COLUMNS)
    batch_path = f"{staging}/batch"
    tables.write_table(cleaning.clean_events(batch).select(*SILVER_COLUMNS), batch_path)
    incoming = tables.read_table(spark, batch_path)
    # Ids alone tell which events are in both, so that whole rows of all others stay out of the joins.
    known_path = f"{staging}/known"
    tables.write_table(incoming.select("event_id").join(current.select("event_id"), "event_id", "left_semi"), known_path)
    known = tables.read_table(spark, known_path)
    present = current.join(known, "event_id", "left_semi").withColumn("_new", F.lit(False))
    copies = incoming.join(known, "event_id", "left_semi").withColumn("_new", F.lit(True))
    order = [*survivor_order("event_timestamp", SURVIVOR_TIEBREAK), F.col("_new")]
    ranked = present.unionByName(copies).withColumn(
        "_wins", F.row_number().over(Window.partitionBy("event_id").orderBy(*order)) == 1)
    ranked_path = f"{staging}/ranked"
    tables.write_table(ranked, ranked_path)
    staged = tables.read_table(spark, ranked_path)
    added = incoming.join(known, "event_id", "left_anti")

    # One value per day folder touched.
    changed = staged.filter(F.col("_wins") == F.col("_new"))
    touched = changed.select("event_date").unionByName(added.select("event_date")).distinct()
    days = spark.createDataFrame(touched.collect(), touched.schema)

    in_days = day_filter(days)
    kept = current.filter(in_days).join(known, "event_id", "left_anti")
    rebuilt = kept.unionByName(staged.filter("_wins").select(*SILVER_COLUMNS).filter(in_days)).unionByName(added)
    rows = tables.write_partitioned(rebuilt, f"{swap}/rows")
    tables.write_table(days, f"{swap}/days")
    return days, rows


def _put_days(spark: SparkSession, silver: str, swap: str) -> None:
    """Replace the days listed in ``swap`` by their rebuilt rows."""
    days, rows = tables.read_table(spark, f"{swap}/days"), f"{swap}/rows"
    # Where every touched day is left without rows, there are no folders to read columns from.
    if tables.read_table(spark, rows, StructType().add("event_id", "string")).isEmpty():
        _empty_days(spark, silver, days, None, tables.read_partitioned(spark, silver).schema)
        return
    rebuilt = tables.read_partitioned(spark, rows).select(*SILVER_COLUMNS)
    tables.write_partitioned(rebuilt, silver, dynamic=True, rebalance=False)
    _empty_days(spark, silver, days, rows, rebuilt.schema)


def day_filter(days: DataFrame):
    """A never-NULL predicate on ``event_date`` for the listed days (NULL day when listed).

    The days are collected, one value per day folder touched, so the predicate
    is a literal list that prunes partition folders before any file is opened.
    """
    values = [r["event_date"] for r in days.select("event_date").distinct().collect()]
    dates = [v for v in values if v is not None]
    condition = F.col("event_date").isin(dates) if dates else F.lit(False)
    if len(dates) < len(values):
        condition = condition | F.col("event_date").isNull()
    return F.coalesce(condition, F.lit(False))


# Hive's folder name for a NULL partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _empty_days(spark: SparkSession, silver: str, days: DataFrame, rebuilt: str | None, schema) -> None:
    """Overwrite with zero rows every touched day that the merge left without rows.

    A dynamic partition overwrite only replaces folders that receive rows, so
    a day whose only events moved to other days is overwritten explicitly.
    The list holds touched days only (at most a few per calendar day).
    """
    if rebuilt is None:
        left = days
    else:
        kept_days = tables.read_partitioned(spark, rebuilt).select("event_date").distinct()
        left = days.join(kept_days, days["event_date"].eqNullSafe(kept_days["event_date"]), "left_anti")
    payload = [f for f in schema.fields if f.name != "event_date"]
    empty = spark.createDataFrame([], StructType(payload))
    for row in left.collect():
        value = _NULL_PARTITION if row["event_date"] is None else row["event_date"].isoformat()
        empty.write.mode("overwrite").parquet(f"{silver.rstrip('/')}/event_date={value}")


def refresh_daily_kpis(spark: SparkSession, kpis: str, silver: str, days: DataFrame) -> int:
    """Recompute the daily KPI rows of ``days`` only; other days are kept as written.

    Only the silver partitions of those days are scanned (the day list prunes
    partitions). The small KPI table is written whole beside the old one first, so that a
    failed overwrite loses nothing: the next refresh finishes it.
    """

    def put(swap: str) -> None:
        tables.write_table(tables.read_table(spark, f"{swap}/rows"), kpis)

    swaps.finish(spark, kpis, put)
    old = tables.read_table(spark, kpis)
    in_days = day_filter(days)
    touched = tables.read_partitioned(spark, silver).filter(in_days)
    kept = old.filter(~in_days)
    fresh = kept.unionByName(metrics.daily_kpis(touched))
    with swaps.replacing(spark, kpis, put) as swap:
        return tables.write_table(fresh, f"{swap}/rows")


def erase_users(spark: SparkSession, bronze: DataFrame, stream_bronze: DataFrame, silver: DataFrame, users: Sequence[str],
                target: Layout) -> DataFrame:
    """Write all layers without the rows about ``users`` to ``target``, and count what each layer lost and kept.

    The reporting tables are rebuilt from the remaining clean events. The tables
    read stay untouched, so an interrupted run can be repeated; drop them once ``target`` has taken their place.
    """
    layers = {"bronze": bronze, "stream_bronze": stream_bronze, "silver": silver}
    with scratch_folder(spark, "erased-events") as staged:
        tables.write_table(erasure.events_of(layers.values(), users), staged)
        events = tables.read_table(spark, staged)
        left = {name: erasure.without_users(rows, users, events) for name, rows in layers.items()}
        kept = {
            "bronze": tables.write_table(left["bronze"], target.bronze),
            "stream_bronze": tables.write_table(left["stream_bronze"], target.stream_bronze),
            "silver": tables.write_partitioned(left["silver"], target.silver),
        }
    build_gold(spark, target.silver, target.gold)
    counts = [(name, rows.count() - kept[name], kept[name]) for name, rows in layers.items()]
    return spark.createDataFrame(counts, "layer STRING, removed_rows BIGINT, kept_rows BIGINT")


def validate_layers(spark: SparkSession, bronze: DataFrame, layout: Layout, stages=None) -> DataFrame:
    """Rebuild silver and gold from ``bronze`` and report each check of :func:`check_layers`."""
    tables.write_partitioned(cleaning.clean_events(bronze), layout.silver)
    build_gold(spark, layout.silver, layout.gold)
    return check_layers(spark, bronze, layout, stages)


def check_layers(spark: SparkSession, bronze: DataFrame, layout: Layout, stages=None) -> DataFrame:
    """Whether the layers as written hold what they should: (check_name, passed).

    Checks: bronze has rows; silver's partition folders equal the distinct
    days of the clean rows (NULL included); the three gold tables are
    there and have rows; stage counts fall strictly at each step. A failing
    check does not stop the others.
    """
    st = load_stages(stages)
    bronze_rows = bronze.limit(1).count()
    # Every stored row must sit in the folder of its own UTC day (NULL day in the
    # default folder); then the folders are exactly the days of the rows.
    stored = tables.read_partitioned(spark, layout.silver)
    mismatched = stored.filter(~F.col("event_date").eqNullSafe(utc_day("event_timestamp"))).limit(1).count()
    # Any schema will do to tell whether a table has rows.
    gold_ok = all(tables.read_table_or_empty(spark, layout.gold(name), StructType()).limit(1).count() for name in GOLD_TABLES)
    counts = {
        r["event_type"]: r["n"]
        for r in stored.filter(F.col("event_type").isin([n for _, n in st]))
        .groupBy("event_type").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    series = [counts.get(name, 0) for _, name in st]
    decreasing = all(b < a for a, b in zip(series, series[1:]))
    checks = [
        ("bronze_has_rows", bronze_rows > 0),
        ("silver_partitions_match_dates", mismatched == 0),
        ("gold_tables_present", gold_ok),
        ("funnel_strictly_decreasing", decreasing),
    ]
    return spark.createDataFrame(checks, "check_name STRING, passed BOOLEAN")
