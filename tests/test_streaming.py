"""Incremental ingestion and streaming upkeep: drain, resume, skip rewritten
files, emit each event once and keep KPIs equal to their batch versions."""

from __future__ import annotations

import os
import shutil
import time

import pytest
from clickflow.operators import cleaning, metrics
from clickflow.plans.layout import Layout
from clickflow.session import light_stream_logs
from clickflow.sources import tables
from clickflow.streaming import aggregates
from tests.conftest import assert_same_rows
from tests.fixtures import land_dirty_files


def test_light_logs_last_only_while_streams_run(spark, scratch):
    layout, key = Layout(scratch), "spark.sql.streaming.checkpointFileManagerClass"
    with light_stream_logs(spark, layout.stream_checkpoint):
        mine = spark.conf.get(key)
        with light_stream_logs(spark, layout.stream_checkpoint):
            pass
        assert spark.conf.get(key) == mine
    assert spark.conf.get(key, None) is None


def test_stream_kpis_equal_batch_kpis_across_restarts(spark, scratch):
    layout = Layout(scratch)
    land_dirty_files(layout.landing)
    from clickflow.plans import jobs

    jobs.build_bronze(spark, layout.landing, layout.bronze)
    jobs.build_silver(spark, layout.bronze, layout.silver)
    silver = tables.read_partitioned(spark, layout.silver)
    # Split the clean rows into two files so the stream sees two batches.
    parts = f"{scratch}/parts"
    silver.filter("event_date < '2024-03-02'").write.parquet(f"{parts}/one")
    schema = tables.read_table(spark, f"{parts}/one").schema

    def run():
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(parts)
        aggregates.maintain(aggregates.daily_rollup(stream), f"{scratch}/changelog", f"{scratch}/kpi_checkpoint",
                            aggregates.DAILY_ROLLUP_KEYS)
        latest = aggregates.latest_rollup(spark, f"{scratch}/changelog", aggregates.DAILY_ROLLUP_KEYS)
        return aggregates.daily_kpis_from_rollup(latest)

    run()
    silver.filter("event_date >= '2024-03-02' OR event_date IS NULL").write.parquet(f"{parts}/two")
    result = run()
    run()  # a rerun with nothing new changes nothing
    assert_same_rows(result.collect(), metrics.daily_kpis(silver).collect())


def test_funnel_counts_with_snapshots_over_many_batches_and_a_restart(spark, scratch):
    import json

    # Made-up events of five micro-batches; u1 returns in most of them.
    batches = [[("page_view", "u1"), ("page_view", "u2")], [("page_view", "u1")], [("purchase", "u1"), ("page_view", None)],
               [("page_view", "u3")], [("purchase", "u1"), ("search", "u2")]]
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    provider = "spark.sql.streaming.stateStore.providerClass"
    session.conf.set(provider, "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider")
    log, checkpoint = f"{scratch}/changelog", f"{scratch}/checkpoint"

    def land(numbers):
        for n in numbers:
            session.createDataFrame(batches[n], "event_type string, user_id string").coalesce(1).write.parquet(f"{scratch}/in/{n}")

    def run():
        stream = session.readStream.schema("event_type string, user_id string").option("maxFilesPerTrigger", 1).option(
            "recursiveFileLookup", "true").parquet(f"{scratch}/in")
        aggregates.maintain(aggregates.funnel_rollup(stream), log, checkpoint, aggregates.FUNNEL_ROLLUP_KEYS, snapshot_every=2)
        found = aggregates.funnel_counts_from_rollup(aggregates.latest_rollup(session, log, aggregates.FUNNEL_ROLLUP_KEYS))
        return {r.event_type: (r.event_count, r.unique_users) for r in found.collect()}

    land([0, 1])
    assert run() == {"page_view": (3, 2)}
    land([2, 3, 4])
    assert run() == {"page_view": (5, 3), "purchase": (2, 1), "search": (1, 1)}
    assert tables.folder_numbers(session, f"{log}_snapshots", "upto", finished=True) == [2, 4]
    # State is in RocksDB although the session says otherwise, and the session keeps its setting.
    settings = json.loads(open(f"{checkpoint}/offsets/0").read().splitlines()[1])["conf"]
    assert settings[provider].endswith("RocksDBStateStoreProvider")
    assert session.conf.get(provider).endswith("HDFSBackedStateStoreProvider")
