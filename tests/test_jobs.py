"""Merges, incremental refreshes, exports, empty loads, approximate counts
and seeded shuffles."""

from __future__ import annotations

import glob
import math
import os

from pyspark.sql import functions as F
from clickflow.model import SILVER_COLUMNS
from clickflow.operators import cleaning, metrics, quality, ranking
from clickflow.plans import jobs, warehouse
from clickflow.sources import tables
from tests.conftest import assert_same_rows, data_dir


def test_incremental_kpis_equal_a_full_recompute(spark):
    root = data_dir("odd")
    refreshed = warehouse.refresh_daily_kpis_incremental(spark, root)
    merged = warehouse.merge_into_silver(spark, root)
    assert_same_rows(refreshed.collect(), metrics.daily_kpis(merged).collect())


def test_export_round_trip_is_exact(spark):
    root = data_dir("odd")
    back = warehouse.export_json_shards(spark, root)
    assert_same_rows(back.collect(), warehouse.table(spark, root, "silver_events").collect())


def test_export_files_are_bounded_and_shuffled(spark, scratch):
    silver = warehouse.table(spark, data_dir("sf0.01"), "silver_events")
    tables.export_json_shards(silver, f"{scratch}/a", max_rows=200, seed=42)
    tables.export_json_shards(silver, f"{scratch}/b", max_rows=200, seed=42)
    files = sorted(glob.glob(f"{scratch}/a/*.json"))
    sizes = [sum(1 for _ in open(f)) for f in files]
    assert max(sizes) <= 200 and sum(sizes) == silver.count()
    first_ids = [line.split('"event_id":"')[1].split('"')[0] for line in open(files[0]).readlines()[:20]]
    other = sorted(glob.glob(f"{scratch}/b/*.json"))[0]
    assert first_ids == [line.split('"event_id":"')[1].split('"')[0] for line in open(other).readlines()[:20]]
    assert set(os.path.basename(f) for f in files).isdisjoint(os.path.basename(f) for f in glob.glob(f"{scratch}/b/*"))


def test_missing_table_loads_empty_but_other_errors_raise(spark, scratch):
    schema = warehouse.table(spark, data_dir("sf0.001"), "silver_events").schema
    assert tables.read_table_or_empty(spark, f"{scratch}/absent", schema).count() == 0
    with open(f"{scratch}/bad.parquet", "w") as out:
        out.write("not parquet")
    try:
        tables.read_table_or_empty(spark, f"{scratch}/bad.parquet", schema).count()
    except Exception:
        pass
    else:
        raise AssertionError("an unreadable file must raise")


def test_shuffle_is_a_seeded_permutation(spark):
    silver = warehouse.table(spark, data_dir("sf0.01"), "silver_events")
    a = ranking.shuffle_events(silver, seed=42).select("event_id", "position")
    b = ranking.shuffle_events(silver.repartition(3), seed=42).select("event_id", "position")
    c = ranking.shuffle_events(silver, seed=7).select("event_id", "position")
    n = silver.count()
    positions = sorted(r["position"] for r in a.collect())
    assert positions == list(range(1, n + 1))
    assert_same_rows(a.collect(), b.collect())
    assert sorted(a.collect()) != sorted(c.collect())


def test_approximate_counts_stay_close(spark):
    silver = warehouse.table(spark, data_dir("sf0.1"), "silver_events")
    exact = {r["event_date"]: r for r in metrics.daily_kpis(silver).collect()}
    for row in metrics.daily_kpis_approx(silver).collect():
        truth = exact[row["event_date"]]
        for col in ("active_users", "sessions"):
            if truth[col] < 100:
                assert row[col] == truth[col]
            else:
                assert abs(row[col] - truth[col]) <= 0.15 * truth[col]
        assert row["total_events"] == truth["total_events"] and row["total_revenue"] == truth["total_revenue"]
    est = metrics.audience_totals_approx(silver).first()
    truth = metrics.audience_totals(silver).first()
    assert abs(est["users"] - truth["users"]) <= 0.06 * truth["users"]
    assert abs(est["sessions"] - truth["sessions"]) <= 0.06 * truth["sessions"]


def test_lag_quantiles_are_within_rank_tolerance(spark):
    bronze = warehouse.table(spark, data_dir("sf0.01"), "bronze_events")
    from clickflow.functions.timeparse import parse_iso_instant

    lags = sorted(
        r[0] for r in bronze.select(
            ((F.unix_micros("ingestion_timestamp") - F.unix_micros(parse_iso_instant("event_time"))) / 1e6).alias("lag")
        ).dropna().collect()
    )
    n = len(lags)
    for row in quality.ingestion_lag_quantiles(bronze).collect():
        target = math.ceil(row["q"] * n)
        ranks = [i + 1 for i, v in enumerate(lags) if v == row["lag_seconds"]]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_merge_empties_a_day_whose_only_event_moves(spark, scratch):
    from tests.fixtures import event_line

    silver_path = f"{scratch}/silver"
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    # Made-up events: e1 alone on 3 March, e2 on 1 March; the batch brings an
    # earlier copy of e1 dated 1 March, which wins and empties 3 March.
    with open(f"{landing}/a.json", "w") as out:
        out.write(event_line(("e1", "u1", "s1", "2024-03-03T10:00:00Z", "page_view", "p1", "c1", 1.0, 1)) + "\n")
        out.write(event_line(("e2", "u1", "s1", "2024-03-01T09:00:00Z", "page_view", "p1", "c1", 1.0, 1)) + "\n")
    jobs.build_bronze(spark, landing, f"{scratch}/bronze")
    jobs.build_silver(spark, f"{scratch}/bronze", silver_path)
    batch_dir = f"{scratch}/batch"
    os.makedirs(batch_dir)
    with open(f"{batch_dir}/b.json", "w") as out:
        out.write(event_line(("e1", "u1", "s1", "2024-03-01T08:00:00Z", "page_view", "p1", "c1", 1.0, 1)) + "\n")
    jobs.build_bronze(spark, batch_dir, f"{scratch}/batch_bronze")
    jobs.merge_into_silver(spark, silver_path, tables.read_table(spark, f"{scratch}/batch_bronze"))
    merged = tables.read_partitioned(spark, silver_path)
    assert sorted((r["event_id"], str(r["event_date"])) for r in merged.collect()) == [
        ("e1", "2024-03-01"), ("e2", "2024-03-01"),
    ]
    assert jobs.partition_counts(spark, silver_path).count() == 1


def test_day_filter_prunes_and_keeps_untouched_null_day(spark, scratch):
    import datetime as dt

    tables.write_partitioned(warehouse.table(spark, data_dir("sf0.01"), "silver_events"), f"{scratch}/s")
    stored = tables.read_partitioned(spark, f"{scratch}/s")
    days = spark.createDataFrame([(dt.date(2025, 12, 1),)], "event_date DATE")
    chosen = stored.filter(jobs.day_filter(days))
    assert {r["event_date"] for r in chosen.select("event_date").distinct().collect()} == {dt.date(2025, 12, 1)}
    others = stored.filter(~jobs.day_filter(days))
    assert others.filter("event_date IS NULL").count() == stored.filter("event_date IS NULL").count()
    with_null = spark.createDataFrame([(None,)], "event_date DATE")
    assert stored.filter(jobs.day_filter(with_null)).count() == stored.filter("event_date IS NULL").count()


def test_session_duration_quantiles_within_rank_tolerance(spark):
    from clickflow.operators import reports

    silver = warehouse.table(spark, data_dir("sf0.01"), "silver_events")
    spans = {}
    for r in silver.filter("event_timestamp IS NOT NULL").select("session_id", "event_timestamp").collect():
        lo, hi = spans.get(r[0], (r[1], r[1]))
        spans[r[0]] = (min(lo, r[1]), max(hi, r[1]))
    by_day = {}
    for lo, hi in spans.values():
        day = lo.date()  # the test session runs in UTC
        by_day.setdefault(day, []).append((hi - lo).total_seconds())
    for row in reports.session_duration_quantiles(silver).collect():
        values = sorted(by_day[row["event_date"]])
        n = len(values)
        assert row["sessions"] == n
        for q, col in ((0.5, "p50_seconds"), (0.9, "p90_seconds"), (0.99, "p99_seconds")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if abs(v - row[col]) < 1e-6]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_export_writes_microsecond_times(spark, scratch):
    import json
    import re

    silver = warehouse.table(spark, data_dir("sf0.001"), "silver_events")
    tables.export_json_shards(silver, f"{scratch}/out")
    record = json.loads(open(sorted(glob.glob(f"{scratch}/out/*.json"))[0]).readline())
    assert re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{6}(Z|[+-]\d{2}:\d{2})", record["ingestion_timestamp"])


def test_each_layer_check_can_fail(spark, scratch):
    from pyspark.sql import functions as F

    from clickflow.plans.layout import Layout

    layout = Layout(scratch)
    bronze = warehouse.table(spark, data_dir("sf0.001"), "bronze_events")
    passed = lambda report: {r["check_name"]: r["passed"] for r in report.collect()}
    assert all(passed(jobs.validate_layers(spark, bronze, layout)).values())
    silver = tables.read_partitioned(spark, layout.silver).filter("event_type = 'purchase'")
    # Every row in the folder of the day after its own, and a funnel of purchases only.
    tables.write_partitioned(silver.withColumn("event_date", F.date_add("event_date", 1)), f"{scratch}/moved")
    tables.write_partitioned(tables.read_partitioned(spark, f"{scratch}/moved"), layout.silver)
    tables.write_table(tables.read_table(spark, layout.gold("daily_kpis")).limit(0), f"{scratch}/none")
    tables.write_table(tables.read_table(spark, f"{scratch}/none"), layout.gold("daily_kpis"))
    assert not any(passed(jobs.check_layers(spark, bronze.limit(0), layout)).values())


def test_a_finished_merge_leaves_no_intermediate_tables(spark, scratch):
    from clickflow.session import shared_root

    root = data_dir("sf0.001")
    tables.write_partitioned(warehouse.table(spark, root, "silver_events"), f"{scratch}/silver")
    before = set(os.listdir(shared_root(spark).removeprefix("file:")))
    merged = jobs.merge_into_silver(spark, f"{scratch}/silver", warehouse.table(spark, root, "bronze_events"))
    assert merged["rows"] and merged["days"].count()
    assert set(os.listdir(shared_root(spark).removeprefix("file:"))) == before


def _recorded(monkeypatch, module, name):
    """The rows written by each call of a writer, by the start of the folder's name."""
    write, rows = getattr(module, name), {}

    def run(df, path, *args, **kwargs):
        found = write(df, path, *args, **kwargs)
        rows.setdefault(os.path.basename(path), []).append((found, kwargs))
        return found

    monkeypatch.setattr(module, name, run)
    return rows


def _made_up_events(spark, *rows):
    """Made-up raw events of one session: id, time and device."""
    schema = ", ".join(f"{c} {'double' if c == 'price' else 'int' if c == 'quantity' else 'string'}" for c in SILVER_COLUMNS[:11])
    events = [(i, "u", "s", time, "page_view", "p", "c", device, "x", 1.0, 1) for i, time, device in rows]
    return spark.createDataFrame(events, schema).withColumns(
        {"ingestion_timestamp": F.lit("2025-12-09").cast("timestamp"), "source_file": F.lit("f")})


def test_a_merge_compares_only_events_that_are_in_both_tables(spark, scratch, monkeypatch):
    old = _made_up_events(spark, ("a", "2025-12-01T10:00:00Z", "old"), ("b", "2025-12-02T10:00:00Z", "old"), ("c", "2025-12-03T10:00:00Z", "old"))
    batch = _made_up_events(spark, ("b", "2025-12-01T09:00:00Z", "new"), ("c", "2025-12-04T10:00:00Z", "new"),
                            *[(f"n{n}", "2025-12-05T10:00:00Z", "new") for n in range(5)])
    tables.write_partitioned(cleaning.clean_events(old), f"{scratch}/silver")
    written = _recorded(monkeypatch, tables, "write_table")
    merged = jobs.merge_into_silver(spark, f"{scratch}/silver", batch)
    assert [rows for rows, _ in written["ranked"]] == [4]
    assert sorted(str(r.event_date) for r in merged["days"].collect()) == ["2025-12-01", "2025-12-02", "2025-12-05"]
    stored = tables.read_partitioned(spark, f"{scratch}/silver").collect()
    assert {r.event_id: (r.device, r.event_date.day) for r in stored} == {
        "a": ("old", 1), "b": ("new", 1), "c": ("old", 3), **{f"n{n}": ("new", 5) for n in range(5)}}
    assert len(stored) == 8


def test_rebuilt_days_are_swapped_in_without_another_shuffle(spark, scratch, monkeypatch):
    batch = _made_up_events(spark, ("a", "2025-12-01T10:00:00Z", "x"), ("b", "2025-12-02T10:00:00Z", "x"))
    tables.write_partitioned(cleaning.clean_events(batch), f"{scratch}/stored")
    stored, plans = tables.read_partitioned(spark, f"{scratch}/stored"), []
    count = tables._counted
    monkeypatch.setattr(tables, "_counted", lambda df, name: (plans.append(df._jdf.queryExecution().toString()), count(df, name))[1])
    tables.write_partitioned(stored, f"{scratch}/spread")
    tables.write_partitioned(stored, f"{scratch}/moved", rebalance=False)
    assert ["Exchange" in plan for plan in plans] == [True, False]
    written = _recorded(monkeypatch, tables, "write_partitioned")
    jobs.merge_into_silver(spark, f"{scratch}/moved", _made_up_events(spark, ("d", "2025-12-02T11:00:00Z", "x")))
    assert [kwargs["rebalance"] for _, kwargs in written["moved"]] == [False]
    assert sorted(r.event_id for r in tables.read_partitioned(spark, f"{scratch}/moved").collect()) == ["a", "b", "d"]
