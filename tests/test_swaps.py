"""Overwrites that fail half-way lose nothing: the next job on the table finishes them."""

from __future__ import annotations

import glob
import os
import shutil

import pytest

from clickflow.operators import metrics
from clickflow.plans import jobs, warehouse
from clickflow.sources import swaps, tables
from tests.conftest import assert_same_rows, data_dir


def broken(write, table, lost):
    """``write``, but the first overwrite of ``table`` fails once what ``lost`` names for its rows is gone."""
    failures = []

    def run(df, path, *args, **kwargs):
        if path == table and not failures:
            failures.append(path)
            for old in lost(df):
                for found in glob.glob(f"{table}/{old}"):
                    shutil.rmtree(found) if os.path.isdir(found) else os.remove(found)
            raise OSError("the file system went away")
        return write(df, path, *args, **kwargs)

    return run


@pytest.fixture
def lake(spark, scratch):
    """A copy of the clean table with its daily KPIs, and what a merge of the raw table should make of it."""
    root = data_dir("sf0.001")
    silver, kpis = f"{scratch}/silver", f"{scratch}/kpis"
    tables.write_partitioned(warehouse.table(spark, root, "silver_events"), silver)
    tables.write_table(metrics.daily_kpis(tables.read_partitioned(spark, silver)), kpis)
    return silver, kpis, warehouse.table(spark, root, "bronze_events"), warehouse.merge_into_silver(spark, root).collect()


def test_a_failed_swap_of_days_is_finished_by_the_next_merge(spark, lake, monkeypatch):
    silver, kpis, batch, expected = lake

    def some_days(rows):
        return [f"event_date={r.event_date}" for r in rows.select("event_date").distinct().orderBy("event_date").tail(3)]

    monkeypatch.setattr(tables, "write_partitioned", broken(tables.write_partitioned, silver, some_days))
    with pytest.raises(OSError):
        jobs.merge_into_silver(spark, silver, batch)
    assert tables.read_partitioned(spark, silver).count() < len(expected) and len(swaps.unfinished(spark, silver)) == 1
    # The next merge brings nothing new, and still names the days that changed.
    merged = jobs.merge_into_silver(spark, silver, batch.limit(0))
    stored = tables.read_partitioned(spark, silver)
    assert_same_rows(stored.select(*expected[0].__fields__).collect(), expected)
    assert not swaps.unfinished(spark, silver)
    jobs.refresh_daily_kpis(spark, kpis, silver, merged["days"])
    assert_same_rows(tables.read_table(spark, kpis).collect(), metrics.daily_kpis(stored).collect())


def test_a_failed_overwrite_of_the_kpis_is_finished_by_the_next_refresh(spark, lake, monkeypatch):
    silver, kpis, batch, _ = lake
    days = jobs.merge_into_silver(spark, silver, batch)["days"]
    monkeypatch.setattr(tables, "write_table", broken(tables.write_table, kpis, lambda rows: ["*"]))
    with pytest.raises(OSError):
        jobs.refresh_daily_kpis(spark, kpis, silver, days)
    jobs.refresh_daily_kpis(spark, kpis, silver, days.limit(0))
    expected = metrics.daily_kpis(tables.read_partitioned(spark, silver))
    assert_same_rows(tables.read_table(spark, kpis).collect(), expected.collect())


def test_rows_not_written_whole_are_not_put_in_place(spark, scratch):
    with pytest.raises(ValueError), swaps.replacing(spark, f"{scratch}/t", lambda folder: None) as folder:
        tables.write_table(spark.range(3), f"{folder}/rows")
        raise ValueError("the second table failed")
    assert not os.path.exists(folder) and not swaps.unfinished(spark, f"{scratch}/t")
