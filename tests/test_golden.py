"""Dirty landing files through bronze, silver and gold, against known answers."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from clickflow.model import BRONZE_COLUMNS, SILVER_COLUMNS
from clickflow.operators import metrics, reports
from clickflow.plans import jobs
from clickflow.plans.layout import Layout
from clickflow.sources import tables
from tests.fixtures import land_dirty_files


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory):
    layout = Layout(str(tmp_path_factory.mktemp("lake")))
    land_dirty_files(layout.landing)
    written = jobs.refresh_all_layers(spark, layout)
    return layout, {w.name: w.rows for w in written}


@pytest.fixture(scope="module")
def silver(spark, lake):
    layout, _ = lake
    return tables.read_partitioned(spark, layout.silver)


def rows(df, order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_layer_counts(lake):
    _, counts = lake
    assert counts == {"bronze": 19, "silver": 12, "daily_kpis": 4, "funnel_metrics": 6, "product_metrics": 6}


def test_bronze_keeps_every_record_with_lineage(spark, lake):
    layout, _ = lake
    bronze = tables.read_table(spark, layout.bronze)
    assert bronze.columns == list(BRONZE_COLUMNS)
    per_file = {os.path.basename(r["source_file"]): r["count"] for r in bronze.groupBy("source_file").count().collect()}
    assert per_file == {"a.json": 7, "b.json": 12}
    broken = bronze.filter(F.col("_corrupt_record") == "{broken").collect()
    assert len(broken) == 1 and broken[0]["event_id"] is None
    assert bronze.select("ingestion_timestamp").distinct().count() == 1


def test_silver_rows_and_partitions(spark, lake, silver):
    layout, _ = lake
    assert silver.count() == 12
    assert sorted(silver.columns) == sorted(SILVER_COLUMNS)
    folders = sorted(os.listdir(layout.silver))
    assert [f for f in folders if f.startswith("event_date=")] == [
        "event_date=2024-03-01", "event_date=2024-03-02", "event_date=2024-03-03",
        "event_date=__HIVE_DEFAULT_PARTITION__",
    ]
    e08 = silver.filter("event_id = 'e08'").first()
    assert e08["user_id"] == "u3"  # the invalid earlier copy never wins
    e07 = silver.filter("event_id = 'e07'").first()
    assert e07["product_id"] == "p1" and e07["event_date"] == dt.date(2024, 3, 1)
    e05 = silver.filter("event_id = 'e05'").first()
    assert e05["event_timestamp"] == dt.datetime(2024, 3, 2, 0, 1, 0, 250000)
    assert silver.filter("event_id = 'e09'").first()["revenue"] is None
    assert silver.filter("event_id = 'e10'").first()["event_date"] is None


def test_daily_kpis(silver):
    got = rows(metrics.daily_kpis(silver), [F.col("event_date").asc_nulls_last()])
    assert got == [
        (dt.date(2024, 3, 1), 5, 2, 2, 0.0),
        (dt.date(2024, 3, 2), 5, 3, 3, 59.97),
        (dt.date(2024, 3, 3), 1, 1, 1, None),
        (None, 1, 1, 1, 0.0),
    ]


def test_funnel_metrics_by_volume(silver):
    got = rows(metrics.funnel_metrics(silver), ["position"])
    assert [r[:3] for r in got] == [
        ("page_view", 4, 4), ("purchase", 3, 3), ("product_view", 2, 2),
        ("add_to_cart", 1, 1), ("checkout", 1, 1), ("search", 1, 1),
    ]
    assert [r[3] for r in got] == [1, 2, 3, 4, 5, 6]


def test_product_ranking(silver):
    got = rows(metrics.product_metrics(silver), ["position"])
    assert [r[:4] for r in got] == [
        ("p1", "c1", 5, 59.97), ("p1", "c2", 2, 0.0), ("p2", "c1", 2, 0.0),
        ("p3", "c2", 1, 0.0), (None, None, 1, 0.0), ("p4", "c3", 1, None),
    ]
    top = rows(reports.top_products(silver, n=3), ["position"])
    assert [(r[0], r[1], r[4]) for r in top] == [("p1", "c1", 1), ("p1", "c2", 2), ("p2", "c1", 3)]


def test_kpi_cards_count_user_days(silver):
    assert rows(metrics.kpi_cards(metrics.daily_kpis(silver)), ["total_events"]) == [(12, 7, 7, 59.97)]


def test_kpi_cards_of_nothing_is_no_row(spark, silver):
    assert metrics.kpi_cards(metrics.daily_kpis(silver.limit(0))).count() == 0


def test_category_revenue(silver):
    got = rows(metrics.category_revenue(silver), ["position"])
    assert [r[:3] for r in got] == [("c1", 7, 59.97), ("c2", 3, 0.0), (None, 1, 0.0), ("c3", 1, None)]


def test_audience_totals_are_true_distinct_counts(silver):
    assert rows(metrics.audience_totals(silver), ["users"]) == [(5, 6)]


def test_gold_rerun_writes_the_same_tables(spark, lake):
    layout, _ = lake
    before = {name: sorted(map(tuple, tables.read_table(spark, layout.gold(name)).collect()), key=repr)
              for name in jobs.GOLD_TABLES}
    jobs.build_gold(spark, layout.silver, layout.gold)
    after = {name: sorted(map(tuple, tables.read_table(spark, layout.gold(name)).collect()), key=repr)
             for name in jobs.GOLD_TABLES}
    assert before == after
