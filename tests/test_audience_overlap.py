"""Users that periods have in common, estimated from stored days, against exact counts."""

from __future__ import annotations

import glob
import os
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from clickflow.operators import overlap, related
from clickflow.plans import warehouse
from clickflow.sources import tables
from tests.conftest import assert_same_rows, data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_weeks_are_within_the_stated_error(spark, scale):
    weeks = defaultdict(set)
    events = warehouse.table(spark, data_dir(scale), "silver_events").select("event_date", "user_id").distinct().collect()
    for day, user in events:
        if day:
            weeks[day - timedelta(days=day.weekday())].add(user)
    found = {(r.week_a, r.week_b): r for r in warehouse.audience_overlap(spark, data_dir(scale)).collect()}
    assert set(found) == {(a, b) for a in weeks for b in weeks if a < b}
    for (a, b), row in found.items():
        either = len(weeks[a] | weeks[b])
        for value, exact, base in [(row.users_a, len(weeks[a]), len(weeks[a])), (row.users_b, len(weeks[b]), len(weeks[b])),
                                   (row.all_users, either, either), (row.common_users, len(weeks[a] & weeks[b]), either)]:
            assert 0 <= value and abs(value - exact) <= 0.06 * base


def test_many_users_and_days_that_come_later(spark, scratch):
    """Made-up days of 60,000 users each, of whom half come again the next day."""
    silver = spark.range(120_000).select(
        F.explode(F.array(F.floor(F.col("id") / 60_000), F.when(F.col("id") % 2 == 0, F.floor(F.col("id") / 60_000) + 1))).alias("day"),
        F.concat(F.lit("user_"), "id").alias("user_id")).filter("day IS NOT NULL").select(
        "user_id", F.date_add(F.lit("2025-12-01").cast("date"), F.col("day").cast("int")).alias("event_date"))
    path = f"{scratch}/days"
    assert overlap.store_daily_users(silver.filter("event_date < '2025-12-03'"), path) == 2
    before = {p: os.path.getmtime(p) for p in glob.glob(f"{path}/*/*.parquet")}
    overlap.store_daily_users(silver.filter("event_date = '2025-12-03'"), path)
    assert before.items() <= {p: os.path.getmtime(p) for p in glob.glob(f"{path}/*/*.parquet")}.items() and len(before) == 2
    days = tables.read_partitioned(spark, path)
    row = overlap.users_within(days, ("2025-12-01", "2025-12-01"), ("2025-12-02", "2025-12-03")).first()
    assert row.common_users == pytest.approx(30_000, rel=0.05) and row.all_users == pytest.approx(120_000, rel=0.05)


def test_a_user_of_many_products_is_paired_in_blocks(spark, monkeypatch):
    pairs = spark.createDataFrame([(u, f"p{n}") for u in range(4) for n in range(0, 60 // (u + 1))], "user_id int, product_id string")
    expected = related.common_buyers(pairs).collect()
    assert len(expected) == 60 * 59
    monkeypatch.setattr(related, "BLOCK", 7)
    assert_same_rows(related.common_buyers(pairs).collect(), expected)
