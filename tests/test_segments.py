"""Segments of buyers: the figures of each, and how well the segments hold together."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pytest

from clickflow.operators.segments import customer_segments
from clickflow.plans import warehouse
from tests.conftest import data_dir

SCHEMA = "user_id string, event_type string, event_date date, revenue double"
DAY = date(2026, 1, 31)


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_segments_hold_together(spark, scale):
    rows = customer_segments(warehouse.table(spark, data_dir(scale), "silver_events")).collect()
    assert len({r.user_id for r in rows}) == len(rows)
    segment = np.array([r.segment for r in rows])
    revenue = np.array([r.revenue for r in rows])
    position = np.array([[r.recency_days, np.log(r.purchases), np.log1p(max(r.revenue, 0))] for r in rows])
    position = (position - position.mean(axis=0)) / position.std(axis=0)
    assert set(segment) == {1, 2, 3, 4, 5}
    means = [revenue[segment == s].mean() for s in range(1, 6)]
    assert means == sorted(means, reverse=True)
    centres = np.stack([position[segment == s].mean(axis=0) for s in range(1, 6)])
    apart = ((position[:, None] - centres) ** 2).sum(axis=2)
    own = apart[np.arange(len(rows)), segment - 1]
    assert (own <= apart.min(axis=1) + 1e-12).mean() >= 0.95
    assert own.sum() <= (position**2).sum() / 2


def test_few_positions(spark):
    """Made-up buyers: two alike, one with only a refund, and rows that are no dated purchase."""
    rows = [("a", "purchase", DAY, 5.005), ("b", "purchase", DAY, 5.01), ("c", "purchase", DAY - timedelta(3), -2.0),
            ("c", "purchase", DAY - timedelta(9), float("nan")), ("d", "purchase", None, 9.0), ("e", "page_view", DAY, 0.0)]
    found = customer_segments(spark.createDataFrame(rows, SCHEMA)).orderBy("user_id").collect()
    assert [tuple(r) for r in found] == [("a", 0, 1, 5.01, 1), ("b", 0, 1, 5.01, 1), ("c", 3, 2, -2.0, 2)]


def test_one_position_more_than_segments(spark):
    rows = [(f"u{n}", "purchase", DAY - timedelta(n), 1.0) for n in range(6) for _ in range(1 + n % 2)]
    found = customer_segments(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == 6 and {r.segment for r in found} == {1, 2, 3, 4, 5}


def test_no_buyers(spark):
    assert customer_segments(spark.createDataFrame([], SCHEMA)).collect() == []
