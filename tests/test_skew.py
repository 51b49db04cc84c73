"""Hot keys: one event id and one session each hold about a third of all rows.
Results must stay exact; checked against plain Python over the same rows.
All rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import random

from clickflow.model import STAGES
from clickflow.operators import cleaning, metrics

SCHEMA = ("event_id STRING, user_id STRING, session_id STRING, event_time STRING, event_type STRING, "
          "product_id STRING, category STRING, device STRING, country STRING, price DOUBLE, quantity INT, "
          "ingestion_timestamp TIMESTAMP, source_file STRING")


def _rows(n=3000, seed=11):
    rng = random.Random(seed)
    rows = []
    base = dt.datetime(2025, 12, 1)
    for i in range(n):
        hot_copy = i % 3 == 0
        hot_session = i % 3 == 1
        event_id = "hot" if hot_copy else f"e{i}"
        session = "s-hot" if hot_session else f"s{rng.randint(1, 200)}"
        minute = rng.randint(0, 10_000)
        etype = rng.choice(STAGES + ("search",))
        rows.append((event_id, f"u{rng.randint(1, 50)}", session,
                     (base + dt.timedelta(minutes=minute)).strftime("%Y-%m-%dT%H:%M:%SZ"), etype,
                     f"p{rng.randint(1, 30)}", "c1", "d", "n", round(rng.uniform(1, 50), 2), rng.randint(1, 3),
                     base + dt.timedelta(days=40, seconds=i), f"f{i % 7}.json"))
    return rows


def test_hot_event_id_keeps_its_earliest_copy(spark):
    rows = _rows()
    clean = cleaning.clean_events(spark.createDataFrame(rows, SCHEMA))
    hot = [r for r in rows if r[0] == "hot"]
    expected = min(hot, key=lambda r: (r[3], r[1], r[2], r[4], r[5], r[6], r[7], r[8], r[9], r[10], r[11], r[12]))
    got = clean.filter("event_id = 'hot'").collect()
    assert len(got) == 1 and got[0]["event_time"] == expected[3] and got[0]["user_id"] == expected[1]
    assert clean.count() == len({r[0] for r in rows})


def test_hot_session_kpis(spark):
    rows = [r for r in _rows() if r[0] != "hot"]
    clean = cleaning.clean_events(spark.createDataFrame(rows, SCHEMA))
    cards = metrics.audience_totals(clean).first()
    assert cards["sessions"] == len({r[2] for r in rows})
    assert cards["users"] == len({r[1] for r in rows})
