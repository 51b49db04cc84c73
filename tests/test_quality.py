"""Quality reports on small made-up raw rows with known answers."""

from __future__ import annotations

import datetime as dt

from clickflow.operators import quality

SCHEMA = ("event_id STRING, user_id STRING, session_id STRING, event_time STRING, event_type STRING, "
          "product_id STRING, category STRING, device STRING, country STRING, price DOUBLE, quantity INT, "
          "_corrupt_record STRING, ingestion_timestamp TIMESTAMP, source_file STRING")

INGESTED = dt.datetime(2025, 12, 2, 12, 0, 0)


def _row(event_id, user_id="u", session_id="s", event_time="2025-12-02T11:00:00Z", event_type="page_view",
         corrupt=None, source="f1.json"):
    return (event_id, user_id, session_id, event_time, event_type, None, None, None, None, None, None, corrupt,
            INGESTED, source)


def test_dropped_row_summary_reasons_in_order(spark):
    rows = [
        _row(None, user_id=None),          # missing event_id wins over missing user_id
        _row("a", user_id=None, session_id=None),
        _row("b", session_id=None),
        _row("c", event_type=None),
        _row("d"), _row("d"), _row("e", user_id=""),  # empty text counts as present
    ]
    got = {r["reason"]: r["row_count"] for r in quality.dropped_row_summary(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {"missing_event_id": 1, "missing_user_id": 1, "missing_session_id": 1, "missing_event_type": 1,
                   "duplicate": 1, "kept": 2}


def test_ingestion_lag_threshold_is_strict(spark):
    rows = [
        _row("a", event_time="2025-12-02T11:00:00Z"),          # exactly one hour: not late
        _row("b", event_time="2025-12-02T10:59:59.999999Z"),   # just over an hour: late
        _row("c", event_time="2025-12-02T13:00:00+01:00"),     # 12:00 UTC: no lag
        _row("d", event_time="2025-12-03T00:30:00+02:00"),     # 22:30 UTC on 2 December: negative lag
        _row("e", event_time="12/03/2025 10:15"),              # unparsable: ignored
    ]
    got = quality.ingestion_lag_by_day(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == 1
    day = got[0]
    assert day["event_date"] == dt.date(2025, 12, 2) and day["rows_seen"] == 4 and day["late_rows"] == 1
    assert day["max_lag_seconds"] == 3600.000001


def test_unparsable_texts_are_compared_exactly(spark):
    rows = [_row("a", event_time="not-a-time"), _row("b", event_time="not-a-time"), _row("c", event_time=""),
            _row("d", event_time=" not-a-time"), _row("e", event_time=None), _row("f", event_time="2025-02-29")]
    got = {r["event_time"]: r["row_count"]
           for r in quality.unparsable_event_times(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {"not-a-time": 2, "": 1, " not-a-time": 1, "2025-02-29": 1}


def test_quarantine_marks_lines_that_were_not_objects(spark):
    rows = [_row(None, user_id=None, session_id=None, event_type=None, corrupt="{broken"),
            _row(None, user_id=None, session_id=None, event_type=None, corrupt="{broken"),
            _row("x", corrupt='{"event_id": "x", "price": "1.5"}'),
            _row("y")]
    got = {(r["corrupt_record"], r["copies"], r["malformed"])
           for r in quality.quarantine_summary(quality.corrupt_rows(spark.createDataFrame(rows, SCHEMA))).collect()}
    assert got == {("{broken", 2, True), ('{"event_id": "x", "price": "1.5"}', 1, False)}
