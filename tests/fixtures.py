"""Small hand-written event sets with known answers.

All ids, users, products and times here are made up for the tests.
"""

from __future__ import annotations

import json
import os

_FIELDS = ("event_id", "user_id", "session_id", "event_time", "event_type", "product_id", "category", "price",
           "quantity")

# Dirty events: copies across files, an invalid earlier copy, NULL keys, a bad
# time, an unknown type, a purchase without price and one crossing midnight.
DIRTY_ROWS = [
    ("e01", "u1", "s1", "2024-03-01T23:57:00+00:00", "page_view", "p1", "c1", 10.00, 1),
    ("e02", "u1", "s1", "2024-03-01T23:58:00+00:00", "product_view", "p1", "c1", 11.00, 2),
    ("e03", "u1", "s1", "2024-03-01T23:58:00+00:00", "add_to_cart", "p1", "c1", 12.00, 1),
    ("e04", "u1", "s1", "2024-03-02T00:00:00+00:00", "checkout", "p1", "c1", 13.00, 1),
    ("e05", "u1", "s1", "2024-03-02T00:01:00.250000+00:00", "purchase", "p1", "c1", 19.99, 3),
    ("e06", "u2", "s2", "2024-03-02T01:30:00+02:00", "page_view", "p1", "c2", 5.00, 1),
    ("e07", "u2", "s2", "2024-03-02T01:31:00+02:00", "product_view", "p1", "c2", 5.00, 1),
    ("e05", "u1", "s1", "2024-03-02T00:01:00.250000+00:00", "purchase", "p1", "c1", 19.99, 3),
    ("e08", None, "s3", "2024-03-02T08:59:00+00:00", "page_view", "p2", "c1", 4.00, 1),
    ("e08", "u3", "s3", "2024-03-02T09:00:00+00:00", "page_view", "p2", "c1", 4.00, 1),
    ("e09", "u3", "s3", "2024-03-02T09:04:00+00:00", "purchase", "p2", "c1", None, 2),
    ("e10", "u4", "s4", "not-a-time", "page_view", None, None, 1.00, 1),
    ("e11", "u2", "s5", "2024-03-02T12:00:00+00:00", "search", "p3", "c2", 8.00, 1),
    (None, "u5", "s6", "2024-03-02T13:00:00+00:00", "purchase", "p3", "c2", 100.00, 1),
    ("e12", "u5", None, "2024-03-02T13:01:00+00:00", "purchase", "p3", "c2", 100.00, 1),
    ("e13", "u5", "s6", "2024-03-02T13:02:00+00:00", None, "p3", "c2", 100.00, 1),
    ("e14", "u6", "s7", "2024-03-03T08:00:00+00:00", "purchase", "p4", "c3", 7.50, None),
    ("e07", "u2", "s2", "2024-03-02T00:30:00+00:00", "product_view", "p3", "c2", 6.00, 1),
]


def event_line(row) -> str:
    record = dict(zip(_FIELDS, row))
    record.update(device="d0", country="n0")
    return json.dumps(record)


def land_dirty_files(folder: str) -> None:
    """Rows 1-7 in a.json; rows 8-18 and a malformed line in b.json."""
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "a.json"), "w", encoding="utf-8") as out:
        out.write("".join(event_line(r) + "\n" for r in DIRTY_ROWS[:7]))
    with open(os.path.join(folder, "b.json"), "w", encoding="utf-8") as out:
        out.write("".join(event_line(r) + "\n" for r in DIRTY_ROWS[7:]) + "{broken\n")


def falling_funnel_rows(sessions: int = 500, reach=(500, 350, 140, 70, 42)):
    """A funnel that falls: session i has one event at stage k when i <= reach[k-1]."""
    from clickflow.model import STAGES

    rows = []
    for i in range(1, sessions + 1):
        for k, limit in enumerate(reach):
            if i <= limit:
                rows.append((f"e{i}_{k}", f"u{i}", f"s{i}", f"2024-03-01T10:{k:02d}:00+00:00", STAGES[k]))
    return rows
