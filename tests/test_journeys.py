"""Frequent journeys against a search through all sequences of each session."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations, groupby, permutations, product

import pytest

from clickflow.operators import journeys
from clickflow.operators.journeys import frequent_journeys


def paths_of(events):
    """All paths of one session: events of the same time may be taken in any order."""
    groups = [[kind for _, kind in group] for _, group in groupby(sorted(events, key=lambda e: e[0]), key=lambda e: e[0])]
    orders = product(*[set(permutations(group)) for group in groups])
    lines = [[kind for group in order for kind in group] for order in orders]
    return {path for line in lines for n in range(1, len(line) + 1) for path in combinations(line, n)}


@pytest.mark.parametrize("min_share", [0.05, 0.4])
def test_equals_all_sequences_of_each_session(spark, min_share):
    """Made-up sessions whose events often share a time."""
    rng = random.Random(6)
    start = datetime(2025, 12, 1, 22, 59)
    rows = [(f"s{s}", rng.choice("abbc"), start + timedelta(minutes=rng.choice([0, 0, 1, 1, 70, 3_000])))
            for s in range(40) for _ in range(rng.randint(1, 6))]
    untimed = [("s1", "a", None), ("nobody", "a", None)]
    sessions = defaultdict(list)
    for session, kind, time in rows:
        sessions[session].append((time, kind))
    counts = Counter(path for events in sessions.values() for path in paths_of(events))
    expected = {path: (n, n / 40) for path, n in counts.items() if n / 40 >= min_share}
    silver = spark.createDataFrame(rows + untimed, "session_id string, event_type string, event_timestamp timestamp")
    found = frequent_journeys(silver, min_share).collect()
    assert len(found) == len(expected) and {tuple(r.path): (r.sessions, r.share) for r in found} == expected


def test_no_events(spark):
    empty = spark.createDataFrame([], "session_id string, event_type string, event_timestamp timestamp")
    assert frequent_journeys(empty).collect() == []


def test_steps_that_a_session_cannot_take_are_not_searched(spark, monkeypatch):
    """Made-up sessions of one a and one later b: nothing can follow b but b itself, so three of four steps are tried."""
    write, tried = journeys.write_table, []

    def run(df, path):
        rows = write(df, path)
        if "journey-steps" in path:
            tried.append(rows)
        return rows

    monkeypatch.setattr(journeys, "write_table", run)
    start = datetime(2025, 12, 1)
    rows = [(f"s{s}", kind, start + timedelta(hours=n)) for s in range(10) for n, kind in enumerate("ab")]
    found = frequent_journeys(spark.createDataFrame(rows, "session_id string, event_type string, event_timestamp timestamp"))
    assert {tuple(r.path): r.sessions for r in found.collect()} == {("a",): 10, ("b",): 10, ("a", "b"): 10}
    assert tried[0] == 30
