"""Properties: cleaning is idempotent and independent of input order and
partitioning; aggregate totals agree; the time parser agrees with an
independent parse of generated texts."""

from __future__ import annotations

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from clickflow.functions.timeparse import parse_iso_instant
from clickflow.model import SILVER_COLUMNS
from clickflow.operators import cleaning, metrics
from clickflow.plans import warehouse
from tests.conftest import assert_same_rows, data_dir


def test_cleaning_is_idempotent_and_order_free(spark):
    bronze = warehouse.table(spark, data_dir("odd"), "bronze_events")
    once = cleaning.clean_events(bronze)
    shuffled = cleaning.clean_events(bronze.repartition(5, F.rand(3)).sortWithinPartitions(F.rand(4)))
    twice = cleaning.clean_events(once.select(*[c for c in once.columns if c in bronze.columns]))
    first = once.collect()
    assert_same_rows(shuffled.collect(), first)
    assert_same_rows(twice.select(*SILVER_COLUMNS).collect(), first)


def test_aggregate_totals_equal_silver_rows(spark):
    silver = warehouse.table(spark, data_dir("odd"), "silver_events")
    n = silver.count()
    for df, col in ((metrics.daily_kpis(silver), "total_events"), (metrics.funnel_metrics(silver, ordered=False),
                    "event_count"), (metrics.product_metrics(silver, ordered=False), "total_interactions")):
        assert df.agg(F.sum(col)).first()[0] == n


_GRAMMAR = re.compile(
    r"(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?)?(Z|[+-]\d{2}:\d{2})?"
)


def _python_parse(text):
    """Independent parse: the grammar, real calendar dates, hours 0-23, offsets up to 18:00."""
    if text is None:
        return None
    m = _GRAMMAR.fullmatch(text.strip(" \t\n\r\f\v"))
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    try:
        local = dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0),
                            int((frac or "").ljust(6, "0")))
    except ValueError:
        return None
    offset = dt.timedelta(0)
    if zone and zone != "Z":
        hours, minutes = int(zone[1:3]), int(zone[4:6])
        if minutes > 59 or hours * 60 + minutes > 18 * 60:
            return None
        offset = dt.timedelta(hours=hours, minutes=minutes) * (1 if zone[0] == "+" else -1)
    delta = (local - offset) - dt.datetime(1970, 1, 1)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def _random_text(rng):
    y = rng.choice(["2024", "2025", "1999", "0001", "9999", "20x5"])
    mo = rng.choice(["01", "02", "11", "12", "13", "00", "1"])
    d = rng.choice(["01", "28", "29", "30", "31", "32", "00"])
    text = f"{y}-{mo}-{d}"
    if rng.random() < 0.8:
        text += rng.choice(["T", " ", "t", "_"])
        text += f"{rng.choice(['00', '09', '23', '24', '7'])}:{rng.choice(['00', '59', '60'])}:" \
                f"{rng.choice(['00', '30', '59', '60'])}"
        if rng.random() < 0.5:
            text += "." + "".join(rng.choice("0123456789") for _ in range(rng.randint(0, 8)))
    if rng.random() < 0.6:
        text += rng.choice(["Z", "+00:00", "+01:00", "-05:30", "+18:00", "+18:01", "+19:00", "-12:60", "z",
                            "+0100", "UTC"])
    if rng.random() < 0.2:
        text = rng.choice([" ", "\t", "\n"]) + text + rng.choice([" ", "\t", ""])
    return text


def test_time_parser_agrees_with_an_independent_parse(spark):
    rng = random.Random(2024)
    texts = [_random_text(rng) for _ in range(3000)] + [None, "", "not-a-time", "1764000000000", "NaN"]
    df = spark.createDataFrame([(t,) for t in texts], "t STRING")
    got = {r["t"]: r["us"] for r in df.select("t", F.unix_micros(parse_iso_instant("t")).alias("us")).collect()}
    mismatches = [(t, got[t], _python_parse(t)) for t in set(texts) if got[t] != _python_parse(t)]
    assert not mismatches, mismatches[:10]
    assert sum(1 for t in set(texts) if _python_parse(t) is not None) > 100
