"""Lines that a lenient parser would accept, landed names, and sums that must not lose a value. All lines are made up."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from clickflow.functions.money import exact_sum
from clickflow.operators import reports
from clickflow.plans import jobs

BAD = ["{'event_id': 'a'}", '{"event_id": "b"} trailing', '{"event_id": "c"}{"event_id": "d"}', '{"price": NaN}',
       '{"event_id": "e"}]', '{"event_id": "f"}}', '{"event_id": "g"}] }', '{"event_id": "h"},{"event_id": "i"}', '["x"]', '"x"']
GOOD = {'{"event_id": "k", "extra": {"a": {"b": 1}}}': "k", '{"event_id": "l}"}  ': "l}", '\t{"event_id": "m"}': "m",
        '{"event_id": "caf\\u00e9"}': "café", '{"event_id": "carriage\rreturn"}'.replace("\r", "\\r"): "carriage\rreturn"}
MISTYPED = ['{"price": "NaN"}', '{"price": "Infinity"}', '{"user\\u005fid": 5}', '{"user_id": 1, "user_id": 2}', '{"user_id": {"a": 1}}']


def test_amounts_are_never_left_out(spark):
    amounts = spark.createDataFrame([(1.5,), (None,), (float("nan"),), (float("inf"),)], "x double")
    assert amounts.agg(exact_sum("x")).first()[0] == 1.5
    with pytest.raises(Exception, match="too large"):
        amounts.union(spark.createDataFrame([(1e22,)], "x double")).agg(exact_sum("x")).collect()


def test_a_cart_is_bought_by_a_later_purchase(spark):
    rows = [("early", "purchase", 1), ("early", "add_to_cart", 2), ("late", "add_to_cart", 1), ("late", "purchase", 2),
            ("untimed", "add_to_cart", 1), ("untimed", "purchase", None)]
    silver = spark.createDataFrame(rows, "session_id string, event_type string, t int").select(
        "*", F.timestamp_seconds("t").alias("event_timestamp"), F.lit("c").alias("category"), F.lit(2.0).alias("price"),
        F.lit(1).alias("quantity"))
    row = reports.cart_abandonment(silver).first()
    assert (row["carts"], row["converted"], row["abandoned"], row["abandoned_value"]) == (3, 1, 2, 4.0)


def test_a_merge_completes_one_that_stopped_half_way(spark, scratch):
    fields = "event_id string, user_id string, session_id string, event_time string, event_type string"
    rest = {"product_id": "string", "category": "string", "device": "string", "country": "string", "price": "double",
            "quantity": "int", "ingestion_timestamp": "timestamp", "source_file": "string"}
    raw = lambda *rows: spark.createDataFrame(list(rows), fields).select("*", *[F.lit(None).cast(t).alias(c) for c, t in rest.items()])
    late, early = (("e1", "u", "s", f"2024-03-0{d}T10:00:00Z", "search") for d in (2, 1))
    other = ("e2", "u", "s", "2024-03-02T11:00:00Z", "search")
    silver = f"{scratch}/silver"
    jobs.tables.write_partitioned(jobs.cleaning.clean_events(raw(late, other)).unionByName(
        jobs.cleaning.clean_events(raw(early))), silver)
    for turn in range(2):
        jobs.merge_into_silver(spark, silver, raw(early))
        stored = spark.read.parquet(silver).select("event_id", "event_time").collect()
        assert sorted(map(tuple, stored)) == [("e1", early[3]), ("e2", other[3])]
