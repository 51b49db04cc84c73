"""How many users two periods have in common, from small stored summaries of each day.

A day's summary is a Theta sketch of its users: a sample chosen by hash, so that any two sketches can be united and
intersected, and the result says how many users it stands for. Events are read once, when their day is stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.sources.tables import write_partitioned

# Binary logarithm of the users a sketch keeps: 128 KB for a day, 0.8 % standard error; smaller days are exact.
SKETCH_SIZE = 14


def daily_users(silver: DataFrame) -> DataFrame:
    """``event_date`` and ``users``, a sketch of the users with an event that day. Events without a day are left out."""
    return silver.filter("event_date IS NOT NULL").groupBy("event_date").agg(
        F.theta_sketch_agg("user_id", SKETCH_SIZE).alias("users"))


def store_daily_users(silver: DataFrame, path: str) -> int:
    """Store the summaries of the days in ``silver``, in place of those the same days had; others stay. Returns their number."""
    return write_partitioned(daily_users(silver), path, dynamic=True)


def users_within(days: DataFrame, *periods: tuple[str, str]) -> DataFrame:
    """One row with ``common_users``, the users active in every one of the periods (first and last day), and ``all_users``."""
    sketches = [F.theta_union_agg(F.when(F.col("event_date").between(*period), F.col("users")), SKETCH_SIZE) for period in periods]
    found = days.agg(*[sketch.alias(f"s{n}") for n, sketch in enumerate(sketches)])
    common = everyone = F.col("s0")
    for n in range(1, len(periods)):
        common = F.theta_intersection(common, F.col(f"s{n}"))
        everyone = F.theta_union(everyone, F.col(f"s{n}"), SKETCH_SIZE)
    return found.select(_users(common).alias("common_users"), _users(everyone).alias("all_users"))


def _users(sketch: Column) -> Column:
    return F.theta_sketch_estimate(sketch)


def weekly_overlap(days: DataFrame) -> DataFrame:
    """Every two different weeks, named by their Mondays: users of each, of both and of either, all estimated.

    ``days`` are stored summaries. A user counts once in a week, however many days they were active.
    """
    weeks = days.groupBy(F.date_trunc("week", "event_date").cast("date").alias("week")).agg(
        F.theta_union_agg("users", SKETCH_SIZE).alias("users"))
    last = weeks.agg(F.max("week")).first()[0]
    earlier = weeks.filter(F.col("week") < F.lit(last)).select(
        F.col("week").alias("week_a"), F.col("users").alias("a"),
        F.explode(F.sequence(F.date_add("week", 7), F.lit(last), F.expr("INTERVAL 7 DAYS"))).alias("week_b"))
    later = weeks.select(F.col("week").alias("week_b"), F.col("users").alias("b"))
    return earlier.join(later, "week_b").select(
        "week_a", "week_b", _users(F.col("a")).alias("users_a"), _users(F.col("b")).alias("users_b"),
        _users(F.theta_intersection("a", "b")).alias("common_users"), _users(F.theta_union("a", "b", SKETCH_SIZE)).alias("all_users"))
