"""Event paths that many sessions follow, found by growing frequent paths step by step."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.operators.attribution import nearest_in_time
from clickflow.session import work_dir
from clickflow.sources.tables import read_table, write_table


def _kept(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the session's work folder and read back, so that no later step repeats it."""
    path = work_dir(df.sparkSession, name)
    write_table(df, path)
    return read_table(df.sparkSession, path, df.schema)


def _next_steps(frequent: DataFrame) -> DataFrame:
    """Each frequent path with the steps that may prolong it: what is left without the first step must be frequent too."""
    tail = lambda path: F.slice(path, 2, F.greatest(F.size(path) - 1, F.lit(0)))
    head = lambda path: F.slice(path, 1, F.size(path) - 1)
    ends = frequent.select(head(F.col("path")).alias("shared"), F.element_at("path", -1).alias("event_type"))
    return frequent.select("path", tail(F.col("path")).alias("shared")).join(ends, "shared").select("path", "event_type")


def _prolong(reached: DataFrame, steps: DataFrame, events: DataFrame, last: DataFrame) -> DataFrame:
    """Where each session reaches each longer path first, if it does.

    Every step is taken as early as possible, which leaves the most for later steps. A step may use
    another event of the same time, if the path has not used all of its type there yet. ``last`` has the time of
    each session's last event of a type: steps that a session cannot take any more are dropped before the search.
    """
    wanted = reached.join(last, "session_id").filter("last >= at").join(steps, ["path", "event_type"])
    there = events.withColumnRenamed("event_timestamp", "at")
    used = F.size(F.filter(F.slice("path", -F.col("at_once"), F.col("at_once")), lambda step: step == F.col("event_type")))
    tried = _kept(wanted.join(there, ["session_id", "event_type", "at"], "left").withColumn(
        "stays", F.coalesce(F.col("events") > used, F.lit(False))), "journey-steps").drop("events")
    longer = F.concat("path", F.array("event_type")).alias("path")
    stay = tried.filter("stays").select("session_id", longer, "at", (F.col("at_once") + 1).alias("at_once"))
    # A microsecond is the finest step of time.
    go_on = tried.filter("NOT stays AND last > at").drop("last").withColumn("event_timestamp", F.col("at") + F.expr("INTERVAL '0.000001' SECOND"))
    later = nearest_in_time(go_on, events.drop("events"), ["session_id", "event_type"], later=True).filter("match IS NOT NULL")
    return stay.unionByName(later.select("session_id", longer, F.col("match.event_timestamp").alias("at"), F.lit(1).alias("at_once")))


def frequent_journeys(silver: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Every path of event types, of any length, that at least ``min_share`` of the sessions follow.

    A session follows a path when it has a different event for each step, none before the step before; others may lie
    between. Events without a time play no part. Returns path, sessions and share.

    Only sessions on a frequent path are followed further, by one row for each path; a session with very
    many events is never gathered in one place.
    """
    timed = silver.filter("event_timestamp IS NOT NULL AND session_id IS NOT NULL AND event_type IS NOT NULL")
    events = _kept(timed.groupBy("session_id", "event_type", "event_timestamp").agg(F.count(F.lit(1)).alias("events")), "journey-events")
    last = events.groupBy("session_id", "event_type").agg(F.max("event_timestamp").alias("last"))
    total = events.select("session_id").distinct().count()
    reached = events.groupBy("session_id", F.array("event_type").alias("path")).agg(F.min("event_timestamp").alias("at")).withColumn(
        "at_once", F.lit(1))
    found = None
    while True:
        reached = _kept(reached, "journeys")
        counts = reached.groupBy("path").agg(F.count(F.lit(1)).alias("sessions")).withColumn("share", F.col("sessions") / F.lit(total))
        frequent = _kept(counts.filter(F.col("share") >= min_share), "frequent-journeys")
        found = frequent if found is None else found.unionByName(frequent)
        if frequent.isEmpty():
            return found
        reached = _prolong(reached, _next_steps(frequent), events, last)
