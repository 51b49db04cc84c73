"""Who comes, who comes back, from where, and how fast sessions move on."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions.money import exact_sum, exact_sum_sql
from clickflow.functions.stages import load_stages
from clickflow.functions.timeparse import utc_day
from clickflow.model import REVENUE_EVENT
from clickflow.operators.funnel import journey_frontiers


def country_revenue(silver: DataFrame, aliases: DataFrame, revenue_event: str = REVENUE_EVENT) -> DataFrame:
    """Per country code (NULL for spellings without an alias): distinct buyers and exact revenue of purchases."""
    purchases = silver.filter(F.col("event_type") == revenue_event)
    coded = purchases.join(aliases, F.col("country") == F.col("alias"), "left")
    return coded.groupBy("country_code").agg(F.countDistinct("user_id").alias("buyers"), exact_sum("revenue").alias("revenue"))


def _active_days(silver: DataFrame) -> DataFrame:
    """One row per user and day with events; combined in each task, so a busy user costs a row per day."""
    return silver.filter(F.col("event_date").isNotNull()).select("user_id", "event_date").distinct()


def new_and_returning_users(silver: DataFrame) -> DataFrame:
    """Per day: distinct users without and with a row on an earlier day."""
    first = F.min("event_date").over(Window.partitionBy("user_id"))
    days = _active_days(silver).withColumn("is_new", F.col("event_date") == first)
    return days.groupBy("event_date").agg(
        F.count_if("is_new").alias("new_users"), F.count_if(~F.col("is_new")).alias("returning_users"))


def weekly_retention(silver: DataFrame) -> DataFrame:
    """Per week of first activity (its Monday) and weeks since: the cohort's users, those active then, and their share."""
    week = F.to_date(F.date_trunc("week", "event_date"))
    weeks = _active_days(silver).select("user_id", week.alias("week")).distinct()
    cohort = F.min("week").over(Window.partitionBy("user_id"))
    active = weeks.withColumn("cohort_week", cohort).groupBy(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_after")
    ).agg(F.count(F.lit(1)).alias("active_users"))
    # All users of a cohort are active in its first week.
    users = F.first("active_users").over(Window.partitionBy("cohort_week").orderBy("weeks_after"))
    return active.select("cohort_week", "weeks_after", users.alias("cohort_users"), "active_users",
                         (F.col("active_users") / users).alias("retention_rate"))


def infer_visits(silver: DataFrame, gap: dt.timedelta = dt.timedelta(minutes=30)) -> DataFrame:
    """Each user's visits: runs of events no more than ``gap`` apart.

    Events are first joined into runs within each user's day, then runs
    into visits across days, so a very busy user is spread over many tasks.
    Returns user_id, visit_start, visit_end, events and distinct sessions.
    """
    time, pause = F.col("event_timestamp"), int(gap.total_seconds() * 1_000_000)
    apart = lambda end, start: F.unix_micros(start) - F.unix_micros(end) > pause
    timed = silver.filter(time.isNotNull()).select("user_id", "session_id", "event_timestamp", utc_day("event_timestamp").alias("_day"))
    in_day = Window.partitionBy("user_id", "_day").orderBy("event_timestamp")
    before = F.lag("event_timestamp").over(in_day)
    starts = timed.withColumn("_starts", F.when(before.isNull() | apart(before, time), time))
    runs = starts.withColumn("_run", F.max("_starts").over(in_day)).groupBy("user_id", "_run", "session_id").agg(
        F.max("event_timestamp").alias("_end"), F.count(F.lit(1)).alias("_events"))

    ends = runs.groupBy("user_id", "_run").agg(F.max("_end").alias("_end"))
    of_user = Window.partitionBy("user_id").orderBy("_run")
    previous = F.lag("_end").over(of_user)
    visits = ends.withColumn("_starts", F.when(previous.isNull() | apart(previous, F.col("_run")), F.col("_run"))).select(
        F.col("user_id").alias("_user"), F.col("_run").alias("_of"), F.max("_starts").over(of_user).alias("visit_start"))
    return (runs.join(visits, F.col("user_id").eqNullSafe(F.col("_user")) & (F.col("_run") == F.col("_of")))
            .groupBy("user_id", "visit_start").agg(
                F.max("_end").alias("visit_end"), F.sum("_events").alias("events"), F.countDistinct("session_id").alias("sessions")))


def stage_transition_times(silver: DataFrame, stages=None) -> DataFrame:
    """Per stage after the first: sessions that reached it in order, and approximate median and 90th percentile of the seconds since the previous one."""
    st = load_stages(stages)
    frontiers = journey_frontiers(silver, ["session_id"], st)
    rows = None
    for (index, name), before, reached in zip(st[1:], frontiers, frontiers[1:]):
        steps = reached.alias("r").join(before.alias("b"), F.col("r.session_id").eqNullSafe(F.col("b.session_id")))
        seconds = (F.unix_micros("r._reached_at") - F.unix_micros("b._reached_at")) / 1_000_000
        quantiles = F.percentile_approx(seconds, [0.5, 0.9], 1_000)
        row = steps.agg(F.count(F.lit(1)).alias("sessions"), quantiles.alias("q")).select(
            F.lit(index).cast("int").alias("stage_index"), F.lit(name).alias("event_type"), "sessions",
            F.get("q", F.lit(0)).alias("median_seconds"), F.get("q", F.lit(1)).alias("p90_seconds"))
        rows = row if rows is None else rows.unionByName(row)
    return rows


# SQL stating the expected result (DuckDB, over tables registered under their names).

COUNTRY_REVENUE_SQL = f"""
SELECT a.country_code, count(DISTINCT s.user_id) AS buyers, {exact_sum_sql('s.revenue')} AS revenue
FROM silver_events s LEFT JOIN country_aliases a ON s.country = a.alias
WHERE s.event_type = 'purchase' GROUP BY a.country_code
"""

NEW_AND_RETURNING_USERS_SQL = """
WITH first AS (SELECT user_id, min(event_date) AS first_date FROM silver_events GROUP BY user_id)
SELECT event_date, count(DISTINCT user_id) FILTER (WHERE event_date = first_date) AS new_users,
       count(DISTINCT user_id) FILTER (WHERE event_date > first_date) AS returning_users
FROM silver_events JOIN first USING (user_id) WHERE event_date IS NOT NULL GROUP BY event_date
"""

WEEKLY_RETENTION_SQL = """
WITH weeks AS (SELECT DISTINCT user_id, CAST(date_trunc('week', event_date) AS DATE) AS week FROM silver_events WHERE event_date IS NOT NULL),
cohorts AS (SELECT user_id, min(week) AS cohort_week FROM weeks GROUP BY user_id),
sizes AS (SELECT cohort_week, count(*) AS cohort_users FROM cohorts GROUP BY cohort_week)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_after, any_value(cohort_users) AS cohort_users,
       count(*) AS active_users, count(*) / any_value(cohort_users) AS retention_rate
FROM weeks JOIN cohorts USING (user_id) JOIN sizes USING (cohort_week) GROUP BY 1, 2
"""

INFER_VISITS_SQL = """
SELECT user_id, min(event_timestamp) AS visit_start, max(event_timestamp) AS visit_end, count(*) AS events,
       count(DISTINCT session_id) AS sessions
FROM (
  SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY event_timestamp) AS visit FROM (
    SELECT *, CASE WHEN event_timestamp - lag(event_timestamp) OVER (PARTITION BY user_id ORDER BY event_timestamp)
                        <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts
    FROM silver_events WHERE event_timestamp IS NOT NULL))
GROUP BY user_id, visit
"""
