"""Finding what the tables hold about given users, for deletion requests.

Besides the users' own rows, that is every copy of their events that lost its
user, and every broken line that names them.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.model import CORRUPT_COLUMN


def events_of(layers: Iterable[DataFrame], users: Sequence[str]) -> DataFrame:
    """The ``event_id`` of every event that any of the tables records for one of ``users``."""
    own = [rows.filter(F.col("user_id").isin(list(users))).select("event_id") for rows in layers]
    return reduce(DataFrame.union, own).dropna().distinct()


def without_users(rows: DataFrame, users: Sequence[str], events: DataFrame) -> DataFrame:
    """``rows`` without those about ``users``; ``events`` are their events, from :func:`events_of`.

    Only rows without a user are compared with ``events``; all others are judged where they are read.
    """
    if CORRUPT_COLUMN in rows.columns:
        named = reduce(lambda a, b: a | b, [F.contains(CORRUPT_COLUMN, F.lit(f'"{u}"')) for u in users], F.lit(False))
        rows = rows.filter(~F.coalesce(named, F.lit(False)))
    others = rows.filter(F.col("user_id").isNotNull() & ~F.col("user_id").isin(list(users)))
    lost = events.select(F.col("event_id").alias("_erased"))
    return others.union(rows.filter(F.col("user_id").isNull()).join(lost, F.col("event_id") == F.col("_erased"), "left_anti"))


def erase_users_sql(user: str) -> str:
    return f"""
WITH stored AS (
  SELECT 'bronze' AS layer, event_id, user_id, _corrupt_record FROM bronze_events
  UNION ALL SELECT 'stream_bronze', event_id, user_id, _corrupt_record FROM stream_bronze_events
  UNION ALL SELECT 'silver', event_id, user_id, NULL FROM silver_events
), judged AS (
  SELECT layer, coalesce(user_id = '{user}', false) OR coalesce(contains(_corrupt_record, '"{user}"'), false)
    OR (user_id IS NULL AND event_id IS NOT NULL
        AND event_id IN (SELECT event_id FROM stored WHERE user_id = '{user}' AND event_id IS NOT NULL)) AS erased
  FROM stored
)
SELECT layer, count(*) FILTER (WHERE erased) AS removed_rows, count(*) FILTER (WHERE NOT erased) AS kept_rows
FROM judged GROUP BY layer
"""


ERASE_USERS_SQL = erase_users_sql("user_1")
