"""Raw (bronze) to clean (silver) events.

The clean layer keeps one row per ``event_id`` among rows that carry all four
required keys, and adds the parsed instant, its UTC day and the revenue.
Invalid rows are dropped *before* deduplication, so an invalid copy can never
win over a valid one and then be dropped. The survivor among copies is fixed
by an explicit total order, which makes the result independent of file order,
partitioning and retries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions.ordering import survivor_order, survivor_order_sql
from clickflow.functions.timeparse import iso_instant_sql, parse_iso_instant, trim_text, utc_day, utc_day_sql
from clickflow.model import (
    CORRUPT_COLUMN,
    REQUIRED_KEYS,
    REVENUE_EVENT,
    SILVER_COLUMNS,
    SURVIVOR_TIEBREAK,
)

_RANK = "_survivor_rank"


def require_keys(df: DataFrame, keys: Sequence[str] = REQUIRED_KEYS) -> DataFrame:
    """Rows whose required keys are all non-NULL; empty text counts as present.

    A single conjunction of ``IS NOT NULL`` predicates, which Parquet scans
    evaluate at the source.
    """
    condition = None
    for key in keys:
        condition = F.col(key).isNotNull() if condition is None else condition & F.col(key).isNotNull()
    return df if condition is None else df.filter(condition)


_TRIMMED = "_trimmed_time"


def parse_event_time(df: DataFrame, source: str = "event_time", target: str = "event_timestamp") -> DataFrame:
    """Add the instant that ``event_time`` denotes; bad text gives NULL, rows are kept.

    The text is trimmed once in its own projection before the parse, which
    refers to it many times.
    """
    trimmed = df.withColumn(_TRIMMED, trim_text(source))
    return trimmed.withColumn(target, parse_iso_instant(_TRIMMED, trimmed=True)).drop(_TRIMMED)


def with_event_date(df: DataFrame, source: str = "event_timestamp", target: str = "event_date") -> DataFrame:
    """Add the UTC calendar day of the parsed instant."""
    return df.withColumn(target, utc_day(source))


def revenue_of(event_type: Column | str = "event_type", price: str = "price", quantity: str = "quantity",
               revenue_event: str = REVENUE_EVENT) -> Column:
    """price x quantity on exact ``revenue_event`` rows (NULL if either is NULL), else 0.0."""
    et = F.col(event_type) if isinstance(event_type, str) else event_type
    return F.when(et == revenue_event, F.col(price) * F.col(quantity)).otherwise(F.lit(0.0)).cast("double")


def with_revenue(df: DataFrame, revenue_event: str = REVENUE_EVENT) -> DataFrame:
    """Add ``revenue``: price x quantity on purchases, 0.0 on every other type."""
    return df.withColumn("revenue", revenue_of(revenue_event=revenue_event))


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first in ``order`` (a total order makes it deterministic).

    Planned as a window with ``row_number() = 1``; Spark adds a partial group
    limit before the shuffle, so each map task sends at most one row per key
    and a hot key cannot overload the task that receives it.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(w)).filter(F.col(_RANK) == 1).drop(_RANK)


def deduplicate_events(df: DataFrame, key: str = "event_id") -> DataFrame:
    """One raw row per ``key`` across all files and days; NULL keys form one group.

    The survivor has the earliest parsed time (unparsable last), then the
    smallest raw fields, corrupt text and lineage, NULLs last. Columns are
    returned unchanged.
    """
    tiebreak = list(SURVIVOR_TIEBREAK)
    if CORRUPT_COLUMN in df.columns:
        tiebreak.insert(tiebreak.index("ingestion_timestamp"), CORRUPT_COLUMN)
    tiebreak = [c for c in tiebreak if c in df.columns]
    parsed = parse_event_time(df, target="_parsed_time")
    return keep_first(parsed, [key], survivor_order("_parsed_time", tiebreak)).drop("_parsed_time")


def clean_events(raw: DataFrame, revenue_event: str = REVENUE_EVENT, keys: Sequence[str] = REQUIRED_KEYS) -> DataFrame:
    """The silver rows of raw events: those with all ``keys``, one per event_id, enriched.

    Columns: the survivor's event fields and lineage, then ``event_timestamp``,
    ``revenue`` and ``event_date``. Cleaning clean rows again returns them
    unchanged.
    """
    valid = parse_event_time(require_keys(raw, keys))
    tiebreak = [c for c in SURVIVOR_TIEBREAK if c in valid.columns]
    survivors = keep_first(valid, ["event_id"], survivor_order("event_timestamp", tiebreak))
    enriched = with_revenue(with_event_date(survivors), revenue_event)
    return enriched.select(*[c for c in SILVER_COLUMNS if c in enriched.columns])


# SQL stating the expected result (DuckDB, over tables registered under their names) stating
# what the cleaning steps return.


def keys_present_sql(keys: Sequence[str] = REQUIRED_KEYS) -> str:
    return " AND ".join(["true", *(f"{k} IS NOT NULL" for k in keys)])


_EVENT_TIMESTAMP_SQL = iso_instant_sql("event_time")
_REVENUE_SQL = f"CASE WHEN event_type = '{REVENUE_EVENT}' THEN price * quantity ELSE 0.0 END"
_SILVER_SELECT_SQL = ", ".join(SILVER_COLUMNS)

REQUIRE_KEYS_SQL = f"SELECT * FROM bronze_events WHERE {keys_present_sql()}"

PARSE_EVENT_TIME_SQL = f"SELECT event_id, event_time, {_EVENT_TIMESTAMP_SQL} AS event_timestamp FROM bronze_events"

WITH_EVENT_DATE_SQL = (
    f"SELECT event_id, event_time, {utc_day_sql(_EVENT_TIMESTAMP_SQL)} AS event_date FROM bronze_events"
)

WITH_REVENUE_SQL = f"SELECT event_id, event_type, price, quantity, {_REVENUE_SQL} AS revenue FROM bronze_events"

DEDUPLICATE_EVENTS_SQL = f"""
SELECT * EXCLUDE (_rank) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY event_id
    ORDER BY {survivor_order_sql(_EVENT_TIMESTAMP_SQL, list(SURVIVOR_TIEBREAK[:-2]) + [CORRUPT_COLUMN, 'ingestion_timestamp', 'source_file'])}
  ) AS _rank
  FROM bronze_events
) WHERE _rank = 1
"""


def enriched_valid_sql(raw_sql: str = "bronze_events", keys: Sequence[str] = REQUIRED_KEYS) -> str:
    """SQL for DuckDB: valid raw rows with their parsed time, revenue and day (no deduplication)."""
    return f"""
SELECT {_SILVER_SELECT_SQL} FROM (
  SELECT *, {_REVENUE_SQL} AS revenue, {utc_day_sql('event_timestamp')} AS event_date
  FROM (SELECT *, {_EVENT_TIMESTAMP_SQL} AS event_timestamp FROM {raw_sql} WHERE {keys_present_sql(keys)})
)"""


def keep_first_sql(rows_sql: str) -> str:
    """SQL for DuckDB: the surviving silver row per event_id among ``rows_sql``."""
    return f"""
SELECT {_SILVER_SELECT_SQL} FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id
                               ORDER BY {survivor_order_sql('event_timestamp', SURVIVOR_TIEBREAK)}) AS _rank
  FROM {rows_sql}
) WHERE _rank = 1
"""


def clean_events_sql(raw_sql: str = "bronze_events", keys: Sequence[str] = REQUIRED_KEYS) -> str:
    """SQL for DuckDB stating :func:`clean_events` over a raw table or subquery."""
    return keep_first_sql(f"({enriched_valid_sql(raw_sql, keys)})")


CLEAN_EVENTS_SQL = clean_events_sql()
