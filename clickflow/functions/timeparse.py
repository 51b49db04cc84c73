"""Strict ISO-8601 parsing of the producers' ``event_time`` text.

Accepted, after trimming white space::

    YYYY-MM-DD[(T|space)HH:MM:SS[.f{1,6}]][Z|+HH:MM|-HH:MM]

A missing zone means UTC and a date alone means midnight. Impossible dates
or times (2025-11-31, 24:00:00) and any other text give NULL; parsing never
fails the job, whatever the session's ANSI mode or time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted grammar; groups: date, time, fraction, zone. Hours run 00-23,
# minutes and seconds 00-59 and offsets up to 18:00 either way; the day of
# month is checked by the parser itself.
ISO_INSTANT_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})"
    r"(?:[T ]((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)(?:\.(\d{1,6}))?)?"
    r"(Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00))?$"
)

_MICROS_PER_DAY = 86_400_000_000


# White space removed around the text before parsing.
_WHITE_SPACE = " \t\n\r\f\u000b"


def trim_text(text: Column | str) -> Column:
    """The text without surrounding white space."""
    return F.btrim(F.col(text) if isinstance(text, str) else text, F.lit(_WHITE_SPACE))


def parse_iso_instant(text: Column | str, trimmed: bool = False) -> Column:
    """The instant the text denotes, as TIMESTAMP, or NULL when it is not valid.

    One regular-expression match validates the grammar; the text is then put
    in canonical form (a time and an explicit offset are always present) and
    read by Spark's built-in string-to-timestamp cast, which rejects
    impossible dates and is far cheaper than a pattern-based parser.

    The trimmed text is referenced many times; ``trimmed=True`` says the text
    was already trimmed (for example by :func:`trim_text` in an earlier
    projection), which saves re-trimming at every reference.
    """
    raw = F.col(text) if isinstance(text, str) else text
    t = raw if trimmed else trim_text(raw)
    after_date = F.substring(t, 11, 1)
    has_time = (after_date == "T") | (after_date == " ")
    has_zone = (F.length(t) > 10) & (
        F.endswith(t, F.lit("Z")) | F.substring(t, -6, 1).isin("+", "-")
    )
    canonical = (
        F.when(F.length(t) == 10, F.concat(t, F.lit(" 00:00:00+00:00")))
        .when(~has_time, F.concat(F.substring(t, 1, 10), F.lit(" 00:00:00"), F.substring(t, 11, 6)))
        .when(has_zone, t)
        .otherwise(F.concat(t, F.lit("+00:00")))
    )
    return F.when(t.rlike(ISO_INSTANT_PATTERN), canonical.try_cast("timestamp"))


def utc_day(instant: Column | str) -> Column:
    """The UTC calendar day of an instant, independent of the session time zone."""
    ts = F.col(instant) if isinstance(instant, str) else instant
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


# DuckDB equivalents, used by the SQL that states what the queries return.
# `{t}` is replaced by the text expression; the result is TIMESTAMPTZ.
ISO_INSTANT_SQL = r"""(CASE WHEN regexp_full_match(trim({t}, E' \t\n\r\x0B\f'), '{p}') THEN
  try_cast(
    regexp_extract(trim({t}, E' \t\n\r\x0B\f'), '{p}', 1) || ' ' ||
    coalesce(nullif(regexp_extract(trim({t}, E' \t\n\r\x0B\f'), '{p}', 2), ''), '00:00:00') || '.' ||
    rpad(regexp_extract(trim({t}, E' \t\n\r\x0B\f'), '{p}', 3), 6, '0') ||
    CASE WHEN regexp_extract(trim({t}, E' \t\n\r\x0B\f'), '{p}', 4) IN ('', 'Z') THEN '+00:00'
         ELSE regexp_extract(trim({t}, E' \t\n\r\x0B\f'), '{p}', 4) END
  AS TIMESTAMPTZ) END)""".replace("{p}", ISO_INSTANT_PATTERN)


def iso_instant_sql(text_sql: str) -> str:
    """DuckDB expression for :func:`parse_iso_instant` over ``text_sql``."""
    return ISO_INSTANT_SQL.replace("{t}", text_sql)


def utc_day_sql(instant_sql: str) -> str:
    """DuckDB expression for :func:`utc_day` over a TIMESTAMPTZ expression."""
    return f"CAST(DATE '1970-01-01' + CAST(floor(epoch_us({instant_sql}) / 86400000000) AS INTEGER) AS DATE)"
