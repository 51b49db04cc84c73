"""Which fields and value types producers really send, before a fixed schema is applied."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.model import EVENT_FIELDS

JSON_TYPES = {str: "string", bool: "boolean", float: "number", dict: "object", list: "array", type(None): "null"}
EXPECTED = {name: "number" if name in ("price", "quantity") else "string" for name in EVENT_FIELDS}


def _not_json(name: str) -> None:
    raise ValueError(f"{name} is no JSON number")


def field_types(line: str | None) -> dict[str, str]:
    """The JSON type of each top-level field of a line, and ``absent`` for event fields it lacks.

    Nothing for a line that is not a JSON object. A repeated name counts with its last value.
    """
    try:
        found = json.loads(line or "", parse_int=float, parse_constant=_not_json)
    except (ValueError, RecursionError):
        return {}
    if not isinstance(found, dict):
        return {}
    # Half a surrogate pair, which an escape may spell, cannot be stored as text.
    types = {name.encode(errors="replace").decode(): JSON_TYPES[type(value)] for name, value in found.items()}
    return dict.fromkeys(EVENT_FIELDS, "absent") | types


def schema_drift(lines: DataFrame) -> DataFrame:
    """One row per field and JSON type found in ``lines`` (file_path, line).

    Returns field, json_type, lines, first_file (the smallest path) and expected: whether the event schema
    takes such a value. Missing event fields have the type ``absent``. Lines that are not whole JSON objects do not count.

    Spark's own JSON functions refuse objects that repeat a name, so each task reads its lines in Python; only
    one row per field, type and file of a batch goes on to the aggregation.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(name, kind, path) for path, line in zip(batch["file_path"], batch["line"])
                     for name, kind in field_types(line).items()]
            sent = pd.DataFrame(found, columns=["field", "json_type", "file_path"], dtype=object)
            yield sent.groupby(["field", "json_type", "file_path"], dropna=False).size().reset_index(name="lines")

    sent = lines.select("file_path", "line").mapInPandas(read, "field string, json_type string, file_path string, lines long")
    wanted = F.lit(False)
    for name, kind in EXPECTED.items():
        wanted |= (F.col("field") == name) & F.col("json_type").isin(kind, "null", "absent")
    return sent.groupBy("field", "json_type").agg(F.sum("lines").alias("lines"), F.min("file_path").alias("first_file")).withColumn(
        "expected", wanted)


SCHEMA_DRIFT_SQL = f"""
WITH objects AS (
  SELECT row_number() OVER () AS id, file_path, CAST(line AS JSON) AS object
  FROM event_landing WHERE json_valid(line) AND json_type(CASE WHEN json_valid(line) THEN line END) = 'OBJECT'
), event_fields AS (
  SELECT unnest({[*EXPECTED]}) AS field, unnest({[*EXPECTED.values()]}) AS wanted
), sent AS (
  SELECT o.id, o.file_path, e.key AS field, last(e.type ORDER BY e.id) AS type
  FROM objects o, json_each(o.object) e GROUP BY ALL
), typed AS (
  SELECT file_path, field, CASE type WHEN 'VARCHAR' THEN 'string' WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
    WHEN 'NULL' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean' ELSE 'number' END AS json_type
  FROM sent
  UNION ALL
  SELECT o.file_path, f.field, 'absent' FROM objects o CROSS JOIN event_fields f ANTI JOIN sent s ON s.id = o.id AND s.field = f.field
)
SELECT t.field, json_type, count(*) AS lines, min(file_path) AS first_file,
  coalesce(any_value(json_type IN ('null', 'absent', f.wanted)), false) AS expected
FROM typed t LEFT JOIN event_fields f ON f.field = t.field GROUP BY t.field, json_type
"""
