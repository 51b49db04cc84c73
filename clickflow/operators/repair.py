"""Mending raw rows whose price or quantity was sent as text.

The readers keep such a value out of its column and the whole line in
``_corrupt_record``. Where the text is a number all the same, the value can be
put back, and the purchase counts as revenue again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.model import BRONZE_COLUMNS, CORRUPT_COLUMN, EVENT_FIELDS
from clickflow.sources.json_events import object_fields

# A number as JSON writes it, and an integer.
NUMBER = r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?"
INTEGER = r"-?[0-9]+"


def repair_mistyped_rows(bronze: DataFrame) -> DataFrame:
    """``bronze`` with each price and quantity that was sent as the text of a number set to that number.

    ``_corrupt_record`` becomes NULL where nothing else is wrong with the line. All
    other values and rows stay as they are, so repairing twice changes nothing more.
    """
    sent = F.col("_sent")
    kind = {name: F.schema_of_variant(sent[name]) for name in EVENT_FIELDS}

    def mended(name: str, pattern: str, to: str):
        text = F.when(kind[name] == "STRING", F.try_variant_get(sent[name], "$", "string"))
        return F.when(text.rlike(rf"^{pattern}\z"), text.try_cast(to))

    price, quantity = F.col("_price"), F.col("_quantity")
    right = {name: kind[name] == "STRING" for name in EVENT_FIELDS} | {
        "price": price.isNotNull() | kind["price"].rlike("^(BIGINT|DECIMAL|FLOAT|DOUBLE)"),
        "quantity": quantity.isNotNull()
        | (kind["quantity"] == "BIGINT") & F.try_variant_get(sent["quantity"], "$", "int").isNotNull(),
    }
    # Fields that are absent or null are fine.
    clean = reduce(lambda a, b: a & b, [kind[n].isNull() | (kind[n] == "VOID") | right[n] for n in EVENT_FIELDS])
    mistyped = F.coalesce(kind["price"] == "STRING", F.lit(False)) | F.coalesce(kind["quantity"] == "STRING", F.lit(False))
    number = mended("price", NUMBER, "double")
    return (
        bronze.withColumn("_sent", object_fields(F.col(CORRUPT_COLUMN), EVENT_FIELDS))
        .withColumn("_price", F.when(F.abs(number) < float("inf"), number))
        .withColumn("_quantity", mended("quantity", INTEGER, "int"))
        .withColumn(CORRUPT_COLUMN, F.when(~(mistyped & clean), F.col(CORRUPT_COLUMN)))
        .withColumn("price", F.coalesce(price, "price"))
        .withColumn("quantity", F.coalesce(quantity, "quantity"))
        .select(*bronze.columns)
    )


def _repair_sql() -> str:
    kind = lambda name: f"json_type(sent, '$.{name}')"
    text = lambda name: f"json_extract_string(sent, '$.{name}')"
    fine = [f"coalesce({kind(f)} IN ('VARCHAR', 'NULL'), true)" for f in EVENT_FIELDS[:9]]
    values = {"price": "coalesce(new_price, price) AS price", "quantity": "coalesce(new_quantity, quantity) AS quantity",
              CORRUPT_COLUMN: f"CASE WHEN NOT (mistyped AND clean) THEN {CORRUPT_COLUMN} END AS {CORRUPT_COLUMN}"}
    return f"""
SELECT {', '.join(values.get(c, c) for c in BRONZE_COLUMNS)}
FROM (
  SELECT *,
    coalesce({kind('price')} = 'VARCHAR' OR {kind('quantity')} = 'VARCHAR', false) AS mistyped,
    {' AND '.join(fine)}
      AND (new_price IS NOT NULL OR coalesce({kind('price')} IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL'), true))
      AND (new_quantity IS NOT NULL OR coalesce({kind('quantity')} = 'NULL'
        OR {kind('quantity')} IN ('BIGINT', 'UBIGINT') AND TRY_CAST({text('quantity')} AS INTEGER) IS NOT NULL, true)) AS clean
  FROM (
    SELECT *,
      CASE WHEN {kind('price')} = 'VARCHAR' AND regexp_full_match({text('price')}, '{NUMBER}')
             AND isfinite(TRY_CAST({text('price')} AS DOUBLE)) THEN TRY_CAST({text('price')} AS DOUBLE) END AS new_price,
      CASE WHEN {kind('quantity')} = 'VARCHAR' AND regexp_full_match({text('quantity')}, '{INTEGER}')
           THEN TRY_CAST({text('quantity')} AS INTEGER) END AS new_quantity
    FROM (
      SELECT *, CAST(CASE WHEN json_valid({CORRUPT_COLUMN})
        AND json_type(CASE WHEN json_valid({CORRUPT_COLUMN}) THEN {CORRUPT_COLUMN} END) = 'OBJECT' THEN {CORRUPT_COLUMN} END AS JSON) AS sent
      FROM bronze_events
    )
  )
)
"""


REPAIR_MISTYPED_ROWS_SQL = _repair_sql()
