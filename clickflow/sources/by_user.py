"""Clean events stored for look-up by user.

Users are dealt to buckets by hash, with a folder for each, and rows are sorted by user within it. So a
look-up lists only the folders of the users asked for, and within them Parquet's ranges and Bloom filters tell which
blocks to read. A user with very many events spreads over several files of the same bucket.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.sources.tables import read_table

# The folders' column ends with the number of buckets, so that readers needn't be told.
_PREFIX = "user_bucket_of_"
# More users than this are matched by a join.
LISTED = 200


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("user_id"), F.lit(buckets)).cast("int")


def store_by_user(events: DataFrame, path: str, buckets: int = 64) -> None:
    """Replace the table at ``path`` by ``events``. A bucket should hold a few files: choose ``buckets`` by the table's size."""
    name = f"{_PREFIX}{buckets}"
    order = [name, "user_id", "event_id"]
    (
        events.withColumn(name, _bucket(buckets)).repartitionByRange(*order).sortWithinPartitions(*order)
        .write.mode("overwrite").option("parquet.bloom.filter.enabled#user_id", "true").partitionBy(name).parquet(path)
    )


def user_history(spark: SparkSession, path: str, users: Iterable[str]) -> DataFrame:
    """All stored events of ``users``, each once, with the columns they were stored with. Ids match exactly."""
    stored = read_table(spark, path)
    name = next(c for c in stored.columns if c.startswith(_PREFIX))
    ids = sorted(set(users))
    wanted = spark.createDataFrame([(u,) for u in ids], "user_id string")
    folders = wanted.select(_bucket(int(name.removeprefix(_PREFIX))).alias("bucket")).distinct().collect()
    near = stored.filter(F.col(name).isin([r["bucket"] for r in folders])).drop(name)
    if len(ids) <= LISTED:
        return near.filter(F.col("user_id").isin(ids))
    return near.join(wanted, "user_id", "left_semi").select(*near.columns)


USER_HISTORY_SQL = "SELECT * FROM silver_events WHERE user_id = 'user_1'"
