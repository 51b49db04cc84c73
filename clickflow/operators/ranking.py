"""Global row positions, seeded shuffles and top-k.

A global ``row_number()`` without a partition moves every row into one task.
:func:`with_position` instead sorts with Spark's range-partitioned sort,
writes the sorted rows once to the shared work folder (so a lost executor
cannot change which rows a partition holds), counts rows per partition and
adds each partition's offset. Only one row per partition meets in a single
task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.session import work_dir

_PART = "_part"
_ROW = "_row_id"


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add ``name``: 1, 2, ... in ``order`` over the whole DataFrame (INT-free: BIGINT).

    ``order`` must be a total order for the positions to be repeatable.
    """
    columns = df.columns
    path = work_dir(df.sparkSession, "positions")
    tagged = df.orderBy(*order).select(
        "*", F.spark_partition_id().alias(_PART), F.monotonically_increasing_id().alias(_ROW))
    tagged.write.parquet(path)
    tagged = df.sparkSession.read.schema(tagged.schema).parquet(path)
    # One row per partition: its size and first row id; offsets are running
    # sums over partitions in order. Bounded by the partition count.
    sizes = tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias("_n"), F.min(_ROW).alias("_first"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_PART, "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return tagged.join(F.broadcast(offsets), _PART).select(
        *columns, (F.col("_offset") + F.col(_ROW) - F.col("_first") + 1).alias(name)
    )


def top_n(df: DataFrame, order: Sequence[Column], n: int, name: str = "position") -> DataFrame:
    """The first ``n`` rows in ``order`` with positions 1..n.

    ``orderBy().limit()`` plans as a distributed top-k (each task keeps its
    best ``n``), so only ``n`` rows per task move; numbering n rows is local.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int,
                    name: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group with ranks 1..n.

    ``row_number() <= n`` over a partitioned window gets a partial group limit
    before the shuffle, so a hot group sends at most ``n`` rows per map task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= n)


def shuffle_events(df: DataFrame, seed: int = 42, key: str = "event_id", name: str = "position") -> DataFrame:
    """Every row once with ``position``, a permutation of 1..n fixed by ``seed`` and ``key``.

    The order is a 64-bit hash of (seed, key), ties broken by the key itself,
    so it is the same on any cluster or partitioning and uncorrelated with time.
    """
    h = F.xxhash64(F.lit(seed), F.col(key))
    return with_position(df, [h.asc(), F.col(key).asc_nulls_last()], name)
