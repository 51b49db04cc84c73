"""Small helpers the corpus operators share: stored intermediate tables,
column names that cannot clash, and gapless places within groups."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.session import work_dir


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the session's shared folder and read it back.

    Later steps start from the stored copy, so a lost executor repeats no
    earlier work and cannot change rows already counted. Spark also knows the
    stored size, and so broadcasts the table in joins only if it is small.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores appended until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def without(df: DataFrame, *names: str) -> list[Column]:
    """The columns of ``df`` but for those whose names an operator is about to add."""
    added = {n.lower() for n in names}
    return [F.col(f"`{c}`") for c in df.columns if c.lower() not in added]


def once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Inner join of ``rows`` with ``groups``, a stored table of one row per ``key`` and its number of rows, ``size``.

    Groups with more than a thousandth of all rows, of which there are fewer than a thousand, are broadcast, so
    none is gathered in one task. Only the rows of the others are shuffled.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    is_large = F.col(size) * 1000 > total
    large = groups.filter(is_large)
    others = rows.join(F.broadcast(large.select(key)), key, "left_anti").join(groups.filter(~is_large), key)
    return rows.join(F.broadcast(large), key).unionByName(others)


def place_in_group(rows: DataFrame, group: str, cell: str, order: list[str], name: str) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... without gaps within each ``group``.

    ``cell`` splits every group into parts of a bounded share, so a group with
    a third of all rows is still numbered by many tasks: rows are numbered
    within their cell and start where the group's earlier cells end. ``rows``
    must be a stored table; rows equal in ``order`` are interchangeable.
    """
    sizes = rows.groupBy(group, cell).agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(group).orderBy(cell).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(group, cell, F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
    within = Window.partitionBy(group, cell).orderBy(*order)
    return (
        rows.join(starts, [group, cell])
        .withColumn(name, F.col("_start") + F.row_number().over(within) - 1)
        .drop("_start")
    )
