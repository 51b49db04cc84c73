"""Parquet tables, partitioned tables, JSON exports and table unions."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NullType, StructType

# Microsecond time text for JSON exports (Spark's default keeps milliseconds).
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
JSON_TIMESTAMP_NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Scan a Parquet table (file or folder)."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def read_partitioned(spark: SparkSession, path: str) -> DataFrame:
    """Scan a partitioned Parquet table; partition values come back from folder names.

    ``event_date=...`` folders are read back as DATE; the NULL day comes from
    Hive's default-partition folder. Filters on the partition column prune
    folders before any file is opened.
    """
    stored = spark.read.option("basePath", path).parquet(path)
    # Where the NULL day is the only one, no folder name tells the column's type.
    untyped = {f.name: F.col(f.name).cast("date") for f in stored.schema.fields if isinstance(f.dataType, NullType)}
    return stored.withColumns(untyped) if untyped else stored


def _is_missing_path(error: AnalysisException) -> bool:
    condition = error.getCondition() if hasattr(error, "getCondition") else error.getErrorClass()
    return condition == "PATH_NOT_FOUND"


def read_table_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Load a table with a declared schema, or no rows when nothing is there yet.

    Only a missing path gives the empty result; any other failure is raised.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if not _is_missing_path(error):
            raise
        return spark.createDataFrame([], schema)


def folder_numbers(spark: SparkSession, path: str, name: str, finished: bool = False) -> list[int]:
    """Every N that has a folder ``name=N`` in ``path``, in order; none if there is no such path.

    ``finished`` leaves out folders whose write has not been completed.
    """
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return []
    found = [f.getPath() for f in fs.listStatus(folder) if f.getPath().getName().startswith(f"{name}=")]
    if finished:
        found = [p for p in found if fs.exists(p.suffix("/_SUCCESS"))]
    return sorted(int(p.getName().removeprefix(f"{name}=")) for p in found)


def _counted(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    observation = Observation(name)
    return df.observe(observation, F.count(F.lit(1)).alias("rows")), observation


def write_table(df: DataFrame, path: str) -> int:
    """Replace the Parquet table at ``path``; returns the rows written.

    The row count is observed while writing, not by a second scan.
    """
    counted, observation = _counted(df, "write_table")
    counted.write.mode("overwrite").parquet(path)
    return int(observation.get["rows"])


def write_partitioned(df: DataFrame, path: str, by: str = "event_date", dynamic: bool = False,
                      rebalance: bool = True) -> int:
    """Write a table with one folder per value of ``by``; returns the rows written.

    Rows are rebalanced on ``by`` first, so each day is written by few tasks
    (few files) while adaptive execution still splits a very large day.
    ``dynamic=False`` replaces the whole table; ``dynamic=True`` replaces only
    the folders present in ``df`` and leaves the others untouched.
    ``rebalance=False`` spares the shuffle for rows read from a table that is stored by ``by`` already.
    """
    counted, observation = _counted(df.hint("rebalance", by) if rebalance else df, "write_partitioned")
    (
        counted.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic" if dynamic else "static")
        .partitionBy(by)
        .parquet(path)
    )
    return int(observation.get["rows"])


def export_json_shards(df: DataFrame, path: str, max_rows: int = 200, seed: int = 42, key: str = "event_id") -> int:
    """Write a table as UTF-8 JSON Lines files of at most ``max_rows`` rows each.

    Rows go out in a pseudo-random order fixed by ``seed`` and ``key`` (a
    distributed range sort on a 64-bit hash), so files are not in time order
    yet a rerun writes the same order. Times keep microseconds and every run
    writes fresh, uniquely named files. Returns the rows written.
    """
    shuffled = df.orderBy(F.xxhash64(F.lit(seed), F.col(key)).asc(), F.col(key).asc_nulls_last())
    counted, observation = _counted(shuffled, "export_json_shards")
    (
        counted.write.mode("errorifexists")
        .option("maxRecordsPerFile", max_rows)
        .option("timestampFormat", JSON_TIMESTAMP_FORMAT)
        .option("timestampNTZFormat", JSON_TIMESTAMP_NTZ_FORMAT)
        .option("encoding", "UTF-8")
        .json(path)
    )
    return int(observation.get["rows"])


def read_json_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files written by :func:`export_json_shards` back with a declared schema."""
    return (
        spark.read.schema(schema)
        .option("timestampFormat", JSON_TIMESTAMP_FORMAT)
        .option("timestampNTZFormat", JSON_TIMESTAMP_NTZ_FORMAT)
        .json(path)
    )


def union_tables(*frames: DataFrame) -> DataFrame:
    """Stack tables by column name, keeping duplicates; absent columns are NULL."""
    if not frames:
        raise ValueError("union_tables needs at least one DataFrame")
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out
