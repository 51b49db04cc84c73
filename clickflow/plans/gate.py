"""A check of landing files before ingestion: files with too many bad lines are held back."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.model import CORRUPT_COLUMN, REQUIRED_KEYS
from clickflow.session import work_dir
from clickflow.sources import json_events, lineage, tables


def check_files(spark: SparkSession, landing: str, max_bad_share: float = 0.03) -> DataFrame:
    """One row per landing file: source_file, lines, bad_lines and admitted.

    Blank lines do not count. A line is bad if it is corrupt or lacks one of the keys that a clean event needs.
    A file of blank lines is admitted; Spark passes over files of no bytes, which have no row.
    """
    bad = reduce(lambda a, b: a | b, [F.col(key).isNull() for key in REQUIRED_KEYS], F.col(CORRUPT_COLUMN).isNotNull())
    counts = lineage.with_source_file(json_events.read_json_events(spark, landing)).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(bad).alias("bad_lines"))
    # Only the names are read here; files without lines have no rows above.
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(landing)
    names = lineage.with_source_file(files).select("source_file")
    return names.join(counts, "source_file", "left").na.fill(0, ["lines", "bad_lines"]).withColumn(
        "admitted", (F.col("lines") == 0) | (F.try_divide("bad_lines", "lines") <= max_bad_share))


def gate_landing_files(spark: SparkSession, landing: str, bronze: str, quarantine: str, max_bad_share: float = 0.03) -> DataFrame:
    """Write the admitted files' rows to bronze and the held files' lines to the quarantine table; returns the verdicts.

    Both tables are replaced, so checking the same files again changes nothing, and a run that failed is
    simply repeated. The verdicts are stored first: a file that arrives meanwhile is in neither table until the next run.
    Bronze holds all lines of an admitted file, bad ones too. The quarantine has file_path (below the landing folder) and line.
    """
    path = work_dir(spark, "file-verdicts")
    tables.write_table(check_files(spark, landing, max_bad_share), path)
    verdicts = tables.read_table(spark, path)
    rows = lineage.with_lineage(json_events.read_json_events(spark, landing))
    tables.write_table(rows.join(verdicts.filter("admitted"), "source_file", "left_semi").select(*rows.columns), bronze)
    lines = lineage.with_source_file(json_events.read_lines(spark, landing))
    held = lines.join(verdicts.filter("NOT admitted"), "source_file", "left_semi")
    name = lineage.landed_name(landing).alias("file_path")
    tables.write_table(held.select(name, F.col("value").alias("line")), quarantine)
    return verdicts.select(name, "lines", "bad_lines", "admitted")
