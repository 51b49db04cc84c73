"""The corpus operators applied to stored tables: functions of (spark, folder of the tables)."""

from __future__ import annotations

from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm import class_lm, html_text, language, licenses, line_rules, mixing, neighbors, packing, sharding, simhash
from clickflow.llm import quality as quality_model
from clickflow.session import shared_root


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Documents repeated so that small sources weigh more, in shuffled order."""
    docs = _table(spark, folder, "documents")
    return mixing.mix_sources(docs, mixing.source_rates(docs, temperature=2.0))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of each document."""
    return simhash.near_duplicates(_table(spark, folder, "documents"), shingle=4, max_bits=4)


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality figures and verdict of each document."""
    return line_rules.judge_documents(_table(spark, folder, "documents"))


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence statements of each document."""
    return licenses.scan_licences(_table(spark, folder, "documents"))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents packed into sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), length=2048)


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents spread over eight shards of nearly equal bytes.

    The map of slots to shards stays under the shared root, one for each folder of tables. Later runs edit it, so that
    documents keep their shard as the table grows, but for those of the few slots that must move.
    """
    map_path = f"{shared_root(spark)}/shard-maps/{crc32(folder.encode()):08x}"
    placed = sharding.shard_documents(_table(spark, folder, "documents"), shards=8, map_path=map_path)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of each stored web page."""
    return html_text.extract_text(_table(spark, folder, "pages"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from three quarters of them."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 4 == 2
    found = language.identify_languages(docs, docs.filter(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is under a language model learned from six sevenths of them."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 7 == 2
    scored = class_lm.score_texts(docs, ~held_out)
    return scored.select("doc_id", (~F.col("trained")).alias("held_out"), *scored.columns[2:])


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return neighbors.search(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and verdict of each document."""
    return quality_model.classify(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
