"""Quality rules: figures of each text, and lines that many documents of a host share.

Menus, notices and templates show up as lines that stand in many documents of
one host. Every line is normalised and hashed, the documents holding it are
counted per host, and lines above the limits are taken out. A document that
keeps too little of its text is rejected. Texts are split and counted with
Spark's array functions; only line hashes with counts are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.llm.tables import free_name, once, store

# White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACE), "")


def repeated_words(words: Column) -> Column:
    """How many words stand in a three-word window that occurs twice or more in the text.

    Windows are hashed to 64 bits and sorted with their places; the places of
    hashes equal to a neighbour are those of repeated windows. Each adds the
    words that no earlier repeated window has covered.
    """
    windows = F.transform(
        F.when(F.size(words) >= 3, F.sequence(F.lit(0), F.size(words) - 3)).otherwise(F.array().cast("array<int>")),
        lambda i: F.struct(
            F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i")),
    )

    def places(found: Column) -> Column:
        same = lambda i, j: F.coalesce(F.get(found, i)["h"] == F.get(found, j)["h"], F.lit(False))
        kept = F.filter(found, lambda w, i: same(i, i - 1) | same(i, i + 1))
        return F.sort_array(F.transform(kept, lambda w: w["i"]))

    covered = lambda at: F.aggregate(
        at, F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
        lambda seen, i: F.struct((seen["n"] + F.least(i - seen["last"], F.lit(3))).alias("n"), i.alias("last")),
        lambda seen: seen["n"],
    )
    return once(F.sort_array(windows), lambda found: covered(places(found)))


def text_figures(text: Column) -> Column:
    """Struct of the figures that single texts are judged by; a NULL text is empty."""
    whole = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return once(words_of(whole), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        (F.length(whole) - F.length(F.regexp_replace(whole, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        once(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines"),
        repeated_words(words).cast("long").alias("n_repeat_words"),
    ))


def hashed_lines(text: Column) -> Column:
    """The text's lines as (hash, words, chars): lower case, digits as one, white space and punctuation dropped from hash and chars."""
    plain = lambda line: F.regexp_replace(F.regexp_replace(F.lower(line), r"\p{N}+", "0"), r"[\s\p{P}\p{S}]+", " ")
    return F.filter(
        F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: once(F.trim(plain(line)), lambda bare: F.struct(
            F.xxhash64(bare).alias("line"), F.size(words_of(line)).alias("words"), F.length(bare).alias("chars")))),
        lambda line: line["words"] > 0,
    )


def judge_documents(docs: DataFrame, host: str = "source", text: str = "text", min_words: int = 50,
                    max_repeated: float = 0.5, min_documents: int = 20, max_share: float = 0.02,
                    min_left: float = 0.3, long_line: int = 60, list_lines: bool = False) -> DataFrame:
    """The figures of every document, and whether it is ``kept``.

    A document fails by itself (``base_failed``) with fewer than ``min_words``
    words or more than ``max_repeated`` of them in repeated windows. A line is
    frequent on a host if at least ``min_documents`` of its documents hold it. Lines
    under ``long_line`` characters recur by chance, and the more the larger the host: more than
    ``max_share`` of its documents must hold these too. A document whose other lines keep
    less than ``min_left`` of its words is depleted and not kept.

    Returns doc_id, the figures, base_failed, n_frequent_words and kept, one row per
    input row, repeated rows included; with ``list_lines`` also frequent_lines, the hashes of the
    document's frequent lines. NULL hosts count as one host; NULL texts are empty and fail.
    """
    judged = store(
        docs.select("doc_id", F.col(host).alias("host"), text_figures(F.col(text)).alias("f"),
                    hashed_lines(F.col(text)).alias("lines"))
        .select("doc_id", "host", "f.*", "lines", F.monotonically_increasing_id().alias("row")),
        "line-figures",
    )
    held = judged.select("row", "host", F.explode("lines").alias("l")).select("row", "host", "l.line", "l.words")
    # A document counts once for a line it repeats.
    different = lambda long: F.transform(
        F.array_distinct(F.transform(F.filter("lines", lambda l: (l["chars"] >= long_line) == F.lit(long)), lambda l: l["line"])),
        lambda line: F.struct(line.alias("line"), F.lit(long).alias("long")))
    single = judged.select("host", F.explode(F.concat(different(True), different(False))).alias("l")).select("host", "l.*")
    documents = judged.groupBy("host").agg(F.count(F.lit(1)).alias("documents"))
    counts = single.groupBy("host", "line").agg(F.count(F.lit(1)).alias("holders"), F.max("long").alias("long")).filter(
        F.col("holders") >= min_documents)
    same_host = counts["host"].eqNullSafe(documents["host"])
    frequent = store(
        counts.join(documents, same_host).filter(F.col("long") | (F.col("holders") > max_share * F.col("documents")))
        .select(counts["host"].alias("on_host"), F.col("line").alias("frequent")),
        "frequent-lines",
    )
    listed = [F.collect_set("line").alias("frequent_lines")] if list_lines else []
    removed = (
        held.join(frequent, (F.col("line") == F.col("frequent")) & F.col("host").eqNullSafe(F.col("on_host")))
        .groupBy("row").agg(F.sum("words").alias("n_frequent_words"), *listed)
    )
    words, gone = F.col("n_words"), F.coalesce("n_frequent_words", F.lit(0)).cast("long")
    failed = (words < min_words) | (F.col("n_repeat_words") > max_repeated * words)
    return (
        judged.drop("lines", "host").join(removed, "row", "left")
        .withColumn("n_frequent_words", gone)
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (words - F.col("n_frequent_words") >= min_left * words))
        .drop("row")
    )


def without_lines(text: Column, hashes: Column) -> Column:
    """The text without the lines whose hashes stand in the array ``hashes``."""
    found = lambda line: F.get(hashed_lines(line), F.lit(0))["line"]
    kept = lambda line: ~F.coalesce(F.array_contains(hashes, found(line)), F.lit(False))
    return F.array_join(F.filter(F.split(text, "\n"), kept), "\n")


def clean_documents(docs: DataFrame, host: str = "source", text: str = "text", **limits) -> DataFrame:
    """The documents that pass :func:`judge_documents`, their texts without the frequent lines.

    All other columns stay as they are; ``limits`` are those of :func:`judge_documents`.
    """
    row, judged, frequent = (free_name(docs, name) for name in ("_row", "_judged", "_frequent"))
    stored = store(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    asked = stored.select(F.col(row).alias("doc_id"), F.col(host).alias("host"), F.col(text).alias("text"))
    verdicts = judge_documents(asked, host="host", list_lines=True, **limits).filter("kept").select(
        F.col("doc_id").alias(judged), F.col("frequent_lines").alias(frequent))
    cleaned = F.when(F.size(frequent) > 0, without_lines(F.col(text), F.col(frequent))).otherwise(F.col(text))
    return stored.join(verdicts, F.col(row) == F.col(judged)).withColumn(text, cleaned).select(*docs.columns)
