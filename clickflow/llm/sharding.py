"""Sharding by fixed virtual slots.

A record's key hashes into one of thousands of slots, for ever. A versioned
map says which shard holds each slot. The first version spreads the slots so
that shards hold nearly equal bytes; rebalancing edits the map by moving as
few slots as it needs, and only records of moved slots move.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.tables import place_in_group, store, without
from clickflow.session import hadoop_path

SLOTS = 4096


def slot_of(*keys: str, slots: int = SLOTS) -> Column:
    """The virtual slot of a record; it depends on nothing but ``keys`` and ``slots``."""
    return F.pmod(F.xxhash64(*keys), F.lit(slots)).cast("int")


def slot_bytes(records: DataFrame, slots: int = SLOTS) -> list[int]:
    """Bytes per slot of ``records`` (columns ``virtual_slot``, ``size``); the list has a fixed length."""
    sums = [0] * slots
    for row in records.groupBy("virtual_slot").agg(F.sum("size").alias("size")).collect():
        sums[row["virtual_slot"]] = row["size"] or 0
    return sums


def first_map(sizes: list[int], shards: int) -> list[int]:
    """Shard of each slot: largest slots first, each to the shard with the fewest bytes."""
    loads = [(0, shard) for shard in range(shards)]
    where = [0] * len(sizes)
    for slot in sorted(range(len(sizes)), key=lambda s: (-sizes[s], s)):
        load, shard = heapq.heappop(loads)
        where[slot] = shard
        heapq.heappush(loads, (load + sizes[slot], shard))
    return where


def rebalanced_map(where: list[int], sizes: list[int], shards: int, tolerance: float = 0.01) -> list[int]:
    """Edit a map for changed ``sizes`` or more ``shards``, moving few slots.

    Slots leave the fullest shard for the emptiest, the largest that still
    narrows the gap first, until all shards are within ``tolerance`` of the
    mean or no move narrows the gap. Fewer shards than before: slots of the
    dropped shards move, and others only as the balance needs.
    """
    where = list(where)
    loads = [0] * shards
    held: list[list[int]] = [[] for _ in range(shards)]
    homeless = []
    for slot, shard in enumerate(where):
        if shard < shards:
            loads[shard] += sizes[slot]
            held[shard].append(slot)
        else:
            homeless.append(slot)

    def put(slot: int, shard: int) -> None:
        where[slot] = shard
        loads[shard] += sizes[slot]
        held[shard].append(slot)

    for slot in sorted(homeless, key=lambda s: -sizes[s]):
        put(slot, loads.index(min(loads)))
    mean = sum(loads) / shards
    while True:
        full, empty = loads.index(max(loads)), loads.index(min(loads))
        gap = loads[full] - loads[empty]
        if loads[full] <= mean * (1 + tolerance) and loads[empty] >= mean * (1 - tolerance):
            return where
        movable = [s for s in held[full] if 0 < sizes[s] < gap]
        if not movable:
            return where
        slot = min(movable, key=lambda s: abs(gap / 2 - sizes[s]))
        held[full].remove(slot)
        loads[full] -= sizes[slot]
        put(slot, empty)


def map_table(spark: SparkSession, where: list[int], version: int) -> DataFrame:
    """The map as rows (version, virtual_slot, shard)."""
    return spark.range(1).select(
        F.lit(version).alias("version"), F.posexplode(_literal(where)).alias("virtual_slot", "shard")
    )


def save_map(spark: SparkSession, where: list[int], path: str) -> int:
    """Store ``where`` as the next version of the map at ``path`` and return that version.

    Each version is a folder of its own, so older versions stay readable.
    """
    version = max(_versions(spark, path), default=0) + 1
    map_table(spark, where, version).drop("version").coalesce(1).write.parquet(f"{path}/version={version}")
    return version


def _versions(spark: SparkSession, path: str) -> dict[int, bool]:
    """Whether each version at ``path`` was written to its end."""
    folder, fs = hadoop_path(spark, path)
    names = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
    return {int(n.removeprefix("version=")): fs.exists(hadoop_path(spark, f"{path}/{n}/_SUCCESS")[0])
            for n in names if n.startswith("version=")}


def load_versions(spark: SparkSession, path: str) -> list[int]:
    """The complete versions stored at ``path``, oldest first; none if there is no map yet."""
    return sorted(version for version, whole in _versions(spark, path).items() if whole)


def load_map(spark: SparkSession, path: str, version: int | None = None) -> list[int]:
    """Shard of each slot in one version of the map, by default the newest."""
    version = version or load_versions(spark, path)[-1]
    rows = spark.read.parquet(f"{path}/version={version}").orderBy("virtual_slot").collect()
    return [r["shard"] for r in rows]


def _literal(where: list[int]) -> Column:
    return F.split(F.lit(",".join(map(str, where))), ",").cast("array<int>")


def shard_records(records: DataFrame, where: list[int], order: list[str]) -> DataFrame:
    """Add ``shard`` and ``slot``, the record's place within its shard (0, 1, ... without gaps).

    ``records`` is a stored table with ``virtual_slot``; ``order`` lists columns that
    tell records apart. Input columns named ``shard`` or ``slot`` are replaced.
    """
    placed = records.select(*without(records, "shard", "slot"),
                            F.get(_literal(where), F.col("virtual_slot")).alias("shard"))
    return place_in_group(placed, "shard", "virtual_slot", order, "slot")


def shard_documents(docs: DataFrame, shards: int, map_path: str | None = None, slots: int = SLOTS) -> DataFrame:
    """Spread documents over ``shards`` of nearly equal bytes.

    Returns doc_id, size (UTF-8 bytes of the text and 1 for its end), text_crc32,
    virtual_slot, shard and slot. A NULL text is an empty one; documents without a
    doc_id are spread by their text, and equal texts of different documents need not share a shard. With
    ``map_path``, the newest map stored there is edited where the present sizes or ``shards`` ask for it, and an edited
    map is stored as a new version; without it the map is made anew. ``slots`` must be those of the stored map.
    """
    body = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    digest = docs.select("doc_id", (F.octet_length(body) + 1).cast("long").alias("size"), F.crc32(body).alias("text_crc32"))
    key = F.coalesce(F.col("doc_id").cast("string"), F.concat(F.lit("text "), F.col("text_crc32")))
    records = store(digest.withColumn("_key", key).withColumn("virtual_slot", slot_of("_key", slots=slots)).drop("_key"),
                    "records")
    sizes = slot_bytes(records, slots)
    spark = docs.sparkSession
    known = load_map(spark, map_path) if map_path and load_versions(spark, map_path) else None
    where = rebalanced_map(known, sizes, shards) if known else first_map(sizes, shards)
    if map_path and where != known:
        save_map(spark, where, map_path)
    return shard_records(records, where, ["doc_id", "text_crc32", "size"])
