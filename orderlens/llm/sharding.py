"""Cutting a corpus into shards of bounded size by extendible hashing.

Documents are hashed by id. A bucket holds the documents whose hashes share
their first bits; only a bucket above the byte limit is split on one more bit.
The directory maps hash prefixes of one common length to buckets, so placing a
document is one lookup, and a grown corpus moves only documents of split buckets.

A null text has no bytes. A document above the limit gets a bucket of its own.
Rows that share an id stay together unless they exceed the limit together;
then each is hashed on its own.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import broadcast_within, corpus_table, free_name, stored

SHARD_BYTES = 64 * 1024 * 1024
BROADCAST_CELLS = 500_000
_HASH_BITS = 63


def _prefix(slot: Column, bits: int) -> Column:
    """The first ``bits`` of a 63-bit hash."""
    return F.shiftright(slot, _HASH_BITS - bits)


def bucket_directory(slots: DataFrame, max_bytes: int) -> tuple[DataFrame, int]:
    """(slot, n_bytes) rows -> (directory, its prefix length in bits).

    The directory has one row per used prefix: cell, shard, shard_bytes,
    shard_rows. A shard's number is its prefix behind a leading 1.
    """
    total = slots.agg(F.coalesce(F.sum("n_bytes"), F.lit(0))).first()[0]
    bits = min(_HASH_BITS - 1, max(1, math.ceil(math.log2(max(1, total / max_bytes))) + 3))
    while True:
        cells = stored(slots.groupBy(_prefix(F.col("slot"), bits).alias("cell"))
                       .agg(F.sum("n_bytes").alias("n_bytes"), F.count(F.lit(1)).alias("n_rows")))
        oversized = (F.col("n_bytes") > max_bytes) & (F.col("n_rows") > 1)
        if bits == _HASH_BITS - 1 or cells.where(oversized).isEmpty():
            break
        bits = min(_HASH_BITS - 1, bits + 4)
    above = cells.select("*", F.explode(F.sequence(F.lit(0), F.lit(bits))).alias("depth"))
    above = above.withColumn("bucket", F.expr(f"shiftright(cell, {bits} - depth) + shiftleft(1L, depth)"))
    fitting = (above.groupBy("depth", "bucket")
               .agg(F.sum("n_bytes").alias("shard_bytes"), F.sum("n_rows").alias("shard_rows"))
               .where((F.col("shard_bytes") <= max_bytes) | (F.col("shard_rows") == 1) | (F.col("depth") == bits)))
    placed = above.select("cell", "depth", "bucket").join(fitting, ["depth", "bucket"])
    first = F.min(F.struct("depth", F.col("bucket").alias("shard"), "shard_bytes", "shard_rows")).alias("leaf")
    return placed.groupBy("cell").agg(first).select("cell", "leaf.shard", "leaf.shard_bytes", "leaf.shard_rows"), bits


def assign_shards(docs: DataFrame, max_bytes: int = SHARD_BYTES, id_col: str = "doc_id") -> DataFrame:
    """The documents with shard, shard_bytes and shard_rows (replacing columns of these names)."""
    docs = docs.drop("shard", "shard_bytes", "shard_rows")
    slot, cell = free_name(docs, "_slot"), free_name(docs, "_cell")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    hashed = docs.withColumn(slot, F.shiftrightunsigned(F.xxhash64(id_col), 1))
    slots = stored(hashed.select(F.col(slot).alias("slot"), size.alias("n_bytes")))
    heavy = stored(slots.groupBy("slot").agg(F.sum("n_bytes").alias("n"), F.count(F.lit(1)).alias("rows"))
                   .where((F.col("n") > max_bytes) & (F.col("rows") > 1)).select(F.col("slot").alias(cell)))
    if not heavy.isEmpty():
        # Row numbers can change when a lost task reruns, so these rows are stored with theirs.
        own = F.shiftrightunsigned(F.xxhash64(slot, F.monotonically_increasing_id()), 1)
        hashed = stored(hashed.join(heavy, F.col(slot) == F.col(cell), "left")
                        .withColumn(slot, F.when(F.col(cell).isNull(), F.col(slot)).otherwise(own)).drop(cell))
        slots = hashed.select(F.col(slot).alias("slot"), size.alias("n_bytes"))
    directory, bits = bucket_directory(slots, max_bytes)
    directory = broadcast_within(stored(directory), BROADCAST_CELLS).withColumnRenamed("cell", cell)
    return hashed.join(directory, _prefix(F.col(slot), bits) == F.col(cell)).drop(slot, cell)


def shard_assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of each document, with the shard's bytes and documents."""
    docs = corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    return assign_shards(docs).select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                                      "shard", "shard_bytes", "shard_rows")
