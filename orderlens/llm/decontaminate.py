"""Finding benchmark items in training documents by spaced seeds.

A seed is a hash of some tokens of a short stretch of text; the mask says which
positions count, the others may differ. Every stretch of every document is
looked up among the benchmark's seeds. A hit proposes an alignment of a document
and an item; along it all tokens of both are compared, so passages with
substituted words are found too, as long as one seed is left whole.

Tokens are runs of letters and digits in lower case. A document and an item
overlap if, in one alignment, at least half of the item's tokens agree (8 at
least, or all of a shorter item's), or if 10 of any 13 tokens in a row do.
Items with fewer tokens than a mask's length are too short to recognise and
match nothing; null and empty texts neither.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import broadcast_within, corpus_table, free_name, stored

TOKEN = r"[\p{L}\p{N}]+"
#: Positions that count, by mask.
MASKS = ((0, 1, 2, 3, 4), (0, 1, 3, 5, 6), (0, 2, 3, 6, 7))
STRETCH, STRETCH_AGREES = 13, 10
MIN_AGREES = 8
#: Benchmark seeds broadcast at a time; more are looked up in further passes.
SEEDS_PER_PASS = 2_000_000
#: More alignments than these are joined with their documents by a shuffle.
BROADCAST_ALIGNMENTS = 200_000


def tokens(text: Column) -> Column:
    """The hashes of a text's tokens, in order."""
    words = F.regexp_extract_all(F.lower(text), F.lit(TOKEN), F.lit(0))
    return F.transform(F.coalesce(words, F.array().cast("array<string>")), lambda w: F.xxhash64(w))


def _seeds(texts: DataFrame, id_col: str) -> DataFrame:
    """Every seed of every (id, words) row: id, seed hash, mask number, place of its first token."""
    hashed = []
    for number, mask in enumerate(MASKS):
        picked = ", ".join(f"get(words, place + {p})" for p in mask)
        hashed.append(f"if(place + {mask[-1]} < size(words), xxhash64({number}, {picked}), null)")
    placed = texts.selectExpr(id_col, "words", "explode(slice(sequence(0, size(words)), 1, size(words))) AS place")
    return (placed.selectExpr(id_col, "place", f"posexplode(array({', '.join(hashed)})) AS (mask, seed)")
            .where(F.col("seed").isNotNull()))


def overlaps(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """(doc_id, item_id, agreeing, item_tokens): each document and item that overlap, once."""
    items = stored(benchmark.select("item_id", tokens(F.col("text")).alias("item_words")))
    seeds = stored(_seeds(items.withColumnRenamed("item_words", "words"), "item_id").withColumnRenamed("place", "item_place"))
    passes = max(1, math.ceil(seeds.count() / SEEDS_PER_PASS))
    # The text's hash tells documents with the same id, or none, apart.
    texts = docs.select(F.struct(F.col(id_col).alias("doc_id"), F.xxhash64("text").alias("content")).alias("doc"), "text")
    looked_up = _seeds(texts.select("doc", tokens(F.col("text")).alias("words")), "doc")
    hits = None
    for n in range(passes):
        part = seeds.where(F.pmod("seed", F.lit(passes)) == n) if passes > 1 else seeds
        found = (looked_up.join(F.broadcast(part), ["seed", "mask"])
                 .select("doc", "item_id", (F.col("place") - F.col("item_place")).alias("shift")))
        hits = found if hits is None else hits.unionByName(found)
    alignments = stored(hits.distinct())
    aligned = (texts.join(broadcast_within(alignments, BROADCAST_ALIGNMENTS), "doc")
               .select("doc.doc_id", "item_id", "shift", tokens(F.col("text")).alias("words"))
               .join(items, "item_id").withColumn("item_tokens", F.size("item_words"))
               .withColumn("agreeing", F.expr("filter(sequence(0, item_tokens - 1), "
                                              "p -> get(words, p + shift) = get(item_words, p))")))
    stretch = F.exists("agreeing", lambda p: F.size(F.filter(
        "agreeing", lambda q: (q >= p) & (q < p + STRETCH))) >= STRETCH_AGREES)
    enough = F.greatest(F.ceil(F.col("item_tokens") / 2), F.least(F.lit(MIN_AGREES), F.col("item_tokens")))
    return (aligned.where((F.size("agreeing") >= enough) | stretch)
            .groupBy("doc_id", "item_id").agg(F.max(F.size("agreeing")).alias("agreeing"),
                                              F.max("item_tokens").alias("item_tokens")))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The documents that overlap no benchmark item, with their own columns."""
    key = free_name(docs, "_found")
    found = overlaps(docs, benchmark, id_col).select(F.col("doc_id").alias(key)).distinct()
    return docs.join(found, F.col(id_col).eqNullSafe(F.col(key)), "left_anti")


def benchmark_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark items that each document contains."""
    return overlaps(corpus_table(spark, tables_dir, "documents"), corpus_table(spark, tables_dir, "benchmark"))
