"""Mixing the sources of a corpus to target weights.

Each source gets a target number of words, its repetition rate is that target
over its size, and every document is taken ``floor(rate)`` times plus once more
with a probability equal to the fraction. The extra copy is decided by a draw, a hash
of the document's id, so a rerun takes the same documents. The draws that win are those
up to the one at which the source's words reach its target, so a source misses its
target by half a document at most, however few documents it has.

Nulls: a null source is a source of its own, a null text has no words, and a
null id is hashed like any other value. A source without words is not taken.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import broadcast_within, corpus_table, free_name, stored, word_count

MAX_RATE = 3
WEIGHTS = (1, 2, 3)
BROADCAST_SOURCES = 200_000
#: Ranges of draws whose words are summed before documents are put in order.
RANGES = 4096


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_rate: int = MAX_RATE) -> DataFrame:
    """(source, size) rows -> one row per source: source, source_size, target.

    Sources in code-point order, null last, take the weights in turn. Targets
    share the total size by weight, but none exceeds ``max_rate`` times its
    source; what is cut off is shared again among the others. That is one
    level L with target = min(max_rate * size, L * weight): with the sources in
    order of size per weight, L is the largest of the levels that result from
    cutting off the sources before each one. The two windows see one row per
    source, never a document.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighted = per_source.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1))
    before = (Window.orderBy(F.col("source_size") / F.col("weight"), "source")
              .rowsBetween(Window.unboundedPreceding, -1))
    everyone = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    cut_size = F.coalesce(F.sum("source_size").over(before), F.lit(0)) * max_rate
    cut_weight = F.coalesce(F.sum("weight").over(before), F.lit(0))
    levels = weighted.withColumn("level", (F.sum("source_size").over(everyone) - cut_size)
                                 / (F.sum("weight").over(everyone) - cut_weight))
    level = F.max("level").over(everyone)
    return levels.select("source", "source_size",
                         F.least(F.col("source_size") * F.lit(float(max_rate)), level * F.col("weight")).alias("target"))


def _last_draws(measured: DataFrame, targets: DataFrame) -> DataFrame:
    """The targets with ``last_draw``: the documents with a draw up to it get one more copy.

    In order of their draws, documents are taken until their words make up what whole
    copies leave open. The sums are formed per source and range of draws first, so only
    the documents of one range per source are put in order.
    """
    from_key = targets.select(F.col("source").alias("of"), "source_size", "target")
    own = lambda df: F.col("of").eqNullSafe(df["source"])
    ranges = measured.groupBy("source", "range").agg(F.sum("size").alias("words"))
    needed = F.col("target") - F.floor(F.try_divide("target", "source_size")) * F.col("source_size")
    earlier = lambda *order: Window.partitionBy("source").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    crossed = (ranges.withColumn("before", F.coalesce(F.sum("words").over(earlier("range")), F.lit(0)))
               .join(F.broadcast(from_key), own(ranges)).withColumn("needed", needed)
               .where((F.col("before") <= F.col("needed")) & (F.col("needed") < F.col("before") + F.col("words")))
               .select("of", F.col("range").alias("at"), (F.col("needed") - F.col("before")).alias("open")))
    close = measured.join(F.broadcast(crossed), own(measured) & (F.col("range") == F.col("at")))
    taken = (close.withColumn("before", F.coalesce(F.sum("size").over(earlier("draw", "size")), F.lit(0)))
             .withColumn("is_taken", F.col("before") + F.col("size") / 2 <= F.col("open")))
    last = taken.groupBy("of", "at").agg(F.max(F.when(F.col("is_taken"), F.col("draw"))).alias("draw")).select(
        "of", F.coalesce("draw", F.col("at") / RANGES - 1e-18).alias("last_draw"))
    return targets.join(F.broadcast(last), own(targets), "left").drop("of")


def with_copies(docs: DataFrame, id_col: str = "doc_id", seed: int = 17) -> DataFrame:
    """Each document with a ``_mix`` struct: size, source_size, target, copies."""
    mix = free_name(docs, "_mix")
    key = free_name(docs, "_source_key")
    size = word_count(F.col("text"))
    draw = F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.lit(seed)), 11) / float(2**53)
    measured = stored(docs.select("source", size.alias("size"), draw.alias("draw"), F.floor(draw * RANGES).alias("range")))
    targets = stored(_last_draws(measured, stored(source_targets(measured))))
    targets = broadcast_within(targets, BROADCAST_SOURCES).select(
        F.col("source").alias(key), F.struct("source_size", "target", "last_draw").alias(mix))
    joined = docs.join(targets, F.col("source").eqNullSafe(F.col(key)), "left").drop(key)
    whole = F.floor(F.coalesce(F.try_divide(F.col(f"{mix}.target"), F.col(f"{mix}.source_size")), F.lit(0.0)))
    copies = (whole + F.coalesce(draw <= F.col(f"{mix}.last_draw"), F.lit(False)).cast("int")).cast("int")
    return joined.withColumn(mix, F.struct(
        size.alias("size"), F.col(f"{mix}.source_size"), F.col(f"{mix}.target"), copies.alias("copies")))


def mix_documents(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The mixed corpus: the documents' own columns, each row as often as it is taken."""
    counted = with_copies(docs, id_col)
    mix = counted.columns[-1]
    copy = free_name(counted, "_copy")
    taken = counted.where(F.col(f"{mix}.copies") > 0)
    return taken.withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(f"{mix}.copies")))).select(*docs.columns)


def mixing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the mix takes each document: size, its source's size and target, words taken."""
    docs = corpus_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return with_copies(docs).select(
        "doc_id", "_mix.size", "_mix.source_size", "_mix.target",
        (F.col("_mix.size") * F.col("_mix.copies")).alias("taken"))
