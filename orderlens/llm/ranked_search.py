"""Ranked search of documents for the words of given items.

A document's score for an item adds an integer for each of the item's terms that it
holds, greater for rarer terms and for more occurrences, and lower in longer
documents. Terms are runs of letters and digits; characters outside ASCII all count as
letters, and only A-Z are lower-cased.

Terms are dealt to ``STAGES`` owners, the rarest terms to the first. Documents are
dealt to blocks. A bundle holds some items together with the scores that documents of
one block have so far. It travels from owner to owner; each owner joins it with its
terms' occurrences in the block and adds its part. Scores are never gathered for more
documents than a block has. A document leaves the bundle early only if the terms still
to come cannot lift it to the block's best ``TOP`` documents for the item, so the
result is that of a full search.

Null and empty texts have no terms and are never found. Items without terms find
nothing; the texts of rows that repeat an item's id count together. Documents that
repeat an id are ranked one by one. Rows without an id take no part. Texts of any
length are read whole. Empty tables give an empty result.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import corpus_table, stored

TOP = 20
STAGES = 4
#: Documents of a block, and about as many items in a bundle.
BLOCK_DOCS = 4096
BUNDLE_ITEMS = 256
#: Size of the table of hashed item terms that keeps most other terms out of the index.
FILTER_SLOTS = 1 << 20
CACHED_TERMS = 200_000

#: What one occurrence of a term adds per unit of its weight is always less.
_MOST = 1_000_000
_BUNDLES = ("block long, bundle long, ids array<long>, sizes array<int>, items array<long>, to_come array<long>, "
            "rows array<int>, places array<int>, scores array<long>")
#: Bytes of terms, A-Z lower-cased; all others become spaces.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in order, as UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_TERM_BYTES).split()


def _item_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = [(item, term, n) for item, text in zip(batch["item_id"], batch["text"]) for term, n in Counter(terms_of(text)).items()]
        yield pd.DataFrame(rows, columns=["item_id", "term", "repeats"])


def _index(docs: DataFrame, asked: DataFrame) -> DataFrame:
    """Blocks of documents as inverted lists: block, term, places, counts.

    Each term of a block has a row with the places and numbers of its occurrences. The
    row without a term lists the documents' ids and numbers of terms instead.
    """
    slots = asked.select((F.crc32("term") % FILTER_SLOTS).cast("int").alias("slot")).distinct().collect()
    sought = np.zeros(FILTER_SLOTS, bool)
    sought[[s["slot"] for s in slots]] = True

    def invert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first_block, n_blocks = TaskContext.get().partitionId() << 32, 0
        seen: set[bytes] = set()
        wanted: set[bytes] = set()
        ids, sizes, lists = [], [], defaultdict(lambda: ([], []))

        def block() -> pd.DataFrame:
            rows = [(None, ids, sizes), *((term, *found) for term, found in lists.items())]
            return pd.DataFrame(rows, columns=["term", "places", "counts"]).assign(block=first_block + n_blocks)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                terms = terms_of(text)
                counts = Counter(terms)
                if len(seen) > CACHED_TERMS:
                    seen.clear()
                    wanted.clear()
                new = counts.keys() - seen
                seen |= new
                wanted.update(term for term in new if sought[crc32(term) % FILTER_SLOTS])
                for term in counts.keys() & wanted:
                    lists[term][0].append(len(ids))
                    lists[term][1].append(counts[term])
                ids.append(doc_id)
                sizes.append(len(terms))
                if len(ids) == BLOCK_DOCS:
                    yield block()
                    ids, sizes, lists, n_blocks = [], [], defaultdict(lambda: ([], [])), n_blocks + 1
        if ids:
            yield block()

    return stored(docs.mapInPandas(invert, "block long, term binary, places array<long>, counts array<int>"))


def _owner_step(stage: int, n_docs: int, n_terms: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """What a term owner does with a bundle: add its terms' parts to the scores of one block."""
    def add(bundles: pd.DataFrame, occurrences: pd.DataFrame) -> pd.DataFrame:
        bundle = bundles.iloc[0]
        items, sizes = bundle["items"], bundle["sizes"].astype(np.int64)
        scores = np.zeros((len(items), len(sizes)), np.int64)
        scores[bundle["rows"], bundle["places"]] = bundle["scores"]
        length = 12 * (75 + 25 * sizes * n_docs // n_terms)
        for places, counts, weight, askers, repeats in zip(*(occurrences[c] for c in ("places", "counts", "weight", "askers", "repeats"))):
            counts = counts.astype(np.int64)
            part = weight * (1_000_000_000 * counts // (1000 * counts + length[places]))
            scores[np.ix_(np.searchsorted(items, askers), places)] += np.outer(repeats, part)
        # A document that the terms to come cannot lift to the best ones goes.
        to_come = bundle["to_come"].reshape(-1, STAGES)[:, stage]
        least = np.partition(scores, -TOP, axis=1)[:, -TOP] if len(sizes) > TOP else np.zeros(len(items), np.int64)
        rows, places = np.nonzero((scores > 0) & (scores + to_come[:, None] >= least[:, None]))
        carried = dict(bundle) | {"rows": rows, "places": places, "scores": scores[rows, places]}
        return pd.DataFrame({name: [value] for name, value in carried.items()})
    return add


def _block_best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each item's best documents of a block."""
    for batch in batches:
        for bundle in batch.itertuples():
            found = pd.DataFrame({"item_id": bundle.items[bundle.rows], "doc_id": bundle.ids[bundle.places], "score": bundle.scores})
            yield found.sort_values(["score", "doc_id"], ascending=[False, True]).groupby("item_id").head(TOP)


def _weighted_terms(asked: DataFrame, index: DataFrame, n_docs: int) -> tuple[DataFrame, int]:
    """The items' terms that occur at all, with their weight, owner and bundle, and the number of bundles."""
    holders = index.where(F.col("term").isNotNull()).groupBy("term").agg(F.sum(F.size("places")).alias("holders"))
    weight = F.floor(1000 * F.log((2 * F.lit(n_docs) + 2) / (2 * F.col("holders") + 1))).cast("long")
    weighted = stored(asked.join(holders, "term").withColumn("weight", weight))
    shares = [i / STAGES for i in range(STAGES - 1, 0, -1)]
    limits = weighted.agg(F.percentile_approx("weight", shares)).first()[0] or []
    n_bundles = -(-weighted.select("item_id").distinct().count() // BUNDLE_ITEMS)
    return weighted.select(
        "*", sum([(F.col("weight") < limit).cast("int") for limit in limits], F.lit(0)).alias("owner"),
        F.pmod(F.xxhash64("item_id"), F.lit(max(1, n_bundles))).alias("bundle")), max(1, n_bundles)


def search(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, text) and (item_id, text) -> item_id, rank, doc_id, score: each item's ``TOP`` best documents."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where(F.col("doc_id").isNotNull())
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text").where(F.col("item_id").isNotNull())
    asked = stored(items.mapInPandas(_item_terms, "item_id long, term binary, repeats long")
                   .groupBy("item_id", "term").agg(F.sum("repeats").alias("repeats")))
    index = _index(docs, asked)
    blocks = index.where(F.col("term").isNull()).select("block", F.col("places").alias("ids"), F.col("counts").alias("sizes"))
    n_docs, n_terms = blocks.agg(
        F.coalesce(F.sum(F.size(F.filter("sizes", lambda n: n > 0))), F.lit(0)),
        F.coalesce(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda total, n: total + n)), F.lit(0))).first()
    terms, n_bundles = _weighted_terms(asked, index, n_docs)

    later = [F.sum(F.when(F.col("owner") > stage, F.col("weight") * F.col("repeats") * _MOST).otherwise(0)) for stage in range(STAGES)]
    bundles = (terms.groupBy("bundle", "item_id").agg(F.array(*later).alias("to_come"))
               .groupBy("bundle").agg(F.array_sort(F.collect_list(F.struct("item_id", "to_come"))).alias("items")))
    nothing = [F.array().cast(kind).alias(name) for name, kind in (("rows", "array<int>"), ("places", "array<int>"), ("scores", "array<long>"))]
    travelling = (blocks.withColumn("bundle", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_bundles - 1).cast("long"))))
                  .join(bundles, "bundle")
                  .select("block", "bundle", "ids", "sizes", F.col("items.item_id").alias("items"), F.flatten("items.to_come").alias("to_come"), *nothing))
    asking = terms.groupBy("owner", "bundle", "term", "weight").agg(F.collect_list(F.struct("item_id", "repeats")).alias("askers"))
    for stage in range(STAGES):
        owned = (index.join(asking.where(F.col("owner") == stage), "term")
                 .select(F.col("block").alias("in_block"), F.col("bundle").alias("in_bundle"), "places", "counts", "weight",
                         F.col("askers.item_id").alias("askers"), F.col("askers.repeats").alias("repeats")))
        travelling = (travelling.groupBy("block", "bundle").cogroup(owned.groupBy("in_block", "in_bundle"))
                      .applyInPandas(_owner_step(stage, n_docs, n_terms), _BUNDLES))
    found = travelling.mapInPandas(_block_best, "item_id long, doc_id long, score long")
    best_first = Window.partitionBy("item_id").orderBy(F.col("score").desc(), "doc_id")
    return (found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= TOP)
            .select("item_id", "rank", "doc_id", "score"))


def search_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that rank highest for each benchmark item."""
    return search(corpus_table(spark, tables_dir, "documents"), corpus_table(spark, tables_dir, "benchmark"))
