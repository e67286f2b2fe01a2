"""Near-duplicate documents by MinHash with one permutation.

Every document is the set of its five-word shingles. One hash per shingle fills
the bins of the document's signature with the least value that falls into each;
an empty bin copies a full one, chosen by a fixed sequence of hashes that is the
same for all documents. Groups of four bins are hashed to buckets. Within a
bucket, documents are first paired with a few centres only, so near copies in a
large bucket are found in about as many comparisons as it has documents. A text is
read once for all of its buckets, together with documents that share most of them.
Candidates are confirmed on the full shingle sets, and confirmed links are joined
to components. Buckets that still span several components are compared again with
more centres, until any two documents of a bucket are in one component or have
been compared.

Documents with equal shingle sets are one class from the start, so a text copied
a million times is one entry of its buckets. The centres are the documents that
come first in ``CENTRES`` fixed orders of the whole corpus, hence mostly the same
ones in all of a document's buckets. Two documents at the threshold share a
bucket with probability 1 - (1 - 0.75**4)**32, above 0.99999.

Null and empty texts have no shingles and are linked with nothing. A row with a
null id can belong to a component but never names it. Rows that repeat an id and
its text share its component.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .components import connected_components
from .shingles import mix, shingle_set, word_hashes
from .tables import corpus_table, free_name, stored

SIMILARITY_PERCENT = 75
BINS = 128
ROWS_PER_BAND = 4
CENTRES = 4
#: Times as many centres in each further comparison of a bucket.
MORE_CENTRES = 8
#: Documents that are compared in one run of rows.
RUN_ROWS = 500
#: Shingles of centres that are held in memory together.
SHINGLES_HELD = 1_000_000

_EMPTY = np.uint64(2**64 - 1)
_DONORS = np.random.default_rng(7).integers(0, BINS, (64 * BINS, BINS))


def signature(shingles: np.ndarray) -> np.ndarray:
    """One-permutation MinHash of a non-empty set, empty bins filled from full ones."""
    hashed = mix(shingles)
    bins = np.full(BINS, _EMPTY)
    np.minimum.at(bins, (hashed % np.uint64(BINS)).astype(np.int64), hashed // np.uint64(BINS))
    full = bins != _EMPTY
    filled, empty = bins.copy(), np.flatnonzero(~full)
    for donors in _DONORS:
        if not len(empty):
            break
        donor = donors[empty]
        given = full[donor]
        filled[empty[given]] = bins[donor[given]]
        empty = empty[~given]
    filled[empty] = bins[full][0]
    return filled


def band_hashes(shingles: np.ndarray) -> np.ndarray:
    """The bucket of each band."""
    bands = signature(shingles).reshape(-1, ROWS_PER_BAND)
    total = np.arange(len(bands), dtype=np.uint64)
    for k in range(ROWS_PER_BAND):
        total = mix(total * np.uint64(0x9E3779B97F4A7C15) + bands[:, k])
    return total.view(np.int64)


def _sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sets = [shingle_set(w) for w in word_hashes(batch["text"].tolist())]
        yield pd.DataFrame({
            "doc_id": batch["doc_id"],
            "n_shingles": [len(s) for s in sets],
            "content": [blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
            "buckets": [band_hashes(s) if len(s) else None for s in sets]})


def _shared_buckets(firsts: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, buckets) -> bucket, n, centres: buckets of several documents, equal ones once.

    Buckets with the same members, told by two hashes over all of them, need the same comparisons.
    """
    orders = [F.xxhash64("doc_id", F.lit(k)) if k else F.col("doc_id") for k in range(CENTRES)]
    buckets = firsts.select("doc_id", "n_shingles", F.explode("buckets").alias("bucket")).groupBy("bucket").agg(
        F.count(F.lit(1)).alias("n"), *[F.bit_xor(F.xxhash64("doc_id", F.lit(k))).alias(f"sum{k}") for k in (CENTRES, CENTRES + 1)],
        F.array(*[F.min(F.struct(o.alias("place"), "doc_id", "n_shingles")) for o in orders]).alias("centres"))
    return (buckets.where(F.col("n") > 1).groupBy("n", f"sum{CENTRES}", f"sum{CENTRES + 1}")
            .agg(F.min(F.struct("bucket", "centres")).alias("one")).select("one.bucket", "n", "one.centres"))


def _open_buckets(members: DataFrame, components: DataFrame, centres: int) -> DataFrame:
    """The members of buckets that span several components, with their component.

    Documents outside a bucket's largest component are its possible centres. About
    ``centres`` of them are marked, or all of them, and then ``complete`` is set:
    of two documents in different components, one is outside the largest.
    """
    labelled = (members.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
                .select("bucket", "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component")))
    buckets = (labelled.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("n"))
               .groupBy("bucket").agg(F.sum("n").alias("n"), (F.sum("n") - F.max("n")).alias("outside"),
                                      F.max(F.struct("n", "component"))["component"].alias("largest"))
               .where(F.col("outside") > 0)
               .selectExpr("bucket", "n", "outside", "largest", f"int(ceil(log2(greatest(outside / {centres}, 1)))) AS bits"))
    return labelled.join(buckets, "bucket").selectExpr(
        "bucket", "doc_id", "n_shingles", "component", "bits = 0 AS complete",
        "component != largest AND xxhash64(doc_id) & (shiftleft(1L, bits) - 1) = 0 AS is_centre")


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compare each run's documents with all its centres, which come first in the run.

    A link is left out if earlier links of the run already join its two documents, so a
    group of near copies has about as many links as documents.
    """
    run, centres, keys = None, [], None
    for batch in batches:
        links = []
        for key, is_member, doc, component, words in zip(
                zip(batch["home"], batch["run"], batch["part"]), batch["is_member"], batch["doc_id"],
                batch["component"], word_hashes(batch["text"].tolist())):
            shingles = shingle_set(words)
            if key != run:
                run, centres, keys = key, [], None
            if not is_member:
                centres.append((doc, component, shingles))
                continue
            if not centres:
                continue
            if keys is None:
                ids, components = (np.array([c[k] for c in centres]) for k in (0, 1))
                sizes = np.array([len(c[2]) for c in centres])
                keys = np.concatenate([c[2] for c in centres])
                order = np.argsort(keys)
                keys, owners = keys[order], np.repeat(np.arange(len(centres)), sizes)[order]
                joined = np.unique(components, return_inverse=True)[1]
            first, last = np.searchsorted(keys, shingles), np.searchsorted(keys, shingles, "right")
            n = last - first
            held = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
            shared = np.bincount(owners[held], minlength=len(centres))
            similar = 100 * shared >= SIMILARITY_PERCENT * (sizes + len(shingles) - shared)
            own = np.unique(joined[components == component])
            near = np.flatnonzero(similar & ~np.isin(joined, own))
            sets, firsts = np.unique(joined[near], return_index=True)
            links += [(c, doc) for c in ids[near[firsts]]]
            linked = np.concatenate((own, sets, joined[similar]))
            if len(linked):
                joined[np.isin(joined, linked)] = linked.min()
        yield pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def _links(members: DataFrame, centres: DataFrame, docs: DataFrame) -> DataFrame:
    """(a, b): similar documents in different components, b in a bucket of which a is a centre.

    ``members`` and ``centres`` hold bucket, doc_id, n_shingles and component. Documents that know the
    same least centre share most of their buckets, so they are compared together: each
    text is read once for all its buckets, beside the centres of all of them. Many
    documents are dealt into runs and many centres into parts, and every part meets
    every document of its run, so a large group is the work of many tasks.
    """
    least = centres.groupBy("bucket").agg(F.min("doc_id").alias("home"))
    homes = stored(members.join(least, "bucket").groupBy("doc_id", "component")
                   .agg(F.min("home").alias("home"), F.collect_set("bucket").alias("buckets")))
    # One step on, to the home of the home, brings overlapping groups together.
    further = homes.select(F.col("doc_id").alias("home"), F.col("home").alias("next"))
    homes = stored(homes.join(further, "home", "left").withColumn("home", F.coalesce("next", "home")).drop("next"))
    runs = homes.groupBy("home").agg(F.ceil(F.count(F.lit(1)) / RUN_ROWS).alias("runs"))
    dealt = lambda n: F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col(n)).cast("int")
    others = stored(homes.join(runs, "home").select("home", dealt("runs").alias("run"), "doc_id", "component", "buckets"))
    wanted = others.select("home", "run", F.explode("buckets").alias("bucket")).distinct()
    beside = stored(wanted.join(centres, "bucket").select("home", "run", "doc_id", "n_shingles", "component").distinct())
    parts = beside.groupBy("home", "run").agg(F.ceil(F.sum("n_shingles") / SHINGLES_HELD).cast("int").alias("parts"))
    columns = ["home", "run", "part", "is_member", "doc_id", "component"]
    rows = (beside.join(parts, ["home", "run"]).withColumn("part", dealt("parts")).withColumn("is_member", F.lit(0)).select(columns)
            .unionByName(others.join(parts, ["home", "run"]).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
                         .withColumn("is_member", F.lit(1)).select(columns)))
    # Both sides are shuffled however few the rows are: they grow with the corpus.
    return (rows.hint("merge").join(docs, "doc_id").select(*columns, "text")
            .repartition("home", "run", "part").sortWithinPartitions("home", "run", "part", "is_member")
            .mapInPandas(_compare, "a long, b long"))


def _components(firsts: DataFrame, docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, buckets) and the texts -> (node, component)."""
    buckets = stored(_shared_buckets(firsts))
    members = stored(firsts.select("doc_id", "n_shingles", F.explode("buckets").alias("bucket"))
                     .join(buckets.select("bucket", "n"), "bucket"))
    alone = lambda rows: rows.select("bucket", "doc_id", "n_shingles", F.col("doc_id").alias("component"))
    first_centres = buckets.select("bucket", F.explode("centres").alias("centre")).select("bucket", "centre.*")
    components = stored(connected_components(stored(_links(alone(members), alone(first_centres), docs))))
    # Of two members one is the other's centre, so they have been compared.
    members, centres = members.where(F.col("n") > 2).drop("n"), CENTRES
    while True:
        centres *= MORE_CENTRES
        members = stored(_open_buckets(members, components, centres))
        links = stored(_links(members, members.where("is_centre"), docs))
        if not links.isEmpty():
            known = components.select(F.col("component").alias("a"), F.col("node").alias("b"))
            components = stored(connected_components(known.unionByName(links)))
        members = members.where(~F.col("complete")).select("bucket", "doc_id", "n_shingles")
        if members.isEmpty():
            return components


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, text) -> doc_id, n_shingles, component_id, kept.

    ``component_id`` is the smallest id reachable over links, ``kept`` marks its row.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = stored(docs.mapInPandas(
        _sketch, "doc_id long, n_shingles long, content binary, buckets array<long>"))
    filled = sketches.where(F.col("content").isNotNull() & F.col("doc_id").isNotNull())
    classes = filled.groupBy("content").agg(F.min("doc_id").alias("class_id"), F.count(F.lit(1)).alias("n"))
    classes = stored(classes)
    firsts = filled.join(classes.select(F.col("class_id").alias("doc_id"), "content"), ["doc_id", "content"])
    components = _components(firsts.select("doc_id", "n_shingles", "buckets"), docs)
    grouped = (classes.join(components, F.col("class_id") == F.col("node"), "left")
               .where((F.col("n") > 1) | F.col("component").isNotNull())
               .select("content", F.coalesce("component", "class_id").alias("group_id")))
    component = F.coalesce("group_id", "doc_id")
    return (sketches.select("doc_id", "n_shingles", "content").join(grouped, "content", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.col("doc_id").eqNullSafe(component).alias("kept")))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents with the smallest id of their component, with their own columns."""
    key = free_name(docs, "_dropped")
    dropped = near_duplicate_groups(docs).where(~F.col("kept")).select(F.col("doc_id").alias(key)).distinct()
    return docs.join(dropped, F.col("doc_id") == F.col(key), "left_anti")


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return near_duplicate_groups(corpus_table(spark, tables_dir, "documents"))
