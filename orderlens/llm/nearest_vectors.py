"""Approximate nearest neighbours by shifted space-filling curves.

Vectors are projected at random to a few dimensions, shifted, and ordered along
a Hilbert curve. This is done ``CURVES`` times, so that close vectors which one
curve tears apart lie near each other on another. Each curve is cut into ranges
of equal size; a query is compared with the range it falls into and the ranges
before and after it, first on vectors rounded to bytes, and the best of all
curves are ranked by exact distance.

Ranges are a fixed share of the table, because vectors without structure need a
fixed share of it as candidates to keep their recall; ``ranges`` and ``curves``
trade recall for work. Every vector is indexed; only the scaling of the curves is
fitted on a sample of ``SAMPLE_ROWS``.

Equal vectors are one entry with their smallest ids, so a vector that fills a
third of the table does not crowd out others. Null, zero and non-finite vectors
take no part, nor do those of another length than most.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import corpus_table, stored

NEIGHBOURS = 10
CURVES = 16
RANGES = 32
LEAST_RANGE = 64
SAMPLE_ROWS = 10_000
#: Entries and queries that one comparison holds at a time.
BLOCK_ROWS = 20_000
BLOCK_QUERIES = 5_000

_DIMENSIONS, _BITS = 10, 6
_SHORTLIST = 2 * NEIGHBOURS


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place of each integer point along a Hilbert curve.

    From the highest bit down, the axes are reflected and exchanged as the curve
    enters each half of the cube; a Gray code then numbers the sub-cubes.
    """
    x = cells.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        half, below = 1 << level, (1 << level) - 1
        for axis in range(len(x)):
            upper = (x[axis] & half) != 0
            swapped = np.where(upper, 0, (x[0] ^ x[axis]) & below)
            x[0] ^= np.where(upper, below, swapped)
            x[axis] ^= swapped
    x = np.bitwise_xor.accumulate(x, axis=0)
    flips = np.zeros(x.shape[1], np.int64)
    for level in range(bits - 1, 0, -1):
        flips ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= flips
    keys = np.zeros(x.shape[1], np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in x:
            keys = (keys << 1) | ((axis >> level) & 1)
    return keys


class _Curves:
    """The projections and shifts of all curves, scaled to a sample."""

    def __init__(self, sample: np.ndarray, curves: int):
        drawn = np.random.default_rng(11)
        width = sample.shape[1]
        kept = min(_DIMENSIONS, width)
        self.projections = [np.linalg.qr(drawn.normal(size=(width, width)))[0][:, :kept] for _ in range(curves)]
        self.shifts = drawn.uniform(-0.2, 0.2, (curves, kept))
        self.centre = sample.mean(0)
        self.spread = [np.maximum((sample - self.centre).dot(p).std(0), 1e-12) for p in self.projections]
        self.step = max(float(np.abs(sample).max()), 1e-300) / 127

    def keys(self, vectors: np.ndarray) -> list[np.ndarray]:
        out = []
        for projection, shift, spread in zip(self.projections, self.shifts, self.spread):
            unit = np.clip((vectors - self.centre) @ projection / spread / 8 + 0.5 + shift, 0, 1)
            out.append(hilbert_keys((unit * ((1 << _BITS) - 1)).astype(np.int64), _BITS))
        return out

    def rounded(self, vectors: np.ndarray) -> np.ndarray:
        return np.clip(np.rint(vectors / self.step), -127, 127).astype(np.int8)


def _placed(entries: DataFrame, curves: _Curves) -> DataFrame:
    """(entry, vector) -> curve, key, entry, code: one row per entry and curve."""
    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            vectors = np.stack(batch["vector"].to_numpy())
            codes = [c.tobytes() for c in curves.rounded(vectors)]
            for number, keys in enumerate(curves.keys(vectors)):
                yield pd.DataFrame({"curve": number, "key": keys, "entry": batch["entry"], "code": codes})

    return entries.select("entry", "vector").mapInPandas(place, "curve int, key long, entry long, code binary")


def _compare(base: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
    """The best entries of one range for each query, on rounded vectors."""
    if not len(base) or not len(queries):
        return pd.DataFrame({"query": [], "entry": [], "far": []}).astype({"query": "int64", "entry": "int64", "far": "float32"})
    decode = lambda codes: np.frombuffer(b"".join(codes), np.int8).reshape(len(codes), -1).astype(np.float32)
    rows, entries, out = decode(base["code"]), base["entry"].to_numpy(), []
    sizes, kept = (rows**2).sum(1), min(_SHORTLIST, len(rows))
    for start in range(0, len(queries), 256):
        part = queries.iloc[start : start + 256]
        asked = decode(part["code"])
        far = (asked**2).sum(1)[:, None] + sizes - 2 * asked @ rows.T
        best = np.argpartition(far, kept - 1, axis=1)[:, :kept]
        out.append(pd.DataFrame({"query": np.repeat(part["entry"].to_numpy(), kept), "entry": entries[best].ravel(),
                                 "far": np.take_along_axis(far, best, 1).ravel()}))
    return pd.concat(out)


def _shortlists(entries: DataFrame, asked: DataFrame, n_entries: int, curves: int, ranges: int) -> DataFrame:
    """(query, entry): the likely nearest entries of each queried entry."""
    sample = entries.orderBy(F.xxhash64("entry"), "entry").limit(SAMPLE_ROWS).select("vector").collect()
    placed = stored(_placed(entries, _Curves(np.array([r[0] for r in sample]), curves)))
    ranges = max(1, min(ranges, n_entries // LEAST_RANGE))
    cuts = F.array(*[F.lit(i / ranges) for i in range(1, ranges)]) if ranges > 1 else F.array(F.lit(1.0))
    limits = stored(placed.groupBy("curve").agg(F.percentile_approx("key", cuts, F.lit(10_000)).alias("limits")))
    ranged = placed.join(F.broadcast(limits), "curve").withColumn(
        "range", F.size(F.filter("limits", lambda cut: cut < F.col("key"))))
    blocks = -(-n_entries // (ranges * BLOCK_ROWS))
    queried = ranged.join(asked, "entry")
    query_blocks = -(-3 * asked.count() // (ranges * BLOCK_QUERIES)) or 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    cell = ["curve", "range", "block", "query_block"]
    base = (ranged.withColumn("block", F.pmod(F.xxhash64("entry"), F.lit(blocks)).cast("int"))
            .withColumn("query_block", every(query_blocks)).select(*cell, "entry", "code"))
    queries = stored(queried.withColumn("range", F.explode(F.sequence(F.col("range") - 1, F.col("range") + 1)))
                     .withColumn("block", every(blocks))
                     .withColumn("query_block", F.pmod(F.xxhash64("entry"), F.lit(query_blocks)).cast("int"))
                     .select(*cell, "entry", "code"))
    found = (base.groupBy(*cell).cogroup(queries.groupBy(*cell))
             .applyInPandas(_compare, "query long, entry long, far float"))
    best = F.row_number().over(Window.partitionBy("query").orderBy("far", "entry"))
    return (found.groupBy("query", "entry").agg(F.min("far").alias("far"))
            .withColumn("place", best).where(F.col("place") <= _SHORTLIST).select("query", "entry"))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, curves: int = CURVES, ranges: int = RANGES) -> DataFrame:
    """(vec_id, embedding) and a table of vec_ids -> query_id, rank, vec_id, score.

    ``score`` is the Euclidean distance; ties go to the smaller vec_id.
    """
    valid = F.col("vector").isNotNull() & F.exists("vector", lambda x: x != 0) & F.forall(
        "vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = (vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
              .where(F.col("vec_id").isNotNull() & valid).distinct())
    width = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    usable = usable.where(F.size("vector") == (width["n"] if width else 0))
    place = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    entries = stored(usable.withColumn("place", place).where(F.col("place") <= NEIGHBOURS + 1)
                     .groupBy("vector").agg(F.min("vec_id").alias("entry"), F.collect_list("vec_id").alias("ids")))
    n_entries = entries.count()
    wanted = usable.join(queries.select("vec_id").distinct(), "vec_id")
    asking = stored(wanted.join(entries.select("vector", "entry"), "vector").select(F.col("vec_id").alias("query_id"), "entry"))
    if not n_entries:
        return asking.selectExpr("query_id", "0 AS rank", "query_id AS vec_id", "0D AS score")
    pairs = _shortlists(entries, stored(asking.select("entry").distinct()), n_entries, curves, ranges)
    theirs = entries.select(F.col("entry").alias("query"), F.col("vector").alias("asked"))
    distance = F.sqrt(F.aggregate(F.zip_with("vector", "asked", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, x: s + x))
    scored = pairs.join(theirs, "query").join(entries, "entry").select("query", F.col("ids"), distance.alias("score"))
    answers = (asking.withColumnRenamed("entry", "query").join(scored, "query")
               .select("query_id", "score", F.explode("ids").alias("vec_id")).where(F.col("vec_id") != F.col("query_id")))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return answers.withColumn("rank", rank).where(F.col("rank") <= NEIGHBOURS).select("query_id", "rank", "vec_id", "score")


def nearest_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    vectors = corpus_table(spark, tables_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 100 == 0))
