"""Approximate and iterative price statistics against exact brute force."""

import math

import numpy as np
import pandas as pd
import pytest

from pyspark.sql import functions as F
from orderlens.operators import prices
from orderlens.sources import tables

KEY = ["region_id", "system_id", "station_id", "type_id", "bid", "price", "volume"]


@pytest.fixture(scope="module")
def book_pdf(odd):
    return pd.read_parquet(f"{odd}/book_orders.parquet")


def _distinct(pdf):
    return pdf[KEY].drop_duplicates()


def test_approx_distinct_types_within_error(spark, odd, book_pdf):
    got = {r.system_id: r.types_est for r in prices.approx_distinct_types_per_system(tables.book_orders(spark, odd)).collect()}
    rows = book_pdf.dropna(subset=["system_id", "type_id"])
    exact = rows.groupby("system_id").type_id.nunique().to_dict()
    assert set(got) == set(exact)
    errors = [abs(got[k] - v) / v for k, v in exact.items()]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
    assert min(got.values()) >= 1


def test_approx_median_sell_price_rank_error(spark, odd, book_pdf):
    got = {r.type_id: r.median_est for r in prices.approx_median_sell_price(tables.book_orders(spark, odd)).collect()}
    d = _distinct(book_pdf)
    sells = d[(d.bid == 0) & d.type_id.notna() & d.price.notna()]
    assert set(got) == set(sells.type_id.astype(int))
    for t, g in sells.groupby("type_id"):
        ps = sorted(g.price)
        n = len(ps)
        target = math.ceil(n / 2)
        est = got[int(t)]
        ranks = [i + 1 for i, p in enumerate(ps) if p == est]
        assert ranks, (t, est)
        assert min(abs(r - target) for r in ranks) <= math.floor(0.01 * n), (t, n)


def brute_clip(values):
    cur = list(values)
    removed, rounds = 0, 0
    while True:
        arr = np.array(cur, dtype=float)
        m, s = arr.mean(), arr.std()
        keep = [v for v in cur if not abs(v - m) > 3 * s * (1 + 1e-9) + abs(m) * 1e-12]
        if len(keep) == len(cur):
            return m, s, len(cur), removed, rounds
        removed += len(cur) - len(keep)
        rounds += 1
        cur = keep


def test_robust_type_price_matches_brute_force(spark, odd, book_pdf):
    got = {r.type_id: r for r in prices.robust_type_price(tables.book_orders(spark, odd)).collect()}
    d = _distinct(book_pdf)
    sells = d[(d.bid == 0) & d.type_id.notna() & d.price.notna()]
    assert set(got) == set(sells.type_id.astype(int))
    for t, g in sells.groupby("type_id"):
        m, s, kept, removed, rounds = brute_clip([float(p) for p in g.price])
        r = got[int(t)]
        assert (r.kept, r.removed, r.rounds) == (kept, removed, rounds), t
        assert r.mean == pytest.approx(m, rel=1e-9)
        assert r.std == pytest.approx(s, rel=1e-9, abs=1e-9 * abs(m))


def test_robust_clipping_keeps_exact_ties(spark):
    # Made-up prices: nine equal and one other sit exactly on the 3-sigma boundary.
    rows = [(1, 1, 1, 7, 0, p, i) for i, p in enumerate(["1.00"] * 9 + ["2.00"])]
    book = spark.createDataFrame([(i, *r[:5], __import__("decimal").Decimal(r[5]), r[6]) for i, r in enumerate(rows)],
                                 "id long, region_id int, system_id int, station_id int, type_id int, bid int, "
                                 "price decimal(18,2), volume int")
    r = prices.robust_type_price(book).collect()[0]
    assert (r.kept, r.removed, r.rounds) == (10, 0, 0)


def test_anomaly_scores_flag_planted_outliers(spark):
    # Made-up orders: ordinary prices around 100 and two planted outliers.
    rng = np.random.default_rng(7)
    rows = []
    for i, p in enumerate(rng.normal(100, 3, 400).round(2)):
        rows.append((i, 1, 10, 100, 5, i % 2, float(p), 10))
    rows.append((1000, 1, 10, 100, 5, 0, 100000.0, 1))
    rows.append((1001, 1, 10, 100, 5, 1, 0.01, 1))
    pdf = pd.DataFrame(rows, columns=["id", *KEY])
    book = spark.createDataFrame(pdf).selectExpr(
        "id", "cast(region_id as int) region_id", "cast(system_id as int) system_id",
        "cast(station_id as int) station_id", "cast(type_id as int) type_id", "cast(bid as int) bid",
        "cast(price as decimal(18,2)) price", "cast(volume as int) volume")
    scored = prices.price_anomaly_scores(book)
    flagged = {r.id for r in scored.where("anomaly").collect()}
    assert {1000, 1001} <= flagged
    assert len(flagged) <= 4


def test_clipping_takes_as_many_rounds_as_it_needs(spark):
    """Each price lies so far out that only one goes per round."""
    levels = [1.0, 1.01] * 12 + [10.0 ** k for k in range(1, 13)]
    rows = [(i, 1, 10, 100 + i, 34, 0, f"{p:.2f}", 1) for i, p in enumerate(levels)] + [(99, 1, 10, 1, 35, 0, "5.00", 1)]
    book = spark.createDataFrame(
        rows, "id long, region_id int, system_id int, station_id int, type_id int, bid int, price string, volume int",
    ).withColumn("price", F.col("price").cast("decimal(18,2)"))
    got = {r.type_id: r for r in prices.robust_type_price(book).collect()}
    left, rounds = np.array(levels), 0
    while (far := np.abs(left - left.mean()) > 3 * left.std() * (1 + 1e-9)).any():
        left, rounds = left[~far], rounds + 1
    assert rounds >= 10
    assert (got[34].kept, got[34].removed, got[34].rounds) == (len(left), len(levels) - len(left), rounds)
    assert got[34].mean == pytest.approx(left.mean())
    assert (got[35].kept, got[35].removed, got[35].rounds) == (1, 0, 0)


def test_clipping_leaves_the_prices_where_they_are(spark, capsys):
    # Made-up prices and intervals.
    made = spark.createDataFrame([(1, 1.0), (1, 9.0), (2, 5.0)], "type_id int, p double")
    intervals = spark.createDataFrame([(1, 0.0, 2.0), (2, 5.0, 5.0)], "type_id int, low double, high double")
    for count, shuffled in ((2, False), (prices._SENT_INTERVALS + 1, True)):
        inside = prices._inside(made, intervals, count)
        assert sorted((r.type_id, r.p) for r in inside.collect()) == [(1, 1.0), (2, 5.0)]
        inside.explain()
        assert ("hashpartitioning" in capsys.readouterr().out) == shuffled
