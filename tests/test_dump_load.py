"""The dump-line load and its reports, checked against plain-Python restatements."""

import datetime as dt
import decimal

import pandas as pd
import pytest

from orderlens.operators import load
from orderlens.sources import tables
from orderlens.sources.dump_lines import classify_lines
from tests import brute
from tests.compare import assert_same, rows_of_spark, _norm


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def lines_case(request, spark, odd, sf001):
    d = odd if request.param == "odd" else sf001
    lines = tables.order_lines(spark, d)
    pdf = pd.read_parquet(f"{d}/order_lines.parquet")
    return lines, brute.classify(pdf)


def _n(rows):
    return [tuple(_norm(v) for v in r) for r in rows]


def test_load_orders_matches_line_by_line_rules(lines_case):
    lines, c = lines_case
    orders, rejected = load.load_orders(lines)
    cols = ["id", *brute.ORDER_KEY]
    assert_same(rows_of_spark(orders, cols), _n(brute.load_orders(c)))
    assert_same(rows_of_spark(rejected, ["dump_file", "line_no", "reason"]), _n(brute.quarantine(c)))


def test_every_line_is_header_blank_rejected_or_accepted(lines_case):
    lines, c = lines_case
    counted = classify_lines(lines).groupBy().agg({"*": "count"}).collect()[0][0]
    assert counted == len(c)
    ids = load.numbered_lines(lines).where("id is not null").select("id").toPandas()["id"]
    assert sorted(ids) == list(range(1, len(ids) + 1))


def test_dump_file_report(lines_case):
    lines, c = lines_case
    expected = []
    for f, g in c.groupby("dump_file"):
        blank = int((g.skipped & (g.line_no != 1)).sum())
        rejected = int(g.reason.notna().sum())
        acc = g[(~g.skipped) & g.reason.isna()]
        expected.append((f, g.taken_at.iloc[0], g.landed_at.iloc[0], len(g), blank, rejected,
                         len(g) - 1 - blank - rejected, acc.order_id_text.nunique()))
    cols = ["dump_file", "taken_at", "landed_at", "lines", "blank", "rejected", "accepted", "order_ids"]
    assert_same(rows_of_spark(load.dump_file_report(lines), cols), _n(expected))
