"""A small hand-checked dump, dirty inputs, and the operator laws."""

import decimal

import pytest
from pyspark.sql import functions as F

from orderlens import schemas
from orderlens.operators import dedup, load, summary
from orderlens.sources.text_files import read_dump_files

# A made-up dump: every row is invented to cover one rule.
GOLDEN = """order_id,region_id,system_id,station_id,type_id,bid,price,min_volume,vol_remain,extra
9001,1,10,100,34,0,5.00,1,100,x
9002,1,10,100,34,0,5.00,5,100,x
9003,1,10,101,34,0,7.00,1,300,x
9004,1,10,100,34,1,4.00,1,10,x
9004,1,10,100,34,1,4.00,1,6,x
9005,1,10,100,34,1,3.00,1,4,x
9006,1,10,100,35,0,9.00,1,1,x
9007,1,11,110,34,1,8.00,1,50,x
9008,2,20,200,34,0,2.00,1,0,x
9009,2,20,200,34,1,1.50,1,2,x
9010,2,20,200,34,2,99.00,1,9,x
9011,2,20,200,36,0,1000000.01,1,1,x
9012,2,20,200,36,0,1000000.02,1,1,x
"9013","2","20","200","36","1","900000.00","1","3","a,b"
"""

EXPECTED = [
    (34, 1, 10, 3.8, 3.0, 4.0, 6.5, 5.0, 7.0, 20, 400),
    (34, 2, 20, 1.5, 1.5, 1.5, None, 2.0, 2.0, 2, 0),
    (36, 2, 20, 900000.0, 900000.0, 900000.0, 1000000.015, 1000000.01, 1000000.02, 3, 2),
]


@pytest.fixture(scope="module")
def golden_lines(spark, tmp_path_factory):
    d = tmp_path_factory.mktemp("dumps")
    (d / "orders-20261102T180000-0000000.csv").write_text(GOLDEN)
    return read_dump_files(spark, str(d))


def _summary_rows(df):
    return sorted(tuple(r) for r in df.select(*schemas.SUMMARY_COLUMNS).collect())


def _close(a, b):
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for p, q in zip(x, y):
            if isinstance(q, float):
                assert p == pytest.approx(q, rel=1e-12)
            else:
                assert p == q


def test_golden_orders_and_summary(golden_lines):
    orders, rejected = load.load_orders(golden_lines)
    assert sorted(r.id for r in orders.collect()) == list(range(2, 15))
    assert rejected.count() == 0
    _close(_summary_rows(summary.two_sided_summary(orders)), EXPECTED)


def test_golden_float_prices_and_swapped_volumes(golden_lines):
    orders, _ = load.load_orders(golden_lines)
    raw = load.accepted_orders(load.numbered_lines(golden_lines))
    float_orders = dedup.dedup_orders_float_prices(raw)
    assert sorted(r.id for r in float_orders.collect()) == [i for i in range(2, 15) if i != 12]
    swapped = _summary_rows(summary.two_sided_summary(orders, swap_volumes=True))
    assert [(r[-2], r[-1]) for r in swapped] == [(e[-1], e[-2]) for e in EXPECTED]


def test_repeats_and_both_sides_worked_by_hand(spark):
    """Ids 1, 2 and 5 repeat one order, so id 5 stays; a null system is dropped;
    a listing with sellers only has no summary row."""
    raw = spark.createDataFrame(
        [(1, 1, 10, 7, 34, 0, "5.00", 4), (2, 1, 10, 7, 34, 0, "5.00", 4), (3, 1, 10, 8, 34, 0, "7.00", 12),
         (4, 1, 10, 7, 34, 1, "3.00", 2), (5, 1, 10, 7, 34, 0, "5.00", 4), (6, 1, None, 7, 34, 1, "3.00", 2),
         (7, 1, 10, 7, 35, 0, "9.00", 1)],
        "id long, region_id int, system_id int, station_id int, type_id int, bid int, price string, volume int",
    ).withColumn("price", F.col("price").cast("decimal(18,2)"))
    orders = dedup.dedup_orders(raw)
    assert sorted(r.id for r in orders.collect()) == [3, 4, 5, 7]
    _close(_summary_rows(summary.two_sided_summary(orders)), [(34, 1, 10, 3.0, 3.0, 3.0, 6.5, 5.0, 7.0, 2, 16)])


@pytest.mark.parametrize("closing", ['"', ""])
def test_quoted_text_of_any_length(spark, closing):
    """A note of 100,000 characters after the ninth field is ignored; in place of
    the price it is no number, and unclosed it swallows the later fields."""
    note = '"' + "long, note " * 10_000 + closing
    lines = spark.createDataFrame(
        [("orders-20261102T180000.csv", 1, "header"), ("orders-20261102T180000.csv", 2, f"1,1,10,100,34,0,5.00,1,9,{note}"),
         ("orders-20261102T180000.csv", 3, f"2,1,10,100,34,0,{note},1,9")],
        "dump_file string, line_no long, line string").selectExpr(
            "*", "timestamp'2026-11-02 18:00:00' AS taken_at", "timestamp'2026-11-02 18:05:00' AS landed_at")
    orders, rejected = load.load_orders(lines)
    assert [r.price for r in orders.collect()] == [5]
    assert [(r.line_no, r.reason) for r in rejected.collect()] == [(3, "price" if closing else "too_few_fields")]


DIRTY = [
    ("1,1,10,100,34,0,5.00,1,9", "accepted"),
    ("2,1,10,100,34,0,5.00,1,9,extra,more", "accepted"),
    ("3,1,10,100,34", "too_few_fields"),
    ("", None),
    ("4,1,10,100,34,0,\"5.00,1,9", "too_few_fields"),
    ("5,1,10,100,34,0,abc,1,9", "price"),
    ("6,1,10,100,34,0,NaN,1,9", "price"),
    ("7,1,10,100,34,0,,1,9", "price"),
    ("8,1,10,100,34,0,1.5E3,1,9", "accepted"),
    ("9,1,10,100,34,0,1.005,1,9", "accepted"),
    ("10,1,10,100,34,0,5,1,10.0", "accepted"),
    ("11,1,10,100,34,0,5,1,10.5", "accepted"),
    ("12,1,10,100,34,0,5,1,3000000000", "vol_remain"),
    ("13,1,10,3000000000,34,0,5,1,1", "station_id"),
    ("14,1,10,100,34,2,5,1,1", "accepted"),
    ("15,1,10,100,34,0, 7.25 ,1,1\r", "accepted"),
]


def test_dirty_lines(spark):
    # Made-up lines, one per rule of the load.
    rows = [("d.csv", 1, "order_id,region_id,system_id,station_id,type_id,bid,price,min_volume,vol_remain")]
    rows += [("d.csv", i + 2, line) for i, (line, _) in enumerate(DIRTY)]
    lines = spark.createDataFrame(
        [(f, n, l, None, None) for f, n, l in rows], schemas.DUMP_LINES)
    classified = {r.line_no: r for r in load.classify_lines(lines).collect()}
    for i, (_, expected) in enumerate(DIRTY):
        r = classified[i + 2]
        if expected is None:
            assert r.skipped
        elif expected == "accepted":
            assert not r.skipped and r.reason is None, (i, r.reason)
        else:
            assert r.reason == expected, (i, r.reason)
    by_order = {r.order_id: r for r in classified.values() if r.order_id is not None}
    assert by_order[8].price == decimal.Decimal("1500.00")
    assert by_order[9].price == decimal.Decimal("1.01")
    assert by_order[10].volume == 10 and by_order[11].volume == 11
    assert by_order[15].price == decimal.Decimal("7.25")
    ids = sorted(r.id for r in load.numbered_lines(lines).collect())
    assert ids == list(range(1, len(DIRTY)))  # the blank line uses no number


def test_header_only_gives_empty_typed_tables(spark):
    lines = spark.createDataFrame([("h.csv", 1, "order_id,region_id", None, None)], schemas.DUMP_LINES)
    orders, rejected = load.load_orders(lines)
    assert orders.count() == 0 and rejected.count() == 0
    assert [f.dataType for f in orders.schema.fields] == [f.dataType for f in schemas.ORDERS.fields]


def test_dedup_laws(spark, odd):
    from orderlens.sources import tables
    raw = tables.book_orders(spark, odd)
    once = dedup.dedup_orders(raw)
    twice = dedup.dedup_orders(once)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert once.exceptAll(raw).count() == 0
    copies = raw.withColumn("id", F.col("id") + F.lit(10 ** 12))
    doubled = dedup.dedup_orders(raw.unionByName(copies))
    assert doubled.count() == once.count()


def test_results_do_not_depend_on_partitioning(spark, odd):
    from orderlens.sources import tables
    raw = tables.book_orders(spark, odd)
    a = sorted(tuple(r) for r in summary.book_two_sided_summary(raw.repartition(1)).collect())
    b = sorted(tuple(r) for r in summary.book_two_sided_summary(raw.repartition(13)).collect())
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert all((p is None and q is None) or p == pytest.approx(q, rel=1e-12) for p, q in zip(x, y))


def test_groups_and_systems(spark, odd):
    from orderlens.sources import tables
    raw = tables.book_orders(spark, odd)
    groups = dedup.order_groups(raw)
    assert groups.agg(F.sum("n")).first()[0] == raw.count()
    systems = {r.system_id for r in dedup.distinct_systems(dedup.dedup_orders(raw)).collect()}
    assert systems == {r.system_id for r in raw.where("system_id is not null").select("system_id").distinct().collect()}


def test_two_dump_files_number_on_in_name_order(spark, tmp_path):
    # Two made-up dump files; the second uses CRLF line ends and a blank line.
    header = "order_id,region_id,system_id,station_id,type_id,bid,price,min_volume,vol_remain"
    (tmp_path / "orders-20261102T180000-0000000.csv").write_text(
        f"{header}\n1,1,10,100,34,0,5.00,1,9\n2,1,10,100,34,1,4.00,1,3\n")
    (tmp_path / "orders-20261102T190000-0000000.csv").write_bytes(
        f"{header}\r\n3,1,10,100,34,0,6.00,1,2\r\n\r\n4,1,10,100,35,0,7.00,1,1\r\n".encode())
    lines = read_dump_files(spark, str(tmp_path))
    assert lines.count() == 3 + 4
    taken = {r.dump_file: r.taken_at for r in lines.select("dump_file", "taken_at").distinct().collect()}
    assert sorted(t.hour for t in taken.values()) == [18, 19]
    numbered = sorted((r.dump_file[16:18], r.line_no, r.id) for r in load.numbered_lines(lines).collect())
    assert [n[2] for n in numbered] == [1, 2, 3, 4]
    orders, rejected = load.load_orders(lines)
    assert rejected.count() == 0
    assert sorted((r.id, r.volume) for r in orders.collect()) == [(1, 9), (2, 3), (3, 2), (4, 1)]
