"""Plan shapes and whole-job laws."""

import pytest
from pyspark.sql import functions as F

import orderlens.plans.book as book
from orderlens import schemas
from orderlens.operators import dedup, load, summary
from orderlens.plans import ingest, pipeline, storage
from orderlens.sources import tables
from tests.compare import assert_same, rows_of_spark


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_summary_is_one_scan_without_join_or_python(spark, sf0001):
    df = summary.book_two_sided_summary(tables.book_orders(spark, sf0001))
    plan = plan_text(df)
    assert plan.count("FileScan parquet") == 1
    assert "Join" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    # The load id is not needed, so the scan does not read it.
    assert "ReadSchema: struct<region_id:int,system_id:int,station_id:int,type_id:int" in plan
    assert "struct<id:" not in plan


def test_no_python_in_any_book_job(spark, sf0001):
    for name in ("two_sided_summary", "book_depth_levels", "type_median_price", "cross_system_arbitrage",
                 "top_types_by_turnover", "unknown_reference_orders"):
        plan = plan_text(getattr(book, name)(spark, sf0001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_lookup_reads_one_region(spark, sf0001, tmp_path):
    path = str(tmp_path / "summary")
    stored = storage.store_summary_for_lookup(summary.book_two_sided_summary(tables.book_orders(spark, sf0001)), path)
    region, system = stored.select("region_id", "system_id").first()
    looked = storage.lookup_system(spark, path, region, system)
    plan = plan_text(looked)
    assert f"PartitionFilters: [isnotnull(region_id" in plan and f"(region_id#" in plan
    assert "PushedFilters: [IsNotNull(system_id), EqualTo(system_id," in plan
    assert f"(region_id#" in plan and f" = {region})" in plan
    expected = stored.where((F.col("region_id") == region) & (F.col("system_id") == system))
    assert sorted(looked.collect()) == sorted(expected.collect())
    assert stored.columns == list(schemas.SUMMARY_COLUMNS)


def test_append_to_staging_continues_ids(spark, odd, tmp_path):
    path = str(tmp_path / "staging")
    storage.write_replace(tables.book_orders(spark, odd), path)
    before = spark.read.parquet(path).agg(F.max("id"), F.count("*")).first()
    lines = tables.order_lines(spark, odd)
    after = ingest.append_dump_to_staging_at(lines, path)
    accepted = load.dump_file_report(lines).agg(F.sum("accepted")).first()[0]
    assert after.count() == before[1] + accepted
    new_ids = sorted(r.id for r in after.where(F.col("id") > before[0]).collect())
    assert new_ids == list(range(before[0] + 1, before[0] + accepted + 1))
    old = after.where(F.col("id") <= before[0])
    assert old.exceptAll(tables.book_orders(spark, odd)).count() == 0


def test_run_all_equals_summary_of_loaded_orders(spark, odd, tmp_path):
    out = str(tmp_path / "run")
    written = pipeline.run_pipeline(spark, tables.seed_lines(spark, odd), tables.order_lines(spark, odd), out)
    assert set(written) == {"regions", "systems", "types", "orders", "quarantine", "two_sided_summary"}
    stored = storage.read_stored(spark, written["two_sided_summary"], schemas.TWO_SIDED_SUMMARY)
    orders, _ = load.load_orders(tables.order_lines(spark, odd))
    cols = list(schemas.SUMMARY_COLUMNS)
    assert_same(rows_of_spark(stored, cols), rows_of_spark(summary.two_sided_summary(orders), cols))
    with pytest.raises(ValueError):
        pipeline.run_pipeline(spark, None, None, out, ["dimensions"])


def test_load_report_laws(spark, odd):
    raw = tables.book_orders(spark, odd)
    report = dedup.load_report(raw)
    kept = report.agg(F.sum("rows_kept")).first()[0]
    assert kept == dedup.dedup_orders(raw).count()
    assert report.where("rows_removed < 0").count() == 0
    assert report.agg(F.sum("rows_in")).first()[0] == raw.count()


def test_running_sums_within_split_large_groups(spark):
    from orderlens.operators.sequence import running_sums_within
    # Made-up levels: one group far larger than the others.
    rows = [(1, i, i % 7) for i in range(500)] + [(g, i, 1) for g in range(2, 6) for i in range(5)]
    df = spark.createDataFrame(rows, "g int, price int, w int")
    expected = {}
    for g in {r[0] for r in rows}:
        acc = 0
        for _, p, w in sorted(r for r in rows if r[0] == g):
            acc += w
            expected[(g, p)] = acc
    for limit in (1 << 20, 50):
        got = running_sums_within(df, ["g"], ["price"], {"cum": "w"}, num_slices=7, max_group_rows=limit)
        assert {(r.g, r.price): r.cum for r in got.collect()} == expected


def test_top_k_limits_each_group_before_the_shuffle(spark, sf0001):
    for name in ("top_types_by_turnover", "cheapest_sources_per_type", "top_margins_per_region"):
        plan = plan_text(getattr(book, name)(spark, sf0001))
        assert "WindowGroupLimit" in plan, name


def test_line_numbering_never_sorts_all_lines_in_one_task(spark, odd):
    lines = tables.order_lines(spark, odd)
    plan = plan_text(load.numbered_lines(lines))
    # Windows over lines are partitioned by file and chunk; the only
    # single-partition step is the window over per-slice totals.
    assert "Window [row_number()" in plan and "[dump_file#" in plan
    assert plan.count("SinglePartition") <= 1
