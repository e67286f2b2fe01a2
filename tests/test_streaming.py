"""Streaming jobs: restarted halfway, their tables equal the batch results."""

import datetime as dt
import os
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from orderlens import schemas
from orderlens.operators import load
from orderlens.sources import tables
from orderlens.streaming import batches, jobs
from tests.compare import assert_same, rows_of_spark

T0 = dt.datetime(2030, 1, 1).timestamp()


def land(landing: Path, pdf: pd.DataFrame, files: list[str], start_rank: int = 0) -> None:
    """Write each dump file's rows as one Parquet file, stamped in landing order."""
    landing.mkdir(parents=True, exist_ok=True)
    arrow_schema = pa.schema([("dump_file", pa.string()), ("line_no", pa.int64()), ("line", pa.string()),
                              ("taken_at", pa.timestamp("us", tz="UTC")), ("landed_at", pa.timestamp("us", tz="UTC"))])
    for i, f in enumerate(files):
        part = pdf[pdf.dump_file == f]
        path = landing / f"{start_rank + i:05d}-{f}.parquet"
        pq.write_table(pa.Table.from_pandas(part, schema=arrow_schema, preserve_index=False), path)
        stamp = T0 + (start_rank + i) * 10
        os.utime(path, (stamp, stamp))


def landing_order(pdf: pd.DataFrame) -> list[str]:
    files = pdf.groupby("dump_file").landed_at.min().reset_index()
    return list(files.sort_values(["landed_at", "dump_file"]).dump_file)


@pytest.fixture(scope="module")
def dirty(odd):
    return odd, pd.read_parquet(f"{odd}/order_lines.parquet")


def _two_runs(tmp_path, pdf, run):
    files = landing_order(pdf)
    half = max(1, len(files) // 2)
    landing, out, ckpt = tmp_path / "landing", str(tmp_path / "out"), str(tmp_path / "ckpt")
    land(landing, pdf, files[:half])
    run(str(landing), out, ckpt)
    land(landing, pdf, files[half:], start_rank=half)
    run(str(landing), out, ckpt)
    run(str(landing), out, ckpt)  # nothing new: nothing changes
    return out


@pytest.mark.parametrize("compact_every", [0, 1])
def test_stream_load_resumes_without_loss_or_repeats(spark, tmp_path, dirty, compact_every):
    d, pdf = dirty
    out = _two_runs(tmp_path, pdf, lambda l, o, c: jobs.stream_load_orders(spark, l, o, c,
                                                                          compact_every=compact_every))
    batch_orders, batch_rejected = load.load_orders(tables.order_lines(spark, d))
    cols = list(schemas.ORDER_KEY)
    assert_same(rows_of_spark(jobs.current_orders(spark, out), cols), rows_of_spark(batch_orders, cols))
    q = ["dump_file", "line_no", "reason"]
    assert_same(rows_of_spark(jobs.quarantined(spark, out), q), rows_of_spark(batch_rejected, q))
    ids = jobs.current_orders(spark, out).select("id").toPandas()["id"]
    assert ids.is_unique


def test_stream_load_numbers_in_landing_order(spark, tmp_path):
    # Two made-up dump files; the one named later lands first.
    rows = []
    t = pd.Timestamp("2026-11-02 10:00", tz="UTC")
    for name, landed, vol in (("b.csv", t + pd.Timedelta(minutes=5), 6), ("a.csv", t + pd.Timedelta(minutes=9), 5)):
        rows.append((name, 1, "order_id,region_id,system_id,station_id,type_id,bid,price,min_volume,vol_remain", t, landed))
        rows.append((name, 2, f"1,1,10,100,34,0,5.00,1,{vol}", t, landed))
        rows.append((name, 3, "2,1,10,100,34,1,4.00,1,7", t, landed))
    pdf = pd.DataFrame(rows, columns=["dump_file", "line_no", "line", "taken_at", "landed_at"])
    landing, out, ckpt = tmp_path / "landing", str(tmp_path / "out"), str(tmp_path / "ckpt")
    land(landing, pdf, ["b.csv", "a.csv"])
    jobs.stream_load_orders(spark, str(landing), out, ckpt)
    got = sorted((r.id, r.volume) for r in jobs.current_orders(spark, out).collect())
    # b.csv lines get ids 1-2, a.csv lines 3-4; the repeated buy keeps id 4.
    assert got == [(1, 6), (3, 5), (4, 7)]


def test_stream_reports_and_quarantine(spark, tmp_path, dirty):
    d, pdf = dirty
    lines = tables.order_lines(spark, d)
    out = _two_runs(tmp_path / "r", pdf, lambda l, o, c: jobs.stream_dump_file_report(spark, l, o, c))
    cols = jobs.REPORT.fieldNames()
    assert_same(rows_of_spark(jobs.file_reports(spark, out), cols), rows_of_spark(load.dump_file_report(lines), cols))
    out = _two_runs(tmp_path / "q", pdf, lambda l, o, c: jobs.stream_quarantine(spark, l, o, c))
    q = ["dump_file", "line_no", "reason"]
    _, rejected = load.load_orders(lines)
    assert_same(rows_of_spark(jobs.quarantined(spark, out), q), rows_of_spark(rejected, q))


def test_hourly_counts_drop_late_files(spark, tmp_path):
    # Made-up files: one snapshot per row below, landing in this order.
    t = pd.Timestamp("2026-11-10 12:30", tz="UTC")
    plan = [("f1.csv", t, 2), ("f2.csv", t + pd.Timedelta(hours=30), 1),
            ("f3.csv", t + pd.Timedelta(hours=1), 3),      # 29 h older than f2: dropped
            ("f4.csv", t + pd.Timedelta(hours=7), 1),      # 23 h older than f2: kept
            ("f5.csv", t + pd.Timedelta(hours=30, minutes=10), 2)]
    rows = []
    for i, (name, taken, n) in enumerate(plan):
        landed = pd.Timestamp("2026-12-01", tz="UTC") + pd.Timedelta(minutes=i)
        rows.append((name, 1, "header", taken, landed))
        for k in range(n):
            rows.append((name, k + 2, f"{k},1,10,100,34,0,5.00,1,3", taken, landed))
        rows.append((name, n + 2, "1,2,3", taken, landed))  # rejected: too few fields
    pdf = pd.DataFrame(rows, columns=["dump_file", "line_no", "line", "taken_at", "landed_at"])
    landing, out, ckpt = tmp_path / "landing", str(tmp_path / "out"), str(tmp_path / "ckpt")
    land(landing, pdf, [p[0] for p in plan])
    jobs.stream_hourly_snapshot_lines(spark, str(landing), out, ckpt)
    got = sorted((r.window_start.replace(tzinfo=None), r.accepted, r.files)
                 for r in jobs.hourly_counts(spark, out).collect())
    def h(x):
        return x.floor("h").tz_convert(None).to_pydatetime()
    assert got == sorted([(h(t), 2, 1), (h(t + pd.Timedelta(hours=7)), 1, 1),
                          (h(t + pd.Timedelta(hours=30)), 3, 2)])
    dropped = spark.read.parquet(f"{out}/dropped_files").select("dump_file").collect()
    assert [r.dump_file for r in dropped] == ["f3.csv"]
    closed = spark.read.parquet(f"{out}/closed_hours").collect()
    assert sorted(r.window_start.replace(tzinfo=None) for r in closed) == [h(t)]


def test_files_that_have_landed_share_a_batch(spark, tmp_path):
    # Made-up files: each has a header and one line with too few fields.
    t = pd.Timestamp("2026-11-10", tz="UTC")
    names = [f"f{i}.csv" for i in range(4)]
    rows = [(name, k, "1,2,3", t + pd.Timedelta(hours=i), t + pd.Timedelta(days=1, hours=i))
            for i, name in enumerate(names) for k in (1, 2)]
    pdf = pd.DataFrame(rows, columns=["dump_file", "line_no", "line", "taken_at", "landed_at"])
    land(tmp_path / "landing", pdf, names)
    for run, table in ((jobs.stream_load_orders, "progress"), (jobs.stream_quarantine, "quarantine"),
                       (jobs.stream_dump_file_report, "file_report"),
                       (jobs.stream_latest_order_state, "order_state_changes"),
                       (jobs.stream_hourly_snapshot_lines, "watermark")):
        out = tmp_path / run.__name__
        run(spark, str(tmp_path / "landing"), str(out), str(tmp_path / f"{run.__name__}_progress"))
        first, *later = sorted((out / table).glob("batch_id=*"))
        # Spark may end with a batch without files, which only tidies its state.
        assert first.name == "batch_id=0" and len(later) <= 1
    assert jobs.quarantined(spark, str(tmp_path / "stream_quarantine")).count() == len(names)


def test_files_that_land_at_the_same_instant_do_not_make_each_other_late(spark, tmp_path):
    day = lambda d: pd.Timestamp(2030, 1, d, tz="UTC")
    rows = [("a", day(20), day(21)), ("b", day(2), day(21)), ("c", day(2), day(22))]
    files = spark.createDataFrame([(f, 1, "header", t.to_pydatetime(), l.to_pydatetime()) for f, t, l in rows],
                                  "dump_file string, line_no long, line string, taken_at timestamp, landed_at timestamp")
    for name, parts in (("one", ["abc"]), ("each", ["a", "b", "c"])):
        out = str(tmp_path / name)
        for batch_id, part in enumerate(parts):
            jobs.hourly_batch(out, 24 * 3600)(files.where(files.dump_file.isin(*part)), batch_id)
        assert [r.dump_file for r in batches.read_batches(spark, out, "dropped_files").collect()] == ["c"]


def test_batches_stopped_in_mid_write_are_not_read(spark, tmp_path):
    out = str(tmp_path)
    (tmp_path / "progress" / "batch_id=0" / "_temporary").mkdir(parents=True)
    assert batches.read_batches(spark, out, "progress") is None
    batches.write_batch(spark.range(3), out, "progress", 0)
    (tmp_path / "progress" / "batch_id=1").mkdir()
    assert batches.read_batches(spark, out, "progress").count() == 3
    assert batches.read_batches(spark, out, "progress", before=0) is None
