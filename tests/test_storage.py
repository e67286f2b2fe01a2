"""Replacing, merging and exporting stored tables. All rows are made up for the tests."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from orderlens import schemas
from orderlens.plans import dimensions, storage
from orderlens.sources.text_files import read_dump_files

ROWS = "id int, name string"


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_failed_replacement_leaves_the_old_table(spark, tmp_path):
    path = str(tmp_path / "table")
    storage.write_replace(spark.createDataFrame([(1, "old")], ROWS), path)
    with pytest.raises(Exception):
        storage.write_replace(spark.range(3).select(F.raise_error(F.lit("broken")).alias("id")), path)
    assert _rows(storage.read_stored(spark, path, schemas.DIMENSION)) == [(1, "old")]
    read_from_itself = spark.read.parquet(path).withColumn("name", F.lit("new"))
    storage.write_replace(read_from_itself, path)
    assert _rows(storage.read_stored(spark, path, schemas.DIMENSION)) == [(1, "new")]


def test_merging_rewrites_only_changed_parts(spark, tmp_path):
    path = str(tmp_path / "table")
    files = lambda: {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{path}/part=*/*.parquet")}
    storage.write_for_merging(spark.createDataFrame([(i, "old") for i in range(200)], ROWS), path, "id")
    before = files()
    updates = spark.createDataFrame([(7, "new"), (1000, "added"), (8, "old")], ROWS)
    storage.merge_rows(path, updates, schemas.DIMENSION, "id")
    after = files()
    assert _rows(storage.read_stored(spark, path, schemas.DIMENSION)) == sorted(
        [(i, "new" if i == 7 else "old") for i in range(200)] + [(1000, "added")])
    assert len(before.keys() - after.keys()) <= 2
    storage.merge_rows(path, updates, schemas.DIMENSION, "id")
    assert files() == after


def test_small_tables_make_few_files(spark, tmp_path):
    rows = spark.createDataFrame([(t, r, r * 10 + s) + (1.0,) * 6 + (1, 1) for t in range(40) for r in range(3) for s in range(5)],
                                 schemas.TWO_SIDED_SUMMARY)
    setting = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        storage.store_summary_for_lookup(rows, str(tmp_path / "summary"))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", setting)
    assert len(glob.glob(str(tmp_path / "summary/region_id=*/*.parquet"))) == 3


def test_seed_files_keep_every_character(spark, tmp_path):
    names = ["O'Neil\\'s", "back\\slash\\\\", " ends ", "a,b(c)')", "Étoile x", "x" * 300, "end\\"]
    regions = spark.createDataFrame([(i, n) for i, n in enumerate(names)] + [(50, "two\nlines"), (51, None)], schemas.REGION_CATALOGUE)
    systems = spark.createDataFrame([(1, 2, "It's"), (2, None, "Lost")], schemas.SYSTEM_CATALOGUE)
    types = spark.createDataFrame([(1, "Drill", 4), (2, "Untraded", None)], schemas.TYPE_CATALOGUE)
    want = sorted([("regions", i, None, n) for i, n in enumerate(names)] + [("systems", 1, 2, "It's"), ("types", 1, None, "Drill")],
                  key=str)
    for _ in range(2):
        found = dimensions.refresh_dimensions_in(regions, systems, types, str(tmp_path))
        assert sorted((tuple(r) for r in found.collect()), key=str) == want
    assert all(os.path.isfile(tmp_path / "seed_files" / f"{name}.sql") for name in ("regions", "systems", "types"))
    assert {r["id"] for r in spark.read.parquet(str(tmp_path / "seed_files/left_out")).collect()} == {2, 50, 51}


def test_line_numbers_across_splits_and_line_ends(spark, tmp_path):
    texts = {"a.csv": "\r\n".join(f"row {i}" for i in range(5000)), "b.csv": "x\ry\rz", "c.csv": "", "d.csv": "\n\nlast\n"}
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode())
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        found = {(r.dump_file, r.line_no): r.line for r in read_dump_files(spark, str(tmp_path)).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert found == {(name, i): line for name, text in texts.items() for i, line in enumerate(text.splitlines(), 1)}
