"""Reading text files as lines with their position in the file.

Spark cuts large files into splits that different tasks read, so a line's number is
not known while it is read. Its place among the rows of its split is; the numbers of
lines in the file's earlier splits, counted afterwards, give the rest. Files of any size
are read in parallel, and no file becomes one row. A line ends at a line feed, a carriage
return, or both together, and may have any length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from .. import schemas
from ..session import ensure_checkpoint_dir

SNAPSHOT_IN_NAME = r"(\d{8}T\d{6})"

#: Splits whose line counts are sent to all tasks; more are joined by a shuffle.
MAX_BROADCAST_SPLITS = 200_000


def text_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """The lines of text files and of the text files in folders, with the split that holds them."""
    return _with_splits(spark.read.option("recursiveFileLookup", "true").text(paths))


def landing_text_lines(reader: DataStreamReader, folder: str) -> DataFrame:
    """The same as a stream of the files that arrive in ``folder``."""
    return _with_splits(reader.option("recursiveFileLookup", "true").text(folder))


def _with_splits(lines: DataFrame) -> DataFrame:
    return lines.select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("path"),
                        F.col("_metadata.file_block_start").alias("split_start"),
                        F.col("_metadata.file_modification_time").alias("landed_at"))


def with_rows(lines: DataFrame) -> DataFrame:
    """Add ``row``, which rises within each split. Call it before any shuffle."""
    return lines.withColumn("row", F.monotonically_increasing_id())


def with_line_numbers(rows: DataFrame) -> DataFrame:
    """(path, split_start, row, ...) -> the same with ``line_no``, 1 for a file's first line, and
    ``position``, which counts on through all files by path."""
    splits = rows.groupBy("path", "split_start").agg(F.min("row").alias("first_row"), F.count(F.lit(1)).alias("n_lines"))
    before = Window.orderBy("path", "split_start").rowsBetween(Window.unboundedPreceding, -1)
    # One small row a split: a thousand million lines are some hundred of them.
    counted = splits.withColumn("lines_before", F.coalesce(F.sum("n_lines").over(before), F.lit(0)))
    placed = counted.withColumn("file_before", F.min("lines_before").over(Window.partitionBy("path"))).drop("n_lines")
    ensure_checkpoint_dir(rows.sparkSession)
    placed = placed.checkpoint()
    if placed.count() <= MAX_BROADCAST_SPLITS:
        placed = F.broadcast(placed)
    position = F.col("lines_before") + F.col("row") - F.col("first_row") + 1
    return (rows.join(placed, ["path", "split_start"]).withColumn("position", position)
            .withColumn("line_no", F.col("position") - F.col("file_before"))
            .drop("split_start", "row", "first_row", "lines_before", "file_before"))


def snapshot_time(file_name: str):
    """The UTC time in a dump file's name (``...-YYYYMMDDTHHMMSS-...``), or null."""
    stamp = F.regexp_extract(F.col(file_name), SNAPSHOT_IN_NAME, 1)
    part = [F.substring(stamp, a, n).cast("int") for a, n in ((1, 4), (5, 2), (7, 2), (10, 2), (12, 2), (14, 2))]
    return F.when(stamp != "", F.make_timestamp(*part, F.lit("UTC")))


def read_dump_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Landed CSV dump files -> (dump_file, line_no, line, taken_at, landed_at)."""
    lines = with_line_numbers(with_rows(text_lines(spark, paths)))
    named = lines.withColumn("dump_file", F.element_at(F.split("path", "/"), -1))
    taken = F.coalesce(snapshot_time("dump_file"), "landed_at")
    return named.withColumn("taken_at", taken).select(*schemas.DUMP_LINES.fieldNames())


def read_seed_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Files of seed statements -> (seed_file, line_no, line)."""
    lines = with_line_numbers(with_rows(text_lines(spark, paths)))
    return lines.withColumn("seed_file", F.element_at(F.split("path", "/"), -1)).select(*schemas.SEED_LINES.fieldNames())
