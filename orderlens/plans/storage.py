"""Writing results: full refresh, appends, and a layout for fast lookups."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..session import ensure_checkpoint_dir

#: Parts of a table that rows are merged into.
MERGE_PARTS = 16


def _file_system(spark: SparkSession, path: str):
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a table was written to ``path`` and its write has ended."""
    mark, files = _file_system(spark, f"{path.rstrip('/')}/_SUCCESS")
    return files.exists(mark)


def _put_in_place(spark: SparkSession, new: str, path: str) -> None:
    """Rename ``new`` to ``path``. What was there stays beside it as ``<path>.replaced-<number>``."""
    source, files = _file_system(spark, new)
    target, _ = _file_system(spark, path)
    if files.exists(target):
        if not files.rename(target, _file_system(spark, f"{path}.replaced-{uuid.uuid4().hex}")[0]):
            raise OSError(f"cannot set the old {path} aside")
    if not files.rename(source, target):
        raise OSError(f"cannot move {new} to {path}")


def write_replace(df: DataFrame, path: str, partition_by: Sequence[str] = (), options: Mapping[str, str] | None = None) -> None:
    """Full refresh: the table at ``path`` is replaced as a whole by ``df``.

    The new table is written beside the old one and takes its place by renaming, so a
    failed run leaves the old table as it was, and ``df`` may read from it. The old
    version is kept beside the new one; deleting it is the caller's decision.
    """
    path = path.rstrip("/")
    new = f"{path}.new-{uuid.uuid4().hex}"
    df.write.options(**(options or {})).partitionBy(*partition_by).parquet(new)
    _put_in_place(df.sparkSession, new, path)


def write_text_file(lines: DataFrame, path: str, column: str, order_by: Sequence[str]) -> None:
    """Write a column as one text file, a row a line, in order; an existing file is replaced.

    One task writes the file, so this is for tables that people read, not for large ones.
    """
    folder = f"{path}.new-{uuid.uuid4().hex}"
    lines.repartition(1).sortWithinPartitions(*order_by).select(column).write.text(folder)
    written, files = _file_system(lines.sparkSession, folder)
    part = next(f.getPath().toString() for f in files.listStatus(written) if f.getPath().getName().startswith("part-"))
    _put_in_place(lines.sparkSession, part, path)
    files.delete(written, True)


def with_part(df: DataFrame, key: str) -> DataFrame:
    return df.withColumn("part", F.pmod(F.xxhash64(key), F.lit(MERGE_PARTS)).cast("int"))


def write_for_merging(df: DataFrame, path: str, key: str) -> None:
    """Replace the table at ``path`` by one that :func:`merge_rows` can merge rows into."""
    write_replace(with_part(df, key).repartition("part"), path, ("part",))


def merge_rows(path: str, updates: DataFrame, schema: T.StructType, key: str | Sequence[str],
               order_by: Sequence[str] = ()) -> list[int]:
    """Merge ``updates`` into the table at ``path`` by ``key``: new keys are added, known ones updated.

    With ``order_by`` a row is only replaced by one that comes later in that order.
    The table is kept in parts by the hash of the key's first column. Only parts with a
    change are written, so merging the same rows twice changes nothing. The table is
    created if there is none. Returns the numbers of the parts with new rows.
    """
    spark, names = updates.sparkSession, schema.fieldNames()
    keys = [key] if isinstance(key, str) else list(key)
    ensure_checkpoint_dir(spark)
    updates = with_part(updates.select(*names), keys[0]).checkpoint()
    current = read_parts(spark, path, schema)
    rank = F.struct(*order_by, "is_new")
    touched = [r["part"] for r in updates.exceptAll(current).select("part").distinct().collect()]
    if touched:
        here = F.col("part").isin(touched)
        both = current.where(here).withColumn("is_new", F.lit(0)).unionByName(updates.where(here).withColumn("is_new", F.lit(1)))
        merged = both.groupBy("part", *keys).agg(F.max_by(F.struct(*names), rank).alias("row")).select("row.*", "part")
        # Stored first, since the parts to be replaced are read for it.
        write_parts(merged.checkpoint(), path)
    return touched


def read_parts(spark: SparkSession, path: str, schema: T.StructType, numbers: Sequence[int] | None = None) -> DataFrame:
    """The rows of a table that is kept in parts, with their ``part``."""
    folder, files = _file_system(spark, path)
    full = T.StructType([*schema.fields, T.StructField("part", T.IntegerType())])
    rows = spark.read.schema(full).parquet(path) if files.exists(folder) else spark.createDataFrame([], full)
    return rows if numbers is None else rows.where(F.col("part").isin(list(numbers)))


def write_parts(rows: DataFrame, path: str) -> None:
    """Replace the parts of the table at ``path`` that ``rows`` belong to; the others stay as they are."""
    (rows.repartition("part").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("part").parquet(path))


def write_append(df: DataFrame, path: str, max_records_per_file: int | None = None) -> None:
    """Append ``df`` to the table at ``path``; existing files are never rewritten.

    ``max_records_per_file`` bounds each written file, the columnar
    counterpart of inserting in fixed-size batches.
    """
    writer = df.write.mode("append")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", int(max_records_per_file))
    writer.parquet(path)


def write_lookup_layout(df: DataFrame, path: str, partition_by: str = "region_id",
                        sort_by: Sequence[str] = ("system_id", "type_id")) -> None:
    """Store ``df`` so lookups by region, system and item read little of it.

    One directory per ``partition_by`` value lets a region lookup prune to its
    directory; inside, rows are sorted by ``sort_by``, so Parquet statistics skip
    most of a region for a system lookup, and Bloom filters on the last column most
    of it for an item lookup. A busy region is split over several range-partitioned
    tasks and files. Adaptive execution joins small tasks by their measured size, so
    the number of files follows the data and not a setting.
    """
    keys = [partition_by, *sort_by]
    bloom = {f"parquet.bloom.filter.enabled#{sort_by[-1]}": "true"}
    write_replace(df.repartitionByRange(*keys).sortWithinPartitions(*keys), path, (partition_by,), bloom)


def read_stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a stored table back with its declared schema and column order.

    Partition columns come back last from a partitioned layout; reselecting
    by name restores the declared order.
    """
    return spark.read.schema(schema).parquet(path).select(*[f.name for f in schema.fields])


def store_summary_for_lookup(summary: DataFrame, path: str) -> DataFrame:
    """Store a two-sided summary partitioned by region, sorted by system and type."""
    write_lookup_layout(summary.select(*schemas.SUMMARY_COLUMNS), path)
    return read_stored(summary.sparkSession, path, schemas.TWO_SIDED_SUMMARY)


def lookup_system(spark: SparkSession, path: str, region_id: int, system_id: int,
                  type_id: int | None = None) -> DataFrame:
    """Summary rows of one system (or one item in it) from a stored summary.

    The region filter prunes to one partition directory; the system and type
    filters are pushed into the Parquet scan.
    """
    df = read_stored(spark, path, schemas.TWO_SIDED_SUMMARY).where(
        (F.col("region_id") == F.lit(region_id)) & (F.col("system_id") == F.lit(system_id)))
    if type_id is not None:
        df = df.where(F.col("type_id") == F.lit(type_id))
    return df


def lookup_region(spark: SparkSession, path: str, region_id: int,
                  type_id: int | None = None) -> DataFrame:
    """Summary rows of one region (or one item across its systems)."""
    df = read_stored(spark, path, schemas.TWO_SIDED_SUMMARY).where(F.col("region_id") == F.lit(region_id))
    if type_id is not None:
        df = df.where(F.col("type_id") == F.lit(type_id))
    return df
