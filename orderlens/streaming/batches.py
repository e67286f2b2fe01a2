"""Idempotent per-micro-batch output for ``foreachBatch`` sinks.

Every micro-batch writes its rows to ``<out>/<table>/batch_id=<n>``, replacing
that folder if the batch runs again after a failure (Spark replays the same
input for the same batch id). Together with the stream checkpoint this gives
exactly-once tables: a restarted job neither loses nor repeats a batch. Each
batch records its progress row last; later batches read only the progress of
batches before them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(out_dir: str, table: str) -> str:
    return f"{out_dir.rstrip('/')}/{table}"


def write_batch(df: DataFrame, out_dir: str, table: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{table_path(out_dir, table)}/batch_id={int(batch_id)}")


def read_batches(spark: SparkSession, out_dir: str, table: str, schema=None,
                 before: int | None = None) -> DataFrame | None:
    """All committed batches of ``table`` (optionally only those before a batch id)."""
    path = table_path(out_dir, table)
    folders = _committed(spark, path, before)
    if not folders:
        return None
    reader = spark.read.option("basePath", path)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(*folders)


def _committed(spark: SparkSession, path: str, before: int | None) -> list[str]:
    """The batch folders whose write ended, which Spark marks with a ``_SUCCESS`` file.

    A job stopped in mid-write leaves a folder without it; the batch runs again.
    """
    marks = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/batch_id=*/_SUCCESS")
    files = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks)
    folders = [f.getPath().getParent() for f in files or []]
    return [f.toString() for f in folders
            if before is None or int(f.getName().removeprefix("batch_id=")) < before]


def read_compacted(spark: SparkSession, out_dir: str, changes: str, snapshots: str, schema,
                   reduce, before: int | None = None) -> DataFrame | None:
    """The current table: the newest snapshot plus the changes after it, reduced.

    ``reduce`` turns rows of the table's shape into one row per key (for
    example the highest id per content). Snapshots are written every few
    batches by :func:`compact`, so a read never replays the whole history.
    """
    names = schema.fieldNames()
    snaps = read_batches(spark, out_dir, snapshots, before=before)
    last_snapshot = None
    if snaps is not None:
        last_snapshot = snaps.agg(F.max("batch_id")).collect()[0][0]
    parts = []
    if last_snapshot is not None:
        parts.append(snaps.where(F.col("batch_id") == F.lit(last_snapshot)).select(*names))
    log = read_batches(spark, out_dir, changes, before=before)
    if log is not None:
        if last_snapshot is not None:
            log = log.where(F.col("batch_id") > F.lit(last_snapshot))
        parts.append(log.select(*names))
    if not parts:
        return None
    rows = parts[0]
    for extra in parts[1:]:
        rows = rows.unionByName(extra)
    return reduce(rows)


def compact(spark: SparkSession, out_dir: str, changes: str, snapshots: str, schema, reduce,
            batch_id: int) -> None:
    """Write the current table as of ``batch_id`` as a snapshot (idempotent per batch)."""
    current = read_compacted(spark, out_dir, changes, snapshots, schema, reduce, before=batch_id + 1)
    if current is not None:
        write_batch(current, out_dir, snapshots, batch_id)
