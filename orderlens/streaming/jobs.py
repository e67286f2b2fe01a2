"""Streaming jobs over landed dump files.

Landed files hold the rows of the dump-line table (file name, line number,
text, snapshot and landing times), one landed file per dump file, and are
picked up in landing order. Each job checkpoints its progress in
``checkpoint_dir``, so a stopped job resumes where it stopped and every file
is processed exactly once; its tables live in ``out_dir``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from .. import schemas
from ..operators import load, snapshots
from ..operators.dedup import dedup_orders
from ..plans import storage
from ..sources.dump_lines import classify_lines
from . import batches

HOUR_SECONDS = 3600

#: Landed files that one batch takes. A batch has a fixed cost of some seconds, so
#: a job that took one file at a time would fall behind many small files.
BATCH_FILES = 1000


def landed_lines(spark: SparkSession, landing_dir: str, max_files_per_trigger: int = BATCH_FILES) -> DataFrame:
    """Stream of dump-line rows from files landing in ``landing_dir`` (explicit schema)."""
    return (spark.readStream.schema(schemas.DUMP_LINES)
            .option("maxFilesPerTrigger", int(max_files_per_trigger))
            .parquet(landing_dir))


def _run(stream: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint_dir: str,
         output_mode: str = "append", available_now: bool = True, name: str | None = None):
    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(fn)
              .option("checkpointLocation", checkpoint_dir))
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


# --- the order load -------------------------------------------------------

PROGRESS = T.StructType([T.StructField("last_id", T.LongType()), T.StructField("lines", T.LongType())])


# A snapshot of the current table is written every this many batches.
COMPACT_EVERY = 20


def _orders_reduce(rows: DataFrame) -> DataFrame:
    return dedup_orders(rows)


def load_orders_batch(out_dir: str, compact_every: int = COMPACT_EVERY) -> Callable[[DataFrame, int], None]:
    """foreachBatch body of the streaming load.

    Numbers the batch's non-skipped lines on from the last committed id, in
    order of (landed_at, dump_file, line_no); writes rejected lines to the
    quarantine and accepted rows (reduced to the highest id per content) to
    the order changes; records the new last id.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        done = batches.read_batches(spark, out_dir, "progress", before=batch_id)
        last_id = 0
        if done is not None:
            last_id = done.agg(F.coalesce(F.max("last_id"), F.lit(0))).collect()[0][0]
        classified = classify_lines(batch)
        numbered = load.number_lines(classified, ~F.col("skipped"), "id", int(last_id),
                                     file_order=("landed_at", "dump_file")).persist()
        try:
            batches.write_batch(load.quarantine(numbered), out_dir, "quarantine", batch_id)
            changes = dedup_orders(load.accepted_orders(numbered))
            batches.write_batch(changes, out_dir, "order_changes", batch_id)
            counted = numbered.agg(F.count("id").alias("lines"), F.max("id").alias("top")).collect()[0]
            new_last = int(counted["top"]) if counted["top"] is not None else int(last_id)
            if compact_every and (batch_id + 1) % compact_every == 0:
                batches.compact(spark, out_dir, "order_changes", "order_snapshots", schemas.ORDERS,
                                _orders_reduce, batch_id)
            progress = spark.createDataFrame([(new_last, int(counted["lines"]))], PROGRESS)
            batches.write_batch(progress, out_dir, "progress", batch_id)
        finally:
            numbered.unpersist()
    return process


def stream_load_orders(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                       max_files_per_trigger: int = BATCH_FILES, available_now: bool = True,
                       compact_every: int = COMPACT_EVERY):
    """Load dump files as they land; see :func:`current_orders` for the table."""
    return _run(landed_lines(spark, landing_dir, max_files_per_trigger),
                load_orders_batch(out_dir, compact_every), checkpoint_dir, available_now=available_now)


def current_orders(spark: SparkSession, out_dir: str) -> DataFrame:
    """The orders table: the highest id per content, from the newest snapshot
    and the order changes of the batches after it."""
    current = batches.read_compacted(spark, out_dir, "order_changes", "order_snapshots", schemas.ORDERS,
                                     _orders_reduce)
    if current is None:
        return spark.createDataFrame([], schemas.ORDERS)
    return current


def quarantined(spark: SparkSession, out_dir: str) -> DataFrame:
    q = batches.read_batches(spark, out_dir, "quarantine", schemas.QUARANTINE)
    if q is None:
        return spark.createDataFrame([], schemas.QUARANTINE)
    return q.select("dump_file", "line_no", "reason")


# --- quarantine only ---------------------------------------------------------

def stream_quarantine(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                      max_files_per_trigger: int = BATCH_FILES, available_now: bool = True):
    """Append rejected lines to the quarantine as files land (append-only)."""
    def process(batch: DataFrame, batch_id: int) -> None:
        batches.write_batch(load.quarantine(classify_lines(batch)), out_dir, "quarantine", batch_id)
    return _run(landed_lines(spark, landing_dir, max_files_per_trigger), process, checkpoint_dir,
                available_now=available_now)


# --- per-file reports -----------------------------------------------------------

REPORT = T.StructType([
    T.StructField("dump_file", T.StringType()), T.StructField("taken_at", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()), T.StructField("lines", T.LongType()),
    T.StructField("blank", T.LongType()), T.StructField("rejected", T.LongType()),
    T.StructField("accepted", T.LongType()), T.StructField("order_ids", T.LongType())])


def stream_dump_file_report(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                            max_files_per_trigger: int = BATCH_FILES, available_now: bool = True):
    """Append one report row per file as soon as the file has landed."""
    def process(batch: DataFrame, batch_id: int) -> None:
        batches.write_batch(load.dump_file_report(batch), out_dir, "file_report", batch_id)
    return _run(landed_lines(spark, landing_dir, max_files_per_trigger), process, checkpoint_dir,
                available_now=available_now)


def file_reports(spark: SparkSession, out_dir: str) -> DataFrame:
    r = batches.read_batches(spark, out_dir, "file_report", REPORT)
    if r is None:
        return spark.createDataFrame([], REPORT)
    return r.select(*REPORT.fieldNames())


# --- the current order book ---------------------------------------------------

def stream_latest_order_state(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                              max_files_per_trigger: int = BATCH_FILES, available_now: bool = True,
                              compact_every: int = COMPACT_EVERY):
    """Keep the newest sighting per order id as snapshots land.

    A streaming aggregation holds, per order id, the greatest (taken_at,
    dump_file, line_no) sighting in Spark's checkpointed state store; a late,
    older snapshot cannot replace it. In update mode each batch emits the
    orders it changed, which are appended to the change log of the
    current-orders table.
    """
    sighted = snapshots.sightings(landed_lines(spark, landing_dir, max_files_per_trigger))
    newest = sighted.groupBy("order_id").agg(
        F.max(F.struct(*snapshots.SIGHTING_ORDER, *schemas.ORDER_KEY)).alias("s"))
    rows = newest.select("order_id", *[F.col(f"s.{c}").alias(c) for c in schemas.ORDER_KEY],
                         *[F.col(f"s.{c}").alias(c) for c in snapshots.SIGHTING_ORDER])

    def process(batch: DataFrame, batch_id: int) -> None:
        batches.write_batch(batch, out_dir, "order_state_changes", batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            batches.compact(batch.sparkSession, out_dir, "order_state_changes", "order_state_snapshots", schemas.ORDER_STATE,
                            snapshots.newest_per_order, batch_id)
    return _run(rows, process, checkpoint_dir, output_mode="update", available_now=available_now)


def current_order_state(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current-orders table: per order id, the newest state, from the
    newest snapshot and the changes after it."""
    current = batches.read_compacted(spark, out_dir, "order_state_changes", "order_state_snapshots", schemas.ORDER_STATE,
                                     snapshots.newest_per_order)
    if current is None:
        return spark.createDataFrame([], schemas.ORDER_STATE).select(*snapshots.STATE_COLUMNS)
    return current.select(*snapshots.STATE_COLUMNS)


# --- hourly counts with a lateness allowance -----------------------------------

HOUR_PARTS = T.StructType([T.StructField("window_start", T.TimestampType()),
                           T.StructField("accepted", T.LongType()), T.StructField("files", T.LongType())])
WATERMARK = T.StructType([T.StructField("landed_at", T.TimestampType()), T.StructField("max_taken", T.TimestampType())])


def hourly_batch(out_dir: str, lateness_seconds: int) -> Callable[[DataFrame, int], None]:
    """foreachBatch body: drop late files, count accepted lines per snapshot
    hour, and close hours whose end has passed the lateness allowance."""
    allowance = F.expr(f"INTERVAL {int(lateness_seconds)} SECONDS")

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        done = batches.read_batches(spark, out_dir, "watermark", WATERMARK, before=batch_id)
        classified = classify_lines(batch)
        files = classified.groupBy("dump_file").agg(
            F.min("taken_at").alias("taken_at"), F.min("landed_at").alias("landed_at"),
            F.count_if(~F.col("skipped") & F.col("reason").isNull()).alias("accepted"))
        # Only files that landed strictly earlier can make a file late. Those of
        # earlier batches can share the instant of this batch's first files.
        first = batch.agg(F.min("landed_at")).collect()[0][0]
        prev = before_first = None
        if done is not None:
            prev, before_first = done.agg(F.max("max_taken"), F.max(F.when(
                F.col("landed_at") < F.lit(first).cast("timestamp"), F.col("max_taken")))).collect()[0]
        prev_col = F.when(F.col("landed_at") > F.lit(first).cast("timestamp"), F.lit(prev).cast("timestamp")
                          ).otherwise(F.lit(before_first).cast("timestamp"))
        # One row per file, so this window has at most as many rows as a batch has files.
        earlier = Window.orderBy(F.unix_micros("landed_at")).rangeBetween(Window.unboundedPreceding, -1)
        seen = F.greatest(prev_col, F.max("taken_at").over(earlier))
        judged = files.withColumn("_seen", seen).withColumn(
            "late", F.col("_seen").isNotNull() & (F.col("taken_at") < F.col("_seen") - allowance)).persist()
        try:
            batches.write_batch(judged.where("late").select("dump_file", "taken_at", "landed_at"),
                                out_dir, "dropped_files", batch_id)
            kept = judged.where(~F.col("late"))
            hours = (kept.withColumn("window_start", F.window("taken_at", "1 hour").start)
                     .groupBy("window_start")
                     .agg(F.sum("accepted").cast("bigint").alias("accepted"),
                          F.count(F.lit(1)).alias("files")))
            batches.write_batch(hours, out_dir, "hour_parts", batch_id)
            top = judged.agg(F.max("taken_at")).collect()[0][0]
            new_max = max([t for t in (prev, top) if t is not None], default=None)
            batches.write_batch(judged.groupBy("landed_at").agg(F.max("taken_at").alias("max_taken")),
                                out_dir, "watermark", batch_id)
            if new_max is not None:
                parts = batches.read_batches(spark, out_dir, "hour_parts", HOUR_PARTS)
                emitted = batches.read_batches(spark, out_dir, "closed_hours", before=batch_id)
                closable = (parts.where(F.col("batch_id") <= batch_id)
                            .groupBy("window_start").agg(F.sum("accepted").cast("bigint").alias("accepted"),
                                                         F.sum("files").cast("bigint").alias("files"))
                            .withColumn("window_end", F.col("window_start") + F.expr("INTERVAL 1 HOUR"))
                            .where(F.col("window_end") <= F.lit(new_max).cast("timestamp") - allowance))
                if emitted is not None:
                    closable = closable.join(emitted.select("window_start"), "window_start", "left_anti")
                batches.write_batch(closable.select("window_start", "window_end", "accepted", "files"),
                                    out_dir, "closed_hours", batch_id)
        finally:
            judged.unpersist()
    return process


def stream_hourly_snapshot_lines(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                                 lateness_hours: int = 24, available_now: bool = True,
                                 max_files_per_trigger: int = BATCH_FILES):
    """Accepted lines per hour of snapshot time; a file more than the
    allowance older than the newest snapshot landed before it is dropped and
    listed separately. Files are taken in landing order, also within a batch."""
    return _run(landed_lines(spark, landing_dir, max_files_per_trigger),
                hourly_batch(out_dir, lateness_hours * HOUR_SECONDS), checkpoint_dir, available_now=available_now)


def close_last_hours(spark: SparkSession, out_dir: str) -> DataFrame:
    """Emit the hours that are still open when the input has ended, and return every hour emitted."""
    hours = hourly_counts(spark, out_dir)
    closed = batches.read_batches(spark, out_dir, "closed_hours", hours.schema)
    if closed is not None:
        closed = closed.select(*hours.columns)
        hours = hours.join(closed, "window_start", "left_anti").select(*hours.columns)
    storage.write_replace(hours, batches.table_path(out_dir, "last_hours"))
    last = storage.read_stored(spark, batches.table_path(out_dir, "last_hours"), hours.schema)
    return last if closed is None else closed.unionByName(last)


def hourly_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """All hours with kept files (closed or still open), with their counts."""
    parts = batches.read_batches(spark, out_dir, "hour_parts", HOUR_PARTS)
    if parts is None:
        return spark.createDataFrame([], "window_start timestamp, window_end timestamp, accepted bigint, files bigint")
    return (parts.groupBy("window_start")
            .agg(F.sum("accepted").cast("bigint").alias("accepted"), F.sum("files").cast("bigint").alias("files"))
            .select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                    "accepted", "files"))
