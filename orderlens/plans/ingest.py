"""Jobs over landed dump lines (``order_lines``): the order load, its
quarantine and reports, and the order history across snapshots."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from .. import schemas
from ..operators import load, snapshots
from ..session import work_path
from ..sources import tables
from ..sources.dump_lines import classify_lines
from . import storage


def load_orders_to(lines: DataFrame, orders_path: str, quarantine_path: str) -> DataFrame:
    """The order load: write rejected lines beside the orders, replace the
    orders table as a whole (partitioned by region and sorted by system and
    type for lookups, written by range-partitioned tasks so a busy system is
    split over several files), and return the stored orders."""
    spark = lines.sparkSession
    # Parsed once, reused by the quarantine, the numbering and the
    # de-duplication; spills to disk rather than failing when large.
    classified = classify_lines(lines).select("dump_file", "line_no", "skipped", "reason", *schemas.ORDER_KEY).persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        orders, rejected = load.load_orders(lines, classified)
        storage.write_replace(rejected, quarantine_path)
        storage.write_lookup_layout(orders, orders_path)
    finally:
        classified.unpersist()
    return storage.read_stored(spark, orders_path, schemas.ORDERS)


def load_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed dump lines -> typed, duplicate-free orders with file-order ids."""
    lines = tables.order_lines(spark, tables_dir)
    base = work_path(spark, "order_load", unique=True)
    return load_orders_to(lines, f"{base}/orders", f"{base}/quarantine")


def quarantine_dump_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every dump line the load rejects, with the first reason, stored as a table."""
    path = work_path(spark, "quarantine", unique=True)
    storage.write_replace(load.quarantine(classify_lines(tables.order_lines(spark, tables_dir))), path)
    return storage.read_stored(spark, path, schemas.QUARANTINE)


def dump_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load.dump_file_report(tables.order_lines(spark, tables_dir))


def load_orders_latest_per_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load.load_orders_latest_per_order(tables.order_lines(spark, tables_dir))


def append_dump_to_staging_at(lines: DataFrame, staging_path: str, max_records_per_file: int | None = None) -> DataFrame:
    """Append accepted dump lines to the staging table at ``staging_path``,
    numbering them on from its largest id; existing rows are never rewritten."""
    spark = lines.sparkSession
    staging = storage.read_stored(spark, staging_path, schemas.ORDERS)
    new_rows = load.staged_rows_from_lines(lines, staging)
    # Materialise the new rows before appending: they are computed from the
    # table being appended to.
    new_rows = new_rows.checkpoint(eager=True)
    storage.write_append(new_rows, staging_path, max_records_per_file)
    return storage.read_stored(spark, staging_path, schemas.ORDERS)


def append_dump_to_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage a copy of ``book_orders`` and append the landed dump lines to it."""
    staging_path = work_path(spark, "staging_orders", unique=True)
    storage.write_replace(tables.book_orders(spark, tables_dir), staging_path)
    return append_dump_to_staging_at(tables.order_lines(spark, tables_dir), staging_path)


def merge_order_state(lines: DataFrame, path: str) -> DataFrame:
    """Merge the orders of newly landed lines into the current-orders table at ``path``.

    An order is replaced only by a newer sighting, so the order in which files land does
    not matter. Returns the whole table."""
    newest = snapshots.newest_per_order(snapshots.sightings(lines))
    storage.merge_rows(path, newest, schemas.ORDER_STATE, "order_id", snapshots.SIGHTING_ORDER)
    return storage.read_stored(lines.sparkSession, path, schemas.ORDER_STATE).select(*snapshots.STATE_COLUMNS)


def latest_order_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merge_order_state(tables.order_lines(spark, tables_dir), work_path(spark, "current_orders", unique=True))


def update_order_history(lines: DataFrame, base: str) -> DataFrame:
    """Bring the order history below ``base`` up to date with newly landed lines.

    The sightings are kept beside the history. A late file's sightings are merged into
    them, and the versions of the parts they fall in are made anew, so the history does
    not depend on the order in which files land.
    """
    spark = lines.sparkSession
    touched = storage.merge_rows(f"{base}/sightings", snapshots.sightings(lines), schemas.ORDER_STATE,
                                 ("order_id", "taken_at"), ("dump_file", "line_no"))
    if touched:
        kept = storage.read_parts(spark, f"{base}/sightings", schemas.ORDER_STATE, touched)
        storage.write_parts(storage.with_part(snapshots.order_versions(kept), "order_id"), f"{base}/history")
    return storage.read_parts(spark, f"{base}/history", schemas.ORDER_HISTORY).drop("part")


def order_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order's history as dated versions."""
    return update_order_history(tables.order_lines(spark, tables_dir), work_path(spark, "order_history", unique=True))


def current_book_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshots.current_book_summary(tables.order_lines(spark, tables_dir))


def order_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshots.order_lifecycle(tables.order_lines(spark, tables_dir))


def traded_volume_by_type_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshots.traded_volume_by_type_day(tables.order_lines(spark, tables_dir))


def daily_type_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshots.daily_type_price(tables.order_lines(spark, tables_dir))


def rolling_type_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshots.rolling_type_price(daily_type_price(spark, tables_dir))


def late_dump_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshots.late_dump_files(tables.order_lines(spark, tables_dir))


def snapshot_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best ask, best bid and spread of every two-sided listing in every dump snapshot."""
    return snapshots.snapshot_spread(tables.order_lines(spark, tables_dir))


def spread_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily spread history per two-sided listing from the dump snapshots."""
    return snapshots.spread_history(tables.order_lines(spark, tables_dir))


def order_churn_by_system(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders appearing, vanishing or changing price per system between snapshots."""
    return snapshots.order_churn_by_system(tables.order_lines(spark, tables_dir))
