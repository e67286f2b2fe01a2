"""Jobs over the staged order book (``book_orders``) of one load.

Each job takes a session and the folder holding the tables, and returns the
result as a DataFrame. Jobs that store a table write it below the session's
shared checkpoint folder and return the stored table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import schemas
from ..operators import dedup, depth, prices, ranking, summary, validation
from ..session import work_path
from ..sources import tables
from . import storage


def dedup_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicate-free orders: the highest-id row per group of equal content.

    The orders table is replaced as a whole on every run.
    """
    orders = dedup.dedup_orders(tables.book_orders(spark, tables_dir))
    path = work_path(spark, "orders", unique=True)
    storage.write_replace(orders, path)
    return storage.read_stored(spark, path, schemas.ORDERS)


def dedup_orders_float_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicate removal with prices rounded to 32-bit floats first."""
    return dedup.dedup_orders_float_prices(tables.book_orders(spark, tables_dir))


def load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per system: rows staged, rows kept by duplicate removal, rows removed."""
    return dedup.load_report(tables.book_orders(spark, tables_dir))


def two_sided_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-sided summary per listing of the staged book, duplicates counted once."""
    return summary.book_two_sided_summary(tables.book_orders(spark, tables_dir))


def two_sided_summary_named(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two-sided summary with region, system and item-type names from the catalogues."""
    return summary.with_names(two_sided_summary(spark, tables_dir), *tables.catalogues(spark, tables_dir))


def store_summary_for_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the two-sided summary and store it partitioned by region, sorted by
    system and type, replacing any previous copy; return the stored table."""
    path = work_path(spark, "two_sided_summary", unique=True)
    return storage.store_summary_for_lookup(two_sided_summary(spark, tables_dir), path)


def station_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary.station_summary(tables.book_orders(spark, tables_dir))


def region_type_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary.region_type_summary(tables.book_orders(spark, tables_dir))


def type_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary.type_price_index(tables.book_orders(spark, tables_dir))


def region_order_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary.region_order_value(tables.book_orders(spark, tables_dir))


def book_depth_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return depth.book_depth_levels(tables.book_orders(spark, tables_dir))


def depth_within_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    return depth.depth_within_band(tables.book_orders(spark, tables_dir))


def top_types_by_turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.top_types_by_turnover(tables.book_orders(spark, tables_dir))


def cheapest_sources_per_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.cheapest_sources_per_type(tables.book_orders(spark, tables_dir))


def top_margins_per_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.top_margins_per_region(tables.book_orders(spark, tables_dir))


def regional_price_dispersion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.regional_price_dispersion(tables.book_orders(spark, tables_dir))


def hub_volume_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.hub_volume_share(tables.book_orders(spark, tables_dir))


def cross_system_arbitrage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.cross_system_arbitrage(tables.book_orders(spark, tables_dir))


def approx_median_sell_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prices.approx_median_sell_price(tables.book_orders(spark, tables_dir))


def approx_distinct_types_per_system(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prices.approx_distinct_types_per_system(tables.book_orders(spark, tables_dir))


def type_median_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prices.type_median_price(tables.book_orders(spark, tables_dir))


def price_outlier_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prices.price_outlier_orders(tables.book_orders(spark, tables_dir))


def robust_type_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prices.robust_type_price(tables.book_orders(spark, tables_dir))


def price_anomaly_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prices.price_anomaly_scores(tables.book_orders(spark, tables_dir))


def unknown_reference_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.unknown_reference_orders(
        tables.book_orders(spark, tables_dir), tables.system_catalogue(spark, tables_dir),
        tables.type_catalogue(spark, tables_dir))


def catalogue_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.catalogue_integrity(*tables.catalogues(spark, tables_dir))
