"""Jobs for traders over the open orders and the landed dump lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import trading
from ..sources import tables


def haul_route_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The profit of every haul between two systems of a region."""
    return trading.haul_route_profit(tables.read_table(spark, tables_dir, "live_orders"))


def stock_cover_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many days each region's stock of an item lasts."""
    return trading.stock_cover_days(tables.order_lines(spark, tables_dir))


def instant_sale_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best buyer within reach of every sell order."""
    return trading.instant_sale_prices(tables.order_lines(spark, tables_dir), tables.read_table(spark, tables_dir, "gate_catalogue"))
