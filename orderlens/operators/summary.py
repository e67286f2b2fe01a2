"""Two-sided two-sided summaries.

For every listing (item type in a system of a region) that has both sellers and
buyers: the volume-weighted average, lowest and highest price and the total
remaining volume on each side.

Both sides come from one grouped aggregate with side-guarded (``when``)
measures instead of two aggregates joined on the listing key: one scan, one
shuffle of partial aggregates, no join. A side is present when it has at least
one row; its average is ``sum(price * volume) / sum(volume)``, null when the
volume sums to zero.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import BUY, LISTING_KEY, SELL
from .dedup import distinct_content


def order_notional(price: Column | str = "price", volume: Column | str = "volume") -> Column:
    """price x remaining volume, exact in decimal."""
    price = F.col(price) if isinstance(price, str) else price
    volume = F.col(volume) if isinstance(volume, str) else volume
    return price * volume.cast(T.DecimalType(10, 0))


def weighted_average(notional_sum: Column, volume_sum: Column) -> Column:
    """Sum in decimal, divide once in double; null when the volume is zero."""
    return F.try_divide(notional_sum.cast("double"), volume_sum.cast("double"))


def side_measures(side: int, prefix: str, price_as: str = "double") -> list[Column]:
    """Aggregates of one side, guarded by ``bid``: notional, volume, range, rows."""
    on_side = F.col("bid") == F.lit(side)
    price = F.when(on_side, F.col("price"))
    return [
        F.sum(F.when(on_side, order_notional())).alias(f"_{prefix}_notional"),
        F.sum(F.when(on_side, F.col("volume"))).cast("bigint").alias(f"{prefix}_volume"),
        F.min(price).cast(price_as).alias(f"min_{prefix}"),
        F.max(price).cast(price_as).alias(f"max_{prefix}"),
        F.count_if(on_side).alias(f"_{prefix}_rows"),
    ]


def two_sided(orders: DataFrame, keys: Sequence[str], extra: Sequence[Column] = ()) -> DataFrame:
    """Grouped buy and sell measures for ``keys``, for groups with both sides."""
    keys = list(keys)
    agg = (orders.where(F.col("bid").isin(SELL, BUY))
           .groupBy(*keys)
           .agg(*side_measures(BUY, "buy"), *side_measures(SELL, "sell"), *extra))
    return (agg.where((F.col("_buy_rows") > 0) & (F.col("_sell_rows") > 0))
            .withColumn("avg_buy", weighted_average(F.col("_buy_notional"), F.col("buy_volume")))
            .withColumn("avg_sell", weighted_average(F.col("_sell_notional"), F.col("sell_volume"))))


def not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    cond = None
    for c in columns:
        e = F.col(c).isNotNull()
        cond = e if cond is None else cond & e
    return df.where(cond) if cond is not None else df


SUMMARY_OUTPUT = ("avg_buy", "min_buy", "max_buy", "avg_sell", "min_sell", "max_sell",
                  "buy_volume", "sell_volume")


def two_sided_summary(orders: DataFrame, system_id: int | None = None,
                   swap_volumes: bool = False) -> DataFrame:
    """Two-sided summary per (type_id, region_id, system_id) of de-duplicated orders.

    ``orders`` is expected free of duplicates (the output of duplicate
    removal). Null listing keys never form a listing and bids other than 0
    (sell) and 1 (buy) are ignored. ``swap_volumes=True`` returns the two
    volumes in each other's columns - the layout of summary tables filled by
    a positional insert that lists the sell volume first - for comparison
    with such tables.
    """
    rows = not_null(orders, LISTING_KEY)
    if system_id is not None:
        rows = rows.where(F.col("system_id") == F.lit(system_id))
    out = two_sided(rows, LISTING_KEY)
    buy_vol, sell_vol = ("sell_volume", "buy_volume") if swap_volumes else ("buy_volume", "sell_volume")
    return out.select(
        *[F.col(c).cast("int").alias(c) for c in LISTING_KEY],
        "avg_buy", "min_buy", "max_buy", "avg_sell", "min_sell", "max_sell",
        F.col(buy_vol).alias("buy_volume"), F.col(sell_vol).alias("sell_volume"))


def book_two_sided_summary(book: DataFrame) -> DataFrame:
    """The summary over staged orders: content duplicates count once."""
    return two_sided_summary(distinct_content(book))


def station_summary(book: DataFrame) -> DataFrame:
    """The two-sided summary one level finer: per item type and station."""
    keys = ("type_id", "region_id", "system_id", "station_id")
    rows = not_null(distinct_content(book), keys)
    out = two_sided(rows, keys)
    return out.select(*keys, *SUMMARY_OUTPUT)


def region_type_summary(book: DataFrame) -> DataFrame:
    """The summary rolled up to item types per region, over all its systems.

    A pair qualifies when the region has at least one sell and one buy row for
    the type anywhere, not necessarily in one system. ``systems`` counts the
    distinct systems with rows of either side. The distinct count is exact:
    after removing duplicate content each (type, region, system) is counted
    from partial aggregates, never from a list of the group's rows.
    """
    rows = not_null(distinct_content(book), ("type_id", "region_id", "system_id"))
    rows = rows.where(F.col("bid").isin(SELL, BUY))
    # Roll up per system first, then per region: the second aggregate sees
    # one row per (type, region, system) and counts systems exactly.
    per_system = rows.groupBy("type_id", "region_id", "system_id").agg(
        *side_measures(BUY, "buy", price_as="decimal(18,2)"),
        *side_measures(SELL, "sell", price_as="decimal(18,2)"))
    per_region = per_system.groupBy("type_id", "region_id").agg(
        F.sum("_buy_notional").alias("_buy_notional"),
        F.sum("buy_volume").cast("bigint").alias("buy_volume"),
        F.min("min_buy").cast("double").alias("min_buy"),
        F.max("max_buy").cast("double").alias("max_buy"),
        F.sum("_buy_rows").alias("_buy_rows"),
        F.sum("_sell_notional").alias("_sell_notional"),
        F.sum("sell_volume").cast("bigint").alias("sell_volume"),
        F.min("min_sell").cast("double").alias("min_sell"),
        F.max("max_sell").cast("double").alias("max_sell"),
        F.sum("_sell_rows").alias("_sell_rows"),
        F.count(F.lit(1)).alias("systems"))
    out = (per_region.where((F.col("_buy_rows") > 0) & (F.col("_sell_rows") > 0))
           .withColumn("avg_buy", weighted_average(F.col("_buy_notional"), F.col("buy_volume")))
           .withColumn("avg_sell", weighted_average(F.col("_sell_notional"), F.col("sell_volume"))))
    return out.select("type_id", "region_id", *SUMMARY_OUTPUT, "systems")


def type_price_index(book: DataFrame) -> DataFrame:
    """One reference price line per item type over every region and system.

    Volume-weighted sell and buy prices, lowest sell, highest buy, volumes,
    and how many systems have orders on each side. Exact distinct system
    counts come from a per-(type, system) roll-up first.
    """
    rows = distinct_content(book).where(F.col("type_id").isNotNull() & F.col("bid").isin(SELL, BUY))
    per_system = rows.groupBy("type_id", "system_id").agg(
        *side_measures(BUY, "buy", price_as="decimal(18,2)"),
        *side_measures(SELL, "sell", price_as="decimal(18,2)"))

    def has(side: str) -> Column:
        return (F.col(f"_{side}_rows") > 0) & F.col("system_id").isNotNull()

    per_type = per_system.groupBy("type_id").agg(
        F.sum("_sell_notional").alias("_sell_notional"),
        F.sum("sell_volume").cast("bigint").alias("sell_volume"),
        F.min("min_sell").cast("double").alias("min_sell"),
        F.count_if(has("sell")).alias("sell_systems"),
        F.sum("_buy_notional").alias("_buy_notional"),
        F.sum("buy_volume").cast("bigint").alias("buy_volume"),
        F.max("max_buy").cast("double").alias("max_buy"),
        F.count_if(has("buy")).alias("buy_systems"))
    return per_type.select(
        "type_id",
        weighted_average(F.col("_sell_notional"), F.col("sell_volume")).alias("avg_sell"),
        "min_sell", "sell_volume", "sell_systems",
        weighted_average(F.col("_buy_notional"), F.col("buy_volume")).alias("avg_buy"),
        "max_buy", "buy_volume", "buy_systems")


def region_order_value(book: DataFrame) -> DataFrame:
    """Per region: buy and sell order counts and the value they represent."""
    rows = distinct_content(book).where(F.col("region_id").isNotNull() & F.col("bid").isin(SELL, BUY))
    zero = F.lit(0).cast("decimal(38,2)")

    def value(side: int) -> Column:
        return F.coalesce(F.sum(F.when(F.col("bid") == side, order_notional())), zero).cast("decimal(38,2)")

    return rows.groupBy("region_id").agg(
        F.count_if(F.col("bid") == SELL).alias("sell_orders"),
        F.count_if(F.col("bid") == BUY).alias("buy_orders"),
        value(SELL).alias("sell_value"),
        value(BUY).alias("buy_value"))



def with_names(summary_df: DataFrame, regions: DataFrame, systems: DataFrame, types: DataFrame) -> DataFrame:
    """Add region, system and item-type names to a two-sided summary.

    Left joins on the dimension ids, so listings whose ids no catalogue knows
    keep their row with null names. The catalogues are dimension tables and
    are broadcast when their estimated size is within the broadcast bound.
    """
    from ..functions.joins import broadcast_if_small

    r = broadcast_if_small(regions.select(F.col("regionID").alias("region_id"), F.col("regionName").alias("region_name")))
    s = broadcast_if_small(systems.select(F.col("solarSystemID").alias("system_id"),
                                          F.col("solarSystemName").alias("system_name")))
    t = broadcast_if_small(types.select(F.col("typeID").alias("type_id"), F.col("typeName").alias("type_name")))
    named = (summary_df.join(r, "region_id", "left").join(s, "system_id", "left").join(t, "type_id", "left"))
    return named.select(*summary_df.columns, "region_name", "system_name", "type_name")
