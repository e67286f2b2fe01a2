"""Rankings: top items per group and listings ordered by value.

Per-group top-k is a ``row_number`` window filtered to ``<= k``; Spark plans
it with a group limit that keeps only k rows per group in each task before the
shuffle, so a group with many candidates never travels whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..schemas import BUY, LISTING_KEY, SELL
from .dedup import distinct_content
from .sequence import global_row_number
from .summary import not_null, order_notional, side_measures


def top_k(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
          rank_col: str = "rank") -> DataFrame:
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def _sell_value() -> Column:
    return F.coalesce(F.sum(order_notional()), F.lit(0)).cast("decimal(38,2)")


def top_types_by_turnover(book: DataFrame, k: int = 10) -> DataFrame:
    """Per system, the k item types with the largest value on sale (price x volume)."""
    sells = not_null(distinct_content(book), ("system_id", "type_id")).where(F.col("bid") == SELL)
    per_type = sells.groupBy("system_id", "type_id").agg(_sell_value().alias("sell_value"))
    ranked = top_k(per_type, ["system_id"], [F.col("sell_value").desc(), F.col("type_id").asc()], k)
    return ranked.select("system_id", F.col("rank").cast("int"), "type_id", "sell_value")


def cheapest_sources_per_type(book: DataFrame, k: int = 3) -> DataFrame:
    """Per item type, the k systems selling it cheapest and the volume at that price."""
    sells = not_null(distinct_content(book), ("system_id", "type_id", "price")).where(F.col("bid") == SELL)
    at_price = (sells.groupBy("type_id", "system_id", "price")
                .agg(F.coalesce(F.sum("volume"), F.lit(0)).cast("bigint").alias("volume")))
    # The lowest price per (type, system) and the volume at it, as a min over
    # (price, volume) pairs: partial aggregation, no join back.
    best = (at_price.groupBy("type_id", "system_id")
            .agg(F.min(F.struct("price", "volume")).alias("b"))
            .select("type_id", "system_id", F.col("b.price").alias("best_ask"),
                    F.col("b.volume").alias("volume_at_ask")))
    ranked = top_k(best, ["type_id"], [F.col("best_ask").asc(), F.col("system_id").asc()], k)
    return ranked.select("type_id", F.col("rank").cast("int"), "system_id", "best_ask", "volume_at_ask")


def listing_price_ranges(book: DataFrame) -> DataFrame:
    """Two-sided listings with exact decimal price ranges (lowest sell, highest buy)."""
    rows = not_null(distinct_content(book), LISTING_KEY).where(F.col("bid").isin(SELL, BUY))
    agg = rows.groupBy(*LISTING_KEY).agg(*side_measures(BUY, "buy", price_as="decimal(18,2)"),
                                         *side_measures(SELL, "sell", price_as="decimal(18,2)"))
    return agg.where((F.col("_buy_rows") > 0) & (F.col("_sell_rows") > 0))


def top_margins_per_region(book: DataFrame, k: int = 10) -> DataFrame:
    """Per region, the k two-sided listings with the largest max_buy - min_sell gap."""
    listings = listing_price_ranges(book).where(F.col("max_buy").isNotNull() & F.col("min_sell").isNotNull())
    with_margin = listings.withColumn("margin", (F.col("max_buy") - F.col("min_sell")).cast("decimal(19,2)"))
    ranked = top_k(with_margin, ["region_id"],
                   [F.col("margin").desc(), F.col("type_id").asc(), F.col("system_id").asc()], k)
    return ranked.select("region_id", F.col("rank").cast("int"), "type_id", "system_id",
                         "max_buy", "min_sell", "margin")


def hub_volume_share(book: DataFrame) -> DataFrame:
    """Systems ranked by the value of goods offered for sale, with their share.

    The rank is a global numbering over (sell_value desc, system_id); it is
    computed over range-partitioned slices, not in one task. The grand total
    is a one-row aggregate joined on a constant key.
    """
    rows = distinct_content(book).where(F.col("system_id").isNotNull() & F.col("bid").isin(SELL, BUY))
    per_system = rows.groupBy("system_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum(F.when(F.col("bid") == SELL, order_notional())), F.lit(0))
        .cast("decimal(38,2)").alias("sell_value"))
    total = per_system.agg(F.sum("sell_value").alias("_total")).withColumn("_k", F.lit(1))
    with_share = (per_system.withColumn("_k", F.lit(1))
                  .join(F.broadcast(total), "_k", "inner")
                  .withColumn("share", F.try_divide(F.col("sell_value").cast("double"),
                                                    F.col("_total").cast("double")))
                  .withColumn("share", F.when(F.col("_total") == 0, F.lit(None).cast("double"))
                              .otherwise(F.col("share")))
                  .drop("_k", "_total"))
    ranked = global_row_number(with_share, [F.col("sell_value").desc(), F.col("system_id").asc()], "rank")
    return ranked.select("system_id", "orders", "sell_value", "share", F.col("rank").cast("int"))


def cross_system_arbitrage(book: DataFrame) -> DataFrame:
    """Per item and region: buy at the cheapest sell in one system, sell to the
    best buy order in another system, where that earns something.

    Works on per-system bests: the cheapest sell system, and the two best buy
    systems so that a different system is always available when the best buy
    sits in the cheapest sell system.
    """
    rows = not_null(distinct_content(book), ("region_id", "system_id", "type_id", "price"))
    per_system = rows.groupBy("type_id", "region_id", "system_id").agg(
        F.min(F.when(F.col("bid") == SELL, F.col("price"))).alias("ask"),
        F.max(F.when(F.col("bid") == BUY, F.col("price"))).alias("bid"))
    asks = (per_system.where(F.col("ask").isNotNull())
            .groupBy("type_id", "region_id")
            .agg(F.min(F.struct("ask", "system_id")).alias("a"))
            .select("type_id", "region_id", F.col("a.system_id").alias("from_system"), F.col("a.ask").alias("ask")))
    bids = top_k(per_system.where(F.col("bid").isNotNull()).select("type_id", "region_id", "system_id", "bid"),
                 ["type_id", "region_id"],
                 [F.col("bid").desc(), F.col("system_id").asc()], 2, "bid_rank")
    paired = (asks.join(bids, ["type_id", "region_id"], "inner")
              .where(F.col("system_id") != F.col("from_system"))
              .groupBy("type_id", "region_id", "from_system", "ask")
              .agg(F.min(F.struct("bid_rank", "system_id", "bid")).alias("b")))
    out = paired.select("type_id", "region_id", "from_system", "ask",
                        F.col("b.system_id").alias("to_system"), F.col("b.bid").alias("bid"))
    out = out.withColumn("unit_profit", (F.col("bid") - F.col("ask")).cast("decimal(19,2)"))
    return out.where(F.col("unit_profit") > 0).select(
        "type_id", "region_id", "from_system", "ask", "to_system", "bid", "unit_profit")


def regional_price_dispersion(book: DataFrame) -> DataFrame:
    """How much the cheapest sell price of an item differs across the systems
    of a region: per (type, region), the lowest and highest of the systems'
    best asks, their gap, and the coefficient of variation of the best asks."""
    sells = not_null(distinct_content(book), ("region_id", "system_id", "type_id", "price")).where(
        F.col("bid") == SELL)
    asks = sells.groupBy("type_id", "region_id", "system_id").agg(F.min("price").alias("best_ask"))
    per_region = asks.groupBy("type_id", "region_id").agg(
        F.count(F.lit(1)).alias("systems"),
        F.min("best_ask").alias("lowest_ask"),
        F.max("best_ask").alias("highest_ask"),
        F.avg(F.col("best_ask").cast("double")).alias("_mean"),
        F.stddev_pop(F.col("best_ask").cast("double")).alias("_std"))
    return per_region.select(
        "type_id", "region_id", "systems", "lowest_ask", "highest_ask",
        (F.col("highest_ask") - F.col("lowest_ask")).cast("decimal(19,2)").alias("ask_gap"),
        F.when(F.col("_mean") != 0, F.col("_std") / F.col("_mean")).alias("ask_cv"))
