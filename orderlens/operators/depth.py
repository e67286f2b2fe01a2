"""Order-book depth: price levels, cumulative volume and liquidity near the top."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import BUY, LISTING_KEY, SELL
from .dedup import distinct_content
from .sequence import running_sums_within
from .summary import not_null


def _book_rows(book: DataFrame) -> DataFrame:
    rows = not_null(distinct_content(book), ("region_id", "system_id", "type_id", "price"))
    return rows.where(F.col("bid").isin(SELL, BUY))


def price_levels(book: DataFrame) -> DataFrame:
    """One row per listing, side and price with its order count and volume."""
    side = F.when(F.col("bid") == SELL, F.lit("sell")).otherwise(F.lit("buy"))
    return (_book_rows(book).withColumn("side", side)
            .groupBy(*LISTING_KEY, "side", "price")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.coalesce(F.sum("volume"), F.lit(0)).cast("bigint").alias("volume")))


def book_depth_levels(book: DataFrame) -> DataFrame:
    """Every price level of every listing side, numbered from the best price.

    Level 1 is the lowest sell or the highest buy price; ``cum_volume`` runs
    from the best price to the level. Both are running sums over the price
    levels of a listing side (already aggregated, one row per distinct
    price), computed over range-partitioned slices so even a listing with a
    huge number of price levels is never sorted in one task.
    """
    levels = price_levels(book)
    best_first = F.when(F.col("side") == "sell", F.col("price")).otherwise(-F.col("price"))
    running = running_sums_within(levels, [*LISTING_KEY, "side"], [best_first],
                                  {"level": F.lit(1).cast("bigint"), "cum_volume": "volume"})
    return running.select(*LISTING_KEY, "side", "price", F.col("level").cast("int"), "orders", "volume",
                          F.col("cum_volume").cast("bigint"))


def depth_within_band(book: DataFrame, band: str = "0.05") -> DataFrame:
    """Volume offered within ``band`` of the best ask and bid of two-sided listings.

    Sells priced at most best_ask x (1 + band) and buys priced at least
    best_bid x (1 - band) count, bounds included, compared as exact decimals.
    Works on price levels: per-listing bests are joined back to the levels, not
    to the raw orders.
    """
    b = F.lit(band).cast("decimal(10,6)")
    rows = _book_rows(book)
    levels = (rows.groupBy(*LISTING_KEY, "bid", "price")
              .agg(F.coalesce(F.sum("volume"), F.lit(0)).cast("bigint").alias("volume")))
    best = (levels.groupBy(*LISTING_KEY)
            .agg(F.min(F.when(F.col("bid") == SELL, F.col("price"))).alias("best_ask"),
                 F.max(F.when(F.col("bid") == BUY, F.col("price"))).alias("best_bid"))
            .where(F.col("best_ask").isNotNull() & F.col("best_bid").isNotNull()))
    joined = levels.join(best, list(LISTING_KEY), "inner")
    in_sell_band = (F.col("bid") == SELL) & (F.col("price") <= F.col("best_ask") * (F.lit(1) + b))
    in_buy_band = (F.col("bid") == BUY) & (F.col("price") >= F.col("best_bid") * (F.lit(1) - b))
    return (joined.groupBy(*LISTING_KEY, "best_ask", "best_bid")
            .agg(F.coalesce(F.sum(F.when(in_sell_band, F.col("volume"))), F.lit(0)).cast("bigint").alias("sell_depth"),
                 F.coalesce(F.sum(F.when(in_buy_band, F.col("volume"))), F.lit(0)).cast("bigint").alias("buy_depth"))
            .select(*LISTING_KEY, "best_ask", "best_bid", "sell_depth", "buy_depth"))
