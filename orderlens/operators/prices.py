"""Reference prices per item type: medians, outlier screens and robust means."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.joins import broadcast_if_small
from ..schemas import BUY, ORDER_KEY, SELL
from ..session import ensure_checkpoint_dir
from .dedup import distinct_content
from .sequence import running_sums_within


def approx_median_sell_price(book: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median sell price per item type in one aggregation pass.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so
    partial aggregation applies and a busy type never travels whole. The
    result is one of the type's prices whose rank is within n / ``accuracy``
    of the median rank; small groups are answered exactly (lower median).
    """
    sells = (distinct_content(book)
             .where((F.col("bid") == SELL) & F.col("type_id").isNotNull() & F.col("price").isNotNull()))
    return (sells.groupBy("type_id")
            .agg(F.percentile_approx("price", 0.5, accuracy).cast("decimal(18,2)").alias("median_est")))


def approx_distinct_types_per_system(book: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated number of distinct item types each system trades.

    A HyperLogLog sketch (Apache DataSketches) per system, merged across
    partitions: 2^14 buckets give about 0.8% relative standard error on
    large counts, and small sets are held as exact hash lists, so a system
    trading a handful of types is counted exactly.
    """
    rows = book.where(F.col("system_id").isNotNull() & F.col("type_id").isNotNull())
    sketch = F.hll_sketch_agg(F.col("type_id").cast("bigint"), lg_config_k)
    return (rows.groupBy("system_id").agg(sketch.alias("_sketch"))
            .select("system_id", F.greatest(F.hll_sketch_estimate("_sketch"), F.lit(1)).cast("bigint").alias("types_est")))


def _weighted_median_levels(rows: DataFrame, group: list[str]) -> DataFrame:
    """Lowest price whose cumulative volume reaches half the group's volume.

    Works on price levels (one row per distinct price with its volume). The
    running volume is a distributed running sum over range-partitioned
    slices, and each group's total a partial aggregate, so no group is ever
    gathered in one task.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    levels = (rows.groupBy(*group, "price").agg(F.sum("volume").cast("bigint").alias("_w"))
              .checkpoint(eager=True))
    totals = levels.groupBy(*group).agg(F.sum("_w").alias("_total"))
    cum = (running_sums_within(levels, group, ["price"], {"_cum": "_w"}, checkpointed=True)
           .join(totals, group, "inner"))
    return (cum.where(F.col("_cum") * 2 >= F.col("_total"))
            .groupBy(*group).agg(F.min("price").alias("median"), F.first("_total").alias("total")))


def type_median_price(book: DataFrame) -> DataFrame:
    """Volume-weighted median sell and buy price per item type, all listings together.

    Zero and null volumes carry no weight and are left out. The median of a
    side is the lowest price at which at least half of its volume is priced
    at or below; it is null when the side has no rows.
    """
    rows = (distinct_content(book)
            .where(F.col("type_id").isNotNull() & F.col("price").isNotNull()
                   & F.col("volume").isNotNull() & (F.col("volume") != 0)
                   & F.col("bid").isin(SELL, BUY)))
    medians = _weighted_median_levels(rows, ["type_id", "bid"])
    per_type = medians.groupBy("type_id").agg(
        F.max(F.when(F.col("bid") == SELL, F.col("median"))).alias("median_sell"),
        F.coalesce(F.max(F.when(F.col("bid") == SELL, F.col("total"))), F.lit(0)).cast("bigint").alias("sell_volume"),
        F.max(F.when(F.col("bid") == BUY, F.col("median"))).alias("median_buy"),
        F.coalesce(F.max(F.when(F.col("bid") == BUY, F.col("total"))), F.lit(0)).cast("bigint").alias("buy_volume"))
    return per_type.select("type_id", "median_sell", "sell_volume", "median_buy", "buy_volume")


def price_outlier_orders(book: DataFrame, factor: int = 10) -> DataFrame:
    """Orders priced absurdly far from their item's volume-weighted median.

    Sells above ``factor`` x the type's sell median and buys below the buy
    median / ``factor``; compared exactly in decimal. Content duplicates count
    once, represented by their highest id. The per-type medians are one row
    per type and are broadcast when their estimated size is within the
    broadcast bound, so a busy type's orders are never gathered by a join.
    """
    rows = (book.groupBy(*ORDER_KEY).agg(F.max("id").alias("id"))
            .where(F.col("type_id").isNotNull() & F.col("price").isNotNull() & F.col("bid").isin(SELL, BUY)))
    medians = type_median_price(book).select("type_id", "median_sell", "median_buy")
    f = F.lit(factor).cast("decimal(10,0)")
    joined = rows.join(broadcast_if_small(medians), "type_id", "inner")
    is_sell = F.col("bid") == SELL
    flagged = joined.where(
        (is_sell & F.col("median_sell").isNotNull() & (F.col("price") > f * F.col("median_sell")))
        | (~is_sell & F.col("median_buy").isNotNull() & (F.col("price") * f < F.col("median_buy"))))
    median = F.when(is_sell, F.col("median_sell")).otherwise(F.col("median_buy"))
    return flagged.select(
        "id", "type_id", "system_id",
        F.when(is_sell, F.lit("sell")).otherwise(F.lit("buy")).alias("side"),
        "price",
        F.try_divide(F.col("price").cast("double"), median.cast("double")).alias("ratio"))


# Relative margin under which |p - mean| and 3 sigma count as equal. Exact
# ties (for example nine equal prices and one other among ten) sit on the
# boundary and are kept; floating-point noise must not push them out.
_TIE_MARGIN = 1e-9


def _narrowed(stats: DataFrame, sigmas: float) -> DataFrame:
    """Each type's price interval cut to ``sigmas`` deviations around its mean."""
    reach = (F.lit(sigmas) * F.col("std") * F.lit(1 + _TIE_MARGIN)
             + F.abs(F.col("mean")) * F.lit(_TIE_MARGIN * 1e-3))
    return (stats.withColumn("low", F.greatest("low", F.col("mean") - reach))
            .withColumn("high", F.least("high", F.col("mean") + reach)))


#: Up to this many intervals are sent to all executors (some 50 MB), so that the
#: prices stay where they are; more are joined through a shuffle.
_SENT_INTERVALS = 1 << 20


def _inside(prices: DataFrame, intervals: DataFrame, count: int) -> DataFrame:
    """The prices that lie inside their type's interval, of ``count`` intervals."""
    if count <= _SENT_INTERVALS:
        intervals = F.broadcast(intervals)
    return prices.join(intervals, "type_id").where(F.col("p").between(F.col("low"), F.col("high")))


def robust_type_price(book: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Sell price per type after repeated ``sigmas``-sigma clipping.

    The prices that a type has left after some rounds are those inside one
    interval, so a round is one aggregate over the prices inside the intervals,
    and only the intervals, one row per type, pass from round to round. A type
    is done when its interval cuts off no further price; the rounds go on until
    every type is.
    """
    ensure_checkpoint_dir(book.sparkSession)
    prices = (distinct_content(book)
              .where((F.col("bid") == SELL) & F.col("type_id").isNotNull() & F.col("price").isNotNull())
              .select("type_id", F.col("price").cast("double").alias("p"))).checkpoint()
    measures = (F.avg("p").alias("mean"), F.stddev_pop("p").alias("std"), F.count(F.lit(1)).alias("kept"))
    changed = prices.groupBy("type_id").agg(*measures).select(
        "*", F.col("kept").alias("total"), F.lit(0).alias("rounds"),
        F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")).checkpoint()
    current = _narrowed(changed, sigmas)
    finished: DataFrame | None = None
    while True:
        bounds = current.select("type_id", "low", "high", "total", "rounds", F.col("kept").alias("before"))
        clipped = _inside(prices, bounds, changed.count()).groupBy(*bounds.columns).agg(*measures).checkpoint()
        done = clipped.where(F.col("kept") == F.col("before"))
        finished = done if finished is None else finished.unionByName(done)
        changed = clipped.where(F.col("kept") < F.col("before"))
        if changed.isEmpty():
            break
        current = _narrowed(changed.withColumn("rounds", F.col("rounds") + 1), sigmas)
    return finished.select("type_id", "mean", "std", "kept", (F.col("total") - F.col("kept")).alias("removed"),
                           F.col("rounds").cast("int"))


def price_anomaly_scores(book: DataFrame, threshold: float = 5.0, accuracy: int = 10000) -> DataFrame:
    """Learn normal prices per item type and side, then score each order.

    The model is robust: per (type, side) the median and the median absolute
    deviation of log10(price), both from mergeable quantile sketches, fitted
    on content-distinct orders. An order's score is its robust z-score,
    |log10(price) - median| / (1.4826 x MAD); scores above ``threshold`` are
    anomalies. A model with zero spread scores any different price as
    infinitely far and an equal price as 0.
    """
    rows = (book.groupBy(*ORDER_KEY).agg(F.max("id").alias("id"))
            .where(F.col("type_id").isNotNull() & (F.col("price") > 0) & F.col("bid").isin(SELL, BUY))
            .withColumn("side", F.when(F.col("bid") == SELL, F.lit("sell")).otherwise(F.lit("buy")))
            .withColumn("lp", F.log10(F.col("price").cast("double"))))
    centre = rows.groupBy("type_id", "side").agg(
        F.percentile_approx("lp", 0.5, accuracy).alias("log_median"), F.count(F.lit(1)).alias("n_fit"))
    dev = (rows.join(broadcast_if_small(centre), ["type_id", "side"], "inner")
           .withColumn("_ad", F.abs(F.col("lp") - F.col("log_median"))))
    spread = dev.groupBy("type_id", "side").agg(F.percentile_approx("_ad", 0.5, accuracy).alias("log_mad"))
    model = centre.join(spread, ["type_id", "side"], "inner")
    scored = rows.join(broadcast_if_small(model), ["type_id", "side"], "inner")
    diff = F.abs(F.col("lp") - F.col("log_median"))
    scale = F.col("log_mad") * F.lit(1.4826)
    score: Column = (F.when(scale > 0, diff / scale)
                     .when(diff == 0, F.lit(0.0))
                     .otherwise(F.lit(float("inf"))))
    return scored.select(
        "id", "type_id", "region_id", "system_id", "side", "price",
        F.pow(F.lit(10.0), F.col("log_median")).alias("typical_price"),
        score.alias("score"),
        (score > F.lit(threshold)).alias("anomaly"),
        "n_fit")
