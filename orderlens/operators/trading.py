"""Questions that traders ask of the order book: what to haul where, what to restock, and
who buys goods where they lie."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import csv_raw_fields, trim_ws, unquote_field
from ..schemas import BUY, ORDER_KEY, SELL
from ..sources.dump_lines import classify_lines
from .snapshots import SIGHTING_ORDER, sightings

#: Field of a dump line with an order's delivery range, counted from 0.
RANGE_FIELD = 12


def haul_route_profit(orders: DataFrame) -> DataFrame:
    """Per region and pair of its systems, what hauling goods from one to the other yields.

    The cheapest unit on sale goes to the highest buyer until no buyer pays more than the
    next unit costs. Price levels are laid out along each side's running volume. Where a
    level begins on either side, the levels in force there trade with each other up to the
    next beginning, so a pair of systems costs as many rows as it has levels, not their
    product. Pairs whose best prices do not meet, and levels that no unit of the other side
    can match, are left out before.
    """
    item = ["region_id", "type_id"]
    used = orders.where(F.col("bid").isin(SELL, BUY) & (F.col("volume") > 0) & F.col("price").isNotNull()
                        & F.col("region_id").isNotNull() & F.col("system_id").isNotNull() & F.col("type_id").isNotNull())
    levels = used.groupBy(*item, "system_id", "bid", "price").agg(F.sum("volume").alias("volume"))
    best_first = Window.partitionBy(*item, "system_id", "bid").orderBy(F.when(F.col("bid") == SELL, F.col("price")).otherwise(-F.col("price")))
    laid = levels.select("*", F.sum("volume").over(best_first).alias("end")).withColumn("start", F.col("end") - F.col("volume"))

    def side(bid: int, system: str, best: str) -> tuple[DataFrame, DataFrame]:
        own = laid.where(F.col("bid") == bid).withColumnRenamed("system_id", system)
        return own, own.where(F.col("start") == 0).select(*item, system, F.col("price").alias(best))

    (sells, asks), (buys, offers) = side(SELL, "from_system", "ask"), side(BUY, "to_system", "offer")
    routes = asks.join(offers, item).where((F.col("from_system") != F.col("to_system")) & (F.col("offer") > F.col("ask")))
    route = [*item, "from_system", "to_system"]
    level, nothing = F.struct("price", "end"), F.lit(None).cast("struct<price: decimal(18,2), end: bigint>")
    begins = (routes.join(sells, [*item, "from_system"]).where(F.col("price") < F.col("offer"))
              .select(*route, "start", level.alias("sell"), nothing.alias("buy"))
              .unionByName(routes.join(buys, [*item, "to_system"]).where(F.col("price") > F.col("ask"))
                           .select(*route, "start", nothing.alias("sell"), level.alias("buy"))))
    along = Window.partitionBy(*route).orderBy("start", F.col("sell").isNull())
    in_force = begins.select(*route, "start", F.lead("start").over(along).alias("next"),
                             *[F.last(c, ignorenulls=True).over(along.rowsBetween(Window.unboundedPreceding, 0)).alias(c) for c in ("sell", "buy")])
    traded = (in_force.withColumn("units", F.least("next", "sell.end", "buy.end") - F.col("start"))
              .where((F.col("units") > 0) & (F.col("buy.price") > F.col("sell.price"))))
    units = F.col("units").cast("decimal(19,0)")
    per_item = traded.groupBy(*route).agg(
        F.sum("units").alias("units"), F.sum(F.col("sell.price") * units).alias("cost"), F.sum(F.col("buy.price") * units).alias("revenue"))
    return per_item.groupBy("region_id", "from_system", "to_system").agg(
        F.count(F.lit(1)).alias("items"), F.sum("units").cast("bigint").alias("units"), F.sum("cost").cast("decimal(38,2)").alias("cost"),
        (F.sum("revenue") - F.sum("cost")).cast("decimal(38,2)").alias("profit"))


def stock_cover_days(lines: DataFrame, days: int = 7) -> DataFrame:
    """Per item type and region, how long the goods on sale last at the pace of the last ``days`` days' sales.

    Sales are the falls of an order's volume from one sighting to the next.
    """
    by_order = Window.partitionBy("order_id").orderBy(*SIGHTING_ORDER)
    steps = sightings(lines).select(
        "type_id", "region_id", "bid", "taken_at", "volume", F.lag("volume").over(by_order).alias("before"),
        F.lead("taken_at").over(by_order).isNull().alias("is_last"), F.lit(1).alias("one"))
    newest = steps.groupBy("one").agg(F.max("taken_at").alias("newest"))  # one row
    sells = steps.where(F.col("bid") == SELL).join(F.broadcast(newest), "one")
    recent = F.col("taken_at") > F.col("newest") - F.make_dt_interval(F.lit(days))
    per_item = sells.groupBy("type_id", "region_id").agg(
        F.count_if("is_last").alias("orders"), F.coalesce(F.sum(F.when(F.col("is_last"), F.col("volume"))), F.lit(0)).alias("stock"),
        F.coalesce(F.sum(F.when(recent & (F.col("before") > F.col("volume")), F.col("before").cast("long") - F.col("volume"))), F.lit(0)).alias("sold"))
    return per_item.where((F.col("orders") > 0) | (F.col("sold") > 0)).select(
        "type_id", "region_id", F.col("stock").cast("bigint").alias("stock"), F.col("sold").cast("bigint").alias(f"sold_{days}d"),
        F.try_divide(F.col("stock") * F.lit(float(days)), F.col("sold").cast("double")).alias("cover_days"))


def orders_with_range(lines: DataFrame) -> DataFrame:
    """Each order as its newest sighting shows it, with its delivery range in lower case."""
    parsed = classify_lines(lines.withColumn("_range", F.lower(trim_ws(unquote_field(F.get(csv_raw_fields(F.col("line")), F.lit(RANGE_FIELD)))))))
    seen = parsed.where(~F.col("skipped") & F.col("reason").isNull() & F.col("order_id").isNotNull())
    newest = seen.groupBy("order_id").agg(F.max(F.struct(*SIGHTING_ORDER, *ORDER_KEY, F.col("_range").alias("range"))).alias("s"))
    return newest.select("order_id", *[f"s.{c}" for c in (*ORDER_KEY, "range")])


def reachable_systems(gates: DataFrame, starts: DataFrame) -> DataFrame:
    """(system_id, region_id, jumps, wanted) -> system_id, region_id, reached, distance: the wanted systems within that many jumps.

    The gates are a map of fixed size, a few ten thousand rows, which every task holds;
    the search from each start is the work of one row.
    """
    joined: dict[int, set[int]] = defaultdict(set)
    for a, b in gates.where("from_system is not null and to_system is not null").select("from_system", "to_system").collect():
        joined[a].add(b)
        joined[b].add(a)
    joined = dict(joined)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for system, region, jumps, wanted in zip(*(batch[c] for c in ("system_id", "region_id", "jumps", "wanted"))):
                seen, edge, distance, left = {system}, {system}, 0, set(wanted)
                while edge and left and distance <= jumps:
                    found += [(system, region, other, distance) for other in edge & left]
                    left -= edge
                    edge = set().union(*(joined.get(s, ()) for s in edge)) - seen
                    seen |= edge
                    distance += 1
            yield pd.DataFrame(found, columns=["system_id", "region_id", "reached", "distance"])

    return starts.mapInPandas(search, "system_id int, region_id int, reached int, distance int")


def instant_sale_prices(lines: DataFrame, gates: DataFrame) -> DataFrame:
    """For every sell order, the best buyer in its region whose delivery range reaches the goods.

    Buyers are first reduced to the best of each place and range. A range in jumps is
    then spread over the systems it reaches, so sells meet one best buyer per region,
    system and station, never all buyers of an item.
    """
    book = orders_with_range(lines).where(F.col("volume") > 0)
    goods = ["region_id", "type_id"]
    best = F.max(F.struct("price", (-F.col("order_id").cast("decimal(20,0)")).alias("first"), "order_id")).alias("best")
    buys = book.where(F.col("bid") == BUY)

    def merged(rows: DataFrame, *place: str) -> DataFrame:
        return rows.groupBy(*goods, *place).agg(F.max("best").alias(f"best_{len(place)}{''.join(place)}"))

    jumps = F.when(F.col("range").rlike("^[0-9]+$"), F.least(F.col("range").try_cast("decimal(38,0)"), F.lit(1_000_000)).cast("int"))
    in_system = (buys.withColumn("jumps", F.when(F.col("range") == "solarsystem", 0).otherwise(jumps)).where(F.col("jumps").isNotNull())
                 .groupBy(*goods, "system_id", "jumps").agg(best))
    sells = book.where(F.col("bid") == SELL).select("order_id", *goods, "system_id", "station_id", F.col("price").alias("ask"))
    wanted = sells.groupBy("region_id").agg(F.collect_set("system_id").alias("wanted"))
    starts = in_system.groupBy("system_id", "region_id").agg(F.max("jumps").alias("jumps"))
    reach = reachable_systems(gates, starts.join(wanted, "region_id").repartition("system_id"))
    near = (in_system.join(reach, ["system_id", "region_id"]).where(F.col("distance") <= F.col("jumps"))
            .select(*goods, F.col("reached").alias("system_id"), "best"))
    offers = (sells.join(merged(buys.where(F.col("range") == "region").groupBy(*goods).agg(best)), goods, "left")
              .join(merged(buys.where(F.col("range") == "station").groupBy(*goods, "station_id").agg(best), "station_id"), [*goods, "station_id"], "left")
              .join(merged(near, "system_id"), [*goods, "system_id"], "left"))
    top = offers.withColumn("top", F.greatest("best_0", "best_1station_id", "best_1system_id")).where(F.col("top").isNotNull())
    return top.select("order_id", "type_id", "system_id", "station_id", "ask", F.col("top.order_id").alias("buyer"), F.col("top.price").alias("offer"))
