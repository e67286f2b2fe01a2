"""Column names and Spark schemas of the order-book tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The seven non-id columns of an order. Two staged rows that agree on all of
# them are the same order content; de-duplication keeps one row per group.
ORDER_KEY = ("region_id", "system_id", "station_id", "type_id", "bid", "price", "volume")
ORDER_COLUMNS = ("id",) + ORDER_KEY

# A listing is one item type traded in one solar system of one region.
LISTING_KEY = ("type_id", "region_id", "system_id")

SELL = 0
BUY = 1

PRICE_TYPE = T.DecimalType(18, 2)

ORDERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("region_id", T.IntegerType()),
    T.StructField("system_id", T.IntegerType()),
    T.StructField("station_id", T.IntegerType()),
    T.StructField("type_id", T.IntegerType()),
    T.StructField("bid", T.IntegerType()),
    T.StructField("price", PRICE_TYPE),
    T.StructField("volume", T.IntegerType()),
])

# Orders with prices held as 32-bit floats.
FLOAT_ORDERS = T.StructType([T.StructField(f.name, T.FloatType() if f.name == "price" else f.dataType) for f in ORDERS.fields])

TWO_SIDED_SUMMARY = T.StructType([
    T.StructField("type_id", T.IntegerType()),
    T.StructField("region_id", T.IntegerType()),
    T.StructField("system_id", T.IntegerType()),
    T.StructField("avg_buy", T.DoubleType()),
    T.StructField("min_buy", T.DoubleType()),
    T.StructField("max_buy", T.DoubleType()),
    T.StructField("avg_sell", T.DoubleType()),
    T.StructField("min_sell", T.DoubleType()),
    T.StructField("max_sell", T.DoubleType()),
    T.StructField("buy_volume", T.LongType()),
    T.StructField("sell_volume", T.LongType()),
])
SUMMARY_COLUMNS = tuple(f.name for f in TWO_SIDED_SUMMARY.fields)

# Landed dump files, one row per physical line.
DUMP_LINES = T.StructType([
    T.StructField("dump_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("taken_at", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()),
])

# The first nine comma-separated fields of a dump line, read as text. Later
# fields (entered volume, issue date, duration, range, reporter ...) are ignored.
DUMP_FIELDS = ("order_id", "region_id", "system_id", "station_id", "type_id",
               "bid", "price", "min_volume", "vol_remain")

# The current orders by order id, with the place of the line that shows them last.
ORDER_STATE = T.StructType([
    T.StructField("order_id", T.LongType()), *ORDERS.fields[1:], T.StructField("taken_at", T.TimestampType()),
    T.StructField("dump_file", T.StringType()), T.StructField("line_no", T.LongType())])

# Orders as dated versions.
ORDER_HISTORY = T.StructType([
    T.StructField("order_id", T.LongType()), T.StructField("version", T.LongType()), *ORDERS.fields[1:],
    T.StructField("valid_from", T.TimestampType()), T.StructField("valid_to", T.TimestampType())])

QUARANTINE = T.StructType([
    T.StructField("dump_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("reason", T.StringType()),
])

SEED_LINES = T.StructType([
    T.StructField("seed_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

DIMENSIONS = T.StructType([
    T.StructField("dim", T.StringType()),
    T.StructField("id", T.IntegerType()),
    T.StructField("region_id", T.IntegerType()),
    T.StructField("name", T.StringType()),
])

# The stored regions and item types, and the stored systems.
DIMENSION = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("name", T.StringType())])
SYSTEMS = T.StructType([
    T.StructField("id", T.IntegerType()), T.StructField("region_id", T.IntegerType()), T.StructField("name", T.StringType())])

REGION_CATALOGUE = T.StructType([
    T.StructField("regionID", T.IntegerType()),
    T.StructField("regionName", T.StringType()),
])
SYSTEM_CATALOGUE = T.StructType([
    T.StructField("solarSystemID", T.IntegerType()),
    T.StructField("regionID", T.IntegerType()),
    T.StructField("solarSystemName", T.StringType()),
])
TYPE_CATALOGUE = T.StructType([
    T.StructField("typeID", T.IntegerType()),
    T.StructField("typeName", T.StringType()),
    T.StructField("tradeGroupID", T.IntegerType()),
])

# Width of the dimension name columns; longer names do not fit.
NAME_LIMITS = {"regions": 64, "systems": 64, "types": 128}
