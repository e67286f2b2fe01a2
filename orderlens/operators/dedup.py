"""Duplicate removal over staged orders.

A staged order is identified by its content: region, system, station, item
type, side, price and remaining volume. Rows that agree on all seven columns
are one order seen more than once; the job keeps the row with the highest load
id, which is the last one loaded.

Written as one grouped maximum: Spark aggregates each map task's rows first
(partial aggregation), so even a key that holds a large share of the rows is
collapsed before the shuffle and no single task receives it whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from ..schemas import ORDER_COLUMNS, ORDER_KEY


def dedup_orders(raw: DataFrame, key: Sequence[str] = ORDER_KEY,
                 system_id: int | None = None) -> DataFrame:
    """Keep the highest-id row of every group of rows equal in ``key``.

    Rows with a null ``system_id`` are dropped, as a per-system load never
    selects them; other nulls group together (null equals null). When ``key``
    holds every non-id column the surviving id identifies the whole row, so a
    single ``max(id)`` per group is the answer. For a narrower key the other
    columns are carried from the highest-id row with a per-group top-1.
    ``system_id`` restricts the work to one system.
    """
    rows = raw.where(F.col("system_id").isNotNull())
    if system_id is not None:
        rows = rows.where(F.col("system_id") == F.lit(system_id))
    key = list(key)
    others = [c for c in ORDER_COLUMNS if c != "id" and c not in key]
    if not others:
        return rows.groupBy(*key).agg(F.max("id").alias("id")).select(*ORDER_COLUMNS)
    # Narrower key: a top-1 per group by descending id. Spark plans this as a
    # WindowGroupLimit, which keeps one row per group before the shuffle.
    w = Window.partitionBy(*key).orderBy(F.col("id").desc())
    return (rows.withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") == 1).select(*ORDER_COLUMNS))


def dedup_orders_float_prices(raw: DataFrame) -> DataFrame:
    """Duplicate removal with prices held as 32-bit floats.

    Each decimal price is rounded to the nearest IEEE-754 single (ties to
    even) before grouping, so from 131,072 upward prices a cent apart can
    become one float and their orders merge. The price is returned as float.
    """
    as_float = raw.withColumn("price", F.col("price").cast(T.FloatType()))
    return dedup_orders(as_float)


def distinct_content(raw: DataFrame, columns: Sequence[str] = ORDER_KEY) -> DataFrame:
    """Each distinct combination of the seven order columns once (null equals null)."""
    return raw.select(*columns).distinct()


def distinct_systems(orders: DataFrame) -> DataFrame:
    """The systems that have orders (null system ids left out)."""
    return orders.select("system_id").where(F.col("system_id").isNotNull()).distinct()


def order_groups(raw: DataFrame) -> DataFrame:
    """Per group of equal content: the highest id and the number of rows."""
    return raw.groupBy(*ORDER_KEY).agg(F.max("id").alias("id"), F.count(F.lit(1)).alias("n"))


def load_report(raw: DataFrame) -> DataFrame:
    """Per system: staged rows in, rows kept by duplicate removal, rows removed.

    Rows with a null system id are reported on one row of their own with
    nothing kept, because duplicate removal drops them.
    """
    groups = raw.groupBy(*ORDER_KEY).agg(F.count(F.lit(1)).alias("n"))
    per_system = groups.groupBy("system_id").agg(
        F.sum("n").alias("rows_in"),
        F.count(F.lit(1)).alias("groups"))
    kept = F.when(F.col("system_id").isNull(), F.lit(0).cast("bigint")).otherwise(F.col("groups"))
    return per_system.select(
        "system_id",
        F.col("rows_in").cast("bigint").alias("rows_in"),
        kept.alias("rows_kept"),
        (F.col("rows_in") - kept).cast("bigint").alias("rows_removed"))


def key_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Key values that occur more than once or are null: what a primary key would refuse."""
    key = list(key)
    counted = df.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
    any_null = None
    for c in key:
        cond = F.col(c).isNull()
        any_null = cond if any_null is None else (any_null | cond)
    return counted.where((F.col("n") > 1) | any_null)
