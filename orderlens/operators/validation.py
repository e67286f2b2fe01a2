"""Checks of staged orders and source catalogues before they are loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.joins import broadcast_if_small
from ..schemas import NAME_LIMITS


def catalogue_integrity(regions: DataFrame, systems: DataFrame, types: DataFrame) -> DataFrame:
    """One row per catalogue row and problem: systems with a null or unknown
    region, and names longer than the dimension columns hold (counted in
    characters, not bytes)."""
    null_region = systems.where(F.col("regionID").isNull()).select(
        F.lit("systems").alias("dim"), F.col("solarSystemID").alias("id"), F.lit("null_region").alias("problem"))
    known = broadcast_if_small(regions.select(F.col("regionID").alias("_rid")).distinct())
    unknown_region = (systems.where(F.col("regionID").isNotNull())
                      .join(known, F.col("regionID") == F.col("_rid"), "left_anti")
                      .select(F.lit("systems").alias("dim"), F.col("solarSystemID").alias("id"),
                              F.lit("unknown_region").alias("problem")))

    def too_long(df: DataFrame, dim: str, id_col: str, name_col: str) -> DataFrame:
        return (df.where(F.char_length(name_col) > NAME_LIMITS[dim])
                .select(F.lit(dim).alias("dim"), F.col(id_col).alias("id"), F.lit("name_too_long").alias("problem")))

    return (null_region.unionByName(unknown_region)
            .unionByName(too_long(regions, "regions", "regionID", "regionName"))
            .unionByName(too_long(systems, "systems", "solarSystemID", "solarSystemName"))
            .unionByName(too_long(types, "types", "typeID", "typeName")))


def unknown_reference_orders(book: DataFrame, systems: DataFrame, types: DataFrame) -> DataFrame:
    """Staged orders that fail a reference check, with the first failing check.

    Checks, in order: the system is known, the region agrees with the
    system's catalogued region (a null catalogue region is no mismatch), the
    item type is known, and the type has a trade group. The catalogues are
    joined by key; they are dimension tables and are broadcast when their
    estimated size is within the broadcast bound.
    """
    sys_ref = broadcast_if_small(systems.select(
        F.col("solarSystemID").alias("_sys"), F.col("regionID").alias("_cat_region"),
        F.lit(True).alias("_sys_known")))
    type_ref = broadcast_if_small(types.select(
        F.col("typeID").alias("_type"), F.col("tradeGroupID").alias("_group"),
        F.lit(True).alias("_type_known")))
    joined = (book.select("id", "region_id", "system_id", "type_id")
              .join(sys_ref, F.col("system_id") == F.col("_sys"), "left")
              .join(type_ref, F.col("type_id") == F.col("_type"), "left"))
    problem = (F.when(F.col("system_id").isNull() | F.col("_sys_known").isNull(), F.lit("unknown_system"))
               .when(F.col("region_id").isNull()
                     | (F.col("_cat_region").isNotNull() & (F.col("_cat_region") != F.col("region_id"))),
                     F.lit("region_mismatch"))
               .when(F.col("type_id").isNull() | F.col("_type_known").isNull(), F.lit("unknown_type"))
               .when(F.col("_group").isNull(), F.lit("unmarketable_type")))
    return (joined.withColumn("problem", problem).where(F.col("problem").isNotNull())
            .select("id", "system_id", "type_id", "problem"))
