"""Reading the region, system and item-type catalogues from a database.

The catalogues are read with partitioned JDBC scans: the id range is split
into ``num_partitions`` strides, one query per stride, so no single
connection reads a whole table. The JDBC driver for the database must be on
Spark's classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas

# Source table and its id column for each catalogue.
CATALOGUE_TABLES = {
    "regions": ("mapRegions", "regionID", schemas.REGION_CATALOGUE),
    "systems": ("mapSolarSystems", "solarSystemID", schemas.SYSTEM_CATALOGUE),
    "types": ("invTypes", "typeID", schemas.TYPE_CATALOGUE),
}


def read_jdbc_table(spark: SparkSession, url: str, table: str, id_column: str,
                    properties: dict | None = None, num_partitions: int = 8) -> DataFrame:
    """A table read in id strides; the bounds come from a one-row query."""
    props = dict(properties or {})
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({id_column}) AS lo, MAX({id_column}) AS hi FROM {table}) b", properties=props).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=id_column, lowerBound=int(bounds["lo"]),
                           upperBound=int(bounds["hi"]) + 1, numPartitions=num_partitions, properties=props)


def import_catalogues(spark: SparkSession, url: str, schema: str | None = None,
                      properties: dict | None = None,
                      num_partitions: int = 8) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(regions, systems, types) catalogues straight from the source database."""
    out = []
    for table, id_col, struct in CATALOGUE_TABLES.values():
        name = f"{schema}.{table}" if schema else table
        df = read_jdbc_table(spark, url, name, id_col, properties, num_partitions)
        out.append(df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in struct.fields]))
    return out[0], out[1], out[2]
