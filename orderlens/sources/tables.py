"""Reading the Parquet tables a job works on.

Every reader takes the folder that holds the tables; nothing here names a
particular location. Readers select columns by name so the scan reads only
what the job needs (``ReadSchema`` in the plan) and filters added later are
pushed into the Parquet scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _conform(df: DataFrame, schema) -> DataFrame:
    """Select and cast to the expected schema, by name."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def balance_splits(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer splits than the cluster has cores.

    Text-heavy parsing is CPU-bound; a small input stored as one split would
    otherwise run in one task. Large inputs already arrive in many splits and
    are left untouched, so no shuffle is added where it buys nothing.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def book_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged orders of one load: typed dump rows before duplicate removal."""
    return _conform(read_table(spark, tables_dir, "book_orders"), schemas.ORDERS)


def order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines of landed dump files, one row per physical line."""
    return balance_splits(_conform(read_table(spark, tables_dir, "order_lines"), schemas.DUMP_LINES))


def seed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seed statement lines of an earlier dimension export."""
    return balance_splits(_conform(read_table(spark, tables_dir, "seed_lines"), schemas.SEED_LINES))


def region_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _conform(read_table(spark, tables_dir, "region_catalogue"), schemas.REGION_CATALOGUE)


def system_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _conform(read_table(spark, tables_dir, "system_catalogue"), schemas.SYSTEM_CATALOGUE)


def type_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return named_trade_group(read_table(spark, tables_dir, "type_catalogue"))


def named_trade_group(types: DataFrame) -> DataFrame:
    """The item-type catalogue with its third column, whose name differs between
    sources, as ``tradeGroupID``."""
    return _conform(types.toDF(*["tradeGroupID" if i == 2 else c for i, c in enumerate(types.columns)]), schemas.TYPE_CATALOGUE)


def catalogues(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (region_catalogue(spark, tables_dir), system_catalogue(spark, tables_dir),
            type_catalogue(spark, tables_dir))
