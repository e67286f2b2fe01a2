"""Lookups of the busiest listings in the stored summary.

Each job picks what to look up from the staged book - the system or region
with the most staged rows, and within it the most-traded item - stores the
two-sided summary in its lookup layout, and fetches the matching rows. The
stored layout lets a region lookup read one partition directory and a system
or item lookup skip row groups by their statistics.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import summary
from ..session import work_path
from ..sources import tables
from . import sql_statements, storage


def _top(df: DataFrame, column: str) -> int | None:
    row = (df.where(F.col(column).isNotNull()).groupBy(column).count()
           .orderBy(F.col("count").desc(), F.col(column).asc()).first())
    return None if row is None else row[column]


def busiest_system(book: DataFrame) -> tuple[int | None, int | None]:
    """(region, system): the system with the most rows and its most frequent region."""
    s = _top(book, "system_id")
    r = _top(book.where(F.col("system_id") == s), "region_id") if s is not None else None
    return r, s


def _files_stamp(spark: SparkSession, df: DataFrame) -> str:
    """A digest of the names, sizes and modification times of the files that ``df`` reads."""
    conf, paths = spark.sparkContext._jsc.hadoopConfiguration(), spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    stamps = []
    for name in sorted(df.inputFiles()):
        path = paths(name)
        status = path.getFileSystem(conf).getFileStatus(path)
        stamps.append(f"{name} {status.getLen()} {status.getModificationTime()}")
    return sha256("\n".join(stamps).encode()).hexdigest()


def _stored_summary(spark: SparkSession, tables_dir: str) -> str:
    """The stored summary of the staged book, made anew only if the book's files have changed."""
    book = tables.book_orders(spark, tables_dir)
    path = work_path(spark, "lookup_summary", _files_stamp(spark, book))
    if not storage.is_complete(spark, path):
        storage.store_summary_for_lookup(summary.book_two_sided_summary(book), path)
    return path


def lookup_system_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All summary rows of the busiest system."""
    book = tables.book_orders(spark, tables_dir)
    r, s = busiest_system(book)
    return storage.lookup_system(spark, _stored_summary(spark, tables_dir), r, s)


def lookup_item_in_system(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary row of the busiest two-sided item in the busiest system."""
    book = tables.book_orders(spark, tables_dir)
    r, s = busiest_system(book)
    in_s = book.where(F.col("system_id") == s)
    two_sided = (in_s.groupBy("type_id").agg(F.count(F.lit(1)).alias("n"),
                                            F.count_if(F.col("bid") == 0).alias("sells"),
                                            F.count_if(F.col("bid") == 1).alias("buys"))
                 .where((F.col("sells") > 0) & (F.col("buys") > 0) & F.col("type_id").isNotNull())
                 .orderBy(F.col("n").desc(), F.col("type_id").asc()).first())
    t = two_sided["type_id"] if two_sided is not None else -1
    return storage.lookup_system(spark, _stored_summary(spark, tables_dir), r, s, t)


def lookup_region_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All summary rows of the busiest region."""
    book = tables.book_orders(spark, tables_dir)
    r = _top(book, "region_id")
    return storage.lookup_region(spark, _stored_summary(spark, tables_dir), r)


def lookup_item_in_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The busiest item of the busiest region, in each of the region's systems."""
    book = tables.book_orders(spark, tables_dir)
    r = _top(book, "region_id")
    t = _top(book.where(F.col("region_id") == r), "type_id")
    return storage.lookup_region(spark, _stored_summary(spark, tables_dir), r, t)


_BUSIEST = """
s AS (SELECT system_id FROM book_orders WHERE system_id IS NOT NULL
      GROUP BY system_id ORDER BY count(*) DESC, system_id LIMIT 1),
r AS (SELECT region_id FROM book_orders WHERE system_id = (SELECT system_id FROM s) AND region_id IS NOT NULL
      GROUP BY region_id ORDER BY count(*) DESC, region_id LIMIT 1),
rr AS (SELECT region_id FROM book_orders WHERE region_id IS NOT NULL
       GROUP BY region_id ORDER BY count(*) DESC, region_id LIMIT 1),
t_sys AS (SELECT type_id FROM book_orders WHERE system_id = (SELECT system_id FROM s) AND type_id IS NOT NULL
          GROUP BY type_id HAVING count(*) FILTER (WHERE bid = 0) > 0 AND count(*) FILTER (WHERE bid = 1) > 0
          ORDER BY count(*) DESC, type_id LIMIT 1),
t_reg AS (SELECT type_id FROM book_orders WHERE region_id = (SELECT region_id FROM rr) AND type_id IS NOT NULL
          GROUP BY type_id ORDER BY count(*) DESC, type_id LIMIT 1)
"""


def _lookup_sql(kind: str) -> str:
    """SQL stating what a lookup returns, with its parameters chosen the same way."""
    where = {
        "system": "system_id = (SELECT system_id FROM s) AND region_id = (SELECT region_id FROM r)",
        "item_in_system": ("system_id = (SELECT system_id FROM s) AND region_id = (SELECT region_id FROM r) "
                           "AND type_id = (SELECT type_id FROM t_sys)"),
        "region": "region_id = (SELECT region_id FROM rr)",
        "item_in_region": "region_id = (SELECT region_id FROM rr) AND type_id = (SELECT type_id FROM t_reg)",
    }[kind]
    summary_sql = sql_statements.statement("two_sided_summary")
    return f"WITH {_BUSIEST.strip()},\nsummary AS ({summary_sql})\nSELECT * FROM summary WHERE {where}"


# What each lookup returns, as SQL over the staged book.
LOOKUP_SYSTEM_SUMMARY_SQL = _lookup_sql("system")
LOOKUP_ITEM_IN_SYSTEM_SQL = _lookup_sql("item_in_system")
LOOKUP_REGION_SUMMARY_SQL = _lookup_sql("region")
LOOKUP_ITEM_IN_REGION_SQL = _lookup_sql("item_in_region")
