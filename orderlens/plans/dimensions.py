"""Jobs over the dimension seed lines and the source catalogues."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import dimensions as dims
from ..schemas import DIMENSION, SYSTEMS
from ..session import ensure_checkpoint_dir, work_path
from ..sources import tables
from ..sources.text_files import read_seed_files
from . import storage


TABLES = {"regions": DIMENSION, "systems": SYSTEMS, "types": DIMENSION}


def load_dimensions_to(seed: DataFrame, out_dir: str) -> DataFrame:
    """The static load: replace the regions, systems and types tables from
    seed lines, set invalid lines aside with their position, and report ids
    given more than once. Returns the loaded rows of all three dimensions."""
    spark = seed.sparkSession
    rows, invalid = dims.load_dimensions(seed)
    base = out_dir.rstrip("/")
    ensure_checkpoint_dir(spark)
    rows = rows.checkpoint()
    for name, schema in TABLES.items():
        storage.write_for_merging(rows.where(F.col("dim") == name).select(*schema.fieldNames()), f"{base}/{name}", "id")
    storage.write_replace(invalid, f"{base}/invalid_seed_lines")
    storage.write_replace(dims.dimension_key_violations(seed), f"{base}/dimension_key_violations")
    return stored_dimensions(spark, base)


def stored_dimensions(spark: SparkSession, base: str) -> DataFrame:
    """The rows of the three stored tables: dim, id, region_id, name."""
    return reduce(DataFrame.unionByName, [
        storage.read_stored(spark, f"{base}/{name}", SYSTEMS).select(
            F.lit(name).alias("dim"), "id", "region_id", "name") for name in TABLES])


def load_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_dimensions_to(tables.seed_lines(spark, tables_dir), work_path(spark, "dimensions", unique=True))


def dimension_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dims.dimension_key_violations(tables.seed_lines(spark, tables_dir))


def export_dimensions_to(regions: DataFrame, systems: DataFrame, types: DataFrame, out_dir: str) -> DataFrame:
    """Write the catalogues as seed statements: the text files ``regions.sql``, ``systems.sql``
    and ``types.sql`` with one line per row, and a table of the rows left out because a
    value is null or a name does not fit on one line. Returns (dim, id, line)."""
    lines, left_out = dims.export_dimensions(regions, systems, types)
    base = out_dir.rstrip("/")
    one_line = ~F.col("line").rlike(r"[\r\n]")
    for name in TABLES:
        storage.write_text_file(lines.where((F.col("dim") == name) & one_line), f"{base}/{name}.sql", "line", ["id"])
    broken = dims.catalogue_dimensions(regions, systems, types).where(F.col("name").rlike(r"[\r\n]"))
    storage.write_replace(left_out.unionByName(broken), f"{base}/left_out")
    return lines


def refresh_dimensions_in(regions: DataFrame, systems: DataFrame, types: DataFrame, out_dir: str) -> DataFrame:
    """The whole static refresh: write the catalogues out as seed files, then load the
    dimension tables from those files alone."""
    files = f"{out_dir.rstrip('/')}/seed_files"
    export_dimensions_to(regions, systems, types, files)
    return load_dimensions_to(read_seed_files(regions.sparkSession, [f"{files}/{name}.sql" for name in TABLES]), out_dir)


def refresh_dimensions_from_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refresh_dimensions_in(*tables.catalogues(spark, tables_dir), work_path(spark, "dimension_refresh", unique=True))


def export_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return export_dimensions_to(*tables.catalogues(spark, tables_dir), work_path(spark, "seed_export", unique=True))


def seed_catalogue_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    seeded, _ = dims.load_dimensions(tables.seed_lines(spark, tables_dir))
    return dims.seed_catalogue_diff(seeded, dims.catalogue_dimensions(*tables.catalogues(spark, tables_dir)))


def merge_catalogues(regions: DataFrame, systems: DataFrame, types: DataFrame, out_dir: str) -> DataFrame:
    """Merge the catalogues into the stored regions, systems and types tables by id and
    return their rows. Ids that the catalogues lack stay as they are."""
    rows = dims.catalogue_dimensions(regions, systems, types)
    base = out_dir.rstrip("/")
    for name, schema in TABLES.items():
        storage.merge_rows(f"{base}/{name}", rows.where(F.col("dim") == name), schema, "id")
    return stored_dimensions(rows.sparkSession, base)


def upsert_dimensions_from_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the dimension tables from seed lines, then merge the catalogues into them."""
    base = work_path(spark, "dimensions", unique=True)
    load_dimensions_to(tables.seed_lines(spark, tables_dir), base)
    return merge_catalogues(*tables.catalogues(spark, tables_dir), base)
