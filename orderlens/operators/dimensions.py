"""Region, system and item-type dimensions: seed statements in and out,
key checks, and comparison and merge with the source catalogues.

A seed line is one statement such as ``INSERT INTO systems VALUES(30000001,
10000001,'Tanoo')``. Lines are read as data with regular expressions, never
executed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import escape_seed_name, trim_ws, unescape_seed_name

DIMS = ("regions", "systems", "types")

# A seed statement: keywords in any case, optional spaces before "(", then
# (id,'name') for regions and types or (id,region_id,'name') for systems.
# Groups: 1 table, 2 id, 3 region id (systems only), 4 the quoted name - the
# text up to the last quote before the closing ")".
STATEMENT = (r"^(?i:insert)\s+(?i:into)\s+(regions|systems|types)\s+(?i:values)\s*"
             r"\(([+-]?[0-9]+),(?:([+-]?[0-9]+),)?'((?s:.*))'\)$")


def parse_seed_lines(seed: DataFrame) -> DataFrame:
    """Parse every seed line: (seed_file, line_no, dim, id, region_id, name, valid).

    A line is trimmed of white space and one trailing ';'. It is valid when
    it matches the statement form with the right number of ids for its
    table, its ids fit 32-bit integers and its name is quoted (a NULL or
    missing name is invalid).
    """
    text = F.regexp_replace(trim_ws(F.col("line")), ";$", "")
    stmt = seed.select("seed_file", "line_no", text.alias("_t"))
    # One regular-expression pass: a matching line is rewritten to its four
    # groups joined by a separator that a statement line cannot contain.
    groups = F.split(F.regexp_replace("_t", STATEMENT, "$1\n$2\n$3\n$4"), "\n")
    parsed = stmt.select("seed_file", "line_no", F.col("_t").rlike(STATEMENT).alias("_match"),
                         groups.alias("_g"))
    parsed = parsed.select("seed_file", "line_no", "_match",
                           *[F.get(F.col("_g"), i - 1).alias(f"_g{i}") for i in range(1, 5)])
    is_sys = F.col("_g1") == "systems"
    shape_ok = F.col("_match") & (is_sys == (F.col("_g3") != ""))
    out = parsed.select(
        "seed_file", "line_no",
        F.when(shape_ok, F.col("_g1")).alias("dim"),
        F.when(shape_ok, F.col("_g2").try_cast("int")).alias("id"),
        F.when(shape_ok & is_sys, F.col("_g3").try_cast("int")).alias("region_id"),
        F.when(shape_ok, unescape_seed_name(F.col("_g4"))).alias("name"),
        shape_ok.alias("_ok"), is_sys.alias("_sys"))
    valid = F.col("_ok") & F.col("id").isNotNull() & (~F.col("_sys") | F.col("region_id").isNotNull())
    # A one-row-per-line generator keeps later filters on ``valid`` above the
    # parse instead of copying the parsing expressions into them.
    row = F.struct("seed_file", "line_no", "dim", "id", "region_id", "name",
                   F.coalesce(valid, F.lit(False)).alias("valid"))
    return out.select(F.inline(F.array(row)))


def load_dimensions(seed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Seed lines -> (dimension rows, invalid lines).

    Dimension rows are (dim, id, region_id, name), one per (dim, id): when
    several valid lines give the same id, the lowest (seed_file, line_no)
    wins - a min over (position, values) structs, reduced map-side.
    Invalid lines are returned with their position and text for review.
    """
    parsed = parse_seed_lines(seed)
    valid = parsed.where(F.col("valid"))
    first = valid.groupBy("dim", "id").agg(
        F.min(F.struct("seed_file", "line_no", "region_id", "name")).alias("s"))
    dims = first.select("dim", "id", F.col("s.region_id").alias("region_id"), F.col("s.name").alias("name"))
    invalid = (parsed.where(~F.col("valid")).select("seed_file", "line_no")
               .join(seed.select("seed_file", "line_no", "line"), ["seed_file", "line_no"], "inner"))
    return dims, invalid


def dimension_key_violations(seed: DataFrame) -> DataFrame:
    """Ids that valid seed lines give more than once, per dimension, with the
    names of those lines in (seed_file, line_no) order."""
    valid = parse_seed_lines(seed).where(F.col("valid"))
    repeated = (valid.groupBy("dim", "id").agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") > 1))
    lines = valid.join(repeated.select("dim", "id"), ["dim", "id"], "left_semi")
    listed = lines.groupBy("dim", "id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sort_array(F.collect_list(F.struct("seed_file", "line_no", "name"))).alias("_l"))
    return listed.select("dim", "id", F.col("n").cast("bigint"),
                         F.transform("_l", lambda x: x["name"]).alias("names"))


def catalogue_dimensions(regions: DataFrame, systems: DataFrame, types: DataFrame) -> DataFrame:
    """The catalogues as dimension rows (dim, id, region_id, name): all regions,
    systems with a region, and types with a trade group."""
    r = regions.select(F.lit("regions").alias("dim"), F.col("regionID").alias("id"),
                       F.lit(None).cast("int").alias("region_id"), F.col("regionName").alias("name"))
    s = (systems.where(F.col("regionID").isNotNull())
         .select(F.lit("systems").alias("dim"), F.col("solarSystemID").alias("id"),
                 F.col("regionID").alias("region_id"), F.col("solarSystemName").alias("name")))
    t = (types.where(F.col("tradeGroupID").isNotNull())
         .select(F.lit("types").alias("dim"), F.col("typeID").alias("id"),
                 F.lit(None).cast("int").alias("region_id"), F.col("typeName").alias("name")))
    return r.unionByName(s).unionByName(t)


def seed_line(dim: Column, id_: Column, region_id: Column, name: Column) -> Column:
    """Render one seed statement; null when a value it needs is null."""
    quoted = F.concat(F.lit("'"), escape_seed_name(name), F.lit("')"))
    with_region = F.concat(F.lit("INSERT INTO systems VALUES("), id_.cast("string"), F.lit(","),
                           region_id.cast("string"), F.lit(","), quoted)
    plain = F.concat(F.lit("INSERT INTO "), dim, F.lit(" VALUES("), id_.cast("string"), F.lit(","), quoted)
    return F.when(dim == "systems", with_region).otherwise(plain)


def export_dimensions(regions: DataFrame, systems: DataFrame, types: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Catalogues -> (seed lines, rows left out).

    One line per region, per system and per type with a trade group. A row
    with a null in a value its line needs gives no line and is reported in
    the second result.
    """
    r = regions.select(F.lit("regions").alias("dim"), F.col("regionID").alias("id"),
                       F.lit(None).cast("int").alias("region_id"), F.col("regionName").alias("name"))
    s = systems.select(F.lit("systems").alias("dim"), F.col("solarSystemID").alias("id"),
                       F.col("regionID").alias("region_id"), F.col("solarSystemName").alias("name"))
    t = (types.where(F.col("tradeGroupID").isNotNull())
         .select(F.lit("types").alias("dim"), F.col("typeID").alias("id"),
                 F.lit(None).cast("int").alias("region_id"), F.col("typeName").alias("name")))
    rows = r.unionByName(s).unionByName(t)
    rendered = rows.withColumn("line", seed_line(F.col("dim"), F.col("id"), F.col("region_id"), F.col("name")))
    lines = rendered.where(F.col("line").isNotNull()).select("dim", "id", "line")
    left_out = rendered.where(F.col("line").isNull()).select("dim", "id", "region_id", "name")
    return lines, left_out


def seed_catalogue_diff(seeded: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Ids added, removed, renamed or moved between seed dimensions and catalogues."""
    old = seeded.select("dim", "id", F.col("region_id").alias("old_region"), F.col("name").alias("old_name"),
                        F.lit(True).alias("_old"))
    new = catalogue.select("dim", "id", F.col("region_id").alias("new_region"), F.col("name").alias("new_name"),
                           F.lit(True).alias("_new"))
    both = old.join(new, ["dim", "id"], "full_outer")
    change = (F.when(F.col("_old").isNull(), F.lit("added"))
              .when(F.col("_new").isNull(), F.lit("removed"))
              .when(~F.col("old_name").eqNullSafe(F.col("new_name")), F.lit("renamed"))
              .when((F.col("dim") == "systems") & ~F.col("old_region").eqNullSafe(F.col("new_region")),
                    F.lit("moved")))
    return (both.withColumn("change", change).where(F.col("change").isNotNull())
            .select("dim", "id", "change", "old_name", "new_name"))


def upsert_dimensions(seeded: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Merge catalogue rows into dimension rows by (dim, id): catalogue values
    win where the catalogue has the id; other rows stay as they are."""
    old = seeded.select("dim", "id", F.col("region_id").alias("o_region"), F.col("name").alias("o_name"))
    new = catalogue.select("dim", "id", F.col("region_id").alias("n_region"), F.col("name").alias("n_name"),
                           F.lit(True).alias("_new"))
    both = old.join(new, ["dim", "id"], "full_outer")
    from_new = F.col("_new").isNotNull()
    return both.select(
        "dim", "id",
        F.when(from_new, F.col("n_region")).otherwise(F.col("o_region")).cast("int").alias("region_id"),
        F.when(from_new, F.col("n_name")).otherwise(F.col("o_name")).alias("name"))
