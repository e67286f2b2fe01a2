"""Seed-line parsing, export round trips, catalogue comparison and merge."""

import re

import pandas as pd
import pytest

from orderlens.operators import dimensions as dims
from orderlens.plans import sql_statements
from orderlens.sources import tables
from tests.compare import assert_same, check_against_sql, rows_of_spark

_STMT = re.compile(r"(?i:insert)\s+(?i:into)\s+(regions|systems|types)\s+(?i:values)\s*\((.*)\)")


def _unescape(s: str) -> str:
    out, i = [], 0
    while i < len(s):
        if s[i] == "\\" and i + 1 < len(s) and s[i + 1] in "'\\":
            out.append(s[i + 1])
            i += 2
        else:
            out.append(s[i])
            i += 1
    return "".join(out)


def _int32(t: str):
    if not re.fullmatch(r"[+-]?\d+", t):
        return None
    v = int(t)
    return v if -(2 ** 31) <= v < 2 ** 31 else None


def parse_line(line: str):
    t = line.strip()
    if t.endswith(";"):
        t = t[:-1]
    m = _STMT.fullmatch(t)
    if not m:
        return None
    dim, values = m.group(1), m.group(2)
    q = values.find("'")
    if q < 0 or not values.endswith("'") or q == len(values) - 1:
        return None
    ints, name = values[:q], values[q + 1:-1]
    if not ints.endswith(","):
        return None
    parts = ints[:-1].split(",")
    want = 2 if dim == "systems" else 1
    if len(parts) != want:
        return None
    nums = [_int32(p) for p in parts]
    if any(n is None for n in nums):
        return None
    return dim, nums[0], (nums[1] if dim == "systems" else None), _unescape(name)


def brute_load(seed: pd.DataFrame):
    best = {}
    valid = []
    for r in seed.sort_values(["seed_file", "line_no"]).itertuples(index=False):
        p = parse_line(r.line)
        if p is None:
            continue
        valid.append((r.seed_file, r.line_no, *p))
        best.setdefault((p[0], p[1]), p)
    return list(best.values()), valid


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def seed_case(request, spark, odd, sf001):
    d = odd if request.param == "odd" else sf001
    return d, tables.seed_lines(spark, d), pd.read_parquet(f"{d}/seed_lines.parquet")


def test_load_dimensions(seed_case):
    _, seed, pdf = seed_case
    expected, _ = brute_load(pdf)
    rows, invalid = dims.load_dimensions(seed)
    assert_same(rows_of_spark(rows, ["dim", "id", "region_id", "name"]), expected)
    _, valid = brute_load(pdf)
    assert invalid.count() == len(pdf) - len(valid)


def test_dimension_key_violations(seed_case):
    _, seed, pdf = seed_case
    _, valid = brute_load(pdf)
    groups = {}
    for f, n, dim, i, _, name in valid:
        groups.setdefault((dim, i), []).append(name)
    expected = [(d, i, len(names), tuple(names)) for (d, i), names in groups.items() if len(names) > 1]
    got = dims.dimension_key_violations(seed)
    assert_same(rows_of_spark(got, ["dim", "id", "n", "names"]), expected)


def test_export_matches_sql_and_round_trips(spark, seed_case):
    d, _, _ = seed_case
    regions, systems, types = tables.catalogues(spark, d)
    lines, left_out = dims.export_dimensions(regions, systems, types)
    check_against_sql(lines, d, sql_statements.statement("export_dimensions"))
    back, invalid = dims.load_dimensions(lines.select(
        "dim", "id", "line", lines["dim"].alias("seed_file"), lines["id"].cast("long").alias("line_no")))
    assert invalid.count() == 0
    exported = dims.catalogue_dimensions(regions, systems, types)
    assert_same(rows_of_spark(back, ["dim", "id", "region_id", "name"]),
                rows_of_spark(exported, ["dim", "id", "region_id", "name"]))
    assert left_out.count() == systems.where("regionID is null").count()


def test_export_escapes_names(spark):
    # Names made up for the test: quotes, backslashes, commas and parentheses.
    regions = spark.createDataFrame([(1, "North Reach")], "regionID int, regionName string")
    systems = spark.createDataFrame([(10, 1, "Alpha-2 Prime"), (11, None, "Nowhere")],
                                    "solarSystemID int, regionID int, solarSystemName string")
    types = spark.createDataFrame([(1, "Miner's Drill", 5), (2, "A, (B)", 5), (3, "C:\\x", 5), (4, "Untraded", None)],
                                  "typeID int, typeName string, tradeGroupID int")
    lines, left_out = dims.export_dimensions(regions, systems, types)
    got = {r.line for r in lines.collect()}
    assert got == {
        "INSERT INTO regions VALUES(1,'North Reach')",
        "INSERT INTO systems VALUES(10,1,'Alpha-2 Prime')",
        "INSERT INTO types VALUES(1,'Miner\\'s Drill')",
        "INSERT INTO types VALUES(2,'A, (B)')",
        "INSERT INTO types VALUES(3,'C:\\\\x')",
    }
    assert [r.id for r in left_out.collect()] == [11]


def test_seed_lines_edge_cases(spark):
    # Statement lines made up for the test, covering the accepted and refused forms.
    rows = [("types.sql", 1, "INSERT INTO types VALUES(1,'Miner\\'s Drill')"),
            ("types.sql", 2, "insert into types values (2,'A, (B)');"),
            ("types.sql", 3, "INSERT INTO types VALUES(3,'C:\\\\x')"),
            ("types.sql", 4, "-- a comment"),
            ("types.sql", 5, ""),
            ("types.sql", 6, "INSERT INTO types VALUES(6,NULL)"),
            ("systems.sql", 1, "INSERT INTO systems VALUES(10,1)"),
            ("systems.sql", 2, "INSERT INTO systems VALUES(11,1,'Haq'il')"),
            ("types.sql", 7, "INSERT INTO types VALUES(1,'Second name')"),
            ("types.sql", 8, "INSERT INTO types VALUES(99999999999,'Too big')")]
    seed = spark.createDataFrame(rows, "seed_file string, line_no long, line string")
    loaded, invalid = dims.load_dimensions(seed)
    got = sorted((r.dim, r.id, r.region_id, r.name) for r in loaded.collect())
    assert got == [("systems", 11, 1, "Haq'il"), ("types", 1, None, "Miner's Drill"),
                   ("types", 2, None, "A, (B)"), ("types", 3, None, "C:\\x")]
    assert sorted((r.seed_file, r.line_no) for r in invalid.collect()) == [
        ("systems.sql", 1), ("types.sql", 4), ("types.sql", 5), ("types.sql", 6), ("types.sql", 8)]
    violations = dims.dimension_key_violations(seed).collect()
    assert [(v.dim, v.id, v.n, list(v.names)) for v in violations] == [
        ("types", 1, 2, ["Miner's Drill", "Second name"])]


def _catalogue_pdf(d):
    r = pd.read_parquet(f"{d}/region_catalogue.parquet")
    s = pd.read_parquet(f"{d}/system_catalogue.parquet")
    t = pd.read_parquet(f"{d}/type_catalogue.parquet")
    t.columns = [*t.columns[:2], "tradeGroupID", *t.columns[3:]]
    new = {}
    for x in r.itertuples(index=False):
        new[("regions", x.regionID)] = (None, x.regionName)
    for x in s.itertuples(index=False):
        if pd.notna(x.regionID):
            new[("systems", x.solarSystemID)] = (int(x.regionID), x.solarSystemName)
    for x in t.itertuples(index=False):
        if pd.notna(x.tradeGroupID):
            new[("types", x.typeID)] = (None, x.typeName)
    return new


def test_diff_and_upsert(spark, seed_case):
    d, seed, pdf = seed_case
    old_rows, _ = brute_load(pdf)
    old = {(dim, i): (reg, name) for dim, i, reg, name in old_rows}
    new = _catalogue_pdf(d)
    diff = []
    for k in set(old) | set(new):
        o, n = old.get(k), new.get(k)
        if o is None:
            diff.append((*k, "added", None, n[1]))
        elif n is None:
            diff.append((*k, "removed", o[1], None))
        elif o[1] != n[1]:
            diff.append((*k, "renamed", o[1], n[1]))
        elif k[0] == "systems" and o[0] != n[0]:
            diff.append((*k, "moved", o[1], n[1]))
    seeded, _ = dims.load_dimensions(seed)
    catalogue = dims.catalogue_dimensions(*tables.catalogues(spark, d))
    got = dims.seed_catalogue_diff(seeded, catalogue)
    assert_same(rows_of_spark(got, ["dim", "id", "change", "old_name", "new_name"]), diff)
    merged = {**old, **new}
    expected = [(k[0], k[1], v[0], v[1]) for k, v in merged.items()]
    up = dims.upsert_dimensions(seeded, catalogue)
    assert_same(rows_of_spark(up, ["dim", "id", "region_id", "name"]), expected)
    again = dims.upsert_dimensions(up, catalogue)
    assert_same(rows_of_spark(again, ["dim", "id", "region_id", "name"]), expected)


def test_key_violations_and_whole_export(spark):
    from orderlens.operators.dedup import key_violations
    # Made-up dimension rows: id 2 repeated, one null id.
    df = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c"), (None, "d")], "id int, name string")
    got = {(r.id, r.n) for r in key_violations(df, ["id"]).collect()}
    assert got == {(None, 1), (2, 2)}
    regions = spark.createDataFrame([(i, f"R{i}") for i in range(5)], "regionID int, regionName string")
    systems = spark.createDataFrame([], "solarSystemID int, regionID int, solarSystemName string")
    types = spark.createDataFrame([], "typeID int, typeName string, tradeGroupID int")
    lines, _ = dims.export_dimensions(regions, systems, types)
    assert sorted(r.id for r in lines.collect()) == [0, 1, 2, 3, 4]
