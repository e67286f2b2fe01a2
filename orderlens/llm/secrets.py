"""Finding secrets in every version of a set of files.

Texts are addressed by their SHA-256 digest. A ledger records which rule
versions have scanned which digest and what they found. A scan reads only the
texts that lack a rule version, each once however many paths hold it, and joins
the findings back to all paths.

A null or empty text has no findings. Rows that repeat a path and its text
each get the findings.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import corpus_table, stored


class Rule(NamedTuple):
    """A secret's pattern. ``probe`` matches in every text with a finding."""

    kind: str
    version: int
    pattern: str
    group: int
    min_chars: int
    probe: str


_ASSIGNED = r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]%s)"

RULES = (
    Rule("assign", 1, _ASSIGNED % "+", 2, 12, _ASSIGNED % "{12}"),
    Rule("access", 1, "AKIA[A-Z0-9]{14,}", 0, 18, "AKIA[A-Z0-9]{14}"),
    Rule("hex", 1, "[0-9a-f]{16,}", 0, 16, "[0-9a-f]{16}"),
)

LEDGER = "digest binary, scanned array<string>, findings array<struct<start:int,rule:int,end:int,kind:string>>"


def _rule_key(rule: Rule) -> str:
    return f"{rule.kind}@{rule.version}"


def _matches(text: Column, number: int, rule: Rule) -> Column:
    """Every match of a rule with the length of the text before it, back to the previous match."""
    zipped = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)).alias("all"),
        F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)).alias("part"))
    return F.transform(zipped, lambda m, i: F.struct(
        F.lit(number).alias("rule"), F.lit(rule.kind).alias("kind"), i.alias("turn"), F.length(m["gap"]).alias("gap"),
        F.length(m["all"]).alias("chars"), (F.length(m["part"]) >= rule.min_chars).alias("valid")))


def scan_texts(texts: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(digest, scanned, text) -> (digest, findings) of the rules not yet in ``scanned``."""
    none = F.array().cast("array<struct<rule:int,kind:string,turn:int,gap:int,chars:int,valid:boolean>>")
    found = F.concat(*[
        F.when(~F.array_contains("scanned", _rule_key(r)) & F.col("text").rlike(r.probe), _matches(F.col("text"), n, r))
        .otherwise(none) for n, r in enumerate(rules)])
    matches = texts.select("digest", F.inline(found)).where(F.col("chars").isNotNull()).distinct()
    upto = Window.partitionBy("digest", "rule").orderBy("turn").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.col("chars")).over(upto).cast("int")
    placed = matches.withColumn("end", end).where("valid").withColumn("start", F.col("end") - F.col("chars"))
    return placed.groupBy("digest").agg(
        F.array_sort(F.collect_set(F.struct("start", "rule", "end", "kind"))).alias("findings"))


def update_ledger(versions: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan what (path, digest, text) rows add to the ledger; the whole ledger."""
    ledger = ledger if ledger is not None else versions.sparkSession.createDataFrame([], LEDGER)
    wanted = F.array(*[F.lit(_rule_key(r)) for r in rules])
    placed = versions.select("digest", "text", F.xxhash64("path").alias("place"))
    blobs = placed.where(F.length("text") > 0).groupBy("digest").agg(F.min("place").alias("place"))
    known = blobs.join(ledger.select("digest", "scanned"), "digest", "left").withColumn(
        "scanned", F.coalesce("scanned", F.array().cast("array<string>")))
    unseen = known.where(F.size(F.array_except(wanted, "scanned")) > 0)
    # The place is part of the key, so many paths of one text do not meet in one task.
    texts = placed.join(unseen, ["place", "digest"]).select("digest", "scanned", "text")
    found = scan_texts(texts, rules)
    added = unseen.select("digest", wanted.alias("scanned")).join(found, "digest", "left")
    return (ledger.unionByName(added).groupBy("digest")
            .agg(F.array_distinct(F.flatten(F.collect_list("scanned"))).alias("scanned"),
                 F.array_sort(F.flatten(F.collect_list("findings"))).alias("findings")))


def find_secrets(versions: DataFrame, ledger: DataFrame | None = None,
                 rules: tuple[Rule, ...] = RULES) -> tuple[DataFrame, DataFrame]:
    """(path, text) rows -> (findings of each path, the ledger to keep for the next scan)."""
    addressed = versions.select("path", F.unhex(F.sha2(F.encode("text", "UTF-8"), 256)).alias("digest"), "text")
    ledger = stored(update_ledger(addressed, ledger, rules))
    found = ledger.where(F.size("findings") > 0).select("digest", "findings")
    empty = F.array().cast(found.schema["findings"].dataType)
    findings = (addressed.select("path", "digest").join(found, "digest", "left")
                .select("path", F.coalesce("findings", empty).alias("findings")))
    return findings, ledger


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets per document: how many of each kind, and their places in the text."""
    versions = corpus_table(spark, tables_dir, "documents").select(F.col("doc_id").alias("path"), "text")
    findings, _ = find_secrets(versions)
    spans = F.array_join(F.transform("findings", lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")
    count = lambda kind: F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return findings.select(F.col("path").alias("doc_id"), *[count(r.kind) for r in RULES],
                           F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))
