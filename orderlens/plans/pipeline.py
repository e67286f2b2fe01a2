"""The whole run: dimensions from seed lines, orders from dump lines, then the
two-sided summary, each stored as a table before the next stage starts.

Stages always run in the order dimensions, orders, summary; a stage that
fails raises, and the stages after it do not run. A rerun replaces every
table it writes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from .. import schemas
from ..operators import summary
from ..session import work_path
from ..sources import tables
from . import dimensions, ingest, storage

STAGES = ("dimensions", "orders", "summary")


def run_pipeline(spark: SparkSession, seed: DataFrame | None, lines: DataFrame | None, out_dir: str,
                 stages: Sequence[str] = STAGES) -> dict[str, str]:
    """Run the chosen stages in their fixed order; return the tables written."""
    unknown = set(stages) - set(STAGES)
    if unknown:
        raise ValueError(f"unknown stages: {sorted(unknown)}")
    base = out_dir.rstrip("/")
    written: dict[str, str] = {}
    if "dimensions" in stages:
        if seed is None:
            raise ValueError("the dimensions stage needs seed lines")
        dimensions.load_dimensions_to(seed, f"{base}/static")
        for name in ("regions", "systems", "types"):
            written[name] = f"{base}/static/{name}"
    if "orders" in stages:
        if lines is None:
            raise ValueError("the orders stage needs dump lines")
        ingest.load_orders_to(lines, f"{base}/orders", f"{base}/quarantine")
        written["orders"] = f"{base}/orders"
        written["quarantine"] = f"{base}/quarantine"
    if "summary" in stages:
        orders = storage.read_stored(spark, f"{base}/orders", schemas.ORDERS)
        storage.store_summary_for_lookup(summary.two_sided_summary(orders), f"{base}/two_sided_summary")
        written["two_sided_summary"] = f"{base}/two_sided_summary"
    return written


def run_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All three stages over the seed and dump lines; returns the stored summary."""
    out = work_path(spark, "run_all", unique=True)
    run_pipeline(spark, tables.seed_lines(spark, tables_dir), tables.order_lines(spark, tables_dir), out)
    return storage.read_stored(spark, f"{out}/two_sided_summary", schemas.TWO_SIDED_SUMMARY)
