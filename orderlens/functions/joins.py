"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A broadcast side is copied to every executor; keep it well below executor memory.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def estimated_size_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of ``df`` (file sizes scaled through the plan)."""
    stats = df._jdf.queryExecution().optimizedPlan().stats()
    return int(str(stats.sizeInBytes()))


def broadcast_if_small(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Hint a broadcast only when the plan's size estimate is under ``max_bytes``.

    Above the bound the side is left to the planner (a shuffle join, which
    adaptive execution may still turn into a broadcast once it has measured
    the side at run time).
    """
    try:
        size = estimated_size_bytes(df)
    except Exception:
        return df
    return F.broadcast(df) if size <= max_bytes else df
