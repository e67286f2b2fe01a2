"""Running numbers over a total order, computed without sending the table or a
group to one task.

A global row number or running total over a sorted table is the classic
single-partition window. Here the table is range-partitioned on the order
instead: every partition holds one contiguous slice of it, each slice gets
its local running values, and the slices' totals (one row per partition, a
bound set by the partition count) give each slice its offset. Running values
within groups are global running values minus the value at the group's
first row, so a group spread over many slices is still exact.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import ensure_checkpoint_dir


def _order_exprs(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def exclusive_prefix_sums(df: DataFrame, order: Sequence[Column | str], values: Mapping[str, Column | str],
                          num_slices: int | None = None) -> DataFrame:
    """For each ``out_col: value`` add ``out_col`` = sum of ``value`` over all
    rows strictly before the row in ``order`` (a total order: include a
    unique tiebreak).

    The slice a row lands in is fixed by a checkpoint in the shared
    checkpoint folder, so a recomputed task sees the same slices as the rest
    of the job.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    order_cols = _order_exprs(order)
    names = list(values)
    tmp = {n: f"_v_{i}" for i, n in enumerate(names)}
    staged = df
    for n in names:
        v = values[n]
        staged = staged.withColumn(tmp[n], F.col(v) if isinstance(v, str) else v)
    # Without a number, adaptive execution joins small slices by their measured size.
    dealt = staged.repartitionByRange(num_slices, *order_cols) if num_slices else staged.repartitionByRange(*order_cols)
    sliced = (dealt
              .withColumn("_slice", F.spark_partition_id())
              .checkpoint(eager=True))
    before_in_slice = (Window.partitionBy("_slice").orderBy(*order_cols)
                       .rowsBetween(Window.unboundedPreceding, -1))
    local = sliced
    for n in names:
        local = local.withColumn(f"{tmp[n]}_local", F.coalesce(F.sum(tmp[n]).over(before_in_slice), F.lit(0)))
    totals = sliced.groupBy("_slice").agg(*[F.sum(tmp[n]).alias(f"{tmp[n]}_total") for n in names])
    # One row per slice: a window over it is bounded by the slice count.
    earlier_slices = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_slice", *[F.coalesce(F.sum(f"{tmp[n]}_total").over(earlier_slices), F.lit(0))
                                        .alias(f"{tmp[n]}_offset") for n in names])
    out = local.join(F.broadcast(offsets), "_slice", "inner")
    for n in names:
        out = out.withColumn(n, F.col(f"{tmp[n]}_offset") + F.col(f"{tmp[n]}_local"))
    drop = ["_slice"] + [f"{tmp[n]}{s}" for n in names for s in ("", "_local", "_offset")]
    return out.drop(*drop)


def exclusive_prefix_sum(df: DataFrame, order: Sequence[Column | str], value: Column | str,
                         out_col: str, num_slices: int | None = None) -> DataFrame:
    """Add ``out_col`` = sum of ``value`` over all rows strictly before each row."""
    out = exclusive_prefix_sums(df, order, {out_col: value}, num_slices)
    return out.withColumn(out_col, F.col(out_col).cast("bigint"))


def global_row_number(df: DataFrame, order: Sequence[Column | str], out_col: str,
                      num_slices: int | None = None) -> DataFrame:
    """Add ``out_col`` = 1, 2, 3, ... following ``order`` (a total order)."""
    numbered = exclusive_prefix_sum(df, order, F.lit(1).cast("bigint"), "_before", num_slices)
    return numbered.withColumn(out_col, (F.col("_before") + 1).cast("bigint")).drop("_before")


# Groups up to this many rows are summed with an ordinary window, one group
# per task; larger groups go through the sliced computation.
MAX_WINDOW_GROUP_ROWS = 1 << 20


def running_sums_within(df: DataFrame, group: Sequence[str], order: Sequence[Column | str],
                        values: Mapping[str, Column | str], num_slices: int | None = None,
                        max_group_rows: int = MAX_WINDOW_GROUP_ROWS, checkpointed: bool = False) -> DataFrame:
    """For each ``out_col: value`` add the inclusive running sum of ``value``
    within each group of ``group``, following ``order`` - ascending
    expressions that are unique within a group.

    Groups are first counted (a partial aggregate). Groups of at most
    ``max_group_rows`` rows use an ordinary window, one bounded group per
    task. Larger groups - there can be at most total/``max_group_rows`` of
    them, so their keys are broadcast - are summed over range-partitioned
    slices: the global running sum over (group, order) minus its value
    before the group's first row. No group is ever sorted whole in one task.
    """
    group = list(group)
    order_cols = _order_exprs(order)
    names = list(values)
    staged = df
    for i, n in enumerate(names):
        v = values[n]
        staged = staged.withColumn(f"_w_{i}", F.col(v) if isinstance(v, str) else v)
    # Checkpointed once (unless the caller did): the group-size check and the
    # sums read the same rows.
    if not checkpointed:
        ensure_checkpoint_dir(staged.sparkSession)
        staged = staged.checkpoint(eager=True)
    big = (staged.groupBy(*group).agg(F.count(F.lit(1)).alias("_rows"))
           .where(F.col("_rows") > max_group_rows).select(*group))
    w = Window.partitionBy(*group).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def windowed(rows: DataFrame) -> DataFrame:
        out = rows
        for i, n in enumerate(names):
            out = out.withColumn(n, F.sum(f"_w_{i}").over(w))
        return out.drop(*[f"_w_{i}" for i in range(len(names))])

    if big.isEmpty():
        return windowed(staged)
    big = F.broadcast(big)
    small_part = windowed(staged.join(big, group, "left_anti"))
    hot = staged.join(big, group, "left_semi")
    before = exclusive_prefix_sums(hot, [*[F.col(g) for g in group], *order_cols],
                                   {f"_p_{i}": f"_w_{i}" for i in range(len(names))}, num_slices)
    first = before.groupBy(*group).agg(
        F.min(F.struct(*order_cols, *[F.col(f"_p_{i}") for i in range(len(names))])).alias("_first"))
    bases = first.select(*group, *[F.col(f"_first._p_{i}").alias(f"_b_{i}") for i in range(len(names))])
    hot_part = before.join(F.broadcast(bases), group, "inner")
    for i, n in enumerate(names):
        hot_part = hot_part.withColumn(n, F.col(f"_p_{i}") - F.col(f"_b_{i}") + F.col(f"_w_{i}"))
    hot_part = hot_part.drop(*[f"_{k}_{i}" for i in range(len(names)) for k in ("w", "p", "b")])
    return small_part.unionByName(hot_part)
