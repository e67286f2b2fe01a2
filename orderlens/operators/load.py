"""The order load: landed dump lines to typed, duplicate-free orders.

Every non-skipped line gets a load id 1, 2, 3, ... in order of file name
(byte order) and line number; rejected lines use up their number, so an id
always points back to one line. The numbering never sends a file, or the
whole table, to one task: lines are cut into fixed-size chunks of line
numbers, each chunk is numbered locally, and chunk offsets come from a
distributed prefix sum over the chunk counts (one small row per chunk).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.joins import broadcast_if_small
from ..schemas import ORDER_COLUMNS
from ..sources.dump_lines import classify_lines
from .dedup import dedup_orders
from .sequence import exclusive_prefix_sum

# Lines per numbering chunk: bounds the rows one window group sorts.
CHUNK_LINES = 1 << 17


def number_lines(lines: DataFrame, include: Column, out_col: str = "id",
                 start: Column | int = 0, file_order: tuple[str, ...] = ("dump_file",)) -> DataFrame:
    """Number the rows where ``include`` holds: start+1, start+2, ... in order
    of ``file_order`` (the file name by default), then line_no.

    Only the included rows are returned. The chunk counts are a partial
    aggregate (no sort); only the numbering inside chunks sorts, one chunk
    per window group.
    """
    file_order = tuple(file_order)
    if "dump_file" not in file_order:
        file_order = file_order + ("dump_file",)
    chunked = (lines.withColumn("_in", include)
               .withColumn("_chunk", F.floor(F.col("line_no") / F.lit(CHUNK_LINES)).cast("bigint")))
    members = chunked.where(F.col("_in"))
    w = Window.partitionBy(*file_order, "_chunk").orderBy("line_no")
    local = members.withColumn("_local", F.row_number().over(w))
    counts = members.groupBy(*file_order, "_chunk").agg(F.count(F.lit(1)).alias("_n"))
    offsets = exclusive_prefix_sum(counts, [*file_order, "_chunk"], "_n", "_offset").drop("_n")
    start_col = start if isinstance(start, Column) else F.lit(start)
    numbered = (local.join(broadcast_if_small(offsets), [*file_order, "_chunk"], "inner")
                .withColumn(out_col, (start_col + F.col("_offset") + F.col("_local")).cast("bigint"))
                .drop("_offset", "_local"))
    return numbered.drop("_in", "_chunk")


def numbered_lines(lines: DataFrame, classified: DataFrame | None = None) -> DataFrame:
    """Non-skipped classified lines with their load ids."""
    if classified is None:
        classified = classify_lines(lines)
    return number_lines(classified, ~F.col("skipped"))


def accepted_orders(numbered: DataFrame) -> DataFrame:
    """Accepted lines as staged orders (id plus the seven order columns)."""
    return numbered.where(~F.col("skipped") & F.col("reason").isNull()).select(*ORDER_COLUMNS)


def quarantine(classified: DataFrame) -> DataFrame:
    """Rejected lines with the first reason, one row per line."""
    return (classified.where(~F.col("skipped") & F.col("reason").isNotNull())
            .select("dump_file", "line_no", "reason"))


def load_orders(lines: DataFrame, classified: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Dump lines -> (duplicate-free orders, quarantined lines).

    ``classified`` may pass in lines already parsed by ``classify_lines``
    (for example persisted by a job that writes both results).
    """
    if classified is None:
        classified = classify_lines(lines)
    numbered = number_lines(classified, ~F.col("skipped"))
    orders = dedup_orders(accepted_orders(numbered))
    return orders, quarantine(classified)


def load_orders_latest_per_order(lines: DataFrame) -> DataFrame:
    """The load with the duplicate key narrowed to the dump's order id.

    Lines are numbered as in the full load; a line whose field 0 is not a
    64-bit integer is rejected as well. Each order keeps its highest-numbered
    accepted line, chosen by a max over (id, values) structs so busy orders
    are reduced map-side.
    """
    numbered = numbered_lines(lines)
    ok = numbered.where(~F.col("skipped") & F.col("reason").isNull() & F.col("order_id").isNotNull())
    best = ok.groupBy("order_id").agg(F.max(F.struct(*ORDER_COLUMNS)).alias("o"))
    return best.select("order_id", *[F.col(f"o.{c}").alias(c) for c in ORDER_COLUMNS])


def dump_file_report(lines: DataFrame) -> DataFrame:
    """Per dump file: lines, blank lines, rejected and accepted lines, distinct order ids.

    Distinct order ids are counted exactly from a (file, order id) roll-up.
    """
    classified = classify_lines(lines)
    status = classified.select(
        "dump_file", "taken_at", "landed_at",
        (F.col("skipped") & (F.col("line_no") != 1)).alias("_blank"),
        F.col("reason").isNotNull().alias("_rejected"),
        (~F.col("skipped") & F.col("reason").isNull()).alias("_accepted"),
        "order_id_text")
    per_file = status.groupBy("dump_file").agg(
        F.min("taken_at").alias("taken_at"), F.min("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if("_blank").alias("blank"),
        F.count_if("_rejected").alias("rejected"))
    ids = (status.where(F.col("_accepted")).select("dump_file", "order_id_text").distinct()
           .groupBy("dump_file").agg(F.count(F.lit(1)).alias("order_ids")))
    report = per_file.join(ids, "dump_file", "left")
    header_lines = F.lit(1)
    return report.select(
        "dump_file", "taken_at", "landed_at",
        F.col("lines").cast("bigint"), F.col("blank").cast("bigint"), F.col("rejected").cast("bigint"),
        (F.col("lines") - header_lines - F.col("blank") - F.col("rejected")).cast("bigint").alias("accepted"),
        F.coalesce(F.col("order_ids"), F.lit(0)).cast("bigint").alias("order_ids"))


def staged_rows_from_lines(lines: DataFrame, staging: DataFrame) -> DataFrame:
    """Accepted lines as new staged orders, numbered on from the staging table.

    With M the largest id in ``staging`` (0 when empty), accepted lines get
    M+1, M+2, ... by (dump_file, line_no); rejected lines use up no id. M is
    a one-row aggregate joined on a constant key.
    """
    classified = classify_lines(lines)
    accepted = ~F.col("skipped") & F.col("reason").isNull()
    numbered = number_lines(classified, accepted, "_n", 0).where(F.col("_n").isNotNull())
    top = staging.agg(F.coalesce(F.max("id"), F.lit(0)).cast("bigint").alias("_base")).withColumn("_k", F.lit(1))
    return (numbered.withColumn("_k", F.lit(1))
            .join(F.broadcast(top), "_k", "inner")
            .withColumn("id", (F.col("_base") + F.col("_n")).cast("bigint"))
            .select(*ORDER_COLUMNS))

