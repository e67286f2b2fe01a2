"""Parsing landed order-dump lines.

A dump file is CSV with one header line. Each line of the ``order_lines``
table (file name, line number, text, snapshot and landing times) is split
into its first nine fields, read as text with an explicit all-string schema,
then checked and converted field by field. Nothing is dropped silently: every
line is a header, blank, rejected with a reason, or accepted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import csv_raw_fields, is_blank, parse_int, parse_long_id, parse_price, unquote_field
from ..schemas import DUMP_FIELDS

# Converted order columns and the dump field each comes from.
ORDER_FIELDS = (("region_id", "region_id"), ("system_id", "system_id"), ("station_id", "station_id"),
                ("type_id", "type_id"), ("bid", "bid"), ("price", "price"), ("volume", "vol_remain"))


def split_fields(lines: DataFrame) -> DataFrame:
    """Add ``n_fields`` and ``f`` - a struct of the nine dump fields as strings."""
    # The line is tokenised once; only the nine fields the load reads are
    # unquoted, later ones are only counted.
    tokens = lines.select("*", csv_raw_fields(F.col("line")).alias("_fields"))
    fields = F.struct(*[unquote_field(F.get(F.col("_fields"), i)).alias(name)
                        for i, name in enumerate(DUMP_FIELDS)])
    return tokens.select(*lines.columns, F.size("_fields").alias("n_fields"), fields.alias("f"))


def _converted() -> dict[str, Column]:
    return {
        "region_id": parse_int(F.col("f.region_id")),
        "system_id": parse_int(F.col("f.system_id")),
        "station_id": parse_int(F.col("f.station_id")),
        "type_id": parse_int(F.col("f.type_id")),
        "bid": parse_int(F.col("f.bid")),
        "price": parse_price(F.col("f.price")),
        "volume": parse_int(F.col("f.vol_remain")),
    }


def classify_lines(lines: DataFrame) -> DataFrame:
    """Parse every dump line.

    Adds ``skipped`` (the file's header line 1, or a line blank after
    trimming), ``reason`` (why a non-skipped line is rejected, else null),
    ``order_id`` (field 0 as a 64-bit integer, null when it is not one) and
    the seven converted order columns. The reason is the first of:
    ``too_few_fields``, or the name of the first field among region_id,
    system_id, station_id, type_id, bid, price and vol_remain that is empty,
    not a finite number, or out of range. A bid other than 0 or 1 is kept.

    The result passes through a one-row-per-line generator: filters that
    later jobs put on ``reason`` or ``skipped`` then apply to the parsed
    columns, instead of being pushed below the parse with every field's
    parsing expression copied into them.
    """
    base = list(lines.columns)
    parsed = split_fields(lines)
    conv = _converted()
    typed = parsed.select(
        *base, "n_fields", "f",
        *[expr.alias(name) for name, expr in conv.items()],
        ((F.col("line_no") == 1) | is_blank(F.col("line"))).alias("skipped"),
        parse_long_id(F.col("f.order_id")).alias("order_id"),
        F.regexp_replace(F.col("f.order_id"), r"^\s+|\s+$", "").alias("order_id_text"))
    reason = F.when(F.col("n_fields") < 9, F.lit("too_few_fields"))
    for column, field in ORDER_FIELDS:
        reason = reason.when(F.col(column).isNull(), F.lit(field))
    out_cols = [*base, "n_fields", "f", *conv, "skipped"]
    row = F.struct(*[F.col(c) for c in out_cols],
                   F.when(~F.col("skipped"), reason).alias("reason"),
                   F.col("order_id"), F.col("order_id_text"))
    return typed.select(F.inline(F.array(row)))
