"""Text column expressions: white-space trimming, CSV field splitting, number
parsing and seed-statement rendering. All are built-in Spark functions, so
they run inside generated code on the executors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One CSV field, preceded by its separating comma (a comma is put in front of
# the line first). A field is either quoted - it runs to the closing quote,
# "" inside it is one quote, and an unclosed quote runs to the end of the
# line - or unquoted up to the next comma, or empty.
# The possessive quantifiers keep the matcher from recursing once per
# character, so a quoted text can be of any length.
CSV_FIELD = ',("[^"]*+(?:""[^"]*+)*+"?|[^,"][^,]*|)'

# A finite decimal number, optionally signed, with an optional exponent.
DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# A decimal integer, optionally signed.
DECIMAL_INTEGER = r"^[+-]?[0-9]+$"


def trim_ws(c: Column) -> Column:
    """Remove leading and trailing white space, carriage returns included."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def is_blank(c: Column) -> Column:
    return trim_ws(c) == F.lit("")


def csv_raw_fields(line: Column) -> Column:
    """Split a CSV line into its raw fields (quoted fields keep their quotes)."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CSV_FIELD), 1)


def unquote_field(field: Column) -> Column:
    """The value of one raw CSV field: surrounding quotes removed, "" read as "."""
    inner = F.regexp_replace(field, '^"|"$', "")
    return F.when(field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def parse_int(text: Column) -> Column:
    """A trimmed decimal number rounded half away from zero to a 32-bit int;
    null when it is not a finite number or does not fit."""
    t = trim_ws(text)
    rounded = F.when(t.rlike(DECIMAL_NUMBER), t.try_cast("decimal(38,0)"))
    return rounded.try_cast("int")


def parse_price(text: Column) -> Column:
    """A trimmed decimal number rounded half away from zero to two places as
    decimal(18,2); null when it is not a finite number or does not fit."""
    t = trim_ws(text)
    return F.when(t.rlike(DECIMAL_NUMBER), t.try_cast("decimal(18,2)"))


def parse_long_id(text: Column) -> Column:
    """A trimmed decimal integer that fits 64 bits, else null."""
    t = trim_ws(text)
    return F.when(t.rlike(DECIMAL_INTEGER), t.try_cast("bigint"))


def escape_seed_name(name: Column) -> Column:
    """Escape a name for a seed statement: backslashes doubled, then each
    apostrophe preceded by a backslash."""
    doubled = F.replace(name, F.lit("\\"), F.lit("\\\\"))
    return F.replace(doubled, F.lit("'"), F.lit("\\'"))


def unescape_seed_name(text: Column) -> Column:
    r"""Read a seed-statement name left to right: \' gives ' and \\ gives \;
    any other character, a lone backslash included, stays as written."""
    return F.regexp_replace(text, r"\\(['\\])", "$1")
