"""String predicates and parsers built from Spark's own expressions.

All of these stay inside whole-stage code generation: they are regular
expressions, casts and substring functions, never Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space property, as Java regular expressions name it.  Python's
# str.strip() and str.split() use the same set (CR, tab, U+3000, ...).
WS = r"\p{IsWhite_Space}"

UNSIGNED_INT = r"^[0-9]+\z"
SIGNED_INT = r"^[+-]?[0-9]+\z"
# Decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent.
DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(col, rf"^[{WS}]+|[{WS}]+$", "")


def first_token(col: Column) -> Column:
    """First white-space-separated token, or '' when there is none."""
    return F.regexp_extract(col, rf"^[{WS}]*([^{WS}]+)", 1)


def drop_one_cr(col: Column | str) -> Column:
    """Remove one trailing carriage return."""
    text = F.col(col) if isinstance(col, str) else col
    return F.when(text.endswith("\r"), F.substring(text, F.lit(1), F.length(text) - 1)).otherwise(text)


def safe_rate(count: Column, total: Column) -> Column:
    """count / total, 0.0 when the total is 0 or NULL."""
    return F.coalesce(F.try_divide(count.cast("double"), total.cast("double")), F.lit(0.0))


def dot_prefixes(col: Column) -> Column:
    """Every prefix of a file name that ends right before a '.'.

    'a.b.c' gives ['a', 'a.b'].  Used to turn "name starts with run + '.'"
    into an equi-join on the run id.
    """
    parts = F.split(col, r"\.", -1)
    return F.when(
        F.size(parts) > 1,
        F.transform(
            F.sequence(F.lit(1), F.size(parts) - 1),
            lambda i: F.array_join(F.slice(parts, 1, i), "."),
        ),
    ).otherwise(F.array().cast("array<string>"))
