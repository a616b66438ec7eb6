"""Reusable column expressions.

All of them are plain Catalyst expressions, so they stay inside whole-stage
code generation and behave the same with ANSI mode on or off.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional fraction.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# A plain integer: optional sign and digits.
PLAIN_INTEGER = r"^[+-]?[0-9]+$"
# Characters stripped from both ends of a landed line.
LINE_EDGES = r"^[ \t\r]+|[ \t\r]+$"
# Field separator of a landed line: a run of white space.
FIELD_SEPARATOR = r"[ \t\r\n\f]+"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: str | Column) -> Column:
    """NULL or NaN, for a floating-point column."""
    x = col(c)
    return x.isNull() | F.isnan(x)


def present(c: str | Column) -> Column:
    """The value, with NaN turned into NULL, so aggregates skip both."""
    x = col(c)
    return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x)


def fleet_code(c: str | Column = "fleet_code") -> Column:
    """A fleet code compared without case or surrounding white space."""
    return F.upper(F.trim(col(c)))


def split_name(c: str | Column = "split") -> Column:
    """A split name compared without case or surrounding white space."""
    return F.lower(F.trim(col(c)))


def trimmed_line(c: str | Column = "line") -> Column:
    """A landed line without leading or trailing spaces, tabs and carriage returns."""
    return F.regexp_replace(col(c), LINE_EDGES, "")


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, NULL when den is 0 or NULL."""
    return F.try_divide(num, F.when(den != 0, den))


def ratio_or_zero(num: Column, den: Column) -> Column:
    """num / den, 0 when den is 0."""
    return F.coalesce(safe_ratio(num, den), F.lit(0.0))


def cast_columns(df: DataFrame, int_cols=(), double_cols=()) -> DataFrame:
    """Cast one list of columns to int and another to double in one
    projection.  Values that do not parse become NULL; text goes through
    double first, so '1.5' and 1.5 both give 1 as an int."""
    casts = {c: F.col(c).try_cast("double").try_cast("int") for c in int_cols}
    casts |= {c: F.col(c).try_cast("double") for c in double_cols}
    return df.withColumns(casts)
