"""Lenient numeric reading and safe arithmetic over text metric cells.

The entity export writes every metric as text; cells may be empty, null or
junk (``n/a``, ``1,204``, ``#DIV/0!``, ``NaN`` ...).  ``num`` reads a cell as a
plain decimal number and anything else as 0, with Spark built-ins only (no
Python UDF), so it is safe under ANSI mode and stays in generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional point (or a
# point and digits), optional exponent; white space around it is allowed.
PLAIN_NUMBER = r"^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$"

# A character that cannot occur in a plain decimal number or the white space around it.
NON_NUMBER_CHAR = r"[^0-9eE+.\s-]"

_INF = float("inf")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sql_name(name: str) -> str:
    """A column name quoted for use inside a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


# num() as one SQL expression over a text value {x}: rejected characters give
# 0; otherwise the double value when it is finite (NaN, infinities and
# malformed arrangements give 0).  Built with one parser call instead of a
# chain of Column calls, which keeps query construction on the driver cheap.
NUM_SQL = (
    "CASE WHEN {x} RLIKE '[^0-9eE+.\\\\s-]' THEN 0D "
    "WHEN abs(try_cast({x} AS DOUBLE)) < double('Infinity') THEN try_cast({x} AS DOUBLE) "
    "ELSE 0D END"
)


def num_sql(name: str) -> str:
    """``num`` of column ``name`` as SQL expression text."""
    return NUM_SQL.format(x=f"CAST({sql_name(name)} AS STRING)")


def num(c: Column | str) -> Column:
    """Double value of a text cell that is a plain decimal number; 0.0 otherwise.

    Null, empty, junk and overflowing cells give 0.0.  A cell with no
    character outside ``[0-9eE+.-]`` and white space is cast to double
    (``try_cast`` gives null for malformed arrangements such as ``+-5`` or
    ``1e``); any other character (letters as in ``1d``, ``0x1F`` or ``NaN``,
    commas, underscores) rejects it.  This accepts exactly the strings that
    match ``PLAIN_NUMBER`` while avoiding a capturing regular expression per
    cell.
    """
    if isinstance(c, str):
        return F.expr(num_sql(c))
    text = c.cast("string")
    value = F.when(~text.rlike(NON_NUMBER_CHAR), text.try_cast("double"))
    finite = value.isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(_INF))
    return F.when(finite, value).otherwise(F.lit(0.0))


def percent(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator * 100``, 0.0 when the denominator is 0 or null."""
    d = denominator.cast("double")
    return F.when(d != 0, numerator.cast("double") / d * F.lit(100.0)).otherwise(F.lit(0.0))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator``, 0.0 when the denominator is 0 or null."""
    d = denominator.cast("double")
    return F.when(d != 0, numerator.cast("double") / d).otherwise(F.lit(0.0))


def ratio_or_null(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator``, null when the denominator is 0 or null."""
    d = denominator.cast("double")
    return F.when(d != 0, numerator.cast("double") / d)


def round_half_even(c: Column, decimals: int = 0) -> Column:
    """Round to ``decimals`` places with ties to even, as ``rint(x * 10^d) / 10^d``."""
    if decimals == 0:
        return F.rint(c)
    scale = float(10**decimals)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def truncate_to_long(c: Column) -> Column:
    """Truncate toward zero into a bigint."""
    return F.coalesce(c, F.lit(0.0)).cast("bigint")
