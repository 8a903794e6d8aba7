"""Column expressions shared by the reports.

All of them are built from Spark's own functions, so they stay inside whole-stage code
generation and push down where the optimizer can push them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from podium.schema import DEFAULT_COUNTRY, MEDALS, MISSING_TOKEN, NAN_TOKEN


def clean_country(col: str | Column = "country", default: str = DEFAULT_COUNTRY) -> Column:
    """Country with a missing value (null, or the text 'NA' / 'NaN') replaced by ``default``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isNull() | c.isin(MISSING_TOKEN, NAN_TOKEN), F.lit(default)).otherwise(c)


def is_medal(col: str | Column = "medal") -> Column:
    """True for a medal row: the medal is exactly Gold, Silver or Bronze (never null)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.isin(*MEDALS), F.lit(False))


def holds_medal(col: str | Column = "medal") -> Column:
    """The filter for medal rows, in the form that Parquet scans can use; null where the medal is."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isin(*MEDALS)


def count_medal(medal: str, col: str | Column = "medal") -> Column:
    """Number of rows in the group whose medal is exactly ``medal``, as bigint."""
    c = F.col(col) if isinstance(col, str) else col
    return F.count_if(F.coalesce(c == F.lit(medal), F.lit(False))).cast("bigint")


def round_half_up(x: Column, digits: int = 2) -> Column:
    """Round a non-negative double half up to ``digits`` decimals.

    Written as floor(x * 10^d + 0.5) / 10^d so that the result depends only on the binary
    value of x and equals what other SQL engines compute with the same arithmetic.
    """
    scale = float(10**digits)
    return F.floor(x * F.lit(scale) + F.lit(0.5)).cast("double") / F.lit(scale)


def percentage(part: Column, total: Column, digits: int = 2) -> Column:
    """100 * part / total rounded half up; null when total is zero."""
    return round_half_up(F.try_divide(part.cast("double") * F.lit(100.0), total.cast("double")), digits)


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double; null when den is zero."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def sorted_distinct(col: str | Column) -> Column:
    """Ascending list of the distinct non-null values of a column in the group."""
    return F.sort_array(F.collect_set(col))


def list_size(col: Column) -> Column:
    """Length of an array column as bigint."""
    return F.size(col).cast("bigint")


def format_list(values: Column, unit: str = "", sep: str = ", ") -> Column:
    """An array as text: each value cast to string with ``unit`` appended, joined by ``sep``.

    For example years [1896, 1900] give '1896, 1900' and heights [180.0] with unit 'cm'
    give '180.0cm'. Stays inside Spark's expression engine (``transform`` and ``array_join``).
    """
    return F.array_join(F.transform(values, lambda x: F.concat(x.cast("string"), F.lit(unit))), sep)
