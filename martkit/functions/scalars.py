"""Scalar column functions used by the staging jobs and marts.

Each function returns a :class:`pyspark.sql.Column` built from Spark's own expressions, so
they compose into one plan and run inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

REDACTED = "[REDACTED]"

# Jira priority ids and their labels; anything else, NULL included, is "Unknown".
PRIORITY_LABELS = {1: "Highest", 2: "High", 3: "Medium", 4: "Low", 5: "Lowest"}
UNKNOWN_PRIORITY = "Unknown"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def composite_key(*cols: Column | str, sep: str = "::") -> Column:
    """Join parts into one id; NULL when any part is NULL (unlike ``concat_ws``)."""
    parts: list[Column] = []
    for i, col in enumerate(cols):
        if i:
            parts.append(F.lit(sep))
        parts.append(_c(col).cast("string"))
    return F.concat(*parts)


def blank_to_null(col: Column | str) -> Column:
    """Strip leading and trailing U+0020 spaces; an empty result becomes NULL.

    Spark's one-argument ``trim`` removes the space character only, so tabs and newlines
    are kept and count as content.
    """
    return F.nullif(F.trim(_c(col)), F.lit(""))


def fold_case(col: Column | str, upper: bool = True) -> Column:
    return F.upper(_c(col)) if upper else F.lower(_c(col))


def safe_pct(num: Column | str, den: Column | str, scale: int) -> Column:
    """Percentage with the quotient taken in double precision, then x100, then rounded.

    NULL when the denominator is 0 or NULL.  Spark rounds a double half away from zero on
    its shortest decimal representation.
    """
    quotient = F.try_divide(_c(num).cast("double"), _c(den).cast("double"))
    return F.round(quotient * F.lit(100.0), scale)


def profit(revenue: Column | str, expenses: Column | str) -> Column:
    """Revenue minus expenses, with missing expenses counted as 0."""
    return _c(revenue) - F.coalesce(_c(expenses), F.lit(Decimal("0.00")))


def seconds_to_hours(col: Column | str) -> Column:
    """Seconds (NULL as 0) in hours, exactly rounded half away from zero to 2 decimals."""
    seconds = F.coalesce(_c(col), F.lit(0)).cast("decimal(20,0)")
    return F.round(seconds / F.lit(Decimal("3600")), 2).cast("decimal(20,2)")


YMD_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def try_parse_date(text: Column | str) -> Column:
    """Year-month-day text with or without zero padding ('2023-5-7', '2023-05-07').

    NULL when the text has another shape (surrounding spaces, 'MM/DD/YYYY', 'n/a') or names
    an impossible day ('2023-02-30').
    """
    c = _c(text)
    return F.when(c.rlike(YMD_SHAPE), F.try_to_date(c, "yyyy-M-d"))


def format_date_yyyymm(date: Column | str) -> Column:
    """Calendar month label ``YYYY-MM``."""
    return F.date_format(_c(date), "yyyy-MM")


def datediff_days(start: Column | str, end: Column | str) -> Column:
    """Calendar days between two dates or timestamps (UTC); may be negative.

    23:59 on one day to 00:01 on the next is 1 day.
    """
    return F.datediff(F.to_date(_c(end)), F.to_date(_c(start)))


def as_of_column(as_of: str) -> Column:
    return F.to_timestamp(F.lit(as_of))


def age_days(start: Column | str, end: Column | str | None = None, as_of: str | None = None) -> Column:
    """Days from ``start`` to ``end``, or to the run's clock when ``end`` is NULL or absent."""
    clock = as_of_column(as_of) if as_of is not None else F.current_timestamp()
    stop = clock if end is None else F.coalesce(_c(end), clock)
    return datediff_days(start, stop)


def date_to_timestamp(col: Column | str) -> Column:
    """A date as the timestamp of its midnight in the session zone (UTC)."""
    return _c(col).cast("timestamp")


def map_codes(col: Column | str, mapping: Mapping, default) -> Column:
    """Look a code up in a small fixed mapping; everything else, NULL included, is ``default``."""
    c = _c(col)
    expr = None
    for key, label in mapping.items():
        expr = F.when(c == F.lit(key), F.lit(label)) if expr is None else expr.when(c == F.lit(key), F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def priority_label(col: Column | str) -> Column:
    return map_codes(col, PRIORITY_LABELS, UNKNOWN_PRIORITY)


def rating_category(col: Column | str) -> Column:
    """Positive (>= 4), Neutral (3), Negative (<= 2); the literal 'Unknown0' for NULL.

    Ratings are not range-checked: 7 is Positive and -1 is Negative.
    """
    r = _c(col)
    return (F.when(r >= 4, "Positive").when(r == 3, "Neutral").when(r <= 2, "Negative")
            .otherwise("Unknown0"))


def mask_constant(value: str = REDACTED) -> Column:
    """A constant that stands in for a secret; the secret column itself is never read."""
    return F.lit(value)


def object_id_time(col: Column | str) -> Column:
    """Creation time of a 24-hex-digit object id (its first 8 digits are Unix seconds).

    NULL when the id is NULL, shorter than 8 characters or not hexadecimal.
    """
    c = _c(col)
    prefix = F.substring(c, 1, 8)
    ok = c.isNotNull() & prefix.rlike("^[0-9a-fA-F]{8}$")
    return F.when(ok, F.timestamp_seconds(F.conv(prefix, 16, 10).cast("long")))
