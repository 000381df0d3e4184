"""Cleaning and conversion expressions, all built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional point followed by digits.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def evaluate_once(df, expr: Column, name: str, keep: list[str]):
    """Select ``keep`` plus ``expr`` as ``name``, computed once per row.

    Filters on fields of an expensive expression (such as parsed JSON) would
    otherwise be pushed below the projection with the expression copied into
    every predicate; a one-row generator keeps them above it.
    """
    return df.select(*keep, F.inline(F.array(F.struct(expr.alias(name)))))


def parse_decimal(c) -> Column:
    """Text to double when the whole text is a plain decimal number, else null.

    Never raises: text such as ``N/A``, ``12,50`` or an empty string gives null.
    """
    c = col_(c)
    return F.when(c.rlike(PLAIN_DECIMAL), c.try_cast("double"))


def trim_spaces(c) -> Column:
    """Strip U+0020 from both ends only; tabs and other white space stay."""
    return F.trim(col_(c), F.lit(" "))


def epoch_ms_to_ts(c) -> Column:
    """Epoch milliseconds to a timestamp, exact to the millisecond."""
    return F.timestamp_millis(col_(c))


def utc_day(ts) -> Column:
    """Calendar date of a timestamp; the session time zone is UTC."""
    return F.to_date(col_(ts))


def hours_between(later, earlier) -> Column:
    """Fractional hours from ``earlier`` to ``later``."""
    return (F.unix_micros(col_(later)) - F.unix_micros(col_(earlier))) / F.lit(3_600_000_000.0)


def seconds_between(later, earlier) -> Column:
    """Fractional seconds from ``earlier`` to ``later``."""
    return (F.unix_micros(col_(later)) - F.unix_micros(col_(earlier))) / F.lit(1_000_000.0)
