"""Arithmetic and formatting helpers shared by the reports."""

from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    format_string,
    lit,
    shiftrightunsigned,
    try_divide,
    try_multiply,
    when,
    xxhash64,
)

CHECK_MARK = "✔"


def total(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the given columns."""
    return reduce(add, columns)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    return safe_divide(try_multiply(lit(100.0), numerator), denominator)


def format_percent(value: Column | str) -> Column:
    """Format a percentage to one decimal place, such as ``41.3%``."""
    return format_string("%.1f%%", value)


def check_mark(flag: Column) -> Column:
    return when(flag, CHECK_MARK).otherwise("")


def uniform(*keys: Column | str, seed: int) -> Column:
    """Hash the keys and seed to a uniform value in [0, 1) that is deterministic across task retries and reruns."""
    return shiftrightunsigned(xxhash64(lit(seed), *keys), 11) / float(2**53)
