"""Column expressions for parsing, aggregating and comparing amounts and rates."""

import math
import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    floor,
    greatest,
    lit,
    log2,
    try_divide,
    when,
)

from sectorflow.functions.text import as_column

# Spark's cast validates number syntax but also accepts NaN, Infinity, hex and suffixes such as
# "1d". This allowlist excludes those. Digits are enumerated because a character class without
# ranges is matched by a single table lookup, which is several times faster on the largest table.
DECIMAL_CHARACTERS = r"0123456789eE.+\- \t\n\x0B\f\r"
DECIMAL_PATTERN = rf"\A[{DECIMAL_CHARACTERS}]++\z"
AMOUNT_PATTERN = rf"\A[{DECIMAL_CHARACTERS},]++\z"

DEFAULT_TOLERANCE = math.sqrt(sys.float_info.epsilon)


def finite_or_null(number: str) -> Column:
    """Replace NaN and infinite values with null, evaluating the expression only once."""
    return expr(f"nullif(nullif(nanvl({number}, NULL), double('inf')), double('-inf'))")


def parse_decimal(text: str) -> Column:
    """Parse a finite ASCII decimal number with optional sign and exponent; null if invalid."""
    return finite_or_null(
        f"if({text} RLIKE r'{DECIMAL_PATTERN}', try_cast({text} AS double), NULL)"
    )


def parse_amount(text: str) -> Column:
    """Parse a number like ``parse_decimal``, but allow commas as thousands separators."""
    number = f"try_cast(replace({text}, ',') AS double)"
    return finite_or_null(f"if({text} RLIKE r'{AMOUNT_PATTERN}', {number}, NULL)")


def weighted_avg(rate: str, weight: str) -> Column:
    """Return the weighted average rate over rows with positive weight, or 0 if there are none.

    A null rate is treated as 0, and its weight still counts towards the denominator.
    """
    positive_weight = f"if({weight} > 0, nanvl({weight}, NULL), NULL)"
    return expr(
        f"coalesce(sum(({rate}) * {positive_weight}) / sum({positive_weight}), 0D)"
    )


def sum_columns(*names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column's name."""
    return [expr(f"sum({name}) AS {name}") for name in names]


def sum_where(value: str, condition: Column | str) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if none match."""
    if isinstance(condition, str):
        return expr(f"coalesce(sum(if({condition}, {value}, NULL)), 0D)")
    return coalesce(F.sum(when(condition, expr(value))), lit(0.0))


def share_of(part: Column | str, total: Column | str) -> Column:
    """Return ``part / total``, or null if the total is not positive."""
    total = as_column(total)
    return when(total > 0, try_divide(part, total))


def snap_to_zero(number: Column, tolerance: float) -> Column:
    """Round near-zero values to 0, removing floating-point error from subtracting equal sums."""
    return when(F.abs(number) <= tolerance, 0.0).otherwise(number)


def approx_equal(
    left: Column | str, right: Column | str, tolerance: float = DEFAULT_TOLERANCE
) -> Column:
    """Return true where two numbers differ by at most ``tolerance`` times the larger magnitude."""
    left, right = as_column(left), as_column(right)
    return F.abs(left - right) <= greatest(F.abs(left), F.abs(right)) * tolerance


def log_bucket(value: Column | str, buckets_per_doubling: int = 64) -> Column:
    """Map a positive value to an order-preserving logarithmic bucket.

    Doubles span about 2,100 powers of two, which bounds the number of buckets.
    """
    return floor(coalesce(log2(value), lit(-math.inf)) * buckets_per_doubling)
