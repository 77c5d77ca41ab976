"""Column expressions for product and class codes, where leading and trailing zeros matter."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

# Code widths: national tariff line, product (HS6), product class (CPC), heading and chapter.
TARIFF_LINE_DIGITS = 8
PRODUCT_DIGITS = 6
CLASS_DIGITS = 5
HEADING_DIGITS = 4
CHAPTER_DIGITS = 2

# Sentinel values for a missing code in rate files and correlation sheets.
PLACEHOLDER_CODE = "999999"
MISSING_CODE_VALUES = ("", PLACEHOLDER_CODE, "NULL", "missing")


def pad_code(code: str, digits: int = PRODUCT_DIGITS) -> Column:
    """Left-pad a code with zeros. Longer codes are not truncated, so validation can reject them."""
    return expr(f"lpad({code}, greatest(length({code}), {digits}), '0')")


def undot_code(code: str) -> Column:
    """Convert a dotted product code such as ``101.30`` to ``010130``."""
    return pad_code(f"replace({code}, '.')")


def tariff_line_to_hs6(code: str, line_digits: int = TARIFF_LINE_DIGITS) -> Column:
    """Extract the HS6 product code from a national tariff line: ``1012100`` gives ``010121``."""
    return expr(f"left(lpad({code}, {line_digits}, '0'), {PRODUCT_DIGITS})")


def is_code(cell: str) -> Column:
    """Return true where a correlation sheet cell contains a code, and null for null cells."""
    return expr(f"{cell} NOT IN {MISSING_CODE_VALUES}")


def correlated_code(cell: str) -> Column:
    """Parse a correlation sheet cell as a padded product code, or null if the code is missing."""
    return when(is_code(cell), pad_code(cell))
