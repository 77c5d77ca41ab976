"""Helpers for cleaning string columns read from raw files."""

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import btrim, expr, lit, pandas_udf

ASCII_WHITESPACE = " \t\n\v\f\r"


def as_column(column: Column | str) -> Column:
    """Coerce a column, column name or SQL expression to a ``Column``."""
    return expr(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Backtick-quote an identifier that may contain dots, spaces or brackets."""
    return "`" + name.replace("`", "``") + "`"


def is_missing(text: str) -> Column:
    """Return true for null and empty strings. Whitespace does not count as missing."""
    return expr(f"coalesce({text}, '') = ''")


def trim_space(text: Column | str) -> Column:
    """Trim leading and trailing ASCII whitespace, including tabs and line breaks."""
    return btrim(text, lit(ASCII_WHITESPACE))


def plain_name(name: Column | str) -> Column:
    """Normalise a name for matching: Unicode NFC, upper case, trimmed and collapsed whitespace.

    Spark has no Unicode normalisation, so this uses a pandas UDF. Apply it to distinct names.
    """
    whitespace_pattern = re.compile(f"[{ASCII_WHITESPACE}]+")

    @pandas_udf("string")
    def normalise_names(names: pd.Series) -> pd.Series:
        return names.map(
            lambda text: whitespace_pattern.sub(
                " ", unicodedata.normalize("NFC", text).upper()
            ).strip(" "),
            na_action="ignore",
        )

    return normalise_names(name)


def stringify_columns(df: DataFrame) -> DataFrame:
    """Cast every column to string and replace nulls with the empty string."""
    names = map(quoted, df.columns)
    return df.selectExpr(
        *(f"coalesce(cast({name} AS string), '') AS {name}" for name in names)
    )
