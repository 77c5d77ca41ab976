"""Join strategy selection for tables that grow with the data.

By default, Spark broadcasts whichever side it *estimates* to be small. That works for fixed-size
classification tables. However, estimates are based on compressed file sizes and ignore ``explode``,
so the size of a scenario or request table can be underestimated by a factor of 100.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

MAX_BROADCAST_BYTES = 32 * 2**20
BYTES_PER_CELL = 16


def with_shuffle_hint(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join, which can spill to disk and lets Spark split skewed keys."""
    return df.hint("merge")


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Measure a materialized, flat-schema DataFrame; broadcast it if it fits, else hint a shuffle."""
    string_size_exprs = [
        f"coalesce(octet_length({name}), 0)"
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    row_size_expr = " + ".join(
        [f"{BYTES_PER_CELL * len(df.columns)}L", *string_size_exprs]
    )
    (n_bytes,) = df.selectExpr(f"coalesce(sum({row_size_expr}), 0)").first()
    return broadcast(df) if n_bytes <= max_bytes else with_shuffle_hint(df)
