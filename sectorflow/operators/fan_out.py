"""Transformations whose output is much larger than their input."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, pmod, xxhash64

from sectorflow.operators.join_sides import broadcast_if_small, with_shuffle_hint
from sectorflow.operators.ranking import add_global_row_number
from sectorflow.session import get_partition_count
from sectorflow.sources.scratch import materialize


def repartition_for_fan_out(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition across all tasks before a step that is expensive per row.

    Adaptive query execution sizes partitions by input bytes, so it would coalesce a small table
    into one task regardless of how many rows or files that table is about to produce.
    """
    return df.repartition(get_partition_count(df.sparkSession), *partition_cols)


def salted_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], rows_per_salt: int = 32
) -> DataFrame:
    """Inner join with salting, for hot keys where many ``left`` rows match many ``right`` rows.

    Such a key is small in input bytes and large only in output, so Spark's skew handling misses it.
    Each key gets one salt value (``lane``) per ``rows_per_salt`` left rows, its right rows are
    replicated for each salt, and both sides are repartitioned by key and salt across all tasks.
    A rare key has a single salt and is not replicated.
    """
    join_keys = list(join_keys)
    n_salts = expr(f"ceil(count(*) / {rows_per_salt:d}) AS n_lanes")
    salt_counts = broadcast_if_small(materialize(left.groupBy(join_keys).agg(n_salts)))
    salt = pmod(xxhash64(*left.columns), "n_lanes").alias("lane")
    salted_left = left.join(salt_counts, join_keys).select(*left.columns, salt)
    replicated_right = right.join(salt_counts, join_keys).selectExpr(
        *right.columns, "explode(sequence(0L, n_lanes - 1)) AS lane"
    )
    salted_keys = [*join_keys, "lane"]
    return (
        repartition_for_fan_out(salted_left, *salted_keys)
        .join(
            with_shuffle_hint(repartition_for_fan_out(replicated_right, *salted_keys)),
            salted_keys,
        )
        .drop("lane")
    )


def replicate_rows(df: DataFrame, members: DataFrame) -> DataFrame:
    """Repeat every row once per member (a cross join), for outputs that must expand a wildcard.

    Members are numbered, and each row is exploded over those numbers and equi-joined to them. The
    cost is proportional to the output size, and neither side needs to fit in memory.
    """
    numbered_members = materialize(add_global_row_number(members, members.columns))
    row_number_expr = (
        f"explode(sequence(1L, {max(numbered_members.count(), 1)}L)) AS place"
    )
    replicated = repartition_for_fan_out(df).selectExpr("*", row_number_expr)
    return replicated.join(broadcast_if_small(numbered_members), "place").drop("place")
