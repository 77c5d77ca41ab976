"""Row numbering and ranking without moving a whole table or group into a single partition."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr, row_number

from sectorflow.sources.scratch import materialize
from sectorflow.sources.tables import create_parameter_table

SortOrder = Sequence[Column | str]


def add_global_row_number(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Add ``place``, a 1-based row number over the whole table in the given order.

    Each range partition numbers its own rows. Only one summary row per partition is collected,
    to compute the partition offsets, which are then broadcast.
    """
    sorted_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .selectExpr(
            "*",
            "spark_partition_id() AS range_no",
            "monotonically_increasing_id() AS seq",
        )
    )
    stats = sorted(
        sorted_df.groupBy("range_no").agg(F.min("seq"), count("seq")).collect()
    )
    offsets, next_row_number = {}, 1
    for partition_id, first_seq, n_rows in stats:
        offsets[partition_id] = next_row_number - first_seq
        next_row_number += n_rows
    offsets_df = create_parameter_table(
        df.sparkSession,
        {
            "range_no": pa.array(offsets, pa.int32()),
            "shift": pa.array(offsets.values(), pa.int64()),
        },
    )
    with_offsets = sorted_df.join(broadcast(offsets_df), "range_no")
    return with_offsets.selectExpr(*df.columns, "seq + shift AS place")


def add_group_row_number(
    df: DataFrame, by: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Add ``place``, a 1-based row number within each group. Large groups span many partitions."""
    numbered = add_global_row_number(df, [*by, *order_by])
    group_starts = numbered.groupBy(*by).agg(expr("min(place) AS first_place"))
    return numbered.join(group_starts, list(by)).selectExpr(
        *df.columns, "place - first_place + 1 AS place"
    )


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order_by: SortOrder, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their row number as ``place``.

    Spark applies the group limit within each partition before the shuffle.
    """
    ranked = df.withColumn(
        "place", row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    )
    return ranked.where(f"place <= {limit:d}").withColumn(
        "place", expr("cast(place AS bigint)")
    )


def collect_sample_values(
    df: DataFrame, by: Sequence[str], column: str, limit: int
) -> DataFrame:
    """Return ``*by, samples``: a sorted array of each group's smallest distinct non-null values."""
    distinct_values = df.where(f"{column} IS NOT NULL").select(*by, column).distinct()
    top_values = top_n_per_group(distinct_values, by, [column], limit)
    return top_values.groupBy(*by).agg(
        expr(f"sort_array(collect_list({column})) AS samples")
    )
