"""Exact medians of groups too large for one task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr

from sectorflow.functions.numbers import log_bucket
from sectorflow.operators.join_sides import broadcast_if_small
from sectorflow.operators.ranking import add_group_row_number
from sectorflow.sources.scratch import materialize


def exact_medians(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Return ``key_col, n_rows, median`` for a non-negative column. Scans ``df`` twice.

    A histogram locates the narrow buckets containing each group's middle rows, and only those are
    sorted. The sort is range-partitioned, so it stays balanced even if one bucket holds a whole group.
    """
    # Use the row hash as a tiebreaker so that equal values can be split across range partitions.
    bucketed = df.select(
        key_col,
        value_col,
        log_bucket(value_col).alias("bucket"),
        expr("xxhash64(*) tie"),
    )
    group_window = Window.partitionBy(key_col)
    median_buckets = materialize(
        bucketed.groupBy(key_col, "bucket")
        .agg(expr("count(*) AS n_here"))
        .withColumn("n_rows", F.sum("n_here").over(group_window))
        .withColumn("n_through", F.sum("n_here").over(group_window.orderBy("bucket")))
        .where("n_through >= (n_rows + 1) DIV 2 AND n_through - n_here <= n_rows DIV 2")
        .withColumn("n_below", expr("min(n_through - n_here)").over(group_window))
        .select(key_col, "bucket", "n_rows", "n_below")
    )
    candidates = bucketed.join(broadcast_if_small(median_buckets), [key_col, "bucket"])
    return (
        add_group_row_number(candidates, [key_col], [value_col, "tie"])
        .where("n_below + place IN ((n_rows + 1) DIV 2, n_rows DIV 2 + 1)")
        .groupBy(key_col, "n_rows")
        .agg(avg(value_col).alias("median"))
    )
