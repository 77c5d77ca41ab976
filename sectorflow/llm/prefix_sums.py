"""Distributed prefix sums over a globally ordered table, using only DataFrame operations."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, spark_partition_id

from sectorflow.sources.scratch import materialize


def with_prefix_sums(
    df: DataFrame, order_by: Sequence[Column | str], sums: Mapping[str, Column | str]
) -> DataFrame:
    """Add a column for each entry in ``sums`` with the sum of its value over all preceding rows.

    The table is range-partitioned by ``order_by`` and the partitions are summed in parallel. Only
    one row of totals per partition is shuffled to a single task and broadcast.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("range_no", spark_partition_id())
    )

    def sum_preceding(value: Column | str, window: WindowSpec) -> Column:
        preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
        return coalesce(F.sum(value).over(preceding_rows), lit(0))

    totals = partitioned.groupBy("range_no").agg(
        *(F.sum(sums[name]).alias(name) for name in sums)
    )
    global_window = Window.orderBy("range_no")
    offsets = totals.select(
        "range_no", *(sum_preceding(name, global_window).alias(name) for name in sums)
    )
    partition_window = Window.partitionBy("range_no").orderBy(*order_by)
    return partitioned.join(broadcast(offsets), "range_no").select(
        *df.columns,
        *(
            (col(name) + sum_preceding(value, partition_window)).alias(name)
            for name, value in sums.items()
        ),
    )
