"""Trade-weighted aggregations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, lit, try_divide

from sectorflow.functions.numbers import weighted_avg


def roll_up(
    df: DataFrame,
    group_cols: Sequence[str],
    rate_cols: Sequence[str] = ("tariff",),
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Sum ``trade_value`` and ``sum_cols`` per group, with trade-weighted means of ``rate_cols``.

    Negative values are included in the sums but never used as weights. Two consecutive roll-ups
    therefore differ from a single one, so the stages of the sector aggregation cannot be merged.
    """
    return df.groupBy(*group_cols).agg(
        *(
            expr(f"coalesce(sum({name}), 0D) AS {name}")
            for name in ("trade_value", *sum_cols)
        ),
        *(weighted_avg(name, "trade_value").alias(name) for name in rate_cols),
    )


def rescale_weights(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Rescale ``weight`` so that each group's total equals the weight of its ``roll_up`` row.

    A plain weighted mean over the result then equals the multi-stage roll-up for *any* rates,
    so the weights are computed once and reused across schedules.
    """
    # Put the most granular column first: Spark sorts fastest on a selective leading column.
    window = Window.partitionBy(*reversed(group_cols))
    net_value = greatest(F.sum("trade_value").over(window), lit(0.0))
    scale = try_divide(net_value, F.sum("weight").over(window))
    return df.withColumn("weight", coalesce(col("weight") * scale, lit(0.0)))
