"""Rebalance a partner-by-sector import matrix to the next year's totals with the RAS method."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, exp, expr, try_divide

from sectorflow.operators.allocation import sum_allocated
from sectorflow.operators.fan_out import repartition_for_fan_out
from sectorflow.operators.tariffs import filter_imports
from sectorflow.sources.scratch import held, materialize

MARGINS = {"partner_name": "partner_target", "sam": "sector_target"}
PARTNER_KEY = ["target_year", "partner_name"]
SECTOR_KEY = ["target_year", "sam"]


def build_seed_matrix(trade: DataFrame, links: DataFrame) -> DataFrame:
    """Return each year's positive import cells whose partner and sector have next-year targets."""
    values = sum_allocated(
        filter_imports(trade), links, ["year", "partner_name"], value=F.sum("value")
    )
    positive = materialize(
        values.where("value > 0").withColumnRenamed("year", "target_year")
    )
    cells = positive.selectExpr(
        "target_year + 1 AS target_year", *MARGINS, "value AS base_value"
    )
    for margin_col, target_col in MARGINS.items():
        targets = positive.groupBy("target_year", margin_col).agg(
            F.sum("value").alias(target_col)
        )
        cells = cells.join(targets, ["target_year", margin_col])
    return cells


def _scale_to_partner_targets(cells: DataFrame, factors: DataFrame) -> DataFrame:
    """Add ``fitted``: each cell times its sector factor, rescaled to match its partner target.

    Factors are stored in log space because they diverge when the targets are infeasible.
    """
    window = Window.partitionBy(PARTNER_KEY)
    scaled = col("base_value") * exp(
        col("log_factor") - F.max("log_factor").over(window)
    )
    share = try_divide("fitted", F.sum("fitted").over(window))
    return (
        cells.join(broadcast(factors), SECTOR_KEY)
        .withColumn("fitted", scaled)
        .withColumn("fitted", share * col("partner_target"))
    )


def fit_margins(cells: DataFrame, n_iterations: int = 30) -> DataFrame:
    """Add ``balanced_value`` by iteratively scaling cells to partner and then sector targets.

    Cells are partitioned by partner once and never reshuffled. Each iteration aggregates them by
    sector and broadcasts only the factors: one per year and sector, regardless of partner count.
    """
    spark = cells.sparkSession
    with held(
        repartition_for_fan_out(materialize(cells), *PARTNER_KEY).sortWithinPartitions(
            PARTNER_KEY
        )
    ) as cached:
        factors = cached.selectExpr(
            *SECTOR_KEY, "0D AS log_factor", "1D AS correction"
        ).distinct()
        for _ in range(n_iterations):
            corrected = factors.selectExpr(
                *SECTOR_KEY, "log_factor + ln(correction) AS log_factor"
            )
            by_sector = _scale_to_partner_targets(cached, corrected).groupBy(
                *SECTOR_KEY, "log_factor"
            )
            correction = expr(
                "try_divide(max(sector_target), sum(fitted)) AS correction"
            )
            factors = spark.createDataFrame(by_sector.agg(correction).toArrow())
        return materialize(
            _scale_to_partner_targets(cached, factors).selectExpr(
                "target_year",
                *MARGINS,
                "base_value",
                "fitted * correction AS balanced_value"
            )
        )
