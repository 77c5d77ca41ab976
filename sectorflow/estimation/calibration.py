"""Calibrate the Swiss formula (a harmonising tariff cut) to a target reduction per sector."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from sectorflow.errors import RefusedInput
from sectorflow.operators.allocation import sum_allocated
from sectorflow.operators.tariffs import filter_imports

# Each bisection halves the bracket in log space; this many steps reach double precision.
N_BISECTIONS = 60


def calibrate_cut(
    rated_trade: DataFrame, links: DataFrame, cut: float = 0.3
) -> DataFrame:
    """Per year and sector, solve for ``a`` such that ``a*t/(a+t)`` lowers the mean rate by ``cut``.

    Imports are pre-aggregated by rate, reducing each sector to a small array whose length is
    bounded by the schedule, so the bisection does not rescan the trade data. For a uniform rate
    ``t`` the solution is ``t * (1 - cut) / cut``, so the minimum and maximum rates give a bracket.
    """
    if not 0 < cut < 1:
        raise RefusedInput(f"A cut of {cut} is not between 0 and 1.")
    imports = (
        filter_imports(rated_trade)
        .where("value > 0")
        .withColumn("rate", expr("greatest(tariff, 0D)"))
    )
    sector_stats = (
        sum_allocated(imports, links, ["year", "rate"], value=F.sum("value"))
        .groupBy("year", "sam")
        .agg(
            expr("sum(value) AS value"),
            expr("sum(value * rate) AS points"),
            expr("min(nullif(rate, 0D)) AS lowest"),
            expr("max(rate) AS highest"),
            expr("collect_list((rate, value)) AS bands"),
        )
        .where("points > 0")
    )
    midpoint = "sqrt(bracket[0]) * sqrt(bracket[1])"
    weighted_sum_after_cut = f"""aggregate(bands, 0D,
        (total, band) -> total + band.value * band.rate / (1 + band.rate / ({midpoint})))"""
    coefficient = f"""aggregate(
        sequence(1, {N_BISECTIONS}),
        transform(array(lowest, highest), rate -> rate * {(1 - cut) / cut}),
        (bracket, step) -> if({weighted_sum_after_cut} < points * {1 - cut},
                              array({midpoint}, bracket[1]), array(bracket[0], {midpoint})),
        bracket -> {midpoint})"""
    return sector_stats.withColumn("coefficient", expr(coefficient)).selectExpr(
        "year",
        "sam",
        "points / value AS base_tariff",
        "coefficient",
        "coefficient * highest / (coefficient + highest) AS max_rate_after",
    )
