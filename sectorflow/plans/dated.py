"""Derive yearly tariff schedules from a history of overlapping, effective-dated rates.

A history is a schedule with ``valid_from`` and ``valid_to``: the first and last year in which a
rate applies. ``valid_to`` is null for open-ended rates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, isnull, lit, when

from sectorflow.functions.numbers import finite_or_null
from sectorflow.quality.schedules import INVALID_CODE_EXPR, INVALID_DIRECTION_EXPR
from sectorflow.schemas import SCHEDULE_KEY
from sectorflow.sources.scratch import materialize
from sectorflow.sources.tables import store


def get_trade_years(trade: DataFrame) -> list[int]:
    """Return the distinct trade years, ascending. Four-digit years keep the collect bounded."""
    return sorted(year for (year,) in trade.select("year").distinct().collect())


def _rejection_reason() -> Column:
    """Return the first validation failure of a dated rate, or null if the rate is valid."""
    return (
        when(expr(INVALID_DIRECTION_EXPR), "bad_direction")
        .when(isnull("partner_name"), "no_partner")
        .when(expr(INVALID_CODE_EXPR), "bad_code")
        .when(finite_or_null("value").isNull(), "bad_rate")
        .when(isnull("valid_from"), "no_start")
        .when(expr("valid_to < valid_from"), "ends_before_start")
    )


def get_effective_rates(history: DataFrame, years: Sequence[int]) -> DataFrame:
    """Return one rate per year and key, as ``year``, the schedule columns and ``valid_from``.

    Among the valid rates covering a year, select the latest ``valid_from``, breaking ties by the
    lowest rate. An older open-ended rate therefore applies again when a temporary one expires.
    """
    effective_years = F.filter(
        lit(list(years)).cast("array<bigint>"),
        lambda year: year.between(col("valid_from"), coalesce("valid_to", year)),
    )
    return (
        history.where(_rejection_reason().isNull())
        .select("*", explode(effective_years).alias("year"))
        .groupBy("year", *SCHEDULE_KEY)
        .agg(
            expr("max_by(value, (valid_from, -value)) AS value"),
            expr("max(valid_from) AS valid_from"),
        )
    )


def write_yearly_schedules(
    history: DataFrame, years: Sequence[int], output_dir: str
) -> DataFrame:
    """Write a ready-to-use schedule per year to ``schedules/year=<year>``.

    Existing schedules are overwritten. Invalid rows go to ``quarantine`` with a rejection reason.
    Returns the result of ``get_effective_rates``.
    """
    rejected = history.withColumn("reason", _rejection_reason()).where(
        "reason IS NOT NULL"
    )
    store(rejected, f"{output_dir}/quarantine")
    rates = materialize(get_effective_rates(history, years))
    store(rates.drop("valid_from"), f"{output_dir}/schedules", ["year"])
    return rates
