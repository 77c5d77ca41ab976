"""Filter trade flows and join them to their tariff rates."""

from collections.abc import Iterable, Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from sectorflow.errors import RefusedInput
from sectorflow.functions.numbers import finite_or_null
from sectorflow.schemas import IMPORTS, SCHEDULE_KEY, TRADE_KEY, WORLD

OverlapPolicy = Literal["override", "duplicate"]


def filter_trade(
    trade: DataFrame,
    years: Iterable[int] | None = None,
    partners: Iterable[str] | None = None,
) -> DataFrame:
    """Filter by year and partner. ``None`` disables a filter; an empty list matches no rows."""
    for column, allowed_values in (("year", years), ("partner_name", partners)):
        if allowed_values is not None:
            trade = trade.where(col(column).isin(list(allowed_values)))
    return trade


def sum_flows(trade: DataFrame) -> DataFrame:
    """Sum values with duplicate keys into one row per direction, year, partner and product."""
    return trade.groupBy(*TRADE_KEY).agg(expr("sum(value) AS value"))


def filter_imports(df: DataFrame) -> DataFrame:
    """Return the rows whose direction is exactly ``Imports``."""
    return df.where(f"indicator = '{IMPORTS}'")


def get_min_rates(schedule: DataFrame, *by: str) -> DataFrame:
    """Return the minimum finite ``rate`` (or null) and the count ``n_rows`` per schedule key."""
    return schedule.groupBy(*by, *SCHEDULE_KEY).agg(
        F.min(finite_or_null("value")).alias("rate"), expr("count(*) AS n_rows")
    )


def attach_rates(
    trade: DataFrame, schedule: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``partner_rate``, ``world_rate`` and ``n_matches``, the count of matching schedule rows.

    World rates are joined by product rather than replicated per partner, and both lookups have
    unique join keys, so trade rows are never duplicated. ``by`` lists extra join keys that
    distinguish unioned schedules.
    """
    rates = get_min_rates(schedule, *by)
    partner_rates = rates.withColumnsRenamed(
        {"rate": "partner_rate", "n_rows": "n_own"}
    )
    world_rates = rates.where(f"partner_name = '{WORLD}'").selectExpr(
        *by, "indicator", "product_code", "rate AS world_rate", "n_rows AS n_general"
    )
    n_matches = (
        f"coalesce(n_own, 0) + if(partner_name = '{WORLD}', 0, coalesce(n_general, 0))"
    )
    return (
        trade.join(partner_rates, [*by, *SCHEDULE_KEY], "left")
        .join(world_rates, [*by, "indicator", "product_code"], "left")
        .withColumn("n_matches", expr(n_matches))
        .drop("n_own", "n_general")
    )


def flag_exempt(trade: DataFrame, intermediates: DataFrame | None) -> DataFrame:
    """Add ``is_exempt``: true for imports of the products listed in ``intermediates.hs6``."""
    if intermediates is None:
        return trade.withColumn("is_exempt", lit(False))
    is_intermediate = col("product_code").isin(intermediates.select("hs6"))
    return trade.withColumn(
        "is_exempt", expr(f"indicator <=> '{IMPORTS}'") & is_intermediate
    )


def apply_tariffs(
    trade: DataFrame,
    schedule: DataFrame,
    intermediates: DataFrame | None = None,
    on_overlap: OverlapPolicy = "override",
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``trade_value``, ``scheduled_rate``, ``rate_source``, ``is_exempt`` and ``tariff``.

    A partner-specific rate overrides the world rate. Exempt flows and flows without a rate get
    tariff 0 but keep their value, so they lower the weighted averages.

    ``on_overlap="duplicate"`` reproduces the totals of a plain join on an expanded schedule: a
    flow counts once per matching schedule row, and the world rate takes precedence.
    """
    if on_overlap == "override":
        primary = "partner"
        fallback = "world"
        multiplier = "1"
    elif on_overlap == "duplicate":
        primary = "world"
        fallback = "partner"
        multiplier = "greatest(n_matches, 1)"
    else:
        raise RefusedInput(
            f"on_overlap must be 'override' or 'duplicate', not {on_overlap!r}."
        )
    return flag_exempt(attach_rates(trade, schedule, by), intermediates).selectExpr(
        "*",
        f"value * {multiplier} AS trade_value",
        f"coalesce({primary}_rate, {fallback}_rate) AS scheduled_rate",
        f"""CASE WHEN {primary}_rate IS NOT NULL THEN '{primary}'
                 WHEN {fallback}_rate IS NOT NULL THEN '{fallback}'
                 ELSE 'none' END AS rate_source""",
        f"if(is_exempt, 0D, coalesce({primary}_rate, {fallback}_rate, 0D)) AS tariff",
    )
