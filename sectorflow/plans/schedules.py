"""Build and reshape tariff schedules."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    expr,
    isnull,
    lit,
    map_from_arrays,
    row_number,
    when,
)

from sectorflow.functions.numbers import finite_or_null
from sectorflow.operators.fan_out import replicate_rows
from sectorflow.operators.tariffs import filter_imports
from sectorflow.quality.schedules import (
    INVALID_CODE_EXPR,
    INVALID_DIRECTION_EXPR,
    is_unlisted_partner,
)
from sectorflow.schemas import SCHEDULE_COLUMNS, SCHEDULE_KEY, WORLD
from sectorflow.sources.scratch import materialize

# With a uniform rate of 100 percent, 100 minus a sector's tariff is its exempt share of trade.
UNIFORM_RATE = 100.0


def build_uniform_schedule(trade: DataFrame, rate: float = UNIFORM_RATE) -> DataFrame:
    """Assign one general rate to every direction and product in ``trade``, including exports."""
    keys = trade.select("indicator", "product_code").distinct()
    schedule = keys.withColumns({"partner_name": lit(WORLD), "value": lit(float(rate))})
    return schedule.select(*SCHEDULE_COLUMNS)


def build_flat_schedule(trade: DataFrame, rates: Mapping[str, float]) -> DataFrame:
    """Assign each partner's flat rate in ``rates`` to every product imported from that partner."""
    rate_by_partner = map_from_arrays(
        lit(list(rates)), lit([float(r) for r in rates.values()])
    )
    imports = filter_imports(trade).where(col("partner_name").isin(list(rates)))
    keys = imports.select(*SCHEDULE_KEY).distinct()
    return keys.withColumn("value", rate_by_partner[col("partner_name")])


def expand_general_rates(schedule: DataFrame, trade: DataFrame) -> DataFrame:
    """Replicate each general rate for every partner in ``trade``, for tools without wildcards.

    Replicated rows have ``from_world`` set to true. Other rows pass through unchanged, and no rate
    is overridden.
    """
    is_general = f"partner_name <=> '{WORLD}'"
    partners = trade.select("partner_name").distinct()
    expanded_rates = replicate_rows(
        schedule.where(is_general).drop("partner_name"), partners
    )
    partner_rates = schedule.where(f"NOT ({is_general})")
    return expanded_rates.selectExpr(
        *SCHEDULE_COLUMNS, "true AS from_world"
    ).unionByName(partner_rates.selectExpr(*SCHEDULE_COLUMNS, "false AS from_world"))


def split_valid_schedule(
    schedule: DataFrame, partners: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split a manually maintained schedule into valid and rejected rows for a run on ``partners``.

    Duplicate keys are deduplicated to their lowest finite rate. Rejected rows have a ``reason``
    and ``n_rows``, the number of identical rows dropped.
    """
    dedup_window = Window.partitionBy(*SCHEDULE_KEY).orderBy(
        finite_or_null("value").asc_nulls_last(), "value"
    )
    validation_error = (
        when(expr(INVALID_DIRECTION_EXPR), "bad_direction")
        .when(is_unlisted_partner(partners), "foreign_partner")
        .when(expr(INVALID_CODE_EXPR), "bad_code")
    )
    validated = materialize(
        schedule.groupBy(*SCHEDULE_COLUMNS)
        .agg(expr("count(*) AS n_rows"))
        .withColumn("fault", validation_error)
        .withColumn("is_used", isnull("fault") & (row_number().over(dedup_window) == 1))
    )
    rejected = validated.selectExpr(
        *SCHEDULE_COLUMNS,
        "coalesce(fault, 'repeated_key') AS reason",
        "n_rows - if(is_used, 1, 0) AS n_rows",
    )
    return validated.where("is_used").select(*SCHEDULE_COLUMNS), rejected.where(
        "n_rows > 0"
    )
