"""Compare tariff scenarios with the bound (ceiling) rates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from sectorflow.functions.numbers import sum_columns
from sectorflow.operators.fan_out import repartition_for_fan_out
from sectorflow.operators.join_sides import broadcast_if_small, with_shuffle_hint
from sectorflow.operators.tariffs import flag_exempt, filter_imports, get_min_rates
from sectorflow.plans.panel import SectorModel
from sectorflow.plans.weights import compute_partner_weights, compute_world_weights
from sectorflow.schemas import WORLD
from sectorflow.sources.scratch import materialize

# Excess over the bound rate, in percentage points, that is tolerated as floating-point error.
BREACH_TOLERANCE = 1e-9


def _select_import_rates(scenarios: DataFrame) -> DataFrame:
    rates = get_min_rates(filter_imports(scenarios), "scenario_id")
    valid_rates = rates.where("rate IS NOT NULL AND partner_name IS NOT NULL")
    return valid_rates.select("scenario_id", "partner_name", "product_code", "rate")


def _compute_import_weights(trade: DataFrame, base_model: SectorModel) -> DataFrame:
    """Return allocated import flows with their base rate and weight in the world sector tariff."""
    base_rates = base_model.schedule.selectExpr("product_code", "value AS base_rate")
    imports = flag_exempt(filter_imports(trade), base_model.intermediates).join(
        base_rates, "product_code", "left"
    )
    return compute_world_weights(
        compute_partner_weights(imports, base_model.concordance, base_model.sector_map)
    ).selectExpr(
        "year",
        "sam",
        "partner_name",
        "product_code",
        "coalesce(base_rate, 0D) AS base_rate",
        "weight",
        "if(is_exempt, 0D, weight) AS liable_weight",
        "if(is_exempt OR weight = 0, 0L, 1L) AS n_liable",
    )


def _compute_sector_deltas(
    rates: DataFrame, flow_weights: DataFrame, product_weights: DataFrame
) -> DataFrame:
    """Compute each scenario's change in weighted rate sum and dutiable flow count per sector.

    Only affected sectors are returned. A scenario's general rates override the base rates, and its
    partner-specific rates override both.
    """
    general_rates = rates.where(f"partner_name = '{WORLD}'").drop("partner_name")
    product_changes = (
        repartition_for_fan_out(general_rates, "scenario_id", "product_code")
        .join(broadcast_if_small(product_weights), "product_code")
        .withColumnRenamed("base_rate", "old_rate")
    )
    general_rate_lookup = general_rates.withColumnRenamed("rate", "general_rate")
    partner_changes = (
        rates.where(f"partner_name != '{WORLD}'")
        .join(
            with_shuffle_hint(general_rate_lookup),
            ["scenario_id", "product_code"],
            "left",
        )
        .join(with_shuffle_hint(flow_weights), ["product_code", "partner_name"])
        .withColumn("old_rate", coalesce("general_rate", "base_rate"))
    )
    return (
        product_changes.unionByName(partner_changes.select(product_changes.columns))
        .groupBy("scenario_id", "year", "sam")
        .agg(
            expr("sum((rate - old_rate) * liable_weight) AS more_points"),
            expr(
                "sum((int(rate != 0) - int(old_rate != 0)) * n_liable) AS more_paying"
            ),
        )
    )


def compute_tariff_shocks(
    scenarios: DataFrame, trade: DataFrame, base_model: SectorModel
) -> DataFrame:
    """Compare each scenario's world import tariff with the base tariff in the affected sectors.

    ``base_model.schedule`` must have one general rate per product, like the bound schedule.
    Scenario tariffs are computed as deltas from the base, which avoids joining each scenario to
    unaffected trade. ``shock`` is the ratio of the two price wedges, ``(100 + new) / (100 + base)``.
    """
    flow_weights = materialize(_compute_import_weights(trade, base_model))
    product_weights = materialize(
        flow_weights.groupBy("year", "sam", "product_code", "base_rate").agg(
            *sum_columns("weight", "liable_weight", "n_liable")
        )
    )
    sector_totals = product_weights.groupBy("year", "sam").agg(
        expr("sum(weight) AS weight"),
        expr("sum(base_rate * liable_weight) AS points"),
        expr("sum(if(base_rate = 0, 0, n_liable)) AS n_paying"),
    )
    deltas = _compute_sector_deltas(
        materialize(_select_import_rates(scenarios)), flow_weights, product_weights
    )
    # Use the dutiable flow count so a duty-free sector is exactly 0, with no floating-point error.
    tariffs = deltas.join(sector_totals, ["year", "sam"]).selectExpr(
        "scenario_id",
        "year",
        "sam",
        "if(n_paying = 0, 0D, points / weight) AS base_tariff",
        "if(n_paying + more_paying = 0, 0D, (points + more_points) / weight) AS scenario_tariff",
    )
    return tariffs.selectExpr(
        "*", "try_divide(100 + scenario_tariff, 100 + base_tariff) AS shock"
    )


def find_ceiling_breaches(
    scenarios: DataFrame, trade: DataFrame, bound_schedule: DataFrame
) -> DataFrame:
    """Return scenario import rates above the product's bound rate, with the import value affected."""
    bound_rates = bound_schedule.selectExpr("product_code", "value AS bound_rate")
    rates_with_bounds = _select_import_rates(scenarios).join(
        bound_rates, "product_code"
    )
    partner_and_world = expr(f"explode(array_distinct(array(partner_name, '{WORLD}')))")
    exposure = (
        filter_imports(trade)
        .groupBy("partner_name", "product_code")
        .agg(expr("sum(value) AS value"))
        .withColumn("partner_name", partner_and_world)
        .groupBy("partner_name", "product_code")
        .agg(expr("sum(value) AS import_value"))
    )
    return (
        rates_with_bounds.where(f"rate - bound_rate > {BREACH_TOLERANCE}")
        .join(with_shuffle_hint(exposure), ["product_code", "partner_name"], "left")
        .select(
            "scenario_id",
            "partner_name",
            "product_code",
            "rate",
            "bound_rate",
            "import_value",
        )
        .fillna({"import_value": 0.0})
    )
