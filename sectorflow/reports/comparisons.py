"""Comparisons of sector results across partners, schedules and model options."""

from collections.abc import Mapping
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, coalesce, col, lit

from sectorflow.functions.numbers import (
    approx_equal,
    snap_to_zero,
    sum_where,
    weighted_avg,
)
from sectorflow.operators.ranking import add_global_row_number
from sectorflow.operators.rollup import roll_up
from sectorflow.operators.tariffs import (
    apply_tariffs,
    filter_trade,
    flag_exempt,
    filter_imports,
)
from sectorflow.plans.panel import SectorModel, merge_partners, aggregate_by_sector
from sectorflow.plans.schedules import UNIFORM_RATE
from sectorflow.schemas import INTERMEDIATE, PARTNER_GROUP, SECTOR_COLUMNS, WORLD
from sectorflow.sources.scratch import materialize

# Relative tolerance for treating two computations of the same metric as equal.
MATCH_TOLERANCE = 1e-6
# Intermediate shares below this, in percentage points, are treated as floating-point error.
SHARE_EPSILON = 1e-9
# Tolerance, in percentage points, for treating a sector's tariff as the full uniform rate.
FULL_RATE_TOLERANCE = 1.5e-6

UNIFORM_TARIFF_EXPR = f"if(is_exempt, 0D, {UNIFORM_RATE}D)"


def _aggregate_world_rates(
    trade: DataFrame, model: SectorModel, **rate_exprs: str
) -> DataFrame:
    """Aggregate to world sector rows with one tariff column per entry in ``rate_exprs``.

    Each SQL expression is evaluated on the output of ``apply_tariffs``.
    """
    rated_trade = apply_tariffs(trade, model.schedule, model.intermediates).withColumns(
        {name: F.expr(expr) for name, expr in rate_exprs.items()}
    )
    panel = aggregate_by_sector(
        rated_trade, model.concordance, model.sector_map, rates=list(rate_exprs)
    )
    return merge_partners(panel, rates=list(rate_exprs))


def reconcile(trade: DataFrame, model: SectorModel, partners: list[str]) -> DataFrame:
    """Check that per-partner import results, once rolled up, match a single joint run."""
    imports = filter_trade(filter_imports(trade), partners=partners)
    joint = merge_partners(model.panel(imports), PARTNER_GROUP)

    def build_partner_panel(partner: str) -> DataFrame:
        partner_schedule = model.schedule.where(
            col("partner_name").isin(partner, WORLD)
        )
        return replace(model, schedule=partner_schedule).panel(
            filter_trade(imports, partners=[partner])
        )

    manual = roll_up(
        reduce(DataFrame.unionByName, map(build_partner_panel, partners)), ["sam"]
    )
    values_match = approx_equal(
        "trade_value_joint", "trade_value_manual", MATCH_TOLERANCE
    )
    tariffs_match = approx_equal("tariff_joint", "tariff_manual", MATCH_TOLERANCE)
    # Use a full outer join so that a sector missing from either side is reported as a mismatch.
    comparison = materialize(
        joint.selectExpr(
            "sam", "trade_value AS trade_value_joint", "tariff AS tariff_joint"
        )
        .join(manual.toDF("sam", "trade_value_manual", "tariff_manual"), "sam", "full")
        .withColumn("is_match", coalesce(values_match & tariffs_match, lit(False)))
    )
    return comparison.withColumn(
        "all_match", comparison.agg(bool_and("is_match")).scalar()
    )


def pivot_by_partner(panel: DataFrame, partners: Mapping[str, str]) -> DataFrame:
    """Pivot one year's imports to ``tv_<suffix>`` and ``t_<suffix>`` columns, sorted by sector.

    ``partners`` maps column suffixes to partner names. ``t_agg`` is the trade-weighted average
    tariff across those partners.
    """
    pivot_cols = [
        sum_where(metric, col("partner_name") == name).alias(f"{prefix}_{suffix}")
        for suffix, name in partners.items()
        for prefix, metric in (("tv", "trade_value"), ("t", "tariff"))
    ]
    avg_tariff = weighted_avg("tariff", "trade_value").alias("t_agg")
    imports = filter_trade(filter_imports(panel), partners=partners.values())
    return imports.groupBy("sam").agg(*pivot_cols, avg_tariff).orderBy("sam")


def compare_uniform_to_bound(trade: DataFrame, model: SectorModel) -> DataFrame:
    """Compare one year's uniform and model import tariffs, ranked by intermediate share."""
    tariffs = _aggregate_world_rates(
        filter_imports(trade),
        model,
        tariff_uniform=UNIFORM_TARIFF_EXPR,
        tariff_bound="tariff",
    )
    share = snap_to_zero(UNIFORM_RATE - col("tariff_uniform"), SHARE_EPSILON)
    sectors = tariffs.select(
        "sam", "tariff_uniform", "tariff_bound", share.alias("intermediate_share")
    )
    return add_global_row_number(
        sectors, [F.round("intermediate_share", 6).desc(), "sam"]
    )


def compute_exemption_effect(trade: DataFrame, model: SectorModel) -> DataFrame:
    """Compute world sector tariffs with and without the exemption for intermediate goods."""
    return _aggregate_world_rates(
        trade, model, tariff_with="tariff", tariff_without="scheduled_rate"
    )


def compute_dual_use_effect(
    trade: DataFrame, model: SectorModel, use_classes: DataFrame
) -> DataFrame:
    """Compare import tariffs when exempting all intermediates versus only single-use ones."""
    other_use_codes = use_classes.where(f"category != '{INTERMEDIATE}'").select("hs6")
    imports = filter_imports(trade).withColumn(
        "has_other_use", col("product_code").isin(other_use_codes)
    )
    return _aggregate_world_rates(
        imports,
        model,
        tariff_any_use="tariff",
        tariff_sole_use="if(has_other_use, scheduled_rate, tariff)",
    )


def extreme_sectors(
    trade: DataFrame,
    concordance: DataFrame,
    sector_maps: DataFrame,
    intermediates: DataFrame,
) -> DataFrame:
    """Count import sectors with only intermediate goods, or with none, per sector map and year."""
    rated_trade = flag_exempt(filter_imports(trade), intermediates).selectExpr(
        "*", "value AS trade_value", f"{UNIFORM_TARIFF_EXPR} AS tariff"
    )
    panel = aggregate_by_sector(rated_trade, concordance, sector_maps, by=["map_file"])
    is_full_rate = f"abs(tariff - {UNIFORM_RATE}) <= {FULL_RATE_TOLERANCE}"
    return (
        merge_partners(panel, by=["map_file"])
        .groupBy("map_file", "year")
        .agg(
            F.expr("count(*) AS n_sectors"),
            F.expr("count_if(tariff = 0) AS n_all_intermediate"),
            F.expr(f"count_if({is_full_rate}) AS n_no_intermediate"),
        )
    )


def measure_double_counting(trade: DataFrame, model: SectorModel) -> DataFrame:
    """Return the panel with trade counted once per matching schedule row, plus ``true_value``."""
    rated_trade = apply_tariffs(
        trade, model.schedule, model.intermediates, on_overlap="duplicate"
    )
    panel = aggregate_by_sector(
        rated_trade, model.concordance, model.sector_map, totals=["value"]
    )
    return panel.selectExpr(*SECTOR_COLUMNS, "value AS true_value")
