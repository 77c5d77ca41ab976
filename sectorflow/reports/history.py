"""Changes in sector results year over year and across data revisions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    desc,
    explode,
    expr,
    lag,
    lead,
    lit,
    when,
)

from sectorflow.functions.dates import utc_date
from sectorflow.functions.numbers import snap_to_zero, sum_where, sum_columns
from sectorflow.incremental.revisions import IS_VALID_REVISION
from sectorflow.ingest.customs import kept_lines
from sectorflow.operators.allocation import allocate
from sectorflow.operators.join_sides import broadcast_if_small
from sectorflow.operators.ranking import top_n_per_group
from sectorflow.operators.tariffs import apply_tariffs
from sectorflow.plans.panel import SectorModel, merge_partners, aggregate_by_sector
from sectorflow.schemas import SCHEDULE_COLUMNS, TRADE_KEY
from sectorflow.sources.scratch import materialize

# Effects below this, in percentage points, are treated as floating-point error.
EFFECT_EPSILON = 1e-6


def decompose_tariff_changes(
    trade: DataFrame, schedules: DataFrame, links: DataFrame, intermediates: DataFrame
) -> DataFrame:
    """Decompose each sector's year-over-year tariff change into three effects.

    Starting from the earlier year, the product mix changes first (``product_effect``), then the
    partner mix within each product (``partner_effect``), and finally the rates (``rate_effect``).
    Only positive flows are included. ``schedules`` holds each year's rates, keyed by ``year``.
    """
    # Apply both the current and the previous year's schedule to each flow.
    flows = trade.where("value > 0").selectExpr(
        *SCHEDULE_COLUMNS,
        "year AS trade_year",
        "explode(array(year, year - 1)) AS year",
    )
    products = (
        apply_tariffs(flows, schedules, intermediates, by=["year"])
        .groupBy("indicator", "trade_year", "product_code")
        .agg(
            sum_where("value", "year = trade_year").alias("value"),
            sum_where("value * tariff", "year = trade_year").alias("points"),
            sum_where("value * tariff", "year < trade_year").alias("at_old_rates"),
        )
    )
    metric_cols = [
        "value_before",
        "points_before",
        "value_after",
        "points_after",
        "at_old_rates",
    ]
    stack_expr = f"""stack(2, trade_year, 0D, 0D, value, points, at_old_rates,
                              trade_year + 1, value, points, 0D, 0D, 0D)"""
    at_old_means_expr = (
        "coalesce(value_after * try_divide(points_before, value_before), at_old_rates)"
    )
    year_pairs = (
        products.select(
            "indicator", "product_code", expr(stack_expr).alias("year", *metric_cols)
        )
        .groupBy("indicator", "year", "product_code")
        .agg(*sum_columns(*metric_cols))
        .withColumn("at_old_means", expr(at_old_means_expr))
    )
    sectors = (
        allocate(year_pairs, links, *metric_cols, "at_old_means")
        .groupBy("indicator", "year", "sam")
        .agg(*sum_columns(*metric_cols, "at_old_means"))
        .where("value_before > 0 AND value_after > 0")
    )
    tariff_before = expr("points_before / value_before")
    tariff_new_products = expr("at_old_means / value_after")
    tariff_new_partners = expr("at_old_rates / value_after")
    tariff_after = expr("points_after / value_after")
    return sectors.select(
        *(
            "indicator",
            "year",
            "sam",
            tariff_before.alias("tariff_before"),
            tariff_after.alias("tariff_after"),
        ),
        snap_to_zero(tariff_new_products - tariff_before, EFFECT_EPSILON).alias(
            "product_effect"
        ),
        snap_to_zero(tariff_new_partners - tariff_new_products, EFFECT_EPSILON).alias(
            "partner_effect"
        ),
        snap_to_zero(tariff_after - tariff_new_partners, EFFECT_EPSILON).alias(
            "rate_effect"
        ),
    )


def _build_versioned_flows(lines: DataFrame, revisions: DataFrame) -> DataFrame:
    """Sum line versions per flow and validity interval, ``[since, until)`` in vintage years."""
    latest_first = [desc("revised_at"), desc("revision_id")]
    latest_per_year = top_n_per_group(
        revisions.where(IS_VALID_REVISION), ["line_id", "since"], latest_first, 1
    )
    next_revision_year = lead("since").over(
        Window.partitionBy("line_id").orderBy("since")
    )
    effective_revisions = materialize(
        latest_per_year.withColumn("until", next_revision_year)
    )
    first_revisions = materialize(
        effective_revisions.groupBy("line_id").agg(expr("min(since) AS until"))
    )
    version_cols = ["line_id", *TRADE_KEY, "value", "since"]
    original_lines = kept_lines(lines).select(version_cols).distinct()
    revised_lines = kept_lines(
        effective_revisions.where("change_type = 'upsert'")
    ).select(*version_cols, "until")
    return (
        original_lines.join(broadcast_if_small(first_revisions), "line_id", "left")
        .unionByName(revised_lines)
        .groupBy(*TRADE_KEY, "since", "until")
        .agg(*sum_columns("value"))
    )


def compute_sector_vintages(
    lines: DataFrame, revisions: DataFrame, model: SectorModel
) -> DataFrame:
    """Compute world sector rows for each ``vintage``, with the previous vintage's values.

    A vintage is a snapshot as of the end of a UTC year in which any line was received or revised.
    Lines are aggregated once by validity interval before being exploded by vintage, so the row
    count scales with the number of flows rather than lines.
    """
    lines = lines.withColumn("since", F.year(utc_date("received_at")))
    revisions = revisions.withColumn("since", F.year(utc_date("revised_at")))
    years = lines.select("since").union(revisions.select("since")).distinct().collect()
    vintages = lit(sorted(year for (year,) in years)).cast("array<bigint>")
    trade = (
        _build_versioned_flows(lines, revisions)
        .select("*", explode(vintages).alias("vintage"))
        .where("vintage >= since AND (until IS NULL OR vintage < until)")
        .groupBy("vintage", *TRADE_KEY)
        .agg(*sum_columns("value"))
    )
    rated_trade = apply_tariffs(trade, model.schedule, model.intermediates)
    panel = aggregate_by_sector(
        rated_trade, model.concordance, model.sector_map, apart=["vintage"]
    )
    world_panel = merge_partners(panel, by=["vintage"]).drop("partner_name")

    vintage_window = Window.partitionBy("indicator", "year", "sam").orderBy("vintage")
    vintage_index = array_position(vintages, col("vintage"))
    is_consecutive = lag(vintage_index).over(vintage_window) == vintage_index - 1
    return world_panel.select(
        "*",
        when(is_consecutive, lag("trade_value").over(vintage_window)).alias(
            "previous_value"
        ),
        when(is_consecutive, lag("tariff").over(vintage_window)).alias(
            "previous_tariff"
        ),
    )
