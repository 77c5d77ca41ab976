"""Estimation queries over a landing directory. Writes go to ``output`` or a new scratch path."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get, lit

from sectorflow import defaults
from sectorflow.estimation import (
    balancing,
    calibration,
    classify,
    clustering,
    elasticity,
    forecast,
    impute,
    sampling,
    sketches,
)
from sectorflow.landing import Landing
from sectorflow.sources.delimited import export
from sectorflow.sources.scratch import new_scratch_path
from sectorflow.sources.tables import store

log = logging.getLogger(__name__)


def _write_with_metrics(
    predictions: DataFrame, evaluate: Callable[[DataFrame], DataFrame], output_dir: str
) -> DataFrame:
    """Write ``predictions``, export their holdout metrics as JSON to ``quality``, and log them."""
    stored = store(predictions, f"{output_dir}/predictions")
    metrics = export(evaluate(stored), f"{output_dir}/quality", "json")
    log.info("Held-out quality of %s: %s", output_dir, metrics.first().asDict())
    return stored


def approx_distinct_flows(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Estimate distinct products and flows per month, per year and overall.

    The monthly sketches are written to ``output``.
    """
    monthly = sketches.build_monthly_sketches(Landing(spark, data_dir).kept_lines())
    return sketches.estimate_distinct_by_period(
        store(monthly, output or new_scratch_path(spark, "flow_sketches"))
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate line amount quantiles per trade direction, year and chapter."""
    return sketches.estimate_amount_quantiles(Landing(spark, data_dir).kept_lines())


def approx_heavy_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the partner-product pairs with the most customs lines (heavy hitters)."""
    return sketches.find_frequent_flows(Landing(spark, data_dir).kept_lines())


def sampled_sector_preview(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Estimate import shares by sector from a weighted sample, written to ``output`` for reuse."""
    landing = Landing(spark, data_dir)
    sample = store(
        sampling.sample_imports(landing.kept_lines()),
        output or new_scratch_path(spark, "sample"),
    )
    sectors = landing.sector_map().select("sam").distinct()
    return sampling.estimate_sector_shares(sample, landing.sector_links(), sectors)


def predict_unmapped_sectors(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Suggest a sector for each traded product missing from the concordance."""
    landing = Landing(spark, data_dir)
    suggestions = classify.suggest_sectors(
        landing.kept_lines(), landing.concordance(), landing.sector_links()
    )
    output_dir = output or new_scratch_path(spark, "sector_suggestions")
    return _write_with_metrics(suggestions, classify.sector_accuracy, output_dir)


def predict_intermediate_use(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Score how likely each unclassified traded product is to be an intermediate good."""
    landing = Landing(spark, data_dir)
    scored = classify.score_intermediates(landing.kept_lines(), landing.use_classes())
    output_dir = output or new_scratch_path(spark, "intermediate_scores")
    return _write_with_metrics(scored, classify.ranking_quality, output_dir)


def impute_missing_amounts(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Impute missing or unparseable line amounts from each line's weight and product."""
    prepared_lines = impute.prepare_imputation_lines(
        Landing(spark, data_dir).table("customs_lines")
    )
    predictions = _write_with_metrics(
        impute.predict_amounts(prepared_lines),
        lambda predicted: impute.compute_held_out_error(prepared_lines, predicted),
        output or new_scratch_path(spark, "imputed_amounts"),
    )
    return predictions.select("line_id", "role", "amount", "predicted_amount")


def cluster_partners(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Group partners into six clusters by import basket, writing the mean baskets to ``output``."""
    landing = Landing(spark, data_dir)
    (sectors,) = landing.sector_map().selectExpr("sort_array(collect_set(sam))").first()
    baskets = clustering.build_import_baskets(
        landing.kept_lines(), landing.sector_links(), sectors
    )
    assignments = clustering.cluster_baskets(baskets)
    sam = get(lit(sectors).cast("array<string>"), "position").alias("sam")
    means = clustering.mean_baskets(assignments).select("cluster", sam, "share")
    store(means, output or new_scratch_path(spark, "mean_baskets"))
    return assignments.drop("basket")


def forecast_sector_imports(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = defaults.FORECAST_YEAR,
    output: str | None = None,
) -> DataFrame:
    """Forecast a year's monthly imports per sector from the preceding years."""
    landing = Landing(spark, data_dir)
    monthly = forecast.aggregate_monthly_imports(
        landing.kept_lines(), landing.sector_links()
    )
    output_dir = output or new_scratch_path(spark, "import_forecast")
    return _write_with_metrics(
        forecast.forecast_year(monthly, year), forecast.forecast_error, output_dir
    )


def estimate_tariff_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the elasticity of imports with respect to applied tariffs for each year."""
    landing = Landing(spark, data_dir)
    return elasticity.compute_tariff_elasticities(
        landing.trade(), landing.applied_schedule()
    )


def balance_partner_sector_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each year's partner-by-sector import matrix to the next year's marginal totals."""
    landing = Landing(spark, data_dir)
    return balancing.fit_margins(
        balancing.build_seed_matrix(landing.kept_lines(), landing.sector_links())
    )


def calibrate_tariff_cut(
    spark: SparkSession, data_dir: str, *, cut: float = 0.3
) -> DataFrame:
    """Find the harmonising cut of bound rates that lowers each sector's mean tariff by ``cut``."""
    landing = Landing(spark, data_dir)
    rated_trade = landing.rated_trade(landing.bound_schedule())
    return calibration.calibrate_cut(rated_trade, landing.sector_links(), cut)
