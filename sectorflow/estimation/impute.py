"""Impute amounts for customs lines that have a net weight but no parseable value."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, substring

from sectorflow.functions.codes import CHAPTER_DIGITS, HEADING_DIGITS, PRODUCT_DIGITS
from sectorflow.functions.numbers import finite_or_null
from sectorflow.ingest.customs import filter_identifiable_lines
from sectorflow.operators.join_sides import broadcast_if_small
from sectorflow.sources.scratch import materialize

# One in this many labelled lines is held out from training for evaluation.
HOLD_OUT_EVERY = 10
# Weight of the parent level's price as a prior, expressed as a pseudo-count of lines.
PARENT_WEIGHT = 0.5
# Log amounts are clipped to this magnitude so that exp() stays positive and finite.
MAX_LOG_AMOUNT = 700


def prepare_imputation_lines(lines: DataFrame) -> DataFrame:
    """Return deduplicated usable lines with ``amount`` and a ``role``: train, test or missing."""
    role = f"""CASE WHEN amount IS NULL THEN 'missing'
                    WHEN line_id % {HOLD_OUT_EVERY} = 0 THEN 'test' ELSE 'train' END"""
    return materialize(
        filter_identifiable_lines(lines)
        .where(
            (finite_or_null("net_weight_kg") > 0) & expr("value IS NULL OR value > 0")
        )
        .selectExpr(
            "line_id",
            "product_code",
            "value AS amount",
            "ln(net_weight_kg) AS log_weight",
        )
        .distinct()
        .withColumn("role", expr(role))
    )


def _estimate_log_prices(prepared_lines: DataFrame) -> DataFrame:
    """Estimate each product's mean log price per kg, shrunk towards its heading and chapter."""
    log_price = "if(role = 'train', ln(amount) - log_weight, NULL)"
    product_stats = materialize(
        prepared_lines.groupBy("product_code").agg(
            expr(f"count({log_price}) AS n"),
            expr(f"coalesce(sum({log_price}), 0D) AS total"),
        )
    )
    estimate = product_stats.selectExpr("try_divide(sum(total), sum(n))").scalar()
    prefixes = []
    for digits in (CHAPTER_DIGITS, HEADING_DIGITS, PRODUCT_DIGITS):
        prefixes.append(substring("product_code", 1, digits))
        window = Window.partitionBy(*prefixes)
        total = F.sum("total").over(window)
        n = F.sum("n").over(window)
        estimate = (total + estimate * PARENT_WEIGHT) / (n + PARENT_WEIGHT)
    return materialize(
        product_stats.select("product_code", estimate.alias("log_price"))
    )


def predict_amounts(prepared_lines: DataFrame) -> DataFrame:
    """Return ``predicted_amount`` (weight times estimated price) for test and missing lines."""
    log_amount = "log_weight + log_price"
    clipped = f"sign({log_amount}) * least(abs({log_amount}), {MAX_LOG_AMOUNT})"
    return (
        prepared_lines.where("role != 'train'")
        .join(broadcast_if_small(_estimate_log_prices(prepared_lines)), "product_code")
        .selectExpr(
            "line_id",
            "role",
            "amount",
            f"exp({clipped}) AS predicted_amount",
            "log_weight",
        )
    )


def compute_held_out_error(
    prepared_lines: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Return the median absolute log error on test lines for the model and a baseline.

    The baseline applies the global median price to every product.
    """
    training = prepared_lines.where("role = 'train'")
    median_log_price = training.selectExpr(
        "percentile_approx(ln(amount) - log_weight, 0.5)"
    ).scalar()
    test_lines = predictions.where("role = 'test'").withColumn(
        "one_price", median_log_price
    )
    return test_lines.selectExpr(
        "count(*) AS n_test",
        "percentile_approx(abs(ln(predicted_amount) - ln(amount)), 0.5) AS error",
        "percentile_approx(abs(log_weight + one_price - ln(amount)), 0.5) AS baseline_error",
    )
