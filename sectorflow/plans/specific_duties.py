"""Convert weight-based bound duties to ad valorem equivalents using actual import unit values."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, greatest, isnull, least, when

from sectorflow.functions.codes import PLACEHOLDER_CODE, HEADING_DIGITS, pad_code
from sectorflow.functions.numbers import finite_or_null
from sectorflow.functions.text import is_missing
from sectorflow.ingest.customs import compute_unit_values
from sectorflow.operators.join_sides import broadcast_if_small
from sectorflow.operators.median import exact_medians
from sectorflow.operators.tariffs import filter_imports
from sectorflow.schemas import IMPORTS, WORLD
from sectorflow.sources.scratch import materialize
from sectorflow.sources.tables import store

# Kilograms per unit of a specific duty. The trade data has no quantities in other units.
KG_PER_UNIT_EXPR = (
    "CASE specific_unit WHEN 'kg' THEN 1 WHEN '100 kg' THEN 100 WHEN 't' THEN 1000 END"
)
HEADING_EXPR = f"left(product_code, {HEADING_DIGITS}) AS heading"


def compute_import_unit_values(
    products: DataFrame, valid_lines: DataFrame
) -> DataFrame:
    """Return ``product_code, unit_value``: each product's median import price per kilogram.

    A product with no imports by weight falls back to the median of its HS heading, or else null.
    """
    unit_values = materialize(compute_unit_values(filter_imports(valid_lines)))
    product_medians = exact_medians(
        unit_values, "product_code", "unit_value"
    ).withColumnRenamed("median", "own")
    products = materialize(
        products.join(product_medians, "product_code", "left").selectExpr(
            "*", HEADING_EXPR
        )
    )
    fallback_headings = broadcast_if_small(
        products.where("own IS NULL").select("heading")
    )
    fallback_lines = unit_values.selectExpr("*", HEADING_EXPR).join(
        fallback_headings, "heading", "left_semi"
    )
    heading_medians = exact_medians(fallback_lines, "heading", "unit_value")
    with_medians = products.join(heading_medians, "heading", "left")
    return with_medians.selectExpr(
        "product_code", "coalesce(own, median) AS unit_value"
    )


def _with_duty_and_reason(duty_lines: DataFrame) -> DataFrame:
    """Add each line's ``duty`` in percent, or a rejection ``reason`` if it cannot be converted."""
    ad_valorem_rate = expr("coalesce(ad_valorem, 0D)")
    specific_rate = expr(
        f"try_divide(100 * specific_amount, {KG_PER_UNIT_EXPR} * unit_value)"
    )
    duty = (
        when(isnull("specific_amount"), ad_valorem_rate)
        .when(col("duty_rule") == "higher", greatest(ad_valorem_rate, specific_rate))
        .when(col("duty_rule") == "lower", least(ad_valorem_rate, specific_rate))
        .otherwise(ad_valorem_rate + specific_rate)
    )
    finite_values = [
        finite_or_null(f"coalesce({name}, 0D)")
        for name in ("ad_valorem", "specific_amount")
    ]
    reason = (
        when(is_missing("product_code"), "no_code")
        .when(finite_values[0].isNull() | finite_values[1].isNull(), "bad_number")
        .when(isnull("specific_amount"), None)
        .when(expr(f"{KG_PER_UNIT_EXPR} IS NULL"), "not_by_weight")
        .when(specific_rate.isNull(), "no_unit_value")
    )
    return duty_lines.withColumns(
        {"duty": when(reason.isNull(), duty), "reason": reason}
    )


def convert_duties(
    duty_lines: DataFrame, valid_lines: DataFrame, output_dir: str
) -> DataFrame:
    """Convert bound duty lines to ``product_code, unit_value, rate, n_converted, n_left_out``.

    A line's ad valorem and specific components are summed, unless its rule selects the higher or
    the lower. ``rate`` is the unweighted mean over a product's lines, or null if all are rejected.
    Products with a rate are written to ``schedule`` under ``output_dir``, and rejected lines to
    ``quarantine``.
    """
    padded_code = when(~is_missing("product_code"), pad_code("product_code"))
    duty_lines = duty_lines.where(
        f"NOT product_code <=> '{PLACEHOLDER_CODE}'"
    ).withColumn("product_code", padded_code)
    unit_values = compute_import_unit_values(
        duty_lines.select("product_code").distinct(), valid_lines
    )
    converted = materialize(
        _with_duty_and_reason(duty_lines.join(unit_values, "product_code", "left"))
    )
    rejected = converted.where("reason IS NOT NULL").select(
        *duty_lines.columns, "reason"
    )
    store(rejected, f"{output_dir}/quarantine")
    rates = (
        converted.where("product_code IS NOT NULL")
        .groupBy("product_code", "unit_value")
        .agg(
            expr("avg(duty) AS rate"),
            expr("count(duty, specific_amount) AS n_converted"),
            expr("count(reason) AS n_left_out"),
        )
    )
    schedule = rates.where("rate IS NOT NULL").selectExpr(
        f"'{IMPORTS}' AS indicator",
        f"'{WORLD}' AS partner_name",
        "product_code",
        "rate AS value",
    )
    store(schedule, f"{output_dir}/schedule")
    return rates
