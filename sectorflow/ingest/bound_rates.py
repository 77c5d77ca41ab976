"""Clean raw bound (ceiling) rates into an import tariff schedule that applies to all partners."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from sectorflow.functions.codes import PLACEHOLDER_CODE, PRODUCT_DIGITS, pad_code
from sectorflow.functions.numbers import parse_decimal
from sectorflow.functions.text import is_missing
from sectorflow.schemas import IMPORTS, WORLD
from sectorflow.sources.delimited import read_text_csv, csv_rejection_reason
from sectorflow.sources.tables import store

CSV_COLUMNS = {"product_code": "product_code", "value": "value"}


def _with_rate_and_reason(lines: DataFrame) -> DataFrame:
    rate = when(is_missing("value"), 0.0).otherwise(parse_decimal("value"))
    reason = when(is_missing("product_code"), "no_code").when(rate.isNull(), "bad_rate")
    return lines.withColumns({"rate": rate, "reason": reason})


def clean_bound_rates(lines: DataFrame) -> DataFrame:
    """Build the bound schedule from the unweighted mean rate of each product's lines.

    A blank rate is duty-free and counts as 0. Non-numeric rates, such as a duty per kilogram,
    cannot be averaged with percentages and are excluded.
    """
    return (
        _with_rate_and_reason(lines)
        .where(f"reason IS NULL AND product_code != '{PLACEHOLDER_CODE}'")
        .groupBy(pad_code("product_code").alias("product_code"))
        .agg(expr("avg(rate) AS value"))
        .selectExpr(f"'{IMPORTS}' AS indicator", f"'{WORLD}' AS partner_name", "*")
    )


def filter_product_level(schedule: DataFrame) -> DataFrame:
    """Drop rates on longer national codes, which would make a run reject the schedule."""
    return schedule.where(f"length(product_code) = {PRODUCT_DIGITS}")


def ingest_bound_tariffs(
    spark: SparkSession,
    source: str,
    target: str,
    quarantine: str,
    *,
    line_breaks: bool = True,
) -> DataFrame:
    """Clean a CSV of bound rates, write the schedule and quarantine invalid lines."""
    lines = read_text_csv(spark, source, CSV_COLUMNS, line_breaks=line_breaks)
    validated = _with_rate_and_reason(lines).withColumn(
        "reason", csv_rejection_reason(col("reason"))
    )
    store(validated.where("reason IS NOT NULL").drop("rate"), quarantine)
    return store(clean_bound_rates(lines), target)
