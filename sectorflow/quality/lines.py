"""Data quality checks on customs lines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from sectorflow.functions.text import plain_name
from sectorflow.ingest.customs import get_rejected_lines, compute_unit_values
from sectorflow.operators.join_sides import broadcast_if_small
from sectorflow.operators.median import exact_medians
from sectorflow.sources.scratch import materialize
from sectorflow.sources.tables import store


def quarantine_rejected(lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Write rejected lines partitioned by reason and return them deduplicated, with ``n_copies``."""
    rejected = store(get_rejected_lines(lines), quarantine_path, ["reason"])
    return rejected.groupBy("line_id", "reason", "value_sr").agg(
        expr("count(*) AS n_copies")
    )


def find_name_variants(valid_lines: DataFrame) -> DataFrame:
    """Find partner names that differ from a more common one only in case, spacing or Unicode form."""
    spellings = materialize(
        valid_lines.groupBy("partner_name")
        .agg(expr("count(*) AS n_lines"), expr("sum(value) AS trade_value"))
        .withColumn("plain", plain_name("partner_name"))
    )
    canonical_names = spellings.groupBy("plain").agg(
        expr("min_by(partner_name, (-n_lines, partner_name)) AS main_name")
    )
    variants = spellings.join(canonical_names, "plain").where(
        "partner_name != main_name"
    )
    return variants.select("partner_name", "main_name", "n_lines", "trade_value")


def find_unit_value_outliers(
    valid_lines: DataFrame, factor: float = 20, min_lines: int = 5
) -> DataFrame:
    """Find lines whose value per kilogram is over ``factor`` times above or below the product median.

    Replayed lines are counted once, and products with fewer than ``min_lines`` lines are skipped.
    """
    unit_values = materialize(compute_unit_values(valid_lines))
    medians = exact_medians(unit_values, "product_code", "unit_value").where(
        f"n_rows >= {min_lines}"
    )
    return (
        unit_values.join(broadcast_if_small(materialize(medians)), "product_code")
        .where(f"unit_value > median * {factor} OR unit_value < median / {factor}")
        .selectExpr(
            "line_id", "product_code", "unit_value", "median AS median_unit_value"
        )
    )
