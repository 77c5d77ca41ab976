"""Approximate aggregations of customs lines in bounded memory, with documented error bounds."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    expr,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from sectorflow.errors import RefusedInput
from sectorflow.functions.codes import CHAPTER_DIGITS, PRODUCT_DIGITS
from sectorflow.functions.dates import month_label, utc_month

# Theta sketches keep the 2**14 smallest hashes: exact below that, else a standard error of 0.8%.
# Unlike HyperLogLog, the merged estimate depends only on the set of values, not on row order.
SKETCH_LG_K = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# Number of counters in the frequent-items sketch. They fill a hash table of 2**16 slots, so an
# estimate exceeds the true count by at most 3.5 / 2**16, or 0.000053, of all lines.
MAX_TRACKED_FLOWS = 49_152
# Per-task sketches are first merged into this many buckets, so no single task merges them all.
N_MERGE_BUCKETS = 256


def build_monthly_sketches(valid_lines: DataFrame) -> DataFrame:
    """Count lines and build theta sketches of products and flows per trade direction and month."""
    product_hash = xxhash64("product_code")
    flow_hash = xxhash64("partner_name", "product_code")
    return (
        valid_lines.where("declared_at IS NOT NULL")
        .groupBy("indicator", utc_month("declared_at").alias("month"))
        .agg(
            expr("count(*) AS n_lines"),
            theta_sketch_agg(product_hash, SKETCH_LG_K).alias("products"),
            theta_sketch_agg(flow_hash, SKETCH_LG_K).alias("flows"),
        )
        .withColumn("month", month_label("month"))
    )


def estimate_distinct_counts(sketches: DataFrame, *group_cols: str) -> DataFrame:
    """Merge monthly sketches into line counts and estimated distinct product and flow counts."""
    estimates = (
        theta_sketch_estimate(theta_union_agg(name, SKETCH_LG_K)).alias(f"n_{name}")
        for name in ("products", "flows")
    )
    return sketches.groupBy(*group_cols).agg(
        expr("sum(n_lines) AS n_lines"), *estimates
    )


def estimate_distinct_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per trade direction for each month, each year and ``all``."""
    periods = sketches.selectExpr(
        "*", "explode(array(month, left(month, 4), 'all')) AS period"
    )
    return estimate_distinct_counts(periods, "indicator", "period")


def estimate_amount_quantiles(valid_lines: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 line amounts per trade direction, year and chapter."""
    chapter = expr(f"left(product_code, {CHAPTER_DIGITS}) AS chapter")
    quantiles = percentile_approx("value", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        valid_lines.groupBy("indicator", "year", chapter)
        .agg(expr("count(*) AS n_lines"), quantiles.alias("q"))
        .selectExpr("* EXCEPT (q)", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99")
    )


def find_frequent_flows(valid_lines: DataFrame, min_share: float = 0.0005) -> DataFrame:
    """Find every partner-product pair with at least ``min_share`` of all lines, in one pass.

    Counts are never underestimated, so there are no false negatives; see ``MAX_TRACKED_FLOWS``
    for the overestimation bound. Only sketches are shuffled, regardless of flow cardinality.
    """
    if not 0.0002 <= min_share <= 1:
        raise RefusedInput(f"A share of {min_share} is not between 0.0002 and 1.")
    # Product codes are fixed-width, so the concatenated key can be split again.
    sketch = (
        f"approx_top_k_accumulate(product_code || partner_name, {MAX_TRACKED_FLOWS})"
    )
    partial_sketches = valid_lines.groupBy(
        pmod(spark_partition_id(), lit(N_MERGE_BUCKETS)).alias("lane")
    ).agg(expr(f"{sketch} AS sketch"), expr("count(*) AS n_lines"))
    merged = partial_sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {MAX_TRACKED_FLOWS}) AS sketch"),
        expr("sum(n_lines) AS total_lines"),
    )
    max_candidates = math.ceil(2 / min_share)
    return (
        merged.selectExpr(
            f"inline(approx_top_k_estimate(sketch, {max_candidates}))", "total_lines"
        )
        .where(f"count >= {min_share} * total_lines")
        .selectExpr(
            f"substring(item, {PRODUCT_DIGITS + 1}) AS partner_name",
            f"left(item, {PRODUCT_DIGITS}) AS product_code",
            "count AS n_lines",
            "total_lines",
        )
    )
