"""Breakdowns of sector tariffs: duty by partner and product, and the distribution of rates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from sectorflow.functions.numbers import share_of, sum_where
from sectorflow.operators.allocation import allocate
from sectorflow.operators.ranking import top_n_per_group
from sectorflow.operators.tariffs import filter_imports

# Rates above this, in percent, are conventionally called tariff peaks.
PEAK_RATE = 15


def compute_duty_by_partner(rated_trade: DataFrame) -> DataFrame:
    """Compute yearly import duty per partner: as applied, without exemptions and at world rates."""
    return (
        filter_imports(rated_trade)
        .where("trade_value > 0")
        .groupBy("year", "partner_name")
        .agg(
            expr("sum(trade_value) AS import_value"),
            expr("sum(trade_value * tariff) / 100 AS duty"),
            expr(
                "sum(trade_value * coalesce(scheduled_rate, 0)) / 100 AS duty_no_exemption"
            ),
            sum_where("trade_value * world_rate / 100", "NOT is_exempt").alias(
                "duty_general"
            ),
        )
    )


def compute_rate_profile(
    trade: DataFrame, bound_schedule: DataFrame, links: DataFrame
) -> DataFrame:
    """Compute unweighted summary statistics of product bound rates per year and import sector."""
    products = (
        filter_imports(trade)
        .groupBy("year", "product_code")
        .agg(expr("sum(value) AS value"))
        .join(
            bound_schedule.selectExpr("product_code", "value AS rate"),
            "product_code",
            "left",
        )
    )
    return (
        allocate(products, links, "value")
        .groupBy("year", "sam")
        .agg(
            expr("count(*) AS n_products"),
            expr("count_if(rate IS NULL) AS n_unrated"),
            sum_where("value", "rate IS NULL").alias("unrated_value"),
            expr("count_if(rate = 0) AS n_duty_free"),
            expr(f"count_if(rate > {PEAK_RATE}) AS n_peaks"),
            expr("avg(rate) AS simple_mean"),
            # median keeps one counter per distinct rate, so memory is bounded by the schedule size.
            expr("median(rate) AS median_rate"),
            expr("max(rate) AS max_rate"),
        )
    )


def get_top_duty_products(
    rated_trade: DataFrame, links: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top ``limit`` products by duty per year and import sector, with their shares."""
    duties = (
        filter_imports(rated_trade)
        .where("trade_value > 0 AND tariff > 0")
        .groupBy("year", "product_code")
        .agg(expr("sum(trade_value * tariff / 100) AS duty"))
    )
    sector_key = ["year", "sam"]
    shares = allocate(duties, links, "duty").withColumn(
        "duty_share",
        share_of("duty", F.sum("duty").over(Window.partitionBy(sector_key))),
    )
    top_products = top_n_per_group(
        shares, sector_key, [F.round("duty", 2).desc(), "product_code"], limit
    )
    return top_products.select(
        *sector_key, "product_code", "place", "duty", "duty_share"
    )
