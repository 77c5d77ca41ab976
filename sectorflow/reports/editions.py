"""Conversion between the 2012, 2017 and 2022 editions of the HS product codes.

Bound rates use HS 2012, the concordance uses HS 2017 and recent trade uses HS 2022. Each
correlation row gives one product's code in each edition. ``trade`` may be the aggregated trade
table or the cleaned customs lines from ``kept_lines``.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from sectorflow.functions.codes import correlated_code
from sectorflow.functions.numbers import sum_where
from sectorflow.operators.allocation import allocate, build_equal_split_links
from sectorflow.operators.components import connected_components
from sectorflow.operators.tariffs import filter_imports, sum_flows
from sectorflow.schemas import IMPORTS, PARTNER_KEY, WORLD

EDITIONS = ("hs12", "hs17", "hs22")


def normalize_edition_codes(correlations: DataFrame) -> DataFrame:
    """Select the padded code for each edition from every correlation row, or null if missing."""
    return correlations.select(
        [correlated_code(edition).alias(edition) for edition in EDITIONS]
    )


def build_predecessor_links(
    concordance: DataFrame, correlations: DataFrame
) -> DataFrame:
    """Link each unmapped HS 2022 code to its ``hs17`` predecessors found in the concordance."""
    code_pairs = (
        normalize_edition_codes(correlations)
        .join(concordance.selectExpr("hs6 AS hs22"), "hs22", "left_anti")
        .join(concordance.selectExpr("hs6 AS hs17"), "hs17", "left_semi")
        .select("hs22", "hs17")
        .distinct()
    )
    return build_equal_split_links(code_pairs, "hs22", "hs17")


def convert_trade_to_hs17(
    trade: DataFrame, concordance: DataFrame, correlations: DataFrame
) -> DataFrame:
    """Return a trade table with unmapped products split equally among their HS 2017 predecessors.

    The result can replace the original in any sector run. Converted trade then maps to a sector
    and also uses the bound rate and end use of its predecessor code.
    """
    with_predecessors = sum_flows(trade).join(
        build_predecessor_links(concordance, correlations), "product_code", "left"
    )
    return sum_flows(
        with_predecessors.selectExpr(
            *PARTNER_KEY,
            "coalesce(hs17, product_code) AS product_code",
            "value / coalesce(fan_out, 1) AS value",
        )
    )


def compute_recovered_trade(
    trade: DataFrame, concordance: DataFrame, links: DataFrame, correlations: DataFrame
) -> DataFrame:
    """Compute each sector's directly mapped trade and trade recovered via HS 2017 predecessors."""
    indirect_links = (
        build_predecessor_links(concordance, correlations)
        .selectExpr("product_code", "hs17", "fan_out AS n_predecessors")
        .join(links.withColumnRenamed("product_code", "hs17"), "hs17")
        .selectExpr(
            "product_code", "sam", "n_links", "fan_out * n_predecessors AS fan_out"
        )
    )
    all_links = links.selectExpr("*", "true AS is_direct").unionByName(
        indirect_links.selectExpr("*", "false AS is_direct")
    )
    products = trade.groupBy("indicator", "year", "product_code").agg(
        expr("sum(value) AS value")
    )
    return (
        allocate(products, all_links, "value")
        .groupBy("indicator", "year", "sam")
        .agg(
            sum_where("value", "is_direct").alias("direct_value"),
            sum_where("value", "NOT is_direct").alias("recovered_value"),
        )
    )


def transposed_rates(
    trade: DataFrame, bound_schedule: DataFrame, correlations: DataFrame
) -> DataFrame:
    """Return each imported product's bound rate, falling back to its HS 2012 predecessors' mean."""
    predecessor_rates = (
        normalize_edition_codes(correlations)
        .selectExpr("hs12", "explode(array(hs17, hs22)) AS product_code")
        .distinct()
        .join(bound_schedule.selectExpr("product_code AS hs12", "value"), "hs12")
        .groupBy("product_code")
        .agg(expr("avg(value) AS carried_rate"), expr("count(*) AS n_carried"))
    )
    return (
        filter_imports(trade)
        .groupBy("product_code")
        .agg(expr("sum(value) AS import_value"))
        .join(
            bound_schedule.selectExpr("product_code", "value AS own_rate"),
            "product_code",
            "left",
        )
        .join(predecessor_rates, "product_code", "left")
        .selectExpr(
            "product_code",
            "import_value",
            "coalesce(own_rate, carried_rate) AS rate",
            """CASE WHEN own_rate IS NOT NULL THEN 'direct'
                    WHEN n_carried > 0 THEN 'transposed' ELSE 'none' END AS rate_source""",
            "if(own_rate IS NOT NULL, 1, coalesce(n_carried, 0)) AS n_sources",
        )
    )


def build_transposed_schedule(rates: DataFrame) -> DataFrame:
    """Build a ``WORLD`` import schedule from the non-null rates of ``transposed_rates``."""
    return rates.where("rate IS NOT NULL").selectExpr(
        f"'{IMPORTS}' AS indicator",
        f"'{WORLD}' AS partner_name",
        "product_code",
        "rate AS value",
    )


def compute_family_roots(correlations: DataFrame) -> DataFrame:
    """Map each ``product_code`` to ``family_code``, the smallest code in its family.

    A family is a connected component of codes linked by splits and merges. The root code itself
    is omitted.
    """
    edition_cols = ", ".join(EDITIONS)
    edges = normalize_edition_codes(correlations).selectExpr(
        f"explode(array({edition_cols}))", f"least({edition_cols})"
    )
    return connected_components(edges).toDF("product_code", "family_code")


def _with_family(df: DataFrame, family_roots: DataFrame) -> DataFrame:
    joined = df.join(family_roots, "product_code", "left")
    return joined.withColumn("family_code", coalesce("family_code", "product_code"))


def aggregate_by_family(trade: DataFrame, family_roots: DataFrame) -> DataFrame:
    """Aggregate trade by code family so that totals are comparable across HS editions."""
    grouped = _with_family(trade, family_roots).groupBy(*PARTNER_KEY, "family_code")
    return grouped.agg(expr("sum(value) AS value"))


def describe_families(
    trade: DataFrame, correlations: DataFrame, family_roots: DataFrame
) -> DataFrame:
    """Return every correlated or traded code with its family's root code, size and total trade."""
    correlated_codes = normalize_edition_codes(correlations).selectExpr(
        f"explode(array_compact(array({', '.join(EDITIONS)}))) AS product_code",
        "0D AS value",
    )
    code_totals = (
        correlated_codes.unionByName(trade.select("product_code", "value"))
        .groupBy("product_code")
        .agg(expr("sum(value) AS value"))
    )
    members = _with_family(code_totals, family_roots)
    family_stats = members.groupBy("family_code").agg(
        expr("count(*) AS family_size"), expr("sum(value) AS family_value")
    )
    return members.join(family_stats, "family_code").select(
        "product_code", "family_code", "family_size", "family_value"
    )
