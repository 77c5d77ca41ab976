"""Data quality checks on the concordance, sector maps and use classes, with the trade affected.

All trade values here are plain sums, so ``trade`` may be the trade table or the valid customs lines.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from sectorflow.functions.codes import PLACEHOLDER_CODE
from sectorflow.functions.numbers import share_of
from sectorflow.operators.allocation import (
    assign_sectors,
    build_class_links,
    sum_allocated,
)
from sectorflow.operators.ranking import add_global_row_number
from sectorflow.operators.tariffs import filter_imports
from sectorflow.schemas import INTERMEDIATE
from sectorflow.sources.mappings import parse_sector_maps, parse_sector_names


def _count_product_links(concordance: DataFrame, sector_map: DataFrame) -> DataFrame:
    """Count each product's links, links mapped to a sector, and distinct classes and sectors."""
    return (
        build_class_links(concordance)
        .join(assign_sectors(concordance, sector_map), "cpc", "left")
        .groupBy("product_code")
        .agg(
            expr("sum(n_links) AS n_links"),
            expr("sum(if(sam IS NULL, 0, n_links)) AS n_claimed"),
            expr("count(*) AS n_cpcs"),
            expr("count(DISTINCT sam) AS n_sectors"),
        )
    )


def compute_mapping_coverage(
    trade: DataFrame, concordance: DataFrame, sector_map: DataFrame
) -> DataFrame:
    """Sum trade per direction and year as mapped, missing a CPC class or missing a sector."""
    totals = (
        trade.groupBy("indicator", "year", "product_code")
        .agg(expr("sum(value) AS value"))
        .join(_count_product_links(concordance, sector_map), "product_code", "left")
        .groupBy("indicator", "year")
        .agg(
            expr("sum(value) AS total_value"),
            expr("coalesce(sum(value * n_claimed / n_links), 0D) AS sector_value"),
            expr("sum(if(n_links IS NULL, value, 0D)) AS no_cpc_value"),
            expr(
                "coalesce(sum(value * (n_links - n_claimed) / n_links), 0D) AS no_sector_value"
            ),
            expr("count(*) AS n_products"),
            expr("count_if(n_links IS NULL) AS n_no_cpc_products"),
        )
    )
    return totals.withColumns(
        {
            "no_cpc_share": share_of("no_cpc_value", "total_value"),
            "no_sector_share": share_of("no_sector_value", "total_value"),
        }
    )


def find_unmapped_products(
    trade: DataFrame, concordance: DataFrame, correlations: DataFrame
) -> DataFrame:
    """Find traded products missing from the concordance, ranked by descending trade value.

    ``is_new_code`` flags codes introduced in HS 2022, which explains why they are unmapped.
    """
    hs17_codes = correlations.selectExpr("hs17 AS product_code")
    new_codes = (
        correlations.where(f"hs22 != '{PLACEHOLDER_CODE}'")
        .selectExpr("hs22 AS product_code")
        .subtract(hs17_codes)
        .withColumn("is_new_code", lit(True))
    )
    unmapped = (
        trade.groupBy("product_code")
        .agg(
            expr("sum(value) AS trade_value"),
            expr("min(year) AS first_year"),
            expr("max(year) AS last_year"),
            expr("count(DISTINCT partner_name) AS n_partners"),
        )
        .join(
            concordance.selectExpr("hs6 AS product_code"), "product_code", "left_anti"
        )
        .join(new_codes, "product_code", "left")
        .fillna({"is_new_code": False})
    )
    return add_global_row_number(
        unmapped, [F.round("trade_value", 2).desc(), "product_code"]
    )


def find_multi_mapped_products(
    trade: DataFrame, concordance: DataFrame, sector_map: DataFrame
) -> DataFrame:
    """Find products with multiple concordance rows and the trade value split equally across them."""
    product_totals = trade.groupBy("product_code").agg(
        expr("sum(value) AS trade_value")
    )
    return (
        _count_product_links(concordance, sector_map)
        .where("n_links > 1")
        .join(product_totals, "product_code", "left")
        .selectExpr(
            "product_code AS hs6", "n_links", "n_cpcs", "n_sectors", "trade_value"
        )
        .fillna({"trade_value": 0.0})
    )


def compute_allocation_bounds(trade: DataFrame, sector_links: DataFrame) -> DataFrame:
    """Compute each sector's value under equal allocation, and its bounds under any allocation.

    If only some of a product's concordance rows map to a sector, the bounds assume that the sector
    receives either all or none of the product's value.
    """
    return (
        trade.groupBy("indicator", "year", "product_code")
        .agg(expr("sum(value) AS value"))
        .join(sector_links, "product_code")
        .groupBy("indicator", "year", "sam")
        .agg(
            expr("sum(value * n_links / fan_out) AS trade_value"),
            expr("sum(if(n_links = fan_out, value, least(value, 0D))) AS low_value"),
            expr(
                "sum(if(n_links = fan_out, value, greatest(value, 0D))) AS high_value"
            ),
            expr("count_if(n_links < fan_out) AS n_shared_products"),
        )
    )


def audit_maps(
    trade: DataFrame, concordance: DataFrame, map_documents: DataFrame
) -> DataFrame:
    """Report the prefixes, assigned classes and allocated trade of each sector in each map.

    ``n_lost`` counts the sector's prefixes that are overridden by a later sector.
    """
    key_cols = ["map_file", "sam"]
    map_entries = parse_sector_maps(map_documents)
    prefix_owners = map_entries.groupBy("map_file", "cpc_prefix").agg(
        expr("max_by(sam, entry_no) AS owner")
    )
    prefix_counts = (
        map_entries.select(*key_cols, "cpc_prefix")
        .distinct()
        .join(prefix_owners, ["map_file", "cpc_prefix"])
        .groupBy(key_cols)
        .agg(expr("count(*) AS n_prefixes"), expr("count_if(owner != sam) AS n_lost"))
    )
    class_totals = sum_allocated(
        trade, build_class_links(concordance), by=[], to=["cpc"], value=F.sum("value")
    )
    sector_totals = (
        assign_sectors(concordance, map_entries, by=["map_file"])
        .join(class_totals, "cpc", "left")
        .groupBy(key_cols)
        .agg(expr("count(*) AS n_cpcs"), expr("sum(value) AS trade_value"))
    )
    sectors = parse_sector_names(map_documents)
    return (
        sectors.join(prefix_counts, key_cols, "left")
        .join(sector_totals, key_cols, "left")
        .fillna(0)
    )


def find_ambiguous_end_uses(trade: DataFrame, use_classes: DataFrame) -> DataFrame:
    """Find imported products with zero or multiple end uses, whose exemption is ambiguous."""
    end_uses = use_classes.groupBy(expr("hs6 AS product_code")).agg(
        expr("sort_array(collect_set(category)) AS uses")
    )
    return (
        filter_imports(trade)
        .groupBy("product_code")
        .agg(expr("sum(value) AS import_value"))
        .join(end_uses, "product_code", "left")
        .withColumn("uses", expr("coalesce(uses, array())"))
        .where("size(uses) != 1")
        .selectExpr(
            "product_code",
            "cast(size(uses) AS bigint) AS n_categories",
            "array_join(uses, '|') AS categories",
            f"array_contains(uses, '{INTERMEDIATE}') AS is_exempt",
            "import_value",
        )
    )
