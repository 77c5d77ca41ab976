"""Trade composition by sector, partner, end use and product.

``links`` maps products to the sectors of one sector map. Unless a function requires the aggregated
trade table, ``trade`` may also be the output of ``kept_lines``, since values are only summed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, least, lit, when

from sectorflow.functions.codes import CHAPTER_DIGITS, HEADING_DIGITS, PRODUCT_DIGITS
from sectorflow.functions.numbers import share_of, snap_to_zero, sum_where
from sectorflow.operators.allocation import (
    assign_sectors,
    build_class_links,
    build_equal_split_links,
    sum_allocated,
)
from sectorflow.operators.ranking import top_n_per_group
from sectorflow.schemas import (
    EXPORTS,
    IMPORTS,
    PARTNER_KEY,
    REEXPORTS,
    TRADE_KEY,
    UNASSIGNED,
)
from sectorflow.sources.scratch import materialize

# Differences between sums below this, in currency units, are treated as floating-point error.
VALUE_EPSILON = 1e-6

HIERARCHY_LEVELS = (0, CHAPTER_DIGITS, HEADING_DIGITS, PRODUCT_DIGITS)


def _share_within(*partition_cols: str) -> Column:
    return share_of(
        "trade_value", F.sum("trade_value").over(Window.partitionBy(*partition_cols))
    )


def _sum_direction_value(direction: str) -> Column:
    return sum_where("value", f"indicator = '{direction}'")


def split_by_end_use(
    trade: DataFrame, links: DataFrame, use_classes: DataFrame
) -> DataFrame:
    """Break down each sector's trade by end use, splitting multi-use products equally."""
    end_uses = build_equal_split_links(use_classes, "hs6", "category").selectExpr(
        "product_code", "category", "fan_out AS n_uses"
    )
    use_links = (
        links.join(end_uses, "product_code", "left")
        .fillna({"category": UNASSIGNED, "n_uses": 1})
        .withColumn("fan_out", expr("fan_out * n_uses"))
    )
    category_totals = sum_allocated(
        trade,
        use_links,
        ["indicator", "year"],
        ["sam", "category"],
        trade_value=F.sum("value"),
    )
    return category_totals.withColumn(
        "share", _share_within("indicator", "year", "sam")
    )


def build_crosswalk(
    trade: DataFrame, concordance: DataFrame, from_map: DataFrame, to_map: DataFrame
) -> DataFrame:
    """Build trade-based weights for converting results from one sector map to another."""
    links = build_class_links(concordance)
    for sector_col, sector_map in (("from_sam", from_map), ("to_sam", to_map)):
        sectors = assign_sectors(concordance, sector_map).selectExpr(
            "cpc", f"sam AS {sector_col}"
        )
        links = links.join(sectors, "cpc", "left").fillna({sector_col: UNASSIGNED})
    pair_totals = sum_allocated(
        trade,
        links,
        ["indicator", "year"],
        ["from_sam", "to_sam"],
        trade_value=F.sum("value"),
    )
    return pair_totals.withColumn(
        "weight", _share_within("indicator", "year", "from_sam")
    )


def compute_trade_balance(trade: DataFrame, links: DataFrame) -> DataFrame:
    """Compute imports, exports and the trade balance per year, partner and sector.

    ``two_way_share`` is the Grubel-Lloyd index: 1 for balanced trade and 0 for one-way trade.
    """
    totals = sum_allocated(
        trade.where(f"indicator IN ('{IMPORTS}', '{EXPORTS}')"),
        links,
        ["year", "partner_name"],
        import_value=_sum_direction_value(IMPORTS),
        export_value=_sum_direction_value(EXPORTS),
    )
    min_value = least("import_value", "export_value")
    two_way_share = share_of(min_value * 2, expr("import_value + export_value"))
    return totals.withColumns(
        {
            "balance": snap_to_zero(expr("export_value - import_value"), VALUE_EPSILON),
            "two_way_share": when(min_value >= 0, two_way_share),
        }
    )


def get_top_partners(trade: DataFrame, links: DataFrame, limit: int = 5) -> DataFrame:
    """Return each sector's top partners, with the Herfindahl ``concentration`` of all partners."""
    sector_key = ["indicator", "year", "sam"]
    partners = (
        sum_allocated(trade, links, PARTNER_KEY, trade_value=F.sum("value"))
        .where("trade_value > 0")
        .withColumn("share", _share_within(*sector_key))
        .withColumn(
            "concentration",
            expr("sum(share * share)").over(Window.partitionBy(sector_key)),
        )
    )
    top_partners = top_n_per_group(
        partners, sector_key, [F.round("trade_value", 2).desc(), "partner_name"], limit
    )
    return top_partners.select(
        *sector_key, "partner_name", "place", "trade_value", "share", "concentration"
    )


def compute_growth_margins(trade: DataFrame, links: DataFrame) -> DataFrame:
    """Decompose each sector's year-over-year change into continuing, new and ended flows.

    Requires the aggregated trade table, since a flow is active if its yearly total is positive.
    """
    trade = materialize(trade)
    years = trade.select("year").distinct()
    comparable_years = years.intersect(years.selectExpr("year + 1 AS year"))
    # Emit each flow for its own year and as the next year's prior value to avoid a self-join.
    flows = (
        trade.where("value > 0")
        .selectExpr(
            "indicator",
            "partner_name",
            "product_code",
            "stack(2, year, 0D, value, year + 1, value, 0D) AS (year, before, after)",
        )
        .groupBy(*TRADE_KEY)
        .agg(expr("sum(before) AS before"), expr("sum(after) AS after"))
    )
    margins = sum_allocated(
        flows,
        links,
        ["indicator", "year"],
        continuing_before=sum_where("before", "after > 0"),
        continuing_after=sum_where("after", "before > 0"),
        new_value=sum_where("after", "before = 0"),
        ended_value=sum_where("before", "after = 0"),
    )
    growth_expr = (
        "try_divide(continuing_after + new_value, continuing_before + ended_value)"
    )
    return margins.join(comparable_years, "year", "left_semi").selectExpr(
        *margins.columns, f"{growth_expr} AS growth_factor"
    )


def compute_hierarchy_totals(trade: DataFrame) -> DataFrame:
    """Compute control totals for all goods and for every chapter, heading and product.

    Requires the aggregated trade table. Its rows are exploded by hierarchy level and summed by
    partner. The much smaller set of distinct products is exploded and counted separately, which
    avoids two distinct counts in one aggregation.
    """
    trade = materialize(trade)
    node_key = ["indicator", "year", "digits", "code"]

    def explode_levels(df: DataFrame) -> DataFrame:
        digits = explode(lit(list(HIERARCHY_LEVELS)).cast("array<bigint>"))
        return df.withColumn("digits", digits).selectExpr(
            "*", "left(product_code, digits) code"
        )

    partner_totals = (
        explode_levels(trade)
        .groupBy(*node_key, "partner_name")
        .agg(expr("sum(value) AS value"))
    )
    node_totals = partner_totals.groupBy(node_key).agg(
        expr("sum(value) AS trade_value"), expr("count(*) AS n_partners")
    )
    products = explode_levels(
        trade.select("indicator", "year", "product_code").distinct()
    )
    return node_totals.join(
        products.groupBy(node_key).agg(expr("count(*) AS n_products")), node_key
    )


def compute_net_imports(lines: DataFrame, links: DataFrame) -> DataFrame:
    """Compute imports, re-exports and their difference per year and sector.

    ``lines`` must include re-exports as well as imports.
    """
    totals = sum_allocated(
        lines.where(f"indicator IN ('{IMPORTS}', '{REEXPORTS}')"),
        links,
        ["year"],
        import_value=_sum_direction_value(IMPORTS),
        reexport_value=_sum_direction_value(REEXPORTS),
    )
    return totals.withColumns(
        {
            "retained_value": snap_to_zero(
                expr("import_value - reexport_value"), VALUE_EPSILON
            ),
            "reexport_share": share_of("reexport_value", "import_value"),
        }
    )
