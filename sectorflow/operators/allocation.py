"""Allocate product values equally across product classes and sectors.

A *links* table has ``product_code``, a target column such as ``cpc`` or ``sam``, and two counts:
``fan_out`` is the product's number of concordance rows, and ``n_links`` is how many of them map to
that target.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from sectorflow.functions.numbers import sum_columns
from sectorflow.operators.prefixes import longest_prefix_join


def build_equal_split_links(
    bridge: DataFrame, source_col: str, target_col: str
) -> DataFrame:
    """Build links from a two-column bridge table. Duplicate pairs are each counted."""
    pairs = bridge.selectExpr(
        f"{source_col} AS product_code",
        target_col,
        f"count(*) OVER (PARTITION BY {source_col}) AS fan_out",
    )
    return pairs.groupBy("product_code", target_col, "fan_out").agg(
        expr("count(*) AS n_links")
    )


def build_class_links(concordance: DataFrame) -> DataFrame:
    """Build links from products to product classes."""
    return build_equal_split_links(concordance, "hs6", "cpc")


def assign_sectors(
    classes: DataFrame, sector_map: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``*by, cpc, cpc_prefix, sam`` for each matched class; ``by`` identifies the sector map."""
    return longest_prefix_join(
        classes,
        sector_map,
        code="cpc",
        prefix="cpc_prefix",
        position="entry_no",
        label="sam",
        by=by,
    )


def sector_links(concordance: DataFrame, sector_map: DataFrame) -> DataFrame:
    """Build links directly from products to the sectors of a single map, for additive measures."""
    return (
        build_class_links(concordance)
        .join(assign_sectors(concordance, sector_map), "cpc")
        .groupBy("product_code", "sam", "fan_out")
        .agg(expr("sum(n_links) AS n_links"))
    )


def allocate(df: DataFrame, links: DataFrame, *value_cols: str) -> DataFrame:
    """Split each row's ``value_cols`` across its product's links; other columns are copied.

    Rows whose product has no links are dropped.
    """
    allocated_cols = {name: expr(f"{name} * n_links / fan_out") for name in value_cols}
    return (
        df.join(links, "product_code")
        .withColumns(allocated_cols)
        .drop("n_links", "fan_out")
    )


def sum_allocated(
    df: DataFrame,
    links: DataFrame,
    by: Sequence[str],
    to: Sequence[str] = ("sam",),
    **totals: Column,
) -> DataFrame:
    """Aggregate ``totals`` per product, allocate them, and sum them grouped by ``by`` and ``to``.

    Pre-aggregating reduces the join input to one row per product and group, regardless of how many
    rows a frequent product has.
    """
    product_totals = df.groupBy(*by, "product_code").agg(
        *(totals[name].alias(name) for name in totals)
    )
    return (
        allocate(product_totals, links, *totals)
        .groupBy(*by, *to)
        .agg(*sum_columns(*totals))
    )
