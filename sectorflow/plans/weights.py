"""Compute each flow's weight in its sector's tariff, independently of any schedule.

A sector's tariff is linear in its products' rates. With precomputed weights, evaluating a schedule
needs only a join on its own rows instead of a full trade scan, which scales to thousands of them.

In downstream column names, *points* is rate times weight, so a tariff is the sum of points divided
by the sum of weights, and *liable* refers to the weight of non-exempt flows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from sectorflow.operators.allocation import allocate, assign_sectors, build_class_links
from sectorflow.operators.rollup import rescale_weights
from sectorflow.schemas import PARTNER_KEY, SECTOR_KEY


def compute_class_weights(trade: DataFrame, concordance: DataFrame) -> DataFrame:
    """Allocate flows to CPC classes and add their ``weight`` in any sector row of their partner."""
    flows = trade.withColumnRenamed("value", "trade_value")
    allocated = allocate(flows, build_class_links(concordance), "trade_value")
    weighted = allocated.withColumn("weight", expr("greatest(trade_value, 0D)"))
    return rescale_weights(weighted, [*PARTNER_KEY, "cpc"])


def compute_partner_weights(
    trade: DataFrame,
    concordance: DataFrame,
    sector_map: DataFrame,
    by: Sequence[str] = (),
) -> DataFrame:
    """Join the output of ``compute_class_weights`` to each class's sector (``sam``)."""
    sectors = assign_sectors(concordance, sector_map, by)
    return compute_class_weights(trade, concordance).join(sectors, "cpc")


def compute_world_weights(
    partner_weights: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Rescale the output of ``compute_partner_weights`` to sector weights across all partners."""
    return rescale_weights(partner_weights, [*by, *SECTOR_KEY])
