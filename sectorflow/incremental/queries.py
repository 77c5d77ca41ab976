"""Incremental jobs over a landing directory. Writes go to ``output`` or a new scratch path.

Rerunning with the same ``output`` ingests newly landed data and gives the same result as a full
rebuild.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from sectorflow import defaults
from sectorflow.incremental.amendments import AmendedSchedule
from sectorflow.incremental.deliveries import open_trade_table, merge_by_receipt_period
from sectorflow.incremental.progress import split_into_batches
from sectorflow.incremental.revisions import LineTable
from sectorflow.incremental.sectors import IncrementalSectorResults
from sectorflow.landing import Landing
from sectorflow.sources.scratch import new_scratch_path


def merge_trade_deliveries(
    spark: SparkSession,
    data_dir: str,
    *,
    cut_offs: Sequence[datetime] = defaults.DELIVERY_CUT_OFFS,
    output: str | None = None,
) -> DataFrame:
    """Build the trade table incrementally, merging one delivery of lines at a time."""
    trade = open_trade_table(
        spark, output or new_scratch_path(spark, "delivered_trade")
    )
    merge_by_receipt_period(
        trade, Landing(spark, data_dir).table("customs_lines"), cut_offs
    )
    return trade.read()


def apply_customs_revisions(
    spark: SparkSession, data_dir: str, *, n_batches: int = 2, output: str | None = None
) -> DataFrame:
    """Merge all revisions in arrival order and return the current customs lines."""
    landing = Landing(spark, data_dir)
    line_table = LineTable(spark, output or new_scratch_path(spark, "revised_lines"))
    line_table.catch_up(
        landing.table("customs_lines"), landing.table("customs_revisions"), n_batches
    )
    return line_table.current()


def refresh_revised_sectors(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Store the sector panel of the unrevised lines, apply revisions, and return affected rows."""
    landing = Landing(spark, data_dir)
    output_dir = output or new_scratch_path(spark, "revised_sectors")
    sector_results = IncrementalSectorResults(
        spark, output_dir, landing.model(landing.applied_schedule())
    )
    sector_results.refresh(
        landing.table("customs_lines"), landing.table("customs_revisions")
    )
    return sector_results.touched_rows()


def upsert_tariff_schedule(
    spark: SparkSession, data_dir: str, *, n_batches: int = 2, output: str | None = None
) -> DataFrame:
    """Upsert every valid scenario into the bound schedule and return the amended rates."""
    landing = Landing(spark, data_dir)
    schedule = AmendedSchedule(
        spark, output or new_scratch_path(spark, "amended_schedule")
    )
    schedule.start_from(landing.bound_schedule())
    scenarios = landing.table("scenario_tariffs")
    for batch_id, amendments in split_into_batches(scenarios, "scenario_id", n_batches):
        schedule.amend(batch_id, amendments)
    return schedule.current()
