"""Streaming sector-level aggregations of customs lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import datediff, expr, isnull, last_day, lit, when

from sectorflow.functions.dates import month_label, utc_date, utc_month
from sectorflow.functions.numbers import sum_where
from sectorflow.ingest.customs import kept_lines, aggregate_trade
from sectorflow.operators.allocation import allocate
from sectorflow.operators.join_sides import broadcast_if_small
from sectorflow.operators.tariffs import sum_flows
from sectorflow.plans.panel import SectorModel, merge_partners
from sectorflow.schemas import (
    LINE_FIELDS,
    PARTNER_KEY,
    SECTOR_KEY,
    SECTOR_RESULT_SCHEMA,
    TRADE_WITH_COUNTS_SCHEMA,
    TRADE_KEY,
)
from sectorflow.sources.scratch import materialize
from sectorflow.sources.tables import store_batch
from sectorflow.sources.versioned import (
    VersionedTable,
    merge_by_sum,
    merge_by_latest,
    get_latest_records,
)
from sectorflow.streaming.base import LineStream

# Number of whole days after month end during which that month's lines still count as on time.
GRACE_DAYS = 15

MONTHLY_TRADE_SCHEMA = (
    "month string, indicator string, sam string, "
    "on_time_value double, late_value double, n_late_lines bigint"
)


class SectorTariffStream(LineStream):
    """Publishes world sector trade and weighted tariffs after each micro-batch.

    Tariffs are not additive across batches, because only flows with a positive *total* are used as
    weights. Each batch's per-flow sums are therefore stored, and the affected directions, years and
    partners are recomputed from them. World totals are aggregated from the much smaller table of
    per-partner sector rows.
    """

    def __init__(
        self, spark: SparkSession, arrivals: str, folder: str, model: SectorModel
    ):
        super().__init__(spark, arrivals, folder)
        self._model = model
        self._trade = VersionedTable(
            spark, f"{folder}/trade", TRADE_WITH_COUNTS_SCHEMA, "year"
        )
        self._panel = VersionedTable(
            spark, f"{folder}/panel", f"{SECTOR_RESULT_SCHEMA}, step string"
        )
        self._sectors = VersionedTable(spark, f"{folder}/sectors", SECTOR_RESULT_SCHEMA)

    def prepare(self, lines_df: DataFrame) -> DataFrame:
        return lines_df.select(*LINE_FIELDS)

    def write_batch(self, batch_df: DataFrame, batch_id: str) -> None:
        new_trade_df = materialize(aggregate_trade(batch_df))
        self._trade.append(batch_id, new_trade_df, merge_by_sum(*TRADE_KEY))
        affected_keys_df = new_trade_df.select(*PARTNER_KEY).distinct()
        years = [
            year for (year,) in affected_keys_df.select("year").distinct().collect()
        ]
        flows_df = self._trade.read(years).join(
            broadcast_if_small(affected_keys_df), list(PARTNER_KEY), "semi"
        )
        panel_df = self._model.panel(sum_flows(flows_df)).withColumn(
            "step", lit(batch_id)
        )
        self._panel.append(batch_id, panel_df, merge_by_latest(*SECTOR_KEY))
        world_df = merge_partners(get_latest_records(self._panel.read(), *SECTOR_KEY))
        self._sectors.merge(batch_id, world_df, lambda existing_df, new_df: new_df)

    def current(self) -> DataFrame:
        return self._sectors.read()


class MonthlySectorStream(LineStream):
    """Aggregates sector trade by declaration month, split into on-time and late values.

    Lateness depends only on a line's ``declared_at`` and ``received_at``, never on the micro-batch
    it arrives in. Late and undated lines are also written to the ``stragglers`` path.
    """

    def __init__(
        self, spark: SparkSession, arrivals: str, folder: str, links_df: DataFrame
    ):
        super().__init__(spark, arrivals, folder)
        self.stragglers = f"{folder}/stragglers"
        self._links = links_df
        self._months = VersionedTable(spark, f"{folder}/months", MONTHLY_TRADE_SCHEMA)

    def prepare(self, lines_df: DataFrame) -> DataFrame:
        return lines_df.select("line_id", *LINE_FIELDS, "declared_at", "received_at")

    def write_batch(self, batch_df: DataFrame, batch_id: str) -> None:
        days_after_month_end = datediff(
            utc_date("received_at"), last_day(utc_date("declared_at"))
        )
        timing = when(isnull("declared_at"), "undated").when(
            days_after_month_end > GRACE_DAYS, "late"
        )
        # Reading twice is cheaper than caching: the first pass parses only late and undated lines.
        valid_df = kept_lines(
            batch_df.withColumn("timing", timing.otherwise("on_time"))
        )
        store_batch(valid_df.where("timing != 'on_time'"), self.stragglers, batch_id)
        self._months.merge(
            batch_id, self._pieces(valid_df), merge_by_sum("month", "indicator", "sam")
        )

    def current(self) -> DataFrame:
        return self._months.read()

    def _pieces(self, lines_df: DataFrame) -> DataFrame:
        product_totals_df = (
            lines_df.where("timing != 'undated'")
            .groupBy(
                utc_month("declared_at").alias("month"), "indicator", "product_code"
            )
            .agg(
                sum_where("value", "timing = 'on_time'").alias("on_time_value"),
                sum_where("value", "timing = 'late'").alias("late_value"),
                expr("count_if(timing = 'late') AS n_late_lines"),
            )
        )
        allocated_df = allocate(
            product_totals_df, self._links, "on_time_value", "late_value"
        )
        return allocated_df.withColumn("month", month_label("month")).drop(
            "product_code"
        )
