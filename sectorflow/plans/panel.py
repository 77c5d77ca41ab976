"""Trade value and trade-weighted tariff per direction, year, partner and sector.

    rated flows -> split equally over product classes -> roll up to classes
                -> longest-prefix match on sector map -> roll up to sectors -> merge partners

The aggregations accept multiple ``rates`` columns, so comparisons scan trade only once.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from sectorflow.operators.allocation import allocate, assign_sectors, build_class_links
from sectorflow.operators.rollup import roll_up
from sectorflow.operators.tariffs import OverlapPolicy, apply_tariffs, filter_imports
from sectorflow.plans.inputs import (
    MapSource,
    ScheduleSource,
    SectorInputs,
    load_sector_map,
)
from sectorflow.schemas import EXPORTS, PARTNER_KEY, SECTOR_KEY, WORLD
from sectorflow.sources.tables import cast_to_schedule, read_schedule


@dataclass(frozen=True)
class SectorResult:
    """A run's sector ``rows`` and its ``intermediates``, whether or not they were exempted."""

    rows: DataFrame
    intermediates: DataFrame

    @property
    def imports(self) -> DataFrame:
        """The import rows."""
        return filter_imports(self.rows)

    @property
    def exports(self) -> DataFrame:
        """The export rows."""
        return self.rows.where(f"indicator = '{EXPORTS}'")


def aggregate_by_class(
    rated_flows: DataFrame,
    concordance: DataFrame,
    rates: Sequence[str] = ("tariff",),
    totals: Sequence[str] = (),
    apart: Sequence[str] = (),
) -> DataFrame:
    """Aggregate rated flows by product class, dropping products missing from the concordance."""
    allocated = allocate(
        rated_flows, build_class_links(concordance), "trade_value", *totals
    )
    return roll_up(allocated, [*apart, *PARTNER_KEY, "cpc"], rates, totals)


def aggregate_by_sector(
    rated_flows: DataFrame,
    concordance: DataFrame,
    sector_map: DataFrame,
    *,
    by: Sequence[str] = (),
    rates: Sequence[str] = ("tariff",),
    totals: Sequence[str] = (),
    apart: Sequence[str] = (),
) -> DataFrame:
    """Aggregate rated flows by sector.

    Pass ``by=["map_file"]`` to process multiple maps at once. ``apart`` lists extra grouping
    columns that distinguish unioned trade tables.
    """
    class_totals = aggregate_by_class(rated_flows, concordance, rates, totals, apart)
    with_sectors = class_totals.join(assign_sectors(concordance, sector_map, by), "cpc")
    return roll_up(with_sectors, [*apart, *by, *SECTOR_KEY], rates, totals)


def merge_partners(
    panel: DataFrame,
    label: str = WORLD,
    *,
    by: Sequence[str] = (),
    rates: Sequence[str] = ("tariff",),
) -> DataFrame:
    """Aggregate all partners' sector rows under ``label``, weighting each direction separately."""
    return roll_up(
        panel.withColumn("partner_name", lit(label)), [*by, *SECTOR_KEY], rates
    )


@dataclass(frozen=True)
class SectorModel:
    """Reference data and settings for sector results. Without intermediates, nothing is exempt."""

    schedule: DataFrame
    concordance: DataFrame
    sector_map: DataFrame
    intermediates: DataFrame | None = None
    on_overlap: OverlapPolicy = "override"

    def panel(self, trade: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Compute sector rows per partner. Sectors without trade are omitted."""
        rated_flows = apply_tariffs(
            trade, self.schedule, self.intermediates, self.on_overlap
        )
        return aggregate_by_sector(
            rated_flows, self.concordance, self.sector_map, by=by
        )

    def world(self, trade: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Compute sector rows aggregated across all partners."""
        return merge_partners(self.panel(trade, by), by=by)


def build_panel(
    inputs: SectorInputs,
    schedule: ScheduleSource,
    sector_map: MapSource | None = None,
    *,
    years: Iterable[int] | None = None,
    partners: Iterable[str] | None = None,
    exempt_intermediates: bool = True,
    on_overlap: OverlapPolicy = "override",
) -> SectorResult:
    """Build per-partner sector rows for any years and partners, without validating the schedule."""
    is_dataframe = isinstance(schedule, DataFrame)
    intermediates = inputs.intermediates()
    model = SectorModel(
        (
            cast_to_schedule(schedule)
            if is_dataframe
            else read_schedule(inputs.spark, schedule)
        ),
        inputs.concordance(),
        load_sector_map(inputs, sector_map),
        intermediates if exempt_intermediates else None,
        on_overlap,
    )
    return SectorResult(
        model.panel(inputs.trade(years, partners)), intermediates.distinct()
    )
