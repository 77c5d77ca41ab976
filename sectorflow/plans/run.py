"""The main entry point: one year's sector trade and tariffs for chosen partners."""

import functools
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from sectorflow.errors import RefusedInput
from sectorflow.functions.text import ASCII_WHITESPACE
from sectorflow.operators.tariffs import OverlapPolicy
from sectorflow.plans.documents import build_yearly_documents
from sectorflow.plans.inputs import (
    MapSource,
    ScheduleSource,
    SectorInputs,
    load_sector_map,
)
from sectorflow.plans.panel import SectorModel, SectorResult, merge_partners
from sectorflow.plans.schedules import build_uniform_schedule
from sectorflow.quality.schedules import require_valid_schedule
from sectorflow.schemas import PARTNER_GROUP, WORLD
from sectorflow.sources.delimited import export
from sectorflow.sources.mappings import write_documents
from sectorflow.sources.scratch import materialize, new_scratch_path
from sectorflow.sources.tables import create_empty_df, create_parameter_table

log = logging.getLogger(__name__)

Query = Callable[..., DataFrame]

# A message quotes this many of the available partners or years, and says where all are listed.
MAX_MESSAGE_VALUES = 250


@dataclass(frozen=True)
class SectorRun(SectorResult):
    """The result of one request."""

    partners: tuple[str, ...]
    year: int

    def document(self) -> DataFrame:
        """The nested result as one row of ``file_name`` and JSON ``body``."""
        year = create_parameter_table(self.rows.sparkSession, {"year": [self.year]})
        return build_yearly_documents(
            self.partners, year, self.rows, self.intermediates
        )

    def write(self, folder: str) -> str:
        """Write the document into a folder, replacing an older one, and return its path."""
        (path,) = write_documents(self.document(), folder)
        return path


def parse_partner_names(partners: str | Sequence[str]) -> tuple[str, ...]:
    """Trimmed names from a comma-separated string or a list. A name with a comma needs the list."""
    names = partners.split(",") if isinstance(partners, str) else partners
    return tuple(name.strip(ASCII_WHITESPACE) for name in names)


@dataclass(frozen=True)
class Available:
    """The partners or years of trade: how many, the first, and the CSV folder that lists all."""

    count: int
    first: list
    path: str

    @classmethod
    def store(cls, inputs: SectorInputs, column: str) -> "Available":
        """Write a column's distinct values, sorted, to the shared folder."""
        values = materialize(inputs.trade().select(column).distinct()).orderBy(column)
        path = new_scratch_path(inputs.spark, f"available_{column}")
        export(values, path)
        return cls(
            values.count(),
            [value for (value,) in values.take(MAX_MESSAGE_VALUES)],
            path,
        )

    def __str__(self) -> str:
        more = " and more" if self.count > len(self.first) else ""
        return f"It has {self.first}{more}; all {self.count} are listed in {self.path}"


@dataclass(frozen=True)
class PartnerCheck:
    """True if no name is ``missing``. Otherwise it also tells which partners are ``available``."""

    missing: list[str]
    available: Available | None = None

    def __bool__(self) -> bool:
        return not self.missing

    def __str__(self) -> str:
        if self:
            return "Trade has all these partners."
        return f"Trade has no partners {self.missing}. {self.available}"


def missing_partners(inputs: SectorInputs, partners: str | Sequence[str]) -> list[str]:
    """The given names that occur in no year's trade. Names in a list are taken untrimmed."""
    names = (
        parse_partner_names(partners)
        if isinstance(partners, str)
        else [n or "" for n in partners]
    )
    return _find_absent_partners(names, inputs.trade(partners=names))


def check_partners(inputs: SectorInputs, partners: str | Sequence[str]) -> PartnerCheck:
    """Whether trade has all the partners of a comma-separated string or a list; never refuses."""
    missing = missing_partners(inputs, partners)
    return PartnerCheck(
        missing, Available.store(inputs, "partner_name") if missing else None
    )


def _find_absent_partners(names: Sequence[str], their_trade: DataFrame) -> list[str]:
    present = {
        name for (name,) in their_trade.select("partner_name").distinct().collect()
    }
    return [name for name in names if name not in present]


def load_requested_trade(
    inputs: SectorInputs, names: Sequence[str], year: int
) -> DataFrame:
    """The year's trade with the named partners; refuses names or a year that trade lacks.

    The source is read once and the checks use that extract. Other years and partners are looked
    at only when something requested is not in it.
    """
    if not names:
        raise RefusedInput("No partner was named.")
    is_world = list(names) == [WORLD]
    trade = materialize(inputs.trade([year], None if is_world else names))
    idle = [] if is_world else _find_absent_partners(names, trade)
    if idle and not (check := check_partners(inputs, idle)):
        raise RefusedInput(str(check))
    if (is_world or idle) and trade.isEmpty() and inputs.trade([year]).isEmpty():
        raise RefusedInput(
            f"Trade has no year {year}. {Available.store(inputs, 'year')}"
        )
    return trade


def run_sectors(
    inputs: SectorInputs,
    partners: str | Sequence[str],
    year: int,
    *,
    schedule: ScheduleSource | None = None,
    sector_map: MapSource | None = None,
    exempt_intermediates: bool = True,
    on_overlap: OverlapPolicy = "override",
) -> SectorRun:
    """Check a request and work out its trade value and weighted tariff per sector.

    ``partners`` is a name, a comma-separated string or a list. One partner keeps its name, several
    are merged as ``AGG_COUNTRY``, and a lone ``WORLD`` merges all. Without a ``schedule`` every
    flow has a rate of 100, which shows the effect of exempting intermediates by itself.

    Raises ``RefusedInput`` for an unknown partner or year, a faulty schedule or an unusable map.
    """
    names = parse_partner_names(partners)
    entries = load_sector_map(inputs, sector_map)
    if isinstance(schedule, str):
        schedule = inputs.spark.read.parquet(schedule)
    if schedule is not None:
        schedule = require_valid_schedule(schedule, names)
    trade = load_requested_trade(inputs, names, year)

    intermediates = inputs.intermediates()
    model = SectorModel(
        build_uniform_schedule(trade) if schedule is None else schedule,
        inputs.concordance(),
        entries,
        intermediates if exempt_intermediates else None,
        on_overlap,
    )
    rows = model.panel(trade)
    if names == (WORLD,):
        rows = merge_partners(rows, WORLD)
    elif len(names) > 1:
        rows = merge_partners(rows, PARTNER_GROUP)
    return SectorRun(rows, intermediates.distinct(), names, year)


def empty_if_rejected(schema: str) -> Callable[[Query], Query]:
    """Let a query answer a refused request by logging the reason and returning no rows."""

    def decorate(query: Query) -> Query:
        @functools.wraps(query)
        def answer(spark: SparkSession, *args, **kwargs) -> DataFrame:
            try:
                return query(spark, *args, **kwargs)
            except RefusedInput as reason:
                log.error("%s was refused: %s", query.__name__, reason)
                return create_empty_df(spark, schema)

        return answer

    return decorate
