"""Input sources for a sector run: trade, concordance, intermediates and sector map."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from sectorflow.errors import RefusedInput
from sectorflow.ingest.use_classes import read_intermediates
from sectorflow.operators.tariffs import filter_trade, sum_flows
from sectorflow.sources.mappings import (
    mapping_to_document,
    read_document,
    require_mapping,
    parse_sector_maps,
)
from sectorflow.sources.tables import read_concordance, read_trade

# A schedule is a DataFrame or a Parquet path; a sector map is a mapping or a JSON file name.
ScheduleSource = DataFrame | str
MapSource = Mapping[str, Sequence[str]] | str


class SectorInputs(Protocol):
    """Implemented by ``StoredInputs`` for cleaned files and by ``Landing`` for raw tables."""

    spark: SparkSession

    def trade(
        self, years: Iterable[int] | None = None, partners: Iterable[str] | None = None
    ) -> DataFrame:
        """Return the trade table. ``None`` disables a filter; an empty list matches no rows."""

    def concordance(self) -> DataFrame:
        """Return the ``hs6, cpc`` pairs."""

    def intermediates(self) -> DataFrame:
        """Return the ``hs6`` codes of intermediate goods, which may contain duplicates."""

    def map_document(self, name: str | None = None) -> DataFrame:
        """Return ``file_name, body`` for the named sector map, or for the default map."""


@dataclass(frozen=True)
class StoredInputs:
    """Inputs read from the output of the ingest jobs, with an optional default sector map.

    Set ``repeated_flows`` for an external trade table that may contain duplicate flow keys.
    """

    spark: SparkSession
    trade_path: str
    concordance_path: str
    use_classes_path: str
    sector_map_path: str | None = None
    repeated_flows: bool = False

    def trade(
        self, years: Iterable[int] | None = None, partners: Iterable[str] | None = None
    ) -> DataFrame:
        """Read the trade table, optionally filtered by year and partner."""
        trade = filter_trade(read_trade(self.spark, self.trade_path), years, partners)
        return sum_flows(trade) if self.repeated_flows else trade

    def concordance(self) -> DataFrame:
        """Read the concordance table."""
        return read_concordance(self.spark, self.concordance_path)

    def intermediates(self) -> DataFrame:
        """Read the intermediate goods from the use classes file."""
        return read_intermediates(self.spark, self.use_classes_path)

    def map_document(self, name: str | None = None) -> DataFrame:
        """Read the sector map at the given path, or the default map."""
        path = name or self.sector_map_path
        if not path:
            raise RefusedInput(
                "No sector map was named, and these inputs have no default one."
            )
        return read_document(self.spark, path)


def load_sector_map(inputs: SectorInputs, source: MapSource | None) -> DataFrame:
    """Load the entries of an in-memory, named or default sector map; raise if it is invalid."""
    if isinstance(source, Mapping):
        return parse_sector_maps(
            require_mapping(mapping_to_document(inputs.spark, source), "passed in")
        )
    return parse_sector_maps(
        require_mapping(inputs.map_document(source), source or "used by default")
    )
