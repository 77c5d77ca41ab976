"""The landing zone: one Parquet table per raw input, cleaned on read."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sectorflow import defaults, schemas
from sectorflow.ingest.bound_rates import clean_bound_rates
from sectorflow.ingest.concordance import clean_concordance
from sectorflow.ingest.customs import clean_trade, kept_lines, select_lines
from sectorflow.ingest.use_classes import (
    classify_by_use,
    get_intermediate_products,
    parse_use_categories,
)
from sectorflow.operators.allocation import sector_links
from sectorflow.operators.tariffs import apply_tariffs
from sectorflow.plans.panel import SectorModel
from sectorflow.sources.mappings import read_document, parse_sector_maps

TABLE_SCHEMAS = {
    "customs_lines": schemas.CUSTOMS_LINES_SCHEMA,
    "customs_revisions": schemas.REVISIONS_SCHEMA,
    "scenario_tariffs": f"scenario_id bigint, {schemas.SCHEDULE_SCHEMA}",
    "run_requests": schemas.REQUESTS_SCHEMA,
    "correlation_workbooks": "workbook_id bigint, file_name string, content binary",
    "bound_rate_lines": "product_code string, value string, line_suffix string",
    "applied_tariffs": schemas.SCHEDULE_SCHEMA,
    "hs_cpc_links": "hs_2017 string, cpc_ver_21 string",
    "hs_correlations": "hs12 string, hs17 string, hs22 string, sitc4 string, bec4 string",
    "mapping_files": "file_name string, kind string, body string",
    "dated_tariffs": f"{schemas.SCHEDULE_SCHEMA}, valid_from bigint, valid_to bigint",
    "bound_duty_lines": schemas.DUTY_LINES_SCHEMA,
}


@dataclass(frozen=True)
class Landing:
    """Lazy views of the tables ``<folder>/<name>.parquet``. No method triggers a Spark job."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of a raw table."""
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a raw table with its declared schema."""
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.path(name))

    def kept_lines(self, years: Iterable[int] | None = None) -> DataFrame:
        """Return valid trade lines. Jobs that need no partner detail aggregate these directly."""
        return kept_lines(select_lines(self.table("customs_lines"), years))

    def trade(
        self, years: Iterable[int] | None = None, partners: Iterable[str] | None = None
    ) -> DataFrame:
        """Return the trade table, optionally filtered by year and partner."""
        return clean_trade(select_lines(self.table("customs_lines"), years, partners))

    def bound_schedule(self) -> DataFrame:
        """Return the bound (ceiling) rates on imports from any partner."""
        return clean_bound_rates(self.table("bound_rate_lines"))

    def applied_schedule(self) -> DataFrame:
        """Return the manually maintained schedule of general and partner rates, unvalidated."""
        return self.table("applied_tariffs")

    def concordance(self) -> DataFrame:
        """Return the mapping from products to product classes."""
        return clean_concordance(self.table("hs_cpc_links"))

    def use_classes(self) -> DataFrame:
        """Return ``category, hs6`` for every end use of every product."""
        return classify_by_use(self.table("hs_correlations"), self._use_categories())

    def intermediates(self) -> DataFrame:
        """Return ``hs6`` of the intermediate goods, possibly with duplicates."""
        return get_intermediate_products(
            self.table("hs_correlations"), self._use_categories()
        )

    def map_documents(self) -> DataFrame:
        """Return all sector map files, including invalid ones."""
        return self.table("mapping_files").where("kind = 'sector_map'")

    def map_document(self, name: str | None = None) -> DataFrame:
        """Return a landed sector map by name, or read ``name`` as a path if it contains a slash."""
        if name and "/" in name:
            return read_document(self.spark, name)
        return self.map_documents().where(
            col("file_name") == (name or defaults.SECTOR_MAP)
        )

    def sector_map(self, name: str | None = None) -> DataFrame:
        """Return the entries of one sector map; empty if the map is invalid."""
        return parse_sector_maps(self.map_document(name))

    def sector_links(self, name: str | None = None) -> DataFrame:
        """Return the product-to-sector links for one sector map."""
        return sector_links(self.concordance(), self.sector_map(name))

    def rated_trade(self, schedule: DataFrame) -> DataFrame:
        """Apply a tariff schedule to the trade table, exempting intermediate goods."""
        return apply_tariffs(self.trade(), schedule, self.intermediates())

    def model(self, schedule: DataFrame) -> SectorModel:
        """Build a sector model for a schedule, using the default map and exempting intermediates."""
        return SectorModel(
            schedule, self.concordance(), self.sector_map(), self.intermediates()
        )

    def _use_categories(self) -> DataFrame:
        is_use_map = col("file_name") == defaults.USE_MAP
        return parse_use_categories(self.table("mapping_files").where(is_use_map))
