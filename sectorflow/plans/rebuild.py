"""Full rebuild from raw files, in resumable stages. Completed stages are skipped on restart."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sectorflow import schemas
from sectorflow.ingest.bound_rates import ingest_bound_tariffs, filter_product_level
from sectorflow.ingest.concordance import ingest_concordance
from sectorflow.ingest.customs import ingest_trade
from sectorflow.ingest.use_classes import ingest_use_classes, read_correlations
from sectorflow.plans.documents import build_yearly_documents
from sectorflow.plans.inputs import StoredInputs
from sectorflow.plans.panel import build_panel, merge_partners
from sectorflow.sources import files
from sectorflow.sources.mappings import read_document, require_mapping, write_documents
from sectorflow.sources.scratch import expiring_steps
from sectorflow.sources.tables import read_schedule, store
from sectorflow.warehouse.catalog import (
    DATABASE,
    get_database_location,
    register_bound_rates,
    register_trade,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RawFiles:
    """Paths of the raw input files. ``correlations`` is an ``.xlsx`` workbook or CSV."""

    customs: str
    bound_rates: str
    concordance: str
    correlations: str
    use_map: str
    sector_map: str


def built_inputs(spark: SparkSession, rebuild_dir: str) -> StoredInputs:
    """Return the cleaned inputs in ``rebuild_dir``, using its sector map as the default."""
    map_files = files.list_names(spark, f"{rebuild_dir}/sector_map")
    return StoredInputs(
        spark,
        trade_path=f"{rebuild_dir}/trade/table",
        concordance_path=f"{rebuild_dir}/concordance/table",
        use_classes_path=f"{rebuild_dir}/use_classes/use_classes.json",
        sector_map_path=(
            f"{rebuild_dir}/sector_map/{map_files[0]}" if map_files else None
        ),
    )


def get_bound_schedule_path(rebuild_dir: str) -> str:
    """Return the path of a rebuild's bound rates, stored as a valid schedule for sector runs."""
    return f"{rebuild_dir}/ceilings/schedule"


def publish_rebuild(
    spark: SparkSession, rebuild_dir: str, database: str = DATABASE
) -> None:
    """Register a rebuild's trade and bound rates in the catalog without modifying ``rebuild_dir``.

    The bound rates are copied because later rate deployments write to the table's location.
    """
    register_trade(spark, built_inputs(spark, rebuild_dir).trade_path, database)
    table_path = f"{get_database_location(spark, database)}/bound_rates_data"
    store(
        read_schedule(spark, f"{rebuild_dir}/bound_rates/table").select(
            "product_code", "value"
        ),
        table_path,
    )
    register_bound_rates(spark, table_path, database)


@dataclass(frozen=True)
class Rebuild:
    """A rebuild into ``folder``. Run it again to resume; use a new folder for new raw files.

    Each stage writes to a hidden staging directory that is renamed on success, so a stage's output
    directory is its only completion marker. Disable ``line_breaks`` if none of the three CSV
    inputs has multiline fields; large files can then be split and read in parallel.
    """

    spark: SparkSession
    raw: RawFiles
    folder: str
    database: str = DATABASE
    line_breaks: bool = True

    @property
    def inputs(self) -> StoredInputs:
        """The cleaned inputs, ready for further sector runs."""
        return built_inputs(self.spark, self.folder)

    def run(self) -> DataFrame:
        """Run pending stages, stopping at the first failure; return world rows for all years."""
        self._clean("trade", ingest_trade, self.raw.customs)
        self._clean("bound_rates", ingest_bound_tariffs, self.raw.bound_rates)
        self._clean("concordance", ingest_concordance, self.raw.concordance)
        self._stage("use_classes", self._classify)
        self._stage("sector_map", self._keep_sector_map)
        self._stage("ceilings", self._derive_ceilings)
        # Always publish, since a restarted session may have an empty catalog.
        publish_rebuild(self.spark, self.folder, self.database)
        self._stage("sectors", self._roll_up)
        self._stage("documents", self._write_documents)
        return self._sectors()

    def _stage(self, name: str, build: Callable[[str], object]) -> None:
        final_dir = f"{self.folder}/{name}"
        if files.exists(self.spark, final_dir):
            log.info("Keeping finished stage %s.", name)
            return
        with files.draft_folder(self.spark, self.folder) as staging_dir, expiring_steps(
            self.spark
        ):
            build(f"{staging_dir}/{name}")
            files.rename(self.spark, f"{staging_dir}/{name}", final_dir)

    def _clean(
        self, name: str, ingest: Callable[..., DataFrame], source_path: str
    ) -> None:
        run_ingest = partial(
            ingest, self.spark, source_path, line_breaks=self.line_breaks
        )
        self._stage(
            name,
            lambda output_dir: run_ingest(
                f"{output_dir}/table", f"{output_dir}/quarantine"
            ),
        )

    def _classify(self, output_dir: str) -> None:
        correlations = read_correlations(self.spark, self.raw.correlations)
        ingest_use_classes(
            correlations, self.raw.use_map, f"{output_dir}/use_classes.json"
        )

    def _keep_sector_map(self, output_dir: str) -> None:
        path = self.raw.sector_map
        write_documents(
            require_mapping(read_document(self.spark, path), path), output_dir
        )

    def _derive_ceilings(self, output_dir: str) -> None:
        bound_rates = read_schedule(self.spark, f"{self.folder}/bound_rates/table")
        filter_product_level(bound_rates).write.parquet(f"{output_dir}/schedule")

    def _roll_up(self, output_dir: str) -> None:
        panel = build_panel(self.inputs, get_bound_schedule_path(self.folder))
        merge_partners(panel.rows).write.parquet(output_dir)

    def _sectors(self) -> DataFrame:
        return self.spark.read.schema(schemas.SECTOR_RESULT_SCHEMA).parquet(
            f"{self.folder}/sectors"
        )

    def _write_documents(self, output_dir: str) -> None:
        years = self.inputs.trade().select("year").distinct()
        intermediates = self.inputs.intermediates()
        documents = build_yearly_documents(
            [schemas.WORLD], years, self._sectors(), intermediates
        )
        write_documents(documents, output_dir)
