"""Data quality reports over a landing directory.

Files are written to ``output``, which defaults to a new scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession

from sectorflow.landing import Landing
from sectorflow.quality import lines, mappings, requests, schedules
from sectorflow.sources.scratch import new_scratch_path
from sectorflow.sources.tables import store


def validate_requests(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Return each request's status and write it to ``output`` with any rejection message."""
    landing = Landing(spark, data_dir)
    validated = requests.check_requests(
        landing.table("run_requests"),
        landing.kept_lines(),
        landing.table("scenario_tariffs"),
        landing.map_documents(),
    )
    statuses = validated.select("request_id", "status", "message")
    return store(statuses, output or new_scratch_path(spark, "request_verdicts")).drop(
        "message"
    )


def validate_schedules(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Return error counts per user schedule and write invalid rows with their errors to ``output``."""
    # Read with the file's own schema, since its columns are the first thing to validate.
    scenarios = spark.read.parquet(Landing(spark, data_dir).path("scenario_tariffs"))
    audit = schedules.ScenarioAudit(scenarios)
    store(audit.offending_rows(), output or new_scratch_path(spark, "schedule_faults"))
    return audit.summary()


def partner_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which of each request's partners exist in the trade data."""
    landing = Landing(spark, data_dir)
    return requests.check_partner_availability(
        landing.table("run_requests"), landing.kept_lines()
    )


def failed_partner_check_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report requested partners missing from the trade data, along with all available partners."""
    landing = Landing(spark, data_dir)
    return requests.report_missing_partners(
        landing.table("run_requests"), landing.kept_lines()
    )


def trade_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sorted partners, years and intermediate codes."""
    landing = Landing(spark, data_dir)
    return requests.list_domains(landing.trade(), landing.intermediates())


def rejected_customs_lines(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Return every rejected customs line with its reason and write the full records to ``output``."""
    raw_lines = Landing(spark, data_dir).table("customs_lines")
    return lines.quarantine_rejected(
        raw_lines, output or new_scratch_path(spark, "rejected_lines")
    )


def partner_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report variant spellings of partner names, whose trade an exact match would miss."""
    return lines.find_name_variants(Landing(spark, data_dir).kept_lines())


def unit_value_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lines whose value per kilogram is an outlier for their product."""
    return lines.find_unit_value_outliers(Landing(spark, data_dir).kept_lines())


def mapping_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the trade that is dropped because it maps to no product class or sector."""
    landing = Landing(spark, data_dir)
    return mappings.compute_mapping_coverage(
        landing.kept_lines(), landing.concordance(), landing.sector_map()
    )


def unmapped_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report traded products that are missing from the concordance."""
    landing = Landing(spark, data_dir)
    return mappings.find_unmapped_products(
        landing.kept_lines(), landing.concordance(), landing.table("hs_correlations")
    )


def multi_mapped_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report products whose trade is split across multiple concordance rows."""
    landing = Landing(spark, data_dir)
    return mappings.find_multi_mapped_products(
        landing.kept_lines(), landing.concordance(), landing.sector_map()
    )


def sector_split_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bounds on each sector's trade if shared products were not split equally."""
    landing = Landing(spark, data_dir)
    return mappings.compute_allocation_bounds(
        landing.kept_lines(), landing.sector_links()
    )


def sector_map_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every map for sectors that have overridden prefixes or can never receive trade."""
    landing = Landing(spark, data_dir)
    return mappings.audit_maps(
        landing.kept_lines(), landing.concordance(), landing.map_documents()
    )


def use_class_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report imported products with zero or multiple end-use categories."""
    landing = Landing(spark, data_dir)
    return mappings.find_ambiguous_end_uses(landing.kept_lines(), landing.use_classes())
