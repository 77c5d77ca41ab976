"""Sector queries over a landing directory. Files go to ``output`` or a new shared scratch path."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from sectorflow import defaults
from sectorflow.ingest.bound_rates import filter_product_level
from sectorflow.landing import Landing
from sectorflow.operators.allocation import assign_sectors
from sectorflow.operators.fan_out import replicate_rows
from sectorflow.plans import batch, dated, scenarios, schedules, specific_duties
from sectorflow.plans.documents import FLAT_DOCUMENT_SCHEMA, read_result_document
from sectorflow.plans.panel import SectorModel, aggregate_by_class
from sectorflow.plans.run import empty_if_rejected, parse_partner_names, run_sectors
from sectorflow.schemas import SECTOR_RESULT_SCHEMA, TRADE_KEY, WORLD
from sectorflow.sources.mappings import parse_sector_maps, list_valid_maps
from sectorflow.sources.scratch import new_scratch_path
from sectorflow.sources.tables import store


@empty_if_rejected(SECTOR_RESULT_SCHEMA)
def sector_tariffs_world(
    spark: SparkSession, data_dir: str, *, year: int = defaults.YEAR
) -> DataFrame:
    """Compute one year's trade and trade-weighted bound tariffs by sector, across all partners."""
    landing = Landing(spark, data_dir)
    return run_sectors(
        landing, WORLD, year, schedule=filter_product_level(landing.bound_schedule())
    ).rows


@empty_if_rejected(SECTOR_RESULT_SCHEMA)
def sector_tariffs_one_partner(
    spark: SparkSession,
    data_dir: str,
    *,
    partner: str = defaults.PARTNER,
    year: int = defaults.YEAR,
) -> DataFrame:
    """Compute one partner's sector rows at a uniform rate of 100, to isolate the exemption."""
    return run_sectors(Landing(spark, data_dir), [partner], year).rows


@empty_if_rejected(SECTOR_RESULT_SCHEMA)
def sector_tariffs_partner_group(
    spark: SparkSession,
    data_dir: str,
    *,
    partners: str | Sequence[str] = defaults.PARTNER_GROUP,
    year: int = defaults.YEAR,
    sector_map: str = defaults.FINER_SECTOR_MAP,
    output: str | None = None,
) -> DataFrame:
    """Compute combined sector rows for a partner group under applied rates, with no exemptions.

    Applied schedule rows that are invalid for this run are written to ``output``.
    """
    landing = Landing(spark, data_dir)
    partner_names = parse_partner_names(partners)
    schedule, rejected = schedules.split_valid_schedule(
        landing.applied_schedule(), partner_names
    )
    store(rejected, output or new_scratch_path(spark, "rates_left_out"))
    return run_sectors(
        landing,
        partner_names,
        year,
        schedule=schedule,
        sector_map=sector_map,
        exempt_intermediates=False,
    ).rows


@empty_if_rejected(FLAT_DOCUMENT_SCHEMA)
def sector_result_document(
    spark: SparkSession,
    data_dir: str,
    *,
    partners: str | Sequence[str] = defaults.DOCUMENT_PARTNERS,
    year: int = defaults.YEAR,
    output: str | None = None,
) -> DataFrame:
    """Write the JSON document for a run under bound rates and return its flattened contents."""
    landing = Landing(spark, data_dir)
    run = run_sectors(
        landing, partners, year, schedule=filter_product_level(landing.bound_schedule())
    )
    return read_result_document(
        spark, run.write(output or new_scratch_path(spark, "documents"))
    )


def sector_request_batch(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Process all queued run requests."""
    landing = Landing(spark, data_dir)
    return batch.process_request_batch(
        landing,
        landing.table("run_requests"),
        landing.table("scenario_tariffs"),
        landing.map_documents(),
        defaults.SECTOR_MAP,
        output or new_scratch_path(spark, "requests"),
    )


def sector_results_all_maps(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write world sector rows under bound rates for all valid maps, partitioned by map and year."""
    landing = Landing(spark, data_dir)
    sector_maps = parse_sector_maps(landing.map_documents())
    model = SectorModel(
        landing.bound_schedule(),
        landing.concordance(),
        sector_maps,
        landing.intermediates(),
    )
    sector_rows = model.world(landing.trade(), by=["map_file"]).drop("partner_name")
    return store(
        sector_rows, output or new_scratch_path(spark, "sectors"), ["map_file", "year"]
    )


def cpc_sector_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every product class for each valid map, with its matched prefix and sector, if any."""
    landing = Landing(spark, data_dir)
    documents = landing.map_documents()
    classes = landing.concordance().select("cpc").distinct()
    assigned = assign_sectors(classes, parse_sector_maps(documents), by=["map_file"])
    class_map_pairs = replicate_rows(classes, list_valid_maps(documents))
    return class_map_pairs.join(assigned, ["map_file", "cpc"], "left")


def product_trade_tariffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product flow with its applied rate, rate source and exemption flag."""
    landing = Landing(spark, data_dir)
    return landing.rated_trade(landing.applied_schedule()).select(
        *TRADE_KEY,
        "trade_value",
        "scheduled_rate",
        "rate_source",
        "is_exempt",
        "tariff",
    )


def cpc_trade_tariffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trade and applied tariffs by product class, for use with any sector map."""
    landing = Landing(spark, data_dir)
    return aggregate_by_class(
        landing.rated_trade(landing.applied_schedule()), landing.concordance()
    )


def uniform_tariffs(
    spark: SparkSession, data_dir: str, *, year: int = defaults.YEAR
) -> DataFrame:
    """Build a scenario template with a rate of 100 on every product traded in a year."""
    return schedules.build_uniform_schedule(Landing(spark, data_dir).kept_lines([year]))


def flat_partner_tariffs(
    spark: SparkSession,
    data_dir: str,
    *,
    rates: Mapping[str, float] = defaults.FLAT_RATES,
    year: int = defaults.YEAR,
) -> DataFrame:
    """Build a schedule with one flat rate on all imports from each given partner."""
    return schedules.build_flat_schedule(
        Landing(spark, data_dir).kept_lines([year]), rates
    )


def expand_world_rates(
    spark: SparkSession, data_dir: str, *, year: int = defaults.YEAR
) -> DataFrame:
    """Return the applied schedule with its world rates expanded to each partner in a year."""
    landing = Landing(spark, data_dir)
    return schedules.expand_general_rates(
        landing.applied_schedule(), landing.kept_lines([year])
    )


def yearly_tariff_schedules(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Derive the effective rates for each trade year from the rate history.

    Writes ``schedules/year=<year>`` and ``quarantine`` under ``output``.
    """
    landing = Landing(spark, data_dir)
    years = dated.get_trade_years(landing.kept_lines())
    output_dir = output or new_scratch_path(spark, "yearly_schedules")
    return dated.write_yearly_schedules(
        landing.table("dated_tariffs"), years, output_dir
    )


def specific_duty_equivalents(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Return bound rates with weight-based duties as ad valorem equivalents at import prices.

    Writes the rates to ``schedule`` and rejected lines to ``quarantine`` under ``output``.
    """
    landing = Landing(spark, data_dir)
    output_dir = output or new_scratch_path(spark, "duty_equivalents")
    return specific_duties.convert_duties(
        landing.table("bound_duty_lines"), landing.kept_lines(), output_dir
    )


def scenario_tariff_shocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scenario's sector-level tariff shocks relative to the bound rates."""
    landing = Landing(spark, data_dir)
    baseline = landing.model(landing.bound_schedule())
    return scenarios.compute_tariff_shocks(
        landing.table("scenario_tariffs"), landing.trade(), baseline
    )


def bound_rate_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find scenario rates that exceed the bound rate, along with the affected imports."""
    landing = Landing(spark, data_dir)
    return scenarios.find_ceiling_breaches(
        landing.table("scenario_tariffs"),
        landing.kept_lines(),
        landing.bound_schedule(),
    )
