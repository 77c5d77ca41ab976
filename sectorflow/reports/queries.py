"""Report queries over a landing directory. Files are written to ``output`` or a new scratch path."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from sectorflow import defaults
from sectorflow.ingest.customs import kept_lines
from sectorflow.landing import Landing
from sectorflow.plans.dated import get_effective_rates, get_trade_years
from sectorflow.plans.run import empty_if_rejected, load_requested_trade
from sectorflow.plans.schedules import build_flat_schedule
from sectorflow.reports import comparisons, duties, editions, history, structure
from sectorflow.sources.mappings import parse_sector_maps
from sectorflow.sources.scratch import materialize, new_scratch_path
from sectorflow.sources.tables import store

RECONCILIATION_SCHEMA = (
    "sam string, trade_value_joint double, tariff_joint double, trade_value_manual double, "
    "tariff_manual double, is_match boolean, all_match boolean"
)


@empty_if_rejected(RECONCILIATION_SCHEMA)
def reconcile_partners(
    spark: SparkSession,
    data_dir: str,
    *,
    rates: Mapping[str, float] = defaults.FLAT_RATES,
    year: int = defaults.YEAR,
) -> DataFrame:
    """Check that per-partner runs at flat rates, once rolled up, match a joint run."""
    landing = Landing(spark, data_dir)
    trade = load_requested_trade(landing, list(rates), year)
    return comparisons.reconcile(
        trade, landing.model(build_flat_schedule(trade, rates)), list(rates)
    )


def partner_breakdown(
    spark: SparkSession,
    data_dir: str,
    *,
    rates: Mapping[str, float] = defaults.FLAT_RATES,
    year: int = defaults.YEAR,
) -> DataFrame:
    """Compare two partners' imports and flat tariffs by sector, with the trade-weighted tariff."""
    partner_a, partner_b = rates
    landing = Landing(spark, data_dir)
    trade = materialize(landing.trade([year], rates))
    panel = landing.model(build_flat_schedule(trade, rates)).panel(trade)
    return comparisons.pivot_by_partner(panel, {"a": partner_a, "b": partner_b})


def compare_schedules(
    spark: SparkSession, data_dir: str, *, year: int = defaults.YEAR
) -> DataFrame:
    """Compare uniform and bound import tariffs, ranking sectors by intermediate share."""
    landing = Landing(spark, data_dir)
    return comparisons.compare_uniform_to_bound(
        landing.trade([year]), landing.model(landing.bound_schedule())
    )


def intermediate_effect(
    spark: SparkSession, data_dir: str, *, year: int = defaults.YEAR
) -> DataFrame:
    """Return each sector's bound tariff with and without the exemption for intermediate goods."""
    landing = Landing(spark, data_dir)
    effect = comparisons.compute_exemption_effect(
        landing.trade([year]), landing.model(landing.bound_schedule())
    )
    return effect.drop("year", "partner_name")


def dual_use_tariff_effect(
    spark: SparkSession, data_dir: str, *, year: int = defaults.YEAR
) -> DataFrame:
    """Return import tariffs with and without the exemption for goods that have another end use."""
    landing = Landing(spark, data_dir)
    model = landing.model(landing.bound_schedule())
    effect = comparisons.compute_dual_use_effect(
        landing.trade([year]), model, landing.use_classes()
    )
    return effect.drop("indicator", "year", "partner_name")


def count_extreme_sectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count import sectors with only intermediate goods, or with none, per sector map and year."""
    landing = Landing(spark, data_dir)
    sector_maps = parse_sector_maps(landing.map_documents())
    return comparisons.extreme_sectors(
        landing.trade(), landing.concordance(), sector_maps, landing.intermediates()
    )


def overlap_double_counting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare true sector totals with trade counted once per matching applied rate."""
    landing = Landing(spark, data_dir)
    return comparisons.measure_double_counting(
        landing.trade(), landing.model(landing.applied_schedule())
    )


def implied_duty_by_partner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly import duty per partner: as applied, without exemptions and at world rates."""
    landing = Landing(spark, data_dir)
    return duties.compute_duty_by_partner(
        landing.rated_trade(landing.applied_schedule())
    )


def sector_tariff_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bound rate statistics per import sector, and the value of trade with no rate."""
    landing = Landing(spark, data_dir)
    return duties.compute_rate_profile(
        landing.kept_lines(), landing.bound_schedule(), landing.sector_links()
    )


def top_tariff_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by duty per year and import sector."""
    landing = Landing(spark, data_dir)
    return duties.get_top_duty_products(
        landing.rated_trade(landing.applied_schedule()), landing.sector_links()
    )


def sector_end_use_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sector's trade by end-use category."""
    landing = Landing(spark, data_dir)
    return structure.split_by_end_use(
        landing.kept_lines(), landing.sector_links(), landing.use_classes()
    )


def sector_crosswalk(
    spark: SparkSession,
    data_dir: str,
    *,
    from_map: str = defaults.SECTOR_MAP,
    to_map: str = defaults.FINER_SECTOR_MAP,
) -> DataFrame:
    """Return the trade-weighted crosswalk from one sector map to another."""
    landing = Landing(spark, data_dir)
    return structure.build_crosswalk(
        landing.kept_lines(),
        landing.concordance(),
        landing.sector_map(from_map),
        landing.sector_map(to_map),
    )


def sector_trade_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return imports, exports and the trade balance per year, partner and sector."""
    landing = Landing(spark, data_dir)
    return structure.compute_trade_balance(landing.kept_lines(), landing.sector_links())


def top_partners_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sector's top five partners and its partner concentration index."""
    landing = Landing(spark, data_dir)
    return structure.get_top_partners(landing.kept_lines(), landing.sector_links())


def sector_growth_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each sector's year-over-year change into continuing, new and ended flows."""
    landing = Landing(spark, data_dir)
    return structure.compute_growth_margins(landing.trade(), landing.sector_links())


def sector_tariff_change_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each sector's yearly tariff change into product, partner and rate effects."""
    landing = Landing(spark, data_dir)
    trade = materialize(landing.trade())
    schedules = get_effective_rates(
        landing.table("dated_tariffs"), get_trade_years(trade)
    )
    return history.decompose_tariff_changes(
        trade, schedules, landing.sector_links(), landing.intermediates()
    )


def sector_result_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return year-end snapshots of world sector trade and bound tariffs."""
    landing = Landing(spark, data_dir)
    lines = landing.table("customs_lines")
    revisions = landing.table("customs_revisions")
    return history.compute_sector_vintages(
        lines, revisions, landing.model(landing.bound_schedule())
    )


def hs_hierarchy_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return control totals at every level of the product hierarchy."""
    return structure.compute_hierarchy_totals(Landing(spark, data_dir).trade())


def retained_imports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sector's re-exports, which cleaning normally drops, and its retained imports."""
    landing = Landing(spark, data_dir)
    lines = kept_lines(landing.table("customs_lines"), keep_reexports=True)
    return structure.compute_net_imports(lines, landing.sector_links())


def recover_revised_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sector trade recovered by mapping HS 2022 codes to their HS 2017 predecessors."""
    landing = Landing(spark, data_dir)
    return editions.compute_recovered_trade(
        landing.kept_lines(),
        landing.concordance(),
        landing.sector_links(),
        landing.table("hs_correlations"),
    )


def sector_tariffs_recoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly world sector rows at bound rates, after converting HS 2022 codes to HS 2017."""
    landing = Landing(spark, data_dir)
    correlations = landing.table("hs_correlations")
    trade = editions.convert_trade_to_hs17(
        landing.kept_lines(), landing.concordance(), correlations
    )
    return landing.model(landing.bound_schedule()).world(trade)


def transpose_bound_rates(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Return bound rates transposed to newer HS codes and write them to ``output`` as a schedule."""
    landing = Landing(spark, data_dir)
    rates = materialize(
        editions.transposed_rates(
            landing.kept_lines(),
            landing.bound_schedule(),
            landing.table("hs_correlations"),
        )
    )
    store(
        editions.build_transposed_schedule(rates),
        output or new_scratch_path(spark, "transposed_schedule"),
    )
    return rates


def code_families(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Group codes linked by splits and merges, and write trade aggregated by family to ``output``."""
    landing = Landing(spark, data_dir)
    correlations = landing.table("hs_correlations")
    trade = materialize(landing.trade())
    family_roots = editions.compute_family_roots(correlations)
    store(
        editions.aggregate_by_family(trade, family_roots),
        output or new_scratch_path(spark, "family_trade"),
    )
    return editions.describe_families(trade, correlations, family_roots)
