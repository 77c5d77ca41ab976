"""Test reports against hand-calculated results on a small synthetic landing directory.

Imports in 2023:   FARM   VELMORA 100 horses + 100 meat     TASKARIA 300 horses
                   FOOD   VELMORA 100 meat                  TASKARIA 100 fish
                   METAL  VELMORA 300 steel                 TASKARIA 100 tools
plus 50 ponies from TASKARIA, under a newer HS code for horses that is not in the concordance.
"""

import json
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import col

from sectorflow import Landing, SectorModel, run_sectors
from sectorflow.landing import TABLE_SCHEMAS
from sectorflow.queries import QUERIES
from sectorflow.reports.comparisons import reconcile
from tests.support import assert_rows_equal, write_parquet_table

A, B = "VELMORA", "TASKARIA"
HORSES, PONIES, MEAT, FISH, STEEL, TOOLS = (
    "010121 010129 020110 030111 720810 720820".split()
)
CUSTOMS_LINES = [
    ("Imports", 2022, A, HORSES, 50),
    ("Imports", 2022, B, MEAT, 100),
    ("Imports", 2023, A, HORSES, 100),
    ("Imports", 2023, A, MEAT, 200),
    ("Imports", 2023, A, STEEL, 300),
    ("Imports", 2023, B, HORSES, 300),
    ("Imports", 2023, B, PONIES, 50),
    ("Imports", 2023, B, FISH, 100),
    ("Imports", 2023, B, TOOLS, 100),
    ("Exports", 2023, A, STEEL, 100),
    ("Rexports", 2023, A, STEEL, 40),
]
CPC_CODES_BY_PRODUCT = {
    HORSES: [2131],
    MEAT: [2111, 21111],
    FISH: [21221],
    STEEL: [41211],
    TOOLS: [41212],
}
BOUND_RATES = {HORSES: "10", MEAT: "20", STEEL: "30", TOOLS: "40"}
MAPPINGS = [
    ("end_use.json", "use_map", {"Intermediate": ["22"], "Household": ["61"]}),
    (
        "sectors_default.json",
        "sector_map",
        {"FARM": ["0"], "FOOD": ["2"], "METAL": ["4"]},
    ),
    ("sectors_medium.json", "sector_map", {"RAW": ["0"], "MADE": ["2", "4"]}),
]


def year_end(year):
    return datetime(year, 12, 31, 23, 59, tzinfo=UTC)


LANDING_TABLES = {
    "customs_lines": [
        (
            line_id,
            direction,
            str(year),
            partner,
            f"{code}00",
            str(value),
            "",
            10.0,
            None,
            year_end(year),
        )
        for line_id, (direction, year, partner, code, value) in enumerate(CUSTOMS_LINES)
    ],
    "customs_revisions": [
        (1, 0, "upsert", "Imports", "2022", A, f"{HORSES}00", "80", year_end(2025)),
        (2, 1, "delete", None, None, None, None, None, year_end(2025)),
    ],
    "hs_cpc_links": [
        (code, str(cpc))
        for code in CPC_CODES_BY_PRODUCT
        for cpc in CPC_CODES_BY_PRODUCT[code]
    ],
    "hs_correlations": [
        (None, HORSES, PONIES, None, "61"),
        (None, STEEL, STEEL, None, "22"),
        (None, TOOLS, TOOLS, None, "22"),
        (None, TOOLS, TOOLS, None, "61"),
    ],
    "mapping_files": [(name, kind, json.dumps(body)) for name, kind, body in MAPPINGS],
    "bound_rate_lines": list(BOUND_RATES.items()),
    "applied_tariffs": [
        ("Imports", "WORLD", HORSES, 8.0),
        ("Imports", B, HORSES, 2.0),
        ("Imports", "WORLD", MEAT, 10.0),
        ("Imports", "WORLD", STEEL, 5.0),
    ],
    "scenario_tariffs": [
        (1, "Imports", "WORLD", HORSES, 25.0),
        (1, "Imports", A, HORSES, 0.0),
    ],
    "dated_tariffs": [
        ("Imports", "WORLD", HORSES, 6.0, 2020, None),
        ("Imports", "WORLD", HORSES, 10.0, 2021, 2022),
        ("Imports", B, HORSES, 4.0, 2022, 9999),
        ("Imports", B, HORSES, 9.0, 2022, None),
        ("Imports", "WORLD", MEAT, 20.0, 2020, None),
        ("Imports", "WORLD", MEAT, 0.0, 2023, 2022),
    ],
    "bound_duty_lines": [
        ("10121", "1", 5.0, 2.0, "kg", None),
        (HORSES, "2", 30.0, 100.0, "100 kg", "higher"),
        (HORSES, "3", 30.0, 500.0, "t", "lower"),
        (HORSES, "4", 30.0, 1.0, "piece", "plus"),
        ("010199", "1", None, 3.0, "kg", None),
        ("550000", "1", 5.0, 3.0, "kg", None),
        ("999999", "1", 5.0, None, None, None),
        ("", "1", 5.0, None, None, None),
    ],
    "run_requests": [
        (1, f" {A} ,X,WORLD,X", None),
        (2, None, [f" {B}", None]),
        (3, B, None),
    ],
}
IMPORTS_2023 = "indicator = 'Imports' AND year = 2023"


def expected_swiss_cut(linear_term):
    """Return the Swiss formula coefficient for FARM and its maximum rate after the cut.

    The coefficient solves ``9a^2 - linear_term * a - 4200 = 0``. The maximum rate before the
    cut is 20.
    """
    coefficient = (linear_term + (linear_term**2 + 4 * 9 * 4200) ** 0.5) / 18
    return coefficient, 20 * coefficient / (coefficient + 20)


# Maps (query name, filter condition) to the expected rows, excluding the filter columns.
EXPECTED = {
    ("reconcile_partners", "true"): [
        ("FARM", 500.0, 16.0, 500.0, 16.0, True, True),
        ("FOOD", 200.0, 15.0, 200.0, 15.0, True, True),
        ("METAL", 400.0, 0.0, 400.0, 0.0, True, True),
    ],
    ("partner_breakdown", "true"): [
        ("FARM", 200.0, 10.0, 300.0, 20.0, 16.0),
        ("FOOD", 100.0, 10.0, 100.0, 20.0, 15.0),
        ("METAL", 300.0, 0.0, 100.0, 0.0, 0.0),
    ],
    ("compare_schedules", "true"): [
        ("METAL", 0.0, 0.0, 100.0, 1),
        ("FARM", 100.0, 12.0, 0.0, 2),
        ("FOOD", 100.0, 10.0, 0.0, 3),
    ],
    ("intermediate_effect", "true"): [
        ("Imports", "FARM", 500.0, 12.0, 12.0),
        ("Imports", "FOOD", 200.0, 10.0, 10.0),
        ("Imports", "METAL", 400.0, 0.0, 32.5),
        ("Exports", "METAL", 100.0, 0.0, 0.0),
    ],
    ("dual_use_tariff_effect", "sam = 'METAL'"): [(400.0, 0.0, 10.0)],
    ("count_extreme_sectors", "year = 2023"): [
        ("sectors_default.json", 3, 1, 2),
        ("sectors_medium.json", 2, 0, 1),
    ],
    ("scenario_tariff_shocks", "true"): [
        (1, 2022, "FARM", 15.0, 10.0, 110 / 115),
        (1, 2023, "FARM", 12.0, 19.0, 119 / 112),
    ],
    ("bound_rate_breaches", "true"): [(1, "WORLD", HORSES, 25.0, 10.0, 450.0)],
    ("calibrate_tariff_cut", "true"): [
        (2022, "FARM", 15.0, *expected_swiss_cut(230)),
        (2023, "FARM", 12.0, *expected_swiss_cut(130)),
        (2022, "FOOD", 20.0, 140 / 3, 14.0),
        (2023, "FOOD", 10.0, 140 / 3, 14.0),
    ],
    ("implied_duty_by_partner", "year = 2023"): [
        (A, 600.0, 28.0, 43.0, 28.0),
        (B, 550.0, 6.0, 6.0, 24.0),
    ],
    ("sector_tariff_profile", "year = 2023"): [
        ("FARM", 2, 0, 0.0, 0, 1, 15.0, 15.0, 20.0),
        ("FOOD", 2, 1, 100.0, 0, 1, 20.0, 20.0, 20.0),
        ("METAL", 2, 0, 0.0, 0, 2, 35.0, 35.0, 40.0),
    ],
    ("top_tariff_contributors", "year = 2023"): [
        ("FARM", HORSES, 1, 14.0, 14 / 24),
        ("FARM", MEAT, 2, 10.0, 10 / 24),
        ("FOOD", MEAT, 1, 10.0, 1.0),
    ],
    ("sector_end_use_split", IMPORTS_2023): [
        ("FARM", "Household", 400.0, 0.8),
        ("FARM", "(none)", 100.0, 0.2),
        ("FOOD", "(none)", 200.0, 1.0),
        ("METAL", "Intermediate", 350.0, 0.875),
        ("METAL", "Household", 50.0, 0.125),
    ],
    ("sector_crosswalk", IMPORTS_2023): [
        ("FARM", "RAW", 500.0, 1.0),
        ("FOOD", "MADE", 200.0, 1.0),
        ("METAL", "MADE", 400.0, 1.0),
    ],
    ("sector_trade_balance", "sam = 'METAL'"): [
        (2023, A, 300.0, 100.0, -200.0, 0.5),
        (2023, B, 100.0, 0.0, -100.0, 0.0),
    ],
    ("top_partners_by_sector", IMPORTS_2023): [
        ("FARM", B, 1, 300.0, 0.6, 0.52),
        ("FARM", A, 2, 200.0, 0.4, 0.52),
        ("FOOD", B, 1, 100.0, 0.5, 0.5),
        ("FOOD", A, 2, 100.0, 0.5, 0.5),
        ("METAL", A, 1, 300.0, 0.75, 0.625),
        ("METAL", B, 2, 100.0, 0.25, 0.625),
    ],
    ("sector_growth_margins", IMPORTS_2023): [
        ("FARM", 50.0, 100.0, 400.0, 50.0, 5.0),
        ("FOOD", 0.0, 0.0, 200.0, 50.0, 4.0),
        ("METAL", 0.0, 0.0, 400.0, 0.0, None),
    ],
    ("hs_hierarchy_totals", f"{IMPORTS_2023} AND digits = 2"): [
        ("01", 450.0, 2, 2),
        ("02", 200.0, 1, 1),
        ("03", 100.0, 1, 1),
        ("72", 400.0, 2, 2),
    ],
    ("retained_imports", "sam = 'METAL'"): [(2023, 400.0, 40.0, 360.0, 0.1)],
    ("sector_split_bounds", IMPORTS_2023): [
        ("FARM", 500.0, 400.0, 600.0, 1),
        ("FOOD", 200.0, 100.0, 300.0, 1),
        ("METAL", 400.0, 400.0, 400.0, 0),
    ],
    ("sector_tariffs_recoded", f"{IMPORTS_2023} AND sam = 'FARM'"): [
        ("WORLD", 550.0, 6500 / 550)
    ],
    ("sector_tariff_change_sources", "true"): [
        ("Imports", 2023, "FARM", 15.0, 7.6, -3.0, -3.6, -0.8),
        ("Imports", 2023, "FOOD", 20.0, 10.0, -10.0, 0.0, 0.0),
    ],
    ("sector_result_vintages", "indicator = 'Imports' AND year = 2022"): [
        (2022, "FARM", 100.0, 15.0, None, None),
        (2022, "FOOD", 50.0, 20.0, None, None),
        (2023, "FARM", 100.0, 15.0, 100.0, 15.0),
        (2023, "FOOD", 50.0, 20.0, 50.0, 20.0),
        (2025, "FARM", 80.0, 10.0, 100.0, 15.0),
    ],
    ("failed_partner_check_report", "n_available = 2"): [
        ("missing", 1, 1, "X"),
        ("missing", 1, 2, "WORLD"),
        ("missing", 1, 3, "X"),
        ("missing", 2, 1, f" {B}"),
        ("missing", 2, 2, ""),
        ("available", 0, 1, B),
        ("available", 0, 2, A),
    ],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    landing_dir = tmp_path_factory.mktemp("by_hand")
    for name, rows in LANDING_TABLES.items():
        write_parquet_table(landing_dir / f"{name}.parquet", TABLE_SCHEMAS[name], rows)
    return str(landing_dir)


@pytest.mark.parametrize(
    ("name", "condition"), EXPECTED, ids=[name for name, _ in EXPECTED]
)
def test_report_matches_expected_rows(spark, folder, name, condition):
    result_df = QUERIES[name](spark, folder).where(condition)
    assert_rows_equal(result_df.drop(*condition.split()), EXPECTED[name, condition])


def test_crosswalk_splits_broad_sector_by_trade_share(spark, folder):
    map_kwargs = {"from_map": "sectors_medium.json", "to_map": "sectors_default.json"}
    crosswalk_df = QUERIES["sector_crosswalk"](spark, folder, **map_kwargs).where(
        "from_sam = 'MADE'"
    )
    assert_rows_equal(
        crosswalk_df.where(IMPORTS_2023)["to_sam", "weight"],
        [("FOOD", 1 / 3), ("METAL", 2 / 3)],
    )


def test_reconcile_flags_incorrect_multi_partner_run(spark, folder):
    class FaultyMultiPartnerModel(SectorModel):
        def panel(self, trade, by=()):
            is_multi_partner = trade.select("partner_name").distinct().count() > 1
            return super().panel(
                trade.where(col("product_code") != FISH) if is_multi_partner else trade
            )

    landing = Landing(spark, folder)
    faulty_model = FaultyMultiPartnerModel(
        **vars(landing.model(landing.bound_schedule()))
    )
    assert_rows_equal(
        reconcile(landing.trade([2023]), faulty_model, [A, B]).select(
            "sam", "is_match", "all_match"
        ),
        [("FARM", True, False), ("FOOD", False, False), ("METAL", True, False)],
    )


def test_yearly_schedules_fall_back_to_older_rate_and_are_valid_run_inputs(
    spark, folder, tmp_path
):
    rates_df = QUERIES["yearly_tariff_schedules"](spark, folder, output=str(tmp_path))
    assert_rows_equal(
        rates_df.where(col("product_code") == HORSES).drop("indicator", "product_code"),
        [(2022, "WORLD", 10.0, 2021), (2023, "WORLD", 6.0, 2020)]
        + [(year, B, 4.0, 2022) for year in (2022, 2023)],
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine").select(
        "value", "reason"
    )
    assert_rows_equal(quarantine_df, [(0.0, "ends_before_start")])
    schedule_path = f"{tmp_path}/schedules/year=2023"
    run = run_sectors(Landing(spark, folder), [A, B], 2023, schedule=schedule_path)
    assert_rows_equal(run.imports.where("sam = 'FARM'").select("tariff"), [(7.6,)])


def test_specific_duties_convert_to_ad_valorem_equivalents(spark, folder, tmp_path):
    assert_rows_equal(
        QUERIES["specific_duty_equivalents"](spark, folder, output=str(tmp_path)),
        [
            (HORSES, 10.0, 20.0, 3, 1),
            ("010199", 7.5, 40.0, 1, 0),
            ("550000", None, None, 0, 1),
        ],
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/schedule"),
        [("Imports", "WORLD", HORSES, 20.0), ("Imports", "WORLD", "010199", 40.0)],
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/quarantine").select("product_code", "reason"),
        [(HORSES, "not_by_weight"), ("550000", "no_unit_value"), (None, "no_code")],
    )
