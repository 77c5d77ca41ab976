"""Test sector runs against hand-calculated results on a small synthetic dataset."""

import csv
import json
from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

import pytest

from sectorflow import (
    RefusedInput,
    SectorModel,
    StoredInputs,
    build_panel,
    check_partners,
    missing_partners,
    run_sectors,
    schemas,
)
from sectorflow.plans.inputs import load_sector_map
from sectorflow.plans.queries import sector_tariffs_world
from sectorflow.plans.schedules import split_valid_schedule
from tests.support import assert_rows_equal, table

TRADE = [
    ("Imports", 2023, "A", "010121", 100.0),
    ("Imports", 2023, "A", "020110", 300.0),  # split between LIVE and FOOD
    ("Imports", 2023, "A", "030111", 100.0),  # no tariff rate
    ("Imports", 2023, "A", "720810", 200.0),  # intermediate good
    ("Imports", 2023, "A", "999001", 50.0),  # no CPC class
    ("Exports", 2023, "A", "720810", 80.0),
    ("Imports", 2023, "B, THE", "010121", 400.0),
    ("Imports", 2023, "B, THE", "070200", 60.0),
    ("Imports", 2023, "B, THE", "260111", 70.0),  # no sector
    ("Imports", 2022, "A", "010121", 999.0),
]
CONCORDANCE = [
    ("010121", "02131"),
    ("020110", "02111"),
    ("020110", "21111"),
    ("030111", "02199"),
    ("720810", "41211"),
    ("070200", "01234"),
    ("260111", "14100"),
]
GENERAL_RATES = {"010121": 10.0, "020110": 20.0, "720810": 15.0, "070200": 5.0}
RATES = [("Imports", "WORLD", code, rate) for code, rate in GENERAL_RATES.items()]
SECTORS = {"AGRI": ["0"], "LIVE": ["021"], "FOOD": ["21"], "METAL": ["41"]}


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("inputs")
    table(spark, schemas.TRADE_SCHEMA, TRADE).write.partitionBy("year").parquet(
        f"{input_dir}/trade"
    )
    table(spark, schemas.CONCORDANCE_SCHEMA, CONCORDANCE).write.parquet(
        f"{input_dir}/links"
    )
    (input_dir / "uses.json").write_text('{"Intermediate": ["720810"]}')
    (input_dir / "map.json").write_text(json.dumps(SECTORS))
    return StoredInputs(
        spark,
        *(
            f"{input_dir}/{name}"
            for name in ("trade", "links", "uses.json", "map.json")
        ),
    )


@pytest.fixture(scope="module")
def schedule(spark):
    return table(spark, schemas.SCHEDULE_SCHEMA, RATES)


def select_metrics(df):
    return df.select("sam", "trade_value", "tariff")


def test_single_partner_run_preserves_partner_name(inputs, schedule):
    assert_rows_equal(
        run_sectors(inputs, " A ", 2023, schedule=schedule).rows,
        [
            ("Imports", 2023, "A", "LIVE", 350.0, 4000 / 350),
            ("Imports", 2023, "A", "FOOD", 150.0, 20.0),
            ("Imports", 2023, "A", "METAL", 200.0, 0.0),
            ("Exports", 2023, "A", "METAL", 80.0, 0.0),
        ],
    )


def test_default_rate_is_100_and_exports_are_never_exempt(inputs):
    run = run_sectors(inputs, "WORLD", 2023)
    expected_imports = [
        ("AGRI", 60.0, 100.0),
        ("LIVE", 750.0, 100.0),
        ("FOOD", 150.0, 100.0),
    ]
    assert_rows_equal(
        select_metrics(run.imports), [*expected_imports, ("METAL", 200.0, 0.0)]
    )
    assert_rows_equal(select_metrics(run.exports), [("METAL", 80.0, 100.0)])


def test_run_with_schedule_path_in_memory_map_and_no_exemption(
    inputs, schedule, tmp_path
):
    int_rates_df = schedule.selectExpr("int(value) AS value", *schemas.SCHEDULE_KEY)
    int_rates_df.write.parquet(f"{tmp_path}/rates")
    run = run_sectors(
        inputs,
        "A,A",
        2023,
        schedule=f"{tmp_path}/rates",
        sector_map={"FIRST": ["41"], "LAST": ["41"]},
        exempt_intermediates=False,
    )
    assert_rows_equal(
        run.imports, [("Imports", 2023, "AGG_COUNTRY", "LAST", 200.0, 15.0)]
    )
    assert_rows_equal(run.intermediates, [("720810",)])


def test_write_outputs_single_json_file_and_overwrites_existing(
    inputs, schedule, tmp_path
):
    path = tmp_path / "sam_trade_tariffs_b_the_a_2023.json"
    path.write_text("old")
    run = run_sectors(inputs, ["B, THE", "A"], 2023, schedule=schedule)
    assert run.write(str(tmp_path)) == str(path)
    assert list(tmp_path.glob("[!.]*")) == [path]
    document = json.loads(path.read_text())
    assert list(document) == ["data", "imports", "exports", "intermediate_hs6"]
    assert document["imports"]["LIVE"] == pytest.approx(
        {"trade_value": 750, "tariff": 8000 / 750}
    )
    assert document["exports"] == {"METAL": {"trade_value": 80, "tariff": 0}}
    assert document["intermediate_hs6"] == ["720810"]
    assert [tuple(row) for row in document["data"]] == [schemas.SECTOR_COLUMNS] * 5


def test_known_partner_without_trade_in_year_returns_empty_document(inputs):
    document = json.loads(run_sectors(inputs, ["B, THE"], 2022).document().first().body)
    assert document == {
        "data": [],
        "imports": {},
        "exports": {},
        "intermediate_hs6": ["720810"],
    }


@pytest.mark.parametrize(
    ("partners", "year", "message"),
    [
        ("A,a", 2023, r"no partners \['a'\]. It has \['A', 'B, THE'\]"),
        ("WORLD,A", 2023, r"no partners \['WORLD'\]"),
        ([], 2023, "No partner"),
        ("WORLD", 2001, r"no year 2001. It has \[2022, 2023\]"),
        ("A", 2001, "no year 2001"),
    ],
)
def test_unknown_partners_and_years_are_rejected(inputs, partners, year, message):
    with pytest.raises(RefusedInput, match=message):
        run_sectors(inputs, partners, year)


def test_invalid_schedule_is_rejected_with_all_violations(spark, inputs, schedule):
    with pytest.raises(RefusedInput, match=r"missing \['value'\], extra \['rate'\]"):
        run_sectors(
            inputs, "A", 2023, schedule=schedule.withColumnRenamed("value", "rate")
        )
    invalid_rates = [
        *RATES,
        RATES[0],
        (None, "WORLD", "10121", 1.0),
        ("Imports", "A", "010121", 1.0),
    ]
    with pytest.raises(RefusedInput) as exc_info:
        run_sectors(
            inputs,
            "WORLD",
            2023,
            schedule=table(spark, schemas.SCHEDULE_SCHEMA, invalid_rates),
        )
    assert str(exc_info.value).split(": ")[1].split("; ") == [
        "bad_code in 1 rows, such as ['10121']",
        "bad_direction in 1 rows, such as ['null']",
        "foreign_partner in 1 rows, such as ['A']",
        "repeated_key in 2 rows, such as ['Imports/WORLD/010121']",
    ]


@pytest.mark.parametrize(
    ("name", "message"),
    [
        ("gone.json", "No such file"),
        ("map.txt", "must end in .json"),
        ("cut.json", "not a JSON"),
        ("", "No such file"),
    ],
)
def test_invalid_sector_map_is_rejected(inputs, tmp_path, name, message):
    (tmp_path / "map.txt").write_text("{}")
    (tmp_path / "cut.json").write_text("{")
    with pytest.raises(RefusedInput, match=message):
        run_sectors(inputs, "A", 2023, sector_map=f"{tmp_path}/{name}")


def test_rejected_query_logs_reason_and_returns_no_rows(spark, odd_dir, caplog):
    result_df = sector_tariffs_world(spark, odd_dir, year=1990)
    assert result_df.isEmpty() and tuple(result_df.columns) == schemas.SECTOR_COLUMNS
    assert "no year 1990" in caplog.text


def test_missing_partners_trims_only_comma_separated_input(inputs):
    assert missing_partners(inputs, " A, WORLD") == ["WORLD"]
    assert missing_partners(inputs, [" A", "B, THE"]) == [" A"]


def test_failed_partner_check_reports_path_to_full_partner_list(
    spark, inputs, tmp_path
):
    partner_names = sorted(f"P{i}" for i in range(1500))
    trade_rows = [("Imports", 2023, name, "010121", 1.0) for name in partner_names]
    table(spark, schemas.TRADE_SCHEMA, trade_rows).write.parquet(f"{tmp_path}/trade")
    large_inputs = replace(inputs, trade_path=f"{tmp_path}/trade")
    result = check_partners(large_inputs, ["X", "P7", None, "X"])
    assert (
        check_partners(large_inputs, "P7, P8")
        and check_partners(large_inputs, [])
        and not result
    )
    assert (result.missing, result.available.count) == (["X", "", "X"], 1500)
    with pytest.raises(RefusedInput, match="all 1500 are listed in") as exc_info:
        run_sectors(large_inputs, "X", 2023)
    part_files = sorted(
        Path(urlparse(str(exc_info.value).split()[-1]).path).glob("part-*")
    )
    records = [
        row
        for part in part_files
        for row in csv.DictReader(part.read_text().splitlines())
    ]
    assert [record["partner_name"] for record in records] == partner_names


def test_schedule_with_numeric_product_codes_is_rejected(inputs, schedule, tmp_path):
    int_codes_df = schedule.withColumn(
        "product_code", schedule.product_code.cast("int")
    )
    int_codes_df.write.parquet(f"{tmp_path}/rates")
    for source in (int_codes_df, f"{tmp_path}/rates"):
        with pytest.raises(RefusedInput, match="product_code is int"):
            build_panel(inputs, source)
        with pytest.raises(RefusedInput, match="product_code is int"):
            run_sectors(inputs, "A", 2023, schedule=source)


def test_panel_filters(inputs, schedule):
    assert build_panel(inputs, schedule, partners=[]).rows.isEmpty()
    assert_rows_equal(
        build_panel(replace(inputs, repeated_flows=True), schedule, years=[2022]).rows,
        [("Imports", 2022, "A", "LIVE", 999.0, 10.0)],
    )


@pytest.mark.parametrize(
    ("on_overlap", "expected"),
    [("override", (999.0, 25.0)), ("duplicate", (1998.0, 10.0))],
)
def test_overlapping_partner_and_general_rates(spark, inputs, on_overlap, expected):
    overlapping_df = table(
        spark, schemas.SCHEDULE_SCHEMA, [*RATES, ("Imports", "A", "010121", 25.0)]
    )
    panel = build_panel(inputs, overlapping_df, years=[2022], on_overlap=on_overlap)
    assert_rows_equal(select_metrics(panel.rows), [("LIVE", *expected)])


def test_negative_values_reduce_class_weight_but_not_rate(spark, inputs, schedule):
    trade_values = {"010121": 100.0, "030111": -50.0, "020110": 50.0, "070200": None}
    concordance_rows = [
        ("010121", "01"),
        ("030111", "01"),
        ("020110", "03"),
        ("070200", "03"),
    ]
    trade_df = table(
        spark,
        schemas.TRADE_SCHEMA,
        [("Imports", 2023, "A", *item) for item in trade_values.items()],
    )
    model = SectorModel(
        schedule,
        table(spark, schemas.CONCORDANCE_SCHEMA, concordance_rows),
        load_sector_map(inputs, None),
    )
    assert_rows_equal(select_metrics(model.panel(trade_df)), [("AGRI", 100.0, 15.0)])


def test_split_valid_schedule_accounts_for_every_row(spark):
    key = ("Imports", "A", "010121")
    rows = [
        (*key, 5.0),
        (*key, 5.0),
        (*key, 9.0),
        (*key, None),
        ("Imports", "Z", "010121", 1.0),
    ]
    valid_df, rejected_df = split_valid_schedule(
        table(spark, schemas.SCHEDULE_SCHEMA, rows), ["A"]
    )
    assert_rows_equal(valid_df, [(*key, 5.0)])
    assert_rows_equal(
        rejected_df.groupBy("reason").sum("n_rows"),
        [("repeated_key", 3), ("foreign_partner", 1)],
    )
