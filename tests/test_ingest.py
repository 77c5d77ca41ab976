"""Tests for the ingest jobs, from synthetic raw files to stored tables."""

import json

import pytest

from sectorflow.errors import RefusedInput
from sectorflow.ingest import use_classes
from sectorflow.ingest.bound_rates import ingest_bound_tariffs
from sectorflow.ingest.concordance import ingest_concordance
from sectorflow.ingest.customs import CSV_COLUMNS, ingest_trade
from sectorflow.ingest.sector_maps import load_sector_maps
from tests.support import (
    as_tuples,
    assert_rows_equal,
    run_definition,
    write_raw_files,
    build_xlsx,
)


@pytest.fixture(scope="module")
def raw(odd_dir, tmp_path_factory):
    return write_raw_files(odd_dir, tmp_path_factory.mktemp("raw"))


def test_ingest_trade_overwrites_table_and_quarantines_invalid_lines(
    spark, odd_dir, raw, tmp_path
):
    spark.range(1).write.parquet(f"{tmp_path}/trade/year=1900")
    trade_df = ingest_trade(
        spark, raw.customs, f"{tmp_path}/trade", f"{tmp_path}/aside"
    )
    assert_rows_equal(trade_df, run_definition(odd_dir, "trade"))
    assert (tmp_path / "trade" / "year=2023").is_dir()

    rejected_pdf = run_definition(odd_dir, "rejected_customs_lines").to_pandas()
    expected_counts = (
        rejected_pdf.groupby("reason").n_copies.sum().drop("reexport").items()
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/aside").groupBy("reason").sum("n_copies"),
        expected_counts,
    )


@pytest.mark.parametrize("line_breaks", [True, False])
def test_ingest_trade_quarantines_records_with_wrong_field_count(
    spark, tmp_path, line_breaks
):
    malformed_lines = [
        "Imports,2023,KORVANE, REPUBLIC OF,87032310,500",
        "Imports,2023,A,87032310,1,234",
        "Imports,2023,87032310,500",
    ]
    header = ",".join(CSV_COLUMNS)
    valid_line = 'Imports,2023,A,87032310,"1,000"'
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text(
        "\n".join([header, *malformed_lines, valid_line])
    )
    (tmp_path / "in" / "b.csv").write_text(f"{header},NOTE\n{valid_line},extra\n")
    paths = (f"{tmp_path}/{name}" for name in ("in", "trade", "aside"))
    trade_df = ingest_trade(spark, *paths, line_breaks=line_breaks)
    assert_rows_equal(trade_df, [("Imports", 2023, "A", "870323", 2000.0)])
    quarantine_df = spark.read.parquet(f"{tmp_path}/aside").select(
        "file_path", "broken_record", "reason"
    )
    assert_rows_equal(
        quarantine_df,
        [
            (f"file:{tmp_path}/in/a.csv", line, "broken_record")
            for line in malformed_lines
        ],
    )


def test_ingest_bound_tariffs(spark, tmp_path):
    lines = [
        "10121,10",
        "010121,",
        "999999,50",
        "01012100, 7 ",
        ",5",
        '20110,"6,5"',
        "20110,6,5",
    ]
    (tmp_path / "rates.csv").write_text("\n".join(["product_code,value", *lines]))
    paths = (f"{tmp_path}/{name}" for name in ("rates.csv", "schedule", "aside"))
    assert_rows_equal(
        ingest_bound_tariffs(spark, *paths),
        [("Imports", "WORLD", "010121", 5.0), ("Imports", "WORLD", "01012100", 7.0)],
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/aside")
    assert_rows_equal(
        quarantine_df.drop("file_path"),
        [
            (None, "5", None, "no_code"),
            ("20110", "6,5", None, "bad_rate"),
            (None, None, "20110,6,5", "broken_record"),
        ],
    )


def test_ingest_concordance(spark, odd_dir, raw, tmp_path):
    concordance_df = ingest_concordance(
        spark, raw.concordance, f"{tmp_path}/links", f"{tmp_path}/aside"
    )
    assert_rows_equal(concordance_df, run_definition(odd_dir, "concordance"))
    quarantine_df = spark.read.parquet(f"{tmp_path}/aside").drop(
        "file_path", "broken_record"
    )
    assert_rows_equal(
        quarantine_df, [(None, "1", "no_code"), ("0101.23", None, "no_code")]
    )


def test_ingest_use_classes_writes_json_object_with_intermediates(
    spark, odd_dir, raw, tmp_path
):
    output_path = tmp_path / "new" / "uses.json"
    correlations_df = use_classes.read_correlations(spark, raw.correlations)
    use_classes_df = use_classes.ingest_use_classes(
        correlations_df, raw.use_map, str(output_path)
    )
    assert_rows_equal(use_classes_df, run_definition(odd_dir, "use_classes"))
    document = json.loads(output_path.read_text())
    assert document["Valuables"] == [] and "Dual use" not in document
    assert_rows_equal(
        use_classes.read_intermediates(spark, str(output_path)),
        run_definition(odd_dir, "intermediates"),
    )


def test_read_intermediates_is_empty_when_category_is_missing(spark, tmp_path):
    (tmp_path / "uses.json").write_text('{"Household": ["010121"]}')
    assert use_classes.read_intermediates(spark, f"{tmp_path}/uses.json").isEmpty()


def test_unreadable_workbooks_are_quarantined(spark, raw, tmp_path):
    sheet = [
        ["BEC4", "HS17"],
        [22, 10121],
        ["61", "020110"],
        ["61", "020110"],
        ["21", "NULL"],
    ]
    valid_xlsx = build_xlsx({"Notes": [], use_classes.SHEET: sheet})
    unreadable_files = {
        "cut.xlsx": valid_xlsx[:200],
        "no bytes.xlsx": b"",
        "no sheet.xlsx": build_xlsx({"Other": sheet}),
        "no column.xlsx": build_xlsx({use_classes.SHEET: [["HS17"], ["010121"]]}),
    }
    readable_files = {
        "good.xlsx": valid_xlsx,
        "no rows.xlsx": build_xlsx({use_classes.SHEET: sheet[:1]}),
    }
    (tmp_path / "in").mkdir()
    for name, content in (readable_files | unreadable_files).items():
        (tmp_path / "in" / name).write_bytes(content)

    use_classes_df = use_classes.ingest_use_class_workbooks(
        spark, f"{tmp_path}/in", raw.use_map, f"{tmp_path}/out", f"{tmp_path}/aside"
    )
    valid_rows = [
        ("good.xlsx", "Intermediate", "10121", True),
        ("good.xlsx", "Household", "020110", True),
    ]
    assert_rows_equal(
        use_classes_df,
        valid_rows + [(name, "", "", False) for name in unreadable_files],
    )
    assert set(dict(as_tuples(spark.read.parquet(f"{tmp_path}/aside")))) == set(
        unreadable_files
    )
    documents = {
        path.parent.name: json.loads(path.read_text())
        for path in tmp_path.glob("out/*/part-*")
    }
    assert documents["file_name=good.xlsx"]["Intermediate"] == ["10121"]
    assert not any(documents["file_name=no rows.xlsx"].values())

    assert use_classes.read_correlations(spark, f"{tmp_path}/in/good.xlsx").count() == 4
    with pytest.raises(RefusedInput, match="no sheet named"):
        use_classes.read_correlations(spark, f"{tmp_path}/in/no sheet.xlsx")


def test_rejected_sector_maps_are_reported(spark, tmp_path):
    (tmp_path / "maps").mkdir()
    (tmp_path / "maps" / "a.json").write_text('{"FARM": ["0"]}')
    (tmp_path / "maps" / "b.json").write_text('{"FARM": ["0"')
    entries_df = load_sector_maps(spark, f"{tmp_path}/maps", f"{tmp_path}/refused")
    assert_rows_equal(entries_df, [("a.json", 1, "FARM", "0")])
    assert_rows_equal(
        spark.read.json(f"{tmp_path}/refused"), [("bad_content", "b.json")]
    )
