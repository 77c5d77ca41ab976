"""Tests for catalog table deployment and SQL file exports."""

import json
from datetime import datetime

import pytest

from sectorflow import schemas
from sectorflow.errors import StatementFailed
from sectorflow.warehouse.catalog import deploy_bound_rates, deploy_trade
from sectorflow.warehouse.sql_files import export_sql_file
from tests.support import assert_rows_equal, table


def test_deploy_trade_fully_replaces_existing_table(spark, tmp_path):
    table_dir = f"{tmp_path}/the team's trade"
    spark.sql("CREATE DATABASE replaced")
    spark.range(3).write.saveAsTable("replaced.trade", path=table_dir)
    for year in (2001, 2023, 2023):
        rows = [("Imports", year, "A", "010121", 1.0)]
        deploy_trade(table(spark, schemas.TRADE_SCHEMA, rows), table_dir, "replaced")
        assert_rows_equal(
            spark.table("replaced.trade").select(*schemas.TRADE_KEY, "value"), rows
        )


def test_deploy_bound_rates_overwrites_data_and_preserves_table_definition(
    spark, tmp_path
):
    def deploy_and_verify(rate, dir_name):
        schedule_df = table(
            spark, schemas.SCHEDULE_SCHEMA, [("Imports", "WORLD", "010121", rate)]
        )
        assert_rows_equal(
            deploy_bound_rates(schedule_df, f"{tmp_path}/{dir_name}", "kept"),
            [("010121", rate)],
        )

    deploy_and_verify(5.0, "first")
    spark.sql("COMMENT ON TABLE kept.bound_rates IS 'edited by hand'")
    deploy_and_verify(7.0, "second")
    assert spark.catalog.getTable("kept.bound_rates").description == "edited by hand"
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/first"), [("010121", 7.0)])


@pytest.mark.parametrize(
    ("as_text", "record"),
    [
        (False, {"code": "01", "n": 1, "gap": None}),
        (True, {"code": "01", "n": "1", "gap": ""}),
    ],
)
def test_exports_sql_file_as_json(spark, tmp_path, as_text, record):
    (tmp_path / "q.sql").write_text(
        "-- a comment\nSELECT '01' code, 1 n, double(NULL) gap;\n"
    )
    export_sql_file(
        spark, f"{tmp_path}/q.sql", f"{tmp_path}/out", "json", as_text=as_text
    )
    (part_file,) = tmp_path.glob("out/part-*")
    assert json.loads(part_file.read_text()) == record


def test_export_handles_duplicate_column_names_and_complex_types(spark, tmp_path):
    (tmp_path / "q.sql").write_text(
        """SELECT 1 value, NULL AS VALUE, '01' value_2, array(struct(' é,"' a, NULL a)) AS `x.y`,
                  map(1, X'FF') pairs, X'0A' bytes,
                  TIMESTAMP_NTZ '2023-01-02 03:04:05.678901' at""",
        encoding="utf-8",
    )
    timestamp = datetime(2023, 1, 2, 3, 4, 5, 678901)
    expected = {
        "csv": (
            1,
            None,
            "01",
            '[{"a":" é,\\"","a_2":null}]',
            '{"1":"/w=="}',
            "0A",
            timestamp,
        ),
        "json": (
            1,
            None,
            "01",
            [{"a": ' é,"', "a_2": None}],
            [("1", b"\xff")],
            b"\n",
            timestamp,
        ),
    }
    for file_format, expected_row in expected.items():
        exported_df = export_sql_file(
            spark, f"{tmp_path}/q.sql", f"{tmp_path}/{file_format}", file_format
        )
        assert exported_df.columns == [
            "value",
            "VALUE_3",
            "value_2",
            "x.y",
            "pairs",
            "bytes",
            "at",
        ]
        assert_rows_equal(exported_df, [expected_row])


def test_export_preserves_single_column_null_row(spark, tmp_path):
    (tmp_path / "q.sql").write_text("VALUES (1), (NULL)")
    assert_rows_equal(
        export_sql_file(spark, f"{tmp_path}/q.sql", f"{tmp_path}/out"), [(1,), (None,)]
    )


@pytest.mark.parametrize(
    ("statement", "reason"),
    [
        ("SELEC 1", "PARSE_SYNTAX_ERROR"),
        ("SELECT * FROM nowhere", "TABLE_OR_VIEW_NOT_FOUND"),
        ("SELECT 1 / id AS x FROM range(2)", "DIVIDE_BY_ZERO"),
    ],
)
def test_sql_error_raises_statement_failed(spark, tmp_path, statement, reason):
    (tmp_path / "q.sql").write_text(statement)
    with pytest.raises(StatementFailed, match=reason):
        export_sql_file(spark, f"{tmp_path}/q.sql", f"{tmp_path}/out")
