"""Tests for the command-line interface."""

import json
import shutil

import pytest

from sectorflow import schemas
from sectorflow.cli import main
from tests.support import assert_rows_equal, run_definition

pytestmark = pytest.mark.usefixtures("spark")


def test_run_prints_output_path(odd_dir, tmp_path, capsys):
    path_args = ["--landing", odd_dir, "--output", str(tmp_path)]
    assert main(["run", "VELMORA", "2023", *path_args]) == 0
    with open(capsys.readouterr().out.strip(), encoding="utf-8") as output_file:
        rows = [row.values() for row in json.load(output_file)["data"]]
    assert_rows_equal(run_definition(odd_dir, "sector_tariffs_one_partner"), rows)


def test_invalid_input_returns_exit_code_one(odd_dir, capsys):
    assert main(["partners", "VELMORA,NOWHERE", "--landing", odd_dir]) == 1
    message = capsys.readouterr().err
    assert "NOWHERE" in message and "TASKARIA" in message


def test_query_exports_csv_by_default(odd_dir, tmp_path):
    path_args = ["--landing", odd_dir, "--output", str(tmp_path)]
    assert main(["query", "uniform_tariffs", *path_args]) == 0
    header = next(tmp_path.glob("part-*.csv")).read_text().splitlines()[0]
    assert header == ",".join(schemas.SCHEDULE_COLUMNS)


def test_ingest_cleans_single_raw_file(spark, tmp_path):
    (tmp_path / "in.csv").write_text("HS 2017,CPC Ver. 2.1\n101.30,2131\n")
    assert (
        main(["ingest", "concordance", f"{tmp_path}/in.csv", "--output", str(tmp_path)])
        == 0
    )
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/table"), [("010130", "02131")])


def test_stream_stops_after_processing_available_data(spark, odd_dir, tmp_path):
    (tmp_path / "in").mkdir()
    shutil.copy(f"{odd_dir}/customs_lines.parquet", tmp_path / "in")
    path_args = ["--landing", odd_dir, "--output", f"{tmp_path}/out"]
    assert main(["stream", "alerts", f"{tmp_path}/in", *path_args]) == 0
    alerts_df = spark.read.parquet(f"{tmp_path}/out/alerts").drop("batch")
    assert_rows_equal(alerts_df, run_definition(odd_dir, "unmapped_trade"))
