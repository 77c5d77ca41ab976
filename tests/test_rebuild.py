"""Tests for a full rebuild: resuming after failure, serving runs and isolation from other jobs."""

import json
from dataclasses import replace
from pathlib import Path

import pytest

from sectorflow import Rebuild, RefusedInput
from sectorflow.cli import main
from sectorflow.plans.rebuild import get_bound_schedule_path
from sectorflow.plans.serving import Request, serve_runs
from sectorflow.warehouse import queries as warehouse
from tests.support import (
    assert_rows_equal,
    read_file_bytes,
    run_definition,
    write_raw_files,
)


@pytest.fixture(scope="module")
def finished(spark, odd_dir, tmp_path_factory):
    """Publish a rebuild, corrupt its raw input files and return its output path."""
    base_dir = tmp_path_factory.mktemp("finished")
    raw_files = write_raw_files(odd_dir, base_dir / "raw")
    Rebuild(spark, raw_files, f"{base_dir}/built").run()
    for path in vars(raw_files).values():
        Path(path).write_text("{}")
    return f"{base_dir}/built"


def test_runs_are_served_from_rebuild_without_raw_files(
    spark, odd_dir, finished, tmp_path
):
    files_before = read_file_bytes(finished)
    medium_map_path = f"{Path(finished).parent}/raw/sectors_medium.json"
    requests = [
        Request("WORLD", 2022, get_bound_schedule_path(finished), medium_map_path),
        Request("NOWHERE", 2023),
        Request("VELMORA", 2023),
    ]
    results_df = serve_runs(spark, finished, requests, str(tmp_path))
    all_maps_df = spark.createDataFrame(
        run_definition(odd_dir, "sector_results_all_maps")
    )
    world_df = all_maps_df.where("map_file = 'sectors_medium.json' AND year = 2022")
    assert_rows_equal(results_df.where("run_no = 1").select(world_df.columns), world_df)
    default_map_df = results_df.where(
        "run_no > 1 AND map_file = 'sectors_default.json'"
    )
    expected = run_definition(odd_dir, "sector_tariffs_one_partner")
    assert_rows_equal(default_map_df.drop("run_no", "map_file"), expected)
    assert sorted(path.parent.name for path in tmp_path.glob("*/*.json")) == [
        "run-1",
        "run-3",
    ]
    assert (
        main(["run", "VELMORA", "2023", "--built", finished, "--output", str(tmp_path)])
        == 0
    )
    assert read_file_bytes(finished) == files_before


def test_queries_and_deployments_do_not_modify_rebuild(
    spark, odd_dir, sample_dir, finished
):
    files_before = read_file_bytes(finished)
    databases_before = spark.catalog.listDatabases()
    warehouse.sql_trade_filter(spark, sample_dir)
    warehouse.sql_tariff_lookup(spark, sample_dir)
    warehouse.sql_trade_with_tariffs(spark, sample_dir)
    warehouse.run_sql_file(spark, sample_dir)
    warehouse.export_any_sql_result(spark, sample_dir)
    expected_trade = run_definition(odd_dir, "trade")
    assert_rows_equal(
        spark.table("trade_stats.trade").select(expected_trade.column_names),
        expected_trade,
    )
    assert_rows_equal(
        spark.table("trade_stats.bound_rates"),
        run_definition(odd_dir, "publish_bound_tariffs"),
    )
    assert spark.catalog.listDatabases() == databases_before

    warehouse.publish_bound_tariffs(spark, sample_dir)
    warehouse.publish_trade_table(spark, sample_dir)
    assert read_file_bytes(finished) == files_before


def test_failed_rebuild_resumes_after_completed_stages(spark, odd_dir, tmp_path):
    raw_files = write_raw_files(odd_dir, tmp_path / "raw")
    output_dir = tmp_path / "built"

    def run_rebuild(**path_overrides):
        return Rebuild(
            spark, replace(raw_files, **path_overrides), str(output_dir), "rebuilt"
        ).run()

    with pytest.raises(RefusedInput, match="lacks the columns"):
        run_rebuild(concordance=raw_files.bound_rates)
    assert sorted(path.name for path in output_dir.iterdir()) == [
        "bound_rates",
        "trade",
    ]

    # Point the completed stages at nonexistent paths, so rerunning either would fail.
    sectors_df = run_rebuild(customs="gone", bound_rates="gone")
    assert_rows_equal(sectors_df, run_definition(odd_dir, "yearly_world_sectors"))

    expected_trade = run_definition(odd_dir, "trade")
    assert_rows_equal(
        spark.table("rebuilt.trade").select(expected_trade.column_names), expected_trade
    )
    assert_rows_equal(
        spark.table("rebuilt.bound_rates"),
        run_definition(odd_dir, "publish_bound_tariffs"),
    )
    documents = {
        path.name: json.loads(path.read_text())
        for path in output_dir.glob("documents/[!.]*")
    }
    years = set(expected_trade["year"].to_pylist())
    assert set(documents) == {f"sam_trade_tariffs_world_{year}.json" for year in years}
    assert_rows_equal(
        sectors_df,
        [row.values() for document in documents.values() for row in document["data"]],
    )
