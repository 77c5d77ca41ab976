"""Tests for the side output tables that reports write, and for reconciling totals across jobs."""

import pytest

from sectorflow import Landing
from sectorflow.estimation.sketches import estimate_distinct_counts
from sectorflow.quality.schedules import require_valid_schedule
from sectorflow.queries import QUERIES
from sectorflow.schemas import PARTNER_KEY
from tests.support import assert_rows_equal


@pytest.fixture
def data(spark, odd_dir):
    return Landing(spark, odd_dir)


@pytest.fixture
def run(spark, odd_dir, tmp_path):
    def run_query_and_read_output(query_name):
        result_df = QUERIES[query_name](spark, odd_dir, output=str(tmp_path))
        return result_df, spark.read.parquet(str(tmp_path))

    return run_query_and_read_output


def test_every_line_is_valid_or_quarantined_unchanged(data, run, tmp_path):
    _, quarantine_df = run("rejected_customs_lines")
    lines_df = data.table("customs_lines")
    assert (tmp_path / "reason=bad_value").is_dir()
    assert_rows_equal(
        quarantine_df.drop("reason").union(data.kept_lines().select(lines_df.columns)),
        lines_df,
    )


def test_catch_all_map_preserves_all_trade_with_cpc_class(
    spark, odd_dir, run, tmp_path
):
    _, output_df = run("sector_results_all_maps")
    assert (tmp_path / "map_file=sectors_medium.json" / "year=2023").is_dir()
    catch_all_df = output_df.where("map_file = 'sectors_medium.json'")
    coverage_df = QUERIES["mapping_coverage"](spark, odd_dir).where(
        "n_products > n_no_cpc_products"
    )
    assert_rows_equal(
        catch_all_df.groupBy("indicator", "year").sum("trade_value"),
        coverage_df.selectExpr("indicator", "year", "total_value - no_cpc_value"),
    )


def test_transposed_rates_are_written_as_valid_schedule(run):
    rates_df, schedule_df = run("transpose_bound_rates")
    assert_rows_equal(
        require_valid_schedule(schedule_df, ["WORLD"]).select("product_code", "value"),
        rates_df.where("rate_source != 'none'").select("product_code", "rate"),
    )


def test_trade_by_code_family_preserves_partner_totals(data, run):
    families_df, family_trade_df = run("code_families")
    assert family_trade_df.join(families_df, "family_code", "left_anti").isEmpty()
    assert_rows_equal(
        *(
            df.groupBy(*PARTNER_KEY).sum("value")
            for df in (family_trade_df, data.trade())
        )
    )


def test_stored_sketches_estimate_distinct_counts_for_month_range(data, run):
    _, sketches_df = run("approx_distinct_flows")
    lines_df = data.kept_lines().where(
        "declared_at >= '2021-11-01 00:00:00Z' AND declared_at < '2022-03-01 00:00:00Z'"
    )
    exact_count_exprs = [
        "count(*)",
        "count(DISTINCT product_code)",
        "count(DISTINCT partner_name, product_code)",
    ]
    range_sketches_df = sketches_df.where("month BETWEEN '2021-11' AND '2022-02'")
    assert_rows_equal(
        estimate_distinct_counts(range_sketches_df),
        lines_df.selectExpr(exact_count_exprs),
    )
