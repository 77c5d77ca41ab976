"""Test that incremental loads are idempotent and independent of batch order."""

from datetime import UTC, datetime
from unittest.mock import patch

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from sectorflow import Landing, RefusedInput, defaults, schemas
from sectorflow.definitions import load_definition
from sectorflow.incremental import queries
from sectorflow.incremental.amendments import AmendedSchedule
from sectorflow.incremental.deliveries import (
    split_by_receipt_period,
    open_trade_table,
    merge_by_receipt_period,
    merge_delivery,
)
from sectorflow.incremental.revisions import LineTable
from sectorflow.incremental.sectors import IncrementalSectorResults, open_sector_results
from sectorflow.landing import TABLE_SCHEMAS
from tests.support import (
    assert_rows_equal,
    read_file_bytes,
    run_definition,
    run_duckdb_query,
    count_new_rows,
    table,
)

INCREMENTAL_AS_OF = datetime(2024, 11, 1, tzinfo=UTC)
# Rows available at the initial load, depending on whether the remaining rows arrive in ID order.
INITIAL_LOAD_FILTERS = {
    "in order": {
        "customs_lines": pc.field("line_id") < 2400,
        "customs_revisions": pc.field("revision_id") < 300,
    },
    "out of order": {
        "customs_lines": pc.field("received_at") < INCREMENTAL_AS_OF,
        "customs_revisions": pc.field("line_id") > 50,
        "applied_tariffs": pc.field("value") > 10,
    },
}


@pytest.fixture
def landed_so_far(odd_dir, tmp_path_factory):
    def write_filtered_landing(filters):
        folder = tmp_path_factory.mktemp("earlier")
        for name in TABLE_SCHEMAS:
            rows = pq.read_table(f"{odd_dir}/{name}.parquet", filters=filters.get(name))
            pq.write_table(rows, folder / f"{name}.parquet")
        return str(folder)

    return write_filtered_landing


def test_merge_delivery_is_idempotent(spark, odd_dir, tmp_path):
    lines_df = Landing(spark, odd_dir).table("customs_lines")
    deliveries = {
        "late": lines_df.where("line_id >= 900"),
        "early": lines_df.where("line_id < 900"),
    }
    trade_table = open_trade_table(spark, str(tmp_path))
    was_merged = [
        merge_delivery(trade_table, name, deliveries[name])
        for name in ("late", "early", "late")
    ]
    assert was_merged == [True, True, False]
    assert_rows_equal(
        trade_table.read().drop("n_lines", "n_deliveries"),
        run_definition(odd_dir, "trade"),
    )
    assert not merge_delivery(trade_table, "late, renamed", deliveries["late"])
    with pytest.raises(RefusedInput, match="with other lines"):
        merge_delivery(trade_table, "late", lines_df)
    with pytest.raises(RefusedInput, match="no periods"):
        merge_by_receipt_period(trade_table, lines_df, [INCREMENTAL_AS_OF])


def test_merge_delivery_rejects_overlapping_periods(spark, odd_dir, tmp_path):
    lines_df = Landing(spark, odd_dir).table("customs_lines")
    trade_table = open_trade_table(spark, str(tmp_path))
    assert all(
        merge_delivery(trade_table, *period)
        for period in split_by_receipt_period(lines_df, [INCREMENTAL_AS_OF])
    )
    for period in split_by_receipt_period(lines_df, defaults.DELIVERY_CUT_OFFS):
        with pytest.raises(RefusedInput, match="overlaps"):
            merge_delivery(trade_table, *period)


@pytest.mark.parametrize("added_cut_offs", [[], [INCREMENTAL_AS_OF]])
def test_rerun_merges_new_lines(
    spark, odd_dir, landed_so_far, tmp_path, added_cut_offs
):
    initial_dir = landed_so_far(INITIAL_LOAD_FILTERS["out of order"])
    cut_offs = [*defaults.DELIVERY_CUT_OFFS, *added_cut_offs]
    output = str(tmp_path)
    queries.merge_trade_deliveries(spark, initial_dir, output=output)
    assert_rows_equal(
        queries.merge_trade_deliveries(
            spark, odd_dir, cut_offs=cut_offs, output=output
        ),
        queries.merge_trade_deliveries(spark, odd_dir, cut_offs=cut_offs),
    )
    files_before = read_file_bytes(tmp_path)
    queries.merge_trade_deliveries(spark, odd_dir, cut_offs=cut_offs, output=output)
    with pytest.raises(RefusedInput, match="no longer offered"):
        queries.merge_trade_deliveries(spark, initial_dir, output=output)
    assert read_file_bytes(tmp_path) == files_before


@pytest.mark.parametrize("arrival", INITIAL_LOAD_FILTERS)
def test_rerun_applies_new_lines_and_revisions(
    spark, odd_dir, landed_so_far, tmp_path, arrival
):
    for folder in (landed_so_far(INITIAL_LOAD_FILTERS[arrival]), odd_dir):
        lines_df = queries.apply_customs_revisions(spark, folder, output=str(tmp_path))
    assert_rows_equal(lines_df, run_definition(odd_dir, "apply_customs_revisions"))


def test_rerun_upserts_changed_bound_rates_and_completed_amendments(
    spark, odd_dir, landed_so_far, tmp_path
):
    partial_scenario_filter = (pc.field("scenario_id") != 3) | (
        pc.field("indicator") == "Exports"
    )
    initial_filters = {
        "scenario_tariffs": partial_scenario_filter,
        "bound_rate_lines": pc.field("value") == "5",
    }
    for folder in (landed_so_far(initial_filters), odd_dir):
        rates_df = queries.upsert_tariff_schedule(spark, folder, output=str(tmp_path))
    assert_rows_equal(rates_df, run_definition(odd_dir, "upsert_tariff_schedule"))


@pytest.mark.parametrize("name", ["apply_customs_revisions", "refresh_revised_sectors"])
def test_small_increment_writes_few_rows(spark, odd_dir, landed_so_far, tmp_path, name):
    initial_filters = {
        "customs_lines": pc.field("line_id") < 2499,
        "customs_revisions": pc.field("revision_id") < 398,
    }
    query = getattr(queries, name)
    query(spark, landed_so_far(initial_filters), output=str(tmp_path))
    files_before = read_file_bytes(tmp_path)
    assert_rows_equal(
        query(spark, odd_dir, output=str(tmp_path)), run_definition(odd_dir, name)
    )
    table_dirs = [
        tmp_path / table_name for table_name in ("declared", "revised", "flows")
    ]
    assert 0 < sum(count_new_rows(folder, files_before) for folder in table_dirs) < 15


def test_stale_revision_does_not_override_newer_upsert_or_delete(spark, tmp_path):
    def make_line_fields(amount):
        return "Imports", "2023", "A", "01012100", amount

    def make_revisions(*rows):
        records = [
            (*row[:3], *make_line_fields(row[3]), datetime(2025, 1, row[4], tzinfo=UTC))
            for row in rows
        ]
        return table(spark, schemas.REVISIONS_SCHEMA, records)

    line_table = LineTable(spark, str(tmp_path))
    declared_rows = [
        (line_id, *make_line_fields("declared")) for line_id in (1, 2, 3, 3)
    ]
    line_table.load(
        "lines",
        table(spark, f"line_id bigint, {schemas.LINE_FIELDS_DDL}", declared_rows),
    )
    newer_df = make_revisions((10, 1, "upsert", "newer", 9), (11, 2, "delete", None, 9))
    older_df = make_revisions(
        (12, 1, "delete", None, 1),
        (13, 2, "upsert", "older", 1),
        (14, 3, "hold", "", 9),
    )
    assert line_table.revise("newer", newer_df) and line_table.revise(
        "older/late", older_df
    )
    assert not line_table.revise("older/late", older_df)
    with pytest.raises(RefusedInput, match="with other rows"):
        line_table.revise("newer", older_df)
    assert_rows_equal(
        line_table.current().select("line_id", "value_sr", "revision_id"),
        [(1, "newer", 10), (3, "declared", None)],
    )
    assert_rows_equal(
        spark.read.parquet(line_table.quarantine).select("revision_id", "batch"),
        [(14, "older/late")],
    )


@pytest.mark.parametrize(
    ("arrival", "is_stopped"),
    [("in order", False), ("in order", True), ("out of order", False)],
)
def test_incremental_sector_refresh_matches_full_rebuild(
    spark, odd_dir, landed_so_far, tmp_path, arrival, is_stopped
):
    def refresh(folder):
        return queries.refresh_revised_sectors(spark, folder, output=str(tmp_path))

    if is_stopped:
        with patch.object(
            IncrementalSectorResults, "_panel", side_effect=OSError
        ), pytest.raises(OSError):
            refresh(landed_so_far(INITIAL_LOAD_FILTERS[arrival]))
    else:
        refresh(landed_so_far(INITIAL_LOAD_FILTERS[arrival]))
        refresh(odd_dir)
    report_df = refresh(odd_dir)
    assert_rows_equal(report_df, run_definition(odd_dir, "refresh_revised_sectors"))
    rebuild_sql = f"""
        WITH revised AS ({load_definition("apply_customs_revisions")})
        FROM (
            WITH customs_lines AS (
                SELECT *, NULL net_weight_kg, NULL declared_at, NULL received_at FROM revised
            )
            FROM ({load_definition("applied_panel")})
        )"""
    assert_rows_equal(
        open_sector_results(spark, str(tmp_path)).read(),
        run_duckdb_query(odd_dir, rebuild_sql),
    )


def test_schedule_handles_out_of_order_and_duplicate_amendments(
    spark, odd_dir, tmp_path
):
    data = Landing(spark, odd_dir)
    amendments_df = data.table("scenario_tariffs")
    schedule = AmendedSchedule(spark, str(tmp_path))
    schedule.amend("later", amendments_df.where("scenario_id > 4"))
    schedule.start_from(data.bound_schedule())
    schedule.amend("earlier and some again", amendments_df.where("scenario_id <= 6"))
    assert_rows_equal(
        schedule.current(), run_definition(odd_dir, "upsert_tariff_schedule")
    )
    invalid_schedules = run_duckdb_query(
        odd_dir, f"FROM ({load_definition('validate_schedules')}) WHERE NOT is_valid"
    )
    assert_rows_equal(
        spark.read.parquet(schedule.refusals).drop("batch"), invalid_schedules
    )
