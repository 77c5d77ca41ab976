"""Test that streaming results match batch results despite out-of-order input and batch replay."""

import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from sectorflow import Landing, schemas
from sectorflow.definitions import load_definition
from sectorflow.streaming.alerts import UnmappedAlertStream
from sectorflow.streaming.base import STATE_STORE_CONF
from sectorflow.streaming.sectors import MonthlySectorStream, SectorTariffStream
from sectorflow.streaming.trade import TradeStream
from tests.support import (
    assert_rows_equal,
    read_file_bytes,
    run_definition,
    run_duckdb_query,
    count_new_rows,
    write_parquet_table,
)


@pytest.fixture
def data(spark, odd_dir):
    return Landing(spark, odd_dir)


@pytest.fixture
def run_with_a_crash(spark, odd_dir, tmp_path):
    """Return a runner that streams three files with a simulated crash and restart.

    The crash occurs after the second micro-batch is written but before Spark commits it.
    """
    customs_lines = pq.read_table(f"{odd_dir}/customs_lines.parquet")
    (tmp_path / "in").mkdir()
    rows_per_file = len(customs_lines) // 3 + 1
    for index in range(3):
        pq.write_table(
            customs_lines.slice(index * rows_per_file, rows_per_file),
            tmp_path / "in" / f"{index}.parquet",
        )

    def run(stream_cls, *static_inputs):
        class CrashingStream(stream_cls):
            def write_batch(self, batch_df, batch_id):
                super().write_batch(batch_df, batch_id)
                if int(batch_id) == 1:
                    raise RuntimeError("made-up power cut")

        stream_args = (spark, f"{tmp_path}/in", f"{tmp_path}/out", *static_inputs)
        with pytest.raises(StreamingQueryException, match="made-up power cut"):
            CrashingStream(*stream_args).catch_up(files_per_batch=1)
        restarted_stream = stream_cls(*stream_args)
        restarted_stream.catch_up(files_per_batch=1)
        return restarted_stream

    return run


def test_trade_stream_counts_each_line_exactly_once(spark, odd_dir, run_with_a_crash):
    stream = run_with_a_crash(TradeStream)
    assert_rows_equal(
        stream.current(), run_definition(odd_dir, "trade_of_distinct_lines")
    )
    rejected_sql = load_definition("rejected_customs_lines")
    assert_rows_equal(
        spark.read.parquet(stream.quarantine).select("line_id", "reason"),
        run_duckdb_query(
            odd_dir,
            f"SELECT line_id, reason FROM ({rejected_sql}) WHERE reason <> 'reexport'",
        ),
    )
    assert all(spark.conf.get(key, None) is None for key in STATE_STORE_CONF)


def test_sector_tariffs_are_weighted_by_cumulative_totals(
    data, odd_dir, run_with_a_crash
):
    stream = run_with_a_crash(SectorTariffStream, data.model(data.applied_schedule()))
    assert_rows_equal(
        stream.current(), run_definition(odd_dir, "applied_world_sectors")
    )


@pytest.mark.parametrize("job", [TradeStream, SectorTariffStream])
def test_single_line_batch_writes_one_trade_row(spark, data, tmp_path, job):
    static_inputs = [] if job is TradeStream else [data.model(data.applied_schedule())]
    stream = job(spark, f"{tmp_path}/in", f"{tmp_path}/out", *static_inputs)
    (tmp_path / "in").mkdir()
    shutil.copy(data.path("customs_lines"), tmp_path / "in")
    stream.catch_up()
    files_before = read_file_bytes(tmp_path)
    line = (7777, "Imports", "2023", "NEWLAND", "01012100", "12")
    write_parquet_table(
        tmp_path / "in" / "one.parquet", schemas.CUSTOMS_LINES_SCHEMA, [line]
    )
    stream.catch_up()
    assert count_new_rows(tmp_path / "out" / "trade", files_before) == 1
    assert count_new_rows(tmp_path / "out" / "panel", files_before) <= 3


def test_monthly_stream_aggregates_trade_and_records_late_lines(
    spark, data, odd_dir, run_with_a_crash
):
    stream = run_with_a_crash(MonthlySectorStream, data.sector_links())
    assert_rows_equal(stream.current(), run_definition(odd_dir, "monthly_sector_trade"))
    late_lines_sql = f"""
        SELECT line_id FROM ({load_definition("kept_lines")})
        WHERE declared_at IS NULL OR make_timestamp(epoch_us(received_at))
            >= last_day(make_timestamp(epoch_us(declared_at))) + 16"""
    assert_rows_equal(
        spark.read.parquet(stream.stragglers).select("line_id"),
        run_duckdb_query(odd_dir, late_lines_sql),
    )


def test_emits_one_alert_per_unmapped_code(spark, data, odd_dir, run_with_a_crash):
    stream = run_with_a_crash(UnmappedAlertStream, data.concordance())
    expected = run_definition(odd_dir, "unmapped_trade")
    assert_rows_equal(stream.current(), expected)
    alerts_df = spark.read.parquet(stream.alerts).select("product_code")
    assert_rows_equal(alerts_df, expected.select(["product_code"]))
