"""Tests for readers, writers and the versioned table. All file contents are synthetic."""

import gzip
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from sectorflow.errors import ConcurrentCommit, RefusedInput, SectorflowError
from sectorflow.sources import mappings, xlsx
from sectorflow.sources.delimited import export, read_text_csv
from sectorflow.sources.scratch import expiring_steps, materialize, get_checkpoint_dir
from sectorflow.sources.tables import store
from sectorflow.sources.versioned import (
    MAX_LAYERS,
    VersionedTable,
    merge_by_sum,
    sum_by_key,
)
from tests.support import assert_rows_equal, table, build_xlsx

EDGE_CASE_STRINGS = [
    "010130",
    ' a, "b" ',
    "line\nbreak",
    "a\r\nb",
    "\r",
    "back\\",
    "#1",
    "é𝔸",
    " ",
    None,
]


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_export_round_trip_is_lossless(spark, tmp_path, file_format):
    rows = [
        (cell, 0.1 + 0.2 * index if cell else None)
        for index, cell in enumerate(EDGE_CASE_STRINGS)
    ]
    source_df = table(spark, "cell string, value double", rows)
    export(source_df.limit(1), f"{tmp_path}/out", file_format)
    assert_rows_equal(export(source_df, f"{tmp_path}/out", file_format), rows)


def test_table_overwrite_archives_old_files_and_survives_failed_write(spark, tmp_path):
    table_dir = f"{tmp_path}/table"
    store(spark.range(1), table_dir)
    (tmp_path / "table" / "_notes.txt").write_text("someone's notes")
    with pytest.raises((PySparkException, Py4JJavaError)):
        store(spark.range(2).where("assert_true(id = 0) IS NULL"), table_dir)
    assert_rows_equal(
        store(spark.read.parquet(table_dir).selectExpr("id + 1 AS id"), table_dir),
        [(1,)],
    )
    (archived_notes,) = tmp_path.glob("_replaced/*/table/_notes.txt")
    assert archived_notes.read_text() == "someone's notes"


def test_csv_columns_are_resolved_by_header_and_read_as_strings(spark, tmp_path):
    (tmp_path / "a.csv").write_text("note,CPC Ver. 2.1,HS\r\nx,02131,0101.30\r\n")
    df = read_text_csv(spark, str(tmp_path), {"HS": "hs", "CPC Ver. 2.1": "cpc"})
    assert_rows_equal(df, [("0101.30", "02131", f"file:{tmp_path}/a.csv", None)])
    with pytest.raises(RefusedInput, match="lacks the columns.*BEC"):
        read_text_csv(spark, str(tmp_path), {"BEC": "bec"})


def test_csv_headers_are_resolved_per_file(spark, tmp_path):
    (tmp_path / "a.csv").write_text("\ufeffcode,value\n1,2\n", encoding="utf-8")
    (tmp_path / "b [2] 100%.csv").write_text("\nvalue,code\n4,3\n")
    (tmp_path / "c.csv.gz").write_bytes(
        gzip.compress(b'code,value,"two\nlines",,\n5,6,x,y,z\n')
    )
    (tmp_path / "d.csv").write_text("")
    df = read_text_csv(spark, str(tmp_path), {"code": "code", "value": "value"})
    assert_rows_equal(
        df.drop("file_path"), [("1", "2", None), ("3", "4", None), ("5", "6", None)]
    )


def test_csv_without_multiline_fields_is_split_across_partitions(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "code,note\n" + "".join(f'{n},"a, b"\n' for n in range(9000))
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    df = read_text_csv(session, str(tmp_path), {"code": "code"}, line_breaks=False)
    assert df.selectExpr("spark_partition_id()").distinct().count() > 4
    assert_rows_equal(df.select("code"), [(str(n),) for n in range(9000)])


def test_scope_exit_deletes_only_its_own_materialized_files(spark):
    def input_files_exist(df):
        return [Path(urlparse(path).path).exists() for path in df.inputFiles()]

    unscoped_df = materialize(spark.range(1, numPartitions=1))
    with expiring_steps(spark):
        outer_df = materialize(unscoped_df)
        with expiring_steps(spark):
            inner_df = materialize(outer_df)
        assert input_files_exist(outer_df) + input_files_exist(inner_df) == [
            True,
            False,
        ]
    assert input_files_exist(unscoped_df) + input_files_exist(outer_df) == [True, False]


def test_sector_map_must_be_json_object_of_string_arrays(spark, tmp_path):
    malformed = [
        '{"a": [1]}',
        '{"a": [null]}',
        '{"a": "1"}',
        "{'a': []}",
        '{"a": [],}',
        "[]",
        "{}{}",
        "",
    ]
    for index, content in enumerate(malformed):
        (tmp_path / f"bad {index}.json").write_text(content)
    (tmp_path / "map.txt").write_text("{}")
    (tmp_path / "map.json").write_text(
        '\r\n{"b\\u00e9\\"": ["1", ""], "a": [], "c": ["1"], "a": ["2"]} '
    )
    documents_df = mappings.read_documents(spark, str(tmp_path))
    assert_rows_equal(
        mappings.parse_sector_maps(documents_df).drop("map_file"),
        [(1, 'bé"', "1"), (2, 'bé"', ""), (3, "c", "1"), (4, "a", "2")],
    )
    content_errors = [
        (f"bad {index}.json", "bad_content") for index in range(len(malformed))
    ]
    assert_rows_equal(
        mappings.list_rejected_maps(documents_df),
        [*content_errors, ("map.txt", "bad_ending")],
    )


def test_large_in_memory_mapping_preserves_order(spark):
    mapping = {f"S{-number}": [str(number)] for number in range(1, 30_001)}
    entries_df = mappings.parse_sector_maps(
        mappings.mapping_to_document(spark, mapping)
    )
    assert entries_df.where("string(entry_no) = cpc_prefix").count() == len(mapping)


@pytest.mark.parametrize("inline", [False, True])
def test_xlsx_cells_are_read_as_raw_strings(inline):
    sheet = [
        ["B", None, "A", "B"],
        [" 21", "x", "010121", "late"],
        [None, None, 20110],
        [],
    ]
    content = build_xlsx({"Notes": [["A", "B"], ["no", "no"]], "Data": sheet}, inline)
    rows = xlsx.read_columns(content, "Data", ["A", "B"])
    assert rows == [("010121", " 21"), ("20110", ""), ("", "")]


def test_corrupted_xlsx_reads_correctly_or_raises_known_error():
    content = build_xlsx({"Data": [["A"], ["1"]]})
    for offset in range(len(content)):
        corrupted = (
            content[:offset] + bytes([content[offset] ^ 0x5D]) + content[offset + 1 :]
        )
        try:
            assert xlsx.read_columns(corrupted, "Data", ["A"]) == [("1",)]
        except xlsx.READ_ERRORS:
            pass


def test_cluster_requires_configured_checkpoint_dir():
    yarn_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=yarn_context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert get_checkpoint_dir(configured_session) == "hdfs:///shared"
    with pytest.raises(SectorflowError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=yarn_context, conf={}))


class TestVersionedTable:
    SCHEMA = "year bigint, value double"

    @pytest.fixture
    def totals(self, spark, tmp_path):
        totals = VersionedTable(spark, str(tmp_path), self.SCHEMA, "year")
        assert totals.read().isEmpty()
        self.offer(totals, "first", [(2022, 1.0), (2023, 2.0)])
        return totals

    def offer(self, totals, batch_id, rows, merge_fn=merge_by_sum("year")):
        return totals.merge(batch_id, table(totals.spark, self.SCHEMA, rows), merge_fn)

    def test_merge_is_idempotent_and_rewrites_only_affected_partitions(self, totals):
        files_2022 = {path for path in totals.read().inputFiles() if "=2022" in path}
        assert self.offer(totals, "second", [(2023, 5.0)])
        assert not self.offer(totals, "second", [(2023, 5.0)])
        assert self.offer(totals, "empty", [])
        assert_rows_equal(totals.read(), [(2022, 1.0), (2023, 7.0)])
        assert_rows_equal(totals.read_touched("second"), [(2023, 7.0)])
        assert_rows_equal(totals.read_before("second"), [(2022, 1.0), (2023, 2.0)])
        assert files_2022 and files_2022 < set(totals.read().inputFiles())

    def test_failed_merge_leaves_table_unchanged_and_can_be_retried(self, totals):
        def failing_merge(existing_df, updates_df):
            return updates_df.where("assert_true(value < 0) IS NULL")

        with pytest.raises((PySparkException, Py4JJavaError)):
            self.offer(totals, "second", [(2023, 5.0)], failing_merge)
        assert_rows_equal(totals.read(), [(2022, 1.0), (2023, 2.0)])
        assert self.offer(totals, "second", [(2023, 5.0)])

    def test_merge_can_empty_a_partition(self, totals):
        self.offer(
            totals,
            "second",
            [(2023, 0.0)],
            lambda existing_df, updates_df: existing_df.limit(0),
        )
        assert_rows_equal(totals.read(), [(2022, 1.0)])

    def test_concurrent_commit_rejects_slower_writer(self, totals):
        def merge_with_concurrent_commit(existing_df, updates_df):
            self.offer(totals, "faster", [(2023, 10.0)])
            return updates_df

        with pytest.raises(ConcurrentCommit):
            self.offer(totals, "slower", [(2023, 5.0)], merge_with_concurrent_commit)
        assert_rows_equal(totals.read(), [(2022, 1.0), (2023, 12.0)])
        (orphaned_dir,) = totals.superseded_folders()
        assert not any(orphaned_dir in path for path in totals.read().inputFiles())
        assert self.offer(totals, "slower", [(2023, 5.0)]) and totals.has_batch(
            "slower"
        )

    def test_small_layers_are_compacted_and_expired_without_rewriting_large_layer(
        self, spark, tmp_path
    ):
        totals = VersionedTable(spark, str(tmp_path), self.SCHEMA, kept_versions=2)
        large_df = spark.range(50_000, numPartitions=1).selectExpr(
            "id AS year", "0D AS value"
        )
        totals.append("large", large_df, merge_by_sum("year"))
        large_files = set(totals.read().inputFiles())
        for batch_id in [*range(MAX_LAYERS + 2), 0]:
            totals.append(
                str(batch_id),
                table(spark, self.SCHEMA, [(2023, 1.0)]),
                merge_by_sum("year"),
            )
        assert_rows_equal(
            sum_by_key(totals.read(), "year").where("value > 0"),
            [(2023, MAX_LAYERS + 2.0)],
        )
        assert (
            large_files < set(totals.read().inputFiles())
            and len(totals.latest().layers) == 4
        )
        assert totals.superseded_folders() == []

    def test_superseded_folders_from_previous_run_are_listed_but_not_deleted(
        self, totals
    ):
        reopened_table = VersionedTable(
            totals.spark, totals.folder, self.SCHEMA, "year", kept_versions=1
        )
        for batch_id in ("second", "third"):
            self.offer(reopened_table, batch_id, [(2022, 1.0), (2023, 1.0)])
        assert len(reopened_table.superseded_folders()) == 1
        assert_rows_equal(
            reopened_table.read_before("second"), [(2022, 1.0), (2023, 2.0)]
        )
