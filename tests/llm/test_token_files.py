"""Test token files against tokenizing each full document individually."""

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from sectorflow.llm.queries import token_file_index
from sectorflow.llm.token_files import Shard, write_token_files
from tests.llm.texts import EDGE_CASE_ROWS, documents
from tests.support import assert_rows_equal

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture(scope="module")
def encode(word_tokenizer):
    tokenizer = Tokenizer.from_file(word_tokenizer)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def read_stored_documents(token_files):
    entries = token_files.manifest().orderBy("shard_no").collect()
    shards = [
        Shard(token_files.folder, entry.shard, entry.id_type) for entry in entries
    ]
    return [
        (s.doc_ids[i].as_py(), s[i].tolist()) for s in shards for i in range(len(s))
    ]


def test_index_matches_token_stream_across_shards(spark, sample_dir, tmp_path, encode):
    rows = (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    )
    expected, token_stream = [], []
    for row in rows:
        token_ids = [*encode(row["text"]), 1]
        expected.append(
            (
                row["doc_id"],
                len(token_stream),
                len(token_ids),
                zlib.crc32(np.array(token_ids, "<u4")),
            )
        )
        token_stream += token_ids
    assert_rows_equal(token_file_index(spark, sample_dir, str(tmp_path)), expected)
    shard_paths = sorted(tmp_path.glob("*.bin"))
    assert len(shard_paths) > 2
    assert (
        np.concatenate([np.memmap(path, "<u2", "r") for path in shard_paths]).tolist()
        == token_stream
    )


def test_writes_all_edge_case_rows_in_doc_id_order(
    odd_docs, word_tokenizer, tmp_path, encode
):
    actual = read_stored_documents(
        write_token_files(odd_docs, f"{tmp_path}/a b", word_tokenizer, 1)
    )
    assert_rows_equal(
        actual, [(doc_id, [*encode(text), 1]) for doc_id, text, _ in EDGE_CASE_ROWS]
    )
    doc_ids = [doc_id for doc_id, _ in actual]
    assert doc_ids == [None, None, *sorted(doc_ids[2:])]


def test_large_eos_id_widens_dtype_and_overwrite_replaces_output(
    spark, word_tokenizer, tmp_path, encode
):
    write_token_files(
        documents(spark, [(1, "earlier")]), str(tmp_path), word_tokenizer, 1
    )
    docs = documents(spark, [(2, "later")])
    token_files = write_token_files(docs, str(tmp_path), word_tokenizer, 2**20)
    assert read_stored_documents(token_files) == [(2, [*encode("later"), 2**20])]


def test_detects_truncated_shard(spark, word_tokenizer, tmp_path):
    docs = documents(spark, [(1, "some text")])
    token_files = write_token_files(docs, str(tmp_path), word_tokenizer, 1)
    (path,) = tmp_path.glob("*.bin")
    path.write_bytes(path.read_bytes()[:2])
    with pytest.raises(PythonException, match="differs in size"):
        token_files.documents().collect()


def test_ignores_orphaned_files_from_lost_executor(
    spark, word_tokenizer, tmp_path, encode
):
    # Simulate partial output from a failed task attempt for the first shard.
    for extension in ("bin", "idx", "docs"):
        (tmp_path / f"shard-000000-lost.{extension}").write_bytes(b"cut")
    docs = documents(spark, [(1, "some text")])
    token_files = write_token_files(docs, str(tmp_path), word_tokenizer, 1)
    token_ids = np.array([*encode("some text"), 1], "<u4")
    assert_rows_equal(
        token_files.documents(), [(1, 0, len(token_ids), zlib.crc32(token_ids))]
    )


def test_empty_input_writes_no_shards(no_docs, word_tokenizer, tmp_path):
    assert (
        write_token_files(no_docs, str(tmp_path), word_tokenizer, 1)
        .documents()
        .isEmpty()
    )
