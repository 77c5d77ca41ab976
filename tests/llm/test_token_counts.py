"""Test incrementally updated token counts against fully re-encoding the edited text."""

from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sectorflow.llm.segment_tree import TokenCountTree, build_nodes
from sectorflow.llm.subwords import Encoder
from sectorflow.llm.token_counts import apply_edits, count_tokens
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, table

EDITS_SCHEMA = (
    "doc_id bigint, edit_no bigint, start bigint, end bigint, replacement string"
)
TEXT_FRAGMENTS = [*" \n's7é😀\xa0", "", "\n\n", "the", " the", "a " * 31, "b\n" * 70]


@pytest.fixture(scope="module")
def encoder(byte_tokenizer):
    return Encoder(Path(byte_tokenizer).read_bytes())


@pytest.fixture(scope="module")
def count(encoder):
    return lambda text: len(encoder.encode_each([text or ""])[0])


@settings(deadline=None, max_examples=200)
@given(st.data())
def test_random_edits_preserve_segment_tree_invariants(encoder, count, data):
    text = ""
    tree = TokenCountTree("", build_nodes(np.empty((0, 2))))
    for _ in range(12):
        leaf_boundaries = np.cumsum(tree.nodes[len(tree.nodes) // 2 :, 0]).tolist()
        offset_strategy = st.integers(0, len(text)) | st.sampled_from(leaf_boundaries)
        start, end = sorted([data.draw(offset_strategy), data.draw(offset_strategy)])
        replacement = "".join(
            data.draw(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=4))
        )
        text = text[:start] + replacement + text[end:]
        tree.replace(start, end, replacement, encoder)
        nodes = tree.nodes
        assert tree.text == text and nodes[1].tolist() == [len(text), count(text)]
        assert (nodes[1 : len(nodes) // 2] == nodes[2::2] + nodes[3::2]).all()


def test_persisted_trees_are_updated_incrementally(
    spark, byte_tokenizer, count, tmp_path
):
    text = generate_text(1, 20_000)
    counts_df = count_tokens(documents(spark, [(1, text)]), byte_tokenizer)
    for batch_id, (start, end, replacement) in enumerate(
        [(70_000, 70_003, " é😀 "), (5, 90_000, "")]
    ):
        counts_df.write.parquet(f"{tmp_path}/{batch_id}")
        edits_df = table(spark, EDITS_SCHEMA, [(1, 1, start, end, replacement)])
        counts_df = apply_edits(
            spark.read.parquet(f"{tmp_path}/{batch_id}"), edits_df, byte_tokenizer
        )
        previous_text = text
        text = text[:start] + replacement + text[end:]
        (row,) = counts_df.collect()
        assert (row.text, row.n_tokens_before, row.n_tokens) == (
            text,
            count(previous_text),
            count(text),
        )
        assert row.reencoded_chars < 1000


def test_handles_edge_case_rows_and_edits(spark, odd_docs, byte_tokenizer, count):
    counts_df = count_tokens(odd_docs, byte_tokenizer)
    assert_rows_equal(
        counts_df.select("doc_id", "n_tokens"),
        [(doc_id, count(text)) for doc_id, text, _ in EDGE_CASE_ROWS],
    )
    edits = [
        (1, 2, 3, 3, "thing"),
        (1, None, 0, 0, "any"),
        *[(2, 1, 0, 0, "ha")] * 2,
        (3, 1, 0, 4, None),
        *[
            (3, 2, start, end, "x")
            for start, end in [(0, 2), (-1, 0), (1, 0), (None, 1)]
        ],
        (4, 1, 0, 0, "once "),
        *[(doc_id, 1, 0, 0, "lost") for doc_id in (None, 99)],
    ]
    expected_changes = {0: ("anything", 2, 0), 1: ("haha", 2, 0), 2: ("\r", 1, 4)}
    expected_changes[5] = ("once " + EDGE_CASE_ROWS[5][1], 1, 0)
    outcomes = [
        expected_changes.get(i, (row[1] or "", 0, 0))
        for i, row in enumerate(EDGE_CASE_ROWS)
    ]
    edited_df = apply_edits(
        counts_df,
        with_conflicting_columns(table(spark, EDITS_SCHEMA, edits)),
        byte_tokenizer,
    )
    assert_rows_equal(
        edited_df.select("doc_id", "n_tokens", "text", "n_edits", "n_refused"),
        [
            (row[0], count(outcome[0]), *outcome)
            for row, outcome in zip(EDGE_CASE_ROWS, outcomes)
        ],
    )


@pytest.mark.usefixtures("many_partitions")
def test_document_edits_can_span_multiple_batches(spark, word_tokenizer):
    text = generate_text(2, 100)
    edits_df = table(
        spark, EDITS_SCHEMA, [(1, i, i, i, char) for i, char in enumerate(text)]
    )
    counts_df = count_tokens(documents(spark, [(1, ""), (2, text)]), word_tokenizer)
    edited_row, reference_row = (
        apply_edits(counts_df, edits_df, word_tokenizer)
        .select("text", "n_tokens")
        .collect()
    )
    assert edited_row == reference_row


def test_empty_input_returns_empty_output(spark, no_docs, byte_tokenizer):
    counts_df = count_tokens(no_docs, byte_tokenizer)
    assert apply_edits(
        counts_df, table(spark, EDITS_SCHEMA, [(1, 1, 0, 0, "x")]), byte_tokenizer
    ).isEmpty()
