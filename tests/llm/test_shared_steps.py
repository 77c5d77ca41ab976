"""Test the utilities shared by multiple corpus operators."""

from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import desc, lit, spark_partition_id, xxhash64

from sectorflow.llm import averaging, subwords
from sectorflow.llm.averaging import run_averaging_round
from sectorflow.llm.batches import rebatch_by_text_size
from sectorflow.llm.corpus import sanitize_text
from sectorflow.llm.hot_keys import join_salted
from sectorflow.llm.prefix_sums import with_prefix_sums
from sectorflow.llm.subwords import Encoder, resolve_tokenizer_path
from sectorflow.llm.words import split_words
from tests.llm.texts import generate_text, words_of
from tests.support import as_tuples, assert_rows_equal

EDGE_CASE_FRAGMENTS = [
    *"aB7.é語Σ😀 \n\t\r\x0b\x1c\x00\x85\xa0 　́",
    "  ",
    "'s",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join), max_size=8
)


@pytest.fixture(
    scope="module",
    params=["word_bpe_49k.json", "byte_bpe_50k.json", "byte_bpe_multi_50k.tiktoken"],
)
def encoder(request):
    return Encoder(Path(resolve_tokenizer_path(request.param)).read_bytes())


def encode_in_batch(encoder, texts):
    ids, offsets = encoder.encode(pa.array(["sliced away", *texts])[1:])
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@given(TEXTS)
def test_splits_words_on_ascii_whitespace(texts):
    assert split_words(pa.array(texts, pa.string())).to_pylist() == list(
        map(words_of, texts)
    )


@settings(deadline=None, max_examples=200)
@given(TEXTS)
def test_piecewise_encoding_matches_full_text_encoding(encoder, texts):
    assert encoder.is_separable and encode_in_batch(
        encoder, texts
    ) == encoder.encode_each(texts)


def test_cache_eviction_does_not_change_token_ids(encoder, monkeypatch):
    monkeypatch.setattr(subwords, "MAX_REMEMBERED_BYTES", 100)
    for seed in (1, 2, 1):
        assert encode_in_batch(encoder, [generate_text(seed)]) == encoder.encode_each(
            [generate_text(seed)]
        )


def test_falls_back_to_full_text_when_tokenizer_merges_across_spaces():
    model = tokenizers.models.BPE({"A": 0, " ": 1, "A ": 2}, [("A", " ")])
    merging_encoder = Encoder(tokenizers.Tokenizer(model).to_str().encode())
    assert not merging_encoder.is_separable and encode_in_batch(
        merging_encoder, ["A A"]
    ) == [[2, 0]]


def test_rebatching_bounds_batch_size_and_preserves_rows():
    texts = ["", "x" * 25, "abc", "abc", "", "abcdefgh", "y"]
    batch = pa.record_batch({"text": texts})
    slices = [part["text"].to_pylist() for part in rebatch_by_text_size([batch], 10)]
    assert sum(slices, []) == texts and all(
        len("".join(part[:-1])) < 10 for part in slices
    )


def test_replaces_invalid_utf8_bytes(spark):
    invalid_df = spark.range(1).selectExpr("string(X'61FF62') AS text")
    assert_rows_equal(invalid_df.select(sanitize_text()), [("a�b",)])


@pytest.mark.usefixtures("many_partitions")
def test_prefix_sums_accumulate_across_range_partitions(spark):
    df = spark.range(500).selectExpr("id", "id % 7 AS n").repartition(5)
    result_df = with_prefix_sums(df, [desc("id")], {"before": "n", "place": lit(1)})
    ids = range(499, -1, -1)
    expected = zip(
        ids, accumulate((row_id % 7 for row_id in ids), initial=0), range(500)
    )
    assert_rows_equal(result_df.drop("n"), expected)


@pytest.mark.usefixtures("many_partitions")
def test_salted_join_spreads_hot_key_across_partitions(spark):
    skewed_df = spark.range(4000).selectExpr("id", "if(id % 10 = 0, id, -1) AS key")
    lookup_df = spark.range(-1, 2000).selectExpr("id AS key", "id * 2 AS answer")
    joined_df = join_salted(skewed_df, lookup_df, "key", "left")
    assert_rows_equal(joined_df, skewed_df.join(lookup_df, "key", "left"))
    key_partitions = as_tuples(joined_df.select("key", spark_partition_id()))
    assert len({partition_id for key, partition_id in key_partitions if key == -1}) > 2


@pytest.mark.parametrize("fan_in", [3, 256])
def test_averaging_round_averages_updates_from_all_shards(spark, monkeypatch, fan_in):
    def update_state(state, batches):
        state += sum(map(len, batches)) + np.arange(len(state))

    monkeypatch.setattr(averaging, "FAN_IN", fan_in)
    state = np.arange(70_000, dtype=np.float32)
    averaged_state = run_averaging_round(
        spark.range(60), 4, xxhash64("id"), state, update_state
    )
    assert (averaged_state == 2 * state + 15).all()
