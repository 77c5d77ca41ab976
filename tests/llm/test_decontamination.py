"""Test greedy string tiling and contamination detection against a brute-force reference."""

import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from sectorflow.llm.decontamination import (
    ContaminationThreshold,
    drop_contaminated,
    find_contamination,
)
from sectorflow.llm.queries import contamination, read_table
from sectorflow.llm.tiling import greedy_string_tiling
from tests.llm.texts import EDGE_CASE_ROWS, documents, generate_text
from tests.support import as_tuples, assert_rows_equal, table

BENCHMARK_SCHEMA = "item_id bigint, text string"
SEQUENCES = st.lists(st.integers(1, 3), max_size=25)


def reference_tiles(pattern, text, min_length):
    pattern = [*pattern, "ended"]
    text = [*text, None]
    tiles = []
    while True:
        longest_match = (0, 0, 0)
        for i in range(len(pattern)):
            for j in range(len(text)):
                length = 0
                while pattern[i + length] == text[j + length]:
                    length += 1
                longest_match = (
                    (i, j, length) if length > longest_match[2] else longest_match
                )
        i, j, length = longest_match
        if length < min_length:
            return tiles
        tiles.append(longest_match)
        pattern[i : i + length], text[j : j + length] = ["ended"] * length, [
            None
        ] * length


def reference_coverage(item, text, min_tile):
    pattern, words = (re.findall(r"[^\W_]+", string.lower()) for string in (item, text))
    return sum(
        length for *_, length in reference_tiles(pattern, words, min_tile)
    ) / len(pattern)


@given(SEQUENCES, SEQUENCES, st.integers(1, 4))
def test_tiling_selects_longest_matches_first(pattern, text, min_length):
    tiles = greedy_string_tiling(
        np.array(pattern, np.uint64), np.array(text, np.uint64), min_length
    )
    assert tiles == reference_tiles(pattern, text, min_length)


def test_detects_reordered_reformatted_and_fragmented_items(spark):
    item_words = generate_text("item", 30).split()
    first, middle, last = (
        " ".join(item_words[start : start + 10]) for start in (0, 10, 20)
    )
    texts = [
        f"{generate_text(1)} {first} {middle} {last} {generate_text(2)}",
        f"{last}. {generate_text(3)} {first}\n{generate_text(4)} «{middle}»",
        ", ".join(item_words).upper(),
        f"{first} {generate_text(5)} {last}",
        f"{first} {first} {first}",
        " ".join(reversed(item_words)),
    ]
    benchmark_df = table(
        spark,
        BENCHMARK_SCHEMA,
        [(7, " ".join(item_words)), (8, generate_text("absent"))],
    )
    assert_rows_equal(
        find_contamination(documents(spark, enumerate(texts)), benchmark_df),
        [
            (0, True, 1, 7, 1.0, 1),
            (1, True, 1, 7, 1.0, 3),
            (2, True, 1, 7, 1.0, 1),
            (3, True, 1, 7, 2 / 3, 2),
            (4, False, 0, None, 0.0, 0),
            (5, False, 0, None, 0.0, 0),
        ],
    )


@pytest.mark.parametrize(
    "threshold",
    [ContaminationThreshold(), ContaminationThreshold(min_tile=2, min_coverage=0.9)],
)
def test_finds_all_matches_when_items_share_phrases(spark, threshold):
    rng = random.Random(3)
    phrases = [generate_text(seed, 3 + seed % 6) for seed in range(12)]
    suffixes = [generate_text(seed, 2) for seed in range(20, 45)]
    items = [
        " ".join([phrases[5], *rng.choices(phrases, k=2), suffix])
        for suffix in suffixes
    ]
    texts = [" ".join(rng.choices(phrases + items[:2], k=3)) for _ in range(80)]
    expected = []
    for doc_id, text in enumerate(texts):
        coverages = [
            reference_coverage(item, text, threshold.min_tile) for item in items
        ]
        matches = [
            coverage for coverage in coverages if coverage >= threshold.min_coverage
        ]
        expected.append((doc_id, len(matches), max(matches, default=0.0)))
    assert 10 < sum(n_items > 0 for _, n_items, _ in expected) < 70
    benchmark_df = table(spark, BENCHMARK_SCHEMA, enumerate(items))
    result_df = find_contamination(
        documents(spark, enumerate(texts)), benchmark_df, threshold
    )
    assert_rows_equal(result_df.select("doc_id", "n_items", "coverage"), expected)


def test_flags_exactly_the_sample_documents_containing_an_item(spark, sample_dir):
    def read_normalized_texts(table_name, id_col):
        rows = as_tuples(
            read_table(spark, sample_dir, table_name).select(id_col, "text")
        )
        return {row_id: " ".join(text.split()) for row_id, text in rows}

    items = read_normalized_texts("benchmark", "item_id").values()
    texts = read_normalized_texts("documents", "doc_id")
    expected = [
        (doc_id,) for doc_id in texts if any(item in texts[doc_id] for item in items)
    ]
    assert expected
    assert_rows_equal(
        contamination(spark, sample_dir).where("contaminated").select("doc_id"),
        expected,
    )


def test_handles_edge_case_documents_and_items(spark, odd_docs):
    suffix = " ".join(EDGE_CASE_ROWS[10][1].split()[-12:])
    items = [
        (1, None),
        (2, ""),
        (3, "it's"),
        (None, generate_text("no id")),
        (4, generate_text("one id")),
    ]
    benchmark_df = table(
        spark, BENCHMARK_SCHEMA, [*items, (5, suffix), (5, suffix), (6, suffix)]
    )
    result = find_contamination(odd_docs, benchmark_df).toArrow()
    assert len(result) == len(EDGE_CASE_ROWS)
    flagged = result.filter(result["contaminated"]).select(
        ["doc_id", "n_items", "item_id"]
    )
    assert_rows_equal(flagged, [(None, 1, None), (5, 1, 4), (2**63 - 1, 2, 5)])
    clean_df = drop_contaminated(odd_docs, benchmark_df)
    assert clean_df.columns == odd_docs.columns
    expected = [
        row for index, row in enumerate(EDGE_CASE_ROWS) if index not in (3, 7, 10)
    ]
    assert_rows_equal(clean_df.select("doc_id", "text", "source"), expected)


def test_handles_empty_corpus_or_empty_benchmark(spark, no_docs):
    assert find_contamination(
        no_docs, table(spark, BENCHMARK_SCHEMA, [(1, generate_text(1))])
    ).isEmpty()
    result_df = find_contamination(
        documents(spark, [(1, generate_text(1))]), table(spark, BENCHMARK_SCHEMA, [])
    )
    assert_rows_equal(result_df, [(1, False, 0, None, 0.0, 0)])
