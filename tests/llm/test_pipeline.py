"""End-to-end tests of the five pipeline stages on a synthetic corpus with a test case for each."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import as_tuples, assert_rows_equal, table

CLEAN_DOCS = [(100 + i, generate_text(i, 1500), "ab"[i % 2]) for i in range(20)]
LOW_QUALITY_DOC = (201, "buy $$$ " * 50, "a")
DUPLICATE_DOC = (202, CLEAN_DOCS[0][1], "b")
NEAR_DUPLICATE_DOC = (203, CLEAN_DOCS[1][1] + " indeed", "a")
CONTAMINATED_DOC = (
    204,
    f"{generate_text('before')} {generate_text('item', 30)} {generate_text('after')}",
    "b",
)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    docs = documents(
        spark,
        [
            *CLEAN_DOCS,
            LOW_QUALITY_DOC,
            DUPLICATE_DOC,
            NEAR_DUPLICATE_DOC,
            CONTAMINATED_DOC,
            *EDGE_CASE_ROWS,
        ],
    )
    with_conflicting_columns(docs).write.parquet(f"{corpus_dir}/documents.parquet")
    benchmark_df = table(
        spark, "item_id bigint, text string", [(1, generate_text("item", 30))]
    )
    benchmark_df.write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def test_each_stage_processes_previous_stage_output(spark, folder, tmp_path):
    index_df = corpus_pipeline.run(spark, folder, str(tmp_path))
    stage_dfs = [spark.read.parquet(f"{folder}/documents.parquet")]
    stage_dfs += [
        spark.read.parquet(f"{tmp_path}/{name}") for name, _ in corpus_pipeline.STAGES
    ]
    assert all(df.columns == stage_dfs[0].columns for df in stage_dfs[:-1])
    (
        input_ids,
        filtered_ids,
        deduplicated_ids,
        decontaminated_ids,
        mixed_ids,
        written_ids,
    ) = (
        Counter(doc_id for (doc_id,) in as_tuples(df.select("doc_id")))
        for df in stage_dfs
    )
    assert input_ids - filtered_ids == Counter(
        [LOW_QUALITY_DOC[0], 1, 2, 3, None, -(2**63), 6]
    )
    assert filtered_ids - deduplicated_ids == Counter(
        [DUPLICATE_DOC[0], NEAR_DUPLICATE_DOC[0], 4]
    )
    assert deduplicated_ids - decontaminated_ids == Counter([CONTAMINATED_DOC[0]])
    assert set(mixed_ids) < set(decontaminated_ids) and max(mixed_ids.values()) >= 3
    assert written_ids == mixed_ids and list(tmp_path.glob("tokens/*.bin"))
    spans = sorted(as_tuples(index_df.selectExpr("start", "start + n_tokens")))
    assert [start for start, _ in spans] == [0, *(end for _, end in spans[:-1])]


@pytest.mark.parametrize(
    ("stage", "kept_places"),
    [
        (corpus_pipeline.filter_quality, (3, 5, 6, 7, 8, 10)),
        (corpus_pipeline.deduplicate, (0, 3, 5, 7, 8, 9, 10, 11)),
        (corpus_pipeline.decontaminate, range(len(EDGE_CASE_ROWS))),
    ],
)
def test_filter_stage_leaves_retained_edge_case_rows_unchanged(
    spark, folder, odd_docs, stage, kept_places
):
    filtered_df = stage(spark, odd_docs, folder)
    assert filtered_df.columns == odd_docs.columns
    assert_rows_equal(
        filtered_df.select("doc_id", "text", "source"),
        [EDGE_CASE_ROWS[i] for i in kept_places],
    )


def test_mixing_skips_blank_rows_and_token_writer_keeps_all_rows(
    spark, folder, odd_docs
):
    mixed_df = corpus_pipeline.mix_sources(spark, odd_docs, folder)
    sampled_counts = Counter(as_tuples(mixed_df.select("doc_id", "text", "source")))
    assert sampled_counts and sampled_counts <= Counter(
        row for row in 3 * EDGE_CASE_ROWS if words_of(row[1])
    )
    index_df = corpus_pipeline.write_tokens(spark, odd_docs, folder)
    expected = [(doc_id, not words_of(text)) for doc_id, text, _ in EDGE_CASE_ROWS]
    assert_rows_equal(index_df.selectExpr("doc_id", "n_tokens = 1"), expected)


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_empty_input_returns_empty_output(spark, folder, no_docs, stage):
    assert stage(spark, no_docs, folder).isEmpty()
