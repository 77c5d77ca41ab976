"""Test the toxicity classifier on held-out texts. All toxic phrases are synthetic."""

import pytest
from pyspark.sql.functions import col, when

from sectorflow.llm.corpus import in_fold
from sectorflow.llm.queries import toxicity_scores
from sectorflow.llm.toxicity import FtrlConfig, train_toxicity
from tests.llm.texts import EDGE_CASE_ROWS, documents, generate_text
from tests.support import as_tuples, assert_rows_equal, table

LABELS_SCHEMA = "doc_id bigint, toxic int"
# A toxic unigram, bigram and skip-gram. The benign phrases reverse the bigram and skip-gram.
TOXIC_PHRASES = ["Blorg!", "dim wit", "shut {} mouth"]
BENIGN_PHRASES = ["wit dim", "mouth {} shut", "", ""]
PHRASES = [*TOXIC_PHRASES, *BENIGN_PHRASES]


def example(number):
    phrase = PHRASES[number % len(PHRASES)]
    text = f"{generate_text(number, 30)} {phrase.format(f'filler{number}')} {generate_text(-number - 0.5, 30)}"
    return number, text, int(phrase in TOXIC_PHRASES)


@pytest.fixture(scope="module")
def examples(spark):
    return table(
        spark, "doc_id bigint, text string, toxic int", map(example, range(1400))
    )


def test_sparse_model_learns_unigrams_bigrams_and_skip_grams(spark, examples):
    model = train_toxicity(
        examples, examples.where("doc_id < 1050"), FtrlConfig(shard_examples=400)
    )
    assert len(model.features) < 1000
    held_out_df = examples.where("doc_id >= 1050").select("toxic", model.score(spark))
    assert all((score >= 0.5) == toxic for toxic, score in as_tuples(held_out_df))
    long_text = generate_text("long", 3000)
    test_df = documents(spark, enumerate([long_text, f"{long_text} blorg", None]))
    assert_rows_equal(
        test_df.select("doc_id", model.score(spark) >= 0.5),
        enumerate([False, True, False]),
    )


def test_held_out_labels_do_not_leak_into_training(spark, examples, tmp_path):
    results = []
    for flip_labels in (False, True):
        label_col = when(in_fold(0) & flip_labels, 1 - col("toxic")).otherwise(
            col("toxic")
        )
        examples.drop("toxic").write.parquet(
            f"{tmp_path}/{flip_labels}/documents.parquet"
        )
        examples.withColumn("toxic", label_col).write.parquet(
            f"{tmp_path}/{flip_labels}/labels.parquet"
        )
        results.append(toxicity_scores(spark, f"{tmp_path}/{flip_labels}").toArrow())
    assert_rows_equal(*results)
    assert_rows_equal(results[0].select(["doc_id", "predicted"]), examples.drop("text"))


def test_training_sample_is_independent_of_partitioning(examples):
    config = FtrlConfig(max_examples=200, rounds=1)
    input_dfs = examples, examples.repartition(3)
    baseline_model, repartitioned_model = (
        train_toxicity(df, df, config) for df in input_dfs
    )
    assert baseline_model.weights.tolist() == repartitioned_model.weights.tolist()


def test_deduplicates_training_texts_using_majority_label(spark, examples):
    _, text, toxic = example(0)
    duplicates = [
        (doc_id, text, toxic if doc_id % 10 else 1 - toxic)
        for doc_id in range(2000, 2700)
    ]
    duplicated_df = examples.union(
        table(spark, "doc_id bigint, text string, toxic int", duplicates)
    )
    baseline_model, duplicated_model = (
        train_toxicity(df, df, FtrlConfig(rounds=1)) for df in (examples, duplicated_df)
    )
    assert duplicated_model.weights.tolist() == baseline_model.weights.tolist()


def test_handles_edge_case_rows_and_labels(spark, odd_docs):
    labels = [
        (1, 0),
        (2, None),
        (3, 7),
        (None, 1),
        (4, 1),
        (4, 0),
        (5, 0),
        (2**63 - 1, 0),
        (99, 1),
    ]
    model = train_toxicity(
        odd_docs, table(spark, LABELS_SCHEMA, labels), FtrlConfig(l1=0.1)
    )
    scores = as_tuples(odd_docs.select("doc_id", model.score(spark)))
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[4] > 0.5 > dict(scores)[1] == dict(scores)[2]


def test_empty_training_set_gives_neutral_score(spark, no_docs):
    model = train_toxicity(no_docs, table(spark, LABELS_SCHEMA, []))
    assert no_docs.select(model.score(spark)).isEmpty()
    assert_rows_equal(
        documents(spark, [(1, "anything")]).select(model.score(spark)), [(0.5,)]
    )
