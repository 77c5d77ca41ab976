"""Test the attention model against finite differences, a naive reference and held-out text."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from sectorflow.llm.attention import (
    MIN_VARIANCE,
    AttentionNetwork,
    ModelConfig,
    ContextWindows,
)
from sectorflow.llm.batches import coalesce_arrays
from sectorflow.llm.language_model import (
    EncodedCorpus,
    LanguageModel,
    TrainingConfig,
    score_corpus,
    train_language_model,
)
from sectorflow.llm.queries import language_model_scores
from sectorflow.llm.unigrams import UnigramModel
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    documents,
    lower_ascii,
    generate_text,
    words_of,
)
from tests.support import as_tuples, assert_rows_equal, table

SHAPE = ModelConfig(width=3, stride=4, overlap=2, n_classes=3)
CLASSES = np.array([0, 1, 1, 2, 2, 2])
END_ID = len(CLASSES) - 1


@pytest.fixture
def model():
    n_parameters = len(AttentionNetwork.initial(SHAPE, len(CLASSES), np.zeros(3), 0))
    parameters = np.random.default_rng(1).normal(0, 0.6, n_parameters)
    return LanguageModel(
        SHAPE, parameters, CLASSES, -np.log(np.bincount(CLASSES))[CLASSES]
    )


def softmax(logits):
    return np.exp(logits) / np.exp(logits).sum()


def reference_score(model, token_ids):
    """Score one token at a time, conditioning each on the preceding tokens in its window."""
    network = AttentionNetwork(SHAPE, model.parameters)
    padded = [END_ID] * (SHAPE.overlap + 1) + token_ids
    total = 0
    for position, target in enumerate([*token_ids, END_ID]):
        context = network.embeddings[
            padded[position - position % SHAPE.stride : position + SHAPE.overlap + 1]
        ]
        position_bias = network.position_bias[: len(context)][::-1]
        attention = softmax(context @ (context[-1] @ network.query) + position_bias)
        hidden = context[-1] + attention @ context @ network.value
        normed = (hidden - hidden.mean()) / math.sqrt(hidden.var() + MIN_VARIANCE)
        hidden += (
            np.maximum(network.widen @ normed + network.inner_bias, 0) @ network.narrow
        )
        class_prob = softmax(network.output @ hidden + network.class_bias)[
            CLASSES[target]
        ]
        _, nodes, signs, priors = model.trees.turns(np.array([target]))
        branch_probs = 1 / (
            1 + np.exp(-signs * (network.forks[nodes] @ hidden + priors))
        )
        total += math.log10(class_prob * branch_probs.prod())
    return total


def test_batched_scoring_matches_causal_reference(model):
    rng = np.random.default_rng(2)
    sequences = [
        rng.integers(0, END_ID, length).tolist()
        for length in (0, 1, 3, 4, 5, 8, 0, 700)
    ]
    offsets = np.cumsum([0, *map(len, sequences)])
    scores = model.log10_probabilities(np.array(sum(sequences, [])), offsets)
    assert scores == pytest.approx(
        [reference_score(model, token_ids) for token_ids in sequences], rel=1e-4
    )


def test_gradients_match_finite_differences(model):
    inputs, targets, mask = ContextWindows(
        np.arange(9) % END_ID, np.array([0, 6, 9]), END_ID, SHAPE
    )[:]
    classes = CLASSES[targets]
    paths = model.trees.turns(targets)

    def loss(parameters):
        network = AttentionNetwork(SHAPE, parameters)
        return -network.log_probabilities(inputs, classes, paths)[mask].sum()

    weights = model.parameters
    d_dense, d_context, d_paths = AttentionNetwork(SHAPE, weights).gradients(
        inputs, classes, mask, paths
    )
    d_embeddings = np.zeros((len(CLASSES), SHAPE.width))
    np.add.at(d_embeddings, inputs, d_context)
    d_nodes = np.zeros((len(CLASSES) - SHAPE.n_classes, SHAPE.width))
    np.add.at(d_nodes, paths.forks, d_paths)
    steps = np.eye(len(model.parameters)) * 1e-5
    numerical_grads = [
        (loss(weights + step) - loss(weights - step)) / 2e-5 for step in steps
    ]
    assert [*d_dense, *d_embeddings.ravel(), *d_nodes.ravel()] == pytest.approx(
        numerical_grads, abs=1e-3
    )


def test_token_probabilities_sum_to_one_in_every_context(model):
    network = AttentionNetwork(SHAPE, model.parameters)
    inputs = np.array([[0, 1, 2, 3, 4, 0]])
    all_targets = [np.full((1, SHAPE.stride), target) for target in range(len(CLASSES))]
    log_probs = [
        network.log_probabilities(inputs, CLASSES[t], model.trees.turns(t))
        for t in all_targets
    ]
    assert np.exp(log_probs).sum(axis=0) == pytest.approx(1)


def test_context_distinguishes_tokens_within_a_class(spark):
    # Each document is a rotation of the same sequence, so all tokens are equally frequent.
    token_ids = np.arange(200, dtype="<u2")
    rows = [(doc_id, 0, np.roll(token_ids, doc_id).tobytes()) for doc_id in range(3000)]
    encoded_df = table(spark, "doc_id bigint, text_hash bigint, ids binary", rows)
    corpus = EncodedCorpus(encoded_df, len(token_ids))
    trained_model = train_language_model(corpus, TrainingConfig(rounds=1, min_shards=1))
    (score,) = trained_model.log10_probabilities(
        token_ids, np.array([0, len(token_ids)])
    )
    class_oracle_score = trained_model.log_shares[token_ids].sum() / math.log(10)
    assert score > class_oracle_score / 2


def test_training_beats_unigram_baseline_on_unseen_text_regardless_of_partitioning(
    spark, byte_tokenizer
):
    rows = [(doc_id, generate_text(doc_id, 200)) for doc_id in range(300)]
    corpus = EncodedCorpus.of(documents(spark, rows), byte_tokenizer)
    config = TrainingConfig(rounds=2, min_shards=2)
    trained_model = train_language_model(corpus, config)
    assert np.bincount(
        trained_model.classes, np.exp(trained_model.log_shares)
    ) == pytest.approx(1)

    unseen_text = generate_text("unseen", 500)
    eval_corpus = EncodedCorpus.of(
        documents(spark, enumerate([unseen_text, unseen_text[::-1]])), byte_tokenizer
    )
    scores_df = score_corpus(eval_corpus, trained_model)
    mean_scores = dict(as_tuples(scores_df.selectExpr("doc_id", "score / n_subwords")))
    counts = corpus.id_counts() + 0.5
    token_ids = np.frombuffer(eval_corpus.rows.where("doc_id = 0").first().ids, "<u2")
    assert (
        mean_scores[0]
        > np.log10(counts[token_ids] / counts.sum()).mean() + 0.05
        > mean_scores[1]
    )

    repartitioned_corpus = EncodedCorpus(corpus.rows.repartition(5), corpus.n_ids)
    assert (
        train_language_model(repartitioned_corpus, config).parameters
        == trained_model.parameters
    ).all()


def test_coalesce_arrays_bounds_chunk_size_and_preserves_values():
    arrays = [pa.array(range(start, start + 10)) for start in range(0, 70, 10)]
    chunks = list(coalesce_arrays(arrays, limit=20 * 8))
    assert [len(chunk) for chunk in chunks] == [30, 30, 10]
    assert pa.concat_arrays(chunks).to_pylist() == list(range(70))
    assert not list(coalesce_arrays([], limit=1))


def test_shard_skewed_by_duplicate_rows_is_trained_in_chunks(spark, byte_tokenizer):
    text = generate_text("repeated", 12)
    duplicates_df = spark.range(25_000).select(
        lit(7).alias("doc_id"), lit(text).alias("text")
    )
    corpus = EncodedCorpus.of(duplicates_df, byte_tokenizer)
    trained_model = train_language_model(
        corpus, TrainingConfig(rounds=1, shard_ids=50_000)
    )
    reversed_text = " ".join(reversed(text.split()))
    eval_corpus = EncodedCorpus.of(
        documents(spark, enumerate([text, reversed_text])), byte_tokenizer
    )
    scores = dict(
        as_tuples(score_corpus(eval_corpus, trained_model).select("doc_id", "score"))
    )
    assert scores[0] > scores[1] + 5


def test_training_does_not_diverge_with_many_duplicates(spark, byte_tokenizer):
    duplicate_text = generate_text("copied", 200)
    rows = [
        (doc_id, generate_text(doc_id, 50) if doc_id % 3 else duplicate_text)
        for doc_id in range(9000)
    ]
    corpus = EncodedCorpus.of(documents(spark, rows), byte_tokenizer)
    trained_model = train_language_model(corpus, TrainingConfig(rounds=2, min_shards=1))
    counts = corpus.id_counts()
    unigram_score = counts @ np.log10((counts + 0.5) / (counts + 0.5).sum())
    (total_score,) = score_corpus(corpus, trained_model).agg(F.sum("score")).first()
    assert unigram_score < total_score < 0


def test_large_logits_preserve_ranking_and_causal_masking(model):
    network = AttentionNetwork(SHAPE, model.parameters * 20)
    inputs = np.array([[0, 1, 2, 3, 4, 0], [0, 1, 2, 3, 1, 2]])
    class_log_probs = np.array(
        [network.log_probabilities(inputs, np.full((2, 4), n)) for n in range(3)]
    )
    assert np.exp(class_log_probs).max(axis=0) == pytest.approx(1, abs=1e-3)
    assert class_log_probs[:, 0, :2] == pytest.approx(class_log_probs[:, 1, :2])


@pytest.mark.parametrize("max_broadcast_words", [0, 500, 10**6])
def test_unigram_scores_are_independent_of_broadcast_limit(
    odd_docs, max_broadcast_words
):
    tokenized_docs = [
        [*words_of(lower_ascii(text)), None] for _, text, _ in EDGE_CASE_ROWS
    ]
    counts = Counter(
        t
        for row, tokens in zip(EDGE_CASE_ROWS, tokenized_docs)
        if row[2] == "b"
        for t in tokens
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)

    def log10_probability(token):
        return math.log10((counts[token] + 0.5) / smoothed_total)

    expected = [
        (
            row[0],
            len(tokens),
            sum(t in counts for t in tokens),
            sum(map(log10_probability, tokens)),
        )
        for row, tokens in zip(EDGE_CASE_ROWS, tokenized_docs)
    ]
    scores_df = UnigramModel.fit(odd_docs.where("source = 'b'")).score(
        odd_docs, max_broadcast_words
    )
    assert_rows_equal(scores_df.drop("text_hash"), expected)


def test_sample_scores_match_sql_definition(spark, sample_dir, defined_on_sample):
    scores_df = language_model_scores(spark, sample_dir)
    expected = defined_on_sample("unigram_scores")
    assert_rows_equal(scores_df.select(expected.column_names), expected)


def test_scores_edge_case_rows_and_excludes_held_out_text_from_training(
    spark, odd_docs, tmp_path
):
    # Document 3 is held out because the CRC-32 of "3" leaves a remainder of 1.
    modified_df = odd_docs.selectExpr(
        "doc_id", "if(doc_id = 3, repeat('new words ', 999), text) text"
    )
    results = []
    for index, docs_df in enumerate([odd_docs, modified_df]):
        docs_df.write.parquet(f"{tmp_path}/{index}/documents.parquet")
        results.append(language_model_scores(spark, f"{tmp_path}/{index}").collect())
    assert len(results[0]) == len(EDGE_CASE_ROWS) and all(
        -math.inf < row.score < 0 for row in results[0]
    )
    assert all(row.held_out for row in results[0] if row.doc_id == 3)
    assert_rows_equal(*([row for row in rows if row.doc_id != 3] for rows in results))


def test_empty_training_corpus_gives_uniform_distribution(
    spark, no_docs, byte_tokenizer
):
    empty_corpus = EncodedCorpus.of(no_docs, byte_tokenizer)
    untrained_model = train_language_model(empty_corpus, TrainingConfig(rounds=1))
    docs_df = documents(spark, [(1, "a b")])
    assert score_corpus(empty_corpus, untrained_model).isEmpty()
    (row,) = score_corpus(
        EncodedCorpus.of(docs_df, byte_tokenizer), untrained_model
    ).collect()
    assert row.score == pytest.approx(-3 * math.log10(empty_corpus.n_ids + 1), rel=1e-4)
    assert_rows_equal(
        UnigramModel.fit(no_docs).score(docs_df).drop("text_hash"), [(1, 3, 0, 0.0)]
    )
