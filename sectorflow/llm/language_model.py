"""Score texts with a causal self-attention language model trained on the corpus itself.

Training runs one epoch over every token of every training document. Documents are hash-partitioned
into a few rounds, and each round into bounded-size shards whose parameters are averaged, so a larger
corpus adds shards without increasing task size. Only rows with the same id and text must share a
shard. If such duplicates make a shard oversized, it is trained in chunks to keep memory bounded.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr, lit, pmod, xxhash64

from sectorflow.llm.attention import (
    AttentionNetwork,
    ModelConfig,
    ContextWindows,
    scatter_add_rows,
)
from sectorflow.llm.averaging import run_averaging_round
from sectorflow.llm.batches import (
    SLICE_BYTES,
    split_by_size,
    array_from_buffer,
    coalesce_arrays,
    apply_text_udf,
    utf8_buffer,
)
from sectorflow.llm.corpus import DOCUMENT_KEY_COLUMNS, document_key
from sectorflow.llm.id_trees import IdTrees
from sectorflow.llm.subwords import BroadcastEncoder, id_type
from sectorflow.sources.scratch import materialize

TRAIN_BATCH_SIZE = 128
# Scores are independent of batch size, so scoring uses as many windows as fit in the CPU cache.
SCORING_BATCH_SIZE = 512
SMOOTHING = 0.5


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters. Learning rates decay to 0; each round has at least ``min_shards`` shards."""

    shape: ModelConfig = ModelConfig()
    rounds: int = 4
    shard_ids: int = 2**21
    min_shards: int = 4
    dense_rate: float = 0.02
    embedding_rate: float = 0.2
    seed: int = 0
    fork_rate: float = 0.1


@dataclass(frozen=True)
class EncodedCorpus:
    """``doc_id, text_hash, ids`` rows: ASCII-lowercased texts as packed token ids below ``n_ids``."""

    rows: DataFrame
    n_ids: int

    @classmethod
    def of(
        cls, docs: DataFrame, tokenizer: str, beside: Sequence[Column] = ()
    ) -> "EncodedCorpus":
        """Tokenize and materialize for reuse, computing the ``beside`` columns in the same scan."""
        encoder = BroadcastEncoder(docs.sparkSession, tokenizer)

        def encode_texts(texts: pa.Array) -> pa.Array:
            ids, offsets = encoder.get().encode(pc.ascii_lower(texts))
            return array_from_buffer(ids, offsets * ids.itemsize, pa.binary())

        encoded = docs.select(
            *document_key(),
            apply_text_udf(encode_texts, "binary").alias("ids"),
            *beside,
        )
        return cls(materialize(encoded), encoder.n_ids)

    def where(self, condition: Column) -> "EncodedCorpus":
        """Filter the documents by a condition on ``doc_id``."""
        return EncodedCorpus(self.rows.where(condition), self.n_ids)

    def id_counts(self) -> np.ndarray:
        """Count occurrences of each token id; the last entry is the end-of-document token."""
        n_ids = self.n_ids

        def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(n_ids + 1, np.int64)
            for batch in batches:
                for ids, offsets in _unpack_token_ids(batch["ids"], n_ids):
                    counts += np.bincount(ids, minlength=len(counts))
                    counts[n_ids] += len(offsets) - 1
            yield pa.record_batch(
                {"id": np.flatnonzero(counts), "n": counts[counts > 0]}
            )

        partial_counts = self.rows.select("ids").mapInArrow(
            count_tokens, "id bigint, n bigint"
        )
        totals = partial_counts.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
        return np.bincount(totals["id"].to_numpy(), totals["n"].to_numpy(), n_ids + 1)


def _unpack_token_ids(
    packed: pa.Array, n_ids: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield token ids and document offsets for each size-bounded chunk of documents."""
    for chunk in split_by_size(pc.binary_length(packed).to_numpy(), SLICE_BYTES):
        data, offsets = utf8_buffer(packed[chunk])
        ids = data.view(id_type(n_ids))
        yield ids, offsets // ids.itemsize


def _assign_frequency_classes(probs: np.ndarray, n_classes: int) -> np.ndarray:
    """Bin tokens by descending frequency; each class takes an equal share of the remaining mass."""
    order = np.argsort(-probs, kind="stable")
    cumulative = np.concatenate([[0], np.cumsum(probs[order])])
    classes, start = np.zeros(len(probs), np.intp), 0
    for class_id in range(1, n_classes):
        cutoff = cumulative[start] + (cumulative[-1] - cumulative[start]) / (
            n_classes - class_id + 1
        )
        start = min(
            np.searchsorted(cumulative, cutoff), len(probs) - (n_classes - class_id)
        )
        classes[order[start:]] = class_id
    return classes


@dataclass(frozen=True)
class LanguageModel:
    """Network parameters, plus each token's class and within-class unigram log probability.

    The end-of-document token comes last. ``log_shares`` only sets the tree structure and priors.
    """

    shape: ModelConfig
    parameters: np.ndarray
    classes: np.ndarray
    log_shares: np.ndarray

    @cached_property
    def trees(self) -> IdTrees:
        """The per-class Huffman trees, built once in each process that loads the model."""
        return IdTrees.of(self.classes, self.log_shares)

    def log10_probabilities(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each document's log10 probability, including its end-of-document token."""
        network = AttentionNetwork(self.shape, self.parameters)
        windows = ContextWindows(ids, offsets, len(self.classes) - 1, self.shape)
        window_log_probs = np.empty(len(windows))
        for start in range(0, len(windows), SCORING_BATCH_SIZE):
            batch = slice(start, start + SCORING_BATCH_SIZE)
            inputs, targets, target_mask = windows[batch]
            paths = self.trees.turns(targets)
            token_log_probs = network.log_probabilities(
                inputs, self.classes[targets], paths
            )
            window_log_probs[batch] = np.einsum(
                "nt,nt->n", token_log_probs, target_mask
            )
        return np.bincount(windows.owners, window_log_probs) / math.log(10)


def score_corpus(corpus: EncodedCorpus, model: LanguageModel) -> DataFrame:
    """Return ``doc_id, text_hash, n_subwords, score``, scoring each text by its log10 probability.

    The end-of-document token counts as a subword, so an empty text is scored on that token alone.
    The size of the broadcast model depends only on its config and the tokenizer. Extra columns in
    the corpus are passed through.
    """
    model_broadcast = corpus.rows.sparkSession.sparkContext.broadcast(model)
    n_ids = corpus.n_ids

    @arrow_udf("double")
    def score(packed: pa.Array) -> pa.Array:
        scores = [
            model_broadcast.value.log10_probabilities(*chunk)
            for chunk in _unpack_token_ids(packed, n_ids)
        ]
        return pa.array(np.concatenate(scores))

    n_subwords = expr(f"length(ids) DIV {np.dtype(id_type(n_ids)).itemsize} + 1")
    return corpus.rows.withColumns(
        {"n_subwords": n_subwords, "score": score("ids")}
    ).drop("ids")


def _apply_sparse_gradients(
    table: np.ndarray,
    indices: np.ndarray,
    grads: np.ndarray,
    learning_rates: np.ndarray,
    lr_decay: float,
) -> None:
    """Apply a clipped SGD step to the indexed rows of ``table``, using per-row learning rates."""
    updates = np.ascontiguousarray(grads.reshape(-1, table.shape[1]).T)
    # Clip by RMS norm: duplicate texts make the network overconfident, causing very large gradients.
    clip_factor = max(1, math.sqrt(np.vdot(updates, updates) / max(len(indices), 1)))
    updates *= -lr_decay / clip_factor * learning_rates.take(indices)
    scatter_add_rows(table, indices, updates)


def _train_shard(
    config: TrainingConfig,
    classes: np.ndarray,
    trees: IdTrees,
    token_probs: np.ndarray,
    round_no: int,
    parameters: np.ndarray,
    packed: pa.Array,
) -> None:
    """Run one shuffled epoch: Adam for dense weights, clipped SGD for embeddings and tree nodes."""
    model_config = config.shape
    n_ids = len(classes) - 1
    data, offsets = utf8_buffer(packed)
    ids = data.view(id_type(n_ids))
    windows = ContextWindows(ids, offsets // ids.itemsize, n_ids, model_config)
    order = np.random.default_rng([config.seed, round_no]).permutation(len(windows))
    # The ``add.at`` fast path needs identical dtype objects, and an unpickled dtype is a copy.
    network = AttentionNetwork(model_config, parameters.view(np.float32))
    # Tokens and tree nodes that occur often in each batch get lower learning rates, as in Adagrad.
    expected_counts = token_probs * TRAIN_BATCH_SIZE * model_config.stride
    embedding_rates = (config.embedding_rate / np.sqrt(1 + expected_counts)).astype(
        np.float32
    )
    node_rates = (
        config.fork_rate / np.sqrt(1 + trees.fork_shares(expected_counts))
    ).astype(np.float32)
    exp_avg = exp_avg_sq = np.zeros(len(network.dense))
    for step, start in enumerate(range(0, len(order), TRAIN_BATCH_SIZE), 1):
        inputs, targets, target_mask = windows[order[start : start + TRAIN_BATCH_SIZE]]
        paths = trees.turns(targets)
        d_dense, d_context, d_nodes = network.gradients(
            inputs, classes[targets], target_mask, paths
        )
        lr_decay = 1 - (round_no + start / len(order)) / config.rounds
        exp_avg = 0.9 * exp_avg + 0.1 * d_dense
        exp_avg_sq = 0.99 * exp_avg_sq + 0.01 * d_dense**2
        direction = (
            exp_avg / (1 - 0.9**step) / (np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 1e-3)
        )
        network.dense -= lr_decay * config.dense_rate * direction
        _apply_sparse_gradients(
            network.embeddings, inputs.ravel(), d_context, embedding_rates, lr_decay
        )
        _apply_sparse_gradients(
            network.forks, paths.forks, d_nodes, node_rates, lr_decay
        )


def train_language_model(
    corpus: EncodedCorpus, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train on all rows, including duplicates. An empty corpus yields a uniform distribution."""
    model_config = config.shape
    counts = corpus.id_counts()
    token_probs = (counts + SMOOTHING) / (counts + SMOOTHING).sum()
    classes = _assign_frequency_classes(token_probs, model_config.n_classes)
    class_probs = np.bincount(classes, token_probs)
    class_logits = np.log(class_probs * model_config.n_classes)
    parameters = AttentionNetwork.initial(
        model_config, len(counts), class_logits, config.seed
    )
    initial_model = LanguageModel(
        model_config, parameters, classes, np.log(token_probs / class_probs[classes])
    )
    vocab_broadcast = corpus.rows.sparkSession.sparkContext.broadcast(
        (classes, initial_model.trees, token_probs)
    )
    chunk_bytes = 2 * config.shard_ids * np.dtype(id_type(corpus.n_ids)).itemsize

    def train_in_chunks(
        round_no: int, state: np.ndarray, batches: Iterator[pa.RecordBatch]
    ) -> None:
        for packed in coalesce_arrays((batch["ids"] for batch in batches), chunk_bytes):
            _train_shard(config, *vocab_broadcast.value, round_no, state, packed)

    n_shards = math.ceil(counts.sum() / config.rounds / config.shard_ids)
    assigned_round = pmod(
        xxhash64(*DOCUMENT_KEY_COLUMNS, lit(config.seed)), config.rounds
    )
    for round_no in range(config.rounds):
        parameters = run_averaging_round(
            corpus.rows.select(*DOCUMENT_KEY_COLUMNS, "ids").where(
                assigned_round == round_no
            ),
            max(n_shards, config.min_shards),
            xxhash64(*DOCUMENT_KEY_COLUMNS, lit(config.seed), lit(round_no)),
            parameters,
            partial(train_in_chunks, round_no),
        )
    vocab_broadcast.destroy()
    return replace(initial_model, parameters=parameters)
