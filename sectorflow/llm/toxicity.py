"""Toxicity classifier: FTRL-Proximal logistic regression on hashed word n-grams and skip-grams.

Based on McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013). Each feature has
its own learning rate, and L1 regularization keeps its weight at exactly 0 until ``|z|`` exceeds
``l1``. The resulting model is sparse and stores only the nonzero weights.

The value of a feature present in a text is its log-count ratio between the two classes, as in
Wang and Manning, "Baselines and Bigrams" (2012). This keeps the thousands of neutral words in a
long text from outweighing the few informative ones.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, xxhash64

from sectorflow.llm.averaging import run_averaging_round
from sectorflow.llm.batches import apply_text_udf, rebatch_by_text_size
from sectorflow.llm.corpus import doc_id, sanitize_text
from sectorflow.llm.words import EncodedWords, normalize_text
from sectorflow.sources.scratch import materialize

# Words and word pairs use separate hash ranges so the many rare pairs cannot collide with words.
WORD_BITS = 21
PAIR_BITS = 19
BIAS_INDEX = 2**WORD_BITS + 2**PAIR_BITS
N_FEATURES = BIAS_INDEX + 1
# Pairs at distance 1 are bigrams; those further apart are skip-grams.
PAIR_DISTANCES = (1, 2, 3)
HASH_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class FtrlConfig:
    """Training hyperparameters. At most ``max_examples`` labelled documents are sampled by id hash.

    Examples are partitioned into shards of about ``shard_examples``. Each shard runs ``epochs``
    passes in each of the ``rounds``. ``prior_count`` is the pseudocount that smooths count ratios.
    """

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 2.0
    l2: float = 0.1
    prior_count: float = 30.0
    rounds: int = 2
    epochs: int = 2
    max_examples: int = 20_000
    shard_examples: int = 5_000


def _extract_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each feature type, yield the text indices and feature indices of all occurrences."""
    words = EncodedWords(normalize_text(texts))
    hashes = words.hashes()
    text_indices = words.owners
    yield np.arange(len(texts)), np.full(len(texts), BIAS_INDEX)
    yield text_indices, (hashes >> (64 - WORD_BITS)).view(np.int64)
    for distance in PAIR_DISTANCES:
        same_text = text_indices[distance:] == text_indices[:-distance]
        pair_hashes = (
            (hashes[:-distance] + distance) * HASH_MULTIPLIER + hashes[distance:]
        )[same_text] * HASH_MULTIPLIER
        yield text_indices[distance:][same_text], 2**WORD_BITS + (
            pair_hashes >> (64 - PAIR_BITS)
        ).view(np.int64)


def _distinct_features(
    texts: pa.Array, feature_mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, distinct (text, feature) index pairs, filtered by ``feature_mask`` if given."""
    keys = []
    for text_indices, features in _extract_features(texts):
        selected = (
            slice(None)
            if feature_mask is None
            else np.flatnonzero(feature_mask[features])
        )
        keys.append(text_indices[selected] << 32 | features[selected])
    keys = np.sort(np.concatenate(keys))
    keys = keys[np.diff(keys, prepend=-1) > 0]
    return keys >> 32, keys.astype(np.int32)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margins, -500, 500, dtype=float)))


def _compute_weights(ftrl: FtrlConfig, z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
    return (np.clip(z, -ftrl.l1, ftrl.l1) - z) / (
        (ftrl.beta + sqrt_n) / ftrl.alpha + ftrl.l2
    )


def _update_feature_counts(
    state: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> None:
    """Accumulate each feature's per-class document frequency into ``state``."""
    for batch in rebatch_by_text_size(batches):
        text_indices, features = _distinct_features(batch["text"])
        flat_indices = (
            batch["label"].to_numpy().astype(np.intp)[text_indices] * N_FEATURES
            + features
        )
        np.add.at(state, flat_indices, np.float32(1))


def _compute_count_ratios(counts: np.ndarray, prior_count: float) -> np.ndarray:
    clean, toxic = counts.reshape(2, N_FEATURES)
    toxic_share = float((toxic.sum(dtype=float) + 1) / (counts.sum(dtype=float) + 2))
    ratios = np.log(
        (toxic / toxic_share + prior_count) / (clean / (1 - toxic_share) + prior_count)
    )
    ratios[BIAS_INDEX] = 1
    return ratios


def _train_shard(
    ftrl: FtrlConfig,
    ratios: Broadcast,
    state: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> None:
    """Update the FTRL accumulators ``z`` and ``n`` (squared gradients), one example at a time."""
    z, n = state.reshape(2, N_FEATURES)
    examples = []
    for batch in rebatch_by_text_size(batches):
        text_indices, features = _distinct_features(batch["text"])
        features_by_text = np.split(features, np.flatnonzero(np.diff(text_indices)) + 1)
        examples.extend(zip(features_by_text, batch["label"].to_pylist()))
    for features, label in examples * ftrl.epochs:
        features = features.astype(np.intp)
        values = ratios.value[features]
        active_z = z[features]
        active_n = n[features]
        sqrt_n = np.sqrt(active_n)
        weights = _compute_weights(ftrl, active_z, sqrt_n)
        gradients = float(_sigmoid(weights @ values) - label) * values
        active_n += gradients**2
        z[features] = (
            active_z + gradients - (np.sqrt(active_n) - sqrt_n) / ftrl.alpha * weights
        )
        n[features] = active_n


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse model: sorted indices of nonzero features and each one's contribution to the margin."""

    features: np.ndarray
    weights: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return each text's toxicity probability. A text with no words is scored by bias alone."""
        feature_mask = np.zeros(N_FEATURES, bool)
        feature_mask[self.features] = True
        text_indices, features = _distinct_features(texts, feature_mask)
        contributions = self.weights[np.searchsorted(self.features, features)]
        return _sigmoid(np.bincount(text_indices, contributions, len(texts)))

    def score(self, spark: SparkSession) -> Column:
        """Return the toxicity probability of ``text``. Broadcasts at most ``N_FEATURES`` weights."""
        broadcast_model = spark.sparkContext.broadcast((self.features, self.weights))
        return apply_text_udf(
            lambda texts: pa.array(
                ToxicityModel(*broadcast_model.value).probabilities(texts)
            ),
            "double",
        )


def train_toxicity(
    docs: DataFrame, labels: DataFrame, ftrl: FtrlConfig = FtrlConfig()
) -> ToxicityModel:
    """Train on the text of the documents labelled 0 or 1 in ``labels`` (``doc_id, toxic``).

    Other label values and null ids are ignored. An id with conflicting labels is treated as toxic,
    and an id with several texts uses the one that sorts last. Identical texts are deduplicated so
    that their neutral words do not appear predictive; the resulting example is toxic if at least
    half of the duplicates are. With no training examples, every text scores 0.5.
    """
    typed_labels = labels.select(doc_id(), col("toxic").cast("double").alias("label"))
    valid_labels = typed_labels.where("doc_id IS NOT NULL AND label IN (0, 1)")
    labels_by_id = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    sample = labels_by_id.orderBy(xxhash64("doc_id")).limit(ftrl.max_examples)
    labelled_docs = docs.select(doc_id(), "text").join(broadcast(sample), "doc_id")
    texts = labelled_docs.groupBy("doc_id", "label").agg(
        F.max(sanitize_text()).alias("text")
    )
    majority_label = F.round(avg("label")).alias("label")
    examples = materialize(
        texts.groupBy("text").agg(F.min("doc_id").alias("doc_id"), majority_label)
    )
    n_shards = max(math.ceil(examples.count() / ftrl.shard_examples), 1)
    state = np.zeros(2 * N_FEATURES, np.float32)
    counts = n_shards * run_averaging_round(
        examples, n_shards, xxhash64("doc_id"), state, _update_feature_counts
    )
    ratios = _compute_count_ratios(counts, ftrl.prior_count)
    broadcast_ratios = docs.sparkSession.sparkContext.broadcast(ratios)
    for round_no in range(ftrl.rounds):
        shuffle_key = xxhash64("doc_id", lit(round_no))
        state = run_averaging_round(
            examples,
            n_shards,
            shuffle_key,
            state,
            partial(_train_shard, ftrl, broadcast_ratios),
        )
    broadcast_ratios.destroy()
    z, n = state.reshape(2, N_FEATURES)
    features = np.flatnonzero(np.abs(z) > ftrl.l1)
    weights = (
        _compute_weights(ftrl, z[features], np.sqrt(n[features])) * ratios[features]
    )
    return ToxicityModel(features.astype(np.int32), weights)
