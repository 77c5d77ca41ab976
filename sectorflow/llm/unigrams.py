"""A smoothed word unigram model, used as the baseline for other scores.

A text is tokenized into its words (ASCII-lowercased) plus one end token. Given ``N`` training
tokens and a vocabulary of size ``V``, a token with count ``c`` has probability
``(c + 0.5) / (N + 0.5 * (V + 1))``.

The vocabulary grows with the corpus, so it is kept as a DataFrame. The most frequent words are the
hot keys and are broadcast, subject to count and length limits. The rest use a shuffle join.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    floor,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    when,
)

from sectorflow.llm.batches import to_list_array, apply_text_udf, rebatch_by_text_size
from sectorflow.llm.corpus import document_key, sanitize_text
from sectorflow.llm.words import EncodedWords, split_words
from sectorflow.operators.join_sides import with_shuffle_hint
from sectorflow.sources.scratch import materialize

SMOOTHING = 0.5
# Words are never empty, so the empty string is safe to use as the end token.
END_TOKEN = ""
MAX_COMBINED_BYTES = 32 * 2**20
MAX_BROADCAST_WORDS = 2**19
MAX_BROADCAST_WORD_BYTES = 32


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial ``word, n`` counts, pre-aggregated in a size-bounded buffer."""

    def merge_counts(partial_counts: list[pa.StructArray]) -> pa.RecordBatch:
        words, counts = pa.concat_arrays(partial_counts).flatten()
        encoded = words.dictionary_encode()
        totals = np.bincount(encoded.indices.to_numpy(), counts.to_numpy()).astype(
            np.int64
        )
        return pa.record_batch({"word": encoded.dictionary, "n": totals})

    buffer = []
    for batch in rebatch_by_text_size(batches):
        yield pa.record_batch({"word": [END_TOKEN], "n": [len(batch)]})
        buffer.append(split_words(pc.ascii_lower(batch["text"])).values.value_counts())
        if sum(batch_counts.nbytes for batch_counts in buffer) > MAX_COMBINED_BYTES:
            yield merge_counts(buffer)
            buffer = []
    if buffer:
        yield merge_counts(buffer)


@dataclass(frozen=True)
class UnigramModel:
    """Unigram model. ``counts`` has ``word, n`` for every training token, including the end token."""

    counts: DataFrame
    n_tokens: int
    n_kinds: int
    n_ends: int

    @classmethod
    def fit(cls, docs: DataFrame) -> "UnigramModel":
        """Fit the model by counting the tokens in every row."""
        texts = docs.select(sanitize_text().alias("text"))
        partial_counts = texts.mapInArrow(_count_words, "word string, n bigint")
        counts = materialize(partial_counts.groupBy("word").agg(F.sum("n").alias("n")))
        end_count = when(col("word") == END_TOKEN, col("n"))
        totals = counts.agg(F.sum("n"), count("*"), F.sum(end_count)).first()
        return cls(counts, *(total or 0 for total in totals))

    def _frequent(self, max_words: int) -> pa.Table:
        """Collect up to ``max_words`` of the most frequent short words, in whole log-count buckets."""
        short_words = self.counts.where(
            octet_length("word") <= MAX_BROADCAST_WORD_BYTES
        )
        bucket = floor(log2("n") * 4)
        n_words, cutoff_bucket = 0, -1
        for bucket_no, bucket_size in sorted(
            short_words.groupBy(bucket).count().collect(), reverse=True
        ):
            n_words += bucket_size
            if n_words > max_words:
                cutoff_bucket = bucket_no
                break
        return short_words.where(bucket > cutoff_bucket).toArrow().combine_chunks()

    def score(
        self, docs: DataFrame, max_broadcast_words: int = MAX_BROADCAST_WORDS
    ) -> DataFrame:
        """Return ``doc_id, text_hash, n_tokens, n_known`` and ``base_score``, a log10 probability."""
        partial_scores = docs.select(
            *document_key(), *self.frequent_part(max_broadcast_words)
        )
        return self.with_rare_part(materialize(partial_scores))

    def frequent_part(
        self, max_broadcast_words: int = MAX_BROADCAST_WORDS
    ) -> list[Column]:
        """Return columns that score the frequent words in ``text`` and list the remaining words.

        A job that already scans the texts can materialize these alongside its own columns and pass
        the result to :meth:`with_rare_part`.
        """
        sc = self.counts.sparkSession.sparkContext
        frequent_words = sc.broadcast(self._frequent(max_broadcast_words))

        def score_frequent_words(texts: pa.Array) -> pa.Array:
            words = EncodedWords(pc.ascii_lower(texts))
            codes = pc.index_in(frequent_words.value["word"], words.vocabulary)
            counts = np.zeros(len(words.vocabulary))
            counts[codes.drop_null().to_numpy()] = frequent_words.value["n"].filter(
                codes.is_valid()
            )
            gains = np.log10(1 + counts / SMOOTHING)[words.codes]
            rare_indices = np.flatnonzero((counts == 0)[words.codes])
            rare_offsets = np.searchsorted(rare_indices, words.offsets)
            columns = {
                "n_words": words.counts,
                "gain": np.bincount(words.owners, gains, len(texts)).astype(float),
                "n_rare": np.diff(rare_offsets),
                "rare": to_list_array(
                    words.vocabulary.take(words.codes[rare_indices]), rare_offsets
                ),
            }
            return pa.record_batch(columns).to_struct_array()

        # A token's gain is its log10 probability minus that of an out-of-vocabulary token.
        frequent_scores = apply_text_udf(
            score_frequent_words,
            "n_words bigint, gain double, n_rare bigint, rare array<string>",
        )
        return [
            frequent_scores.alias("found"),
            monotonically_increasing_id().alias("row"),
        ]

    def with_rare_part(self, partial_scores: DataFrame) -> DataFrame:
        """Compute ``n_tokens, n_known, base_score`` from materialized :meth:`frequent_part` output."""
        passthrough_cols = partial_scores.drop("found", "row").columns
        flattened = partial_scores.select("*", "found.*")
        rare_scores = (
            flattened.select("row", explode("rare").alias("word"))
            .join(with_shuffle_hint(self.counts), "word")
            .groupBy("row")
            .agg(
                count("*").alias("n_rare_known"),
                F.sum(log10(1 + col("n") / SMOOTHING)).alias("rare_gain"),
            )
        )
        oov_log_prob = math.log10(
            SMOOTHING / (self.n_tokens + SMOOTHING * (self.n_kinds + 1))
        )
        end_gain = math.log10(1 + self.n_ends / SMOOTHING)
        n_tokens = col("n_words") + 1
        n_known = expr("n_words - n_rare + coalesce(n_rare_known, 0)") + int(
            self.n_ends > 0
        )
        score = (
            n_tokens * oov_log_prob + expr("gain + coalesce(rare_gain, 0)") + end_gain
        )
        score_cols = (
            n_tokens.alias("n_tokens"),
            n_known.alias("n_known"),
            score.alias("base_score"),
        )
        return flattened.join(with_shuffle_hint(rare_scores), "row", "left").select(
            *passthrough_cols, *score_cols
        )
