"""Detect benchmark items in a corpus, even when their parts are reordered or interrupted.

Texts are compared as lowercase words without punctuation. A *seed* is the hash of an n-gram of
``min_tile`` words; every tile (a matching span) consists of seeds present in both texts.

1. A single scan reduces each document to its *excerpt*: the words covered by seeds that pass a
   Bloom filter of the benchmark's seeds. Only this fixed-size filter is broadcast.
2. Excerpts are deduplicated, so copies are processed once, and joined to items on their seeds.
3. Candidate pairs that share enough seeds to reach the threshold are scored by greedy string tiling.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    col,
    count,
    count_distinct,
    explode,
    expr,
    posexplode,
    shiftrightunsigned,
    size,
    struct,
    xxhash64,
)

from sectorflow.errors import RefusedInput
from sectorflow.llm.batches import to_list_array, apply_text_udf, lengths_to_offsets
from sectorflow.llm.corpus import DOCUMENT_KEY_COLUMNS, document_key, exclude_documents
from sectorflow.llm.hot_keys import join_salted
from sectorflow.llm.tiling import RollingHash, greedy_string_tiling
from sectorflow.llm.words import EncodedWords, normalize_text
from sectorflow.operators.join_sides import with_shuffle_hint
from sectorflow.sources.scratch import materialize

# The Bloom filter has 2**21 64-bit blocks (16 MB), enough for about ten million seeds.
BLOOM_INDEX_BITS = 21
TOKENS_TYPE = "array<bigint>"
# Placeholder for words omitted from an excerpt, so that no tile spans the gap.
GAP_TOKEN = 0


@dataclass(frozen=True)
class ContaminationThreshold:
    """An item matches when tiles of at least ``min_tile`` words cover ``min_coverage`` of it."""

    min_tile: int = 4
    min_coverage: float = 0.6

    def __post_init__(self):
        if self.min_tile < 1 or not 0 < self.min_coverage <= 1:
            raise RefusedInput(
                "Tiles need a word at least, and coverage must lie in (0, 1]."
            )


def _to_uint64(tokens: pa.Array) -> np.ndarray:
    return tokens.to_numpy().view(np.uint64)


def _hash_seed_windows(
    tokens: np.ndarray, offsets: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and hashes of all n-grams that do not cross a segment boundary."""
    hashes = RollingHash(tokens).windows(ngram_size)
    segment_ends = np.repeat(offsets[1:], np.diff(offsets))[: len(hashes)]
    starts = np.flatnonzero(np.arange(len(hashes)) + ngram_size <= segment_ends)
    return starts, hashes[starts]


def _seed_hashes_column(tokens_col: str, ngram_size: int) -> Column:
    @arrow_udf(TOKENS_TYPE)
    def hash_seeds(token_lists: pa.Array) -> pa.Array:
        offsets = lengths_to_offsets(token_lists.value_lengths().to_numpy())
        starts, hashes = _hash_seed_windows(
            _to_uint64(token_lists.flatten()), offsets, ngram_size
        )
        return to_list_array(hashes.view(np.int64), np.searchsorted(starts, offsets))

    return hash_seeds(tokens_col)


def _prepare_benchmark_items(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    """Return ``item, item_id, n_items, pattern, seeds`` for each distinct word sequence."""

    def tokenize(texts: pa.Array) -> pa.Array:
        words = EncodedWords(normalize_text(texts))
        return to_list_array(words.hashes().view(np.int64), words.offsets)

    patterns = benchmark.select(
        "item_id", apply_text_udf(tokenize, TOKENS_TYPE).alias("pattern")
    ).distinct()
    items = patterns.groupBy("pattern").agg(
        F.min("item_id").alias("item_id"), count("*").alias("n_items")
    )
    return items.withColumns(
        {
            "item": xxhash64("pattern"),
            "seeds": _seed_hashes_column("pattern", ngram_size),
        }
    )


def _build_bloom_filter(items: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter: a seed's high bits select a block, its low bits two bits in it."""
    blocks = (
        items.select(explode("seeds").alias("seed"))
        .groupBy(shiftrightunsigned("seed", 64 - BLOOM_INDEX_BITS).alias("cell"))
        .agg(expr("bit_or(1L << int(seed & 63) | 1L << int(seed >> 6 & 63)) AS bits"))
        .toArrow()
    )
    bloom_filter = np.zeros(2**BLOOM_INDEX_BITS, np.int64)
    bloom_filter[blocks["cell"].to_numpy()] = blocks["bits"].to_numpy()
    return bloom_filter.view(np.uint64)


def _extract_excerpts(
    texts: pa.Array, bloom_filter: np.ndarray, ngram_size: int
) -> pa.Array:
    words = EncodedWords(normalize_text(texts))
    tokens = words.hashes()
    starts, seeds = _hash_seed_windows(tokens, words.offsets, ngram_size)
    bitmasks = np.uint64(1) << (seeds & 63) | np.uint64(1) << (seeds >> 6 & 63)
    starts = starts[
        bloom_filter[seeds >> (64 - BLOOM_INDEX_BITS)] & bitmasks == bitmasks
    ]
    covered = np.zeros(len(tokens), bool)
    for shift in range(ngram_size):
        covered[starts + shift] = True
    keep_mask = covered.copy()
    keep_mask[1:] |= covered[:-1] & (words.owners[1:] == words.owners[:-1])
    positions = np.flatnonzero(keep_mask)
    excerpts = np.where(covered[positions], tokens[positions], GAP_TOKEN).view(np.int64)
    return to_list_array(excerpts, np.searchsorted(positions, words.offsets))


def _build_seed_index(items: DataFrame, threshold: ContaminationThreshold) -> DataFrame:
    """Build an inverted index from seeds to items: ``seed, item, n_places, n_needed``.

    Boilerplate shared by many items would pair each of them with every document containing it.
    To avoid this, each item's most frequent seeds are pruned as long as they cover too few words
    to reach the threshold alone. ``n_needed`` is the word count its remaining seeds must cover.
    """
    ngram_size = threshold.min_tile
    min_coverage = threshold.min_coverage

    def prune_seeds(occurrences: pa.StructArray) -> dict:
        seeds = occurrences.field("seed").to_numpy()
        item_counts = occurrences.field("sharers").to_numpy()
        min_words = max(math.floor(min_coverage * (len(seeds) + ngram_size - 1)), 1)
        # For each word, the highest item count among the seeds that cover it.
        max_counts = sliding_window_view(
            np.pad(item_counts, ngram_size - 1), ngram_size
        ).max(axis=1)
        cutoff = np.sort(max_counts)[-min_words]
        return {
            "seeds": seeds[item_counts <= cutoff],
            "n_needed": min_words - int((max_counts > cutoff).sum()),
        }

    @arrow_udf(f"seeds {TOKENS_TYPE}, n_needed bigint")
    def prune_seeds_udf(occurrence_lists: pa.Array) -> pa.Array:
        return pa.array(
            [prune_seeds(occurrences.values) for occurrences in occurrence_lists]
        )

    seed_positions = items.select("item", posexplode("seeds").alias("place", "seed"))
    seed_frequencies = seed_positions.groupBy("seed").agg(
        count_distinct("item").alias("sharers")
    )
    by_item = (
        join_salted(seed_positions, seed_frequencies, "seed")
        .groupBy("item")
        .agg(expr("sort_array(collect_list(struct(place, seed, sharers))) AS places"))
        .select("item", prune_seeds_udf("places").alias("chosen"))
    )
    index = by_item.select(
        "item", "chosen.n_needed", explode("chosen.seeds").alias("seed")
    )
    return index.groupBy(index.columns).agg(count("*").alias("n_places"))


def _compute_tile_coverage(
    excerpts: DataFrame, items: DataFrame, threshold: ContaminationThreshold
) -> DataFrame:
    """Return ``excerpt, item_id, n_items, coverage, n_tiles`` for pairs that meet the threshold."""
    ngram_size = threshold.min_tile

    @arrow_udf("array<int>")
    def compute_tile_lengths(patterns: pa.Array, texts: pa.Array) -> pa.Array:
        pairs = (
            (_to_uint64(a.values), _to_uint64(b.values))
            for a, b in zip(patterns, texts)
        )
        lengths = [
            [tile.length for tile in greedy_string_tiling(*pair, ngram_size)]
            for pair in pairs
        ]
        return pa.array(lengths, pa.list_(pa.int32()))

    unique_excerpts = (
        excerpts.where("size(tokens) > 0").select("excerpt", "tokens").distinct()
    )
    unique_excerpts = materialize(
        unique_excerpts.withColumn("seeds", _seed_hashes_column("tokens", ngram_size))
    )
    seeds = unique_excerpts.select(
        "excerpt", explode(array_distinct("seeds")).alias("seed")
    )
    candidates = materialize(
        join_salted(seeds, materialize(_build_seed_index(items, threshold)), "seed")
        .groupBy("excerpt", "item", "n_needed")
        .agg(F.sum("n_places").alias("n_places"))
        .where(col("n_places") * ngram_size >= col("n_needed"))
        .select("excerpt", "item")
    )
    pairs = join_salted(candidates, items.drop("seeds"), "item").join(
        with_shuffle_hint(unique_excerpts.drop("seeds")), "excerpt"
    )
    tiled = materialize(
        pairs.select(
            *("excerpt", "item_id", "n_items"),
            size("pattern").alias("n_words"),
            compute_tile_lengths("pattern", "tokens").alias("tiles"),
        )
    )
    coverage_expr = (
        "aggregate(tiles, 0, (total, length) -> total + length) / n_words AS coverage"
    )
    scored = tiled.selectExpr(
        "excerpt", "item_id", "n_items", coverage_expr, "size(tiles) AS n_tiles"
    )
    return scored.where(col("coverage") >= threshold.min_coverage)


def _find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, threshold: ContaminationThreshold
) -> tuple[DataFrame, DataFrame]:
    """Return the mapping from document key to ``excerpt``, and the items each excerpt matches."""
    ngram_size = threshold.min_tile
    items = materialize(_prepare_benchmark_items(benchmark, ngram_size))
    bloom_broadcast = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(items)
    )
    tokens = apply_text_udf(
        lambda texts: _extract_excerpts(texts, bloom_broadcast.value, ngram_size),
        TOKENS_TYPE,
    )
    excerpts = materialize(docs.select(*document_key(), tokens.alias("tokens")))
    bloom_broadcast.destroy()
    excerpts = excerpts.withColumn("excerpt", xxhash64("tokens"))
    return excerpts.select(*DOCUMENT_KEY_COLUMNS, "excerpt"), _compute_tile_coverage(
        excerpts, items, threshold
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: ContaminationThreshold = ContaminationThreshold(),
) -> DataFrame:
    """Return ``doc_id, contaminated, n_items, item_id, coverage, n_tiles`` for each row of ``docs``.

    ``benchmark`` has ``item_id`` and ``text`` columns. Its duplicate rows count once, and items
    that are null or shorter than ``min_tile`` words never match. ``n_items`` is the number of
    items found in the document. The last three columns describe the match with the highest
    coverage, with ties broken by lowest id; for a clean document they are null, 0 and 0.
    """
    doc_keys, matches = _find_benchmark_matches(docs, benchmark, threshold)
    best_match = F.min(
        struct((-col("coverage")).alias("rank"), "item_id", "coverage", "n_tiles")
    )
    match_summary = matches.groupBy("excerpt").agg(
        F.sum("n_items").alias("n_items"), best_match.alias("best")
    )
    return join_salted(doc_keys, match_summary, "excerpt", "left").selectExpr(
        "doc_id",
        "best IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "best.item_id",
        "coalesce(best.coverage, 0) AS coverage",
        "coalesce(best.n_tiles, 0) AS n_tiles",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: ContaminationThreshold = ContaminationThreshold(),
) -> DataFrame:
    """Return the rows of ``docs`` that contain no benchmark item, preserving all columns."""
    doc_keys, matches = _find_benchmark_matches(docs, benchmark, threshold)
    return exclude_documents(
        docs, join_salted(doc_keys, matches.select("excerpt").distinct(), "excerpt")
    )
