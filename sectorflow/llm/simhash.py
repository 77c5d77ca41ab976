"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking.

Based on Manku, Jain and Das Sarma, "Detecting Near-Duplicates for Web Crawling" (2007). If the bits
are split into ``d + k`` blocks, two fingerprints within Hamming distance ``d`` match on at least
``k`` blocks. Each choice of ``k`` blocks is a *mask*; fingerprints that match under a mask form a
*bucket*, and only those are compared. Identical fingerprints are deduplicated before comparison.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    isnull,
    lit,
    struct,
)

from sectorflow.errors import RefusedInput
from sectorflow.llm.batches import apply_text_udf, segment_indices, utf8_buffer
from sectorflow.llm.corpus import DOCUMENT_KEY_COLUMNS, document_key, with_document_key
from sectorflow.llm.hot_keys import join_salted
from sectorflow.llm.words import split_words
from sectorflow.operators.components import connected_components
from sectorflow.operators.join_sides import broadcast_if_small, with_shuffle_hint
from sectorflow.sources.scratch import materialize

SEED = 42
FULL_MASK = 2**64 - 1
# Three of six blocks give keys of about 32 bits, so unrelated fingerprints rarely collide in a
# bucket until there are billions of them.
KEY_BLOCKS = 3
MAX_SELF_JOIN_BUCKET_SIZE = 8
MAX_COLLECTED_BUCKET_SIZE = 2048
BUCKET_KEY = ["mask", "key"]


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = split_words(pc.ascii_lower(texts))
    word_bytes, word_offsets = utf8_buffer(words.values)
    joined_bytes = np.insert(word_bytes, word_offsets[1:], ord(" ")).tobytes()
    word_starts = word_offsets + np.arange(len(word_offsets))

    text_offsets = words.offsets.to_numpy()
    widths = np.minimum(np.diff(text_offsets), shingle_words)
    n_shingles = np.where(widths > 0, np.diff(text_offsets) - widths + 1, 0)
    text_indices = np.repeat(np.arange(len(texts)), n_shingles)
    shingle_starts = segment_indices(text_offsets[:-1], n_shingles)
    spans = zip(
        word_starts[shingle_starts].data,
        (word_starts[shingle_starts + widths[text_indices]] - 1).data,
    )
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined_bytes[a:b], SEED) for a, b in spans), "<u8", len(shingle_starts)
    )

    # Build a per-text histogram of each hash byte, then convert the histograms to bit counts.
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    )
    bit_counts = [
        np.bincount(text_indices * 256 + byte, minlength=256 * len(texts))
        .reshape(-1, 256)
        .astype(float)
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return pa.array(
        np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()
    )


def simhash_fingerprint(shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash: the bits set in over half of a text's XXH64 word shingle hashes.

    ASCII letters are lowercased and a shingle's words are joined by a single space. A text with
    fewer than ``shingle_words`` words is one shingle, and a text with no words has fingerprint 0.
    """
    return apply_text_udf(
        lambda texts: _compute_fingerprints(texts, shingle_words), "bigint"
    )


def build_block_masks(base_mask: int, max_distance: int, key_blocks: int) -> list[int]:
    """Build masks that extend ``base_mask`` with blocks of the remaining bits.

    Any pair within ``max_distance`` that matches under ``base_mask`` matches under one of them.
    """
    free_bits = [1 << bit for bit in range(64) if not base_mask >> bit & 1]
    n_blocks = max_distance + key_blocks
    blocks = [sum(free_bits[i::n_blocks]) for i in range(n_blocks)]
    masks = {
        (base_mask | sum(selected)) & FULL_MASK
        for selected in combinations(blocks, key_blocks)
    }
    return np.array(sorted(masks), np.uint64).view(np.int64).tolist()


def _spanning_forest_edges(
    members: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return member-to-root edges with the same connected components as all near-duplicate pairs.

    There are always fewer edges than members.
    """
    adjacency = (
        np.bitwise_count((members[:, None] ^ members).view(np.uint64)) <= max_distance
    )
    roots = np.arange(len(members))
    unvisited = adjacency.sum(axis=1) > 1
    for root in np.flatnonzero(unvisited):
        frontier = [root] if unvisited[root] else []
        while len(frontier):
            unvisited[frontier], roots[frontier] = False, root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    non_roots = np.flatnonzero(roots != np.arange(len(members)))
    return members[non_roots], members[roots[non_roots]]


def _edges_by_self_join(entries_df: DataFrame, max_distance: int) -> DataFrame:
    left_df, right_df = (
        entries_df.select(*BUCKET_KEY, col("fingerprint").alias(col_name))
        for col_name in "ab"
    )
    pairs_df = left_df.join(with_shuffle_hint(right_df), BUCKET_KEY)
    return pairs_df.where(f"a < b AND bit_count(a ^ b) <= {max_distance:d}").select(
        "a", "b"
    )


def _edges_by_spanning_forest(entries_df: DataFrame, max_distance: int) -> DataFrame:
    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            buckets = (members.values.to_numpy() for members in batch["members"])
            edge_columns = zip(
                *(_spanning_forest_edges(members, max_distance) for members in buckets)
            )
            yield pa.record_batch(
                [np.concatenate(chunks) for chunks in edge_columns], names=["a", "b"]
            )

    buckets_df = entries_df.groupBy(BUCKET_KEY).agg(
        expr("sort_array(collect_list(fingerprint)) members")
    )
    return buckets_df.select("members").mapInArrow(build_edges, "a bigint, b bigint")


def find_similarity_edges(
    fingerprints: DataFrame,
    max_distance: int,
    max_bucket_size: int = MAX_COLLECTED_BUCKET_SIZE,
) -> DataFrame:
    """Return edges ``a, b`` between distinct fingerprints that preserve near-duplicate components.

    Small buckets are self-joined and each pair's Hamming distance is verified. Larger buckets
    would produce quadratically many pairs, so each is verified in one task that emits a spanning
    forest. Buckets larger than ``max_bucket_size`` are repeatedly split on their remaining bits
    using the pigeonhole principle, so no pair is missed.
    """
    if not 0 <= max_distance < max_bucket_size.bit_length():
        raise RefusedInput(
            f"Buckets of {max_bucket_size} cannot serve a distance of {max_distance}."
        )

    @arrow_udf("array<bigint>")
    def refine_masks(masks: pa.Array) -> pa.Array:
        encoded = masks.dictionary_encode()
        refined_masks = [
            build_block_masks(mask, max_distance, 1)
            for mask in encoded.dictionary.to_pylist()
        ]
        return pa.array(refined_masks, pa.list_(pa.int64())).take(encoded.indices)

    masks = lit(build_block_masks(0, max_distance, KEY_BLOCKS)).cast("array<bigint>")
    entries_df = fingerprints.select("fingerprint", explode(masks).alias("mask"))
    bucket_size = col("count")
    max_self_join_size = min(MAX_SELF_JOIN_BUCKET_SIZE, max_bucket_size)
    edge_dfs = []
    while True:
        entries_df = entries_df.withColumn("key", expr("fingerprint & mask"))
        bucket_sizes_df = materialize(
            entries_df.groupBy(BUCKET_KEY).count().where(bucket_size > 1)
        )
        candidates_df = materialize(
            entries_df.join(broadcast_if_small(bucket_sizes_df), BUCKET_KEY)
        )
        edge_dfs.append(
            _edges_by_self_join(
                candidates_df.where(bucket_size <= max_self_join_size), max_distance
            )
        )
        medium_buckets_df = candidates_df.where(
            bucket_size.between(max_self_join_size + 1, max_bucket_size)
        )
        edge_dfs.append(_edges_by_spanning_forest(medium_buckets_df, max_distance))
        oversized_buckets_df = candidates_df.where(bucket_size > max_bucket_size)
        if oversized_buckets_df.isEmpty():
            return reduce(DataFrame.union, edge_dfs)
        refined_df = oversized_buckets_df.select(
            "fingerprint", explode(refine_masks("mask")).alias("mask")
        )
        entries_df = materialize(refined_df.distinct())


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Fingerprint the documents and cluster the distinct fingerprints.

    Returns each document's ``fingerprint``, and each fingerprint's minimum document key
    (``least``) and ``component``.
    """
    fingerprints_df = materialize(
        docs.select(
            *document_key(), simhash_fingerprint(shingle_words).alias("fingerprint")
        )
    )
    min_key = F.min(
        struct(isnull("doc_id").alias("has_no_id"), *DOCUMENT_KEY_COLUMNS)
    ).alias("least")
    distinct_df = materialize(fingerprints_df.groupBy("fingerprint").agg(min_key))
    components_df = connected_components(
        find_similarity_edges(distinct_df, max_distance)
    )
    clusters_df = materialize(
        distinct_df.join(
            with_shuffle_hint(components_df.toDF("fingerprint", "component")),
            "fingerprint",
            "left",
        ).withColumn("component", coalesce("component", "fingerprint"))
    )
    return fingerprints_df, clusters_df


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for every row.

    ``component_id`` is the minimum id in the connected component, where edges join fingerprints
    that differ by at most ``max_distance`` bits. Rows with a null id are clustered like any other;
    a group of only such rows has a null ``component_id``. Texts with no words count as duplicates.
    """
    fingerprints_df, clusters_df = _cluster_fingerprints(
        docs, shingle_words, max_distance
    )
    component_ids_df = clusters_df.groupBy("component").agg(
        F.min("least.doc_id").alias("component_id")
    )
    lookup_df = join_salted(
        clusters_df.drop("least"), component_ids_df, "component"
    ).drop("component")
    members_df = join_salted(
        fingerprints_df.drop("text_hash"), lookup_df, "fingerprint"
    )
    return members_df.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep one full row per near-duplicate group: the one with the lowest id, nulls last.

    Ties are broken by the lowest text hash, then arbitrarily among rows with equal id and text.
    """
    _, clusters_df = _cluster_fingerprints(docs, shingle_words, max_distance)
    canonical_keys_df = (
        clusters_df.groupBy("component")
        .agg(F.min("least").alias("least"))
        .select("least.*")
    )
    # Use a single key column for both deduplication and the join, so texts are shuffled only once.
    join_key = concat_ws("/", *DOCUMENT_KEY_COLUMNS).alias("key")
    deduplicated_df = (
        with_document_key(docs).select(join_key, "document").dropDuplicates(["key"])
    )
    return deduplicated_df.join(
        with_shuffle_hint(canonical_keys_df.select(join_key)), "key", "left_semi"
    ).select("document.*")
