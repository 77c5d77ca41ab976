"""Test SimHash grouping against reference fingerprints and a brute-force pairwise comparison."""

import random

import pyarrow.parquet as pq
import pytest
import xxhash

from sectorflow.llm import simhash
from sectorflow.llm.queries import near_duplicates
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    documents,
    lower_ascii,
    generate_text,
    words_of,
)
from tests.support import as_tuples, assert_rows_equal, table


def reference_fingerprint(text):
    words = words_of(lower_ascii(text))
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def signed(bits):
    return (bits + 2**63) % 2**64 - 2**63


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(
                components[a] | components[b], components[a] | components[b]
            )
    return components


def reference_near_duplicate_groups(fingerprints, max_distance=3):
    pairs = ((a, b) for a in fingerprints for b in fingerprints)
    edges = ((a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance)
    return reference_components(fingerprints, edges)


def expected_rows(rows):
    fingerprinted_rows = [
        (doc_id, reference_fingerprint(text)) for doc_id, text, *_ in rows
    ]
    groups = reference_near_duplicate_groups({bits for _, bits in fingerprinted_rows})
    rows_with_id = [
        (doc_id, bits) for doc_id, bits in fingerprinted_rows if doc_id is not None
    ]
    return [
        (
            doc_id,
            bits,
            min(
                (
                    other_id
                    for other_id, other_bits in rows_with_id
                    if other_bits in groups[bits]
                ),
                default=None,
            ),
        )
        for doc_id, bits in fingerprinted_rows
    ]


def test_sample_groups_match_reference(spark, sample_dir):
    expected = expected_rows(
        as_tuples(pq.read_table(f"{sample_dir}/documents.parquet"))
    )
    assert any(doc_id != min_id for doc_id, _, min_id in expected)
    assert_rows_equal(
        near_duplicates(spark, sample_dir),
        [(doc_id, f"{bits:016x}", min_id) for doc_id, bits, min_id in expected],
    )


def test_edge_case_groups_match_reference(odd_docs):
    expected = [
        (doc_id, signed(bits), min_id)
        for doc_id, bits, min_id in expected_rows(EDGE_CASE_ROWS)
    ]
    assert_rows_equal(simhash.find_near_duplicate_groups(odd_docs), expected)


@pytest.mark.parametrize(
    ("max_distance", "max_gathered"), [(3, 2048), (3, 32), (1, 16)]
)
def test_oversized_buckets_preserve_connected_components(
    spark, max_distance, max_gathered
):
    rng = random.Random(7)
    centre = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    cluster = [
        centre ^ sum(1 << b for b in rng.sample(range(64), 1 + n % 5))
        for n in range(400)
    ]
    for _ in range(40):
        flipped_bits = rng.sample(range(64), rng.choice([3, 3, 4]))
        chain.append(chain[-1] ^ sum(1 << b for b in flipped_bits))
    fingerprints = set(map(signed, cluster + chain))
    fingerprints_df = table(spark, "fingerprint bigint", zip(fingerprints))
    edges = as_tuples(
        simhash.find_similarity_edges(fingerprints_df, max_distance, max_gathered)
    )
    assert reference_components(fingerprints, edges) == reference_near_duplicate_groups(
        fingerprints, max_distance
    )


def test_deduplication_keeps_one_full_row_per_group(spark, odd_docs):
    text = generate_text("original", 3000)
    duplicates = [
        (20, text.upper().replace("É", "é")),
        (10, text + " more"),
        (None, text),
    ]
    docs = odd_docs.unionByName(documents(spark, duplicates), allowMissingColumns=True)
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [EDGE_CASE_ROWS[i] for i in (0, 3, 5, 7, 8, 9, 10, 11)]
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text", "source"),
        [*expected, (*duplicates[1], None)],
    )


def test_empty_input_returns_empty_output(no_docs):
    assert simhash.find_near_duplicate_groups(no_docs).isEmpty()
