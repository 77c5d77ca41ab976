"""Test weighted shard assignment and minimal data movement when the topology changes."""

import zlib
from collections import Counter
from dataclasses import replace

import pytest

from sectorflow.errors import RefusedInput
from sectorflow.llm.queries import shard_assignment
from sectorflow.llm.sharding import (
    Shard,
    assign_shards,
    build_uniform_topology,
    shard_location,
    find_shard_moves,
    write_shards,
)
from tests.llm.texts import EDGE_CASE_ROWS
from tests.support import as_tuples, assert_rows_equal

N_IDS = 40_000
TREE = build_uniform_topology(24)


@pytest.fixture(scope="module")
def ids(spark):
    return spark.range(N_IDS).toDF("doc_id")


def test_shard_sizes_are_proportional_to_weights(ids):
    topology = [
        replace(shard, weight=shard.shard % 4)
        for shard in build_uniform_topology(15, 2, 3)
    ]
    topology[2] = replace(topology[2], is_open=False)
    counts = Counter(
        dict(as_tuples(ids.groupBy(shard_location(topology)["shard"]).count()))
    )
    for shard in topology:
        expected = (
            N_IDS
            * shard.weight
            * shard.is_open
            / sum(s.weight * s.is_open for s in topology)
        )
        assert abs(counts[shard.shard] - expected) <= 4 * expected**0.5


@pytest.mark.parametrize("n_shards", [1, 4, 23, 24, 25])
def test_adding_shard_moves_proportional_share_to_new_shard_only(ids, n_shards):
    move_counts_df = (
        find_shard_moves(
            ids, build_uniform_topology(n_shards), build_uniform_topology(n_shards + 1)
        )
        .groupBy("after.shard")
        .count()
    )
    ((shard, count),) = as_tuples(move_counts_df)
    assert shard == n_shards and count == pytest.approx(N_IDS / (n_shards + 1), rel=0.1)


def test_increasing_weight_moves_documents_only_into_shard_or_its_ancestors(ids):
    topology = build_uniform_topology(36)
    moves = find_shard_moves(
        ids, topology, [replace(topology[0], weight=3.0), *topology[1:]]
    ).collect()
    assert moves
    for _, before, after in moves:
        level = next(level for level in range(3) if before[level] != after[level])
        assert tuple(after)[: level + 1] == ("region-0", "rack-0", 0)[: level + 1]


def test_assignment_is_independent_of_shard_order(ids):
    assert find_shard_moves(ids, TREE, TREE[::-1]).isEmpty()


@pytest.mark.usefixtures("many_partitions")
def test_slots_are_sequential_by_doc_id_within_each_shard(spark, sample_dir):
    rows = shard_assignment(spark, sample_dir).orderBy("doc_id").collect()
    shard_counts = Counter()
    for row in rows:
        assert row.slot == shard_counts[row.shard] and row.grown_shard in (
            row.shard,
            24,
        )
        shard_counts[row.shard] += 1
    assert set(shard_counts) == set(range(24))


def test_assigns_slot_to_every_edge_case_row(odd_docs):
    assignments = assign_shards(odd_docs, build_uniform_topology(2)).toArrow()
    contents = [(doc_id, (text or "").encode()) for doc_id, text, _ in EDGE_CASE_ROWS]
    expected = [
        (doc_id, len(content) + 8, zlib.crc32(content)) for doc_id, content in contents
    ]
    assert_rows_equal(assignments.select(["doc_id", "size", "text_crc32"]), expected)
    shard_counts = Counter(assignments["shard"].to_pylist())
    assert_rows_equal(
        assignments.select(["shard", "slot"]),
        [
            (shard, slot)
            for shard in shard_counts
            for slot in range(shard_counts[shard])
        ],
    )


def test_writes_full_documents_partitioned_by_location(odd_docs, tmp_path):
    written_df = write_shards(odd_docs, [Shard("north", "r1", 7)], str(tmp_path))
    assert (tmp_path / "region=north" / "rack=r1" / "shard=7").is_dir()
    assert_rows_equal(written_df.select("document.*"), odd_docs)


def test_empty_input_returns_empty_output(no_docs):
    assert assign_shards(no_docs, TREE).isEmpty()


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize(
    "tree", [[], TREE * 2, [Shard("a", "b", 0, -1)], [Shard("a", "b", 0, 0)]]
)
def test_rejects_invalid_topology(tree):
    with pytest.raises(RefusedInput):
        shard_location(tree)
