"""Assign documents to shards by hierarchical weighted rendezvous hashing.

Based on Weil et al., "CRUSH: Controlled, Scalable, Decentralized Placement of Replicated Data"
(2006). Placement descends from region to rack to shard. At each level, every child draws an
exponential score ``-log(u) / weight`` from a hash ``u`` of the id and its own name. The lowest
score is selected, with probability proportional to weight. Scores are independent across children,
so reweighting moves documents only into or out of the subtrees whose weights changed.

A shard may also be *closed*: it keeps its weight in the tree but rejects documents, and its
region then retries, adding a new draw to its score. Opening or closing a shard therefore moves
documents only into or out of that shard, and open shards still fill in proportion to weight.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    crc32,
    inline,
    length,
    lit,
    struct,
    xxhash64,
)

from sectorflow.errors import RefusedInput
from sectorflow.llm.corpus import doc_id
from sectorflow.llm.prefix_sums import with_prefix_sums
from sectorflow.sources.scratch import materialize
from sectorflow.sources.tables import store

LEVELS = ("region", "rack", "shard")
LOCATION = pa.struct({"region": pa.string(), "rack": pa.string(), "shard": pa.int32()})
ID_BYTES = 8
# The shifts and multipliers of the SplitMix64 finaliser.
HASH_MIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))


@dataclass(frozen=True)
class Shard:
    """A leaf of the topology tree. Rack and region weights are the sums of their shard weights."""

    region: str
    rack: str
    shard: int
    weight: float = 1.0
    is_open: bool = True


def build_uniform_topology(
    n_shards: int, shards_per_rack: int = 4, racks_per_region: int = 3
) -> list[Shard]:
    """Build equally weighted open shards, numbered from 0, filling racks and regions in order.

    The last region is padded with closed shards, so for any shard count, adding a shard moves
    documents only into the new shard.
    """
    shards_per_region = shards_per_rack * racks_per_region
    return [
        Shard(
            f"region-{n // shards_per_region}",
            f"rack-{n // shards_per_rack}",
            n,
            is_open=n < n_shards,
        )
        for n in range(math.ceil(n_shards / shards_per_region) * shards_per_region)
    ]


class _TopologyNode:
    """The subtree over the shards at ``shard_indices``, identified by the names in ``path``."""

    def __init__(
        self, tree: Sequence[Shard], shard_indices: Sequence[int], path: tuple = ()
    ):
        self.path, self.places = path, shard_indices
        self.weight = math.fsum(tree[i].weight for i in shard_indices)
        indices_by_child: dict[str | int, list[int]] = {}
        if len(path) < len(LEVELS):
            for i in shard_indices:
                indices_by_child.setdefault(
                    getattr(tree[i], LEVELS[len(path)]), []
                ).append(i)
        self.children = [
            _TopologyNode(tree, indices_by_child[name], (*path, name))
            for name in sorted(indices_by_child)
        ]

    def wait(self, keys: np.ndarray, attempt: int) -> np.ndarray:
        """Return this node's exponentially distributed score for each key."""
        hashes = keys ^ xxhash.xxh64_intdigest(
            "\0".join(map(str, self.path)).encode(), attempt
        )
        for shift, multiplier in HASH_MIX_STEPS:
            hashes = (hashes ^ hashes >> shift) * multiplier
        return -np.log(((hashes >> 12) + 0.5) / 2**52) / self.weight

    def descend(self, keys: np.ndarray, attempt: int) -> np.ndarray:
        """Return the index of the shard selected for each key within this subtree."""
        shard_indices = np.full(len(keys), self.places[0])
        if self.children and len(keys):
            best_child = np.argmin(
                [child.wait(keys, attempt) for child in self.children], axis=0
            )
            for i, child in enumerate(self.children):
                shard_indices[best_child == i] = child.descend(
                    keys[best_child == i], attempt
                )
        return shard_indices


def _select_shards(tree: Sequence[Shard], keys: np.ndarray) -> np.ndarray:
    """Return, for each key, the index of the open shard with the lowest cumulative region score."""
    is_open = np.array([shard.is_open for shard in tree])
    root = _TopologyNode(tree, [i for i, shard in enumerate(tree) if shard.weight > 0])
    best_shards = np.zeros(len(keys), np.intp)
    best_scores = np.full(len(keys), np.inf)
    for region in (node for node in root.children if is_open[node.places].any()):
        pending = np.arange(len(keys))
        scores = np.zeros(len(keys))
        for attempt in count():
            scores[pending] += region.wait(keys[pending], attempt)
            pending = pending[scores[pending] < best_scores[pending]]
            if not len(pending):
                break
            candidates = region.descend(keys[pending], attempt)
            accepted = pending[is_open[candidates]]
            best_shards[accepted], best_scores[accepted] = (
                candidates[is_open[candidates]],
                scores[accepted],
            )
    return best_shards


def shard_location(tree: Sequence[Shard]) -> Column:
    """Map ``doc_id`` to ``struct(region, rack, shard)``. Zero-weight shards are never selected."""
    if len({shard.shard for shard in tree}) < len(tree):
        raise RefusedInput("Each shard needs a number of its own.")
    if not all(0 <= shard.weight < math.inf for shard in tree):
        raise RefusedInput("Weights must be finite and not negative.")
    if not any(shard.is_open and shard.weight > 0 for shard in tree):
        raise RefusedInput("The tree has no open shard of positive weight.")

    @arrow_udf("region string, rack string, shard int")
    def locate(keys: pa.Array) -> pa.Array:
        locations = pa.array(
            [(shard.region, shard.rack, shard.shard) for shard in tree], LOCATION
        )
        return locations.take(_select_shards(tree, keys.to_numpy().view(np.uint64)))

    return locate(xxhash64(col("doc_id").cast("bigint")))


def assign_shards(docs: DataFrame, tree: Sequence[Shard]) -> DataFrame:
    """Return ``doc_id, size, text_crc32, region, rack, shard, slot`` without shuffling the texts.

    ``size`` is the text's byte length plus 8 for the id. The shard depends only on the id, so rows
    with equal or null ids share a shard. ``slot`` is the zero-based row number within a shard,
    ordered by id (nulls first) and checksum; computing it does not need a shard to fit in one task.
    """
    text_bytes = coalesce(col("text").cast("string"), lit("")).cast("binary")
    metadata_df = docs.select(
        doc_id(),
        (length(text_bytes).cast("bigint") + ID_BYTES).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    assigned_df = materialize(
        metadata_df.select("*", inline(array(shard_location(tree))))
    )
    numbered_df = with_prefix_sums(
        assigned_df, ["shard", "doc_id", "text_crc32"], {"place": lit(1)}
    )
    # At most one row per shard, so the offsets are small enough to broadcast.
    shard_counts_df = materialize(assigned_df.groupBy("shard").count())
    shard_offsets_df = with_prefix_sums(shard_counts_df, ["shard"], {"first": "count"})
    return numbered_df.join(broadcast(shard_offsets_df), "shard").select(
        *assigned_df.columns, (col("place") - col("first")).alias("slot")
    )


def find_shard_moves(
    docs: DataFrame, old_tree: Sequence[Shard], new_tree: Sequence[Shard]
) -> DataFrame:
    """Return ``doc_id, before, after`` for rows whose location differs between two topologies."""
    locations_df = docs.select(doc_id()).withColumns(
        {"before": shard_location(old_tree), "after": shard_location(new_tree)}
    )
    return locations_df.where("before != after")


def write_shards(docs: DataFrame, tree: Sequence[Shard], path: str) -> DataFrame:
    """Write each row as a ``document`` struct, partitioned by ``region=/rack=/shard=``.

    Large shards are split across multiple tasks and files.
    """
    assigned_df = docs.select(
        struct("*").alias("document"), inline(array(shard_location(tree)))
    )
    return store(assigned_df.hint("rebalance", *LEVELS), path, list(LEVELS))
