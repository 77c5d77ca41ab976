"""One round of data-parallel training by parameter averaging.

Based on McDonald, Hall and Mann, "Distributed Training Strategies for the Structured Perceptron"
(2010): every shard trains independently from the same state, and the deltas are averaged.
"""

from collections.abc import Callable, Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, pmod

CHUNK_LENGTH = 2**16
CHUNK_SCHEMA = "piece_no bigint, group bigint, n_shards bigint, change binary"
FAN_IN = 256


def _make_chunk_batch(
    piece_no: int, group: int, n_shards: int, change: np.ndarray
) -> pa.RecordBatch:
    """Build a one-row batch holding one state chunk's delta, summed over a group of shards."""
    row = dict(
        piece_no=piece_no, group=group, n_shards=n_shards, change=change.tobytes()
    )
    return pa.RecordBatch.from_pylist([row])


def _sum_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = chain.from_iterable(batch.to_pylist() for batch in batches)
    for (piece_no, group), chunks in groupby(
        rows, itemgetter("piece_no", "wider_group")
    ):
        total, n_shards = np.float64(0), 0
        for chunk in chunks:
            total = total + np.frombuffer(chunk["change"], np.float32)
            n_shards += chunk["n_shards"]
        yield _make_chunk_batch(piece_no, group, n_shards, total.astype(np.float32))


def _tree_reduce(chunks: DataFrame, n_groups: int) -> DataFrame:
    """Sum to one row per chunk with a fixed-order tree reduction, so no task reads every shard."""
    sums = (
        chunks.withColumn("wider_group", expr(f"group DIV {FAN_IN}"))
        .repartition("piece_no", "wider_group")
        .sortWithinPartitions("piece_no", "group")
        .mapInArrow(_sum_chunks, CHUNK_SCHEMA)
    )
    return sums if n_groups <= FAN_IN else _tree_reduce(sums, -(-n_groups // FAN_IN))


def run_averaging_round(
    examples: DataFrame,
    n_shards: int,
    shuffle_key: Column,
    state: np.ndarray,
    train_fn: Callable[[np.ndarray, Iterator[pa.RecordBatch]], None],
) -> np.ndarray:
    """Update a copy of the float32 ``state`` on each shard with ``train_fn`` and return the average.

    ``shuffle_key`` is a hash that assigns examples to shards and sorts them within each shard, so
    task retries and input partitioning do not affect the result. Executors aggregate the deltas
    chunk by chunk. Only one state, whose size is fixed by the model, is broadcast and collected.
    """
    broadcast_state = examples.sparkSession.sparkContext.broadcast(state)
    # Chunks are interleaved to avoid skew when updates are concentrated in one part of the state.
    n_chunks = -(-len(state) // CHUNK_LENGTH)

    def compute_deltas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        local_state = broadcast_state.value.copy()
        train_fn(local_state, chain([first_batch], batches))
        local_state -= broadcast_state.value
        shard_id = TaskContext.get().partitionId()
        for piece_no in range(n_chunks):
            yield _make_chunk_batch(
                piece_no, shard_id, 1, local_state[piece_no::n_chunks]
            )

    sharded = examples.repartitionById(
        n_shards, pmod(shuffle_key, n_shards).cast("int")
    )
    chunks = sharded.sortWithinPartitions(shuffle_key).mapInArrow(
        compute_deltas, CHUNK_SCHEMA
    )
    averaged = state.copy()
    for piece_no, _, n_trained_shards, change in _tree_reduce(
        chunks, n_shards
    ).collect():
        averaged[piece_no::n_chunks] += (
            np.frombuffer(change, np.float32) / n_trained_shards
        )
    broadcast_state.destroy()
    return averaged
