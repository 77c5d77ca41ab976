"""Arrow and NumPy helpers for processing texts with memory independent of partition size."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from sectorflow.llm.corpus import sanitize_text

SLICE_BYTES = 4 * 2**20


def split_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split items into contiguous slices, each exceeding ``limit`` by at most its last item."""
    chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(sizes)]
    return [slice(start, end) for start, end in zip(boundaries, boundaries[1:])]


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches to about ``limit`` bytes of ``text`` each, keeping every text intact."""
    for batch in filter(len, batches):
        for chunk in split_by_size(pc.binary_length(batch["text"]).to_numpy(), limit):
            yield batch[chunk]


def coalesce_arrays(arrays: Iterable[pa.Array], limit: int) -> Iterator[pa.Array]:
    """Concatenate arrays into chunks, each exceeding ``limit`` bytes by at most its last array."""
    pending, n_bytes = [], 0
    for array in arrays:
        pending.append(array)
        n_bytes += array.nbytes
        if n_bytes > limit:
            yield pa.concat_arrays(pending)
            pending, n_bytes = [], 0
    if pending:
        yield pa.concat_arrays(pending)


def release_freed_memory() -> None:
    """Release unused Arrow and NumPy memory to the OS; neither allocator can reuse the other's."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def apply_text_udf(func: Callable[[pa.Array], pa.Array], return_type: str) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF, in size-bounded chunks of rows."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        release_freed_memory()
        chunks = split_by_size(pc.binary_length(texts).to_numpy(), SLICE_BYTES)
        return pa.concat_arrays([func(texts[chunk]) for chunk in chunks])

    return arrow_udf(apply_in_chunks, return_type)(sanitize_text())


def repartition_across_cores(docs: DataFrame) -> DataFrame:
    """Repartition a single-file table for parallelism, as it may have only one row group."""
    if len(docs.inputFiles()) != 1:
        return docs
    return docs.repartition(docs.sparkSession.sparkContext.defaultParallelism, "doc_id")


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_indices(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices ``start, start + 1, ...`` of all segments."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each segment; an empty segment sums to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and segment offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the byte offsets of the texts."""
    texts = texts.cast(pa.large_binary())
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def array_from_buffer(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build a zero-copy string or binary array over ``data`` from the given byte offsets."""
    offsets_buffer = pa.array(offsets, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        data_type, len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )
