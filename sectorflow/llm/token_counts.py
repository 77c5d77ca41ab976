"""Token counts that are updated incrementally on edits, without re-encoding the corpus.

A *token counts table* has the columns ``doc_id, text, tree, n_tokens``. It can be persisted like
any other table, and applying a batch of edits produces its next version.
"""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sectorflow.llm.batches import (
    SLICE_BYTES,
    to_list_array,
    lengths_to_offsets,
    segment_indices,
    segment_sums,
    rebatch_by_text_size,
)
from sectorflow.llm.corpus import doc_id, sanitize_text
from sectorflow.llm.segment_tree import PIECES_PER_LEAF, TokenCountTree, build_nodes
from sectorflow.llm.subwords import Encoder, BroadcastEncoder

TOKEN_COUNTS_SCHEMA = "doc_id bigint, text string, tree array<int>, n_tokens bigint"
EDITED_COUNTS_SCHEMA = f"{TOKEN_COUNTS_SCHEMA}, n_tokens_before bigint, n_edits bigint, n_refused bigint, reencoded_chars bigint"
MAX_BATCH_ROWS = 10_000


def _count_batch_tokens(batch: pa.RecordBatch, encoder: Encoder) -> pa.RecordBatch:
    pieces, piece_offsets = encoder.cut(batch["text"])
    char_counts = pc.utf8_length(pieces).to_numpy()
    token_counts = encoder.count_pieces(pieces)
    n_leaves = -(-np.diff(piece_offsets) // PIECES_PER_LEAF)
    leaf_indices = segment_indices(np.zeros_like(n_leaves), n_leaves)
    leaf_starts = (
        np.repeat(piece_offsets[:-1], n_leaves) + leaf_indices * PIECES_PER_LEAF
    )
    leaf_offsets = np.append(leaf_starts, len(pieces))
    leaves = np.column_stack(
        [
            segment_sums(char_counts, leaf_offsets),
            segment_sums(token_counts, leaf_offsets),
        ]
    )
    trees = [
        build_nodes(doc_leaves).ravel()
        for doc_leaves in np.split(leaves, np.cumsum(n_leaves)[:-1])
    ]
    tree_array = to_list_array(
        np.concatenate(trees), lengths_to_offsets([len(nodes) for nodes in trees])
    )
    n_tokens = pa.array(segment_sums(token_counts, piece_offsets))
    return batch.append_column("tree", tree_array).append_column("n_tokens", n_tokens)


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Build the token counts table for a corpus. Null text becomes an empty string with 0 tokens."""
    encoder = BroadcastEncoder(docs.sparkSession, tokenizer)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _count_batch_tokens(batch, encoder.get())
            for batch in rebatch_by_text_size(batches)
        )

    return docs.select(doc_id(), sanitize_text().alias("text")).mapInArrow(
        count_partition, TOKEN_COUNTS_SCHEMA
    )


def _apply_document_edits(rows: Iterator[dict], encoder: Encoder) -> Iterator[dict]:
    """Yield the documents for one id with edits applied. In ``rows``, documents precede edits."""
    result = tree = None
    for row in rows:
        if row["edit"] is None:
            if result:
                yield result
            counters = dict.fromkeys(["n_edits", "n_refused", "reencoded_chars"], 0)
            result = {**row, **counters, "n_tokens_before": row["n_tokens"]}
        elif result:
            if tree is None:
                nodes = np.array(result["tree"], np.int32).reshape(-1, 2)
                tree = TokenCountTree(result["text"], nodes)
            start = row["edit"]["start"]
            end = row["edit"]["end"]
            if start is None or end is None or not 0 <= start <= end <= len(tree.text):
                result["n_refused"] += 1
                continue
            result["reencoded_chars"] += tree.replace(start, end, row["text"], encoder)
            result["n_edits"] += 1
    if tree:
        result.update(text=tree.text, tree=tree.nodes.ravel(), n_tokens=tree.n_tokens)
    if result:
        yield result


def apply_edits(token_counts: DataFrame, edits: DataFrame, tokenizer: str) -> DataFrame:
    """Apply ``edits`` to a token counts table, adding ``n_tokens_before`` and edit cost metrics.

    An edit (``doc_id, edit_no, start, end, replacement``) replaces the code points in
    ``[start, end)`` of the text produced by the preceding edits; a null replacement deletes the
    range. Edits are ordered by ``edit_no`` (nulls first), then by their other columns, and are not
    deduplicated. An edit with a null or out-of-bounds range is skipped and counted in
    ``n_refused``. Edits with a null or unknown id are ignored. If several rows share an id, only
    the one whose text sorts last is edited.

    Edits are streamed after their document within a sorted partition, so they do not need to fit
    in memory. ``tokenizer`` must match the one used to build the table.
    """
    encoder = BroadcastEncoder(token_counts.sparkSession, tokenizer)
    schema = to_arrow_schema(StructType.fromDDL(EDITED_COUNTS_SCHEMA))

    def edit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row for batch in rebatch_by_text_size(batches) for row in batch.to_pylist()
        )
        buffer, n_chars = [], 0
        for _, doc_rows in groupby(rows, itemgetter("doc_id")):
            for result in _apply_document_edits(doc_rows, encoder.get()):
                buffer.append(result)
                n_chars += len(result["text"])
                if n_chars > SLICE_BYTES or len(buffer) == MAX_BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(buffer, schema)
                    buffer, n_chars = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    edit_fields = (
        col(name).cast("bigint").alias(name) for name in ("edit_no", "start", "end")
    )
    edit_rows = edits.where("doc_id IS NOT NULL").select(
        doc_id(),
        sanitize_text("replacement").alias("text"),
        struct(*edit_fields).alias("edit"),
    )
    documents = token_counts.select("doc_id", "text", "tree", "n_tokens")
    combined = documents.unionByName(edit_rows, allowMissingColumns=True)
    # Rows with a null id match no edits, so partition them by text hash to avoid skew.
    partitioned = combined.repartition(coalesce("doc_id", xxhash64("text")))
    return partitioned.sortWithinPartitions("doc_id", "edit", "text").mapInArrow(
        edit_partition, EDITED_COUNTS_SCHEMA
    )
