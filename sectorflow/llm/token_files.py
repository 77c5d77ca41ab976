"""Token ids stored as flat binary files that a trainer can memory-map.

A folder contains one *shard* per ``doc_id`` range, plus a manifest:

- ``<shard>.bin``: the concatenated token ids of its documents, as little-endian unsigned integers;
- ``<shard>.idx``: each document's start offset and the final end offset, in tokens, as uint64;
- ``<shard>.docs``: the document ids, as Parquet;
- ``manifest/``: each shard's name, token id dtype, sizes and ``base`` (its global token offset).

Each task attempt writes under a unique name, and only successful attempts are recorded in the
manifest, so orphaned files from a lost executor are never read.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from sectorflow.llm.batches import rebatch_by_text_size
from sectorflow.llm.corpus import DOCUMENT_KEY_COLUMNS, document_key, sanitize_text
from sectorflow.llm.prefix_sums import with_prefix_sums
from sectorflow.llm.subwords import BroadcastEncoder, id_type
from sectorflow.session import get_partition_count
from sectorflow.sources import files
from sectorflow.sources.scratch import materialize
from sectorflow.sources.tables import save

OFFSET_DTYPE = "<u8"
DOC_IDS_SCHEMA = pa.schema([("doc_id", pa.int64())])
SHARDS_SCHEMA = (
    "shard_no bigint, shard string, id_type string, n_docs bigint, n_tokens bigint"
)
DOCUMENT_INDEX_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
ENCODE_BATCH_BYTES = 8 * 2**20


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    if "://" in uri and not uri.startswith("file:"):
        return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
    return LocalFileSystem(use_mmap=True), uri.removeprefix("file:")


class Shard:
    """Reader for one shard; ``shard[i]`` is a view of the token ids of its ``i``-th document.

    Files on a local or mounted disk are memory-mapped; files in a remote store are downloaded.
    """

    def __init__(self, folder: str, name: str, dtype: str):
        file_system, path = _resolve_filesystem(f"{folder}/{name}")

        def read_buffer(extension: str) -> pa.Buffer:
            with file_system.open_input_file(f"{path}.{extension}") as file:
                return file.read_buffer()

        self.ids = np.frombuffer(read_buffer("bin"), dtype)
        self.offsets = np.frombuffer(read_buffer("idx"), OFFSET_DTYPE)
        self.doc_ids = pq.read_table(pa.BufferReader(read_buffer("docs")))[
            "doc_id"
        ].combine_chunks()

    def __len__(self) -> int:
        return len(self.doc_ids)

    def __getitem__(self, index: int) -> np.ndarray:
        return self.ids[self.offsets[index] : self.offsets[index + 1]]


@dataclass(frozen=True)
class TokenFiles:
    """A folder written by :func:`write_token_files`."""

    spark: SparkSession
    folder: str

    def manifest(self) -> DataFrame:
        """Read the manifest: ``shard_no, shard, id_type, n_docs, n_tokens, base``."""
        return self.spark.read.schema(f"{SHARDS_SCHEMA}, base bigint").parquet(
            f"{self.folder}/manifest"
        )

    def documents(self) -> DataFrame:
        """Read ``doc_id, start, n_tokens, ids_crc32`` for each document from the shard files.

        ``start`` is the document's global token offset. The checksum is computed over the token
        ids as little-endian 32-bit integers, regardless of their width on disk.
        """
        folder = files.qualify_path(self.spark, self.folder)

        def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
                shard = Shard(folder, entry["shard"], entry["id_type"])
                offsets = shard.offsets.astype(np.int64)
                if (len(shard.ids), len(offsets) - 1) != (
                    entry["n_tokens"],
                    entry["n_docs"],
                ):
                    raise OSError(
                        f"Shard {entry['shard']} differs in size from the manifest."
                    )
                checksums = [
                    crc32(shard[index].astype("<u4")) for index in range(len(shard))
                ]
                yield pa.record_batch(
                    {
                        "doc_id": shard.doc_ids,
                        "start": entry["base"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids_crc32": checksums,
                    }
                )

        shards = self.manifest().repartition(
            get_partition_count(self.spark), "shard_no"
        )
        return shards.mapInArrow(read_shards, DOCUMENT_INDEX_SCHEMA)


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int
) -> TokenFiles:
    """Encode each text, append ``end_id``, and write the token ids in ascending ``doc_id`` order.

    A null or empty text produces only ``end_id``. Null document ids sort first. Rows with duplicate
    ids are all written, ordered by text hash. An empty table produces an empty manifest. Writing
    to an existing folder overwrites its manifest but does not delete the old shards.
    """
    spark = docs.sparkSession
    encoder = BroadcastEncoder(spark, tokenizer)
    dtype = id_type(max(encoder.n_ids, end_id + 1))
    folder = files.qualify_path(spark, folder)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rebatched = rebatch_by_text_size(batches, ENCODE_BATCH_BYTES)
        if (first_batch := next(rebatched, None)) is None:
            return
        shard_no = TaskContext.get().partitionId()
        name = f"shard-{shard_no:06d}-{uuid.uuid4().hex}"
        file_system, path = _resolve_filesystem(folder)
        file_system.create_dir(path)
        n_docs = n_tokens = 0
        with (
            file_system.open_output_stream(f"{path}/{name}.bin") as id_file,
            file_system.open_output_stream(f"{path}/{name}.idx") as offset_file,
            pq.ParquetWriter(
                f"{path}/{name}.docs", DOC_IDS_SCHEMA, file_system
            ) as doc_file,
        ):
            offset_file.write(np.zeros(1, OFFSET_DTYPE))
            for batch in chain([first_batch], rebatched):
                ids, offsets = encoder.get().encode(batch["text"])
                end_offsets = n_tokens + offsets[1:] + np.arange(1, len(offsets))
                id_file.write(
                    np.insert(ids.astype(dtype, copy=False), offsets[1:], end_id)
                )
                offset_file.write(end_offsets.astype(OFFSET_DTYPE))
                doc_file.write(pa.table([batch["doc_id"]], schema=DOC_IDS_SCHEMA))
                n_docs, n_tokens = n_docs + len(batch), int(end_offsets[-1])
        entry = dict(
            shard_no=shard_no,
            shard=name,
            id_type=dtype,
            n_docs=n_docs,
            n_tokens=n_tokens,
        )
        yield pa.RecordBatch.from_pylist([entry])

    sorted_docs = (
        docs.select(*document_key(), "text")
        .repartitionByRange(*DOCUMENT_KEY_COLUMNS)
        .sortWithinPartitions(*DOCUMENT_KEY_COLUMNS)
    )
    shards = sorted_docs.select("doc_id", sanitize_text().alias("text")).mapInArrow(
        write_shard, SHARDS_SCHEMA
    )
    manifest = with_prefix_sums(materialize(shards), ["shard_no"], {"base": "n_tokens"})
    save(manifest, f"{folder}/manifest", "parquet")
    return TokenFiles(spark, folder)
