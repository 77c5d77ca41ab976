"""Subword tokenization with a public tokenizer, caching the token ids of each distinct word.

Most tokenizers first split a text into pre-tokens, and never merge across a boundary where
whitespace follows non-whitespace. The *pieces* between these boundaries can be encoded separately
and cached, which is several times faster than encoding every text and gives the same ids.
"""

import base64
import itertools
import os
import re
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import tokenizers
from pyspark.sql import SparkSession

from sectorflow.errors import RefusedInput
from sectorflow.llm.batches import (
    split_by_size,
    array_from_buffer,
    lengths_to_offsets,
    release_freed_memory,
    segment_indices,
    utf8_buffer,
)

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
# The byte-level BPE pre-tokenization pattern, which rank files do not include.
RANK_FILE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
PIECE_BOUNDARY_PATTERN = re.compile(r"(?<=\S)(?=[ \t-\r])")
MAX_REMEMBERED_BYTES = 64 * 2**20
BYTES_PER_ENCODE_CALL = 2**14


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not tokenizer_dir:
        raise RefusedInput(
            f"Name the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}."
        )
    return os.path.join(tokenizer_dir, name)


class Encoder:
    """Encodes text with a ``tokenizers`` JSON or ``tiktoken`` rank file, adding no special tokens.

    If the tokenizer fails the piece boundary check, each text is encoded as a single piece.
    """

    def __init__(self, content: bytes):
        if content.lstrip().startswith(b"{"):
            # Disable parallelism because each Spark task has one core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self._library = tokenizers.Tokenizer.from_buffer(content)
            self._library.no_truncation()
            self._library.no_padding()
            self.n_ids: int = self._library.get_vocab_size()
        else:
            lines = (line.rpartition(b" ") for line in content.splitlines())
            ranks = {base64.b64decode(token): int(rank) for token, _, rank in lines}
            self._library = tiktoken.Encoding(
                "ranks",
                pat_str=RANK_FILE_PATTERN,
                mergeable_ranks=ranks,
                special_tokens={},
            )
            self.n_ids = self._library.n_vocab
        self.is_separable = self._passes_probe()
        self._forget()

    def encode_each(self, texts: Sequence[str]) -> list[list[int]]:
        """Encode a small batch of texts directly with the tokenizer, bypassing the cache."""
        if isinstance(self._library, tiktoken.Encoding):
            return list(map(self._library.encode_ordinary, texts))
        encodings = self._library.encode_batch_fast(
            list(texts), add_special_tokens=False
        )
        return [encoding.ids for encoding in encodings]

    def pieces(self, text: str) -> list[str]:
        """Split a text into pieces whose concatenated token ids equal those of the whole text."""
        return PIECE_BOUNDARY_PATTERN.split(text) if self.is_separable else [text]

    def cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split a batch of texts, returning a flat array of pieces and each text's offset in it."""
        data, text_offsets = utf8_buffer(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.is_separable:
            is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
            is_boundary[1:-1] = is_space[1:] & (data[:-1] > 0x20)
            # Non-ASCII whitespace has one of these lead bytes, so don't split after such characters.
            is_boundary[2:] &= data[:-1] != 0xC2
            is_boundary[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return array_from_buffer(data, boundaries, pa.string()), np.searchsorted(
            boundaries, text_offsets
        )

    def count_pieces(self, pieces: pa.Array) -> np.ndarray:
        """Return the token count of each piece."""
        cache_indices = self._entries(pieces)
        return self._offsets[cache_indices + 1] - self._offsets[cache_indices]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode a batch of texts, returning a flat array of ids and each text's offset in it."""
        pieces, text_offsets = self.cut(texts)
        cache_indices = self._entries(pieces)
        starts = self._offsets[cache_indices]
        lengths = self._offsets[cache_indices + 1] - starts
        return (
            self._ids[segment_indices(starts, lengths)],
            lengths_to_offsets(lengths)[text_offsets],
        )

    def _entries(self, pieces: pa.Array) -> np.ndarray:
        """Return each piece's cache index, encoding and caching any misses."""
        if (
            self._known.nbytes + self._ids.nbytes + self._offsets.nbytes
            > MAX_REMEMBERED_BYTES
        ):
            self._forget()
        encoded = pieces.dictionary_encode()
        # Building the hash table on the batch and probing with the larger cache is cheaper.
        batch_indices = (
            pc.index_in(self._known, encoded.dictionary).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(batch_indices >= 0)
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[batch_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._known) + np.arange(len(misses))
        self._remember(encoded.dictionary.take(misses))
        return cache_indices[encoded.indices.to_numpy()]

    def _remember(self, pieces: pa.Array) -> None:
        ids, lengths = [self._ids], []
        for chunk in split_by_size(
            pc.binary_length(pieces).to_numpy(), BYTES_PER_ENCODE_CALL
        ):
            encoded = self.encode_each(pieces[chunk].to_numpy(zero_copy_only=False))
            lengths.append(np.fromiter(map(len, encoded), np.int64))
            ids.append(
                np.fromiter(itertools.chain.from_iterable(encoded), self._ids.dtype)
            )
        end_offsets = self._offsets[-1] + np.cumsum(np.concatenate(lengths))
        self._known = pa.concat_arrays([self._known, pieces])
        self._ids = np.concatenate(ids)
        self._offsets = np.concatenate([self._offsets, end_offsets])

    def _forget(self) -> None:
        self._known = pa.array([], pa.string())
        self._ids = np.empty(0, id_type(self.n_ids))
        self._offsets = np.zeros(1, np.int64)

    def _passes_probe(self) -> bool:
        fragments = ["the", "A", "7", ".", "?!", "'s", "é", "\u0301", "語", ""]
        separators = [" ", "  ", "\n", "\n\n", " \n ", "\t", "\r\n", "\v", " \u00a0"]
        probes = [
            "".join(parts)
            for parts in itertools.product(fragments, separators, fragments)
        ]
        piecewise_ids = [
            sum(self.encode_each(PIECE_BOUNDARY_PATTERN.split(text)), [])
            for text in probes
        ]
        return piecewise_ids == self.encode_each(probes)


def id_type(vocab_size: int) -> str:
    """Return the little-endian unsigned dtype (16- or 32-bit) for ids below ``vocab_size``."""
    return "<u2" if vocab_size <= 2**16 else "<u4"


class BroadcastEncoder:
    """Broadcasts a tokenizer file so that executors do not need a local copy.

    Each Python worker builds one :class:`Encoder` and reuses it, along with its piece cache,
    for as long as its tasks use the broadcast.
    """

    def __init__(self, spark: SparkSession, path: str):
        content = Path(path).read_bytes()
        self.n_ids = Encoder(content).n_ids
        self._shared = spark.sparkContext.broadcast({"content": content})

    def get(self) -> Encoder:
        """Return this process's encoder, building it on first use."""
        worker_state = self._shared.value
        if "encoder" not in worker_state:
            # A reused worker's allocators still hold memory freed by an earlier job's encoder.
            release_freed_memory()
            worker_state["encoder"] = Encoder(worker_state["content"])
        return worker_state["encoder"]
