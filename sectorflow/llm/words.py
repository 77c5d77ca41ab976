"""Dictionary-encode the words in a batch of texts so that word operations can be vectorized."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from sectorflow.llm.batches import to_list_array, lengths_to_offsets, segment_sums


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text on ASCII whitespace, dropping empty strings."""
    parts = pc.ascii_split_whitespace(texts)
    non_empty = pc.binary_length(parts.values).to_numpy() > 0
    return to_list_array(
        parts.values.filter(non_empty),
        lengths_to_offsets(non_empty)[parts.offsets.to_numpy()],
    )


def normalize_text(texts: pa.Array) -> pa.Array:
    """Lowercase, then replace runs of anything but letters, digits, accents or whitespace with a space."""
    return pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pN\pM\s]+", " ")


class EncodedWords:
    """Dictionary-encoded words; text ``i`` has ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    def __init__(self, texts: pa.Array):
        words = split_words(texts)
        encoded = words.values.dictionary_encode()
        self.vocabulary: pa.Array = encoded.dictionary
        self.codes: np.ndarray = encoded.indices.to_numpy()
        self.offsets: np.ndarray = words.offsets.to_numpy().astype(np.int64)
        self.counts: np.ndarray = np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def total(self, values_by_code: pa.Array | np.ndarray) -> np.ndarray:
        """Sum an integer value, given per vocabulary entry, over the words of each text."""
        return segment_sums(np.asarray(values_by_code)[self.codes], self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word. Unlike codes, hashes are stable across batches."""
        vocab_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )
        return vocab_hashes[self.codes]
