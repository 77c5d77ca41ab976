"""Text statistics used by the quality rules, computed in a single pass over each text."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from sectorflow.llm.batches import apply_text_udf, segment_sums, utf8_buffer
from sectorflow.llm.corpus import WORD_PATTERN
from sectorflow.llm.words import EncodedWords

SYMBOLS = b"#*$%&|<>"
DIGITS = b"0123456789"
REPEAT_WINDOW = 8

MEASUREMENTS = {
    "n_words": "runs of characters other than ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among SYMBOLS",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in any window of REPEAT_WINDOW words that occurs twice or more",
    "n_lines": "lines with a word",
    "n_digits": "characters from 0 to 9",
    "n_letter_words": "words with a letter",
    "n_capital_words": "words with a capital letter and no small one",
    "n_distinct_words": "different words",
    "n_top_word": "occurrences of the most frequent word",
}


def _factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode ``keys``, returning dense integer codes and the unique keys."""
    encoded = pa.array(keys).dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary.to_numpy()


def _count_bytes(texts: pa.Array, target_bytes: bytes) -> np.ndarray:
    data, offsets = utf8_buffer(texts)
    return segment_sums(
        np.isin(data, np.frombuffer(target_bytes, np.uint8), kind="table"), offsets
    )


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.match_substring_regex(lines.values, WORD_PATTERN)
    doc_indices = pc.list_parent_indices(lines).filter(has_word).to_numpy()
    codes = lines.values.filter(has_word).dictionary_encode().indices.to_numpy()
    _, unique_keys = _factorize(doc_indices << 32 | codes)
    return (
        np.bincount(doc_indices, minlength=len(texts)),
        np.bincount(unique_keys >> 32, minlength=len(texts)),
    )


def _repeated_window_mask(codes: np.ndarray, doc_indices: np.ndarray) -> np.ndarray:
    """Flag words in a window that repeats within its text. Texts must not share ``codes``.

    Uses prefix doubling: a window's code is derived from the codes of its two halves, and it can
    repeat only if both halves do. This avoids hash collisions and prunes most positions early.
    """
    starts, width = np.arange(len(codes)), 1
    while True:
        is_repeated = np.bincount(codes)[codes] > 1
        starts = starts[is_repeated]
        codes = codes[is_repeated]
        if width == REPEAT_WINDOW:
            break
        step = min(width, REPEAT_WINDOW - width)
        window_codes = np.full(len(doc_indices) + step, -1)
        window_codes[starts] = codes
        starts = starts[window_codes[starts + step] >= 0]
        starts = starts[doc_indices[starts] == doc_indices[starts + step]]
        codes, _ = _factorize(window_codes[starts] << 32 | window_codes[starts + step])
        width += step
    covered = np.zeros(len(doc_indices), bool)
    for shift in range(REPEAT_WINDOW):
        covered[starts + shift] = True
    return covered


def measure(texts: pa.Array) -> pa.StructArray:
    """Compute the :data:`MEASUREMENTS` for each text."""
    words = EncodedWords(texts)
    codes, unique_keys = _factorize(words.owners << 32 | words.codes)
    n_top_word = np.zeros(len(texts), np.int64)
    np.maximum.at(n_top_word, unique_keys >> 32, np.bincount(codes))
    n_lines, n_distinct_lines = _count_lines(texts)
    counts = {
        "n_words": words.counts,
        "word_chars": words.total(pc.utf8_length(words.vocabulary)),
        "n_symbols": words.total(_count_bytes(words.vocabulary, SYMBOLS)),
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": segment_sums(
            _repeated_window_mask(codes, words.owners), words.offsets
        ),
        "n_lines": n_lines,
        "n_digits": words.total(_count_bytes(words.vocabulary, DIGITS)),
        "n_letter_words": words.total(
            pc.match_substring_regex(words.vocabulary, r"\pL")
        ),
        "n_capital_words": words.total(pc.utf8_is_upper(words.vocabulary)),
        "n_distinct_words": np.bincount(unique_keys >> 32, minlength=len(texts)),
        "n_top_word": n_top_word,
    }
    return pa.StructArray.from_arrays(
        [counts[name] for name in MEASUREMENTS], list(MEASUREMENTS)
    )


def compute_measurements() -> Column:
    """Return a struct column of :data:`MEASUREMENTS` for ``text``; all are 0 if it has no words."""
    return apply_text_udf(measure, ", ".join(f"{name} bigint" for name in MEASUREMENTS))
