"""Shared definitions of a document's text, key and fold, used by all operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from sectorflow.operators.join_sides import broadcast_if_small
from sectorflow.sources.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
DOCUMENT_KEY_COLUMNS = ("doc_id", "text_hash")


def doc_id() -> Column:
    """Return ``doc_id`` cast to a 64-bit integer."""
    return col("doc_id").cast("bigint").alias("doc_id")


def sanitize_text(col_name: str = "text") -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return coalesce(make_valid_utf8(col(col_name).cast("string")), lit(""))


def document_key() -> list[Column]:
    """Return ``doc_id, text_hash``, a composite key that handles null or duplicate ids."""
    return [doc_id(), xxhash64(col("text").cast("string")).alias("text_hash")]


def with_document_key(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, text_hash, document``, nesting each row in a struct to avoid name clashes."""
    return docs.select(*document_key(), struct("*").alias("document"))


def key_join_condition(left: DataFrame, right: DataFrame) -> Column:
    """Build the join condition on the document key, with null-safe equality on ``doc_id``."""
    return left.doc_id.eqNullSafe(right.doc_id) & (left.text_hash == right.text_hash)


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join on the document key. Texts shuffle only if the keys are too large to broadcast."""
    keyed_docs = with_document_key(docs)
    excluded_keys = broadcast_if_small(
        materialize(excluded.select(*DOCUMENT_KEY_COLUMNS).distinct())
    )
    return keyed_docs.join(
        excluded_keys, key_join_condition(keyed_docs, excluded_keys), "left_anti"
    ).select("document.*")


def in_fold(fold: int, n_folds: int = 5) -> Column:
    """Test whether the id string's CRC-32 modulo ``n_folds`` is ``fold``. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
