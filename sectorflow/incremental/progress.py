"""Track which data a table has ingested by content, never by batch ID alone.

A *digest* is a string made of a row count and a sum of row hashes; it is independent of row order.
"""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit, when, xxhash64

from sectorflow.errors import RefusedInput
from sectorflow.sources.versioned import VersionedTable


def digest_agg(columns: Sequence[str], condition: Column | None = None) -> Column:
    """Return an aggregate for the digest of ``columns``, optionally filtered by ``condition``."""
    row_hash = xxhash64(*columns).cast("decimal(20)")
    row_hash = row_hash if condition is None else when(condition, row_hash)
    return concat_ws("_", count(row_hash), F.sum(row_hash))


def compute_table_digest(df: DataFrame) -> str:
    """Compute the digest of all rows and columns of a DataFrame."""
    return df.agg(digest_agg(df.columns)).first()[0]


def row_count(known_digest: str) -> int:
    """Extract the row count from a digest."""
    return int(known_digest.partition("_")[0])


def is_batch_processed(table: VersionedTable, batch_id: str, digest: str) -> bool:
    """Return whether a batch is already committed. Raise if its ID was used for other content."""
    version = table.find(batch_id)
    if version and version.taken.get("batch") != digest:
        raise RefusedInput(
            f"{table.folder} already has a batch {batch_id!r}, with other rows."
        )
    return version is not None


class IncrementalRead(NamedTuple):
    """The result of an incremental read.

    ``rows`` holds the potentially new rows, or None if there are none. ``is_everything`` is True
    for a full reload, and ``mark`` is the high-water mark for the next read.
    """

    rows: DataFrame | None
    is_everything: bool
    mark: dict


def arrivals(
    df: DataFrame, sequence_col: str, high_water_mark: dict | None
) -> IncrementalRead:
    """Find the rows added since ``high_water_mark``, scanning only ``sequence_col``.

    Rows that share a sequence number must be exact duplicates. Normally the new rows are those
    above the mark. If the digest of the rows up to the mark has changed, any row may be new, so
    all rows are returned.
    """
    previous_max = high_water_mark["highest"] if high_water_mark else None
    is_old = lit(False) if previous_max is None else col(sequence_col) <= previous_max
    aggregates = (
        F.max(sequence_col),
        digest_agg([sequence_col], is_old),
        digest_agg([sequence_col]),
    )
    current_max, old_digest, full_digest = df.agg(*aggregates).first()
    next_mark = {"highest": current_max, "digest": full_digest}
    if high_water_mark is None or old_digest != high_water_mark["digest"]:
        return IncrementalRead(df, True, next_mark)
    return IncrementalRead(
        None if full_digest == old_digest else df.where(~is_old), False, next_mark
    )


def split_into_batches(
    df: DataFrame, sequence_col: str, n_batches: int
) -> list[tuple[str, DataFrame]]:
    """Split rows into contiguous ``sequence_col`` ranges, each named by its range and digest."""
    min_id, max_id = df.agg(F.min(sequence_col), F.max(sequence_col)).first()
    if min_id is None:
        return []
    bounds = {
        min_id + (max_id + 1 - min_id) * index // n_batches
        for index in range(n_batches + 1)
    }
    range_filters = {
        f"{sequence_col}-{start}-to-{end - 1}": col(sequence_col).between(
            start, end - 1
        )
        for start, end in pairwise(sorted(bounds))
    }
    digests = df.agg(
        *(digest_agg(df.columns, condition) for condition in range_filters.values())
    ).first()
    return [
        (f"{name}-{digest}", df.where(range_filters[name]))
        for name, digest in zip(range_filters, digests)
    ]
