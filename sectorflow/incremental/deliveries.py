"""A versioned trade table built incrementally from deliveries of customs lines.

Each version records the digest of every merged delivery, and per-delivery totals are stored
alongside the table. A delivery can therefore be replaced without rereading the others' lines.
"""

from collections.abc import Iterator, Mapping, Sequence
from datetime import UTC, datetime
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from sectorflow.errors import RefusedInput
from sectorflow.incremental.progress import digest_agg, compute_table_digest, row_count
from sectorflow.ingest.customs import aggregate_trade
from sectorflow.schemas import TRADE_WITH_COUNTS_SCHEMA, TRADE_KEY
from sectorflow.sources.tables import store
from sectorflow.sources.versioned import VersionedTable, merge_by_sum, sum_by_key

DELIVERED_TRADE_SCHEMA = f"{TRADE_WITH_COUNTS_SCHEMA}, n_deliveries bigint"
PERIOD_PREFIX = "received from "


def _build_period_filters(cut_offs: Sequence[datetime]) -> dict[str, Column]:
    filters = {}
    for start, end in pairwise(
        [None, *sorted({cut_off.astimezone(UTC) for cut_off in cut_offs}), None]
    ):
        condition = col("received_at") >= start if start else lit(True)
        condition &= col("received_at") < end if end else lit(True)
        filters[f"{PERIOD_PREFIX}{start or 'the start'} until {end or 'now'}"] = (
            condition
        )
    return filters


def _periods_overlap(left: str, right: str) -> bool:
    """Return whether two delivery names refer to overlapping receipt periods."""
    if not (left.startswith(PERIOD_PREFIX) and right.startswith(PERIOD_PREFIX)):
        return False
    # UTC timestamp strings sort chronologically, and before the "now" that marks an open end.
    intervals = (
        name.removeprefix(PERIOD_PREFIX).removeprefix("the start")
        for name in (left, right)
    )
    starts, ends = zip(*(interval.split(" until ") for interval in intervals))
    return max(starts) < min(ends)


def split_by_receipt_period(
    lines: DataFrame, cut_offs: Sequence[datetime]
) -> Iterator[tuple[str, DataFrame]]:
    """Yield the name and lines of each receipt period; the first and last are open-ended."""
    return (
        (name, lines.where(condition))
        for name, condition in _build_period_filters(cut_offs).items()
    )


def open_trade_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the trade table at ``path``, which includes line and delivery counts for each value."""
    return VersionedTable(spark, path, DELIVERED_TRADE_SCHEMA, "year")


def get_merged_deliveries(trade: VersionedTable) -> dict[str, str]:
    """Return the digest of each merged delivery, keyed by delivery name."""
    return trade.latest().taken.get("deliveries", {})


def _write_delivery_totals(
    trade: VersionedTable, digest: str, lines: DataFrame
) -> DataFrame:
    totals = aggregate_trade(lines).selectExpr("*", "1L AS n_deliveries")
    return store(totals, f"{trade.folder}/deliveries/{digest}")


def _read_delivery_totals(
    trade: VersionedTable, deliveries: Mapping[str, str]
) -> DataFrame:
    paths = (f"{trade.folder}/deliveries/{digest}" for digest in deliveries.values())
    return reduce(
        DataFrame.union,
        map(trade.spark.read.schema(DELIVERED_TRADE_SCHEMA).parquet, paths),
    )


def _apply_delivery(
    trade: VersionedTable, delivery_name: str, digest: str, lines: DataFrame
) -> bool:
    metadata = {"deliveries": get_merged_deliveries(trade) | {delivery_name: digest}}
    return trade.merge(
        None,
        _write_delivery_totals(trade, digest, lines),
        merge_by_sum(*TRADE_KEY),
        metadata,
    )


def merge_delivery(trade: VersionedTable, delivery_name: str, lines: DataFrame) -> bool:
    """Merge a delivery of raw lines into the affected year partitions.

    Return False if a delivery with exactly these line IDs was already merged under any name.
    Raise ``RefusedInput`` if the name was already used for different lines, or if it names a
    period from ``split_by_receipt_period`` that overlaps a merged one.
    """
    digest = compute_table_digest(lines.select("line_id"))
    merged = get_merged_deliveries(trade)
    if merged.get(delivery_name, digest) != digest:
        raise RefusedInput(
            f"{trade.folder} already has a delivery {delivery_name!r}, with other lines."
        )
    if digest in merged.values():
        return False
    if overlapping := [
        name for name in merged if _periods_overlap(name, delivery_name)
    ]:
        raise RefusedInput(
            f"The delivery {delivery_name!r} overlaps the merged {overlapping}."
        )
    return _apply_delivery(trade, delivery_name, digest, lines)


def merge_by_receipt_period(
    trade: VersionedTable, lines: DataFrame, cut_offs: Sequence[datetime]
) -> None:
    """Sync the table with ``lines``, treating each period between cut-offs as one delivery.

    Unchanged periods are skipped. Periods that have new lines or are split by new cut-offs are
    replaced in one commit, and only their year partitions are recomputed. Raise ``RefusedInput``
    if that would lose lines, or if the table has non-period deliveries, which might overlap.
    """
    period_filters = _build_period_filters(cut_offs)
    merged = get_merged_deliveries(trade)
    digests = lines.agg(
        *(digest_agg(["line_id"], condition) for condition in period_filters.values())
    ).first()
    incoming = dict(zip(period_filters, digests))
    pending = {
        name: digest for name, digest in incoming.items() if merged.get(name) != digest
    }
    stale = {
        name: digest for name, digest in merged.items() if incoming.get(name) != digest
    }
    if non_period_names := [
        name for name in stale if not name.startswith(PERIOD_PREFIX)
    ]:
        raise RefusedInput(
            f"{trade.folder} holds deliveries that are no periods: {non_period_names}."
        )
    if sum(map(row_count, pending.values())) < sum(map(row_count, stale.values())):
        raise RefusedInput(
            f"Lines of the merged deliveries {list(stale)} are no longer offered."
        )
    if not stale:
        for name, digest in pending.items():
            _apply_delivery(trade, name, digest, lines.where(period_filters[name]))
        return

    def recompute_totals(stored: DataFrame, years: DataFrame) -> DataFrame:
        return sum_by_key(
            _read_delivery_totals(trade, incoming).join(years, "year", "left_semi"),
            *TRADE_KEY,
        )

    for name, digest in pending.items():
        if digest not in merged.values():
            _write_delivery_totals(trade, digest, lines.where(period_filters[name]))
    affected_years = (
        _read_delivery_totals(trade, stale)
        .union(_read_delivery_totals(trade, pending))
        .select("year")
    )
    trade.merge(
        None, affected_years.distinct(), recompute_totals, {"deliveries": incoming}
    )
