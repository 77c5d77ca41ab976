"""Build the trade table from a stream that may contain duplicate lines."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sectorflow.ingest.customs import get_invalid_lines, aggregate_trade
from sectorflow.schemas import LINE_FIELDS, TRADE_WITH_COUNTS_SCHEMA, TRADE_KEY
from sectorflow.sources.scratch import held
from sectorflow.sources.tables import store_batch
from sectorflow.sources.versioned import VersionedTable, merge_by_sum, sum_by_key
from sectorflow.streaming.base import LineStream


def _deduplicate_within_batches(lines_df: DataFrame) -> DataFrame:
    """Deduplicate by ``line_id`` within each Arrow batch.

    Streaming deduplication has no map-side step before its shuffle, so a line that a faulty
    producer repeats millions of times would otherwise cause severe skew in one task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch["line_id"], return_index=True)[1])

    return lines_df.mapInArrow(deduplicate, lines_df.schema)


class TradeStream(LineStream):
    """Aggregates trade, deduplicating by ``line_id`` no matter how far apart duplicates arrive.

    The state store holds one key per line ever seen. Invalid lines are written to ``quarantine``
    exactly once. Each micro-batch writes only its own sums, so its cost does not depend on the
    volume of previously processed trade.
    """

    def __init__(self, spark: SparkSession, arrivals: str, folder: str):
        super().__init__(spark, arrivals, folder)
        self.quarantine = f"{folder}/quarantine"
        self._trade = VersionedTable(
            spark, f"{folder}/trade", TRADE_WITH_COUNTS_SCHEMA, "year"
        )

    def prepare(self, lines_df: DataFrame) -> DataFrame:
        return _deduplicate_within_batches(
            lines_df.select("line_id", *LINE_FIELDS)
        ).dropDuplicates(["line_id"])

    def write_batch(self, batch_df: DataFrame, batch_id: str) -> None:
        # The quarantine write also runs on a replay, which makes Spark rebuild the batch's state.
        with held(batch_df):
            store_batch(get_invalid_lines(batch_df), self.quarantine, batch_id)
            self._trade.append(
                batch_id, aggregate_trade(batch_df), merge_by_sum(*TRADE_KEY)
            )

    def current(self) -> DataFrame:
        return sum_by_key(self._trade.read(), *TRADE_KEY)
