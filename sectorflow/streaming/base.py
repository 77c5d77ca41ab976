"""Base class for customs line streams: file source, checkpointing and exactly-once output."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sectorflow.schemas import CUSTOMS_LINES_SCHEMA
from sectorflow.session import SHUFFLE_PARTITIONS_KEY, get_partition_count
from sectorflow.sources.scratch import expiring_steps

# RocksDB keeps state on disk rather than on the heap, and changelog checkpointing saves only the
# changes. Row count tracking is disabled because it requires a read before each write.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def _apply_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily set defaults for unset state store configs, which a query copies on start."""
    default_conf = STATE_STORE_CONF | {
        SHUFFLE_PARTITIONS_KEY: str(get_partition_count(spark))
    }
    unset_keys = [key for key in default_conf if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, default_conf[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


class LineStream(ABC):
    """Streaming job that reads customs lines as Parquet from ``arrivals`` and writes to ``folder``.

    After a restart, Spark replays the last micro-batch with the same batch ID. Every write is keyed
    by that ID, so a new instance on the same folder neither loses nor duplicates lines. There is no
    watermark because lines can arrive over a year late and must still be counted.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, arrivals: str, folder: str):
        self.spark = spark
        self.arrivals = arrivals
        self.folder = folder

    @abstractmethod
    def prepare(self, lines_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful operations."""

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: str) -> None:
        """Write one micro-batch of prepared rows. Implementations must be idempotent."""

    @abstractmethod
    def current(self) -> DataFrame:
        """Return the job's result as of the last completed micro-batch."""

    def _take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with expiring_steps(self.spark):
            self.write_batch(batch_df, f"{batch_id:010d}")

    def start(
        self, *, every: str | None = None, files_per_batch: int = 1000
    ) -> StreamingQuery:
        """Start the streaming query.

        ``every`` is a trigger interval such as ``"5 minutes"``. Without it, the query processes
        all available files and stops.
        """
        reader = self.spark.readStream.schema(CUSTOMS_LINES_SCHEMA)
        reader = reader.options(
            maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
        )
        writer = (
            self.prepare(reader.parquet(self.arrivals))
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._take_batch)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
        )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        with _apply_state_store_defaults(self.spark):
            return writer.trigger(**trigger).start()

    def catch_up(self, files_per_batch: int = 1000) -> DataFrame:
        """Process all available files, stop, and return the result."""
        self.start(files_per_batch=files_per_batch).awaitTermination()
        return self.current()
