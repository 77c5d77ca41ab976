"""Alerts for incoming product codes that are missing from the concordance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from sectorflow.ingest.customs import kept_lines
from sectorflow.sources.scratch import held
from sectorflow.sources.tables import store_batch
from sectorflow.sources.versioned import VersionedTable, merge_by_upsert
from sectorflow.streaming.base import LineStream

UNMAPPED_TRADE_SCHEMA = (
    "product_code string, first_line_id bigint, first_received_at timestamp, "
    "n_lines bigint, trade_value double"
)


class UnmappedAlertStream(LineStream):
    """Track trade value per unmapped code, and add a row to ``alerts`` when a code first appears.

    The streaming state holds one row per unmapped code.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        arrivals: str,
        output_dir: str,
        concordance: DataFrame,
    ):
        super().__init__(spark, arrivals, output_dir)
        self.alerts = f"{output_dir}/alerts"
        self._mapped = concordance.selectExpr("hs6 AS product_code")
        self._losses = VersionedTable(
            spark, f"{output_dir}/losses", UNMAPPED_TRADE_SCHEMA
        )

    def prepare(self, lines_df: DataFrame) -> DataFrame:
        return (
            kept_lines(lines_df)
            .join(self._mapped, "product_code", "left_anti")
            .groupBy("product_code")
            .agg(
                expr("min((received_at, line_id)).line_id AS first_line_id"),
                expr("min(received_at) AS first_received_at"),
                expr("count(*) AS n_lines"),
                expr("sum(value) AS trade_value"),
            )
        )

    def write_batch(self, batch_df: DataFrame, batch_id: str) -> None:
        with held(batch_df):
            # Spark only commits state once the whole micro-batch is consumed, even on a replay.
            batch_df.count()
            if not self._losses.has_batch(batch_id):
                new_codes_df = batch_df.join(
                    self.current(), "product_code", "left_anti"
                )
                store_batch(new_codes_df, self.alerts, batch_id)
                self._losses.merge(batch_id, batch_df, merge_by_upsert("product_code"))

    def current(self) -> DataFrame:
        return self._losses.read()
