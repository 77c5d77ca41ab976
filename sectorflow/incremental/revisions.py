"""Apply customs line revisions, which may arrive duplicated and out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from sectorflow.incremental.progress import (
    arrivals,
    compute_table_digest,
    split_into_batches,
    is_batch_processed,
)
from sectorflow.operators.join_sides import broadcast_if_small, with_shuffle_hint
from sectorflow.operators.ranking import top_n_per_group
from sectorflow.schemas import LINE_FIELDS, LINE_FIELDS_DDL, REVISIONS_SCHEMA
from sectorflow.sources.scratch import materialize
from sectorflow.sources.tables import store_batch
from sectorflow.sources.versioned import VersionedTable

IS_VALID_REVISION = "line_id IS NOT NULL AND change_type IN ('upsert', 'delete')"


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest valid revision for each line, breaking ties by highest ``revision_id``."""
    latest_first = [desc("revised_at"), desc("revision_id")]
    return top_n_per_group(
        revisions.where(IS_VALID_REVISION), ["line_id"], latest_first, 1
    ).drop("place")


def get_upserted_lines(revisions: DataFrame) -> DataFrame:
    """Return the line values from upsert revisions, along with their ``revision_id``."""
    return revisions.where("change_type = 'upsert'").select(
        "line_id", *LINE_FIELDS, "revision_id"
    )


def _merge_latest_revisions(stored: DataFrame, new: DataFrame) -> DataFrame:
    return get_latest_revisions(stored.unionByName(new))


class LineTable:
    """A merge-on-read table of declared customs lines and the revisions that override them.

    Each batch only appends its own rows to the lines or the revisions. Deletes are kept as
    tombstones, so a late-arriving older update cannot restore a deleted line. Reusing a batch ID
    with different rows raises ``RefusedInput``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.quarantine = f"{path}/quarantine"
        self._declared = VersionedTable(
            spark, f"{path}/declared", f"line_id bigint, {LINE_FIELDS_DDL}"
        )
        self._revised = VersionedTable(spark, f"{path}/revised", REVISIONS_SCHEMA)

    def load(self, batch_id: str, lines: DataFrame) -> bool:
        """Append declared lines. Return False if this batch was already loaded."""
        digest = compute_table_digest(lines.select("line_id"))
        if is_batch_processed(self._declared, batch_id, digest):
            return False
        return self._add_lines(batch_id, lines, {"batch": digest})

    def revise(self, batch_id: str, revisions: DataFrame) -> bool:
        """Merge a batch of revisions, quarantining invalid ones. Return False if already merged."""
        digest = compute_table_digest(revisions.select("revision_id"))
        if is_batch_processed(self._revised, batch_id, digest):
            return False
        return self._add_revisions(batch_id, revisions, {"batch": digest})

    def catch_up(
        self, lines: DataFrame, revisions: DataFrame, n_batches: int = 2
    ) -> None:
        """Ingest lines and revisions added since the last run, with revisions in arrival order."""
        new = arrivals(lines, "line_id", self._declared.latest().taken.get("mark"))
        if new.rows is not None:
            self._add_lines(None, new.rows, {"mark": new.mark})
        new = arrivals(
            revisions, "revision_id", self._revised.latest().taken.get("mark")
        )
        batches = (
            []
            if new.rows is None
            else split_into_batches(new.rows, "revision_id", n_batches)
        )
        for batch_number, (batch_id, batch_df) in enumerate(batches, 1):
            self._add_revisions(
                batch_id,
                batch_df,
                {"mark": new.mark} if batch_number == len(batches) else {},
            )

    def current(self) -> DataFrame:
        """Return the current lines, each with the ``revision_id`` that last set it, if any."""
        latest_revisions = materialize(get_latest_revisions(self._revised.read()))
        revised_ids = broadcast_if_small(latest_revisions.select("line_id"))
        unrevised = self._declared.read().join(revised_ids, "line_id", "left_anti")
        return unrevised.unionByName(
            get_upserted_lines(latest_revisions), allowMissingColumns=True
        )

    def _add_lines(
        self, batch_id: str | None, lines: DataFrame, metadata: dict
    ) -> bool:
        """Deduplicate and append lines whose IDs are not already stored.

        Files are clustered by ID, so only those in the batch's ID range are scanned for duplicates.
        """
        min_id, max_id = lines.agg(F.min("line_id"), F.max("line_id")).first()
        existing = self._declared.read().where(col("line_id").between(min_id, max_id))
        deduplicated = lines.select("line_id", *LINE_FIELDS).distinct()
        new = deduplicated.join(
            with_shuffle_hint(existing.select("line_id")), "line_id", "left_anti"
        )
        return self._declared.append(
            batch_id, new.orderBy("line_id"), DataFrame.union, metadata
        )

    def _add_revisions(
        self, batch_id: str, revisions: DataFrame, metadata: dict
    ) -> bool:
        store_batch(
            revisions.where(f"({IS_VALID_REVISION}) IS NOT TRUE"),
            self.quarantine,
            batch_id,
        )
        return self._revised.append(
            batch_id, get_latest_revisions(revisions), _merge_latest_revisions, metadata
        )
