"""Incrementally maintained sector results, updated from new customs lines and revisions."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from sectorflow.incremental.progress import arrivals, compute_table_digest
from sectorflow.incremental.revisions import get_latest_revisions, get_upserted_lines
from sectorflow.ingest.customs import kept_lines, select_lines
from sectorflow.operators.allocation import sector_links
from sectorflow.operators.join_sides import broadcast_if_small
from sectorflow.plans.panel import SectorModel
from sectorflow.schemas import (
    LINE_FIELDS,
    PARTNER_KEY,
    SECTOR_KEY,
    SECTOR_RESULT_SCHEMA,
    TRADE_KEY,
)
from sectorflow.sources.scratch import materialize
from sectorflow.sources.versioned import (
    VersionedTable,
    merge_by_latest,
    get_latest_records,
)

FLOWS_SCHEMA = (
    "indicator string, year bigint, partner_name string, product_code string, "
    "before double, after double, is_touched boolean, step int"
)


def open_sector_results(spark: SparkSession, folder: str) -> VersionedTable:
    """Open the versioned table of sector results in ``folder``."""
    return VersionedTable(spark, folder, SECTOR_RESULT_SCHEMA, "year")


def compute_revised_flows(
    lines: DataFrame, revisions: DataFrame, flow_keys: DataFrame | None = None
) -> DataFrame:
    """Compute each flow's value ``before`` and ``after`` revisions, and flag affected flows.

    A value is null if the flow has no lines in that snapshot. Both values are summed from lines,
    since subtracting a very large corrected amount would leave floating-point error. If
    ``flow_keys`` (a materialized table) is given, other flows are filtered out before any shuffle.
    """

    def to_trade_lines(raw_lines: DataFrame) -> DataFrame:
        valid = kept_lines(raw_lines).select("line_id", *TRADE_KEY, "value")
        return (
            valid
            if flow_keys is None
            else valid.join(flow_keys, list(TRADE_KEY), "left_semi")
        )

    if flow_keys is not None:
        lines = select_lines(
            lines, [year for (year,) in flow_keys.select("year").distinct().collect()]
        )
        flow_keys = broadcast_if_small(flow_keys)
    latest_revisions = materialize(get_latest_revisions(revisions))
    revised_ids = broadcast_if_small(
        latest_revisions.selectExpr("line_id", "'withdrawn' AS fate")
    )
    original = (
        to_trade_lines(lines)
        .distinct()
        .join(revised_ids, "line_id", "left")
        .fillna({"fate": "stands"})
    )
    upserted = to_trade_lines(get_upserted_lines(latest_revisions)).withColumn(
        "fate", lit("added")
    )
    return (
        original.unionByName(upserted)
        .groupBy(*TRADE_KEY)
        .agg(
            expr("sum(if(fate = 'added', NULL, value)) AS before"),
            expr("sum(if(fate = 'withdrawn', NULL, value)) AS after"),
            expr("any(fate != 'stands') AS is_touched"),
        )
    )


def _get_revised_line_versions(
    lines: DataFrame, revisions: DataFrame, new_revisions: DataFrame
) -> DataFrame:
    """Return every version of the lines referenced by ``new_revisions``."""
    revised_ids = materialize(new_revisions.select("line_id").distinct())
    min_id, max_id = revised_ids.agg(F.min("line_id"), F.max("line_id")).first()
    upserted = get_upserted_lines(revisions).drop("revision_id")
    versions = lines.select("line_id", *LINE_FIELDS).union(upserted)
    in_range = versions.where(col("line_id").between(min_id, max_id))
    return in_range.join(broadcast_if_small(revised_ids), "line_id", "left_semi")


def _replace_changed_sectors(stored: DataFrame, changed: DataFrame) -> DataFrame:
    upserts = changed.where("trade_value IS NOT NULL")
    return stored.join(changed, list(SECTOR_KEY), "left_anti").unionByName(upserts)


class IncrementalSectorResults:
    """Maintains a model's sector ``results`` and the flow totals they are derived from.

    After the first refresh, only flows affected by new lines or revisions are re-aggregated, and
    only the sector rows that depend on them are replaced. Each table stores its own checkpoint,
    so a refresh interrupted between the two writes is completed by the next one.
    """

    def __init__(self, spark: SparkSession, folder: str, model: SectorModel):
        self.results = open_sector_results(spark, folder)
        self._flows = VersionedTable(spark, f"{folder}/flows", FLOWS_SCHEMA, "year")
        self._model = model
        links = materialize(sector_links(model.concordance, model.sector_map))
        self._links = broadcast_if_small(links)

    def refresh(self, lines: DataFrame, revisions: DataFrame) -> None:
        """Bring the results up to date with all ``lines`` and ``revisions`` received so far."""
        self._update_flows(lines, revisions)
        model_digest = self._model_digest()
        step = self._flows.latest().number
        if self.results.latest().taken.get("model") != model_digest:
            self._store_unrevised(
                {"model": model_digest, "step": step, "is_revised": False}
            )
        checkpoint = self.results.latest().taken
        if checkpoint["is_revised"] and checkpoint["step"] == step:
            return
        is_pending = (col("step") > checkpoint["step"]) | (
            col("is_touched") & (not checkpoint["is_revised"])
        )
        sector_keys = self._reached(self._flows.read().where(is_pending))
        changes = sector_keys.join(
            self._panel(sector_keys, "after"), list(SECTOR_KEY), "left"
        )
        self.results.merge(
            None, changes, _replace_changed_sectors, {"step": step, "is_revised": True}
        )

    def touched_rows(self) -> DataFrame:
        """Return affected sector rows with values before and after all revisions (null if absent)."""
        join_key = list(SECTOR_KEY)
        sector_keys = self._reached(
            self._current(self._flows.read()).where("is_touched")
        )
        before = self._panel(sector_keys, "before").toDF(
            *join_key, "value_before", "tariff_before"
        )
        after = self.results.read().toDF(*join_key, "value_after", "tariff_after")
        return sector_keys.join(before, join_key, "left").join(after, join_key, "left")

    def _update_flows(self, lines: DataFrame, revisions: DataFrame) -> None:
        version = self._flows.latest()
        new_lines = arrivals(lines, "line_id", version.taken.get("lines"))
        new_revisions = arrivals(
            revisions, "revision_id", version.taken.get("revisions")
        )
        if new_lines.is_everything or new_revisions.is_everything:
            changed = self._flows.read().select(*TRADE_KEY).distinct()
            flows = compute_revised_flows(lines, revisions)
        elif new_lines.rows is not None or new_revisions.rows is not None:
            line_dfs = [] if new_lines.rows is None else [new_lines.rows]
            if new_revisions.rows is not None:
                line_dfs.append(
                    _get_revised_line_versions(lines, revisions, new_revisions.rows)
                )
            affected_keys = (kept_lines(df).select(*TRADE_KEY) for df in line_dfs)
            changed = materialize(reduce(DataFrame.union, affected_keys).distinct())
            flows = compute_revised_flows(lines, revisions, changed)
        else:
            return
        # A flow with no remaining lines needs a tombstone (null values) to supersede its old row.
        updates = flows.join(changed, list(TRADE_KEY), "full")
        checkpoint = {"lines": new_lines.mark, "revisions": new_revisions.mark}
        versioned_updates = updates.withColumn("step", lit(version.number + 1))
        self._flows.append(
            None, versioned_updates, merge_by_latest(*TRADE_KEY), checkpoint
        )

    def _store_unrevised(self, checkpoint: dict) -> None:
        flows = self._current(self._flows.read())
        existing_keys = self.results.read().select(*SECTOR_KEY)
        changes = self._model.panel(_select_trade_snapshot(flows, "before")).join(
            existing_keys, list(SECTOR_KEY), "full"
        )
        self.results.merge(None, changes, _replace_changed_sectors, checkpoint)

    def _current(self, flows: DataFrame) -> DataFrame:
        return (
            get_latest_records(flows, *TRADE_KEY)
            if len(self._flows.latest().layers) > 1
            else flows
        )

    def _reached(self, flows: DataFrame) -> DataFrame:
        return materialize(
            flows.join(self._links, "product_code").select(*SECTOR_KEY).distinct()
        )

    def _panel(self, sector_keys: DataFrame, snapshot: str) -> DataFrame:
        """Compute sector rows for the directions, years and partners in ``sector_keys``."""
        partner_keys = broadcast_if_small(sector_keys.select(*PARTNER_KEY))
        flows = self._flows.read().join(partner_keys, list(PARTNER_KEY), "left_semi")
        return self._model.panel(_select_trade_snapshot(self._current(flows), snapshot))

    def _model_digest(self) -> str:
        tables = [
            value
            for value in vars(self._model).values()
            if isinstance(value, DataFrame)
        ]
        hashes = reduce(
            DataFrame.union, (table.selectExpr("xxhash64(*) row") for table in tables)
        )
        return f"{self._model.on_overlap} {compute_table_digest(hashes)}"


def _select_trade_snapshot(flows: DataFrame, snapshot: str) -> DataFrame:
    """Return the trade table ``before`` or ``after`` the revisions."""
    return flows.selectExpr(*TRADE_KEY, f"{snapshot} AS value").where(
        "value IS NOT NULL"
    )
