"""A versioned tariff schedule updated by upserting numbered amendments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from sectorflow.functions.numbers import finite_or_null
from sectorflow.incremental.progress import compute_table_digest, is_batch_processed
from sectorflow.quality.schedules import ScenarioAudit
from sectorflow.schemas import SCHEDULE_SCHEMA, SCHEDULE_KEY
from sectorflow.sources.tables import store_batch
from sectorflow.sources.versioned import VersionedTable


def _get_latest_rates(stored: DataFrame, changes: DataFrame) -> DataFrame:
    rates = stored.unionByName(changes, allowMissingColumns=True)
    latest = expr("max((scenario_id, value)) AS latest")
    return rates.groupBy(*SCHEDULE_KEY).agg(latest).select(*SCHEDULE_KEY, "latest.*")


class AmendedSchedule:
    """A tariff schedule where each rate records the ``scenario_id`` of the amendment that set it.

    The highest ``scenario_id`` takes precedence, so merges are idempotent and order-independent.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.refusals = f"{path}/refused"
        self._rates = VersionedTable(
            spark, f"{path}/rates", f"{SCHEDULE_SCHEMA}, scenario_id bigint"
        )

    def start_from(self, schedule: DataFrame) -> bool:
        """Store the baseline rates, replacing any previous baseline and keeping amendments.

        Return False if the same baseline is already stored.
        """
        digest = compute_table_digest(schedule)
        if self._rates.latest().taken.get("original") == digest:
            return False

        def replace_baseline(stored: DataFrame, baseline: DataFrame) -> DataFrame:
            return _get_latest_rates(stored.where("scenario_id IS NOT NULL"), baseline)

        return self._rates.merge(None, schedule, replace_baseline, {"original": digest})

    def amend(self, batch_id: str, amendments: DataFrame) -> bool:
        """Upsert a batch of amendments, rejecting invalid ones in full.

        Rejected amendments are recorded under the ``refusals`` path.
        """
        digest = compute_table_digest(amendments)
        if is_batch_processed(self._rates, batch_id, digest):
            return False
        audit = ScenarioAudit(amendments)
        store_batch(audit.summary().where("NOT is_valid"), self.refusals, batch_id)
        valid_rates = audit.valid_scenarios().where(finite_or_null("value").isNotNull())
        return self._rates.merge(
            batch_id, valid_rates, _get_latest_rates, {"batch": digest}
        )

    def current(self) -> DataFrame:
        """Return the current rates, one row per schedule key."""
        return self._rates.read()
