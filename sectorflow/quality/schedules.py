"""Validation checks for tariff schedules."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    isnull,
    lit,
    struct,
    when,
)

from sectorflow.errors import RefusedInput
from sectorflow.functions.codes import PRODUCT_DIGITS
from sectorflow.operators.join_sides import broadcast_if_small
from sectorflow.operators.ranking import collect_sample_values
from sectorflow.schemas import EXPORTS, IMPORTS, SCHEDULE_COLUMNS, SCHEDULE_KEY, WORLD
from sectorflow.sources.scratch import materialize
from sectorflow.sources.tables import cast_to_schedule

INVALID_DIRECTION_EXPR = f"(indicator IN ('{IMPORTS}', '{EXPORTS}')) IS NOT TRUE"
INVALID_CODE_EXPR = f"(length(product_code) = {PRODUCT_DIGITS}) IS NOT TRUE"

# Maximum number of sample values reported per error. Counts still include all invalid rows.
N_SAMPLES = 5

# Formats a schedule key as a string for error messages.
KEY_STRING_EXPR = f"array_join(array({', '.join(SCHEDULE_KEY)}), '/', 'null')"


def is_unlisted_partner(partners: Sequence[str]) -> Column:
    """Return a condition that is true if the partner is neither ``WORLD`` nor in ``partners``."""
    return ~coalesce(col("partner_name").isin(WORLD, *partners), lit(False))


def require_schedule_columns(schedule: DataFrame, beside: Sequence[str] = ()) -> None:
    """Raise ``RefusedInput`` unless the columns are exactly the schedule's four plus ``beside``."""
    expected = [*beside, *SCHEDULE_COLUMNS]
    if sorted(schedule.columns) != sorted(expected):
        missing = [name for name in expected if name not in schedule.columns]
        extra = [name for name in schedule.columns if name not in expected]
        raise RefusedInput(
            f"A schedule needs exactly the columns {expected}; missing {missing}, extra {extra}."
        )


def find_invalid_keys(
    schedule: DataFrame, is_invalid_partner: Column, *group_cols: str
) -> DataFrame:
    """Return invalid or duplicate keys with ``n_rows`` and ``has_bad_partner``.

    Nulls are treated as equal when grouping keys.
    """
    return (
        schedule.groupBy(*group_cols, *SCHEDULE_KEY)
        .agg(F.expr("count(*) AS n_rows"))
        .withColumn("has_bad_partner", is_invalid_partner)
        .where(
            f"{INVALID_DIRECTION_EXPR} OR has_bad_partner OR {INVALID_CODE_EXPR} OR n_rows > 1"
        )
    )


def _validation_rules(partner_rule_name: str) -> list[tuple[str, str, str]]:
    """Return each rule as (name, failure condition, expression for the invalid value)."""
    return [
        ("bad_code", INVALID_CODE_EXPR, "product_code"),
        ("bad_direction", INVALID_DIRECTION_EXPR, "indicator"),
        (partner_rule_name, "has_bad_partner", "partner_name"),
        ("repeated_key", "n_rows > 1", KEY_STRING_EXPR),
    ]


def list_validation_errors(
    invalid_keys: DataFrame, partner_rule_name: str = "no_partner"
) -> DataFrame:
    """Return one row per invalid key and failed rule.

    ``fault`` holds the rule name and ``offender`` holds the invalid value as a string.
    """
    checks = [
        f"'{name}', {condition}, {value}"
        for name, condition, value in _validation_rules(partner_rule_name)
    ]
    stack_expr = (
        f"stack({len(checks)}, {', '.join(checks)}) AS (fault, failed, offender)"
    )
    failed_checks = invalid_keys.selectExpr("*", stack_expr).where("failed")
    return failed_checks.drop("failed").fillna({"offender": "null"})


def require_valid_schedule(schedule: DataFrame, partners: Sequence[str]) -> DataFrame:
    """Validate a schedule for ``partners`` and return it cast to the schedule schema.

    Raises ``RefusedInput`` listing every failed rule.
    """
    require_schedule_columns(schedule)
    schedule = cast_to_schedule(schedule)
    errors = list_validation_errors(
        find_invalid_keys(schedule, is_unlisted_partner(partners)), "foreign_partner"
    )
    if errors.isEmpty():
        return schedule
    counts = errors.groupBy("fault").agg(F.sum("n_rows"))
    error_summary = counts.join(
        collect_sample_values(errors, ["fault"], "offender", N_SAMPLES), "fault"
    )
    raise RefusedInput(
        "The schedule cannot be used: "
        + "; ".join(
            f"{rule_name} in {n_rows} rows, such as {samples}"
            for rule_name, n_rows, samples in sorted(error_summary.collect())
        )
    )


class ScenarioAudit:
    """Validate schedules keyed by ``scenario_id``. Invalid keys are materialized once, on init."""

    def __init__(self, scenarios: DataFrame):
        require_schedule_columns(scenarios, beside=["scenario_id"])
        self._scenarios = scenarios
        self._faulty = materialize(
            find_invalid_keys(scenarios, isnull("partner_name"), "scenario_id")
        )

    def summary(self) -> DataFrame:
        """Return each scenario's row count, error counts, sample invalid codes and ``is_valid``."""
        error_count_exprs = {
            "n_bad_direction": f"sum(if({INVALID_DIRECTION_EXPR}, n_rows, 0))",
            "n_no_partner": "sum(if(has_bad_partner, n_rows, 0))",
            "n_bad_codes": f"sum(if({INVALID_CODE_EXPR}, n_rows, 0))",
            "n_repeated_keys": "count_if(n_rows > 1)",
        }
        counts = self._faulty.groupBy("scenario_id").agg(
            *(F.expr(f"{expr} AS {name}") for name, expr in error_count_exprs.items())
        )
        invalid_codes = self._faulty.where(INVALID_CODE_EXPR)
        samples = collect_sample_values(
            invalid_codes, ["scenario_id"], "product_code", N_SAMPLES
        )
        return (
            self._scenarios.groupBy("scenario_id")
            .agg(F.expr("count(*) AS n_rows"))
            .join(counts, "scenario_id", "left")
            .join(samples, "scenario_id", "left")
            .fillna(dict.fromkeys(error_count_exprs, 0))
            .selectExpr(
                "* EXCEPT (samples, n_repeated_keys)",
                "coalesce(array_join(samples, '|'), '') AS bad_code_samples",
                "n_repeated_keys",
                f"{' + '.join(error_count_exprs)} = 0 AS is_valid",
            )
        )

    def offending_rows(self) -> DataFrame:
        """Return every invalid row, with the names of its failed rules in the ``faults`` array."""
        key = struct("scenario_id", *SCHEDULE_KEY).alias("key")
        invalid_keys = broadcast_if_small(self._faulty).select(
            key, "n_rows", "has_bad_partner"
        )
        rule_results = [
            when(F.expr(condition), name)
            for name, condition, _ in _validation_rules("no_partner")
        ]
        failed_rules = array_compact(array(rule_results)).alias("faults")
        invalid_rows = self._scenarios.select("*", key).join(invalid_keys, "key")
        return invalid_rows.select(*self._scenarios.columns, failed_rules)

    def valid_scenarios(self) -> DataFrame:
        """Return all rows of the scenarios that have no validation errors."""
        invalid_ids = broadcast_if_small(self._faulty.select("scenario_id").distinct())
        return self._scenarios.join(invalid_ids, "scenario_id", "left_anti")
