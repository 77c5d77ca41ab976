"""Validation of queued run requests."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    bool_and,
    coalesce,
    explode,
    expr,
    isnull,
    lit,
    posexplode,
    row_number,
    split,
    transform,
)

from sectorflow.functions.text import trim_space
from sectorflow.operators.join_sides import broadcast_if_small
from sectorflow.operators.ranking import (
    collect_sample_values,
    add_global_row_number,
    add_group_row_number,
)
from sectorflow.quality.schedules import (
    N_SAMPLES,
    find_invalid_keys,
    list_validation_errors,
)
from sectorflow.schemas import WORLD
from sectorflow.sources.mappings import list_valid_maps
from sectorflow.sources.scratch import materialize
from sectorflow.sources.tables import store


class RejectionRule(NamedTuple):
    """A rule for rejecting a request.

    ``when`` is the rejection condition and ``quoting`` is the value appended to ``message``. Both
    are SQL expressions over the request's validation columns.
    """

    status: str
    when: str
    message: str
    quoting: str


def _scenario_rejection_rule(
    status: str, error_type: str, message: str
) -> RejectionRule:
    return RejectionRule(
        status, f"faults.{error_type} IS NOT NULL", message, f"faults.{error_type}"
    )


# Evaluated in order; the first matching rule determines the status.
REJECTION_RULES = (
    RejectionRule(
        "bad_year", "year IS NULL", "The year is not one whole number", "year_text"
    ),
    RejectionRule("unknown_partner", "size(names) = 0", "No partner is named", "names"),
    RejectionRule(
        "unknown_partner",
        "NOT is_world AND size(unknown) > 0",
        "Not in trade",
        "unknown",
    ),
    RejectionRule(
        "unknown_year", "year_found IS NULL", "Trade lacks this year", "year"
    ),
    RejectionRule(
        "unknown_scenario",
        "has_scenario AND listed IS NULL",
        "No scenario",
        "scenario_id",
    ),
    _scenario_rejection_rule(
        "bad_direction", "bad_direction", "Rates for unknown directions, such as"
    ),
    RejectionRule(
        "foreign_partner", "size(others) > 0", "Rates for other partners", "others"
    ),
    _scenario_rejection_rule(
        "foreign_partner", "no_partner", "Rates without a partner"
    ),
    _scenario_rejection_rule(
        "bad_code", "bad_code", "Rates on codes of the wrong length, such as"
    ),
    _scenario_rejection_rule(
        "repeated_key", "repeated_key", "Several rates on one key, such as"
    ),
    RejectionRule(
        "bad_map",
        "map_file IS NOT NULL AND map_found IS NULL",
        "No usable map",
        "map_file",
    ),
)


def _requested_names() -> Column:
    split_names = transform(split("countries", ","), trim_space)
    return coalesce(split_names, "country_list", array())


def _requested_names_null_as_empty() -> Column:
    return transform(_requested_names(), lambda name: coalesce(name, lit("")))


def parse_requests(requests: DataFrame) -> DataFrame:
    """Parse requests into trimmed ``names``, ``is_world`` and a numeric ``year``, filling defaults."""
    names = transform(_requested_names(), trim_space)
    return requests.withColumns(
        {"names": names, "year_text": trim_space("year_text")}
    ).selectExpr(
        "request_id",
        "names",
        f"names = array('{WORLD}') AS is_world",
        "year_text",
        r"if(year_text RLIKE r'\A[0-9]{1,9}\z', try_cast(year_text AS bigint), NULL) AS year",
        "scenario_id",
        "map_file",
        "coalesce(consider_intermediates, true) AS exempt_intermediates",
    )


def _summarize_scenario_errors(
    scenarios: DataFrame, scenario_partners: DataFrame
) -> DataFrame:
    """Return each scenario's distinct partners and sample values for each validation error."""
    errors = list_validation_errors(
        find_invalid_keys(scenarios, isnull("partner_name"), "scenario_id")
    )
    error_samples = (
        collect_sample_values(errors, ["scenario_id", "fault"], "offender", N_SAMPLES)
        .groupBy("scenario_id")
        .agg(expr("map_from_entries(collect_list((fault, samples))) AS faults"))
    )
    return (
        scenario_partners.groupBy("scenario_id")
        .agg(expr("sort_array(collect_list(partner_name)) AS listed"))
        .join(error_samples, "scenario_id", "left")
    )


def _find_unknown_partners(
    parsed_requests: DataFrame, partner_years: DataFrame
) -> DataFrame:
    """Return ``request_id, unknown`` for requests with partners missing from the trade data."""
    partner_col = explode(array_distinct("names")).alias("partner_name")
    return (
        parsed_requests.select("request_id", partner_col)
        .join(partner_years, "partner_name", "left_anti")
        .groupBy("request_id")
        .agg(
            expr("sort_array(collect_list(coalesce(partner_name, 'null'))) AS unknown")
        )
    )


def _distinct_with_flag(df: DataFrame, flag_col: str, key_col: str) -> DataFrame:
    return df.selectExpr(key_col, f"true AS {flag_col}").distinct()


def check_requests(
    requests: DataFrame,
    trade: DataFrame,
    scenarios: DataFrame,
    map_documents: DataFrame,
) -> DataFrame:
    """Parse and validate requests, adding a ``status`` and a ``message``.

    ``status`` is ``ok`` or the first rejection reason. Scenarios are pre-aggregated once, which
    avoids joining requests to individual rates. A partner rejection message lists every unknown or
    unrequested partner.
    """
    parsed_requests = parse_requests(requests)
    partner_years = materialize(trade.select("year", "partner_name").distinct())
    scenario_partners = scenarios.selectExpr(
        "scenario_id", f"nullif(partner_name, '{WORLD}') AS partner_name"
    ).distinct()
    when_clauses = " ".join(
        f"WHEN {condition} THEN array('{status}', '{message}: ' || coalesce(string({detail_expr}), 'null'))"
        for status, condition, message, detail_expr in REJECTION_RULES
    )
    return (
        parsed_requests.join(
            _find_unknown_partners(parsed_requests, partner_years), "request_id", "left"
        )
        .join(_distinct_with_flag(partner_years, "year_found", "year"), "year", "left")
        .join(
            _distinct_with_flag(
                list_valid_maps(map_documents), "map_found", "map_file"
            ),
            "map_file",
            "left",
        )
        .join(
            _summarize_scenario_errors(scenarios, scenario_partners),
            "scenario_id",
            "left",
        )
        .selectExpr("*", "scenario_id IS NOT NULL AS has_scenario")
        .withColumn("others", array_except("listed", "names"))
        .withColumn("refusal", expr(f"CASE {when_clauses} END"))
        .selectExpr(
            *parsed_requests.columns,
            "coalesce(refusal[0], 'ok') AS status",
            "refusal[1] AS message",
        )
    )


def write_rejected_requests(validated_requests: DataFrame, path: str) -> None:
    """Write ``request_id, status, message`` of the rejected requests to ``path``."""
    store(
        validated_requests.where("status != 'ok'").select(
            "request_id", "status", "message"
        ),
        path,
    )


def check_partner_availability(requests: DataFrame, trade: DataFrame) -> DataFrame:
    """Flag whether each request's distinct partners exist in the trade data, and whether all do.

    Names given as a list are not trimmed, and ``WORLD`` is not treated as a wildcard.
    """
    names = array_distinct(_requested_names_null_as_empty())
    return (
        requests.select("request_id", explode(names).alias("partner_name"))
        .join(
            _distinct_with_flag(trade, "found", "partner_name"), "partner_name", "left"
        )
        .selectExpr("request_id", "partner_name", "found IS NOT NULL AS found")
        .withColumn(
            "all_found", bool_and("found").over(Window.partitionBy("request_id"))
        )
    )


def report_missing_partners(requests: DataFrame, trade: DataFrame) -> DataFrame:
    """Report each request's ``missing`` names in input order, plus the sorted ``available`` partners.

    Names are parsed as in ``check_partner_availability`` but not deduplicated. Available partners
    are listed once, under ``request_id`` 0. The result is empty if no name is missing.
    """
    partners = materialize(trade.select("partner_name").distinct())
    names = posexplode(_requested_names_null_as_empty()).alias(
        "position", "partner_name"
    )
    request_window = Window.partitionBy("request_id").orderBy("position")
    missing = materialize(
        requests.select("request_id", names)
        .join(broadcast_if_small(partners), "partner_name", "left_anti")
        .withColumn("place", row_number().over(request_window).cast("bigint"))
    )
    report = missing.selectExpr(
        "'missing' AS section", "request_id", "place", "partner_name"
    )
    if not missing.isEmpty():
        available = add_global_row_number(partners, ["partner_name"])
        report = report.union(
            available.selectExpr("'available'", "0L", "place", "partner_name")
        )
    return report.withColumn("n_available", lit(partners.count()).cast("bigint"))


def list_domains(trade: DataFrame, intermediates: DataFrame) -> DataFrame:
    """List the valid request partners and years and the intermediate codes, numbered per domain."""
    trade_members = trade.selectExpr(
        """stack(3, 'partner', partner_name,
                    'year', lpad(string(year), 4, '0'),
                    'intermediate', product_code) AS (domain, member)""",
        "true AS is_trade",
    )
    intermediate_members = intermediates.selectExpr(
        "'intermediate' AS domain", "hs6 AS member", "false AS is_trade"
    )
    members = (
        trade_members.unionByName(intermediate_members)
        .groupBy("domain", "member")
        .agg(
            expr("count_if(is_trade) AS n_trade_rows"),
            expr("any(NOT is_trade) AS is_listed"),
        )
        .where("is_listed OR domain != 'intermediate'")
    )
    numbered = add_group_row_number(members, ["domain"], ["member"])
    return numbered.select("domain", "member", "place", "n_trade_rows")
