"""Tests for batch request processing and validation, including the output written to disk."""

import json
import re

from sectorflow import Landing, schemas
from sectorflow.plans.batch import compute_request_results
from sectorflow.plans.queries import sector_request_batch
from sectorflow.quality.requests import check_requests
from sectorflow.quality.schedules import ScenarioAudit
from sectorflow.sources.mappings import mapping_to_document, parse_sector_maps
from sectorflow.sources.scratch import materialize
from tests.support import as_tuples, assert_rows_equal, run_definition, table

SCENARIO_SCHEMA = f"scenario_id bigint, {schemas.SCHEDULE_SCHEMA}"
MANY_PARTNERS = [f"P{i}" for i in range(300)]


def test_request_batch_is_idempotent(spark, sample_dir, tmp_path):
    for _ in range(2):
        results_df = sector_request_batch(spark, sample_dir, output=str(tmp_path))
    status_by_id = dict(as_tuples(run_definition(sample_dir, "validate_requests")))
    accepted_ids = sorted(
        request_id for request_id in status_by_id if status_by_id[request_id] == "ok"
    )
    records = [
        json.loads(line)
        for (line,) in as_tuples(spark.read.text(f"{tmp_path}/documents"))
    ]
    assert sorted(record["request_id"] for record in records) == accepted_ids
    assert_rows_equal(
        results_df,
        [
            (record["request_id"], *row.values())
            for record in records
            for row in record["document"]["data"]
        ],
    )
    rejected_df = spark.read.parquet(f"{tmp_path}/refusals").where(
        "message IS NOT NULL"
    )
    assert_rows_equal(
        rejected_df.drop("message"),
        [item for item in status_by_id.items() if item[1] != "ok"],
    )
    stored_bytes = sum(
        part.stat().st_size for part in (tmp_path / "documents").iterdir()
    )
    assert stored_bytes < len(json.dumps(records)) / 3


def test_large_batch_does_not_shuffle_sector_rows(spark, capsys):
    codes = [f"{i:05d}" for i in range(20)]
    trade_rows = [("Imports", 2023, "A", code, 1.0) for code in codes]
    trade_rows += [("Imports", 2023, "B", code, 3.0) for code in codes]
    sector_maps_df = parse_sector_maps(
        mapping_to_document(spark, {f'"{code}"': [code] for code in codes})
    )
    accepted_df = spark.range(3000).selectExpr(
        *(
            "id AS request_id",
            "array('A', 'B') AS names",
            "false AS is_world",
            "2023L AS year",
        ),
        *(
            "nullif(id % 2, 0) AS scenario_id",
            "'map' AS map_file",
            "true AS exempt_intermediates",
        ),
    )
    results_df = compute_request_results(
        materialize(accepted_df),
        table(spark, schemas.TRADE_SCHEMA, trade_rows).selectExpr(
            "*", "false AS is_exempt"
        ),
        table(spark, schemas.CONCORDANCE_SCHEMA, [(code, code) for code in codes]),
        sector_maps_df.drop("map_file").selectExpr("*", "'map' AS map_file"),
        table(
            spark, SCENARIO_SCHEMA, [(1, "Imports", "A", code, 8.0) for code in codes]
        ),
    )
    assert sorted(results_df.collect()) == [
        (
            request_id,
            "Imports",
            2023,
            "AGG_COUNTRY",
            f'"{code}"',
            4.0,
            2.0 if request_id % 2 else 100.0,
        )
        for request_id in range(3000)
        for code in codes
    ]
    results_df.explain("formatted")
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage.*rowCount=([\d.E+]+)", capsys.readouterr().out
    )
    assert 0 < sum(map(float, shuffle_row_counts)) < 3000 * len(codes) / 4


def test_rejection_messages_include_invalid_values(spark, odd_dir):
    landing = Landing(spark, odd_dir)
    scenarios = [
        (1, "Transit", "WORLD", "010121", 1.0),
        (2, "Imports", "VELMORA", "010121", 1.0),
        (2, "Imports", "ORUNDEL", "010121", 1.0),
        (3, "Imports", "WORLD", "10121", 1.0),
        *[(4, "Imports", "WORLD", "010121", 1.0)] * 2,
        *[(5, "Imports", name, "010121", 1.0) for name in [*MANY_PARTNERS, "ZEDLAND"]],
    ]
    cases = [
        ("WORLD", "2022,2023", None, None, "bad_year", "2022,2023"),
        ("VELMORA,NOWHERE", "2023", None, None, "unknown_partner", "[NOWHERE]"),
        ("WORLD", "1990", None, None, "unknown_year", "1990"),
        ("WORLD", "2023", 77, None, "unknown_scenario", "77"),
        ("WORLD", "2023", 1, None, "bad_direction", "[Transit]"),
        ("VELMORA", "2023", 2, None, "foreign_partner", "[ORUNDEL]"),
        (",".join(MANY_PARTNERS), "2023", 5, None, "foreign_partner", "[ZEDLAND]"),
        ("WORLD", "2023", 3, None, "bad_code", "[10121]"),
        ("WORLD", "2023", 4, None, "repeated_key", "[Imports/WORLD/010121]"),
        ("WORLD", "2023", None, "gone.json", "bad_map", "gone.json"),
    ]
    requests = [
        (i, partners, None, *rest[:3], None)
        for i, (partners, *rest) in enumerate(cases)
    ]
    extra_trade_rows = [
        ("Imports", 2023, name, "010121", 1.0) for name in MANY_PARTNERS
    ]
    validated_df = check_requests(
        table(spark, schemas.REQUESTS_SCHEMA, requests),
        landing.trade().union(table(spark, schemas.TRADE_SCHEMA, extra_trade_rows)),
        table(spark, SCENARIO_SCHEMA, scenarios),
        landing.map_documents(),
    )
    invalid_values_df = validated_df.selectExpr(
        "status", "substring_index(message, ': ', -1)"
    )
    assert_rows_equal(invalid_values_df, [case[-2:] for case in cases])


def test_offending_rows_list_all_violations(spark):
    rows = [(1, "Imports", "WORLD", "010121", None), *[(1, None, None, "1", 2.0)] * 2]
    violations = ["bad_code", "bad_direction", "no_partner", "repeated_key"]
    audit = ScenarioAudit(table(spark, SCENARIO_SCHEMA, rows))
    assert_rows_equal(audit.offending_rows(), [(*rows[1], violations)] * 2)
