"""Tests for the physical plan properties that keep jobs efficient on large inputs."""

import re

import pytest

from sectorflow import Landing
from sectorflow.queries import QUERIES

SINGLE_PLAN_QUERIES = [
    "bound_rate_breaches",
    "calibrate_tariff_cut",
    "count_extreme_sectors",
    "cpc_trade_tariffs",
    "intermediate_effect",
    "mapping_coverage",
    "overlap_double_counting",
    "recover_revised_codes",
    "sector_crosswalk",
    "sector_end_use_split",
    "sector_map_audit",
    "top_partners_by_sector",
    "top_tariff_contributors",
]


def get_query_plan(df, capsys, mode="formatted"):
    df.explain(mode)
    return capsys.readouterr().out


@pytest.mark.parametrize("name", SINGLE_PLAN_QUERIES)
def test_plan_scans_lines_once_prunes_descriptions_and_avoids_slow_operators(
    spark, odd_dir, capsys, name
):
    plan = get_query_plan(QUERIES[name](spark, odd_dir), capsys)
    (read_schema,) = re.findall(r"ReadSchema: (.*value_sr.*)", plan)
    assert "commodity_desc" not in read_schema
    assert not re.search("Cartesian|NestedLoop|Python|SinglePartition", plan)


def test_plan_pushes_down_year_and_partner_filters_and_parses_amounts_once(
    spark, odd_dir, capsys
):
    plan = get_query_plan(Landing(spark, odd_dir).trade([2023], ["VELMORA"]), capsys)
    (pushed_filters,) = re.findall("PushedFilters: .*", plan)
    assert (
        "EqualTo(trd_yr,2023)" in pushed_filters
        and "EqualTo(country_desc_en,VELMORA)" in pushed_filters
    )
    assert plan.count("replace(value_sr") == 1


def test_aqe_broadcasts_small_classification_tables(spark, sample_dir, capsys):
    landing = Landing(spark, sample_dir)
    result_df = landing.model(landing.applied_schedule()).world(landing.trade())
    result_df.collect()
    final_plan = get_query_plan(result_df, capsys, "simple").split(
        "== Initial Plan =="
    )[0]
    assert "isFinalPlan=true" in final_plan and "SortMergeJoin" not in final_plan
