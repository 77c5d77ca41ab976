"""Test generic operators against brute-force references, with data spread over many partitions."""

import random
import statistics
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import desc, spark_partition_id

from sectorflow.operators.allocation import allocate, assign_sectors, build_class_links
from sectorflow.operators.components import connected_components
from sectorflow.operators.fan_out import replicate_rows, salted_join
from sectorflow.operators.join_sides import broadcast_if_small
from sectorflow.operators.median import exact_medians
from sectorflow.operators.ranking import add_global_row_number, add_group_row_number
from tests.support import as_tuples, assert_rows_equal, table

pytestmark = pytest.mark.usefixtures("many_partitions")

CODE_STRATEGY = st.text("01é", max_size=4)


@given(st.lists(CODE_STRATEGY, max_size=20), st.lists(CODE_STRATEGY, max_size=12))
@settings(max_examples=8, deadline=None, derandomize=True, database=None)
def test_assign_sectors_prefers_longest_prefix_then_last_entry(
    spark, cpc_codes, prefixes
):
    entries = [
        (entry_no, f"S{entry_no}", prefix) for entry_no, prefix in enumerate(prefixes)
    ]
    expected = []
    for cpc in set(cpc_codes):
        matches = [
            (len(p), entry_no, p, sam)
            for entry_no, sam, p in entries
            if cpc.startswith(p)
        ]
        if matches:
            expected.append((cpc, *max(matches)[2:]))
    assigned_df = assign_sectors(
        table(spark, "cpc string", [(cpc,) for cpc in cpc_codes]),
        table(spark, "entry_no bigint, sam string, cpc_prefix string", entries),
    )
    assert_rows_equal(assigned_df, expected)


def test_allocate_gives_each_duplicate_concordance_row_a_share(spark):
    concordance_df = table(
        spark, "hs6 string, cpc string", [("1", "P"), ("1", "P"), ("1", "R")]
    )
    trade_df = table(
        spark, "product_code string, value double", [("1", 90.0), ("2", 5.0)]
    )
    allocated_df = allocate(trade_df, build_class_links(concordance_df), "value")
    assert_rows_equal(allocated_df.select("cpc", "value"), [("P", 60.0), ("R", 30.0)])


def test_row_numbers_are_consecutive_across_partitions(spark):
    df = spark.range(1000).selectExpr(
        "id", "if(id < 900, 'hot', string(id % 3)) AS name"
    )
    global_df = add_global_row_number(df, [desc("id")]).select("id", "place")
    assert_rows_equal(global_df, [(value, 1000 - value) for value in range(1000)])
    per_group_df = add_group_row_number(df, ["name"], ["id"]).select("id", "place")
    assert_rows_equal(
        per_group_df,
        [(n, n + 1 if n < 900 else (n - 900) // 3 + 1) for n in range(1000)],
    )


def test_replicate_rows_with_and_without_members(spark):
    df = table(spark, "rate int", [(1,), (1,), (None,)])
    members_df = table(spark, "name string", [("a",), ("b",)])
    assert_rows_equal(
        replicate_rows(df, members_df), [(r, n) for r in (1, 1, None) for n in "ab"]
    )
    assert replicate_rows(df, members_df.where("name = 'c'")).isEmpty()


@pytest.mark.parametrize(
    ("width", "join"), [(1, "BroadcastHashJoin"), (500, "SortMergeJoin")]
)
def test_broadcast_if_small_respects_size_threshold(spark, capsys, width, join):
    lookup_df = spark.range(10).selectExpr("id", f"repeat('x', {width}) AS text")
    spark.range(5).join(broadcast_if_small(lookup_df, max_bytes=1000), "id").explain()
    assert join in capsys.readouterr().out


def test_salted_join_matches_inner_join_and_spreads_skewed_key(spark):
    left_df = spark.range(900).selectExpr(
        "id", "if(id < 800, 0, nullif(id, 850)) AS key"
    )
    right_df = spark.range(2000).selectExpr("id AS answer", "if(id < 20, 0, id) AS key")
    joined_df = salted_join(left_df, right_df, ["key"])
    assert_rows_equal(joined_df, left_df.join(right_df, "key"))
    partition_counts_df = joined_df.groupBy(spark_partition_id()).count()
    assert max(n for _, n in as_tuples(partition_counts_df)) < joined_df.count() / 2


def test_exact_medians_for_varied_distributions(spark):
    rng = random.Random(3)
    groups = {
        "hot": [rng.lognormvariate(0, 3) for _ in range(5000)],
        "one bucket": [1 + rng.random() / 1e6 for _ in range(1001)],
        "all equal": [7.0] * 600,
        "middle rows far apart": [1.0, 2.0, 1e9, 1e12],
        "zeros": [0.0, 0.0, 5e-324, 1e300],
        "single": [3.0],
    }
    rows = [(name, value) for name in groups for value in groups[name]]
    df = table(
        spark,
        "id int, name string, x double",
        [(n, *row) for n, row in enumerate(rows)],
    )
    assert_rows_equal(
        exact_medians(df, "name", "x"),
        [
            (name, len(group), statistics.median(group))
            for name, group in groups.items()
        ],
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(4)
    chain = rng.sample(range(1000, 1150), 150)
    edges = [
        *zip(chain, chain[1:]),
        *((2500, leaf) for leaf in range(2400, 2600)),
        *((rng.randrange(150), rng.randrange(150)) for _ in range(90)),
    ]
    edges = rng.sample([(str(a), str(b)) for a, b in edges] * 2, 2 * len(edges))
    components = defaultdict(set)
    for a, b in edges:
        merged = components[a] | components[b] | {a, b}
        components.update(dict.fromkeys(merged, merged))
    result_df = connected_components(
        table(spark, "a string, b string", [*edges, ("7", None)])
    )
    assert sorted(as_tuples(result_df)) == sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )
