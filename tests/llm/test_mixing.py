"""Test source mixing against a reference allocation, and the source proportions of every prefix."""

from collections import Counter

import pytest

from sectorflow.llm import mixing
from sectorflow.llm.queries import source_mix, plan_standard_mix
from tests.llm.texts import EDGE_CASE_ROWS, documents, generate_text, words_of
from tests.support import as_tuples, assert_rows_equal, table

WEIGHTS_SCHEMA = "source string, weight double"
# Sorted by code point, null last. The first and fourth sources are too small to fill their shares.
N_DOCS = {"B": 3, "a": 300, "ｚ": 40, "𝔸": 55, None: 60}
SOURCES = [source for source, n_docs in N_DOCS.items() for _ in range(n_docs)]
ROWS = [(n, generate_text(n, 1 + n % 9), source) for n, source in enumerate(SOURCES)]


def reference_targets(sizes, weights):
    targets = {}
    while True:
        uncapped = [source for source in sizes if source not in targets]
        words_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            map(weights.get, uncapped)
        )
        capped = {
            s: 3.0 * sizes[s]
            for s in uncapped
            if words_per_weight * weights[s] > 3 * sizes[s]
        }
        if not capped:
            return targets | {
                source: words_per_weight * weights[source] for source in uncapped
            }
        targets |= capped


def get_source_sizes(rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(words_of(text))
    return sizes


@pytest.fixture(scope="module")
def mix(spark, many_partitions):
    return plan_standard_mix(documents(spark, ROWS))


@pytest.fixture(scope="module")
def targets():
    return reference_targets(get_source_sizes(ROWS), dict(zip(N_DOCS, [5, 2, 1, 5, 2])))


def test_each_source_is_within_a_few_documents_of_its_target(mix, targets):
    report = mix.report().toArrow()
    sizes = get_source_sizes(ROWS)
    by_source = report.group_by(["source", "source_size", "target"]).aggregate(
        [("taken", "sum")]
    )
    assert_rows_equal(
        by_source.drop_columns("taken_sum"), [(s, sizes[s], targets[s]) for s in sizes]
    )
    assert all(
        abs(sampled_words - target) <= 18
        for *_, target, sampled_words in as_tuples(by_source)
    )
    assert 0 <= sizes.total() - sum(report["taken"].to_pylist()) < 9
    for row in report.to_pylist():
        n_passes = row["taken"] / row["size"]
        assert (
            n_passes in (0, 1, 2, 3)
            and abs(n_passes - row["target"] / row["source_size"]) <= 1
        )


def test_every_prefix_matches_target_proportions_and_sources_are_shuffled(
    spark, mix, targets
):
    mixed_rows = as_tuples(mix.documents(documents(spark, ROWS)))
    sampled_words = Counter()
    for _, text, source in mixed_rows:
        sampled_words[source] += len(words_of(text))
        progress = sampled_words.total() / sum(targets.values())
        assert all(
            abs(sampled_words[source] - progress * targets[source]) <= 18
            for source in targets
        )
    doc_ids = [doc_id for doc_id, _, source in mixed_rows if source == "a"]
    assert doc_ids != sorted(doc_ids) and max(doc_ids) - min(doc_ids) > 250


def test_mix_is_independent_of_row_order_and_partitioning(spark, mix):
    assert_rows_equal(
        plan_standard_mix(documents(spark, ROWS[::-1]).repartition(3)).report(),
        mix.report(),
    )


def test_oversized_budget_samples_weighted_sources_up_to_max_passes(spark, mix):
    weights = [
        ("B", 1.0),
        ("B", None),
        (None, 2.0),
        ("a", 0.0),
        ("ｚ", float("nan")),
        ("x", 1.0),
    ]
    mix_plan = mixing.plan_mix(
        mix.inventory, table(spark, WEIGHTS_SCHEMA, weights), 10**9, max_passes=2
    )
    passes_df = mix_plan.report().selectExpr("source", "taken DIV size").distinct()
    assert_rows_equal(passes_df, [("B", 2), (None, 2), ("a", 0), ("ｚ", 0), ("𝔸", 0)])


def test_edge_case_rows_are_all_reported_and_never_truncated(odd_docs):
    mix_plan = plan_standard_mix(odd_docs)
    report = mix_plan.report().toArrow()
    assert_rows_equal(
        report.select(["doc_id", "size"]),
        [(n, len(words_of(t))) for n, t, _ in EDGE_CASE_ROWS],
    )
    mixed_df = mix_plan.documents(odd_docs, in_order=False)
    assert mixed_df.columns == odd_docs.columns
    rows = as_tuples(mixed_df.select("doc_id", "text", "source"))
    assert get_source_sizes(rows).total() == sum(report["taken"].to_pylist()) > 0
    assert set(rows) <= {row for row in EDGE_CASE_ROWS if words_of(row[1])}


def test_handles_empty_corpus_or_null_text(spark, no_docs):
    assert plan_standard_mix(no_docs).report().isEmpty()
    report_df = plan_standard_mix(documents(spark, [(1, None, "a")])).report()
    assert_rows_equal(report_df, [(1, 0, 0, 0.0, 0, "a", None)])


def test_source_mix_plan_has_no_python_operators(spark, sample_dir, capsys):
    source_mix(spark, sample_dir).explain()
    plan = capsys.readouterr().out
    assert not any(
        operator in plan for operator in ("Python", "Arrow", "Pandas", "ExistingRDD")
    )
