"""Test text metrics against a pure-Python reference, and policies against individual rules."""

from collections import Counter
from dataclasses import replace

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from sectorflow.errors import RefusedInput
from sectorflow.llm import quality
from sectorflow.llm.measurements import measure
from sectorflow.llm.queries import quality_verdicts, read_table
from tests.llm.texts import EDGE_CASE_ROWS, documents, generate_text, words_of
from tests.support import as_tuples, assert_rows_equal

# Synthetic low-quality texts, keyed by the rule each one should fail.
WORDS = generate_text(0).split()
LOW_QUALITY_TEXTS = {
    quality.TOO_SHORT: generate_text(1, 19),
    quality.REPEATED_PASSAGES: f"{generate_text(2, 20)} {generate_text(3, 20)} {generate_text(2, 20)}",
    quality.MANY_SYMBOLS: "$ ".join(WORDS),
    quality.EXCESSIVE_UPPERCASE: generate_text(4).upper(),
    quality.HIGH_TOP_WORD_RATIO: " again ".join(WORDS),
    quality.MOSTLY_REPEATED_LINES: generate_text(5) + "\nread more" * 4,
    quality.REPEATED_LINES: generate_text(6) + "\nread more" * 2,
    quality.FEW_LETTERS: " ".join([*WORDS, *map(str, range(100, 120))]),
    quality.MANY_DIGITS: " ".join(f"no{number}" for number in range(1000, 1040)),
    quality.WORD_LENGTH_OUT_OF_RANGE: " ".join(word * 3 for word in WORDS),
    quality.LOW_LEXICAL_DIVERSITY: " ".join(word[:2] + "ll" for word in WORDS),
}
TWO_WARNINGS_TEXT = (
    LOW_QUALITY_TEXTS[quality.WORD_LENGTH_OUT_OF_RANGE] + "\nread more" * 2
)
CORPUS = [*LOW_QUALITY_TEXTS.values(), TWO_WARNINGS_TEXT, generate_text(7, 20)]


def plain_measurements(text):
    words = words_of(text)
    lines = [line for line in text.split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeat_starts = (
        start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1
    )
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map(text.count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {start + offset for start in repeat_starts for offset in range(8)}
        ),
        "n_lines": len(lines),
        "n_digits": sum(map(text.count, "0123456789")),
        "n_letter_words": sum(any(map(str.isalpha, word)) for word in words),
        "n_capital_words": sum(map(str.isupper, words)),
        "n_distinct_words": len(set(words)),
        "n_top_word": max(Counter(words).values(), default=0),
    }


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("ledger"))
    return quality.Ledger.record(documents(spark, enumerate(CORPUS)), path)


TEXT_FRAGMENTS = [
    "a ",
    "a b a b ",
    "a a a a a ",
    "É",
    "7",
    "#",
    "\n",
    "\r\n",
    "\x0b",
    "\xa0",
    "😀",
]


@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join), max_size=4
    )
)
def test_measurements_match_reference(texts):
    assert measure(pa.array(texts, pa.string())).to_pylist() == list(
        map(plain_measurements, texts)
    )


def test_sample_verdicts_match_reference_and_labels(
    spark, sample_dir, defined_on_sample
):
    verdicts_df = quality_verdicts(spark, sample_dir)
    expected = defined_on_sample("text_measurements")
    assert_rows_equal(verdicts_df.select(expected.column_names), expected)
    assert verdicts_df.where("base_failed AND kept").isEmpty()
    labels_df = read_table(spark, sample_dir, "labels")
    labelled_df = verdicts_df.where("NOT base_failed").join(labels_df, "doc_id")
    assert labelled_df.selectExpr("avg(int(int(kept) = quality))").first()[0] >= 0.95


def test_each_rule_sets_failure_bit_and_one_warning_is_allowed(spark, ledger):
    failure_bits = dict(as_tuples(ledger.entries.select("doc_id", "failure_bits")))
    assert (
        all(
            failure_bits[doc_id] >> rule.bit & 1
            for doc_id, rule in enumerate(LOW_QUALITY_TEXTS)
        )
        and not failure_bits[12]
    )
    docs = documents(spark, enumerate(CORPUS))
    expected_ids = list(zip([6, 7, 8, 9, 10, 12]))
    assert_rows_equal(ledger.verdicts().where("kept").select("doc_id"), expected_ids)
    assert_rows_equal(ledger.apply(docs).select("doc_id"), expected_ids)
    assert_rows_equal(quality.drop_low_quality(docs).select("doc_id"), expected_ids)


def test_ablation_matches_reevaluating_policy_without_rule(ledger):
    policy = quality.CURRENT_POLICY
    rules_by_name = {rule.name: rule for rule in quality.RULES}

    def count_kept(policy):
        return ledger.verdicts(policy).where("kept").count()

    ablations = ledger.ablations().collect()
    assert {row.rule for row in ablations} == set(rules_by_name)
    for row in ablations:
        ablated_rules = {rules_by_name[row.rule]}
        fatal = {*policy.fatal} - ablated_rules
        warnings = {*policy.warnings} - ablated_rules
        relaxed_policy = replace(policy, fatal=fatal, warnings=warnings)
        assert row.n_regained == count_kept(relaxed_policy) - 6
        assert row.always_with & row.ever_with & quality.rules_to_bitmask(ablated_rules)
    changes_df = ledger.changes(quality.BASE_POLICY, policy)
    assert_rows_equal(
        changes_df, [(True, True, 6), (True, False, 5), (False, False, 2)]
    )


def test_edge_case_rows_are_evaluated_independently(odd_docs, tmp_path):
    entries_df = quality.Ledger.record(odd_docs, str(tmp_path)).entries
    expected = [
        (row[0], *plain_measurements(row[1] or "").values()) for row in EDGE_CASE_ROWS
    ]
    assert_rows_equal(entries_df.drop("text_hash", "failure_bits"), expected)
    filtered_df = quality.drop_low_quality(odd_docs)
    assert filtered_df.columns == odd_docs.columns
    expected_rows = [row for row in EDGE_CASE_ROWS if len(words_of(row[1])) >= 20]
    assert_rows_equal(filtered_df.select("doc_id", "text", "source"), expected_rows)


def test_filter_plan_measures_once_without_shuffle(no_docs, capsys):
    filtered_df = quality.drop_low_quality(no_docs)
    filtered_df.explain()
    plan = capsys.readouterr().out
    assert (
        filtered_df.isEmpty()
        and plan.count("in_slices(") == 1
        and "Exchange" not in plan
    )


def test_rejects_duplicate_rule_bits(no_docs, tmp_path):
    with pytest.raises(RefusedInput, match="bit of its own"):
        quality.Ledger.record(
            no_docs,
            str(tmp_path),
            [quality.EXCESSIVE_UPPERCASE, quality.EXCESSIVE_UPPERCASE],
        )
