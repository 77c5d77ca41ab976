"""Document quality rules, with failures recorded as a bitmask.

Texts are scanned once. The ledger stores each document's metrics and one bit for each rule that
it fails. Policies and ablations are then bitwise operations on that narrow table.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_count,
    bit_or,
    col,
    expr,
    inline,
    lit,
    struct,
    when,
)

from sectorflow.errors import RefusedInput
from sectorflow.llm.corpus import document_key, exclude_documents
from sectorflow.llm.measurements import compute_measurements
from sectorflow.sources.tables import store


@dataclass(frozen=True)
class QualityRule:
    """A SQL failure predicate on the metrics. Ledgers store only ``bit``, so never reuse one."""

    bit: int
    name: str
    fails_if: str


TOO_SHORT = QualityRule(0, "too_short", "n_words < 20")
REPEATED_PASSAGES = QualityRule(
    1, "repeated_passages", "100 * n_repeat_words > 30 * n_words"
)
MANY_SYMBOLS = QualityRule(2, "many_symbols", "100 * n_symbols > 10 * n_words")
EXCESSIVE_UPPERCASE = QualityRule(3, "shouting", "100 * n_capital_words > 50 * n_words")
HIGH_TOP_WORD_RATIO = QualityRule(
    4, "one_word_dominates", "100 * n_top_word > 30 * n_words"
)
MOSTLY_REPEATED_LINES = QualityRule(
    5, "mostly_repeated_lines", "100 * n_dup_lines > 50 * n_lines"
)
REPEATED_LINES = QualityRule(6, "repeated_lines", "100 * n_dup_lines > 30 * n_lines")
FEW_LETTERS = QualityRule(7, "few_letters", "100 * n_letter_words < 80 * n_words")
MANY_DIGITS = QualityRule(8, "many_digits", "100 * n_digits > 50 * word_chars")
WORD_LENGTH_OUT_OF_RANGE = QualityRule(
    9, "odd_word_length", "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"
)
LOW_LEXICAL_DIVERSITY = QualityRule(
    10, "little_variety", "n_distinct_words * n_distinct_words < 4 * n_words"
)

RULES = (
    TOO_SHORT,
    REPEATED_PASSAGES,
    MANY_SYMBOLS,
    EXCESSIVE_UPPERCASE,
    HIGH_TOP_WORD_RATIO,
    MOSTLY_REPEATED_LINES,
    REPEATED_LINES,
    FEW_LETTERS,
    MANY_DIGITS,
    WORD_LENGTH_OUT_OF_RANGE,
    LOW_LEXICAL_DIVERSITY,
)


def rules_to_bitmask(rules: Iterable[QualityRule]) -> int:
    """Return a bitmask with the bit of each given rule set."""
    return sum({1 << rule.bit for rule in rules})


@dataclass(frozen=True)
class QualityPolicy:
    """Rejects documents that fail any ``fatal`` rule or more than ``tolerated`` ``warnings``."""

    version: str
    fatal: Sequence[QualityRule]
    warnings: Sequence[QualityRule] = ()
    tolerated: int = 0

    def keeps(self, failure_bits: Column | str = "failure_bits") -> Column:
        """Return a boolean column that is true when the failure bits pass this policy."""
        bits = col(failure_bits) if isinstance(failure_bits, str) else failure_bits
        n_warnings = bit_count(bits.bitwiseAND(rules_to_bitmask(self.warnings)))
        return (bits.bitwiseAND(rules_to_bitmask(self.fatal)) == 0) & (
            n_warnings <= self.tolerated
        )


BASE_POLICY = QualityPolicy("1", fatal=(TOO_SHORT, REPEATED_PASSAGES))
CURRENT_POLICY = QualityPolicy(
    "2",
    fatal=(
        *BASE_POLICY.fatal,
        MANY_SYMBOLS,
        EXCESSIVE_UPPERCASE,
        HIGH_TOP_WORD_RATIO,
        MOSTLY_REPEATED_LINES,
    ),
    warnings=(
        REPEATED_LINES,
        FEW_LETTERS,
        MANY_DIGITS,
        WORD_LENGTH_OUT_OF_RANGE,
        LOW_LEXICAL_DIVERSITY,
    ),
    tolerated=1,
)


def _entries(
    docs: DataFrame, passthrough_cols: Sequence[Column], rules: Sequence[QualityRule]
) -> DataFrame:
    bits = [rule.bit for rule in rules]
    if len(set(bits)) < len(bits) or not set(bits) <= set(range(63)):
        raise RefusedInput("Each rule needs a bit of its own, from 0 to 62.")
    bit_exprs = [f"if({rule.fails_if}, {1 << rule.bit}L, 0L)" for rule in rules]
    metrics_df = docs.select(
        *passthrough_cols, compute_measurements().alias("measured")
    )
    flattened_df = metrics_df.select(*metrics_df.columns[:-1], "measured.*")
    return flattened_df.withColumn("failure_bits", expr(" | ".join(["0L", *bit_exprs])))


@dataclass(frozen=True)
class Ledger:
    """Quality results for every corpus row: ``doc_id, text_hash``, metrics and ``failure_bits``."""

    entries: DataFrame

    @classmethod
    def record(
        cls, docs: DataFrame, path: str, rules: Sequence[QualityRule] = RULES
    ) -> "Ledger":
        """Evaluate every rule once and write the results. Texts with no words are too short."""
        return cls(store(_entries(docs, document_key(), rules), path))

    def verdicts(self, policy: QualityPolicy = CURRENT_POLICY) -> DataFrame:
        """Return the entries with ``kept`` and ``policy_version`` columns added."""
        return self.entries.withColumns(
            {"kept": policy.keeps(), "policy_version": lit(policy.version)}
        )

    def apply(
        self, docs: DataFrame, policy: QualityPolicy = CURRENT_POLICY
    ) -> DataFrame:
        """Filter out the rows of ``docs`` that the ledger records as failing the policy."""
        return exclude_documents(docs, self.entries.where(~policy.keeps()))

    def ablations(self, policy: QualityPolicy = CURRENT_POLICY) -> DataFrame:
        """Return ablation statistics for each policy rule that at least one document fails.

        ``n_failed`` documents fail the rule, and ``n_regained`` would pass if it alone were
        removed. ``always_with`` and ``ever_with`` are the bitwise AND and OR of the failing
        documents' failure bits.
        """
        rule_structs = [
            struct(
                lit(rule.name).alias("rule"),
                lit(1 << rule.bit).cast("long").alias("bit"),
            )
            for rule in (*policy.fatal, *policy.warnings)
        ]
        exploded_df = self._patterns().select("*", inline(array(rule_structs)))
        is_regained = ~policy.keeps() & policy.keeps(expr("failure_bits & ~bit"))
        return (
            exploded_df.where("failure_bits & bit != 0")
            .groupBy("rule")
            .agg(
                F.sum("count").alias("n_failed"),
                F.sum(when(is_regained, col("count")).otherwise(0)).alias("n_regained"),
                bit_and("failure_bits").alias("always_with"),
                bit_or("failure_bits").alias("ever_with"),
            )
        )

    def changes(
        self, old_policy: QualityPolicy, new_policy: QualityPolicy
    ) -> DataFrame:
        """Count documents by outcome under two policies: ``kept_before, kept_after, n_docs``."""
        outcome_cols = old_policy.keeps().alias(
            "kept_before"
        ), new_policy.keeps().alias("kept_after")
        return (
            self._patterns().groupBy(*outcome_cols).agg(F.sum("count").alias("n_docs"))
        )

    def _patterns(self) -> DataFrame:
        return self.entries.groupBy("failure_bits").count()


def drop_low_quality(
    docs: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Return the full rows that pass the policy. Rules are evaluated inline, with no shuffle."""
    rules = (*policy.fatal, *policy.warnings)
    entries_df = _entries(docs, [struct("*").alias("document")], rules)
    return entries_df.where(policy.keeps()).select("document.*")
