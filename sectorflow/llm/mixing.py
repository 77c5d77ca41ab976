"""Mix sources to target weights by weighted fair queueing, using only DataFrame operations.

Each source is a queue of its documents in random order, reshuffled on every pass. A document's
*virtual finish time* is the cumulative word count of its queue up to and including it, divided by
the source's share. Sorting by finish time interleaves the queues so that every prefix of the mix
has the target proportions. The mix ends when the word budget is exhausted.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    expr,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    struct,
    xxhash64,
)

from sectorflow.errors import RefusedInput
from sectorflow.llm.corpus import WORD_PATTERN, document_key
from sectorflow.llm.hot_keys import join_salted
from sectorflow.llm.prefix_sums import with_prefix_sums
from sectorflow.operators.join_sides import with_shuffle_hint
from sectorflow.sources.scratch import materialize


def _source_key() -> Column:
    """Build a null-safe join and sort key for ``source``; null is its own source and sorts last."""
    source = col("source").cast("string")
    return struct(source.isNull().alias("is_null"), source.alias("source")).alias(
        "queue"
    )


def _sampling_unit_key() -> Column:
    """Build the key under which rows with the same id, text and source are sampled as one unit."""
    return struct(*document_key(), col("source").cast("string").alias("source")).alias(
        "unit"
    )


@dataclass(frozen=True)
class Inventory:
    """Per-document word counts, the only corpus data needed to plan a mix."""

    units: DataFrame

    @classmethod
    def of(cls, docs: DataFrame) -> "Inventory":
        """Count the words in ``doc_id, text, source`` rows. Null text counts as 0 words."""
        word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast(
            "bigint"
        )
        doc_sizes = docs.select(
            _sampling_unit_key(), _source_key(), word_count.alias("size")
        )
        return cls(
            materialize(
                doc_sizes.groupBy(doc_sizes.columns).agg(count("*").alias("n_rows"))
            )
        )

    def sources(self) -> DataFrame:
        """Return the total word count per source as ``source, source_size``."""
        return self.units.groupBy("queue.source").agg(
            expr("sum(size * n_rows) AS source_size")
        )


def assign_cyclic_weights(sources: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return ``source, weight``, assigning ``cycle`` round-robin in code point order, nulls last."""
    source_names = sources.select("source")
    ranked = with_prefix_sums(
        source_names, [asc_nulls_last("source")], {"rank": lit(1)}
    )
    weight = lit([float(weight) for weight in cycle])[
        (col("rank") % len(cycle)).cast("int")
    ]
    return ranked.select("source", weight.alias("weight"))


def _allocate_source_budgets(
    sources: DataFrame, weights: DataFrame, budget: float, max_passes: int
) -> DataFrame:
    """Split the budget by weight, capped at ``max_passes``, into ``queue, source_size, target``.

    Uses water-filling: redistributing the excess converges to ``target = min(cap, level * weight)``.
    Sources reach their caps in order of ``cap / weight``, so the level is the maximum obtained by
    capping any prefix of that order and splitting the remaining budget among the other sources.
    """
    valid_weights = weights.where("weight > 0 AND weight < double('inf')")
    queue_weights = valid_weights.groupBy(_source_key()).agg(
        F.max(col("weight").cast("double")).alias("weight")
    )
    weighted_sources = materialize(
        sources.select(_source_key(), "source_size")
        .join(with_shuffle_hint(queue_weights), "queue", "left")
        .withColumn("cap", col("source_size") * max_passes)
    )
    active_sources = weighted_sources.where("weight IS NOT NULL")
    (total_weight,) = active_sources.agg(F.sum("weight")).first()
    ranked = with_prefix_sums(
        active_sources,
        [expr("cap / weight"), "queue"],
        {"capped": "cap", "capped_weight": "weight"},
    )
    uncapped_weight = greatest(lit(total_weight) - col("capped_weight"), "weight")
    (level,) = ranked.agg(
        F.max((lit(budget) - col("capped")) / uncapped_weight)
    ).first()
    target = least("cap", coalesce(col("weight") * level, lit(0.0)))
    return weighted_sources.select("queue", "source_size", target.alias("target"))


def _compute_finish_times(
    units: DataFrame, targets: DataFrame, max_passes: int, seed: int
) -> DataFrame:
    """Return ``unit, pass_no, words, finish`` for each pass needed to reach a source's target."""
    n_passes = least(floor(col("target") / col("source_size")) + 1, lit(max_passes))
    queues = with_prefix_sums(
        targets.where("target > 0").withColumn("n_passes", n_passes.cast("int")),
        ["queue"],
        {"queue_start": col("source_size") * col("n_passes")},
    )
    passes = join_salted(units.where("size > 0"), queues, "queue").selectExpr(
        *("unit", "queue", "queue_start", "target"),
        "size * n_rows AS words",
        "explode(sequence(1, n_passes)) AS pass_no",
    )
    order_by = ["queue", "pass_no", xxhash64("unit", "pass_no", lit(seed)), "unit"]
    queued = with_prefix_sums(passes, order_by, {"start": "words"})
    return queued.selectExpr(
        "unit", "pass_no", "words", "(start + words - queue_start) / target AS finish"
    )


@dataclass(frozen=True)
class MixPlan:
    """A planned mix. ``schedule`` has ``unit, pass_no, position``, the word offset in the mix."""

    inventory: Inventory
    targets: DataFrame
    schedule: DataFrame

    def report(self) -> DataFrame:
        """Return ``doc_id, size, source_size, target, taken, source, first_position`` per row."""
        sample_stats = self.schedule.groupBy("unit").agg(
            count("*").alias("n_takes"), F.min("position").alias("first_position")
        )
        units = join_salted(self.inventory.units, self.targets, "queue")
        return (
            units.join(with_shuffle_hint(sample_stats), "unit", "left")
            .withColumn("row_no", expr("explode(sequence(1L, n_rows))"))
            .selectExpr(
                *("unit.doc_id", "size", "source_size", "target"),
                "size * coalesce(n_takes, 0) AS taken",
                *("unit.source", "first_position"),
            )
        )

    def documents(self, docs: DataFrame, in_order: bool = True) -> DataFrame:
        """Return each row of ``docs`` once per time it is sampled, in mix order if ``in_order``."""
        keyed_docs = docs.select(_sampling_unit_key(), struct("*").alias("document"))
        sampled = keyed_docs.join(with_shuffle_hint(self.schedule), "unit")
        return (sampled.orderBy("position") if in_order else sampled).select(
            "document.*"
        )


def plan_mix(
    inventory: Inventory,
    weights: DataFrame,
    budget: int | None = None,
    max_passes: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of up to ``budget`` words (default: the corpus size) from ``source, weight`` rows.

    Each document is sampled at most ``max_passes`` times; a source's shortfall is redistributed
    among the others by weight. Sources without a finite positive weight are excluded, and one
    listed more than once uses its maximum weight. Null is treated as a regular source. Documents
    without words are never sampled. Ties in finish time are broken by lowest id, so the mix is
    deterministic for a given seed.
    """
    if max_passes < 1 or (budget is not None and budget < 0):
        raise RefusedInput(
            "A mix needs one pass at least, and a budget that is not negative."
        )
    sources = materialize(inventory.sources())
    if budget is None:
        budget = sources.agg(F.sum("source_size")).first()[0] or 0
    targets = _allocate_source_budgets(sources, weights, budget, max_passes)
    finish_times = _compute_finish_times(inventory.units, targets, max_passes, seed)
    interleaved = with_prefix_sums(
        finish_times, ["finish", "unit"], {"position": "words"}
    )
    schedule = interleaved.where(col("position") + col("words") <= budget)
    return MixPlan(inventory, targets, schedule.select("unit", "pass_no", "position"))
