"""Weighted sampling of import lines, for quickly previewing any sector mapping."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from sectorflow.functions.numbers import log_bucket
from sectorflow.operators.allocation import sum_allocated
from sectorflow.operators.fan_out import replicate_rows, repartition_for_fan_out
from sectorflow.operators.join_sides import broadcast_if_small
from sectorflow.operators.tariffs import filter_imports
from sectorflow.sources.scratch import materialize

# Threshold histogram resolution: a sample falls at most about 1% short of its target size.
BUCKETS_PER_DOUBLING = 64
COPIES_PER_BLOCK = 10_000


def _number_duplicates(lines: DataFrame) -> DataFrame:
    """Add a ``copy_no`` column that distinguishes duplicate rows, independent of row order.

    Duplicates are counted and then exploded in blocks, which spreads a heavily duplicated line
    across many tasks to avoid skew.
    """
    blocks = materialize(
        lines.groupBy(lines.columns)
        .agg(expr("count(*) AS n_copies"))
        .selectExpr(
            "*", f"explode(sequence(1L, n_copies, {COPIES_PER_BLOCK}L)) AS first"
        )
    )
    repartitioned = blocks.where("first = 1").union(
        repartition_for_fan_out(blocks.where("first > 1"), "line_id", "first")
    )
    block_end = f"least(first + {COPIES_PER_BLOCK - 1}, n_copies)"
    return repartitioned.selectExpr(
        *lines.columns, f"explode(sequence(first, {block_end})) AS copy_no"
    )


def sample_imports(
    valid_lines: DataFrame, size: int = 25_000, seed: int = 0
) -> DataFrame:
    """Sample at most ``size`` positive import lines per year, each with a sampling ``weight``.

    Uses priority sampling (Duffield, Lund and Thorup, 2007): a line's priority is its amount
    divided by a uniform draw, and lines above a threshold are selected. Large lines are always
    included, every line has a nonzero inclusion probability, and summed weights give an unbiased
    estimate of any subtotal. The threshold comes from a histogram instead of a sort, and draws
    from a hash of ``line_id``, so neither row order nor task retries change the sample. Duplicate
    lines are sampled independently.

    Each row also includes ``n_lines``, the exact population size for its year.
    """
    uniform_draw = f"(shiftrightunsigned(xxhash64(line_id, copy_no, {seed:d}), 11) + 1) / pow(2, 53)"
    population = filter_imports(valid_lines).where("value > 0")
    lines = _number_duplicates(
        population.select("year", "line_id", "product_code", "value")
    )
    priority = log_bucket(expr(f"value / ({uniform_draw})"), BUCKETS_PER_DOUBLING)
    lines = lines.withColumn("priority", priority)
    priority_window = Window.partitionBy("year").orderBy(desc("priority"))
    thresholds = materialize(
        lines.groupBy("year", "priority")
        .agg(expr("count(*) AS n"))
        .withColumn("n_from_top", F.sum("n").over(priority_window))
        .groupBy("year")
        .agg(
            expr(f"max(if(n_from_top > {size:d}, priority + 1, NULL)) AS threshold"),
            expr("sum(n) AS n_lines"),
        )
    )
    weight = f"greatest(value, pow(2, threshold / {BUCKETS_PER_DOUBLING})) AS weight"
    return (
        lines.join(broadcast_if_small(thresholds), "year")
        .where("threshold IS NULL OR priority >= threshold")
        .selectExpr("year", "line_id", "product_code", "value", weight, "n_lines")
    )


def estimate_sector_shares(
    sample: DataFrame, links: DataFrame, sectors: DataFrame
) -> DataFrame:
    """Estimate each sector's share of yearly imports; 0 if no sampled line maps to the sector."""
    year_totals = sample.groupBy("year", "n_lines").agg(
        expr("count(*) AS n_sampled"), expr("sum(weight) AS year_weight")
    )
    sector_weights = sum_allocated(sample, links, ["year"], weight=F.sum("weight"))
    return (
        replicate_rows(year_totals, sectors)
        .join(sector_weights, ["year", "sam"], "left")
        .selectExpr(
            "year",
            "sam",
            "coalesce(weight / year_weight, 0D) AS share",
            "n_lines",
            "n_sampled",
        )
    )
