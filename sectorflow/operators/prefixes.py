"""Longest-prefix matching as an equi-join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def longest_prefix_join(
    codes: DataFrame,
    lookup: DataFrame,
    *,
    code: str,
    prefix: str,
    position: str,
    label: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Label each distinct code by its longest matching prefix; the highest position breaks ties.

    Returns ``*by, code, prefix, label``, with at most one row per code in each ``by`` group of
    ``lookup``; unmatched codes are dropped. A ``startswith`` join would compare every code with
    every lookup row, so each code is instead exploded into its prefixes, including the empty one.
    """
    lengths = codes.selectExpr(
        code, f"explode(sequence(0, length({code}))) AS prefix_length"
    )
    candidates = lengths.selectExpr("*", f"left({code}, prefix_length) AS {prefix}")
    best_match = expr(
        f"max(struct(prefix_length, {position}, {prefix}, {label})) AS best"
    )
    matched = candidates.join(lookup, prefix).groupBy(*by, code).agg(best_match)
    return matched.select(*by, code, f"best.{prefix}", f"best.{label}")
