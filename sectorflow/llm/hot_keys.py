"""Salted equi-join for skewed join keys."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from sectorflow.operators.join_sides import with_shuffle_hint
from sectorflow.session import get_partition_count


def join_salted(
    skewed_df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``lookup_df`` to a materialized ``skewed_df``, salting hot keys across partitions.

    Each key gets one salt bucket (``lane``) per average partition's worth of its rows, and its
    lookup rows are replicated to every bucket. There are always fewer hot keys than partitions,
    which bounds the size of the broadcast hot key list.
    """
    n_partitions = get_partition_count(skewed_df.sparkSession)
    rows_per_partition = skewed_df.count() // n_partitions + 1
    salt_counts = skewed_df.groupBy(key).agg(
        ceil(count("*") / rows_per_partition).alias("n_lanes")
    )
    hot_keys = broadcast(salt_counts.where("n_lanes > 1"))
    n_salts = coalesce("n_lanes", lit(1))
    salted = skewed_df.join(hot_keys, key, "left").select(
        *skewed_df.columns, pmod(xxhash64(*skewed_df.columns), n_salts).alias("lane")
    )
    replicated = lookup_df.join(hot_keys, key, "left").select(
        *lookup_df.columns,
        explode(sequence(lit(0).cast("bigint"), n_salts - 1)).alias("lane")
    )
    return salted.join(with_shuffle_hint(replicated), [key, "lane"], how).drop("lane")
