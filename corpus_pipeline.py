"""Five-stage pipeline that converts raw documents into training tokens.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables.
All but the last return complete rows of ``docs`` and preserve its schema. Null text is treated as
empty, a null id or source is treated as a regular value, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from sectorflow.llm.decontamination import drop_contaminated
from sectorflow.llm.quality import drop_low_quality
from sectorflow.llm.queries import (
    read_table,
    plan_standard_mix,
    write_standard_token_files,
)
from sectorflow.llm.simhash import drop_near_duplicates
from sectorflow.session import build_session
from sectorflow.sources.scratch import expiring_steps, new_scratch_path
from sectorflow.sources.tables import store


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the current quality policy, including those with no words."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each group of exact and near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the standard source mix, emitting each row zero to three times."""
    return plan_standard_mix(docs).documents(docs, in_order=False)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write all rows, including duplicates, to token files by ascending id; return the index."""
    return write_standard_token_files(docs, output).documents()


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, writing each result as Parquet for the next stage to read.

    Each stage writes to its own subdirectory of ``output``; token files go in ``tokens``.
    """
    output = output or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        options = {"output": f"{output}/tokens"} if stage is write_tokens else {}
        with expiring_steps(spark):
            docs = store(stage(spark, docs, sf_dir, **options), f"{output}/{name}")
    return docs


def main() -> None:
    """Run the pipeline from the command line or with spark-submit."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="the folder for each stage's result and the token files"
    )
    args = parser.parse_args()
    run(build_session(), args.tables, args.output)


if __name__ == "__main__":
    main()
