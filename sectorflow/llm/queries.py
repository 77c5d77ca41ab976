"""Corpus operators run with production settings on a directory of Parquet tables.

The directory contains ``documents`` (``doc_id, text, source``), ``benchmark`` (``item_id, text``)
and ``labels`` (``doc_id, toxic``). Outputs default to the session's shared scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, lower, lpad

from sectorflow.llm import mixing, quality, sharding
from sectorflow.llm.batches import repartition_across_cores
from sectorflow.llm.corpus import doc_id, in_fold
from sectorflow.llm.decontamination import find_contamination
from sectorflow.llm.language_model import (
    EncodedCorpus,
    score_corpus,
    train_language_model,
)
from sectorflow.llm.simhash import find_near_duplicate_groups
from sectorflow.llm.subwords import resolve_tokenizer_path
from sectorflow.llm.token_files import TokenFiles, write_token_files
from sectorflow.llm.toxicity import train_toxicity
from sectorflow.llm.unigrams import UnigramModel
from sectorflow.sources.scratch import new_scratch_path
from sectorflow.sources.tables import store

OUTPUT_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
MODEL_TOKENIZER = "byte_bpe_multi_50k.tiktoken"
LANGUAGE_MODEL_FOLD = 1
TOXICITY_FOLD = 0
SOURCE_WEIGHTS = (5, 2, 1)
N_SHARDS = 24


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_across_cores(read_table(spark, data_dir, "documents"))


def write_standard_token_files(
    docs: DataFrame, output: str | None = None, tokenizer_dir: str | None = None
) -> TokenFiles:
    """Write documents as token files using the production tokenizer and EOS token id."""
    output_dir = output or new_scratch_path(docs.sparkSession, "tokens")
    return write_token_files(
        docs,
        output_dir,
        resolve_tokenizer_path(OUTPUT_TOKENIZER, tokenizer_dir),
        EOS_TOKEN_ID,
    )


def plan_standard_mix(docs: DataFrame) -> mixing.MixPlan:
    """Plan a mix with the corpus's total word count, cycling source weights through 5, 2, 1."""
    inventory = mixing.Inventory.of(docs)
    return mixing.plan_mix(
        inventory, mixing.assign_cyclic_weights(inventory.sources(), SOURCE_WEIGHTS)
    )


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files, and read back each document's location and checksum."""
    docs = read_table(spark, data_dir, "documents")
    return write_standard_token_files(docs, output, tokenizer_dir).documents()


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(_read_documents(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_verdicts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each document's metrics, failure bits and results under the base and current policies.

    Also writes the ``ledger`` and the current policy's ``ablations`` under ``output``.
    """
    output_dir = output or new_scratch_path(spark, "quality")
    ledger = quality.Ledger.record(
        _read_documents(spark, data_dir), f"{output_dir}/ledger"
    )
    store(ledger.ablations(), f"{output_dir}/ablations")
    return ledger.verdicts().select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        (~quality.BASE_POLICY.keeps()).alias("base_failed"),
        *("kept", "failure_bits", "policy_version"),
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each text's log10 probability under the word unigram and attention models.

    A fifth of the documents are ``held_out``; both models are trained on the rest.
    """
    docs = _read_documents(spark, data_dir)
    is_held_out = in_fold(LANGUAGE_MODEL_FOLD)
    unigram_model = UnigramModel.fit(docs.where(~is_held_out))
    tokenizer_path = resolve_tokenizer_path(MODEL_TOKENIZER, tokenizer_dir)
    corpus = EncodedCorpus.of(
        docs, tokenizer_path, beside=unigram_model.frequent_part()
    )
    model = train_language_model(corpus.where(~is_held_out))
    return unigram_model.with_rare_part(score_corpus(corpus, model)).select(
        *("doc_id", is_held_out.alias("held_out"), "n_tokens", "n_known"),
        lit(unigram_model.n_tokens).cast("bigint").alias("train_tokens"),
        *("base_score", "score", "n_subwords"),
    )


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document contains a benchmark item, and its highest-coverage item."""
    return find_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the production mix takes from each document."""
    return plan_standard_mix(read_table(spark, data_dir, "documents")).report()


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's toxicity probability. Labels of the ``held_out`` fifth are never used."""
    docs = _read_documents(spark, data_dir)
    is_held_out = in_fold(TOXICITY_FOLD)
    model = train_toxicity(
        docs, read_table(spark, data_dir, "labels").where(~is_held_out)
    )
    scored_df = docs.select(
        doc_id(), is_held_out.alias("held_out"), model.score(spark).alias("score")
    )
    return scored_df.withColumn("predicted", expr("int(score >= 0.5)"))


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, and its shard after scaling out by one shard.

    ``law`` is always ``key``: placement depends only on the id and the shard count, and adding
    a shard moves documents only into the new shard.
    """
    docs = read_table(spark, data_dir, "documents")
    scaled_out_location = sharding.shard_location(
        sharding.build_uniform_topology(N_SHARDS + 1)
    )
    return sharding.assign_shards(
        docs, sharding.build_uniform_topology(N_SHARDS)
    ).select(
        *("doc_id", "size", "text_crc32"),
        lit("key").alias("law"),
        *("shard", "slot"),
        scaled_out_location["shard"].alias("grown_shard"),
        *("region", "rack"),
    )
