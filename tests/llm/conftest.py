"""DataFrame and tokenizer fixtures for the corpus operator tests."""

import duckdb
import pytest

from sectorflow.definitions import load_definition
from sectorflow.llm.subwords import resolve_tokenizer_path
from tests.llm.texts import EDGE_CASE_ROWS, documents, with_conflicting_columns


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with nulls, empty and long texts, duplicate rows and IDs, and column conflicts."""
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def no_docs(spark, tmp_path_factory):
    """An empty DataFrame, read from Parquet so that the optimizer cannot tell it is empty."""
    path = f"{tmp_path_factory.mktemp('empty')}/documents"
    documents(spark, []).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def word_tokenizer():
    return resolve_tokenizer_path("word_bpe_49k.json")


@pytest.fixture(scope="session")
def byte_tokenizer():
    return resolve_tokenizer_path("byte_bpe_50k.tiktoken")


@pytest.fixture(scope="session")
def defined_on_sample(sample_dir):
    """Return a function that runs a named SQL definition on the sample documents in DuckDB."""

    def run_definition(name):
        with duckdb.connect() as connection:
            connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
                "documents"
            )
            return connection.sql(load_definition(name)).to_arrow_table()

    return run_definition
