"""Run a statement from a SQL file and export its result."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from sectorflow.errors import StatementFailed
from sectorflow.functions.text import stringify_columns
from sectorflow.sources import files
from sectorflow.sources.delimited import export, to_flat_columns
from sectorflow.warehouse.catalog import DATABASE


def get_bundled_sql_path(name: str) -> str:
    """Return the path of a SQL file that ships with the library."""
    return f"file:{Path(__file__).resolve().with_name('statements') / name}.sql"


@contextmanager
def _use_database(spark: SparkSession, database: str) -> Iterator[None]:
    previous_database = spark.catalog.currentDatabase()
    if spark.catalog.databaseExists(database):
        spark.catalog.setCurrentDatabase(database)
    try:
        yield
    finally:
        spark.catalog.setCurrentDatabase(previous_database)


def export_sql_file(
    spark: SparkSession,
    path: str,
    folder: str,
    file_format: str = "csv",
    *,
    parameters: Mapping[str, object] | None = None,
    as_text: bool = False,
    database: str = DATABASE,
) -> DataFrame:
    """Run a single-statement SQL file, export the result to ``folder`` and return it as exported.

    Unqualified table names, such as ``trade`` and ``bound_rates``, are resolved in ``database``.
    ``parameters`` are bound to ``:name`` markers. As with ``export``, the result may have any
    schema. Types and nulls are preserved unless ``as_text`` is set.
    Raises ``StatementFailed`` with Spark's error message if planning or execution fails.
    """
    if not files.is_file(spark, path):
        raise StatementFailed(f"There is no SQL file {path}.")
    try:
        with _use_database(spark, database):
            result_df = spark.sql(
                files.read_text(spark, path), args=dict(parameters or {})
            )
        output_df = (
            stringify_columns(to_flat_columns(result_df)) if as_text else result_df
        )
        return export(output_df, folder, file_format)
    except (PySparkException, Py4JJavaError) as error:
        raise StatementFailed(f"{path} failed: {error}") from error
