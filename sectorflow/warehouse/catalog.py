"""External catalog tables for SQL users: ``<database>.trade`` and ``<database>.bound_rates``."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from sectorflow import schemas
from sectorflow.functions.text import quoted
from sectorflow.sources import files
from sectorflow.sources.tables import store

DATABASE = "trade_stats"

TABLE_DDL = {
    "trade": f"""({schemas.TRADE_SCHEMA}) USING parquet PARTITIONED BY (year)
                 COMMENT 'Value per direction, year, partner and product'""",
    "bound_rates": """(product_code string, value double) USING parquet
                      COMMENT 'Ceiling import rate per product, in percent'""",
}


def _create_external_table(
    spark: SparkSession, database: str, name: str, folder: str, *, afresh: bool
) -> str:
    """Create the database and external table if missing, and return the qualified table name.

    If ``afresh`` is set, any existing table is dropped first.
    """
    table = f"{quoted(database)}.{name}"
    location = (
        files.qualify_path(spark, folder).replace("\\", "\\\\").replace("'", "\\'")
    )
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)}")
    if afresh:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} {TABLE_DDL[name]} LOCATION '{location}'"
    )
    return table


@contextmanager
def private_database(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary database so that a job does not repoint or replace other jobs' tables."""
    database = f"sectorflow_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {database}")
    try:
        yield database
    finally:
        spark.sql(f"DROP DATABASE {database} CASCADE")


def get_database_location(spark: SparkSession, database: str = DATABASE) -> str:
    """Return the database's location URI, creating the database if it does not exist."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)}")
    return spark.catalog.getDatabase(quoted(database)).locationUri


def register_trade(
    spark: SparkSession, folder: str, database: str = DATABASE
) -> DataFrame:
    """Create or replace the trade table over Parquet files partitioned by year."""
    table = _create_external_table(spark, database, "trade", folder, afresh=True)
    spark.catalog.recoverPartitions(table)
    return spark.table(table)


def register_bound_rates(
    spark: SparkSession, folder: str, database: str = DATABASE
) -> DataFrame:
    """Create or replace the rates table over Parquet files with ``product_code`` and ``value``."""
    return spark.table(
        _create_external_table(spark, database, "bound_rates", folder, afresh=True)
    )


def deploy_trade(
    trade_df: DataFrame, folder: str, database: str = DATABASE
) -> DataFrame:
    """Write trade to ``folder``, register it in the catalog, and return the catalog table."""
    store(trade_df, folder, ["year"])
    return register_trade(trade_df.sparkSession, folder, database)


def deploy_bound_rates(
    schedule_df: DataFrame, folder: str, database: str = DATABASE
) -> DataFrame:
    """Overwrite the published bound rates and return the catalog table.

    The table is created in ``folder`` if it does not exist. An existing table keeps its
    definition, including its location, comments and grants.
    """
    spark = schedule_df.sparkSession
    table = _create_external_table(spark, database, "bound_rates", folder, afresh=False)
    (metadata_json,) = spark.sql(f"DESCRIBE TABLE EXTENDED {table} AS JSON").first()
    store(
        schedule_df.select("product_code", "value"),
        json.loads(metadata_json)["location"],
    )
    spark.catalog.refreshTable(table)
    return spark.table(table)


def summarize_trade(trade_df: DataFrame) -> DataFrame:
    """Return row, partner and product counts and total value per direction and year.

    Used to verify a deployment.
    """
    return trade_df.groupBy("indicator", "year").agg(
        expr("count(*) AS n_rows"),
        expr("count(DISTINCT partner_name) AS n_partners"),
        expr("count(DISTINCT product_code) AS n_products"),
        expr("sum(value) AS total_value"),
    )
