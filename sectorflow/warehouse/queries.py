"""Publishing jobs and SQL queries over a landing folder.

Files are written to ``output``, which defaults to a new shared scratch folder. The two ``publish``
jobs modify the live tables. The SQL queries load the landed data into a temporary database that
is dropped afterwards. To query the live tables, call ``export_sql_file``.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from sectorflow import defaults
from sectorflow.landing import Landing
from sectorflow.sources.scratch import (
    materialize,
    new_scratch_path,
    temporary_step_folder,
)
from sectorflow.warehouse.catalog import (
    TABLE_DDL,
    deploy_bound_rates,
    deploy_trade,
    private_database,
    summarize_trade,
)
from sectorflow.warehouse.sql_files import export_sql_file, get_bundled_sql_path


@contextmanager
def landed_database(
    data: Landing, tables: Sequence[str] = tuple(TABLE_DDL)
) -> Iterator[str]:
    """Yield a temporary database with the given tables loaded from a landing folder."""
    with private_database(data.spark) as database, temporary_step_folder(
        data.spark
    ) as folder:
        if "trade" in tables:
            deploy_trade(data.trade(), f"{folder}/trade", database)
        if "bound_rates" in tables:
            deploy_bound_rates(data.bound_schedule(), f"{folder}/bound_rates", database)
        yield database


def _export(
    data: Landing, tables: Sequence[str], sql_path: str, output: str | None, **options
) -> DataFrame:
    folder = f"{output or new_scratch_path(data.spark, 'warehouse')}/export"
    with landed_database(data, tables) as database:
        return export_sql_file(
            data.spark, sql_path, folder, database=database, **options
        )


def publish_trade_table(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Publish the trade table to the catalog and return a summary of its contents."""
    output = output or new_scratch_path(spark, "warehouse")
    published_df = deploy_trade(Landing(spark, data_dir).trade(), f"{output}/trade")
    return materialize(summarize_trade(published_df))


def publish_bound_tariffs(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Publish the bound rates and return a snapshot that the next deployment does not affect."""
    output = output or new_scratch_path(spark, "warehouse")
    schedule_df = Landing(spark, data_dir).bound_schedule()
    return materialize(deploy_bound_rates(schedule_df, f"{output}/bound_rates"))


def sql_trade_filter(
    spark: SparkSession,
    data_dir: str,
    *,
    partner: str = defaults.PARTNER,
    years: Sequence[int] = defaults.LOOKUP_YEARS,
    output: str | None = None,
) -> DataFrame:
    """Export one partner's trade for the given years as CSV."""
    data = Landing(spark, data_dir)
    sql_path = get_bundled_sql_path("partner_trade")
    parameters = {"partner": partner, "years": list(years)}
    return _export(data, ["trade"], sql_path, output, parameters=parameters)


def sql_tariff_lookup(
    spark: SparkSession,
    data_dir: str,
    *,
    products: Sequence[str] = defaults.LOOKUP_PRODUCTS,
    output: str | None = None,
) -> DataFrame:
    """Export the bound rates of the given products as CSV."""
    data = Landing(spark, data_dir)
    sql_path = get_bundled_sql_path("ceiling_rates")
    parameters = {"products": list(products)}
    return _export(data, ["bound_rates"], sql_path, output, parameters=parameters)


def sql_trade_with_tariffs(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = defaults.LOOKUP_YEARS[-1],
    output: str | None = None,
) -> DataFrame:
    """Export one year's trade joined with the bound rates as JSON records."""
    data = Landing(spark, data_dir)
    sql_path = get_bundled_sql_path("trade_beside_ceilings")
    options = {"file_format": "json", "parameters": {"year": year}}
    return _export(data, list(TABLE_DDL), sql_path, output, **options)


def run_sql_file(
    spark: SparkSession,
    data_dir: str,
    *,
    sql_file: str | None = None,
    file_format: str = "csv",
    output: str | None = None,
) -> DataFrame:
    """Export the result of a SQL file, by default the duty at bound rates per year and chapter.

    The file refers to the landed tables by the unqualified names ``trade`` and ``bound_rates``.
    """
    data = Landing(spark, data_dir)
    sql_path = sql_file or get_bundled_sql_path("ceiling_duty_by_chapter")
    return _export(data, list(TABLE_DDL), sql_path, output, file_format=file_format)


def export_any_sql_result(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Export each product's total, bound rate and list of partners as both CSV and JSON.

    Returns the CSV as read back, exploded to one row per partner.
    """
    output = output or new_scratch_path(spark, "warehouse")
    sql_path = get_bundled_sql_path("product_partners")
    with landed_database(Landing(spark, data_dir)) as database:
        export_sql_file(spark, sql_path, f"{output}/json", "json", database=database)
        csv_df = export_sql_file(
            spark, sql_path, f"{output}/csv", "csv", database=database
        )
    partners_expr = (
        "from_json(partners, 'array<struct<partner_name string, value double>>')"
    )
    return csv_df.selectExpr(
        "*", f"posexplode({partners_expr}) AS (position, partner)"
    ).selectExpr(
        *("indicator", "year", "product_code", "partner.partner_name"),
        "position + 1L AS place",
        "partner.value AS partner_value",
        "value AS total_value",
        "value_2 AS bound_rate",
    )
