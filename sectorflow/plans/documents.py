"""Build and read the nested JSON result documents consumed by economic models.

A document contains ``data`` (all rows), ``imports`` and ``exports`` (maps from sector to value and
tariff) and ``intermediate_hs6``. Its size depends on the sector map and the product classification,
not on the volume of trade data.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, format_string, lit, struct, to_json

from sectorflow.schemas import EXPORTS, IMPORTS, RESULT_DOCUMENT_SCHEMA, SECTOR_COLUMNS

# Document file name template, and the characters that are not allowed in its partner slug.
FILE_NAME_TEMPLATE = "sam_trade_tariffs_%s_%d.json"
UNSAFE_NAME_PATTERN = "[^a-z0-9_]+"

BODY_TEMPLATE = '{"data":%s,"imports":%s,"exports":%s,"intermediate_hs6":%s}'
FLAT_DOCUMENT_SCHEMA = (
    "file_name string, section string, indicator string, entry string, year bigint, "
    "partner_name string, trade_value double, tariff double"
)


def _sector_map_json(direction: str) -> Column:
    return expr(f"""to_json(map_from_entries(transform(
        filter(data, row -> row.indicator = '{direction}'),
        row -> (row.sam, (row.trade_value, row.tariff))
    )))""")


def build_result_documents(
    runs: DataFrame, sector_rows: DataFrame, intermediates: DataFrame
) -> DataFrame:
    """Add a JSON ``body`` to each run, from the ``sector_rows`` matching on all ``runs`` columns.

    A run without rows still gets a document, with empty sections.
    """
    key = runs.columns
    grouped = (
        sector_rows.select(*key, struct(*SECTOR_COLUMNS).alias("row"))
        .unionByName(runs, allowMissingColumns=True)
        .groupBy(key)
        .agg(expr("sort_array(collect_list(row)) AS data"))
    )
    body = format_string(
        BODY_TEMPLATE,
        to_json("data"),
        _sector_map_json(IMPORTS),
        _sector_map_json(EXPORTS),
        # The largest section is identical in every document, so serialize it only once.
        intermediates.selectExpr("to_json(sort_array(collect_set(hs6)))").scalar(),
    )
    return grouped.select(*key, body.alias("body"))


def build_yearly_documents(
    partners: Sequence[str],
    years: DataFrame,
    sector_rows: DataFrame,
    intermediates: DataFrame,
) -> DataFrame:
    """Return ``file_name, body`` per ``year``. File names list the partners in the given order."""
    slug = re.sub(UNSAFE_NAME_PATTERN, "_", "_".join(partners).lower())
    file_name = format_string(FILE_NAME_TEMPLATE, lit(slug), "year").alias("file_name")
    return build_result_documents(years, sector_rows, intermediates).select(
        file_name, "body"
    )


def read_result_document(spark: SparkSession, path: str) -> DataFrame:
    """Read a result document and flatten it to one row per element, labeled by ``section``."""
    document = spark.read.schema(RESULT_DOCUMENT_SCHEMA).json(
        path, multiLine=True, mode="FAILFAST"
    )
    sections = document.select("_metadata.file_name", "*")
    data_rows = sections.selectExpr("file_name", "'data' AS section", "inline(data)")
    flattened = data_rows.withColumnRenamed("sam", "entry")
    for section in ("imports", "exports"):
        entries = sections.selectExpr(
            "file_name", f"explode({section}) AS (entry, figures)"
        )
        entries = entries.selectExpr(
            "file_name", f"'{section}' AS section", "entry", "figures.*"
        )
        flattened = flattened.unionByName(entries, allowMissingColumns=True)
    intermediate_codes = sections.selectExpr(
        "file_name",
        "'intermediate_hs6' AS section",
        "explode(intermediate_hs6) AS entry",
    )
    return flattened.unionByName(
        intermediate_codes, allowMissingColumns=True
    ).selectExpr(
        "file_name",
        "section",
        "coalesce(indicator, '') AS indicator",
        "entry",
        "year",
        "partner_name",
        "trade_value",
        "tariff",
    )
