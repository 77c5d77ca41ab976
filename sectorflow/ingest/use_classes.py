"""End-use classification of products, used to identify tariff-exempt intermediate goods."""

import logging
import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from sectorflow.errors import RefusedInput
from sectorflow.functions.codes import is_code
from sectorflow.operators.fan_out import repartition_for_fan_out
from sectorflow.schemas import INTERMEDIATE
from sectorflow.sources.delimited import read_text_csv
from sectorflow.sources.mappings import (
    parse_mapping_entries,
    read_document,
    require_mapping,
    write_documents,
)
from sectorflow.sources.scratch import materialize
from sectorflow.sources.tables import save, store
from sectorflow.sources.whole_files import read_whole_files
from sectorflow.sources.workbooks import read_sheet_rows

log = logging.getLogger(__name__)

# Name of the workbook's correlation sheet, and its headers for product and end-use (BEC) code.
SHEET = "HS SITC BEC"
SHEET_COLUMNS = {"HS17": "hs17", "BEC4": "bec4"}


def read_correlations(spark: SparkSession, path: str) -> DataFrame:
    """Read ``hs17, bec4`` from the correlation sheet of an ``.xlsx`` workbook or its CSV export."""
    if path.endswith(".xlsx"):
        rows = read_sheet_rows(read_whole_files(spark, path), SHEET, SHEET_COLUMNS)
    else:
        error_message = expr("'wrong number of cells in ' || broken_record")
        rows = read_text_csv(spark, path, SHEET_COLUMNS).withColumn(
            "problem", error_message
        )
    rows = materialize(rows)
    first_error = rows.where("problem IS NOT NULL").first()
    if first_error:
        raise RefusedInput(f"Cannot read {path}: {first_error.problem}")
    return rows.select(*SHEET_COLUMNS.values())


def parse_use_categories(use_map: DataFrame) -> DataFrame:
    """Parse a use map into ``bec4, category``, keeping the first category for duplicate codes."""
    entries = parse_mapping_entries(use_map).withColumnRenamed("code", "bec4")
    return entries.groupBy("bec4").agg(expr("min_by(label, entry_no) AS category"))


def classify_by_use(
    correlations: DataFrame, categories: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return distinct ``*by, category, hs6``, with a row for each category a product maps to."""
    valid_correlations = correlations.where(is_code("hs17") & is_code("bec4"))
    return (
        valid_correlations.join(categories, "bec4")
        .selectExpr(*by, "category", "hs17 AS hs6")
        .distinct()
    )


def get_intermediate_products(
    correlations: DataFrame, categories: DataFrame
) -> DataFrame:
    """Return ``hs6`` of products with an intermediate use, once per matching correlation row."""
    valid_correlations = correlations.where(is_code("hs17") & is_code("bec4"))
    intermediate_codes = categories.where(f"category = '{INTERMEDIATE}'")
    return valid_correlations.join(intermediate_codes, "bec4", "left_semi").selectExpr(
        "hs17 AS hs6"
    )


def read_intermediates(spark: SparkSession, path: str) -> DataFrame:
    """Read ``hs6`` of intermediate goods from a use-class file; empty if that key is missing."""
    entries = parse_mapping_entries(require_mapping(read_document(spark, path), path))
    return entries.where(f"label = '{INTERMEDIATE}'").selectExpr("code AS hs6")


def _build_class_documents(
    file_names: DataFrame, classes: DataFrame, categories: DataFrame
) -> DataFrame:
    """Build one JSON object per ``file_name``, listing every category, including empty ones.

    Each object holds one classification's distinct product codes, which bounds its size.
    """
    labels = categories.agg(expr("sort_array(collect_set(category))")).scalar()
    return (
        classes.groupBy("file_name", "category")
        .agg(expr("sort_array(collect_list(hs6)) AS codes"))
        .selectExpr("file_name", "(category, codes) AS member")
        .unionByName(file_names, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(expr("map_from_entries(collect_list(member)) AS codes"))
        .withColumn("labels", labels)
        .selectExpr(
            "file_name",
            """to_json(map_from_arrays(
                   labels, transform(labels, label -> coalesce(codes[label], array()))
               )) AS body""",
        )
    )


def ingest_use_classes(
    correlations: DataFrame, use_map_path: str, target: str
) -> DataFrame:
    """Classify products by end use and write the result to the JSON file ``target``.

    Returns ``category, hs6, n_codes``; a category without products has one row with empty ``hs6``.
    """
    spark = correlations.sparkSession
    folder, file_name = posixpath.split(target)
    categories = materialize(parse_use_categories(read_document(spark, use_map_path)))
    file_name_col = lit(file_name).alias("file_name")
    classes = classify_by_use(correlations, categories).select("*", file_name_col)
    document = _build_class_documents(
        spark.range(1, numPartitions=1).select(file_name_col), classes, categories
    )
    write_documents(document, folder or ".")
    if read_intermediates(spark, target).isEmpty():
        log.warning(
            "%s lists no intermediates, so runs that use it will exempt nothing.",
            target,
        )

    written = read_document(spark, target).selectExpr(
        "explode(from_json(body, 'map<string, array<string>>')) AS (category, codes)"
    )
    return written.selectExpr(
        "category",
        "explode_outer(codes) AS hs6",
        "cast(size(codes) AS bigint) AS n_codes",
    ).fillna({"hs6": ""})


def ingest_use_class_workbooks(
    spark: SparkSession, source: str, use_map_path: str, target: str, quarantine: str
) -> DataFrame:
    """Classify each workbook in a folder independently, writing one JSON object per workbook.

    Returns ``file_name, category, hs6, readable``. An unreadable workbook does not fail the job:
    it gets one row with empty ``category`` and ``hs6``, and its error is written to ``quarantine``.
    """
    categories = materialize(parse_use_categories(read_document(spark, use_map_path)))
    rows = materialize(
        read_sheet_rows(read_whole_files(spark, source), SHEET, SHEET_COLUMNS)
    )
    store(rows.where("problem IS NOT NULL").select("file_name", "problem"), quarantine)
    classes = classify_by_use(rows, categories, by=["file_name"])
    readable_files = rows.where("problem IS NULL").select("file_name").distinct()
    documents = repartition_for_fan_out(
        _build_class_documents(readable_files, classes, categories), "file_name"
    )
    save(documents, target, "text", ["file_name"])
    unreadable_files = rows.where("problem IS NOT NULL").selectExpr(
        "file_name", "'' AS category", "'' AS hs6", "false AS readable"
    )
    return classes.withColumn("readable", lit(True)).unionByName(unreadable_files)
