"""Clean the raw correspondence table into a concordance from products to product classes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from sectorflow.functions.codes import CLASS_DIGITS, pad_code, undot_code
from sectorflow.sources.delimited import read_text_csv, csv_rejection_reason
from sectorflow.sources.tables import store

# Maps correspondence CSV headers to column names.
CSV_COLUMNS = {"HS 2017": "hs_2017", "CPC Ver. 2.1": "cpc_ver_21"}

HAS_BOTH_CODES = "hs_2017 != '' AND cpc_ver_21 != ''"


def clean_concordance(links: DataFrame) -> DataFrame:
    """Return padded ``hs6, cpc`` codes. Duplicate pairs are kept because equal splits count them."""
    return links.where(HAS_BOTH_CODES).select(
        undot_code("hs_2017").alias("hs6"),
        pad_code("cpc_ver_21", CLASS_DIGITS).alias("cpc"),
    )


def ingest_concordance(
    spark: SparkSession,
    source: str,
    target: str,
    quarantine: str,
    *,
    line_breaks: bool = True,
) -> DataFrame:
    """Clean a correspondence CSV, write the concordance and quarantine invalid rows."""
    links = read_text_csv(spark, source, CSV_COLUMNS, line_breaks=line_breaks)
    invalid_links = links.where(f"({HAS_BOTH_CODES}) IS NOT TRUE")
    store(
        invalid_links.withColumn("reason", csv_rejection_reason(lit("no_code"))),
        quarantine,
    )
    return store(clean_concordance(links), target)
