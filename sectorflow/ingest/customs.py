"""Clean and aggregate raw customs lines into the trade table.

Labels, names and codes are never trimmed or case-folded. Spelling variants are treated as
distinct values and are flagged by the data quality reports.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, expr, when

from sectorflow.functions.codes import tariff_line_to_hs6
from sectorflow.functions.numbers import finite_or_null, parse_amount
from sectorflow.functions.text import is_missing
from sectorflow.schemas import REEXPORTS, TRADE_KEY
from sectorflow.sources.delimited import read_text_csv, csv_rejection_reason
from sectorflow.sources.scratch import materialize
from sectorflow.sources.tables import store

# Maps customs CSV headers, spelled as in the source files, to column names.
CSV_COLUMNS = {
    "TRD_DESC_EN": "trd_desc_en",
    "TRD_YR": "trd_yr",
    "COUNTRY_DESC_EN": "country_desc_en",
    "COMMODTIY_CODE": "commodity_code",
    "VALUE(S.R)": "value_sr",
}

HAS_YEAR = r"trd_yr RLIKE r'\A[0-9]{4}\z'"


def select_lines(
    lines: DataFrame,
    years: Iterable[int] | None = None,
    partners: Iterable[str] | None = None,
) -> DataFrame:
    """Filter on the raw year and partner columns, so Parquet pushdown can skip row groups."""
    if years is not None:
        lines = lines.where(col("trd_yr").isin([f"{year:04d}" for year in years]))
    if partners is not None:
        lines = lines.where(col("country_desc_en").isin(list(partners)))
    return lines


def _with_trade_columns(lines: DataFrame) -> DataFrame:
    """Add the trade table's columns, ensuring each is evaluated only once per line.

    Spark inlines a projected expression into every filter on it, including null checks inferred
    from joins. To avoid this, the code is made non-nullable and the amount comes from a generator.
    """
    return lines.select(
        "*",
        expr("trd_desc_en AS indicator"),
        expr("try_cast(trd_yr AS bigint) AS year"),
        expr("country_desc_en AS partner_name"),
        tariff_line_to_hs6("coalesce(commodity_code, '')").alias("product_code"),
        explode(array(parse_amount("value_sr"))).alias("value"),
    )


def filter_identifiable_lines(
    lines: DataFrame, keep_reexports: bool = False
) -> DataFrame:
    """Keep lines with a valid direction, year, partner and code, and add the trade columns.

    ``value`` is the line's amount, or null if it is missing or cannot be parsed.
    """
    condition = f"trd_desc_en != '' AND country_desc_en != '' AND commodity_code != '' AND {HAS_YEAR}"
    if not keep_reexports:
        condition = f"trd_desc_en != '{REEXPORTS}' AND {condition}"
    return _with_trade_columns(lines.where(condition))


def kept_lines(lines: DataFrame, keep_reexports: bool = False) -> DataFrame:
    """Return valid trade lines with the trade table's columns, without aggregating them."""
    return filter_identifiable_lines(lines, keep_reexports).where("value IS NOT NULL")


def aggregate_trade(lines: DataFrame) -> DataFrame:
    """Aggregate lines into the trade table, with the line count per flow in ``n_lines``."""
    flows = kept_lines(lines).groupBy(*TRADE_KEY)
    return flows.agg(expr("sum(value) AS value"), expr("count(*) AS n_lines"))


def clean_trade(lines: DataFrame) -> DataFrame:
    """Build the trade table: total value per direction, year, partner and product."""
    return aggregate_trade(lines).drop("n_lines")


def compute_unit_values(valid_lines: DataFrame) -> DataFrame:
    """Return distinct ``line_id, product_code, unit_value`` (per kg) for positive value and weight."""
    positive_lines = valid_lines.where(
        (col("value") > 0) & (finite_or_null("net_weight_kg") > 0)
    )
    unit_values = positive_lines.selectExpr(
        "line_id", "product_code", "value / net_weight_kg AS unit_value"
    )
    return unit_values.distinct()


def _rejection_reason(amount: Column) -> Column:
    """Return the first matching rejection reason for a line, or null if it is valid."""
    return (
        when(is_missing("commodity_code"), "no_code")
        .when(is_missing("value_sr"), "no_value")
        .when(is_missing("country_desc_en"), "no_partner")
        .when(is_missing("trd_desc_en"), "no_direction")
        .when(expr(f"trd_desc_en = '{REEXPORTS}'"), "reexport")
        .when(expr(f"({HAS_YEAR}) IS NOT TRUE"), "bad_year")
        .when(amount.isNull(), "bad_value")
    )


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return lines excluded from the trade table, with all their columns and a ``reason``."""
    reason = _rejection_reason(parse_amount("value_sr"))
    return lines.withColumn("reason", reason).where("reason IS NOT NULL")


def get_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return incomplete or unparseable lines. Re-exports are excluded by design, not as errors."""
    return get_rejected_lines(lines).where("reason != 'reexport'")


def ingest_trade(
    spark: SparkSession,
    source: str,
    target: str,
    quarantine: str,
    *,
    line_breaks: bool = True,
) -> DataFrame:
    """Clean customs CSV files, write the trade table partitioned by year, and return it as stored.

    Invalid lines go to ``quarantine`` with their file, reason and number of copies. A single scan
    serves both outputs: valid lines are grouped by flow and invalid ones by their raw columns.
    Disable ``line_breaks`` if no field is multiline, so that a large file can be read in parallel.
    """
    lines = read_text_csv(spark, source, CSV_COLUMNS, line_breaks=line_breaks)
    reason = csv_rejection_reason(_rejection_reason(col("value")))
    validated = _with_trade_columns(lines).withColumn("reason", reason)
    flow_key = expr(f"if(reason IS NULL, struct({', '.join(TRADE_KEY)}), NULL) AS flow")
    invalid_record = expr(
        f"if(reason != 'reexport', struct({', '.join(lines.columns)}), NULL) AS fault"
    )
    grouped = materialize(
        validated.groupBy("reason", flow_key, invalid_record).agg(
            expr("sum(value) AS value"), expr("count(*) AS n_copies")
        )
    )
    invalid_lines = grouped.where("fault IS NOT NULL").select(
        "fault.*", "n_copies", "reason"
    )
    store(invalid_lines, quarantine)
    return store(
        grouped.where("reason IS NULL").select("flow.*", "value"), target, ["year"]
    )
