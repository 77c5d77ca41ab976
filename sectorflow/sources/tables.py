"""Read and write Parquet tables with explicit schemas."""

from collections.abc import Mapping, Sequence
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline, lit
from pyspark.sql.types import NullType, NumericType, StringType

from sectorflow import schemas
from sectorflow.errors import RefusedInput
from sectorflow.functions.text import quoted
from sectorflow.sources import files


def read_trade(spark: SparkSession, path: str) -> DataFrame:
    """Read the cleaned trade table. Filters on ``year`` benefit from partition pruning."""
    return (
        spark.read.schema(schemas.TRADE_SCHEMA)
        .parquet(path)
        .select(*schemas.TRADE_KEY, "value")
    )


def _validate_rate_type(schedule_df: DataFrame) -> str:
    """Validate that a schedule has string keys and numeric rates, and return the rate type.

    A product code stored as a number has lost its leading zero and would not join to trade data.
    """
    actual_types = {field.name: field.dataType for field in schedule_df.schema}
    expected_types = dict.fromkeys(schemas.SCHEDULE_KEY, StringType) | {
        "value": NumericType
    }
    errors = [
        f"{name} is {actual_types[name].simpleString() if name in actual_types else 'missing'}"
        for name, expected_type in expected_types.items()
        if not isinstance(actual_types.get(name), expected_type | NullType)
    ]
    if errors:
        raise RefusedInput(
            f"A schedule needs text keys and numeric rates, but {', '.join(errors)}."
        )
    return (
        "double"
        if isinstance(actual_types["value"], NullType)
        else actual_types["value"].simpleString()
    )


def read_schedule(spark: SparkSession, path: str) -> DataFrame:
    """Read a tariff schedule with string keys and rates stored as any numeric type."""
    read_schema = schemas.SCHEDULE_SCHEMA.replace(
        "double", _validate_rate_type(spark.read.parquet(path))
    )
    return cast_to_schedule(spark.read.schema(read_schema).parquet(path))


def cast_to_schedule(df: DataFrame) -> DataFrame:
    """Select the four schedule columns in schema order and cast them to their declared types."""
    _validate_rate_type(df)
    fields = (field.split() for field in schemas.SCHEDULE_SCHEMA.split(","))
    return df.selectExpr(
        *(f"cast({name} AS {data_type}) AS {name}" for name, data_type in fields)
    )


def read_concordance(spark: SparkSession, path: str) -> DataFrame:
    """Read the cleaned concordance that maps products to product classes."""
    return spark.read.schema(schemas.CONCORDANCE_SCHEMA).parquet(path)


def save(
    df: DataFrame,
    path: str,
    file_format: str,
    partition_by: Sequence[str] = (),
    **options: str,
) -> None:
    """Overwrite ``path`` with a DataFrame. A failed write leaves existing output intact."""
    with files.replacing(df.sparkSession, path) as write_path:
        df.write.save(
            write_path, file_format, "append", list(partition_by) or None, **options
        )


def store(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back."""
    save(df, path, "parquet", partition_by)
    stored_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return stored_df.select(*map(quoted, df.columns))


def store_batch(df: DataFrame, path: str, batch_id: str) -> None:
    """Write a batch idempotently to an auxiliary table by overwriting the batch's partition."""
    save(df, f"{path}/batch={quote(batch_id, safe='')}", "parquet")


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    return (
        spark.range(0)
        .select(inline(lit(None).cast(f"array<struct<{schema}>>")))
        .limit(0)
    )


def create_parameter_table(
    spark: SparkSession, columns: Mapping[str, Sequence]
) -> DataFrame:
    """Create a DataFrame of parameters or fitted coefficients whose size the planner knows."""
    return spark.createDataFrame(pa.table(dict(columns)))
