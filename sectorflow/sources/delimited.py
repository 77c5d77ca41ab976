"""Read and write CSV files with headers, and write JSON records."""

import csv
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce
from itertools import count
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_json, when
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    CalendarIntervalType,
    DataType,
    MapType,
    NullType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from sectorflow.errors import RefusedInput
from sectorflow.sources import files
from sectorflow.sources.tables import save

# RFC 4180 quoting, with whitespace in values preserved.
CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Spark's default timestamp formats truncate to milliseconds.
TIME_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
EXPORT_OPTIONS = {
    "csv": CSV_OPTIONS | TIME_OPTIONS,
    "json": {"ignoreNullFields": "false"} | TIME_OPTIONS,
}
MAX_HEADER_WORKERS = 16
NESTED_TYPES = StructType | ArrayType | MapType | VariantType


class _CsvLayout(NamedTuple):
    """A CSV file's column count and the indices of the requested columns."""

    n_cells: int
    places: tuple[int, ...]


def _read_layout(
    spark: SparkSession, wanted: Sequence[str], path: str
) -> _CsvLayout | None:
    """Read a file's layout from its header alone. Return None if the file has no records."""
    with files.opened_lines(spark, path) as lines:
        headers = next(filter(None, csv.reader(lines)), None)
    if headers is None:
        return None
    if missing := [header for header in wanted if header not in headers]:
        raise RefusedInput(f"{path} lacks the columns {missing}; it has {headers}.")
    if duplicates := [header for header in wanted if headers.count(header) > 1]:
        raise RefusedInput(f"{path} has the columns {duplicates} more than once.")
    return _CsvLayout(len(headers), tuple(map(headers.index, wanted)))


def _group_files_by_layout(
    spark: SparkSession, path: str, wanted: Sequence[str]
) -> dict[_CsvLayout, list[str]]:
    paths = [unquote(uri) for uri in spark.read.text(path).inputFiles()]
    groups = defaultdict(list)
    with ThreadPoolExecutor(MAX_HEADER_WORKERS) as pool:
        for file, layout in zip(
            paths, pool.map(partial(_read_layout, spark, wanted), paths)
        ):
            if layout:
                groups[layout].append(re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", file))
    if not groups:
        raise RefusedInput(f"{path} has no file with a header.")
    return groups if len(groups) > 1 else dict.fromkeys(groups, [path])


def read_text_csv(
    spark: SparkSession,
    path: str,
    column_mapping: Mapping[str, str],
    *,
    line_breaks: bool = True,
) -> DataFrame:
    """Read selected CSV columns as renamed strings, plus ``file_path`` and ``broken_record``.

    The schema is not inferred, because parsing ``0101.30`` as a number would drop the leading and
    trailing zeros. Files may differ in column order and contain extra columns. A record whose
    field count differs from the header's is treated as corrupt: its columns are null and
    ``broken_record`` holds the raw text.

    With ``line_breaks``, values may span lines, so each file is unsplittable and read by a single
    task. Otherwise each line is one record and files can be split across tasks.
    """
    options = CSV_OPTIONS | {
        "multiLine": line_breaks,
        "columnNameOfCorruptRecord": "broken_record",
        # Column pruning would prevent the parser from detecting a wrong field count.
        "columnPruning": False,
    }

    def read_group(layout: _CsvLayout, paths: list[str]) -> DataFrame:
        fields = [f"cell_{index} string" for index in range(layout.n_cells)]
        schema = ", ".join([*fields, "broken_record string"])
        select_exprs = (
            f"if(broken_record IS NULL, cell_{index}, NULL) AS {name}"
            for index, name in zip(layout.places, column_mapping.values())
        )
        raw_df = spark.read.options(**options).schema(schema).csv(paths)
        return raw_df.selectExpr(*select_exprs, "_metadata.file_path", "broken_record")

    groups = _group_files_by_layout(spark, path, list(column_mapping))
    return reduce(DataFrame.union, (read_group(*group) for group in groups.items()))


def csv_rejection_reason(reason: Column) -> Column:
    """Return ``"broken_record"`` for corrupt ``read_text_csv`` rows, and ``reason`` otherwise."""
    return when(col("broken_record").isNotNull(), "broken_record").otherwise(reason)


def _deduplicate_names(names: Sequence[str]) -> list[str]:
    """Suffix duplicate names, ignoring case: ``value, value`` becomes ``value, value_2``."""
    reserved = {name.lower() for name in names}
    assigned = {}
    for name in names:
        if name.lower() in assigned:
            candidates = (f"{name}_{suffix}" for suffix in count(2))
            name = next(
                c for c in candidates if c.lower() not in reserved | assigned.keys()
            )
        assigned[name.lower()] = name
    return list(assigned.values())


def _to_json_compatible_type(data_type: DataType) -> DataType:
    """Return the closest JSON-safe type: unique field names, string keys, no void or interval."""
    match data_type:
        case StructType():
            named_fields = zip(_deduplicate_names(data_type.names), data_type.fields)
            return StructType(
                [
                    StructField(name, _to_json_compatible_type(f.dataType))
                    for name, f in named_fields
                ]
            )
        case ArrayType():
            return ArrayType(_to_json_compatible_type(data_type.elementType))
        case MapType():
            return MapType(StringType(), _to_json_compatible_type(data_type.valueType))
        case NullType() | CalendarIntervalType():
            return StringType()
    return data_type


def _to_writable_columns(df: DataFrame, flat: bool) -> DataFrame:
    def convert_column(index: int, field: StructField) -> Column:
        column = col(f"cell_{index}").cast(field.dataType)
        if flat and isinstance(field.dataType, NESTED_TYPES):
            return to_json(column, EXPORT_OPTIONS["json"])
        return (
            F.hex(column) if flat and isinstance(field.dataType, BinaryType) else column
        )

    fields = list(enumerate(_to_json_compatible_type(df.schema)))
    indexed_df = df.toDF(*(f"cell_{index}" for index, _ in fields))
    return indexed_df.select(
        *(convert_column(index, field).alias(field.name) for index, field in fields)
    )


def to_flat_columns(df: DataFrame) -> DataFrame:
    """Deduplicate column names, and encode nested columns as JSON and binary columns as hex."""
    return _to_writable_columns(df, flat=True)


def export(df: DataFrame, output_dir: str, file_format: str = "csv") -> DataFrame:
    """Write a DataFrame of any schema as CSV with a header or as JSON records, and read it back.

    Duplicate column names get a numeric suffix, as in ``value_2``. JSON preserves nulls and
    nesting. CSV stores nulls as empty fields and nested values as JSON strings.
    """
    if file_format not in EXPORT_OPTIONS:
        raise RefusedInput(
            f"Unknown format {file_format!r}; use one of {list(EXPORT_OPTIONS)}."
        )
    options = EXPORT_OPTIONS[file_format]
    df = _to_writable_columns(df, flat=file_format == "csv")
    # In a single-column CSV, an unquoted null would be a blank line, which readers skip.
    quote_options = (
        {"quoteAll": "true"} if file_format == "csv" and len(df.columns) == 1 else {}
    )
    save(df, output_dir, file_format, **options, **quote_options)
    reader = df.sparkSession.read.format(file_format).options(**options)
    return reader.schema(df.schema).load(output_dir)
