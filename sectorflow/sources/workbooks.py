"""Parse XLSX workbooks into a DataFrame on the executors."""

from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from sectorflow.sources import xlsx

# Pickle the parser by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)


def read_sheet_rows(
    workbooks_df: DataFrame, sheet_name: str, column_mapping: Mapping[str, str]
) -> DataFrame:
    """Read one sheet of every workbook (``file_name, content``) as string columns.

    ``column_mapping`` maps headers to output column names. The result has ``file_name``,
    ``problem`` and those columns. An unreadable workbook produces one row of nulls with the error
    in ``problem``. A header-only sheet produces one row of nulls with a null ``problem``.
    """
    headers = list(column_mapping)
    output_cols = ["file_name", "problem", *column_mapping.values()]
    read_columns = xlsx.read_columns
    read_errors = xlsx.READ_ERRORS

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_name, content in zip(
                batch["file_name"].to_pylist(), batch["content"]
            ):
                try:
                    error_message, sheet_rows = None, read_columns(
                        content.as_py(), sheet_name, headers
                    )
                except read_errors as error:
                    error_message, sheet_rows = f"{type(error).__name__}: {error}", []
                rows = [
                    (file_name, error_message, *row)
                    for row in sheet_rows or [[None] * len(headers)]
                ]
                yield pa.record_batch(
                    [pa.array(c, pa.string()) for c in zip(*rows)], output_cols
                )

    schema = ", ".join(f"{name} string" for name in output_cols)
    return workbooks_df.select("file_name", "content").mapInArrow(parse_batches, schema)
