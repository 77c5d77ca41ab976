"""Read unsplittable files, such as JSON objects and workbooks, as one row per file."""

from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sectorflow.errors import RefusedInput
from sectorflow.sources import files
from sectorflow.sources.tables import create_parameter_table


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the file or directory at ``path`` as one ``file_name, content`` row per file.

    Spark's scan skips zero-byte files. They are added back from its file listing so that a failed
    upload is reported like any other unreadable file.
    """
    if not files.exists(spark, path):
        raise RefusedInput(f"No such file or folder: {path}.")
    raw_df = spark.read.format("binaryFile").load(path)
    non_empty_files_df = raw_df.selectExpr(
        "substring_index(path, '/', -1) AS file_name", "content"
    )
    file_names = [unquote(uri.rpartition("/")[2]) for uri in raw_df.inputFiles()]
    all_files_df = create_parameter_table(
        spark, {"file_name": pa.array(file_names, pa.string())}
    )
    empty_files_df = all_files_df.join(
        non_empty_files_df.select("file_name"), "file_name", "left_anti"
    )
    return non_empty_files_df.unionByName(
        empty_files_df.selectExpr("file_name", "X'' AS content")
    )
