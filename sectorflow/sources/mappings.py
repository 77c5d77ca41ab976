"""Read and write JSON mappings of labels to code arrays: sector maps, use maps and use classes.

A *document* DataFrame has one row per file, with columns ``file_name`` and ``body``. Key order is
the tie-breaker in these files, so codes are numbered in order of appearance when parsed.
"""

import json
from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from sectorflow.errors import RefusedInput
from sectorflow.sources import files
from sectorflow.sources.tables import create_parameter_table
from sectorflow.sources.whole_files import read_whole_files


def _json_list_pattern(opening: str, item: str, closing: str) -> str:
    return rf"{opening}{_WHITESPACE_PATTERN}(?:{item}{_WHITESPACE_PATTERN}(?:,{_WHITESPACE_PATTERN}{item}{_WHITESPACE_PATTERN})*+)?+{closing}"


# Spark's JSON parser coerces numbers to strings and ignores trailing content, so the structure is
# validated separately. Possessive quantifiers keep matching linear and avoid stack overflows.
_WHITESPACE_PATTERN = r"[ \t\n\r]*+"
_STRING_PATTERN = r'"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_MEMBER_PATTERN = (
    rf"{_STRING_PATTERN}{_WHITESPACE_PATTERN}:{_WHITESPACE_PATTERN}"
    + _json_list_pattern(r"\[", _STRING_PATTERN, r"\]")
)
MAPPING_PATTERN = (
    rf"\A{_WHITESPACE_PATTERN}"
    + _json_list_pattern(r"\{", _MEMBER_PATTERN, r"\}")
    + rf"{_WHITESPACE_PATTERN}\z"
)

# Evaluates to a document's validation error code, or null if it is a valid mapping.
VALIDATION_ERROR_EXPR = f"""CASE WHEN NOT endswith(file_name, '.json') THEN 'bad_ending'
                 WHEN body NOT RLIKE r'{MAPPING_PATTERN}' THEN 'bad_content' END"""


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read each file in a directory as one document row."""
    return read_whole_files(spark, path).selectExpr(
        "file_name", "string(content) AS body"
    )


def read_document(spark: SparkSession, path: str) -> DataFrame:
    """Read the file at ``path`` as a single document. A zero-byte file produces no rows."""
    if not files.is_file(spark, path):
        raise RefusedInput(f"No such file: {path}.")
    raw_df = spark.read.format("binaryFile").load(path)
    return raw_df.selectExpr(
        "substring_index(path, '/', -1) AS file_name", "string(content) AS body"
    )


def mapping_to_document(
    spark: SparkSession, mapping: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Convert an in-memory mapping to a document, preserving insertion order."""
    return create_parameter_table(
        spark, {"file_name": ["held.json"], "body": [json.dumps(dict(mapping))]}
    )


def _parse_members(documents_df: DataFrame) -> DataFrame:
    return documents_df.where(f"{VALIDATION_ERROR_EXPR} IS NULL").selectExpr(
        "file_name",
        "map_entries(from_json(body, 'map<string, array<string>>')) AS members",
    )


def parse_mapping_entries(documents_df: DataFrame) -> DataFrame:
    """Explode valid documents into one ``file_name, entry_no, label, code`` row per code."""
    exploded_df = _parse_members(documents_df).selectExpr(
        "file_name",
        """posexplode(flatten(transform(
               members, member -> transform(member.value, code -> (member.key AS label, code))
           ))) AS (position, entry)""",
    )
    return exploded_df.selectExpr(
        "file_name", "position + 1L AS entry_no", "entry.label", "entry.code"
    )


def parse_sector_maps(documents_df: DataFrame) -> DataFrame:
    """Parse valid sector maps into ``map_file, entry_no, sam, cpc_prefix`` rows."""
    return parse_mapping_entries(documents_df).toDF(
        "map_file", "entry_no", "sam", "cpc_prefix"
    )


def parse_sector_names(documents_df: DataFrame) -> DataFrame:
    """Return ``map_file, sam`` for each distinct sector in a valid map, even if it has no codes."""
    return _parse_members(documents_df).selectExpr(
        "file_name AS map_file", "explode(array_distinct(members.key)) AS sam"
    )


def list_valid_maps(documents_df: DataFrame) -> DataFrame:
    """Return ``map_file`` for each valid map, including empty maps."""
    return documents_df.where(f"{VALIDATION_ERROR_EXPR} IS NULL").selectExpr(
        "file_name AS map_file"
    )


def list_rejected_maps(documents_df: DataFrame) -> DataFrame:
    """Return ``file_name, fault`` for each document that fails validation."""
    return documents_df.selectExpr(
        "file_name", f"{VALIDATION_ERROR_EXPR} AS fault"
    ).where("fault IS NOT NULL")


def require_mapping(document_df: DataFrame, name: str) -> DataFrame:
    """Validate and return a single document.

    Raises ``RefusedInput`` if it is missing, has the wrong file extension or is malformed.
    """
    error_row = document_df.selectExpr(VALIDATION_ERROR_EXPR).first()
    if error_row is None:
        raise RefusedInput(f"The mapping {name} is absent or empty.")
    if error_row[0] == "bad_ending":
        raise RefusedInput(f"The mapping {name} must end in .json.")
    if error_row[0] == "bad_content":
        raise RefusedInput(
            f"The mapping {name} is not a JSON object of arrays of strings."
        )
    return document_df


def write_documents(documents_df: DataFrame, output_dir: str) -> list[str]:
    """Write each document to its own file in ``output_dir``, overwriting any of the same name.

    Executors write to a staging directory, and each file is renamed into place once complete.
    Returns the output paths.
    """
    spark = documents_df.sparkSession
    paths = []
    with files.draft_folder(spark, output_dir) as staging_dir:
        staged_path = f"{staging_dir}/documents"
        documents_df.select("file_name", "body").write.partitionBy("file_name").text(
            staged_path
        )
        for partition in files.list_names(spark, staged_path):
            (part_file,) = files.list_names(spark, f"{staged_path}/{partition}")
            paths.append(
                f"{output_dir}/{unquote(partition.removeprefix('file_name='))}"
            )
            files.rename(
                spark, f"{staged_path}/{partition}/{part_file}", paths[-1], replace=True
            )
    return paths
