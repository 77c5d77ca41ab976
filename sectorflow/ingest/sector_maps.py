"""Load a folder of sector maps as ordered rows of sector and prefix."""

from pyspark.sql import DataFrame, SparkSession

from sectorflow.sources.delimited import export
from sectorflow.sources.mappings import (
    read_documents,
    list_rejected_maps,
    parse_sector_maps,
)


def load_sector_maps(spark: SparkSession, source: str, rejects_path: str) -> DataFrame:
    """Return ``map_file, entry_no, sam, cpc_prefix`` for each valid file in the ``source`` folder.

    Files with an invalid extension or content are skipped and reported in ``rejects_path``.
    """
    documents = read_documents(spark, source)
    export(list_rejected_maps(documents), rejects_path, "json")
    return parse_sector_maps(documents)
