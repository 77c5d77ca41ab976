"""Serve a small number of sector requests using only the output of a completed rebuild."""

import logging
import posixpath
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from sectorflow.errors import RefusedInput
from sectorflow.plans.rebuild import built_inputs
from sectorflow.plans.run import SectorRun, run_sectors
from sectorflow.schemas import SECTOR_RESULT_SCHEMA
from sectorflow.sources.tables import create_empty_df, store

log = logging.getLogger(__name__)

RUN_RESULT_SCHEMA = f"run_no bigint, map_file string, {SECTOR_RESULT_SCHEMA}"


@dataclass(frozen=True)
class Request:
    """Arguments of ``run_sectors``, with the schedule and the sector map given as paths."""

    partners: str | Sequence[str]
    year: int
    schedule: str | None = None
    sector_map: str | None = None
    exempt_intermediates: bool = True


def serve_runs(
    spark: SparkSession, rebuild_dir: str, requests: Sequence[Request], output: str
) -> DataFrame:
    """Run each request and return the sector rows, tagged with ``run_no`` and ``map_file``.

    ``rebuild_dir`` is never modified. A request without a sector map uses the one stored with the
    rebuild. Each accepted request's rows and document are written to ``run-<number>`` under
    ``output``; rejected requests are logged and skipped. For a long queue use
    ``process_request_batch``, which scans the trade data once for all requests.
    """
    inputs = built_inputs(spark, rebuild_dir)
    results = create_empty_df(spark, RUN_RESULT_SCHEMA)
    for run_no, request in enumerate(requests, 1):
        try:
            run = run_sectors(inputs, **vars(request))
        except RefusedInput as exc:
            log.error("Request %d was refused: %s", run_no, exc)
            continue
        rows = store(run.rows, f"{output}/run-{run_no}/rows")
        SectorRun(rows, run.intermediates, run.partners, run.year).write(
            f"{output}/run-{run_no}"
        )
        map_file = posixpath.basename(request.sector_map or inputs.sector_map_path)
        results = results.union(rows.select(lit(run_no), lit(map_file), "*"))
    return results
