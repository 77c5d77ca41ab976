"""Compute sector-level trade values and trade-weighted tariffs from customs records with Spark."""

from sectorflow.errors import RefusedInput, SectorflowError
from sectorflow.landing import Landing
from sectorflow.plans.inputs import StoredInputs
from sectorflow.plans.panel import SectorModel, build_panel
from sectorflow.plans.rebuild import RawFiles, Rebuild, built_inputs
from sectorflow.plans.run import check_partners, missing_partners, run_sectors
from sectorflow.session import build_session
from sectorflow.sources.scratch import expiring_steps
from sectorflow.sources.tables import read_trade

__all__ = [
    "Landing",
    "RawFiles",
    "Rebuild",
    "RefusedInput",
    "SectorModel",
    "SectorflowError",
    "StoredInputs",
    "build_panel",
    "build_session",
    "built_inputs",
    "check_partners",
    "expiring_steps",
    "missing_partners",
    "read_trade",
    "run_sectors",
]
