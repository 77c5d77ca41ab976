"""Registry of built-in queries by name. Each takes a SparkSession and a landing directory."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from sectorflow.estimation import queries as estimation
from sectorflow.incremental import queries as incremental
from sectorflow.plans import queries as plans
from sectorflow.quality import queries as quality
from sectorflow.reports import queries as reports
from sectorflow.warehouse import queries as warehouse

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (plans, quality, reports, warehouse, incremental, estimation)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if "data_dir" in inspect.signature(function).parameters
}
