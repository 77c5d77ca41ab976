"""Estimate the tariff elasticity of imports with partner and product fixed effects.

The model is a least-squares regression of ``y = ln(value)`` on ``x = ln(1 + rate / 100)``. Product
effects are absorbed by demeaning within each product. Partner effects are then solved with
matrix-free conjugate gradient, where each matrix-vector product is a single pass over the
observations for all years. Observations stay on the executors; only the coefficients, one per
year and partner, are collected to the driver.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr

from sectorflow.errors import RefusedInput, SectorflowError
from sectorflow.operators.tariffs import apply_tariffs, filter_imports
from sectorflow.sources.scratch import materialize
from sectorflow.sources.tables import create_parameter_table

# Below this residual sum of squares, rates vary too little within partners and products to fit.
MIN_VARIATION = 1e-6
# Convergence threshold for the squared residual, relative to the variable's sum of squares.
TOLERANCE = 1e-14
# Limits the solver's driver memory; far above any realistic number of (year, partner) pairs.
MAX_FIXED_EFFECTS = 1_000_000

VARIABLES = ("x", "y")
PRODUCT_KEY = ("product_code", "year")


def _demean_by_product(df: DataFrame) -> DataFrame:
    window = Window.partitionBy(*PRODUCT_KEY)
    return df.withColumns(
        {name: col(name) - avg(name).over(window) for name in VARIABLES}
    )


def _to_matrix(table: pa.Table, *columns: str) -> np.ndarray:
    return np.column_stack([table[name].to_numpy() for name in columns])


def _sum_by_system(system_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    return np.column_stack([np.bincount(system_ids, column) for column in values.T])


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    preconditioner: np.ndarray,
    system_ids: np.ndarray,
    tolerance: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Solve a batch of systems, one per column and system id; return the solution and residual."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs / preconditioner
    rho = _sum_by_system(system_ids, residual * direction)
    for _ in range(10 * len(rhs) + 10):
        active = rho > tolerance
        if not active.any():
            return solution, residual
        a_direction = matvec(direction)
        curvature = _sum_by_system(system_ids, direction * a_direction)
        active &= curvature > 0
        alpha = np.divide(rho, curvature, out=np.zeros_like(rho), where=active)[
            system_ids
        ]
        solution = solution + alpha * direction
        residual = residual - alpha * a_direction
        prev_rho = rho
        rho = _sum_by_system(system_ids, residual**2 / preconditioner) * active
        beta = np.divide(rho, prev_rho, out=np.zeros_like(rho), where=active)[
            system_ids
        ]
        direction = residual / preconditioner + beta * direction
    raise SectorflowError("The partner constants did not converge.")


def _fit_elasticities(demeaned: DataFrame) -> DataFrame:
    spark = demeaned.sparkSession
    partner_stats = (
        demeaned.groupBy("year", "partner_name")
        .agg(
            expr("count(*) AS n_obs"),
            expr("count_if(partner_name = first_partner) AS n_products"),
            *(expr(f"sum({name}) AS {name}") for name in VARIABLES),
            *(expr(f"sum({a} * {b}) AS {a}{b}") for a, b in ("xx", "xy", "yy")),
        )
        .limit(MAX_FIXED_EFFECTS + 1)
        .toArrow()
    )
    if len(partner_stats) > MAX_FIXED_EFFECTS:
        raise RefusedInput(
            f"Over {MAX_FIXED_EFFECTS} years and partners; merge their spellings first."
        )
    effect_index = {name: partner_stats[name] for name in ("year", "partner_name")}
    effect_index["slot"] = np.arange(len(partner_stats))
    years, system_ids = np.unique(partner_stats["year"].to_numpy(), return_inverse=True)
    design = demeaned.select("year", "partner_name", "product_code")

    def matvec(vectors: np.ndarray) -> np.ndarray:
        lookup = create_parameter_table(
            spark, effect_index | dict(zip(VARIABLES, vectors.T))
        )
        projected = _demean_by_product(design.join(lookup, ["year", "partner_name"]))
        sums = (
            projected.groupBy("slot").sum(*VARIABLES).toDF("slot", *VARIABLES).toArrow()
        )
        return _to_matrix(sums.sort_by("slot"), *VARIABLES)

    rhs = _to_matrix(partner_stats, *VARIABLES)
    sum_squares = _sum_by_system(system_ids, _to_matrix(partner_stats, "xx", "yy"))
    effects, residual = _solve_conjugate_gradient(
        matvec,
        rhs,
        _to_matrix(partner_stats, "n_obs"),
        system_ids,
        TOLERANCE * (sum_squares + MIN_VARIATION),
    )
    # Including the solver's residual makes the error second order in its tolerance.
    explained = effects[:, :1] * rhs + residual[:, :1] * effects
    sum_xx, sum_xy = _sum_by_system(
        system_ids, _to_matrix(partner_stats, "xx", "xy") - explained
    ).T
    n_obs, n_products = _sum_by_system(
        system_ids, _to_matrix(partner_stats, "n_obs", "n_products")
    ).T.astype(np.int64)
    slopes = sum_xy / np.maximum(sum_xx, MIN_VARIATION)
    return create_parameter_table(
        spark,
        {
            "year": years,
            "n_obs": n_obs,
            "n_partners": np.bincount(system_ids),
            "n_products": n_products,
            "elasticity": pa.array(slopes, mask=sum_xx < MIN_VARIATION),
        },
    )


def compute_tariff_elasticities(trade: DataFrame, schedule: DataFrame) -> DataFrame:
    """Return the fitted elasticity and the observation, partner and product counts per year."""
    observations = materialize(
        apply_tariffs(filter_imports(trade).where("value > 0"), schedule)
        .where("scheduled_rate >= 0")
        .selectExpr(
            "year",
            "partner_name",
            "product_code",
            "log1p(scheduled_rate / 100) x",
            "ln(value) y",
        )
    )
    first_partner = F.min("partner_name").over(Window.partitionBy(*PRODUCT_KEY))
    # Partition by product before caching so that solver passes do not reshuffle the observations.
    by_product = observations.repartition(len(observations.inputFiles()), *PRODUCT_KEY)
    demeaned = (
        _demean_by_product(by_product)
        .withColumn("first_partner", first_partner)
        .persist()
    )
    try:
        return _fit_elasticities(demeaned)
    finally:
        demeaned.unpersist()
