"""Forecast a year of monthly imports per sector from its level, trend and seasonality."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lag

from sectorflow.functions.dates import month_label, utc_month
from sectorflow.operators.allocation import sum_allocated
from sectorflow.operators.tariffs import filter_imports
from sectorflow.sources.scratch import materialize

# Weight of each year of history relative to the following year (exponential decay).
YEARLY_DISCOUNT = 0.9
# Fraction of the fitted annual trend that is extrapolated into the forecast year.
TREND_DAMPING = 0.5
# Fallback weight for seasonal factors when noise cannot be estimated, as with one year of history.
DEFAULT_SEASONAL_WEIGHT = 0.5


def aggregate_monthly_imports(valid_lines: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``month, sam, value``, where ``month`` is the start of the UTC declaration month."""
    dated_imports = filter_imports(valid_lines).where("declared_at IS NOT NULL")
    with_month = dated_imports.withColumn("month", utc_month("declared_at"))
    return sum_allocated(with_month, links, ["month"], value=F.sum("value"))


def _fit_seasonal_trend(history: DataFrame, year: int) -> DataFrame:
    """Return ``sam, season, forecast_value``: a damped linear trend times shrunk seasonal factors.

    Factors are shrunk towards 1 by the share of their variance explained by year-to-year noise, so
    a thinly traded sector gets a nearly flat forecast. A few large lines skew the mean upwards, so
    the forecast is rescaled to the median, which minimises absolute error.
    """
    sector_window = "OVER (PARTITION BY sam)"

    def weighted_mean(expr: str, window: str = sector_window) -> str:
        return f"sum(weight * ({expr})) {window} / sum(weight) {window}"

    noise_share = "try_divide(noise, spread * (n_years - 1))"
    seasonal_weight = (
        f"greatest(coalesce(1 - {noise_share}, {DEFAULT_SEASONAL_WEIGHT}), 0)"
    )
    covariance = weighted_mean("(year - mean_year) * (level - mean_level)")
    next_level = (
        f"mean_level + coalesce(slope, 0) * ({year - 1 + TREND_DAMPING} - mean_year)"
    )
    return (
        history.withColumn("value", F.expr("greatest(value, 0D)"))
        .selectExpr("*", "avg(value) OVER (PARTITION BY sam, year) AS level")
        .where("level > 0")
        .selectExpr(
            "*", f"pow({YEARLY_DISCOUNT}, max(year) {sector_window} - year) AS weight"
        )
        .selectExpr(
            "*",
            f"{weighted_mean('value / level', 'OVER (PARTITION BY sam, season)')} AS factor",
            f"greatest(sum(weight) {sector_window} / ({weighted_mean('weight')}) / 12, 1) AS n_years",
            f"{weighted_mean('year')} AS mean_year",
            f"{weighted_mean('level')} AS mean_level",
        )
        .selectExpr(
            "*",
            f"try_divide({covariance}, {weighted_mean('pow(year - mean_year, 2)')}) AS slope",
            f"{weighted_mean('pow(factor - 1, 2)')} AS spread",
            f"{weighted_mean('pow(value / level - factor, 2)')} AS noise",
        )
        .withColumn("factor", F.expr(f"1 + {seasonal_weight} * (factor - 1)"))
        .selectExpr(
            "*", f"median(try_divide(value, level * factor)) {sector_window} AS typical"
        )
        .groupBy("sam", "season")
        .agg(F.expr(f"max(({next_level}) * factor * typical) AS forecast_value"))
    )


def forecast_year(monthly_imports: DataFrame, year: int) -> DataFrame:
    """Return each month's forecast, actual value and seasonal naive baseline (prior-year value).

    The model is fitted on every earlier year in which a sector has imports, with older years
    down-weighted. Months with no lines are filled with 0.
    """
    monthly_imports = materialize(monthly_imports)
    series = (
        monthly_imports.where(f"year(month) < {year}")
        .selectExpr("sam", f"explode(array(year(month), {year - 1}, {year})) AS year")
        .distinct()
        .selectExpr("*", "explode(sequence(1, 12)) AS season")
        .withColumn("month", F.expr("make_date(year, season, 1)"))
        .join(monthly_imports, ["sam", "month"], "left")
        .fillna({"value": 0.0})
    )
    prior_year_value = lag("value", 12).over(Window.partitionBy("sam").orderBy("month"))
    return (
        series.withColumn("naive_value", prior_year_value)
        .where(f"year = {year}")
        .join(
            _fit_seasonal_trend(series.where(f"year < {year}"), year),
            ["sam", "season"],
            "left",
        )
        .withColumn("month", month_label("month"))
        .selectExpr(
            "sam",
            "month",
            "value AS actual_value",
            "naive_value",
            "greatest(forecast_value, 0D) AS forecast_value",
        )
    )


def forecast_error(forecast: DataFrame) -> DataFrame:
    """Return the total absolute error of the forecast and of the naive baseline."""
    return forecast.selectExpr(
        "sum(abs(forecast_value - actual_value)) AS error",
        "sum(abs(naive_value - actual_value)) AS naive_error",
    )
