"""Validate estimates against exact results, brute-force reference fits and holdout data."""

import json
import math
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.sql.functions import col, expr, when

from sectorflow import Landing, schemas
from sectorflow.definitions import load_definition
from sectorflow.estimation import (
    balancing,
    classify,
    clustering,
    elasticity,
    forecast,
    impute,
    queries,
    sampling,
    sketches,
)
from tests.support import (
    as_tuples,
    assert_rows_equal,
    run_definition,
    run_duckdb_query,
    table,
)


@pytest.fixture(scope="module")
def data(spark, sample_dir):
    return Landing(spark, sample_dir)


@pytest.fixture(scope="module")
def many_lines(spark):
    """Return skewed data with more distinct flows than any sketch can hold.

    A single hot flow accounts for a third of the lines.
    """
    uniform_expr = "(pmod(xxhash64(id), 1000000) + 1) / 1e6"
    flow_expr = f"CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN int(20 / ({uniform_expr})) ELSE id END AS flow"
    return (
        spark.range(400_000, numPartitions=2)
        .selectExpr("id", flow_expr)
        .selectExpr(
            "'Imports' AS indicator",
            "2023L AS year",
            "'P' || flow DIV 5000 AS partner_name",
            "lpad(string(flow % 5000), 6, '0') AS product_code",
            f"floor(100 / ({uniform_expr})) - 150D AS value",
            "timestamp_seconds(1700000000 + id * 12) AS declared_at",
        )
    )


def to_pandas(df):
    return df.toArrow().to_pandas()


def read_quality_report(folder):
    (part_file,) = folder.glob("quality/part-*")
    return json.loads(part_file.read_text())


def test_distinct_counts_are_within_tolerance_and_ignore_duplicates(many_lines):
    def estimate_counts(lines_df):
        sketches_df = sketches.build_monthly_sketches(lines_df)
        return to_pandas(sketches.estimate_distinct_by_period(sketches_df)).set_index(
            "period"
        )

    estimates = estimate_counts(many_lines)
    lines = to_pandas(many_lines)
    months = lines.declared_at.dt.strftime("%Y-%m")
    assert set(estimates.index) == {*months, "2023", "2024", "all"}
    for period, row in estimates.iterrows():
        period_lines = (
            lines if period == "all" else lines[months.str.startswith(period)]
        )
        n_flows = len(period_lines.drop_duplicates(["partner_name", "product_code"]))
        assert (row.n_lines, row.n_products) == (
            len(period_lines),
            period_lines.product_code.nunique(),
        )
        assert row.n_flows == pytest.approx(n_flows, rel=0.05)
    estimates_with_duplicates = estimate_counts(
        many_lines.union(many_lines).repartition(5)
    )
    assert estimates_with_duplicates.n_flows.to_dict() == estimates.n_flows.to_dict()


def test_quantiles_are_within_rank_error(many_lines):
    (result,) = sketches.estimate_amount_quantiles(many_lines.repartition(16)).collect()
    values = np.sort(to_pandas(many_lines).value)
    for quantile, estimate in (
        (0.5, result.p50),
        (0.9, result.p90),
        (0.99, result.p99),
    ):
        low, high = (
            values[int((quantile + rank_error) * result.n_lines)]
            for rank_error in (-0.002, 0.002)
        )
        assert low <= estimate <= high and estimate in values


def test_finds_all_frequent_flows_within_error_bound(many_lines):
    key_columns = ["partner_name", "product_code"]
    result = to_pandas(sketches.find_frequent_flows(many_lines)).set_index(key_columns)
    exact_counts = to_pandas(many_lines).groupby(key_columns).size()
    assert set(result.total_lines) == {exact_counts.sum()}
    assert set(exact_counts.index[exact_counts >= 0.0005 * exact_counts.sum()]) <= set(
        result.index
    )
    assert exact_counts[result.index].min() >= 0.0004 * exact_counts.sum()
    assert (
        result.n_lines - exact_counts[result.index]
    ).abs().max() <= 0.0001 * exact_counts.sum()
    assert sketches.find_frequent_flows(many_lines.where("value IS NULL")).isEmpty()


def test_sample_is_bounded_deterministic_and_unbiased(spark, many_lines):
    lines_df = many_lines.selectExpr(
        "if(product_code = '000000', 0, unix_seconds(declared_at)) AS line_id",
        "if(product_code = '000000', 500D, value) AS value",
        "* EXCEPT (value)",
    )
    sample_df = sampling.sample_imports(lines_df, size=5000)
    assert_rows_equal(
        sampling.sample_imports(lines_df.repartition(7), size=5000), sample_df
    )
    links_df = lines_df.selectExpr(
        "product_code", "right(product_code, 1) sam", "1 n_links", "1 fan_out"
    )
    sectors_df = table(spark, "sam string", [(sam,) for sam in "0123456789X"])
    estimates = to_pandas(
        sampling.estimate_sector_shares(sample_df, links_df.distinct(), sectors_df)
    ).set_index("sam")
    population = to_pandas(lines_df.where("value > 0"))
    exact_shares = (
        population.value.groupby(population.product_code.str[-1]).sum()
        / population.value.sum()
    )
    assert estimates.n_sampled.between(4800, 5000).all() and set(estimates.n_lines) == {
        len(population)
    }
    assert (
        estimates.share["X"] == 0
        and (estimates.share - exact_shares).abs().max() < 0.02
    )


@pytest.mark.parametrize("size", [100, 30_000])
def test_duplicate_lines_count_toward_sample_size(spark, size):
    line_exprs = [
        "'Imports' indicator",
        "2023L year",
        "id % 2 line_id",
        "'01' product_code",
        "9D value",
    ]
    sample = to_pandas(
        sampling.sample_imports(spark.range(25_000).selectExpr(line_exprs), size)
    )
    assert set(sample.value) == {9.0} and set(sample.n_lines) == {25_000}
    assert len(sample) == 25_000 if size > 25_000 else 90 <= len(sample) <= size


def test_sector_suggestions_ignore_holdout_labels(data):
    links_df = data.sector_links()
    masked_sector = expr("if(right(product_code, 1) IN ('3', '7'), 'not ' || sam, sam)")
    original_result_df, masked_result_df = (
        classify.suggest_sectors(data.kept_lines(), data.concordance(), labels_df).drop(
            "known_sam"
        )
        for labels_df in (links_df, links_df.withColumn("sam", masked_sector))
    )
    assert_rows_equal(masked_result_df, original_result_df)


def test_sector_suggestions_meet_holdout_accuracy_threshold(
    spark, sample_dir, tmp_path
):
    result = to_pandas(
        queries.predict_unmapped_sectors(spark, sample_dir, output=str(tmp_path))
    )
    test_set = result[result.role == "test"]
    accuracy = (test_set.known_sam == test_set.predicted_sam).mean()
    assert (
        len(test_set) >= 200 and accuracy >= 0.75 and result.predicted_sam.notna().all()
    )
    assert read_quality_report(tmp_path) == pytest.approx(
        {"n_test": len(test_set), "accuracy": accuracy}
    )
    unmapped_codes = run_definition(sample_dir, "unmapped_products")[
        "product_code"
    ].to_pylist()
    assert sorted(result.product_code[result.role == "unmapped"]) == sorted(
        unmapped_codes
    )


def test_intermediate_scores_meet_auc_threshold_and_ignore_holdout_labels(
    spark, data, tmp_path
):
    scored_df = queries.predict_intermediate_use(
        spark, data.folder, output=str(tmp_path)
    )
    result = to_pandas(scored_df)
    positives, negatives = (
        result.score[result.is_intermediate == label].to_numpy()
        for label in (True, False)
    )
    auc = (np.sign(positives[:, None] - negatives).mean() + 1) / 2
    assert auc >= 0.8 and result.score.between(0, 1).all()
    assert read_quality_report(tmp_path)["auc"] == pytest.approx(auc)

    masked_category = expr("if(right(hs6, 1) IN ('3', '7'), 'Other', category)")
    masked_result_df = classify.score_intermediates(
        data.kept_lines(), data.use_classes().withColumn("category", masked_category)
    )
    assert_rows_equal(
        masked_result_df.select("product_code", "score"),
        scored_df.select("product_code", "score"),
    )


def test_products_get_default_score_without_training_data(spark):
    lines_df = table(
        spark,
        "product_code string, commodity_desc string",
        [("010123", None), ("1", "x")],
    )
    classes_df = table(
        spark, "category string, hs6 string", [("Intermediate", "010123")]
    )
    assert_rows_equal(
        classify.score_intermediates(lines_df, classes_df),
        [("010123", "test", True, 0.5), ("1", "unclassified", None, 0.5)],
    )


def test_imputation_beats_median_price_baseline_and_ignores_holdout_amounts(
    spark, data, tmp_path
):
    predictions_df = queries.impute_missing_amounts(
        spark, data.folder, output=str(tmp_path)
    )
    result = to_pandas(predictions_df).set_index("line_id")
    lines = (
        run_definition(data.folder, "kept_lines")
        .to_pandas()
        .drop_duplicates()
        .set_index("line_id")
    )
    lines = lines[(lines.amount > 0) & (lines.net_weight_kg > 0)]
    log_price = np.log(lines.amount / lines.net_weight_kg)
    is_holdout = lines.index % 10 == 0
    baseline_error = (
        (log_price[is_holdout] - log_price[~is_holdout].median()).abs().median()
    )
    error = np.log(result.predicted_amount / result.amount).abs().median()
    assert sorted(result.index[result.role == "test"]) == sorted(
        lines.index[is_holdout]
    )
    assert (
        error <= 0.6 * baseline_error
        and result.predicted_amount.between(0, math.inf, "neither").all()
    )
    expected = {
        "n_test": is_holdout.sum(),
        "error": error,
        "baseline_error": baseline_error,
    }
    assert read_quality_report(tmp_path) == pytest.approx(expected, rel=0.02)

    masked_amount = when(
        col("line_id").isin(list(map(int, lines.index[is_holdout]))), "1"
    )
    raw_df = data.table("customs_lines").withColumn(
        "value_sr", masked_amount.otherwise(col("value_sr"))
    )
    masked_result_df = impute.predict_amounts(impute.prepare_imputation_lines(raw_df))
    assert_rows_equal(
        *(
            df.select("line_id", "predicted_amount")
            for df in (masked_result_df, predictions_df)
        )
    )


def test_partner_clusters_are_compact_and_centroids_are_saved(
    spark, sample_dir, tmp_path
):
    result = to_pandas(
        queries.cluster_partners(spark, sample_dir, output=str(tmp_path))
    )
    result = result.set_index("partner_name").sort_index()
    allocations = (
        run_definition(sample_dir, "sector_pieces")
        .to_pandas()
        .query("indicator == 'Imports'")
    )
    totals = (
        allocations.groupby(["partner_name", "sam"])
        .piece.sum()
        .clip(lower=0)
        .unstack(fill_value=0)
    )
    totals = totals[(totals > 0).sum(axis=1) >= 5]
    baskets = totals.div(totals.sum(axis=1), axis=0)
    assert list(result.index) == list(baskets.index) and set(result.cluster) == set(
        range(6)
    )

    centroids = baskets.groupby(result.cluster).mean()
    distances = np.linalg.norm(
        baskets.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert np.allclose(
        result.distance, distances[np.arange(len(result)), result.cluster]
    )
    assert (result.distance <= distances.min(axis=1) + 1e-12).mean() >= 0.95
    assert (result.distance**2).sum() <= 0.85 * (
        (baskets - baskets.mean()) ** 2
    ).to_numpy().sum()
    saved_centroids = (
        to_pandas(spark.read.parquet(str(tmp_path)))
        .pivot(index="cluster", columns="sam")
        .share
    )
    assert np.allclose(saved_centroids[centroids.columns], centroids)


def test_cluster_count_is_capped_at_distinct_basket_count(spark):
    vectors = [[1.0, 0.0]] * 300 + [[0.5, 0.5], [0.5 + 1e-9, 0.5 - 1e-9]]
    clusters_df = clustering.cluster_baskets(
        table(spark, "id int, basket array<double>", enumerate(vectors))
    )
    assert_rows_equal(
        clusters_df.select("cluster", "distance").distinct(),
        [(0, 0.0), (1, 0.0), (2, 0.0)],
    )


def test_empty_kmeans_clusters_are_filled(spark, monkeypatch):
    monkeypatch.setattr(
        clustering, "KMeans", lambda **kwargs: KMeans(**kwargs | {"k": 2})
    )
    vectors = [[share, 1 - share] for share in (0.0, 0.0, 0.1, 0.2, 0.9, 1.0)]
    baskets_df = table(spark, "id int, basket array<double>", enumerate(vectors))
    cluster_by_id = dict(
        as_tuples(
            clustering.cluster_baskets(baskets_df, n_groups=4).select("id", "cluster")
        )
    )
    assert (
        set(cluster_by_id.values()) == {0, 1, 2, 3}
        and cluster_by_id[0] == cluster_by_id[1]
    )


def test_forecast_beats_seasonal_naive_baseline_and_ignores_future_data(
    spark, data, tmp_path
):
    forecast_df = queries.forecast_sector_imports(
        spark, data.folder, output=str(tmp_path)
    )
    result = to_pandas(forecast_df).set_index(["sam", "month"])
    monthly = run_definition(data.folder, "monthly_sector_trade").to_pandas()
    monthly = monthly[monthly.indicator == "Imports"]
    actuals = dict(
        zip(zip(monthly.sam, monthly.month), monthly.on_time_value + monthly.late_value)
    )
    assert len(result) == 12 * monthly.sam[monthly.month < "2024"].nunique()
    for (sam, month), row in result.iterrows():
        assert row.actual_value == pytest.approx(actuals.get((sam, month), 0))
        assert row.naive_value == pytest.approx(
            actuals.get((sam, "2023" + month[4:]), 0)
        )
    error = (result.forecast_value - result.actual_value).abs().sum()
    naive_error = (result.naive_value - result.actual_value).abs().sum()
    assert (
        error < naive_error and result.forecast_value.between(0, math.inf, "left").all()
    )
    assert read_quality_report(tmp_path) == pytest.approx(
        {"error": error, "naive_error": naive_error}
    )

    history_df = data.kept_lines().where(
        "declared_at < TIMESTAMP '2024-01-01 00:00:00Z'"
    )
    backtest_df = forecast.forecast_year(
        forecast.aggregate_monthly_imports(history_df, data.sector_links()), 2024
    )
    assert_rows_equal(
        backtest_df.drop("actual_value"), forecast_df.drop("actual_value")
    )


def test_forecast_uses_full_history(spark):
    months = [
        date(year, month, 1) for year in range(2010, 2024) for month in range(1, 13)
    ]
    steady_rows = [(month, "steady", 100.0) for month in months]
    early_spike_rows = [
        (m, "once larger", 900.0 if m.year == 2010 else 100.0) for m in months
    ]
    monthly_df = table(
        spark, "month date, sam string, value double", steady_rows + early_spike_rows
    )
    result = (
        to_pandas(forecast.forecast_year(monthly_df, 2024))
        .groupby("sam")
        .forecast_value.mean()
    )
    assert result["steady"] == pytest.approx(100) and 0 < result["once larger"] < 95


@pytest.mark.parametrize("landing", ["odd_dir", "sample_dir"])
def test_elasticities_match_dense_least_squares_fit(request, spark, landing):
    folder = request.getfixturevalue(landing)
    predicate = "indicator = 'Imports' AND trade_value > 0 AND scheduled_rate >= 0"
    flows = run_duckdb_query(
        folder, f"FROM ({load_definition('product_trade_tariffs')}) WHERE {predicate}"
    ).to_pandas()
    expected = []
    for year, rows in flows.groupby("year"):
        fixed_effects = pd.get_dummies(rows[["partner_name", "product_code"]]).to_numpy(
            float
        )
        log_values = np.column_stack(
            [np.log1p(rows.scheduled_rate / 100), np.log(rows.trade_value)]
        )
        x, y = (
            log_values - fixed_effects @ np.linalg.lstsq(fixed_effects, log_values)[0]
        ).T
        slope = float(x @ y / (x @ x)) if x @ x >= 1e-6 else None
        counts = len(rows), rows.partner_name.nunique(), rows.product_code.nunique()
        expected.append((year, *counts, slope))
    assert_rows_equal(queries.estimate_tariff_elasticity(spark, folder), expected)


def test_elasticity_is_unidentified_without_partner_specific_rates(spark, odd_dir):
    data = Landing(spark, odd_dir)
    elasticities_df = elasticity.compute_tariff_elasticities(
        data.trade([2023]), data.bound_schedule()
    )
    assert as_tuples(elasticities_df.select("year", "elasticity")) == [(2023, None)]
    empty_schedule_df = table(spark, schemas.SCHEDULE_SCHEMA, [])
    assert elasticity.compute_tariff_elasticities(
        data.trade(), empty_schedule_df
    ).isEmpty()


def test_balancing_matches_iterative_proportional_fit_with_infeasible_targets(spark):
    rng = np.random.default_rng(3)
    base = rng.lognormal(0, 2, (40, 5)) * (rng.random((40, 5)) < 0.7)
    base[:, 0] += 1
    partner_targets = rng.lognormal(0, 1, (40, 1))
    sector_targets = rng.lognormal(40, 1, 5)
    fitted = base.copy()
    for _ in range(30):
        fitted *= partner_targets / fitted.sum(axis=1, keepdims=True)
        fitted *= sector_targets / fitted.sum(axis=0)
    rows, columns = np.nonzero(base)
    cells = pd.DataFrame(
        {"target_year": 2023, "partner_name": rows, "sam": columns}
    ).assign(
        base_value=base[rows, columns],
        partner_target=partner_targets[rows, 0],
        sector_target=sector_targets[columns],
    )
    balanced_df = balancing.fit_margins(spark.createDataFrame(cells))
    expected = zip(rows.tolist(), columns.tolist(), fitted[rows, columns].tolist())
    assert_rows_equal(
        balanced_df.select("partner_name", "sam", "balanced_value"), expected
    )
    assert len(balanced_df.inputFiles()) > 1
