"""Check that sketch, sample and bootstrap estimates are within error bounds of exact results."""

import numpy as np
import pandas as pd
import pytest

from hearthline.operators.bootstrap import (
    compute_resample_weights,
    bootstrap_confidence_bands,
)
from hearthline.plans import distributions, exploration
from hearthline.plans.annual_sql import COUNTY_LINES
from hearthline.plans.common_sql import METRO_MONTHS
from hearthline.plans.exploration_sql import EXPLORED_ROWS
from tests.support import (
    assert_same_rows,
    read_input,
    collect_sorted_rows,
    run_sql,
    write_inputs,
)


@pytest.fixture(scope="module")
def explored(data_dir) -> pd.DataFrame:
    return run_sql(data_dir, EXPLORED_ROWS).to_pandas()


def test_approx_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    values_pdf = run_sql(data_dir, METRO_MONTHS).to_pandas().dropna(subset="zhvi")
    groups = dict(list(values_pdf.groupby(["division", "date"])["zhvi"]))
    for row in distributions.approx_value_quantiles(spark, data_dir).collect():
        group = groups.pop((row.division, row.date)).to_numpy()
        assert row.reporting == len(group)
        for quantile, estimate in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            assert estimate in group
            assert (group < estimate).mean() <= quantile + 0.002
            assert (group > estimate).mean() <= 1.002 - quantile
    assert not groups


def test_region_coverage_from_stored_sketches(spark, data_dir, tmp_path):
    updates_pdf = read_input(data_dir, "value_updates").to_pandas().dropna()
    month = updates_pdf["period_end"].astype(str).str[:7]
    periods = {"month": month, "year": month.str[:4], "all": month.map(lambda _: "all")}
    regions_by_period = {
        (level, period): regions
        for level, labels in periods.items()
        for period, regions in updates_pdf["regionid"].groupby(labels)
    }
    for row in distributions.approx_region_coverage(
        spark, data_dir, tmp_path
    ).collect():
        regions = regions_by_period.pop((row.level, row.period))
        assert row.deliveries == len(regions)
        assert row.regions == pytest.approx(regions.nunique(), rel=0.03)
    assert not regions_by_period
    assert spark.read.parquet(f"{tmp_path}/region_sketches").count() == month.nunique()


def test_weighted_median_income(spark, data_dir):
    counties_pdf = (
        run_sql(data_dir, COUNTY_LINES)
        .to_pandas()
        .query("income == income and population > 0")
    )
    expected = []
    for key, group in counties_pdf.groupby(["division", "year"]):
        incomes = group["income"]
        populations = group["population"]
        median = np.quantile(incomes, 0.5, weights=populations, method="inverted_cdf")
        expected.append(
            (
                *key,
                populations.sum(),
                np.average(incomes, weights=populations),
                float(median),
            )
        )
    result_df = distributions.approx_weighted_median_income(spark, data_dir)
    assert_same_rows(result_df, pd.DataFrame(expected, columns=result_df.columns))


def test_stratified_sample_is_representative_of_each_division(
    spark, data_dir, explored
):
    columns = ["market_id", "date", "zhvi", "construction_permits"]
    sample_pdf = exploration.stratified_scatter_sample(spark, data_dir).toPandas()
    for division, stratum in explored.dropna(subset=columns).groupby("division"):
        stratum_sample = sample_pdf[sample_pdf["division"] == division]
        assert sorted(stratum_sample["draw_no"]) == list(
            range(1, min(len(stratum), 500) + 1)
        )
        assert (stratum_sample["division_rows"] == len(stratum)).all()
        assert len(
            stratum_sample[columns].drop_duplicates().merge(stratum[columns])
        ) == len(stratum_sample)
        for name in ("zhvi", "date", "market_id"):
            thresholds = np.unique(stratum[name])
            cdfs = [
                np.sort(rows[name]).searchsorted(thresholds) / len(rows)
                for rows in (stratum_sample, stratum)
            ]
            assert np.abs(cdfs[0] - cdfs[1]).max() < 0.1


def test_sample_depends_on_seed_but_not_on_file_layout(spark, rough_dir, tmp_path):
    panel = read_input(rough_dir, "market_panel")
    reordered_dir = write_inputs(tmp_path, market_panel=panel.sort_by("hpi"))
    baseline = collect_sorted_rows(
        exploration.stratified_scatter_sample(spark, rough_dir, size=20)
    )
    assert baseline == collect_sorted_rows(
        exploration.stratified_scatter_sample(spark, reordered_dir, size=20)
    )
    assert baseline != collect_sorted_rows(
        exploration.stratified_scatter_sample(spark, reordered_dir, size=20, seed=1)
    )


def assert_band_matches_robust_standard_errors(
    band: pd.DataFrame, points: pd.DataFrame
):
    x, y = points.dropna().to_numpy().T
    linear_fit = np.polynomial.Polynomial.fit(x, y, 1)
    grid = np.linspace(x.min(), x.max(), 100)
    leverage = (1 + np.outer(grid - x.mean(), x - x.mean()) / x.var()) / len(x)
    half_width = 1.96 * np.linalg.norm(leverage * (y - linear_fit(x)), axis=1)
    np.testing.assert_allclose(band["x_value"], grid)
    np.testing.assert_allclose(band["fitted"], linear_fit(grid))
    np.testing.assert_allclose(band["fitted"] - band["lower"], half_width, rtol=0.2)
    np.testing.assert_allclose(band["upper"] - band["fitted"], half_width, rtol=0.2)


def test_trend_bands_match_robust_standard_errors(spark, data_dir, explored):
    bands_pdf = (
        exploration.bootstrap_trend_bands(spark, data_dir)
        .toPandas()
        .sort_values("grid_no")
    )
    assert len(bands_pdf) == 400
    for predictor, band in bands_pdf.groupby("x"):
        assert_band_matches_robust_standard_errors(band, explored[[predictor, "zhvi"]])


def test_division_bands_match_robust_standard_errors(spark, delivered_dir):
    panel_pdf = run_sql(delivered_dir, EXPLORED_ROWS).to_pandas()
    bands_pdf = (
        exploration.permit_trend_bands(spark, delivered_dir)
        .toPandas()
        .sort_values("grid_no")
    )
    assert len(bands_pdf) == 100 * panel_pdf["division"].nunique()
    for division, band in bands_pdf.groupby("division"):
        points = panel_pdf.loc[
            panel_pdf["division"] == division, ["construction_permits", "zhvi"]
        ].dropna()
        assert set(band["points"]) == {len(points)}
        assert_band_matches_robust_standard_errors(band, points)


def test_bootstrap_resamples_individual_rows_regardless_of_partitioning(
    spark, configure
):
    points_df = spark.range(20_000).selectExpr(
        "id", "'all' AS g", "sqrt(id) AS x", "id % 7 AS y"
    )
    single_partition_bands = bootstrap_confidence_bands(
        points_df.coalesce(1), ["id"], "g", "x", "y", 50, grid_size=2
    ).toPandas()
    row_hashes, x, y = (
        points_df.selectExpr("xxhash64(42, id)", "x", "y").toArrow().columns
    )
    resample_weights = compute_resample_weights(row_hashes.to_numpy(), 50)
    assert (resample_weights.mean(), resample_weights.var()) == pytest.approx(
        (1, 1), abs=0.01
    )
    assert np.abs(np.corrcoef(resample_weights.T) - np.eye(50)).max() < 0.04
    intercepts = [
        np.polyfit(x, y, 1, w=np.sqrt(weights))[1] for weights in resample_weights.T
    ]
    band = single_partition_bands.query("grid_no == 0")[["lower", "upper"]]
    np.testing.assert_allclose(band, [np.quantile(intercepts, [0.025, 0.975])])
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 333)
    repartitioned_bands = bootstrap_confidence_bands(
        points_df.repartition(5), ["id"], "g", "x", "y", 50, grid_size=2
    )
    assert_same_rows(repartitioned_bands, single_partition_bands)


def test_constant_predictor_has_no_confidence_band(spark):
    wide_df = spark.range(3).selectExpr(
        "id", "0.1D AS flat", "id * 1D AS rising", "id * 2D AS y"
    )
    points_df = wide_df.unpivot(["id", "y"], ["flat", "rising"], "name", "x")
    assert collect_sorted_rows(
        bootstrap_confidence_bands(points_df, ["id"], "name", "x", "y", grid_size=2)
    ) == [
        ("rising", 0, 3, 0, *[pytest.approx(0)] * 3),
        ("rising", 1, 3, 2, *[pytest.approx(4)] * 3),
    ]
