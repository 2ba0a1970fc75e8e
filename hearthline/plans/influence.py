"""Feature importance for home values. Influence measures predictive weight, not causation."""

import datetime as dt
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthline.functions.months import add_months
from hearthline.functions.numbers import growth
from hearthline.io.tables import create_local_dataframe
from hearthline.models import experiment
from hearthline.models.experiment import LINEAR_MODEL_TYPES, MODEL_NAMES
from hearthline.models.features import collect_distinct_keys
from hearthline.models.forest import (
    HISTOGRAM_MB,
    MAX_BINS,
    MAX_DEPTH,
    SEED,
    TreeParams,
    fit_forest,
)
from hearthline.models.inspection import partial_dependence, permutation_scores
from hearthline.models.linear import predict_with_each_model
from hearthline.models.metrics import rank_features, score
from hearthline.models.per_market import fit_two_way_effects
from hearthline.models.study import Study
from hearthline.operators.timeline import with_month_offsets
from hearthline.plans.preparation import (
    build_market_study,
    build_materialised_market_study,
)
from hearthline.schema import INDICATORS, LABEL
from hearthline.session import resolve_output_dir
from hearthline.sources.panels import read_market_panel

_RANKING_SCHEMA = "feature string, value double, rank int"
# Above this R-squared, a feature is treated as perfectly collinear, so its VIF is unbounded.
_PERFECT_COLLINEARITY_THRESHOLD = 0.999999


def coefficient_ranking(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank features by linear and ridge coefficients, including each effect in dollars per unit."""
    out_dir = resolve_output_dir(spark, out_dir)
    study = build_market_study(spark, data_dir)
    feature_scales = dict(
        zip(study.space.names, study.training.scaler.scale, strict=True)
    )
    rows = []
    for name, model in experiment.fit_models(study, LINEAR_MODEL_TYPES).items():
        experiment.write_ranking(spark, name, model, out_dir)
        rows += [
            (name, feature, value, value / feature_scales[feature], rank)
            for feature, value, rank in rank_features(model.influence)
        ]
    return create_local_dataframe(
        spark,
        rows,
        "model string, feature string, value double, per_unit double, rank int",
    )


def forest_importances(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    max_depth: int = MAX_DEPTH,
    max_bins: int = MAX_BINS,
    histogram_mb: int = HISTOGRAM_MB,
) -> DataFrame:
    """Rank features by random forest importance (share of the reduction in squared error)."""
    study = build_materialised_market_study(spark, data_dir, out_dir)
    forest = fit_forest(study, TreeParams(max_depth, max_bins, histogram_mb))
    experiment.write_ranking(
        spark, MODEL_NAMES["forest"], forest, resolve_output_dir(spark, out_dir)
    )
    return create_local_dataframe(
        spark, rank_features(forest.influence), _RANKING_SCHEMA
    )


def top_drivers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    count: int = 15,
    max_depth: int = MAX_DEPTH,
    max_bins: int = MAX_BINS,
    histogram_mb: int = HISTOGRAM_MB,
) -> DataFrame:
    """Return the top ``count`` features for each of the three models."""
    study = build_materialised_market_study(spark, data_dir, out_dir)
    models = experiment.fit_models(
        study, growth=TreeParams(max_depth, max_bins, histogram_mb)
    )
    rows = [
        (name, rank, feature, value)
        for name, model in models.items()
        for feature, value, rank in rank_features(model.influence)[:count]
    ]
    return create_local_dataframe(
        spark, rows, "model string, rank int, feature string, value double"
    )


def lasso_driver_selection(
    spark: SparkSession,
    data_dir: str,
    *,
    strengths: Sequence[float] = (0.3, 0.1, 0.03, 0.01),
) -> DataFrame:
    """Select features along a lasso regularisation path.

    Each strength is a fraction of the smallest penalty that sets all coefficients to zero.
    """
    problem = build_market_study(spark, data_dir).training
    alphas = [strength * problem.strongest_pull for strength in strengths]
    rows = [
        (step, feature, alpha, weight, weight != 0)
        for step, alpha in enumerate(alphas, start=1)
        for feature, weight in problem.lasso(alpha).influence.items()
    ]
    return create_local_dataframe(
        spark,
        rows,
        "step int, feature string, alpha double, weight double, selected boolean",
    )


def lasso_driver_stability(
    spark: SparkSession,
    data_dir: str,
    *,
    end_years: range = range(2014, 2025),
    period_years: int = 5,
    strength: float = 0.03,
) -> DataFrame:
    """Measure how often the lasso selects each feature across rolling multi-year windows."""
    study = build_market_study(spark, data_dir)
    rows, num_periods, selection_counts = [], 0, Counter()
    for year in end_years:
        period = study.period(
            dt.date(year - period_years + 1, 1, 1), dt.date(year + 1, 1, 1)
        )
        if period.rows == 0:
            continue
        problem = study.problem(period)
        alpha = strength * problem.strongest_pull
        num_periods += 1
        for feature, weight in problem.lasso(alpha).influence.items():
            rows.append((year, feature, period.rows, alpha, weight, weight != 0))
            selection_counts[feature] += weight != 0
    return create_local_dataframe(
        spark,
        [
            (year, feature, *fit_stats, selection_counts[feature] / num_periods)
            for year, feature, *fit_stats in rows
        ],
        "end_year int, feature string, period_rows bigint, alpha double, weight double, "
        "selected boolean, selected_share double",
    )


def drop_one_driver_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a feature ablation: refit ridge without each feature group and measure holdout error."""
    study = build_market_study(spark, data_dir)
    feature_groups = study.space.families
    excluded_features = dict(enumerate([[], *feature_groups.values()]))
    models = {
        variant: study.training.ridge(without=names)
        for variant, names in excluded_features.items()
    }
    scores = score(
        predict_with_each_model(study.test_rows, "variant", models), ["variant"]
    ).collect()
    mae, rmse = (
        {row.variant: row[metric] for row in scores} for metric in ("mae", "rmse")
    )
    baseline_rmse = rmse.get(0)
    rows = [
        (
            group,
            mae.get(variant),
            rmse.get(variant),
            rmse[variant] / baseline_rmse if baseline_rmse else None,
        )
        for variant, group in enumerate(feature_groups, start=1)
    ]
    return create_local_dataframe(
        spark, rows, "driver string, mae double, rmse double, rmse_ratio double"
    )


def growth_driver_ranking(
    spark: SparkSession, data_dir: str, *, months_ahead: int = 12
) -> DataFrame:
    """Rank features by ridge coefficient, using future home value growth as the label."""
    panel = read_market_panel(spark, data_dir)
    df = with_month_offsets(
        panel.complete_rows(), panel.entity, later=(LABEL, months_ahead)
    )
    label = F.when(F.expr("zhvi > 0 AND later > 0"), growth("later", LABEL))
    study = Study.of_rows(df.withColumn("growth", label), panel.entity, label="growth")
    # The target month must also precede the holdout period to avoid leakage.
    train_period = study.period(before=add_months(study.split_date, -months_ahead))
    return create_local_dataframe(
        spark,
        rank_features(study.problem(train_period).ridge().influence),
        _RANKING_SCHEMA,
    )


def value_change_attribution(
    spark: SparkSession, data_dir: str, *, months: int = 12
) -> DataFrame:
    """Decompose each market's home value change over ``months`` into dollar effects per feature.

    Each effect is the change in the feature times its unscaled least-squares coefficient.
    """
    study = build_market_study(spark, data_dir)
    features = study.space.numeric
    model = study.training.least_squares()
    lag_specs = {f"{name}_before": (name, -months) for name in (LABEL, *features)}
    lagged_df = with_month_offsets(
        study.space.indexed(study.labelled_rows()), study.entity, **lag_specs
    )
    # Add zero to normalise the -0.0 that an unchanged feature can produce.
    effect_exprs = [
        f"({name} - {name}_before) * {coefficient}D + 0 AS {name}_effect"
        for name, coefficient in zip(features, model.weights / model.scaler.scale)
    ]
    changes_df = lagged_df.where("zhvi_before IS NOT NULL").selectExpr(
        study.entity,
        "date",
        "division",
        "zhvi - zhvi_before AS zhvi_change",
        *effect_exprs,
    )
    total_effect = " + ".join(f"{name}_effect" for name in features)
    abs_effects = {name: f"abs({name}_effect)" for name in sorted(INDICATORS)}
    when_clauses = " ".join(
        f"WHEN {abs_effect} THEN '{name}'" for name, abs_effect in abs_effects.items()
    )
    return changes_df.selectExpr(
        "*",
        f"zhvi_change - ({total_effect}) AS unexplained",
        f"CASE nullif(greatest({', '.join(abs_effects.values())}), 0) {when_clauses} END AS top_driver",
    )


def feature_collinearity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric feature's R-squared on the others and its variance inflation factor."""
    problem = build_market_study(spark, data_dir).training
    r2_by_feature = {
        feature: problem.explained_share(feature) for feature in problem.space.numeric
    }
    rows = [
        (
            feature,
            r2,
            (
                None
                if r2 is None or r2 > _PERFECT_COLLINEARITY_THRESHOLD
                else 1 / (1 - r2)
            ),
        )
        for feature, r2 in r2_by_feature.items()
    ]
    return create_local_dataframe(spark, rows, "feature string, r2 double, vif double")


def market_effects_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate indicator slopes with two-way fixed effects for market and month."""
    panel = read_market_panel(spark, data_dir)
    dates = collect_distinct_keys(panel.rows, ["date"])["date"]
    labelled_df = panel.complete_rows().where("labelled")
    slopes, *counts = fit_two_way_effects(labelled_df, panel.entity, INDICATORS, dates)
    slopes = [None] * len(INDICATORS) if slopes is None else slopes
    return create_local_dataframe(
        spark,
        [
            (name, slope, *counts)
            for name, slope in zip(INDICATORS, slopes, strict=True)
        ],
        "indicator string, slope double, panel_rows bigint, markets bigint, months bigint",
    )


def forest_interaction_profile(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    quantiles: Sequence[float] = (0.1, 0.3, 0.5, 0.7, 0.9),
    max_depth: int = MAX_DEPTH,
    max_bins: int = MAX_BINS,
    histogram_mb: int = HISTOGRAM_MB,
) -> DataFrame:
    """Compute the forest's partial dependence on income and rental vacancy over the holdout set.

    Grid values are training set quantiles. ``income_lift`` is the change in mean prediction from
    the lowest income at the same vacancy rate. ``scarcity_premium`` is that lift minus the lift at
    the highest vacancy rate; a positive value means lower vacancy amplifies the income effect.
    """
    study = build_materialised_market_study(spark, data_dir, out_dir)
    forest = fit_forest(study, TreeParams(max_depth, max_bins, histogram_mb))
    grid_features = ["median_income", "rental_vacancy_rate"]
    grid_values = study.train_rows.approxQuantile(
        grid_features, sorted(quantiles), relativeError=0.0001
    )
    grid_df = partial_dependence(
        forest, study, dict(zip(grid_features, grid_values))
    ).toDF(
        "income_step", "vacancy_step", *grid_features, "test_rows", "mean_prediction"
    )
    income_window = Window.partitionBy("vacancy_step").orderBy("income_step")
    vacancy_window = Window.partitionBy("income_step").orderBy(F.desc("vacancy_step"))
    lift = F.col("mean_prediction") - F.first("mean_prediction").over(income_window)
    premium = F.col("income_lift") - F.first("income_lift").over(vacancy_window)
    return grid_df.withColumn("income_lift", lift).withColumn(
        "scarcity_premium", premium
    )


def forest_holdout_importance(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    seed: int = SEED,
    max_depth: int = MAX_DEPTH,
    max_bins: int = MAX_BINS,
    histogram_mb: int = HISTOGRAM_MB,
) -> DataFrame:
    """Rank features by permutation importance, measured as the increase in forest holdout RMSE.

    Unlike training importances, this shows which features the forest relies on for unseen months.
    """
    study = build_materialised_market_study(spark, data_dir, out_dir)
    forest = fit_forest(study, TreeParams(max_depth, max_bins, histogram_mb))
    scores = permutation_scores(forest, study, seed).collect()
    scores_by_feature = {row.feature: row for row in scores}
    baseline = scores_by_feature.pop(None, None)
    ranked_scores = sorted(
        scores_by_feature.items(), key=lambda item: (-item[1].rmse, item[0])
    )
    rows = [
        (
            name,
            row.test_rows,
            baseline.rmse,
            row.rmse,
            row.rmse - baseline.rmse,
            row.mae - baseline.mae,
            rank,
        )
        for rank, (name, row) in enumerate(ranked_scores, start=1)
    ]
    return create_local_dataframe(
        spark,
        rows,
        "feature string, test_rows bigint, baseline_rmse double, shuffled_rmse double, "
        "rmse_increase double, mae_increase double, rank int",
    )
