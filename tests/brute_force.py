"""Brute-force reference models on full design matrices, used to verify the Spark jobs."""

from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd

from hearthline.schema import ANNUAL_COLUMNS, INDICATORS, MONTHLY_MEASURES
from tests.support import read_input


@cache
def first_rows(data_dir: str) -> pd.DataFrame:
    """Read the market panel, keeping the first row per key and adding a sequential ``month`` index."""
    panel = (
        read_input(data_dir, "market_panel")
        .to_pandas()
        .rename(columns={"obs_date": "date"})
    )
    deduplicated = panel.loc[panel.groupby(["market_id", "date"])["row_id"].idxmin()]
    return with_calendar(deduplicated.reset_index(drop=True))


def with_calendar(df: pd.DataFrame) -> pd.DataFrame:
    """Add the ``year`` and a sequential ``month`` index."""
    dates = pd.to_datetime(df["date"]).dt
    return df.assign(year=dates.year, month=dates.year * 12 + dates.month - 1)


def cut(dates: pd.Series):
    """Return the first test date of a chronological 80/20 split of the distinct dates."""
    unique_dates = np.unique(dates)
    return unique_dates[len(unique_dates) * 4 // 5]


def shift_by_months(df: pd.DataFrame, columns: list[str], months: int) -> pd.DataFrame:
    """Look up ``columns`` for each row's market at an exact month offset (negative for a lag)."""
    shifted_index = pd.MultiIndex.from_arrays([df["market_id"], df["month"] + months])
    return (
        df.set_index(["market_id", "month"])[columns]
        .reindex(shifted_index)
        .set_axis(df.index)
    )


@dataclass
class Design:
    """Rows with no missing measures, their unscaled features, and train/test masks of labelled rows."""

    rows: pd.DataFrame
    features: pd.DataFrame
    train: pd.Series
    test: pd.Series

    @classmethod
    def of(cls, df: pd.DataFrame, measures: tuple[str, ...] = INDICATORS) -> "Design":
        df = df[df[list(measures)].notna().all(axis=1)]
        is_before_split = df["date"] < cut(df["date"])
        has_label = df["zhvi"].notna()
        return cls(
            df,
            encode(df, df, measures),
            is_before_split & has_label,
            ~is_before_split & has_label,
        )

    def fit(self, alpha: float, train_mask: pd.Series | None = None) -> "Fit":
        train_mask = self.train if train_mask is None else train_mask
        return Fit.of(self.features[train_mask], self.rows["zhvi"][train_mask], alpha)

    def holdout(self, alpha: float) -> pd.DataFrame:
        test_rows = self.rows[self.test]
        predicted = self.fit(alpha).predict(self.features[self.test])
        return test_rows.assign(
            division_name=test_rows["division"],
            actual_zhvi=test_rows["zhvi"],
            predicted_zhvi=predicted,
        )


def encode(
    df: pd.DataFrame, reference: pd.DataFrame, measures=INDICATORS
) -> pd.DataFrame:
    """Build unscaled features for ``df``, using the time origin and categories of ``reference``."""
    columns = {name: df[name] for name in measures}
    columns["time_index"] = df["month"] - reference["month"].min()
    for level in sorted(set(reference["division"]))[1:]:
        columns[f"division_{level}"] = df["division"] == level
    for level in sorted(
        {str(month_index % 12 + 1) for month_index in reference["month"]}
    )[1:]:
        columns[f"month_{level}"] = df["month"] % 12 + 1 == int(level)
    return pd.DataFrame(columns).astype(float)


def fit_scaler(features: pd.DataFrame) -> tuple[pd.Series, pd.Series]:
    """Return means and population standard deviations; a constant feature gets its value and 1."""
    has_variance = features.nunique() > 1
    return features.mean().where(has_variance, features.iloc[0]), features.std(
        ddof=0
    ).where(has_variance, 1)


@dataclass
class Fit:
    """A fitted ridge regression, solved by least squares on the penalty-augmented design matrix."""

    mean: pd.Series
    scale: pd.Series
    weights: pd.Series
    intercept: float

    @classmethod
    def of(cls, features: pd.DataFrame, label: pd.Series, alpha: float) -> "Fit":
        mean, scale = fit_scaler(features)
        num_features = features.shape[1]
        design = np.vstack(
            [(features - mean) / scale, np.sqrt(alpha) * np.eye(num_features)]
        )
        target = np.r_[label - label.mean(), np.zeros(num_features)]
        weights = np.linalg.lstsq(design, target, rcond=1e-10)[0] * (
            features.nunique() > 1
        )
        return cls(mean, scale, weights, label.mean())

    def predict(self, features: pd.DataFrame) -> pd.Series:
        return self.intercept + ((features - self.mean) / self.scale) @ self.weights

    def ranking(self) -> pd.DataFrame:
        ranked_features = sorted(
            self.weights.index, key=lambda name: (-abs(self.weights[name]), name)
        )
        values = self.weights[ranked_features].to_numpy()
        return pd.DataFrame(
            {
                "feature": ranked_features,
                "value": values,
                "rank": range(1, len(ranked_features) + 1),
            }
        )


def compute_metrics(
    actual: pd.Series, predicted: pd.Series, *metric_names: str
) -> dict[str, float]:
    """Return the requested regression metrics."""
    error = predicted - actual
    mse = (error**2).mean()
    metrics = {
        "test_rows": len(error),
        "bias": error.mean(),
        "mae": error.abs().mean(),
        "rmse": np.sqrt(mse),
        "r2": 1 - mse / actual.var(ddof=0) if actual.nunique() > 1 else np.nan,
    }
    return {name: metrics[name] for name in metric_names}


def build_forecast_examples(
    df: pd.DataFrame, horizon: int
) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Return the forecast origins with their labels, and their unscaled features."""
    lagged_features = shift_by_months(df, ["zhvi", *ANNUAL_COLUMNS], -12).add_suffix(
        "_year_ago"
    )
    month_dummies = pd.DataFrame(
        {f"month_{n + 1}": df["month"] % 12 == n for n in range(1, 12)}
    )
    features = pd.concat(
        [df[[*MONTHLY_MEASURES, "month"]], lagged_features, month_dummies], axis=1
    )
    features = features.astype(float).dropna()
    target_date = (pd.to_datetime(df["date"]) + pd.DateOffset(months=horizon)).dt.date
    actual = shift_by_months(df, ["zhvi"], horizon)["zhvi"]
    labelled = df.assign(horizon=horizon, target_date=target_date, actual_zhvi=actual)
    return labelled.loc[features.index], features


def compute_holdout_forecasts(panel: pd.DataFrame) -> pd.DataFrame:
    """Return the test set forecasts for the one- and three-month horizons."""
    split_date = cut(Design.of(panel).rows["date"])
    forecasts = []
    for horizon in (1, 3):
        examples, features = build_forecast_examples(panel, horizon)
        has_label = examples["actual_zhvi"].notna()
        train_mask = has_label & (examples["target_date"] < split_date)
        test_mask = has_label & (examples["date"] >= split_date)
        model = Fit.of(features[train_mask], examples["actual_zhvi"][train_mask], 1.0)
        forecasts.append(
            examples[test_mask].assign(
                predicted_zhvi=model.predict(features[test_mask])
            )
        )
    return pd.concat(forecasts, ignore_index=True)
