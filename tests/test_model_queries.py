"""Tests for the output rows, structure and holdout accuracy of the model queries on the sample tables."""

import numpy as np
import pandas as pd
import pytest

from civicspark.forecast import additive
from civicspark.operators.hierarchy import LEAF_KEYS, NODE_KEYS
from civicspark.queries import baselines, models
from civicspark.queries.shared_sql import (
    NUMBERED_SERIES_CTE,
    WEEKLY_WEATHER_CTE,
    WEEKLY_VOLUME_CTE,
)
from tests.comparing import run_sql

KEY = [*NODE_KEYS, "ds"]


def sort_by_node(pdf):
    """Sort by node and week, replacing the null keys of rolled-up nodes with empty strings."""
    return pdf.fillna(dict.fromkeys(LEAF_KEYS, "")).sort_values(KEY, ignore_index=True)


def rmse(pdf, prediction, by=NODE_KEYS):
    return np.sqrt(
        ((pdf.y - prediction) ** 2).groupby([pdf[name] for name in by]).mean()
    )


def linear_trend_rmse(pdf):
    def compute_node_rmse(node):
        days = pd.to_datetime(node.ds).sub(pd.Timestamp(2020, 1, 1)).dt.days
        return np.sqrt(
            np.mean((node.y - np.polyval(np.polyfit(days, node.y, 1), days)) ** 2)
        )

    return pdf.groupby(list(NODE_KEYS))[["ds", "y"]].apply(compute_node_rmse)


def with_folds(pdf):
    """Add each week's test fold (negative for training-only weeks) and that fold's training mean."""
    nodes = pdf.groupby(list(NODE_KEYS))
    fold = 3 - nodes.cumcount(ascending=False) // (nodes.y.transform("size") // 5)
    expanding_mean = (nodes.y.cumsum() - pdf.y) / nodes.cumcount()
    training_mean = expanding_mean.groupby(
        [*(pdf[name] for name in NODE_KEYS), fold]
    ).transform("first")
    return pdf.assign(fold=fold, training_mean=training_mean)


def assert_same_weeks(result, expected, *extra_columns):
    columns = [*KEY, "y", *extra_columns]
    pd.testing.assert_frame_equal(
        result[columns], expected[columns].reset_index(drop=True), check_dtype=False
    )


@pytest.fixture(scope="module")
def all_weeks(data_dir):
    weeks = sort_by_node(
        run_sql(f"WITH {NUMBERED_SERIES_CTE} FROM numbered", data_dir).to_pandas()
    )
    lag_mean = weeks.groupby(list(NODE_KEYS)).y.transform(
        lambda y: y.shift().rolling(4, min_periods=1).mean()
    )
    return weeks.assign(lag_mean=lag_mean)


@pytest.fixture(scope="module")
def weeks(all_weeks):
    return all_weeks[all_weeks.n > 100].reset_index(drop=True)


@pytest.fixture
def run(spark, data_dir):
    return lambda query: sort_by_node(query(spark, data_dir).toPandas())


def test_fit_additive(run, weeks):
    fitted = run(models.fit_additive)
    assert_same_weeks(fitted, weeks)
    np.testing.assert_allclose(
        fitted.yhat, fitted.trend + fitted.season + fitted.rain_effect
    )
    model_rmse = rmse(fitted, fitted.yhat)
    baseline_rmse = linear_trend_rmse(fitted)
    assert (model_rmse <= baseline_rmse).all()
    assert model_rmse.sum() <= 0.9 * baseline_rmse.sum()
    half_widths = (
        (fitted.yhat_upper - fitted.yhat)
        .groupby([fitted[name] for name in NODE_KEYS])
        .max()
    )
    np.testing.assert_allclose(half_widths, 1.2816 * model_rmse)


def test_backtest_additive(run, weeks):
    backtest = run(models.backtest_additive)
    expected = with_folds(weeks).query("fold >= 0")
    assert_same_weeks(backtest, expected, "fold")
    last_fold = backtest.query("fold == 3")
    baseline = expected.query("fold == 3")
    assert (
        rmse(last_fold, last_fold.yhat).sum()
        <= 0.95 * rmse(baseline, baseline.training_mean).sum()
    )

    in_interval = backtest.y.between(backtest.yhat_lower, backtest.yhat_upper)
    nodes = backtest.assign(
        relative=(backtest.y - backtest.yhat).abs() / backtest.y, inside=in_interval
    ).groupby(list(NODE_KEYS))
    np.testing.assert_allclose(
        nodes.rmse.max(),
        rmse(backtest, backtest.yhat, [*NODE_KEYS, "fold"])
        .groupby(list(NODE_KEYS))
        .mean(),
    )
    np.testing.assert_allclose(
        nodes[["mape", "coverage"]].min(), nodes[["relative", "inside"]].mean()
    )


def test_backtest_boosted(run, weeks):
    backtest = run(models.backtest_boosted)
    assert_same_weeks(
        backtest,
        with_folds(weeks.query("row_no > 1")).query("fold >= 0"),
        "fold",
        "lag_mean",
    )
    fold_keys = [*NODE_KEYS, "fold"]
    assert (
        rmse(backtest, backtest.yhat, fold_keys).sum()
        <= 2 * rmse(backtest, backtest.lag_mean, fold_keys).sum()
    )
    assert backtest.coverage.isna().all()


def test_forecast_skill(spark, data_dir, weeks):
    scores = (
        models.forecast_skill(spark, data_dir)
        .toPandas()
        .fillna(dict.fromkeys(LEAF_KEYS, ""))
    )
    pivoted = scores.pivot(index=list(NODE_KEYS), columns="method")
    assert pivoted.rmse.columns.tolist() == ["additive", "linear", "naive", "seasonal"]
    assert len(pivoted) == weeks.groupby(list(NODE_KEYS)).ngroups
    np.testing.assert_allclose(
        pivoted.skill, 1 - pivoted.rmse.div(pivoted.rmse.naive, axis=0)
    )
    np.testing.assert_array_equal(
        pivoted.method_rank, pivoted.rmse.rank(axis=1, method="first")
    )
    assert pivoted.skill.additive.median() > 0


def test_train_additive_hierarchy(run, weeks):
    trained = run(models.train_additive_hierarchy)
    assert_same_weeks(trained, weeks)
    assert set(trained.flexibility) <= {0.01, 0.1, 0.5}
    is_training = 5 * weeks.row_no <= 4 * weeks.n
    assert (trained.holdout_yhat.isna() == is_training).all()

    training_mean = (
        weeks.y.where(is_training)
        .groupby([weeks[name] for name in NODE_KEYS])
        .transform("mean")
    )
    holdout = trained[~is_training]
    assert (
        rmse(holdout, holdout.holdout_yhat).sum()
        <= 0.9 * rmse(holdout, training_mean[~is_training]).sum()
    )
    assert rmse(trained, trained.yhat).sum() <= 0.9 * linear_trend_rmse(trained).sum()


def test_train_typical_leaf(run, all_weeks):
    trained = run(models.train_typical_leaf).rename(columns={"y_mean": "y"})
    has_enough_data = all_weeks.groupby(list(NODE_KEYS)).n_cells.transform("sum") > 100
    expected = (
        all_weeks[has_enough_data]
        .query("level != 'leaf' and n >= 5")
        .reset_index(drop=True)
    )
    assert_same_weeks(trained, expected.assign(y=expected.y_mean), "n_cells")
    assert (
        trained.holdout_yhat.isna() == (5 * expected.row_no <= 4 * expected.n)
    ).all()

    rmse_totals = np.zeros(2)
    for _, node in trained.groupby(list(NODE_KEYS)):
        days = np.array([(day - node.ds.iloc[0]).days for day in node.ds])
        linear_trend = np.polyval(
            np.polyfit(days, node.y, 1, w=np.sqrt(node.n_cells)), days
        )
        rmse_totals += [
            np.sqrt(np.average((node.y - yhat) ** 2, weights=node.n_cells))
            for yhat in (node.yhat, linear_trend)
        ]
        assert np.average(node.yhat, weights=node.n_cells) == pytest.approx(
            np.average(node.y, weights=node.n_cells)
        )
    assert rmse_totals[0] <= 0.9 * rmse_totals[1]


def test_train_chosen_features(run, data_dir):
    sql = f"""
        WITH {WEEKLY_VOLUME_CTE}, {WEEKLY_WEATHER_CTE}, weekly_counts AS (
            SELECT year, week, category AS service_category, neighbourhood AS neighborhood, volume, 0 AS rain
            FROM weekly), {NUMBERED_SERIES_CTE}
        SELECT numbered.* EXCLUDE (rain_mm), coalesce(weather.rain_mm, 0) AS rain_mm, coalesce(temp_c, 0) AS temp_c,
            avg(y) OVER (
                PARTITION BY category, neighbourhood ORDER BY ds ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS lag_mean,
            IF(5 * (row_no - 1) <= 4 * (n - 1), 'train', 'validation') AS split
        FROM numbered LEFT JOIN weather ON year = isoyear(ds) AND week = week(ds)"""
    expected = sort_by_node(run_sql(sql, data_dir).to_pandas()).query(
        "n > 100 and row_no > 1"
    )
    training_errors = {}
    for features, scored in run(models.train_chosen_features).groupby("features"):
        assert_same_weeks(
            scored.reset_index(), expected, "split", "lag_mean", "rain_mm", "temp_c"
        )
        training = scored.query("split == 'train'")
        holdout = scored.query("split == 'validation'")
        np.testing.assert_allclose(
            scored.groupby(list(NODE_KEYS)).rmse.min(), rmse(holdout, holdout.yhat)
        )
        assert (
            scored.groupby([*NODE_KEYS, *features.split(",")]).yhat.nunique() == 1
        ).all()
        training_errors[features] = rmse(training, training.yhat).sum()
    baseline_rmse = rmse(training, training.lag_mean).sum()
    assert (
        training_errors["lag_mean,rain_mm,temp_c"]
        < training_errors["lag_mean"]
        < baseline_rmse
    )


def test_train_boosted_hierarchy(run, weeks):
    trained = run(models.train_boosted_hierarchy)
    expected = with_folds(weeks.query("row_no > 1").reset_index())
    assert_same_weeks(trained, expected)
    assert (trained.cv_yhat.isna() == (expected.fold < 0)).all()
    backtest = expected.assign(cv_yhat=trained.cv_yhat).query("fold >= 0")
    fold_keys = [*NODE_KEYS, "fold"]
    assert (
        rmse(backtest, backtest.cv_yhat, fold_keys).sum()
        < rmse(backtest, backtest.training_mean, fold_keys).sum()
    )
    assert rmse(trained, trained.yhat).sum() < rmse(expected, expected.lag_mean).sum()


def test_fit_boosted_pooled(spark, data_dir, all_weeks):
    scored = sort_by_node(
        models.fit_boosted_pooled(spark, data_dir).toPandas().assign(level="leaf")
    )
    leaf_weeks = all_weeks.query("level == 'leaf' and row_no > 1")
    dates = sorted(set(leaf_weeks.ds))
    is_test = leaf_weeks.ds >= dates[len(dates) * 4 // 5]
    assert_same_weeks(scored, leaf_weeks[is_test], "lag_mean", "rain_mm")
    training_mean = leaf_weeks.y[~is_test].mean()
    assert (
        rmse(scored, scored.yhat, ["level"]).item()
        <= 0.75 * rmse(scored, training_mean, ["level"]).item()
    )


def test_forecast_next_weeks(run, all_weeks, weeks):
    forecasts = run(models.forecast_next_weeks)
    assert (
        (forecasts.ds - all_weeks.ds.max()).map(lambda delta: delta.days)
        == 7 * forecasts.horizon
    ).all()
    nodes = forecasts.groupby(list(NODE_KEYS))
    history = weeks.groupby(list(NODE_KEYS))
    assert (nodes.size() == 12).all()
    np.testing.assert_allclose(nodes.rain_mm.max(), history.rain_mm.mean())
    np.testing.assert_allclose(
        np.diff(forecasts.trend.to_numpy().reshape(-1, 12), n=2), 0, atol=1e-8
    )
    recent_mean = history.y.apply(lambda y: y.tail(52).mean())
    assert (nodes.yhat.mean() - recent_mean).abs().sum() <= 0.4 * recent_mean.sum()


def test_forecast_trend_uncertainty(run, weeks):
    forecasts = run(models.forecast_trend_uncertainty)
    widths = (forecasts.yhat_upper - forecasts.yhat_lower).to_numpy().reshape(-1, 52)
    assert len(widths) == weeks.groupby(list(NODE_KEYS)).ngroups
    assert (np.diff(widths) > 0).all()


def test_fit_changepoint_trend_is_optimal(run, weeks):
    fitted = run(baselines.fit_changepoint_trend)
    assert_same_weeks(fitted, weeks)
    for _, node in fitted.groupby(list(NODE_KEYS)):
        days = np.array([day.toordinal() for day in node.ds])
        t, y_scaled = (days - days[0]) / np.ptp(days), node.y.to_numpy() / node.y.max()
        residuals = y_scaled - node.trend.to_numpy() / node.y.max()
        knots = t[[j * (len(t) * 4 // 5 - 1) // 25 for j in range(1, 26)]]
        # Dual-feasible residuals give a lower bound on the objective; the fit is optimal if the duality gap is zero.
        np.testing.assert_allclose([residuals.sum(), residuals @ t], 0, atol=1e-8)
        assert np.abs(residuals @ np.maximum(t[:, None] - knots, 0)).max() <= 0.2 + 1e-8
        np.testing.assert_allclose(
            node.objective, residuals @ y_scaled - residuals @ residuals / 2, rtol=1e-8
        )


@pytest.mark.parametrize(
    "query",
    [
        models.fit_additive,
        models.backtest_additive,
        models.backtest_boosted,
        models.train_additive_hierarchy,
        models.train_boosted_hierarchy,
        models.train_typical_leaf,
        models.train_chosen_features,
        models.fit_boosted_pooled,
        models.forecast_trend_uncertainty,
    ],
    ids=lambda query: query.__name__,
)
@pytest.mark.parametrize("any_data_dir", ["awkward", "empty"], indirect=True)
def test_predictions_are_finite_on_edge_case_and_empty_tables(
    spark, any_data_dir, query
):
    assert np.isfinite(query(spark, any_data_dir).toArrow()["yhat"].to_numpy()).all()
