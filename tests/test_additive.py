import numpy as np
import pytest
from pyspark.sql.functions import expr

from civicspark.forecast import additive, hinges, trends
from civicspark.operators.hierarchy import NODE_KEYS
from tests.building import monday, make_series
from tests.comparing import collect_column, collect_rows

WEEKS = np.arange(208)
RAIN = 7 * WEEKS % 23
TREND = 50 + 0.2 * WEEKS + 0.3 * np.maximum(WEEKS - 100, 0)
SEASONALITY = 10 * np.sin(2 * np.pi * 7 * WEEKS / 365.25)
TRUE_SIGNAL = TREND + SEASONALITY + 0.5 * RAIN
NOISE = np.random.default_rng(0).normal(0, 3, len(WEEKS))


def histories(spark, rain=RAIN, **volumes):
    return additive.histories(make_series(spark, rain, **volumes))


def test_recovers_known_trend_seasonality_and_rain_effect(spark):
    fitted = (
        additive.predict_weeks(
            additive.fit(histories(spark, elm=TRUE_SIGNAL)), NODE_KEYS
        )
        .toPandas()
        .sort_values("ds")
    )
    for component, expected in (
        ("trend", TREND),
        ("season", SEASONALITY),
        ("rain_effect", 0.5 * RAIN),
    ):
        np.testing.assert_allclose(fitted[component], expected, atol=0.3)


def test_seasonality_requires_two_years_and_constant_rain_has_no_effect(spark):
    fitted = additive.fit(
        histories(spark, [0.1] * 208, short=TRUE_SIGNAL[:105], long=TRUE_SIGNAL[:106])
    )
    effects = fitted.selectExpr("neighbourhood", "size(season)", "rain_coef")
    assert collect_rows(effects) == [("long", 10, 0), ("short", 0, 0)]


def test_sparse_two_year_series_uses_all_harmonics(spark):
    sparse = [
        y if week % 9 == 0 else None
        for week, y in enumerate((TRUE_SIGNAL + NOISE).tolist()[:109])
    ]
    fitted = additive.fit(histories(spark, elm=sparse))
    assert collect_rows(fitted.selectExpr("n_weeks", "size(season)")) == [(13, 10)]
    assert np.isfinite(additive.predict_weeks(fitted, NODE_KEYS).toPandas().yhat).all()


def test_failed_fit_raises_error_with_node_name(spark, monkeypatch):
    monkeypatch.setattr(hinges, "_MAX_STEPS", 1)
    with pytest.raises(
        Exception, match="can't fit Other_elm: the changes of slope did not converge"
    ):
        additive.predict_weeks(
            additive.fit(histories(spark, elm=TRUE_SIGNAL)), NODE_KEYS
        ).collect()


def test_weeks_are_weighted_by_leaf_count(spark):
    volumes = np.array([10.0, 30, 10, 30, 10, 30])
    n_cells = np.array([1, 9, 1, 9, 1, 9])
    series = make_series(spark, elm=volumes).withColumn(
        "n_cells", expr("IF(y = 30, 9L, 1L)")
    )
    fitted = additive.predict_weeks(
        additive.fit(additive.histories(series), 1e-9), NODE_KEYS
    )
    expected = np.polyval(
        np.polyfit(WEEKS[:6], volumes, 1, w=np.sqrt(n_cells)), WEEKS[:6]
    )
    np.testing.assert_allclose(collect_column(fitted, "yhat", by="ds"), expected)
    tuned = additive.tune(additive.histories(series)).first()
    assert tuned.holdout_rmse**2 == pytest.approx(
        np.average((volumes[4:] - tuned.holdout_yhat) ** 2, weights=[1, 9])
    )


def test_fits_constant_series_exactly(spark):
    fitted = additive.predict_weeks(
        additive.fit(histories(spark, elm=[7] * 150)), NODE_KEYS
    ).toPandas()
    np.testing.assert_allclose(fitted[["yhat_lower", "yhat", "yhat_upper"]], 7)


def test_lower_flexibility_shrinks_changepoint_deltas(spark):
    history_df = histories(spark, elm=TRUE_SIGNAL + NOISE)
    delta_norms = [
        sum(abs(c.delta) for c in additive.fit(history_df, scale).first().changepoints)
        for scale in (1e-5, 0.005, 0.5)
    ]
    assert 0 == delta_norms[0] < delta_norms[1] < delta_norms[2]


def test_backtest_does_not_leak_current_or_future_fold_labels(spark):
    tampered = np.where(WEEKS >= 208 - 2 * 41, 1000.0, TRUE_SIGNAL + NOISE)
    predictions = additive.backtest(
        histories(spark, elm=TRUE_SIGNAL + NOISE, tampered=tampered)
    ).toPandas()
    yhat = predictions.pivot(
        index=["fold", "ds"], columns="neighbourhood", values="yhat"
    )
    assert (yhat.elm == yhat.tampered).groupby("fold").all().tolist() == [
        True,
        True,
        True,
        False,
    ]


def test_tune_selects_lowest_holdout_rmse_and_refits(spark):
    history_df = histories(spark, elm=TRUE_SIGNAL + NOISE)
    errors = {
        scale: additive.tune(history_df, [scale]).first().holdout_rmse
        for scale in (1e-4, 0.1, 50)
    }
    tuned = additive.tune(history_df, list(errors)).first()
    assert tuned.flexibility == min(errors, key=errors.get)
    assert tuned.holdout_rmse == pytest.approx(
        np.sqrt(np.mean(((TRUE_SIGNAL + NOISE)[166:] - tuned.holdout_yhat) ** 2))
    )
    assert (
        tuned.changepoints
        == additive.fit(history_df, tuned.flexibility).first().changepoints
    )


def test_tune_breaks_ties_by_candidate_order_and_skips_failed_fits(spark):
    assert (
        additive.tune(histories(spark, elm=TRUE_SIGNAL), [0, 2e-9, 1e-9])
        .first()
        .flexibility
        == 2e-9
    )


def test_detects_known_changepoint(spark):
    history_df = histories(
        spark, bent=400 - 3 * np.abs(WEEKS - 99), straight=100 + WEEKS
    )
    trends_df = trends.fit_piecewise_trends(history_df, penalty=0.01)
    changepoints = trends.extract_changepoints(trends_df).toPandas().sort_values("ds")
    assert set(changepoints.neighbourhood) == {"bent"}
    assert changepoints.ds[
        (changepoints.slope_before - changepoints.slope_after).idxmax()
    ] == monday(99)
    annual_slope = 3 * 365.25 / 7
    assert (
        changepoints.slope_before.iloc[0],
        changepoints.slope_after.iloc[-1],
    ) == pytest.approx((annual_slope, -annual_slope), rel=0.02)
