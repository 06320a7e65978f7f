import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor
from pyspark.sql.functions import array

from civicspark.forecast import boosted, pooled
from civicspark.operators.hierarchy import NODE_KEYS
from civicspark.operators.metrics import compute_backtest_scores
from civicspark.operators.series import build_regression_frame
from civicspark.sources.tables import overwrite_table
from tests.building import monday, make_series
from tests.comparing import assert_same_rows, collect_column

WEEKS = np.arange(206)
RAIN = 7 * WEEKS % 23
STEP_SIGNAL = 20 + 30 * (RAIN > 11)
NOISY_SIGNAL = STEP_SIGNAL + np.random.default_rng(0).integers(0, 25, len(WEEKS))


def histories(spark, **volumes):
    return boosted.histories(make_series(spark, RAIN, **volumes))


def test_predicts_step_signal_on_unseen_weeks(spark):
    predictions = boosted.backtest(histories(spark, elm=STEP_SIGNAL)).toPandas()
    assert len(predictions) == 4 * 41
    np.testing.assert_allclose(predictions.yhat, predictions.y, atol=0.01)


def test_backtest_does_not_leak_current_week_label(spark):
    tampered = np.where(WEEKS == 205, 1000, NOISY_SIGNAL)
    predictions = boosted.backtest(
        histories(spark, elm=NOISY_SIGNAL, tampered=tampered)
    ).toPandas()
    yhat = predictions.pivot(index="ds", columns="neighbourhood", values="yhat")
    assert (yhat.elm == yhat.tampered).all()


def test_tune_selects_hyperparameters_with_lowest_backtest_rmse(spark):
    history_df = histories(spark, elm=NOISY_SIGNAL)
    grid = [
        (rate, n_trees)
        for rate in boosted.LEARNING_RATE_GRID
        for n_trees in boosted.N_TREES_GRID
    ]
    errors = {
        params: compute_backtest_scores(
            boosted.backtest(history_df, *params), NODE_KEYS
        )
        .first()
        .rmse
        for params in grid
    }
    best_params = min(errors, key=errors.get)
    tuned = boosted.tune(history_df).first()
    assert (
        (tuned.learning_rate, tuned.n_trees)
        == (best_params[0], tuned.forest.n_trees)
        == best_params
    )
    assert tuned.cv_rmse == pytest.approx(errors[best_params])
    assert tuned.cv_yhat == collect_column(
        boosted.backtest(history_df, *best_params), "yhat", by="ds"
    )


def test_tune_breaks_ties_by_grid_order(spark):
    tuned = boosted.tune(histories(spark, flat=[7] * 30)).first()
    assert (tuned.learning_rate, tuned.n_trees) == (0.01, 50)


def test_results_are_independent_of_arrow_batch_size(spark, setting):
    history_df = histories(
        spark, **{f"n{n}": np.roll(NOISY_SIGNAL, n)[: 12 + n % 9] for n in range(300)}
    )
    large_batch_df = boosted.backtest(history_df, n_trees=5).checkpoint()
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    assert_same_rows(boosted.backtest(history_df, n_trees=5), large_batch_df)


def test_pooled_model_predicts_unseen_series_and_round_trips_through_storage(
    spark, tmp_path
):
    features_df = build_regression_frame(
        make_series(
            spark, RAIN, old=STEP_SIGNAL, new=[None] * 200 + STEP_SIGNAL[200:].tolist()
        )
    ).checkpoint()
    train_df, test_df = pooled.temporal_train_test_split(features_df)
    model = pooled.fit(train_df, n_trees=3)
    scored_df = pooled.predict(overwrite_table(model, str(tmp_path)), test_df)
    assert_same_rows(scored_df, pooled.predict(model, test_df))

    predictions = scored_df.toPandas()
    assert predictions.ds.min() == monday(1 + 164)
    assert set(predictions.neighbourhood) == {"old", "new"}
    np.testing.assert_allclose(predictions.yhat, predictions.y, atol=0.01)


def test_pooled_model_matches_gbt_regressor_including_at_split_thresholds(spark):
    df = spark.range(0, 600, 1, 3).selectExpr(
        "id % 40 / 2 AS lag_mean", "id % 7 / 2 AS rain_mm", "sin(id) * id AS y"
    )
    df = df.withColumn("features", array_to_vector(array(*boosted.FEATURES)))
    train_df = df.where("lag_mean % 1 = 0 AND rain_mm % 1 = 0")
    params = {
        "maxDepth": 6,
        "stepSize": 0.3,
        "maxBins": pooled.BINS_PER_FEATURE,
        "seed": 42,
        "labelCol": "y",
    }
    expected = (
        GBTRegressor(maxIter=4, **params).fit(train_df).transform(df).drop("features")
    )
    predictions = pooled.predict(pooled.fit(train_df, n_trees=4), expected).toPandas()
    np.testing.assert_allclose(predictions.yhat, predictions.prediction, atol=1e-9)
