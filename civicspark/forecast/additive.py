"""Additive forecast model with a piecewise-linear trend, yearly seasonality and a rainfall regressor.

Based on Taylor and Letham, *Forecasting at Scale* (2018). A fitted model is a single row of coefficients, so it
can be stored in a table and evaluated with a SQL expression. Time ``t`` is in years since the model's origin.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    concat,
    expr,
    lit,
    posexplode,
    raise_error,
)
from pyspark.sql.pandas.types import from_arrow_type

from civicspark.forecast.hinges import HingeRegression
from civicspark.forecast.histories import (
    NODE_KEY_SQL,
    TEST_WEEKS_SQL,
    TRAINING_WEEKS_SQL,
    ShardPlan,
    array_rmse_sql,
    join_sharded_histories,
    explode_weeks,
    estimate_fit_tasks,
    build_node_histories,
    to_input_arrays,
    week_weight_sql,
    explode_folds,
    join_copartitioned_histories,
    with_holdout_split,
)
from civicspark.functions.numbers import finite
from civicspark.functions.reuse import compute_once
from civicspark.operators.hierarchy import LEAF_KEYS, NODE_KEYS, node_key
from civicspark.operators.metrics import with_model_interval
from civicspark.operators.ordering import select_best_candidate
from civicspark.operators.splits import N_FOLDS

DAYS_PER_YEAR = 365.25
WEEK_TIME_SQL = f"(datediff(week.ds, origin) / {DAYS_PER_YEAR}D)"

# Prior scale of the slope changes (the ``flexibility`` column): the default value and the tuning grid.
CHANGEPOINT_PRIOR_SCALE = 0.05
CHANGEPOINT_PRIOR_SCALE_GRID = (0.01, 0.1, 0.5)

FOURIER_ORDER = 10
MIN_DAYS_FOR_SEASONALITY = 730
MIN_REQUIRED_WEEKS = N_FOLDS + 1
FITS_PER_TASK = 10_000

TREND_FIELDS = [
    ("origin", pa.date32()),
    ("intercept", pa.float64()),
    ("slope", pa.float64()),
    (
        "changepoints",
        pa.list_(pa.struct([("start_t", pa.float64()), ("delta", pa.float64())])),
    ),
]
_FOURIER_TERM_TYPE = pa.struct(
    [("harmonic", pa.int32()), ("sin_coef", pa.float64()), ("cos_coef", pa.float64())]
)
_MODEL_FIELDS = [
    *TREND_FIELDS,
    ("season", pa.list_(_FOURIER_TERM_TYPE)),
    ("rain_coef", pa.float64()),
    ("sigma", pa.float64()),
]
MODEL_COLUMNS = tuple(name for name, _ in _MODEL_FIELDS)
_FIT_RESULT_TYPE = pa.struct([*_MODEL_FIELDS, ("fit_error", pa.string())])

_IS_FITTED_SQL = " AND ".join(
    ["origin IS NOT NULL", *map(finite, ("intercept", "slope", "rain_coef"))]
)
# Prior scale of the Fourier and rainfall coefficients, as a fraction of the maximum volume.
_EFFECT_PRIOR_SCALE = 0.25
_NOISE_CONVERGENCE_RATIO = 0.9
# Volumes are integer counts, so the noise variance is at least the variance of the rounding error.
_ROUNDING_VARIANCE = 1 / 12
# Variance floor, relative to the squared maximum volume. Below it, floating-point error dominates the penalties.
_MIN_NOISE_VARIANCE = 1e-8


def histories(series_df: DataFrame, shares: ShardPlan | None = None) -> DataFrame:
    """Build the node histories for this model family.

    Histories are materialized by default. If the models' shard plan is passed as ``shares``, they are sharded
    accordingly for a single use instead.
    """
    return build_node_histories(series_df, shares=shares)


def get_input_columns(models: DataFrame) -> tuple[str, ...]:
    return ("rain_mm",)


def fit(
    histories_df: DataFrame, flexibility: float = CHANGEPOINT_PRIOR_SCALE
) -> DataFrame:
    """Add the coefficients fitted on each node's full history. A failed fit fails the job and reports the node."""
    repartitioned_df = histories_df.repartition(
        estimate_fit_tasks(histories_df, 1, FITS_PER_TASK)
    )
    return _raise_on_fit_error(
        _with_fitted_model(
            repartitioned_df.withColumn("flexibility", lit(float(flexibility))), "weeks"
        )
    )


def tune(
    histories_df: DataFrame,
    flexibilities: Sequence[float] = CHANGEPOINT_PRIOR_SCALE_GRID,
) -> DataFrame:
    """Select each node's changepoint prior scale on a holdout of the last 20% of weeks, then refit on all weeks.

    Candidates that fail to fit are skipped, and nodes without a model report the reason in ``fit_error``.
    ``holdout_yhat`` contains the best candidate's holdout predictions. Histories are dropped before the candidates
    are shuffled and joined back to the best candidate for the refit.
    """
    num_partitions = estimate_fit_tasks(histories_df, len(flexibilities), FITS_PER_TASK)
    grid = posexplode(lit([float(value) for value in flexibilities])).alias(
        "candidate", "flexibility"
    )
    evaluated_df = with_holdout_error(
        _with_fitted_model(
            with_holdout_split(histories_df.repartition(num_partitions)).select(
                "*", grid
            ),
            TRAINING_WEEKS_SQL,
        )
    )
    scores_df = evaluated_df.selectExpr(
        NODE_KEY_SQL, "candidate", "flexibility", "holdout_rmse", "holdout_yhat"
    )
    candidates_df = scores_df.repartition(num_partitions, "node").withColumn(
        "holdout_rmse", expr(f"IF({finite('holdout_rmse')}, holdout_rmse, NULL)")
    )
    best_candidates_df = select_best_candidate(
        candidates_df, ["node"], "holdout_rmse", "candidate"
    )
    best_params_df = best_candidates_df.withColumn(
        "flexibility", expr("IF(n_candidates > 0, flexibility, NULL)")
    )
    return _with_fitted_model(
        join_copartitioned_histories(best_params_df, histories_df, num_partitions),
        "weeks",
    ).selectExpr(
        *NODE_KEYS,
        "n_weeks",
        "fit_error IS NULL AS fitted",
        "flexibility",
        *_FIT_RESULT_TYPE.names,
        "holdout_rmse",
        "holdout_yhat",
    )


def backtest(
    histories_df: DataFrame, flexibility: float = CHANGEPOINT_PRIOR_SCALE
) -> DataFrame:
    """Fit a model on each fold's training weeks and predict its test weeks. A failed fit fails the job."""
    num_partitions = estimate_fit_tasks(histories_df, N_FOLDS, FITS_PER_TASK)
    folds_df = explode_folds(histories_df.repartition(num_partitions)).withColumn(
        "flexibility", lit(float(flexibility))
    )
    fitted_df = _raise_on_fit_error(
        _with_fitted_model(folds_df, TRAINING_WEEKS_SQL)
    ).withColumn("weeks", expr(TEST_WEEKS_SQL))
    return predict_weeks(
        fitted_df.repartition(num_partitions, *NODE_KEYS), [*NODE_KEYS, "fold"]
    )


def predict(
    models: DataFrame,
    histories_df: DataFrame,
    keep_cols: Sequence[str] = (),
    shares: ShardPlan | None = None,
) -> DataFrame:
    """Predict each node's weeks with its valid stored models, passing through the model columns in ``keep_cols``.

    ``shares`` is the shard plan used to build the histories, if any.
    """
    valid_models_df = filter_valid_models(models).select(
        "model_id", *LEAF_KEYS, *MODEL_COLUMNS, *keep_cols
    )
    return predict_weeks(
        join_sharded_histories(valid_models_df, histories_df, shares),
        ["model_id", *NODE_KEYS, *keep_cols],
    )


def score(
    models: DataFrame, histories_df: DataFrame, shares: ShardPlan | None = None
) -> DataFrame:
    """Join each model to its node's history and add ``all_yhat`` predictions, or a ``skip_reason`` if unfitted."""
    joined_df = join_sharded_histories(
        _drop_incomplete_terms(models).select("model_id", *LEAF_KEYS, *MODEL_COLUMNS),
        histories_df,
        shares,
    )
    flagged_df = joined_df.withColumn(
        "skip_reason", expr(f"IF({_IS_FITTED_SQL}, NULL, 'no fit')")
    )
    return flagged_df.withColumn(
        "all_yhat", compute_once(expr(_predictions_sql("weeks")))
    )


def filter_valid_models(models: DataFrame) -> DataFrame:
    """Filter out failed fits and drop incomplete changepoints and Fourier terms from the remaining models."""
    return _drop_incomplete_terms(models.where(_IS_FITTED_SQL))


def predict_weeks(
    models: DataFrame, keep_cols: Sequence[str], weeks: str = "weeks"
) -> DataFrame:
    """Explode each model's ``weeks`` array and compute the components, ``yhat`` and its 80% prediction interval."""
    weekly_df = explode_weeks(models, weeks).withColumn("t", expr(WEEK_TIME_SQL))
    components_df = weekly_df.selectExpr(
        *keep_cols,
        "week.*",
        "weeks_left",
        "sigma",
        f"{trend_sql('t')} AS trend",
        f"{_unrolled_seasonality_sql('t')} AS season",
        "rain_coef * week.rain_mm AS rain_effect",
    )
    return with_model_interval(
        components_df.withColumn("yhat", expr("trend + season + rain_effect"))
    )


def with_holdout_error(models: DataFrame) -> DataFrame:
    """Add each model's holdout predictions and their RMSE."""
    predictions_df = models.withColumn(
        "holdout_yhat", expr(_predictions_sql(TEST_WEEKS_SQL))
    )
    return predictions_df.withColumn(
        "holdout_rmse",
        expr(array_rmse_sql(TEST_WEEKS_SQL, "holdout_yhat", week_weight_sql(models))),
    )


def trend_sql(t: str) -> str:
    """Return a SQL expression for a model's trend at time ``t``."""
    hinge_sql = f"change.delta * greatest({t} - change.start_t, 0D)"
    return f"aggregate(changepoints, intercept + slope * {t}, (sum, change) -> sum + {hinge_sql})"


def extract_trend_params(
    regression: HingeRegression, days: np.ndarray, scale: float
) -> dict:
    """Return the trend parameters in units of years and requests.

    ``regression`` must have been fitted with time normalized to [0, 1] and volumes divided by ``scale``.
    """
    span_years = (days[-1] - days[0]) / DAYS_PER_YEAR
    intercept, slope = regression.coefficients[:2] * scale
    changepoints = zip(
        regression.knots * span_years,
        regression.deltas * scale / span_years,
        strict=True,
    )
    return {
        "origin": int(days[0]),
        "intercept": intercept,
        "slope": slope / span_years,
        "changepoints": [(start, delta) for start, delta in changepoints if delta],
    }


def _drop_incomplete_terms(models: DataFrame) -> DataFrame:
    def filter_finite_sql(array_col: str, *fields: str) -> str:
        return f"coalesce(filter({array_col}, entry -> {' AND '.join(finite(f'entry.{f}') for f in fields)}), array())"

    return models.withColumns(
        {
            "changepoints": expr(filter_finite_sql("changepoints", "start_t", "delta")),
            "season": expr(
                filter_finite_sql("season", "harmonic", "sin_coef", "cos_coef")
            ),
        }
    )


def _predictions_sql(weeks: str) -> str:
    """Return a SQL expression for a model's predictions over an array of weeks."""
    inputs_sql = f"transform({weeks}, week -> struct({WEEK_TIME_SQL} AS t, week.rain_mm AS rain_mm))"
    return f"transform({inputs_sql}, week -> {trend_sql('week.t')} + {_seasonality_sql('week.t')} + rain_coef * week.rain_mm)"


def _seasonality_sql(t: str) -> str:
    return f"aggregate(season, 0D, (sum, wave) -> sum + {_fourier_term_sql('wave', t)})"


def _unrolled_seasonality_sql(t: str) -> str:
    """Return the seasonality expression, unrolled into a plain sum for up to ``FOURIER_ORDER`` terms.

    Spark generates code for a plain sum, whereas higher-order function lambdas are interpreted.
    """
    terms = (
        f"IF(size(season) > {k}, {_fourier_term_sql(f'season[{k}]', t)}, 0D)"
        for k in range(FOURIER_ORDER)
    )
    return f"IF(array_size(season) <= {FOURIER_ORDER}, {' + '.join(terms)}, {_seasonality_sql(t)})"


def _fourier_term_sql(term: str, t: str) -> str:
    angle = f"2 * pi() * {term}.harmonic * {t}"
    return f"({term}.sin_coef * sin({angle}) + {term}.cos_coef * cos({angle}))"


def _with_fitted_model(df: DataFrame, weeks: str) -> DataFrame:
    # Marked nondeterministic only to stop Spark from re-evaluating the UDF for each reference to its result.
    fit_udf = arrow_udf(
        _fit_models, from_arrow_type(_FIT_RESULT_TYPE)
    ).asNondeterministic()
    return df.withColumn("model", fit_udf(expr(weeks), "flexibility")).select(
        *df.columns, "model.*"
    )


def _raise_on_fit_error(fitted_df: DataFrame) -> DataFrame:
    error_expr = raise_error(
        concat(lit("can't fit "), node_key(), lit(": "), "fit_error")
    )
    return fitted_df.withColumn("origin", coalesce("origin", error_expr)).drop(
        "fit_error"
    )


def _fit_models(weeks: pa.Array, flexibilities: pa.Array) -> pa.Array:
    models = []
    for series, flexibility in zip(
        to_input_arrays(weeks), flexibilities.to_pylist(), strict=True
    ):
        if flexibility is None or flexibility <= 0:
            models.append({"fit_error": "no usable flexibility"})
            continue
        weights = series.get("n_cells", np.ones_like(series["y"]))
        try:
            with np.errstate(divide="raise", over="raise", invalid="raise"):
                models.append(
                    _fit_model(
                        series["ds"],
                        series["y"],
                        series["rain_mm"],
                        weights,
                        flexibility,
                    )
                )
        except (np.linalg.LinAlgError, FloatingPointError) as error:
            models.append({"fit_error": str(error)})
    return pa.array(models, _FIT_RESULT_TYPE)


def _fit_model(
    days: np.ndarray,
    y: np.ndarray,
    rain: np.ndarray,
    weights: np.ndarray,
    flexibility: float,
) -> dict:
    """Return the MAP estimate for one series, using a Laplace prior with scale ``flexibility`` on slope changes."""
    if len(y) == 1:
        return dict(
            origin=int(days[0]),
            intercept=y[0],
            slope=0,
            changepoints=[],
            season=[],
            rain_coef=0,
            sigma=0,
        )
    elapsed_days = days - days[0]
    t = elapsed_days / elapsed_days[-1]
    scale = np.abs(y).max() or 1.0
    fourier_order = FOURIER_ORDER if elapsed_days[-1] >= MIN_DAYS_FOR_SEASONALITY else 0
    harmonics = np.arange(1, fourier_order + 1)
    angles = 2 * np.pi / DAYS_PER_YEAR * elapsed_days[:, None] * harmonics
    rain_inv_std = _inverse_std(rain)

    design_matrix = np.column_stack(
        [
            np.ones_like(t),
            t,
            (rain - rain.mean()) * rain_inv_std,
            np.sin(angles),
            np.cos(angles),
        ]
    )
    regression = HingeRegression(design_matrix, t, y / scale, weights / weights.mean())
    noise_variance = _solve_with_noise_estimation(
        regression, flexibility, max(_ROUNDING_VARIANCE / scale**2, _MIN_NOISE_VARIANCE)
    )

    trend = extract_trend_params(regression, days, scale)
    effects = regression.coefficients[2:] * scale
    rain_coef = effects[0] * rain_inv_std
    return trend | {
        "intercept": trend["intercept"] - rain_coef * rain.mean(),
        "season": list(
            zip(
                harmonics.tolist(),
                *effects[1:].reshape(2, fourier_order).tolist(),
                strict=True,
            )
        ),
        "rain_coef": rain_coef,
        "sigma": np.sqrt(noise_variance) * scale,
    }


def _solve_with_noise_estimation(
    regression: HingeRegression, flexibility: float, min_variance: float
) -> float:
    """Solve the regression and return the estimated noise variance.

    The L1 and L2 penalties are both proportional to the variance, so refit until it converges. The loop always
    terminates: it continues only while the variance drops by at least 10%, and stops after a fit at ``min_variance``.
    """
    prior_precision = np.where(
        np.arange(len(regression.coefficients)) < 2, 0, _EFFECT_PRIOR_SCALE**-2
    )
    variance = np.var(regression.residuals)
    assumed_variance = np.inf
    while (
        variance <= _NOISE_CONVERGENCE_RATIO * assumed_variance
        and assumed_variance > min_variance
    ):
        assumed_variance = max(variance, min_variance)
        regression.solve(
            assumed_variance / flexibility, assumed_variance * prior_precision
        )
        variance = np.mean(regression.residuals**2)
    if not np.isfinite(variance):
        raise FloatingPointError("the errors are not finite")
    return variance


def _inverse_std(values: np.ndarray) -> float:
    """Return the inverse standard deviation of a regressor, or 0 if it is constant up to rounding error."""
    max_abs = np.abs(values).max() or 1.0
    relative_std = (values / max_abs).std()
    return 1 / (relative_std * max_abs) if relative_std > 1e-9 else 0.0
