import json
import math

import pytest

from civicspark.operators.metrics import (
    actual_vs_predicted,
    forecast_metrics,
    passes_quality_gate,
)
from civicspark.schemas import FORECAST_LOG_SCHEMA
from civicspark.sources.tables import read_metrics
from tests.awkward_tables import write_table
from tests.building import monday, write_files
from tests.comparing import collect_column, collect_rows


def test_error_metrics_and_fallback_interval_match_known_values(spark):
    pairs = [
        (10.0, 12.0),
        (20.0, 18.0),
        (30.0, 33.0),
        (40.0, 20.0),
        (None, 99.0),
        (1.0, math.inf),
    ]
    log_df = spark.createDataFrame(
        [(1, monday(0), y, yhat, None, None) for y, yhat in pairs], FORECAST_LOG_SCHEMA
    )
    assert collect_rows(forecast_metrics(log_df, ["run_id"])) == [
        pytest.approx((1, 4, 4, 10.210289, 0.225, 0.75))
    ]
    half_widths_df = actual_vs_predicted(log_df, ["run_id"]).selectExpr(
        "yhat_upper - yhat"
    )
    assert collect_rows(half_widths_df) == [(pytest.approx(9.805794),)] * 4


def test_quality_gate_requires_finite_metrics_and_mape_below_one(spark):
    rows = [
        (0, 1.0, 0.99, 0.0),
        (1, 1.0, 1.0, 0.0),
        (2, math.inf, 0.5, 0.0),
        (3, 1.0, None, 0.0),
    ]
    metrics_df = spark.createDataFrame(
        rows, "i int, rmse double, mape double, coverage double"
    )
    assert collect_column(
        metrics_df.withColumn("passed", passes_quality_gate()), "passed", by="i"
    ) == [True, False, False, False]


def test_reads_indented_metrics_json(spark, tmp_path):
    folder = write_files(
        tmp_path,
        {
            "metrics.json": json.dumps(
                {"rmse": 2, "mape": 0.5, "coverage": 0.8}, indent=2
            )
        },
    )
    assert collect_rows(read_metrics(spark, folder, indented=True)) == [(2.0, 0.5, 0.8)]
