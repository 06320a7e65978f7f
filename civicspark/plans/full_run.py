"""End-to-end batch pipeline, from raw CSV exports to report tables."""

from __future__ import annotations

from dataclasses import dataclass, fields
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from civicspark.operators.hierarchy import (
    LEAF_KEYS,
    NODE_KEYS,
    aggregate_levels,
    build_weekly_panel,
)
from civicspark.operators.joins import join_null_safe
from civicspark.operators.quality import DataQualityError
from civicspark.plans.evaluation import METRICS, VERDICTS, evaluate_models
from civicspark.plans.features import build_features
from civicspark.plans.normalization import normalize_exports
from civicspark.plans.report import REPORT_TABLES, build_report
from civicspark.plans.staged_run import RETRY_DELAY_SECONDS, Stage, run_stages
from civicspark.plans.training import train_models
from civicspark.sources.tables import METRIC_COLUMNS


@dataclass(frozen=True)
class RunPaths:
    """Paths to a run's stage outputs and attempt log."""

    requests: str
    features: str
    models: str
    evaluation: str
    report: str
    attempts: str

    @classmethod
    def under(cls, base_dir: str) -> RunPaths:
        return cls(*(f"{base_dir}/{field.name}" for field in fields(cls)))


def run_all(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    weather_path: str | None = None,
    family: str = "additive",
    *,
    rules_path: str | None = None,
    resume: bool = False,
    pause_seconds: float = RETRY_DELAY_SECONDS,
) -> RunPaths:
    """Normalize, build features, train, evaluate and report, with each stage reading persisted upstream output.

    Invalid records and feature rows are quarantined. No report is built if the global model fails its quality gate.
    """
    paths = RunPaths.under(output_path)
    metrics_path = f"{paths.evaluation}/{METRICS}"

    def run_evaluation() -> None:
        results = evaluate_models(spark, paths.models, paths.features, paths.evaluation)
        if failed := results.filter("level = 'global' AND NOT passed").collect():
            raise DataQualityError(
                f"the global model has a MAPE of {failed[0].mape:.3f}"
            )

    run_normalization = partial(
        normalize_exports, spark, input_path, paths.requests, rules_path=rules_path
    )
    run_features = partial(
        build_features,
        spark,
        paths.requests,
        paths.features,
        weather_path,
        year_basis="iso",
    )
    run_report = partial(
        build_report,
        spark,
        paths.features,
        paths.report,
        metrics_path=metrics_path,
        model_path=paths.models,
    )
    stages = [
        Stage("normalize", run_normalization, [paths.requests]),
        Stage("features", run_features, [paths.features]),
        Stage(
            "train",
            partial(train_models, spark, paths.features, paths.models, family),
            [paths.models],
        ),
        Stage("evaluate", run_evaluation, [metrics_path]),
        Stage(
            "report", run_report, [f"{paths.report}/{name}" for name in REPORT_TABLES]
        ),
    ]
    run_stages(
        spark, stages, paths.attempts, resume=resume, pause_seconds=pause_seconds
    )
    return paths


def summarize_run(spark: SparkSession, paths: RunPaths) -> DataFrame:
    """Join the stage outputs of a completed run into one summary row per hierarchy node that has features."""
    weekly = aggregate_levels(
        build_weekly_panel(spark.read.parquet(paths.features)),
        ["ds"],
        "sum(volume) AS volume",
        "count_if(is_outlier) AS n_outliers",
        "avg(rain) AS rain_mm",
    )
    summary = weekly.groupBy(*NODE_KEYS).agg(
        expr("count(*) AS n_weeks"),
        expr("sum(volume) AS volume"),
        expr("sum(n_outliers) AS n_outliers"),
        expr("avg(rain_mm) AS mean_rain_mm"),
    )
    ranking = spark.read.parquet(f"{paths.report}/ranking")
    insights = spark.read.parquet(f"{paths.report}/insights").filter(
        "direction != 'none'"
    )
    for stage_output in (
        spark.read.parquet(paths.models).select(*LEAF_KEYS, "status"),
        spark.read.parquet(f"{paths.evaluation}/{VERDICTS}").select(
            *LEAF_KEYS, *METRIC_COLUMNS
        ),
        ranking.selectExpr("string(NULL) AS category", "neighbourhood", "area_rank"),
        insights.selectExpr(*LEAF_KEYS, "direction AS alert"),
    ):
        summary = join_null_safe(summary, stage_output, LEAF_KEYS, "left")
    return summary
