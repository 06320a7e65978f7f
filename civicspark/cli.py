"""Command-line interface with one subcommand per job. Options are derived from each job's signature."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from civicspark import queries
from civicspark.forecast.families import FAMILIES
from civicspark.operators.quality import DataQualityError
from civicspark.plans import (
    evaluation,
    features,
    full_run,
    incremental,
    landing,
    normalization,
    report,
    retraining,
    training,
    validation,
)
from civicspark.plans.staged_run import StageFailedError
from civicspark.session import build_session
from civicspark.sources.exports import DEFAULT_DELIMITER, DEFAULT_FILE_PATTERN
from civicspark.sources.tables import overwrite_table
from civicspark.streaming import backlog, demand, exports, forecast_runs
from civicspark.streaming.watch import Watch

log = logging.getLogger(__name__)

STREAMS = {
    "exports": exports.stream_exports,
    "weekly-volume": demand.stream_weekly_volume,
    "trend-alerts": demand.stream_trend_alerts,
    "open-backlog": backlog.stream_open_backlog,
    "run-metrics": forecast_runs.stream_run_metrics,
}


def _comma_list(text: str) -> list[str]:
    return text.split(",")


# Maps job parameter names to CLI flags and argparse settings. An option is required if its parameter has no default.
OPTIONS = {
    "city": ("--city", {"help": "the first part of snapshot names"}),
    "source": ("--source", {"help": "a comma-separated file or a .parquet table"}),
    "raw_dir": ("--raw-dir", {"help": "the folder of landed snapshots"}),
    "name": ("--name", {"help": "a snapshot name to use instead of the stamped one"}),
    "names": ("--names", {"nargs": "+", "help": "the snapshots to read"}),
    "data_dir": ("--data", {"help": "a folder of NAME.parquet tables"}),
    "input_path": ("--input", {"help": "the file, folder or table to read"}),
    "features_path": ("--features", {"help": "the feature table, or weekly tallies"}),
    "model_path": ("--models", {"help": "a table of stored models"}),
    "metrics_path": (
        "--metrics",
        {"help": "metrics that must exist before the report is built"},
    ),
    "output_path": ("--output", {"help": "the folder to write"}),
    "weather_path": ("--weather", {"help": "a table of stored weather responses"}),
    "rules_path": (
        "--rules",
        {"help": "a table of keyword rules to use instead of the standard keywords"},
    ),
    "centroids_path": (
        "--centroids",
        {"help": "a table of neighbourhood, latitude and longitude"},
    ),
    "delimiter": (
        "--delimiter",
        {"help": "the character between fields (default: semicolon)"},
    ),
    "year_basis": (
        "--year-basis",
        {"choices": ["calendar", "iso"], "help": "training needs iso, the default"},
    ),
    "pattern": (
        "--pattern",
        {"help": "the file names to take, with * for any characters (default: *.csv)"},
    ),
    "multiline": (
        "--multiline",
        {"action": "store_true", "help": "allow line feeds inside quoted fields"},
    ),
    "features": (
        "--inputs",
        {
            "type": _comma_list,
            "help": "what boosted models learn from, like lag_mean,temp_c",
        },
    ),
    "feature_lists": (
        "--inputs",
        {"type": _comma_list, "nargs": "+", "help": "lists like lag_mean,temp_c"},
    ),
    "family": ("--family", {"choices": list(FAMILIES)}),
    "rollup": (
        "--rollup",
        {
            "choices": ["sum", "mean"],
            "help": "model a node's total or its typical leaf",
        },
    ),
    "min_weeks": (
        "--min-weeks",
        {"type": int, "help": "train only nodes with more weeks than this"},
    ),
    "horizon": ("--horizon", {"type": int, "help": "the number of weeks to forecast"}),
    "widening": (
        "--widening",
        {"action": "store_true", "help": "allow for future changes of trend"},
    ),
    "as_of": (
        "--as-of",
        {
            "type": date.fromisoformat,
            "help": "the Monday to alert on (default: the latest)",
        },
    ),
    "load_id": (
        "--load-id",
        {"type": int, "help": "the number of this load; keep it when repeating one"},
    ),
    "strict": ("--strict", {"action": "store_true", "help": "fail on any invalid row"}),
    "resume": (
        "--resume",
        {"action": "store_true", "help": "skip the stages that the last run finished"},
    ),
    "stream": ("--job", {"choices": list(STREAMS)}),
    "interval": (
        "--interval",
        {"help": 'keep running at this pace, such as "5 minutes"'},
    ),
    "query": ("--name", {"help": "the name of a function in civicspark.queries"}),
}


def profile(
    spark: SparkSession,
    input_path: str,
    output_path: str | None = None,
    pattern: str = DEFAULT_FILE_PATTERN,
) -> None:
    """List the columns of every export in a directory."""
    _write_or_show(
        normalization.profile_exports(spark, input_path, pattern), output_path
    )


def profile_columns(
    spark: SparkSession,
    input_path: str,
    output_path: str | None = None,
    pattern: str = DEFAULT_FILE_PATTERN,
    delimiter: str = DEFAULT_DELIMITER,
    multiline: bool = False,
) -> None:
    """Infer the type of each export column and count its missing, distinct and numeric values."""
    profile_df = normalization.profile_columns(
        spark, input_path, pattern, delimiter=delimiter, multiline=multiline
    )
    _write_or_show(profile_df, output_path)


def normalize_strictly(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    delimiter: str = DEFAULT_DELIMITER,
    multiline: bool = False,
    rules_path: str | None = None,
) -> None:
    """Normalize CSV exports on an all-or-nothing basis per file, and fail if any file was rejected."""
    file_status_df = normalization.normalize_exports_strictly(
        spark,
        input_path,
        output_path,
        delimiter=delimiter,
        multiline=multiline,
        rules_path=rules_path,
    )
    if rejected_count := file_status_df.filter("status != 'written'").count():
        raise DataQualityError(f"{rejected_count} files were not written")


def refresh_sources(
    spark: SparkSession, input_path: str, output_path: str, load_id: int
) -> None:
    """Overwrite the outputs for each source file redelivered in the input request table."""
    incremental.refresh_sources(spark.read.parquet(input_path), output_path, load_id)


def upsert_downloads(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Upsert feed downloads into the current requests table."""
    incremental.upsert_downloads(
        spark.read.parquet(input_path),
        incremental.get_current_request_table(spark, output_path),
    )


def merge_requests(
    spark: SparkSession, input_path: str, output_path: str, load_id: int
) -> None:
    """Merge new and late-arriving requests into the weekly feature table."""
    table = incremental.get_weekly_feature_table(spark, output_path)
    incremental.merge_requests(spark.read.parquet(input_path), table, load_id)


def run_stream(
    spark: SparkSession,
    stream: str,
    input_path: str,
    output_path: str,
    interval: str | None = None,
) -> None:
    """Run a streaming job on the files added to a directory since the last run."""
    STREAMS[stream](spark, Watch(input_path, interval), output_path).awaitTermination()


def run_query(
    spark: SparkSession, query: str, data_dir: str, output_path: str | None = None
) -> None:
    """Run a built-in query against a directory of tables."""
    builtin_queries = get_builtin_queries()
    if query not in builtin_queries:
        raise SystemExit(
            f"unknown query {query!r}; choose from {', '.join(sorted(builtin_queries))}"
        )
    _write_or_show(builtin_queries[query](spark, data_dir), output_path)


JOBS: dict[str, Callable[..., object]] = {
    "run": full_run.run_all,
    "land-requests": landing.land_requests,
    "land-budget": landing.land_budget,
    "profile": profile,
    "profile-columns": profile_columns,
    "normalize": normalization.normalize_exports,
    "normalize-strict": normalize_strictly,
    "normalize-table": normalization.normalize_table,
    "normalize-snapshots": normalization.normalize_snapshots,
    "validate-requests": validation.validate_requests,
    "validate-counts": validation.validate_counts,
    "features": features.build_features,
    "smooth": features.smooth_series,
    "train": training.train_models,
    "train-pooled": training.train_pooled_model,
    "train-inputs": training.train_on_feature_lists,
    "validate-models": evaluation.validate_models,
    "retrain": retraining.retrain_models,
    "select-models": training.select_models,
    "forecast": training.write_forecasts,
    "forecast-trees": evaluation.write_tree_forecasts,
    "evaluate": evaluation.evaluate_models,
    "publish-metrics": evaluation.publish_run_metrics,
    "report": report.build_report,
    "scorecard": report.publish_scorecard,
    "refresh-sources": refresh_sources,
    "upsert-downloads": upsert_downloads,
    "merge-requests": merge_requests,
    "stream": run_stream,
    "query": run_query,
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="civicspark", description="Analytics for municipal service requests."
    )
    parser.add_argument(
        "--master", help="such as local[8]; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="JOB")
    for command, job in JOBS.items():
        summary = inspect.getdoc(job).splitlines()[0]
        subparser = subparsers.add_parser(
            command,
            help=summary,
            description=summary,
            argument_default=argparse.SUPPRESS,
        )
        for name, parameter in inspect.signature(job).parameters.items():
            if name in OPTIONS:
                flag, settings = OPTIONS[name]
                subparser.add_argument(
                    flag,
                    dest=name,
                    required=parameter.default is parameter.empty,
                    **settings,
                )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a job and return its exit code: 1 for a data quality error, path error or failed stage, otherwise 0."""
    args = vars(build_parser().parse_args(argv))
    master = args.pop("master")
    job = JOBS[args.pop("command")]
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("civicspark").setLevel(logging.INFO)
    try:
        job(spark or build_session(master), **args)
    except (
        DataQualityError,
        FileExistsError,
        FileNotFoundError,
        StageFailedError,
    ) as error:
        log.error("%s", error)
        return 1
    return 0


def get_builtin_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public query functions in ``civicspark.queries``, keyed by name."""
    modules = [
        importlib.import_module(f"{queries.__name__}.{topic}")
        for topic in queries.TOPICS
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        overwrite_table(df, output_path)
    else:
        df.show(truncate=False)
