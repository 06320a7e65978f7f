"""Run pipeline stages in order, retrying a failed stage without rerunning earlier ones.

Spark retries failed tasks itself; this module handles job-level failures. Every stage overwrites its
outputs through Spark's commit protocol, so a failed attempt leaves no partial data in the retry's output.
"""

from __future__ import annotations

import json
import logging
import time
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession

from civicspark.operators.quality import DataQualityError
from civicspark.sources import files

log = logging.getLogger(__name__)

MAX_ATTEMPTS = 3
RETRY_DELAY_SECONDS = 5.0

_ATTEMPT_SCHEMA = "stage string, attempt int, outcome string, error string, started_at timestamp, ended_at timestamp"


class StageFailedError(RuntimeError):
    """Raised when a stage has exhausted its retries."""


@dataclass(frozen=True)
class Stage:
    """An idempotent job and the output paths that must exist after it runs."""

    name: str
    run: Callable[[], object]
    outputs: Sequence[str]


def run_stages(
    spark: SparkSession,
    stages: Sequence[Stage],
    log_path: str,
    *,
    resume: bool = False,
    max_attempts: int = MAX_ATTEMPTS,
    pause_seconds: float = RETRY_DELAY_SECONDS,
) -> None:
    """Run the stages in order, logging every attempt under ``log_path``.

    A ``DataQualityError`` fails the run immediately, since a retry would read the same data. With ``resume``,
    the run continues after the last stage that the previous run completed.
    """
    for stage in stages[
        _count_completed_stages(spark, stages, log_path) if resume else 0 :
    ]:
        for attempt in range(1, max_attempts + 1):
            error = _run_attempt(spark, stage, attempt, log_path)
            if error is None:
                break
            if isinstance(error, DataQualityError):
                raise error
            if attempt == max_attempts:
                raise StageFailedError(
                    f"stage {stage.name} failed {max_attempts} times"
                ) from error
            time.sleep(pause_seconds)


def read_attempts(spark: SparkSession, log_path: str) -> DataFrame:
    """Read the attempt log: one row per attempt with its stage, number, outcome, error and timestamps."""
    return spark.read.json(log_path, schema=_ATTEMPT_SCHEMA)


def _run_attempt(
    spark: SparkSession, stage: Stage, attempt: int, log_path: str
) -> Exception | None:
    entry_path = f"{log_path}/{stage.name}-{attempt}-{uuid.uuid4().hex}.json"
    entry = {
        "stage": stage.name,
        "attempt": attempt,
        "outcome": "started",
        "started_at": _utc_now_iso(),
    }
    files.write_text(spark, entry_path, json.dumps(entry))
    failure = None
    try:
        stage.run()
        files.require_paths(spark, *stage.outputs)
        entry["outcome"] = "succeeded"
        log.info("Stage %s succeeded in attempt %d", stage.name, attempt)
    except Exception as error:
        failure = error
        entry |= {"outcome": "failed", "error": f"{type(error).__name__}: {error}"}
        log.warning(
            "Stage %s failed in attempt %d: %s",
            stage.name,
            attempt,
            entry["error"].splitlines()[0],
        )
    files.write_text(
        spark, entry_path, json.dumps(entry | {"ended_at": _utc_now_iso()})
    )
    return failure


def _count_completed_stages(
    spark: SparkSession, stages: Sequence[Stage], log_path: str
) -> int:
    """Count the leading stages that completed in the latest logged run and whose outputs still exist."""
    if not files.exists(spark, log_path):
        return 0
    stage_names = [stage.name for stage in stages]
    latest_attempt = (
        read_attempts(spark, log_path).orderBy("started_at", ascending=False).first()
    )
    if latest_attempt is None or latest_attempt.stage not in stage_names:
        return 0
    n_completed = stage_names.index(latest_attempt.stage) + (
        latest_attempt.outcome == "succeeded"
    )
    skippable_stages = takewhile(
        lambda stage: all(files.exists(spark, path) for path in stage.outputs),
        stages[:n_completed],
    )
    return len(list(skippable_stages))


def _utc_now_iso() -> str:
    return datetime.now(UTC).isoformat()
