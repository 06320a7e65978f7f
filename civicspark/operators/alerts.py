"""Trend alerts for leaf series whose latest week deviates sharply from their trailing average."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bround,
    coalesce,
    date_sub,
    datediff,
    expr,
    format_string,
    lit,
    lower,
    when,
)

from civicspark.functions.numbers import (
    to_exact_ratio,
    ratio_sort_key_sql,
    wide_decimal_sql,
)
from civicspark.functions.windows import over
from civicspark.operators.hierarchy import LEAF_KEYS, build_leaf_series
from civicspark.operators.series import latest_week


@dataclass(frozen=True)
class AlertRule:
    """Conditions for raising a weekly alert. Both thresholds must be strictly exceeded."""

    min_change_pct: float = 20
    min_volume: int = 10
    lookback_days: int = 28
    include_current: bool = True


@dataclass(frozen=True)
class AlertTemplate:
    """Alert message format. ``template`` takes the marker, category, rounded percentage, neighbourhood and hint."""

    template: str = "%s %s %+.0f%% in %s vs 4 weeks: %s"
    up: str = "🔺"
    down: str = "🔻"
    hint: str = "attention!"
    hints_by_category: Mapping[str, str] = field(default_factory=dict)
    no_change: str = "No significant change in recent weeks."


DEFAULT_ALERT_RULE = AlertRule()
DEFAULT_ALERT_TEMPLATE = AlertTemplate()

# The latest week's excess over the baseline, multiplied by the number of baseline weeks. This is an integer,
# so rounding errors can't push a change of exactly 20 percent over the threshold.
_EXCESS_SQL = f"({wide_decimal_sql('cur')} * n_weeks - total)"
_CHANGE_EXPRS = (
    "total / n_weeks AS baseline",
    f"double({_EXCESS_SQL} * 100) / total AS delta_pct",
)


def filter_latest_period(series: DataFrame) -> DataFrame:
    """Return the rows for the latest week in the table."""
    return filter_trailing_period(series, 0)


def filter_trailing_period(
    series: DataFrame, days: int, as_of: Column | None = None
) -> DataFrame:
    """Return the rows from ``as_of - days`` to ``as_of``, inclusive. ``as_of`` defaults to the latest week."""
    end_date = latest_week(series) if as_of is None else as_of
    return series.filter(datediff(end_date, "ds").between(0, days))


def get_recent_leaf_series(
    panel: DataFrame, days: int, as_of: date | None = None
) -> tuple[DataFrame, date | None]:
    """Return a panel's leaf series for the ``days`` up to ``as_of``, along with that week (the latest by default).

    Dates are derived, so filters on them can't be pushed down to the scan. The filter on the stored year can.
    """
    as_of = as_of or panel.selectExpr("max(ds)").collect()[0][0]
    if as_of is None:
        return build_leaf_series(panel), None
    # Week 53 of a year may begin in the first days of the next.
    first_year = (as_of - timedelta(days=days + 7)).year
    return (
        build_leaf_series(
            filter_trailing_period(
                panel.filter(f"year >= {first_year}"), days, lit(as_of)
            )
        ),
        as_of,
    )


def compute_trend_deltas(
    series: DataFrame,
    rule: AlertRule = DEFAULT_ALERT_RULE,
    as_of: Column | date | None = None,
) -> DataFrame:
    """Compare each leaf's volume in week ``as_of`` (``cur``) with its trailing weekly mean (``baseline``).

    ``as_of`` defaults to the latest week in the whole table. Missing weeks are excluded from the baseline, and
    leaves without a baseline are dropped.
    """
    end_date = latest_week(series) if as_of is None else lit(as_of)
    in_baseline = "true" if rule.include_current else "ds < as_of"
    return (
        filter_trailing_period(series, rule.lookback_days, end_date)
        .withColumn("as_of", end_date)
        .groupBy(*LEAF_KEYS)
        .agg(
            expr("max(as_of) AS as_of"),
            expr(f"count_if({in_baseline}) AS n_weeks"),
            expr("sum(IF(ds = as_of, y, 0)) AS cur"),
            expr(f"sum(IF({in_baseline}, y, 0)) AS total"),
        )
        .filter("total > 0")
        .selectExpr("*", *_CHANGE_EXPRS)
    )


def filter_alerting_deltas(
    deltas: DataFrame, rule: AlertRule = DEFAULT_ALERT_RULE
) -> DataFrame:
    """Keep the deltas that exceed the rule's thresholds and add their ``direction``."""
    numerator, denominator = to_exact_ratio(rule.min_change_pct)
    alert_condition = f"cur > {rule.min_volume} AND abs({_EXCESS_SQL}) * {100 * denominator} > {wide_decimal_sql('total')} * {numerator}"
    return deltas.filter(alert_condition).withColumn(
        "direction", expr("IF(delta_pct > 0, 'up', 'down')")
    )


def compute_weekly_alerts(
    series: DataFrame,
    rule: AlertRule = DEFAULT_ALERT_RULE,
    as_of: Column | date | None = None,
) -> DataFrame:
    """Return one week's alerts as unformatted metrics, with that week in the ``as_of`` column."""
    alerts = filter_alerting_deltas(compute_trend_deltas(series, rule, as_of), rule)
    return alerts.select(
        *LEAF_KEYS, "as_of", "direction", "cur", "baseline", "delta_pct"
    )


def compute_last_full_week_alerts(
    series: DataFrame, rule: AlertRule = DEFAULT_ALERT_RULE
) -> DataFrame:
    """Return alerts for the second-latest week against the weeks before it, since the latest may be incomplete."""
    return compute_weekly_alerts(
        series, replace(rule, include_current=False), date_sub(latest_week(series), 7)
    )


def format_alert_message(
    alert_template: AlertTemplate = DEFAULT_ALERT_TEMPLATE,
) -> Column:
    """Build the alert message column. The percentage is rounded half-to-even to a whole number."""
    hint = lit(alert_template.hint)
    for category, category_hint in alert_template.hints_by_category.items():
        hint = when(lower("category") == category.lower(), category_hint).otherwise(
            hint
        )
    marker = when(expr("direction = 'up'"), alert_template.up).otherwise(
        alert_template.down
    )
    return format_string(
        alert_template.template,
        marker,
        "category",
        bround("delta_pct"),
        "neighbourhood",
        hint,
    )


def build_alert_messages(
    series: DataFrame,
    rule: AlertRule = DEFAULT_ALERT_RULE,
    alert_template: AlertTemplate = DEFAULT_ALERT_TEMPLATE,
    as_of: date | None = None,
) -> DataFrame:
    """Return one week's alerts, each with a formatted ``message``."""
    return (
        compute_weekly_alerts(series, rule, as_of)
        .withColumn("message", format_alert_message(alert_template))
        .drop("as_of")
    )


def alerts_or_default(
    alerts: DataFrame, alert_template: AlertTemplate = DEFAULT_ALERT_TEMPLATE
) -> DataFrame:
    """Return the formatted alerts, or a single row with the ``no_change`` message if there are none."""
    no_alerts = alerts.selectExpr("count(*) AS n_alerts").filter("n_alerts = 0")
    default_row = no_alerts.select(
        lit("none").alias("direction"), lit(alert_template.no_change).alias("message")
    )
    return alerts.unionByName(default_row, allowMissingColumns=True)


def build_neighbourhood_insights(
    series: DataFrame,
    rule: AlertRule = DEFAULT_ALERT_RULE,
    alert_template: AlertTemplate = DEFAULT_ALERT_TEMPLATE,
) -> DataFrame:
    """Rank each neighbourhood's alerts by largest relative change, with one ``no_change`` row if it has none."""
    rank_window = f"PARTITION BY neighbourhood ORDER BY {ratio_sort_key_sql(f'abs({_EXCESS_SQL})', 'total')} DESC, category"
    alerts = filter_alerting_deltas(
        compute_trend_deltas(series, rule), rule
    ).withColumn("message", format_alert_message(alert_template))
    neighbourhoods = series.select("neighbourhood").distinct()
    return neighbourhoods.join(alerts, "neighbourhood", "left").select(
        "neighbourhood",
        expr(f"row_number() OVER ({rank_window}) AS insight_no"),
        "category",
        expr("nvl(direction, 'none') AS direction"),
        coalesce("message", lit(alert_template.no_change)).alias("message"),
    )


def compute_alert_history(
    series: DataFrame, rule: AlertRule = DEFAULT_ALERT_RULE
) -> DataFrame:
    """Backfill alerts for every past week, with ``streak`` counting consecutive alert weeks in the same direction."""
    frame_end = "CURRENT ROW" if rule.include_current else "1 PRECEDING"
    lookback_window = over(
        LEAF_KEYS, "ds", f"RANGE BETWEEN {rule.lookback_days} PRECEDING AND {frame_end}"
    )
    deltas = (
        series.selectExpr(
            *LEAF_KEYS,
            "ds",
            "y AS cur",
            f"count(*) {lookback_window} AS n_weeks",
            f"sum(y) {lookback_window} AS total",
        )
        .filter("total > 0")
        .selectExpr("*", *_CHANGE_EXPRS)
    )
    # Gaps and islands: the date minus 7 days times the row number is constant across consecutive alert weeks.
    episode_expr = (
        f"date_sub(ds, 7 * row_number() {over(['direction', *LEAF_KEYS], 'ds')})"
    )
    streak_expr = (
        f"row_number() {over(['episode', 'direction', *LEAF_KEYS], 'ds')} AS streak"
    )
    return (
        filter_alerting_deltas(deltas, rule)
        .withColumn("episode", expr(episode_expr))
        .selectExpr(
            *LEAF_KEYS, "ds", "direction", "cur", "baseline", "delta_pct", streak_expr
        )
    )
