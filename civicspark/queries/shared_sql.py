"""DuckDB SQL fragments shared by the ``_SQL`` constants. They are independent of the Spark implementation."""

from __future__ import annotations

NODE_KEYS_SQL = "level, category, neighbourhood"


def is_present(column: str) -> str:
    return f"({column} IS NOT NULL AND {column} <> '' AND {column} <> 'Unknown')"


def coalesce_unknown(column: str) -> str:
    return f"coalesce(nullif({column}, ''), 'Unknown')"


def to_utc(column: str) -> str:
    return f"make_timestamp(epoch_us({column}))"


def node_join_condition(left: str, right: str) -> str:
    return " AND ".join(
        f"{left}.{key} IS NOT DISTINCT FROM {right}.{key}"
        for key in ("category", "neighbourhood")
    )


def is_outlier(column: str, window: str) -> str:
    n = f"count(*) OVER {window}"
    total = f"sum({column}) OVER {window}"
    scaled_deviation = f"({n} * {column}::hugeint - {total})"
    sum_squares = f"sum({column}::hugeint * {column}) OVER {window}"
    return f"{scaled_deviation} * {scaled_deviation} > 9 * ({n} * {sum_squares} - {total} * {total})"


def map_category(column: str) -> str:
    return f"""CASE
        WHEN lower({column}) LIKE '%graffiti%' THEN 'Urban Maintenance'
        WHEN lower({column}) LIKE '%pothole%' THEN 'Road Repair'
        WHEN lower({column}) LIKE '%street cleaning%' THEN 'Urban Maintenance'
        WHEN regexp_matches(lower({column}), 'bulky item|large item|mattress') THEN 'Waste Management'
        WHEN lower({column}) LIKE '%streetlight%' THEN 'Urban Maintenance'
        ELSE 'Other' END"""


def parse_timestamp(column: str) -> str:
    trimmed = f"trim({column}, ' ')"
    hh_mm_pattern = r"([01]\d|2[0-3]):[0-5]\d"
    iso_pattern = rf"\d{{4}}-\d\d-\d\d([T ]{hh_mm_pattern}:[0-5]\d(\.\d{{1,6}})?(Z|[+-]{hh_mm_pattern})?)?"
    return rf"""CASE
        WHEN {trimmed} LIKE '0000-%' OR {trimmed} LIKE '%/0000' THEN NULL
        WHEN regexp_full_match({trimmed}, '\d\d/\d\d/\d{{4}}') THEN try_strptime({trimmed}, '%m/%d/%Y')
        WHEN regexp_full_match({trimmed}, '{iso_pattern}') THEN
            try_cast(regexp_replace({trimmed}, '(Z|[+-]\d\d:\d\d)$', '') AS timestamp)
            - to_minutes(CASE WHEN regexp_matches({trimmed}, '[+-]\d\d:\d\d$')
                THEN ({trimmed}[-6] || '1')::int * (60 * {trimmed}[-5:-4]::int + {trimmed}[-2:]::int) ELSE 0 END)
        END"""


IS_VALID_REQUEST = f"({is_present('service_type')} AND {is_present('neighbourhood')} AND {is_present('opened_date')})"

PARSED_DATES_CTE = f"dated AS (SELECT *, {parse_timestamp('opened_date')} AS opened_at FROM request_log)"

DEMAND_REQUESTS_CTE = f"""{PARSED_DATES_CTE},
counted AS (
    SELECT *, {map_category("service_type")} AS category, date_trunc('week', opened_at)::date AS week_start
    FROM dated WHERE {IS_VALID_REQUEST} AND isoyear(opened_at) BETWEEN 2000 AND 2100)"""

WEEKLY_VOLUME_CTE = f"""{DEMAND_REQUESTS_CTE},
weekly AS (
    SELECT week_start, category, neighbourhood, isoyear(week_start)::int AS year,
        week(week_start)::int AS week, count(*) AS volume
    FROM counted GROUP BY ALL)"""

HOURLY_WEATHER_CTE = """
payloads AS (
    SELECT *, json_extract(CASE WHEN json_valid(payload) THEN payload END, '$.hourly[*]') AS entries
    FROM weather_responses WHERE status_code = 200),
hourly AS (
    SELECT response_id, (generate_subscripts(entries, 1) - 1)::int AS hour_index, year, week,
        (unnest(entries) ->> 'temp')::double AS temp_c,
        coalesce((unnest(entries) -> 'rain' ->> '1h')::double, 0) AS rain_mm
    FROM payloads)"""

WEEKLY_WEATHER_CTE = f"""{HOURLY_WEATHER_CTE},
weather AS (
    SELECT asked.year, asked.week, count(hour_index) AS n_hours, coalesce(sum(rain_mm), 0) AS rain_mm,
        coalesce(avg(temp_c), 0) AS temp_c
    FROM (
        SELECT year, week, max(response_id) FILTER (status_code = 200) AS response_id
        FROM weather_responses GROUP BY ALL) asked
    LEFT JOIN hourly USING (response_id) GROUP BY ALL)"""

SERIES_CTE = """
tallies AS (
    SELECT service_category AS c, neighborhood AS n, volume, CASE WHEN isfinite(rain) THEN rain END AS rain,
        date_trunc('week', make_date(year, 1, 4))::date + 7 * (week - 1) AS ds
    FROM weekly_counts
    WHERE year BETWEEN 2000 AND 2100 AND week BETWEEN 1 AND 53 AND volume > 0
        AND service_category <> '' AND neighborhood <> ''),
memberships AS (
    SELECT 'leaf' AS level, c AS category, n AS neighbourhood, * FROM tallies
    UNION ALL SELECT 'category', c, NULL, * FROM tallies
    UNION ALL SELECT 'neighbourhood', NULL, n, * FROM tallies
    UNION ALL SELECT 'global', NULL, NULL, * FROM tallies),
series AS (
    SELECT level, category, neighbourhood, ds, sum(volume)::bigint AS y, count(DISTINCT (c, n)) AS n_cells,
        y / n_cells AS y_mean, coalesce(avg(rain), 0) AS rain_mm
    FROM memberships GROUP BY level, category, neighbourhood, ds),
leaves AS (SELECT category, neighbourhood, ds, y FROM series WHERE level = 'leaf')"""

NUMBERED_SERIES_CTE = f"""{SERIES_CTE},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY {NODE_KEYS_SQL} ORDER BY ds) AS row_no,
        count(*) OVER (PARTITION BY {NODE_KEYS_SQL}) AS n
    FROM series)"""

FOLDS_CTE = f"""{NUMBERED_SERIES_CTE},
folded AS (
    SELECT *, row_no > n - (4 - fold) * (n // 5) AS is_test
    FROM (SELECT *, unnest([0, 1, 2, 3]) AS fold FROM numbered WHERE n >= 5)
    WHERE row_no <= n - (3 - fold) * (n // 5))"""

BASELINES_CTE = f"""
baselines AS (
    SELECT {NODE_KEYS_SQL}, last_ds, avg(y) FILTER (ds >= last_ds - 7) AS naive,
        avg(y) FILTER (week(ds) = top_week AND year(ds) = year(last_ds) - 1) AS seasonal_naive,
        avg(y) FILTER (week(ds) = week(last_ds) AND isoyear(ds) = isoyear(last_ds) - 1) AS seasonal_latest
    FROM (
        SELECT *, max(ds) OVER node AS last_ds, max(week(ds)) OVER node AS top_week
        FROM series WINDOW node AS (PARTITION BY {NODE_KEYS_SQL}))
    GROUP BY ALL)"""

IS_SIGNIFICANT_CHANGE = "cur > 10 AND 5 * abs(cur * n_weeks - total) > total"
CHANGE_COLUMNS_SQL = """
    CASE WHEN cur * n_weeks > total THEN 'up' ELSE 'down' END AS direction, cur,
    total / n_weeks AS baseline, 100 * (cur * n_weeks - total) / total AS delta_pct"""
NO_CHANGE_MESSAGE_SQL = "'No significant change in recent weeks.'"

ALERTS_CTE = f"""{SERIES_CTE},
recent AS (
    SELECT category, neighbourhood, as_of, count(*) AS n_weeks, sum(y) AS total,
        coalesce(sum(y) FILTER (ds = as_of), 0)::bigint AS cur
    FROM (SELECT *, max(ds) OVER () AS as_of FROM leaves) WHERE ds >= as_of - 28 GROUP BY ALL),
alerts AS (
    SELECT category, neighbourhood, {CHANGE_COLUMNS_SQL},
        printf('%s %s %+d%% in %s vs 4 weeks: attention!', IF(direction = 'up', chr(128314), chr(128315)),
            category, round_even(delta_pct, 0)::int, neighbourhood) AS message
    FROM recent WHERE {IS_SIGNIFICANT_CHANGE}),
insights AS (
    FROM alerts UNION ALL BY NAME
    SELECT 'none' AS direction, {NO_CHANGE_MESSAGE_SQL} AS message WHERE NOT EXISTS (FROM alerts))"""

FORECAST_EVALUATION_CTE = """
judged AS (
    SELECT run_id, ds, y, yhat, NOT coalesce(isfinite(yhat_lower) AND isfinite(yhat_upper), false) AS is_fallback,
        IF(is_fallback, yhat - 1.28::double * spread, yhat_lower) AS lower_bound,
        IF(is_fallback, yhat + 1.28::double * spread, yhat_upper) AS upper_bound,
        y BETWEEN lower_bound AND upper_bound AS covered
    FROM (
        SELECT *, IF(min(yhat) OVER run = max(yhat) OVER run, 0, stddev_pop(yhat) OVER run) AS spread
        FROM forecast_log WHERE isfinite(y) AND isfinite(yhat) WINDOW run AS (PARTITION BY run_id))),
run_metrics AS (
    SELECT run_id, count(*) AS n_scored, count(*) FILTER (is_fallback) AS n_fallback,
        sqrt(avg((y - yhat) ** 2)) AS rmse,
        avg(abs(y - yhat) / greatest(abs(y), 2.220446049250313e-16)) AS mape, avg(covered::int) AS coverage
    FROM judged GROUP BY run_id)"""
