"""Compare sketch estimates with exact results, using enough rows to force every sketch to approximate."""

import numpy as np
import pytest

from civicspark.operators import sketches
from civicspark.operators.hierarchy import LEAF_KEYS
from civicspark.queries import demand, inputs
from civicspark.queries.shared_sql import DEMAND_REQUESTS_CTE, parse_timestamp
from tests.comparing import collect_rows, run_sql


@pytest.fixture(scope="module")
def requests(spark):
    uniform_expr = "(pmod(xxhash64(id), 1000000) + 1) / 1000000"
    return spark.range(0, 300_000, 1, 7).selectExpr(
        "string(id % 2) AS category",
        "IF(id % 3 = 0, 'hot', string(id % 7)) AS neighbourhood",
        f"string(bigint(pow({uniform_expr}, -9) % 1e15D)) AS address",
        "timestamp'2025-01-01 00:00:00Z' - make_dt_interval(0, 0, 0, id) AS opened_at",
        f"string(date_add(date'2025-01-01', int(-20 * ln({uniform_expr})))) AS closed_date",
    )


def filter_valid_addresses(requests_df):
    pdf = requests_df.select(*LEAF_KEYS, "address").toPandas()
    return pdf[pdf.address.notna() & ~pdf.address.isin(["", "Unknown"])]


def check_distinct_sites(result_df, requests_df):
    valid_pdf = filter_valid_addresses(requests_df)
    nodes = result_df.collect()
    assert sum(node.n_requests for node in nodes) == 4 * len(valid_pdf)
    for node in nodes:
        node_pdf = valid_pdf
        for key in LEAF_KEYS:
            node_pdf = (
                node_pdf if node[key] is None else node_pdf[node_pdf[key] == node[key]]
            )
        assert node.n_requests == len(node_pdf)
        assert node.n_sites == pytest.approx(
            len(node_pdf.drop_duplicates(["neighbourhood", "address"])), rel=0.05
        )


def check_frequent_sites(result_df, requests_df):
    counts = filter_valid_addresses(requests_df).value_counts(
        ["neighbourhood", "address"]
    )
    total = counts.sum()
    estimates = {(row.neighbourhood, row.address): row for row in result_df.collect()}
    assert set(counts[counts >= 0.001 * total].index) <= set(estimates)
    for site, row in estimates.items():
        assert row.n_total == total
        assert 0 <= row.est_requests - counts[site] <= 0.0001 * total
        assert row.est_requests >= 0.001 * total


def test_distinct_address_estimates_are_within_five_percent(requests):
    check_distinct_sites(sketches.estimate_distinct_addresses(requests), requests)


def test_frequent_addresses_have_no_false_negatives(requests):
    assert requests.select("neighbourhood", "address").distinct().count() > 100_000
    check_frequent_sites(sketches.estimate_frequent_addresses(requests), requests)


def test_sketch_merge_uses_tree_aggregation_without_single_partition(requests):
    frequent_df = sketches.estimate_frequent_addresses(requests, fan_in=2)
    check_frequent_sites(frequent_df, requests)
    plan = (
        frequent_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan")[0]
    )
    assert plan.count("Exchange hashpartitioning") == 3
    assert "SinglePartition" not in plan


def test_quantiles_are_observed_values_within_rank_error(requests):
    hours_expr = "(unix_date(date(closed_date)) * 86400L - unix_seconds(opened_at)) / 3600 AS hours"
    durations = (
        requests.selectExpr(*LEAF_KEYS, hours_expr)
        .toPandas()
        .groupby(list(LEAF_KEYS))
        .hours
    )
    groups = sketches.estimate_closing_time_quantiles(requests).collect()
    assert len(groups) == durations.ngroups
    for group in groups:
        sorted_hours = np.sort(
            durations.get_group((group.category, group.neighbourhood))
        )
        assert group.n_closed == len(sorted_hours)
        for quantile, estimate in ((0.5, group.p50_hours), (0.9, group.p90_hours)):
            assert estimate in sorted_hours
            assert np.searchsorted(sorted_hours, estimate) / len(
                sorted_hours
            ) == pytest.approx(quantile, abs=0.002)


def test_address_queries_are_within_error_bounds_on_full_tables(spark, any_data_dir):
    requests_df = inputs.load_demand_requests(spark, any_data_dir)
    check_distinct_sites(
        demand.approx_distinct_addresses(spark, any_data_dir), requests_df
    )
    check_frequent_sites(
        demand.approx_frequent_addresses(spark, any_data_dir), requests_df
    )


def test_closing_time_quantiles_are_within_rank_error_on_full_tables(
    spark, any_data_dir
):
    durations_sql = f"""
        WITH {DEMAND_REQUESTS_CTE}, closed AS (
            SELECT *, epoch({parse_timestamp("closed_date")} - opened_at) / 3600 AS hours FROM counted)
        SELECT category, neighbourhood, list(hours ORDER BY hours) AS hours
        FROM closed WHERE closed.hours >= 0 GROUP BY ALL ORDER BY ALL"""
    estimates = collect_rows(demand.approx_closing_time(spark, any_data_dir))
    for (*leaf_key, n_closed, p50, p90), exact in zip(
        estimates, run_sql(durations_sql, any_data_dir).to_pylist(), strict=True
    ):
        assert (*leaf_key, n_closed) == (
            exact["category"],
            exact["neighbourhood"],
            len(exact["hours"]),
        )
        for quantile, estimate in ((0.5, p50), (0.9, p90)):
            ranks = 1 + np.flatnonzero(
                np.isclose(exact["hours"], estimate, rtol=0, atol=1e-6)
            )
            assert np.abs(ranks - quantile * n_closed).min() <= 0.002 * n_closed + 1
