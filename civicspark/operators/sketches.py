"""Approximate request-level statistics, computed with fixed-size sketches to avoid shuffling the requests."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from civicspark.functions.numbers import to_exact_ratio
from civicspark.operators.demand import with_parsed_timestamp
from civicspark.operators.hierarchy import LEAF_KEYS, aggregate_levels
from civicspark.operators.quality import is_present_sql

HOT_SPOT_SHARE = 0.001

# 2^13 HyperLogLog registers give distinct counts a standard error of about 1.1 percent.
_REGISTER_BITS = 13
# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
# A frequent-items sketch with m counters overcounts by at most 3.5 / m of all rows.
_COUNTERS_PER_HOT_SPOT = 40
# With this fan-in, a three-level tree aggregation handles a million input partitions.
SKETCHES_PER_MERGE = 100

_MICROS_PER_HOUR = 3_600_000_000


def estimate_distinct_addresses(requests: DataFrame) -> DataFrame:
    """Count the requests with an address and estimate the distinct addresses for each hierarchy node."""
    leaf_sketches = (
        requests.filter(is_present_sql("address"))
        .selectExpr(*LEAF_KEYS, "xxhash64(neighbourhood, address) AS site")
        .groupBy(*LEAF_KEYS)
        .agg(
            expr("count(*) AS n_requests"),
            expr(f"hll_sketch_agg(site, {_REGISTER_BITS}) AS sites"),
        )
    )
    return aggregate_levels(
        leaf_sketches,
        [],
        "sum(n_requests) AS n_requests",
        "hll_sketch_estimate(hll_union_agg(sites)) AS n_sites",
    )


def estimate_closing_time_quantiles(requests: DataFrame) -> DataFrame:
    """Estimate the median and 90th percentile of hours to close, per category and neighbourhood."""
    quantiles_sql = (
        f"percentile_approx(hours, array(0.5, 0.9), {_QUANTILE_ACCURACY}) AS quantiles"
    )
    return (
        with_parsed_timestamp(requests, "closed_date", "closed_at")
        .filter("closed_at >= opened_at")
        .selectExpr(
            *LEAF_KEYS,
            f"(unix_micros(closed_at) - unix_micros(opened_at)) / {_MICROS_PER_HOUR} AS hours",
        )
        .groupBy(*LEAF_KEYS)
        .agg(expr("count(*) AS n_closed"), expr(quantiles_sql))
        .selectExpr(
            *LEAF_KEYS,
            "n_closed",
            "quantiles[0] AS p50_hours",
            "quantiles[1] AS p90_hours",
        )
    )


def estimate_frequent_addresses(
    requests: DataFrame,
    min_share: float = HOT_SPOT_SHARE,
    fan_in: int = SKETCHES_PER_MERGE,
) -> DataFrame:
    """Find, in one pass, the addresses that account for at least ``min_share`` of all requests with an address.

    Counts are never underestimated, so there are no false negatives. They are overestimated by less than a tenth of
    the threshold, so an address just below it may be included. Per-partition sketches are merged by tree aggregation.
    """
    numerator, denominator = to_exact_ratio(min_share)
    top_k = math.ceil(2 / min_share)
    n_counters = math.ceil(_COUNTERS_PER_HOT_SPOT / min_share)
    # The sketch counts plain strings. Prefixing the neighbourhood's length prevents composite key collisions.
    site_key_sql = "concat(length(neighbourhood), ':', neighbourhood, address)"
    merge_aggs = [
        expr(f"approx_top_k_combine(sketch, {n_counters}) AS sketch"),
        expr("sum(n_total) AS n_total"),
    ]
    return (
        requests.filter(is_present_sql("address"))
        .selectExpr(
            f"{site_key_sql} AS site", f"spark_partition_id() DIV {fan_in} AS twig"
        )
        .groupBy("twig")
        .agg(
            expr(f"approx_top_k_accumulate(site, {n_counters}) AS sketch"),
            expr("count(*) AS n_total"),
        )
        .groupBy(expr(f"twig DIV {fan_in}"))
        .agg(*merge_aggs)
        .groupBy(lit("root"))
        .agg(*merge_aggs)
        .selectExpr(f"approx_top_k_estimate(sketch, {top_k}) AS leaders", "n_total")
        .selectExpr("inline(leaders) AS (site, est_requests)", "n_total")
        .filter(f"est_requests * {denominator} >= n_total * {numerator}")
        .selectExpr(
            "*",
            "int(substring_index(site, ':', 1)) AS cut",
            "substr(site, instr(site, ':') + 1) AS names",
        )
        .selectExpr(
            "left(names, cut) AS neighbourhood",
            "substr(names, cut + 1) AS address",
            "est_requests",
            "n_total",
        )
    )
