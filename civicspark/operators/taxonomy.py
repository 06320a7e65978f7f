"""Keyword-based categorization of free text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lower, substring

from civicspark.functions.reuse import compute_once
from civicspark.functions.sql_text import identifier, literal
from civicspark.operators.joins import join_null_safe
from civicspark.operators.ordering import get_top_n
from civicspark.operators.quality import is_present_sql

Keywords = Sequence[tuple[str, str]]

# Default (keyword, category) pairs in priority order. The first matching keyword determines the category.
STANDARD_KEYWORDS: Keywords = (
    ("graffiti", "Urban Maintenance"),
    ("pothole", "Road Repair"),
    ("street cleaning", "Urban Maintenance"),
    ("bulky item", "Waste Management"),
    ("large item", "Waste Management"),
    ("mattress", "Waste Management"),
    ("streetlight", "Urban Maintenance"),
)
OTHER_CATEGORY = "Other"

# Rule tables up to this size are inlined as a CASE expression; larger ones are matched with a join.
MAX_INLINE_RULES = 200
_NGRAM_LENGTH = 6


def map_categories(
    df: DataFrame,
    text_col: str = "service_type",
    keywords: Keywords = STANDARD_KEYWORDS,
) -> DataFrame:
    """Add the ``category`` of the first keyword that the text contains (case-insensitive), defaulting to Other."""
    cases = [(keyword, literal(category)) for keyword, category in keywords]
    return _with_first_match(df, text_col, cases, literal(OTHER_CATEGORY), "category")


def ensure_category(requests: DataFrame) -> DataFrame:
    """Add ``category`` using the standard keywords, unless the column already exists."""
    return requests if "category" in requests.columns else map_categories(requests)


def count_by_category(requests: DataFrame) -> DataFrame:
    """Count the requests per category."""
    return requests.groupBy("category").agg(expr("count(*) AS n_requests"))


def map_categories_by_rules(
    df: DataFrame,
    rules: DataFrame,
    text_col: str = "service_type",
    max_inline_rules: int = MAX_INLINE_RULES,
) -> DataFrame:
    """Add ``rule_id`` and ``category`` from a table of ``rule_id, priority, keyword, category``.

    Keywords match as case-insensitive substrings. The lowest priority value wins (nulls last), with ties broken by
    the lowest id. Rules without a keyword or category are ignored. Unmatched rows get Other and a null id.
    """
    valid_rules = rules.filter("keyword != '' AND category IS NOT NULL").selectExpr(
        "lower(keyword) AS keyword",
        "struct(isnull(priority), priority, rule_id, category) AS rule",
    )
    top_rules = valid_rules.orderBy("rule").take(max_inline_rules + 1)
    if len(top_rules) <= max_inline_rules:
        matched = _match_inline(df, text_col, top_rules)
    else:
        matched = _match_by_join(df, text_col, valid_rules)
    output_cols = {
        "rule_id": expr("_rule.rule_id"),
        "category": expr(f"nvl(_rule.category, '{OTHER_CATEGORY}')"),
    }
    return matched.withColumns(output_cols).drop("_rule")


def find_unmapped_service_types(requests: DataFrame, limit: int = 20) -> DataFrame:
    """Return the most frequent service types in Other and their share of it, to help prioritize new rules."""
    unmapped_counts = (
        requests.withColumn("unmapped", compute_once(col("category") == OTHER_CATEGORY))
        .filter(f"unmapped AND {is_present_sql('service_type')}")
        .groupBy(lower("service_type").alias("service_text"))
        .agg(expr("count(*) AS n_requests"))
    )
    top_types = get_top_n(
        unmapped_counts, "n_requests", "service_text", limit, "type_rank"
    )
    return (
        top_types.selectExpr("sort_array(collect_list(struct(*))) AS leaders")
        .withColumn("n_total", unmapped_counts.select(F.sum("n_requests")).scalar())
        .selectExpr("inline(leaders)", "leaders.n_requests AS sizes", "n_total")
        .selectExpr(
            *top_types.columns,
            "n_requests / n_total AS share",
            "aggregate(slice(sizes, 1, type_rank), 0L, (sum, size) -> sum + size) / n_total AS running_share",
        )
    )


def _with_first_match(
    df: DataFrame, text_col: str, cases: Keywords, default: str, output_col: str
) -> DataFrame:
    branches = [
        f"WHEN contains(_lowered, lower({literal(keyword)})) THEN {value}"
        for keyword, value in cases
    ]
    case_sql = f"CASE {' '.join(branches)} ELSE {default} END" if branches else default
    # Use a temporary column so that the text is lowercased once rather than once per keyword.
    lowercased = df.withColumn("_lowered", lower(identifier(text_col)))
    return lowercased.withColumn(output_col, expr(case_sql)).drop("_lowered")


def _match_inline(df: DataFrame, text_col: str, rules: Sequence[Row]) -> DataFrame:
    rule_literals = [
        (f"{row.rule.rule_id}L", literal(row.rule.category)) for row in rules
    ]
    rule_literals.append(("bigint(NULL)", "string(NULL)"))
    lookup_sql = ", ".join(
        f"struct({rule_id} AS rule_id, {category} AS category)"
        for rule_id, category in rule_literals
    )
    cases = [(row.keyword, str(index)) for index, row in enumerate(rules)]
    indexed = _with_first_match(df, text_col, cases, str(len(rules)), "_rule")
    return indexed.withColumn("_rule", expr(f"array({lookup_sql})[_rule]"))


def _match_by_join(df: DataFrame, text_col: str, rules: DataFrame) -> DataFrame:
    """Match each distinct text once, finding candidate rules by joining its n-grams to keyword prefixes."""
    lowercased = df.withColumn("_text", lower(identifier(text_col)))
    ngrams_sql = f"""
        array_distinct(flatten(transform(
            array_distinct(regexp_extract_all(_text, '(?s)(?=(.{{1,{_NGRAM_LENGTH}}})).')),
            piece -> transform(sequence(1, length(piece)), n -> left(piece, n)))))"""
    keyword_rules = rules.groupBy("keyword").agg(F.min("rule").alias("rule"))
    best_matches = (
        lowercased.select("_text")
        .distinct()
        .selectExpr("_text", f"explode({ngrams_sql}) AS fragment")
        .join(
            keyword_rules.withColumn(
                "fragment", substring("keyword", 1, _NGRAM_LENGTH)
            ),
            "fragment",
        )
        .filter("contains(_text, keyword)")
        .groupBy("_text")
        .agg(F.min("rule").alias("_rule"))
    )
    return join_null_safe(lowercased, best_matches, ["_text"], "left").drop("_text")
