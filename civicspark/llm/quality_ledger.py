"""Quality ledger: metrics and rules are evaluated once per text, and policies read only the stored failure bitmask.

A rule's bit and definition must never change, so that existing ledgers stay valid; add a new rule to change a
threshold. A policy consists of a version number and the rules it enforces.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, expr, getbit, lit, struct, when

from civicspark.llm.batches import (
    factorize_pairs,
    mark_duplicates,
    split_lines,
    split_words,
    factorize_values,
    with_arrow_columns,
)
from civicspark.llm.rows import text_or_empty
from civicspark.sources.tables import overwrite_table

METRIC_COLUMNS = (
    "n_words",  # runs of characters other than ASCII whitespace
    "word_chars",  # code points in words
    "n_symbols",  # characters matching SYMBOL_PATTERN
    "n_lines",  # non-blank lines
    "n_dup_lines",  # non-blank lines that duplicate an earlier line
    "n_repeat_words",  # words in 5-grams that occur more than once
    "n_echo_words",  # words identical to the previous word
    "n_upper_words",  # uppercase words
    "n_letter_words",  # words containing at least one letter
)
SYMBOL_PATTERN = "[#*$%&|<>]"


class QualityRule(NamedTuple):
    bit: int
    name: str
    fails_if: str  # SQL predicate over the metric columns


QUALITY_RULES = (
    QualityRule(0, "too_short", "n_words < 10"),
    QualityRule(1, "repeated_phrases", "100 * n_repeat_words > 20 * n_words"),
    QualityRule(2, "many_symbols", "100 * n_symbols > 10 * n_words"),
    QualityRule(3, "mostly_repeated_lines", "100 * n_dup_lines > 50 * n_lines"),
    QualityRule(4, "stuttering", "100 * n_echo_words > 30 * n_words"),
    QualityRule(5, "shouting", "100 * n_upper_words > 60 * n_words"),
    QualityRule(6, "few_letters", "100 * n_letter_words < 50 * n_words"),
    QualityRule(
        7, "odd_word_length", "word_chars < 3 * n_words OR word_chars > 10 * n_words"
    ),
    QualityRule(8, "under_fifty_words", "n_words < 50"),
    QualityRule(9, "some_repeated_lines", "100 * n_dup_lines > 30 * n_lines"),
)


class QualityPolicy(NamedTuple):
    version: int
    enforced: tuple[str, ...]

    @property
    def mask(self) -> int:
        bit_by_name = {rule.name: rule.bit for rule in QUALITY_RULES}
        return sum(1 << bit_by_name[name] for name in set(self.enforced))

    def keeps(self) -> Column:
        """Return a predicate that is true for ledger rows passing every enforced rule."""
        return col("failure_bits").bitwiseAND(self.mask) == 0


BASE_POLICY = QualityPolicy(1, ("too_short", "repeated_phrases"))
STANDARD_POLICY = QualityPolicy(
    2,
    (
        *BASE_POLICY.enforced,
        "many_symbols",
        "mostly_repeated_lines",
        "stuttering",
        "shouting",
        "few_letters",
    ),
)
STRICT_POLICY = QualityPolicy(
    3,
    (
        *STANDARD_POLICY.enforced,
        "odd_word_length",
        "under_fifty_words",
        "some_repeated_lines",
    ),
)
POLICIES = (BASE_POLICY, STANDARD_POLICY, STRICT_POLICY)


def with_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add the ``METRIC_COLUMNS`` computed over the full ``text``, and ``failure_bits``, a bitmask of the failed rules.

    Rows are evaluated independently, regardless of id. Null or empty text gets 0 for every metric and fails ``too_short``.
    """
    metrics_df = with_arrow_columns(
        docs,
        _compute_metrics,
        ", ".join(f"{name} long" for name in METRIC_COLUMNS),
        text_or_empty(),
    )
    bitmask_sql = " | ".join(
        f"IF({rule.fails_if}, {1 << rule.bit}L, 0L)" for rule in QUALITY_RULES
    )
    return metrics_df.withColumn("failure_bits", expr(bitmask_sql))


def write_ledger(docs: DataFrame, path: str) -> DataFrame:
    """Write one row per document with ``doc_id``, the metrics and ``failure_bits``, and return the stored table."""
    return overwrite_table(
        with_quality_metrics(docs).select("doc_id", *METRIC_COLUMNS, "failure_bits"),
        path,
    )


def apply_policy(
    ledger: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add ``kept``, ``policy_version`` and ``rejected_by``, a comma-separated list of the enforced rules that failed."""
    enforced_rules = [rule for rule in QUALITY_RULES if rule.name in policy.enforced]
    failed_rule_names = [
        when(getbit("failure_bits", lit(rule.bit)) == 1, rule.name)
        for rule in enforced_rules
    ]
    return ledger.withColumns(
        {
            "kept": policy.keeps(),
            "policy_version": lit(policy.version),
            "rejected_by": concat_ws(",", *failed_rule_names),
        }
    )


def filter_by_policy(
    docs: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return the rows that pass the policy, with all columns unchanged. No shuffle is needed."""
    return (
        with_quality_metrics(docs.select(struct("*").alias("row"), "text"))
        .filter(policy.keeps())
        .select("row.*")
    )


def compute_rule_ablations(
    ledger: DataFrame, policies: Sequence[QualityPolicy] = POLICIES
) -> DataFrame:
    """Compute each policy's yield with one rule toggled: disabled if it is ``enforced``, enabled otherwise.

    Returns one row per policy and rule. ``n_failing`` counts the documents failing the rule, ``n_kept`` and
    ``words_kept`` are the baseline yield, and ``n_kept_if_toggled`` and ``words_kept_if_toggled`` are the yield after
    toggling. The ledger is pre-aggregated to one row per distinct bitmask. An empty ledger produces no rows.
    """
    cases_sql = ", ".join(
        f"struct({policy.version} AS policy_version, {policy.mask}L AS mask, '{rule.name}' AS rule,"
        f" {1 << rule.bit}L AS flag)"
        for policy in policies
        for rule in QUALITY_RULES
    )
    bitmask_totals = ledger.groupBy("failure_bits").agg(
        count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    return (
        bitmask_totals.selectExpr("*", f"inline(array({cases_sql}))")
        .groupBy("policy_version", "rule", expr("mask & flag != 0 AS enforced"))
        .agg(
            expr("sum(IF(failure_bits & flag != 0, docs, 0)) AS n_failing"),
            expr("sum(IF(failure_bits & mask = 0, docs, 0)) AS n_kept"),
            expr("sum(IF(failure_bits & mask = 0, words, 0)) AS words_kept"),
            expr(
                "sum(IF(failure_bits & (mask ^ flag) = 0, docs, 0)) AS n_kept_if_toggled"
            ),
            expr(
                "sum(IF(failure_bits & (mask ^ flag) = 0, words, 0)) AS words_kept_if_toggled"
            ),
        )
    )


def _compute_metrics(texts: pa.Array) -> list[np.ndarray]:
    lines, line_to_doc = split_lines(texts)
    vocabulary, codes, word_to_line = split_words(lines)
    word_to_doc = line_to_doc[word_to_line]
    is_nonblank = np.bincount(word_to_line, minlength=len(lines)) > 0
    # Scope word codes to their document so that words and n-grams never match across documents.
    doc_word_codes = factorize_pairs(word_to_doc, codes)

    def count_per_doc(
        doc_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(doc_indices, weights, minlength=len(texts)).astype(np.int64)

    def sum_over_words(vocabulary_values: pa.Array) -> np.ndarray:
        return count_per_doc(
            word_to_doc, vocabulary_values.to_numpy(zero_copy_only=False)[codes]
        )

    metrics = {
        "n_words": count_per_doc(word_to_doc),
        "word_chars": sum_over_words(pc.utf8_length(vocabulary)),
        "n_symbols": sum_over_words(
            pc.count_substring_regex(vocabulary, SYMBOL_PATTERN)
        ),
        "n_lines": count_per_doc(line_to_doc, is_nonblank),
        "n_dup_lines": count_per_doc(
            line_to_doc,
            is_nonblank
            & mark_duplicates(factorize_pairs(line_to_doc, factorize_values(lines))),
        ),
        "n_repeat_words": count_per_doc(
            word_to_doc, _mark_repeated_ngrams(doc_word_codes)
        ),
        "n_echo_words": count_per_doc(
            word_to_doc[1:], doc_word_codes[1:] == doc_word_codes[:-1]
        ),
        "n_upper_words": sum_over_words(pc.utf8_is_upper(vocabulary)),
        "n_letter_words": sum_over_words(
            pc.match_substring_regex(vocabulary, r"\p{L}")
        ),
    }
    return [metrics[name] for name in METRIC_COLUMNS]


def _mark_repeated_ngrams(word_codes: np.ndarray) -> np.ndarray:
    """Return a mask of the words inside a repeated 5-gram. N-grams are factorized exactly, not hashed."""
    bigrams = factorize_pairs(word_codes[:-1], word_codes[1:])
    four_grams = factorize_pairs(bigrams[:-2], bigrams[2:])
    five_grams = factorize_pairs(four_grams[:-1], word_codes[4:])
    starts = np.flatnonzero(np.bincount(five_grams)[five_grams] > 1)
    is_repeated = np.zeros(len(word_codes), bool)
    is_repeated[starts[:, None] + np.arange(5)] = True
    return is_repeated
