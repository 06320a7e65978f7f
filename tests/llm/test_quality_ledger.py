import random

import pytest

from civicspark.llm import quality_ledger, queries
from civicspark.llm.quality_ledger import (
    BASE_POLICY,
    POLICIES,
    QUALITY_RULES,
    STRICT_POLICY,
    QualityPolicy,
)
from tests.comparing import assert_matches_sql, collect_column, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_colliding_columns_preserved,
    documents,
    random_text,
    with_colliding_columns,
)

WORDS = random_text(0, 60).split()
EXPECTED_REJECTIONS = {
    " ".join(WORDS): "",
    " ".join(WORDS[:10]): "",
    " ".join(WORDS[:9]): "too_short",
    " ".join(WORDS[:45] + WORDS[:5]): "",
    " ".join(WORDS[:44] + WORDS[:5]): "repeated_phrases",
    "# ".join(WORDS): "many_symbols",
    " ".join(WORDS) + "\nagain" * 4: "mostly_repeated_lines",
    " ".join(f"{word} {word}" for word in WORDS): "stuttering",
    " ".join(WORDS).upper(): "shouting",
    " ".join(map(str, range(60))): "few_letters",
}


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory):
    docs = documents(spark, enumerate(EXPECTED_REJECTIONS))
    return quality_ledger.write_ledger(docs, str(tmp_path_factory.mktemp("ledger")))


def assert_query_matches_sql(spark, input_dir):
    result = queries.quality_verdicts(spark, str(input_dir))
    assert_matches_sql(
        result.select(result.columns[:7]), queries.QUALITY_MEASURES_SQL, input_dir
    )
    assert result.filter("base_failed AND kept").isEmpty()


def test_metrics_match_sql_on_sample_documents(spark, data_dir):
    assert_query_matches_sql(spark, data_dir)


def test_metrics_match_sql_on_edge_case_and_repetitive_texts(spark, tmp_path):
    rng = random.Random(0)
    fragments = ["a ", "a ", "é# ", "\n", "a\n", " ", "\r", "\xa0", "😀|"]
    texts = [text for _, text in EDGE_CASE_ROWS] + [
        "".join(rng.choices(fragments, k=n % 70)) for n in range(300)
    ]
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_query_matches_sql(spark, tmp_path)


def test_each_rule_rejects_expected_documents(ledger):
    assert collect_column(
        quality_ledger.apply_policy(ledger), "rejected_by", by="doc_id"
    ) == list(EXPECTED_REJECTIONS.values())


def test_policies_apply_to_stored_ledger_without_text_column(ledger):
    assert "text" not in ledger.columns
    assert collect_rows(
        quality_ledger.apply_policy(ledger, BASE_POLICY).filter("NOT kept"), "doc_id"
    ) == [(2,), (4,)]
    strict_verdicts = quality_ledger.apply_policy(ledger, STRICT_POLICY)
    assert collect_rows(strict_verdicts.filter("kept"), "doc_id", "policy_version") == [
        (0, 3),
        (3, 3),
    ]


def test_ablations_match_toggling_each_rule(spark, data_dir):
    entries = collect_rows(
        queries.quality_verdicts(spark, data_dir), "failure_bits", "n_words"
    )

    def count_retained(rule_names):
        word_counts = [
            n_words
            for bits, n_words in entries
            if not bits & QualityPolicy(0, tuple(rule_names)).mask
        ]
        return len(word_counts), sum(word_counts)

    assert collect_rows(queries.quality_ablations(spark, data_dir)) == sorted(
        (
            version,
            name,
            name in names,
            len(entries) - count_retained([name])[0],
            *count_retained(names),
            *count_retained({*names} ^ {name}),
        )
        for version, names in POLICIES
        for _, name, _ in QUALITY_RULES
    )


def test_standard_policy_agrees_with_labels(spark, data_root):
    input_dir = str(data_root / "sf0.1")
    labeled_df = queries.quality_verdicts(spark, input_dir).join(
        spark.read.parquet(f"{input_dir}/labels.parquet"), "doc_id"
    )
    verdicts = labeled_df.filter("NOT base_failed").selectExpr("quality", "int(kept)")
    pass_rate_by_label = dict(verdicts.groupBy("quality").avg("kept").collect())
    assert pass_rate_by_label[1] > 0.995
    assert pass_rate_by_label[0] < 0.01


def test_filter_by_policy_preserves_input_columns(spark):
    docs = with_colliding_columns(
        documents(spark, EDGE_CASE_ROWS), "n_words", "failure_bits"
    )
    filtered_df = quality_ledger.filter_by_policy(docs)
    assert filtered_df.columns == docs.columns
    assert_colliding_columns_preserved(filtered_df, "n_words", "failure_bits")
    assert [doc_id for doc_id, in collect_rows(filtered_df, "doc_id")] == [
        None,
        -(2**63),
        907,
        909,
        909,
        909,
        910,
        910,
    ]
    assert collect_rows(
        quality_ledger.with_quality_metrics(docs.filter("doc_id = 901")), "n_words"
    ) == [(0,)]


def test_handles_empty_input(spark):
    assert quality_ledger.compute_rule_ablations(
        quality_ledger.with_quality_metrics(documents(spark, []))
    ).isEmpty()
