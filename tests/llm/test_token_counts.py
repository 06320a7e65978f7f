import random
import re

from pyspark.sql.functions import expr

from civicspark.llm import queries, token_counts
from tests.comparing import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_colliding_columns_preserved,
    documents,
    library_encoding,
    random_text,
    ranks_path,
    with_colliding_columns,
)

EDITS_SCHEMA = (
    "doc_id long, edits array<struct<start: long, end: long, replacement: string>>"
)
TEXT_FRAGMENTS = ["a", "the", "re", "s", "'", " ", " ", "  ", "\n", "1", ".", "é", "😀"]


def count(text):
    return len(library_encoding().encode_ordinary(text or ""))


def run_apply_edits(counts_df, edits, **options):
    edits_df = counts_df.sparkSession.createDataFrame(list(edits.items()), EDITS_SCHEMA)
    return token_counts.apply_edits(
        counts_df.drop("edits").join(edits_df, "doc_id", "left"),
        ranks_path(),
        **options,
    )


def test_counts_stay_exact_across_rounds_of_random_edits(spark):
    rng = random.Random(0)

    def generate_text(max_fragments):
        return "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, max_fragments)))

    texts = {doc_id: generate_text(80) for doc_id in range(400)}
    counts_df = token_counts.count_tokens(
        documents(spark, texts.items()), ranks_path(), segment_chars=4
    )
    for _ in range(4):
        edits = {}
        for doc_id, text in texts.items():
            offsets = sorted(rng.choices(range(len(text) + 1), k=2 * rng.randint(0, 4)))
            edits[doc_id] = [
                (a, b, generate_text(rng.choice([0, 3, 60])))
                for a, b in zip(offsets[::2], offsets[1::2], strict=True)
            ]
            for start, end, replacement in reversed(edits[doc_id]):
                text = text[:start] + replacement + text[end:]
            texts[doc_id] = text
        counts_df = run_apply_edits(counts_df, edits, segment_chars=4).checkpoint()
        for row in counts_df.collect():
            assert (row.text, row.n_tokens) == (
                texts[row.doc_id],
                count(texts[row.doc_id]),
            )
            assert row.token_tree.chars[1] == len(row.text)
            for sums in row.token_tree:
                assert all(
                    sums[node] == sums[2 * node] + sums[2 * node + 1]
                    for node in range(1, len(sums) // 2)
                )


def test_edit_in_long_text_reencodes_only_a_few_segments(spark):
    text = random_text(1, 50_000)
    counts_df = token_counts.count_tokens(documents(spark, [(1, text)]), ranks_path())
    row = run_apply_edits(counts_df, {1: [(100_000, 100_003, "new words")]}).first()
    assert row.n_tokens == count(text[:100_000] + "new words" + text[100_003:])
    assert 0 < row.reencoded_chars < 3 * token_counts.SEGMENT_CHARS


def test_handles_malformed_edits_and_null_token_tree(spark):
    cases = {
        1: (None, "abcdef"),
        2: ([None, (None, 3, "x")], "abcdef"),
        3: ([(4, 99, "!"), (-5, 1, None)], "bcd!"),
        4: ([(1, 4, "X"), (2, 5, "Y")], "aXYf"),
        5: ([(2, None, "1"), (2, 0, "2")], "ab12cdef"),
        6: ([(0, 0, "no tree ")], "no tree abcdef"),
    }
    counts_df = token_counts.count_tokens(
        documents(spark, [(doc_id, "abcdef") for doc_id in cases]), ranks_path()
    )
    counts_df = counts_df.withColumn(
        "token_tree", expr("IF(doc_id = 6, NULL, token_tree)")
    )
    result = run_apply_edits(
        counts_df, {doc_id: edits for doc_id, (edits, _) in cases.items()}
    )
    assert collect_rows(result, "doc_id", "text", "n_tokens") == [
        (n, text, count(text)) for n, (_, text) in cases.items()
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    counts_df = token_counts.count_tokens(
        with_colliding_columns(documents(spark, EDGE_CASE_ROWS), "token_tree"),
        ranks_path(),
    )
    assert collect_rows(counts_df, "doc_id", "text", "n_tokens") == [
        (doc_id, text, count(text))
        for doc_id, text in collect_rows(documents(spark, EDGE_CASE_ROWS))
    ]
    result = run_apply_edits(counts_df, {901: [(0, 0, "was null")]})
    assert_colliding_columns_preserved(result)
    assert collect_rows(result.filter("doc_id = 901"), "text", "n_tokens") == [
        ("was null", count("was null"))
    ]
    assert run_apply_edits(
        token_counts.count_tokens(documents(spark, []), ranks_path()), {}
    ).isEmpty()


def test_query_counts_tokens_before_and_after_redaction(spark, data_dir, sample_texts):
    def redact(text):
        return re.sub(
            r'(?i)(?<=token = ")[0-9a-f]{6,}|(?-i:[0-9a-f]{24,})', "[REDACTED]", text
        )

    result = queries.token_counts_after_redaction(spark, data_dir)
    rows = collect_rows(result, "doc_id", "n_tokens", "n_tokens_edited")
    assert rows == [
        (doc_id, count(text), count(redact(text)))
        for doc_id, text in sorted(sample_texts.items())
    ]
    assert any(before != after for _, before, after in rows)
