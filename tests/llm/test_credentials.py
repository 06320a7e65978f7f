"""All credentials in this module are fake test values and grant no access."""

import random
import re
from hashlib import sha256

from civicspark.llm import credentials, queries
from tests.comparing import collect_column, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_colliding_columns_preserved,
    assert_native_plan,
    documents,
    with_colliding_columns,
)

ACCESS = "AKIA" + "MADEUP00" * 2
KEY = "MadeUp/0" * 5
HEX = "0123abcd" * 3
HIGH_CONFIDENCE_PATTERNS = [
    (
        "assign",
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    ("access", "(AKIA[A-Z0-9]+)", 20),
    ("hex", "([0-9a-f]+)", 24),
]


def reference_summary(text):
    spans = sorted(
        (match.start(), order, kind, match.end())
        for order, (kind, pattern, min_chars) in enumerate(HIGH_CONFIDENCE_PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_chars
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in spans
    )
    return (
        *(
            sum(span[2] == kind for span in spans)
            for kind, *_ in HIGH_CONFIDENCE_PATTERNS
        ),
        sha256(serialized_spans.encode()).hexdigest(),
    )


def test_high_confidence_findings_match_reference_scan(spark, tmp_path, sample_texts):
    rng = random.Random(0)
    fragments = [
        ACCESS,
        ACCESS[:-1],
        HEX,
        HEX[:-1],
        KEY,
        *"Token API_key paſswd = = : ' \" abc 😀 user".split(),
        " ",
        "\n",
    ]
    rows = [
        *sample_texts.items(),
        *((n, "".join(rng.choices(fragments, k=30))) for n in range(2000, 3000)),
        *EDGE_CASE_ROWS,
    ]
    rows += [
        (None, HEX),
        (None, f"x {HEX}"),
        *[(-1, f"token={ACCESS}")] * 2,
        (-2, "token=token =abcdefg"),
    ]
    docs = with_colliding_columns(documents(spark, rows), "spans", "found")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    actual = [
        row[:5] for row in collect_rows(queries.secret_findings(spark, str(tmp_path)))
    ]
    assert sorted(actual, key=repr) == sorted(
        ((doc_id, *reference_summary(text)) for doc_id, text in rows), key=repr
    )


def test_assignment_span_includes_key_but_only_value_is_redacted(spark, tmp_path):
    docs = documents(
        spark, [(1, f'😀 Token = "{HEX}"'), (2, "user=bob password: made-up-1")]
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_rows(
        queries.secret_findings(spark, str(tmp_path)), "doc_id", "base_sha256", "spans"
    ) == [
        (1, sha256(b"assign:2:35,hex:11:35").hexdigest(), "assign:2:35,hex:11:35"),
        (2, sha256(b"assign:9:28").hexdigest(), "account:5:8,assign:9:28"),
    ]
    redacted = credentials.redact_secrets(docs, "*")
    assert collect_column(redacted, "text", by="doc_id") == [
        '😀 Token = "*"',
        "user=* password: *",
    ]


def test_low_confidence_matches_require_counterpart_in_same_paragraph(spark):
    cases = {
        f"just {KEY} here": [],
        "user: alice, host = db.example.test": [],
        f"{KEY} and {HEX}": [("hex", HEX)],
        f"😀 {ACCESS}\n{KEY}": [("access", ACCESS), ("random_word", KEY)],
        f"{ACCESS}\n \n{KEY}": [("access", ACCESS)],
        f"{KEY}{' ' * 300}{ACCESS}": [("random_word", KEY), ("access", ACCESS)],
        f"{KEY}{' ' * 301}{ACCESS}": [("random_word", KEY), ("access", ACCESS)],
        "login=alice pwd='ab!3'": [("account", "alice"), ("passphrase", "ab!3")],
        "user: bob password: made-up-1": [("account", "bob"), ("assign", "made-up-1")],
        "mysql://bob:x1@db.example.test:3306/a": [
            ("url_account", "bob"),
            ("url_password", "x1"),
            ("endpoint", "db.example.test:3306"),
        ],
        "see https://example.test:8080/a and ssh://git@example.test": [],
    }
    actual = {text: [] for text in cases}
    findings = credentials.find_secrets(documents(spark, enumerate(cases)))
    for doc_id, start, end, kind in collect_rows(
        findings, "doc_id", "start", "end", "kind"
    ):
        text = list(cases)[doc_id]
        actual[text].append((kind, text[start:end]))
    assert actual == cases


def test_low_confidence_secret_is_redacted_at_any_distance_within_paragraph(spark):
    filler = " and so on\n" * 2000
    cases = {
        f"{ACCESS}{filler}{KEY}": f"*{filler}*",
        f"pwd=ab!3{filler}host=db.example.test": f"pwd=*{filler}host=*",
        f"{ACCESS}{filler}\n{KEY}": f"*{filler}\n{KEY}",
        f"user={'MadeUp00' * 5}": f"user={'MadeUp00' * 5}",
    }
    redacted = credentials.redact_secrets(documents(spark, enumerate(cases)), "*")
    assert collect_column(redacted, "text", by="doc_id") == list(cases.values())


def test_redaction_merges_overlapping_spans_and_removes_all_secrets(spark):
    cases = {
        None: None,
        "": "",
        HEX: "[REDACTED]",
        f'😀 token = "xx{HEX}yy" {ACCESS} {KEY}\n': '😀 token = "[REDACTED]" [REDACTED] [REDACTED]\n',
        f"é😀 {HEX} user=me\n" * 5000: "é😀 [REDACTED] user=[REDACTED]\n" * 5000,
    }
    docs = with_colliding_columns(documents(spark, enumerate(cases)), "spans")
    redacted = credentials.redact_secrets(docs)
    assert redacted.columns == docs.columns
    assert collect_column(redacted, "text", by="doc_id") == list(cases.values())
    assert_colliding_columns_preserved(redacted, "spans")
    assert_native_plan(redacted)
    assert credentials.find_secrets(redacted).isEmpty()


def test_rows_with_duplicate_ids_are_redacted_independently(spark):
    rows = [(None, HEX), (None, f"see {HEX}"), (None, "clean"), (1, HEX), (1, HEX)]
    assert collect_rows(credentials.redact_secrets(documents(spark, rows), "*")) == [
        (None, "*"),
        (None, "clean"),
        (None, "see *"),
        (1, "*"),
        (1, "*"),
    ]


def test_handles_empty_input(spark):
    assert (
        collect_rows(
            credentials.find_secrets(documents(spark, [])), "kind", "start", "end"
        )
        == []
    )
