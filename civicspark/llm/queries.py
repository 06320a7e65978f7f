"""Predefined queries that run each operator on a full table from a data directory and return the result.

Constants ending in ``_SQL`` are independent DuckDB reference implementations of query columns, used by the tests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    crc32,
    expr,
    first,
    isnotnull,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from civicspark.llm import (
    bpe,
    chat,
    contamination,
    credentials,
    html_text,
    quality_ledger,
    repeats,
    simhash,
    token_counts,
    token_store,
)
from civicspark.llm.rows import (
    DOCUMENT_KEY,
    materialize_lookup,
    select_keyed_texts,
    join_findings,
)
from civicspark.llm.vocabularies import resolve_vocabulary_path
from civicspark.operators.joins import join_null_safe
from civicspark.session import create_scratch_dir
from civicspark.sources.tables import read_table, overwrite_table

BYTE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count, with SHA-256 digests of the ids and the decoded bytes."""
    encoded = bpe.encode(
        read_table(spark, data_dir, "documents"),
        resolve_vocabulary_path(BYTE_RANKS_FILE),
        decode_again=True,
    )
    return encoded.selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    return html_text.extract_main_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest id among its near duplicates."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, then read back each one's offset, token count and checksum."""
    docs = read_table(spark, data_dir, "documents")
    store_dir = create_scratch_dir(spark, "tokens")
    token_store.write_tokens(
        docs,
        store_dir,
        resolve_vocabulary_path(WORD_TOKENIZER_FILE),
        EOS_TOKEN_ID,
        by_word=True,
    )
    stored_docs = token_store.read_documents(spark, store_dir)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def conversation_digests(
    turns: DataFrame, turns_per_part: int = chat.TURNS_PER_PART
) -> DataFrame:
    """Format conversations, parse the output back, and return digests of the turns and the loss text.

    A digest covers the whole conversation, so the rare multi-part conversations are reassembled before hashing.
    """
    parts = chat.parse_conversations(
        chat.format_conversations(turns, turns_per_part=turns_per_part)
    ).selectExpr(
        "conv_id",
        "part",
        "n_parts",
        "bigint(size(turns)) AS n_turns",
        r"array_join(transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n')), '') AS transcript",
        "loss_text",
        "bigint(length(formatted)) AS formatted_chars",
        "n_escaped",
    )
    ordered_concat_sql = (
        "array_join(sort_array(collect_list(struct(part, {0}))).{0}, '') AS {0}"
    )
    text_aggs = [
        expr(ordered_concat_sql.format(name)) for name in ("transcript", "loss_text")
    ]
    sum_aggs = [
        expr(f"sum({name}) AS {name}")
        for name in ("n_turns", "formatted_chars", "n_escaped")
    ]
    reassembled = (
        parts.filter("n_parts > 1").groupBy("conv_id").agg(*sum_aggs, *text_aggs)
    )
    conversations = (
        parts.filter("n_parts = 1").drop("part", "n_parts").unionByName(reassembled)
    )
    return conversations.selectExpr(
        "conv_id",
        "n_turns",
        "sha2(transcript, 256) AS turns_sha256",
        "bigint(length(loss_text)) AS loss_chars",
        "sha2(loss_text, 256) AS loss_sha256",
        "formatted_chars",
        "n_escaped",
    )


def deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen spans of 32 or more words from each document, and report their positions.

    A document consisting entirely of duplicate content is emptied, regardless of its length.
    """
    deduplicated = repeats.remove_duplicate_spans(
        read_table(spark, data_dir, "documents")
    )
    return deduplicated.select(
        "doc_id", "n_removed_words", "n_removed_chars", "removed_spans", "text"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen lines of any length from each document, which also strips boilerplate."""
    deduplicated = repeats.remove_duplicate_spans(
        read_table(spark, data_dir, "documents"), min_words=1, within_lines=False
    )
    return deduplicated.select(
        "doc_id", "n_removed_words", "n_removed_chars", "removed_spans", "text"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of the strong findings, plus all findings as ``kind:start:end``.

    A strong finding spans the full match, so an assignment starts at the variable name. A weak finding spans only the
    secret itself.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    start = when(col("weak"), col("start")).otherwise(col("match_start"))
    label = concat_ws(":", "kind", start, "end")
    span = struct(start.alias("start"), "kind_no", "kind", "weak", label.alias("label"))
    findings = (
        credentials.find_secrets(docs)
        .groupBy(*DOCUMENT_KEY)
        .agg(sort_array(collect_list(span)).alias("found"))
    )
    spans = coalesce("found", array())
    strong_spans = F.filter(spans, lambda span: ~span["weak"])

    def count_findings(kind: str) -> Column:
        return (
            size(F.filter(spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return join_null_safe(
        select_keyed_texts(docs), findings, DOCUMENT_KEY, "left"
    ).select(
        "doc_id",
        *(
            count_findings(detector.name)
            for detector in credentials.DETECTORS
            if not detector.weak
        ),
        sha2(array_join(strong_spans["label"], ","), 256).alias("base_sha256"),
        array_join(spans["label"], ",").alias("spans"),
        (size(spans) - size(strong_spans)).cast("long").alias("n_linked"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (document, benchmark item) pairs where the document contains the item."""
    docs = read_table(spark, data_dir, "documents")
    benchmark_items = read_table(spark, data_dir, "benchmark")
    return contamination.find_contamination(docs, benchmark_items)


def token_counts_after_redaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count before and after redacting secrets.

    All token trees are written first. Redactions are then applied incrementally, re-encoding only the affected
    segments of the affected documents.
    """
    docs = read_table(spark, data_dir, "documents")
    ranks_path = resolve_vocabulary_path(BYTE_RANKS_FILE)
    texts = select_keyed_texts(docs)
    base_counts = overwrite_table(
        token_counts.count_tokens(texts, ranks_path).drop("text"),
        create_scratch_dir(spark, "token-trees"),
    )

    redactions = transform(
        "spans",
        lambda span: span.withField("replacement", lit(credentials.PLACEHOLDER)),
    )
    spans = credentials.merge_secret_spans(credentials.find_secrets(docs))
    edits = materialize_lookup(spans.select(*DOCUMENT_KEY, redactions.alias("edits")))
    edits_by_doc = join_null_safe(base_counts, edits, DOCUMENT_KEY).groupBy(
        *DOCUMENT_KEY
    )
    joined, edit_col = join_findings(
        texts,
        materialize_lookup(edits_by_doc.agg(first(struct("token_tree", "edits")))),
    )
    edited = token_counts.apply_edits(
        joined.filter(isnotnull(edit_col)).select(*texts.columns, f"{edit_col}.*"),
        ranks_path,
    )
    updates = edited.selectExpr(
        *DOCUMENT_KEY,
        "size(edits) AS n_edits",
        "n_tokens AS n_after",
        "reencoded_chars",
    )
    return join_null_safe(
        base_counts, updates.distinct(), DOCUMENT_KEY, "left"
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "coalesce(n_edits, 0L) AS n_edits",
        "coalesce(n_after, n_tokens) AS n_tokens_edited",
        "coalesce(reencoded_chars, 0L) AS reencoded_chars",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and failure bitmask from the stored ledger, with the standard policy applied."""
    ledger = quality_ledger.write_ledger(
        read_table(spark, data_dir, "documents"), create_scratch_dir(spark, "ledger")
    )
    evaluated = quality_ledger.apply_policy(ledger).withColumn(
        "base_failed", ~quality_ledger.BASE_POLICY.keeps()
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return evaluated.select(
        *leading_cols, *(name for name in evaluated.columns if name not in leading_cols)
    )


def quality_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents and words each quality policy would keep with one rule toggled."""
    return quality_ledger.compute_rule_ablations(
        quality_ledger.with_quality_metrics(read_table(spark, data_dir, "documents"))
    )


_FIVE_GRAM_SQL = " || ' ' || ".join(
    f"lead(word, {offset}) OVER reading" for offset in range(5)
)

QUALITY_MEASURES_SQL = rf"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents),
phrases AS (
    SELECT doc_id, place, {_FIVE_GRAM_SQL} AS phrase
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW reading AS (PARTITION BY doc_id ORDER BY place)),
windows AS (SELECT doc_id, place, count(phrase) OVER (PARTITION BY doc_id, phrase) AS occurrences FROM phrases),
repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS n FROM windows, range(5) steps(step)
    WHERE occurrences > 1 GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts LEFT JOIN repeats USING (doc_id)
"""

REPEATED_LINE_WORDS_SQL = r"""
WITH lines AS (
    SELECT doc_id, generate_subscripts(lines, 1) AS place,
        regexp_extract_all(lower(unnest(lines)), '[^\x20\x09-\x0D]+') AS words
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY words ORDER BY doc_id, place) AS occurrence FROM lines)
SELECT doc_id, sum(IF(occurrence > 1, len(words), 0))::BIGINT AS n_removed_words FROM ranked GROUP BY doc_id
"""

SHINGLE_CONTAINMENT_SQL = rf"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark)),
shingles AS (
    SELECT DISTINCT is_item, id, {_FIVE_GRAM_SQL} AS shingle
    FROM (SELECT is_item, id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW reading AS (PARTITION BY is_item, id ORDER BY place) QUALIFY shingle IS NOT NULL),
items AS (SELECT id AS item_id, shingle, count(*) OVER (PARTITION BY id) AS n_shingles FROM shingles WHERE is_item)
SELECT id AS doc_id, item_id, n_shingles, count(*) AS n_shared, n_shared / n_shingles AS containment
FROM shingles JOIN items USING (shingle) WHERE NOT is_item
GROUP BY id, item_id, n_shingles HAVING 5 * n_shared >= 4 * n_shingles
"""
