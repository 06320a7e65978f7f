"""Finding and redacting secrets, including those made of several parts. Only built-in functions are used.

A credential has a secret and what it unlocks: an identifier or an endpoint. Some parts give themselves away and are
always reported. Weak ones, such as a user name or a random-looking word, are reported only when the complementary part
stands anywhere in the same paragraph.

Texts are matched where they are read. Only kinds and offsets are shuffled, never the secrets.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    floor,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from civicspark.functions.reuse import compute_once
from civicspark.llm.rows import (
    DOCUMENT_KEY,
    materialize_lookup,
    select_keyed_texts,
    unique_column_name,
    join_findings,
)

PLACEHOLDER = "[REDACTED]"


class Detector(NamedTuple):
    """A kind of part. Group 1 of ``pattern`` is the part; it must end the match, and have ``min_chars`` to count.

    If there are ``clues``, every match holds one of them, and a text without any is spared the pattern.
    """

    name: str
    role: str
    weak: bool
    pattern: str
    min_chars: int = 1
    clues: tuple[str, ...] = ()


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE_PATTERN = "[A-Za-z0-9+/_.=-]+"
_HOST_PATTERN = r"[A-Za-z0-9][A-Za-z0-9.-]*[A-Za-z0-9](?::[0-9]{1,5})?"
_SERVICE_SCHEME_PATTERN = "amqps?|ftps?|ldaps?|mariadb|mongodb(?:\\+srv)?|mssql|mysql|postgres(?:ql)?|rediss?|s3|sftp|smtps?|ssh"
_ASSIGNMENT_OPERATORS = (":", "=")

_ASSIGNED_SECRET_PATTERN = f"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}({_VALUE_PATTERN})"
_RANDOM_TOKEN_PATTERN = (
    r"(?<![\w+/.-])(?=[A-Za-z0-9+/]{32})(?=[a-z0-9+/]*+[A-Z])(?=[A-Z0-9+/]*+[a-z])(?=[A-Za-z+/]*+[0-9])"
    r"([A-Za-z0-9+/]++={0,2})"
)
_PASSPHRASE_PATTERN = rf"""(?i)(?<![a-z])(?:pass(?:word|wd|phrase)?|pwd|pin){_ASSIGNMENT_PATTERN}([^\s"',;\[]+)"""
_ACCOUNT_PATTERN = rf"(?i)(?<![a-z])(?:user(?:_?name)?|login|uid|(?:account|app|client|key|user)_?id){_ASSIGNMENT_PATTERN}([\w.@-]*\w)"
_ENDPOINT_PATTERN = (
    rf"(?i)(?<![a-z])(?:(?:{_SERVICE_SCHEME_PATTERN})://(?:[^\s/@]*+@)?|https?://[^\s/@]*+@"
    rf"|(?:endpoint(?:_url)?|host(?:name)?|server){_ASSIGNMENT_PATTERN}(?:[a-z]++://(?:[^\s/@]*+@)?)?+)({_HOST_PATTERN})"
)

DETECTORS = (
    Detector(
        "assign", "secret", False, _ASSIGNED_SECRET_PATTERN, 6, _ASSIGNMENT_OPERATORS
    ),
    Detector("access", "identifier", False, "(AKIA[A-Z0-9]{16,})", clues=("AKIA",)),
    Detector("hex", "secret", False, "([0-9a-f]{24,})"),
    Detector("random_word", "secret", True, _RANDOM_TOKEN_PATTERN),
    Detector(
        "passphrase", "secret", True, _PASSPHRASE_PATTERN, 3, _ASSIGNMENT_OPERATORS
    ),
    Detector(
        "url_password",
        "secret",
        True,
        r"://[^\s:/@]*+:([^\s/@\[]++)(?=@)",
        clues=("://",),
    ),
    Detector("account", "identifier", True, _ACCOUNT_PATTERN, 2, _ASSIGNMENT_OPERATORS),
    Detector(
        "url_account",
        "identifier",
        True,
        r"://([^\s:/@\[]++)(?=(?::[^\s/@]*+)?@)",
        clues=("://",),
    ),
    Detector(
        "endpoint", "endpoint", True, _ENDPOINT_PATTERN, clues=_ASSIGNMENT_OPERATORS
    ),
)
_SCOPE_END_DETECTOR = Detector("blank_line", "scope", False, r"(\n[ \t\r]*\n)")
_BLOCK_CHARS = 1024


def find_secrets(docs: DataFrame, kinds: Sequence[Detector] = DETECTORS) -> DataFrame:
    """One row per finding in a whole ``text``: ``DOCUMENT_KEY``, ``kind``, ``role``, ``weak``, ``start`` and ``end``.

    Offsets are code points from 0, end exclusive. Matches are leftmost and don't overlap within a kind, and
    ``kind_no`` is the kind's position in ``kinds``. A weak part needs a complementary one, weak or not, before or after
    it at any distance with no blank line between, and is left out where a strong finding covers it anyway.
    Null and empty texts have no findings, and repeated rows share theirs.

    ``start`` is that of the part itself. ``match_start`` is that of its whole match, such as an assignment's name.
    """
    paragraph = Window.partitionBy(*DOCUMENT_KEY, "scope")
    start = col("start")
    end = col("end")
    weak = col("weak")
    is_secret = col("role") == "secret"

    # The first end and the last start of a role tell if any of its parts lies clear of this one, so no pairs are made.
    def beside(wanted: Column) -> Column:
        first_end = F.min(when(wanted, end))
        last_start = F.max(when(wanted, start))
        return (first_end.over(paragraph) <= start) | (
            last_start.over(paragraph) >= end
        )

    completed = when(is_secret, beside(~is_secret)).otherwise(beside(is_secret))
    covered = (
        F.max(when(~weak, end).otherwise(-1)).over(paragraph.orderBy("start")) >= end
    )
    judged = _find_credential_parts(docs, kinds).withColumn(
        "reported", ~weak | completed & ~covered
    )
    return judged.filter("reported").drop("reported", "scope")


def merge_secret_spans(findings: DataFrame) -> DataFrame:
    """Per document with findings, its ``spans`` of ``start`` and ``end`` in order, merged where they meet."""
    in_order = Window.partitionBy(*DOCUMENT_KEY).orderBy("start", "end", "kind_no")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return (
        findings.withColumn("opens", coalesce(col("start") > reached, lit(True)))
        .withColumn("span_no", count_if("opens").over(in_order))
        .groupBy(*DOCUMENT_KEY, "span_no")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy(*DOCUMENT_KEY)
        .agg(sort_array(collect_list("span")).alias("spans"))
    )


def redact_secrets(
    docs: DataFrame,
    placeholder: str = PLACEHOLDER,
    kinds: Sequence[Detector] = DETECTORS,
) -> DataFrame:
    """All rows and columns, with ``placeholder`` in the ``text`` for each run of findings. A null text stays null."""
    marked, spans_name = join_findings(
        docs, materialize_lookup(merge_secret_spans(find_secrets(docs, kinds)))
    )
    blocks_name = unique_column_name(marked, "_blocks")
    spans = col(spans_name)
    blocks = col(blocks_name)

    # Taking a substring walks the text from its start. Cutting it into blocks first keeps many spans cheap.
    def between(start: Column, end: Column) -> Column:
        first = floor(start / _BLOCK_CHARS).cast("int")
        last = floor(end / _BLOCK_CHARS).cast("int")
        near = array_join(F.slice(blocks, first + 1, last - first + 1), "")
        return substr(near, start % _BLOCK_CHARS + 1, end - start)

    in_blocks = when(
        spans.isNotNull(),
        regexp_extract_all("text", lit(f"(?s).{{1,{_BLOCK_CHARS}}}+"), 0),
    )
    gap_starts = array_prepend(spans["end"], lit(0).cast("long"))
    gap_ends = array_append(spans["start"], length("text").cast("long"))
    redacted = array_join(zip_with(gap_starts, gap_ends, between), placeholder)
    return (
        marked.withColumn(blocks_name, compute_once(in_blocks))
        .withColumn("text", when(spans.isNotNull(), redacted).otherwise(col("text")))
        .drop(spans_name, blocks_name)
    )


def _find_credential_parts(docs: DataFrame, kinds: Sequence[Detector]) -> DataFrame:
    """All matches with their offsets, and as ``scope`` the number of blank lines before them.

    Weak secrets and blank lines matter only beside another part, so they are sought only in texts that have one.
    """
    listed = [*kinds, _SCOPE_END_DETECTOR]
    telling = []
    dependent = []
    for number, kind in enumerate(listed):
        needs_another = (
            kind is _SCOPE_END_DETECTOR or kind.weak and kind.role == "secret"
        )
        (dependent if needs_another else telling).append(
            _extract_match_offsets(kind, number)
        )
    matches = (
        select_keyed_texts(docs)
        .withColumn("found", compute_once(concat(array(), *telling)))
        .filter(size("found") > 0)
        .select(*DOCUMENT_KEY, posexplode(concat("found", *dependent)))
        .select(*DOCUMENT_KEY, "pos", "col.*")
        .distinct()
    )

    def of_kind(field: str) -> Column:
        return lit([getattr(kind, field) for kind in listed])[col("kind_no")]

    document = Window.partitionBy(*DOCUMENT_KEY)
    return (
        matches.repartition(*DOCUMENT_KEY)
        .withColumn(
            "end",
            F.sum("advance").over(
                Window.partitionBy(*DOCUMENT_KEY, "kind_no").orderBy("pos")
            ),
        )
        .withColumn(
            "scope",
            count_if(col("kind_no") == len(kinds)).over(document.orderBy("end")),
        )
        .filter((col("kind_no") < len(kinds)) & (col("chars") >= of_kind("min_chars")))
        .select(
            *DOCUMENT_KEY,
            "kind_no",
            of_kind("name").alias("kind"),
            of_kind("role").alias("role"),
            of_kind("weak").alias("weak"),
            (col("end") - col("chars")).alias("start"),
            "end",
            (col("end") - col("match_chars")).alias("match_start"),
            "scope",
        )
    )


def _extract_match_offsets(kind: Detector, number: int) -> Column:
    """Per match, its length, the part's length and how far its end lies beyond that of the match before.

    No built-in function gives the offsets of all matches, but splitting gives the gaps between them.
    """
    pattern = lit(kind.pattern)
    pieces = arrays_zip(
        split("text", pattern).alias("gap"),
        regexp_extract_all("text", pattern, 0).alias("match"),
        regexp_extract_all("text", pattern, 1).alias("part"),
    )

    def measured(piece: Column) -> Column:
        match_chars = length(piece["match"])
        chars = length(piece["part"])
        return struct(
            lit(number).alias("kind_no"),
            (length(piece["gap"]) + match_chars).alias("advance"),
            match_chars.alias("match_chars"),
            chars.alias("chars"),
        )

    matched = F.filter(pieces, lambda piece: piece["match"].isNotNull())
    has_clue = reduce(
        operator.or_, map(col("text").contains, kind.clues), lit(not kind.clues)
    )
    return when(
        has_clue & col("text").rlike(kind.pattern), transform(matched, measured)
    ).otherwise(array())
