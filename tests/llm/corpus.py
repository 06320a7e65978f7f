"""Small synthetic corpora and helpers for the tests."""

from __future__ import annotations

import base64
import random
import re
from collections.abc import Iterable
from functools import cache
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from civicspark.llm.bpe import SPLIT_PATTERN
from civicspark.llm.queries import BYTE_RANKS_FILE
from civicspark.llm.vocabularies import resolve_vocabulary_path

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

# Column names that collide with the operators' internal columns or require quoting.
COLLIDING_COLUMNS = [
    "_record",
    "_doc_id",
    "_text_hash",
    "_found",
    "_blocks",
    "text_hash",
    "row",
    "col",
    "pos",
    "a.b",
    "x`y",
]


def random_text(seed: object, n_words: int) -> str:
    """Generate random words. Texts from different seeds are very unlikely to share a five-word shingle."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("abcdeéghiklmnoprstuß", k=rng.randint(2, 8)))
        for _ in range(n_words)
    )


EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\r\n\x0b\x0c "),
    (904, "One"),
    (905, " two  WORDS\n"),
    (
        906,
        "it's\u00a0ÉCOLE İ 😀 路面の相談。e\u0301 \x1c\x00 <|endoftext|> 12,5\r\n\n  x",
    ),
    (907, random_text("long", 60_000)),
    (908, "a" * 70_000),
    *[(909, random_text("repeated row", 60))] * 3,
    (910, random_text("one id", 60)),
    (910, random_text("two texts", 60)),
    (None, random_text("no id", 60)),
    (None, None),
    (-(2**63), random_text("least id", 60)),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    rows = list(rows)
    columns = {
        "doc_id": pa.array([row[0] for row in rows], "int64"),
        "text": pa.array([row[1] for row in rows], "str"),
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(3)


def with_colliding_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add ``COLLIDING_COLUMNS`` and ``extra_columns``, each with its own name as a literal value."""
    return df.select(
        "*", *(lit(name).alias(name) for name in (*COLLIDING_COLUMNS, *extra_columns))
    )


def assert_colliding_columns_preserved(df: DataFrame, *extra_columns: str) -> None:
    table = df.toArrow()
    assert table.num_rows
    for name in (*COLLIDING_COLUMNS, *extra_columns):
        assert set(table[name].to_pylist()) == {name}


def assert_native_plan(df: DataFrame) -> None:
    assert not re.search(
        "Python|Pandas|MapInArrow|Cartesian|NestedLoop",
        df._jdf.queryExecution().toString(),
    )


def ranks_path() -> str:
    return resolve_vocabulary_path(BYTE_RANKS_FILE)


@cache
def library_encoding() -> tiktoken.Encoding:
    entries = map(bytes.split, Path(ranks_path()).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
