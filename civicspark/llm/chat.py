"""Conversations as training text, proven to parse back into their turns. Only built-in functions are used.

Each turn is rendered as it is and parsed again. If that doesn't give back exactly the turn, its control strings are
escaped and it is parsed again, and if need be its backslashes too. So most texts stay untouched, and no text can forge
or end a turn.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_extract,
    regexp_replace,
    replace,
    row_number,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from civicspark.functions.reuse import compute_once
from civicspark.llm.rows import small_side, with_struct_fields
from civicspark.operators.joins import join_null_safe
from civicspark.operators.ordering import with_global_row_number
from civicspark.session import materialize

TURNS_PER_PART = 1024


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is ``opening``, role, ``separator``, text, ``closing`` and a line feed.

    A control string is escaped by a backslash before its last character, so no text holds an opening or closing.
    """

    opening: str
    separator: str
    closing: str

    def __post_init__(self) -> None:
        if "\\" in self.opening + self.separator + self.closing:
            raise ValueError("a control string can't hold a backslash")
        if min(len(self.opening), len(self.closing)) < 2 or not self.separator:
            raise ValueError(
                "opening and closing need two characters at least, and the separator one"
            )

    def parse(self, rendered: Column) -> Column:
        """The ``role`` and ``text`` of each turn: it begins at every opening and ends at the first closing."""

        def turn(inner: Column) -> Column:
            role = regexp_extract(
                inner,
                f"(?s)^(?:{self._escape_pattern}|(?!{re.escape(self.separator)}).)*+",
                0,
            )
            text = substr(inner, length(role) + len(self.separator) + 1)
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        pieces = F.filter(
            split(rendered, re.escape(self.opening)), lambda _, position: position > 0
        )
        return transform(
            transform(pieces, lambda piece: substring_index(piece, self.closing, 1)),
            turn,
        )

    def unescape(self, content: Column) -> Column:
        unescaped = regexp_replace(content, self._escape_pattern, "$1")
        return when(content.contains("\\"), unescaped).otherwise(content)

    def render(self, role: Column, text: Column) -> Column:
        """A turn's ``head`` and ``body`` at the lowest ``escape_level`` that survives the round trip."""
        source = array(struct(role.alias("role"), text.alias("text")))
        attempts = []
        for level in range(3):
            name = _escape(role, (self.opening, self.separator, self.closing), level)
            head = concat(lit(self.opening), name, lit(self.separator))
            body = _escape(text, (self.opening, self.closing), level)
            turn = struct(
                head.alias("head"), body.alias("body"), lit(level).alias("escape_level")
            )
            attempts.append(
                when(self.parse(concat(head, body, lit(self.tail))) == source, turn)
            )
        return coalesce(
            *attempts,
            raise_error("the template's control strings overlap a turn's content"),
        )

    @property
    def tail(self) -> str:
        return f"{self.closing}\n"

    @property
    def _escape_pattern(self) -> str:
        escaped = re.escape(
            f"\\{self.opening[-1]}{self.separator[-1]}{self.closing[-1]}"
        )
        return rf"\\([{escaped}])"


HEADER_TEMPLATE = ChatTemplate("### ", ": ", "</turn>")
CHATML_TEMPLATE = ChatTemplate("<|im_start|>", "\n", "<|im_end|>")


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = HEADER_TEMPLATE,
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text``, giving one row per conversation and ``part``.

    A conversation of more than ``turns_per_part`` turns has ``n_parts`` parts of that many, numbered from 0, which
    concatenate to the whole and are built by different tasks. The other columns are ``formatted``, ``n_turns``,
    ``n_escaped`` and ``loss_spans``: ``start`` and exclusive ``end`` of each trained role's text, in code points.

    Null roles and texts are empty, and turns without a number come last. Ties are ordered by role and text, and
    repeated rows are repeated turns. Rows with a null ``conv_id`` are one conversation. Other columns are ignored.
    """
    rows = turns.select(
        "conv_id",
        "turn",
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
    )
    part = ["conv_id", "part", "n_parts"]
    # Rendering follows the shuffle, which so carries each text once.
    rendered = (
        _assign_parts(rows, turns_per_part)
        .withColumn(
            "position",
            row_number().over(Window.partitionBy(*part).orderBy(*_turn_order())),
        )
        .withColumn("rendered", compute_once(template.render(col("role"), col("text"))))
        .select(
            *part,
            "position",
            col("role").isin(*trained_roles).alias("trained"),
            "rendered.*",
        )
    )
    so_far = (
        Window.partitionBy(*part)
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    end = F.sum(length("head") + length("body") + len(template.tail)).over(
        so_far
    ) - len(template.tail)
    piece = concat("head", "body", lit(template.tail)).alias("piece")
    span = struct((col("end") - length("body")).alias("start"), "end")
    return (
        rendered.withColumn("end", end)
        .groupBy(*part)
        .agg(
            array_join(
                sort_array(collect_list(struct("position", piece)))["piece"], ""
            ).alias("formatted"),
            sort_array(collect_list(when(col("trained"), span))).alias("loss_spans"),
            count("*").alias("n_turns"),
            count_if(col("escape_level") > 0).alias("n_escaped"),
        )
    )


def parse_conversations(
    formatted: DataFrame, template: ChatTemplate = HEADER_TEMPLATE
) -> DataFrame:
    """Add the ``turns`` parsed from ``formatted``, and as ``loss_text`` all unescaped text under ``loss_spans``."""

    def under(span: Column) -> Column:
        return template.unescape(
            substr("formatted", span["start"] + 1, span["end"] - span["start"])
        )

    turns = template.parse(col("formatted"))
    loss_text = array_join(transform("loss_spans", under), "")
    return with_struct_fields(
        formatted,
        struct(turns.alias("turns"), loss_text.alias("loss_text")),
        ["turns", "loss_text"],
    )


def _turn_order() -> list[Column]:
    return [asc_nulls_last("turn"), asc("role"), asc("text")]


def _assign_parts(rows: DataFrame, turns_per_part: int) -> DataFrame:
    """Add ``part`` and ``n_parts``. Only the turns of long conversations are numbered, by a distributed sort."""
    whole = ("*", "0L AS part", "1L AS n_parts")
    long_ids = materialize(
        rows.groupBy("conv_id")
        .count()
        .filter(col("count") > turns_per_part)
        .drop("count")
    )
    if long_ids.isEmpty():
        return rows.selectExpr(*whole)
    long_ids = small_side(long_ids)
    short, long = (
        join_null_safe(rows, long_ids, ["conv_id"], how)
        for how in ("left_anti", "left_semi")
    )
    # A stored number of its own lets the sort split up even the repeats of one row.
    distinguished = materialize(long.withColumn("copy", monotonically_increasing_id()))
    numbered = with_global_row_number(
        distinguished.orderBy("conv_id", *_turn_order(), "copy"), "place"
    )
    extents = numbered.groupBy("conv_id").agg(
        expr("min(place) AS first_place"),
        expr(f"1 + (count(*) - 1) DIV {turns_per_part} AS n_parts"),
    )
    parts = join_null_safe(numbered, small_side(extents), ["conv_id"]).selectExpr(
        *rows.columns, f"(place - first_place) DIV {turns_per_part} AS part", "n_parts"
    )
    return short.selectExpr(*whole).union(parts)


def _escape(content: Column, controls: Sequence[str], level: int) -> Column:
    """Level 0 changes nothing, 1 breaks up the control strings, and 2 doubles the backslashes before that."""
    if level >= 2:
        content = replace(content, lit("\\"), lit("\\\\"))
    if level >= 1:
        gaps = "|".join(
            f"(?<={re.escape(control[:-1])})(?={re.escape(control[-1])})"
            for control in controls
        )
        content = regexp_replace(content, gaps, r"\\")
    return content
