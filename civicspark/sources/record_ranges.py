"""Executor-side reader for the records that start within one byte range of a delimited text file."""

from __future__ import annotations

import re
from collections.abc import Iterator
from io import BufferedReader

_BLOCK_BYTES = 4 * 2**20


class RecordRangeReader:
    """Reads one record per line or, with ``multiline``, records whose quoted fields may contain newlines."""

    def __init__(self, file: BufferedReader, delimiter: str, multiline: bool) -> None:
        self._file, self._multiline = file, multiline
        # A quote only opens a quoted field at the start of the field, so a stray quote can't consume later lines.
        quoted_field_pattern = rf'"(?<![^{re.escape(delimiter)}\n]")(?:[^"]++|"")*+'
        self._closing_quotes = re.compile(rf'{quoted_field_pattern}("?)').findall
        self._records = re.compile(
            rf'(?:{quoted_field_pattern}"?|[^\n"]++|")++'
        ).findall

    def header(self) -> tuple[str, int] | None:
        """Return the first non-blank record, with any BOM stripped, and the byte offset just after it."""
        while line := self._line():
            if _strip_line_ending(line).strip(" \t"):
                return (
                    _strip_line_ending(self._completed(line.removeprefix("\ufeff"))),
                    self._file.tell(),
                )
        return None

    def records(
        self, start: int, end: int, starts_in_quotes: bool
    ) -> Iterator[list[str]]:
        """Yield the range's records in batches, without trailing newlines. The last record may extend past ``end``."""
        self._seek_line(start)
        if starts_in_quotes:
            self._completed('"')
        for block in self._blocks(end):
            yield (
                self._records(self._completed(block))
                if self._multiline
                else block.split("\n")
            )

    def ends_in_quotes(self, start: int, end: int) -> list[bool]:
        """Return whether the range ends inside a quoted field, as ``[if it starts outside, if it starts inside]``."""
        self._seek_line(start)
        states = [False, True]
        for block in self._blocks(end):
            transitions = {
                in_quotes: self._is_open('"' * in_quotes + block)
                for in_quotes in set(states)
            }
            states = [transitions[in_quotes] for in_quotes in states]
        return states

    def _seek_line(self, offset: int) -> None:
        """Seek to the first line that starts at or after ``offset``."""
        self._file.seek(offset - 1)
        self._file.readline()

    def _blocks(self, end: int) -> Iterator[str]:
        while (remaining := end - self._file.tell()) > 0 and (
            block := self._file.read(min(remaining, _BLOCK_BYTES))
        ):
            yield (
                block if block.endswith(b"\n") else block + self._file.readline()
            ).decode(errors="replace")

    def _completed(self, text: str) -> str:
        """Return ``text`` extended with as many further lines as needed to close its last quoted field."""
        parts = [text]
        in_quotes = self._multiline and self._is_open(text)
        while in_quotes and (line := self._line()):
            parts.append(line)
            in_quotes = self._is_open(f'"{line}')
        return "".join(parts)

    def _is_open(self, text: str) -> bool:
        return self._closing_quotes(text)[-1:] == [""]

    def _line(self) -> str:
        return self._file.readline().decode(errors="replace")


def _strip_line_ending(line: str) -> str:
    return line.removesuffix("\n").removesuffix("\r")
