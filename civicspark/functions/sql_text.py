"""Quoting for identifiers and literals that are interpolated into SQL expressions."""

from __future__ import annotations


def identifier(name: str) -> str:
    """Quote a column name, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Quote a string literal, escaping any special characters."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    # Spark substitutes ${name} in SQL text before it parses it.
    return "'" + escaped.replace("$", "\\u0024") + "'"
