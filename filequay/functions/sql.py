"""Helpers for safely quoting identifiers and literals in Spark SQL."""

from collections.abc import Iterable


def quote(name: str) -> str:
    """Quote ``name`` as an identifier, allowing dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Build a string literal, escaping ``${`` to prevent Spark's variable substitution."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\u007B")
    return f"'{escaped}'"


def literal_array(values: Iterable[str]) -> str:
    """Build an ``array<string>`` literal, which may be empty."""
    return f"CAST(array({', '.join(map(literal, values))}) AS ARRAY<STRING>)"


def matches(text: str, pattern: str) -> str:
    """Check whether ``text`` fully matches the regular expression."""
    anchored = rf"\A(?:{pattern})\z"
    return f"({text} RLIKE {literal(anchored)})"
