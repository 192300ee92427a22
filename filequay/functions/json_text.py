"""JSON parsing and serialization that preserve the original text of values.

``from_json`` validates and decodes, but it ignores content after the first value and normalizes
``1.50`` to ``1.5``. Neither is acceptable in a raw table, so these expressions add the missing
checks.
"""

import json
import uuid
from collections.abc import Mapping

from filequay.functions.cells import is_non_empty
from filequay.functions.sql import literal, matches, quote

_STRICT_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
_WHITESPACE = " \t\r\n"
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_MAX_REGEX_DEPTH = 4


def _build_nested_pattern(depth: int) -> str:
    """Build a regex for an array or object in valid JSON, nested up to ``depth`` levels."""
    nested = f"|{_build_nested_pattern(depth - 1)}" if depth > 1 else ""
    return rf'[\[{{](?:[^"\[\]{{}}]++|{_STRING}{nested})*+[\]}}]'


_TOKEN = rf'{_STRING}|{_build_nested_pattern(_MAX_REGEX_DEPTH)}|[^"\[\]{{}},:]++|[\s\S]'
_MEMBER = (
    rf"\G(?:\A\s*+\{{)?\s*+({_STRING})\s*+:\s*+"
    rf'({_STRING}|[^\s",\[\]{{}}]++|{_build_nested_pattern(_MAX_REGEX_DEPTH)})'
    rf"\s*+(?:,|\}}[{_WHITESPACE}]*+\z)"
)

# A plain object is compact, flat and has no escapes; '":' and ',"' occur only as delimiters.
_PLAIN_STRING = r'"(?!:)[^"\\\x00-\x1f]*+(?<!,)"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?"
_PLAIN_MEMBER = rf"{_PLAIN_STRING}:(?:{_NUMBER}|{_PLAIN_STRING}|null|true|false)"
_PLAIN_OBJECT = rf"\{{{_PLAIN_MEMBER}(?:,{_PLAIN_MEMBER})*+\}}"

# Match the next member of a plain object, capturing its key, unquoted value or raw value.
_PLAIN_PARTS = {
    "names": r'\G[{,]"([^"]*+)":(?:"[^"]*+"|[^,}]++)',
    "cells": r'\G[{,]"[^"]*+":"?+((?<=")[^"]*+|[^,}]++)"?+',
    "written": r'\G[{,]"[^"]*+":("[^"]*+"|[^,}]++)',
}

# These characters never occur unescaped in valid JSON, so they can terminate keys and values.
_KEY_END, _VALUE_END = r"\u0001", r"\u0002"

# Match the next number that a parser might reformat. Short integers are safe.
_SAFE_NUMBER = r"(?:0|-?[1-9][0-9]{0,17})(?![.eE0-9])"
_LOSSY_NUMBER = (
    rf'\G((?:[^"0-9-]++|{_STRING}|{_SAFE_NUMBER})*+)({_NUMBER})(?=\s*+[,\]}}])'
)

# Wraps a number passed through the parser as a string. Randomized to avoid collisions with data.
_NUMBER_MARKER = f"n{uuid.uuid4().hex}"


def _strip_whitespace(text: str) -> str:
    return f"btrim({text}, {literal(_WHITESPACE)})"


def parse_leading_value(text: str, data_type: str) -> str:
    """Strictly parse the first JSON value; return null if malformed or not of ``data_type``."""
    return f"from_json({text}, {literal(data_type)}, {_STRICT_OPTIONS})"


def parse_complete_value(text: str, data_type: str) -> str:
    """Like :func:`parse_leading_value` for an array or object, but null on trailing content.

    Trailing content is detected by checking if the text still parses without its last character.
    """
    stripped = _strip_whitespace(text)
    truncated = f"left({stripped}, length({stripped}) - 1)"
    no_trailing_content = f"{parse_leading_value(truncated, data_type)} IS NULL"
    return f"IF({no_trailing_content}, {parse_leading_value(text, data_type)}, NULL)"


def protect_numbers(text: str) -> str:
    """Wrap numbers that a parser might reformat in marked strings.

    The result is valid JSON if and only if ``text`` is.
    """
    replacement = f'$1"<{_NUMBER_MARKER}$2{_NUMBER_MARKER}>"'
    return f"regexp_replace({text}, {literal(_LOSSY_NUMBER)}, {literal(replacement)})"


def restore_numbers(element: str) -> str:
    """Restore the original number literals in an element parsed from :func:`protect_numbers`."""
    marker_pattern = literal(f'"?<{_NUMBER_MARKER}|{_NUMBER_MARKER}>"?')
    restored = f"regexp_replace({element}, {marker_pattern}, '')"
    return f"IF(contains({element}, '{_NUMBER_MARKER}'), {restored}, {element})"


def prefix_strings(text: str, prefix: str) -> str:
    """Prepend ``prefix`` to every string and key in valid JSON."""
    return f"""regexp_replace({text}, {literal(f'"({_STRING[1:]})')}, '"{prefix}$1')"""


def needs_no_decoding(text: str) -> str:
    """Check whether ``text`` is exactly one compact, flat JSON object without escapes or nulls."""
    return f"""(NOT contains({text}, '":null') AND {matches(text, _PLAIN_OBJECT)})"""


def extract_plain_parts(text: str, part: str) -> str:
    """Extract keys or values from an object that needs no decoding.

    ``part`` is ``names`` for keys, ``cells`` for unquoted values or ``written`` for raw values.
    """
    return f"regexp_extract_all({text}, {literal(_PLAIN_PARTS[part])}, 1)"


def extract_object_members(text: str) -> str:
    """Extract the raw members of ``text``, or null unless it is exactly one strict JSON object.

    Unpack a member with :func:`member_key` and :func:`member_value`. Most feed lines take a fast
    path that validates with one regex and splits with ``replace``, avoiding the JSON parser.
    """
    body = f"btrim({text}, '{{}}')"
    delimited = (
        f"""replace(replace({body}, '":', '"{_KEY_END}'), ',"', '{_VALUE_END}"')"""
    )
    return f"""CASE
        WHEN {matches(text, _PLAIN_OBJECT)} THEN split({delimited}, '{_VALUE_END}')
        WHEN NOT contains({text}, '}}') THEN NULL
        WHEN {parse_leading_value(text, "map<string,string>")} IS NOT NULL THEN {_extract_members_any_depth(text)}
        END"""


def _extract_members_any_depth(text: str) -> str:
    """Extract the members of a valid leading object, or null if there is trailing content."""
    regex_marked = (
        f"regexp_replace({text}, {literal(_MEMBER)}, '$1{_KEY_END}$2{_VALUE_END}')"
    )
    # The regex stops early on very deep nesting or trailing content, so fall back to a token scan.
    marked = (
        f"IF(endswith(cut, '{_VALUE_END}'), cut, {_mark_top_level_delimiters(text)})"
    )
    members = f"""IF(endswith(marked, '{_VALUE_END}') AND NOT contains({text}, '{_VALUE_END}'),
                     array_remove(split(marked, '{_VALUE_END}'), ''), NULL)"""
    return f"transform(transform(array({regex_marked}), cut -> {marked}), marked -> {members})[0]"


def _mark_top_level_delimiters(text: str) -> str:
    """Scan the tokens of an object of any depth, marking where top-level keys and values end."""
    marked_token = f"""CASE WHEN state.depth > 1 THEN token
                     WHEN state.depth = 1 AND token = ':' THEN '{_KEY_END}'
                     WHEN state.depth = 1 AND token IN (',', '}}') THEN '{_VALUE_END}'
                     ELSE {_strip_whitespace("token")} END"""
    depth_delta = "int(token IN ('{', '[')) - int(token IN ('}', ']'))"
    merge = f"""(state, token) -> named_struct(
        'depth', IF(state.depth = 0, 0, state.depth + {depth_delta}),
        'text', concat(state.text, {marked_token}))"""
    tokens = f"regexp_extract_all(substr({_strip_whitespace(text)}, 2), {literal(_TOKEN)}, 0)"
    return f"aggregate({tokens}, named_struct('depth', 1, 'text', ''), {merge}).text"


def member_key(member: str) -> str:
    """Return a member's raw key."""
    return f"substring_index({member}, '{_KEY_END}', 1)"


def member_value(member: str) -> str:
    """Return a member's raw value."""
    return f"substring_index({member}, '{_KEY_END}', -1)"


def decode_json_string(raw_value: str) -> str:
    """Unquote and unescape a JSON string literal."""
    unescaped = f"from_json(concat('[', {raw_value}, ']'), 'array<string>')[0]"
    return (
        f"""IF(contains({raw_value}, '\\\\'), {unescaped}, replace({raw_value}, '"'))"""
    )


def decode_json_value(raw_value: str) -> str:
    """Convert a value to a cell: decode strings, map JSON null to null and keep the rest as is."""
    non_string = f"IF({raw_value} = 'null', NULL, {raw_value})"
    return f"""IF(startswith({raw_value}, '"'), {decode_json_string(raw_value)}, {non_string})"""


def build_json_object(types: Mapping[str, str]) -> str:
    """Build a JSON object from the named string columns, omitting keys for empty cells.

    Cells of numeric columns become JSON numbers that keep their source text, minus leading zeros.
    This avoids the precision loss of a round trip through a double.
    """
    members = []
    for name, cell_type in types.items():
        cell = quote(name)
        if cell_type == "string":
            value = f"btrim(to_json(array({cell})), '[]')"
        elif cell_type == "date":
            value = f"""concat('"', {cell}, '"')"""
        else:
            unpadded = f"regexp_replace({cell}, '^(-?)0+(?=[0-9])', '$1')"
            value = f"IF(startswith({cell}, '0') OR startswith({cell}, '-0'), {unpadded}, {cell})"
        key = literal(json.dumps(name, ensure_ascii=False) + ":")
        members.append(f"IF({is_non_empty(cell)}, concat({key}, {value}), NULL)")
    return f"concat('{{', concat_ws(',', {', '.join(members)}), '}}')"
