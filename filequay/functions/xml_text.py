"""XML lines: one flat ``<row><name>text</name>...</row>`` element per line, with no root.

Spark's ``to_xml`` indents, omits nulls and leaves line breaks unescaped, and its reader needs a
root element, so this format is implemented with string functions.
"""

import re
from collections.abc import Sequence

from filequay.functions.sql import literal, matches, quote

# Entities for characters that would break an element or a line. "&" must be escaped first.
ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\n": "&#10;", "\r": "&#13;"}

# Child element names allowed in feeds and in arbitrary table exports, respectively.
FEED_NAME_PATTERN = r"[a-z0-9_]++"
ANY_NAME_PATTERN = r"[\p{L}\p{N}_.-]++"

_XML_NAME = re.compile(r"[^\W\d][\w.-]*")


def validate_xml_names(names: Sequence[str]) -> None:
    """Raise ``ValueError`` if any name is not a valid XML element name."""
    invalid_names = [name for name in names if not _XML_NAME.fullmatch(name)]
    if invalid_names:
        raise ValueError(f"Not valid as XML element names: {invalid_names}")


def escape_xml(text: str) -> str:
    """Escape each :data:`ENTITIES` character in ``text`` exactly once."""
    for character, entity in ENTITIES.items():
        text = f"replace({text}, {literal(character)}, {literal(entity)})"
    return text


def unescape_xml(text: str) -> str:
    """Decode the entities produced by :func:`escape_xml`."""
    for character, entity in reversed(ENTITIES.items()):
        text = f"replace({text}, {literal(entity)}, {literal(character)})"
    return text


def build_xml_element(
    columns: Sequence[str], row_tag: str = "row", escape: bool = True
) -> str:
    """Build an element with one child per column. Null and ``''`` both produce an empty child."""
    validate_xml_names([row_tag, *columns])
    parts = [literal(f"<{row_tag}>")]
    for name in columns:
        text = f"CAST({quote(name)} AS STRING)"
        parts += [
            literal(f"<{name}>"),
            escape_xml(text) if escape else text,
            literal(f"</{name}>"),
        ]
    return f"concat_ws('', {', '.join(parts)}, {literal(f'</{row_tag}>')})"


def is_well_formed(
    line: str, row_tag: str = "row", name_pattern: str = FEED_NAME_PATTERN
) -> str:
    """Check whether the line is exactly one flat element with entities only from :data:`ENTITIES`."""
    text_pattern = f"(?:[^<&]++|{'|'.join(ENTITIES.values())})*+"
    tag = re.escape(row_tag)
    return matches(line, rf"<{tag}>(?:<({name_pattern})>{text_pattern}</\1>)*+</{tag}>")


def _extract_from_children(element: str, pattern: str) -> str:
    """Extract the capture group for each child. The lookahead skips the parent's closing tag."""
    return f"regexp_extract_all({element}, {literal(pattern + '(?=<)')}, 1)"


def extract_child_names(element: str) -> str:
    """Return the names of a well-formed element's children as an array."""
    return _extract_from_children(element, "</([^>]++)>")


def extract_child_texts(element: str) -> str:
    """Return the decoded text of a well-formed element's children as an array."""
    texts = _extract_from_children(element, ">([^<]*+)</[^>]++>")
    decoded = f"transform({texts}, text -> {unescape_xml('text')})"
    return f"IF(contains({element}, '&'), {decoded}, {texts})"
