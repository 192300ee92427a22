"""The CSV grammar used throughout the library.

A cell is either unquoted, with no quotes or commas, or double-quoted with embedded quotes doubled.
Spark's reader parses malformed input leniently, with different results when it reads a file in
splits. These expressions detect malformed records so they can be rejected or quarantined.
"""

import uuid

from filequay.functions.sql import literal, matches

# Possessive quantifiers keep matching linear and free of recursion on very long cells.
QUOTED_TEXT = r'(?:[^"]++|"")*+'
CELL = rf'(?:"({QUOTED_TEXT})"|([^",]*+))'
RECORD = rf"{CELL}(?:,{CELL})*+"

# The first and last lines of a multiline record.
FIRST_LINE = rf'(?:{CELL},)*+"{QUOTED_TEXT}'
LAST_LINE = rf'{QUOTED_TEXT}"(?:,{CELL})*+'

# Temporary cell delimiter for records that contain LF. Randomized to avoid collisions with data.
_RANDOM_DELIMITER = f"<{uuid.uuid4().hex}>"


def has_odd_quotes(text: str) -> str:
    """Check for unbalanced quotes, meaning a quoted cell opens or closes but not both."""
    quote_count = f"""octet_length({text}) - octet_length(replace({text}, '"'))"""
    return f"""(contains({text}, '"') AND ({quote_count}) % 2 = 1)"""


def _split_and_unquote(record: str, delimiter: str) -> str:
    delimited = f"regexp_replace(concat(',', {record}), {literal(',' + CELL)}, '{delimiter}$1$2')"
    return f"""split(replace(substr({delimited}, {len(delimiter) + 1}), '""', '"'), '{delimiter}')"""


def csv_cells(record: str) -> str:
    """Parse a record into an array of unquoted cells, or null if its quoting is malformed."""
    return f"""CASE
        WHEN NOT contains({record}, '"') THEN split({record}, ',')
        WHEN NOT {matches(record, RECORD)} THEN NULL
        WHEN contains({record}, '\n') THEN {_split_and_unquote(record, _RANDOM_DELIMITER)}
        ELSE {_split_and_unquote(record, "\n")} END"""


def csv_values(record: str) -> str:
    """Like :func:`csv_cells`, but parse unquoted empty cells as null."""
    raw_cells = f"regexp_extract_all(concat(',', {record}), {literal(f',({CELL})')}, 1)"
    value = """IF(startswith(cell, '"'), replace(substr(cell, 2, length(cell) - 2), '""', '"'),
                  IF(cell = '', NULL, cell))"""
    return (
        f"IF({matches(record, RECORD)}, transform({raw_cells}, cell -> {value}), NULL)"
    )


def split_csv_records(text: str, line_sep: str) -> str:
    """Split a file's text into an array of records at line separators outside quotes."""
    # Java's regex engine matches a greedy character class faster than a possessive one.
    body = rf'(?:(?>[^"{line_sep[0]}]+)|"[^"]*+"?+|(?!{line_sep})[^"])*+'
    pattern = rf"(?!\z)({body})(?:{line_sep}|\z)"
    return f"regexp_extract_all({text}, {literal(pattern)}, 1)"
