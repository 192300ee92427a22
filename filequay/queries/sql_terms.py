"""DuckDB SQL fragments that define the dataset's typed values, records and documents.

They share no code with the Spark expressions, so the two implementations cross-check each other.
"""

from collections.abc import Iterable, Mapping

from filequay.plans.housing import SERIES_TYPES, ZIP_PARTS, ZIP_SERIES_TYPES

_INTEGER_PATTERN = "-?[0-9]{1,18}"
_TYPE_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "double": _INTEGER_PATTERN + r"(\.[0-9]+)?([eE][-+]?[0-9]{1,2})?",
    "date": "(19|[2-9][0-9])[0-9]{2}-[0-9]{2}-[0-9]{2}",
}
_JSON_STRING_PATTERN = r'"(?:[^"\\]|\\.)*"'
_CSV_CELL_PATTERN = '("(?:[^"]|"")*"|[^",]*)'

IS_BLANK = r"regexp_full_match(line_text, '[ \t]*')"


def cast_cell(cell_expr: str, data_type: str) -> str:
    if data_type == "string":
        return f"nullif({cell_expr}, '')"
    matches_pattern = f"regexp_full_match({cell_expr}, '{_TYPE_PATTERNS[data_type]}')"
    return f"CASE WHEN {matches_pattern} THEN TRY_CAST({cell_expr} AS {data_type}) END"


def typed_select_list(
    column_types: Mapping[str, str], cell_template: str = "{}"
) -> str:
    """Build a SELECT list of aliased casts; ``cell_template`` maps a column to its raw value."""
    return ", ".join(
        f"{cast_cell(cell_template.format(column), data_type)} AS {column}"
        for column, data_type in column_types.items()
    )


def text_select_list(columns: Iterable[str]) -> str:
    return ", ".join(f"cell['{column}'] AS {column}" for column in columns)


def is_type_mismatch(cell_expr: str, type_expr: str) -> str:
    """Build a predicate for non-empty cells that fail to cast to the type ``type_expr`` names."""
    branches = " ".join(
        f"WHEN '{data_type}' THEN {cast_cell(cell_expr, data_type)} IS NULL"
        for data_type in _TYPE_PATTERNS
    )
    return f"({cell_expr} <> '' AND CASE {type_expr} {branches} ELSE false END)"


def inferred_type(cell_expr: str) -> str:
    """Build an aggregate that returns the first type all non-empty cells can be cast to."""
    branches = (
        f"WHEN bool_and({cast_cell(cell_expr, data_type)} IS NOT NULL) FILTER ({cell_expr} <> '') THEN '{data_type}'"
        for data_type in _TYPE_PATTERNS
    )
    return f"CASE {' '.join(branches)} ELSE 'string' END"


def unpivot_table(table: str) -> str:
    """Unpivot an archived CSV file to one row per cell, plus a placeholder row per column."""
    return f"""(
        WITH cells AS (SELECT COLUMNS(lambda c: c <> 'row_pos') FROM {table}),
        names AS (SELECT column_name, row_number() OVER () AS column_number
                  FROM (DESCRIBE SELECT COLUMNS(lambda c: c <> 'row_pos') FROM {table}))
        SELECT '{table}' AS source_table, column_name, column_number, cell, true AS is_cell
        FROM cells UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
        JOIN names USING (column_name)
        UNION ALL SELECT '{table}', column_name, column_number, NULL, false FROM names)"""


def unpivot_tables(tables: Iterable[str]) -> str:
    return (
        "("
        + " UNION ALL ".join(f"FROM {unpivot_table(table)}" for table in tables)
        + ")"
    )


def xml_row(cell_template: str = "{}") -> str:
    """Render a series record as an XML element; ``cell_template`` maps a column to its text."""
    children = (
        f"'<{column}>', {cell_template.format(column)}, '</{column}>'"
        for column in SERIES_TYPES
    )
    return f"concat('<row>', {', '.join(children)}, '</row>')"


def xml_child(tag: str) -> str:
    """Extract the unescaped text of the first ``tag`` child in ``line_text`` if ``well_formed``."""
    text_expr = f"regexp_extract(line_text, '<{tag}>([^<]*)<', 1)"
    replacements = {
        "&lt;": "'<'",
        "&gt;": "'>'",
        "&#10;": "chr(10)",
        "&#13;": "chr(13)",
        "&amp;": "'&'",
    }
    for entity, character in replacements.items():
        text_expr = f"replace({text_expr}, '{entity}', {character})"
    return f"CASE WHEN well_formed THEN {text_expr} END"


IS_WELL_FORMED = """(
    regexp_full_match(line_text,
        '<row>(<[a-z0-9_]+>([^<&]|&(amp|lt|gt|#10|#13);)*</[a-z0-9_]+>)*</row>')
    AND regexp_extract_all(line_text[6:], '<([a-z0-9_]+)>', 1)
        = regexp_extract_all(line_text[:-7], '</([a-z0-9_]+)>', 1))"""

UNESCAPED_STATE_LINES = rf"""(
    SELECT unnest(regexp_split_to_array({xml_row()}, '\r\n|\n|\r')) AS line_text
    FROM state_series)"""

ROUND_ROBIN_ZIP = f"""(
    SELECT *, CAST((row_number() OVER (ORDER BY row_pos) - 1) % {ZIP_PARTS} + 1 AS INT) AS part_id
    FROM zip_series)"""

# Records from the parts in which every cell matches the schema inferred from the first part.
LOADED_ZIP = f"""(
    WITH dealt AS {ROUND_ROBIN_ZIP},
    cells AS (FROM dealt UNPIVOT (cell FOR name IN ({", ".join(ZIP_SERIES_TYPES)}))),
    types AS (SELECT name, {inferred_type("cell")} AS kind FROM cells WHERE part_id = 1 GROUP BY 1)
    SELECT * FROM dealt WHERE part_id NOT IN (
        SELECT part_id FROM cells JOIN types USING (name) WHERE {is_type_mismatch("cell", "kind")}))"""


def _nested_json_pattern(depth: int) -> str:
    inner_pattern = f"|{_nested_json_pattern(depth - 1)}" if depth else ""
    return rf'[\[{{](?:[^"\[\]{{}}]|{_JSON_STRING_PATTERN}{inner_pattern})*[\]}}]'


_JSON_MEMBER_PATTERN = rf"({_JSON_STRING_PATTERN})\s*:\s*({_JSON_STRING_PATTERN}|{_nested_json_pattern(8)}|[^\s,}}]+)"

_JSON_OBJECTS = rf"""(
    SELECT * FROM county_json_lines
    WHERE CASE WHEN json_valid(line_text) THEN json_type(line_text) = 'OBJECT' END
      AND NOT regexp_matches(regexp_replace(line_text, '{_JSON_STRING_PATTERN}', '0', 'g'),
                             '(?i)nan|inf|,\s*[\]}}]'))"""

# One row per county record and key, with its last value raw (``written``) and decoded (``text``).
JSON_MEMBERS = f"""(
    SELECT line_pos, file_name, quoted ->> '$' AS name, written,
           CASE WHEN starts_with(written, '"') THEN written ->> '$'
                ELSE nullif(written, 'null') END AS text
    FROM (SELECT line_pos, file_name, unnest(keys) AS quoted, unnest(texts) AS written,
                 generate_subscripts(keys, 1) AS place
          FROM (SELECT *, regexp_extract_all(line_text, '{_JSON_MEMBER_PATTERN}', 1) AS keys,
                       regexp_extract_all(line_text, '{_JSON_MEMBER_PATTERN}', 2) AS texts
                FROM {_JSON_OBJECTS}))
    QUALIFY row_number() OVER (PARTITION BY line_pos, name ORDER BY place DESC) = 1)"""

# Parsed county records, with their field values in the ``cell`` map column.
JSON_RECORDS = f"""(
    SELECT * FROM {_JSON_OBJECTS} LEFT JOIN (
        SELECT line_pos, map_from_entries(list((name, text))) AS cell FROM {JSON_MEMBERS} GROUP BY 1
    ) USING (line_pos))"""

# Every neighborhood line, with its ``kind``, parsed ``cells`` and header column ``names``.
CSV_LINES = f"""(
    WITH split AS (
        SELECT *, CASE WHEN regexp_full_match(line_text, '{_CSV_CELL_PATTERN}(,{_CSV_CELL_PATTERN})*')
                        AND NOT {IS_BLANK}
                  THEN list_transform(regexp_extract_all(',' || line_text, ',{_CSV_CELL_PATTERN}', 1),
                       lambda c: if(starts_with(c, '"'), replace(c[2:-2], '""', '"'), c))
                  END AS cells
        FROM neighborhood_csv_lines)
    SELECT *, coalesce(first_value(cells) OVER file, []) AS names,
           CASE WHEN row_number() OVER file = 1 THEN 'header' WHEN {IS_BLANK} THEN 'blank'
                WHEN len(cells) = len(names) THEN 'record' ELSE 'broken' END AS kind
    FROM split WINDOW file AS (PARTITION BY file_name ORDER BY line_pos))"""

CSV_RECORDS = f"(SELECT * FROM {CSV_LINES} WHERE kind = 'record')"

# Templates for accessing a cell by column name in JSON_RECORDS and CSV_LINES rows.
JSON_CELL = "cell['{}']"
CSV_CELL = "cells[list_position(names, '{}')]"

DOCUMENTS = """(
    SELECT file_name, string_agg(line_text, '' ORDER BY line_pos) AS document,
           count(*) AS line_count, min(arrived_at) AS arrival
    FROM metadata_lines GROUP BY file_name)"""

_STRICT_DOCUMENTS = rf"""(
    SELECT file_name, arrival,
           CASE WHEN json_valid(document) AND NOT regexp_matches(
                    regexp_replace(document, '{_JSON_STRING_PATTERN}', '0', 'g'), '(?i)nan|inf|,\s*[\]}}]')
                THEN document END AS content
    FROM {DOCUMENTS})"""

VALID_FIELD_DOCUMENTS = f"""(
    SELECT * FROM {_STRICT_DOCUMENTS}
    WHERE starts_with(file_name, 'fields_') AND json_type(content) = 'OBJECT'
      AND list_has_all(['ARRAY', 'NULL'], json_type(content, '$.*')))"""

METRIC_ELEMENTS = f"""(
    SELECT file_name, unnest(content ->> '$[*]') AS metric,
           unnest(json_type(content, '$[*]')) AS kind
    FROM {_STRICT_DOCUMENTS}
    WHERE starts_with(file_name, 'metrics_') AND json_type(content) = 'ARRAY')"""

FIELD_ELEMENTS = f"""(
    SELECT file_name, level, unnest(elements ->> '$[*]') AS field,
           unnest(json_type(elements, '$[*]')) AS kind
    FROM (SELECT file_name, unnest(json_keys(content)) AS level,
                 unnest(json_extract(content, '$.*')) AS elements
          FROM {VALID_FIELD_DOCUMENTS}))"""


def file_arrivals(table: str) -> str:
    """Aggregate a table of lines to one row per file, with its ``arrival`` and ``line_count``."""
    return f"""(SELECT file_name, min(arrived_at) AS arrival, count(*) AS line_count
                FROM {table} GROUP BY file_name)"""


# Numeric value of an unpivoted ``cell``; the measure prefix of ``column_name`` selects the cast.
MEASURE_VALUE = f"""CASE WHEN regexp_matches(column_name, '^(listings|homes_sold)')
    THEN CAST({cast_cell("cell", "bigint")} AS DOUBLE) ELSE {cast_cell("cell", "double")} END"""
