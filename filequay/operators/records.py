"""Parsing of text lines into records.

The CSV, JSON and XML parsers keep every line and its columns, and add the same three columns:

``kind``
    ``record``, ``blank``, ``broken`` or, in CSV, ``header``.
``names``, ``cells``
    A record's column names and their string values. For duplicate names, the first is used.

Downstream steps (selecting cells, casting them, rejecting lines) are then format-independent.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from filequay.functions.cells import is_blank, cast_columns
from filequay.functions.csv_text import csv_cells
from filequay.functions.json_text import (
    decode_json_string,
    decode_json_value,
    member_key,
    member_value,
    needs_no_decoding,
    extract_object_members,
    extract_plain_parts,
)
from filequay.functions.sql import literal, literal_array, quote
from filequay.functions.xml_text import (
    FEED_NAME_PATTERN,
    extract_child_names,
    extract_child_texts,
    is_well_formed,
    build_xml_element,
)
from filequay.operators.lookup import lookup_side

IS_RECORD = "kind = 'record'"
IS_MALFORMED = "kind = 'broken'"

# Spark interprets lambdas but compiles inlined expressions, as long as the generated code is small.
_MAX_INLINED_COLUMNS = 32


def with_pushdown_barrier(df: DataFrame, **expressions: str) -> DataFrame:
    """Add expensive columns while blocking predicate pushdown of later filters on them.

    Spark pushes a filter below a projection by inlining the projection's expressions, which would
    parse each line again. It cannot push such a filter below a generator, here a single-row one.
    """
    struct_args = ", ".join(
        f"{literal(name)}, {sql}" for name, sql in expressions.items()
    )
    return df.selectExpr("*", f"inline(array(named_struct({struct_args})))")


def parse_json_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_text`` as JSON Lines. A record is a line with one strictly valid JSON object.

    A cell is a decoded string, null for JSON null, or the raw text of any other value. The extra
    ``written`` array keeps the raw text of strings too. The arrays are in reverse member order, so
    the last occurrence of a duplicate key is used, as is usual in JSON.
    """
    checked = with_pushdown_barrier(lines, __is_plain=needs_no_decoding("line_text"))
    members = f"IF(__is_plain, NULL, reverse({extract_object_members('line_text')}))"
    raw_values = f"transform(__members, member -> {member_value('member')})"
    decoded = {
        "names": f"transform(__members, member -> {decode_json_string(member_key('member'))})",
        "cells": f"transform({raw_values}, value -> {decode_json_value('value')})",
        "written": raw_values,
    }
    return with_pushdown_barrier(checked, __members=members).selectExpr(
        "* EXCEPT (__is_plain, __members)",
        f"""CASE WHEN __is_plain OR __members IS NOT NULL THEN 'record'
                 WHEN {is_blank("line_text")} THEN 'blank' ELSE 'broken' END AS kind""",
        *(
            f"IF(__is_plain, reverse({extract_plain_parts('line_text', part)}), {fallback}) AS {part}"
            for part, fallback in decoded.items()
        ),
    )


def extract_csv_headers(lines: DataFrame) -> DataFrame:
    """Return the ``header_pos`` and column ``names`` of the first line of each ``source_file``.

    A first line that is blank or has invalid quoting yields no column names.
    """
    names = f"IF({is_blank('header')}, NULL, {csv_cells('header')})"
    return (
        lines.groupBy("source_file")
        .agg(
            expr("min(line_pos) AS header_pos"),
            expr("min_by(line_text, line_pos) AS header"),
        )
        .selectExpr(
            "source_file",
            "header_pos",
            f"coalesce({names}, {literal_array([])}) AS names",
        )
    )


def parse_csv_lines(
    lines: DataFrame, headers: DataFrame | None = None, file_key: str = "source_file"
) -> DataFrame:
    """Parse ``line_text`` as CSV using each file's own header, joined on ``file_key``.

    A record is a non-blank line after the header with valid quoting and one cell per header name.
    Headers are joined to the lines, so a file of any size can be parsed in parallel.
    """
    if headers is None:
        headers = lookup_side(extract_csv_headers(lines))
    tokenized = lines.join(headers, file_key).withColumn(
        "__cells", expr(csv_cells("line_text"))
    )
    return with_pushdown_barrier(
        tokenized,
        kind=f"""CASE WHEN line_pos = header_pos THEN 'header'
                      WHEN {is_blank("line_text")} THEN 'blank'
                      WHEN size(__cells) = size(names) THEN 'record' ELSE 'broken' END""",
        cells="__cells",
    ).drop("__cells", "header_pos")


def cell_by_name_expr(name_expr: str) -> str:
    """Build an expression for the cell named by ``name_expr``; null if the name is missing."""
    return f"get(cells, CAST(array_position(names, {name_expr}) AS INT) - 1)"


def ordered_cells_expr(names: Sequence[str]) -> str:
    """Build an array of cells in the order of the distinct ``names``; null for non-record lines."""
    targets = literal_array(names)
    if len(names) <= _MAX_INLINED_COLUMNS:
        reordered = (
            f"array({', '.join(cell_by_name_expr(literal(name)) for name in names)})"
        )
    else:
        reordered = f"transform({targets}, name -> {cell_by_name_expr('name')})"
    return f"CASE WHEN NOT {IS_RECORD} THEN NULL WHEN names = {targets} THEN cells ELSE {reordered} END"


def select_text_records(
    parsed: DataFrame, names: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Select one string column per name from parsed lines, followed by the ``keep`` columns."""
    cells = (f"__picked[{i}] AS {quote(name)}" for i, name in enumerate(names))
    selected = parsed.selectExpr(f"{ordered_cells_expr(names)} AS __picked", *keep)
    return selected.selectExpr(*cells, *keep)


def select_typed_records(
    parsed: DataFrame, types: Mapping[str, str], keep: Sequence[str] = ()
) -> DataFrame:
    """Select cells cast to ``types`` (null for non-record lines), then the ``keep`` columns."""
    return select_text_records(parsed, list(types), keep).selectExpr(
        *cast_columns(types), *keep
    )


def rows_to_xml(df: DataFrame, row_tag: str = "row", escape: bool = True) -> DataFrame:
    """Serialize each row as an XML element in the ``value`` column.

    Without ``escape``, cells are written verbatim, for consumers that expect that; an ``&`` or
    ``<`` then makes the element malformed, and a line break splits it across lines.
    """
    return df.selectExpr(f"{build_xml_element(df.columns, row_tag, escape)} AS value")


def parse_xml_lines(
    lines: DataFrame, row_tag: str = "row", name_pattern: str = FEED_NAME_PATTERN
) -> DataFrame:
    """Parse ``line_text`` as XML lines. A record is a line with one well-formed flat element."""
    well_formed = is_well_formed("line_text", row_tag, name_pattern)
    checked = with_pushdown_barrier(
        lines, __element=f"IF({well_formed}, line_text, NULL)"
    )
    return checked.selectExpr(
        "* EXCEPT (__element)",
        f"""CASE WHEN __element IS NOT NULL THEN 'record'
                 WHEN {is_blank("line_text")} THEN 'blank' ELSE 'broken' END AS kind""",
        f"{extract_child_names('__element')} AS names",
        f"{extract_child_texts('__element')} AS cells",
    )
