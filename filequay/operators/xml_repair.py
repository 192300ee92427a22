"""Recovering records from XML lines that were written without escaping.

An unescaped ``&`` or ``<`` makes an element malformed, and a line break splits it across lines.
Child elements appear in a known order, so their tags still mark where each cell ends.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from filequay.functions.sql import literal, quote
from filequay.functions.xml_text import is_well_formed
from filequay.operators.documents import assemble_lines
from filequay.operators.lookup import lookup_side
from filequay.operators.numbering import with_row_number
from filequay.session import materialize

_ORDER_COLUMNS = ["file_name", "line_pos"]

# Opening and closing tags further apart than this are treated as two corrupt records.
MAX_RECORD_BYTES = 64 * 2**20

# Placeholder for a well-formed line. It terminates an open fragment and is not itself repaired.
_WELL_FORMED_LINE = "<row></row>"


def _merge_fragments(fragments: DataFrame) -> DataFrame:
    """Concatenate the lines from each opening row tag through the next closing row tag.

    A line's row number among all fragments, minus its row number among non-opening lines, is the
    number of opening lines before it. That matches it to its opening line without a window over
    the whole file.
    """
    numbered = with_row_number(fragments, _ORDER_COLUMNS, "place")
    is_opening = col("line_text").startswith("<row>")
    opening_lines = with_row_number(numbered.filter(is_opening), ["place"], "element")
    continuations = with_row_number(numbered.filter(~is_opening), ["place"], "element")
    assigned = opening_lines.unionByName(
        continuations.withColumn("element", expr("place - element"))
    )
    element_keys = ["file_name", "element"]
    spans = assigned.groupBy(*element_keys).agg(
        F.min(when(is_opening, col("line_pos"))).alias("first_pos"),
        expr("min(IF(endswith(line_text, '</row>'), line_pos, NULL)) AS last_pos"),
    )
    with_spans = assigned.join(lookup_side(spans), element_keys)
    in_span = f"line_pos BETWEEN first_pos AND last_pos AND line_text <> '{_WELL_FORMED_LINE}'"
    span_lines = materialize(with_spans.filter(in_span), "spans")
    sizes = span_lines.groupBy(*element_keys).agg(
        expr("sum(octet_length(line_text) + 1) AS bytes")
    )
    oversized = lookup_side(sizes.filter(f"bytes > {MAX_RECORD_BYTES}"))
    within_limit = span_lines.join(oversized, element_keys, "left_anti")
    return assemble_lines(within_limit, ["file_name", "first_pos"], separator="\n")


def repair_xml_lines(lines: DataFrame, names: Sequence[str]) -> DataFrame:
    """The records in the lines that are not well-formed, with their cells as they stand.

    Each has its ``file_name``, the ``line_pos`` where it starts and its ``line_count``. Line breaks
    come back as LF. Only consecutive lines are joined, and text that does not have exactly the
    children ``names`` gives no row.
    """
    text = f"IF({is_well_formed('line_text')}, '{_WELL_FORMED_LINE}', line_text) AS line_text"
    fragments = lines.selectExpr(*_ORDER_COLUMNS, text)
    # Atomic groups end a cell at its first closing tag, so that matching never backtracks.
    children = "".join(f"<{tag}>(?>(.*?)</{tag}>)" for tag in map(re.escape, names))
    pattern = literal(rf"(?s)\A<row>{children}</row>\z")
    cells = (
        f"regexp_extract(document, {pattern}, {group}) AS {quote(name)}"
        for group, name in enumerate(names, start=1)
    )
    elements = _merge_fragments(materialize(fragments, "fragments")).filter(
        f"document RLIKE {pattern}"
    )
    return elements.selectExpr(
        "file_name", "first_pos AS line_pos", "line_count", *cells
    )
