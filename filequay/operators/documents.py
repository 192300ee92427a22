"""Assemble documents from lines and flatten JSON catalogs into rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from filequay.functions.json_text import (
    parse_leading_value,
    prefix_strings,
    protect_numbers,
    restore_numbers,
    parse_complete_value,
)
from filequay.functions.sql import literal, quote
from filequay.operators.numbering import with_row_number
from filequay.operators.records import with_pushdown_barrier

JSON_ARRAY = "array<string>"
JSON_MAP = "map<string,array<string>>"

# Lines whose positions differ only in this many low-order bits are pre-aggregated into a section.
_SECTION_BITS = 20


def assemble_lines(
    lines: DataFrame,
    keys: Sequence[str],
    order_by: str = "line_pos",
    text_column: str = "line_text",
    separator: str = "",
) -> DataFrame:
    """Concatenate lines into one ``document`` per key, with its ``line_count``.

    ``order_by`` must be an integer column. Adjacent lines are first concatenated into sections in
    parallel, so the final task for a long document receives a few strings instead of every line.
    """

    def ordered_concat_expr(position: str, fragment: str) -> str:
        sorted_fragments = f"sort_array(collect_list(struct({position} AS position, {fragment} AS piece)))"
        return f"array_join({sorted_fragments}.piece, {literal(separator)})"

    section = expr(
        f"shiftright(CAST({quote(order_by)} AS BIGINT), {_SECTION_BITS}) AS __section"
    )
    return (
        lines.groupBy(*keys, section)
        .agg(
            expr(
                f"{ordered_concat_expr(quote(order_by), quote(text_column))} AS __text"
            ),
            expr("count(*) AS __lines"),
        )
        .groupBy(*keys)
        .agg(
            expr(f"{ordered_concat_expr('__section', '__text')} AS document"),
            expr("sum(__lines) AS line_count"),
        )
    )


def _strip_line_breaks(text: str) -> str:
    return f"replace(replace({text}, '\\n'), '\\r')"


def parse_documents(
    df: DataFrame, schema: str, column: str = "document", strict: bool = False
) -> DataFrame:
    """Replace a JSON column with parsed ``content``, null unless it exactly matches ``schema``.

    With ``strict``, a mismatch fails the job instead. Line breaks are stripped first, so a document
    may be wrapped at any position. Numbers keep their original formatting at any nesting depth.
    """
    preprocessed = df.withColumn(
        column, expr(protect_numbers(_strip_line_breaks(quote(column))))
    )
    restore_template = "transform({}, element -> " + restore_numbers("element") + ")"
    parsed = parse_complete_value(quote(column), schema)
    content = restore_template.format(parsed)
    if schema == JSON_MAP:
        content = f"transform_values({parsed}, (key, elements) -> {restore_template.format('elements')})"
    if strict:
        content = (
            f"coalesce({content}, raise_error('A document is not a JSON {schema}'))"
        )
    return with_pushdown_barrier(preprocessed, content=content).drop(column)


def array_rows(parsed: DataFrame, out: str = "metric") -> DataFrame:
    """Explode the parsed ``content`` array into one row per element."""
    return parsed.selectExpr("* EXCEPT (content)", f"explode(content) AS {quote(out)}")


def map_rows(parsed: DataFrame, key: str = "level", value: str = "field") -> DataFrame:
    """Explode the parsed ``content`` map into one row per key and element."""
    entry = f"explode(content) AS ({quote(key)}, content)"
    return array_rows(parsed.selectExpr("* EXCEPT (content)", entry), value)


def explode_json_array(
    df: DataFrame, column: str = "document", out: str = "metric"
) -> DataFrame:
    """Return one row per element of each JSON array, including duplicates and nulls.

    Strings are decoded and other elements are serialized as compact JSON. Malformed and non-array
    documents produce no rows.
    """
    return array_rows(parse_documents(df, JSON_ARRAY, column), out)


def explode_json_map(
    df: DataFrame, column: str = "document", key: str = "level", value: str = "field"
) -> DataFrame:
    """Return one row per key and element of each JSON object whose values are all arrays or null.

    Elements are parsed as in :func:`explode_json_array`. Duplicate keys are preserved.
    """
    return map_rows(parse_documents(df, JSON_MAP, column), key, value)


def extract_string_elements(
    df: DataFrame, schema: str, column: str = "document"
) -> DataFrame:
    """Return each JSON string ``element`` in the valid documents, with its ``key`` for maps.

    ``1`` and ``"1"`` are identical after flattening, so strings are prefixed before parsing.
    """
    parsed = parse_documents(
        df.selectExpr(quote(column), f"{quote(column)} AS text"), schema, column
    )
    prefixed = parse_leading_value(
        prefix_strings(_strip_line_breaks("text"), "s"), schema
    )
    content = parsed.filter("content IS NOT NULL").selectExpr(f"{prefixed} AS elements")
    if schema == JSON_MAP:
        content = content.selectExpr("explode(elements) AS (key, elements)")
        content = content.withColumn("key", expr("substr(key, 2)"))
    return (
        content.selectExpr("*", "explode(elements) AS element")
        .filter("startswith(element, 's')")
        .withColumn("element", expr("substr(element, 2)"))
        .drop("elements")
    )


def diff_releases(releases: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Return the ``level`` and ``field`` pairs ``added`` or ``removed`` by each valid JSON map.

    ``releases`` has ``file_name``, ``document`` and the ordering columns. Each pair is emitted for
    both its own release and the next, so a single aggregation compares all consecutive releases.
    """
    valid = parse_documents(releases, JSON_MAP).filter("content IS NOT NULL")
    entries = valid.selectExpr("* EXCEPT (content)", "map_entries(content) AS entries")
    numbered = with_row_number(entries, order_by)
    changed = (
        numbered.selectExpr("rn", "inline(entries) AS (level, fields)")
        .selectExpr("rn", "level", "explode(fields) AS field")
        .selectExpr("*", "explode(array(0, 1)) AS step")
        .groupBy(expr("rn + step AS rn"), "level", "field")
        .agg(expr("min(step) = 0 AS is_there"), expr("max(step) = 1 AS was_there"))
        .filter("is_there <> was_there AND rn > 1 AND field IS NOT NULL")
    )
    return changed.join(numbered.select("rn", "file_name"), "rn").selectExpr(
        "file_name", "level", "field", "IF(is_there, 'added', 'removed') AS change"
    )
