"""Detect the format of each delivered file by scanning all its lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from filequay.functions.csv_text import FIRST_LINE, LAST_LINE, has_odd_quotes
from filequay.functions.paths import delivery_path
from filequay.functions.sql import matches
from filequay.operators.records import IS_RECORD

JSON_LINES = "JSON Lines"
JSON_DOCUMENT = "JSON document"
CSV_LINES = "CSV"
CSV_MULTILINE = "CSV with line breaks in cells"


def detect_file_formats(parsed: DataFrame) -> DataFrame:
    """Return each ``delivery`` with its ``bytes`` and format ``kind`` (null if undetermined).

    ``parsed`` holds file lines parsed as CSV, with a ``place`` column that increases within each
    input split. Malformed lines do not count as records: a line must look like a JSON object or be
    a CSV record under a multi-column header.
    """
    odd_quotes = has_odd_quotes("line_text")
    is_first_line = matches("line_text", FIRST_LINE)
    is_last_line = matches("line_text", LAST_LINE)
    is_object = "(startswith(text, '{') AND endswith(text, '}'))"
    count_conditions = {
        "filled": "true",
        "objects": is_object,
        "records": f"{IS_RECORD} AND size(names) > 1 AND cells <> names AND NOT {is_object}",
        "openings": f"{odd_quotes} AND {is_first_line}",
        "closings": f"""{odd_quotes} AND {is_last_line} AND (NOT {is_first_line} OR startswith(line_text, '"'))""",
        "toggles": odd_quotes,
    }
    opens_document = f"left(text, 1) IN ('[', '{{') AND NOT {is_object}"
    closes_document = "endswith(text, ']') OR endswith(text, '}')"
    split_order = "struct(source_file, split_start)"
    format_expr = f"""CASE
        WHEN opens AND closes AND 2 * greatest(objects, records) <= filled THEN '{JSON_DOCUMENT}'
        WHEN objects > 0 AND objects >= records + closings THEN '{JSON_LINES}'
        WHEN openings > 0 AND closings > 0 AND toggles > 1 THEN '{CSV_MULTILINE}'
        WHEN records > 0 THEN '{CSV_LINES}' END"""
    return (
        parsed.withColumn("text", expr("btrim(line_text, ' \\t')"))
        .filter("text <> ''")
        .groupBy("source_file", "split_start")
        .agg(
            *(
                expr(f"count_if({condition}) AS {name}")
                for name, condition in count_conditions.items()
            ),
            expr("sum(octet_length(line_text)) AS bytes"),
            expr(f"min_by({opens_document}, place) AS opens"),
            expr(f"max_by({closes_document}, place) AS closes"),
        )
        .groupBy(expr(f"{delivery_path('source_file')} AS delivery"))
        .agg(
            *(F.sum(name).alias(name) for name in (*count_conditions, "bytes")),
            expr(f"min_by(opens, {split_order}) AS opens"),
            expr(f"max_by(closes, {split_order}) AS closes"),
        )
        .selectExpr("delivery", "bytes", f"{format_expr} AS kind")
    )
