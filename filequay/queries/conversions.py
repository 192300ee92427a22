"""Conversions between CSV, JSON Lines and XML lines, with reconciliation and round-trip checks."""

from pyspark.sql import DataFrame, SparkSession

from filequay.functions.cells import cast_columns
from filequay.operators.profiles import profile_numbers
from filequay.operators.records import (
    IS_RECORD,
    parse_json_lines,
    parse_xml_lines,
    select_text_records,
    select_typed_records,
)
from filequay.operators.reports import diff_rows, reconcile_counts, union_labelled
from filequay.plans.conversions import csv_to_jsonl, csv_to_xml_lines, split_csv
from filequay.plans.housing import SERIES_TYPES, ZIP_PARTS, get_value_types
from filequay.queries import sql_terms as terms
from filequay.queries.workspace import Workspace
from filequay.session import run_concurrently
from filequay.sinks.exports import write_csv, write_jsonl, write_xml_lines
from filequay.sources.archive import read_archive
from filequay.sources.csv_files import read_csv
from filequay.sources.files import read_jsonl, read_lines, read_xml_lines

_FORMATS = {
    "csv": (write_csv, read_csv),
    "jsonl": (write_jsonl, read_jsonl),
    "xml": (write_xml_lines, read_xml_lines),
}


def county_csv_to_jsonl(spark: SparkSession, archive: str) -> DataFrame:
    """Convert the county file to JSON Lines; return records with key and numeric value counts."""
    workspace = Workspace(spark, archive)
    export = csv_to_jsonl(
        spark, workspace.csv("county_series"), workspace.output
    ).report_counts()
    parsed_df = parse_json_lines(export.read()).selectExpr(
        "*",
        "size(names) AS key_count",
        "size(filter(written, text -> text RLIKE '^[-0-9]')) AS number_count",
    )
    return select_typed_records(parsed_df, SERIES_TYPES, ["key_count", "number_count"])


COUNTY_CSV_TO_JSONL_SQL = f"""
    WITH types AS (SELECT column_name, {terms.inferred_type("cell")} AS kind
                   FROM {terms.unpivot_table("county_series")} GROUP BY 1),
    keyed AS (SELECT *, [{", ".join(f"if({key} <> '', '{key}', NULL)" for key in SERIES_TYPES)}] AS keys
              FROM county_series)
    SELECT {terms.typed_select_list(SERIES_TYPES)}, CAST(list_count(keys) AS INT) AS key_count,
           CAST(len(list_intersect(keys, (
               SELECT coalesce(list(column_name), []) FROM types
               WHERE kind IN ('int', 'bigint', 'double')))) AS INT) AS number_count
    FROM keyed"""


def state_csv_to_xml_lines(spark: SparkSession, archive: str) -> DataFrame:
    """Convert the state file to unescaped XML lines, and return the lines."""
    workspace = Workspace(spark, archive)
    export = csv_to_xml_lines(
        spark, workspace.csv("state_series"), workspace.output, escape=False
    )
    return export.report_counts().read().selectExpr("line_text AS xml")


STATE_CSV_TO_XML_LINES_SQL = (
    f"SELECT line_text AS xml FROM {terms.UNESCAPED_STATE_LINES}"
)


def conversion_count_reconciliation(spark: SparkSession, archive: str) -> DataFrame:
    """Run the three conversions and reconcile source and target row counts for each."""
    workspace = Workspace(spark, archive)
    conversions = {
        "zip_csv_parts": ("zip_series", split_csv, {"parts": ZIP_PARTS}),
        "county_jsonl": ("county_series", csv_to_jsonl, {}),
        "state_xml": ("state_series", csv_to_xml_lines, {"escape": False}),
    }

    def reconcile(conversion: str) -> DataFrame:
        name, convert, options = conversions[conversion]
        export = convert(
            spark, workspace.csv(name), f"{workspace.output}/{conversion}", **options
        )
        return reconcile_counts(read_archive(spark, archive, name), export.read())

    counts = run_concurrently(spark, reconcile, conversions)
    return union_labelled(dict(zip(conversions, counts)), "conversion")


CONVERSION_COUNT_RECONCILIATION_SQL = f"""
    SELECT *, source_rows = target_rows AS matches FROM (
        SELECT 'zip_csv_parts' AS conversion, count(*) AS source_rows, count(*) AS target_rows
        FROM zip_series
        UNION ALL SELECT 'county_jsonl', count(*), count(*) FROM county_series
        UNION ALL SELECT 'state_xml', count(*), (SELECT count(*) FROM {terms.UNESCAPED_STATE_LINES})
        FROM state_series)"""


def xml_conversion_row_diff(spark: SparkSession, archive: str) -> DataFrame:
    """Return state records lost or altered by unescaped XML, which row counts alone cannot show."""
    output_dir = Workspace(spark, archive).output
    source_df = read_archive(spark, archive, "state_series")
    write_xml_lines(source_df, output_dir, escape=False)
    parsed_df = parse_xml_lines(read_lines(spark, output_dir)).filter(IS_RECORD)
    target_df = select_text_records(parsed_df, source_df.columns)
    cast_exprs = cast_columns(dict.fromkeys(source_df.columns, "string"))
    return diff_rows(
        source_df.selectExpr(*cast_exprs), target_df.selectExpr(*cast_exprs)
    )


_STRING_TYPES = dict.fromkeys(SERIES_TYPES, "string")

XML_CONVERSION_ROW_DIFF_SQL = f"""
    WITH target AS (
        SELECT {", ".join(f"{terms.xml_child(name)} AS {name}" for name in SERIES_TYPES)}
        FROM (SELECT *, {terms.IS_WELL_FORMED} AS well_formed FROM {terms.UNESCAPED_STATE_LINES})
        WHERE well_formed)
    SELECT * EXCLUDE (is_source), count(*) FILTER (is_source) AS source_copies,
           count(*) FILTER (NOT is_source) AS target_copies
    FROM (SELECT {terms.typed_select_list(_STRING_TYPES)}, true AS is_source FROM state_series
          UNION ALL SELECT {terms.typed_select_list(_STRING_TYPES)}, false FROM target)
    GROUP BY ALL HAVING source_copies <> target_copies"""


def _round_trip_formats(workspace: Workspace, df: DataFrame) -> dict[str, DataFrame]:
    """Write ``df`` in each text format and read it back with its original schema."""

    def round_trip(file_format: str) -> DataFrame:
        write, read = _FORMATS[file_format]
        path = f"{workspace.output}/{file_format}"
        write(df, path)
        return read(workspace.spark, path, df.schema)

    return dict(zip(_FORMATS, run_concurrently(workspace.spark, round_trip, _FORMATS)))


def text_round_trip(spark: SparkSession, archive: str) -> DataFrame:
    """Round-trip long text with special characters through CSV, JSON Lines and escaped XML lines."""
    documents_df = read_archive(spark, archive, "documents", spread=True).select(
        "doc_id", "text"
    )
    return union_labelled(
        _round_trip_formats(Workspace(spark, archive), documents_df), "file_format"
    )


TEXT_ROUND_TRIP_SQL = """
    SELECT 'csv' AS file_format, doc_id, text FROM documents
    UNION ALL SELECT 'jsonl', doc_id, text FROM documents
    UNION ALL SELECT 'xml', doc_id, nullif(text, '') FROM documents"""


def typed_round_trip(spark: SparkSession, archive: str) -> DataFrame:
    """Round-trip typed events through each format, preserving microseconds and numeric precision."""
    events_df = read_archive(spark, archive, "events", spread=True)
    return union_labelled(
        _round_trip_formats(Workspace(spark, archive), events_df), "file_format"
    )


TYPED_ROUND_TRIP_SQL = """
    SELECT 'csv' AS file_format, * FROM events
    UNION ALL SELECT 'jsonl', * FROM events
    UNION ALL SELECT 'xml', * REPLACE (nullif(event_type, '') AS event_type,
                                       nullif(props, '') AS props) FROM events"""


def wide_table_round_trip(spark: SparkSession, archive: str) -> DataFrame:
    """Profile the wide metro series' value columns after each round trip; all formats must match."""
    metro_df = read_archive(spark, archive, "metro_series", spread=True)
    profiles = {
        file_format: profile_numbers(round_trip_df, get_value_types(metro_df.columns))
        for file_format, round_trip_df in _round_trip_formats(
            Workspace(spark, archive), metro_df
        ).items()
    }
    return union_labelled(profiles, "file_format").selectExpr(
        "file_format",
        "column_name",
        "row_count",
        "filled_cells AS filled_rows",
        "min_value",
        "max_value",
        "total_value",
    )


WIDE_TABLE_ROUND_TRIP_SQL = f"""
    SELECT unnest(['csv', 'jsonl', 'xml']) AS file_format, * FROM (
        SELECT column_name, count(*) FILTER (is_cell) AS row_count, count(value) AS filled_rows,
               min(value) AS min_value, max(value) AS max_value, sum(value) AS total_value
        FROM (SELECT *, {terms.MEASURE_VALUE} AS value FROM {terms.unpivot_table("metro_series")})
        WHERE column_name NOT IN ('period_end', 'region_code', 'region_name', 'footnote')
        GROUP BY column_name)"""
