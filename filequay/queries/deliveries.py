"""Audit and data quality reports on delivered source files."""

from pyspark.sql import DataFrame, SparkSession

from filequay.loaders.feeds import CSV_TYPED, JSON_TEXT, load_feed
from filequay.operators.deliveries import (
    reconcile_line_counts,
    detect_header_drift,
    summarize_arrival_lag,
    find_duplicate_deliveries,
    with_line_number,
)
from filequay.operators.records import IS_MALFORMED, parse_json_lines
from filequay.operators.reports import union_labelled
from filequay.plans.housing import SERIES_TYPES
from filequay.queries import sql_terms as terms
from filequay.queries.workspace import (
    CATALOG_LINES,
    COUNTY_LINES,
    FEEDS,
    NEIGHBORHOOD_LINES,
    Workspace,
)
from filequay.session import run_concurrently
from filequay.sources.archive import (
    archive_deliveries,
    read_archived_lines,
    restore_deliveries,
)
from filequay.sources.files import file_manifest, read_lines


def landing_file_manifest(spark: SparkSession, archive: str) -> DataFrame:
    """Restore all deliveries under one landing root and list their file sizes and timestamps."""
    landing_root = Workspace(spark, archive).source

    def restore_feed(name: str) -> str:
        lines_df = read_archived_lines(spark, archive, name)
        return restore_deliveries(lines_df, f"{landing_root}/{name}", exact_bytes=True)

    run_concurrently(spark, restore_feed, [*FEEDS, CATALOG_LINES])
    return file_manifest(spark, landing_root)


LANDING_FILE_MANIFEST_SQL = " UNION ALL ".join(f"""SELECT '{name}' AS folder, file_name,
               CAST(sum(strlen(line_text) + 1) AS BIGINT) AS size_bytes
        FROM {name} GROUP BY file_name""" for name in (*FEEDS, CATALOG_LINES))


def rows_per_source_file(spark: SparkSession, archive: str) -> DataFrame:
    """Load the county and neighborhood feeds and reconcile line counts for each source file."""
    workspace = Workspace(spark, archive)
    formats = {COUNTY_LINES: JSON_TEXT, NEIGHBORHOOD_LINES: CSV_TYPED}
    tables = {feed: workspace.table(feed) for feed in formats}

    def load_and_reconcile(feed: str) -> DataFrame:
        table = tables[feed]
        landing_dir = workspace.deliveries(feed)
        load_feed(table, landing_dir, formats[feed], SERIES_TYPES)
        rejected_df = table.companion("rejected").read()
        has_header = formats[feed] is CSV_TYPED
        return reconcile_line_counts(
            read_lines(spark, landing_dir), table.read(), rejected_df, has_header
        )

    return union_labelled(
        dict(zip(formats, run_concurrently(spark, load_and_reconcile, formats))), "feed"
    )


ROWS_PER_SOURCE_FILE_SQL = f"""
    SELECT feed, file_name, count(*) AS line_count,
           count(*) FILTER (kind = 'header') AS header_lines,
           count(*) FILTER (kind = 'blank') AS blank_lines,
           count(*) FILTER (kind = 'record') AS stored_rows,
           count(*) FILTER (kind = 'broken') AS broken_lines
    FROM (SELECT '{NEIGHBORHOOD_LINES}' AS feed, file_name, kind FROM {terms.CSV_LINES}
          UNION ALL
          SELECT '{COUNTY_LINES}', file_name,
                 CASE WHEN line_pos IN (SELECT line_pos FROM {terms.JSON_RECORDS}) THEN 'record'
                      WHEN {terms.IS_BLANK} THEN 'blank' ELSE 'broken' END
          FROM county_json_lines)
    GROUP BY feed, file_name"""


def csv_header_drift(spark: SparkSession, archive: str) -> DataFrame:
    """Report missing, added and moved columns in each neighborhood file's header."""
    drift_df = detect_header_drift(
        read_archived_lines(spark, archive, NEIGHBORHOOD_LINES), list(SERIES_TYPES)
    )
    return drift_df.withColumnRenamed("source_file", "file_name")


CSV_HEADER_DRIFT_SQL = f"""
    SELECT file_name, column_name,
           CASE WHEN found_place IS NULL THEN 'missing' WHEN expected_place IS NULL THEN 'added'
                ELSE 'moved' END AS drift, expected_place, found_place
    FROM (SELECT *, list_position({list(SERIES_TYPES)}, column_name) AS expected_place,
                 list_position(names, column_name) AS found_place
          FROM (SELECT *, unnest(list_distinct(names || {list(SERIES_TYPES)})) AS column_name
                FROM {terms.CSV_LINES} WHERE kind = 'header'))
    WHERE expected_place IS DISTINCT FROM found_place"""


def repeated_delivery_report(spark: SparkSession, archive: str) -> DataFrame:
    """Find files redelivered under a new name, which a filename-based loader would ingest twice."""
    feed_dfs = {feed: read_archived_lines(spark, archive, feed) for feed in FEEDS}
    return find_duplicate_deliveries(union_labelled(feed_dfs, "feed"))


REPEATED_DELIVERY_REPORT_SQL = " UNION ALL ".join(
    f"""(SELECT '{feed}' AS feed, file_name,
                first_value(file_name) OVER (PARTITION BY content ORDER BY arrival, file_name)
                AS original_file, len(content) AS line_count
         FROM (SELECT file_name, min(arrived_at) AS arrival,
                      list(line_text ORDER BY line_pos) AS content
               FROM {feed} GROUP BY file_name)
         QUALIFY file_name <> original_file)""" for feed in FEEDS
)


def late_row_report(spark: SparkSession, archive: str) -> DataFrame:
    """Summarize county arrival lag by delivery month, to size the refresh lookback window."""
    lines_df = read_archived_lines(spark, archive, COUNTY_LINES, spread=True)
    return summarize_arrival_lag(parse_json_lines(lines_df), "period_end")


LATE_ROW_REPORT_SQL = f"""
    SELECT CAST(date_trunc('month', arrived_at) AS DATE) AS arrival_month,
           CAST(date_diff('month', {terms.cast_cell("cell['period_end']", "date")},
                          CAST(arrived_at AS DATE)) AS INT) AS months_late,
           count(*) AS record_count
    FROM {terms.JSON_RECORDS} GROUP BY ALL"""


def broken_line_locations(spark: SparkSession, archive: str) -> DataFrame:
    """Return the file and line number of each malformed county line, to report to the provider."""
    lines_df = archive_deliveries(
        spark, Workspace(spark, archive).deliveries(COUNTY_LINES)
    )
    parsed_df = parse_json_lines(with_line_number(lines_df, ["file_name"], "line_pos"))
    return parsed_df.filter(IS_MALFORMED).select(
        "file_name", "line_number", "line_text"
    )


BROKEN_LINE_LOCATIONS_SQL = f"""
    SELECT file_name, line_number, line_text
    FROM (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_pos) AS line_number
          FROM county_json_lines)
    WHERE NOT {terms.IS_BLANK} AND line_pos NOT IN (SELECT line_pos FROM {terms.JSON_RECORDS})"""
