"""Streaming feed queries. Each run opens a new table handle, so it starts from persisted state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from filequay.functions.sql import literal, quote
from filequay.layout import EXTRA_FIELDS
from filequay.loaders.report import report_row_count
from filequay.operators.storing import stored_cell_exprs, cast_stored_values
from filequay.plans.housing import (
    COUNTY_TABLE,
    NEIGHBORHOOD_TABLE,
    SERIES_TYPES,
    SERIES_BY_MONTH,
)
from filequay.queries import sql_terms as terms
from filequay.queries.workspace import (
    COUNTY_LINES,
    FEEDS,
    MID_YEAR,
    NEIGHBORHOOD_LINES,
    NEW_YEAR,
    Workspace,
    as_file_name,
)
from filequay.sources.archive import stream_archived_lines
from filequay.sources.files import stream_lines
from filequay.streaming.distinct import RECORD_TEXT, stream_distinct_json
from filequay.streaming.feeds import stream_csv, stream_json
from filequay.streaming.monitor import monitor_arrivals
from filequay.streaming.upsert import stream_csv_upsert

_SOURCE_FILE = as_file_name("source_file")
_PRICE_KEYS = ("period_end", "region_code", "median_price")


def county_json_stream_load(spark: SparkSession, archive: str) -> DataFrame:
    """Stream the county files into their raw table with values unchanged, and return the table."""
    with Workspace(spark, archive) as workspace:
        table = workspace.table(COUNTY_TABLE)
        stream_json(table, workspace.deliveries(COUNTY_LINES)).run()
        report_row_count(table)
    audit_columns = ["load_dt", _SOURCE_FILE, "ingest_mode", "ingest_run_id"]
    return table.read().selectExpr(
        *stored_cell_exprs(table.fields, list(SERIES_TYPES)), *audit_columns
    )


COUNTY_JSON_STREAM_LOAD_SQL = f"""
    SELECT {terms.text_select_list(SERIES_TYPES)}, file_name AS source_file, 'autoloader_json' AS ingest_mode
    FROM {terms.JSON_RECORDS}"""


def neighborhood_csv_stream_table(spark: SparkSession, archive: str) -> DataFrame:
    """Stream the landed neighborhood files into their typed raw table, and return the table."""
    with Workspace(spark, archive) as workspace:
        table = workspace.table(NEIGHBORHOOD_TABLE)
        stream_csv(
            table, workspace.deliveries(NEIGHBORHOOD_LINES), hints=SERIES_TYPES
        ).run()
    audit_columns = ["load_dt", _SOURCE_FILE, "ingest_mode"]
    return cast_stored_values(table.read(), table.fields, SERIES_TYPES, audit_columns)


NEIGHBORHOOD_CSV_STREAM_TABLE_SQL = f"""
    SELECT {terms.typed_select_list(SERIES_TYPES, terms.CSV_CELL)}, file_name AS source_file,
           'dlt_csv' AS ingest_mode
    FROM {terms.CSV_RECORDS}"""


def county_stream_extra_fields(spark: SparkSession, archive: str) -> DataFrame:
    """Return the extra fields rescued by the county stream, whose schema is fixed from 2022 files."""
    with Workspace(spark, archive) as workspace:
        for _ in workspace.waves(COUNTY_LINES, NEW_YEAR):
            table = workspace.table(COUNTY_TABLE)
            stream_json(table, workspace.landing(COUNTY_LINES)).run()
    return table.read().selectExpr(
        _SOURCE_FILE,
        *stored_cell_exprs(table.fields, ["period_end", "region_code"]),
        f"explode({EXTRA_FIELDS}) AS (extra_key, extra_value)",
    )


COUNTY_STREAM_EXTRA_FIELDS_SQL = f"""
    SELECT file_name AS source_file,
           max(text) FILTER (name = 'period_end') OVER record AS period_end,
           max(text) FILTER (name = 'region_code') OVER record AS region_code,
           name AS extra_key, text AS extra_value
    FROM {terms.JSON_MEMBERS} JOIN {terms.file_arrivals(COUNTY_LINES)} USING (file_name)
    WINDOW record AS (PARTITION BY line_pos)
    QUALIFY min(arrival) OVER (PARTITION BY name) >= '{NEW_YEAR}'"""


def county_stream_schema_evolution(spark: SparkSession, archive: str) -> DataFrame:
    """Evolve the county schema over three runs; return each column's first run and non-null count."""
    with Workspace(spark, archive) as workspace:
        for run_number in workspace.waves(COUNTY_LINES, NEW_YEAR, MID_YEAR):
            table = workspace.table(COUNTY_TABLE)
            stream_json(table, workspace.landing(COUNTY_LINES), evolve=True).run(
                run_id=str(run_number)
            )
    stats_exprs = ", ".join(
        f"({literal(field.source)}, {int(field.added_by)}, count({quote(field.column)}))"
        for field in table.fields
    )
    stats_type = (
        "ARRAY<STRUCT<column_name STRING, added_in_run INT, filled_rows BIGINT>>"
    )
    stats_df = table.read().selectExpr(
        f"CAST(array({stats_exprs}) AS {stats_type}) AS figures",
        "count(*) AS table_rows",
    )
    return stats_df.selectExpr("inline(figures)", "table_rows")


COUNTY_STREAM_SCHEMA_EVOLUTION_SQL = f"""
    SELECT name AS column_name,
           min(CASE WHEN arrival < '{NEW_YEAR}' THEN 1
                    WHEN arrival < '{MID_YEAR}' THEN 2 ELSE 3 END) AS added_in_run,
           count(text) AS filled_rows, (SELECT count(*) FROM {terms.JSON_RECORDS}) AS table_rows
    FROM {terms.JSON_MEMBERS} JOIN {terms.file_arrivals(COUNTY_LINES)} USING (file_name)
    GROUP BY name"""


def neighborhood_full_refresh(spark: SparkSession, archive: str) -> DataFrame:
    """Stream the 2022 files, run a full refresh from all files, and return row counts per file.

    The refreshed table includes ``new_builds``, a column that appears only in later files.
    """
    with Workspace(spark, archive) as workspace:
        for run_number in workspace.waves(NEIGHBORHOOD_LINES, NEW_YEAR):
            table = workspace.table(NEIGHBORHOOD_TABLE)
            stream = stream_csv(
                table, workspace.landing(NEIGHBORHOOD_LINES), hints=SERIES_TYPES
            )
            stream.run(f"run-{run_number}", full_refresh=run_number > 1)
    typed_df = cast_stored_values(
        table.read(),
        table.fields,
        {"new_builds": "string"},
        [_SOURCE_FILE, "ingest_run_id"],
    )
    return (
        typed_df.groupBy("source_file", "ingest_run_id")
        .agg(
            expr("count(*) AS row_count"),
            expr("count(new_builds) AS new_builds_filled"),
        )
        .select("source_file", "row_count", "new_builds_filled", "ingest_run_id")
    )


NEIGHBORHOOD_FULL_REFRESH_SQL = f"""
    SELECT file_name AS source_file, count(*) AS row_count,
           count(*) FILTER ({terms.CSV_CELL.format("new_builds")} <> '') AS new_builds_filled,
           'run-2' AS ingest_run_id
    FROM {terms.CSV_RECORDS} GROUP BY file_name"""


def county_stream_dedup(spark: SparkSession, archive: str) -> DataFrame:
    """Return county records deduplicated across a stream restart at the year boundary."""
    with Workspace(spark, archive) as workspace:
        for _ in workspace.waves(COUNTY_LINES, NEW_YEAR):
            table = workspace.table("county_distinct")
            lines_df = stream_lines(spark, workspace.landing(COUNTY_LINES))
            stream_distinct_json(table, lines_df, SERIES_TYPES)
    return table.read().selectExpr(
        f"{RECORD_TEXT} AS line_text", *_PRICE_KEYS, _SOURCE_FILE
    )


COUNTY_STREAM_DEDUP_SQL = f"""
    SELECT DISTINCT line_text, {terms.text_select_list(_PRICE_KEYS)} FROM {terms.JSON_RECORDS}"""


def neighborhood_stream_upsert(spark: SparkSession, archive: str) -> DataFrame:
    """Upsert streamed revisions and return the latest record per neighborhood and month."""
    table = Workspace(spark, archive).table("neighborhood_current")
    lines_df = stream_archived_lines(spark, archive, NEIGHBORHOOD_LINES)
    stream_csv_upsert(table, lines_df, SERIES_BY_MONTH)
    return table.read().select(*SERIES_TYPES, "source_file")


NEIGHBORHOOD_STREAM_UPSERT_SQL = f"""
    SELECT * EXCLUDE (arrived_at, line_pos)
    FROM (SELECT {terms.typed_select_list(SERIES_TYPES, terms.CSV_CELL)}, file_name AS source_file,
                 arrived_at, line_pos
          FROM {terms.CSV_RECORDS})
    WHERE region_code IS NOT NULL AND period_end IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY region_code, period_end
                               ORDER BY arrived_at DESC, line_pos DESC) = 1"""


def feed_arrival_monitor(spark: SparkSession, archive: str) -> DataFrame:
    """Return line, blank-line and byte counts per feed and arrival day, maintained by a stream."""
    table = Workspace(spark, archive).table("feed_arrivals")
    monitor_arrivals(
        table, {feed: stream_archived_lines(spark, archive, feed) for feed in FEEDS}
    )
    return table.read()


FEED_ARRIVAL_MONITOR_SQL = " UNION ALL ".join(
    f"""SELECT '{feed}' AS feed, CAST(arrived_at AS DATE) AS arrival_day, count(*) AS line_count,
               count(*) FILTER ({terms.IS_BLANK}) AS blank_lines,
               CAST(sum(strlen(line_text) + 1) AS BIGINT) AS byte_count
        FROM {feed} GROUP BY arrival_day"""
    for feed in FEEDS
)
