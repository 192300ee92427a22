"""Queries that load and parse the state series' XML lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from filequay.functions.cells import cast_columns
from filequay.functions.paths import delivery_name
from filequay.loaders.report import report_row_count
from filequay.loaders.text_lines import load_new_files, load_xml_lines
from filequay.operators.records import IS_RECORD, parse_xml_lines, select_typed_records
from filequay.operators.reports import counts_by, preview, union_labelled
from filequay.operators.xml_repair import repair_xml_lines
from filequay.plans.conversions import csv_to_xml_lines
from filequay.plans.housing import NAMED_SERIES_TYPES, STATE_TABLE
from filequay.queries import sql_terms as terms
from filequay.queries.workspace import NEW_YEAR, STATE_LINES, Workspace, as_file_name
from filequay.sources.archive import read_archived_lines
from filequay.streaming.feeds import stream_xml_lines


def state_xml_load(spark: SparkSession, archive: str) -> DataFrame:
    """Load every state XML line unparsed, and return the table."""
    with Workspace(spark, archive) as workspace:
        table = workspace.table(STATE_TABLE)
        load_xml_lines(table, workspace.deliveries(STATE_LINES), on_rerun="append")
        report_row_count(table)
    return table.read().selectExpr(
        "xml", "load_dt", as_file_name("source_file"), "ingest_mode", "ingest_run_id"
    )


STATE_XML_LOAD_SQL = """
    SELECT line_text AS xml, file_name AS source_file, 'pyspark_xml' AS ingest_mode
    FROM state_xml_lines"""


def xml_table_preview(
    spark: SparkSession, archive: str, num_rows: int = 5
) -> DataFrame:
    """Load all state XML lines and return ``num_rows`` arbitrary rows as a sanity check."""
    return preview(
        state_xml_load(spark, archive).select("xml", "source_file", "ingest_mode"),
        num_rows,
    )


def state_xml_rerun_append(spark: SparkSession, archive: str) -> DataFrame:
    """Load the same state files twice in append mode, with a distinct run ID for each load."""
    with Workspace(spark, archive) as workspace:
        landing_dir = workspace.deliveries(STATE_LINES)
        for run_id in ("run-1", "run-2"):
            table = workspace.table(STATE_TABLE)
            load_xml_lines(table, landing_dir, on_rerun="append", run_id=run_id)
    audit_columns = [as_file_name("source_file"), "ingest_mode", "ingest_run_id"]
    return table.read().selectExpr("xml", *audit_columns)


STATE_XML_RERUN_APPEND_SQL = f"""
    SELECT *, unnest(['run-1', 'run-2']) AS ingest_run_id FROM ({STATE_XML_LOAD_SQL})"""


def state_escaped_xml_load(spark: SparkSession, archive: str) -> DataFrame:
    """Convert the state CSV to escaped XML and load it into the raw table, one row per record."""
    with Workspace(spark, archive) as workspace:
        export = csv_to_xml_lines(
            spark, workspace.csv("state_series"), workspace.output, escape=True
        )
        table = workspace.table(STATE_TABLE)
        loaded_count = load_xml_lines(table, export.path, on_rerun="append").rows
        if loaded_count != export.source_rows:
            raise RuntimeError(
                f"{export.source_rows} records were stored as {loaded_count} rows"
            )
    return table.read().select("xml", "ingest_mode")


_ESCAPED_CELL = """replace(replace(replace(replace(replace({},
    '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), chr(10), '&#10;'), chr(13), '&#13;')"""

STATE_ESCAPED_XML_LOAD_SQL = f"""
    SELECT {terms.xml_row(_ESCAPED_CELL)} AS xml, 'pyspark_xml' AS ingest_mode FROM state_series"""


def new_files_batch_load(spark: SparkSession, archive: str) -> DataFrame:
    """Run three incremental batch loads and return each file's status and rows added per run.

    The first run sees the 2022 files, the second sees all files, and the third finds nothing new.
    """
    with Workspace(spark, archive) as workspace:
        statuses_by_run = {}

        def run_incremental_load() -> None:
            table = workspace.table(STATE_TABLE)
            run_id = str(len(statuses_by_run) + 1)
            statuses_by_run[run_id] = load_new_files(
                table, workspace.landing(STATE_LINES), run_id
            )

        for _ in workspace.waves(STATE_LINES, NEW_YEAR):
            run_incremental_load()
        run_incremental_load()
    loaded_df = workspace.table(STATE_TABLE).read()
    with_file_name_df = loaded_df.withColumn(
        "file_name", expr(delivery_name("source_file"))
    )
    row_counts_df = counts_by(with_file_name_df, "ingest_run_id", "file_name")
    file_status_df = union_labelled(statuses_by_run, "ingest_run_id")
    return file_status_df.join(
        row_counts_df, ["ingest_run_id", "file_name"], "left"
    ).selectExpr(
        "int(ingest_run_id) AS run_number",
        "file_name",
        "status",
        "coalesce(cnt, 0) AS rows_added",
    )


NEW_FILES_BATCH_LOAD_SQL = f"""
    SELECT run_number, file_name, if(run_number = first_run, 'loaded', 'skipped') AS status,
           if(run_number = first_run, line_count, 0) AS rows_added
    FROM (SELECT *, if(arrival < '{NEW_YEAR}', 1, 2) AS first_run, unnest([1, 2, 3]) AS run_number
          FROM {terms.file_arrivals(STATE_LINES)})
    WHERE run_number >= first_run"""


def state_xml_stream_load(spark: SparkSession, archive: str) -> DataFrame:
    """Stream the unparsed state XML lines in two runs: the 2022 files, then the rest."""
    with Workspace(spark, archive) as workspace:
        for run_number in workspace.waves(STATE_LINES, NEW_YEAR):
            table = workspace.table(STATE_TABLE)
            stream_xml_lines(table, workspace.landing(STATE_LINES), f"run-{run_number}")
    return table.read().selectExpr("xml", as_file_name("source_file"), "ingest_run_id")


STATE_XML_STREAM_LOAD_SQL = f"""
    SELECT line_text AS xml, file_name AS source_file,
           if(arrival < '{NEW_YEAR}', 'run-1', 'run-2') AS ingest_run_id
    FROM state_xml_lines JOIN {terms.file_arrivals(STATE_LINES)} USING (file_name)"""


def state_xml_parse(spark: SparkSession, archive: str) -> DataFrame:
    """Parse the state XML lines into typed columns and flag malformed lines."""
    parsed_df = parse_xml_lines(
        read_archived_lines(spark, archive, STATE_LINES, spread=True)
    )
    meta_columns = ["line_pos", "well_formed"]
    flagged_df = parsed_df.withColumn("well_formed", expr(IS_RECORD))
    return select_typed_records(flagged_df, NAMED_SERIES_TYPES, meta_columns).select(
        *meta_columns, *NAMED_SERIES_TYPES
    )


STATE_XML_PARSE_SQL = f"""
    SELECT line_pos, well_formed, {terms.typed_select_list(NAMED_SERIES_TYPES)} FROM (
        SELECT *, {", ".join(f"{terms.xml_child(name)} AS {name}" for name in NAMED_SERIES_TYPES)}
        FROM (SELECT *, {terms.IS_WELL_FORMED} AS well_formed FROM state_xml_lines))"""


def state_xml_repair(spark: SparkSession, archive: str) -> DataFrame:
    """The typed records that can be won back from state lines that are not well-formed."""
    repaired_df = repair_xml_lines(
        read_archived_lines(spark, archive, STATE_LINES), list(NAMED_SERIES_TYPES)
    )
    return repaired_df.selectExpr(
        "file_name", "line_pos", "line_count", *cast_columns(NAMED_SERIES_TYPES)
    )


_XML_ROW_PATTERN = (
    "(?s)^<row>"
    + "".join(f"<{name}>(.*?)</{name}>" for name in NAMED_SERIES_TYPES)
    + "</row>$"
)

STATE_XML_REPAIR_SQL = f"""
    WITH fragments AS (
        SELECT *, max(line_pos) FILTER (starts_with(line_text, '<row>'))
                  OVER (PARTITION BY file_name ORDER BY line_pos) AS first_pos
        FROM state_xml_lines),
    elements AS (
        SELECT file_name, first_pos, count(*) AS line_count,
               string_agg(line_text, chr(10) ORDER BY line_pos) AS text
        FROM (FROM fragments WHERE first_pos IS NOT NULL
              QUALIFY line_pos <= min(line_pos) FILTER (ends_with(line_text, '</row>'))
                                  OVER (PARTITION BY first_pos))
        GROUP BY ALL HAVING NOT bool_or({terms.IS_WELL_FORMED}))
    SELECT file_name, first_pos AS line_pos, line_count, {terms.typed_select_list(NAMED_SERIES_TYPES, "cell.{}")}
    FROM (SELECT *, regexp_extract(text, '{_XML_ROW_PATTERN}', {list(NAMED_SERIES_TYPES)}) AS cell FROM elements
          WHERE regexp_matches(text, '{_XML_ROW_PATTERN}'))"""
