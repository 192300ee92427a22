"""Queries over the two JSON catalogs: metric name lists and field names per geographic level."""

from pyspark.sql import DataFrame, SparkSession

from filequay.functions.sql import literal
from filequay.loaders.catalogs import load_json_array, load_json_map, refresh_json_map
from filequay.operators.documents import (
    JSON_ARRAY,
    JSON_MAP,
    assemble_lines,
    explode_json_map,
    diff_releases,
    extract_string_elements,
)
from filequay.operators.profiles import field_coverage
from filequay.operators.reports import preview
from filequay.plans.housing import (
    FIELDS_PREFIX,
    FIELDS_TABLE,
    LEVELS,
    METRICS_PREFIX,
    METRICS_TABLE,
)
from filequay.queries import sql_terms as terms
from filequay.queries.workspace import (
    CATALOG_LINES,
    Workspace,
    as_file_name,
    read_cells,
)
from filequay.sources.archive import get_archived_arrival_times, read_archived_lines
from filequay.sources.files import read_documents


def _read_catalog_lines(
    spark: SparkSession, archive: str, name_prefix: str
) -> DataFrame:
    lines_df = read_archived_lines(spark, archive, CATALOG_LINES)
    return lines_df.filter(f"startswith(file_name, {literal(name_prefix)})")


def whole_document_scan(spark: SparkSession, archive: str) -> DataFrame:
    """Return one row per landed catalog file with its unmodified contents."""
    catalog_dir = Workspace(spark, archive).deliveries(CATALOG_LINES)
    return read_documents(spark, catalog_dir).select("file_name", "document")


WHOLE_DOCUMENT_SCAN_SQL = """
    SELECT file_name, string_agg(line_text || chr(10), '' ORDER BY line_pos) AS document
    FROM metadata_lines GROUP BY file_name"""


def assemble_document_lines(spark: SparkSession, archive: str) -> DataFrame:
    """Reassemble each catalog document from its unordered archived lines."""
    return assemble_lines(
        read_archived_lines(spark, archive, CATALOG_LINES), ["file_name"]
    )


ASSEMBLE_DOCUMENT_LINES_SQL = (
    f"SELECT file_name, document, line_count FROM {terms.DOCUMENTS}"
)


def metric_list_load(spark: SparkSession, archive: str) -> DataFrame:
    """Overwrite the metrics table with the elements of all valid metric lists and return it."""
    with Workspace(spark, archive) as workspace:
        table = workspace.table(METRICS_TABLE)
        catalog_dir = workspace.deliveries(CATALOG_LINES, METRICS_PREFIX)
        load_json_array(table, catalog_dir, METRICS_PREFIX, skip_invalid=True)
    return table.read().selectExpr(
        "metric", "load_dt", as_file_name("source_path"), "ingest_mode"
    )


METRIC_LIST_LOAD_SQL = f"""
    SELECT metric, file_name AS source_path, 'json_text_parse' AS ingest_mode
    FROM {terms.METRIC_ELEMENTS}"""


def fields_per_level_load(spark: SparkSession, archive: str) -> DataFrame:
    """Overwrite the fields table with the elements of all valid field maps and return it."""
    with Workspace(spark, archive) as workspace:
        table = workspace.table(FIELDS_TABLE)
        catalog_dir = workspace.deliveries(CATALOG_LINES, FIELDS_PREFIX)
        load_json_map(table, catalog_dir, FIELDS_PREFIX, skip_invalid=True)
    return table.read().selectExpr(
        "level", "field", "load_dt", as_file_name("source_path"), "ingest_mode"
    )


FIELDS_PER_LEVEL_LOAD_SQL = f"""
    SELECT level, field, file_name AS source_path, 'json_text_parse' AS ingest_mode
    FROM {terms.FIELD_ELEMENTS}"""


def fields_guarded_refresh(spark: SparkSession, archive: str) -> DataFrame:
    """Refresh the fields table from the latest valid release, so an invalid one cannot empty it."""
    with Workspace(spark, archive) as workspace:
        table = workspace.table(FIELDS_TABLE)
        arrivals_df = get_archived_arrival_times(
            _read_catalog_lines(spark, archive, FIELDS_PREFIX)
        )
        catalog_dir = workspace.deliveries(CATALOG_LINES, FIELDS_PREFIX)
        refresh_json_map(table, catalog_dir, FIELDS_PREFIX, arrivals_df)
    return table.read().selectExpr("level", "field", as_file_name("source_path"))


FIELDS_GUARDED_REFRESH_SQL = f"""
    SELECT level, field, file_name AS source_path FROM {terms.FIELD_ELEMENTS}
    WHERE file_name = (SELECT file_name FROM {terms.VALID_FIELD_DOCUMENTS}
                       ORDER BY arrival DESC, file_name DESC LIMIT 1)"""


def fields_first_fifty(spark: SparkSession, archive: str, rows: int = 50) -> DataFrame:
    """Return the first ``rows`` rows of the flattened field catalog by level, field and file."""
    documents_df = assemble_lines(
        _read_catalog_lines(spark, archive, FIELDS_PREFIX), ["file_name"]
    )
    fields_df = explode_json_map(documents_df).selectExpr(
        "level", "field", "file_name AS source_path"
    )
    position_expr = (
        f"row_number() OVER (ORDER BY {', '.join(fields_df.columns)}) AS sort_position"
    )
    return preview(fields_df, rows, fields_df.columns).selectExpr(position_expr, "*")


FIELDS_FIRST_FIFTY_SQL = f"""
    SELECT CAST(row_number() OVER (ORDER BY level, field NULLS FIRST, file_name) AS INT)
           AS sort_position, level, field, file_name AS source_path
    FROM {terms.FIELD_ELEMENTS} QUALIFY sort_position <= 50"""


def catalog_release_changes(spark: SparkSession, archive: str) -> DataFrame:
    """Return the fields added or removed by each valid release, which a refresh does not track."""
    lines_df = _read_catalog_lines(spark, archive, FIELDS_PREFIX)
    releases_df = assemble_lines(lines_df, ["file_name"]).join(
        get_archived_arrival_times(lines_df), "file_name"
    )
    return diff_releases(releases_df, ["arrived_at", "file_name"])


CATALOG_RELEASE_CHANGES_SQL = f"""
    WITH releases AS (
        SELECT file_name AS release, lag(file_name) OVER (ORDER BY arrival, file_name) AS earlier
        FROM {terms.VALID_FIELD_DOCUMENTS} QUALIFY earlier IS NOT NULL),
    fields AS (FROM {terms.FIELD_ELEMENTS} WHERE field IS NOT NULL),
    present AS (SELECT release, level, field FROM releases JOIN fields ON file_name = release),
    past AS (SELECT release, level, field FROM releases JOIN fields ON file_name = earlier)
    SELECT release AS file_name, level, field, 'added' AS change
    FROM (FROM present EXCEPT FROM past)
    UNION ALL SELECT *, 'removed' FROM (FROM past EXCEPT FROM present)"""


def catalog_field_coverage(spark: SparkSession, archive: str) -> DataFrame:
    """Report per level whether each field is cataloged, present, populated, a metric and defined."""
    table_names = [f"{level}_series" for level in LEVELS]
    source_dfs = read_cells(spark, archive, [*table_names, "data_dictionary"])

    def read_catalog_names(name_prefix: str, json_shape: str) -> DataFrame:
        documents_df = assemble_lines(
            _read_catalog_lines(spark, archive, name_prefix), ["file_name"]
        )
        return extract_string_elements(documents_df, json_shape)

    return field_coverage(
        series={level: source_dfs[f"{level}_series"] for level in LEVELS},
        promised=read_catalog_names(FIELDS_PREFIX, JSON_MAP).toDF("level", "field"),
        metrics=read_catalog_names(METRICS_PREFIX, JSON_ARRAY),
        defined=source_dfs["data_dictionary"]
        .filter("definition <> ''")
        .select("variable_name"),
    )


CATALOG_FIELD_COVERAGE_SQL = f"""
    WITH present AS (
        SELECT replace(source_table, '_series', '') AS level, column_name AS field,
               count(*) FILTER (cell <> '') AS filled_cells
        FROM {terms.unpivot_tables(f"{level}_series" for level in LEVELS)} GROUP BY ALL),
    promised AS (SELECT DISTINCT level, field, true AS named FROM {terms.FIELD_ELEMENTS}
                 WHERE kind = 'VARCHAR' AND level IN {LEVELS})
    SELECT level, field, filled_cells IS NOT NULL AS in_file, named IS TRUE AS in_catalog,
           filled_cells,
           field IN (SELECT metric FROM {terms.METRIC_ELEMENTS} WHERE kind = 'VARCHAR')
           AS is_metric,
           (field IN (SELECT variable_name FROM data_dictionary WHERE definition <> '')) IS TRUE
           AS is_defined
    FROM present FULL JOIN promised USING (level, field)"""
