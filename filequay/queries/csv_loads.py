"""Batch loads of CSV sources and incoming files."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from filequay.functions.sql import literal, quote
from filequay.loaders.csv_tables import (
    CsvSettings,
    load_csv,
    load_csv_parts,
    load_csv_tables,
)
from filequay.loaders.feeds import load_csv_with_quarantine
from filequay.loaders.strict_files import load_csv_files_strictly
from filequay.operators.audit import CSV_AS_IS
from filequay.operators.reports import counts_by, preview, union_labelled
from filequay.operators.storing import cast_stored_values
from filequay.plans import housing
from filequay.plans.conversions import split_csv
from filequay.plans.ingest import ZIP_SETTINGS
from filequay.queries import sql_terms as terms
from filequay.queries.workspace import NEIGHBORHOOD_LINES, Workspace
from filequay.sinks.exports import chunk_paths
from filequay.sinks.tables import Table
from filequay.sources.archive import get_archived_arrival_times, read_archived_lines

_AUDIT_COLUMNS = ("load_dt", "source_path", "ingest_mode")


def _load_zip_parts(spark: SparkSession, archive: str) -> Table:
    with Workspace(spark, archive) as workspace:
        split_csv(
            spark, workspace.csv("zip_series"), workspace.output, housing.ZIP_PARTS
        )
        table = workspace.table(housing.ZIP_TABLE)
        part_paths = chunk_paths(workspace.output, housing.ZIP_PARTS)
        load_csv_parts(table, part_paths, settings=ZIP_SETTINGS)
    return table


def zip_parts_load(spark: SparkSession, archive: str) -> DataFrame:
    """Load the four zip parts sequentially using the first part's schema and return the table."""
    table = _load_zip_parts(spark, archive)
    return cast_stored_values(
        table.read(),
        table.fields,
        housing.ZIP_SERIES_TYPES,
        [*_AUDIT_COLUMNS, "part_id"],
    )


ZIP_PARTS_LOAD_SQL = f"""
    SELECT {terms.typed_select_list(housing.ZIP_SERIES_TYPES)}, 'copy_into_csv' AS ingest_mode, part_id
    FROM {terms.LOADED_ZIP}"""


def zip_rows_per_part(spark: SparkSession, archive: str) -> DataFrame:
    """Split and load the zip series, then return the stored row count per part."""
    counts_df = counts_by(_load_zip_parts(spark, archive).read(), "part_id")
    return preview(counts_df, order_by=["part_id"])


ZIP_ROWS_PER_PART_SQL = f"""
    SELECT part_id, count(*) AS cnt FROM {terms.LOADED_ZIP} GROUP BY part_id ORDER BY part_id"""


def supporting_csv_load(spark: SparkSession, archive: str) -> DataFrame:
    """Load the five supporting files as-is and return summary statistics for each table."""
    with Workspace(spark, archive) as workspace:
        paths = workspace.csvs(list(housing.SUPPORTING_TABLES.values()))
        sources = {
            table: paths[name] for table, name in housing.SUPPORTING_TABLES.items()
        }
        load_csv_tables(workspace.warehouse, sources)

    def summarize_table(table: Table) -> DataFrame:
        table_df = table.read()
        not_null_exprs = ", ".join(
            f"{quote(field.column)} IS NOT NULL" for field in table.fields
        )
        return table_df.selectExpr(
            "count(*) AS row_count",
            f"{len(table_df.columns)} AS column_count",
            f"coalesce(sum(size(array_remove(array({not_null_exprs}), false))), 0) AS filled_cells",
            f"coalesce(max(ingest_mode), {literal(CSV_AS_IS)}) AS ingest_mode",
        )

    return union_labelled(
        {name: summarize_table(workspace.table(name)) for name in sources}, "table_name"
    )


SUPPORTING_CSV_LOAD_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, (SELECT count(*) FROM {name}) AS row_count,
               CAST(max(column_number) + 3 AS INT) AS column_count,
               count(*) FILTER (cell <> '') AS filled_cells, 'copy_into_csv_as_is' AS ingest_mode
        FROM {terms.unpivot_table(name)}"""
    for table, name in housing.SUPPORTING_TABLES.items()
)


def city_series_reload(spark: SparkSession, archive: str) -> DataFrame:
    """Load the city file on two consecutive days; the second load overwrites the first."""
    with Workspace(spark, archive) as workspace:
        path = workspace.csv("city_series")
        for day in (1, 2):
            table = workspace.table(housing.CITY_TABLE)
            load_time = datetime(2024, 1, day, tzinfo=UTC)
            settings = CsvSettings(
                hints=housing.NAMED_SERIES_TYPES, load_time=load_time
            )
            load_csv(table, path, "replace", settings)
    return cast_stored_values(
        table.read(), table.fields, housing.NAMED_SERIES_TYPES, _AUDIT_COLUMNS
    )


CITY_SERIES_RELOAD_SQL = f"""
    SELECT {terms.typed_select_list(housing.NAMED_SERIES_TYPES)},
           TIMESTAMPTZ '2024-01-02 00:00:00+00' AS load_dt, 'copy_into_csv_as_is' AS ingest_mode
    FROM city_series"""


def csv_files_strict_load(spark: SparkSession, archive: str) -> DataFrame:
    """Load neighborhood files, enforcing the first file's schema, and return each file's status."""
    with Workspace(spark, archive) as workspace:
        table = workspace.table("neighborhood_strict")
        arrivals_df = get_archived_arrival_times(
            read_archived_lines(spark, archive, NEIGHBORHOOD_LINES)
        )
        status_df = load_csv_files_strictly(
            table, workspace.deliveries(NEIGHBORHOOD_LINES), arrivals_df
        )
    return status_df.join(counts_by(table.read(), "part_id"), "part_id", "left").select(
        "file_name", "part_id", "status", expr("coalesce(cnt, 0) AS rows_loaded")
    )


# Unpivot records into (name, cell) pairs, keeping the first occurrence of a duplicate column name.
_NAMED_CELLS = f"""(
    SELECT * FROM (SELECT line_pos, file_name, names, unnest(names) AS name, unnest(cells) AS cell,
                          generate_subscripts(names, 1) AS place
                   FROM {terms.CSV_RECORDS})
    WHERE place = list_position(names, name))"""

_VALIDATED_FILES = f"""(
    WITH files AS (
        SELECT file_name, any_value(names) AS names, bool_or(kind = 'broken') AS has_broken,
               count(*) FILTER (kind = 'record') AS records,
               CAST(row_number() OVER (ORDER BY min(arrived_at), file_name) AS INT) AS part_id
        FROM {terms.CSV_LINES} GROUP BY file_name),
    named AS {_NAMED_CELLS},
    types AS (SELECT name, {terms.inferred_type("cell")} AS kind
              FROM named JOIN files USING (file_name) WHERE part_id = 1 GROUP BY name)
    SELECT file_name, part_id,
           CASE WHEN names <> (SELECT names FROM files WHERE part_id = 1) THEN 'header_differs'
                WHEN has_broken THEN 'broken_line'
                WHEN file_name IN (SELECT file_name FROM named JOIN types USING (name)
                                   WHERE {terms.is_type_mismatch("cell", "kind")}) THEN 'unfit_cell'
                ELSE 'loaded' END AS status,
           records
    FROM files)"""

CSV_FILES_STRICT_LOAD_SQL = f"""
    SELECT file_name, part_id, status, if(status = 'loaded', records, 0) AS rows_loaded
    FROM {_VALIDATED_FILES}"""


def csv_line_quarantine(spark: SparkSession, archive: str) -> DataFrame:
    """Load valid neighborhood lines using the declared schema and return the quarantined lines."""
    table = Workspace(spark, archive).table("neighborhood_checked")
    lines_df = read_archived_lines(spark, archive, NEIGHBORHOOD_LINES)
    load_csv_with_quarantine(table, lines_df, housing.SERIES_TYPES)
    quarantine_df = table.companion("rejected").read()
    return quarantine_df.selectExpr(
        "line_pos",
        "source_file AS file_name",
        "line_text",
        "reject_reason AS reason",
        "reject_column AS column_name",
    )


CSV_LINE_QUARANTINE_SQL = f"""
    WITH types(name, declared) AS (VALUES {", ".join(map(str, housing.SERIES_TYPES.items()))}),
    unfit AS (SELECT line_pos, arg_min(name, place) AS column_name
              FROM {_NAMED_CELLS} JOIN types USING (name)
              WHERE {terms.is_type_mismatch("cell", "declared")} GROUP BY line_pos)
    SELECT line_pos, file_name, line_text,
           if(kind = 'broken', 'broken_line', 'unfit_cell') AS reason, column_name
    FROM {terms.CSV_LINES} LEFT JOIN unfit USING (line_pos)
    WHERE kind = 'broken' OR column_name IS NOT NULL"""
