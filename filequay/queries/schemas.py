"""Schema inference and typed reads for source files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from filequay.loaders.discovery import describe_columns, load_unknown_layout
from filequay.operators.inference import infer_column_types, infer_json_types
from filequay.operators.records import (
    IS_MALFORMED,
    parse_json_lines,
    select_typed_records,
)
from filequay.operators.reports import union_labelled
from filequay.plans.housing import CSV_SOURCES, SERIES_TYPES
from filequay.queries import sql_terms as terms
from filequay.queries.workspace import (
    COUNTY_LINES,
    NEIGHBORHOOD_LINES,
    Workspace,
    as_file_name,
)
from filequay.session import run_concurrently
from filequay.sources.csv_files import read_csv_cells
from filequay.sources.files import read_lines
from filequay.sources.sampling import propose_types

LARGE_SERIES = ("zip_series", "county_series", "state_series", "city_series")


def _parse_county_lines(spark: SparkSession, archive: str) -> DataFrame:
    return parse_json_lines(
        read_lines(spark, Workspace(spark, archive).deliveries(COUNTY_LINES))
    )


def csv_schema_inference(spark: SparkSession, archive: str) -> DataFrame:
    """Infer the column types of every CSV source with a full scan."""
    paths = Workspace(spark, archive).csvs(CSV_SOURCES)
    schema_dfs = {
        name: infer_column_types(read_csv_cells(spark, path))
        for name, path in paths.items()
    }
    return union_labelled(schema_dfs, "source_table").selectExpr(
        "source_table", "column_name", "place + 1 AS column_number", "inferred_type"
    )


CSV_SCHEMA_INFERENCE_SQL = f"""
    SELECT source_table, column_name, CAST(column_number AS INT) AS column_number,
           {terms.inferred_type("cell")} AS inferred_type
    FROM {terms.unpivot_tables(CSV_SOURCES)} GROUP BY ALL"""


def sampled_schema_inference(spark: SparkSession, archive: str) -> DataFrame:
    """Infer candidate column types for the four large series from a sample of each file."""
    paths = Workspace(spark, archive).csvs(LARGE_SERIES)
    schema_dfs = run_concurrently(
        spark, lambda path: propose_types(spark, path), paths.values()
    )
    return union_labelled(dict(zip(paths, schema_dfs)), "source_table")


def jsonl_schema_inference(spark: SparkSession, archive: str) -> DataFrame:
    """Return the inferred type and non-null count of each key in the county JSON files."""
    return infer_json_types(_parse_county_lines(spark, archive)).drop("place")


JSONL_SCHEMA_INFERENCE_SQL = f"""
    SELECT name AS column_name,
           CASE WHEN bool_and(regexp_full_match(value, '-?[0-9]{{1,18}}')) THEN 'bigint'
                WHEN bool_and(regexp_matches(value, '^[-0-9]')) THEN 'double'
                WHEN bool_and(value IN ('true', 'false')) THEN 'boolean'
                WHEN bool_and(starts_with(value, '{{')) THEN 'struct'
                WHEN bool_and(starts_with(value, '[')) THEN 'array'
                ELSE 'string' END AS inferred_type,
           count(value) AS filled_rows
    FROM (SELECT name, nullif(written, 'null') AS value FROM {terms.JSON_MEMBERS}) GROUP BY name"""


def jsonl_typed_scan(spark: SparkSession, archive: str) -> DataFrame:
    """Read county JSON files with the series schema; malformed lines go to ``corrupt_line``."""
    lines_df = _parse_county_lines(spark, archive).filter("kind <> 'blank'")
    flagged_df = lines_df.withColumn(
        "corrupt_line", expr(f"IF({IS_MALFORMED}, line_text, NULL)")
    )
    records_df = select_typed_records(
        flagged_df, SERIES_TYPES, ["corrupt_line", "source_file"]
    )
    return records_df.selectExpr(
        *SERIES_TYPES, "corrupt_line", as_file_name("source_file")
    )


JSONL_TYPED_SCAN_SQL = f"""
    SELECT {terms.typed_select_list(SERIES_TYPES, terms.JSON_CELL)},
           if(is_record, NULL, line_text) AS corrupt_line, file_name AS source_file
    FROM county_json_lines
    LEFT JOIN (SELECT line_pos, cell, true AS is_record FROM {terms.JSON_RECORDS}) USING (line_pos)
    WHERE NOT {terms.IS_BLANK}"""


def unknown_layout_load(spark: SparkSession, archive: str) -> DataFrame:
    """Load two feeds, inferring their format and schema, and describe the resulting tables."""
    with Workspace(spark, archive) as workspace:
        tables = {
            feed: workspace.table(feed) for feed in (COUNTY_LINES, NEIGHBORHOOD_LINES)
        }

        def load_and_describe(feed: str) -> DataFrame:
            load_unknown_layout(tables[feed], workspace.deliveries(feed))
            return describe_columns(tables[feed].read())

        return union_labelled(
            dict(zip(tables, run_concurrently(spark, load_and_describe, tables))),
            "table_name",
        )
