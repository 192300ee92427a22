"""Raw table maintenance: catalog registration, compaction and quarantine replay."""

import math
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from filequay.loaders.catalogs import load_json_array, load_json_map
from filequay.loaders.csv_tables import CsvSettings, load_csv
from filequay.loaders.feeds import load_csv_with_quarantine
from filequay.loaders.text_lines import load_xml_lines
from filequay.loaders.upkeep import compact_table, replay_quarantine, widen_types
from filequay.operators.audit import with_source_file
from filequay.operators.reports import union_labelled
from filequay.operators.storing import stored_cell_exprs
from filequay.plans import housing
from filequay.queries import sql_terms as terms
from filequay.queries.workspace import (
    CATALOG_LINES,
    COUNTY_LINES,
    FEEDS,
    MID_YEAR,
    NEIGHBORHOOD_LINES,
    Workspace,
    as_file_name,
)
from filequay.session import run_concurrently
from filequay.sinks.tables import Table, open_table
from filequay.sources.archive import read_archived_lines
from filequay.sources.files import file_manifest
from filequay.streaming.feeds import stream_csv, stream_json

_CROSSWALK_TABLE = "county_crosswalk_bronze"
_PRICE_KEYS = ("period_end", "region_code", "median_price")

# Some data providers write counts with a decimal point.
_CORRECTED_TYPES = {"listings": "double", "homes_sold": "double"}


def _prepare_loaders(workspace: Workspace) -> dict[str, Callable[..., object]]:
    """Restore the sources and return loaders by table name, each taking a table and ``comment``."""
    crosswalk_path = workspace.csv("county_crosswalk")
    landing_dirs = run_concurrently(
        workspace.spark, workspace.deliveries, [*FEEDS, CATALOG_LINES]
    )
    county_dir, state_dir, neighborhood_dir, catalog_dir = landing_dirs
    catalog_options = {"path": catalog_dir, "skip_invalid": True}

    def load_crosswalk(table: Table, comment: str) -> None:
        load_csv(table, crosswalk_path, settings=CsvSettings(comment=comment))

    def load_counties(table: Table, comment: str) -> None:
        stream_json(table, county_dir, comment=comment).run()

    def load_neighborhoods(table: Table, comment: str) -> None:
        stream_csv(table, neighborhood_dir, housing.SERIES_TYPES, comment=comment).run()

    return {
        _CROSSWALK_TABLE: load_crosswalk,
        housing.STATE_TABLE: partial(load_xml_lines, path=state_dir),
        housing.COUNTY_TABLE: load_counties,
        housing.NEIGHBORHOOD_TABLE: load_neighborhoods,
        housing.METRICS_TABLE: partial(
            load_json_array, name_prefix=housing.METRICS_PREFIX, **catalog_options
        ),
        housing.FIELDS_TABLE: partial(
            load_json_map, name_prefix=housing.FIELDS_PREFIX, **catalog_options
        ),
    }


def named_catalog_load(
    spark: SparkSession, archive: str, catalog: str = "spark_catalog"
) -> DataFrame:
    """Load six tables with three-part names and custom comments, and return the catalog listing."""
    with Workspace(spark, archive) as workspace:
        schema = f"{catalog}.{workspace.namespace}"
        loaders = _prepare_loaders(workspace)
        tables = {
            name: open_table(spark, f"{schema}.{name}", workspace.tables)
            for name in loaders
        }

        def load_table(name: str) -> None:
            loaders[name](tables[name], comment=f"Sender's raw data: {name}")

        run_concurrently(spark, load_table, loaders)
    table_summaries = {
        entry.name: tables[entry.name]
        .read()
        .select(
            lit(entry.catalog).alias("catalog_name"),
            lit(entry.database).alias("schema_name"),
            lit(entry.description).alias("table_comment"),
            count("*").alias("row_count"),
        )
        for entry in spark.catalog.listTables(schema)
        if entry.name in tables and not entry.isTemporary
    }
    columns = [
        "catalog_name",
        "schema_name",
        "table_name",
        "table_comment",
        "row_count",
    ]
    return union_labelled(table_summaries, "table_name").select(columns)


NAMED_CATALOG_LOAD_SQL = " UNION ALL ".join(
    f"""SELECT 'spark_catalog' AS catalog_name, '{table}' AS table_name,
               'Sender''s raw data: {table}' AS table_comment, count(*) AS row_count FROM {relation}"""
    for table, relation in [
        (_CROSSWALK_TABLE, "county_crosswalk"),
        (housing.STATE_TABLE, "state_xml_lines"),
        (housing.COUNTY_TABLE, terms.JSON_RECORDS),
        (housing.NEIGHBORHOOD_TABLE, terms.CSV_RECORDS),
        (housing.METRICS_TABLE, terms.METRIC_ELEMENTS),
        (housing.FIELDS_TABLE, terms.FIELD_ELEMENTS),
    ]
)


def raw_table_compaction(
    spark: SparkSession, archive: str, batches: int = 3
) -> DataFrame:
    """Stream the county files up to mid-2023 in batches, compact the table, and stream the rest.

    Return each row with the data file that now contains it.
    """
    with Workspace(spark, archive) as workspace:
        landing_dir = workspace.landing(COUNTY_LINES)
        for run_number in workspace.waves(COUNTY_LINES, MID_YEAR):
            table = workspace.table(housing.COUNTY_TABLE)
            if run_number == 1:
                files_per_batch = math.ceil(
                    file_manifest(spark, landing_dir).count() / batches
                )
                stream_json(table, landing_dir).run(
                    "run-1", files_per_batch=files_per_batch
                )
                compact_table(table)
            else:
                stream_json(table, landing_dir).run("run-2")
    return with_source_file(table.read(), "__data_file").selectExpr(
        *stored_cell_exprs(table.fields, _PRICE_KEYS),
        as_file_name("source_file"),
        "ingest_run_id",
        "__data_file AS data_file",
        "_metadata.file_size AS data_file_bytes",
    )


RAW_TABLE_COMPACTION_SQL = f"""
    SELECT {terms.text_select_list(_PRICE_KEYS)}, file_name AS source_file,
           if(arrival < '{MID_YEAR}', 'run-1', 'run-2') AS ingest_run_id
    FROM {terms.JSON_RECORDS} JOIN {terms.file_arrivals(COUNTY_LINES)} USING (file_name)"""


def rejected_line_replay(spark: SparkSession, archive: str) -> DataFrame:
    """Load the neighborhood lines, widen two column types, and replay the quarantine twice.

    Return the loaded rows with the run that loaded each, plus the lines still in quarantine.
    """
    table = Workspace(spark, archive).table("neighborhood_checked")
    lines_df = read_archived_lines(spark, archive, NEIGHBORHOOD_LINES)
    load_csv_with_quarantine(table, lines_df, housing.SERIES_TYPES, run_id="1")
    widen_types(table, _CORRECTED_TYPES)
    for run_id in ("2", "3"):
        replay_quarantine(table, run_id)
    line_keys = ["line_pos", "source_file AS file_name"]
    loaded_df = table.read().selectExpr(
        *line_keys, *housing.SERIES_TYPES, "int(ingest_run_id) AS load_round"
    )
    quarantine_df = table.companion("rejected").read()
    rejected_df = quarantine_df.selectExpr(
        *line_keys, "reject_reason AS reason", "line_text"
    )
    return loaded_df.unionByName(rejected_df, allowMissingColumns=True)


def _all_cells_match_types(types: dict[str, str]) -> str:
    mismatches = (
        terms.is_type_mismatch(terms.CSV_CELL.format(name), f"'{dtype}'")
        for name, dtype in types.items()
    )
    return f"kind = 'record' AND ({' OR '.join(mismatches)}) IS NOT TRUE"


REJECTED_LINE_REPLAY_SQL = f"""
    SELECT line_pos, file_name,
           {terms.typed_select_list(housing.SERIES_TYPES | _CORRECTED_TYPES, terms.CSV_CELL)}, load_round,
           if(load_round IS NULL, if(kind = 'broken', 'broken_line', 'unfit_cell'), NULL) AS reason,
           if(load_round IS NULL, line_text, NULL) AS line_text
    FROM (SELECT * REPLACE (if(load_round IS NULL, NULL, cells) AS cells)
          FROM (SELECT *, CASE WHEN {_all_cells_match_types(housing.SERIES_TYPES)} THEN 1
                               WHEN {_all_cells_match_types(housing.SERIES_TYPES | _CORRECTED_TYPES)} THEN 2
                          END AS load_round
                FROM {terms.CSV_LINES} WHERE kind IN ('record', 'broken')))"""
