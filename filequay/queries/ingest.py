"""End-to-end ingestion of sources restored from the archive."""

from pyspark.sql import DataFrame, SparkSession

from filequay.plans import housing
from filequay.plans.ingest import run_ingest
from filequay.queries import sql_terms as terms
from filequay.queries.workspace import Workspace

_FIRST_TABLES = (housing.ZIP_TABLE, housing.COUNTY_TABLE, housing.STATE_TABLE)


def full_ingest_run(spark: SparkSession, archive: str) -> DataFrame:
    """Prepare the landing files, load all eleven raw tables and return their row counts."""
    with Workspace(spark, archive) as workspace:
        counts_df = run_ingest(
            spark, workspace.all_sources(), workspace.namespace, workspace.tables
        )
    return counts_df.select("table_name", "ingest_mode", "row_count")


FULL_INGEST_RUN_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{mode}' AS ingest_mode, count(*) AS row_count FROM {relation}"
    for table, mode, relation in [
        (housing.ZIP_TABLE, "copy_into_csv", terms.LOADED_ZIP),
        (housing.COUNTY_TABLE, "autoloader_json", "county_series"),
        (housing.STATE_TABLE, "pyspark_xml", terms.UNESCAPED_STATE_LINES),
        (housing.NEIGHBORHOOD_TABLE, "dlt_csv", terms.CSV_RECORDS),
        *(
            (name, "copy_into_csv_as_is", csv_source)
            for name, csv_source in housing.SUPPORTING_TABLES.items()
        ),
        (housing.METRICS_TABLE, "json_text_parse", terms.METRIC_ELEMENTS),
        (housing.FIELDS_TABLE, "json_text_parse", terms.FIELD_ELEMENTS),
    ]
)


def full_ingest_resume(spark: SparkSession, archive: str) -> DataFrame:
    """Stop ingestion after three tables, resume it and report which attempt loaded each table."""
    with Workspace(spark, archive) as workspace:
        source = workspace.all_sources()
        run_ingest(
            spark, source, workspace.namespace, workspace.tables, only=_FIRST_TABLES
        )
        counts_df = run_ingest(
            spark, source, workspace.namespace, workspace.tables, resume=True
        )
    return counts_df.select("table_name", "row_count", "attempt")


FULL_INGEST_RESUME_SQL = f"""
    SELECT table_name, row_count, if(table_name IN {_FIRST_TABLES}, 1, 2) AS attempt
    FROM ({FULL_INGEST_RUN_SQL})"""
