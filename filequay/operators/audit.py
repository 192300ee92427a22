"""Audit columns that record each row's load time, source and ingestion mode."""

import uuid
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import current_timestamp, expr, lit

from filequay.functions.paths import percent_decode
from filequay.functions.sql import quote

# ``ingest_mode`` values, one per ingestion method. Consumers of the raw tables filter on them.
CSV_PARTS = "copy_into_csv"
CSV_AS_IS = "copy_into_csv_as_is"
JSON_STREAM = "autoloader_json"
CSV_STREAM = "dlt_csv"
XML_LINES = "pyspark_xml"
JSON_DOCUMENTS = "json_text_parse"
CSV_FEED = "csv_feed"
JSON_FEED = "json_feed"


def new_run_id() -> str:
    return str(uuid.uuid4())


def with_source_file(df: DataFrame, column: str = "source_file") -> DataFrame:
    """Add each row's percent-decoded source file path to a batch or streaming file scan."""
    return df.withColumn(column, expr(percent_decode("_metadata.file_path")))


def with_audit(
    df: DataFrame,
    mode: str,
    source: str | Column,
    source_column: str = "source_path",
    run_id: str | None = None,
    load_time: datetime | None = None,
    tags: Mapping[str, object] | None = None,
) -> DataFrame:
    """Append ``load_dt``, the source, ``ingest_mode`` and, if given, the run id and tags.

    ``source`` is a single path for all rows, or a column of paths. The load time and run id are
    constant within a write, even across task retries. Each tag becomes a constant column.
    """
    audit_values = {
        "load_dt": current_timestamp() if load_time is None else load_time,
        source_column: source,
        "ingest_mode": mode,
        **({} if run_id is None else {"ingest_run_id": run_id}),
        **(tags or {}),
    }
    replaced_column = source_column if isinstance(source, Column) else None
    data_columns = [name for name in df.columns if name != replaced_column]
    conflicts = [name for name in data_columns if name.lower() in audit_values]
    if conflicts:
        raise ValueError(f"The rows already have audit columns: {conflicts}")
    audit_columns = (lit(value).alias(name) for name, value in audit_values.items())
    return df.select(*map(quote, data_columns), *audit_columns)
