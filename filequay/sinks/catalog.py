"""Catalog registration for raw tables. They are external, so dropping one deletes no files."""

import json
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from filequay.functions.sql import literal, quote

# Spark's placeholder for a null partition value in a folder name.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_REVISION_PROPERTY = "filequay.revision"


@dataclass(frozen=True)
class CatalogEntry:
    """Table metadata to register. ``partitions`` maps each partition value to its folder."""

    schema: StructType
    comment: str
    location: str
    revision: str
    partition_by: str | None
    partitions: Mapping[str, str]


def get_registered_revision(spark: SparkSession, name: str) -> str | None:
    """Return a table's registered revision, ``''`` if unset, or None if the table is missing."""
    if not spark.catalog.tableExists(name):
        return None
    (metadata_json,) = spark.sql(f"DESCRIBE EXTENDED {name} AS JSON").collect()[0]
    return (
        json.loads(metadata_json)
        .get("table_properties", {})
        .get(_REVISION_PROPERTY, "")
    )


def add_partitions(
    spark: SparkSession, name: str, column: str, folders: Mapping[str, str]
) -> None:
    partition_clauses = (
        f"PARTITION ({quote(column)} = {'NULL' if value == NULL_PARTITION else literal(value)}) "
        f"LOCATION {literal(folder)}"
        for value, folder in folders.items()
    )
    spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(partition_clauses)}")


@contextmanager
def entering(
    spark: SparkSession, schema: str, table: str, entry: CatalogEntry, replace: bool
) -> Iterator[None]:
    """Register a table after the ``with`` block succeeds, keeping any existing entry until then.

    Partitions are added to a staging table first, so readers never see a partial set.
    """
    name, staging_name = (
        f"{schema}.{quote(n)}" for n in (table, f"draft_{uuid.uuid4().hex}")
    )
    try:
        if entry.partitions:
            _create_table(spark, staging_name, entry)
            add_partitions(spark, staging_name, entry.partition_by, entry.partitions)
        yield
        if replace:
            spark.sql(f"DROP TABLE {name}")
        if entry.partitions:
            spark.sql(
                f"ALTER TABLE {staging_name} RENAME TO {schema.split('.')[-1]}.{quote(table)}"
            )
        else:
            _create_table(spark, name, entry)
    finally:
        if entry.partitions:
            spark.sql(f"DROP TABLE IF EXISTS {staging_name}")


def _create_table(spark: SparkSession, name: str, entry: CatalogEntry) -> None:
    layout_clause = "OPTIONS (recursiveFileLookup 'true')"
    if entry.partition_by:
        layout_clause = f"PARTITIONED BY ({quote(entry.partition_by)})"
    spark.sql(
        f"CREATE TABLE {name} ({entry.schema.toDDL()}) USING parquet {layout_clause} "
        f"LOCATION {literal(entry.location)} COMMENT {literal(entry.comment)} "
        f"TBLPROPERTIES ('{_REVISION_PROPERTY}' = {literal(entry.revision)})"
    )
