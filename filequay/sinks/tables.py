"""Raw tables: plain Parquet tables registered in a catalog and written one load at a time.

Each load (a source path, a part, a micro-batch) has its own folder under the table. Reloading uses
dynamic partition overwrite, which Spark commits only after every task has succeeded. Reruns are
therefore idempotent, a failed reload keeps the previous rows, and other loads are unaffected.
A table supports only one writer at a time.
"""

import math
import re
import secrets
import uuid
from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import asdict, dataclass, field, replace
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if, expr, lit
from pyspark.sql.types import StructType

from filequay.functions.paths import escape_glob
from filequay.functions.sql import literal, literal_array, quote
from filequay.layout import LOAD_KEY, LOAD_OUTCOME, Field
from filequay.session import materialize, run_concurrently, temporary_work
from filequay.sinks import catalog
from filequay.storage import Journal, Storage

# Target data file size for a table rewrite.
TARGET_FILE_BYTES = 128 * 2**20

# A task that writes to several load folders sorts its rows first, which takes many times their
# on-disk size. A rewrite therefore limits such a task to roughly this many rows, and writes each
# larger load directly to its own folder.
MAX_SORTED_ROWS = 250_000

# Key prefixes for loads whose keys are never reused once committed.
BATCH_PREFIX, APPEND_PREFIX = "batch-", "append-"

_WHOLE_TABLE = "all"
_SESSION_CATALOG = "spark_catalog"


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_]*", name):
        raise ValueError(f"{name!r} must be letters, digits and inner underscores")
    return name.lower()


def _validate_folder_name(key: str) -> str:
    if not re.fullmatch(r"[\w-]+", key):
        raise ValueError(f"{key!r} cannot name a load's folder")
    return key


class Warehouse:
    """A namespace of raw tables: ``schema``, or ``catalog.schema`` in an existing catalog.

    The schema is created if it does not exist. ``root`` defaults to the schema's location.
    """

    def __init__(self, spark: SparkSession, namespace: str, root: str | None = None):
        *catalogs, schema = namespace.split(".", 1)
        for name in catalogs:
            is_configured = (
                spark.conf.get(f"spark.sql.catalog.{name}", None) is not None
            )
            if _validate_identifier(name) != _SESSION_CATALOG and not is_configured:
                raise ValueError(f"There is no catalog {name!r}")
        name_parts = [*catalogs, _validate_identifier(schema)]
        self.spark = spark
        self.namespace = ".".join(name_parts)
        self.full_name = ".".join(map(quote, name_parts))
        self.storage = Storage(spark)
        location_clause = (
            f"LOCATION {literal(self.storage.qualified(root))}" if root else ""
        )
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {self.full_name} {location_clause}")
        root = root or unquote(spark.catalog.getDatabase(self.namespace).locationUri)
        self.root = self.storage.qualified(root)
        if escape_glob(self.root) != self.root:
            raise ValueError(
                f"Spark would read the table folder {self.root} as a pattern"
            )

    def table(self, name: str) -> "Table":
        return Table(self, name)

    def table_names(self) -> list[str]:
        tables = self.spark.sql(f"SHOW TABLES IN {self.full_name}").collect()
        return sorted(row.tableName for row in tables if not row.isTemporary)


def open_table(spark: SparkSession, name: str, root: str | None = None) -> "Table":
    """Return raw table ``schema.table`` or ``catalog.schema.table``, which may not exist yet."""
    namespace, _, table = name.rpartition(".")
    return Warehouse(spark, namespace, root).table(table)


@dataclass(frozen=True)
class Definition:
    """Table metadata, persisted alongside the data so that a new session can resume from it.

    ``generation`` counts the full refreshes of a streaming table. ``folder`` is relative to the
    warehouse root and defaults to the table name. ``versions`` maps each partition of a merged
    table to the active one of its two folders. ``copy`` is the staging path that readers use
    during a rewrite.
    """

    schema: StructType
    comment: str = ""
    fields: Sequence[Field] = field(default_factory=list)
    partition_by: str | None = None
    generation: int = 0
    folder: str | None = None
    versions: Mapping[str, str] | None = None
    copy: str | None = None
    revision: str = ""

    def to_entry(self) -> dict:
        serialized = {
            "schema": self.schema.jsonValue(),
            "fields": list(map(asdict, self.fields)),
        }
        return vars(self) | serialized

    @classmethod
    def from_entry(cls, entry: dict) -> "Definition":
        fields = [Field(**field_dict) for field_dict in entry["fields"]]
        return cls(
            **entry | {"schema": StructType.fromJson(entry["schema"]), "fields": fields}
        )


def _get_column_types(schema: StructType) -> list[tuple[str, str]]:
    return [(column.name, column.dataType.simpleString()) for column in schema]


def _write(rows: DataFrame, folder: str, mode: str, *partition_by: str) -> None:
    """Write Parquet. ``mode`` is ``append`` or an overwrite mode: ``dynamic`` or ``static``."""
    if mode == "append":
        # A unique attempt ID keeps this job from committing files left behind by a killed job.
        attempt_options = {"mapreduce.job.application.attempt.id": secrets.randbits(31)}
        writer = rows.write.mode("append").options(**attempt_options)
    else:
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", mode)
    writer.partitionBy(list(partition_by)).parquet(folder)


def _find_large_loads(rows: DataFrame) -> tuple[list[str], int]:
    """Return the keys of loads too large to sort, and the total row count of the other loads."""
    is_large = f"count > {MAX_SORTED_ROWS}"
    keys = f"collect_list(IF({is_large}, {LOAD_KEY}, NULL))"
    counts = f"IF({is_large}, 0, count)"
    return (
        rows.groupBy(LOAD_KEY)
        .count()
        .selectExpr(keys, f"coalesce(sum({counts}), 0)")
        .first()
    )


def _write_loads(rows: DataFrame, folder: str) -> None:
    """Write each load to its own subfolder of a new ``folder``, without shuffling large loads."""
    large_keys, small_rows = _find_large_loads(rows)

    def write_large_load(key: str) -> None:
        load_df = rows.filter(col(LOAD_KEY) == key).drop(LOAD_KEY)
        _write(load_df, f"{folder}/{LOAD_KEY}={_validate_folder_name(key)}", "append")

    small_df = rows.filter(col(LOAD_KEY).isNull() | ~col(LOAD_KEY).isin(large_keys))
    if small_rows > MAX_SORTED_ROWS:
        small_df = small_df.repartitionByRange(
            math.ceil(small_rows / MAX_SORTED_ROWS), LOAD_KEY
        )
    _write(small_df, folder, "append", LOAD_KEY)
    run_concurrently(rows.sparkSession, write_large_load, large_keys)


class Table:
    """A handle to a raw table, which may not exist yet."""

    def __init__(self, warehouse: Warehouse, name: str):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.name = _validate_identifier(name)
        self.full_name = f"{warehouse.full_name}.{quote(self.name)}"
        self.state_folder = f"{warehouse.root}/_state/{self.name}"
        self._definition: Definition | None = None

    @property
    def definition(self) -> Definition | None:
        """The persisted definition. Loading it also updates the catalog entry if that is stale."""
        if self._definition is None and (entry := self.journal("definitions").latest()):
            definition = Definition.from_entry(entry)
            catalog_revision = self._entered_revision()
            if catalog_revision != definition.revision:
                with self._entering(definition, catalog_revision):
                    pass
            self._definition = definition
        return self._definition

    @property
    def exists(self) -> bool:
        return self.definition is not None

    @property
    def fields(self) -> list[Field]:
        return list(self.definition.fields) if self.exists else []

    @property
    def location(self) -> str:
        return self._location(self.definition)

    def _location(self, definition: Definition | None) -> str:
        return f"{self.warehouse.root}/{definition and definition.folder or self.name}"

    def journal(self, name: str) -> Journal:
        return Journal(self.warehouse.storage, f"{self.state_folder}/{name}")

    def companion(self, suffix: str) -> "Table":
        """Return a companion table, such as the one that holds this table's rejected lines."""
        return self.warehouse.table(f"{self.name}_{suffix}")

    def define(self, definition: Definition) -> None:
        """Create the table or change its schema. Added columns are null for existing rows."""
        if LOAD_KEY in map(str.lower, definition.schema.names):
            raise ValueError(
                f"The column name {LOAD_KEY!r} is taken by the folders of loads"
            )
        if self.exists:
            self._finish_rewrite()
        elif self.warehouse.storage.names(location := self._location(definition)):
            raise ValueError(f"{location} already holds files, but is not a raw table")
        self._commit(definition)

    def ensure(self, definition: Definition) -> None:
        """Create the table if it does not exist."""
        if not self.exists:
            self.define(definition)

    def _commit(self, definition: Definition) -> None:
        """Persist and register the definition. The journal append is the commit point."""
        revision = f"{self.state_folder}#{uuid.uuid4().hex}"
        definition = replace(
            definition, schema=definition.schema.toNullable(), revision=revision
        )
        with self._entering(definition, self._entered_revision()):
            self._definition = None
            self.journal("definitions").append(definition.to_entry())
        self._definition = definition

    def _entered_revision(self) -> str | None:
        """Return the revision in the catalog. Raise if an unrelated table has the same name."""
        revision = catalog.get_registered_revision(self.spark, self.full_name)
        if revision is not None and not revision.startswith(f"{self.state_folder}#"):
            raise ValueError(
                f"{self.full_name} is not a raw table of {self.warehouse.root}"
            )
        return revision

    def _entering(
        self, definition: Definition, old_revision: str | None
    ) -> AbstractContextManager:
        storage = self.warehouse.storage
        column = definition.partition_by
        location = definition.copy or self._location(definition)
        partitions = {}
        storage.make_folder(location)
        if definition.versions is not None:
            for value, version in definition.versions.items():
                partitions[value] = f"{location}/{column}={value}/{LOAD_KEY}={version}"
        elif column:
            partitions = {
                n.partition("=")[2]: f"{location}/{n}" for n in storage.names(location)
            }
        entry = catalog.CatalogEntry(
            definition.schema,
            definition.comment,
            location,
            definition.revision,
            column,
            partitions,
        )
        schema = self.warehouse.full_name
        return catalog.entering(
            self.spark, schema, self.name, entry, replace=bool(old_revision)
        )

    def read(self, without_load: str | None = None) -> DataFrame:
        """Read the table's current rows, optionally excluding one load."""
        if not self.exists:
            raise ValueError(f"{self.full_name} has not been loaded yet")
        self.spark.catalog.refreshTable(self.full_name)
        rows = self.spark.table(self.full_name)
        if without_load is None:
            return rows
        folder = literal(f"/{self._load_column}={without_load}/")
        return rows.filter(f"NOT contains(_metadata.file_path, {folder})")

    def read_with_loads(self) -> DataFrame:
        """Read an unpartitioned table with an added ``load_key`` column."""
        if self.exists and self.definition.partition_by:
            raise ValueError(
                f"{self.full_name} is partitioned; write its partitions as loads"
            )
        key = "substring_index(substring_index(_metadata.file_path, '=', -1), '/', 1)"
        return self.read().withColumn(LOAD_KEY, expr(key))

    @property
    def _load_column(self) -> str:
        return self.definition.partition_by or LOAD_KEY

    def _load_folder(self, key: str | int) -> str:
        return f"{self.location}/{self._load_column}={_validate_folder_name(str(key))}"

    def _require_same_columns(self, rows: DataFrame) -> None:
        diff = set(_get_column_types(rows.schema)) ^ set(
            _get_column_types(self.definition.schema)
        )
        if diff:
            raise ValueError(f"The rows and {self.full_name} differ in {sorted(diff)}")

    def write_load(self, key: str | int, rows: DataFrame, append: bool = False) -> int:
        """Overwrite or append to one load, and return the number of rows written.

        In a partitioned table, each load is a partition and ``key`` is the partition value.
        """
        self._finish_rewrite()
        self._require_same_columns(rows)
        column = self._load_column
        folder = self._load_folder(key)
        metrics = Observation()
        observed_df = rows.drop(column).observe(metrics, expr("count(*) AS rows"))
        if append or not self.warehouse.storage.exists(folder):
            _write(observed_df, folder, "append")
        else:
            _write(
                observed_df.withColumn(column, lit(key)),
                self.location,
                "dynamic",
                column,
            )
            if not metrics.get["rows"]:
                # Dynamic overwrite skips partitions that receive no rows, so clear it explicitly.
                _write(rows.drop(column).limit(0), folder, "static")
        if self.definition.partition_by:
            catalog.add_partitions(
                self.spark, self.full_name, column, {str(key): folder}
            )
        self.spark.catalog.refreshTable(self.full_name)
        return metrics.get["rows"]

    def write_shared_load(
        self, key: str, rows: DataFrame, other: "Table"
    ) -> tuple[int, int]:
        """Write one load to this table and ``other`` in a single job, and return both row counts.

        The tables are stored in sibling ``load_outcome=<value>`` folders, so ``load_outcome``
        routes each row directly to its table. Each table reads only its own columns.
        """
        tables = {table.location.rpartition("=")[2]: table for table in (self, other)}
        parent = self.location.rpartition("/")[0]
        for outcome, table in tables.items():
            if table.location != f"{parent}/{LOAD_OUTCOME}={outcome}":
                raise ValueError(
                    f"{self.full_name} and {other.full_name} share no folder"
                )
            table._finish_rewrite()
        storage = self.warehouse.storage
        metrics = Observation()
        reloaded = [
            name for name in tables if storage.exists(tables[name]._load_folder(key))
        ]
        counts = (
            count_if(col(LOAD_OUTCOME) == outcome).alias(outcome) for outcome in tables
        )
        observed_df = rows.observe(metrics, *counts).withColumn(LOAD_KEY, lit(key))
        _write(
            observed_df,
            parent,
            "dynamic" if reloaded else "append",
            LOAD_OUTCOME,
            LOAD_KEY,
        )
        for outcome, table in tables.items():
            if outcome in reloaded and not metrics.get[outcome]:
                table.write_load(key, table.read().limit(0))
            self.spark.catalog.refreshTable(table.full_name)
        row_count, other_row_count = (metrics.get[outcome] for outcome in tables)
        return row_count, other_row_count

    def append_to_loads(self, rows: DataFrame) -> None:
        """Append each row to the load identified by its ``load_key``."""
        self._finish_rewrite()
        self._require_same_columns(rows.drop(LOAD_KEY))
        _write(rows, self.location, "append", LOAD_KEY)
        self.spark.catalog.refreshTable(self.full_name)

    def replace_partitions(self, rows: DataFrame) -> None:
        """Atomically replace the partitions present in ``rows``, which may read from this table.

        Each partition has two folders. The rows overwrite the inactive one, and committing the
        definition then switches all affected partitions at once.
        """
        self._definition = None
        self._require_same_columns(rows)
        column = self.definition.partition_by
        versions = self.definition.versions
        if versions is None:
            raise ValueError(f"{self.full_name} was not made for merging")
        value_expr = f"coalesce(string({quote(column)}), '{catalog.NULL_PARTITION}')"
        active_in_a = literal_array(
            name for name, version in versions.items() if version == "a"
        )
        inactive_version = expr(
            f"IF(array_contains({active_in_a}, {value_expr}), 'b', 'a')"
        )
        metrics = Observation()
        versioned_df = rows.hint("rebalance", column).withColumn(
            LOAD_KEY, inactive_version
        )
        observed_df = versioned_df.observe(
            metrics, expr(f"collect_set({value_expr}) AS values")
        )
        _write(observed_df, self.location, "dynamic", column, LOAD_KEY)
        partitions = map(_validate_folder_name, metrics.get["values"])
        new_versions = {
            name: "b" if versions.get(name) == "a" else "a" for name in partitions
        }
        self._commit(replace(self.definition, versions={**versions, **new_versions}))

    def rewrite(
        self,
        rows: DataFrame,
        fields: Sequence[Field] | None = None,
        file_bytes: int = TARGET_FILE_BYTES,
    ) -> None:
        """Overwrite the table with ``rows``, which need a ``load_key`` and may read from the table.

        The rows are staged first, and readers use the staged copy while the table folder is
        overwritten with files of about ``file_bytes``. If that step fails, the next write
        completes it. ``rows`` is evaluated more than once.
        """
        storage = self.warehouse.storage
        schema = rows.drop(LOAD_KEY).schema
        with storage.staging_folder(
            self.state_folder, keep_on_failure=True
        ) as staging_folder:
            _write_loads(rows, staged_path := f"{staging_folder}/rows")
            new_definition = replace(
                self.definition, schema=schema, fields=fields or self.fields
            )
            self._commit(replace(new_definition, copy=staged_path))
            self._finish_rewrite(file_bytes)

    def _finish_rewrite(self, file_bytes: int = TARGET_FILE_BYTES) -> None:
        """Complete any pending rewrite by writing the staged rows back to the table folder.

        Runs of adjacent rows are distributed by hash, so files are evenly sized and compress well.
        """
        if not (staged_path := self.definition.copy):
            return
        storage = self.warehouse.storage
        run_hash = expr("xxhash64(_metadata.file_path, _metadata.row_index DIV 1024)")
        rows = self.read_with_loads().withColumn("__run", run_hash)
        large_keys, small_rows = _find_large_loads(rows)
        load_sizes = {
            key: storage.size(f"{staged_path}/{LOAD_KEY}={key}") for key in large_keys
        }

        def repartition(condition: Column, num_files: float) -> DataFrame:
            tasks = max(1, math.ceil(num_files))
            return (
                rows.filter(condition)
                .repartitionByRange(tasks, LOAD_KEY, "__run")
                .drop("__run")
            )

        def write_large_load(key: str) -> None:
            load_df = repartition(col(LOAD_KEY) == key, load_sizes[key] / file_bytes)
            _write(load_df.drop(LOAD_KEY), self._load_folder(key), "append")

        small_bytes = storage.size(staged_path) - sum(load_sizes.values())
        num_files = max(small_bytes / file_bytes, small_rows / MAX_SORTED_ROWS)
        _write(
            repartition(~col(LOAD_KEY).isin(large_keys), num_files),
            self.location,
            "static",
            LOAD_KEY,
        )
        run_concurrently(self.spark, write_large_load, large_keys)
        self._commit(replace(self.definition, copy=None))

    def clear(self) -> None:
        """Truncate the table if it exists."""
        if not self.exists:
            return
        empty_df = self.spark.range(0).withColumn(self._load_column, lit(_WHOLE_TABLE))
        _write(empty_df, self.location, "static", self._load_column)
        if self.definition.partition_by or self.definition.copy:
            versions = None if self.definition.versions is None else {}
            self._commit(replace(self.definition, versions=versions, copy=None))
        self.spark.catalog.refreshTable(self.full_name)


def append_table(rows: DataFrame, table: Table, comment: str = "") -> int:
    """Append rows without deduplicating, matching columns by name. Create the table if needed."""
    table.ensure(Definition(rows.schema, comment))
    if table.definition.partition_by:
        raise ValueError(
            f"{table.full_name} is partitioned; write its partitions as loads"
        )
    return table.write_load(APPEND_PREFIX + uuid.uuid4().hex, rows)


def overwrite_table(rows: DataFrame, table: Table, comment: str = "") -> int:
    """Overwrite the table. Existing rows are kept until all new rows have been computed."""
    table.ensure(Definition(rows.schema, comment))
    previous = table.definition
    load_folders = table.warehouse.storage.names(table.location)
    same_schema = _get_column_types(rows.schema) == _get_column_types(previous.schema)
    is_single_load = set(load_folders) <= {f"{LOAD_KEY}={_WHOLE_TABLE}"}
    if (
        same_schema
        and is_single_load
        and not previous.partition_by
        and not previous.copy
    ):
        return table.write_load(_WHOLE_TABLE, rows)
    with temporary_work(table.spark):
        rows = materialize(rows, "overwrite")
        table.clear()
        table.define(
            Definition(rows.schema, comment or previous.comment, folder=previous.folder)
        )
        return table.write_load(_WHOLE_TABLE, rows)
