"""Upsert revised records into a stored table by key.

The partition column is derived from the key, for example the month of a period. A merge rewrites
only the partitions that contain changed rows. New partition versions are written alongside the
active ones and committed atomically, so a failed merge leaves the table unchanged.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, struct, when
from pyspark.sql.types import StructType

from filequay.functions.sql import quote
from filequay.layout import KeyedLayout
from filequay.loaders.feeds import MALFORMED_LINE, MISSING_KEY, quarantine_lines
from filequay.loaders.report import LoadReport, report
from filequay.operators.audit import JSON_FEED, new_run_id
from filequay.operators.lookup import broadcast_if_small, row_size_expr
from filequay.operators.records import IS_MALFORMED, IS_RECORD, select_typed_records
from filequay.operators.reports import diff_rows
from filequay.operators.series import latest_per_key
from filequay.session import materialize, temporary_work
from filequay.sinks.tables import Definition, Table

# Ordering columns for deduplication: the line with the greatest values is the latest for its key.
RECENCY_COLUMNS = ("arrived_at", "line_pos")


def with_partition_column(df: DataFrame, layout: KeyedLayout) -> DataFrame:
    return df.withColumn(layout.partition_by, expr(layout.partition_value))


def create_merge_target(
    table: Table, schema: StructType, layout: KeyedLayout, comment: str
) -> None:
    """Create an empty target table for :func:`merge_into`."""
    table.define(
        Definition(schema, comment, partition_by=layout.partition_by, versions={})
    )


def get_latest_changes(
    table: Table,
    parsed: DataFrame,
    layout: KeyedLayout,
    load_key: str,
    mode: str,
    run_id: str,
) -> tuple[DataFrame, int]:
    """Return the latest record per key in the parsed lines, and the number of rejected lines.

    Malformed lines and records with a null key column are quarantined in ``<table>_rejected``
    under ``load_key``.
    """
    lineage_columns = ["source_file", *RECENCY_COLUMNS]
    has_null_key = " OR ".join(f"{quote(name)} IS NULL" for name in layout.keys)
    reject_reason = f"CASE WHEN __broken THEN '{MALFORMED_LINE}' WHEN {has_null_key} THEN '{MISSING_KEY}' END"
    data_lines = parsed.filter(f"{IS_RECORD} OR {IS_MALFORMED}").withColumn(
        "__broken", expr(IS_MALFORMED)
    )
    lines = (
        select_typed_records(
            data_lines, layout.types, [*lineage_columns, "line_text", "__broken"]
        )
        .withColumn("reject_reason", expr(reject_reason))
        .withColumn("line_text", expr("IF(reject_reason IS NULL, NULL, line_text)"))
        .withColumn("__alone", expr("IF(reject_reason IS NULL, NULL, line_pos)"))
    )
    # Each rejected line has a unique grouping key, so one pass yields valid and rejected rows.
    observation = Observation()
    latest = latest_per_key(lines, [*layout.keys, "__alone"], RECENCY_COLUMNS)
    latest = materialize(
        latest.observe(observation, expr("count(reject_reason) AS lines")), "changes"
    )
    quarantine_lines(
        table, load_key, latest.filter("reject_reason IS NOT NULL"), mode, run_id
    )
    records = latest.filter("reject_reason IS NULL").select(
        *map(quote, layout.types), *lineage_columns
    )
    return with_partition_column(records, layout), observation.get["lines"]


def _require_all_partitions(table: Table) -> None:
    """Raise if a partition is missing from storage; Spark would silently read it as empty."""
    column = table.definition.partition_by
    existing = table.warehouse.storage.names(table.location)
    if missing := sorted(
        {f"{column}={value}" for value in table.definition.versions} - set(existing)
    ):
        raise RuntimeError(
            f"{table.full_name} has lost {missing}; restore them before merging"
        )


def merge_into(
    table: Table,
    changes: DataFrame,
    keys: Sequence[str],
    resolve: Callable[[DataFrame, DataFrame], DataFrame],
) -> int:
    """Upsert ``changes`` into the table by key and return the number of rows in ``changes``.

    ``resolve(matched stored rows, changes)`` returns the replacement rows. The changed keys are
    broadcast if they are small enough. ``changes`` is evaluated several times.
    """
    _require_all_partitions(table)
    keys = list(keys)
    partition_column = table.definition.partition_by
    changed_keys = changes.select(*keys)
    change_count, key_bytes, partitions = changes.selectExpr(
        "count(*)",
        f"sum({row_size_expr(changed_keys.schema)})",
        f"collect_set({quote(partition_column)})",
    ).first()
    if not change_count:
        return 0
    changed_keys = broadcast_if_small(changed_keys, key_bytes)
    target = table.read()
    with temporary_work(table.spark):
        pruned = target.filter(col(partition_column).isin(partitions))
        matched = materialize(pruned.join(changed_keys, keys, "left_semi"), "contested")
        resolved = materialize(resolve(matched, changes), "resolved")
        (changed_partitions,) = (
            diff_rows(matched, resolved).select(collect_set(partition_column)).first()
        )
        if changed_partitions:
            merged = target.join(changed_keys, keys, "left_anti").unionByName(resolved)
            table.replace_partitions(
                merged.filter(col(partition_column).isin(changed_partitions))
            )
    return change_count


def write_history(table: Table, history: DataFrame, layout: KeyedLayout) -> None:
    """Create a table for :func:`merge_revisions` from typed records, all marked ``kept``."""
    if table.exists and table.definition.versions != {}:
        raise ValueError(f"{table.full_name} already holds a history")
    labeled = history.selectExpr(
        "*", "'kept' AS merge_action", "string(NULL) AS source_file"
    )
    rows = with_partition_column(labeled, layout)
    create_merge_target(
        table, rows.schema, layout, "A series with the revisions of its feed merged in."
    )
    table.replace_partitions(rows)


def merge_revisions(table: Table, parsed: DataFrame, layout: KeyedLayout) -> LoadReport:
    """Upsert the latest parsed record for each key, replacing all stored rows with that key.

    ``merge_action`` is ``updated`` for existing keys and ``inserted`` for new ones. Other rows are
    unchanged. Merging the same lines again rewrites no partitions and quarantines no more lines.
    """
    run_id, keys = new_run_id(), list(layout.keys)
    row_struct = struct(*map(quote, layout.types), "source_file")

    def assign_merge_action(stored: DataFrame, latest: DataFrame) -> DataFrame:
        existing = stored.groupBy(*keys).agg(
            F.max(row_struct).alias("__row"), F.max("merge_action").alias("__action")
        )
        action = (
            when(col("__action").isNull(), "inserted")
            .when(row_struct.eqNullSafe(col("__row")), col("__action"))
            .otherwise("updated")
        )
        labeled = latest.join(existing, keys, "left").withColumn("merge_action", action)
        return labeled.drop(*RECENCY_COLUMNS, "__row", "__action")

    with temporary_work(table.spark):
        changes, rejected_count = get_latest_changes(
            table, parsed, layout, run_id, JSON_FEED, run_id
        )
        merged_count = merge_into(table, changes, keys, assign_merge_action)
    return report(table, run_id, rows=merged_count, rejected_lines=rejected_count)
