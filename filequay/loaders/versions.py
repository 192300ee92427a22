"""Maintain SCD Type 2 history: every version of each key with its validity interval."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct, when

from filequay.functions.sql import quote
from filequay.layout import KeyedLayout
from filequay.loaders.merges import (
    RECENCY_COLUMNS,
    create_merge_target,
    merge_into,
    with_partition_column,
)
from filequay.loaders.report import LoadReport, report
from filequay.operators.lookup import lookup_side
from filequay.operators.numbering import with_offset_value, with_row_number
from filequay.operators.records import IS_RECORD, select_typed_records
from filequay.session import materialize, temporary_work
from filequay.sinks.tables import Table

_ORDER_COLUMNS = ["valid_from", "line_pos"]


def update_version_history(
    table: Table, parsed: DataFrame, layout: KeyedLayout
) -> LoadReport:
    """Insert new versions from the parsed lines and close the versions they supersede.

    A record starts a new version if it differs from the previous record for its key, using
    null-safe equality. Records with a null key column are dropped. Runs must follow arrival order:
    a line that is not newer than its key's current version is ignored, so reruns are idempotent.
    """
    keys = list(layout.keys)
    records = select_typed_records(
        parsed.filter(IS_RECORD), layout.types, ["source_file", *RECENCY_COLUMNS]
    )
    records = with_partition_column(records, layout).withColumnRenamed(
        "arrived_at", "valid_from"
    )
    if not table.exists:
        rows = records.selectExpr("*", "1L AS version_number", "valid_from AS valid_to")
        create_merge_target(
            table, rows.schema, layout, "Each version of each key, and when it held."
        )

    def merge_versions(stored: DataFrame, changes: DataFrame) -> DataFrame:
        current = stored.filter("valid_to IS NULL").drop("valid_to")
        current_starts = current.select(*keys, struct(*_ORDER_COLUMNS).alias("__since"))
        is_newer = col("__since").isNull() | (struct(*_ORDER_COLUMNS) > col("__since"))
        new_records = (
            changes.join(current_starts, keys, "left").filter(is_newer).drop("__since")
        )
        timeline = current.unionByName(new_records, allowMissingColumns=True)
        return stored.filter("valid_to IS NOT NULL").unionByName(
            _build_versions(timeline, layout)
        )

    with temporary_work(table.spark):
        changes = materialize(records, "changes").dropna(subset=keys)
        return report(
            table, "versions", rows=merge_into(table, changes, keys, merge_versions)
        )


def _build_versions(timeline: DataFrame, layout: KeyedLayout) -> DataFrame:
    """Drop consecutive duplicates per key, then assign ``version_number`` and ``valid_to``.

    Adjacent rows are matched by row number instead of a per-key window, so a hot key cannot
    overload a single task.
    """
    keys = list(layout.keys)
    row_struct = struct(*map(quote, layout.types))
    key_struct = struct(*keys)
    lagged = with_offset_value(
        with_row_number(timeline, keys + _ORDER_COLUMNS), row_struct, -1, "__before"
    )
    version_starts = lagged.filter(~row_struct.eqNullSafe(col("__before"))).drop(
        "rn", "__before"
    )
    numbered = with_row_number(version_starts, keys + _ORDER_COLUMNS)
    version_offset = expr("coalesce(min(version_number), 1) - min(rn) AS __shift")
    key_and_start = struct(key_struct.alias("key"), "valid_from")
    return (
        with_offset_value(numbered, key_and_start, 1, "__next")
        .join(lookup_side(numbered.groupBy(*keys).agg(version_offset)), keys)
        .withColumn("version_number", expr("rn + __shift"))
        .withColumn(
            "valid_to", when(col("__next.key") == key_struct, col("__next.valid_from"))
        )
        .drop("rn", "__shift", "__next")
    )
