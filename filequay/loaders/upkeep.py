"""Table maintenance: compaction, type widening and quarantine replay."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import Observation
from pyspark.sql.functions import col, expr, when

from filequay.functions.csv_text import csv_cells
from filequay.functions.sql import quote
from filequay.layout import LOAD_KEY
from filequay.loaders.feeds import TYPE_MISMATCH, check_types, add_feed_audit_columns
from filequay.loaders.report import LoadReport, report
from filequay.operators.audit import CSV_FEED, new_run_id
from filequay.operators.lookup import lookup_side
from filequay.operators.records import with_pushdown_barrier
from filequay.operators.storing import can_widen
from filequay.session import materialize, temporary_work
from filequay.sinks.tables import APPEND_PREFIX, BATCH_PREFIX, TARGET_FILE_BYTES, Table
from filequay.streaming.runner import has_uncommitted_batch

_COMPACTED = "compacted"
_LINE_KEY_COLUMNS = [LOAD_KEY, "source_file", "line_pos"]


def compact_table(table: Table, file_bytes: int = TARGET_FILE_BYTES) -> None:
    """Compact a table into data files of about ``file_bytes`` without changing any values.

    Streaming batches and appends are merged into one load. Other loads keep their keys, so a rerun
    still replaces them. The table stays readable if compaction fails, and streams can resume
    afterwards. A stream that failed mid-batch must be rerun first, since it will rewrite that batch.
    """
    rows = table.read_with_loads()
    if has_uncommitted_batch(table):
        raise RuntimeError(f"The stream of {table.full_name} has a batch to finish")
    is_batch_or_append = col(LOAD_KEY).rlike(f"^({BATCH_PREFIX}|{APPEND_PREFIX})")
    load_key = when(is_batch_or_append, _COMPACTED).otherwise(col(LOAD_KEY))
    table.rewrite(rows.withColumn(LOAD_KEY, load_key), file_bytes=file_bytes)


def widen_types(table: Table, types: Mapping[str, str]) -> None:
    """Widen column types without data loss; ``types`` maps source column names to new types."""
    if unknown := set(types) - {field.source for field in table.fields}:
        raise ValueError(f"{table.full_name} has no columns for {sorted(unknown)}")
    fields, casts = [], {}
    for field in table.fields:
        target_type = types.get(field.source, field.stored_type)
        if target_type != field.stored_type:
            if not can_widen(field.stored_type, target_type):
                raise ValueError(
                    f"{field.source} cannot go from {field.stored_type} to {target_type}"
                )
            field = replace(field, cell_type=target_type, stored_type=target_type)
            casts[field.column] = col(quote(field.column)).cast(target_type)
        fields.append(field)
    if casts:
        table.rewrite(table.read_with_loads().withColumns(casts), fields)


def replay_quarantine(table: Table, run_id: str | None = None) -> LoadReport:
    """Move quarantined CSV records that match the current types into the table, exactly once.

    Records are appended to the load that originally rejected them. Lines already in the table are
    only removed from the quarantine, so an interrupted replay is safe to retry.
    """
    quarantine = table.companion("rejected")
    rejected = quarantine.read_with_loads()
    mismatched = rejected.filter(f"reject_reason = '{TYPE_MISMATCH}'")
    lines = mismatched.selectExpr(
        *_LINE_KEY_COLUMNS, "line_text", "header_names AS names"
    )
    records = with_pushdown_barrier(
        lines, kind="'record'", cells=csv_cells("line_text")
    )
    observation = Observation()
    valid = check_types(records, table.fields, [LOAD_KEY]).filter(
        "reject_reason IS NULL"
    )
    with temporary_work(table.spark):
        valid = materialize(
            valid.observe(observation, expr("count(*) AS lines")), "fitting"
        )
        if observation.get["lines"]:
            valid_keys = lookup_side(valid.select(_LINE_KEY_COLUMNS))
            stored_keys = (
                table.read_with_loads()
                .select(_LINE_KEY_COLUMNS)
                .join(valid_keys, _LINE_KEY_COLUMNS, "left_semi")
            )
            missing = valid.join(
                lookup_side(stored_keys), _LINE_KEY_COLUMNS, "left_anti"
            )
            rows = add_feed_audit_columns(missing, CSV_FEED, run_id or new_run_id())
            table.append_to_loads(
                rows.select(*map(quote, table.definition.schema.names), LOAD_KEY)
            )
            quarantine.rewrite(
                rejected.join(valid_keys, _LINE_KEY_COLUMNS, "left_anti").select(
                    rejected.columns
                )
            )
    return report(table, quarantine.name, rows=observation.get["lines"])
