"""Streaming upserts that keep the latest record per key."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from filequay.layout import KeyedLayout
from filequay.loaders.merges import (
    RECENCY_COLUMNS,
    create_merge_target,
    merge_into,
    get_latest_changes,
    with_partition_column,
)
from filequay.loaders.report import LoadReport
from filequay.operators.audit import CSV_STREAM, new_run_id
from filequay.operators.lookup import lookup_side
from filequay.operators.records import (
    extract_csv_headers,
    parse_csv_lines,
    select_typed_records,
)
from filequay.operators.series import latest_per_key
from filequay.sinks.tables import Definition, Table
from filequay.streaming.runner import drain


def _update_first_lines(table: Table, lines: DataFrame) -> DataFrame:
    """Persist the first line per file of each new batch, and return all those stored so far.

    This runs before the merge because a file's lines may be spread across batches in any order.
    """
    header_table = table.companion("headers")
    header_table.ensure(
        Definition(
            extract_csv_headers(lines).schema, "The first line per file and batch."
        )
    )
    drain(
        lines,
        header_table,
        lambda batch, load_key: (
            header_table.write_load(load_key, extract_csv_headers(batch)),
            0,
        ),
    )
    return header_table.read()


def _get_batch_headers(batch: DataFrame, first_lines: DataFrame) -> DataFrame:
    """Return the header of each file in a batch, even if it landed after the header pass."""
    batch_first_lines = extract_csv_headers(batch).withColumn("in_batch", lit(True))
    headers = (
        batch_first_lines.unionByName(first_lines, allowMissingColumns=True)
        .groupBy("source_file")
        .agg(
            expr("min(struct(header_pos, names)) AS header"),
            expr("any(in_batch) AS needed"),
        )
    )
    return lookup_side(headers.filter("needed").select("source_file", "header.*"))


def stream_csv_upsert(
    table: Table, lines: DataFrame, layout: KeyedLayout, run_id: str | None = None
) -> LoadReport:
    """Upsert a stream of archived CSV lines into a table with one row per key.

    The latest record by arrival replaces the entire row. The table stores each row's arrival
    order, so a late or replayed batch cannot overwrite a newer record, and no watermark is needed
    to drop late data.
    """
    run_id = run_id or new_run_id()
    first_lines = _update_first_lines(table, lines)
    if not table.exists:
        passthrough = ["source_file", *RECENCY_COLUMNS]
        records = select_typed_records(
            parse_csv_lines(lines, first_lines), layout.types, passthrough
        )
        schema = with_partition_column(records, layout).schema
        comment = "The newest record per key."
        create_merge_target(table, schema, layout, comment)

    def merge_latest(existing: DataFrame, changes: DataFrame) -> DataFrame:
        return latest_per_key(
            existing.unionByName(changes), layout.keys, RECENCY_COLUMNS
        )

    def upsert_batch(batch: DataFrame, load_key: str) -> tuple[int, int]:
        parsed = parse_csv_lines(batch, _get_batch_headers(batch, first_lines))
        changes, rejected_count = get_latest_changes(
            table, parsed, layout, load_key, CSV_STREAM, run_id
        )
        return merge_into(table, changes, layout.keys, merge_latest), rejected_count

    return drain(lines, table, upsert_batch)
