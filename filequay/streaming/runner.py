"""Run a streaming query until all available data has been processed.

Spark replays a micro-batch after a crash with the same ID and the same files. Using the batch ID
as the load key therefore ensures that every file is loaded exactly once.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from filequay.loaders.report import LoadReport, report
from filequay.session import temporary_work
from filequay.sinks.tables import BATCH_PREFIX, Definition, Table


def get_checkpoint_folder(table: Table) -> str:
    """Return the checkpoint location for the table's stream. Each full refresh uses a new one."""
    return f"{table.state_folder}/checkpoint-{table.definition.generation}"


def has_uncommitted_batch(table: Table) -> bool:
    """Return whether the table's stream has an uncommitted batch that will be replayed."""
    storage = table.warehouse.storage
    folder = get_checkpoint_folder(table)
    started, committed = (
        map(int, storage.names(f"{folder}/{log}")) for log in ("offsets", "commits")
    )
    return max(started, default=-1) > max(committed, default=-1)


def drain(
    stream: DataFrame,
    table: Table,
    store: Callable[[DataFrame, str], tuple[int, int]],
    source: str = "stream",
) -> LoadReport:
    """Pass all currently available data to ``store`` in micro-batches, then stop.

    ``store(batch, load_key)`` returns the number of rows written and lines rejected. It must be
    idempotent for a given load key.
    """
    counts = []

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with temporary_work(table.spark):
            counts.append(store(batch, f"{BATCH_PREFIX}{batch_id}"))

    query = (
        stream.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", get_checkpoint_folder(table))
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    rows_written = sum(rows for rows, _ in counts)
    return report(
        table,
        source,
        rows=rows_written,
        rejected_lines=sum(rejected for _, rejected in counts),
    )


def drain_to_table(stream: DataFrame, table: Table, comment: str = "") -> LoadReport:
    """Append all available data from a stream to the table. Later runs process only new data."""
    table.ensure(Definition(stream.schema, comment))
    return drain(
        stream, table, lambda batch, load_key: (table.write_load(load_key, batch), 0)
    )
