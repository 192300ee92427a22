"""Track running daily totals per feed to help detect missing or oversized deliveries."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filequay.functions.cells import is_blank
from filequay.loaders.report import LoadReport
from filequay.operators.reports import union_labelled
from filequay.sinks.tables import Definition, Table, overwrite_table
from filequay.streaming.runner import drain

_KEYS = ("feed", "arrival_day")
_TOTALS = {
    "line_count": "1L",
    "blank_lines": f"bigint({is_blank('line_text')})",
    "byte_count": "octet_length(line_text) + 1L",
}


def _sum_totals(metrics: DataFrame) -> DataFrame:
    return metrics.groupBy(*_KEYS).agg(*(F.sum(name).alias(name) for name in _TOTALS))


def monitor_arrivals(table: Table, feeds: Mapping[str, DataFrame]) -> LoadReport:
    """Maintain line, blank line and byte counts per feed and day from streams of lines.

    Each batch writes its totals to ``<name>_batches``, and these are summed into the table. Late
    data is therefore never dropped, replayed batches are counted once, and a few thousand totals
    do not require a state store in every shuffle partition of a large cluster.
    """
    metrics = union_labelled(feeds, "feed").selectExpr(
        "feed",
        "CAST(arrived_at AS DATE) AS arrival_day",
        *(f"{expr} AS {name}" for name, expr in _TOTALS.items()),
    )
    batch_totals = table.companion("batches")
    batch_totals.ensure(
        Definition(metrics.schema, f"What each batch added to {table.name}.")
    )
    table.ensure(Definition(metrics.schema, "Lines and bytes landed per feed and day."))

    def write_batch(batch: DataFrame, load_key: str) -> tuple[int, int]:
        rows_written = batch_totals.write_load(load_key, _sum_totals(batch))
        overwrite_table(_sum_totals(batch_totals.read()), table)
        return rows_written, 0

    return drain(metrics, table, write_batch, ", ".join(feeds))
