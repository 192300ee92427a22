"""Streaming deduplication for sources that resend lines or entire files."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from filequay.layout import plan_fields
from filequay.loaders.feeds import build_feed_definition, conform_lines, write_lines
from filequay.loaders.report import LoadReport
from filequay.operators.audit import JSON_STREAM, new_run_id
from filequay.operators.lookup import lookup_side
from filequay.operators.records import parse_json_lines
from filequay.session import materialize
from filequay.sinks.tables import Table
from filequay.streaming.runner import drain

RECORD_TEXT = "record_text"
RECORD_HASH = "record_digest"


def _with_record_hash(lines: DataFrame) -> DataFrame:
    hash_expr = f"unhex(sha2(line_text, 256)) AS {RECORD_HASH}"
    return lines.selectExpr("line_text", hash_expr, "source_file")


def stream_distinct_json(
    table: Table, lines: DataFrame, keys: Iterable[str], run_id: str | None = None
) -> LoadReport:
    """Append JSON objects from a stream of lines, deduplicated by exact text against the table.

    A new table has a string column for each of ``keys``, plus the raw line and its SHA-256 hash.
    The stored hashes serve as the deduplication state. Duplicates can arrive arbitrarily late, so
    a state store could never evict a hash either, and it would shuffle all copies of a line to one
    task; here they are deduplicated map-side. Only new lines are parsed, and malformed ones are
    rejected. For a small batch, the hashes are broadcast, so the stored hashes are scanned but not
    shuffled.
    """
    run_id = run_id or new_run_id()
    declared_fields = plan_fields(
        dict.fromkeys(keys, "string"), taken=[RECORD_TEXT, RECORD_HASH]
    )
    fields = table.fields if table.exists else declared_fields

    def parse_and_conform(df: DataFrame) -> DataFrame:
        passthrough = [f"line_text AS {RECORD_TEXT}", RECORD_HASH]
        return conform_lines(
            parse_json_lines(df), fields, keep_empty=True, keep=passthrough
        )

    def write_batch(batch: DataFrame, load_key: str) -> tuple[int, int]:
        deduplicated = materialize(
            _with_record_hash(batch).dropDuplicates([RECORD_HASH]), "distinct"
        )
        batch_hashes = lookup_side(deduplicated.select(RECORD_HASH))
        stored_hashes = table.read(without_load=load_key).select(RECORD_HASH)
        duplicate_hashes = lookup_side(
            stored_hashes.join(batch_hashes, RECORD_HASH, "left_semi")
        )
        new_lines = deduplicated.join(duplicate_hashes, RECORD_HASH, "left_anti")
        return write_lines(
            table, load_key, parse_and_conform(new_lines), JSON_STREAM, run_id
        )

    if not table.exists:
        comment = "Each distinct record of a feed, once."
        table.define(
            build_feed_definition(
                table, parse_and_conform(_with_record_hash(lines)), fields, comment
            )
        )
    return drain(lines, table, write_batch)
