"""Incrementally ingest files from a landing folder into a raw table."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from filequay.layout import Field
from filequay.loaders.feeds import (
    CSV_TYPED,
    JSON_TEXT,
    JSON_TYPED,
    FeedFormat,
    build_feed_definition,
    conform_lines,
    add_feed_audit_columns,
    write_lines,
)
from filequay.loaders.report import LoadReport
from filequay.loaders.text_lines import XML_COMMENT
from filequay.operators.audit import CSV_STREAM, JSON_STREAM, XML_LINES, new_run_id
from filequay.session import temporary_work
from filequay.sinks.tables import Table
from filequay.sources.files import BATCH_BYTES, read_lines, stream_lines
from filequay.streaming.runner import get_checkpoint_folder, drain, drain_to_table

_COMMENT = "Records streamed from landed files, with audit columns."

# The columns that all parsers return.
_PARSED_COLUMN_TYPES = {
    **dict.fromkeys(["source_file", "line_text", "kind"], "string"),
    **dict.fromkeys(["names", "cells"], "array<string>"),
}


@dataclass(frozen=True)
class FeedStream:
    """A feed's source folder, format and target table. All state is stored with the table.

    The first run infers the schema from all existing files and persists it. Fields that appear
    later are rescued into ``extra_fields``, or added as new columns if ``evolve`` is set. A CSV
    stream defers its schema until a run encounters a header.
    """

    table: Table
    folder: str
    feed: FeedFormat
    ingest_mode: str
    hints: Mapping[str, str] | None = None
    evolve: bool = False
    comment: str = _COMMENT

    def run(
        self,
        run_id: str | None = None,
        full_refresh: bool = False,
        files_per_batch: int | None = None,
    ) -> LoadReport:
        """Load the files that have not been processed yet.

        ``full_refresh`` first resets the data, checkpoint and schema together.
        """
        table, run_id = self.table, run_id or new_run_id()
        is_csv = self.feed is CSV_TYPED
        is_new = full_refresh or not table.exists
        if is_new or (is_csv and not table.fields):
            generation = (
                table.definition.generation + full_refresh if table.exists else 0
            )
            # A single batch of all files infers the same schema from headers it reads anyway.
            defer_inference = is_csv and not files_per_batch and self._fits_one_batch()
            self._define(
                [] if defer_inference else self._fields_of_all_files(run_id), generation
            )
        has_checkpoint = table.warehouse.storage.exists(get_checkpoint_folder(table))
        if table.definition.generation and not has_checkpoint:
            # Based on persisted state, so that the next run completes an interrupted refresh.
            table.clear()
            table.companion("rejected").clear()

        def write_batch(lines: DataFrame, load_key: str) -> tuple[int, int]:
            parsed = self.feed.parse(lines)
            if self.evolve or (is_csv and not table.fields):
                self._widen(parsed, run_id)
            conformed = conform_lines(parsed, table.fields, self.feed.keep_empty)
            return write_lines(table, load_key, conformed, self.ingest_mode, run_id)

        lines = stream_lines(table.spark, self.folder, files_per_batch)
        return drain(lines, table, write_batch, self.folder)

    def _fits_one_batch(self) -> bool:
        return self.table.warehouse.storage.size(self.folder) <= BATCH_BYTES

    def _fields_of_all_files(self, run_id: str) -> list[Field]:
        with temporary_work(self.table.spark):
            parsed = self.feed.parse(read_lines(self.table.spark, self.folder))
            return self.feed.find_fields(parsed, (), self.hints, run_id)

    def _define(self, fields: Sequence[Field], generation: int) -> None:
        columns = (
            f"CAST(NULL AS {dtype}) AS {name}"
            for name, dtype in _PARSED_COLUMN_TYPES.items()
        )
        conformed = conform_lines(
            self.table.spark.range(0).selectExpr(*columns), fields
        )
        definition = build_feed_definition(self.table, conformed, fields, self.comment)
        self.table.define(replace(definition, generation=generation))

    def _widen(self, parsed: DataFrame, run_id: str) -> None:
        existing_fields = self.table.fields
        if new_fields := self.feed.find_fields(
            parsed, existing_fields, self.hints, run_id
        ):
            self._define(
                [*existing_fields, *new_fields], self.table.definition.generation
            )


def stream_json(
    table: Table,
    folder: str,
    infer_types: bool = False,
    evolve: bool = False,
    comment: str = _COMMENT,
) -> FeedStream:
    """Create a JSON Lines stream with one column per key, as raw text or with typed numbers."""
    feed = JSON_TYPED if infer_types else JSON_TEXT
    return FeedStream(table, folder, feed, JSON_STREAM, None, evolve, comment)


def stream_csv(
    table: Table,
    folder: str,
    hints: Mapping[str, str] | None = None,
    evolve: bool = False,
    comment: str = _COMMENT,
) -> FeedStream:
    """Create a CSV stream with inferred types, matching columns by name from each file's header."""
    return FeedStream(table, folder, CSV_TYPED, CSV_STREAM, hints, evolve, comment)


def stream_xml_lines(
    table: Table, folder: str, run_id: str | None = None, comment: str = XML_COMMENT
) -> LoadReport:
    """Append the raw lines of unprocessed files to the table's ``xml`` column."""
    lines = stream_lines(table.spark, folder).selectExpr(
        "line_text AS xml", "source_file"
    )
    return drain_to_table(
        add_feed_audit_columns(lines, XML_LINES, run_id or new_run_id()), table, comment
    )
