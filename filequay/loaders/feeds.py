"""Load feeds line by line: valid records go to a table, invalid lines to ``<table>_rejected``.

These steps are shared by batch and streaming loads.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from filequay.functions.cells import CELL_TYPES
from filequay.functions.sql import literal_array
from filequay.layout import (
    EXTRA_FIELDS,
    LOAD_OUTCOME,
    REJECTION_COLUMNS,
    Field,
    plan_fields,
)
from filequay.loaders.report import LoadReport, get_load_key, report
from filequay.operators.audit import CSV_FEED, JSON_FEED, new_run_id, with_audit
from filequay.operators.inference import (
    collect_types,
    infer_csv_line_types,
    infer_json_keys,
    infer_json_types,
)
from filequay.operators.records import (
    IS_MALFORMED,
    IS_RECORD,
    parse_csv_lines,
    parse_json_lines,
)
from filequay.operators.storing import map_records_to_fields
from filequay.session import temporary_work
from filequay.sinks.tables import Definition, Table
from filequay.sources.files import parse_csv_files, read_lines

MALFORMED_LINE = "broken_line"
TYPE_MISMATCH = "unfit_cell"
MISSING_KEY = "missing_key"

_STORED, _REJECTED = "stored", "rejected"


@dataclass(frozen=True)
class FeedFormat:
    """Parsing and schema inference settings for a feed format.

    ``keep_empty`` keeps ``''`` distinct from null, for formats that distinguish the two.
    """

    parse: Callable[[DataFrame], DataFrame]
    infer: Callable[[DataFrame], DataFrame]
    keep_empty: bool
    ingest_mode: str

    def find_fields(
        self,
        parsed_df: DataFrame,
        existing_fields: Sequence[Field] = (),
        hints: Mapping[str, str] | None = None,
        run_id: str | None = None,
    ) -> list[Field]:
        """Infer fields for the parsed columns that are not already in ``existing_fields``."""
        existing_names = {field.source for field in existing_fields}
        types = {
            name: inferred_type if inferred_type in CELL_TYPES else "string"
            for name, inferred_type in collect_types(self.infer(parsed_df)).items()
            if name not in existing_names
        }
        return plan_fields(
            types, hints, [field.column for field in existing_fields], run_id
        )


JSON_TEXT = FeedFormat(parse_json_lines, infer_json_keys, True, JSON_FEED)
JSON_TYPED = FeedFormat(parse_json_lines, infer_json_types, True, JSON_FEED)
CSV_TYPED = FeedFormat(parse_csv_files, infer_csv_line_types, False, CSV_FEED)


def conform_lines(
    parsed_df: DataFrame,
    fields: Sequence[Field],
    keep_empty: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Map records and malformed lines to table columns, plus ``line_text`` and ``reject_reason``.

    ``reject_reason`` is null for valid records.
    """
    reason_expr = f"IF({IS_MALFORMED}, '{MALFORMED_LINE}', NULL) AS reject_reason"
    data_lines_df = parsed_df.filter(f"{IS_RECORD} OR {IS_MALFORMED}")
    return map_records_to_fields(
        data_lines_df,
        fields,
        ["source_file", "line_text", reason_expr, *keep],
        keep_empty,
    )


def add_feed_audit_columns(df: DataFrame, mode: str, run_id: str) -> DataFrame:
    """Append the feed audit columns, taking each row's source from its ``source_file``."""
    return with_audit(df, mode, col("source_file"), "source_file", run_id)


def build_feed_definition(
    table: Table, conformed_df: DataFrame, fields: Sequence[Field], comment: str
) -> Definition:
    """Build the definition of the table that :func:`write_lines` writes conformed lines to."""
    records_df = conformed_df.drop(
        *(name for name in REJECTION_COLUMNS if name != "line_pos")
    )
    folder = f"{table.name}/{LOAD_OUTCOME}={_STORED}"
    return Definition(
        add_feed_audit_columns(records_df, "", "").schema,
        comment,
        fields,
        folder=folder,
    )


def _prepare_quarantine(
    table: Table, lines_df: DataFrame, mode: str, run_id: str
) -> tuple[Table, DataFrame]:
    """Ensure ``<name>_rejected`` exists and return it with the lines projected to its schema."""
    columns = [name for name in REJECTION_COLUMNS if name in lines_df.columns]
    audited_df = add_feed_audit_columns(
        lines_df.select(*columns, "source_file"), mode, run_id
    )
    quarantine = table.companion(_REJECTED)
    comment = f"Lines kept out of {table.name}, with the reason."
    folder = table.definition.folder and f"{table.name}/{LOAD_OUTCOME}={_REJECTED}"
    quarantine.ensure(Definition(audited_df.schema, comment, folder=folder))
    return quarantine, audited_df


def quarantine_lines(
    table: Table, load_key: str, rejected_df: DataFrame, mode: str, run_id: str
) -> None:
    """Write rejected lines to ``<name>_rejected`` as one load, skipping any already quarantined."""
    quarantine, audited_df = _prepare_quarantine(table, rejected_df, mode, run_id)
    join_keys = ["source_file", "line_pos", "line_text"]
    quarantine.write_load(
        load_key,
        audited_df.join(quarantine.read(without_load=load_key), join_keys, "left_anti"),
    )


def write_lines(
    table: Table, load_key: str, conformed_df: DataFrame, mode: str, run_id: str
) -> tuple[int, int]:
    """Write conformed lines as one load and return the record and rejected line counts.

    A single write routes each line to its table's folder, avoiding caching, moving or reparsing.
    """
    quarantine, _ = _prepare_quarantine(table, conformed_df, mode, run_id)
    raw_columns = [
        name for name in ("line_text", "header_names") if name in conformed_df.columns
    ]
    routing = {
        name: expr(f"IF(reject_reason IS NULL, NULL, {name})") for name in raw_columns
    }
    routing[LOAD_OUTCOME] = expr(
        f"IF(reject_reason IS NULL, '{_STORED}', '{_REJECTED}')"
    )
    audited_df = add_feed_audit_columns(conformed_df.withColumns(routing), mode, run_id)
    return table.write_shared_load(load_key, audited_df, quarantine)


def load_feed(
    table: Table, folder: str, feed: FeedFormat, types: Mapping[str, str] | None = None
) -> LoadReport:
    """Load all files in ``folder`` in one batch. Reloading the folder replaces its rows.

    A new table uses the declared ``types`` if given, or a schema inferred from all records.
    """
    with temporary_work(table.spark):
        return load_parsed(
            table, folder, feed.parse(read_lines(table.spark, folder)), feed, types
        )


def load_parsed(
    table: Table,
    folder: str,
    parsed_df: DataFrame,
    feed: FeedFormat,
    types: Mapping[str, str] | None = None,
) -> LoadReport:
    """Load a folder whose lines are already parsed; see :func:`load_feed`."""
    run_id = new_run_id()
    load_key = get_load_key(table, folder)
    fields = table.fields
    if not table.exists:
        fields = (
            plan_fields(types) if types else feed.find_fields(parsed_df, run_id=run_id)
        )
    conformed_df = conform_lines(parsed_df, fields, feed.keep_empty)
    comment = "Records of a feed, with their source files."
    table.ensure(build_feed_definition(table, conformed_df, fields, comment))
    n_written, n_rejected = write_lines(
        table, load_key, conformed_df, feed.ingest_mode, run_id
    )
    return report(table, folder, rows=n_written, rejected_lines=n_rejected)


def check_types(
    parsed_df: DataFrame, fields: Sequence[Field], keep: Sequence[str] = ()
) -> DataFrame:
    """Apply :func:`conform_lines` to CSV lines, also rejecting those with a type mismatch.

    ``reject_column`` is the first mismatched column; ``header_names`` allows reparsing the line.
    """
    source_names = literal_array(field.source for field in fields)
    invalid_columns = f"array_intersect(map_keys({EXTRA_FIELDS}), {source_names})"
    reason_expr = f"IF(reject_column IS NULL, reject_reason, '{TYPE_MISMATCH}')"
    return (
        conform_lines(
            parsed_df, fields, keep=["line_pos", "names AS header_names", *keep]
        )
        .withColumn(
            "reject_column",
            expr(f"get(array_intersect(header_names, {invalid_columns}), 0)"),
        )
        .withColumn("reject_reason", expr(reason_expr))
    )


def load_csv_with_quarantine(
    table: Table,
    lines_df: DataFrame,
    types: Mapping[str, str],
    load_key: str = "all",
    run_id: str | None = None,
) -> LoadReport:
    """Load the CSV lines that match the table's types under ``load_key`` and quarantine the rest.

    A new table uses the declared ``types``. ``lines_df`` must have ``source_file``, ``line_pos``
    and ``line_text``. Each non-blank line after a header ends up in exactly one of the two tables.
    """
    fields = table.fields or plan_fields(types)
    with temporary_work(table.spark):
        conformed_df = check_types(parse_csv_lines(lines_df), fields)
        comment = "CSV records that fit their declared types."
        table.ensure(build_feed_definition(table, conformed_df, fields, comment))
        n_written, n_rejected = write_lines(
            table, load_key, conformed_df, CSV_FEED, run_id or new_run_id()
        )
    return report(table, load_key, rows=n_written, rejected_lines=n_rejected)
