"""Load CSV sources, accepting or rejecting each source as a whole.

The first load sets the table schema from the header names and the declared or inferred types.
Later sources must have the same header. With inferred types, their values must also match the
schema; with declared types, an invalid value is stored as null and its raw text is kept in
``extra_fields``.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from filequay.layout import EXTRA_FIELDS, plan_fields
from filequay.loaders.report import (
    LOADED,
    REFUSED,
    SKIPPED,
    LoadReport,
    log,
    get_load_key,
    report,
    validate_choice,
)
from filequay.operators.audit import CSV_AS_IS, CSV_PARTS, with_audit
from filequay.operators.storing import (
    TYPE_MISMATCH_MESSAGE,
    store_leniently,
    store_strictly,
)
from filequay.session import materialize, run_concurrently, temporary_work
from filequay.sinks.tables import Definition, Table, Warehouse
from filequay.sources.csv_files import (
    HEADER_MISMATCH_MESSAGE,
    parse_csv_cells,
    infer_fields,
    read_csv_records,
    read_header,
)
from filequay.sources.csv_splits import MALFORMED_MESSAGE

# Matches job failures caused by a bad input file rather than by the cluster.
_FILE_ERROR_PATTERN = re.compile(
    rf"(?<=USER_RAISED_EXCEPTION\] )({TYPE_MISMATCH_MESSAGE}|{HEADER_MISMATCH_MESSAGE}|{MALFORMED_MESSAGE}).*"
)

_STARTED = "started"


class RefusedSource(ValueError):
    """Raised when a source is incompatible with its table. None of its rows were written."""


@dataclass(frozen=True)
class CsvSettings:
    """Column type and audit settings for a CSV load.

    ``types`` declares types by header name (``string`` for the rest) instead of inferring them, and
    ``hints`` guide inference (see :func:`~filequay.layout.plan_fields`). ``load_time`` overrides
    the current time, and each entry in ``tags`` becomes an additional audit column.
    """

    types: Mapping[str, str] | None = None
    hints: Mapping[str, str] | None = None
    comment: str = "CSV records as delivered, with audit columns."
    load_time: datetime | None = None
    tags: Mapping[str, object] = field(default_factory=dict)


def _read_with_audit_columns(
    table: Table, path: str, settings: CsvSettings, part_id: int | None = None
) -> DataFrame:
    """Read a source into the table schema with audit columns, creating the table if needed."""
    try:
        header = read_header(table.spark, path)
    except ValueError as exc:
        raise RefusedSource(str(exc)) from exc
    records_df = read_csv_records(table.spark, path, header)
    if table.exists:
        fields = table.fields
        has_hints = any(table_field.keeps_text for table_field in fields)
        lenient = EXTRA_FIELDS in table.definition.schema.names and not has_hints
        expected = [table_field.source for table_field in fields]
        if header.names != expected:
            raise RefusedSource(
                f"The header is {header.names}, but the table expects {expected}"
            )
    elif lenient := settings.types is not None:
        fields = plan_fields(
            [(name, settings.types.get(name, "string")) for name in header.names]
        )
    else:
        fields = infer_fields(records_df, header, path, settings.hints)
    typed_df = (store_leniently if lenient else store_strictly)(
        parse_csv_cells(records_df, header), fields
    )

    mode = CSV_AS_IS
    tags = settings.tags
    partition_by = None
    if part_id is not None:
        mode = CSV_PARTS
        tags = {**tags, "part_id": part_id}
        partition_by = "part_id"
    source_path = table.warehouse.storage.qualified(path)
    audited_df = with_audit(
        typed_df, mode, source_path, load_time=settings.load_time, tags=tags
    )
    table.ensure(Definition(audited_df.schema, settings.comment, fields, partition_by))
    return audited_df


@contextmanager
def _translate_file_errors() -> Iterator[None]:
    try:
        yield
    except (PySparkException, Py4JJavaError) as exc:
        error_match = _FILE_ERROR_PATTERN.search(str(exc))
        if error_match is None:
            raise
        raise RefusedSource(error_match[0].partition(" SQLSTATE")[0]) from exc


def load_csv(
    table: Table,
    path: str,
    on_rerun: str = "replace",
    settings: CsvSettings = CsvSettings(),
) -> LoadReport:
    """Load one source, creating the table if needed. Raises :class:`RefusedSource` if rejected.

    Reloading a path replaces only the rows from that path, or appends to them with
    ``on_rerun="append"``.
    """
    validate_choice("on_rerun", on_rerun, "replace", "append")
    with temporary_work(table.spark), _translate_file_errors():
        df = _read_with_audit_columns(table, path, settings)
        n_written = table.write_load(
            get_load_key(table, path), df, on_rerun == "append"
        )
    return report(table, path, rows=n_written)


def load_csv_part(
    table: Table,
    path: str,
    part_id: int,
    on_rerun: str = "replace",
    settings: CsvSettings = CsvSettings(),
    truncate: bool = False,
) -> LoadReport:
    """Load one part into its own partition. A rejected part is reported and keeps its old rows.

    With ``truncate``, all other parts are deleted once this one passes validation.
    :class:`RefusedSource` is only raised if the table does not exist yet.
    """
    validate_choice("on_rerun", on_rerun, "replace", "append")
    try:
        with temporary_work(table.spark), _translate_file_errors():
            df = _read_with_audit_columns(table, path, settings, part_id)
            if truncate and table.warehouse.storage.names(table.location):
                df = materialize(df, "part")
                table.clear()
            return report(
                table, path, rows=table.write_load(part_id, df, on_rerun == "append")
            )
    except RefusedSource as exc:
        if not table.exists:
            raise
        return report(table, path, REFUSED, reason=str(exc))


def load_csv_parts(
    table: Table,
    paths: Sequence[str],
    on_rerun: str = "replace",
    settings: CsvSettings = CsvSettings(),
) -> list[LoadReport]:
    """Load the parts sequentially; ``part_id`` is the 1-based position in ``paths``.

    A replacement delivery never coexists with the previous one: its first valid part replaces all
    existing parts. A journal records the start of each delivery and the outcome of each part.
    ``on_rerun="resume"`` continues the last delivery: completed parts are skipped, and the rest
    overwrite their partitions.
    """
    validate_choice("on_rerun", on_rerun, "replace", "append", "resume")
    journal = table.journal("parts")
    completed_parts = set()
    supersedes = on_rerun == "replace"
    if on_rerun == "resume":
        on_rerun = "replace"
        for entry in journal.newest_first():
            if entry["status"] == _STARTED:
                supersedes = entry["supersedes"]
                break
            if entry["status"] == LOADED:
                completed_parts.add((entry["part_id"], entry["source"]))
    else:
        journal.append({"status": _STARTED, "supersedes": supersedes})
    reports = []
    for part_id, path in enumerate(paths, start=1):
        if (part_id, path) in completed_parts:
            reports.append(report(table, path, SKIPPED))
            continue
        truncate = supersedes and not completed_parts
        reports.append(
            load_csv_part(table, path, part_id, on_rerun, settings, truncate)
        )
        journal.append({"part_id": part_id, **asdict(reports[-1])})
        if reports[-1].status == LOADED:
            completed_parts.add((part_id, path))
    return reports


def load_csv_tables(
    warehouse: Warehouse, sources: Mapping[str, str], on_rerun: str = "replace"
) -> list[LoadReport]:
    """Concurrently load each source in a ``{table name: path}`` mapping into its own table."""

    def load_table(name: str) -> LoadReport:
        path = sources[name]
        comment = (
            f"Records of {path.rpartition('/')[2]} as delivered, with audit columns."
        )
        return load_csv(
            warehouse.table(name), path, on_rerun, CsvSettings(comment=comment)
        )

    reports = run_concurrently(warehouse.spark, load_table, sources)
    log.info(
        "Tables in %s: %s", warehouse.namespace, ", ".join(warehouse.table_names())
    )
    return reports
