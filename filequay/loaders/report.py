"""Load result reporting and shared loader helpers."""

import hashlib
import logging
from dataclasses import dataclass

from filequay.operators.reports import row_count
from filequay.sinks.tables import Table

log = logging.getLogger("filequay")

LOADED = "loaded"
SKIPPED = "skipped"
REFUSED = "refused"


@dataclass(frozen=True)
class LoadReport:
    """The result of loading one source: status, counts and the reason if it was not loaded."""

    table: str
    source: str
    status: str = LOADED
    rows: int = 0
    rejected_lines: int = 0
    skipped_documents: int = 0
    reason: str | None = None


def report(table: Table, source: str, status: str = LOADED, **details) -> LoadReport:
    """Create and log a :class:`LoadReport`. Refused loads are logged as warnings."""
    load_report = LoadReport(table.name, source, status, **details)
    log.log(logging.WARNING if status == REFUSED else logging.INFO, "%s", load_report)
    return load_report


def report_row_count(table: Table) -> int:
    """Log and return the table's row count, which is read from the Parquet footers."""
    num_rows = row_count(table.read()).first().cnt
    log.info("%s holds %d rows", table.name, num_rows)
    return num_rows


def get_load_key(table: Table, path: str) -> str:
    """Hash the fully qualified source path, so that equivalent paths share a load key."""
    return hashlib.sha256(table.warehouse.storage.qualified(path).encode()).hexdigest()[
        :32
    ]


def validate_choice(name: str, value: str, *choices: str) -> None:
    if value not in choices:
        raise ValueError(f"{name} must be one of {', '.join(choices)}, not {value!r}")
