"""Load raw text lines, so that no source data is lost in parsing."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, expr

from filequay.loaders.report import (
    LOADED,
    SKIPPED,
    LoadReport,
    get_load_key,
    report,
    validate_choice,
)
from filequay.operators.audit import XML_LINES, new_run_id, with_audit
from filequay.operators.chunking import select_chunk, split_round_robin
from filequay.session import materialize
from filequay.sinks.tables import Definition, Table
from filequay.sources.files import file_manifest, read_lines

# Maximum number of new files per batch, since each scan needs an explicit list of paths.
FILES_PER_LOAD = 20_000

XML_COMMENT = "XML lines as delivered, unparsed, with audit columns."


def _read_lines_with_audit_columns(
    table: Table, paths: str | Sequence[str], run_id: str, comment: str
) -> DataFrame:
    lines = read_lines(table.spark, paths, "xml").select("xml", "source_file")
    rows = with_audit(lines, XML_LINES, col("source_file"), "source_file", run_id)
    table.ensure(Definition(rows.schema, comment))
    return rows


def load_xml_lines(
    table: Table,
    path: str,
    on_rerun: str = "replace",
    run_id: str | None = None,
    comment: str = XML_COMMENT,
) -> LoadReport:
    """Load every line at ``path`` into the ``xml`` column, including blank and malformed lines.

    Reloading a path replaces its rows or, with ``on_rerun="append"``, appends them under the new
    run id.
    """
    validate_choice("on_rerun", on_rerun, "replace", "append")
    rows = _read_lines_with_audit_columns(table, path, run_id or new_run_id(), comment)
    rows_written = table.write_load(
        get_load_key(table, path), rows, on_rerun == "append"
    )
    return report(table, path, rows=rows_written)


def load_new_files(
    table: Table,
    folder: str,
    run_id: str | None = None,
    files_per_load: int = FILES_PER_LOAD,
    comment: str = XML_COMMENT,
) -> DataFrame:
    """Incrementally load lines from new files in ``folder`` without opening already loaded files.

    Returns the folder's manifest with a ``status`` per file, ``loaded`` or ``skipped``. Loaded
    files are tracked in the ``<name>_files`` table. A batch of files is committed once it is
    recorded in the journal; until then a rerun overwrites its lines and tracking entries.
    """
    run_id = run_id or new_run_id()
    files_table = table.companion("files")
    journal = table.journal("file-groups")
    manifest = file_manifest(table.spark, folder)
    files_table.ensure(
        Definition(manifest.schema, f"The files whose lines {table.name} holds.")
    )
    if not table.exists:
        _read_lines_with_audit_columns(table, folder, run_id, comment)

    next_key = len(journal) + 1
    loaded_files = files_table.read(without_load=str(next_key)).selectExpr(
        "file_path", "true AS known"
    )
    observation = Observation()
    listing = materialize(
        manifest.join(loaded_files, "file_path", "left")
        .selectExpr(*manifest.columns, f"IF(known, '{SKIPPED}', '{LOADED}') AS status")
        .observe(observation, expr(f"count_if(status = '{LOADED}') AS new_files")),
        "listing",
    )
    new_files = listing.filter(f"status = '{LOADED}'").drop("status")
    num_groups = math.ceil(observation.get["new_files"] / files_per_load)
    for load_key, files in enumerate(
        _split_into_groups(new_files, num_groups), start=next_key
    ):
        paths = [row.file_path for row in files.select("file_path").collect()]
        rows_written = table.write_load(
            load_key, _read_lines_with_audit_columns(table, paths, run_id, comment)
        )
        files_table.write_load(load_key, files)
        journal.append({"run_id": run_id, "files": len(paths), "rows": rows_written})
        report(table, folder, rows=rows_written)
    return listing


def _split_into_groups(files: DataFrame, num_groups: int) -> list[DataFrame]:
    if num_groups <= 1:
        return [files] * num_groups
    chunked = split_round_robin(files, num_groups, ["file_path"])
    return [select_chunk(chunked, group) for group in range(1, num_groups + 1)]
