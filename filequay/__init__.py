"""filequay: from delivered files to audited raw tables, on Apache Spark."""

from filequay.loaders.catalogs import load_json_array, load_json_map, refresh_json_map
from filequay.loaders.csv_tables import (
    CsvSettings,
    RefusedSource,
    load_csv,
    load_csv_part,
    load_csv_parts,
    load_csv_tables,
)
from filequay.loaders.discovery import load_unknown_layout
from filequay.loaders.feeds import load_csv_with_quarantine
from filequay.loaders.report import LoadReport
from filequay.loaders.strict_files import load_csv_files_strictly
from filequay.loaders.text_lines import load_new_files, load_xml_lines
from filequay.loaders.upkeep import compact_table, replay_quarantine, widen_types
from filequay.operators.audit import with_audit, with_source_file
from filequay.operators.chunking import select_chunk, split_by_range, split_round_robin
from filequay.operators.documents import (
    assemble_lines,
    explode_json_array,
    explode_json_map,
)
from filequay.operators.numbering import with_row_number
from filequay.operators.records import rows_to_xml
from filequay.operators.reports import (
    counts_by,
    diff_rows,
    preview,
    reconcile_counts,
    row_count,
)
from filequay.plans.conversions import csv_to_jsonl, csv_to_xml_lines, split_csv
from filequay.plans.ingest import run_ingest
from filequay.session import get_session
from filequay.sinks.exports import (
    chunk_paths,
    write_csv,
    write_csv_chunks,
    write_jsonl,
    write_sorted_csv,
    write_xml_lines,
)
from filequay.sinks.tables import (
    Table,
    Warehouse,
    append_table,
    open_table,
    overwrite_table,
)
from filequay.sources.csv_files import read_csv, read_csv_cells
from filequay.sources.files import (
    file_manifest,
    read_documents,
    read_jsonl,
    read_lines,
    read_xml_lines,
)
from filequay.streaming.feeds import stream_csv, stream_json
from filequay.streaming.runner import drain_to_table

__all__ = [
    "CsvSettings",
    "LoadReport",
    "RefusedSource",
    "Table",
    "Warehouse",
    "append_table",
    "assemble_lines",
    "chunk_paths",
    "compact_table",
    "counts_by",
    "csv_to_jsonl",
    "csv_to_xml_lines",
    "diff_rows",
    "drain_to_table",
    "explode_json_array",
    "explode_json_map",
    "file_manifest",
    "get_session",
    "load_csv",
    "load_csv_files_strictly",
    "load_csv_part",
    "load_csv_parts",
    "load_csv_tables",
    "load_csv_with_quarantine",
    "load_json_array",
    "load_json_map",
    "load_new_files",
    "load_unknown_layout",
    "load_xml_lines",
    "open_table",
    "overwrite_table",
    "preview",
    "read_csv",
    "read_csv_cells",
    "read_documents",
    "read_jsonl",
    "read_lines",
    "read_xml_lines",
    "reconcile_counts",
    "refresh_json_map",
    "replay_quarantine",
    "row_count",
    "rows_to_xml",
    "run_ingest",
    "select_chunk",
    "split_by_range",
    "split_csv",
    "split_round_robin",
    "stream_csv",
    "stream_json",
    "widen_types",
    "with_audit",
    "with_row_number",
    "with_source_file",
    "write_csv",
    "write_csv_chunks",
    "write_jsonl",
    "write_sorted_csv",
    "write_xml_lines",
]
