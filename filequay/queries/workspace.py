"""Isolated workspaces for jobs that read from the archive."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from filequay.functions.paths import delivery_name
from filequay.functions.sql import literal
from filequay.plans import housing
from filequay.session import run_concurrently, new_work_folder
from filequay.sinks.tables import Table, Warehouse
from filequay.sources.archive import (
    read_archive,
    read_archived_lines,
    replay_deliveries,
    restore_csv,
    restore_deliveries,
)
from filequay.storage import Storage

# Archive tables that store raw text lines.
COUNTY_LINES = "county_json_lines"
STATE_LINES = "state_xml_lines"
NEIGHBORHOOD_LINES = "neighborhood_csv_lines"
CATALOG_LINES = "metadata_lines"
FEEDS = (COUNTY_LINES, STATE_LINES, NEIGHBORHOOD_LINES)

# Column that records the original row order of the archived zip series.
POSITION_COLUMN = "row_pos"

# Cutoff dates that split a delivery replay into batches.
NEW_YEAR = date(2023, 1, 1)
MID_YEAR = date(2023, 7, 1)

_FOLDERS = {
    NEIGHBORHOOD_LINES: housing.NEIGHBORHOOD_FOLDER,
    CATALOG_LINES: housing.CATALOG_FOLDER,
}


def as_file_name(column: str) -> str:
    """Return a select expression that replaces the paths in a column with delivery file names."""
    return f"{delivery_name(column)} AS {column}"


def read_cells(
    spark: SparkSession, archive: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Return archived CSV sources keyed by name, without the row position column."""
    names = list(names)
    dfs = run_concurrently(
        spark, lambda name: read_archive(spark, archive, name), names
    )
    return {name: df.drop(POSITION_COLUMN) for name, df in zip(names, dfs)}


class Workspace:
    """A per-job folder in the shared work folder, for restored sources, outputs and a namespace.

    The folder is not deleted, because the job's result DataFrame reads from it. If the result reads
    only tables, use the workspace as a context manager to remove sources and outputs on exit.
    """

    def __init__(self, spark: SparkSession, archive: str):
        self.spark = spark
        self.archive = archive
        self.folder = new_work_folder(spark, "job")
        self.source = f"{self.folder}/source"
        self.output = f"{self.folder}/output"
        self.tables = f"{self.folder}/tables"
        self.namespace = f"raw_{self.folder.rpartition('-')[2]}"
        self._cleanup = ExitStack()

    def __enter__(self) -> "Workspace":
        staging_dir = self._cleanup.enter_context(
            Storage(self.spark).staging_folder(self.folder)
        )
        self.source, self.output = f"{staging_dir}/source", f"{staging_dir}/output"
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._cleanup.close()

    @cached_property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.namespace, self.tables)

    def table(self, name: str) -> Table:
        """Return a new table handle that starts from persisted state only."""
        return self.warehouse.table(name)

    def csv(self, name: str) -> str:
        """Restore a CSV source and return its path."""
        position_column = POSITION_COLUMN if name == "zip_series" else None
        records_df = read_archive(
            self.spark, self.archive, name, spread=position_column is None
        )
        return restore_csv(records_df, f"{self.source}/{name}.csv", position_column)

    def csvs(self, names: Sequence[str]) -> dict[str, str]:
        """Restore several CSV sources concurrently and return their paths keyed by name."""
        return dict(zip(names, run_concurrently(self.spark, self.csv, names)))

    def landing(self, name: str) -> str:
        """Return the landing folder for an archived feed."""
        return f"{self.source}/{_FOLDERS.get(name, name)}"

    def deliveries(self, name: str, name_prefix: str = "") -> str:
        """Restore a feed's files, optionally filtered by name prefix, and return their folder."""
        lines_df = read_archived_lines(self.spark, self.archive, name)
        if name_prefix:
            lines_df = lines_df.filter(f"startswith(file_name, {literal(name_prefix)})")
        return restore_deliveries(lines_df, self.landing(name))

    def waves(self, name: str, *cutoffs: date) -> Iterator[int]:
        """Replay a feed's files in arrival order, split at ``cutoffs``, yielding batch numbers."""
        lines_df = read_archived_lines(self.spark, self.archive, name)
        return replay_deliveries(lines_df, self.landing(name), cutoffs)

    def all_sources(self) -> str:
        """Restore every source for the full ingestion pipeline and return the source folder."""

        def restore_source(name: str) -> str:
            return self.deliveries(name) if name in _FOLDERS else self.csv(name)

        run_concurrently(self.spark, restore_source, [*housing.CSV_SOURCES, *_FOLDERS])
        return self.source
