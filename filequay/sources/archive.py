"""Parquet archive of deliveries, from which the original files can be restored and reloaded.

A CSV file is archived as a table with one string column per header name. A folder of deliveries is
archived as a table of lines: ``file_name``, ``line_pos`` (unique, increasing within a file),
``arrived_at`` and ``line_text``.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, concat, concat_ws, expr, lit, row_number, when

from filequay.functions.paths import (
    DELIVERY_COLUMN,
    FOLDER_SUFFIX,
    CHUNK_COLUMN,
    CHUNK_DIGITS,
    delivery_name,
    escape_glob,
)
from filequay.operators.audit import with_source_file
from filequay.operators.deliveries import with_line_number
from filequay.operators.lookup import lookup_side
from filequay.operators.numbering import with_row_number
from filequay.sinks.exports import write_csv
from filequay.sources.files import BATCH_BYTES, BOM, recursive_reader
from filequay.storage import Storage

LINES_SCHEMA = (
    "line_pos BIGINT, file_name STRING, arrived_at TIMESTAMP_NTZ, line_text STRING"
)

# Larger deliveries are restored in parts of this many lines, one task per part.
LINES_PER_PART = 500_000

# A few megabytes of Parquet form one row group, read by a single task, yet take seconds to parse.
_MIN_SPLIT_BYTES = 4 * 2**20
_MIN_BYTES_PER_TASK = 2**17


def _repartition_if_small(df: DataFrame, path: str) -> DataFrame:
    """Repartition a table that is too small for its scan to use all cores; else return it as is."""
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    size = Storage(spark).size(path)
    tasks = min(cores, size // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(tasks) if tasks > 1 and size < cores * _MIN_SPLIT_BYTES else df
    )


def read_archive(
    spark: SparkSession, archive: str, name: str, spread: bool = False
) -> DataFrame:
    """Read an archived table. Set ``spread`` to parallelize expensive per-row work downstream."""
    path = f"{archive}/{name}.parquet"
    df = spark.read.parquet(escape_glob(path))
    return _repartition_if_small(df, path) if spread else df


def read_archived_lines(
    spark: SparkSession, archive: str, name: str, spread: bool = False
) -> DataFrame:
    """Read archived lines, copying ``file_name`` to ``source_file`` for the line parsers."""
    path = f"{archive}/{name}.parquet"
    lines = spark.read.schema(LINES_SCHEMA).parquet(escape_glob(path))
    lines = _repartition_if_small(lines, path) if spread else lines
    return lines.selectExpr("*", "file_name AS source_file")


def archive_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files in ``folder`` as a table of lines, the input to the delivery reports.

    ``line_pos`` numbers all lines consecutively in file order. ``arrived_at`` is the file's
    modification time.
    """
    raw_df = with_source_file(recursive_reader(spark).text(escape_glob(folder)))
    lines = raw_df.selectExpr(
        f"{delivery_name('source_file')} AS file_name",
        "CAST(_metadata.file_modification_time AS TIMESTAMP_NTZ) AS arrived_at",
        "value AS line_text",
    )
    return with_row_number(lines, column="line_pos").select("line_pos", *lines.columns)


def stream_archived_lines(spark: SparkSession, archive: str, name: str) -> DataFrame:
    """Streaming version of :func:`read_archived_lines` that processes each Parquet file once."""
    reader = spark.readStream.options(
        maxBytesPerTrigger=BATCH_BYTES, maxFileAge="36500d"
    )
    # Using a glob lets the path refer to either a single file or a folder.
    lines = reader.schema(LINES_SCHEMA).parquet(
        f"{escape_glob(archive)}/{{{name}.parquet}}"
    )
    return lines.selectExpr("*", "file_name AS source_file")


def get_archived_arrival_times(lines: DataFrame) -> DataFrame:
    """Return the earliest ``arrived_at`` for each ``file_name``."""
    return lines.groupBy("file_name").agg(expr("min(arrived_at) AS arrived_at"))


def restore_csv(records: DataFrame, path: str, order_by: str | None = None) -> str:
    """Write archived records as CSV. If ``order_by`` is given, sort by that column and drop it."""
    write_csv(records.orderBy(order_by).drop(order_by) if order_by else records, path)
    return path


def restore_deliveries(
    lines: DataFrame,
    folder: str,
    piece_lines: int = LINES_PER_PART,
    exact_bytes: bool = False,
) -> str:
    """Restore archived lines to ``folder`` as deliveries, overwriting any with the same name.

    Readers treat a leading U+FEFF as a UTF-8 byte order mark (BOM). To preserve that character, a
    file or part that starts with it is prefixed with a BOM, unless ``exact_bytes`` is set.
    """
    _Landing.at(lines.sparkSession, folder, piece_lines, exact_bytes).restore(lines)
    return folder


def replay_deliveries(
    lines: DataFrame,
    folder: str,
    cutoffs: Sequence[date],
    piece_lines: int = LINES_PER_PART,
) -> Iterator[int]:
    """Restore files in batches to replay their arrival order, yielding each 1-based batch number.

    Batch ``n`` restores the remaining files that arrived before cutoff ``n``. The final batch
    restores the rest.
    """
    landing = _Landing.at(lines.sparkSession, folder, piece_lines)
    cutoff_flags = [
        f"int(arrived_at >= TIMESTAMP_NTZ '{cutoff}')" for cutoff in cutoffs
    ]
    batch_expr = " + ".join(["1", *cutoff_flags])
    batches = lookup_side(
        get_archived_arrival_times(lines).selectExpr(
            "file_name", f"{batch_expr} AS wave"
        )
    )
    for batch in range(1, len(cutoffs) + 2):
        landing.restore(
            lines.join(batches.filter(col("wave") == batch), "file_name", "left_semi")
        )
        yield batch


@dataclass(frozen=True)
class _Landing:
    """A landing folder where tasks write deliveries directly to their final paths."""

    folder: str
    piece_lines: int
    exact_bytes: bool
    was_empty: bool

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        folder: str,
        piece_lines: int,
        exact_bytes: bool = False,
    ) -> "_Landing":
        return cls(folder, piece_lines, exact_bytes, not Storage(spark).names(folder))

    def restore(self, lines: DataFrame) -> None:
        large_files, num_tasks = _plan_restore_tasks(lines, self.piece_lines)
        pending_df = lines.select("file_name", "line_pos", "line_text")
        if large_files is not None:
            large_df = pending_df.join(large_files, "file_name", "left_semi")
            self._write(
                _with_part_number(large_df, self.piece_lines), num_tasks, CHUNK_COLUMN
            )
            pending_df = pending_df.join(large_files, "file_name", "left_anti")
        self._write(pending_df, num_tasks)

    def _write(self, lines: DataFrame, num_tasks: int, *extra_keys: str) -> None:
        file_keys = [DELIVERY_COLUMN, *extra_keys]
        keyed_df = lines.withColumn(
            DELIVERY_COLUMN, concat("file_name", lit(FOLDER_SUFFIX))
        )
        output_df = keyed_df.repartition(num_tasks, *file_keys)
        if not self.exact_bytes:
            is_first = (
                row_number().over(Window.partitionBy(*file_keys).orderBy("line_pos"))
                == 1
            )
            bom_prefix = when(is_first & col("line_text").startswith(BOM), BOM)
            output_df = output_df.withColumn(
                "line_text", concat_ws("", bom_prefix, "line_text")
            )
        (
            output_df.sortWithinPartitions(*file_keys, "line_pos")
            .select(*file_keys, "line_text")
            .write.mode("append" if self.was_empty else "overwrite")
            .options(
                partitionOverwriteMode="dynamic",
                maxRecordsPerFile=0,
                compression="none",
            )
            .partitionBy(*file_keys)
            .text(self.folder)
        )


def _plan_restore_tasks(
    lines: DataFrame, piece_lines: int
) -> tuple[DataFrame | None, int]:
    """Return the names of files too large for one task (or None) and the number of write tasks."""
    counts = lines.groupBy("file_name").count()
    num_files, largest, total = counts.selectExpr(
        "count(*)", "max(count)", "sum(count)"
    ).first()
    if not num_files:
        return None, 1
    cores = lines.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(min(num_files, cores), total // piece_lines)
    if largest <= piece_lines:
        return None, num_tasks
    return lookup_side(counts.filter(f"count > {piece_lines}").drop("count")), num_tasks


def _with_part_number(lines: DataFrame, piece_lines: int) -> DataFrame:
    """Add each line's zero-based part number within its file."""
    ordered_df = with_row_number(lines, ["file_name", "line_pos"])
    numbered_df = with_line_number(ordered_df, ["file_name"], "rn")
    part_expr = (
        f"lpad(string((line_number - 1) DIV {piece_lines}), {CHUNK_DIGITS}, '0')"
    )
    return numbered_df.selectExpr(*lines.columns, f"{part_expr} AS {CHUNK_COLUMN}")
