"""Export DataFrames as text files. Each output is a folder that tasks write to in parallel."""

from pyspark.sql import DataFrame

from filequay.formats import CSV_OPTIONS, TIME_OPTIONS
from filequay.operators.numbering import Keys, sort_with_salt
from filequay.operators.records import rows_to_xml
from filequay.storage import Storage

# Limit file size, because small CSV files can be read without a quote-counting pass.
CSV_RECORDS_PER_FILE = 250_000


def _write_csv(df: DataFrame, path: str, *partition_by: str) -> None:
    options = {**CSV_OPTIONS, **TIME_OPTIONS, "maxRecordsPerFile": CSV_RECORDS_PER_FILE}
    if len(df.columns) - len(partition_by) == 1:
        # Spark skips empty lines, so write nulls in single-column output as quoted empty strings.
        options |= {"quoteAll": True}
    writer = df.write.mode("overwrite").partitionBy(list(partition_by))
    writer.options(**options, partitionOverwriteMode="static", lineSep="\n").csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with CSV files, each with a header row.

    Nulls and empty strings remain distinct unless there is only one column.
    """
    _write_csv(df, path)


def write_sorted_csv(df: DataFrame, path: str, order_by: Keys) -> None:
    """Like :func:`write_csv`, but globally sorted ascending when files are read in name order."""
    write_csv(sort_with_salt(df, order_by), path)


def chunk_paths(path: str, parts: int, part_column: str = "part_id") -> list[str]:
    """Return the paths that :func:`write_csv_chunks` uses for chunks 1 to ``parts``."""
    return [f"{path}/{part_column}={part_id}" for part_id in range(1, parts + 1)]


def write_csv_chunks(
    df: DataFrame, path: str, parts: int, part_column: str = "part_id"
) -> list[str]:
    """Overwrite ``path`` with one CSV folder per chunk in a single pass, and return the folders.

    The files omit the partition column. An empty chunk is written as a header-only file.
    """
    _write_csv(df, path, part_column)
    storage = Storage(df.sparkSession)
    paths = chunk_paths(path, parts, part_column)
    for chunk_path in paths:
        if not storage.exists(chunk_path):
            write_csv(df.drop(part_column).limit(0), chunk_path)
    return paths


def write_jsonl(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with JSON Lines files, omitting null fields."""
    df.write.mode("overwrite").options(**TIME_OPTIONS, ignoreNullFields=True).json(path)


def write_xml_lines(df: DataFrame, path: str, escape: bool = True) -> None:
    """Overwrite ``path`` with text files containing one ``<row>`` element per row."""
    rows_to_xml(df, escape=escape).write.mode("overwrite").text(path)
