"""Read CSV files whose quoted cells may contain commas, quotes and line breaks.

A source is a single file or a folder of files with the same header. Records are delimited by line
endings outside quotes. A small file is split into records by one task and a large file by many.
Both are then validated and parsed by the same expressions, so file size affects neither the rows
returned nor which input is rejected.
"""

import csv
import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from filequay.functions.csv_text import csv_cells, split_csv_records, csv_values
from filequay.functions.paths import COMPRESSED_FILE_PATTERN, escape_glob
from filequay.functions.sql import literal, literal_array, quote
from filequay.layout import MAX_COLUMNS, Field, plan_fields, make_names_unique
from filequay.operators.storing import store_strictly
from filequay.sources.csv_splits import MALFORMED_MESSAGE, read_records_by_split
from filequay.sources.csv_types import compute_type_masks, sample_column_types
from filequay.sources.files import recursive_reader, read_whole_files
from filequay.storage import Storage

# Maximum bytes of a CSV file that one task holds at once. Affects the plan, never the result.
LARGE_FILE_SETTING = "spark.filequay.largeCsvBytes"
DEFAULT_LARGE_FILE = 32 * 2**20

# Error message prefix for a file with a mismatched header.
HEADER_MISMATCH_MESSAGE = "The CSV header differs"

_ASSUMED_COMPRESSION = 50
_HEADER_SIZES = (2**13, 2**22)
_FIRST_RECORD_PATTERN = re.compile(r'((?:"[^"]*+"|[^"\r\n])*+)(\r\n|\n|\r|\Z)')


@dataclass(frozen=True)
class Header:
    """A CSV header: the column names exactly as written, the raw text, and the line ending."""

    names: list[str]
    text: str
    line_end: str


def read_header(spark: SparkSession, path: str) -> Header:
    """Read the header from the first bytes of one file, without running a Spark job."""
    storage = Storage(spark)
    file = next(storage.data_files(path), None)
    if file is None:
        raise ValueError(f"There is no CSV file with a header at {path}")
    for size in _HEADER_SIZES:
        head = storage.head(file, size)
        text = head.decode("utf-8-sig", errors="replace")
        match = _FIRST_RECORD_PATTERN.match(text)
        if match and match[1] and (match.end() < len(text) or len(head) < size):
            return Header(next(csv.reader([match[1]])), match[1], match[2] or "\n")
    raise ValueError(f"{file} does not start with a CSV header")


def _has_large_file(spark: SparkSession, path: str) -> bool:
    limit = int(spark.conf.get(LARGE_FILE_SETTING, str(DEFAULT_LARGE_FILE)))
    storage = Storage(spark)
    is_compressed = re.search(COMPRESSED_FILE_PATTERN, next(storage.data_files(path)))
    if storage.size(path) * (_ASSUMED_COMPRESSION if is_compressed else 1) <= limit:
        return False
    size_factor = (
        f"IF(path RLIKE {literal(COMPRESSED_FILE_PATTERN)}, {_ASSUMED_COMPRESSION}, 1)"
    )
    files = recursive_reader(spark).format("binaryFile").load(escape_glob(path))
    return not files.filter(f"length * {size_factor} > {limit}").isEmpty()


def read_csv_records(spark: SparkSession, path: str, header: Header) -> DataFrame:
    """Read the raw text of each ``record``, validating and dropping each file's header.

    Empty lines are skipped, except in a single-column source, where they represent an empty cell.
    """
    if _has_large_file(spark, path):
        records = read_records_by_split(spark, path, header.line_end)
    else:
        explode = f"posexplode({split_csv_records('value', header.line_end)}) AS (place, record)"
        exploded_df = read_whole_files(spark, path).selectExpr(explode)
        records = exploded_df.selectExpr("record", "place = 0 AS is_first")
    header_matches = f"{csv_cells('record')} = {literal_array(header.names)}"
    error_expr = (
        f"raise_error(concat('{HEADER_MISMATCH_MESSAGE}: ', left(record, 200)))"
    )
    is_data = "record <> ''" if len(header.names) > 1 else "true"
    valid_df = records.filter(
        f"IF(is_first, IF({header_matches}, false, {error_expr}), {is_data})"
    )
    return valid_df.drop("is_first")


def _checked_cells(
    records: DataFrame, header: Header, split: Callable[[str], str], *keep: str
) -> DataFrame:
    error_expr = f"raise_error(concat('{MALFORMED_MESSAGE}: ', left(record, 200)))"
    return records.selectExpr(
        "record", f"{split('record')} AS cells", *keep
    ).selectExpr(
        f"IF(size(cells) = {len(header.names)}, cells, {error_expr}) AS cells", *keep
    )


def parse_csv_cells(records: DataFrame, header: Header, *keep: str) -> DataFrame:
    """Split each ``record`` into one string column per header name. Empty cells become null."""
    columns = (
        f"IF(cells[{index}] = '', NULL, cells[{index}]) AS {quote(name)}"
        for index, name in enumerate(make_names_unique(header.names))
    )
    return _checked_cells(records, header, csv_cells, *keep).selectExpr(*columns, *keep)


def read_csv_cells(
    spark: SparkSession, path: str, header: Header | None = None
) -> DataFrame:
    """Read a CSV source as one string column per header name. Empty cells become null.

    The job fails on a mismatched header, a record with the wrong number of cells, or a quote that
    neither encloses a cell nor is escaped by doubling inside one.
    """
    header = header or read_header(spark, path)
    return parse_csv_cells(read_csv_records(spark, path, header), header)


def read_csv_chunks(
    spark: SparkSession, path: str, part_column: str = "part_id"
) -> DataFrame:
    """Read all CSV chunks in a folder, adding the chunk number as the last column."""
    chunk_id = "substring_index(substring_index(_metadata.file_path, '=', -1), '/', 1)"
    return read_csv_cells(spark, path).selectExpr(
        "*", f"int({chunk_id}) AS {quote(part_column)}"
    )


def infer_fields(
    records: DataFrame,
    header: Header,
    path: str,
    hints: Mapping[str, str] | None = None,
) -> list[Field]:
    """Infer a field per header name, using the first type that fits all its values at ``path``."""
    if (num_columns := len(header.names)) > MAX_COLUMNS:
        raise ValueError(
            f"The files name more than {MAX_COLUMNS} columns, too many for a table"
        )
    sample = sample_column_types(records, num_columns, path)
    unmatched_df = _checked_cells(
        records.filter(sample.may_widen("record")), header, csv_cells
    )
    types = sample.types(compute_type_masks(unmatched_df, num_columns))
    return plan_fields(list(zip(header.names, types)), hints)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a CSV source using ``schema``, or infer the types from all values if none is given.

    The schema must list the header's columns in order. With a schema, only unquoted empty cells
    are null, quoted empty cells are ``''``, and a value that cannot be cast fails the job.
    """
    header = read_header(spark, path)
    if schema is None:
        records = read_csv_records(spark, path, header)
        cells = parse_csv_cells(records, header)
        return store_strictly(cells, infer_fields(records, header, path)).toDF(
            *cells.columns
        )
    names = [name.lower() for name in make_names_unique(header.names)]
    if names != [name.lower() for name in schema.names]:
        raise ValueError(
            f"{HEADER_MISMATCH_MESSAGE}: {header.names} in place of {schema.names}"
        )

    def cast(cell: str, data_type: str) -> str:
        fallback = f"IF({cell} <> '', raise_error(concat('{MALFORMED_MESSAGE}: ', {cell})), NULL)"
        return f"coalesce(try_cast({cell} AS {data_type}), {fallback})"

    columns = (
        cast(f"cells[{i}]", field.dataType.simpleString())
        for i, field in enumerate(schema)
    )
    cells = _checked_cells(read_csv_records(spark, path, header), header, csv_values)
    return cells.selectExpr(*columns).toDF(*schema.names)
