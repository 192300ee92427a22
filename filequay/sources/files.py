"""Read landed files as lines, documents or typed rows, and list their metadata.

A path is a file or a folder; folders are read recursively. Paths are treated literally, never as
glob patterns. As elsewhere in Spark, names that start with ``_`` or ``.`` are ignored.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql.functions import array_except, expr, lit
from pyspark.sql.types import StructType

from filequay.functions.cells import try_cast_cell
from filequay.functions.paths import (
    delivery_entry,
    delivery_name,
    delivery_path,
    escape_glob,
    first_piece,
    is_continuation_chunk,
    is_chunk,
)
from filequay.functions.sql import literal, matches, quote
from filequay.functions.xml_text import ANY_NAME_PATTERN
from filequay.operators.audit import with_source_file
from filequay.operators.lookup import lookup_side
from filequay.operators.records import (
    IS_RECORD,
    extract_csv_headers,
    parse_csv_lines,
    parse_xml_lines,
    select_text_records,
)
from filequay.session import pin_file_splits
from filequay.storage import Storage

# Approximate micro-batch size, which limits how much data is reprocessed after a failure.
BATCH_BYTES = 512 * 2**30

# Byte order mark. At the start of a file it identifies the encoding and is not part of the text.
BOM = "\ufeff"


def recursive_reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.option("recursiveFileLookup", "true")


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each file into a single ``value``, stripping any leading BOM."""
    text_expr = f"IF(startswith(value, '{BOM}'), substr(value, 2), value) AS value"
    return (
        recursive_reader(spark)
        .text(escape_glob(path), wholetext=True)
        .selectExpr(text_expr)
    )


def _select_line_columns(df: DataFrame, column: str) -> DataFrame:
    return with_source_file(df).selectExpr(
        f"value AS {quote(column)}",
        "source_file",
        "_metadata.file_block_start AS split_start",
    )


def read_lines(
    spark: SparkSession, paths: str | Sequence[str], column: str = "line_text"
) -> DataFrame:
    """Return one row per line with its text, ``source_file`` and ``split_start`` offset.

    LF, CR and CRLF all end a line. Empty lines are read as ``''``. A UTF-8 BOM is stripped.
    """
    pin_file_splits(spark)
    paths = [paths] if isinstance(paths, str) else paths
    return _select_line_columns(
        recursive_reader(spark).text(list(map(escape_glob, paths))), column
    )


def stream_lines(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines like :func:`read_lines`, processing each path once regardless of file age."""
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    return _select_line_columns(reader.text(escape_glob(folder)), "line_text")


def parse_csv_files(lines: DataFrame) -> DataFrame:
    """Parse CSV lines that have no line numbers, using the header of each delivery.

    The header is the first line scanned in a file's first split. If a batch contains only
    continuation chunks of a delivery, the header is read from its first chunk.
    """

    def with_line_position(df: DataFrame) -> DataFrame:
        return df.selectExpr("*", "monotonically_increasing_id() AS line_pos")

    def get_first_lines(df: DataFrame) -> DataFrame:
        return extract_csv_headers(with_line_position(df).filter("split_start = 0"))

    delivery = delivery_path("source_file")
    is_continuation = is_continuation_chunk("source_file")
    observation = Observation()
    continued = expr(f"collect_set(IF({is_continuation}, {delivery}, NULL))")
    is_first_chunk = f"{is_chunk('source_file')} AND NOT {is_continuation}"
    started = expr(f"collect_set(IF({is_first_chunk}, {delivery}, NULL))")
    first_lines = get_first_lines(lines).observe(
        observation, array_except(continued, started).alias("headless")
    )
    headers = lookup_side(first_lines.filter(f"NOT {is_continuation}"))
    if headerless_paths := observation.get["headless"]:
        missing_headers = get_first_lines(
            read_lines(lines.sparkSession, list(map(first_piece, headerless_paths)))
        )
        headers = lookup_side(
            headers.union(missing_headers.withColumn("header_pos", lit(-1)))
        )
    headers = headers.selectExpr(f"{delivery} AS __delivery", "header_pos", "names")
    indexed_lines = with_line_position(lines).selectExpr(
        "*", f"{delivery} AS __delivery"
    )
    return parse_csv_lines(indexed_lines, headers, "__delivery").drop(
        "line_pos", "__delivery"
    )


def read_documents(spark: SparkSession, path: str, name_prefix: str = "") -> DataFrame:
    """Return one row per delivery with ``file_name``, ``source_path`` and ``document``.

    Only deliveries whose name starts with ``name_prefix`` are opened. Only chunked deliveries are
    shuffled, to concatenate their chunks.
    """
    documents = (
        with_source_file(read_whole_files(spark, path))
        .selectExpr(
            f"{delivery_name('source_file')} AS file_name",
            "source_file AS source_path",
            "value AS document",
        )
        .filter(f"startswith(file_name, {literal(name_prefix)})")
    )
    sorted_chunks = "sort_array(collect_list(struct(source_path, document)))"
    reassembled = (
        documents.filter(is_chunk("source_path"))
        .groupBy("file_name", expr(f"{delivery_path('source_path')} AS folder"))
        .agg(
            expr("min(source_path) AS source_path"),
            expr(f"array_join({sorted_chunks}.document, '') AS document"),
        )
        .drop("folder")
    )
    return documents.filter(f"NOT {is_chunk('source_path')}").unionByName(reassembled)


def file_manifest(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Return one row per delivery from the file listing, without opening any files.

    The columns are ``folder`` (relative to ``path``), ``file_name``, ``size_bytes``, ``file_path``
    and ``modified_at``. ``glob`` filters deliveries by name. Zero-byte files are excluded.
    """
    storage = Storage(spark)
    files = recursive_reader(spark).format("binaryFile").load(escape_glob(path))
    if glob:
        files = files.filter(matches(delivery_name("path"), storage.glob_pattern(glob)))
    root = storage.qualified(path).rstrip("/")
    relative_path = f"substr({delivery_entry('file_path')}, {len(root) + 2})"
    return (
        files.groupBy(
            expr(f"{delivery_path('path')} AS file_path"),
            expr(f"{delivery_name('path')} AS file_name"),
        )
        .agg(
            expr("sum(length) AS size_bytes"),
            expr("max(modificationTime) AS modified_at"),
        )
        .selectExpr(
            f"regexp_extract({relative_path}, '(?s)^(.*)/', 1) AS folder",
            "file_name",
            "size_bytes",
            "file_path",
            "modified_at",
        )
    )


def get_arrival_times(spark: SparkSession, path: str) -> DataFrame:
    """Return each delivery's ``file_name`` and ``arrived_at``, based on its modification time."""
    manifest = file_manifest(spark, path)
    return manifest.groupBy("file_name").agg(expr("min(modified_at) AS arrived_at"))


def read_jsonl(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read valid JSON Lines files, such as exports, as typed rows. A malformed line fails the job.

    The schema is inferred if omitted. For files that may be corrupt, parse the output of
    :func:`read_lines` instead.
    """
    return recursive_reader(spark).json(
        escape_glob(path), schema=schema, mode="FAILFAST"
    )


def read_xml_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read escaped XML lines as typed rows.

    Empty child elements become null. A malformed line fails the job.
    """
    parsed = parse_xml_lines(read_lines(spark, path), name_pattern=ANY_NAME_PATTERN)
    validated = parsed.filter(
        f"assert_true({IS_RECORD}, 'An XML line is not well-formed') IS NULL"
    )
    cast_exprs = (
        f"CAST({try_cast_cell(quote(column.name), 'string')} AS {column.dataType.simpleString()})"
        for column in schema
    )
    return (
        select_text_records(validated, schema.names)
        .selectExpr(*cast_exprs)
        .toDF(*schema.names)
    )
