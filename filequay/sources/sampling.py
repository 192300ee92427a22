"""Infer column types for a very large CSV source from a random sample."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from filequay.functions.csv_text import csv_cells
from filequay.functions.paths import escape_glob
from filequay.functions.sql import literal_array
from filequay.operators.inference import infer_column_types
from filequay.session import materialize
from filequay.sources.csv_files import (
    Header,
    parse_csv_cells,
    read_csv_records,
    read_header,
)
from filequay.sources.files import recursive_reader
from filequay.storage import Storage

# A sample of this size has a 1 in 10**13 chance of missing values found in 1% of the records.
SAMPLE_RECORDS = 3_000

# Line-based sampling is used if at most this fraction of sampled lines are incomplete records.
MAX_PARTIAL_LINES = 0.002

_ASSUMED_RECORD_BYTES = 200


def sample_csv(
    spark: SparkSession, path: str, records: int = SAMPLE_RECORDS, seed: int = 0
) -> DataFrame:
    """Return a uniform random sample of at least ``records`` records, or all if there are fewer.

    Lines are sampled before parsing, which avoids quote counting and a shuffle. Multiline records
    are skipped if they are rare; otherwise this falls back to sampling complete records.
    """
    header = read_header(spark, path)
    lines = recursive_reader(spark).text(escape_glob(path), lineSep=header.line_end)
    total_bytes = Storage(spark).size(path)
    sample, partial_ratio = _sample_records(
        lines.selectExpr("value AS record"), header, total_bytes, records, seed
    )
    if partial_ratio > MAX_PARTIAL_LINES:
        sample, _ = _sample_records(
            read_csv_records(spark, path, header), header, total_bytes, records, seed
        )
    return parse_csv_cells(sample, header)


def _sample_records(
    df: DataFrame, header: Header, total_bytes: int, records: int, seed: int
) -> tuple[DataFrame, float]:
    """Sample rows and return the complete records along with the fraction that were incomplete.

    For a source with many files, only about ``records`` files are opened, each with probability
    proportional to its size. The filter uses only file metadata, so Spark prunes the other files.
    """
    target_size = records
    while True:
        record_prob = min(1.0, target_size * _ASSUMED_RECORD_BYTES / total_bytes)
        size_weight = f"_metadata.file_size * {target_size / total_bytes}D"
        file_prob = f"least(1D, greatest({record_prob}D, {size_weight}))"
        file_rand = f"shiftrightunsigned(xxhash64(_metadata.file_path, {seed}), 11) / {2.0**53}D"
        observation = Observation()
        sample = materialize(
            df.filter(f"{file_rand} < {file_prob}")
            .filter(f"rand({seed}) * {file_prob} < {record_prob}D")
            .selectExpr("record", f"{csv_cells('record')} AS cells")
            .filter(
                f"record <> '' AND cells IS DISTINCT FROM {literal_array(header.names)}"
            )
            .selectExpr("record", f"size(cells) <=> {len(header.names)} AS is_whole")
            .observe(
                observation,
                expr("count(*) AS texts"),
                expr("count_if(is_whole) AS whole"),
            ),
            "sample",
        )
        complete_count = observation.get["whole"]
        if complete_count >= records or record_prob == 1.0:
            return sample.filter("is_whole"), 1 - complete_count / max(
                observation.get["texts"], 1
            )
        target_size *= 2 * records // max(complete_count, 1)


def propose_types(
    spark: SparkSession, path: str, records: int = SAMPLE_RECORDS
) -> DataFrame:
    """Return ``column_name`` and ``proposed_type``, the first type that fits all sampled values.

    The type is never wider than a non-empty column requires, but rare values may not fit it.
    """
    inferred = infer_column_types(sample_csv(spark, path, records))
    return inferred.selectExpr("column_name", "inferred_type AS proposed_type")
