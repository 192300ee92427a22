"""Data quality checks on delivered files: header drift, duplicates and late-arriving data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from filequay.functions.cells import is_blank, try_cast_cell
from filequay.functions.paths import delivery_name, is_continuation_chunk
from filequay.functions.sql import literal, literal_array
from filequay.operators.lookup import lookup_side
from filequay.operators.numbering import with_row_number
from filequay.operators.records import IS_RECORD, cell_by_name_expr, extract_csv_headers
from filequay.operators.series import month_diff_expr
from filequay.session import materialize


def detect_header_drift(lines: DataFrame, expected: Sequence[str]) -> DataFrame:
    """Return each ``missing``, ``added`` or ``moved`` header column with its positions."""
    expected_header = literal_array(expected)
    drift = """CASE WHEN found_place IS NULL THEN 'missing'
                    WHEN expected_place IS NULL THEN 'added' ELSE 'moved' END AS drift"""
    return (
        extract_csv_headers(lines)
        .selectExpr(
            "source_file",
            "names",
            f"explode(array_union({expected_header}, names)) AS column_name",
        )
        .selectExpr(
            "source_file",
            "column_name",
            f"nullif(int(array_position({expected_header}, column_name)), 0) AS expected_place",
            "nullif(int(array_position(names, column_name)), 0) AS found_place",
        )
        .filter("expected_place IS DISTINCT FROM found_place")
        .selectExpr(
            "source_file", "column_name", drift, "expected_place", "found_place"
        )
    )


def with_line_number(
    lines: DataFrame, file_keys: Sequence[str], position_column: str
) -> DataFrame:
    """Add a 1-based ``line_number`` per file; ``position_column`` must have no gaps in a file."""
    start_positions = lookup_side(
        lines.groupBy(*file_keys).agg(F.min(position_column).alias("__start"))
    )
    line_number = col(position_column) - col("__start") + 1
    return (
        lines.join(start_positions, list(file_keys))
        .withColumn("line_number", line_number)
        .drop("__start")
    )


def find_duplicate_deliveries(lines: DataFrame) -> DataFrame:
    """Return files with the same lines, in the same order, as an earlier file in their ``feed``.

    A file's lines are never collected in one place. A cheap, order-independent checksum first
    filters out unique files. Only the remaining candidates have their lines numbered. Each is then
    fingerprinted by summing the SHA-256 digests of its numbered lines, which tasks can aggregate
    in any order.
    """
    file_keys = ["feed", "file_name"]
    checksums = materialize(
        lines.groupBy(*file_keys).agg(
            expr("count(*) AS line_count"),
            expr("sum(CAST(xxhash64(line_text) AS DECIMAL(28, 0))) AS outline"),
        ),
        "files",
    )
    checksum_keys = ["feed", "line_count", "outline"]
    duplicate_checksums = checksums.groupBy(*checksum_keys).count().filter("count > 1")
    candidates = lookup_side(
        checksums.join(duplicate_checksums, checksum_keys, "left_semi").select(
            *file_keys
        )
    )
    digests = lines.join(candidates, file_keys, "left_semi").selectExpr(
        *file_keys, "line_pos", "arrived_at", "unhex(sha2(line_text, 256)) AS digest"
    )
    segment_sums = (
        f"sum(CAST(conv(substr(mark, {start}, 16), 16, 10) AS DECIMAL(28, 0)))"
        for start in range(1, 65, 16)
    )
    fingerprints = materialize(
        with_line_number(
            with_row_number(digests, [*file_keys, "line_pos"]), file_keys, "rn"
        )
        .withColumn(
            "mark", expr("sha2(concat(digest, binary(string(line_number))), 256)")
        )
        .groupBy(*file_keys)
        .agg(
            expr(f"array({', '.join(segment_sums)}) AS content"),
            expr("count(*) AS line_count"),
            expr("min(arrived_at) AS arrival"),
        ),
        "contents",
    )
    originals = fingerprints.groupBy("feed", "content").agg(
        expr("min(struct(arrival, file_name)).file_name AS original_file")
    )
    return (
        fingerprints.join(lookup_side(originals), ["feed", "content"])
        .filter("file_name <> original_file")
        .select(*file_keys, "original_file", "line_count")
    )


def summarize_arrival_lag(parsed: DataFrame, period_column: str) -> DataFrame:
    """Count records by arrival month and by the lag in months from ``period_column`` to arrival."""
    return (
        parsed.filter(IS_RECORD)
        .selectExpr(
            "CAST(arrived_at AS DATE) AS day",
            f"{cell_by_name_expr(literal(period_column))} AS cell",
        )
        .selectExpr("day", f"{try_cast_cell('cell', 'date')} AS period")
        .groupBy(
            expr("trunc(day, 'MONTH') AS arrival_month"),
            expr(f"{month_diff_expr('period', 'day')} AS months_late"),
        )
        .agg(expr("count(*) AS record_count"))
    )


def reconcile_line_counts(
    lines: DataFrame, stored: DataFrame, rejected: DataFrame, has_header: bool
) -> DataFrame:
    """Return the total, header, blank, stored and rejected line counts for each delivery.

    The source files and both tables are counted independently, so the counts reconcile only if
    the load neither dropped nor duplicated rows.
    """
    blank_flag = f"int({is_blank('line_text')})"
    header_flag = f"int({has_header} AND NOT {is_continuation_chunk('source_file')})"
    file_counts = (
        lines.selectExpr(
            "*", f"{blank_flag} AS blank", "monotonically_increasing_id() AS line_pos"
        )
        .groupBy("source_file")
        .agg(
            expr("count(*) AS lines"),
            expr("sum(blank) AS blanks"),
            expr(
                "min_by(blank, IF(split_start = 0, line_pos, NULL)) AS first_is_blank"
            ),
        )
        .selectExpr(
            "source_file",
            "lines AS line_count",
            f"{header_flag} AS header_lines",
            f"blanks - {header_flag} * first_is_blank AS blank_lines",
        )
    )
    for name, rows in {"stored_rows": stored, "broken_lines": rejected}.items():
        table_counts = rows.groupBy("source_file").agg(count("*").alias(name))
        file_counts = file_counts.unionByName(table_counts, allowMissingColumns=True)
    totals = (
        expr(f"coalesce(sum({name}), 0) AS {name}") for name in file_counts.columns[1:]
    )
    return file_counts.groupBy(
        expr(f"{delivery_name('source_file')} AS file_name")
    ).agg(*totals)
