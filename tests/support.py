"""Test helpers for writing small files, comparing rows, and reference casting in pure Python."""

import math
import re
from collections import Counter
from datetime import date
from functools import partial
from pathlib import Path

import duckdb

CELL_TYPES = ("int", "bigint", "double", "date", "string")


def write(path: Path, *lines: str, end: str = "\n") -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + end for line in lines).encode())
    return str(path)


def to_multiset(df, *columns) -> Counter:
    """Collect a DataFrame, or SQL expressions selected from it, as a multiset of tuples."""
    return Counter(map(tuple, (df.selectExpr(*columns) if columns else df).collect()))


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def create_lines_df(spark, files: dict[str, list[str]]):
    """Create a DataFrame of archived file lines, in reverse order and with gaps in ``line_pos``."""
    file_lines = [(name, text) for name, lines in files.items() for text in lines]
    rows = [(7 * i - 20, name, name, text) for i, (name, text) in enumerate(file_lines)]
    schema = "line_pos bigint, file_name string, source_file string, line_text string"
    return spark.createDataFrame(rows[::-1], schema)


def inject_failure_after_write(monkeypatch, table, load_key):
    """Patch the table's write methods to raise ``OSError`` after writing the given load."""

    def write_then_fail(original_write, key, *args):
        result = original_write(key, *args)
        if key == load_key:
            raise OSError("lost")
        return result

    for method in ("write_load", "write_shared_load"):
        monkeypatch.setattr(
            table, method, partial(write_then_fail, getattr(table, method))
        )


def open_archive(archive: str):
    connection = duckdb.connect()
    for path in Path(archive).glob("*.parquet"):
        connection.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


def _normalize_value(value, digits):
    if not isinstance(value, float):
        return value
    return "NaN" if math.isnan(value) else float(f"{value:.{digits}g}")


def assert_equals_sql(df, connection, sql: str, ignored_columns=(), approx_columns=()):
    """Assert that ``df``, excluding ``ignored_columns``, matches the DuckDB query result.

    Floats in ``approx_columns`` are compared to 10 significant digits. Returns ``df`` as an
    Arrow table.
    """
    actual = df.toArrow()
    expected = connection.sql(sql).to_arrow_table()
    column_names = expected.column_names
    assert [
        name for name in actual.column_names if name not in ignored_columns
    ] == column_names

    def to_normalized_multiset(table):
        columns = (
            [
                _normalize_value(value, 10 if name in approx_columns else 17)
                for value in table[name].to_pylist()
            ]
            for name in column_names
        )
        return Counter(zip(*columns))

    actual_rows = to_normalized_multiset(actual)
    expected_rows = to_normalized_multiset(expected)
    assert (actual_rows - expected_rows, expected_rows - actual_rows) == (
        Counter(),
        Counter(),
    )
    return actual


def reference_cast_cell(cell: str | None, cell_type: str):
    """Cast a cell to ``cell_type``, returning None if it is null, empty or invalid."""
    if not cell or cell_type == "string":
        return cell or None
    if cell_type == "date":
        try:
            parsed_date = re.fullmatch(
                r"[0-9]{4}-[0-9]{2}-[0-9]{2}", cell
            ) and date.fromisoformat(cell)
        except ValueError:
            return None
        return parsed_date if parsed_date and parsed_date.year >= 1900 else None
    if cell_type == "double":
        match = re.fullmatch(r"-?[0-9]{1,18}(\.[0-9]+)?([eE][-+]?[0-9]{1,2})?", cell)
        return float(cell) if match else None
    if not re.fullmatch(r"-?[0-9]{1,18}", cell):
        return None
    return int(cell) if cell_type == "bigint" or -(2**31) <= int(cell) < 2**31 else None
