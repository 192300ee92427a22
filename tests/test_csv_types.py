"""Type inference on large CSV files is exact while parsing few records. Edge cases are synthetic."""

import itertools

import pytest

import filequay as fq
from filequay.functions.cells import SAFE_CAST_PATTERNS, fit_mask
from filequay.functions.sql import matches
from filequay.operators import inference
from filequay.sources import csv_files
from tests.support import to_multiset, reference_cast_cell, write
from tests.test_cells import EDGE_CASE_CELLS, SHORT_TEXTS

HEADER = "same,big,real,day,no_day,late,unfilled,text"
TYPICAL_ROW = f'1,2,3,2020-01-31,2021-01-31,,"","a, ""b"" {"c" * 200}"'
EDGE_CASE_ROWS = [
    '"7",2147483648,3,2020-02-29,2021-01-31,,,',
    '1,2,1e3,2020-01-31,2021-01-31,,,"two\nlines"',
    "1,2,3,2020-01-31,2021-02-29,,,",
    "1,2,3,2020-01-31,2021-01-31,5,,",
]
EXPECTED_TYPES = [
    "int",
    "bigint",
    "double",
    "date",
    "string",
    "int",
    "string",
    "string",
]


def write_large_csv(directory, *trailing_rows):
    return write(directory / "a.csv", HEADER, *[TYPICAL_ROW] * 40_000, *trailing_rows)


def test_safe_cast_patterns_match_only_castable_cells(spark):
    dates = itertools.product((1899, 1900, 2020, 2021), range(14), range(33))
    values = [
        *EDGE_CASE_CELLS,
        *SHORT_TEXTS,
        *(f"{y}-{m:02}-{d:02}" for y, m, d in dates),
    ]
    cells_df = spark.createDataFrame([(value,) for value in values], "cell string")
    for cell_type, pattern in SAFE_CAST_PATTERNS.items():
        matched = to_multiset(cells_df.filter(matches("cell", pattern)))
        assert matched and all(
            reference_cast_cell(cell, cell_type) is not None for (cell,) in matched
        )


@pytest.mark.parametrize("whole_bytes", [2**30, 1])
def test_inference_parses_only_edge_case_records(
    spark, landing, settings, monkeypatch, whole_bytes
):
    settings(csv_files.LARGE_FILE_SETTING, str(whole_bytes))
    record_counts = []
    original_checked_cells = csv_files._checked_cells

    def count_and_parse(records_df, *args):
        record_counts.append(records_df.count())
        return original_checked_cells(records_df, *args)

    monkeypatch.setattr(csv_files, "_checked_cells", count_and_parse)
    df = fq.read_csv(spark, write_large_csv(landing, *EDGE_CASE_ROWS))
    assert [cell_type for _, cell_type in df.dtypes] == EXPECTED_TYPES
    inspected_count, stored_count = sorted(record_counts)
    # An edge-case record that is already in the sample does not need to be inspected again.
    assert 1 <= inspected_count <= len(EDGE_CASE_ROWS) and stored_count == 40_004


def test_inference_rejects_single_malformed_record_in_large_file(spark, landing):
    with pytest.raises(Exception, match="Malformed CSV record"):
        fq.read_csv(spark, write_large_csv(landing, TYPICAL_ROW + ",1"))


@pytest.mark.parametrize("whole_bytes", [2**30, 1])
def test_split_csv_type_checks_only_edge_case_records(
    spark, landing, tmp_path, settings, monkeypatch, whole_bytes
):
    def fail_on_typical_cell(cell):
        return f"IF(endswith({cell}, 'ccc'), raise_error('examined'), {fit_mask(cell)})"

    settings(csv_files.LARGE_FILE_SETTING, str(whole_bytes))
    monkeypatch.setattr(inference, "fit_mask", fail_on_typical_cell)
    source = write_large_csv(landing, *EDGE_CASE_ROWS)
    target = str(tmp_path / "parts")
    parts = fq.split_csv(spark, source, target, infer_types=True)
    assert parts.types == dict(zip(HEADER.split(","), EXPECTED_TYPES))
    assert parts.read().columns == [*HEADER.split(","), "part_id"]
    assert to_multiset(parts.read(), "part_id") == {
        (part_id,): 10_001 for part_id in (1, 2, 3, 4)
    }
