"""CSV parsing and rejection are independent of file size. Malformed inputs are synthetic."""

import random
import re

import pytest

import filequay as fq
from filequay.operators.lookup import BROADCAST_LIMIT_SETTING
from filequay.sources import csv_splits
from filequay.sources.csv_files import LARGE_FILE_SETTING
from filequay.sources.sampling import sample_csv
from tests.support import to_multiset, get_executed_plan, write

REJECTED = "refused"


@pytest.fixture(params=["whole", "in splits"])
def read(request, spark, settings):
    """Provide a whole-file or split-based reader that returns rows in file order, or REJECTED."""
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "7")

    def read_rows(path, split_bytes=2000):
        if request.param == "in splits":
            settings(LARGE_FILE_SETTING, "1")
            settings("spark.sql.files.maxPartitionBytes", str(split_bytes))
        try:
            numbered_rows = fq.with_row_number(fq.read_csv_cells(spark, path)).collect()
        except Exception as exc:
            assert "Malformed CSV record" in str(exc)
            return REJECTED
        return [row[:-1] for row in sorted(numbered_rows, key=lambda row: row.rn)]

    return read_rows


def reference_parse_csv(text, num_columns):
    """Parse CSV in pure Python as a test oracle, returning REJECTED for malformed input."""
    rows, row, offset = [], [], 0
    cell_pattern = re.compile(r'(?:"((?:[^"]|"")*+)"|([^",\n]*))(,|\n|\Z)')
    while offset < len(text) or row:
        if not (match := cell_pattern.match(text, offset)):
            return REJECTED
        row.append((match[1] or match[2] or "").replace('""', '"') or None)
        offset = match.end()
        if match[3] != ",":
            if num_columns == 1 or len(row) > 1 or match[0] != "\n":
                rows.append(tuple(row))
            row = []
    return rows if all(len(row) == num_columns for row in rows) else REJECTED


@pytest.mark.parametrize(
    "cell", ['"line one\nline, two"', '"line one\nline two"', "plain"]
)
def test_rejects_quote_in_unquoted_cell(read, landing, cell):
    records = [f"{i},{cell}" for i in range(1, 1000)]
    assert read(write(landing / "a.csv", "id,v", '0,5" pipe', *records)) == REJECTED


def test_rejects_unterminated_quote(read, landing):
    assert (
        read(write(landing / "a.csv", "id,v", '0,"open', *["1,plain"] * 999))
        == REJECTED
    )


def test_single_column_csv_preserves_blank_and_empty_records(read, landing):
    path = write(landing / "a.csv", "v", *["a", " ", "", '""', "v"] * 300)
    assert read(path) == [("a",), (" ",), (None,), (None,), ("v",)] * 300


@pytest.mark.parametrize("seed", range(6))
def test_random_files_match_reference_parser(read, landing, seed):
    rng = random.Random(seed)
    num_columns = 1 + seed % 2

    def generate_cell():
        text = "".join(rng.choices('a \n\n,"é', k=rng.choice([0, 1, 3, 90])))
        return (
            text if not set(text) & set('\n,"') else '"' + text.replace('"', '""') + '"'
        )

    body = "\n".join(
        ",".join(generate_cell() for _ in range(num_columns)) for _ in range(12)
    ) + "\n" * (seed % 3)
    for _ in range(max(seed - 3, 0)):
        offset = rng.randrange(len(body))
        body = body[:offset] + '"' + body[offset:]
    path = write(landing / "a.csv", ",".join("ab"[:num_columns]) + "\n" + body, end="")
    assert read(path, split_bytes=50) == reference_parse_csv(body, num_columns)


def test_reads_large_file_without_shuffle_or_copy(spark, landing, settings):
    settings(LARGE_FILE_SETTING, "1")
    settings("spark.sql.files.maxPartitionBytes", "500")
    path = write(landing / "a.csv", "n,v", *(f'{n},"x\n9,y\nz"' for n in range(300)))
    cells_df = fq.read_csv_cells(spark, path)
    assert "Exchange hashpartitioning" not in get_executed_plan(cells_df)
    assert set(to_multiset(cells_df, "_metadata.file_name", "v")) == {
        ("a.csv", "x\n9,y\nz")
    }
    settings(BROADCAST_LIMIT_SETTING, "0")
    numbered_df = fq.with_row_number(fq.read_csv_cells(spark, path))
    assert to_multiset(numbered_df, "rn - n", "v") == {(1, "x\n9,y\nz"): 300}


def test_rejects_quoted_cell_exceeding_size_limit(
    spark, landing, settings, monkeypatch
):
    settings(LARGE_FILE_SETTING, "1")
    settings("spark.sql.files.maxPartitionBytes", "500")
    monkeypatch.setattr(csv_splits, "MAX_CELL_BYTES", 2000)
    path = write(landing / "a.csv", "n,v", '0,"open', *["1,plain"] * 999, '2,closed"')
    with pytest.raises(Exception, match="a quote stays open"):
        fq.read_csv_cells(spark, path)


def test_round_trip_preserves_single_column_null(spark, landing):
    fq.write_csv(
        spark.createDataFrame([("a",), (None,), ("b",)], "v string"), str(landing)
    )
    assert to_multiset(fq.read_csv_cells(spark, str(landing))) == {
        ("a",): 1,
        (None,): 1,
        ("b",): 1,
    }


def test_sampling_large_file_skips_quote_counting(
    spark, landing, settings, monkeypatch
):
    settings(LARGE_FILE_SETTING, "1")
    monkeypatch.setattr(csv_splits, "_count_quotes", None)
    path = write(landing / "a.csv", "n,v", '0,"two\nlines"', *[f"1,{'x' * 200}"] * 9000)
    assert 3000 <= to_multiset(sample_csv(spark, path), "n")["1",] < 9000


def test_sampling_keeps_multiline_records_intact(spark, landing):
    path = write(landing / "a.csv", "n,v", *['1,"x\n9,y\nz"'] * 500)
    assert set(to_multiset(sample_csv(spark, path, records=20))) == {("1", "x\n9,y\nz")}
