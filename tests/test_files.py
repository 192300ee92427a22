"""Tests for reading, writing, converting and restoring files. Edge-case strings are synthetic."""

import csv
import gzip
import random
from collections import Counter
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import expr

import filequay as fq
from filequay.functions.paths import delivery_name
from filequay.sources.archive import (
    archive_deliveries,
    replay_deliveries,
    restore_deliveries,
)
from filequay.sources.csv_files import LARGE_FILE_SETTING, read_header
from filequay.sources.files import parse_csv_files
from filequay.sources.sampling import propose_types, sample_csv
from tests.support import to_multiset, create_lines_df, write

REGIONS = [
    "period,region_code,region_name,listings,median_price",
    "2020-01-31,01001,Alder,12,250000.5",
    "2020-01-31,02002,Birch,,310000.0",
    "2020-02-29,01001,Alder,15,",
    "2020-02-29,02002,Birch,9,312500.25",
    "2020-03-31,01001,Alder,11,251000.0",
    "2020-03-31,02002,Birch,,",
]


def generate_random_strings(count, alphabet):
    rng = random.Random(count)
    return ["".join(rng.choices(alphabet, k=rng.randint(0, 6))) for _ in range(count)]


@pytest.mark.parametrize(
    "write_rows, read_rows, keeps_empty",
    [
        (fq.write_csv, fq.read_csv, True),
        (fq.write_jsonl, fq.read_jsonl, True),
        (fq.write_xml_lines, fq.read_xml_lines, False),
    ],
)
def test_arbitrary_strings_round_trip_in_each_format(
    spark, landing, write_rows, read_rows, keeps_empty
):
    alphabet = [*"\",\n\r\\ \ta\x00#\ufeffé🏠'\x85\u2028<>&;N", "&amp;", "&#10;"]
    values = [None, *generate_random_strings(5000, alphabet)]
    rows = [
        (first, i, last)
        for i, (first, last) in enumerate(zip(values, reversed(values)))
    ]
    df = spark.createDataFrame(rows, "First string, `i.n` int, row string")
    write_rows(df, str(landing))
    expected = rows if keeps_empty else [(a or None, i, b or None) for a, i, b in rows]
    assert to_multiset(read_rows(spark, str(landing), df.schema)) == Counter(expected)


def test_csv_types_are_inferred_from_all_cells(spark, landing):
    df = fq.read_csv(spark, write(landing / "a.csv", *REGIONS))
    assert [dtype for _, dtype in df.dtypes] == [
        "date",
        "int",
        "string",
        "int",
        "double",
    ]
    assert (date(2020, 3, 31), 2002, "Birch", None, None) in to_multiset(df)


def test_reads_plain_and_gzipped_csv_with_bom_and_crlf(spark, landing):
    text = '\ufeffa,"b,c"\r\n1,"x\r\ny"\r\n'
    (landing / "plain.csv").write_bytes(text.encode())
    (landing / "packed.csv.gz").write_bytes(gzip.compress(text.encode()))
    for name in ("plain.csv", "packed.csv.gz"):
        cells_df = fq.read_csv_cells(spark, str(landing / name))
        assert (cells_df.columns, list(to_multiset(cells_df))) == (
            ["a", "b,c"],
            [("1", "x\r\ny")],
        )


def test_reads_wide_headers_with_duplicate_and_empty_names(spark, landing):
    names = ["a", "A", "a", "", *(f"column_{i}" for i in range(2000))]
    assert (
        read_header(spark, write(landing / "wide.csv", ",".join(names))).names == names
    )
    cells_df = fq.read_csv_cells(spark, write(landing / "twice.csv", "a,a,", "1,2,3"))
    assert cells_df.first().asDict() == {"a": "1", "a_2": "2", "unnamed": "3"}
    with pytest.raises(ValueError, match="header"):
        read_header(spark, write(landing / "blank.csv", "", "a"))


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("alphabet", ['a",', 'a",\n\r'])
def test_reads_large_csv_file_in_multiple_partitions(
    spark, landing, settings, line_end, alphabet
):
    settings("spark.sql.files.maxPartitionBytes", "1000")
    settings(LARGE_FILE_SETTING, "2000")
    values = [text or "x" for text in generate_random_strings(600, alphabet)]
    values[300] = ("a" + alphabet[-1] + alphabet[-2]) * 1200
    rows = [(str(row_number), text) for row_number, text in enumerate(values, start=1)]
    with open(landing / "large.csv", "w", newline="") as file:
        csv.writer(file, lineterminator=line_end).writerows([("n", "text"), *rows])
    cells_df = fq.read_csv_cells(spark, str(landing / "large.csv"))
    assert len(to_multiset(cells_df, "spark_partition_id()")) > 4
    assert to_multiset(fq.with_row_number(cells_df)) == Counter(
        (n, text, int(n)) for n, text in rows
    )


def test_split_csv_distributes_round_robin_and_overwrites_parts(
    spark, landing, tmp_path
):
    target = str(tmp_path / "parts")
    parts = fq.split_csv(
        spark, write(landing / "a.csv", *REGIONS), target, infer_types=True
    )
    assert to_multiset(parts.read(), "part_id") == {(1,): 2, (2,): 2, (3,): 1, (4,): 1}
    (second_part_file,) = (tmp_path / "parts" / "part_id=2").glob("*.csv")
    assert second_part_file.read_text().splitlines() == [
        REGIONS[0],
        REGIONS[2],
        REGIONS[6],
    ]
    schema = (tmp_path / "parts" / "_schema.ddl").read_text()
    assert schema.startswith("`period` date, `region_code` int")

    parts = fq.split_csv(spark, write(landing / "b.csv", *REGIONS[:3]), target)
    assert (parts.source_rows, parts.target_rows) == (2, 2)
    row_counts = [
        fq.read_csv_cells(spark, path).count() for path in fq.chunk_paths(target, 4)
    ]
    assert row_counts == [1, 1, 0, 0]


def test_csv_to_jsonl_preserves_source_number_format(spark, landing, tmp_path):
    lines = ['n,d,"t""",day', "007,-00.50,[x\\],2020-01-31", "0,12,,", ",,,"]
    source = write(landing / "a.csv", *lines)
    for _ in range(2):
        export = fq.csv_to_jsonl(spark, source, str(tmp_path / "json"))
    assert sorted(
        text for (text,) in to_multiset(export.read(), "line_text").elements()
    ) == [
        '{"n":0,"d":12}',
        '{"n":7,"d":-0.50,"t\\"":"[x\\\\]","day":"2020-01-31"}',
        "{}",
    ]
    assert dict(fq.read_jsonl(spark, export.path).dtypes)["d"] == "double"
    assert fq.csv_to_jsonl(spark, source, export.path, replace=False).target_rows == 6


def test_unescaped_xml_splits_records_at_line_breaks(spark, landing, tmp_path):
    source = write(landing / "a.csv", "a,b", '"1\r\n2\n\n3\r4",')
    for escape, expected_line_count in ((True, 1), (False, 5)):
        export = fq.csv_to_xml_lines(spark, source, str(tmp_path / "xml"), escape)
        assert (export.source_rows, export.target_rows) == (1, expected_line_count)
    with pytest.raises(Exception, match="not well-formed"):
        fq.read_xml_lines(
            spark, export.path, fq.read_csv_cells(spark, source).schema
        ).collect()


def test_output_file_count_is_configurable(spark, landing, tmp_path):
    source = write(landing / "a.csv", *REGIONS)
    for convert in (fq.csv_to_jsonl, fq.csv_to_xml_lines):
        export = convert(spark, source, str(tmp_path / "export"), num_files=3)
        assert list(to_multiset(export.read(), "source_file").values()) == [2, 2, 2]


def test_conversion_rejects_overlapping_source_and_target(spark, landing):
    source = write(landing / "a.csv", *REGIONS)
    for convert in (fq.split_csv, fq.csv_to_jsonl, fq.csv_to_xml_lines):
        with pytest.raises(ValueError, match="overlap"):
            convert(spark, source, str(landing))
    assert (landing / "a.csv").exists()


def test_manifest_lists_recursively_and_skips_hidden_files(spark, landing):
    for name in ("a+b %41.csv", "sub/deeper/b.json", "_SUCCESS", "sub/.b.json.tmp"):
        write(landing / name, "é")
    manifest_df = fq.file_manifest(spark, str(landing))
    entries = to_multiset(manifest_df, "folder", "file_name", "size_bytes")
    assert set(entries) == {("", "a+b %41.csv", 3), ("sub/deeper", "b.json", 3)}
    assert fq.file_manifest(spark, str(landing), "*.json").count() == 1
    assert to_multiset(
        fq.read_lines(spark, str(landing)), "source_file"
    ) == to_multiset(manifest_df, "file_path")


def test_read_documents_does_not_open_unmatched_files(spark, landing):
    write(landing / "wanted_1", "a", "b")
    write(landing / "other.gz", "not what its name says")
    assert list(
        to_multiset(fq.read_documents(spark, str(landing), "wanted_"), "document")
    ) == [("a\nb\n",)]


def test_conversion_leaves_no_files_in_checkpoint_dir(spark, landing, tmp_path):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    fq.split_csv(spark, write(landing / "a.csv", *REGIONS), str(tmp_path / "parts"))
    assert set(checkpoint_dir.iterdir()) == paths_before


def test_restore_and_archive_round_trip(spark, landing):
    files = {
        "a (1)+[2] %41.txt": ["b", "", " é "],
        "_hidden": ["x"],
        "big": [*map(str, range(25))],
    }
    for _ in range(2):
        restore_deliveries(create_lines_df(spark, files), str(landing), piece_lines=10)
    assert [file.read_text() for file in landing.glob("file_name=a */part-*")] == [
        "b\n\n é \n"
    ]
    assert len(list(landing.glob("file_name=big.d/piece=*/part-*"))) == 3
    contents = {
        name: "".join(line + "\n" for line in lines) for name, lines in files.items()
    }
    documents_df = fq.read_documents(spark, str(landing))
    assert to_multiset(documents_df, "file_name", "document") == Counter(
        contents.items()
    )
    sizes = {(name, len(text.encode())) for name, text in contents.items()}
    assert (
        set(
            to_multiset(
                fq.file_manifest(spark, str(landing)), "file_name", "size_bytes"
            )
        )
        == sizes
    )
    assert not list(landing.glob("_staging*"))
    archived_rows = sorted(archive_deliveries(spark, str(landing)).collect())
    assert {
        name: [r.line_text for r in archived_rows if r.file_name == name]
        for name in files
    } == files


@pytest.mark.parametrize("piece_lines", [2, 100])
def test_multipart_restore_is_transparent_to_manifest_and_readers(
    spark, landing, piece_lines
):
    files = {
        "big.csv": ["a,b", "1,2", "3,4", "5,6", "7,8"],
        "b.json": ["{}"],
        "": ["x"],
    }
    restored_dir = restore_deliveries(
        create_lines_df(spark, files), str(landing / "sub"), piece_lines
    )
    columns = ("folder", "file_name", "size_bytes")
    expected = {("sub", "big.csv", 20), ("sub", "b.json", 3), ("sub", "", 2)}
    assert set(to_multiset(fq.file_manifest(spark, str(landing)), *columns)) == expected
    filtered_df = fq.file_manifest(spark, restored_dir, "*.{csv,tsv}")
    assert list(to_multiset(filtered_df, *columns)) == [("", "big.csv", 20)]

    bom_lines = ["\ufeffa", "b", "\ufeffc", "\ufeff"]
    restored_dir = restore_deliveries(
        create_lines_df(spark, {"f": bom_lines}), str(landing / "m"), piece_lines
    )
    assert to_multiset(fq.read_lines(spark, restored_dir), "line_text") == Counter(
        (line,) for line in bom_lines
    )
    assert fq.read_documents(spark, restored_dir).first().document.split("\n") == [
        *bom_lines,
        "",
    ]


def test_conversion_logs_row_counts(spark, landing, tmp_path, caplog):
    caplog.set_level("INFO", "filequay")
    source = write(landing / "a.csv", "a,b", '"1\n2",')
    fq.csv_to_xml_lines(
        spark, source, str(tmp_path / "xml"), escape=False
    ).report_counts()
    assert "2 rows from 1 records" in caplog.text


def test_multipart_csv_delivery_shares_one_header(spark, landing):
    files = {name: [name, *map(str, range(20))] for name in ("a", "b")}
    restore_deliveries(create_lines_df(spark, files), str(landing), piece_lines=10)
    records_df = parse_csv_files(fq.read_lines(spark, str(landing))).filter(
        "kind = 'record'"
    )
    actual = to_multiset(
        records_df, delivery_name("source_file"), "names[0]", "int(cells[0])"
    )
    assert actual == Counter((name, name, i) for name in files for i in range(20))


def test_replay_restores_whole_files_by_earliest_arrival_time(spark, landing):
    arrival_time = expr("CAST(line_text AS TIMESTAMP_NTZ)")
    files = {"early": ["2023-02-01", "2022-12-31"], "on the day": ["2023-01-01"]}
    lines_df = create_lines_df(spark, files).withColumn("arrived_at", arrival_time)
    batches = replay_deliveries(
        lines_df, str(landing), [date(2022, 1, 1), date(2023, 1, 1)]
    )
    assert [fq.read_lines(spark, str(landing)).count() for _ in batches] == [0, 2, 3]


def test_sampling_weights_records_equally_and_skips_most_files(spark, landing):
    padding = "x" * 190
    write(landing / "large.csv", "kind,n,pad", *[f"large,1.5,{padding}"] * 6000)
    for i in range(300):
        write(landing / f"{i}.csv", "kind,n,pad", *[f"{i},1,{padding}"] * 40)
    kind_counts = to_multiset(sample_csv(spark, str(landing), records=100), "kind")
    assert 100 <= kind_counts.total() < 1000 and len(kind_counts) < 250
    assert 0.2 < kind_counts["large",] / kind_counts.total() < 0.5
    assert (
        dict(propose_types(spark, str(landing), records=100).collect())["n"] == "double"
    )
