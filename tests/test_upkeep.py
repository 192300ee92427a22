"""Tests for compaction, type widening, replay and version history. Invalid lines are synthetic."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import broadcast, col, expr, spark_partition_id

import filequay as fq
from filequay.layout import KeyedLayout
from filequay.loaders.versions import update_version_history
from filequay.operators.numbering import with_rank
from filequay.operators.records import parse_json_lines
from filequay.operators.series import deduplicate_with_rejects
from filequay.sinks import tables
from tests.support import (
    to_multiset,
    inject_failure_after_write,
    create_lines_df,
    write,
)


@pytest.fixture
def table(warehouse):
    """Return a factory that reopens the table on each call to simulate a job restart."""
    return lambda: warehouse.table("kept")


@pytest.fixture
def sorted_rows(monkeypatch):
    """Track the maximum number of rows a single task sorts in partitioned writes, by write mode."""
    max_rows_by_mode = {}
    original_write = tables._write

    def measure_and_write(df, path, mode, *partition_by):
        if partition_by:
            partition_counts = df.groupBy(spark_partition_id()).count().collect()
            max_rows_by_mode[mode] = max(
                [
                    max_rows_by_mode.get(mode, 0),
                    *(count for _, count in partition_counts),
                ]
            )
        original_write(df, path, mode, *partition_by)

    monkeypatch.setattr(tables, "_write", measure_and_write)
    return max_rows_by_mode


def write_landing_files(landing_dir, *numbers):
    for number in numbers:
        write(landing_dir / f"{number}.json", f'{{"n":{number}}}', "{")
    return str(landing_dir)


def test_compaction_preserves_data_and_stream_resumes(table, landing, tmp_path):
    fq.stream_json(table(), write_landing_files(landing, 1, 2, 3)).run(
        files_per_batch=1
    )
    rows_before = to_multiset(table().read())
    old_files = table().read().inputFiles()
    fq.compact_table(table())
    assert (
        to_multiset(table().read()) == rows_before
        and len(table().read().inputFiles()) == 1
    )
    remaining_files = {
        file.name for file in tmp_path.rglob("*.parquet") if "rejected" not in str(file)
    }
    assert len(remaining_files) == 1 and remaining_files.isdisjoint(
        Path(file).name for file in old_files
    )
    fq.stream_json(table(), write_landing_files(landing, 4)).run()
    assert sorted(to_multiset(table().read(), "n").elements()) == [
        ("1",),
        ("2",),
        ("3",),
        ("4",),
    ]
    assert table().companion("rejected").read().count() == 4


def test_compaction_balances_file_sizes_and_preserves_reloadable_load_keys(
    spark, table
):
    df = spark.range(0, 200_000, 1, 3).selectExpr("xxhash64(id) AS id")
    fq.append_table(df, table())
    table().write_load("source", spark.range(1))
    fq.compact_table(table(), file_bytes=500_000)
    sizes = set(to_multiset(table().read(without_load="source"), "_metadata.file_size"))
    assert len(sizes) == 4 and all(250_000 < size < 600_000 for (size,) in sizes)
    table().write_load("source", spark.range(2))
    assert table().read().count() == 200_002


def test_compaction_limits_rows_sorted_per_task_for_compressible_data(
    spark, table, sorted_rows
):
    fq.append_table(spark.range(600_000).selectExpr("id % 2 AS n"), table())
    small_loads_df = spark.range(600_000).selectExpr(
        "id % 2 AS n", "concat('s', id % 6) AS load_key"
    )
    table().append_to_loads(small_loads_df)
    fq.compact_table(table())
    assert sorted_rows["static"] <= 300_000
    stored_df = table().read_with_loads().withColumn("file", col("_metadata.file_path"))
    expected_counts = {
        ("compacted", 600_000),
        *((f"s{number}", 100_000) for number in range(6)),
    }
    assert set(to_multiset(stored_df.groupBy("load_key").count())) == expected_counts
    assert (
        stored_df.filter("load_key = 'compacted'").select("file").distinct().count()
        == 1
    )


def test_rows_stay_readable_when_compaction_fails_during_overwrite(
    table, landing, monkeypatch
):
    fq.stream_json(table(), write_landing_files(landing, 1, 2)).run(files_per_batch=1)
    rows_before = to_multiset(table().read())
    original_write = tables._write

    def fail_after_truncate(df, path, mode, *partition_by):
        original_write(
            df.limit(0) if mode == "static" else df, path, mode, *partition_by
        )
        if mode == "static":
            raise OSError("lost")

    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(tables, "_write", fail_after_truncate)
        fq.compact_table(table())
    assert to_multiset(table().read()) == rows_before
    fq.stream_json(table(), write_landing_files(landing, 3)).run()
    assert to_multiset(table().read(), "n") == {("1",): 1, ("2",): 1, ("3",): 1}


def test_compaction_rejects_table_with_uncommitted_batch(table, landing, monkeypatch):
    failing_table = table()
    inject_failure_after_write(monkeypatch, failing_table, "batch-0")
    with pytest.raises(StreamingQueryException):
        fq.stream_json(failing_table, write_landing_files(landing, 1)).run()
    with pytest.raises(RuntimeError, match="batch to finish"):
        fq.compact_table(table())


def test_interrupted_quarantine_replay_moves_each_line_exactly_once(
    spark, table, monkeypatch
):
    lines_df = create_lines_df(
        spark, {"f": ["b,a", "1,1", "1,2.5", "1,2.5", "x,2.5", "1"]}
    )
    fq.load_csv_with_quarantine(table(), lines_df, {"a": "bigint", "b": "int"})
    with pytest.raises(ValueError, match="cannot go from bigint to int"):
        fq.widen_types(table(), {"a": "int"})
    fq.widen_types(table(), {"a": "double"})
    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        patched.setattr(fq.Table, "rewrite", lambda *_: 1 / 0)
        fq.replay_quarantine(table())
    assert [fq.replay_quarantine(table()).rows for _ in range(2)] == [2, 0]
    assert to_multiset(table().read(), "a", "b") == {(1.0, 1): 1, (2.5, 1): 2}
    assert to_multiset(table().companion("rejected").read(), "line_text") == {
        ("x,2.5",): 1,
        ("1",): 1,
    }


def test_type_widening_limits_rows_sorted_per_task_in_all_writes(
    spark, table, sorted_rows
):
    fq.load_csv_with_quarantine(
        table(), create_lines_df(spark, {"f": ["a", "1", "2.5"]}), {"a": "int"}
    )
    large_df = (
        spark.range(0, 600_000, 1, 1).crossJoin(broadcast(table().read())).drop("id")
    )
    table().write_load("large", large_df)
    fq.widen_types(table(), {"a": "double"})
    assert fq.replay_quarantine(table()).rows == 1
    assert max(sorted_rows.values()) <= 300_000
    counts_df = table().read_with_loads().groupBy("load_key", "a").count()
    assert set(to_multiset(counts_df)) == {
        ("all", 1.0, 1),
        ("all", 2.5, 1),
        ("large", 1.0, 600_000),
    }


def test_version_history_is_extended_across_runs_and_reruns(spark, table):
    layout = KeyedLayout({"k": "bigint", "v": "string"}, ["k"], "odd", "int(k % 2)")
    values = ['"a"', '"a"', "null", '""', '"a"', '"b"']
    json_lines = [f'{{"k":1,"v":{value}}}' for value in values] + [
        '{"k":2}',
        '{"v":"keyless"}',
    ]
    arrived_at = expr("(line_pos + 20) DIV 7")
    lines_df = create_lines_df(spark, {"f": json_lines}).withColumn(
        "arrived_at", arrived_at
    )
    for predicate in ("arrived_at < 3", "true"):
        update_version_history(
            table(), parse_json_lines(lines_df.filter(predicate)), layout
        )
    versions = to_multiset(
        table().read(), "k", "version_number", "v", "valid_from", "valid_to"
    )
    assert sorted(versions.elements()) == [
        (1, 1, "a", 0, 2),
        (1, 2, None, 2, 4),
        (1, 3, "a", 4, 5),
        (1, 4, "b", 5, None),
        (2, 1, None, 6, None),
    ]


def test_deduplicate_keeps_latest_and_rejects_conflicts_and_missing_keys(spark):
    valid_rows = [(1, 1, "old"), (1, 2, None), (2, None, "x"), (2, None, "x")]
    invalid_rows = [(3, None, "x"), (3, None, None), (None, 5, "x")]
    df = spark.createDataFrame(valid_rows + invalid_rows, "k int, at int, v string")
    deduplicated_df, rejected_df = deduplicate_with_rejects(df, ["k"], "at")
    assert set(to_multiset(deduplicated_df)) == {(1, 2, None, 2), (2, None, "x", 2)}
    assert to_multiset(rejected_df, "k", "reject_reason") == {
        (3, "conflict"): 2,
        (None, "missing_key"): 1,
    }


def test_with_rank_matches_window_rank(spark):
    df = spark.range(0, 500, 1, 3).selectExpr(
        "nullif(id % 3, 0) AS k", "nullif(id % 41, 0) AS v"
    )
    rank_expr = "IF(k + v IS NULL, NULL, rank() OVER (PARTITION BY k ORDER BY v DESC))"
    assert to_multiset(with_rank(df, ["k"], "v")) == to_multiset(df, "*", rank_expr)
