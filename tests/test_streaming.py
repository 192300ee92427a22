"""Tests for streaming loads across restarts, failures and source file changes."""

from collections import Counter
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

import filequay as fq
from filequay.layout import KeyedLayout
from filequay.sinks import catalog
from filequay.sources.archive import LINES_SCHEMA, restore_deliveries
from filequay.sources.files import stream_lines
from filequay.streaming import distinct, upsert
from filequay.streaming.distinct import stream_distinct_json
from filequay.streaming.monitor import monitor_arrivals
from filequay.streaming.upsert import stream_csv_upsert
from tests.support import (
    to_multiset,
    inject_failure_after_write,
    create_lines_df,
    get_executed_plan,
    write,
)

PARITY_PARTITIONED_LAYOUT = KeyedLayout(
    {"k": "bigint", "v": "string"}, ["k"], "odd", "int(k % 2)"
)


@pytest.fixture
def table(warehouse):
    """Return a factory that reopens the table on each call to simulate a job restart."""
    return lambda: warehouse.table("streamed")


@pytest.fixture
def archived(spark, tmp_path):
    """Return a helper that appends lines as a Parquet file and returns a one-file-per-batch stream."""
    source_dir = str(tmp_path / "lines")

    def append_lines(*lines):
        rows = [
            (pos, name, datetime(2023, 1, day), text) for pos, name, day, text in lines
        ]
        spark.createDataFrame(rows, LINES_SCHEMA).coalesce(1).write.mode(
            "append"
        ).parquet(source_dir)
        reader = spark.readStream.schema(LINES_SCHEMA).option("maxFilesPerTrigger", 1)
        return reader.parquet(source_dir).selectExpr("*", "file_name AS source_file")

    return append_lines


def test_each_file_is_loaded_once_with_stored_schema(table, landing):
    def run_stream(run_id):
        return fq.stream_json(table(), str(landing)).run(run_id).rows

    write(landing / "1.json", '{"a":1,"b":1.50}')
    assert [run_stream("1"), run_stream("2")] == [1, 0]
    write(landing / "2 x.json", '{"a":2,"c":5}', "{")
    assert run_stream("3") == 1
    write(landing / "1.json", '{"a":9}')
    assert run_stream("4") == 0
    rows = to_multiset(
        table().read(), "a", "b", "extra_fields.c", "ingest_run_id", "source_file"
    )
    assert set(rows) == {
        ("1", "1.50", None, "1", f"file:{landing}/1.json"),
        ("2", None, "5", "3", f"file:{landing}/2 x.json"),
    }
    assert list(to_multiset(table().companion("rejected").read(), "line_text")) == [
        ("{",)
    ]


def test_schema_evolves_when_stream_starts_on_empty_directory(table, landing):
    for run_id, line in enumerate([None, '{"a":1}', '{"A":2.5,"a":"x"}']):
        if line:
            write(landing / str(run_id), line)
        fq.stream_json(table(), str(landing), infer_types=True, evolve=True).run(
            str(run_id)
        )
    assert [(field.source, field.added_by) for field in table().fields] == [
        ("a", "1"),
        ("A", "2"),
    ]
    rows = to_multiset(table().read(), "a", "A_2", "extra_fields.a")
    assert set(rows) == {(1, None, None), (None, 2.5, "x")}


def test_csv_stream_defers_schema_inference_until_first_header(table, landing):
    fq.stream_csv(table(), str(landing)).run()
    write(landing / "1.csv", "n,s", "1,a")
    fq.stream_csv(table(), str(landing)).run()
    write(landing / "2.csv", "n,later", "2,b")
    fq.stream_csv(table(), str(landing)).run()
    rows = to_multiset(table().read(), "n", "s", "extra_fields.later")
    assert set(rows) == {(1, "a", None), (2, None, "b")}


def test_file_chunks_share_header_across_batches(spark, table, landing):
    lines_df = create_lines_df(spark, {"big": ["n,s", "1,a", "2,a", "3,a"]})
    fq.stream_csv(table(), restore_deliveries(lines_df, str(landing), 2)).run(
        files_per_batch=1
    )
    assert to_multiset(table().read(), "n") == {(1,): 1, (2,): 1, (3,): 1}


def test_batch_retry_after_crash_is_idempotent(table, landing, monkeypatch):
    for number in range(3):
        write(landing / f"{number}.csv", "n,s", f"{number},a", f"{number},a", "broken")
    failing_table = table()
    inject_failure_after_write(monkeypatch, failing_table, "batch-1")
    with pytest.raises(StreamingQueryException):
        fq.stream_csv(failing_table, str(landing)).run(files_per_batch=1)
    assert failing_table.read().count() == 4
    fq.stream_csv(table(), str(landing)).run()
    assert to_multiset(table().read(), "n") == {(0,): 2, (1,): 2, (2,): 2}
    assert table().companion("rejected").read().count() == 3


def test_interrupted_full_refresh_completes_on_next_run(table, landing, monkeypatch):
    write(landing / "1.csv", "n", "1", "a,b")
    write(landing / "2.csv", "n", "2", "a,b")
    fq.stream_csv(table(), str(landing)).run("1", files_per_batch=1)
    write(landing / "3.csv", "n,added", "x,1")
    failing_table = table()
    monkeypatch.setattr(failing_table, "clear", lambda: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        fq.stream_csv(failing_table, str(landing)).run("2", full_refresh=True)
    fq.stream_csv(table(), str(landing)).run("3")
    rows = to_multiset(table().read(), "n", "added", "ingest_run_id")
    assert rows == Counter([("1", None, "3"), ("2", None, "3"), ("x", 1, "3")])
    assert table().companion("rejected").read().count() == 2


def test_drain_to_table_loads_generic_stream_incrementally(spark, table, landing):
    for name, expected_count in (("a", 1), ("b", 1), ("b", 0)):
        write(landing / name, name)
        assert (
            fq.drain_to_table(stream_lines(spark, str(landing)), table()).rows
            == expected_count
        )
    assert to_multiset(table().read(), "line_text") == {("a",): 1, ("b",): 1}


def test_deduplicates_across_runs_and_replays(spark, table, landing, monkeypatch):
    write(landing / "1", '{"a":1}', '{"a":1}', '{"a": 1}', "{")
    stream_distinct_json(table(), stream_lines(spark, str(landing)), ["a"])
    write(landing / "2", '{"a":1}', '{"a":2}', "{")
    failing_table = table()
    inject_failure_after_write(monkeypatch, failing_table, "batch-1")
    with pytest.raises(StreamingQueryException):
        stream_distinct_json(failing_table, stream_lines(spark, str(landing)), ["a"])
    stream_distinct_json(table(), stream_lines(spark, str(landing)), ["a"])
    rows = to_multiset(table().read(), "record_text", "a")
    assert rows == Counter([('{"a":1}', "1"), ('{"a": 1}', "1"), ('{"a":2}', "2")])
    assert to_multiset(table().companion("rejected").read(), "line_text") == {("{",): 2}


def test_small_batch_does_not_shuffle_stored_digests(
    spark, table, landing, monkeypatch
):
    plans = []
    original_lookup_side = distinct.lookup_side
    monkeypatch.setattr(
        distinct,
        "lookup_side",
        lambda df: plans.append(get_executed_plan(df)) or original_lookup_side(df),
    )
    write(landing / "1", '{"a":1}')
    stream_distinct_json(table(), stream_lines(spark, str(landing)), ["a"])
    (semi_join_plan,) = [plan for plan in plans if "LeftSemi" in plan]
    assert (
        "BroadcastHashJoin" in semi_join_plan
        and "hashpartitioning" not in semi_join_plan
    )


def test_upsert_keeps_latest_record_regardless_of_batch_order(table, archived):
    archived(
        (12, "new", 9, ",1"), (13, "new", 9, "first,2"), (14, "new", 9, "second,2")
    )
    stream_csv_upsert(
        table(),
        archived((11, "new", 9, "v,k"), (15, "new", 9, "keyless,")),
        PARITY_PARTITIONED_LAYOUT,
    )
    late_stream = archived(
        (21, "old", 1, "k,v"), (22, "old", 1, "1,stale"), (16, "new", 9, "more,3")
    )
    stream_csv_upsert(table(), late_stream, PARITY_PARTITIONED_LAYOUT)
    assert to_multiset(table().read(), "k", "v") == Counter(
        [(1, None), (2, "second"), (3, "more")]
    )
    assert list(to_multiset(table().companion("rejected").read(), "reject_reason")) == [
        ("missing_key",)
    ]


def test_upsert_recovers_from_commit_failure_on_restart(table, archived, monkeypatch):
    initial_stream = archived(
        (1, "f", 1, "k,v"), (2, "f", 1, "1,a"), (3, "f", 1, "2,a")
    )
    stream_csv_upsert(table(), initial_stream, PARITY_PARTITIONED_LAYOUT)
    updates_stream = archived(
        (4, "f", 2, "1,b"), (5, "f", 2, "2,b"), (6, "f", 2, "broken")
    )
    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(catalog, "add_partitions", lambda *_: 1 / 0)
        stream_csv_upsert(table(), updates_stream, PARITY_PARTITIONED_LAYOUT)
    assert to_multiset(table().read(), "v") == {("a",): 2}
    stream_csv_upsert(table(), updates_stream, PARITY_PARTITIONED_LAYOUT)
    assert to_multiset(table().read(), "v") == {("b",): 2}
    assert table().companion("rejected").read().count() == 1


def test_upsert_loads_file_that_arrives_mid_run(table, archived, monkeypatch):
    original_drain = upsert.drain
    pending_files = [[(5, "late", 2, "v,k"), (6, "late", 2, "b,2")]]

    def drain_then_add_file(*args):
        report = original_drain(*args)
        if pending_files:
            archived(*pending_files.pop())
        return report

    monkeypatch.setattr(upsert, "drain", drain_then_add_file)
    stream_csv_upsert(
        table(),
        archived((1, "early", 1, "k,v"), (2, "early", 1, "1,a")),
        PARITY_PARTITIONED_LAYOUT,
    )
    assert set(to_multiset(table().read(), "k", "v")) == {(1, "a"), (2, "b")}


def test_arrival_totals_include_late_data(table, archived):
    monitor_arrivals(table(), {"feed": archived((1, "f", 9, "é"), (2, "f", 1, " \t"))})
    monitor_arrivals(table(), {"feed": archived((3, "f", 1, "x"))})
    totals = to_multiset(
        table().read(), "day(arrival_day)", "line_count", "blank_lines", "byte_count"
    )
    assert set(totals) == {(9, 1, 0, 3), (1, 2, 1, 5)}
