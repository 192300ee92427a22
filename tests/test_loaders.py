"""Tests for rerunning, rejecting and resuming batch loads. Invalid inputs are synthetic."""

import os
import shutil
from dataclasses import replace

import pytest
from pyspark.sql.functions import expr, lit

import filequay as fq
from filequay.functions.paths import delivery_name
from filequay.layout import KeyedLayout
from filequay.loaders.discovery import describe_columns
from filequay.loaders.feeds import CSV_TYPED, load_csv_with_quarantine, load_feed
from filequay.loaders.merges import merge_into, merge_revisions, write_history
from filequay.loaders.report import report_row_count
from filequay.operators.deliveries import reconcile_line_counts
from filequay.operators.records import parse_json_lines
from filequay.operators.storing import cast_stored_values
from filequay.sinks import catalog
from filequay.sources.archive import restore_deliveries
from tests.support import (
    to_multiset,
    inject_failure_after_write,
    create_lines_df,
    write,
)


@pytest.fixture
def table(warehouse):
    return warehouse.table("raw")


def test_rerun_replaces_or_appends_per_source_path(table, landing):
    first_path = write(landing / "1.csv", "n,s", "1,a")
    second_path = write(landing / "2.csv", "n,s", "2,b")
    for path, on_rerun in [
        (first_path, "replace"),
        (second_path, "replace"),
        (first_path, "append"),
    ]:
        fq.load_csv(table, path, on_rerun)
    assert to_multiset(table.read(), "n") == {(1,): 2, (2,): 1}
    assert fq.load_csv(table, f"file:{landing}/./1.csv").rows == 1
    assert to_multiset(table.read(), "n") == {(1,): 1, (2,): 1}
    assert table.read().columns == ["n", "s", "load_dt", "source_path", "ingest_mode"]
    with pytest.raises(fq.RefusedSource, match="Unfit cell in int column n: 2.5"):
        fq.load_csv(table, write(landing / "1.csv", "n,s", "3,a", "2.5,a"))
    assert to_multiset(table.read(), "n") == {(1,): 1, (2,): 1}


def test_rejects_entire_part_on_schema_mismatch_with_first_part(table, landing):
    write(landing / "mixed" / "a.csv", "n,s", "6,a")
    write(landing / "mixed" / "b.csv", "s,n", "6,6")
    paths = [
        write(landing / "first", "n,s", "1,a"),
        write(landing / "unfit", "n,s", "2,a", "x,a"),
        write(landing / "swapped", "s,n", "3,3"),
        write(landing / "too long", "n,s", "4,a,extra"),
        write(landing / "only header", "n,s"),
        str(landing / "mixed"),
        write(landing / "last", "n,s", ",7"),
        write(landing / "empty"),
    ]
    reports = fq.load_csv_parts(table, paths)
    assert [i for i, report in enumerate(reports, 1) if report.status == "loaded"] == [
        1,
        5,
        7,
    ]
    assert set(to_multiset(table.read(), "part_id", "n", "s")) == {
        (1, 1, "a"),
        (7, None, "7"),
    }


def test_rejected_first_part_aborts_load(table, landing):
    paths = [write(landing / "1", "n,s", "1"), write(landing / "2", "other", "2")]
    with pytest.raises(fq.RefusedSource):
        fq.load_csv_parts(table, paths)
    assert not table.exists


def test_reload_replaces_single_part_unless_rejected(table, landing):
    fq.load_csv_parts(
        table, [write(landing / name, "n,s", f"{name},a") for name in "123"]
    )
    invalid_path = write(landing / "bad", "n,s", "9,a", "x,a")
    assert fq.load_csv_part(table, invalid_path, 1).status == "refused"
    fq.load_csv_part(table, write(landing / "good", "n,s", "8,a"), 2)
    fq.load_csv_part(table, write(landing / "none", "n,s"), 3)
    assert to_multiset(table.read(), "part_id", "n") == {(1, 1): 1, (2, 8): 1}


def test_new_delivery_is_never_mixed_with_stale_parts(spark, table, landing, tmp_path):
    def split_and_load(*ids):
        fq.split_csv(
            spark,
            write(landing / "a.csv", "id,s", *(f"{n},a" for n in ids)),
            str(parts_dir),
        )
        return [
            report.status
            for report in fq.load_csv_parts(table, fq.chunk_paths(str(parts_dir), 4))
        ]

    parts_dir = tmp_path / "parts"
    split_and_load(*range(1, 9))
    assert split_and_load(0, 1, "x", 3, 4, 5, 6, 7, 8) == [
        "loaded",
        "loaded",
        "refused",
        "loaded",
    ]
    assert sorted(row.id for row in table.read().collect()) == [0, 1, 3, 4, 5, 7, 8]
    assert split_and_load(*"wxyz") == ["refused"] * 4 and table.read().count() == 7


def test_hinted_columns_are_stored_as_inferred_and_cast_from_original_values(
    table, landing
):
    type_hints = {"name": "string", "n": "bigint"}
    path = write(landing / "a.csv", "name,n", "007,12.0", "8,999999999999999999")
    fq.load_csv_parts(table, [path], settings=fq.CsvSettings(hints=type_hints))
    assert table.read().dtypes[:2] == [("name", "int"), ("n", "double")]
    cast_df = cast_stored_values(table.read(), table.fields, type_hints)
    assert set(to_multiset(cast_df)) == {("007", None), ("8", 999999999999999999)}
    assert (
        fq.load_csv_part(table, write(landing / "b.csv", "name,n", "x,1"), 2).status
        == "refused"
    )


def test_loads_log_row_counts(table, landing, caplog):
    caplog.set_level("INFO", "filequay")
    for _ in range(2):
        fq.load_xml_lines(table, write(landing / "a.xml", "a", "b", "c"), "append")
    report_row_count(table)
    assert caplog.text.count("rows=3") == 2 and "raw holds 6 rows" in caplog.text


def test_declared_types_keep_uncastable_values_in_extra_fields(table, landing):
    path = write(landing / "a.csv", "code,n", "007,1", "008,n/a")
    fq.load_csv(table, path, settings=fq.CsvSettings(types={"n": "bigint"}))
    rows = to_multiset(table.read(), "code", "n", "to_json(extra_fields)")
    assert set(rows) == {("007", 1, None), ("008", None, '{"n":"n/a"}')}


def test_resume_skips_completed_parts_and_retries_failed_part(
    table, landing, monkeypatch
):
    paths = [write(landing / name, "n,s", f"{name},a") for name in "123"]
    inject_failure_after_write(monkeypatch, table, 2)
    with pytest.raises(OSError):
        fq.load_csv_parts(table, paths, settings=fq.CsvSettings(tags={"attempt": 1}))
    reopened_table = table.warehouse.table(table.name)
    reports = fq.load_csv_parts(
        reopened_table, paths, "resume", fq.CsvSettings(tags={"attempt": 2})
    )
    assert [report.status for report in reports] == ["skipped", "loaded", "loaded"]
    assert to_multiset(reopened_table.read(), "n", "attempt") == {
        (1, 1): 1,
        (2, 2): 1,
        (3, 2): 1,
    }


def test_resume_ignores_progress_from_previous_delivery(table, landing, monkeypatch):
    fq.load_csv_parts(
        table, [write(landing / name, "n,s", f"{name},old") for name in "123"]
    )
    paths = [write(landing / name, "n,s", f"{name},new") for name in "123"]
    inject_failure_after_write(monkeypatch, table, 2)
    with pytest.raises(OSError):
        fq.load_csv_parts(table, paths)
    reports = fq.load_csv_parts(table.warehouse.table(table.name), paths, "resume")
    assert [report.status for report in reports] == ["skipped", "loaded", "loaded"]
    assert to_multiset(table.read(), "s") == {("new",): 3}


def test_creates_table_with_comment_for_each_source(spark, warehouse, landing):
    sources = {
        "a": write(landing / "a.csv", "x,y", ",", '"1\n2",'),
        "b": write(landing / "b.csv", "z"),
    }
    assert [report.rows for report in fq.load_csv_tables(warehouse, sources)] == [2, 0]
    assert warehouse.table_names() == ["a", "b"]
    assert "b.csv" in spark.catalog.getTable(warehouse.table("b").full_name).description


def test_xml_lines_are_replaced_by_default(table, landing):
    write(landing / "a.xml", "<row>", "")
    for run_id in ("1", "2"):
        fq.load_xml_lines(table, str(landing), run_id=run_id)
    assert to_multiset(table.read(), "xml", "ingest_run_id") == {
        ("<row>", "2"): 1,
        ("", "2"): 1,
    }


def test_new_files_are_loaded_exactly_once_after_crash(table, landing, monkeypatch):
    names = [f"[{i}]*.xml" for i in range(6)]
    for name in names:
        write(landing / name, name)
    inject_failure_after_write(monkeypatch, table, 2)
    with pytest.raises(OSError):
        fq.load_new_files(table, str(landing), files_per_load=2)
    reopened_table = table.warehouse.table(table.name)
    statuses = to_multiset(fq.load_new_files(reopened_table, str(landing)), "status")
    assert set(statuses) == {("loaded",), ("skipped",)}
    assert to_multiset(reopened_table.read(), "xml") == {(name,): 1 for name in names}


@pytest.mark.parametrize(
    "document", ['{"a":["x"],"b":"y"}', '{"a":["x"', '["x"]', '{"a":[]} x']
)
def test_invalid_document_fails_load_and_leaves_table_unchanged(
    table, landing, document
):
    fq.load_json_map(
        table, write(landing / "good.json", '{"a":["x"],', '"a":["y"],"b":null}')
    )
    with pytest.raises(Exception, match="not a JSON map"):
        fq.load_json_map(table, write(landing / "bad.json", document))
    assert set(to_multiset(table.read(), "level", "field")) == {("a", "x"), ("a", "y")}


def test_json_array_load_preserves_duplicates_and_nulls(table, landing):
    for _ in range(2):
        fq.load_json_array(table, write(landing / "a.json", '["a", null,', '1, "a"]'))
    assert to_multiset(table.read(), "metric") == {("a",): 2, (None,): 1, ("1",): 1}


def test_invalid_documents_can_be_skipped_and_are_counted(table, landing):
    for i, document in enumerate(['["a"]', "[]", "[bad", "{}"]):
        write(landing / str(i), document)
    report = fq.load_json_array(table, str(landing), skip_invalid=True)
    assert (report.rows, report.skipped_documents) == (1, 2)


def test_refresh_loads_latest_valid_release(table, landing):
    def write_and_refresh(name, mtime, document):
        os.utime(write(landing / name, document), (mtime, mtime))
        return fq.refresh_json_map(table, str(landing))

    assert (
        write_and_refresh("c", 300, "{").status == "refused"
        and table.read().count() == 0
    )
    write_and_refresh("a", 200, '{"zip":["new"]}')
    write_and_refresh("b", 100, '{"zip":["old"]}')
    assert list(to_multiset(table.read(), "field")) == [("new",)]
    assert ("c", "refused") in to_multiset(
        table.companion("releases").read(), "file_name", "status"
    )


def test_strict_load_reports_first_error_per_file(table, landing):
    files = {
        "z first": ["n,n,s", "1,x,a", "", "2,y,b"],
        "header": ["n,s,n", "x"],
        "broken": ["n,n,s", "x,x,a", '1,2,"'],
        "unfit": ["n,n,s", "3,x,a", "1.5,x,a"],
        "sound": ['"n",n,s', ",,"],
    }
    for mtime, (name, lines) in enumerate(files.items(), start=1):
        os.utime(write(landing / name, *lines), (mtime, mtime))
    expected_statuses = [
        "loaded",
        "header_differs",
        "broken_line",
        "unfit_cell",
        "loaded",
    ]
    for _ in range(2):
        status_df = fq.load_csv_files_strictly(table, str(landing))
        assert set(to_multiset(status_df)) == set(
            zip(files, range(1, 6), expected_statuses)
        )
        assert to_multiset(table.read(), "part_id", "n") == {
            (1, 1): 1,
            (1, 2): 1,
            (5, None): 1,
        }


def test_each_line_is_loaded_or_quarantined(spark, table):
    lines_df = create_lines_df(spark, {"f": ["b,other,a", "1,x,2", "x,x,y", "", "1,2"]})
    report = load_csv_with_quarantine(
        table, lines_df, {"a": "int", "b": "int", "c": "date"}
    )
    assert (report.rows, report.rejected_lines) == (1, 2)
    assert list(to_multiset(table.read(), "a", "b", "c", "extra_fields.other")) == [
        (2, 1, None, "x")
    ]
    quarantine_df = table.companion("rejected").read()
    rejected_rows = to_multiset(
        quarantine_df, "line_text", "reject_reason", "reject_column"
    )
    assert set(rejected_rows) == {
        ("x,x,y", "unfit_cell", "b"),
        ("1,2", "broken_line", None),
    }


def test_line_counts_reconcile_for_multipart_delivery(spark, table, landing):
    lines_df = create_lines_df(spark, {"big": ["a,b", *["1,2", "", "1"] * 5]})
    restored_dir = restore_deliveries(lines_df, str(landing), piece_lines=4)
    load_feed(table, restored_dir, CSV_TYPED)
    rejected_df = table.companion("rejected").read()
    reconciliation_df = reconcile_line_counts(
        fq.read_lines(spark, restored_dir), table.read(), rejected_df, True
    )
    assert reconciliation_df.collect() == [("big", 16, 1, 5, 5, 5)]
    assert set(to_multiset(table.read(), delivery_name("source_file"))) == {("big",)}


def test_discovery_infers_nested_json_schema(table, landing):
    write(
        landing / "data",
        '{"n":1,"ok":true,"o":{"a":[{"x":1}]},"l":[],"cased":{"k":1,"K":2},"none":{}}',
        '{"n":2.5,"o":{"a":[{"x":1.5,"y":"s"}],"b":null},"l":[[1]]}',
        '{"n":',
    )
    report = fq.load_unknown_layout(table, str(landing))
    assert (report.rows, report.rejected_lines) == (2, 1)
    column_stats = to_multiset(
        describe_columns(table.read()), "column_path", "data_type", "filled_rows"
    )
    assert set(column_stats) >= {
        ("n", "double", 2),
        ("ok", "boolean", 1),
        ("o.a", "array<struct<x:double,y:string>>", 2),
        ("l", "array<array<bigint>>", 2),
        ("cased", "variant", 1),
        ("none", "variant", 1),
    }
    values = to_multiset(table.read(), "o.a[0].x", "to_json(cased)")
    assert set(values) == {(1.0, '{"K":2,"k":1}'), (1.5, None)}


def test_discovery_merges_columns_from_all_csv_headers(table, landing):
    write(landing / "1", "day,n", "2020-01-31,1")
    write(landing / "2", "n,note", "2.5,x")
    fq.load_unknown_layout(table, str(landing))
    assert table.read().dtypes[:3] == [
        ("day", "date"),
        ("n", "double"),
        ("note", "string"),
    ]


def test_format_detection_tolerates_leading_malformed_lines(table, landing):
    write(
        landing / "1", *["junk, retrying"] * 600, *(f'{{"n":{n}}}' for n in range(5000))
    )
    write(landing / "2", *["junk"] * 9000)
    report = fq.load_unknown_layout(table, str(landing))
    assert (report.rows, report.rejected_lines) == (5000, 9600)
    assert table.read().dtypes[0] == ("n", "bigint")


def test_discovery_supports_multiline_json_mixed_with_jsonl(table, landing):
    write(landing / "array", "[", "  {", '    "n": 1', "  },", '  {"n": 2}', "]")
    write(landing / "object", "{", '  "n": 3', "}")
    write(landing / "lines", '{"n":4}')
    write(landing / "spoiled", "[", '  {"n": 5,', "]")
    assert fq.load_unknown_layout(table, str(landing)).rejected_lines == 3
    assert sorted(row.n for row in table.read().collect()) == [1, 2, 3, 4]


def test_discovery_supports_multiline_csv_cells(table, landing):
    write(landing / "1", "n,v", '1,"x\n9,y\nz"', "2,plain")
    fq.load_unknown_layout(table, str(landing))
    assert set(to_multiset(table.read(), "n", "v")) == {(1, "x\n9,y\nz"), (2, "plain")}


def test_discovery_rejects_mixed_csv_and_json_directory(table, landing):
    write(landing / "1", "n,v", "1,a")
    write(landing / "2", '{"n":2}')
    with pytest.raises(fq.RefusedSource, match="1 is CSV; .*2 is JSON Lines"):
        fq.load_unknown_layout(table, str(landing))
    assert not table.exists


RANGE_PARTITIONED_LAYOUT = KeyedLayout(
    {"k": "bigint", "v": "string"}, ["k"], "ten", "int(k DIV 10)"
)


@pytest.fixture
def history(spark, table):
    rows = [(1, "a"), (1, "b"), (2, "c"), (2, "c"), (None, "d"), (50, "e")]
    write_history(
        table,
        spark.createDataFrame(rows, "k bigint, v string"),
        RANGE_PARTITIONED_LAYOUT,
    )
    return table


def test_merge_upserts_by_key_and_rewrites_only_affected_partitions(spark, history):
    unaffected_files = {
        path for path in history.read().inputFiles() if "ten=0" not in path
    }
    changes = ['{"k":1,"v":"x"}', '{"k":"01"}', '{"k":20,"v":"y"}', "{}", "{"]
    lines_df = create_lines_df(spark, {"f": changes})
    parsed_df = parse_json_lines(lines_df.withColumn("arrived_at", lit(0)))
    report = merge_revisions(history, parsed_df, RANGE_PARTITIONED_LAYOUT)
    assert (report.rows, report.rejected_lines) == (2, 2)
    assert to_multiset(history.read(), "k", "v", "merge_action") == {
        (1, None, "updated"): 1,
        (20, "y", "inserted"): 1,
        (2, "c", "kept"): 2,
        (None, "d", "kept"): 1,
        (50, "e", "kept"): 1,
    }
    assert unaffected_files <= set(history.read().inputFiles())
    rows = to_multiset(history.read())
    files = set(history.read().inputFiles())
    merge_revisions(history, parsed_df, RANGE_PARTITIONED_LAYOUT)
    assert (to_multiset(history.read()), set(history.read().inputFiles())) == (
        rows,
        files,
    )
    assert history.companion("rejected").read().count() == 2


def test_merge_failure_between_partitions_leaves_table_unchanged(
    spark, history, monkeypatch
):
    rows_before = to_multiset(history.read())
    original_add_partitions = catalog.add_partitions
    lines_df = create_lines_df(spark, {"f": ['{"k":1,"v":"x"}', '{"k":50,"v":"x"}']})
    parsed_df = parse_json_lines(lines_df.withColumn("arrived_at", lit(0)))

    def fail_after_first_partition(session, table_name, partition_column, locations):
        original_add_partitions(
            session, table_name, partition_column, dict([min(locations.items())])
        )
        raise OSError("lost")

    with monkeypatch.context() as patcher, pytest.raises(OSError):
        patcher.setattr(catalog, "add_partitions", fail_after_first_partition)
        merge_revisions(history, parsed_df, RANGE_PARTITIONED_LAYOUT)
    reopened_table = history.warehouse.table(history.name)
    assert (
        to_multiset(spark.table(history.full_name))
        == to_multiset(reopened_table.read())
        == rows_before
    )
    merge_revisions(reopened_table, parsed_df, RANGE_PARTITIONED_LAYOUT)
    assert to_multiset(reopened_table.read(), "v") == {("x",): 2, ("c",): 2, ("d",): 1}
    assert history.warehouse.table_names() == ["raw", "raw_rejected"]


def test_failed_merge_leaves_table_unchanged(history):
    rows_before = to_multiset(history.read())

    def resolve_with_error(_, changes_df):
        return changes_df.withColumn("v", expr("string(raise_error('bad change'))"))

    with pytest.raises(Exception, match="bad change"):
        merge_into(history, history.read().filter("k = 1"), ["k"], resolve_with_error)
    assert to_multiset(history.read()) == rows_before


def test_merge_fails_on_missing_partition_directory(history):
    history.define(replace(history.definition, versions={"0": "a", "7": "a"}))
    shutil.rmtree(f"{history.location.removeprefix('file:')}/ten=7")
    with pytest.raises(RuntimeError, match="ten=7"):
        merge_into(history, history.read(), ["k"], lambda _, changes_df: changes_df)
