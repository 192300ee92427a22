"""Tests for raw tables, audit columns and table reports."""

from datetime import UTC, datetime
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import lit

import filequay as fq
from filequay.session import run_concurrently, new_work_folder
from filequay.sinks.tables import Definition
from tests.support import to_multiset, get_executed_plan


def ids(table):
    return sorted(row.id for row in table.read().collect())


def create_failing_df(spark):
    return spark.range(100).selectExpr("IF(id = 99, raise_error('bad row'), id) AS id")


def test_append_keeps_duplicates_and_matches_columns_by_name(spark, warehouse):
    table = warehouse.table("t")
    df = spark.range(2).selectExpr("id", "'x' AS name")
    assert fq.append_table(df, table, "It's a 'table'") == 2
    fq.append_table(df.select("name", "id"), table)
    assert to_multiset(spark.table(table.full_name)) == {(0, "x"): 2, (1, "x"): 2}
    assert spark.catalog.getTable(table.full_name).description == "It's a 'table'"
    with pytest.raises(ValueError, match="differ"):
        fq.append_table(df.selectExpr("id / 2 AS id", "name"), table)


def test_overwrite_replaces_all_loads_and_can_read_from_target(spark, warehouse):
    table = warehouse.table("t")
    for _ in range(2):
        fq.append_table(spark.range(3), table)
    fq.overwrite_table(table.read().filter("id > 0").distinct(), table)
    assert ids(table) == [1, 2]
    fq.overwrite_table(table.read().filter("id > 1"), table)
    assert ids(table) == [2]
    assert fq.overwrite_table(spark.range(0), table) == 0 and ids(table) == []
    fq.overwrite_table(spark.range(1).selectExpr("'a' AS id"), table)
    assert ids(table) == ["a"]


@pytest.mark.parametrize("first_write", [fq.append_table, fq.overwrite_table])
def test_failed_overwrite_preserves_existing_rows(spark, warehouse, first_write):
    table = warehouse.table("t")
    first_write(spark.range(2), table)
    with pytest.raises(Exception, match="bad row"):
        fq.overwrite_table(create_failing_df(spark), table)
    assert ids(table) == [0, 1]


def test_append_does_not_commit_temporary_files_from_killed_job(spark, warehouse):
    table = warehouse.table("t")
    table.define(Definition(spark.range(1).schema))
    spark.range(5, 9).write.parquet(f"{table.location}/load_key=k/_temporary/0/task_1")
    table.write_load("k", spark.range(1), append=True)
    assert ids(table) == [0]


def test_table_dropped_from_catalog_is_reregistered(spark, warehouse):
    df = spark.range(2).withColumn("part_id", lit(3))
    table = warehouse.table("t")
    table.define(Definition(df.schema, "kept", partition_by="part_id"))
    table.write_load(3, df)
    spark.sql(f"DROP TABLE {table.full_name}")
    assert to_multiset(warehouse.table("t").read()) == to_multiset(df)
    assert spark.catalog.getTable(table.full_name).description == "kept"
    assert "PartitionFilters: [isnotnull(part_id" in get_executed_plan(
        table.read().filter("part_id = 3")
    )
    table.clear()
    assert ids(table) == []


def test_qualified_table_name_requires_existing_catalog(spark, warehouse):
    name = f"spark_catalog.{warehouse.namespace}.t"
    df = spark.range(2).withColumn("part_id", lit(3))
    table = fq.open_table(spark, name)
    for comment in ("first", "second"):
        table.define(Definition(df.schema, comment, partition_by="part_id"))
        table.write_load(3, df)
    assert (
        spark.table(name).count() == 2
        and spark.catalog.getTable(name).description == "second"
    )
    with pytest.raises(ValueError, match="no catalog 'absent'"):
        fq.open_table(spark, "absent.raw.t")


def test_overwrite_rejects_existing_non_raw_table(spark, warehouse):
    spark.range(2).write.saveAsTable(f"{warehouse.namespace}.theirs")
    with pytest.raises(ValueError, match="not a raw table"):
        fq.overwrite_table(spark.range(5), warehouse.table("theirs"))
    assert spark.table(f"{warehouse.namespace}.theirs").count() == 2


def test_overwrite_rejects_location_with_unrelated_files(spark, warehouse):
    spark.range(2).write.parquet(f"{warehouse.root}/theirs")
    with pytest.raises(ValueError, match="already holds files"):
        fq.overwrite_table(spark.range(5), warehouse.table("theirs"))


@pytest.mark.parametrize("name", ["", "../up", "_state", "a.b"])
def test_warehouse_rejects_unsafe_table_names(warehouse, name):
    with pytest.raises(ValueError):
        warehouse.table(name)


def test_audit_columns_are_appended_and_constant_per_write(spark):
    load_time = datetime(2024, 1, 1, tzinfo=UTC)
    audited_df = fq.with_audit(
        spark.range(1), "m", "src", run_id="r", load_time=load_time, tags={"try": 2}
    )
    assert audited_df.columns[1:] == [
        "load_dt",
        "source_path",
        "ingest_mode",
        "ingest_run_id",
        "try",
    ]
    assert list(to_multiset(audited_df, "unix_seconds(load_dt)", "source_path")) == [
        (load_time.timestamp(), "src")
    ]
    assert (
        len(to_multiset(fq.with_audit(spark.range(0, 99, 1, 9), "m", "src"), "load_dt"))
        == 1
    )
    with pytest.raises(ValueError, match="already have audit columns"):
        fq.with_audit(audited_df, "m", "src")


def test_counts_and_previews(spark):
    df = spark.range(10).selectExpr("id", "nullif(id % 3, 0) AS key")
    assert fq.row_count(df).first().cnt == 10
    counts = fq.preview(fq.counts_by(df, "key"), order_by=["key"]).collect()
    assert counts == [(None, 4), (1, 3), (2, 3)]
    assert fq.preview(df, 3).count() == 3
    preview_df = fq.preview(df, 5, ["key", "id"])
    assert [row.id for row in preview_df.collect()] == [0, 3, 6, 9, 1]
    assert "TakeOrderedAndProject" in get_executed_plan(preview_df)


def test_diff_rows_detects_mismatches_when_counts_match(spark):
    source_df = spark.createDataFrame([(None,), (None,), ("a",)], "v string")
    target_df = spark.createDataFrame([(None,), ("b",), ("a",)], "v string")
    assert fq.reconcile_counts(source_df, target_df).first() == (3, 3, True)
    assert fq.reconcile_counts(source_df, target_df.limit(0)).first() == (3, 0, False)
    assert set(to_multiset(fq.diff_rows(source_df, target_df))) == {
        (None, 2, 1),
        ("b", 0, 1),
    }


def test_work_folders_are_unique_and_under_checkpoint_dir(spark):
    first = new_work_folder(spark, "x")
    second = new_work_folder(spark, "x")
    assert first != second and first.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_work_folder_requires_checkpoint_dir_on_cluster():
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_work_folder(session, "x")


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda n: results.append(spark.range(6 // n).count()), [0, 1, 2]
        )
    assert sorted(results) == [3, 6]
