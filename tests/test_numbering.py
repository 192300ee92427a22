"""Tests for row numbering, round-robin and range splitting, and their physical plans."""

import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from filequay import (
    read_lines,
    select_chunk,
    split_by_range,
    split_round_robin,
    with_row_number,
)
from filequay.functions.paths import file_sort_key
from filequay.operators.lookup import BROADCAST_LIMIT_SETTING, lookup_side
from filequay.operators.numbering import sort_with_salt
from tests.support import to_multiset, get_executed_plan, write


@examples(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.sets(st.integers(-(2**63), 2**63 - 1), max_size=60),
    st.integers(1, 6),
    st.integers(1, 5),
)
def test_round_robin_follows_key_order_for_any_partitioning(
    spark, keys, num_parts, num_partitions
):
    df = spark.createDataFrame([(key,) for key in keys], "_id bigint").repartition(
        num_partitions
    )
    expected = [(key, rank % num_parts + 1) for rank, key in enumerate(sorted(keys))]
    assert to_multiset(split_round_robin(df, num_parts, ["_id"])) == Counter(expected)


def test_skewed_key_is_salted_and_numbered_without_gaps(spark, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(0, 9000, 1, 30).selectExpr("IF(id % 3 = 0, id, NULL) AS key")
    assert (
        max(to_multiset(sort_with_salt(df, ["key"]), "spark_partition_id()").values())
        < 2000
    )
    rows = sorted(to_multiset(with_row_number(df, ["key"]), "rn", "key").elements())
    assert rows == list(enumerate([None] * 6000 + list(range(0, 9000, 3)), start=1))


@pytest.mark.parametrize("broadcast_limit", ["0", "1000000"])
def test_numbering_preserves_order_across_files_and_splits(
    spark, landing, settings, broadcast_limit
):
    settings("spark.sql.files.maxPartitionBytes", "700")
    settings("spark.sql.files.openCostInBytes", "1")
    settings(BROADCAST_LIMIT_SETTING, broadcast_limit)
    for name, numbers in {
        "b": range(1001, 1004),
        "a+": range(6, 1001),
        "a b": range(1, 6),
    }.items():
        write(landing / name, *map(str, numbers))
    numbered_df = with_row_number(read_lines(spark, str(landing)))
    assert sorted(to_multiset(numbered_df, "rn", "int(line_text)")) == [
        (n, n) for n in range(1, 1004)
    ]


def test_row_numbers_are_stable_on_recomputation(spark):
    """Use nondeterministic input to simulate data changing on recomputation after executor loss."""
    nondeterministic_df = spark.range(500).selectExpr(
        "reflect('java.util.UUID', 'randomUUID') AS key"
    )
    numbered_df = with_row_number(nondeterministic_df, ["key"])
    first_run, second_run = (
        sorted(to_multiset(numbered_df, "key", "rn")) for _ in range(2)
    )
    assert first_run == second_run and [rn for _, rn in first_run] == list(
        range(1, 501)
    )


def test_numbering_in_file_order_avoids_shuffle(spark, landing):
    plan = get_executed_plan(
        split_round_robin(read_lines(spark, write(landing / "a", "1", "2")))
    )
    assert "Window" not in plan and " Exchange" not in plan


def test_numbering_fails_when_input_splits_change(spark, landing, settings):
    numbered_df = with_row_number(
        read_lines(spark, write(landing / "a", *map(str, range(500))))
    )
    settings("spark.sql.files.maxPartitionBytes", "300")
    with pytest.raises(Exception, match="input changed"):
        numbered_df.collect()


def test_six_digit_part_files_sort_after_five_digit_ones(spark):
    paths = [
        f"/out/part-{number:05d}-0123abcd-77-c000.csv" for number in (9, 99999, 100000)
    ]
    df = spark.createDataFrame([(path,) for path in paths], "path string")
    assert [
        path for _, path in sorted(to_multiset(df, file_sort_key("path"), "path"))
    ] == paths


def test_select_chunk_drops_part_id_column(spark):
    chunk_df = select_chunk(split_round_robin(spark.range(10), 4, ["id"]), 2)
    assert sorted(to_multiset(chunk_df)) == [(1,), (5,), (9,)]


def test_chunking_rejects_column_name_collision_and_zero_parts(spark):
    with pytest.raises(ValueError, match="already have"):
        split_round_robin(spark.range(1).toDF("PART_ID"))
    with pytest.raises(ValueError, match="at least 1"):
        split_by_range(spark.range(1), ["id"], parts=0)


@pytest.mark.parametrize("count", [0, 3, 101])
def test_range_split_of_small_table_is_balanced(spark, count):
    rng = random.Random(count)
    rows = [(rng.choice([None, "a", "a", "b"]), i) for i in range(count)]
    chunked_df = split_by_range(
        spark.createDataFrame(rows, "key string, pos int"), ["key", "pos"]
    )
    part_ids = [
        part_id
        for _, _, part_id in sorted(
            to_multiset(chunked_df), key=lambda row: (row[0] or "", row[1])
        )
    ]
    assert part_ids == sorted(part_ids) and len(part_ids) == count
    assert all(abs(part_ids.count(part_id) - count / 4) < 1 for part_id in range(1, 5))


def test_sampled_range_boundaries_balance_skewed_key_within_one_percent(spark):
    count = 2_000_000
    df = spark.range(count).selectExpr("IF(id % 3 = 0, id % 50, 7) AS key", "id")
    chunked_df = split_by_range(df, ["key", "id"])
    row_counts = dict(chunked_df.groupBy("part_id").count().collect())
    assert all(
        abs(row_counts[part_id] - count / 4) < count / 100 for part_id in range(1, 5)
    )
    assert "Exchange" not in get_executed_plan(chunked_df)


def test_lookup_over_broadcast_limit_uses_aqe_skew_join(spark, settings):
    """With 8 partitions, a key with a third of the rows is below Spark's 5x-median skew threshold."""
    settings("spark.sql.shuffle.partitions", "200")
    facts_df = spark.range(0, 200_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id % 100) AS key", "id"
    )
    lookup_df = facts_df.groupBy("key").count()
    assert "BroadcastHashJoin" in get_executed_plan(
        facts_df.join(lookup_side(lookup_df), "key")
    )
    settings(BROADCAST_LIMIT_SETTING, "100")
    settings("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "100k")
    settings("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    joined_df = facts_df.join(lookup_side(lookup_df), "key")
    assert len(joined_df.collect()) == 200_000
    assert "skew=true" in get_executed_plan(joined_df)
