"""Consecutive row numbering from 1, without moving all rows to a single partition.

``monotonically_increasing_id`` is consecutive within each split that a task reads. One summary
row per split holds its offset (the number of preceding rows), and a join adds that to the ids.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, spark_partition_id

from filequay.functions.paths import file_sort_key, percent_decode
from filequay.functions.sql import quote
from filequay.operators.lookup import lookup_side
from filequay.session import materialize, pin_file_splits

Keys = Sequence[str | Column]

# Sort order of the file splits identified by :func:`with_file_split`.
FILE_ORDER = f"{file_sort_key(percent_decode('__stretch.path'))}, __stretch.start"


def sort_with_salt(df: DataFrame, order_by: Keys) -> DataFrame:
    """Sort globally, salting the sort key to spread skewed keys across partitions.

    Ties are broken by the source partition id, which is stable across task retries.
    """
    salted = df.withColumn("__origin", spark_partition_id())
    return salted.orderBy(*order_by, "__origin").drop("__origin")


def with_row_number(
    df: DataFrame, order_by: Keys | None = None, column: str = "rn"
) -> DataFrame:
    """Add a bigint row number, in key order if ``order_by`` is given, otherwise in file order.

    File order is by file name, then by position in the file. It shuffles no rows, and requires a
    DataFrame derived from a file scan using only projections and filters. Key order sorts once and
    materializes the result in the work directory, because a second sort would sample different
    partition boundaries.
    """
    if order_by:
        sorted_df = sort_with_salt(df, order_by).selectExpr(
            "*",
            "spark_partition_id() AS __stretch",
            "monotonically_increasing_id() AS __id",
        )
        return _number_rows_by_split(
            materialize(sorted_df, "sorted"), "__stretch", df.columns, column
        )
    return _number_rows_by_split(with_file_split(df), FILE_ORDER, df.columns, column)


def with_offset_value(
    numbered: DataFrame, value: Column, offset: int, column: str
) -> DataFrame:
    """Add ``value`` from the row at ``rn + offset`` (lead or lag), or null if out of range."""
    shifted = numbered.select((col("rn") - offset).alias("rn"), value.alias(column))
    return numbered.join(shifted, "rn", "left")


def with_rank(
    df: DataFrame, keys: Sequence[str], value: str, column: str = "rank"
) -> DataFrame:
    """Add the rank by descending ``value`` within each key group; null if a key or value is null.

    Unlike a window, this spreads a large group across tasks. ``df`` is read more than once.
    """
    join_keys = [*keys, value]
    numbered = with_row_number(df.select(join_keys).dropna(), [*keys, desc(value)])
    value_starts = numbered.groupBy(join_keys).agg(F.min("rn").alias("rn"))
    group_starts = lookup_side(
        numbered.groupBy(*keys).agg(F.min("rn").alias("__start"))
    )
    rank = (col("rn") - col("__start") + 1).alias(column)
    ranks = lookup_side(
        value_starts.join(group_starts, list(keys)).select(*join_keys, rank)
    )
    return df.join(ranks, join_keys, "left").select(*map(quote, df.columns), column)


def with_file_split(scan: DataFrame) -> DataFrame:
    """Add ``__stretch``, the row's file split, and ``__id``, which increases within the split."""
    pin_file_splits(scan.sparkSession)
    split = (
        "named_struct('path', _metadata.file_path, 'start', _metadata.file_block_start)"
    )
    return scan.selectExpr(
        "*", f"{split} AS __stretch", "monotonically_increasing_id() AS __id"
    )


def _number_rows_by_split(
    df: DataFrame, order_by: str, keep: Sequence[str], column: str
) -> DataFrame:
    """Number rows using per-split offsets.

    The running total covers one row per split or partition, so it scales like Spark's task list.
    """
    offsets = (
        df.groupBy("__stretch")
        .agg(expr("min(__id) AS __first"), expr("count(*) AS __rows"))
        .coalesce(1)
        .selectExpr(
            "xxhash64(__stretch) AS __key",
            "__first",
            "__rows",
            f"sum(__rows) OVER (ORDER BY {order_by} ROWS UNBOUNDED PRECEDING) - __rows AS __before",
        )
    )
    same_split = expr(
        "xxhash64(__stretch) = __key AND __id - __first BETWEEN 0 AND __rows - 1"
    )
    error_expr = "raise_error('The input changed while its rows were being numbered')"
    return df.join(lookup_side(offsets), same_split, "left").selectExpr(
        *map(quote, keep),
        f"coalesce(__before + __id - __first + 1, {error_expr}) AS {quote(column)}",
    )
