"""Split a table into chunks that can be loaded one at a time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct
from pyspark.sql.types import StringType, StructField, StructType

from filequay.operators.numbering import Keys, with_row_number

# At this sample size, range boundaries have a standard error of 0.1% of the rows.
CUT_SAMPLE_ROWS = 250_000


def _validate_chunk_args(df: DataFrame, parts: int, part_column: str) -> None:
    if parts < 1:
        raise ValueError(f"The number of chunks must be at least 1, not {parts}")
    if part_column.lower() in map(str.lower, df.columns):
        raise ValueError(
            f"The rows already have a column {part_column!r}; choose another name"
        )


def split_round_robin(
    df: DataFrame,
    parts: int = 4,
    order_by: Keys | None = None,
    part_column: str = "part_id",
) -> DataFrame:
    """Assign rows round-robin to chunks 1 to ``parts``, in key order or by default in file order.

    The chunks are interleaved, and their sizes differ by at most one row.
    """
    _validate_chunk_args(df, parts, part_column)
    numbered = with_row_number(df, order_by, "__place")
    chunk_id = expr(f"CAST((__place - 1) % {parts} + 1 AS INT)")
    return numbered.withColumn(part_column, chunk_id).drop("__place")


def select_chunk(
    df: DataFrame, chunk_id: int, part_column: str = "part_id"
) -> DataFrame:
    """Return the rows of one chunk, without the chunk column."""
    return df.filter(col(part_column) == chunk_id).drop(part_column)


def split_by_range(
    df: DataFrame,
    order_by: Keys,
    parts: int = 4,
    part_column: str = "part_id",
    sample_rows: int = CUT_SAMPLE_ROWS,
) -> DataFrame:
    """Assign rows to ``parts`` contiguous, ascending key ranges of roughly equal size.

    Range boundaries are estimated from a sample of keys. Each row is then compared with them in
    its own partition, so the table is never sorted or shuffled. Rows with equal keys share a
    chunk; add a unique column as the last key to allow a frequent value to span chunks.
    """
    _validate_chunk_args(df, parts, part_column)
    keys = [col(key) if isinstance(key, str) else key for key in order_by]
    row_key = struct(*(key.alias(f"k{i}") for i, key in enumerate(keys)))
    fraction = min(1.0, sample_rows / max(df.count(), 1))
    sample = df.select(row_key.alias("key")).sample(fraction, seed=0)
    key_type = sample.schema["key"].dataType
    string_key_type = StructType(
        [StructField(name, StringType()) for name in key_type.names]
    )
    chunk_starts = (
        sample.selectExpr("key", f"ntile({parts}) OVER (ORDER BY key) AS chunk")
        .filter("chunk > 1")
        .groupBy("chunk")
        .agg(F.min("key").cast(string_key_type))
        .collect()
    )
    chunk_id = lit(1)
    for _, start in chunk_starts:
        boundary = struct(*map(lit, start)).cast(key_type.toNullable())
        chunk_id += (row_key >= boundary).cast("int")
    return df.withColumn(part_column, chunk_id)
