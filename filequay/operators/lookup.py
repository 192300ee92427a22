"""Join strategy selection for lookup tables whose size is only known at runtime."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr
from pyspark.sql.types import DateType, NumericType, StructType

from filequay.functions.sql import quote
from filequay.session import materialize

BROADCAST_LIMIT_SETTING = "spark.filequay.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 2**20


def row_size_expr(schema: StructType) -> str:
    """Build an expression that estimates a row's in-memory size in bytes."""
    string_sizes = [
        f"coalesce(octet_length(CAST({quote(column.name)} AS STRING)), 0)"
        for column in schema
        if not isinstance(column.dataType, (NumericType, DateType))
    ]
    return " + ".join([f"{8 * (len(schema) + 1)}L", *string_sizes])


def _fits_broadcast(df: DataFrame, measured_bytes: int) -> bool:
    limit = df.sparkSession.conf.get(
        BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
    )
    return measured_bytes <= int(limit)


def broadcast_if_small(df: DataFrame, measured_bytes: int) -> DataFrame:
    """Hint a broadcast join if ``df`` is within the size limit, otherwise a sort-merge join."""
    return df.hint("broadcast" if _fits_broadcast(df, measured_bytes) else "merge")


def prepare_lookup_side(df: DataFrame) -> tuple[DataFrame, bool]:
    """Return the result of :func:`lookup_side` and whether it is broadcast.

    A broadcast join preserves the row order of the other side.
    """
    size = Observation()
    observed = df.observe(
        size, expr(f"coalesce(sum({row_size_expr(df.schema)}), 0) AS bytes")
    )
    lookup_df = materialize(observed, "lookup")
    return broadcast_if_small(lookup_df, size.get["bytes"]), _fits_broadcast(
        df, size.get["bytes"]
    )


def lookup_side(df: DataFrame) -> DataFrame:
    """Materialize and measure ``df`` in one pass, and hint a broadcast only if it is small.

    A larger table uses a shuffle join. Once materialized it is a plain scan, so adaptive execution
    can split a skewed key on the other side, which Spark will not do next to an aggregation.
    """
    return prepare_lookup_side(df)[0]
