"""Row counts, reconciliation checks and previews for validating a load or conversion."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from filequay.functions.sql import literal, quote
from filequay.operators.numbering import Keys


def union_labelled(frames: Mapping[str, DataFrame], label: str) -> DataFrame:
    """Union the DataFrames, prepending a ``label`` column that holds each DataFrame's name."""
    labelled = (
        df.selectExpr(f"{literal(name)} AS {quote(label)}", "*")
        for name, df in frames.items()
    )
    return reduce(DataFrame.unionByName, labelled)


def row_count(df: DataFrame) -> DataFrame:
    """Return a single row with the row count as ``cnt``."""
    return counts_by(df)


def counts_by(df: DataFrame, *keys: str) -> DataFrame:
    """Return the row count, ``cnt``, for each combination of the keys."""
    return df.groupBy(*keys).agg(expr("count(*) AS cnt"))


def preview(df: DataFrame, limit: int | None = None, order_by: Keys = ()) -> DataFrame:
    """Return the rows, optionally sorted ascending by ``order_by`` and capped at ``limit``.

    A limit alone returns arbitrary rows. With both, each task keeps only its top rows, which
    avoids a global sort.
    """
    ordered = df.orderBy(*order_by) if order_by else df
    return ordered if limit is None else ordered.limit(limit)


def _union_source_and_target(source: DataFrame, target: DataFrame) -> DataFrame:
    return source.selectExpr("*", "true AS __source").unionByName(
        target.selectExpr("*", "false AS __source")
    )


def reconcile_counts(source: DataFrame, target: DataFrame) -> DataFrame:
    """Compare row counts, returning one row of ``source_rows``, ``target_rows`` and ``matches``."""
    counts = _union_source_and_target(source.select(), target.select()).selectExpr(
        "count_if(__source) AS source_rows", "count_if(NOT __source) AS target_rows"
    )
    return counts.selectExpr("*", "source_rows = target_rows AS matches")


def diff_rows(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return distinct rows whose source and target counts differ, using null-safe equality.

    A single aggregation computes ``source_copies`` and ``target_copies``, which avoids join skew.
    """
    return (
        _union_source_and_target(source, target)
        .groupBy(*map(quote, source.columns))
        .agg(
            expr("count_if(__source) AS source_copies"),
            expr("count_if(NOT __source) AS target_copies"),
        )
        .filter("source_copies <> target_copies")
    )
