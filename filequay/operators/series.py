"""Operators on monthly time series, whose rows are expected to be unique by region and period."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, struct

from filequay.functions.cells import try_cast_cell
from filequay.functions.sql import literal_array, quote
from filequay.operators.lookup import lookup_side
from filequay.operators.records import with_pushdown_barrier
from filequay.session import materialize


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key according to ``order_by``, preserving its null values.

    Unlike a window, the aggregation reduces a hot key before the shuffle.
    """
    value_columns = ", ".join(quote(name) for name in df.columns if name not in keys)
    latest_expr = f"max_by(struct({value_columns}), struct({', '.join(map(quote, order_by))})) AS __newest"
    latest_df = df.groupBy(*keys).agg(expr(latest_expr)).select(*keys, "__newest.*")
    return latest_df.select(*map(quote, df.columns))


def deduplicate_with_rejects(
    df: DataFrame, keys: Sequence[str], position: str
) -> tuple[DataFrame, DataFrame]:
    """Return one row per key with its ``record_count``, and rejected rows with a ``reject_reason``.

    The row with the greatest ``position`` is kept. If no row of a key has a position, its rows must
    be identical, or all are rejected as ``conflict``. A null in the key gives ``missing_key``.
    """
    row = struct(
        position, *(quote(name) for name in df.columns if name not in (*keys, position))
    )
    has_key = " AND ".join(f"{quote(name)} IS NOT NULL" for name in keys)
    is_resolved = F.max(position).isNotNull() | F.min(row).eqNullSafe(F.max(row))
    aggs = (
        F.max(row).alias("__last"),
        expr("count(*) record_count"),
        is_resolved.alias("__ok"),
    )
    groups = materialize(df.groupBy(*keys).agg(*aggs), "keys").filter(has_key)
    conflicts = lookup_side(
        groups.filter("NOT __ok").selectExpr(*keys, "'conflict' reject_reason")
    )
    reason = expr(f"IF({has_key}, reject_reason, 'missing_key')")
    flagged = df.join(conflicts, list(keys), "left").withColumn("reject_reason", reason)
    deduplicated = groups.filter("__ok").select(*keys, "__last.*", "record_count")
    return deduplicated, flagged.filter("reject_reason IS NOT NULL")


def with_year_trend(df: DataFrame, key: str, month: str, value: str) -> DataFrame:
    """Add ``year_ratio``, plus ``filled_months`` and ``trailing_mean`` over 12 calendar months.

    The ratio is year-over-year, and null unless both values are positive. Requires one row per
    key and month, so the window size is bounded by the number of months.
    """
    month_index = f"year({quote(month)}) * 12 + month({quote(month)})"
    by_month = f"PARTITION BY {quote(key)} ORDER BY {month_index}"
    value = quote(value)
    trailing_window = f"OVER ({by_month} RANGE 11 PRECEDING)"
    prior_year = (
        f"max({value}) OVER ({by_month} RANGE BETWEEN 12 PRECEDING AND 12 PRECEDING)"
    )
    return df.selectExpr(
        "*",
        f"IF({value} > 0 AND {prior_year} > 0, {value} / {prior_year}, NULL) AS year_ratio",
        f"int(count({value}) {trailing_window}) AS filled_months",
        f"avg({value}) {trailing_window} AS trailing_mean",
    )


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], values: Sequence[str], position: str
) -> DataFrame:
    """Return duplicate keys with their row count, version count, and first and last position.

    A ``version_count`` of 1 means exact duplicates. Rows with a null in the key are excluded.
    """
    first = f"first_{position}"
    last = f"last_{position}"
    return (
        df.dropna(subset=list(keys))
        .groupBy(*keys, *values)
        .agg(
            count("*").alias("copies"),
            F.min(position).alias(first),
            F.max(position).alias(last),
        )
        .groupBy(*keys)
        .agg(
            F.sum("copies").alias("row_count"),
            count("*").alias("version_count"),
            F.min(first).alias(first),
            F.max(last).alias(last),
        )
        .filter("row_count > 1")
    )


def find_month_gaps(df: DataFrame, key: str, date_column: str) -> DataFrame:
    """Return each range of missing months between two months that are present for a key.

    The window runs over distinct months, so its size is bounded regardless of a key's row count.
    """
    return (
        df.dropna(subset=[key, date_column])
        .selectExpr(quote(key), f"trunc({quote(date_column)}, 'MONTH') AS month")
        .distinct()
        .selectExpr(
            "*",
            f"lag(month) OVER (PARTITION BY {quote(key)} ORDER BY month) AS earlier",
        )
        .selectExpr(
            quote(key),
            "add_months(earlier, 1) AS gap_start",
            "add_months(month, -1) AS gap_end",
            f"{month_diff_expr('earlier', 'month')} - 1 AS missing_months",
        )
        .filter("missing_months > 0")
    )


def month_diff_expr(start: str, end: str) -> str:
    """Build an expression for the calendar months from ``start`` to ``end``, ignoring the day."""
    return f"((year({end}) - year({start})) * 12 + month({end}) - month({start}))"


def numeric_cell_expr(types: Mapping[str, str]) -> str:
    """Build a cast of an unpivoted ``cell`` to double; null if invalid for its ``place``'s type."""
    cast_cases = " ".join(
        f"WHEN '{cell_type}' THEN double({try_cast_cell('cell', cell_type)})"
        for cell_type in sorted(set(types.values()))
    )
    return f"CASE {literal_array(types.values())}[place] {cast_cases} END"


def unpivot_metrics(
    df: DataFrame, id_columns: Sequence[str], types: Mapping[str, str]
) -> DataFrame:
    """Unpivot numeric string columns into ``metric`` and ``metric_value`` rows, dropping nulls.

    ``id_columns`` is a select list of the columns that identify a row.
    """
    cells = ", ".join(map(quote, types))
    unpivoted = (
        df.selectExpr(*id_columns, f"array({cells}) AS __cells")
        .selectExpr("* EXCEPT (__cells)", "posexplode(__cells) AS (place, cell)")
        .filter("cell <> ''")
    )
    return (
        with_pushdown_barrier(unpivoted, metric_value=numeric_cell_expr(types))
        .filter("metric_value IS NOT NULL")
        .selectExpr(
            "* EXCEPT (place, cell, metric_value)",
            f"{literal_array(types)}[place] AS metric",
            "metric_value",
        )
    )


def lookup_coverage(codes: DataFrame, lookup: DataFrame) -> DataFrame:
    """Count the rows and distinct codes in ``codes`` by their match status in ``lookup``.

    Both inputs have a single column and are aggregated by code first, so the join is one-to-one
    even if they contain duplicates.
    """
    code_counts = codes.toDF("code").groupBy("code").agg(expr("count(*) AS uses"))
    lookup_counts = lookup.toDF("code").groupBy("code").agg(expr("count(*) AS entries"))
    status = """CASE WHEN code IS NULL THEN 'no_code' WHEN entries IS NULL THEN 'unmatched'
                     WHEN entries = 1 THEN 'matched' ELSE 'ambiguous' END AS status"""
    return (
        code_counts.join(lookup_counts, "code", "left")
        .groupBy(expr(status))
        .agg(expr("sum(uses) AS row_count"), expr("count(code) AS code_count"))
    )
