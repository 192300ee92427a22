"""Single-pass profiling of raw string columns, with small, fixed state per column or group."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from filequay.functions.cells import is_non_empty
from filequay.functions.sql import literal_array, quote
from filequay.operators.inference import (
    aggregate_per_column,
    column_index_rows,
    stack_cells,
)
from filequay.operators.reports import union_labelled
from filequay.operators.series import numeric_cell_expr

# 2**15 HyperLogLog registers estimate a distinct count with a standard error of 0.6%.
SKETCH_BITS = 15

# The rank error of an approximate quantile is at most 1/QUANTILE_ACCURACY of its group's size.
QUANTILE_ACCURACY = 4_000


def profile_numbers(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Count empty, invalid and valid cells per numeric string column, with min, max, sum and mean.

    Returns a row for every column, even if the table is empty.
    """
    cells = stack_cells(df, list(types)).selectExpr(
        "place",
        f"{is_non_empty('cell')} AS has_text",
        f"{numeric_cell_expr(types)} AS value",
    )
    index_rows = column_index_rows(df, len(types))
    return (
        cells.unionByName(index_rows, allowMissingColumns=True)
        .groupBy("place")
        .agg(
            expr("count(has_text) AS row_count"),
            expr("count_if(has_text) AS texts"),
            expr("count(value) AS filled_cells"),
            expr("min(value) AS min_value"),
            expr("max(value) AS max_value"),
            expr("sum(value) AS total_value"),
        )
        .selectExpr(
            f"{literal_array(types)}[place] AS column_name",
            "row_count - texts AS empty_cells",
            "texts - filled_cells AS unfit_cells",
            "* EXCEPT (place, texts)",
            "try_divide(total_value, filled_cells) AS mean_value",
        )
    )


def profile_distinct(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact ``filled_cells`` count and a ``distinct_estimate`` per string column."""
    estimate = (
        f"hll_sketch_estimate(hll_sketch_agg(cell, {SKETCH_BITS})) AS distinct_estimate"
    )
    return aggregate_per_column(
        df, columns, "count(cell) AS filled_cells", estimate
    ).drop("place")


def profile_quantiles(
    df: DataFrame, key: str, value: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return each key's exact ``value_count`` and a column per named approximate quantile.

    Quantiles are actual values from the data, never interpolated.
    """
    probabilities = ", ".join(f"{probability}D" for probability in quantiles.values())
    estimates = f"percentile_approx({quote(value)}, array({probabilities}), {QUANTILE_ACCURACY})"
    quantile_columns = (
        f"estimates[{i}] AS {quote(name)}" for i, name in enumerate(quantiles)
    )
    return (
        df.groupBy(key)
        .agg(count(value).alias("value_count"), expr(f"{estimates} AS estimates"))
        .filter("value_count > 0")
        .selectExpr(quote(key), "value_count", *quantile_columns)
    )


def field_coverage(
    series: Mapping[str, DataFrame],
    promised: DataFrame,
    metrics: DataFrame,
    defined: DataFrame,
) -> DataFrame:
    """Return one row per level and field found in a series or listed in the catalog for its level.

    ``series`` maps levels to their string-typed tables, ``promised`` holds the catalog's ``level``
    and ``field``, and ``metrics`` and ``defined`` each have one column of field names. Duplicate
    entries do not affect the result.
    """
    counts = {
        level: aggregate_per_column(df, df.columns, "count(cell) AS filled_cells")
        for level, df in series.items()
    }
    file_fields = union_labelled(counts, "level").selectExpr(
        "level", "column_name AS field", "filled_cells", "false AS in_catalog"
    )
    catalog_fields = promised.filter(
        col("level").isin(*series) & col("field").isNotNull()
    ).selectExpr("level", "field", "NULL AS filled_cells", "true AS in_catalog")
    fields = (
        file_fields.union(catalog_fields)
        .groupBy("level", "field")
        .agg(
            expr("max(filled_cells) AS filled_cells"),
            expr("max(in_catalog) AS in_catalog"),
        )
    )
    roles = (
        union_labelled(
            {"metric": metrics.toDF("field"), "defined": defined.toDF("field")}, "role"
        )
        .groupBy("field")
        .agg(
            expr("max(role = 'metric') AS metric"),
            expr("max(role = 'defined') AS defined"),
        )
    )
    return fields.join(roles, "field", "left").selectExpr(
        "level",
        "field",
        "filled_cells IS NOT NULL AS in_file",
        "in_catalog",
        "filled_cells",
        "metric IS TRUE AS is_metric",
        "defined IS TRUE AS is_defined",
    )
