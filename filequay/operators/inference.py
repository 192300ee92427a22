"""Schema inference: the names and types of source columns.

Cells are unpivoted into rows and aggregated map-side, so the generated code size is independent
of the column count and only one row per column and task is shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from filequay.functions.cells import INTEGER_PATTERN, fit_mask, narrowest_type
from filequay.functions.sql import literal_array, matches, quote
from filequay.layout import MAX_COLUMNS
from filequay.operators.records import IS_RECORD

_INFERRED_TYPE = f"{narrowest_type('mask')} AS inferred_type"


def stack_cells(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Unpivot to one row per ``cell``, with its zero-based index in ``columns`` as ``place``."""
    cells = ", ".join(map(quote, columns or df.columns))
    return df.selectExpr(f"posexplode(array({cells})) AS (place, cell)")


def column_index_rows(df: DataFrame, num_columns: int) -> DataFrame:
    """Return one row per ``place``, to union with unpivoted cells so empty columns get a group."""
    return df.sparkSession.range(num_columns, numPartitions=1).selectExpr(
        "CAST(id AS INT) AS place"
    )


def aggregate_per_column(
    df: DataFrame, columns: Sequence[str], *aggregates: str
) -> DataFrame:
    """Aggregate non-empty ``cell`` values per string column, with ``column_name`` and ``place``."""
    non_empty = stack_cells(df, columns).filter("cell <> ''")
    cells = non_empty.unionByName(
        column_index_rows(df, len(columns)), allowMissingColumns=True
    )
    aggregated = cells.groupBy("place").agg(*map(expr, aggregates))
    return aggregated.selectExpr(f"{literal_array(columns)}[place] AS column_name", "*")


def infer_column_types(df: DataFrame) -> DataFrame:
    """Scan all cells for each string column's ``column_name``, ``place`` and ``inferred_type``."""
    masks = aggregate_per_column(df, df.columns, f"bit_and({fit_mask('cell')}) AS mask")
    return masks.selectExpr("column_name", "place", _INFERRED_TYPE)


def observe_type_masks(
    df: DataFrame,
    columns: Sequence[str],
    observation: Observation,
    condition: str = "true",
) -> DataFrame:
    """Observe the ``records`` count and per-column type ``masks`` without an extra pass.

    Only rows that satisfy ``condition`` contribute to the masks.
    """
    cells = f"CAST(array({', '.join(map(quote, columns))}) AS ARRAY<STRING>)"
    row_masks = f"IF({condition}, transform({cells}, cell -> {fit_mask('cell')}), NULL) AS __masks"
    masks = ", ".join(f"bit_and(__masks[{i}])" for i in range(len(columns)))
    metrics = expr("count(*) AS records"), expr(
        f"CAST(array({masks}) AS ARRAY<INT>) AS masks"
    )
    return (
        (df.selectExpr("*", row_masks) if columns else df)
        .observe(observation, *metrics)
        .drop("__masks")
    )


def _explode_named_cells(parsed: DataFrame, cells_expr: str) -> DataFrame:
    """Explode to one row per line and column name, keeping a duplicate name's first ``cell``."""
    return (
        parsed.selectExpr(
            "names",
            f"{cells_expr} AS texts",
            "posexplode(names) AS (place, column_name)",
        )
        .filter("array_position(names, column_name) = place + 1")
        .selectExpr(
            "column_name", "place", "size(names) AS width", "get(texts, place) AS cell"
        )
    )


def infer_csv_line_types(
    parsed: DataFrame, ignore_repeated_headers: bool = True
) -> DataFrame:
    """Infer types as in :func:`infer_column_types` for every header column of parsed CSV lines.

    A header repeated among the records would make every column a string, so repeated headers are
    ignored by default.
    """
    is_data_row = (
        f"{IS_RECORD} AND cells <> names" if ignore_repeated_headers else IS_RECORD
    )
    cells = _explode_named_cells(
        parsed.filter(f"kind = 'header' OR {IS_RECORD}"),
        f"IF({is_data_row}, cells, NULL)",
    )
    return (
        cells.groupBy("column_name")
        .agg(expr("avg(place) AS place"), expr(f"bit_and({fit_mask('cell')}) AS mask"))
        .selectExpr("column_name", "place", _INFERRED_TYPE)
    )


def infer_json_keys(parsed: DataFrame) -> DataFrame:
    """List each top-level JSON key as a string column, at its highest position in any record."""
    keys = parsed.filter(IS_RECORD).selectExpr(
        "posexplode(reverse(names)) AS (place, column_name)"
    )
    positions = keys.groupBy("column_name").agg(expr("max(place) AS place"))
    return positions.selectExpr("*", "'string' AS inferred_type")


def infer_json_types(parsed: DataFrame) -> DataFrame:
    """Return the ``inferred_type`` and ``filled_rows`` of each top-level key in parsed JSON lines.

    The type is the JSON type shared by all non-null values: ``bigint``, ``double``, ``boolean``,
    ``struct`` or ``array``. Quoted numbers, mixed types and all-null keys give ``string``.
    """
    type_bits = {"bigint": 1, "double": 2, "boolean": 4, "struct": 8, "array": 16}
    mask = f"""CASE
        WHEN startswith(cell, '"') THEN 0
        WHEN cell = 'null' THEN NULL
        WHEN cell IN ('true', 'false') THEN {type_bits["boolean"]}
        WHEN startswith(cell, '{{') THEN {type_bits["struct"]}
        WHEN startswith(cell, '[') THEN {type_bits["array"]}
        WHEN {matches("cell", INTEGER_PATTERN)} THEN {type_bits["bigint"] | type_bits["double"]}
        ELSE {type_bits["double"]} END"""
    type_cases = " ".join(
        f"WHEN mask & {bit} <> 0 THEN '{name}'" for name, bit in type_bits.items()
    )
    return (
        _explode_named_cells(parsed.filter(IS_RECORD), "written")
        .groupBy("column_name")
        .agg(
            expr("max(width - 1 - place) AS place"),
            expr(f"bit_and({mask}) AS mask"),
            expr("count_if(cell <> 'null') AS filled_rows"),
        )
        .selectExpr(
            "column_name",
            "place",
            f"CASE {type_cases} ELSE 'string' END AS inferred_type",
            "filled_rows",
        )
    )


def collect_types(inferred: DataFrame) -> dict[str, str]:
    """Collect an inference result as a mapping from column name to type, in column order."""
    columns = inferred.select("place", "column_name", "inferred_type").take(
        MAX_COLUMNS + 1
    )
    if len(columns) > MAX_COLUMNS:
        raise ValueError(
            f"The files name more than {MAX_COLUMNS} columns, too many for a table"
        )
    return {name: cell_type for _, name, cell_type in sorted(columns)}
