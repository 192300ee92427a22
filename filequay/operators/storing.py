"""Casting cells to a table's schema on write, and casting stored values to other types on read."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from filequay.functions.cells import is_non_empty, try_cast_cell
from filequay.functions.sql import literal, literal_array, quote
from filequay.layout import EXTRA_FIELDS, Field
from filequay.operators.records import IS_RECORD, cell_by_name_expr, ordered_cells_expr

# Prefix of the error message raised by a strict load.
TYPE_MISMATCH_MESSAGE = "Unfit cell"

_EMPTY_MAP = "CAST(map() AS MAP<STRING, STRING>)"

# The types that a stored value can be cast to directly, without parsing it as a string.
_TYPE_WIDENINGS = {
    "int": ("int", "bigint", "double"),
    "bigint": ("bigint", "double"),
    "double": ("double",),
    "date": ("date",),
}


def can_widen(cell_type: str, target_type: str) -> bool:
    """Return whether every value of ``cell_type`` can be cast to ``target_type``."""
    return target_type == "string" or target_type in _TYPE_WIDENINGS.get(cell_type, ())


def _with_typed_values(
    df: DataFrame, fields: Sequence[Field], cells: Sequence[str]
) -> DataFrame:
    """Add ``__cell<i>`` and ``__value<i>`` for each field, so that each is evaluated once."""
    aliased_cells = (f"{cell} AS __cell{i}" for i, cell in enumerate(cells))
    values = (
        f"{try_cast_cell(f'__cell{i}', field.cell_type)} AS __value{i}"
        for i, field in enumerate(fields)
    )
    return df.selectExpr("*", *aliased_cells).selectExpr("*", *values)


def _is_type_mismatch(i: int) -> str:
    return f"(__value{i} IS NULL AND {is_non_empty(f'__cell{i}')})"


def _is_changed_by_cast(i: int) -> str:
    """Build a predicate for cells whose cast does not round-trip, including type mismatches."""
    return f"({is_non_empty(f'__cell{i}')} AND NOT string(__value{i}) <=> __cell{i})"


def _extra_fields_expr(rescue_maps: Mapping[str, str]) -> str:
    """Build ``extra_fields`` by merging the maps whose conditions are true; null if none are."""
    parts = [
        f"IF({condition}, {rescued}, {_EMPTY_MAP})"
        for condition, rescued in rescue_maps.items()
    ]
    needs_rescue = " OR ".join(rescue_maps) or "false"
    return f"IF({needs_rescue}, map_concat({', '.join([_EMPTY_MAP, *parts])}), NULL) AS {EXTRA_FIELDS}"


def _raw_cell_map_expr(i: int, field: Field) -> str:
    return f"map({literal(field.source)}, __cell{i})"


def _stored_value_expr(i: int, field: Field, keep_empty: bool = False) -> str:
    if field.stored_type != "string":
        return f"__value{i}"
    return f"__cell{i}" if keep_empty else try_cast_cell(f"__cell{i}", "string")


def store_strictly(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Cast the string columns of ``df``, one per field, failing the job on a type mismatch.

    Validating during the write saves a pass over the files, and a failed write commits nothing.
    The ``extra_fields`` column is added only if a field preserves its raw text.
    """
    columns = []
    for i, field in enumerate(fields):
        value = _stored_value_expr(i, field)
        if field.cell_type != "string":
            message = literal(
                f"{TYPE_MISMATCH_MESSAGE} in {field.cell_type} column {field.source}: "
            )
            value = f"IF({_is_type_mismatch(i)}, raise_error(concat({message}, __cell{i})), {value})"
        columns.append(f"{value} AS {quote(field.column)}")
    rescue_maps = {
        _is_changed_by_cast(i): _raw_cell_map_expr(i, f)
        for i, f in enumerate(fields)
        if f.keeps_text
    }
    if rescue_maps:
        columns.append(_extra_fields_expr(rescue_maps))
    return _with_typed_values(
        df, fields, [quote(name) for name in df.columns]
    ).selectExpr(*columns)


def store_leniently(
    df: DataFrame,
    fields: Sequence[Field],
    cells: Sequence[str] | None = None,
    keep: Sequence[str] = (),
    unknown_fields: str | None = None,
    keep_empty: bool = False,
) -> DataFrame:
    """Cast one cell per field. A type mismatch gives null, with the raw text in ``extra_fields``.

    ``cells`` are expressions, by default the columns of ``df``. ``unknown_fields`` is a map of
    additional cells to rescue. ``extra_fields`` is null for rows with no rescued data.
    """
    cells = [quote(name) for name in df.columns] if cells is None else cells
    rescue_maps = {
        (
            _is_changed_by_cast(i) if field.keeps_text else _is_type_mismatch(i)
        ): _raw_cell_map_expr(i, field)
        for i, field in enumerate(fields)
        if field.stored_type != "string"
    }
    if unknown_fields:
        rescue_maps[f"size({unknown_fields}) > 0"] = unknown_fields
    columns = [
        f"{_stored_value_expr(i, field, keep_empty)} AS {quote(field.column)}"
        for i, field in enumerate(fields)
    ]
    return _with_typed_values(df, fields, cells).selectExpr(
        *columns, _extra_fields_expr(rescue_maps), *keep
    )


def map_records_to_fields(
    parsed: DataFrame,
    fields: Sequence[Field],
    keep: Sequence[str],
    keep_empty: bool = False,
) -> DataFrame:
    """Map parsed lines to the fields by name, rescuing unknown columns and type mismatches."""
    names = [field.source for field in fields]
    known = literal_array(names)
    unknown = (
        f"IF({IS_RECORD} AND names <> {known}, array_except(names, {known}), NULL)"
    )
    rescued = f"map_from_arrays(__unknown, transform(__unknown, name -> {cell_by_name_expr('name')}))"
    prepared = parsed.selectExpr(
        "*", f"{ordered_cells_expr(names)} AS __picked", f"{unknown} AS __unknown"
    ).selectExpr("*", f"{rescued} AS __rescued")
    cells = [f"__picked[{i}]" for i in range(len(fields))]
    return store_leniently(prepared, fields, cells, keep, "__rescued", keep_empty)


def stored_cell_exprs(fields: Sequence[Field], names: Sequence[str]) -> list[str]:
    """Build a select list reading the named cells from a table's string columns or rescued data."""
    columns = {field.source: quote(field.column) for field in fields}
    return [
        f"{columns.get(name, _rescued_cell_expr(name))} AS {quote(name)}"
        for name in names
    ]


def cast_stored_values(
    raw_df: DataFrame,
    fields: Sequence[Field],
    types: Mapping[str, str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Cast a raw table's columns and rescued cells to ``types``, regardless of inferred types."""
    by_source = {field.source: field for field in reversed(fields)}
    has_rescued_cells = EXTRA_FIELDS in raw_df.columns
    columns = []
    for name, target_type in types.items():
        field = by_source.get(name)
        value = _cast_field_expr(field, target_type) if field else "NULL"
        is_column_complete = field is not None and field.stored_type in (
            target_type,
            "string",
        )
        if has_rescued_cells and not is_column_complete:
            rescued = _rescued_cell_expr(name)
            value = (
                f"IF({rescued} IS NULL, {value}, {try_cast_cell(rescued, target_type)})"
            )
        columns.append(f"CAST({value} AS {target_type}) AS {quote(name)}")
    return raw_df.selectExpr(*columns, *keep)


def _rescued_cell_expr(name: str) -> str:
    return f"try_element_at({EXTRA_FIELDS}, {literal(name)})"


def _cast_field_expr(field: Field, target_type: str) -> str:
    column = quote(field.column)
    if target_type in _TYPE_WIDENINGS.get(field.stored_type, ()):
        return column
    return try_cast_cell(f"CAST({column} AS STRING)", target_type)
