"""Type inference and casting rules for raw cell text.

A cell is *empty* if it is null or ``''``. Any other cell is *valid* for a type only if it fully
matches that type's format. These formats are stricter than Spark's casts, which trim whitespace
and parse ``1d`` as a number and ``2021`` as a date, and so would hide corrupt source data.
"""

from collections.abc import Mapping

from filequay.functions.sql import literal, matches, quote

# From narrowest to widest. Inference picks the first type that is valid for every cell in a column.
CELL_TYPES = ("int", "bigint", "double", "date", "string")

# Patterns for an integer, any number, and a date from 1900 onwards.
INTEGER_PATTERN = r"-?+[0-9]{1,18}+"
NUMBER_PATTERN = r"-?+[0-9]{1,18}+(?:\.[0-9]++)?(?:[eE][-+]?[0-9]{1,2})?"
DATE_PATTERN = r"(?:19|[2-9][0-9])[0-9]{2}-[0-9]{2}-[0-9]{2}"

# Patterns that guarantee validity without a cast. They exclude the longest ints and February 29.
SAFE_CAST_PATTERNS = {
    "int": r"-?+[0-9]{1,9}+",
    "bigint": INTEGER_PATTERN,
    "double": r"-?+[0-9]{1,18}+(?:\.[0-9]++)?+(?:[eE][-+]?+[0-9]{1,2}+)?+",
    "date": (
        r"(?:19|[2-9][0-9])[0-9]{2}-(?:(?:0[13578]|1[02])-31|(?:0[13-9]|1[0-2])-(?:29|30)"
        r"|(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-9]|2[0-8]))"
    ),
}

_TYPE_PATTERNS = {
    "int": INTEGER_PATTERN,
    "bigint": INTEGER_PATTERN,
    "double": NUMBER_PATTERN,
    "date": DATE_PATTERN,
}
_TYPE_BITS = {cell_type: 1 << index for index, cell_type in enumerate(CELL_TYPES)}


def is_non_empty(cell: str) -> str:
    """Check whether the cell is neither null nor ``''``. The result is never null."""
    return f"({cell} IS NOT NULL AND {cell} <> '')"


def is_blank(line: str) -> str:
    """Check whether a line contains only spaces and tabs."""
    return f"(trim(LEADING ' \\t' FROM {line}) = '')"


def try_cast_cell(cell: str, cell_type: str) -> str:
    """Cast the cell to ``cell_type``, returning null if it is empty or invalid."""
    if cell_type == "string":
        return f"IF({cell} = '', NULL, {cell})"
    if cell_type not in _TYPE_PATTERNS:
        raise ValueError(
            f"Unknown cell type {cell_type!r}; use one of {', '.join(CELL_TYPES)}"
        )
    return f"IF({matches(cell, _TYPE_PATTERNS[cell_type])}, try_cast({cell} AS {cell_type}), NULL)"


def cast_columns(types: Mapping[str, str]) -> list[str]:
    """Build a select list that casts the named string columns to their types."""
    return [
        f"{try_cast_cell(quote(name), dtype)} AS {quote(name)}"
        for name, dtype in types.items()
    ]


def fit_mask(cell: str) -> str:
    """Return a bitmask of the types the cell is valid for, or null if it is empty.

    ``bit_and`` over a column yields the types valid for all its cells, so inference is a single
    aggregation with one integer of state per column.
    """

    def bitmask(*cell_types: str) -> int:
        return sum(_TYPE_BITS[cell_type] for cell_type in (*cell_types, "string"))

    return f"""CASE
        WHEN NOT {is_non_empty(cell)} THEN NULL
        WHEN contains({cell}, '.') THEN IF({matches(cell, NUMBER_PATTERN)}, {bitmask("double")}, {bitmask()})
        WHEN {matches(cell, INTEGER_PATTERN)} THEN
            IF(octet_length({cell}) < 10 OR shiftright(CAST({cell} AS BIGINT), 31) IN (-1, 0),
               {bitmask("int", "bigint", "double")}, {bitmask("bigint", "double")})
        WHEN {try_cast_cell(cell, "date")} IS NOT NULL THEN {bitmask("date")}
        WHEN {matches(cell, NUMBER_PATTERN)} THEN {bitmask("double")}
        ELSE {bitmask()} END"""


def narrowest_type(mask: str) -> str:
    """Return the narrowest type name in an aggregated :func:`fit_mask`, or ``string`` if null."""
    branches = (
        f"WHEN {mask} & {bit} <> 0 THEN {literal(name)}"
        for name, bit in _TYPE_BITS.items()
    )
    return f"CASE {' '.join(branches)} ELSE 'string' END"


def shared_type(*masks: int | None) -> str:
    """Return the narrowest type common to all non-None masks, or ``string`` if there are none."""
    non_null_masks = [mask for mask in masks if mask is not None] or [
        _TYPE_BITS["string"]
    ]
    return next(
        name
        for name, bit in _TYPE_BITS.items()
        if all(mask & bit for mask in non_null_masks)
    )
