"""Schema mapping from source file columns to table columns."""

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

# Rescued data column: holds the raw text of cells with no target column or a type mismatch.
EXTRA_FIELDS = "extra_fields"

# Each load is stored in its own ``load_key=<key>`` partition directory.
LOAD_KEY = "load_key"

# A feed's table and its quarantine use the partitions ``load_outcome=stored`` and ``=rejected``.
LOAD_OUTCOME = "load_outcome"

# Details recorded for a rejected line, where available.
REJECTION_COLUMNS = (
    "line_pos",
    "line_text",
    "reject_reason",
    "reject_column",
    "header_names",
)

# Columns that loaders or Spark add to the source columns.
RESERVED_COLUMNS = (
    EXTRA_FIELDS,
    LOAD_KEY,
    LOAD_OUTCOME,
    *REJECTION_COLUMNS,
    "load_dt",
    "source_path",
    "source_file",
    "ingest_mode",
    "ingest_run_id",
    "part_id",
    "_metadata",
)

# More distinct names than this means the files use data as keys, which should not become columns.
MAX_COLUMNS = 10_000


@dataclass(frozen=True)
class Field:
    """Mapping from one source column to a table column.

    ``source`` is the original header name or key, and ``column`` is its name in the table. Cells
    must be valid for ``cell_type`` and are stored as ``stored_type``. ``added_by`` is the id of the
    run that first saw the column. If ``keeps_text`` is set, a cell's raw text is also saved in
    ``extra_fields`` whenever the stored value does not reproduce it exactly.
    """

    source: str
    column: str
    cell_type: str = "string"
    stored_type: str = "string"
    added_by: str | None = None
    keeps_text: bool = False


@dataclass(frozen=True)
class KeyedLayout:
    """Column types, merge key and partitioning of a table that is merged by key.

    ``partition_value`` is a SQL expression over only the key columns, so a key never moves between
    partitions.
    """

    types: Mapping[str, str]
    keys: Sequence[str]
    partition_by: str
    partition_value: str


def make_names_unique(names: Iterable[str], taken: Iterable[str] = ()) -> list[str]:
    """Add numeric suffixes to colliding names, comparing case-insensitively as Spark does."""
    used = {name.lower() for name in taken}
    result = []
    for name in names:
        base_name = candidate = name or "unnamed"
        suffix = 1
        while candidate.lower() in used:
            suffix += 1
            candidate = f"{base_name}_{suffix}"
        used.add(candidate.lower())
        result.append(candidate)
    return result


def _sanitize_name(name: str) -> str:
    """Replace non-word characters with underscores and collapse leading underscores.

    A double underscore prefix is reserved for the library's internal columns.
    """
    return re.sub(r"^_+", "_", re.sub(r"\W", "_", name))


def _assign_column_names(names: Sequence[str], taken: Iterable[str]) -> list[str]:
    """Assign unique, sanitized names. On a collision, already valid lowercase names take priority."""
    sanitized = list(map(_sanitize_name, names))
    order = sorted(
        range(len(names)),
        key=lambda i: (names[i] != sanitized[i], not names[i].islower()),
    )
    assigned = dict(zip(order, make_names_unique((sanitized[i] for i in order), taken)))
    return [assigned[i] for i in range(len(names))]


def _needs_string_storage(cell_type: str, hint: str | None) -> bool:
    loses_formatting = hint == "string" and cell_type in ("int", "bigint", "double")
    loses_precision = hint in ("int", "bigint") and cell_type == "double"
    return loses_formatting or loses_precision


def plan_fields(
    types: Mapping[str, str] | Sequence[tuple[str, str]],
    hints: Mapping[str, str] | None = None,
    taken: Iterable[str] = (),
    added_by: str | None = None,
) -> list[Field]:
    """Assign each source column a valid, unique table column name and a storage type.

    ``hints`` are the types that downstream readers expect. They do not change the storage type, but
    the raw text is also preserved where that type would lose information readers need, such as the
    leading zeros of an identifier like ``007`` or the precision of an integer in a double column.
    """
    pairs = list(types.items() if isinstance(types, Mapping) else types)
    columns = _assign_column_names(
        [name for name, _ in pairs], [*RESERVED_COLUMNS, *taken]
    )
    hints = hints or {}
    return [
        Field(
            source,
            column,
            dtype,
            dtype,
            added_by,
            _needs_string_storage(dtype, hints.get(source)),
        )
        for (source, dtype), column in zip(pairs, columns)
    ]
