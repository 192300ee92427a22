"""Infer column types from all records of a large CSV source, without parsing most of them.

Additional values can only widen a column's type. A record whose values all fit the types inferred
from a sample therefore cannot change the result, and a single regex on its raw text detects it.
Only the remaining records are checked cell by cell. Sampling affects performance, never the result.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from filequay.functions.cells import SAFE_CAST_PATTERNS, fit_mask, shared_type
from filequay.functions.csv_text import QUOTED_TEXT, csv_cells
from filequay.functions.sql import matches
from filequay.storage import Storage

SAMPLE_BYTES = 2**20
SAMPLE_FILES = 5

# Below this size, checking every record is faster than sampling first.
SCREENED_BYTES = 8 * 2**20

# Regex matching uses stack space for each column.
_MAX_SCREENED_COLUMNS = 256

_CELL_PATTERNS = {
    **SAFE_CAST_PATTERNS,
    "string": rf'[^",]++|"{QUOTED_TEXT}"',
    None: '""',
}


@dataclass(frozen=True)
class TypeSample:
    """Per-column bitmasks of the types that fit the sampled values; None if all were empty."""

    masks: Sequence[int | None]

    def may_widen(self, record: str) -> str:
        """Build a predicate that is false only for well-formed records that fit the known types."""
        if not any(self.masks):
            return "true"
        patterns = (
            f'(?:{_CELL_PATTERNS[mask and shared_type(mask)]}|"")?+'
            for mask in self.masks
        )
        return f"NOT {matches(record, ','.join(patterns))}"

    def types(self, other_masks: Sequence[int | None]) -> list[str]:
        """Return the final column types, given the masks of all records that may widen them."""
        return list(map(shared_type, self.masks, other_masks))


def compute_type_masks(df: DataFrame, num_columns: int) -> list[int | None]:
    """Return the combined type mask for each of the first ``num_columns`` items in ``cells``."""
    non_empty_df = df.selectExpr("posexplode_outer(cells) AS (place, cell)").filter(
        "cell <> ''"
    )
    by_position = non_empty_df.filter(f"place < {num_columns}").groupBy("place")
    masks = dict(by_position.agg(expr(f"bit_and({fit_mask('cell')})")).collect())
    return [masks.get(index) for index in range(num_columns)]


def sample_column_types(records: DataFrame, num_columns: int, path: str) -> TypeSample:
    """Compute type masks from a sample of ``records``, opening only a few files under ``path``."""
    size = Storage(records.sparkSession).size(path)
    if size < SCREENED_BYTES or num_columns > _MAX_SCREENED_COLUMNS:
        return TypeSample([None] * num_columns)
    file_probability = f"least(1D, _metadata.file_size * {SAMPLE_FILES / size}D)"
    normalized_hash = (
        f"shiftrightunsigned(xxhash64(_metadata.file_path), 11) / {2.0**53}D"
    )
    candidate_df = records.filter(f"{normalized_hash} < {file_probability}")
    sample = candidate_df.filter(
        f"rand(0) * {file_probability} < {SAMPLE_BYTES / size}D"
    )
    return TypeSample(
        compute_type_masks(
            sample.selectExpr(f"{csv_cells('record')} AS cells"), num_columns
        )
    )
