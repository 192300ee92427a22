"""Shared helpers for splitting words and processing texts with NumPy in size-bounded blocks."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from filequay.functions.sql import quote

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

BLOCK_BYTES = 2**21
ROW_OVERHEAD_BYTES = 256

# 2**64 divided by the golden ratio.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def column(name: str) -> Column:
    """Return the column with this literal name, even if it contains dots."""
    return col(quote(name))


def get_unused_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate.lower() in existing_names:
        candidate += "_"
    return candidate


def text_of(name: str) -> Column:
    """Cast a column to string, replacing nulls with "" and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(column(name).cast("string")), lit(""))


def block_slices(values: pa.Array, limit: int = BLOCK_BYTES) -> list[slice]:
    """Slice texts or lists into blocks of about ``limit`` bytes or elements, at row boundaries."""
    is_list = pa.types.is_list(values.type)
    sizes = pc.list_value_length(values) if is_list else pc.binary_length(values)
    ends = np.cumsum(sizes.to_numpy().astype(np.int64) + ROW_OVERHEAD_BYTES)
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(ends // limit)) + 1).tolist(),
        len(values),
    ]
    return [slice(start, end) for start, end in pairwise(boundaries) if start < end]


def offsets_of(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous segments of these sizes, followed by the total."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the sizes of contiguous segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    return np.repeat(starts - offsets_of(sizes)[:-1], sizes) + np.arange(sizes.sum())


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets_of(sizes).astype(np.int32), values)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of the words in all texts, and the word count of each text."""
    parts = pc.ascii_split_whitespace(texts)
    is_word = pc.not_equal(parts.flatten(), "")
    text_indices = pc.list_parent_indices(parts).filter(is_word).to_numpy()
    return parts.flatten().filter(is_word), np.bincount(
        text_indices, minlength=len(texts)
    )


def with_computed_columns(
    df: DataFrame,
    input_column: Column,
    schema: str,
    compute: Callable[[pa.Array], Sequence],
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to each block of ``input_column``.

    Only ``input_column`` is sent to Python, and only once, regardless of downstream filters. All
    rows and columns are preserved, except that outputs overwrite columns of the same name.
    """
    out_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(out_type))

    @arrow_udf(out_type)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for block in block_slices(values):
                computed = zip(compute(values[block]), fields, strict=True)
                arrays = [pa.array(result, field.type) for result, field in computed]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    temp_names = [get_unused_column_name(df, f"new_{name}") for name in out_type.names]
    extended = df.select(
        "*", inline(array(compute_udf(input_column))).alias(*temp_names)
    )
    return extended.drop(*out_type.names).withColumnsRenamed(
        dict(zip(temp_names, out_type.names))
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to uniformly distributed uint64 values using the SplitMix64 finaliser."""
    mixed = values.astype(np.uint64) + GOLDEN_RATIO
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))
