"""Near-duplicate detection using SimHash and meet-in-the-middle ball hashing.

Two fingerprints within Hamming distance d have intersecting Hamming balls of radius ceil(d / 2).
Each distinct fingerprint emits the variants in its ball, and one shuffle on the variant finds all
matches. Exact duplicates share a fingerprint and emit only once, so the number of rows per variant
is bounded by the ball size.
"""

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, expr, first, struct, xxhash64

from filequay.llm.components import connected_components
from filequay.llm.texts import (
    to_list_array,
    column,
    offsets_of,
    segment_ids,
    concat_ranges,
    split_words,
    text_of,
    with_computed_columns,
)
from filequay.session import materialize

FINGERPRINT_BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 2

# Above this distance, each fingerprint would emit over 40,000 variants.
MAX_RADIUS = 4


def with_fingerprint(
    docs: DataFrame, text_column: str = "text", shingle_size: int = SHINGLE_WORDS
) -> DataFrame:
    """Add ``fingerprint``, a bigint with the bits that are set in over half the shingle hashes.

    Shingles are word n-grams with A-Z lowercased, including duplicates, hashed with XXH64. A text
    shorter than ``shingle_size`` words is a single shingle. Null or blank texts get fingerprint 0.
    """

    def compute_simhash(texts: pa.Array) -> list[np.ndarray]:
        return [_majority_bits(*_hash_shingles(texts, shingle_size))]

    return with_computed_columns(
        docs, text_of(text_column), "fingerprint bigint", compute_simhash
    )


def _hash_shingles(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    words, n_words = split_words(pc.ascii_lower(texts))
    n_shingles = np.maximum(n_words - shingle_size + 1, n_words > 0)
    starts = concat_ranges(offsets_of(n_words)[:-1], n_shingles)
    widths = np.repeat(np.minimum(n_words, shingle_size), n_shingles)
    shingles = pc.binary_join(
        to_list_array(words.take(concat_ranges(starts, widths)), widths), " "
    )
    encoded = shingles.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = map(xxhash.xxh64_intdigest, encoded, repeat(HASH_SEED))
    return np.fromiter(hashes, "<u8", len(encoded)), n_shingles


def _majority_bits(hashes: np.ndarray, n_shingles: np.ndarray) -> np.ndarray:
    """Compute the bitwise majority of each text's hashes, 8 bits at a time via byte histograms."""
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(float)
    bin_offsets = segment_ids(n_shingles) * 256
    majority = np.empty((len(n_shingles), 8), np.uint8)
    for byte_index, values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
        counts = np.bincount(
            bin_offsets + values, minlength=len(n_shingles) * 256
        ).reshape(-1, 256)
        majority[:, byte_index] = np.packbits(
            2 * (counts @ byte_to_bits) > n_shingles[:, None]
        )
    return majority.view("<i8").ravel()


def find_fingerprint_pairs(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return verified pairs ``(a, b)`` of distinct fingerprints that connect all near duplicates.

    Fingerprints that share a variant are paired only with the one closest to it, not all-to-all.
    This preserves connectivity: two fingerprints within ``max_distance`` share a variant halfway
    between them, and both are within ``max_distance`` of that variant's closest fingerprint.
    """
    if not 0 <= max_distance <= MAX_RADIUS:
        raise ValueError(f"max_distance must lie between 0 and {MAX_RADIUS}")
    flip_masks = [
        sum(1 << bit for bit in bits)
        for n_flips in range((max_distance + 1) // 2 + 1)
        for bits in combinations(range(FINGERPRINT_BITS), n_flips)
    ]
    masks_sql = ", ".join(
        f"{mask}L" for mask in np.array(flip_masks, np.uint64).view(np.int64)
    )
    variants = fingerprints.selectExpr(
        "fingerprint", f"explode(array({masks_sql})) AS mask"
    )
    distance_window = Window.partitionBy("variant").orderBy(bit_count("mask"), "mask")
    return (
        variants.selectExpr("fingerprint ^ mask AS variant", "mask")
        .withColumn("hub", first("mask").over(distance_window))
        .filter("mask != hub")
        .selectExpr("variant ^ hub AS a", "variant ^ mask AS b")
        .filter(f"bit_count(a ^ b) <= {max_distance}")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_size: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return only the id, ``fingerprint`` and ``component_id`` for each input row.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, and
    ``component_id`` is the minimum id in the connected component. Null and blank texts are matched
    normally, using fingerprint 0. Rows with null ids are matched too, but ``component_id`` is null
    only if every id in the component is null. Texts are never truncated, tied bits resolve to 0,
    duplicate rows are preserved, and empty input gives empty output.
    """
    members = _assign_components(
        docs, id_column, text_column, shingle_size, max_distance
    )
    return members.select(col("id").alias(id_column), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_size: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per component of :func:`find_near_duplicate_groups`.

    The row with the minimum id is kept, with nulls last. Ties on id are broken by a hash of the
    text, and ties on both id and text are broken arbitrarily. All other columns are preserved,
    regardless of their names.
    """
    members = _assign_components(
        docs, id_column, text_column, shingle_size, max_distance
    )
    canonical_keys = (
        members.filter("id <=> component_id")
        .groupBy("label", "id")
        .agg(F.min("text_hash").alias("text_hash"))
        .selectExpr("id AS kept_id", "text_hash AS kept_hash")
    )
    rows = docs.select(
        column(id_column).alias("id"),
        xxhash64(text_of(text_column)).alias("text_hash"),
        struct("*").alias("row"),
    )
    # Partition the window by the join keys, so texts are shuffled only once and exact duplicates
    # are dropped beforehand.
    keyed = rows.selectExpr("xxhash64(id, text_hash) AS key", "*")
    row_number = F.row_number().over(
        Window.partitionBy("key", "text_hash").orderBy("id")
    )
    join_condition = "key = xxhash64(kept_id, kept_hash) AND text_hash = kept_hash"
    deduplicated = keyed.withColumn("place", row_number).filter("place = 1")
    return deduplicated.join(canonical_keys, expr(join_condition), "left_semi").select(
        "row.*"
    )


def _assign_components(
    docs: DataFrame,
    id_column: str,
    text_column: str,
    shingle_size: int,
    max_distance: int,
) -> DataFrame:
    texts = docs.select(
        column(id_column).alias("id"), text_of(text_column).alias("text")
    )
    hashed = with_fingerprint(texts, "text", shingle_size)
    rows = materialize(
        hashed.selectExpr("id", "fingerprint", "xxhash64(text) text_hash"), "prints"
    )
    nodes = materialize(
        rows.groupBy("fingerprint").agg(F.min("id").alias("least")), "classes"
    )
    labels = connected_components(find_fingerprint_pairs(nodes, max_distance))
    joined = nodes.join(labels, expr("fingerprint = node"), "left")
    labelled = materialize(
        joined.selectExpr(
            "fingerprint", "least", "coalesce(label, fingerprint) AS label"
        ),
        "labels",
    )
    # Materialize both sides of these joins so adaptive query execution can split skewed partitions.
    min_ids = materialize(
        labelled.groupBy("label").agg(expr("min(least) component_id")), "names"
    )
    return rows.join(labelled.join(min_ids, "label").drop("least"), "fingerprint")
