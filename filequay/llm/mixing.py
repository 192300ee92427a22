"""Mixing sources to target weights with a multivariate-hypergeometric splitting tree.

Each source's documents are concatenated in a pseudo-random order, repeated up to the source's
target, and split into blocks of equal word count. This determines its block quota. A binary tree
over the output shards splits the quotas recursively, which is equivalent to sampling all blocks
without replacement. Each leaf owns a disjoint range of every source's permuted blocks, and
shuffles their documents locally. Each shard computes its leaf independently from the seed, so
there is no global sort and a retried task samples the same blocks.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    lit,
    pmod,
    regexp_count,
    struct,
    xxhash64,
)

from filequay.llm.texts import (
    WORD_PATTERN,
    column,
    segment_ids,
    concat_ranges,
    splitmix64,
    text_of,
)
from filequay.session import materialize

Source = str | None
Weights = Mapping[Source, float] | Callable[[list[Source]], Sequence[float]]

BLOCK_WORDS = 2**11
SHARD_WORDS = 2**21

# One partition per shard up to this limit. Above it, shards are assigned to partitions round-robin.
MAX_PARTITIONS = 2**17

# Every task holds the quota vector, which has one entry per source.
MAX_SOURCES = 100_000

# numpy's sampler needs a population under one billion. The block size grows to stay below that.
MAX_BLOCKS = 500_000_000

# Key buckets per source, so that no single task computes a whole source's cumulative sum.
NUM_KEY_RANGES = 4096


@dataclass(frozen=True)
class MixResult:
    """``draws``: each sampled ``row`` struct with its ``shard`` and ``epoch``, in shuffled order.

    ``report``: each input row's id, ``size``, ``source_size``, ``target`` and ``taken``.
    """

    draws: DataFrame
    report: DataFrame

    @property
    def documents(self) -> DataFrame:
        """The sampled rows with exactly the input schema. No shard is split across partitions."""
        return self.draws.select("row.*")


def allocate_capped_targets(
    weights: np.ndarray, caps: np.ndarray, total: float
) -> np.ndarray:
    """Allocate ``total`` by weight, redistributing any excess over a cap to uncapped entries."""
    capped = np.zeros(len(weights), bool)
    while True:
        uncapped_weight = weights[~capped].sum()
        remaining = total - caps[capped].sum()
        targets = np.where(
            capped, caps, remaining * weights / (uncapped_weight or math.inf)
        )
        if not (targets > caps).any():
            return targets
        capped |= targets > caps


def compute_shard_quotas(
    quotas: np.ndarray, n_shards: int, shard: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Traverse the tree to a shard's leaf and return its start offset and quota per source."""
    total = int(quotas.sum())
    offsets = np.zeros_like(quotas)
    low, high = 0, n_shards
    while high - low > 1:
        middle = (low + high) // 2
        left_size = total * middle // n_shards - total * low // n_shards
        left_quotas = np.random.default_rng(
            [seed, low, high]
        ).multivariate_hypergeometric(quotas, left_size)
        if shard < middle:
            quotas, high = left_quotas, middle
        else:
            quotas = quotas - left_quotas
            offsets = offsets + left_quotas
            low = middle
    return offsets, quotas


def permute_indices(
    indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Map each index through the permutation of ``range(size)`` determined by its key.

    Uses a Feistel network over the next power of four, cycle-walking until the value is in range.
    """
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    values = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        bits = half_bits[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        left = values[pending] >> bits
        right = values[pending] & mask
        key = keys[pending]
        for _ in range(4):
            key = splitmix64(key)
            left, right = right, left ^ (splitmix64(right ^ key) & mask)
        values[pending] = (left << bits) | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    scale: float = 1.0,
    max_epochs: float = 2.0,
    id_column: str = "doc_id",
    text: str = "text",
    source: str = "source",
    block_words: int = BLOCK_WORDS,
    shard_words: int = SHARD_WORDS,
    seed: int = 0,
) -> MixResult:
    """Sample ``scale`` times the corpus word count by weight, up to ``max_epochs`` per source.

    ``weights`` maps sources to weights (0 if absent), or is a function of all sources in code
    point order. Null is treated as its own source and sorts last. Documents are never split, so a
    source can miss its target by at most half a document.

    Null texts and texts without words have size 0 and are never sampled. Rows with the same id,
    source and text are sampled together, and extra columns pass through regardless of name. The
    result depends on the rows and the seed, not on row order or partitioning. Empty input gives
    empty output.
    """
    keyed_docs = docs.select(
        xxhash64(lit(seed), column(id_column), text_of(text)).alias("key"),
        column(source).cast("string").alias("source"),
        column(id_column).alias("id"),
        regexp_count(text_of(text), lit(WORD_PATTERN)).cast("bigint").alias("size"),
        struct("*").alias("row"),
    )
    doc_sizes = materialize(keyed_docs.drop("row"), "sizes")
    sources, targets = _compute_source_targets(doc_sizes, weights, scale, max_epochs)

    def join_sources(df: DataFrame) -> DataFrame:
        return df.join(broadcast(sources), expr("source <=> name"))

    block_words = max(block_words, math.ceil(targets.sum() / MAX_BLOCKS))
    quotas = np.ceil(targets / block_words).astype(np.int64)
    n_shards = math.ceil(targets.sum() / shard_words)
    doc_blocks = _assign_docs_to_blocks(
        materialize(_assign_word_offsets(join_sources(doc_sizes)), "layout"),
        block_words,
    )
    doc_shards = doc_blocks.join(
        _assign_blocks_to_shards(docs.sparkSession, quotas, n_shards, seed),
        ["urn", "block"],
    )
    draws = materialize(doc_shards.select("urn", "key", "shard", "epoch"), "draws")

    sampled_docs = (
        join_sources(keyed_docs)
        .join(draws, ["urn", "key"])
        .repartitionById(
            min(max(n_shards, 1), MAX_PARTITIONS), col("shard").cast("int")
        )
        .sortWithinPartitions("shard", xxhash64("key", "epoch"))
        .select("shard", "epoch", "row")
    )
    draw_counts = draws.groupBy("urn", "key").agg(count("*").alias("times"))
    report = (
        join_sources(doc_sizes)
        .join(draw_counts, ["urn", "key"], "left")
        .selectExpr(
            "id", "size", "source_size", "target", "size * coalesce(times, 0) AS taken"
        )
    )
    return MixResult(sampled_docs, report.withColumnRenamed("id", id_column))


def _compute_source_targets(
    doc_sizes: DataFrame, weights: Weights, scale: float, max_epochs: float
) -> tuple[DataFrame, np.ndarray]:
    """Compute each source's ``name``, ``urn`` (source index), ``source_size`` and ``target``."""
    totals = dict(
        doc_sizes.groupBy("source").agg(F.sum("size")).limit(MAX_SOURCES + 1).collect()
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"A mix has at most {MAX_SOURCES} sources; group them first")
    names = sorted(totals, key=lambda name: (name is None, name))
    source_weights = (
        weights(names)
        if callable(weights)
        else [weights.get(name, 0) for name in names]
    )
    if min([*source_weights, scale, max_epochs]) < 0:
        raise ValueError("Weights, scale and max_epochs must not be negative")
    word_counts = np.array([totals[name] for name in names], float)
    targets = allocate_capped_targets(
        np.array(source_weights, float),
        max_epochs * word_counts,
        scale * word_counts.sum(),
    )
    sources = {
        "name": pa.array(names, pa.string()),
        "urn": np.arange(len(names)),
        "source_size": word_counts.astype(np.int64),
        "target": targets,
    }
    return doc_sizes.sparkSession.createDataFrame(pa.table(sources)), targets


def _assign_word_offsets(doc_sizes: DataFrame) -> DataFrame:
    """Compute each document's ``start`` word offset in its source, ordered by bucket and key."""
    bucket = pmod("key", lit(NUM_KEY_RANGES)).alias("stretch")
    key_sizes = (
        doc_sizes.filter("size > 0")
        .groupBy("urn", bucket, "key", "source_size", "target")
        .agg(F.sum("size").alias("size"))
    )
    bucket_offset_expr = (
        "sum(words) OVER (PARTITION BY urn ORDER BY stretch) - words AS earlier"
    )
    bucket_sizes = key_sizes.groupBy("urn", "stretch").agg(F.sum("size").alias("words"))
    start_expr = "earlier + sum(size) OVER (PARTITION BY urn, stretch ORDER BY key) - size AS start"
    joined = key_sizes.join(
        bucket_sizes.selectExpr("urn", "stretch", bucket_offset_expr),
        ["urn", "stretch"],
    )
    return joined.selectExpr("urn", "key", "size", "source_size", "target", start_expr)


def _assign_docs_to_blocks(doc_offsets: DataFrame, block_words: int) -> DataFrame:
    """Return a row per document and epoch within the source's target, with its starting block.

    The remaining gap is filled by the unused document closest in size, if that reduces the error.
    """
    last_epoch = "CAST(target / source_size AS INT)"
    copies = doc_offsets.selectExpr(
        "*", f"explode(sequence(0, {last_epoch})) AS epoch"
    ).selectExpr(
        "urn",
        "key",
        "size",
        "target",
        "epoch",
        "epoch * source_size + start AS position",
    )
    within_target = expr("position + size <= target")
    gaps = (
        copies.filter(~within_target)
        .groupBy("urn")
        .agg(F.min("position").alias("position"))
    )
    best_fit_expr = "min_by(struct(key, epoch, position), struct(abs(target - position - size), key))"
    gap_fillers = (
        copies.filter(~within_target)
        .drop("position")
        .join(broadcast(gaps), "urn")
        .filter("size < 2 * (target - position)")
        .groupBy("urn")
        .agg(expr(f"{best_fit_expr} AS closer"))
        .select("urn", "closer.*")
    )
    selected_docs = (
        copies.filter(within_target).select(gap_fillers.columns).union(gap_fillers)
    )
    return selected_docs.selectExpr(
        "urn", "key", "epoch", f"position DIV {block_words} AS block"
    )


def _assign_blocks_to_shards(
    spark: SparkSession, quotas: np.ndarray, n_shards: int, seed: int
) -> DataFrame:
    """Assign a ``shard`` to every ``block`` of every source (``urn``)."""

    def generate_assignments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        keys = np.random.default_rng(seed).integers(2**63, size=len(quotas))
        for batch in batches:
            for shard in batch["id"].to_pylist():
                offsets, counts = compute_shard_quotas(quotas, n_shards, shard, seed)
                source_ids = segment_ids(counts)
                blocks = permute_indices(
                    concat_ranges(offsets, counts), quotas[source_ids], keys[source_ids]
                )
                columns = [source_ids, blocks, np.full(len(source_ids), shard)]
                yield pa.record_batch(columns, names=["urn", "block", "shard"])

    # Force a sort-merge join: Spark would estimate one row per shard and broadcast the result.
    assignments = spark.range(n_shards).mapInArrow(
        generate_assignments, "urn bigint, block bigint, shard bigint"
    )
    return assignments.hint("merge")
