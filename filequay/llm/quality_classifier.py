"""Text quality classifier: a two-layer network over pooled random-indexing word vectors.

Each word has a fixed, sparse random index vector, and its context vector is the sum of its
neighbours' index vectors across the corpus. Words and symbol runs are hashed into a fixed number of
buckets, so the embedding table's size is independent of the corpus. The network is trained on a
bounded labelled sample, and its logits are calibrated into probabilities by temperature scaling on
a held-out 20% of that sample.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from filequay.llm.packets import pack, unpack
from filequay.llm.texts import (
    to_list_array,
    block_slices,
    splitmix64,
    text_of,
    get_unused_column_name,
    with_computed_columns,
)
from filequay.llm.training import sample_labelled_texts, minimize, sigmoid

NUM_WORD_BUCKETS = 2**15
EMBEDDING_DIM = 64
INDEX_NONZEROS = 4

MAX_TRAINING_ROWS = 20_000
HIDDEN_UNITS = 32
L2_PENALTY = 0.2

# Per-partition tables are split into slices and summed, first per partition group and then globally.
TABLE_SLICES = 64
GROUP_PARTITIONS = 1024

# Chunk size, in tokens, for pooling long texts.
POOL_TOKENS = 2**14

POOLED_WIDTH = 2 * EMBEDDING_DIM + 5

# Classifies each byte as whitespace (0), part of a word (1) or a symbol (2).
_BYTE_CLASSES = bytes(
    0 if byte.isspace() else 1 if byte.isalnum() or not byte.isascii() else 2
    for byte in map(int.to_bytes, range(256))
)


def hash_tokens(texts: pa.Array) -> list[np.ndarray]:
    """Return the hash buckets of each text's tokens (words and symbol runs).

    The hash covers the token's length and its first and last eight bytes.
    """
    joined = pc.binary_join(to_list_array(texts, np.array([len(texts)])), " ")[
        0
    ].as_buffer()
    padded = b"".join([b" " * 8, joined, b" " * 8])
    classes = np.frombuffer(padded.translate(_BYTE_CLASSES), np.uint8)
    boundaries = np.flatnonzero(classes[1:] != classes[:-1]) + 1
    token_indices = np.flatnonzero(classes.take(boundaries))
    starts = boundaries.take(token_indices)
    ends = boundaries.take(token_indices + 1)

    byte_windows = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    lengths = (ends - starts).astype(np.uint64)
    excess_bits = 8 * (8 - np.minimum(lengths, 8))
    prefix = byte_windows[starts] << excess_bits
    suffix = byte_windows[ends - 8] >> excess_bits
    buckets = (
        splitmix64(splitmix64(prefix) ^ suffix + lengths) % NUM_WORD_BUCKETS
    ).view(np.int64)
    text_ends = 8 + np.cumsum(pc.binary_length(texts).to_numpy() + 1)
    return np.split(buckets, np.searchsorted(starts, text_ends[:-1]))


def _build_index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and signs of each bucket's nonzero entries, one per band of dimensions."""
    rng = np.random.default_rng(0)
    band_size = EMBEDDING_DIM // INDEX_NONZEROS
    indices = rng.integers(band_size, size=(NUM_WORD_BUCKETS, INDEX_NONZEROS))
    signs = rng.choice([-1, 1], size=indices.shape)
    return (indices + band_size * np.arange(INDEX_NONZEROS)).astype(
        np.int16
    ), signs.astype(np.int32)


def compute_context_sums(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Sum the index vectors of each word bucket's left and right neighbours across all texts."""
    indices, signs = _build_index_vectors()

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(NUM_WORD_BUCKETS * EMBEDDING_DIM, np.int32)
        for batch in batches:
            for block in block_slices(batch["text"]):
                buckets_by_text = hash_tokens(batch["text"][block])
                left = np.concatenate([buckets[:-1] for buckets in buckets_by_text])
                right = np.concatenate([buckets[1:] for buckets in buckets_by_text])
                for buckets, neighbours in ((left, right), (right, left)):
                    flat_indices = (
                        indices.take(neighbours, axis=0)
                        + (buckets * EMBEDDING_DIM)[:, None]
                    )
                    np.add.at(
                        sums,
                        flat_indices.ravel(),
                        signs.take(neighbours, axis=0).ravel(),
                    )
        yield from _serialize_slices(
            dict(enumerate(sums.astype(np.int64).reshape(TABLE_SLICES, 1, -1)))
        )

    def sum_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for slice_id, data in zip(batch["slice"].to_pylist(), batch["sums"]):
                totals[slice_id] = totals.get(slice_id, 0) + unpack(data.as_py())
        yield from _serialize_slices(totals)

    schema = "slice bigint, sums binary"
    partial_sums = docs.select(text_of(text).alias("text")).mapInArrow(
        sum_partition, schema
    )
    grouped = partial_sums.selectExpr(
        "*", f"spark_partition_id() DIV {GROUP_PARTITIONS} AS origin"
    )
    partial_sums = grouped.repartition("slice", "origin").mapInArrow(sum_slices, schema)
    table = np.zeros(
        (TABLE_SLICES, NUM_WORD_BUCKETS * EMBEDDING_DIM // TABLE_SLICES), np.int64
    )
    for slice_id, data in (
        partial_sums.repartition("slice").mapInArrow(sum_slices, schema).collect()
    ):
        table[slice_id] = unpack(data)[0]
    return table.reshape(NUM_WORD_BUCKETS, EMBEDDING_DIM)


def _serialize_slices(slices: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for slice_id, sums in slices.items():
        if sums.any():
            yield pa.record_batch({"slice": [slice_id], "sums": [pack(sums)]})


def build_word_vectors(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Return each word's L2-normalised context vector plus its own index vector.

    Adding the index vector keeps synonyms distinguishable.
    """
    vectors = compute_context_sums(docs, text).astype(np.float32)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    indices, signs = _build_index_vectors()
    vectors[np.arange(NUM_WORD_BUCKETS)[:, None], indices] += signs / np.sqrt(
        INDEX_NONZEROS
    )
    return vectors


def embed_texts(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Return one feature vector of length ``POOLED_WIDTH`` per text."""
    return np.stack([_pool_vectors(buckets, vectors) for buckets in hash_tokens(texts)])


def _pool_vectors(rows: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Pool a text's word vectors into their mean, standard deviation and five summary statistics.

    The statistics are the mean squared distance between vectors at lags 1 and 2, the total
    variance, the log type-token ratio and the log token count. They distinguish repetitive text
    from prose regardless of vocabulary.
    """
    sums = np.zeros(EMBEDDING_DIM)
    sum_squares = np.zeros(EMBEDDING_DIM)
    lag_distances = np.zeros(2)
    for start in range(0, len(rows), POOL_TOKENS):
        extended_chunk = vectors.take(rows[start : start + POOL_TOKENS + 2], axis=0)
        chunk = extended_chunk[:POOL_TOKENS]
        sums += np.einsum("ij->j", chunk)
        sum_squares += np.einsum("ij,ij->j", chunk, chunk)
        for lag in (1, 2):
            deltas = (extended_chunk[lag:] - extended_chunk[:-lag])[:POOL_TOKENS]
            lag_distances[lag - 1] += np.einsum("ij,ij->", deltas, deltas) / max(
                len(rows) - lag, 1
            )
    n = max(len(rows), 1)
    variances = np.maximum(sum_squares / n - np.square(sums / n), 0)
    type_token_ratio = (np.count_nonzero(np.diff(np.sort(rows))) + 1) / n
    summary_stats = [
        *lag_distances,
        variances.sum(),
        np.log(type_token_ratio),
        np.log(n),
    ]
    return np.concatenate([sums / n, np.sqrt(variances), summary_stats]).astype(
        np.float32
    )


@dataclass(frozen=True)
class Network:
    """A feed-forward network with standardised inputs, one ReLU hidden layer and one output."""

    centre: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray

    def layers(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        inputs = (features - self.centre) * self.scale
        hidden = np.maximum(inputs @ self.hidden_weights + self.hidden_bias, 0)
        return inputs, hidden, hidden @ self.output_weights + self.output_bias

    def logits(self, features: np.ndarray) -> np.ndarray:
        return self.layers(features)[-1]


@dataclass(frozen=True)
class QualityModel:
    vectors: np.ndarray
    network: Network
    temperature: float


def fit_network(features: np.ndarray, labels: np.ndarray) -> Network:
    """Fit the network by minimising logistic loss with an L2 penalty.

    Each summary statistic is scaled to have the same weight as the entire mean vector.
    """
    rng = np.random.default_rng(0)
    scaling_data = features if len(features) else np.zeros((1, POOLED_WIDTH))
    feature_weights = np.where(
        np.arange(POOLED_WIDTH) < 2 * EMBEDDING_DIM, 2 / np.sqrt(EMBEDDING_DIM), 2
    )
    parameters = [
        rng.normal(0, 0.1, (POOLED_WIDTH, HIDDEN_UNITS)),
        np.zeros(HIDDEN_UNITS),
        np.zeros(HIDDEN_UNITS),
        np.zeros(1),
    ]
    network = Network(
        scaling_data.mean(axis=0),
        feature_weights / (scaling_data.std(axis=0) + 1e-3),
        *parameters,
    )

    def compute_gradients(batch: np.ndarray) -> list[np.ndarray]:
        inputs, hidden, logits = network.layers(features[batch])
        logit_grads = (sigmoid(logits) - labels[batch]) / len(batch)
        hidden_grads = np.outer(logit_grads, network.output_weights) * (hidden > 0)
        penalty = L2_PENALTY / max(len(labels), 100)
        return [
            inputs.T @ hidden_grads + penalty * network.hidden_weights,
            hidden_grads.sum(axis=0),
            logit_grads @ hidden + penalty * network.output_weights,
            logit_grads.sum(keepdims=True),
        ]

    minimize(parameters, compute_gradients, len(labels), 800, batch_size=128, rate=0.01)
    return network


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that maximises held-out likelihood, or 1 if either class is missing.

    Labels are smoothed with one pseudo-count per class, so a perfectly classified sample does not
    produce overconfident probabilities.
    """
    positives = labels.sum()
    negatives = (1 - labels).sum()
    if not positives or not negatives:
        return 1.0
    targets = np.where(
        labels == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )

    def loss(temperature: float) -> float:
        return (
            np.logaddexp(0, logits / temperature) - targets * logits / temperature
        ).sum()

    return float(min(np.geomspace(0.1, 10, 201), key=loss))


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    id_column: str = "doc_id",
    text: str = "text",
    max_rows: int = MAX_TRAINING_ROWS,
) -> QualityModel:
    """Train word vectors on all texts, and the network on at most ``max_rows`` labelled texts.

    Null labels are ignored and texts are deduplicated. If there are no labels, every score is 0.5.
    """
    vectors = build_word_vectors(docs, text)

    def embed_batch(texts: pa.Array) -> list[list[np.ndarray]]:
        return [list(embed_texts(texts, vectors))]

    sample_df = sample_labelled_texts(docs, labels, label, max_rows, id_column, text)
    features_df = with_computed_columns(
        sample_df, col("text"), "pooled array<float>", embed_batch
    )
    examples = features_df.selectExpr(
        "xxhash64(text, label) AS key", "pooled", "label"
    ).toArrow()
    examples = examples.sort_by("key")
    features = (
        examples["pooled"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, POOLED_WIDTH)
    )
    targets = examples["label"].to_numpy()
    holdout_size = len(features) // 5
    network = fit_network(features[holdout_size:], targets[holdout_size:])
    temperature = fit_temperature(
        network.logits(features[:holdout_size]), targets[:holdout_size]
    )
    return QualityModel(vectors, network, temperature)


def score_quality(
    docs: DataFrame, model: QualityModel, text: str = "text", output: str = "quality"
) -> DataFrame:
    """Add or overwrite column ``output`` with the probability that the full text is high quality.

    Null and empty texts are scored as the zero vector, and very long texts are pooled in chunks.
    All rows are preserved, including duplicates. Identical texts get identical scores, and empty
    input gives empty output.
    """

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        features = embed_texts(texts, model.vectors)
        return [sigmoid(model.network.logits(features) / model.temperature)]

    return with_computed_columns(docs, text_of(text), f"`{output}` double", score_batch)


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float, text: str = "text"
) -> DataFrame:
    """Return the rows whose quality score is at least ``threshold``, with columns unchanged."""
    score_column = get_unused_column_name(docs, "score")
    return (
        score_quality(docs, model, text, score_column)
        .filter(col(score_column) >= threshold)
        .drop(score_column)
    )
