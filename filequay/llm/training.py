"""Shared model training utilities: bounded sampling and gradient descent."""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, xxhash64

from filequay.llm.texts import column, text_of
from filequay.session import materialize


def sample_by_hash(
    df: DataFrame, key: str, max_rows: int, expected_rows: int
) -> DataFrame:
    """Return at most ``max_rows`` distinct rows with the lowest ``key`` hashes.

    A plain top-k would collect that many rows from every partition in one place, so first filter
    out hashes well above the cutoff estimated from ``expected_rows``.
    """
    fraction = (2 * max_rows + 100) / max(expected_rows, 1)
    below_cutoff = xxhash64(key) <= (fraction - 0.5) * 2.0**64
    return (
        df.filter(below_cutoff)
        .distinct()
        .orderBy(xxhash64(key), *df.columns)
        .limit(max_rows)
    )


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    max_rows: int,
    id_column: str,
    text: str,
) -> DataFrame:
    """Materialize the distinct ``(text, label)`` pairs of at most ``max_rows`` hash-sampled ids.

    Labels other than 0 and 1, and labels without a document, are ignored. The ids are sampled first
    and then broadcast, so only the sampled texts are shuffled.
    """
    texts_df = docs.select(column(id_column).alias("id"), text_of(text).alias("text"))
    valid_labels_df = (
        labels.select(
            column(id_column).alias("id"), column(label).cast("int").alias("label")
        )
        .filter("label IN (0, 1)")
        .join(texts_df.select("id"), "id", "left_semi")
    )
    sampled_ids_df = sample_by_hash(
        valid_labels_df, "id", max_rows, valid_labels_df.distinct().count()
    )
    sample_df = (
        texts_df.join(broadcast(sampled_ids_df), "id")
        .select("text", "label")
        .distinct()
    )
    return materialize(sample_df, "sample")


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def minimize(
    parameters: Sequence[np.ndarray],
    gradient_fn: Callable[[np.ndarray], Sequence[np.ndarray]],
    n_examples: int,
    steps: int,
    batch_size: int,
    rate: float,
) -> None:
    """Run Adam in place with learning rate decay. ``gradient_fn`` takes a batch's row indices."""
    if not n_examples:
        return
    rng = np.random.default_rng(0)
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in parameters]
    for step in range(1, steps + 1):
        batch = rng.integers(n_examples, size=batch_size)
        step_size = (
            rate * (1 - step / (steps + 1)) * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
        )
        for param, gradient, (mean, mean_square) in zip(
            parameters, gradient_fn(batch), moments
        ):
            mean += 0.1 * (gradient - mean)
            mean_square += 0.001 * (gradient * gradient - mean_square)
            param -= step_size * mean / (np.sqrt(mean_square) + 1e-8)
