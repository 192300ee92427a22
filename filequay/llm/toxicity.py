"""Toxicity scoring with a factorization machine over hashed terms.

    logit = bias + sum of w[i] x[i] + sum over pairs i < j of <v[i], v[j]> x[i] x[j]

The sums run over the terms present in a text. Pairwise interactions let an insult combined with a
group name score higher than the two do separately. Terms are lowercased words and their stems, so
inflected forms share features. Each feature value x comes from the passage where the term is most
frequent, so a long text neither dilutes one toxic sentence nor accumulates a high score from
scattered incidental matches.
"""

import string
import zlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from filequay.llm.texts import (
    to_list_array,
    offsets_of,
    segment_ids,
    concat_ranges,
    split_words,
    text_of,
    with_computed_columns,
)
from filequay.llm.training import sample_labelled_texts, minimize, sigmoid

MAX_TRAINING_ROWS = 20_000
MAX_TERMS = 2048
NUM_FACTORS = 8

STEM_LENGTHS = (4, 5, 7)

# G-test threshold for a term's association with the label (p = 0.001).
MIN_G_STATISTIC = 10.8

# Repeats within a text only count if the term is this many times more frequent in toxic texts.
MIN_LIFT = 8

PASSAGE_WORDS = 256

# Added to the passage length so that very short texts do not get inflated term frequencies.
SMOOTHING_WORDS = 100

LINEAR_PENALTY = 0.2
FACTOR_PENALTY = 4.0

# Fraction of terms dropped in each training step, to prevent feature co-adaptation.
DROPOUT = 0.5

_PUNCTUATION = string.punctuation + "«»“”‘’…¿¡"


def _hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's text index and vocabulary index, and term hashes per vocabulary entry."""
    words, n_words = split_words(texts)
    encoded_words = words.dictionary_encode()
    normalized = pc.utf8_trim(pc.utf8_lower(encoded_words.dictionary), _PUNCTUATION)
    hashes = []
    for terms in (
        normalized,
        *(pc.utf8_slice_codeunits(normalized, 0, n) for n in STEM_LENGTHS),
    ):
        encoded_terms = terms.cast(pa.binary()).dictionary_encode()
        unique_terms = encoded_terms.dictionary.to_numpy(zero_copy_only=False)
        term_hashes = np.fromiter(
            map(zlib.crc32, unique_terms), np.int64, len(unique_terms)
        )
        hashes.append(
            (term_hashes + (len(hashes) << 32))[encoded_terms.indices.to_numpy()]
        )
    return (
        segment_ids(n_words),
        encoded_words.indices.to_numpy(),
        np.column_stack(hashes),
    )


def _count_terms(texts: pa.Array) -> list[pa.ListArray]:
    """Return the distinct term hashes and their counts for each text."""
    text_ids, word_ids, hashes = _hash_terms(texts)
    pair_keys, counts = np.unique(
        (text_ids[:, None] << 36) | hashes[word_ids], return_counts=True
    )
    sizes = np.bincount(pair_keys >> 36, minlength=len(texts))
    return [to_list_array(pair_keys & (2**36 - 1), sizes), to_list_array(counts, sizes)]


def _max_passage_counts(texts: pa.Array, terms: np.ndarray) -> list[pa.Array]:
    """For each text, return the indices of the ``terms`` it contains, their maximum counts in any
    passage, and the passage length. A short text is treated as a single passage.
    """
    text_ids, word_ids, hashes = _hash_terms(texts)
    term_lookup = pc.index_in(hashes.ravel(), pa.array(terms)).fill_null(-1).to_numpy()
    term_lookup = term_lookup.reshape(hashes.shape)
    positions = np.flatnonzero((term_lookup >= 0).any(axis=1)[word_ids])
    matches = term_lookup[word_ids[positions]]
    stride = len(word_ids) + PASSAGE_WORDS
    pair_keys = text_ids[positions, None] * len(terms) + matches
    mentions = np.sort((pair_keys * stride + positions[:, None])[matches >= 0])
    counts = np.searchsorted(mentions, mentions + PASSAGE_WORDS) - np.arange(
        len(mentions)
    )

    pair_keys, starts = np.unique(mentions // stride, return_index=True)
    rows, term_ids = np.divmod(pair_keys, len(terms))
    sizes = np.bincount(rows, minlength=len(texts))
    max_counts = np.maximum.reduceat(counts, starts)
    lengths = np.minimum(np.bincount(text_ids, minlength=len(texts)), PASSAGE_WORDS)
    return [
        *(to_list_array(x.astype(np.int16), sizes) for x in (term_ids, max_counts)),
        pa.array(lengths),
    ]


def _build_feature_matrix(
    term_counts: Sequence[pa.Array], rows: np.ndarray, n_terms: int
) -> np.ndarray:
    """Build log2(1 + count per full passage) features from rows of :func:`_max_passage_counts`."""
    term_ids, max_counts, lengths = term_counts
    sizes = pc.list_value_length(term_ids).to_numpy()
    indices = concat_ranges(offsets_of(sizes)[rows], sizes[rows])
    row_ids = segment_ids(sizes[rows])
    columns, counts = (
        lists.flatten().to_numpy()[indices] for lists in (term_ids, max_counts)
    )
    scales = (PASSAGE_WORDS + SMOOTHING_WORDS) / (
        lengths.to_numpy()[rows] + SMOOTHING_WORDS
    )
    matrix = np.zeros((len(rows), n_terms), np.float32)
    matrix[row_ids, columns] = np.log2(1 + scales[row_ids] * counts)
    return matrix


@dataclass(frozen=True)
class FactorizationMachine:
    """A model with one linear weight and one latent factor vector per hashed term."""

    terms: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        """Compute logits in linear time; interactions are (square of sum - sum of squares) / 2."""
        square_of_sum = np.square(inputs @ self.factors).sum(axis=1)
        sum_of_squares = np.square(inputs) @ np.square(self.factors).sum(axis=1)
        return self.bias + inputs @ self.weights + (square_of_sum - sum_of_squares) / 2


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    id_column: str = "doc_id",
    text: str = "text",
    max_rows: int = MAX_TRAINING_ROWS,
    max_terms: int = MAX_TERMS,
    factors: int = NUM_FACTORS,
) -> FactorizationMachine:
    """Train on the full text of at most ``max_rows`` labelled documents, ignoring null labels.

    Spark counts all terms and selects the ``max_terms`` most discriminative, which bounds the
    training data at ``max_rows`` by ``max_terms`` small counts. With no labels, every score is 0.5.
    """
    if max_terms > 2**15:
        raise ValueError(f"max_terms must be at most {2**15}")
    sample_df = sample_labelled_texts(docs, labels, label, max_rows, id_column, text)
    terms = _select_discriminative_terms(sample_df, max_terms)
    schema = "present array<smallint>, peaks array<smallint>, passage bigint"
    counts_df = with_computed_columns(
        sample_df,
        F.col("text"),
        schema,
        lambda texts: _max_passage_counts(texts, terms),
    )
    examples = counts_df.selectExpr(
        "xxhash64(text, label) AS key", "* EXCEPT (text)"
    ).toArrow()
    _, targets, *term_counts = (
        col.combine_chunks() for col in examples.sort_by("key").columns
    )
    return _fit(terms, term_counts, targets.to_numpy().astype(np.float32), factors)


def _g_statistic(hits: str, trials: str, hit_rate: float) -> str:
    """Return SQL for the G statistic of ``hits`` in ``trials``, given the expected ``hit_rate``."""
    cells = ((f"({hits})", hit_rate), (f"({trials} - ({hits}))", 1 - hit_rate))
    return " + ".join(
        f"if({n} = 0, 0, 2 * {n} * ln({n} / ({trials}) / {p}D))" for n, p in cells
    )


def _select_discriminative_terms(sample_df: DataFrame, max_terms: int) -> np.ndarray:
    """Return the hashes of the terms most overrepresented in toxic texts, ranked by G-test.

    Terms are scored by document frequency or, if they have a high lift in toxic texts, by total
    occurrences. The latter detects an insult even if only two labelled texts contain it.
    """
    n_toxic, n_total, toxic_bytes, total_bytes = sample_df.selectExpr(
        "count_if(label = 1)",
        "count(*)",
        "sum(label * octet_length(text))",
        "sum(octet_length(text))",
    ).first()
    if n_toxic in (0, n_total):
        return np.empty(0, np.int64)
    text_ratio = n_toxic / n_total
    byte_ratio = (toxic_bytes + 1) / (total_bytes + 2)
    g_present = _g_statistic("hits", "texts", text_ratio)
    g_absent = _g_statistic(f"{n_toxic} - hits", f"{n_total} - texts", text_ratio)
    doc_freq_score = f"if(texts > 1 AND hits * {n_total} > texts * {n_toxic}, {g_present} + {g_absent}, 0)"
    min_odds = MIN_LIFT * byte_ratio / (1 - byte_ratio)
    has_high_lift = f"hits > 1 AND toxic_mentions > {min_odds}D * (mentions - toxic_mentions + 0.5D)"
    term_freq_score = f"if({has_high_lift}, {_g_statistic('toxic_mentions', 'mentions', byte_ratio)}, 0)"
    schema = "term array<bigint>, times array<bigint>"
    top_terms_df = (
        with_computed_columns(sample_df, F.col("text"), schema, _count_terms)
        .selectExpr("inline(arrays_zip(term, times))", "label")
        .groupBy("term")
        .agg(
            expr("sum(label) AS hits"),
            expr("count(*) AS texts"),
            expr("sum(label * times) AS toxic_mentions"),
            expr("sum(times) AS mentions"),
        )
        .selectExpr(
            "term", f"greatest({doc_freq_score}, {term_freq_score}) AS evidence"
        )
        .filter(F.col("evidence") >= MIN_G_STATISTIC)
        .orderBy(desc("evidence"), "term")
        .limit(max_terms)
    )
    return np.array([row.term for row in top_terms_df.collect()], np.int64)


def _fit(
    terms: np.ndarray,
    term_counts: Sequence[pa.Array],
    labels: np.ndarray,
    n_factors: int,
) -> FactorizationMachine:
    """Minimize logistic loss with an L1 penalty on the weights and an L2 penalty on the factors."""
    prior_odds = (labels.sum() + 1) / (len(labels) - labels.sum() + 1)
    bias = np.log([prior_odds], dtype=np.float32)
    weights = np.zeros(len(terms), np.float32)
    rng = np.random.default_rng(0)
    factors = rng.normal(0, 0.01, (len(terms), n_factors)).astype(np.float32)
    model = FactorizationMachine(terms, bias, weights, factors)

    def compute_gradients(batch: np.ndarray) -> list[np.ndarray]:
        inputs = _build_feature_matrix(term_counts, batch, len(terms)) / (1 - DROPOUT)
        inputs *= rng.random(inputs.shape, np.float32) >= DROPOUT
        errors = (sigmoid(model.logits(inputs).clip(-30, 30)) - labels[batch]) / len(
            batch
        )
        pairwise_grad = inputs.T @ (errors[:, None] * (inputs @ factors))
        self_interaction = errors @ np.square(inputs)
        return [
            errors.sum(keepdims=True),
            errors @ inputs + LINEAR_PENALTY / len(labels) * np.sign(weights),
            pairwise_grad
            + (FACTOR_PENALTY / len(labels) - self_interaction[:, None]) * factors,
        ]

    minimize(
        [bias, weights, factors],
        compute_gradients,
        len(labels),
        1000,
        batch_size=256,
        rate=0.05,
    )
    return model


def score_toxicity(
    docs: DataFrame,
    model: FactorizationMachine,
    text: str = "text",
    output: str = "toxicity",
) -> DataFrame:
    """Add or replace the ``output`` column with the probability that the text is toxic.

    Null or empty texts are scored from the bias alone, and long texts are not truncated. All rows
    are kept, including duplicates. Equal texts get equal scores; empty input gives empty output.
    """

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        term_counts = _max_passage_counts(texts, model.terms)
        chunks = np.array_split(np.arange(len(texts)), len(texts) // 1024 + 1)
        inputs = (
            _build_feature_matrix(term_counts, rows, len(model.terms))
            for rows in chunks
        )
        return [
            sigmoid(np.concatenate([model.logits(x.astype(float)) for x in inputs]))
        ]

    return with_computed_columns(docs, text_of(text), f"`{output}` double", score_batch)
