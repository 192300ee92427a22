"""Scoring texts with a Katz backoff language model.

    P(w | h) = d(c) * c / total(h)         if the n-gram h w was seen c times
             = backoff(h) * P(w | h')      otherwise, where h' is h without its first word

``d`` is the Good-Turing discount, and ``backoff(h)`` makes each context's probabilities sum to
exactly 1 over the vocabulary and one unknown word. Rare n-grams are not pruned.

A model is a folder of Parquet tables: ``vocabulary``, and ``ngrams`` and ``contexts`` partitioned
by order and hashed into shards. Scoring looks up each text block's distinct n-grams and contexts
in those tables, then evaluates the recursion for each token.
"""

import json
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, least, lit

from filequay.llm.packets import (
    PACKET_SCHEMA,
    Exchange,
    KeyValueArrays,
    packets_to_rows,
)
from filequay.llm.texts import column, offsets_of
from filequay.llm.token_blocks import (
    Lookup,
    TokenBlock,
    count_words,
    build_hashed_blocks,
    map_blocks,
    encode_blocks_as_ranks,
)
from filequay.session import temporary_work, new_work_folder
from filequay.storage import Storage

DEFAULT_ORDER = 2

# Counts above this are reliable and are not discounted.
MAX_DISCOUNTED_COUNT = 5

# Approximate number of tokens a task holds in memory. Affects partitioning only, not results.
TOKENS_PER_TASK = 2**20
BYTES_PER_TOKEN = 6

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def good_turing_discounts(count_of_counts: Mapping[int, int]) -> list[float]:
    """Return Katz's discount ratios for the counts 0 to ``MAX_DISCOUNTED_COUNT + 1``.

    Small or heavily duplicated corpora can give ratios outside (0, 1]. The discount threshold is
    then lowered, and if no threshold works, only singletons are discounted, by a ratio of 0.5.
    """
    freqs = [count_of_counts.get(count, 0) for count in range(MAX_DISCOUNTED_COUNT + 2)]
    for threshold in range(MAX_DISCOUNTED_COUNT, 1, -1):
        if (
            not all(freqs[1 : threshold + 2])
            or (threshold + 1) * freqs[threshold + 1] >= freqs[1]
        ):
            continue
        correction = (threshold + 1) * freqs[threshold + 1] / freqs[1]
        ratios = [
            ((count + 1) * freqs[count + 1] / (count * freqs[count]) - correction)
            / (1 - correction)
            for count in range(1, threshold + 1)
        ]
        if all(0 < ratio <= 1 for ratio in ratios):
            return [1.0, *ratios] + [1.0] * (MAX_DISCOUNTED_COUNT + 1 - threshold)
    return [1.0, 0.5] + [1.0] * MAX_DISCOUNTED_COUNT


@dataclass(frozen=True)
class Estimator:
    """A model's unigram counts and discounts, small enough to ship to every task.

    Words are ranked by count, so the distinct counts and the last rank of each give any word's
    count. N tokens have fewer than sqrt(2 N) distinct counts. Entry 0 is the unknown word.
    """

    counts: np.ndarray
    last_ranks: np.ndarray
    discounts: np.ndarray

    @property
    def order(self) -> int:
        return len(self.discounts)

    @property
    def n_tokens(self) -> int:
        return int(self.counts[1:] @ np.diff(self.last_ranks))

    def word_counts(self, ranks: np.ndarray) -> np.ndarray:
        return self.counts[np.searchsorted(self.last_ranks, ranks)]

    def discounted(self, order: int, counts: np.ndarray) -> np.ndarray:
        ratios = self.discounts[order - 1]
        return (
            counts
            * ratios[np.minimum(counts, MAX_DISCOUNTED_COUNT + 1).astype(np.intp)]
        )

    def unigram(self, ranks: np.ndarray) -> np.ndarray:
        """Return the unigram probability of each word rank.

        The unknown word gets the mass left over by discounting, or a pseudocount of 1 if none is.
        """
        masses = self.discounted(1, self.counts)
        leftover_mass = (self.counts - masses)[1:] @ np.diff(self.last_ranks)
        masses[0] = leftover_mass or 1
        return (masses / (self.n_tokens + (leftover_mass == 0)))[
            np.searchsorted(self.last_ranks, ranks)
        ]

    def probabilities(
        self, block: TokenBlock, order: int, lookup: Callable
    ) -> np.ndarray:
        """Return the probability of each token given the preceding ``order - 1`` tokens."""
        if order == 1:
            return self.unigram(block.words)[block.tokens]
        lower_order_probs = self.probabilities(block, order - 1, lookup)
        (count,) = lookup(f"ngrams {order}")
        total, backoff = lookup(f"contexts {order}")
        backoff_probs = np.where(total > 0, backoff, 1.0) * lower_order_probs
        return np.divide(
            self.discounted(order, count), total, out=backoff_probs, where=count > 0
        )


@dataclass(frozen=True)
class KatzModel:
    """A Katz backoff model stored as Parquet tables under ``path``."""

    spark: SparkSession
    path: str
    estimator: Estimator

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "KatzModel":
        discounts = np.array(
            json.loads(Storage(spark).read_text(f"{path}/discounts.json"))
        )
        unigram_estimator = _build_unigram_estimator(
            spark.read.parquet(f"{path}/vocabulary")
        )
        return cls(spark, path, replace(unigram_estimator, discounts=discounts))

    def vocabulary(self) -> DataFrame:
        """Return each ``word_hash`` (``xxhash64(word)``) with its ``count`` and ``rank``."""
        return self._table("vocabulary")

    def ngrams(self, order: int) -> DataFrame:
        """Return each n-gram's word ranks ``w1`` to ``wN``, ``count`` and ``discounted`` count."""
        df = packets_to_rows(
            self._table(f"ngrams/order={order}"), *_ngram_columns(order)
        ).drop("lower")
        ratios = lit(self.estimator.discounts[order - 1].tolist())
        ratio = ratios[least("count", lit(MAX_DISCOUNTED_COUNT + 1)).cast("int")]
        return df.withColumn("discounted", col("count") * ratio)

    def contexts(self, order: int) -> DataFrame:
        """Return each n-gram context's word ranks, ``total`` and ``backoff`` weight."""
        return self._table(f"contexts/order={order}")

    def lookups(self) -> dict[str, Lookup]:
        """Return the table lookups required by :meth:`Estimator.probabilities`."""
        lookups = {}
        for order in range(2, self.estimator.order + 1):
            lookups[f"ngrams {order}"] = Lookup(
                self._table(f"ngrams/order={order}"), order, order
            )
            lookups[f"contexts {order}"] = Lookup(
                self.contexts(order), order, order - 1, values=2
            )
        return lookups

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{name}")


def train_katz(
    docs: DataFrame,
    path: str | None = None,
    text: str = "text",
    order: int = DEFAULT_ORDER,
    task_tokens: int = TOKENS_PER_TASK,
) -> KatzModel:
    """Train on all texts and save the model in the new folder ``path``, or in the shared folder."""
    texts = docs.select(lit(0).alias("doc_id"), column(text).alias("text"))
    return train_and_score(
        texts, lit(True), path, order=order, task_tokens=task_tokens
    )[0]


def score_texts(
    model: KatzModel,
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    task_tokens: int = TOKENS_PER_TASK,
) -> DataFrame:
    """Score every row, including duplicate and null ids. The id is the only input column kept.

    ``score`` is the text's log10 probability, and ``unigram_score`` is the same under a unigram
    model with add-one smoothing. ``n_tokens`` counts words plus the end token, and ``n_known``
    counts those seen in training. A null or empty text is scored as the end token alone, and long
    texts are not truncated. A model trained on an empty corpus scores every text as 0. Empty input
    gives empty output.
    """
    corpus_path = new_work_folder(model.spark, "ranks")
    with temporary_work(model.spark), _eager_shuffle_cleanup(model.spark):
        blocks = build_hashed_blocks(
            docs, id_column, text, lit(False), task_tokens * BYTES_PER_TOKEN
        )
        exchange = _plan_exchange(blocks, task_tokens, model.estimator.n_tokens)
        corpus = _write(
            encode_blocks_as_ranks(blocks, exchange, model.vocabulary()), corpus_path
        )
    return _score_corpus(model, corpus, exchange, id_column)


def train_and_score(
    docs: DataFrame,
    train_filter: Column,
    path: str | None = None,
    id_column: str = "doc_id",
    text: str = "text",
    order: int = DEFAULT_ORDER,
    task_tokens: int = TOKENS_PER_TASK,
) -> tuple[KatzModel, DataFrame]:
    """Train on the rows matching ``train_filter`` and score all rows, tokenizing each text once.

    Training rows are not deduplicated. See :func:`score_texts` for the score columns.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    spark = docs.sparkSession
    path = path or new_work_folder(spark, "katz")
    corpus_path = new_work_folder(spark, "ranks")
    with _eager_shuffle_cleanup(spark):
        with temporary_work(spark):
            blocks = build_hashed_blocks(
                docs, id_column, text, train_filter, task_tokens * BYTES_PER_TOKEN
            )
            exchange = _plan_exchange(blocks, task_tokens)
            vocabulary = _write(count_words(blocks, exchange), f"{path}/vocabulary")
            corpus = _write(
                encode_blocks_as_ranks(blocks, exchange, vocabulary), corpus_path
            )
        model = KatzModel(spark, path, _build_unigram_estimator(vocabulary))
        while model.estimator.order < order:
            model = _train_next_order(model, corpus.filter("learn"), exchange)
    discounts = json.dumps(model.estimator.discounts.tolist())
    Storage(spark).create_text(f"{path}/discounts.json", discounts)
    return model, _score_corpus(model, corpus, exchange, id_column)


def _build_unigram_estimator(vocabulary: DataFrame) -> Estimator:
    count_of_counts = dict(
        sorted(vocabulary.groupBy("count").count().collect(), reverse=True)
    )
    return Estimator(
        counts=np.array([0, *count_of_counts]),
        last_ranks=np.cumsum([0, *count_of_counts.values()]),
        discounts=np.array([good_turing_discounts(count_of_counts)]),
    )


def _ngram_columns(order: int) -> tuple[list[str], list[str]]:
    keys = [f"w{position}" for position in range(1, order + 1)]
    return keys, ["count"] if order == 2 else ["count", "lower"]


def _train_next_order(
    model: KatzModel, corpus: DataFrame, exchange: Exchange
) -> KatzModel:
    """Write the next order's n-grams, then the totals and backoff weights of their contexts.

    A backoff weight depends on the lower-order probabilities of the words seen after the context.
    Bigrams derive these from the word rank; longer n-grams store them in ``lower``, summed over
    their occurrences.
    """
    lower_estimator = model.estimator
    order = model.estimator.order + 1
    keys, _ = _ngram_columns(order)

    def count_ngrams(block: TokenBlock, lookup: Callable) -> pa.RecordBatch:
        ngrams, ngram_idx = block.ngrams(order, order)
        sums = [np.bincount(ngram_idx).astype(float)]
        if order > 2:
            sums.append(
                np.bincount(
                    ngram_idx, lower_estimator.probabilities(block, order - 1, lookup)
                )
            )
        return exchange.send(ngrams, np.stack(sums))

    def compute_count_histogram(_words: np.ndarray, sums: np.ndarray) -> KeyValueArrays:
        ngrams_by_count = np.bincount(
            np.minimum(sums[0], MAX_DISCOUNTED_COUNT + 2).astype(np.intp)
        )
        return np.arange(len(ngrams_by_count))[None], ngrams_by_count[None]

    partial_counts = map_blocks(
        corpus, exchange, model.lookups(), count_ngrams, PACKET_SCHEMA
    )
    ngrams = _write(
        exchange.packed_sums(partial_counts, order),
        f"{model.path}/ngrams/order={order}",
    )
    histograms = exchange.send_table(ngrams, order, compute_count_histogram)
    count_of_counts = exchange.sums(histograms, ["count"], ["ngrams"]).collect()
    discounts = np.vstack(
        [model.estimator.discounts, good_turing_discounts(dict(count_of_counts))]
    )
    estimator = replace(model.estimator, discounts=discounts)

    def compute_context_masses(words: np.ndarray, sums: np.ndarray) -> KeyValueArrays:
        count = sums[0]
        lower_order_probs = (
            estimator.unigram(words[-1]) if order == 2 else sums[1] / count
        )
        return words[:-1], np.stack(
            [count, count - estimator.discounted(order, count), lower_order_probs]
        )

    masses = exchange.send_table(ngrams, order, compute_context_masses)
    # A context with no discounted counts leaves no mass for unseen words, so add a pseudocount.
    contexts = (
        exchange.sums(masses, keys[:-1], ["seen", "freed", "lower"])
        .withColumn("total", expr("if(freed = 0, seen + 1, seen)"))
        .withColumn("left_over", expr("if(freed = 0, 1, freed) / total"))
        .selectExpr(
            *keys[:-1], "total", "left_over / greatest(1 - lower, 1e-16) AS backoff"
        )
    )
    _write(contexts, f"{model.path}/contexts/order={order}")
    return replace(model, estimator=estimator)


def _score_corpus(
    model: KatzModel, corpus: DataFrame, exchange: Exchange, id_column: str
) -> DataFrame:
    estimator = model.estimator
    add_one_total = estimator.n_tokens + int(estimator.last_ranks[-1]) + 1

    def score_block(block: TokenBlock, lookup: Callable) -> pa.RecordBatch:
        probabilities = estimator.probabilities(block, estimator.order, lookup)
        counts = estimator.word_counts(block.words)
        starts = offsets_of(block.lengths)[:-1]
        unigram_log_probs = np.log10((counts + 1) / add_one_total)
        return pa.record_batch(
            {
                "id": block.ids,
                "n_tokens": block.lengths,
                "n_known": np.add.reduceat(
                    (counts > 0)[block.tokens], starts, dtype=np.int64
                ),
                "unigram_score": np.add.reduceat(
                    unigram_log_probs[block.tokens], starts
                ),
                "score": np.add.reduceat(np.log10(probabilities), starts),
            }
        )

    id_type = corpus.schema["ids"].dataType.elementType.simpleString()
    schema = f"id {id_type}, n_tokens bigint, n_known bigint, unigram_score double, score double"
    scores = map_blocks(corpus, exchange, model.lookups(), score_block, schema)
    return scores.withColumnRenamed("id", id_column)


def _plan_exchange(
    blocks: DataFrame, task_tokens: int, trained_tokens: int = 0
) -> Exchange:
    """Size the exchange so that neither the blocks' keys nor the model tables overload a shard."""
    n_blocks, n_tokens = blocks.selectExpr(
        "count(*)", "coalesce(sum(aggregate(lengths, 0L, (a, b) -> a + b)), 0)"
    ).first()
    return Exchange(
        max(n_tokens, trained_tokens) // task_tokens + 1, n_blocks, task_tokens
    )


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete each step's shuffle files as soon as the step's table is written."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
