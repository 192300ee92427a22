import math
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from filequay.llm import katz, packets, queries
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_numbered_documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)

END_TOKEN = "</s> "


def extract_ngrams(text, order):
    tokens = [END_TOKEN] * (order - 1) + split_words(text, lower=True) + [END_TOKEN]
    return list(zip(*(tokens[offset:] for offset in range(order))))


def build_reference_katz_model(texts, order):
    """Return a pure-Python function giving the Katz backoff probability of an n-gram's last word."""
    orders = range(1, order + 1)
    counts = {
        n: Counter(ngram for text in texts for ngram in extract_ngrams(text, n))
        for n in orders
    }
    discounts = {
        n: katz.good_turing_discounts(Counter(ngram_counts.values()))
        for n, ngram_counts in counts.items()
    }
    counts_by_context = defaultdict(dict)
    for ngram_counts in counts.values():
        for ngram, count in ngram_counts.items():
            counts_by_context[ngram[:-1]][ngram[-1]] = count

    @cache
    def compute_distribution(context):
        word_counts = counts_by_context[context]
        discounted = {
            word: n * discounts[len(context) + 1][min(n, 6)]
            for word, n in word_counts.items()
        }
        total = sum(word_counts.values()) + (discounted == word_counts)
        backoff_mass = 1 - sum(discounted.values()) / total
        lower_order_mass = (
            sum(probability((*context[1:], word)) for word in word_counts)
            if context
            else 0
        )
        return {
            word: mass / total for word, mass in discounted.items()
        }, backoff_mass / (1 - lower_order_mass)

    def probability(ngram):
        word_probs, backoff = compute_distribution(ngram[:-1])
        return word_probs.get(ngram[-1]) or backoff * (
            probability(ngram[1:]) if len(ngram) > 1 else 1
        )

    return probability


def log_probability(model, text, order):
    return sum(math.log10(model(ngram)) for ngram in extract_ngrams(text, order))


def test_discounts_follow_good_turing():
    discounts = katz.good_turing_discounts(
        {1: 1000, 2: 300, 3: 150, 4: 90, 5: 60, 6: 45}
    )
    assert discounts[1] == pytest.approx((0.6 - 0.27) / 0.73)
    assert discounts[5] == pytest.approx((0.9 - 0.27) / 0.73)
    assert discounts[6] == 1


@pytest.mark.parametrize(
    "seen", [{}, {1: 5}, {2: 9, 4: 9}, {1: 2, 2: 50, 3: 1, 4: 1, 5: 1, 6: 1}]
)
def test_irregular_counts_produce_valid_discounts(seen):
    assert all(0 < discount <= 1 for discount in katz.good_turing_discounts(seen))


def test_saved_trigram_model_matches_reference_and_is_normalised(spark, tmp_path):
    texts = [generate_text(seed, 150) for seed in range(12)] + ["x y " * 40]
    unseen = [generate_text(50, 100), "x ka never-seen x y x", ""]
    katz.train_katz(
        make_numbered_documents(spark, texts),
        str(tmp_path / "lm"),
        order=3,
        task_tokens=500,
    )
    model = katz.KatzModel.load(spark, str(tmp_path / "lm"))
    scores = katz.score_texts(
        model, make_numbered_documents(spark, texts + unseen), task_tokens=700
    )
    reference_model = build_reference_katz_model(texts, 3)
    expected = [log_probability(reference_model, text, 3) for text in texts + unseen]
    assert [row.score for row in sorted(scores.collect())] == pytest.approx(
        expected, rel=1e-9
    )

    trigrams = Counter(ngram for text in texts for ngram in extract_ngrams(text, 3))
    discounts = katz.good_turing_discounts(Counter(trigrams.values()))
    stored = sorted(model.ngrams(3).select("count", "discounted").collect())
    assert stored == [
        (count, count * discounts[min(count, 6)]) for count in sorted(trigrams.values())
    ]

    vocabulary = {ngram[0] for text in texts for ngram in extract_ngrams(text, 1)} | {
        "never-seen"
    }
    for context in [
        (END_TOKEN, END_TOKEN),
        ("x", "y"),
        ("lo", "lo"),
        ("unseen", "lo"),
        ("lo", "unseen"),
    ]:
        assert sum(
            reference_model((*context, word)) for word in vocabulary
        ) == pytest.approx(1, abs=1e-12)


def test_corpus_scores_use_only_the_training_fold(spark, corpus, corpus_sql):
    texts = dict(corpus_sql("SELECT doc_id, text FROM documents"))
    held_out = {doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2}
    training_texts = [text for doc_id, text in texts.items() if doc_id not in held_out]
    counts = Counter(
        ngram for text in training_texts for ngram in extract_ngrams(text, 1)
    )
    total = counts.total()
    reference_model = build_reference_katz_model(training_texts, katz.DEFAULT_ORDER)
    rows = queries.language_model_scores(spark, corpus).collect()
    assert len(rows) == len(texts)
    for row in rows:
        token_counts = [counts[ngram] for ngram in extract_ngrams(texts[row.doc_id], 1)]
        baseline_score = sum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        score = log_probability(reference_model, texts[row.doc_id], katz.DEFAULT_ORDER)
        assert row[1:5] == (
            row.doc_id in held_out,
            len(token_counts),
            sum(map(bool, token_counts)),
            total,
        )
        assert row[5:] == pytest.approx((baseline_score, score), rel=1e-9)


def test_scores_every_edge_case_row(odd_docs):
    _, scores = katz.train_and_score(
        with_conflicting_columns(odd_docs), col("doc_id") > 9, order=1
    )
    expected = Counter(
        (doc_id, len(split_words(text)) + 1) for doc_id, text, _ in EDGE_CASE_ROWS
    )
    rows = scores.collect()
    assert Counter((row.doc_id, row.n_tokens) for row in rows) == expected
    assert all(-math.inf < row.score < 0 for row in rows)


def test_model_trained_on_empty_corpus_scores_zero(spark, no_docs):
    model, scores = katz.train_and_score(no_docs, lit(True))
    assert scores.collect() == []
    assert katz.score_texts(
        model, make_numbered_documents(spark, ["a b"])
    ).collect() == [(0, 3, 0, 0.0, 0.0)]


def test_distinct_handles_large_composite_keys_without_overflow():
    keys = np.array([[2**40, 2**40, 1, 2**40], [2**41, 7, 2**41, 2**41]])
    unique_indices, inverse_indices = packets.distinct(keys)
    assert inverse_indices.tolist() == [2, 1, 0, 2]
    assert packets.unpack(packets.pack(keys))[:, unique_indices[0]].tolist() == [
        1,
        2**41,
    ]


def test_exchange_routes_packets_across_multiple_shuffles(spark):
    exchange = packets.Exchange(shards=20, senders=5, batch_records=50, fanout=3)
    df = spark.range(1000, numPartitions=2).selectExpr("id % 90 AS k", "1D AS n")
    sums = exchange.sums(exchange.send_table(df, 1), ["k"], ["n"])
    keys = np.array([[5, 89, 5, 400]])
    requests = spark.createDataFrame(
        exchange.ask(4, keys).to_pylist(), packets.PACKET_SCHEMA
    )
    responses = exchange.answer(requests, sums, width=1, values=1).toArrow()
    assert set(responses["address"].to_pylist()) == {4}
    assert exchange.read_answers(keys, responses).tolist() == [[12, 11, 12, 0]]
