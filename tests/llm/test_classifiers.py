import zlib

import numpy as np
import pyarrow as pa
import pytest

from filequay.llm import quality_classifier, queries, toxicity
from filequay.llm.training import sample_labelled_texts, sample_by_hash, sigmoid
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_colliding_columns_preserved,
    make_numbered_documents,
    generate_text,
    with_conflicting_columns,
)

CLASSIFIERS = {
    "toxic": (toxicity.train_toxicity, toxicity.score_toxicity),
    "quality": (quality_classifier.train_quality, quality_classifier.score_quality),
}


@pytest.mark.parametrize(
    "query, label, fold, accuracy",
    [
        (queries.toxicity_scores, "toxic", (4, 2), 0.93),
        (queries.quality_scores, "quality", (5, 0), 0.97),
    ],
)
def test_held_out_accuracy_meets_threshold(
    spark, labelled_corpus, query, label, fold, accuracy
):
    labels = spark.read.parquet(f"{labelled_corpus}/labels.parquet")
    true_labels = dict(labels.select("doc_id", label).collect())
    rows = query(spark, labelled_corpus).collect()
    assert (
        len(rows) == spark.read.parquet(f"{labelled_corpus}/documents.parquet").count()
    )
    for row in rows:
        assert row.held_out == (
            zlib.crc32(str(row.doc_id).encode()) % fold[0] == fold[1]
        )
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    held_out = {
        row.doc_id: row.predicted
        for row in rows
        if row.held_out and row.doc_id in true_labels
    }
    assert (
        np.mean(
            [true_labels[doc_id] == predicted for doc_id, predicted in held_out.items()]
        )
        >= accuracy
    )
    training_labels = queries.read_training_labels(
        spark, labelled_corpus, fold
    ).collect()
    assert {row.doc_id for row in training_labels} == set(true_labels) - set(held_out)


def test_factorization_machine_learns_feature_interactions(spark):
    # Each synthetic insult is toxic for only one fictional group, which a linear model cannot fit.
    pairs = [("grub", "elves", 1), ("slag", "dwarves", 1)]
    pairs += [("grub", "dwarves", 0), ("slag", "elves", 0)]
    cases = (pairs + [("", "", 0)] * 2) * 60
    texts = [
        f"{insult} {generate_text(n, 20)} {group.title()}!"
        for n, (insult, group, _) in enumerate(cases)
    ]
    label_rows = [(n, case[2]) for n, case in enumerate(cases)]
    docs = make_numbered_documents(spark, texts)
    labels = spark.createDataFrame(label_rows, ["doc_id", "toxic"])
    scored = toxicity.score_toxicity(
        docs, toxicity.train_toxicity(docs, labels)
    ).collect()
    assert [round(row.toxicity) for row in scored] == [case[2] for case in cases]


def test_long_text_is_flagged_for_clustered_but_not_scattered_insults(spark):
    # The synthetic insult also has a harmless meaning, so non-toxic texts use it at most once.
    insult_counts = [3, 4, 0, 0, 1, 0, 0, 1, 0, 1] * 30
    texts = [
        f"{generate_text(n, 300)} {'grub ' * count}"
        for n, count in enumerate(insult_counts)
    ]
    label_rows = [(n, int(count > 1)) for n, count in enumerate(insult_counts)]
    labels = spark.createDataFrame(label_rows, ["doc_id", "toxic"])
    model = toxicity.train_toxicity(make_numbered_documents(spark, texts), labels)
    clustered = f"{generate_text(1, 30_000)} grub, you grub! Grub, grub. {generate_text(2, 100)}"
    scattered = " grub ".join(generate_text(n, 1000) for n in range(30))
    scored = toxicity.score_toxicity(
        make_numbered_documents(spark, [clustered, scattered]), model
    ).collect()
    assert [row.toxicity >= queries.SCORE_THRESHOLD for row in scored] == [True, False]


def test_linear_time_logits_match_explicit_pairwise_sum():
    rng = np.random.default_rng(0)
    weights = rng.normal(size=5)
    factors = rng.normal(size=(5, 3))
    model = toxicity.FactorizationMachine(
        np.arange(5), np.array([0.5]), weights, factors
    )
    interactions = (
        factors[0] @ factors[2] + factors[0] @ factors[3] + factors[2] @ factors[3]
    )
    logits = model.logits(np.array([[1.0, 0, 1, 1, 0]]))
    assert logits[0] == pytest.approx(0.5 + weights[[0, 2, 3]].sum() + interactions)
    weighted_logit = 0.5 + 2 * weights[1] + 3 * weights[4] + 6 * factors[1] @ factors[4]
    assert model.logits(np.array([[0, 2.0, 0, 0, 3]]))[0] == pytest.approx(
        weighted_logit
    )


def test_token_hash_is_independent_of_position():
    tokens = ["a", "!!", "étonnamment", "a", "x" * 40, ",", "B2"]
    individual = quality_classifier.hash_tokens(pa.array(tokens))
    empty, combined, blank = quality_classifier.hash_tokens(
        pa.array(["", "a!!étonnamment\ta  " + "x" * 40 + ",B2", " "])
    )
    assert (
        combined.tolist() == np.concatenate(individual).tolist()
        and len(set(combined)) == 6
    )
    assert len(empty) == len(blank) == 0


def test_words_with_same_neighbours_have_equal_context_sums(spark):
    docs = make_numbered_documents(
        spark, ["the cat sleeps", "the dog sleeps", "prices rose sharply", "alone"]
    )
    sums = quality_classifier.compute_context_sums(docs)
    (buckets,) = quality_classifier.hash_tokens(pa.array(["cat dog rose alone"]))
    cat, dog, rose, alone = sums[buckets].tolist()
    assert cat == dog != rose and any(cat) and not any(alone)
    duplicated_docs = docs.union(docs).repartition(3)
    assert np.array_equal(
        quality_classifier.compute_context_sums(duplicated_docs), 2 * sums
    )


def test_chunked_pooling_matches_unchunked_pooling(monkeypatch):
    shape = quality_classifier.NUM_WORD_BUCKETS, quality_classifier.EMBEDDING_DIM
    vectors = np.random.default_rng(0).normal(size=shape)
    text = pa.array([generate_text(1, 500)])
    expected = quality_classifier.embed_texts(text, vectors)
    monkeypatch.setattr(quality_classifier, "POOL_TOKENS", 7)
    assert quality_classifier.embed_texts(text, vectors) == pytest.approx(
        expected, rel=1e-5
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < sigmoid(logits)).astype(int)
    assert quality_classifier.fit_temperature(3 * logits, labels) == pytest.approx(
        3, rel=0.05
    )


@pytest.mark.parametrize("size", [0, 7, 50_000])
def test_sample_by_hash_returns_distinct_rows_with_lowest_hashes(spark, size):
    df = spark.range(size)
    expected = (
        df.selectExpr("id", "xxhash64(id) AS hash")
        .orderBy("hash")
        .select("id")
        .take(20)
    )
    assert sample_by_hash(df.union(df), "id", 20, size).collect() == expected


def test_training_sample_is_bounded_and_excludes_invalid_labels(spark):
    label_rows = [(n, [0, 1, None, 7][n % 4]) for n in range(400)]
    labels = spark.createDataFrame(label_rows, "doc_id bigint, mark int")
    docs = make_numbered_documents(spark, map(str, range(40)))
    rows = sample_labelled_texts(docs, labels, "mark", 15, "doc_id", "text").collect()
    assert len(rows) == 15 and all(int(row.text) % 4 == row.label for row in rows)


@pytest.mark.parametrize("label", CLASSIFIERS)
def test_edge_case_scores_depend_only_on_text(spark, odd_docs, label):
    train, score = CLASSIFIERS[label]
    label_rows = [
        (0, 0),
        (1, 1),
        (9, 1),
        (10, 0),
        (10, 1),
        (20, None),
        (None, 1),
        (99, 1),
    ]
    labels = with_conflicting_columns(
        spark.createDataFrame(label_rows, f"doc_id bigint, {label} int"), "text"
    )
    docs = with_conflicting_columns(odd_docs, "chance", label)
    rows = score(docs, train(docs, labels), output="chance").collect()
    assert [row[:3] for row in rows] == EDGE_CASE_ROWS and all(
        0 <= row.chance <= 1 for row in rows
    )
    assert rows[0].chance == pytest.approx(rows[1].chance)
    assert rows[10].chance == pytest.approx(rows[11].chance)
    assert_colliding_columns_preserved(rows)


@pytest.mark.parametrize("label", CLASSIFIERS)
def test_model_trained_without_labels_scores_one_half(spark, no_docs, label):
    train, score = CLASSIFIERS[label]
    model = train(no_docs, spark.createDataFrame([], f"doc_id bigint, {label} int"))
    assert score(no_docs, model).collect() == []
    assert [
        row[-1]
        for row in score(make_numbered_documents(spark, ["a b", None]), model).collect()
    ] == [0.5, 0.5]
