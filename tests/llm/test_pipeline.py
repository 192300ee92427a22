from collections import Counter

import pytest

import corpus_pipeline
from filequay.llm.pii_patterns import find_pattern_spans
from filequay.session import materialize
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    with_conflicting_columns,
    split_words,
)
from tests.llm.test_bpe import WORD_FILE, both


def test_each_stage_consumes_previous_stage_output(
    spark, corpus, corpus_sql, monkeypatch
):
    stage_outputs = {}

    def materialize_and_capture(df, name):
        stage_outputs[name] = materialize(df, name)
        return stage_outputs[name]

    monkeypatch.setattr(corpus_pipeline, "materialize", materialize_and_capture)
    tokenized = corpus_pipeline.run(spark, corpus).collect()
    input_dtypes = spark.read.parquet(f"{corpus}/documents.parquet").dtypes
    assert all(df.dtypes == input_dtypes for df in list(stage_outputs.values())[:-1])
    filtered, deduplicated, masked, mixed, _ = (
        df.collect() for df in stage_outputs.values()
    )

    labels = corpus_sql("SELECT doc_id, quality FROM labels WHERE quality IS NOT NULL")
    filtered_ids = {row.doc_id for row in filtered}
    assert sum(
        (doc_id in filtered_ids) == label for doc_id, label in labels
    ) >= 0.93 * len(labels)
    assert set(deduplicated) < set(filtered) and len(
        {row.text for row in deduplicated}
    ) == len(deduplicated)
    assert sorted(row.doc_id for row in masked) == sorted(
        row.doc_id for row in deduplicated
    )
    assert any(find_pattern_spans(row.text or "") for row in deduplicated)
    assert not any(find_pattern_spans(row.text or "") for row in masked)
    assert set(mixed) <= set(masked) and max(Counter(mixed).values()) == 2
    word_counts = [len(split_words(row.text)) for row in masked]
    mixed_word_count = sum(len(split_words(row.text)) for row in mixed)
    assert mixed_word_count == pytest.approx(
        1.5 * sum(word_counts), abs=max(word_counts)
    )

    _, reference_tokenizer = both(WORD_FILE)
    encoded = reference_tokenizer.encode_batch(
        [row.text for row in mixed], add_special_tokens=False
    )
    expected = [(row.doc_id, encoding.ids) for row, encoding in zip(mixed, encoded)]
    assert sorted((row.doc_id, row.token_ids) for row in tokenized) == sorted(expected)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(
    spark, corpus, odd_docs, no_docs, name, stage
):
    docs = with_conflicting_columns(
        odd_docs, "quality", "fingerprint", "spans", "n_tokens"
    )
    result = stage(spark, docs, corpus)
    rows = result.collect()
    assert rows and (name == "bpe" or result.dtypes == docs.dtypes)
    assert_colliding_columns_preserved(rows)
    assert stage(spark, no_docs, corpus).collect() == []
