import time

from filequay.llm import queries
from filequay.llm.quality_rules import (
    PROSE_RULES,
    PlannedRule,
    Rule,
    apply_cascade,
    plan_cascade,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_colliding_columns_preserved,
    to_multiset,
    make_numbered_documents,
    generate_text,
    with_conflicting_columns,
)


def plan_rules_in_order(rules):
    return [PlannedRule(rule, 0, 0) for rule in rules]


def test_corpus_metrics_match_reference_sql(spark, corpus, corpus_sql):
    rows = queries.quality_rule_verdicts(spark, corpus).collect()
    assert to_multiset(row[:-1] for row in rows) == to_multiset(
        corpus_sql(queries.TEXT_METRICS_SQL)
    )
    high_quality_ids = {
        doc_id
        for (doc_id,) in corpus_sql("SELECT doc_id FROM labels WHERE quality = 1")
    }
    low_quality_ids = {
        doc_id
        for (doc_id,) in corpus_sql("SELECT doc_id FROM labels WHERE quality = 0")
    }
    assert all(
        row.kept
        for row in rows
        if row.doc_id in high_quality_ids and not row.base_failed
    )
    assert not any(
        row.kept for row in rows if row.doc_id in low_quality_ids or row.base_failed
    )


def test_violations_are_rejected_regardless_of_rule_order(spark):
    # Each text is built to violate the rule named by its key; None marks the valid text.
    words = generate_text(7, 200, vocabulary=4000).split()
    texts_by_violation = {
        None: " ".join(words),
        "too_short": " ".join(words[:49]),
        "repeated_phrases": " ".join(words[:40] * 2),
        "repeated_lines": "\nmenu\nhome\n".join(words),
        "symbols": "### ".join(words),
        "word_length": "-with-a-long-tail ".join(words),
        "shouting": " ".join(words).upper(),
        "few_letters": " ".join(f"{word} {index}" for index, word in enumerate(words)),
    }
    docs = make_numbered_documents(spark, texts_by_violation.values())
    for rules in (PROSE_RULES, PROSE_RULES[::-1]):
        rows = apply_cascade(docs, plan_rules_in_order(rules)).collect()
        assert [row.kept for row in rows] == [
            violation is None for violation in texts_by_violation
        ]
    assert [row.rejected_by for row in rows] == list(texts_by_violation)


def test_rules_are_ordered_by_marginal_rejections_per_cost(spark):
    def make_slow_predicate(seconds, predicate):
        return lambda metrics: time.sleep(seconds) or predicate(int(metrics.text))

    rules = [
        Rule("costly", make_slow_predicate(0.05, lambda n: n >= 4)),
        Rule("redundant", make_slow_predicate(0.005, lambda n: n < 3)),
        Rule("cheap", lambda metrics: int(metrics.text) < 4),
    ]
    plan = plan_cascade(make_numbered_documents(spark, map(str, range(10))), rules)
    assert [(step.rule.name, step.selectivity) for step in plan] == [
        ("cheap", 0.4),
        ("costly", 1.0),
        ("redundant", 0.0),
    ]


def test_cascade_short_circuits_on_first_rejection(spark):
    rules = [Rule("first", lambda metrics: True), Rule("second", lambda metrics: 1 / 0)]
    assert (
        apply_cascade(make_numbered_documents(spark, ["a"]), plan_rules_in_order(rules))
        .first()
        .rejected_by
        == "first"
    )


def test_cascade_preserves_edge_case_rows_and_overwrites_output_columns(
    odd_docs, no_docs
):
    docs = with_conflicting_columns(odd_docs, "kept", "n_words")
    rows = apply_cascade(docs, plan_cascade(docs), report=["n_words"]).collect()
    assert [row[:3] for row in rows] == EDGE_CASE_ROWS
    assert [(row.kept, row.n_words) for row in rows[:3]] == [(False, 0)] * 3
    assert_colliding_columns_preserved(rows)
    assert apply_cascade(no_docs, plan_cascade(no_docs)).collect() == []
