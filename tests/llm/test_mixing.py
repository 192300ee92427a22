from collections import Counter, defaultdict

import numpy as np
import pytest

from filequay.llm import mixing, queries
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_colliding_columns_preserved,
    to_multiset,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def test_excess_is_redistributed_until_targets_are_within_caps():
    weights = np.array([3.0, 1, 2, 0])
    caps = np.array([20.0, 400, 80, 50])
    assert mixing.allocate_capped_targets(weights, caps, 180).tolist() == [
        20,
        80,
        80,
        0,
    ]
    assert mixing.allocate_capped_targets(weights, caps, 9999).tolist() == [
        20,
        400,
        80,
        0,
    ]


@pytest.mark.parametrize("shards", [1, 7, 64])
def test_shards_are_balanced_and_each_block_is_assigned_once(shards):
    quotas = np.array([1000, 0, 1, 333])
    shard_quotas = [
        mixing.compute_shard_quotas(quotas, shards, shard, seed=5)
        for shard in range(shards)
    ]
    sizes = [counts.sum() for _, counts in shard_quotas]
    assert max(sizes) - min(sizes) <= 1
    for source, quota in enumerate(quotas):
        draws = np.concatenate(
            [
                offsets[source] + np.arange(counts[source])
                for offsets, counts in shard_quotas
            ]
        )
        blocks = mixing.permute_indices(
            draws, np.full(quota, quota), np.full(quota, 99)
        ).tolist()
        assert sorted(blocks) == list(range(quota))
        assert quota < 2 or blocks != sorted(blocks)


def test_shard_quota_follows_hypergeometric_distribution():
    quotas = np.array([300, 500])
    samples = [
        mixing.compute_shard_quotas(quotas, 4, 3, seed)[1][0] for seed in range(2000)
    ]
    assert np.mean(samples) == pytest.approx(75, abs=0.5)
    assert np.var(samples) == pytest.approx(200 * 0.375 * 0.625 * 600 / 799, rel=0.1)


def test_corpus_mix_meets_targets_within_half_a_document(spark, corpus, corpus_sql):
    rows = queries.source_mix_report(spark, corpus).collect()
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        corpus_sql(queries.SOURCE_SIZES_SQL)
    )
    sources = dict(corpus_sql("SELECT doc_id, source FROM documents"))
    rows_by_source = defaultdict(list)
    for row in rows:
        assert row.taken in (0, row.size, 2 * row.size)
        rows_by_source[sources[row.doc_id]].append(row)
    normalized_targets = []
    for index, source in enumerate([*sorted(set(rows_by_source) - {None}), None]):
        source_rows, weight = rows_by_source[source], (3, 1, 2)[index % 3]
        deviation = abs(sum(row.taken for row in source_rows) - source_rows[0].target)
        assert deviation <= max(row.size for row in source_rows) / 2
        normalized_targets.append(
            (source_rows[0].target / weight, 2 * source_rows[0].source_size / weight)
        )
    max_share = max(share for share, _ in normalized_targets)
    assert all(
        share == pytest.approx(min(max_share, cap)) for share, cap in normalized_targets
    )
    total = sum(source_rows[0].target for source_rows in rows_by_source.values())
    assert total == pytest.approx(1.5 * sum(row.size for row in rows))


def test_shards_interleave_sources_match_report_and_ignore_partitioning(spark):
    docs = documents(
        spark, [(n, generate_text(n, 10 + n % 7), "abb"[n % 3]) for n in range(600)]
    )
    options = {"weights": {"a": 1, "b": 1}, "block_words": 20, "shard_words": 2000}
    mix = mixing.mix_sources(docs, **options)
    draws = mix.draws.collect()
    draw_counts = Counter(draw.row.doc_id for draw in draws)
    assert all(
        row.taken == row.size * draw_counts[row.doc_id] for row in mix.report.collect()
    )
    for shard in range(4):
        order = "".join(draw.row.source for draw in draws if draw.shard == shard)
        assert (
            0.35 < order.count("a") / len(order) < 0.65
            and order.count("ab") > len(order) / 8
        )
    repartitioned_draws = mixing.mix_sources(
        docs.repartition(5), **options
    ).draws.collect()
    assert sorted(repartitioned_draws, key=lambda draw: draw.shard) == sorted(
        draws, key=lambda draw: draw.shard
    )


def test_mix_preserves_edge_case_rows_and_skips_rows_without_words(odd_docs):
    docs = with_conflicting_columns(odd_docs)
    mix = mixing.mix_sources(docs, lambda names: [1] * len(names), scale=2)
    rows = mix.documents.collect()
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        [row for row in EDGE_CASE_ROWS if split_words(row[1])] * 2
    )
    assert mix.documents.columns == docs.columns and mix.report.count() == len(
        EDGE_CASE_ROWS
    )
    assert_colliding_columns_preserved(rows)


def test_input_without_words_produces_empty_mix(spark, no_docs):
    assert mixing.mix_sources(no_docs, {}).documents.collect() == []
    null_text_mix = mixing.mix_sources(documents(spark, [(1, None, "a")]), {"a": 1})
    assert null_text_mix.report.collect() == [(1, 0, 0, 0.0, 0)]
