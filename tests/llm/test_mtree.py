import numpy as np
import pyarrow as pa
import pytest

from filequay.llm import mtree, queries
from tests.llm.corpus import to_multiset, with_conflicting_columns


def create_quantized_vectors(spark, rows):
    ids, vectors = zip(*rows) if rows else ((), ())
    columns = {
        "n": pa.array(ids, pa.int64()),
        "v": pa.array(vectors, pa.list_(pa.float64())),
    }
    return mtree.quantize(
        with_conflicting_columns(spark.createDataFrame(pa.table(columns))),
        "n",
        "v",
        scale=1,
    )


def brute_force_top_k(matrix, query_ids, k):
    for query_id in query_ids:
        products = (matrix @ matrix[query_id]).tolist()
        scored = sorted(
            (-product, n) for n, product in enumerate(products) if n != query_id
        )
        yield from (
            (query_id, rank, n, -score) for rank, (score, n) in enumerate(scored[:k], 1)
        )


def test_corpus_search_matches_reference_sql(spark, corpus, corpus_sql):
    rows = queries.top_inner_products(spark, corpus).collect()
    assert to_multiset(rows) == to_multiset(corpus_sql(queries.TOP_INNER_PRODUCTS_SQL))


@pytest.mark.parametrize("spread", [2, 10**8])
def test_search_across_multiple_deep_trees_matches_brute_force(spark, spread):
    rng = np.random.default_rng(spread)
    matrix = rng.integers(-spread, spread, (900, 4)) * rng.integers(0, 4, (900, 1))
    matrix[::3] = matrix[1]
    vectors = create_quantized_vectors(spark, list(enumerate(matrix.tolist())))
    index = mtree.build_index(vectors, tree_vectors=400, leaf_vectors=4)
    actual = mtree.search(
        index, vectors.filter("id % 20 = 0"), 7, block_queries=20
    ).collect()
    assert to_multiset(actual) == to_multiset(
        brute_force_top_k(matrix, range(0, 900, 20), 7)
    )


def test_pruning_skips_most_inner_products_on_clustered_data(spark):
    rng = np.random.default_rng(0)
    centres = rng.integers(-999, 999, (40, 16)).repeat(50, axis=0)
    matrix = centres + rng.integers(9, size=centres.shape)
    index = mtree.build_index(
        create_quantized_vectors(spark, list(enumerate(matrix.tolist()))),
        leaf_vectors=16,
    )
    tree = mtree.MTree(index.entries.toArrow())
    ids, _ = tree.best(matrix[77], own_id=77, k=3)
    assert ids.tolist() == [row[2] for row in brute_force_top_k(matrix, [77], 3)]
    assert tree.computed < len(matrix) / 3


def test_index_is_replicated_only_for_full_blocks_or_idle_cores():
    assert mtree.count_blocks(queries=2**20, trees=3200, cores=1000) == 64
    assert mtree.count_blocks(queries=2000, trees=4, cores=8) == 4
    assert mtree.count_blocks(queries=100, trees=1, cores=1000) == 1
    assert mtree.count_blocks(queries=0, trees=1, cores=8) == 1


def test_search_handles_edge_case_vectors(spark):
    invalid_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [float("nan")]),
        (8, [1e300]),
        (None, [9.0]),
    ]
    rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [3.9]),
        (3, []),
        (4, [-0.5, 1.0, 7.0]),
        *invalid_rows,
    ]
    vectors = create_quantized_vectors(spark, rows)
    actual = mtree.search(
        mtree.build_index(vectors), vectors.filter("id != 3 AND id != 4"), 9
    )
    assert sorted(actual.collect()) == [
        (1, 1, 2, 3),
        (1, 2, 4, 1),
        (1, 3, 3, 0),
        (2, 1, 1, 3),
        (2, 2, 1, 3),
        (2, 3, 3, 0),
        (2, 4, 4, -3),
    ]


def test_search_returns_no_rows_without_candidates_or_queries(spark):
    empty_df = create_quantized_vectors(spark, [])
    single_df = create_quantized_vectors(spark, [(1, [1.0])])
    for candidates, query_vectors in (
        (empty_df, single_df),
        (single_df, empty_df),
        (single_df, single_df),
    ):
        assert (
            mtree.search(mtree.build_index(candidates), query_vectors, 5).collect()
            == []
        )
