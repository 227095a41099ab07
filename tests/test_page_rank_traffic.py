"""Test that PageRank over batched edges gives correct scores and shuffles little per iteration."""

from itertools import pairwise

import numpy as np

from starword.operators.ordered import consecutive_pairs
from starword.operators.page_rank import page_rank
from tests.support import assert_same_rows, create_df
from tests.traffic import measure_io

NUM_NODES = 200
INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def create_dense_graph(spark):
    """Create a graph with ten dangling nodes; the rest have more edges than fit in one batch."""
    weights = np.random.default_rng(1).integers(0, 4, (NUM_NODES, NUM_NODES))
    weights[:10] = 0
    edge_rows = [
        (src, dst, int(weights[src, dst])) for src, dst in np.argwhere(weights).tolist()
    ]
    edges_df = create_df(spark, edge_rows, "node long, to_node long, weight long")
    return weights, spark.range(NUM_NODES).toDF("node"), edges_df


def test_page_rank_with_multiple_edge_batches_matches_dense_matrix(spark, no_broadcast):
    weights, nodes_df, edges_df = create_dense_graph(spark)
    transitions = weights / np.maximum(weights.sum(axis=1), 1)[:, None]
    scores = np.ones(NUM_NODES) / NUM_NODES
    for _ in range(3):
        scores = 0.15 / NUM_NODES + 0.85 * (
            scores @ transitions + scores[:10].sum() / NUM_NODES
        )
    expected = zip(range(NUM_NODES), weights.sum(axis=0).tolist(), scores.tolist())
    assert_same_rows(page_rank(nodes_df, edges_df, 3, 0.85), expected)


def test_iteration_shuffles_partial_sums_per_core_not_per_partition(spark):
    _, nodes_df, edges_df = create_dense_graph(spark)
    num_cores = spark.sparkContext.defaultParallelism
    spark.conf.set(INITIAL_PARTITIONS_KEY, str(4 * num_cores))
    try:
        one_iteration_io = measure_io(
            spark, lambda: page_rank(nodes_df, edges_df, 1, 0.85)
        )
        two_iterations_io = measure_io(
            spark, lambda: page_rank(nodes_df, edges_df, 2, 0.85)
        )
    finally:
        spark.conf.unset(INITIAL_PARTITIONS_KEY)
    assert two_iterations_io.rows - one_iteration_io.rows <= (num_cores + 2) * NUM_NODES


def test_consecutive_pairs_splits_hot_key_across_tasks(spark, many_partitions):
    visits_df = spark.range(30_000).selectExpr(
        "if(id < 20000, -1, id % 50) AS user", "id AS movie"
    )
    actual = []

    def collect_pairs():
        with_duplicates_df = visits_df.unionByName(visits_df.filter("movie % 10 = 0"))
        actual.extend(
            consecutive_pairs(
                with_duplicates_df, ["user"], ["movie"], "movie", True
            ).collect()
        )

    assert measure_io(spark, collect_pairs).most_read_by_a_task < 20_000
    paths = {-1: range(20_000)} | {
        user: range(20_000 + user, 30_000, 50) for user in range(50)
    }
    assert sorted(actual) == [
        (user, *pair) for user in paths for pair in pairwise(paths[user])
    ]
