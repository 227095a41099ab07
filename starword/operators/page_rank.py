"""Weighted PageRank with one join and one aggregation per iteration.

In each iteration, every node receives an equal share of the teleport probability and of the score
held by dangling nodes. That share is stored in a virtual ``pool`` node, which links to all nodes
and collects the score flowing into dangling nodes. This avoids a separate pass to sum their scores.

Adjacency lists are stored in chunks, so the join processes one row per chunk rather than per edge.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lit,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)

from starword.operators.graphs import iterate
from starword.operators.joins import BLOCK_ROWS, RepeatedLookup, lookup_join
from starword.operators.rows import union_shards
from starword.runtime.scratch import materialize_to_parquet

# A node with more outgoing edges is split into several chunks, which different tasks can process.
EDGES_PER_CHUNK = 64


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Return each ``node`` with its total ``in_weight`` and PageRank ``score``. Scores sum to 1.

    ``nodes`` has every integer ``node`` at least once, and ``edges`` has ``node, to_node, weight``.
    """
    edges = materialize_to_parquet(edges)
    nodes = materialize_to_parquet(_with_weighted_degrees(nodes, edges))
    num_nodes, num_dangling = nodes.agg(count("*"), count_if("dead_end")).first()
    uniform_score = 1 / max(num_nodes, 1)
    teleport_score = (1 - damping) * uniform_score

    initial_pool_score = teleport_score + damping * uniform_score * (
        num_dangling * uniform_score
    )
    initial_scores = union_shards(
        nodes.select(*_node_key_columns("node"), lit(uniform_score).alias("score")),
        _single_row_df(nodes).select(
            *_pool_key_columns(), lit(initial_pool_score).alias("score")
        ),
    )
    chunks = materialize_to_parquet(
        _build_transition_chunks(nodes, edges, damping, num_nodes)
    )
    # Each task shuffles a partial sum for nearly every node, so use a few large partitions.
    cores = edges.sparkSession.sparkContext.defaultParallelism
    partitions = max(cores, math.ceil(edges.count() / BLOCK_ROWS))
    with RepeatedLookup(chunks, ["pool", "node"], partitions) as transitions:

        def update_scores(scores: DataFrame) -> DataFrame:
            exploded_targets = posexplode("targets").alias("link", "target")
            contributions = transitions.join(scores).select(
                "score", "shares", exploded_targets
            )
            is_pool = col("target").isNull()
            incoming_score = F.sum(col("score") * col("shares")[col("link")])
            score = incoming_score + when(is_pool, teleport_score).otherwise(0.0)
            new_scores = contributions.groupBy("target").agg(score.alias("score"))
            node = coalesce("target", lit(0))
            return new_scores.select(is_pool.alias("pool"), node.alias("node"), "score")

        scores = iterate(initial_scores, update_scores, iterations).filter(~col("pool"))
    return nodes.join(scores, "node").select("node", "in_weight", "score")


def _with_weighted_degrees(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return one row per node with its weighted in-degree and out-degree."""
    outgoing = edges.select("node", "weight").toDF("node", "out_weight")
    incoming = edges.select("to_node", "weight").toDF("node", "in_weight")
    return (
        outgoing.unionByName(incoming, allowMissingColumns=True)
        .unionByName(nodes, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            coalesce(F.sum("in_weight"), lit(0)).alias("in_weight"),
            F.sum("out_weight").alias("out_weight"),
            count("out_weight").alias("out_links"),
            F.sum("out_weight").isNull().alias("dead_end"),
        )
    )


def _build_transition_chunks(
    nodes: DataFrame, edges: DataFrame, damping: float, num_nodes: int
) -> DataFrame:
    """Build chunked adjacency lists of ``targets`` and ``shares`` for each node and the pool.

    A share is the fraction of the source's score sent per iteration. A null target is the pool.
    """
    pool_target = lit(None).cast(nodes.schema["node"].dataType)

    def chunk_edges(
        edges_df: DataFrame, share: Column, out_degree: Column
    ) -> DataFrame:
        chunk_id = pmod(xxhash64("to_node"), ceil(out_degree / EDGES_PER_CHUNK))
        entries = collect_list(struct("to_node", share.alias("share")))
        # Score that reaches a dangling node is redistributed to all nodes in the next iteration.
        pool_share = F.sum(when(col("dead_end"), share)) * damping / max(num_nodes, 1)

        def build_array(field: str, pool_value: Column) -> Column:
            with_pool = array_append(entries[field], pool_value)
            return when(pool_share.isNull(), entries[field]).otherwise(with_pool)

        array_cols = build_array("to_node", pool_target), build_array(
            "share", pool_share
        )
        grouped = edges_df.groupBy("pool", "node", chunk_id).agg(*array_cols)
        return grouped.toDF("pool", "node", "bundle", "targets", "shares").drop(
            "bundle"
        )

    dangling_nodes = materialize_to_parquet(
        nodes.filter("dead_end").select(col("node").alias("to_node"), "dead_end")
    )
    sources = nodes.select(*_node_key_columns("node"), "out_weight", "out_links")
    flagged_edges = lookup_join(edges, dangling_nodes, ["to_node"], "left")
    weighted_edges = lookup_join(flagged_edges, sources, ["node"], hot_keys_from=edges)
    pool_edges = nodes.select(
        *_pool_key_columns(), col("node").alias("to_node"), "dead_end"
    )
    # A zero-weight self-loop keeps the pool in the scores when there are no dangling nodes.
    self_loop = array(pool_target).alias("targets"), lit([0.0]).alias("shares")
    return union_shards(
        chunk_edges(
            weighted_edges,
            damping * col("weight") / col("out_weight"),
            col("out_links"),
        ),
        chunk_edges(pool_edges, lit(1.0), lit(max(num_nodes, 1))),
        _single_row_df(nodes).select(*_pool_key_columns(), *self_loop),
    )


def _node_key_columns(column: str) -> list[Column]:
    return [lit(False).alias("pool"), col(column).alias("node")]


def _pool_key_columns() -> list[Column]:
    return [lit(True).alias("pool"), lit(0).alias("node")]


def _single_row_df(df: DataFrame) -> DataFrame:
    return df.sparkSession.range(0, 1, numPartitions=1)
