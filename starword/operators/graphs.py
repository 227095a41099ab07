"""Checkpointed DataFrame iteration and connected components."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from starword.operators.joins import lookup_join
from starword.runtime.scratch import materialize, materialize_to_parquet


def iterate(
    initial_state: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    times: int,
    checkpoint_every: int = 5,
) -> DataFrame:
    """Apply ``step`` a fixed number of times and materialize the result.

    Periodic checkpoints truncate the query plan and limit recomputation after an executor is lost.
    """
    state = initial_state
    for iteration in range(1, times + 1):
        state = step(state)
        if iteration % checkpoint_every == 0 and iteration < times:
            state = materialize(state)
    return materialize(state)


def symmetrize_edges(edges: DataFrame, source_col: str, target_col: str) -> DataFrame:
    """Return every edge in both directions."""
    both_directions = array(
        struct(source_col, target_col),
        struct(col(target_col).alias(source_col), col(source_col).alias(target_col)),
    )
    other_cols = [
        column for column in edges.columns if column not in (source_col, target_col)
    ]
    return edges.select(inline(both_directions), *other_cols)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list (``a``, ``b``) with its ``component``.

    Self-loops are ignored, and the label is one of the component's nodes. Uses randomised
    contraction (Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020):
    each node merges into the lowest-hash node among itself and its neighbours, and the contracted
    graph is rehashed with a new seed. The number of rounds is logarithmic in the number of nodes,
    even for a long path graph.
    """
    remaining_edges = _canonicalize_edges(edges)
    node_mappings = []
    while not remaining_edges.isEmpty():
        node_mappings.append(
            materialize_to_parquet(
                _find_min_neighbour(remaining_edges, seed=len(node_mappings))
            )
        )
        remaining_edges = _canonicalize_edges(
            _contract_edges(remaining_edges, node_mappings[-1])
        )

    labels = (
        node_mappings.pop()
        if node_mappings
        else remaining_edges.toDF("node", "component")
    )
    for node_mapping in reversed(node_mappings):
        joined = lookup_join(
            node_mapping, labels.toDF("component", "final"), ["component"], "left"
        )
        component = coalesce("final", "component").alias("component")
        labels = materialize_to_parquet(joined.select("node", component))
    return labels


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return materialize_to_parquet(ordered.filter(col("a") != col("b")).distinct())


def _contract_edges(edges: DataFrame, node_mapping: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their representatives from ``node_mapping``."""
    relabelled = edges
    for endpoint in ("a", "b"):
        relabelled = lookup_join(
            relabelled,
            node_mapping.toDF(endpoint, f"new_{endpoint}"),
            [endpoint],
            hot_keys_from=edges,
        )
    return relabelled.select("new_a", "new_b").toDF("a", "b")


def _find_min_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    a_has_lower_hash = xxhash64(lit(seed), "a") < xxhash64(lit(seed), "b")
    min_endpoint = when(a_has_lower_hash, col("a")).otherwise(col("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("offer")
    )
    representative = min_by("offer", xxhash64(lit(seed), "offer"))
    return candidates.groupBy("node").agg(representative.alias("component"))
