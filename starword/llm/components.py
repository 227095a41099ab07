"""Connected components of the near-duplicate graph."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starword.operators.graphs import connected_components
from starword.runtime.scratch import materialize_to_parquet
from starword.runtime.session import make_importable

# Up to this many edges (about 4 MB), a single task is faster than the shuffle-based algorithm.
MAX_TASK_EDGES = 250_000


def components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the edges (``a``, ``b``) to a representative node of its ``component``.

    Graph size selects the execution strategy but does not affect the resulting components.
    """
    edges = materialize_to_parquet(edges.toDF("a", "b").filter("a <> b"))
    if edges.count() > MAX_TASK_EDGES:
        return connected_components(edges)
    make_importable(edges.sparkSession)
    return materialize_to_parquet(
        edges.coalesce(1)
        .groupBy()
        .applyInArrow(_label_components, "node long, component long")
    )


def _label_components(edges: pa.Table) -> pa.Table:
    """Label components with a vectorized union-find.

    Each round attaches every root to its smallest neighbouring root and compresses paths, until no
    edge connects two different trees.
    """
    nodes, endpoints = np.unique(
        [edges["a"].to_numpy(), edges["b"].to_numpy()], return_inverse=True
    )
    parents = np.arange(len(nodes))
    while np.ptp(roots := parents[endpoints.reshape(2, -1)], axis=0).any():
        np.minimum.at(parents, roots.max(axis=0), roots.min(axis=0))
        while (parents[parents] != parents).any():
            parents = parents[parents]
    return pa.table({"node": nodes, "component": nodes[parents]})
