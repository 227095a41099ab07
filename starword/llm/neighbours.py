"""Approximate nearest neighbour search by Euclidean distance, using a hierarchical k-means tree.

The tree is fitted on a bounded sample and broadcast. Each vector is stored with its leaf id, and a
query probes leaves in best-bin-first order. The probe count is calibrated by running an exact
search for a sample of queries and choosing the smallest count that reaches the target recall.

Adjacent leaves are grouped into cells. A query is routed once to each cell in which it probes a
leaf. Cells with too many vectors or queries are split into tiles to bound the size of each task.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from starword.llm.kmeans_tree import TreeNode
from starword.runtime.scratch import materialize_to_parquet
from starword.runtime.session import make_importable
from starword.runtime.sizing import shuffle_partitions

TILE_VECTORS = 4096
TILE_QUERIES = 4096
QUERIES_PER_BATCH = 256
# Minimum number of sampled vectors per leaf centroid.
MIN_SAMPLES_PER_LEAF = 8

_TILE_KEYS = ["cell", "down", "across"]
_NEIGHBOUR_SCHEMA = "query_id long, vec_id long, score double, leaf int"


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 10, recall: float = 0.95
) -> DataFrame:
    """Index the vectors and return each query's top ``k`` as ``query_id, rank, vec_id, score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. ``score`` is the exact
    distance in double precision, with ties broken by the smaller id. ``recall`` is the approximate
    fraction of true neighbours found. Each query gets ``k`` rows unless there are fewer candidates.

    Vectors with the same id as the query are excluded. Duplicate vectors are ranked separately, but
    queries are deduplicated by id, keeping the minimum vector. A row is dropped if its id is null
    or its vector is null, all zeros, has a null or non-finite component, or differs from the most
    common length. The result is empty if either input is empty.
    """
    index = VectorIndex.build(vectors)
    return index.search(queries, k, index.visits_for(recall, queries, k))


@dataclass(frozen=True)
class VectorIndex:
    """A broadcast k-means tree, the vectors with their ``leaf``, and each non-empty leaf's size."""

    tree: Broadcast
    rows: DataFrame
    dimensions: int
    leaf_sizes: dict[int, int]

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        leaf_size: int = 64,
        branching: int = 32,
        max_sample_values: int = 1 << 21,
    ) -> Self:
        """Fit the tree on a sample and assign every vector to a leaf.

        The sample is capped at ``max_sample_values`` components (16 MB by default), which also
        limits the tree size. Leaves hold about ``leaf_size`` vectors, or more when the table is too
        large for the sample to support that many leaves.
        """
        spark = vectors.sparkSession
        make_importable(spark)
        length_counts = (
            _filter_valid_vectors(vectors)
            .groupBy(F.size("vector").alias("length"))
            .count()
        )
        dimensions, num_vectors = length_counts.orderBy(
            desc("count"), "length"
        ).first() or (1, 0)
        vectors_df = _filter_valid_vectors(vectors, dimensions)
        sample_df = _sample_by_hash(
            vectors_df.select("vector"),
            num_vectors,
            max(1, max_sample_values // dimensions),
        )
        points = _to_matrix(sample_df.toArrow()["vector"], dimensions)
        num_leaves = max(
            1, min(num_vectors // leaf_size, len(points) // MIN_SAMPLES_PER_LEAF)
        )
        tree = spark.sparkContext.broadcast(TreeNode.fit(points, num_leaves, branching))

        @arrow_udf("int")
        def assign_leaf(batch: pa.Array) -> pa.Array:
            return pa.array(tree.value.leaves_of(_to_matrix(batch, dimensions)))

        index_columns = {
            "leaf": assign_leaf("vector"),
            "row": monotonically_increasing_id(),
        }
        vectors_df = materialize_to_parquet(vectors_df.withColumns(index_columns))
        return cls(
            tree,
            vectors_df,
            dimensions,
            dict(sorted(vectors_df.groupBy("leaf").count().collect())),
        )

    def visits_for(
        self, recall: float, queries: DataFrame, k: int, max_queries: int = 256
    ) -> int:
        """Return the minimum probe count that reaches ``recall`` on up to ``max_queries`` queries."""
        if not 0 < recall <= 1:
            raise ValueError("recall is above 0 and at most 1")
        valid_queries = self._queries(queries)
        sample_df = materialize_to_parquet(
            _sample_by_hash(valid_queries, valid_queries.count(), max_queries)
        )
        ground_truth_leaves: dict[int, list[int]] = {}
        for row in self._search(sample_df, k, len(self.leaf_sizes)).collect():
            ground_truth_leaves.setdefault(row.query_id, []).append(row.leaf)

        required_probes = []
        for query_id, vector in sample_df.collect():
            probe_order = filter(
                self.leaf_sizes.get, self.tree.value.best_bins(np.array(vector))
            )
            rank_by_leaf = {leaf: rank for rank, leaf in enumerate(probe_order, 1)}
            required_probes += [
                rank_by_leaf[leaf] for leaf in ground_truth_leaves.get(query_id, [])
            ]
        return (
            sorted(required_probes)[math.ceil(recall * len(required_probes)) - 1]
            if required_probes
            else 1
        )

    def search(self, queries: DataFrame, k: int, num_probes: int) -> DataFrame:
        """Return each query's top ``k`` from ``num_probes`` leaves, or more if they hold too few."""
        neighbours_df = self._search(self._queries(queries), k, num_probes)
        return neighbours_df.select("query_id", "rank", "vec_id", "score")

    def _queries(self, queries: DataFrame) -> DataFrame:
        by_id = _filter_valid_vectors(queries, self.dimensions).groupBy(
            col("vec_id").alias("query_id")
        )
        return by_id.agg(F.min("vector").alias("query"))

    def _search(self, queries: DataFrame, k: int, num_probes: int) -> DataFrame:
        spark = queries.sparkSession
        dimensions = self.dimensions
        cell_by_leaf = _assign_leaves_to_cells(self.leaf_sizes)
        leaves_df = spark.createDataFrame(
            pa.table(
                [
                    list(cell_by_leaf),
                    list(cell_by_leaf.values()),
                    list(self.leaf_sizes.values()),
                ],
                pa.schema({"leaf": pa.int32(), "cell": pa.int32(), "size": pa.int64()}),
            )
        )
        routed_queries = materialize_to_parquet(
            self._visitors(queries, k, num_probes, cell_by_leaf)
        )
        vector_splits = leaves_df.groupBy("cell").agg(
            ceil(F.sum("size") / TILE_VECTORS).alias("down")
        )
        query_splits = routed_queries.groupBy("cell").agg(
            ceil(count("*") / TILE_QUERIES).alias("across")
        )
        # Safe to broadcast: the tree size bounds the number of leaves and cells.
        grid_df = broadcast(
            materialize_to_parquet(vector_splits.join(query_splits, "cell"))
        )

        def partition_by_tile(
            df: DataFrame, id_col: str, salt_col: str, replica_col: str
        ) -> DataFrame:
            tile_columns = {
                salt_col: pmod(xxhash64(id_col), salt_col),
                replica_col: explode(sequence(lit(0), col(replica_col) - 1)),
            }
            tiled_df = df.join(grid_df, "cell").withColumns(tile_columns)
            return tiled_df.repartition(shuffle_partitions(spark), *_TILE_KEYS)

        def search_tile(vector_table: pa.Table, query_table: pa.Table) -> pa.Table:
            return _nearest_in_tile(vector_table, query_table, dimensions, k)

        vector_tiles = partition_by_tile(
            self.rows.join(broadcast(leaves_df), "leaf"), "row", "down", "across"
        )
        query_tiles = partition_by_tile(routed_queries, "query_id", "across", "down")
        grouped = [
            df.toDF(*df.columns).groupBy(*_TILE_KEYS)
            for df in (vector_tiles, query_tiles)
        ]
        candidates_df = (
            grouped[0].cogroup(grouped[1]).applyInArrow(search_tile, _NEIGHBOUR_SCHEMA)
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        return candidates_df.withColumn("rank", rank).filter(col("rank") <= k)

    def _visitors(
        self, queries: DataFrame, k: int, num_probes: int, cell_by_leaf: dict
    ) -> DataFrame:
        """Return one row per query and probed ``cell``, with the ``leaves`` to probe in that cell."""
        tree = self.tree
        leaf_sizes = self.leaf_sizes
        dimensions = self.dimensions

        def route_query(
            query: np.ndarray, num_self_matches: int
        ) -> list[tuple[int, list[int]]]:
            probe_order = filter(leaf_sizes.get, tree.value.best_bins(query))
            probed_leaves = list(islice(probe_order, num_probes))
            shortfall = k + num_self_matches - sum(map(leaf_sizes.get, probed_leaves))
            while shortfall > 0 and (leaf := next(probe_order, None)) is not None:
                probed_leaves.append(leaf)
                shortfall -= leaf_sizes[leaf]
            leaves_by_cell: dict[int, list[int]] = {}
            for leaf in probed_leaves:
                leaves_by_cell.setdefault(cell_by_leaf[leaf], []).append(leaf)
            return list(leaves_by_cell.items())

        @arrow_udf("array<struct<cell: int, leaves: array<int>>>")
        def route_batch(batch: pa.Array, self_match_counts: pa.Array) -> pa.Array:
            route_type = pa.struct({"cell": pa.int32(), "leaves": pa.list_(pa.int32())})
            routes = map(
                route_query,
                _to_matrix(batch, dimensions),
                self_match_counts.to_pylist(),
            )
            chunks = [
                pa.array(chunk, pa.list_(route_type))
                for chunk in _batched(routes, QUERIES_PER_BATCH)
            ]
            return pa.chunked_array(chunks, pa.list_(route_type)).combine_chunks()

        id_counts = self.rows.groupBy(col("vec_id").alias("query_id")).count()
        queries_with_counts = queries.join(id_counts, "query_id", "left").fillna(
            {"count": 0}
        )
        return queries_with_counts.select(
            "query_id", "query", inline(route_batch("query", "count"))
        )


def _filter_valid_vectors(
    vectors: DataFrame, dimensions: int | None = None
) -> DataFrame:
    vector = col("embedding")
    is_finite = forall(vector, lambda value: (F.abs(value) < math.inf).eqNullSafe(True))
    is_valid = (
        col("vec_id").isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    )
    if dimensions is not None:
        is_valid &= F.size(vector) == dimensions
    return vectors.filter(is_valid).select(
        col("vec_id").cast("long"), vector.alias("vector")
    )


def _sample_by_hash(df: DataFrame, row_count: int, most: int) -> DataFrame:
    """Return a deterministic sample of up to ``most`` distinct rows, selected and sorted by hash."""
    row_hash = xxhash64(*df.columns)
    sampled_df = df.filter(pmod(row_hash, lit(max(row_count, 1))) < most)
    return sampled_df.distinct().orderBy(row_hash).limit(most)


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    return np.asarray(pc.list_flatten(vectors), np.float64).reshape(-1, dimensions)


def _batched(items: Iterator, size: int) -> Iterator[list]:
    while batch := list(islice(items, size)):
        yield batch


def _assign_leaves_to_cells(leaf_sizes: dict[int, int]) -> dict[int, int]:
    """Group consecutive leaves into cells that fit one tile; an oversized leaf gets its own cell."""
    cell_by_leaf, cell, cell_size = {}, 0, 0
    for leaf, size in leaf_sizes.items():
        if cell_size + size > TILE_VECTORS:
            cell, cell_size = cell + 1, 0
        cell_by_leaf[leaf], cell_size = cell, cell_size + size
    return cell_by_leaf


def _nearest_in_tile(
    vector_table: pa.Table, query_table: pa.Table, dimensions: int, k: int
) -> pa.Table:
    """Return each query's top ``k`` among the tile's vectors in the leaves it probes.

    Candidates are shortlisted by matrix multiplication, with a tolerance for rounding error, and
    then reranked by exact distance.
    """
    vector_table = vector_table.sort_by("leaf")
    vec_ids = vector_table["vec_id"].to_numpy()
    leaves = vector_table["leaf"].to_numpy()
    vectors = _to_matrix(vector_table["vector"], dimensions)
    squared_norms = np.square(vectors).sum(axis=1)
    result_query_ids = []
    result_indices = []
    scores = []
    for batch in query_table.to_batches(QUERIES_PER_BATCH) if len(vector_table) else ():
        queries = _to_matrix(batch["query"], dimensions)
        query_ids = batch["query_id"].to_numpy()
        probed_leaves = batch["leaves"].flatten().to_numpy()
        query_indices = pc.list_parent_indices(batch["leaves"]).to_numpy()
        approx_scores = np.full((len(queries), len(vector_table)), np.inf)
        for leaf in np.intersect1d(probed_leaves, leaves):
            query_rows = query_indices[probed_leaves == leaf]
            leaf_slice = slice(*leaves.searchsorted([leaf, leaf + 1]))
            approx_scores[query_rows, leaf_slice] = (
                squared_norms[leaf_slice]
                - 2 * queries[query_rows] @ vectors[leaf_slice].T
            )
        approx_scores[query_ids[:, None] == vec_ids] = np.inf

        kth_index = min(k, len(vector_table)) - 1
        tolerance = 1e-9 * (squared_norms.max() + np.square(queries).sum(axis=1))
        thresholds = (
            np.partition(approx_scores, kth_index, axis=1)[:, kth_index] + tolerance
        )
        for query_id, query, estimates, threshold in zip(
            query_ids.tolist(), queries, approx_scores, thresholds
        ):
            candidates = np.flatnonzero(estimates < threshold)
            distances = np.sqrt(np.square(vectors[candidates] - query).sum(axis=1))
            top_k = np.lexsort((vec_ids[candidates], distances))[:k]
            result_query_ids += [query_id] * len(top_k)
            result_indices += candidates[top_k].tolist()
            scores += distances[top_k].tolist()
    return pa.table(
        {
            "query_id": pa.array(result_query_ids, pa.int64()),
            "vec_id": vec_ids[result_indices],
            "score": pa.array(scores, pa.float64()),
            "leaf": leaves[result_indices],
        }
    )
