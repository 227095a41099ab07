"""Exact top-k dot product search over sparse vectors, with each tile emitting only its local top k.

Query and corpus vectors are each hashed into blocks, and every query/corpus block pair is a tile.
The vectors are shuffled, not their pairwise products. Computation is quadratic in the number of
vectors that share a dimension, but it runs locally within tasks, using bounded memory.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, lit, pmod, sequence, size, xxhash64

from starword.functions.sparse import top_k_indices_per_group, iter_span_batches
from starword.operators.ranking import top_k_per_group
from starword.runtime.session import make_importable

# These five settings affect only speed and memory use, never the result.
MAX_BLOCK_ENTRIES = 3_000_000
MAX_BLOCK_VECTORS = 32_768
# Per-task limits on the dot products held at once and on the cells of the dense matrix.
MAX_BATCH_CELLS = 2_000_000
MAX_DENSE_CELLS = 16_000_000
# Dense multiplication is cheaper for a dimension shared by over this fraction of a tile's pairs.
DENSITY_THRESHOLD = 1 / 250
# Round dot products to this many decimals so that ties do not depend on summation order.
DECIMALS = 9

_TOP_K_SCHEMA = "number long, other long, similarity double"


def top_k_dot_products(vectors: DataFrame, k: int) -> DataFrame:
    """For each query vector, find the ``k`` other vectors with the highest positive dot product.

    Each row has a unique ID ``number``, a query flag ``asks``, and the arrays ``dimensions`` and
    ``values``. Returns ``number, other, similarity, place``, with ties broken by the lower ID.
    """
    spark = vectors.sparkSession
    make_importable(spark)
    queries = vectors.filter("asks")
    num_query_blocks = _block_count(queries)
    num_corpus_blocks = _block_count(vectors)

    def replicate_to_tiles(
        df: DataFrame,
        num_blocks: int,
        stride: int,
        num_other_blocks: int,
        other_stride: int,
    ) -> DataFrame:
        first_tile = pmod(xxhash64("number"), lit(num_blocks)).cast("int") * stride
        tile_ids = sequence(
            first_tile,
            first_tile + (num_other_blocks - 1) * other_stride,
            lit(other_stride),
        )
        return df.withColumn("tile", explode(tile_ids))

    def search_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = pa.Table.from_batches(batches)
        sides = tile.filter(tile["asks"]), tile.filter(pc.invert(tile["asks"]))
        if all(map(len, sides)):
            yield from _search(*sides, k)

    tiled_corpus = replicate_to_tiles(
        vectors.withColumn("asks", lit(False)),
        num_corpus_blocks,
        1,
        num_query_blocks,
        num_corpus_blocks,
    )
    tiled_df = replicate_to_tiles(
        queries, num_query_blocks, num_corpus_blocks, num_corpus_blocks, 1
    ).unionByName(tiled_corpus)
    tiles = tiled_df.repartitionById(
        num_query_blocks * num_corpus_blocks, "tile"
    ).groupBy("tile")
    candidates = tiles.applyInArrow(search_tile, _TOP_K_SCHEMA)
    return top_k_per_group(candidates, ["number"], "similarity", k, "other")


def _block_count(vectors: DataFrame) -> int:
    """Return a block count that respects the block size limits and gives every core a tile."""
    num_vectors, num_entries = vectors.agg(count("*"), F.sum(size("values"))).first()
    min_blocks = math.sqrt(vectors.sparkSession.sparkContext.defaultParallelism)
    return math.ceil(
        max(
            num_vectors / MAX_BLOCK_VECTORS,
            (num_entries or 0) / MAX_BLOCK_ENTRIES,
            min_blocks,
        )
    )


def _search(queries: pa.Table, corpus: pa.Table, k: int) -> Iterator[pa.RecordBatch]:
    """Yield the top ``k`` corpus matches for each query vector."""
    query_ids = queries["number"].to_numpy()
    corpus_ids = corpus["number"].to_numpy()
    kth = -min(max(k, 1), len(corpus_ids))
    for start, products in _iter_dot_product_batches(queries, corpus):
        batch_ids = query_ids[start : start + len(products)]
        products[batch_ids[:, None] == corpus_ids] = 0
        thresholds = np.partition(products, kth)[:, [kth]] - 2 / 10**DECIMALS
        rows, columns = np.nonzero(products > np.maximum(thresholds, 0))
        candidates = (
            batch_ids[rows],
            corpus_ids[columns],
            products[rows, columns].round(DECIMALS),
        )
        batch = pa.record_batch(
            list(candidates), names=["number", "other", "similarity"]
        )
        yield batch.take(top_k_indices_per_group(*candidates, k))


def _iter_dot_product_batches(
    queries: pa.Table, corpus: pa.Table
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield a tile's dot product matrix in row batches, each with the index of its first row."""
    (query_idx, query_dims, query_values), (corpus_idx, corpus_dims, corpus_values) = (
        _to_coo_arrays(queries),
        _to_coo_arrays(corpus),
    )
    dimensions, dim_indices = np.unique(
        np.concatenate([query_dims, corpus_dims]), return_inverse=True
    )
    query_dims, corpus_dims = np.split(dim_indices, [len(query_dims)])
    corpus_size = len(corpus)
    corpus_counts = np.bincount(corpus_dims, minlength=len(dimensions))
    pair_counts = np.bincount(query_dims, minlength=len(dimensions)) * corpus_counts
    dense_dims = np.argsort(-pair_counts)[: MAX_DENSE_CELLS // corpus_size]
    dense_dims = dense_dims[
        pair_counts[dense_dims] > DENSITY_THRESHOLD * len(queries) * corpus_size
    ]
    dense_col_by_dim = np.full(len(dimensions), -1)
    dense_col_by_dim[dense_dims] = np.arange(len(dense_dims))

    def to_dense(
        num_rows: int, rows: np.ndarray, dims: np.ndarray, values: np.ndarray
    ) -> np.ndarray:
        matrix = np.zeros((num_rows, len(dense_dims)))
        is_dense = dense_col_by_dim[dims] >= 0
        matrix[rows[is_dense], dense_col_by_dim[dims[is_dense]]] = values[is_dense]
        return matrix

    corpus_matrix = to_dense(corpus_size, corpus_idx, corpus_dims, corpus_values)
    dim_order = corpus_dims.argsort(kind="stable")
    corpus_idx = corpus_idx[dim_order]
    corpus_values = corpus_values[dim_order]
    posting_starts = np.cumsum(corpus_counts) - corpus_counts
    posting_lengths = np.where(dense_col_by_dim < 0, corpus_counts, 0)
    batch_size = max(MAX_BATCH_CELLS // max(corpus_size, len(dense_dims)), 1)
    for start in range(0, len(queries), batch_size):
        batch_slice = slice(*query_idx.searchsorted([start, start + batch_size]))
        rows, dims, values = (
            query_idx[batch_slice] - start,
            query_dims[batch_slice],
            query_values[batch_slice],
        )
        products = (
            to_dense(min(batch_size, len(queries) - start), rows, dims, values)
            @ corpus_matrix.T
        )
        flat_products = products.reshape(-1)
        row_offsets = rows * corpus_size
        for entry, posting in iter_span_batches(
            posting_starts[dims], posting_lengths[dims]
        ):
            np.add.at(
                flat_products,
                row_offsets[entry] + corpus_idx[posting],
                values[entry] * corpus_values[posting],
            )
        yield start, flat_products.reshape(products.shape)


def _to_coo_arrays(vectors: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert sparse vectors to COO arrays of vector indices, dimensions and values."""
    lengths = pc.list_value_length(vectors["values"]).to_numpy()
    flattened = (
        pc.list_flatten(vectors[name]).to_numpy() for name in ("dimensions", "values")
    )
    return np.repeat(np.arange(len(vectors)), lengths), *flattened
