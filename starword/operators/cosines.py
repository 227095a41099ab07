"""Item-item nearest neighbours by exact cosine similarity of user scores.

Items are partitioned into blocks, and each pair is assigned to the block of its less popular item.
Each user's item list is sorted by ascending popularity and replicated to every block in which it
has a pair, starting from its first item in that block. One task generates and aggregates all pairs
of a block, so no pair is shuffled until it is known to meet the minimum co-occurrence count.
Popular items sort last and so contribute few pairs to their own block, which limits skew.

A few heavy users can make a very large number of pairs eligible. Each task uses the item norms to
prune those pairs to the top-k candidates.

Because lists are replicated many times, two small, bounded lookup tables are shipped to every task
to reduce shuffle size: the most frequent scores, which the lists dictionary-encode, and the norms
of the most popular items. Lists containing other scores are sent unencoded, and heavy users' lists
include the norms of their remaining items.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_min,
    array_position,
    call_function,
    col,
    collect_list,
    count,
    desc,
    explode_outer,
    lit,
    rint,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
)

from starword.functions.sparse import top_k_indices_per_group, iter_span_batches
from starword.operators.graphs import symmetrize_edges
from starword.operators.joins import lookup_join
from starword.operators.ordered import with_row_number
from starword.operators.ranking import top_k_per_group
from starword.runtime.scratch import materialize_to_parquet
from starword.runtime.session import make_importable
from starword.runtime.sizing import partitions_for

PAIRS_PER_BLOCK = 4_000_000
HEAVY_USER_THRESHOLD = 64
# Maximum number of item norms shipped to every task (about 1 MB).
POPULAR_ITEMS = 100_000
# Size of the score dictionary: the number of positive ``tinyint`` values.
SCORE_CODES = 127
# Similarities are ranked at this precision so that summation order cannot affect tie-breaking.
DECIMALS = 9

_PAIRS_SCHEMA = "number long, other long, common long, dot double"
_ITEM_INDEX_BITS = 32

# Parallel arrays of pair keys (two packed item indices), dot products and co-occurrence counts.
_PairSums = tuple[np.ndarray, np.ndarray, np.ndarray]


def nearest_by_cosine(
    scores: DataFrame, k: int, min_common: int, busy_above: int = HEAVY_USER_THRESHOLD
) -> DataFrame:
    """Find each item's ``k`` nearest neighbours, given one ``score`` per (``person``, ``item``).

    Returns ``item, other_item, common, similarity, place``. A pair requires at least ``min_common``
    users who scored both items, and ties are broken by ascending ``other_item``. ``busy_above`` is
    the item count above which a user is treated as heavy; it only affects performance.
    """
    spark = scores.sparkSession
    make_importable(spark)
    scores = materialize_to_parquet(scores)
    items = _index_items(scores, min_common)
    row_count, score_dictionary = _count_and_frequent_scores(scores)
    popular_norms, popularity_threshold = _collect_popular_norms(items)
    partitions = partitions_for(spark, row_count)
    item_lists = _encode_item_lists(
        _build_user_entries(scores, items, popularity_threshold, partitions),
        score_dictionary,
        busy_above,
    )
    estimated_pairs = item_lists.agg(F.sum(size("numbers") ** 2 / 2)).first()[0] or 0
    num_blocks = max(math.ceil(estimated_pairs / PAIRS_PER_BLOCK), partitions)

    def find_candidate_pairs(
        group_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        pair_sums, other_norms = _accumulate_pair_sums(
            batches, group_key[0].as_py(), num_blocks, score_dictionary
        )
        norms = pa.concat_tables([popular_norms, other_norms]).sort_by("number")
        yield _select_top_k_candidates(pair_sums, norms, k, min_common)

    replicated = _replicate_to_blocks(item_lists, num_blocks).repartitionById(
        num_blocks, "block"
    )
    candidates = materialize_to_parquet(
        replicated.groupBy("block").applyInArrow(find_candidate_pairs, _PAIRS_SCHEMA)
    )
    left_items = items.select("number", "item", "norm")
    right_items = left_items.toDF("other", "other_item", "other_norm")
    joined = lookup_join(
        lookup_join(candidates, left_items, ["number"]),
        right_items,
        ["other"],
        hot_keys_from=candidates,
    )
    similarity = (col("dot") / (col("norm") * col("other_norm"))).alias("similarity")
    similarities = joined.select("item", "other_item", "common", similarity)
    quantized_similarity = rint(col("similarity") * 10**DECIMALS)
    return top_k_per_group(
        symmetrize_edges(similarities, "item", "other_item"),
        ["item"],
        quantized_similarity,
        k,
        "other_item",
    )


def _index_items(scores: DataFrame, min_common: int) -> DataFrame:
    """Return eligible items with their ``norm``, user count (``people``) and index (``number``).

    Indices are assigned in ``item`` order.
    """
    items = scores.groupBy("item").agg(
        sqrt(F.sum(col("score") ** 2)).alias("norm"), count("*").alias("people")
    )
    eligible = items.filter((col("people") >= min_common) & (col("norm") > 0))
    return materialize_to_parquet(with_row_number(eligible, [], ["item"], "number"))


def _count_and_frequent_scores(scores: DataFrame) -> tuple[int, list[float]]:
    """Return the row count and the most frequent scores, for dictionary encoding.

    The choice of scores is approximate and only affects performance.
    """
    frequent_scores = call_function(
        "approx_top_k", col("score").cast("double"), lit(SCORE_CODES)
    )
    return tuple(scores.agg(count("*"), frequent_scores["item"]).first())


def _collect_popular_norms(items: DataFrame) -> tuple[pa.Table, int]:
    """Collect the most popular items' ``number`` and ``norm``, and the rest's max user count."""
    ranked = items.select(col("number").cast("int"), "norm", "people").orderBy(
        desc("people")
    )
    top_items = ranked.limit(POPULAR_ITEMS + 1).toArrow()
    popularity_threshold = (
        top_items["people"][-1].as_py() if len(top_items) > POPULAR_ITEMS else 0
    )
    return (
        top_items.select(["number", "norm"]).slice(0, POPULAR_ITEMS),
        popularity_threshold,
    )


def _build_user_entries(
    scores: DataFrame, items: DataFrame, popularity_threshold: int, partitions: int
) -> DataFrame:
    """Collect each user's items into ``entries``, sorted by ascending popularity.

    Users with fewer than two entries are dropped. ``norm`` is null for popular items.
    """
    norm = when(col("people") <= popularity_threshold, col("norm")).alias("norm")
    entry = struct("people", col("number").cast("int").alias("number"), "score", norm)
    return (
        lookup_join(scores, items, ["item"], partitions=partitions)
        .repartition(partitions, "person")
        .groupBy("person")
        .agg(sort_array(collect_list(entry)).alias("entries"))
        .filter(size("entries") > 1)
    )


def _encode_item_lists(
    user_entries: DataFrame, score_dictionary: list[float], busy_above: int
) -> DataFrame:
    """Encode each user's entries as item indices (``numbers``) with either ``codes`` or ``scores``.

    A code is a 1-based index into ``score_dictionary``; raw scores are used unless all of the
    user's scores have a code. Heavy users also get the ``norms`` of their non-popular items, which
    come first in the list.
    """

    def encode_score(score: Column) -> Column:
        return array_position(lit(score_dictionary).cast("array<double>"), score).cast(
            "tinyint"
        )

    def array_or_empty(condition: Column, values: Column) -> Column:
        # Use an empty array, not null: Spark is very slow to pass runs of null arrays to Python.
        return when(condition, values).otherwise(array())

    is_encoded = array_min("codes") > 0
    is_heavy_user = size("entries") > busy_above
    return materialize_to_parquet(
        user_entries.withColumn(
            "codes", transform("entries.score", encode_score)
        ).select(
            array_or_empty(is_heavy_user, array_compact("entries.norm")).alias("norms"),
            array_or_empty(~is_encoded, col("entries.score")).alias("scores"),
            array_or_empty(is_encoded, col("codes")).alias("codes"),
            col("entries.number").alias("numbers"),
        )
    )


def _replicate_to_blocks(item_lists: DataFrame, num_blocks: int) -> DataFrame:
    """Replicate each list to every ``block`` it has a pair in, from that block's first item on."""
    all_but_last = F.slice("numbers", 1, size("numbers") - 1)
    with_block_ids = item_lists.withColumn(
        "homes", transform(all_but_last, lambda item_index: item_index % num_blocks)
    )
    replicated = with_block_ids.withColumn(
        "block", explode_outer(array_distinct("homes"))
    )
    with_start = replicated.withColumn(
        "first", array_position("homes", col("block")).cast("int")
    )
    suffixes = [
        F.slice(name, col("first"), size(name)).alias(name)
        for name in item_lists.columns
    ]
    return with_start.select("block", *suffixes)


def _accumulate_pair_sums(
    batches: Iterator[pa.RecordBatch],
    block_id: int,
    num_blocks: int,
    score_dictionary: list[float],
) -> tuple[_PairSums, pa.Table]:
    """Return a block's per-pair sums and the distinct ``number, norm`` rows found in its lists."""
    partial_sums, buffered_pairs, norms = [], 0, []
    for batch in batches:
        item_indices = batch["numbers"].flatten().to_numpy().astype(np.int64)
        user_indices = pc.list_parent_indices(batch["numbers"]).to_numpy()
        scores = _extract_scores(batch, user_indices, score_dictionary)
        block_positions = np.flatnonzero(item_indices % num_blocks == block_id)
        for span, other_positions in iter_span_batches(
            block_positions + 1,
            user_indices.searchsorted(user_indices[block_positions], "right")
            - block_positions
            - 1,
        ):
            keys = (
                item_indices[block_positions[span]] << _ITEM_INDEX_BITS
                | item_indices[other_positions]
            )
            partial_sums.append(
                (
                    keys,
                    scores[block_positions[span]] * scores[other_positions],
                    np.ones(len(keys), np.int64),
                )
            )
            if (buffered_pairs := buffered_pairs + len(keys)) > PAIRS_PER_BLOCK:
                partial_sums = [_merged(partial_sums)]
                buffered_pairs = 0
        combined_norms = pa.concat_tables([*norms, _extract_norms(batch)])
        norms = [
            combined_norms.take(
                np.unique(combined_norms["number"].to_numpy(), return_index=True)[1]
            )
        ]
    return _merged(partial_sums), norms[0]


def _extract_scores(
    batch: pa.RecordBatch, user_indices: np.ndarray, score_dictionary: list[float]
) -> np.ndarray:
    """Decode the score of every list entry. ``user_indices`` maps each entry to its batch row."""
    is_encoded = batch["codes"].value_lengths().to_numpy()[user_indices] > 0
    scores = np.empty(len(user_indices))
    scores[is_encoded] = np.array(score_dictionary)[
        batch["codes"].flatten().to_numpy() - 1
    ]
    scores[~is_encoded] = batch["scores"].flatten().to_numpy()
    return scores


def _extract_norms(batch: pa.RecordBatch) -> pa.Table:
    """Pair each ``norm`` in the batch with the item ``number`` at the same list position."""
    item_indices = batch["numbers"]
    norms = batch["norms"]
    span_batches = iter_span_batches(
        item_indices.offsets.to_numpy()[:-1], norms.value_lengths().to_numpy()
    )
    norm_positions = np.concatenate([positions for _, positions in span_batches])
    return pa.table(
        {"number": item_indices.values.take(norm_positions), "norm": norms.flatten()}
    )


def _merged(partial_sums: list[_PairSums]) -> _PairSums:
    keys, dot_products, common_counts = map(np.concatenate, zip(*partial_sums))
    order = keys.argsort()
    group_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    return keys[order[group_starts]], *(
        np.add.reduceat(values[order], group_starts)
        for values in (dot_products, common_counts)
    )


def _select_top_k_candidates(
    pair_sums: _PairSums, norms: pa.Table, k: int, min_common: int
) -> pa.RecordBatch:
    """Keep pairs that meet ``min_common``, pruning those known to be in neither item's top k."""
    keys, dot_products, common_counts = (
        column[pair_sums[2] >= min_common] for column in pair_sums
    )
    item_a, item_b = np.divmod(keys, 1 << _ITEM_INDEX_BITS)
    item_indices, norm_values = (norms[name].to_numpy() for name in ("number", "norm"))
    keep_mask = ~(np.isin(item_a, item_indices) & np.isin(item_b, item_indices))
    prunable = np.flatnonzero(~keep_mask)
    endpoints = item_a[prunable], item_b[prunable]
    norm_a, norm_b = (
        norm_values[item_indices.searchsorted(endpoint)] for endpoint in endpoints
    )
    quantized_similarity = np.rint(
        dot_products[prunable] / (norm_a * norm_b) * 10**DECIMALS
    )
    # Very large scores overflow and produce NaN. Match Spark, which sorts NaN above every number.
    quantized_similarity[np.isnan(quantized_similarity)] = np.inf
    for source, target in (endpoints, endpoints[::-1]):
        keep_mask[
            prunable[top_k_indices_per_group(source, target, quantized_similarity, k)]
        ] = True
    return pa.record_batch(
        {
            "number": item_a,
            "other": item_b,
            "common": common_counts,
            "dot": dot_products,
        }
    ).filter(keep_mask)
