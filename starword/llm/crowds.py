"""Exact similarity join for candidates left unresolved by comparison with their bucket's hub.

Texts can collide in a bucket without being near duplicates when they share a passage or are heavily
edited versions of the same original. All-pairs comparison would be quadratic, so most pairs are
pruned first with the prefix and positional filters of Xiao, Wang, Lin and Yu ("Efficient similarity
joins for near duplicate detection", WWW 2008). The remaining candidates form clusters (the
``crowd`` column) and are compared in bounded-size tiles, each of which emits only the edges that
connect previously separate groups.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    octet_length,
    pmod,
    row_number,
    sequence,
    size,
    when,
    xxhash64,
)

from starword.llm.components import components
from starword.llm.joins import bloom_prefilter
from starword.llm.shingles import SimilarityConfig
from starword.llm.texts import map_texts
from starword.operators.joins import lookup_join
from starword.runtime.scratch import materialize_to_parquet
from starword.runtime.sizing import shuffle_partitions

# A tile is a pair of blocks of about this many bytes each, including a fixed overhead per text.
BLOCK_BYTES = 2 * 1024 * 1024
TEXT_OVERHEAD_BYTES = 1024


def find_remaining_edges(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return edges (``a``, ``b``) that connect all near-duplicate rows of ``texts``.

    ``texts`` has the columns ``node``, ``text`` and ``group``. Rows in the same group are already
    known to be connected.
    """
    clusters = components(_prefix_filter_edges(texts, similarity).distinct()).toDF(
        "node", "crowd"
    )

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        shingle_sets = similarity.shingle_sets(tile["text"].combine_chunks())
        nodes = tile["node"].to_pylist()
        pairs = similarity.spanning_links(shingle_sets, tile["group"].to_numpy())
        edges = [{"a": nodes[a], "b": nodes[b]} for a, b in pairs]
        return pa.Table.from_pylist(
            edges, pa.schema({"a": pa.int64(), "b": pa.int64()})
        )

    return (
        _assign_tiles(
            materialize_to_parquet(
                bloom_prefilter(texts, clusters, "node").join(clusters, "node")
            )
        )
        .repartition(shuffle_partitions(texts.sparkSession), "crowd", "low", "high")
        .groupBy("crowd", "low", "high")
        .applyInArrow(find_tile_edges, "a long, b long")
    )


def _prefix_filter_edges(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return candidate edges that connect any two near-duplicate texts from different groups.

    Order a text's shingles by ascending document frequency. If ``remaining`` shingles are left,
    counting from the first one shared with another text, their overlap is at most ``remaining``.
    This bounds both the position of the first shared shingle and the size of the other text.
    """

    def hash_shingles(batch: pa.Array) -> list:
        return [shingles.view("int64") for shingles in similarity.shingle_sets(batch)]

    shingle_sets = materialize_to_parquet(
        texts.withColumn("set", map_texts(hash_shingles, "text", "array<long>")).drop(
            "text"
        )
    )
    shingles = shingle_sets.withColumn("size", size("set")).select(
        "node", "group", "size", explode("set").alias("shingle")
    )
    shared_shingles = materialize_to_parquet(
        shingles.groupBy("shingle").count().filter(col("count") > 1)
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("count"), "shingle")
    threshold_pct = similarity.percent
    prefixes = materialize_to_parquet(
        lookup_join(shingles, shared_shingles, ["shingle"])
        .withColumn("remaining", row_number().over(frequency_window).cast("long"))
        .filter(100 * col("remaining") >= threshold_pct * col("size").cast("long"))
        .withColumn(
            "largest_partner",
            expr(f"remaining * {100 + threshold_pct} div {threshold_pct} - size"),
        )
        .select("shingle", "node", "group", "size", "largest_partner")
    )

    can_be_smaller_side = col("largest_partner") >= col("size")
    shingle_stats = prefixes.groupBy("shingle").agg(
        F.min(when(can_be_smaller_side, col("size"))).alias("smallest"),
        F.min(when(can_be_smaller_side, col("node"))).alias("head"),
        (F.min("group") < F.max("group")).alias("is_mixed"),
    )
    candidates = lookup_join(
        prefixes,
        materialize_to_parquet(shingle_stats.filter("is_mixed").dropna()),
        ["shingle"],
    )
    return candidates.filter(col("largest_partner") >= col("smallest")).select(
        "node", "head"
    )


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Hash-partition each cluster into blocks and replicate rows to their block's tiles.

    A tile is identified by its block pair (``low``, ``high``). The last blocks are reserved for the
    cluster's largest group and are not compared with each other, so a skewed cluster with one very
    large group and a few other rows takes linear work.
    """
    total_bytes = F.sum(octet_length("text").cast("long") + TEXT_OVERHEAD_BYTES)
    block_layouts = (
        members.groupBy("crowd", "group")
        .agg(total_bytes.alias("volume"))
        .groupBy("crowd")
        .agg(
            max_by("group", "volume").alias("largest"),
            ceil(F.max("volume") / BLOCK_BYTES).alias("largest_blocks"),
            ceil((F.sum("volume") - F.max("volume")) / BLOCK_BYTES).alias(
                "other_blocks"
            ),
        )
    )
    with_layout = lookup_join(
        members,
        materialize_to_parquet(block_layouts.filter(col("other_blocks") > 0)),
        ["crowd"],
    )

    in_largest_group = col("group") == col("largest")
    num_other_blocks = col("other_blocks")
    node_hash = xxhash64("node")
    block_id = when(
        in_largest_group, num_other_blocks + pmod(node_hash, "largest_blocks")
    )
    block_id = block_id.otherwise(pmod(node_hash, num_other_blocks))
    num_paired_blocks = when(in_largest_group, num_other_blocks).otherwise(
        num_other_blocks + col("largest_blocks")
    )
    replicated = with_layout.withColumn(
        "met", explode(sequence(lit(0), num_paired_blocks - 1))
    )
    return replicated.filter(col("met") != block_id).select(
        *members.columns,
        least(block_id, "met").alias("low"),
        greatest(block_id, "met").alias("high"),
    )
