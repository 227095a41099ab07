"""Near-duplicate detection using MinHash LSH with tensored banding.

Standard banding computes separate minhashes for each hash table. Here each text gets a few
half-keys, and every pair of them forms the key of one table (Andoni and Indyk, "Efficient
algorithms for substring near neighbor problem", SODA 2006): 24 half-keys of 4 minhashes give 276
tables of 8. This also allows pruning. A half-key unique to one text cannot be part of a shared key,
so half-keys are counted first, and most texts never generate a table key.

Exact duplicates are treated as one text throughout. The members of each bucket are verified against
a single hub using their full shingle sets. If all match the hub, the bucket is resolved; ``crowds``
resolves the remaining buckets exactly. No bucket is capped or expanded into all of its pairs.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_xor,
    bool_and,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    get,
    isnull,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
)

from starword.llm.components import components
from starword.llm.crowds import find_remaining_edges
from starword.llm.joins import bloom_prefilter, split_by_bloom_filter, unpack_row
from starword.llm.shingles import SimilarityConfig
from starword.llm.texts import text_digest, map_texts, sanitize_text
from starword.operators.joins import lookup_join
from starword.runtime.scratch import materialize_to_parquet
from starword.runtime.sizing import shuffle_partitions

PAIRS_PER_BATCH = 128


def near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for each (``doc_id``, ``text``) row.

    ``component_id`` is the smallest ID in the row's connected component, and ``kept`` is true if
    that is the row's own ID. Full texts are compared by words, with A-Z lowercased. Texts that are
    null or have no words match nothing. Each row is grouped by its own text, even if its ID is
    duplicated. A null ID becomes the component ID only if the component has no other ID. Other
    columns are ignored, and empty input gives empty output.
    """
    sketches_df = _compute_sketches(docs, config)
    joined_df = lookup_join(
        sketches_df.drop("halves"),
        _find_duplicate_groups(docs, sketches_df, config),
        ["digest"],
        "left",
    )
    component_id = coalesce("first_id", "doc_id")
    is_canonical = component_id.eqNullSafe(col("doc_id"))
    return joined_df.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_canonical.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate each of the ``near_duplicate_groups`` to exactly one row with the smallest ID.

    Identical rows are deduplicated too. Texts with no words are always kept. The schema is
    unchanged, and only rows that may belong to a group are shuffled.
    """
    sketches_df = _compute_sketches(docs, config)
    groups_df = _find_duplicate_groups(docs, sketches_df, config)
    keyed_df = docs.select(
        struct("*").alias("row"), text_digest("text").alias("digest")
    )
    candidates_df, unique_df = split_by_bloom_filter(keyed_df, groups_df, "digest")
    joined_df = lookup_join(
        candidates_df, groups_df, ["digest"], "left", hot_keys_from=sketches_df
    )
    is_canonical = col("is_first_text") & col("row.doc_id").eqNullSafe(col("first_id"))
    joined_df = materialize_to_parquet(
        joined_df.filter(col("is_first_text").isNull() | is_canonical)
    )
    canonical_df = joined_df.filter("is_first_text").dropDuplicates(["digest"])
    retained_dfs = [
        df.select("row")
        for df in (joined_df.filter("is_first_text IS NULL"), canonical_df)
    ]
    return unpack_row(
        unique_df.select("row").union(retained_dfs[0]).union(retained_dfs[1]), {}
    )


def _compute_sketches(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    sketch_type = "struct<n_shingles: long, halves: array<long>>"
    sketch = map_texts(config.sketches, "text", sketch_type)
    sketches_df = docs.select(
        "doc_id", text_digest("text").alias("digest"), sketch.alias("sketch")
    )
    return materialize_to_parquet(sketches_df.select("doc_id", "digest", "sketch.*"))


def _find_duplicate_groups(
    docs: DataFrame, sketches_df: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the ``digest`` of each text in a multi-row group, with the group's ``first_id``.

    ``is_first_text`` marks the group's canonical text.
    """
    texts_df = materialize_to_parquet(
        sketches_df.filter(col("n_shingles") > 0)
        .groupBy("digest", "halves")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
    )
    candidates_df = _find_candidates(texts_df)
    labels_df = _verified_components(
        _hub_pairs(candidates_df), _fetch_candidate_texts(candidates_df, docs), config
    )

    rank = struct(isnull("doc_id").alias("lacks_id"), "doc_id", "digest").alias("rank")
    members_df = materialize_to_parquet(
        candidates_df.join(labels_df, "node").select("digest", "component", rank)
    )
    canonical_df = members_df.groupBy("component").agg(F.min("rank").alias("rank"))
    ranks_df = lookup_join(members_df.drop("rank"), canonical_df, ["component"]).select(
        "digest", "rank"
    )
    ranks_df = ranks_df.union(texts_df.filter(col("copies") > 1).select("digest", rank))
    min_rank_df = ranks_df.groupBy("digest").agg(F.min("rank").alias("rank"))
    is_canonical = (col("rank.digest") == col("digest")).alias("is_first_text")
    return materialize_to_parquet(
        min_rank_df.select("digest", col("rank.doc_id").alias("first_id"), is_canonical)
    )


def _find_candidates(texts_df: DataFrame) -> DataFrame:
    """Return the texts that share at least two half-keys with other texts, with those half-keys.

    Half-keys shared by exactly the same texts produce identical buckets. Each is therefore replaced
    by a hash of that set of texts, and a text keeps at most two copies of each hash, which is
    enough to form a table key.

    ``node`` IDs are assigned in descending order of total half-key frequency. The lowest node in a
    bucket is thus the most central one, such as an original among its edited copies.
    """
    half_keys_df = texts_df.select("digest", "doc_id", explode("halves").alias("half"))
    agg_exprs = [count("*").alias("count"), bit_xor(xxhash64("digest")).alias("name")]
    repeated_keys_df = half_keys_df.groupBy("half").count().filter(col("count") > 1)
    prefiltered_df = materialize_to_parquet(
        bloom_prefilter(half_keys_df, repeated_keys_df, "half")
    )
    shared_keys_df = materialize_to_parquet(
        prefiltered_df.groupBy("half").agg(*agg_exprs).filter(col("count") > 1)
    )
    set_hashes = col("names")
    pruned_hashes = F.filter(
        set_hashes, lambda x, i: ~x.eqNullSafe(get(set_hashes, i - 2))
    )
    return materialize_to_parquet(
        lookup_join(prefiltered_df, shared_keys_df, ["half"])
        .groupBy("digest", "doc_id")
        .agg(
            sort_array(collect_list("name")).alias("names"),
            F.sum("count").alias("reach"),
        )
        .filter(size(set_hashes) >= 2)
        .select("digest", "doc_id", "reach", pruned_hashes.alias("halves"))
        .orderBy(desc("reach"), "digest")
        .withColumn("node", monotonically_increasing_id())
    )


def _hub_pairs(candidates_df: DataFrame) -> DataFrame:
    """Pair each ``node`` with the ``hub`` (lowest node) of every bucket it belongs to."""
    exploded_df = candidates_df.select(
        "node", "halves", posexplode("halves").alias("place", "first")
    )
    subsequent_keys = F.slice("halves", col("place") + 2, size("halves"))
    key_pairs_df = exploded_df.select(
        "node", "first", explode(subsequent_keys).alias("second")
    )
    # Materialize, or Spark would estimate the size from the candidates and might broadcast this.
    entries_df = materialize_to_parquet(
        key_pairs_df.select("node", xxhash64("first", "second").alias("table_key"))
    )
    node_bounds = [F.min("node").alias("hub"), F.max("node").alias("last")]
    hubs_df = materialize_to_parquet(
        entries_df.groupBy("table_key")
        .agg(*node_bounds)
        .filter("hub < last")
        .drop("last")
    )
    with_hubs_df = lookup_join(entries_df, hubs_df, ["table_key"])
    return materialize_to_parquet(
        with_hubs_df.select("node", "hub").filter("node <> hub").distinct()
    )


def _fetch_candidate_texts(candidates_df: DataFrame, docs: DataFrame) -> DataFrame:
    texts_df = docs.select(
        text_digest("text").alias("digest"), sanitize_text("text").alias("text")
    )
    prefiltered_df = bloom_prefilter(texts_df, candidates_df, "digest").dropDuplicates(
        ["digest"]
    )
    return materialize_to_parquet(
        prefiltered_df.join(candidates_df, "digest").select("node", "text")
    )


def _verified_components(
    pairs_df: DataFrame, texts_df: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the connected ``component`` of every ``node`` that has a verified edge."""

    @arrow_udf("boolean")
    def verify_pairs(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        results = []
        for batch_start in range(0, len(left_texts), PAIRS_PER_BATCH):
            batches = [
                texts.slice(batch_start, PAIRS_PER_BATCH)
                for texts in (left_texts, right_texts)
            ]
            results += map(config.links, *map(config.shingle_sets, batches))
        return pa.array(results, pa.bool_())

    with_hubs_df = lookup_join(
        pairs_df,
        bloom_prefilter(texts_df.toDF("hub", "hub_text"), pairs_df, "hub"),
        ["hub"],
    )
    # Verification costs far more than reading, so partitions must not be coalesced by input size.
    repartitioned_df = with_hubs_df.repartition(
        shuffle_partitions(pairs_df.sparkSession), "node"
    )
    is_match = verify_pairs("text", "hub_text").alias("linked")
    verified_df = materialize_to_parquet(
        repartitioned_df.join(texts_df, "node").select("node", "hub", is_match)
    )
    labels_df = components(verified_df.filter("linked").select("node", "hub"))

    # Every bucket member is paired with the hub, so an edge between two members can only change the
    # components if the hub is in multiple pairs and at least one of them failed verification.
    is_unresolved = (count("*") > 1) & ~bool_and("linked")
    hubs_df = verified_df.groupBy("hub").agg(is_unresolved.alias("is_open"))
    # Materialize, or Spark would estimate as many hubs as pairs and shuffle the pairs by hub.
    unresolved_pairs_df = lookup_join(
        verified_df,
        materialize_to_parquet(hubs_df.filter("is_open")),
        ["hub"],
        "left_semi",
    )
    unresolved_nodes_df = unresolved_pairs_df.select(
        explode(array("node", "hub")).alias("node")
    ).distinct()
    group_id = coalesce("component", "node").alias("group")
    node_groups_df = materialize_to_parquet(
        unresolved_nodes_df.join(labels_df, "node", "left").select("node", group_id)
    )
    if node_groups_df.isEmpty():
        return labels_df
    unresolved_texts_df = materialize_to_parquet(
        bloom_prefilter(texts_df, node_groups_df, "node").join(node_groups_df, "node")
    )
    return components(
        labels_df.union(find_remaining_edges(unresolved_texts_df, config))
    )
