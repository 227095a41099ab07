"""Near-duplicate set detection using MinHash LSH followed by exact verification.

A set consists of the ``item`` values of all rows with the same ``owner``. Signatures are computed
in chunks and sets are compared row by row, so one very large set scales like many small ones.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    bit_xor,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
    zip_with,
)

from starword.functions.minhash import lsh_band_hashes, minhash
from starword.operators.joins import lookup_join
from starword.operators.ordered import with_row_number
from starword.operators.tiles import tiled_self_join, with_large_group_size
from starword.runtime.scratch import materialize, materialize_to_parquet

HASHES_PER_BAND = 5
# False negative rate for a pair exactly at the threshold. It is far lower for more similar pairs.
MISS_RATE = 0.01
# A band whose hashes all come from one or two items indicates only that those items are frequent.
MIN_SHARED_ITEMS_PER_BAND = 3
# With at least this many common items, that rule drops under 3% of a true pair's matching bands.
MIN_OVERLAP_FOR_BAND_RULE = 8
# Buckets with more sets than this are split before candidate pairs are generated.
BUCKET_SPLIT_THRESHOLD = 16
# Signatures are computed in chunks of about this many items to bound the row size.
ITEMS_PER_CHUNK = 2048

_SET_COLUMNS = ["owner", "size", "parities"]
_PAIR_COLUMNS = ["owner_a", "owner_b"]


def find_similar_sets(
    members: DataFrame, min_jaccard: float, min_size: int
) -> DataFrame:
    """Find pairs of sets with at least ``min_size`` items each and Jaccard >= ``min_jaccard``.

    ``members`` must have distinct rows. Returns ``owner_a, owner_b, common, jaccard``, with the
    lower owner first. Identical sets are deduplicated to one representative for the search, and
    pairs of identical sets are never missed.
    """
    if not 0 < min_jaccard <= 1:
        raise ValueError(
            f"min_jaccard must be above 0 and at most 1, not {min_jaccard}"
        )
    members = materialize(members)
    sets = materialize_to_parquet(
        _compute_fingerprints(members).filter(col("size") >= min_size)
    )
    representatives = sets.groupBy("fingerprint", "size", "parities").agg(
        F.min("owner").alias("owner")
    )
    representative_members = materialize(
        lookup_join(members, representatives.select(*_SET_COLUMNS), ["owner"])
    )

    candidates = _find_lsh_candidates(representative_members, min_jaccard, min_size)
    similar_pairs = _count_common_items(candidates, representative_members).filter(
        col("jaccard") >= min_jaccard
    )
    return _expand_duplicate_sets(similar_pairs, sets).unionByName(
        _pair_identical_sets(sets)
    )


def _band_count(min_jaccard: float) -> int:
    """Return the number of bands needed to miss at most ``MISS_RATE`` of pairs at the threshold."""
    band_match_prob = min_jaccard**HASHES_PER_BAND
    return (
        1
        if band_match_prob == 1
        else math.ceil(math.log(MISS_RATE) / math.log1p(-band_match_prob))
    )


def _compute_fingerprints(members: DataFrame) -> DataFrame:
    """Compute each set's ``size``, 128-bit ``fingerprint`` and ``parities`` of 64 hash buckets."""
    hash_halves = [
        bit_xor(xxhash64(lit(half), "item")).alias(half) for half in ("high", "low")
    ]
    parity_bit = expr("shiftleft(1L, int(pmod(xxhash64(item), 64)))")
    return members.groupBy("owner").agg(
        count("*").alias("size"),
        struct(*hash_halves).alias("fingerprint"),
        bit_xor(parity_bit).alias("parities"),
    )


def _find_lsh_candidates(
    members: DataFrame, min_jaccard: float, min_size: int
) -> DataFrame:
    num_bands = _band_count(min_jaccard)
    min_overlap = math.ceil(2 * min_size * min_jaccard / (1 + min_jaccard))
    min_items = (
        MIN_SHARED_ITEMS_PER_BAND if min_overlap >= MIN_OVERLAP_FOR_BAND_RULE else 1
    )
    bucket = explode(
        lsh_band_hashes(col("signature"), num_bands, HASHES_PER_BAND, min_items)
    )
    signatures = _compute_minhash_signatures(members, num_bands * HASHES_PER_BAND)
    buckets = materialize(signatures.select(bucket.alias("bucket"), *_SET_COLUMNS))

    collisions = _split_oversized_buckets(
        materialize_to_parquet(_filter_colliding_rows(buckets, "bucket")),
        members,
        min_jaccard,
    )
    pairs = tiled_self_join(collisions, ["bucket"], "owner")
    # The size difference and the parity Hamming distance both lower-bound the symmetric difference.
    min_difference = greatest(
        F.abs(col("size_a") - col("size_b")),
        bit_count(col("parities_a").bitwiseXOR(col("parities_b"))),
    )
    total_size = col("size_a") + col("size_b")
    candidates = pairs.filter(
        (total_size - min_difference) / (total_size + min_difference) >= min_jaccard
    )
    return materialize_to_parquet(
        candidates.select(*_PAIR_COLUMNS, "size_a", "size_b").distinct()
    )


def _split_oversized_buckets(
    buckets: DataFrame, members: DataFrame, min_jaccard: float
) -> DataFrame:
    """Split buckets inflated by frequent items, without losing any true pair.

    With items ordered by ascending frequency, two similar sets must share an item in their prefixes
    (prefix filtering: Chaudhuri, Ganti and Kaushik, ICDE 2006). Within an oversized bucket, a set
    therefore only needs to be compared with sets that share one of its rarest items.
    """
    is_oversized = col("group_size") > BUCKET_SPLIT_THRESHOLD
    oversized = buckets.filter(is_oversized).select("bucket", "owner")
    if oversized.isEmpty():
        return buckets
    oversized_members = lookup_join(
        members, oversized.select("owner").distinct(), ["owner"], "left_semi"
    )
    members_with_counts = lookup_join(
        oversized_members,
        members.groupBy("item").count(),
        ["item"],
        hot_keys_from=members,
    )
    sub_bucket = xxhash64("bucket", "item").alias("bucket")
    prefix_items = _select_prefix_items(members_with_counts, min_jaccard)
    split_buckets = lookup_join(
        prefix_items, oversized, ["owner"], hot_keys_from=members
    ).select(sub_bucket, *_SET_COLUMNS)
    return buckets.filter(~is_oversized).unionByName(
        _filter_colliding_rows(materialize(split_buckets), "bucket")
    )


def _select_prefix_items(
    members_with_counts: DataFrame, min_jaccard: float
) -> DataFrame:
    """Select each set's lowest-``count`` items, taking one more than a similar set could lack."""
    ranked = with_row_number(
        members_with_counts, ["owner"], ["count", "item"], "rarity"
    )
    max_missing = col("size") - floor(col("size") * min_jaccard)
    return ranked.filter(col("rarity") <= max_missing + 1)


def _compute_minhash_signatures(members: DataFrame, num_hashes: int) -> DataFrame:
    """Compute each set's MinHash ``signature``, merging per-chunk signatures for large sets."""
    chunk_id = pmod(xxhash64("item"), ceil(col("size") / ITEMS_PER_CHUNK)).alias("part")
    signature = minhash(collect_list(xxhash64("item")), num_hashes).alias("signature")
    chunks = members.groupBy(*_SET_COLUMNS, chunk_id).agg(signature).drop("part")

    signatures = collect_list("signature")
    elementwise_min = aggregate(
        signatures, signatures[0], lambda a, b: zip_with(a, b, _least)
    )
    is_single_chunk = col("size") <= ITEMS_PER_CHUNK
    merged = (
        chunks.filter(~is_single_chunk)
        .groupBy(*_SET_COLUMNS)
        .agg(elementwise_min.alias("signature"))
    )
    return chunks.filter(is_single_chunk).unionByName(merged)


def _least(a: Column, b: Column) -> Column:
    return least(a, b)


def _filter_colliding_rows(df: DataFrame, key: str) -> DataFrame:
    """Keep rows with a duplicate key, which are expected to be few, and add ``group_size``."""
    return with_large_group_size(df, [key], above=1).dropna(subset="group_size")


def _count_common_items(candidates: DataFrame, members: DataFrame) -> DataFrame:
    """Compute the intersection size and Jaccard index of each candidate pair."""
    items_a, items_b = (
        members.select(col("owner").alias(side), "item") for side in _PAIR_COLUMNS
    )
    candidate_items = lookup_join(items_a, candidates, ["owner_a"])
    common_items = candidate_items.join(items_b, ["owner_b", "item"], "left_semi")
    overlaps = common_items.groupBy(*_PAIR_COLUMNS, "size_a", "size_b").agg(
        count("*").alias("common")
    )
    union_size = col("size_a") + col("size_b") - col("common")
    return overlaps.select(
        *_PAIR_COLUMNS, "common", (col("common") / union_size).alias("jaccard")
    )


def _expand_duplicate_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Expand both representatives in each pair to all owners of an identical set."""
    for side in _PAIR_COLUMNS:
        owners = sets.select(col("owner").alias(side), "fingerprint")
        pairs_by_fingerprint = materialize_to_parquet(
            lookup_join(pairs, owners, [side]).drop(side)
        )
        pairs = lookup_join(owners, pairs_by_fingerprint, ["fingerprint"]).drop(
            "fingerprint"
        )
    lower = least(*_PAIR_COLUMNS).alias("owner_a")
    higher = greatest(*_PAIR_COLUMNS).alias("owner_b")
    return pairs.select(lower, higher, "common", "jaccard")


def _pair_identical_sets(sets: DataFrame) -> DataFrame:
    pairs = tiled_self_join(
        _filter_colliding_rows(sets, "fingerprint"), ["fingerprint"], "owner"
    )
    return pairs.select(
        *_PAIR_COLUMNS, col("size_a").alias("common"), lit(1.0).alias("jaccard")
    )
