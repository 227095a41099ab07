"""MinHash signatures and LSH banding.

A signature needs hundreds of hashes per item. Vectorized NumPy computes these over a batch of sets
many times faster than Spark's array functions do row by row.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Each MinHash value keeps the low bits of its source item, so distinct items can be identified.
ITEM_TAG_MASK = np.int64(0xFFFF)


def minhash(hashed_items: Column, num_perm: int) -> Column:
    """Compute a ``num_perm``-value MinHash signature of a non-empty array of 64-bit item hashes."""
    multipliers = _random_odd_multipliers(num_perm)

    @arrow_udf("array<bigint>")
    def compute_signatures(sets: pa.Array) -> pa.Array:
        items = sets.flatten().to_numpy()
        tags = items & ITEM_TAG_MASK
        starts = sets.offsets.to_numpy()[:-1] - sets.offsets[0].as_py()
        min_hashes = [
            np.minimum.reduceat(items * m & ~ITEM_TAG_MASK | tags, starts)
            for m in multipliers
        ]
        offsets = np.arange(len(sets) + 1, dtype=np.int32) * num_perm
        return pa.ListArray.from_arrays(offsets, np.column_stack(min_hashes).ravel())

    return compute_signatures(hashed_items)


def lsh_band_hashes(
    signature: Column, num_bands: int, band_size: int, min_items: int
) -> Column:
    """Hash each signature band whose values come from at least ``min_items`` distinct items."""
    multipliers = _random_odd_multipliers(num_bands * band_size).reshape(
        num_bands, band_size
    )

    @arrow_udf("array<bigint>")
    def hash_bands(signatures: pa.Array) -> pa.Array:
        min_hashes = signatures.flatten().to_numpy().reshape(-1, num_bands, band_size)
        distinct_counts = 1 + np.count_nonzero(
            np.diff(np.sort(min_hashes & ITEM_TAG_MASK)), axis=2
        )
        band_mask = distinct_counts >= min_items
        offsets = np.concatenate([[0], band_mask.sum(axis=1).cumsum()]).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, (min_hashes * multipliers).sum(axis=2)[band_mask]
        )

    return hash_bands(signature)


def _random_odd_multipliers(count: int) -> np.ndarray:
    """Return fixed-seed multipliers. Multiplying by an odd number permutes the 64-bit integers."""
    return np.random.default_rng(0).integers(-(2**63), 2**63, count, np.int64) | 1
