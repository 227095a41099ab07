"""Index arithmetic for multiplying sparse rows inside a task."""

from collections.abc import Iterator

import numpy as np

PAIRS_PER_BATCH = 1_000_000


def iter_span_batches(
    starts: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each span's index beside each of its positions, about ``PAIRS_PER_STEP`` at a time."""
    steps = (np.cumsum(lengths) - lengths) // PAIRS_PER_BATCH
    for part in np.split(np.arange(len(starts)), np.flatnonzero(np.diff(steps)) + 1):
        sizes = lengths[part]
        shifts = starts[part] - (np.cumsum(sizes) - sizes)
        yield np.repeat(part, sizes), np.repeat(shifts, sizes) + np.arange(sizes.sum())


def top_k_indices_per_group(
    owners: np.ndarray, others: np.ndarray, values: np.ndarray, k: int
) -> np.ndarray:
    """The indices of each owner's ``k`` highest values. Ties go to the lower of the others."""
    order = np.lexsort((others, -values, owners))
    in_order = owners[order]
    return order[np.arange(len(order)) - in_order.searchsorted(in_order) < k]
