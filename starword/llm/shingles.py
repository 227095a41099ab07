"""Word shingling, MinHash half keys for LSH, and exact Jaccard comparison of small batches."""

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash

from starword.llm.texts import dictionary_encode_parts, concat_text_bytes, to_bytes_list

# Lowercases A-Z and maps ASCII whitespace to spaces.
_NORMALIZATION_TABLE = (
    bytes(range(256)).lower().translate(bytes.maketrans(b"\t\n\v\f\r", b" " * 5))
)
# An odd multiplier with well-mixed bits: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    Two texts are near duplicates if the Jaccard similarity of their ``words``-word shingle sets is
    at least ``percent`` percent. A half key combines ``hashes_per_half`` MinHash values, and each
    pair of a text's half keys forms one LSH bucket key. The number of half keys is chosen so that
    two texts exactly at the threshold share no bucket with probability at most ``max_miss``; the
    false negative rate is far lower for more similar texts.
    """

    percent: int = 80
    words: int = 5
    hashes_per_half: int = 4
    max_miss: float = 1e-6

    def __post_init__(self) -> None:
        if self.percent > 100 or min(astuple(self)) <= 0:
            raise ValueError(
                "percent is within 1 to 100, and the other settings are positive"
            )

    @property
    def halves(self) -> int:
        """The number of half keys, which gives ``halves * (halves - 1) / 2`` LSH tables."""
        match_prob = (self.percent / 100) ** self.hashes_per_half
        return next(
            n
            for n in count(2)
            if (1 - match_prob) ** n + n * match_prob * (1 - match_prob) ** (n - 1)
            <= self.max_miss
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        A text shorter than one shingle yields a single shingle, or none if it has no words.
        """
        word_hashes, text_offsets = _word_hashes(texts)
        word_counts = np.diff(text_offsets)
        # Zero-pad after each text to complete short texts' shingles and keep texts separate.
        padded = np.insert(word_hashes, np.repeat(text_offsets[1:], self.words - 1), 0)
        shingles = np.zeros(len(padded) - self.words + 1, np.uint64)
        for i in range(self.words):
            shingles = _mix_hashes(shingles + padded[i : i + len(shingles)])
        starts = text_offsets[:-1] + (self.words - 1) * np.arange(len(texts))
        ends = starts + np.maximum(word_counts - self.words + 1, word_counts > 0)
        return [_deduplicate(shingles[start:end]) for start, end in zip(starts, ends)]

    def sketches(self, texts: pa.Array) -> list[tuple[int, np.ndarray | None]]:
        """Return each text's shingle count and half keys (``None`` if it has no shingles)."""
        shingle_sets = self.shingle_sets(texts)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        starts = (np.cumsum(sizes) - sizes)[sizes > 0]
        hashes = np.concatenate(shingle_sets).astype(np.uint32)
        permuted = np.empty_like(hashes)
        keys = np.empty((len(starts), self.halves), np.uint64)
        for half in range(self.halves):
            key = _mix_hashes(np.full(len(starts), half + 1, np.uint64))
            for row in range(self.hashes_per_half):
                # The inputs are already hashed, so an odd multiplier is a sufficient permutation.
                multiplier = np.uint32(
                    xxhash.xxh32_intdigest(f"{half}/{row}".encode()) | 1
                )
                np.multiply(hashes, multiplier, out=permuted)
                key = _mix_hashes(key + np.minimum.reduceat(permuted, starts))
            keys[:, half] = key
        key_rows = iter(keys.view(np.int64))
        return [(size, next(key_rows) if size else None) for size in sizes.tolist()]

    def links(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether two shingle sets meet the Jaccard similarity threshold."""
        intersection_size = len(np.intersect1d(left, right, assume_unique=True))
        return 100 * intersection_size >= self.percent * (
            len(left) + len(right) - intersection_size
        )

    def spanning_links(
        self, shingle_sets: list[np.ndarray], component_ids: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield the fewest edges that connect all similar sets, given the known ``component_ids``.

        Each set is delta-encoded as its symmetric difference from the majority shingles. This
        preserves pairwise differences and leaves few elements to look up for near duplicates.
        """
        values, counts = np.unique(np.concatenate(shingle_sets), return_counts=True)
        majority = values[2 * counts > len(shingle_sets)]
        deltas = [
            np.setxor1d(shingles, majority, assume_unique=True)
            for shingles in shingle_sets
        ]
        sizes, delta_sizes = (
            np.array(list(map(len, arrays))) for arrays in (shingle_sets, deltas)
        )
        elements = np.concatenate(deltas)
        order = elements.argsort()
        elements, set_indices = (
            elements[order],
            np.repeat(np.arange(len(shingle_sets)), delta_sizes)[order],
        )

        component_ids = component_ids.copy()
        for i, delta in enumerate(deltas):
            starts, ends = (
                elements.searchsorted(delta, side) for side in ("left", "right")
            )
            lengths = ends - starts
            match_indices = np.repeat(ends - np.cumsum(lengths), lengths) + np.arange(
                lengths.sum()
            )
            overlap_counts = np.bincount(
                set_indices[match_indices], minlength=len(shingle_sets)
            )
            diff_sizes = delta_sizes + len(delta) - 2 * overlap_counts
            size_sums = sizes + sizes[i]
            is_similar = 100 * (size_sums - diff_sizes) >= self.percent * (
                size_sums + diff_sizes
            )
            while len(
                neighbours := np.flatnonzero(
                    is_similar & (component_ids != component_ids[i])
                )
            ):
                component_ids[component_ids == component_ids[neighbours[0]]] = (
                    component_ids[i]
                )
                yield i, int(neighbours[0])


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes and the ``len(texts) + 1`` text offsets into it."""
    data, offsets = concat_text_bytes(texts)
    data = data.translate(_NORMALIZATION_TABLE)
    in_word = np.frombuffer(data + b" ", np.uint8) != ord(" ")
    is_start = in_word.copy()
    is_start[1:] &= ~in_word[:-1]
    is_start[offsets] = in_word[offsets]
    starts = np.flatnonzero(is_start)
    dictionary, codes = dictionary_encode_parts(data, np.append(starts, len(data)))
    words = map(bytes.rstrip, to_bytes_list(dictionary))
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64)
    return hashes[codes], np.searchsorted(starts, offsets)


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    values *= _HASH_MULTIPLIER
    values ^= values >> 32
    return values


def _deduplicate(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_duplicate = values[1:] == values[:-1]
    return (
        np.delete(values, np.flatnonzero(is_duplicate))
        if is_duplicate.any()
        else values
    )
