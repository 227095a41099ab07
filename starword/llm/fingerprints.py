"""Document fingerprints by context-triggered piecewise hashing.

Based on Kornblum, "Identifying almost identical files using context triggered piecewise hashing"
(DFRWS 2006). A rolling hash is computed over the last few bytes, and a chunk ends wherever the
hash, as a fraction of its range, is below 1 / block size. Boundaries depend only on local context,
so an edit changes only the chunks it touches. Each chunk becomes one character of a signature.

A frequently repeated passage would trigger a boundary in all of its occurrences or in none, so no
block size would suit the text. Hashes are therefore salted with an occurrence index, which gives
each occurrence its own boundaries. As a result, editing one can also move boundaries in later ones.

The format is ``block size:signature:signature:signature``, where each signature uses twice the
block size of the previous one. This allows comparing texts whose lengths differ by up to 4x.
"""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from starword.llm.texts import map_each_text
from starword.runtime.session import make_importable

CONTEXT_BYTES = 8
# Ordinary prose rarely repeats a passage of this length.
PASSAGE_BYTES = 4 * CONTEXT_BYTES
MAX_CHUNKS = 64
# Only very short texts, or texts with repeated contexts, produce fewer chunks than this.
FEW_CHUNKS_THRESHOLD = 16
# In other texts, a single chunk rarely exceeds this fraction of the bytes.
LONG_CHUNK_FRACTION = 0.25
NUM_SIGNATURES = 3
# Unrelated signatures match in a fifth of their characters, but almost never this many in a row.
MIN_COMMON_SUBSTRING_LENGTH = 4

_BASE64_ALPHABET = np.frombuffer(
    (string.ascii_letters + string.digits + "+/").encode(), np.uint8
)
# Odd multipliers with well-mixed bits, from SplitMix64.
_MULTIPLIERS = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)
# Left padding for the rolling hash window. 0xFF never occurs in UTF-8.
_PREFIX_PADDING = b"\xff" * (CONTEXT_BYTES - 1)


def with_fingerprints(
    docs: DataFrame, text: str = "text", name: str = "fingerprint"
) -> DataFrame:
    """Add a column with the fingerprint of each full text, up to about 200 characters long.

    Identical texts have identical fingerprints, and null is treated as empty. Rows are hashed
    independently without a shuffle, so duplicates are preserved and empty input gives empty output.
    Other columns are preserved, but an existing column called ``name`` is overwritten.
    """
    return docs.withColumn(name, map_each_text(fingerprint, text, "string"))


def fingerprint_similarity_column(left: Column | str, right: Column | str) -> Column:
    """Apply ``fingerprint_similarity`` to two columns, returning null where either is null."""
    make_importable(SparkSession.active())

    @arrow_udf("double")
    def similarity_udf(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        pairs = zip(left_batch.to_pylist(), right_batch.to_pylist())
        return pa.array(
            [fingerprint_similarity(*pair) if all(pair) else None for pair in pairs],
            pa.float64(),
        )

    return similarity_udf(left, right)


def fingerprint(text: str) -> str:
    """Fingerprint a text at the smallest block size that gives at most ``MAX_CHUNKS`` chunks."""
    hashes = _rolling_hashes(text.encode())
    if not len(hashes):
        return "1" + ":" * NUM_SIGNATURES
    triggers = _trigger_hashes(hashes[:-1])
    base_exponent = _block_size_exponent(triggers)

    signatures = []
    for exponent in range(base_exponent, base_exponent + NUM_SIGNATURES):
        chunk_hashes = (
            np.add.reduceat(hashes, _chunk_starts(triggers, exponent)) * _MULTIPLIERS[0]
        )
        signatures.append(_BASE64_ALPHABET[chunk_hashes >> 58].tobytes().decode())
    return ":".join([str(1 << base_exponent), *signatures])


def fingerprint_similarity(left: str, right: str) -> float:
    """Return a similarity from 0 to 1: one minus the normalized edit distance of two signatures.

    Compares the signatures at the smallest block size present in both fingerprints. Returns 0 if
    there is no such block size or the signatures have no sufficiently long common substring.
    """
    if left == right:
        return 1.0
    left_sigs = _parse_signatures(left)
    right_sigs = _parse_signatures(right)
    block_size = min(left_sigs.keys() & right_sigs.keys(), default=None)
    if block_size is None or not _has_common_substring(
        a := left_sigs[block_size], b := right_sigs[block_size]
    ):
        return 0.0
    return 1 - edit_distance(a, b) / (len(a) + len(b))


def edit_distance(a: str, b: str) -> int:
    """Return the minimum number of insertions and deletions that turn one string into the other.

    Each column of the longest common subsequence (LCS) table is stored as one bit vector (Hyyrö,
    "Bit-parallel LCS-length computation revisited", 2004).
    """
    char_masks: dict[str, int] = {}
    for i, char in enumerate(a):
        char_masks[char] = char_masks.get(char, 0) | 1 << i
    unmatched = full_mask = (1 << len(a)) - 1
    for char in b:
        matches = unmatched & char_masks.get(char, 0)
        unmatched = (unmatched + matches | unmatched - matches) & full_mask
    return len(b) - len(a) + 2 * unmatched.bit_count()


def _rolling_hashes(data: bytes) -> np.ndarray:
    """Hash the sliding window of ``CONTEXT_BYTES`` bytes that ends at each position."""
    windows = np.ndarray(len(data), "<u8", _PREFIX_PADDING + data, strides=(1,))
    return _mix_hashes(~windows)


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    """Hash each value with a multiply-xorshift mixer. Zero maps to zero."""
    hashes = values * _MULTIPLIERS[0]
    hashes ^= hashes >> 32
    hashes *= _MULTIPLIERS[1]
    return hashes


def _trigger_hashes(hashes: np.ndarray) -> np.ndarray:
    """Salt each hash with the number of prior occurrences of the passage ending at its position.

    Too few chunks, or an oversized one, suggests that contexts repeat within distinct passages. In
    that case, fall back to counting occurrences of the contexts themselves.
    """
    passage_hashes = hashes.copy()
    for lag in range(CONTEXT_BYTES, PASSAGE_BYTES, CONTEXT_BYTES):
        passage_hashes[lag:] = passage_hashes[lag:] * _MULTIPLIERS[0] + hashes[:-lag]
    triggers = _salt_by_occurrence(hashes, passage_hashes)
    chunk_lengths = np.diff(
        _chunk_starts(triggers, _block_size_exponent(triggers)), append=len(hashes) + 1
    )
    if (
        len(chunk_lengths) < FEW_CHUNKS_THRESHOLD
        or chunk_lengths.max() > LONG_CHUNK_FRACTION * chunk_lengths.sum()
    ):
        return _salt_by_occurrence(hashes, hashes)
    return triggers


def _salt_by_occurrence(hashes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Salt each hash with its key's occurrence index, leaving first occurrences unchanged."""
    sorted_keys = np.sort(keys)
    if not (sorted_keys[1:] == sorted_keys[:-1]).any():
        return hashes
    prior_counts = np.empty_like(hashes)
    prior_counts[np.argsort(keys, kind="stable")] = np.arange(
        len(keys)
    ) - sorted_keys.searchsorted(sorted_keys)
    return hashes ^ _mix_hashes(prior_counts)


def _block_size_exponent(triggers: np.ndarray) -> int:
    """Return log2 of the smallest block size that gives at most ``MAX_CHUNKS`` chunks."""
    if len(triggers) < MAX_CHUNKS:
        return 0
    first_excluded_trigger = int(np.partition(triggers, MAX_CHUNKS - 1)[MAX_CHUNKS - 1])
    return 65 - first_excluded_trigger.bit_length()


def _chunk_starts(triggers: np.ndarray, exponent: int) -> np.ndarray:
    return np.append(0, np.flatnonzero(triggers < (1 << 64 >> exponent)) + 1)


def _parse_signatures(text: str) -> dict[int, str]:
    block_size, *signatures = text.split(":")
    return {int(block_size) << i: signature for i, signature in enumerate(signatures)}


def _has_common_substring(a: str, b: str) -> bool:
    return any(
        a[end - MIN_COMMON_SUBSTRING_LENGTH : end] in b
        for end in range(MIN_COMMON_SUBSTRING_LENGTH, len(a) + 1)
    )
