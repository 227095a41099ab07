"""Text column helpers, and Arrow UDFs that process texts in slices of bounded size."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    make_valid_utf8,
    sha2,
    substring,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from starword.runtime.session import make_importable

# A UDF's intermediate arrays are roughly ten times the size of its input texts.
SLICE_BYTES = 4 * 1024 * 1024
# Spark's default is 64 MB, and the executor and Python worker each hold several copies of a batch.
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
DIGEST_BYTES = 16


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def text_digest(text: Column | str) -> Column:
    """Hash the text to a 128-bit join key, wide enough that collisions are negligible."""
    return unhex(substring(sha2(coalesce(text, lit("")), 256), 1, 2 * DIGEST_BYTES))


def map_texts(
    func: Callable[[pa.Array], Sequence | np.ndarray],
    text: Column | str,
    result_type: str,
) -> Column:
    """Apply a vectorized function that maps an Arrow array of sanitized texts to one result each.

    Texts are never split: each call receives about ``SLICE_BYTES`` of them, or a single longer one.
    Also sets the session's Arrow batch byte limit to match, unless it is already configured.
    """
    spark = SparkSession.active()
    make_importable(spark)
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, SLICE_BYTES * 3 // 4)
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    @arrow_udf(spark_type)
    def process_batch(texts: pa.Array) -> pa.Array:
        results = [
            pa.array(func(text_slice), arrow_type) for text_slice in _iter_slices(texts)
        ]
        pa.default_memory_pool().release_unused()
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return process_batch(sanitize_text(text))


def map_each_text(
    func: Callable[[str], object], text: Column | str, result_type: str
) -> Column:
    """Like ``map_texts``, but call the function once per text."""
    return map_texts(
        lambda texts: list(map(func, texts.to_pylist())), text, result_type
    )


def concat_text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all texts, and their start offsets plus the end offset."""
    binary = texts.cast(pa.large_binary())
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
        offsets - offsets[0],
    )


def split_bytes(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split bytes at the offsets without copying. The inverse of ``concat_text_bytes``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def dictionary_encode_parts(
    data: bytes, offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split bytes at the offsets. Return the distinct parts and each part's dictionary index."""
    encoded = split_bytes(data, offsets).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def to_bytes_list(parts: pa.Array) -> list[bytes]:
    """Convert a binary array to a list of bytes, several times faster than ``to_pylist``."""
    return parts.to_numpy(zero_copy_only=False).tolist()


def _iter_slices(texts: pa.Array) -> Iterator[pa.Array]:
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        start_offset = end_offsets[start - 1] if start else 0
        stop = max(
            start + 1,
            int(np.searchsorted(end_offsets, start_offset + SLICE_BYTES, "right")),
        )
        yield texts[start:stop]
        start = stop
