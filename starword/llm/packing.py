"""Pack tokenized documents into as few training sequences as possible.

``tokenize_pieces`` splits only documents longer than a sequence, ``pack_pieces`` assigns each piece
a sequence and an offset, and ``assemble_sequences`` concatenates the token ids.
"""

import math
import struct
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    sort_array,
    xxhash64,
)
from pyspark.sql.types import StructType

from starword.llm.bin_completion import pack_by_bin_completion
from starword.llm.joins import unpack_row
from starword.llm.texts import concat_text_bytes, to_bytes_list, map_texts
from starword.llm.vocabulary import ChunkCache, Vocabulary
from starword.runtime.scratch import materialize_to_parquet
from starword.runtime.session import make_importable
from starword.runtime.sizing import shuffle_partitions

ID_BYTES = 4
# A sequence id stores the group id in its high bits and the index within the group in its low bits.
GROUP_SHIFT = 24
MIN_SEARCH_STEPS = 20_000


def tokenize_pieces(
    docs: DataFrame, tokenizer_path: str, eos_token_id: int, capacity: int
) -> DataFrame:
    """Tokenize ``text``, append ``eos_token_id``, and split into pieces of up to ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian uint32). Only a document's last piece can be shorter than
    ``capacity``. Null or empty text yields only the EOS token. Every row is treated as a document,
    including duplicates and rows with a null id. Other columns are ignored, and empty input returns
    an empty result.
    """
    if capacity < 1:
        raise ValueError("a sequence holds at least one token")
    encoder = _PieceEncoder(Vocabulary.load(tokenizer_path), eos_token_id, capacity)
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)
    pieces = map_texts(
        lambda texts: broadcast_encoder.value.pieces(texts), "text", "array<binary>"
    )
    return docs.select("doc_id", posexplode(pieces).alias("piece", "ids")).select(
        "doc_id",
        "piece",
        (col("piece").cast("long") * capacity).alias("start"),
        (octet_length("ids") / ID_BYTES).cast("long").alias("length"),
        "ids",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    group_pieces: int = 4096,
    steps_per_piece: int = 400,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, leaving no gaps between pieces.

    Pieces are hash-partitioned by row id into groups of about ``group_pieces``, so each group
    reflects the corpus's length distribution even with duplicates. Each group is packed by bin
    completion, which has a search budget of ``steps_per_piece`` steps per piece and never does
    worse than best fit. Grouping wastes about half a sequence per group.

    Both columns are null if ``length`` is null or outside 1 to ``capacity``. Ties are broken by
    input order. Other columns are preserved unless they share a name with an added column; they are
    shuffled too, so drop unneeded ones first. Empty input returns an empty result.
    """
    spark = pieces.sparkSession
    make_importable(spark)
    indexed_df = materialize_to_parquet(
        pieces.select(
            F.struct("*").alias("row"),
            col("length").cast("long").alias("length"),
            monotonically_increasing_id().alias("number"),
        )
    )
    num_groups = max(1, math.ceil(indexed_df.count() / group_pieces))

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "ascending"), ("number", "ascending")])
        max_steps = max(MIN_SEARCH_STEPS, steps_per_piece * len(group))
        sequence_indices, offsets = _compute_placements(
            group["length"].to_pylist(), capacity, max_steps
        )
        sequence_ids = (group["group"][0].as_py() << GROUP_SHIFT) + sequence_indices
        return pa.table(
            {"row": group["row"], "sequence_id": sequence_ids, "offset": offsets}
        )

    schema = (
        StructType([indexed_df.schema["row"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    has_valid_length = col("length").between(1, capacity).eqNullSafe(True)
    packed_df = (
        indexed_df.filter(has_valid_length)
        .withColumn("group", pmod(xxhash64("number"), lit(num_groups)))
        .repartition(shuffle_partitions(spark), "group")
        .groupBy("group")
        .applyInArrow(pack_group, schema)
        .unionByName(
            indexed_df.filter(~has_valid_length).select("row"), allowMissingColumns=True
        )
    )
    return unpack_row(
        packed_df, {name: col(name) for name in ("sequence_id", "offset")}
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with concatenated ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(F.struct("offset", "doc_id", "ids")))
    assigned_df = packed_df.dropna(subset="sequence_id")
    sequences_df = assigned_df.groupBy("sequence_id").agg(sorted_pieces.alias("all"))
    token_ids = aggregate("all.ids", lit(b""), lambda acc, x: concat(acc, x))
    return sequences_df.select(
        "sequence_id",
        token_ids.alias("ids"),
        col("all.doc_id").alias("doc_ids"),
        col("all.offset").alias("offsets"),
    )


def _compute_placements(
    lengths: list[int], capacity: int, max_steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sequence index and offset for each length. ``lengths`` must be sorted ascending."""
    placements = sorted(
        (length, sequence_index, end - length)
        for sequence_index, bin_lengths in enumerate(
            pack_by_bin_completion(lengths, capacity, max_steps)
        )
        for length, end in zip(bin_lengths, accumulate(bin_lengths))
    )
    _, sequence_indices, offsets = np.array(placements, np.int64).T
    return sequence_indices, offsets


class _PieceEncoder:
    def __init__(self, vocabulary: Vocabulary, eos_token_id: int, capacity: int):
        self._vocabulary = vocabulary
        self._words = vocabulary.word_encoder()
        self._end = _ids_to_bytes([eos_token_id])
        self._piece_bytes = capacity * ID_BYTES

    def pieces(self, texts: pa.Array) -> list[list[bytes]]:
        chunks = self._vocabulary.chunks(texts)
        token_bytes, offsets = concat_text_bytes(
            self._encode(chunks.distinct).take(chunks.codes)
        )
        bounds = pairwise(offsets[chunks.starts].tolist())
        encoded_docs = (token_bytes[start:end] + self._end for start, end in bounds)
        size = self._piece_bytes
        return [
            [doc[i : i + size] for i in range(0, len(doc), size)]
            for doc in encoded_docs
        ]

    def _encode(self, chunks: pa.Array) -> pa.Array:
        """Encode chunks to token ids: plain words in bulk, the rest with the tokenizer library."""
        if self._words is None:
            return self._encode_each(chunks)
        is_word = self._words.accepts(chunks).to_numpy(zero_copy_only=False)
        word_ids = self._words.encode(chunks.filter(is_word))
        fallback_ids = self._encode_each(chunks.filter(~is_word))
        indices = (
            np.where(is_word, np.cumsum(is_word), len(word_ids) + np.cumsum(~is_word))
            - 1
        )
        return pa.concat_arrays([word_ids, fallback_ids]).take(indices)

    def _encode_each(self, chunks: pa.Array) -> pa.Array:
        encoded = map(self._chunk_ids.__getitem__, to_bytes_list(chunks))
        return pa.array(list(encoded), pa.large_binary())

    @cached_property
    def _chunk_ids(self) -> ChunkCache:
        vocabulary = self._vocabulary
        tokenize = vocabulary.tokenizer.model.tokenize

        def encode(chunk: bytes) -> bytes:
            pre_tokens = vocabulary.pre_tokens(text := chunk.decode())
            if pre_tokens is None:
                return _ids_to_bytes(
                    vocabulary.tokenizer.encode(text, add_special_tokens=False).ids
                )
            return _ids_to_bytes(
                [token.id for pre_token in pre_tokens for token in tokenize(pre_token)]
            )

        return ChunkCache(encode)


def _ids_to_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
