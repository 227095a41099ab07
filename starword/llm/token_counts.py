"""Exact token counting with a fast path for single-token words.

A string in the vocabulary does not always encode to one token, because the BPE merges may never
produce it. Every vocabulary string is therefore tokenized once before the job starts. Pre-tokens
known to encode to a single token are counted directly, and only the rest go through the merges.
"""

from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from starword.llm.texts import to_bytes_list, map_texts
from starword.llm.vocabulary import ChunkCache, Vocabulary


def count_tokens(docs: DataFrame, tokenizer_path: str, text: str = "text") -> DataFrame:
    """Add ``n_tokens``, the number of token ids in the full text. Requires no shuffle.

    No special tokens are added; one that appears in the text counts as a single token. Null and
    empty texts have zero tokens. Duplicate rows are preserved, and empty input gives empty output.
    Other columns are kept, but an existing ``n_tokens`` is overwritten.
    """
    counter = TokenCounter(Vocabulary.load(tokenizer_path))
    broadcast_counter = docs.sparkSession.sparkContext.broadcast(counter)
    counts = map_texts(lambda texts: broadcast_counter.value.count(texts), text, "long")
    return docs.withColumn("n_tokens", counts)


def find_single_token_words(tokenizer: Tokenizer) -> frozenset[str]:
    """Return the pre-tokens that are verified to encode to exactly one token."""
    model = tokenizer.model
    word_suffix = getattr(model, "end_of_word_suffix", None) or ""
    candidates = {
        token.removesuffix(word_suffix) for token in tokenizer.get_vocab(False)
    }
    return frozenset(word for word in candidates if len(model.tokenize(word)) == 1)


class TokenCounter:
    """Counts tokens using a vocabulary and its precomputed single-token words."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._whole = find_single_token_words(vocabulary.new_tokenizer())

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        chunks = self._vocabulary.chunks(texts)
        distinct_chunks = to_bytes_list(chunks.distinct)
        counts = np.fromiter(
            map(self._chunk_counts.__getitem__, distinct_chunks), np.int64
        )
        prefix_sums = np.concatenate([[0], np.cumsum(counts[chunks.codes])])
        return np.diff(prefix_sums[chunks.starts])

    @cached_property
    def _chunk_counts(self) -> ChunkCache:
        vocabulary = self._vocabulary
        single_token_words = self._whole
        tokenize = vocabulary.tokenizer.model.tokenize

        def count_chunk_tokens(chunk: bytes) -> int:
            pre_tokens = vocabulary.pre_tokens(text := chunk.decode())
            if pre_tokens is None:
                return len(vocabulary.tokenizer.encode(text, add_special_tokens=False))
            return sum(
                [
                    1 if word in single_token_words else len(tokenize(word))
                    for word in pre_tokens
                ]
            )

        return ChunkCache(count_chunk_tokens)
