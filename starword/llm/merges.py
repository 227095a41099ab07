"""Vectorized byte-pair encoding (BPE) merges, so rare words cost no more than common ones."""

import numpy as np
import pandas as pd

# Sentinel for "no merge" in rank arrays, where it sorts last, and for "no token" in ID arrays.
NO_MERGE = np.iinfo(np.uint32).max


class MergeTable:
    """A tokenizer's merge rules, given in rank order as (left, right, merged) token IDs."""

    def __init__(self, rules: list[tuple[int, int, int]]):
        left, right, merged = np.array(rules, np.uint32).reshape(-1, 3).T
        pairs = pd.Index(_pair_keys(left, right))
        keep_mask = ~pairs.duplicated(keep="last")
        self._pairs = pairs[keep_mask]
        self._merged = merged[keep_mask]

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge each word ``symbols[offsets[i]:offsets[i + 1]]``; return token IDs and new offsets.

        Words of equal length are processed as one matrix, longest first. Each word applies its
        lowest-ranked merge (leftmost on ties) and moves to the batch of words one symbol shorter.
        A word is finished when no merge applies.
        """
        word_lengths = np.diff(offsets)
        initial_ranks = self._ranks(symbols, np.roll(symbols, -1))
        tokens = np.full(len(symbols), NO_MERGE, np.uint32)
        token_counts = np.zeros(len(word_lengths), np.int64)
        word_idx = np.empty(0, np.int64)
        ids = symbols[:0]
        ranks = initial_ranks[:0]
        for length in range(word_lengths.max(initial=0), 0, -1):
            columns = np.arange(length)
            new_word_idx = np.flatnonzero(word_lengths == length)
            symbol_idx = (offsets[new_word_idx, None] + columns).ravel()
            word_idx = np.append(word_idx, new_word_idx)
            ids = np.append(ids, symbols[symbol_idx]).reshape(-1, length)
            ranks = np.append(ranks, initial_ranks[symbol_idx]).reshape(-1, length)
            ranks[:, -1] = NO_MERGE

            best_pos = ranks.argmin(axis=1)
            best_rank = ranks[np.arange(len(word_idx)), best_pos]
            done = best_rank == NO_MERGE
            tokens[offsets[word_idx[done], None] + columns] = ids[done]
            token_counts[word_idx[done]] = length

            keep_mask = ~done[:, None] & (columns != best_pos[:, None])
            word_idx = word_idx[~done]
            ids = ids[keep_mask]
            ranks = ranks[keep_mask]
            merge_idx = np.arange(len(word_idx)) * (length - 1) + best_pos[~done]
            ids[merge_idx] = self._merged[best_rank[~done]]
            for left_idx in (merge_idx - 1, merge_idx):
                ranks[left_idx] = self._ranks(
                    ids[left_idx], ids.take(left_idx + 1, mode="clip")
                )
        return tokens[tokens != NO_MERGE], np.append(0, np.cumsum(token_counts))

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pairs.get_indexer(_pair_keys(left, right)).astype(np.uint32)


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Pack each pair into a key. The odd multiplier keeps keys unique and spreads their hashes."""
    return (left.astype(np.uint64) << 32 | right) * np.uint64(0x9E3779B97F4A7C15)
