"""A tokenizer as tasks use it: on the distinct words of many texts, instead of on each text."""

import json
import os
import re
import string
from collections.abc import Callable
from functools import cached_property
from pathlib import Path
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from starword.llm.merges import NO_MERGE, MergeTable
from starword.llm.texts import split_bytes, dictionary_encode_parts, concat_text_bytes

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
# Each worker remembers the results for this many chunks, of up to this many bytes, in some 60 MB.
MAX_CACHED_CHUNKS = 400_000
MAX_CACHED_CHUNK_BYTES = 32

# The split pattern of tokenizers that mark word ends and drop white space.
WORD_END_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Normalizers that treat every word on its own.
WORD_LEVEL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
# In UTF-8, every white-space character beyond ASCII starts with one of these bytes.
UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"

# Letters that are normalized one by one, so that a word of them needs no call to the library.
PLAIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
PLAIN_WORD_PATTERN = re.compile(f" ?[{PLAIN_LETTERS}]+")
# Merging in bulk takes the square of a word's bytes, so longer words are left to the library.
MAX_BULK_WORD_BYTES = 32
# In UTF-8 this byte starts every plain letter beyond ASCII, and else only the signs × and ÷.
ACCENTED_LEAD_BYTE = 0xC3
MATH_SIGN_TRAIL_BYTES = (0x97, 0xB7)

# What a byte says about cuts. From VISIBLE on, it does not start white space or an added token.
UNSURE, BLANK, VISIBLE, ALPHANUMERIC, PUNCTUATION = range(5)


class Chunks(NamedTuple):
    """Texts cut where no token can cross. Text ``i`` is ``codes[starts[i]:starts[i + 1]]``."""

    distinct: pa.Array
    codes: np.ndarray
    starts: np.ndarray


class WordEncoder(NamedTuple):
    """The merges, and the id that each byte of a plain word starts as, within it and at its end."""

    merges: MergeTable
    inner_ids: np.ndarray
    last_ids: np.ndarray

    @staticmethod
    def accepts(chunks: pa.Array) -> pa.Array:
        """Which chunks are plain words that are short enough."""
        plain = pc.match_substring_regex(
            chunks.view(pa.large_string()), f"^{PLAIN_WORD_PATTERN.pattern}$"
        )
        return pc.and_(
            plain, pc.less_equal(pc.binary_length(chunks), MAX_BULK_WORD_BYTES)
        )

    def encode(self, words: pa.Array) -> pa.Array:
        """The ids of each accepted chunk, as little-endian unsigned 32-bit numbers."""
        joined, bounds = concat_text_bytes(words)
        data = np.frombuffer(joined, np.uint8)
        symbols = self.inner_ids[data]
        symbols[bounds[1:] - 1] = self.last_ids[data[bounds[1:] - 1]]
        dropped_spaces = np.append(0, np.cumsum(symbols[bounds[:-1]] == NO_MERGE))
        ids, bounds = self.merges.apply(
            symbols[symbols != NO_MERGE], bounds - dropped_spaces
        )
        return split_bytes(ids.astype("<u4", copy=False), bounds * ids.itemsize)


class Vocabulary:
    """The definition of a ``tokenizers`` tokenizer, which is of fixed size and can be broadcast."""

    def __init__(self, definition: str):
        self._definition = definition
        settings = json.loads(definition)
        self._added_tokens = [token["content"] for token in settings["added_tokens"]]
        self.is_wordwise = _splits_on_word_boundaries(settings)

    @classmethod
    def load(cls, path: str) -> Self:
        """Read a tokenizer's JSON file. A relative path starts at ``$TOKENIZER_DIR``, if set."""
        return cls(
            Path(os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), path).read_text("utf-8")
        )

    def new_tokenizer(self) -> Tokenizer:
        """The tokenizer, without truncation or padding."""
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    tokenizer = cached_property(new_tokenizer)

    def chunks(self, texts: pa.Array) -> Chunks:
        """Cut texts so that the tokens of the chunks, in a row, are the tokens of the text.

        Cuts lie before the blank that precedes a word, also behind it if it is a line break, and
        before punctuation that follows a word. For a tokenizer that is not known to split there
        too, every text is one chunk.
        """
        data, offsets = concat_text_bytes(texts)
        cuts = np.zeros(len(data) + 1, bool)
        if self.is_wordwise:
            kinds = np.frombuffer(data.translate(self._byte_kinds), np.uint8)
            cuts[:-2] = (kinds[:-1] == BLANK) & (kinds[1:] >= VISIBLE)
            # What follows the last byte of a text belongs to another.
            cuts[offsets - 1] = False
            values = np.frombuffer(data, np.uint8)
            cuts[1:] |= cuts[:-1] & (values == ord("\n"))
            cuts[1:-1] |= (kinds[:-1] == ALPHANUMERIC) & (kinds[1:] == PUNCTUATION)
            accented = np.flatnonzero(
                (values[:-2] == ACCENTED_LEAD_BYTE) & (kinds[2:] == PUNCTUATION)
            )
            cuts[
                accented[~np.isin(values[accented + 1], MATH_SIGN_TRAIL_BYTES)] + 2
            ] = True
        cuts[offsets] = True
        bounds = np.flatnonzero(cuts)
        return Chunks(
            *dictionary_encode_parts(data, bounds), np.searchsorted(bounds, offsets)
        )

    def pre_tokens(self, chunk: str) -> list[str] | None:
        """What the tokenizer hands to its merges; None if only a full encoding can tell."""
        if not self.is_wordwise or any(map(chunk.__contains__, self._added_tokens)):
            return None
        if PLAIN_WORD_PATTERN.fullmatch(chunk):
            return [chunk.translate(self._spellings)]
        return self._split(chunk)

    def word_encoder(self) -> WordEncoder | None:
        """What encodes plain words in bulk; None unless merges alone decide their ids."""
        model = json.loads(self._definition)["model"]
        options = map(
            model.get, ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        if not self.is_wordwise or model.get("type") != "BPE" or any(options):
            return None
        ids = model["vocab"]
        word_end = model.get("end_of_word_suffix") or ""
        inner_ids, last_ids = np.full((2, 256), NO_MERGE, np.uint32)
        # A copy works out the spellings, so that no loaded tokenizer is broadcast with this one.
        for letter, spelling in Vocabulary(self._definition)._spellings.items():
            for byte, symbol in zip(chr(letter).encode(), spelling):
                if not {symbol, symbol + word_end} <= ids.keys():
                    return None
                inner_ids[byte], last_ids[byte] = ids[symbol], ids[symbol + word_end]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = MergeTable(
            [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
        )
        return WordEncoder(merges, inner_ids, last_ids)

    def _split(self, text: str) -> list[str]:
        if normalizer := self.tokenizer.normalizer:
            text = normalizer.normalize_str(text)
        return [part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    @cached_property
    def _spellings(self) -> dict[int, str]:
        """How each plain letter, and the space before a word, is written in a pre-token."""
        spellings = {ord(letter): self._split(letter)[0] for letter in PLAIN_LETTERS}
        return spellings | {ord(" "): self._split(" a")[0].removesuffix("a")}

    @cached_property
    def _byte_kinds(self) -> bytes:
        kinds = np.full(256, UNSURE, np.uint8)
        kinds[ord("!") :] = VISIBLE
        kinds[list((string.ascii_letters + string.digits).encode())] = ALPHANUMERIC
        marks = set(string.punctuation).difference(*self._added_tokens)
        kinds[[ord(mark) for mark in marks]] = PUNCTUATION
        kinds[list(b" \n")] = BLANK
        kinds[
            [
                *UNICODE_SPACE_LEAD_BYTES,
                *[token.encode()[0] for token in self._added_tokens],
            ]
        ] = UNSURE
        return kinds.tobytes()


class ChunkCache(dict):
    """The results of a function of a chunk, computed when first looked up, in bounded memory."""

    def __init__(self, function: Callable[[bytes], object]):
        super().__init__()
        self._function = function

    def __missing__(self, chunk: bytes) -> object:
        if len(self) >= MAX_CACHED_CHUNKS:
            # Frequent words are met early, so the latest entries are the least worth keeping.
            for _ in range(len(self) // 8 + 1):
                self.popitem()
        result = self._function(chunk)
        if len(chunk) <= MAX_CACHED_CHUNK_BYTES:
            self[chunk] = result
        return result


def _splits_on_word_boundaries(settings: dict) -> bool:
    """Whether the tokenizer splits at blanks and punctuation, whatever lies beyond them."""
    normalizer = settings["normalizer"] or {"normalizers": []}
    steps = normalizer.get("normalizers", [normalizer])
    if any(step not in WORD_LEVEL_NORMALIZERS for step in steps):
        return False
    for token in settings["added_tokens"]:
        options = [
            token[name] for name in ("single_word", "lstrip", "rstrip", "normalized")
        ]
        if any(options) or token["content"].split() != [token["content"]]:
            return False
    match settings["pre_tokenizer"]:
        case {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}:
            return True
        case {
            "pretokenizers": [
                {
                    "type": "Split",
                    "behavior": "Removed",
                    "invert": True,
                    "pattern": pattern,
                },
                {"type": "ByteLevel", "add_prefix_space": False},
            ]
        }:
            return pattern == {"Regex": WORD_END_PATTERN}
    return False
