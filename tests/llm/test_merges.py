"""Test that batched BPE merging produces the same token IDs as the `tokenizers` library."""

import random
import string
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from starword.llm.merges import MergeTable
from starword.llm.packing import _PieceEncoder
from starword.llm.vocabulary import PLAIN_LETTERS, Vocabulary
from tests.llm.corpus import EDGE_CASE_TEXTS, encode_text

EOS_TOKEN_ID = 1
FRAGMENTS = [
    *" \n\t'.,=<|>1aZs\xa0\xc4\xdf\xd7\xf7\xff̸́",
    "<|endoftext|>",
    "'ll",
    " the",
]
edge_case_texts = st.lists(
    st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")
).map("".join)


def encode_texts(encoder: _PieceEncoder, texts: list[str]) -> list[list[int]]:
    token_buffers = map(b"".join, encoder.pieces(pa.array(texts)))
    return [np.frombuffer(buffer, "<u4")[:-1].tolist() for buffer in token_buffers]


def test_merges_lowest_rank_first_and_leftmost_on_ties():
    pairs = [
        ("b", "a"),
        ("a", "a"),
        ("a", "b"),
        ("aa", "aa"),
        ("ab", "a"),
        ("b", "a"),
        ("ba", "a"),
    ]
    tokens = dict.fromkeys(["a", "b", *map("".join, pairs)])
    ids = {token: token_id for token_id, token in enumerate(tokens)}
    words = [
        "".join(word) for length in range(9) for word in product("ab", repeat=length)
    ]
    random.Random(1).shuffle(words)

    merges = MergeTable(
        [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
    )
    symbols = np.array([ids[char] for char in "".join(words)], np.uint32)
    merged_ids, offsets = merges.apply(symbols, np.cumsum([0, *map(len, words)]))
    model = models.BPE(ids, pairs)
    expected = [[token.id for token in model.tokenize(word)] for word in words]
    assert [
        merged_ids[start:end].tolist() for start, end in pairwise(offsets)
    ] == expected


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoding_matches_library_on_arbitrary_texts(name):
    vocabulary = Vocabulary.load(name)
    encoder = _PieceEncoder(vocabulary, EOS_TOKEN_ID, 4096)

    def assert_matches_library(texts):
        assert encode_texts(encoder, texts) == [
            encode_text(name, text) for text in texts
        ]

    rng = random.Random(1)
    assert vocabulary.word_encoder() is not None
    assert_matches_library([""])
    assert_matches_library([text or "" for text in EDGE_CASE_TEXTS])
    assert_matches_library(
        [" ".join("".join(rng.choices(PLAIN_LETTERS, k=i % 40)) for i in range(2000))]
    )
    assert_matches_library(
        [
            f"a{chr(code)}{punct}s"
            for code in range(0xC0, 0x100)
            for punct in string.punctuation
        ]
    )
    assert_matches_library(
        [
            "".join(parts)
            for parts in product(["", " ", "\n", "\xe9", "a", "."], repeat=4)
        ]
    )
    settings(max_examples=300, deadline=None, database=None)(
        given(st.lists(edge_case_texts, min_size=1, max_size=4))(assert_matches_library)
    )()


@pytest.mark.parametrize(
    "alphabet, options",
    [("abc", {}), (pre_tokenizers.ByteLevel.alphabet(), {"ignore_merges": True})],
)
def test_falls_back_to_library_for_incomplete_alphabet_or_unsupported_options(
    alphabet, options
):
    ids = {
        token: token_id for token_id, token in enumerate([*alphabet, "bc", "ab", "abc"])
    }
    tokenizer = Tokenizer(
        models.BPE(ids, [("b", "c"), ("a", "b"), ("ab", "c")], **options)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    vocabulary = Vocabulary(tokenizer.to_str())
    texts = ["abc", "ab xabc"]
    assert vocabulary.word_encoder() is None
    assert encode_texts(_PieceEncoder(vocabulary, EOS_TOKEN_ID, 8), texts) == [
        tokenizer.encode(t).ids for t in texts
    ]
