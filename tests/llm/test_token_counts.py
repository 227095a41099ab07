"""Tests that token counts match the Hugging Face tokenizers library."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from starword.llm import queries
from starword.llm.token_counts import (
    TokenCounter,
    count_tokens,
    find_single_token_words,
)
from starword.llm.vocabulary import PLAIN_LETTERS, Vocabulary
from tests.conftest import read_sample_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    to_document_rows,
    generate_text,
    encode_text,
    write_table,
)
from tests.support import assert_same_rows, create_df

FRAGMENTS = [
    *" \n\t\r'.,<|>_1aZs\xa0\u2003\x85\xc4\u0301\u4e2d",
    "<|endoftext|>",
    "'ll",
    " the",
]
edge_case_texts = st.lists(
    st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")
).map("".join)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunks_and_counts_match_reference_tokenizer(name):
    vocabulary = Vocabulary.load(name)
    counter = TokenCounter(vocabulary)

    def assert_matches_reference(texts):
        expected = [encode_text(name, text) for text in texts]
        assert counter.count(pa.array(texts)).tolist() == list(map(len, expected))
        chunks = vocabulary.chunks(pa.array(texts))
        ordered_chunks = chunks.distinct.take(chunks.codes).to_pylist()
        chunk_tokens = [encode_text(name, chunk.decode()) for chunk in ordered_chunks]
        assert sum(chunk_tokens, []) == sum(expected, [])

    assert vocabulary.is_wordwise
    assert_matches_reference([PLAIN_LETTERS, " ".join(PLAIN_LETTERS), "a\n\n", "b"])
    settings(max_examples=300, deadline=None, database=None)(
        given(st.lists(edge_case_texts, min_size=1, max_size=4))(
            assert_matches_reference
        )
    )()


def test_vocabulary_entry_unreachable_by_merges_is_not_a_single_token(spark, tmp_path):
    # In this vocabulary "bc" is merged first, so the "ab" + "c" merge never applies.
    token_ids = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "c", "bc", "ab", "abc"])
    }
    tokenizer = Tokenizer(models.BPE(token_ids, [("b", "c"), ("a", "b"), ("ab", "c")]))
    assert find_single_token_words(tokenizer) == token_ids.keys() - {"abc"}

    docs_df = create_df(spark, [(1, "abc"), (2, "ab")], TEXT_SCHEMA)
    for pre_tokenizer in (
        pre_tokenizers.ByteLevel(add_prefix_space=False),
        pre_tokenizers.Whitespace(),
    ):
        tokenizer.pre_tokenizer = pre_tokenizer
        tokenizer.save(str(tmp_path / "tiny.json"))
        counts_df = count_tokens(docs_df, str(tmp_path / "tiny.json"))
        assert_same_rows(counts_df, [(1, "abc", 2), (2, "ab", 1)])


def test_token_counts_for_sample_and_edge_case_documents(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, " the" * 512, " the" * 513, generate_text(1, 400_000)]
    rows = (
        read_sample_rows("sf0.001", "documents")
        + to_document_rows(texts)
        + to_document_rows(EDGE_CASE_TEXTS)
    )
    counts = [len(encode_text(queries.COUNTING_TOKENIZER, row[1])) for row in rows]
    expected = [
        (row[0], len((row[1] or "").encode()), n, n > 512)
        for row, n in zip(rows, counts)
    ]
    assert_same_rows(queries.token_counts(spark, write_table(tmp_path, rows)), expected)
