"""Test each pipeline stage on the output of the previous stage."""

import re
from collections import Counter

import pytest

import corpus_pipeline
from starword.llm.queries import PACKING_TOKENIZER
from tests.conftest import read_sample_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    to_document_rows,
    reference_duplicate_groups,
    encode_text,
    words,
    write_table,
)
from tests.support import assert_same_rows, create_df, collect_tuples

STAGES = dict(corpus_pipeline.STAGES)
CONFLICTING_COLUMNS = [
    "row",
    "size",
    "digest",
    "score",
    "epoch",
    "length",
    "ids",
    "spans",
    "taken",
]


def apply(spark, stage_name: str, rows: list[tuple]) -> list[tuple]:
    schema = ", ".join(
        [DOCUMENT_SCHEMA, *[f"{column} string" for column in CONFLICTING_COLUMNS]]
    )
    docs_df = create_df(spark, [(*row, *CONFLICTING_COLUMNS) for row in rows], schema)
    result_df = STAGES[stage_name](spark, docs_df, "unused")
    assert (
        stage_name == "packing"
        or result_df.dtypes == create_df(spark, [], DOCUMENT_SCHEMA).dtypes
    )
    return collect_tuples(result_df)


def test_stages_produce_expected_output_and_preserve_clean_documents(spark):
    clean_rows = read_sample_rows("sf0.001", "documents")
    # Put a fake email address in a document that has no near duplicates.
    pii_text = " ".join(reversed(words(clean_rows[0][1]))) + " jo@example.org"
    extra_rows = [(200, pii_text, None, None, 0), clean_rows[5]]
    invalid_rows = [(201, None, "en", "a", None), (202, "123 456 !!!", "en", "a", 11)]

    filtered = sorted(
        apply(spark, "language_id", clean_rows + extra_rows + invalid_rows)
    )
    assert (
        set(extra_rows) <= set(filtered) <= set(clean_rows + extra_rows)
        and len(filtered) >= 200
    )

    deduplicated = apply(spark, "near_dedup", filtered)
    groups = reference_duplicate_groups([row[1] for row in filtered], 80)
    assert_same_rows(
        deduplicated, [filtered[first_index] for first_index in set(groups)]
    )

    masked = apply(spark, "personal_data", deduplicated)
    text = pii_text.replace("jo@example.org", "<EMAIL>")
    assert (200, text, None, None, len(text)) in masked and len(masked) == len(
        deduplicated
    )
    rows_without_digits = {
        row
        for row in set(deduplicated) & set(clean_rows)
        if not re.search("[0-9]", row[1])
    }
    assert rows_without_digits <= set(masked)

    mixed = apply(spark, "source_mix", masked)
    words_before, words_after = (
        sum(len(words(row[1])) for row in rows) for rows in (masked, mixed)
    )
    text_by_id = {row[0]: row[1] for row in masked}
    assert abs(words_after - words_before) <= 11 and max(
        Counter(row[0] for row in mixed).values()
    ) in (2, 3)
    assert all(
        text_by_id[row[0]].startswith(row[1]) and row[4] == len(row[1]) for row in mixed
    )

    token_count_diff = Counter()
    for doc_id, _, _, length, *_ in apply(spark, "packing", mixed):
        token_count_diff[doc_id] += length
    for doc_id, text, *_ in mixed:
        token_count_diff[doc_id] -= len(encode_text(PACKING_TOKENIZER, text)) + 1
    assert not any(token_count_diff.values())


@pytest.mark.parametrize(
    "name, kept",
    [
        ("language_id", 12),
        ("near_dedup", 14),
        ("personal_data", 20),
        ("source_mix", 12),
    ],
)
def test_stages_handle_edge_cases_and_duplicates(spark, name, kept):
    assert len(apply(spark, name, to_document_rows(EDGE_CASE_TEXTS) * 2)) == kept


@pytest.mark.parametrize(
    "rows, pieces", [([], 0), ([(None, "some words", None, None, None)], 1)]
)
def test_pipeline_handles_empty_input_and_null_metadata(spark, tmp_path, rows, pieces):
    assert corpus_pipeline.run(spark, write_table(tmp_path, rows)).count() == pieces
