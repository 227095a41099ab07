"""Test edge cases common to all operators: empty tables, column name conflicts and invalid UTF-8."""

import pytest
from pyspark.sql.functions import col

from starword.llm import queries
from starword.llm.fingerprints import with_fingerprints
from starword.llm.language import LanguageModel, identify_languages
from starword.llm.personal_data import find_personal_data
from starword.llm.secret_scan import find_secrets
from starword.llm.token_counts import count_tokens
from tests.llm.corpus import write_table
from tests.support import create_df, get_physical_plan


@pytest.mark.parametrize(
    "query",
    [
        queries.source_mix,
        queries.token_counts,
        queries.secret_findings,
        queries.packed_pieces,
        queries.near_duplicates,
        queries.personal_data_findings,
        queries.document_languages,
        queries.url_verdicts,
        queries.nearest_embeddings,
    ],
)
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    write_table(tmp_path, [], "pages", "page_id bigint, url string")
    write_table(tmp_path, [], "embeddings", "vec_id bigint, embedding array<float>")
    assert query(spark, write_table(tmp_path, [])).collect() == []


@pytest.mark.parametrize(
    "operator, added",
    [
        (lambda df: count_tokens(df, queries.COUNTING_TOKENIZER), "n_tokens"),
        (
            lambda df: identify_languages(df, LanguageModel((), None)).drop("score"),
            "lang_pred",
        ),
        (find_personal_data, "spans"),
        (find_secrets, "spans"),
        (with_fingerprints, "fingerprint"),
    ],
)
def test_overwrites_conflicting_column_in_one_pass_without_shuffle(
    spark, operator, added
):
    # The text is deliberately corrupted: its second byte is invalid UTF-8.
    raw_df = create_df(
        spark, [(b"a\xffb", "old", "other")], f"text binary, {added} string, row string"
    )
    result_df = operator(raw_df.withColumn("text", col("text").cast("string"))).drop(
        "text"
    )
    plan = get_physical_plan(result_df)
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
    ((new_value, passthrough_value),) = result_df.collect()
    assert (
        result_df.columns == [added, "row"]
        and new_value != "old"
        and passthrough_value == "other"
    )
