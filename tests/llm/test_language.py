"""Test that language identification is accurate on held-out documents, without label leakage."""

import zlib
from statistics import fmean

import numpy as np
import pytest

from starword.llm import queries
from starword.llm.byte_network import WINDOW_BYTES, ByteNetwork
from starword.llm.language import (
    identify_languages,
    filter_by_language,
    train_language_model,
)
from tests.conftest import sample, read_sample_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    to_document_rows,
    write_table,
)
from tests.support import assert_same_rows, create_df, collect_tuples


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        queries.read_table(spark, sample("sf0.01"), "documents"), 200
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    trained = ByteNetwork.train([[b"aab aba"], [b"bba bab"], [b"c"]], steps=1)
    network = ByteNetwork(*[weights.astype(float) for weights in trained])
    batch = rng.integers(0, 256, (4, WINDOW_BYTES), np.uint8)
    labels = np.array([0, 1, 2, 0])

    def compute_loss(name: str, delta: np.ndarray) -> float:
        perturbed = network._replace(**{name: getattr(network, name) + delta})
        return -np.log(perturbed.probabilities(batch)[range(4), labels]).mean()

    for name, gradient in network.gradients(batch, labels)._asdict().items():
        step = 1e-7 * rng.normal(size=gradient.shape)
        central_diff = (compute_loss(name, step) - compute_loss(name, -step)) / 2
        assert central_diff == pytest.approx((gradient * step).sum(), rel=1e-3)


def test_classifies_held_out_documents_without_label_leakage(spark, tmp_path):
    rows = read_sample_rows("sf0.01", "documents")
    predictions = collect_tuples(queries.document_languages(spark, sample("sf0.01")))
    labels = {row[0]: row[2] for row in rows}
    assert all(
        held_out == is_held_out(doc_id) and 0 <= score <= 1
        for doc_id, held_out, _, score in predictions
    )
    assert (
        fmean(
            labels[doc_id] == lang
            for doc_id, held_out, lang, _ in predictions
            if held_out
        )
        >= 0.98
    )

    mislabelled_rows = [
        (n, text, "xx" if is_held_out(n) else lang, None, 0)
        for n, text, lang, *_ in rows
    ]
    rerun_df = queries.document_languages(
        spark, write_table(tmp_path, mislabelled_rows[::-1])
    )
    assert sorted(collect_tuples(rerun_df)) == [
        (*row[:3], pytest.approx(row[3])) for row in sorted(predictions)
    ]


def test_uses_full_text_and_marks_texts_without_letters_undetermined(spark, model):
    rows = read_sample_rows("sf0.01", "documents")
    german, french = (
        " ".join(row[1] for row in rows if row[2] == lang) for lang in ("de", "fr")
    )
    texts = [
        french[:50_000] + german * 8,
        french[:300].upper(),
        None,
        "",
        "12 \U0001f600 \u00d7",
    ]
    docs_df = create_df(spark, enumerate(texts), TEXT_SCHEMA)
    predictions = identify_languages(docs_df, model).orderBy("doc_id").collect()
    assert [row.lang_pred for row in predictions] == ["de", "fr", "und", "und", "und"]
    assert [row.score for row in predictions[2:]] == [0.0] * 3
    assert_same_rows(filter_by_language(docs_df, model).select("doc_id"), [(0,), (1,)])
    assert_same_rows(
        filter_by_language(docs_df, model, ["fr"]).select("doc_id"), [(1,)]
    )


def test_model_without_labels_predicts_undetermined_and_drops_only_texts_without_letters(
    spark,
):
    docs_df = create_df(spark, to_document_rows(EDGE_CASE_TEXTS), DOCUMENT_SCHEMA)
    empty_model = train_language_model(docs_df)
    assert set(
        collect_tuples(identify_languages(docs_df, empty_model).select("lang_pred"))
    ) == {("und",)}
    assert filter_by_language(docs_df, empty_model).count() == len(EDGE_CASE_TEXTS) - 4
