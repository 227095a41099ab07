"""Tests for review queries on small synthetic inputs with hand-computed expected results."""

from math import log

import pytest

from starword.queries import reviews as queries
from tests.support import assert_same_rows, write_dataset

GOOD, BAD = "positive", "negative"


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, reviews, stopwords=("the",)):
        return query(
            spark, write_dataset(tmp_path, reviews=reviews, stopwords=zip(stopwords))
        )

    return run_query


def make_annotation_rows(*rows: tuple) -> list[tuple]:
    """Build review rows with null text from (id, category, aspect, sentiment) tuples."""
    return [(review_id, None, *labels) for review_id, *labels in rows]


def make_review_row(review_id, text, category="C", aspect="A", sentiment=GOOD) -> tuple:
    return review_id, text, category, aspect, sentiment


def test_annotation_conflicts(run):
    reviews = make_annotation_rows(
        *[("1", None, "A", sentiment) for sentiment in (GOOD, BAD, BAD, None)],
        *[("2", "C", None, sentiment) for sentiment in (BAD, "Negative")],
        *[("3", "C", "A", sentiment) for sentiment in (GOOD, GOOD, None)],
        *[(None, "C", "A", sentiment) for sentiment in (GOOD, BAD)],
    )
    assert_same_rows(
        run(queries.annotation_conflicts, reviews),
        [
            ("1", None, "A", [BAD, GOOD], 3, True),
            ("2", "C", None, ["Negative", BAD], 2, False),
        ],
    )


def test_stopword_list_audit(run):
    reviews = [
        make_review_row("1", "The end,the. (THE)"),
        make_review_row(None, "the so so"),
        make_review_row("2", None),
    ]
    assert_same_rows(
        run(
            queries.stopword_list_audit,
            reviews,
            ["the", "the", "The", "so so", "", "a", None],
        ),
        [
            ("the", 2, True, 3),
            ("The", 1, False, 0),
            ("so so", 1, False, 0),
            ("", 1, False, 0),
            ("a", 1, True, 0),
        ],
    )


def test_aspect_category_sentiment_rollup(run):
    reviews = make_annotation_rows(
        ("1", "C", "A", GOOD),
        ("1", None, "A", BAD),
        ("2", "C", "A", None),
        (None, "D", "B", BAD),
    )
    assert_same_rows(
        run(queries.aspect_category_sentiment_rollup, reviews * 2),
        [
            ("aspect_category", "A", "C", 2, 1, 0, 0.0),
            ("aspect_category", "A", None, 1, 0, 1, 1.0),
            ("aspect", "A", None, 2, 1, 1, 0.5),
            ("category", None, "C", 2, 1, 0, 0.0),
            ("category", None, None, 1, 0, 1, 1.0),
            ("all", None, None, 2, 1, 1, 0.5),
        ],
    )


def test_review_verdicts(run):
    reviews = make_annotation_rows(
        *[("1", "C", "a", GOOD), ("1", "D", "a", GOOD), ("1", "C", "B", GOOD)],
        ("1", "C", None, BAD),
        *[("2", None, "A", BAD), ("3", "C", "A", "Positive"), (None, "C", "A", GOOD)],
    )
    assert_same_rows(
        run(queries.review_verdicts, reviews * 2),
        [
            ("1", 4, ["B", "a"], [], "mixed"),
            ("2", 1, [], ["A"], BAD),
            ("3", 1, [], [], "none"),
        ],
    )


def test_aspect_cooccurrence(run):
    reviews = make_annotation_rows(
        *[("1", "C", "A", GOOD), ("1", "D", "A", GOOD), ("1", "C", "B", GOOD)],
        *[("2", "C", "A", GOOD), ("2", "C", "B", BAD)],
        *[("3", "C", "X", GOOD), ("4", "C", None, GOOD), (None, "C", "A", GOOD)],
    )
    expected = [(GOOD, "A", "B", 1, 0.5, 1.5), (GOOD, "B", "A", 1, 1.0, 1.5)]
    assert_same_rows(run(queries.aspect_cooccurrence, reviews), expected)


def test_distinctive_words_per_category(run):
    reviews = [
        make_review_row("1", "z Z e d c b a all"),
        *[make_review_row("2", "all the", "D")] * 2,
    ]
    reviews += [
        make_review_row("3", "the"),
        make_review_row("4", "z", None),
        make_review_row(None, "e e e"),
    ]
    assert_same_rows(
        run(queries.distinctive_words_per_category, reviews),
        [
            ("C", "z", 2, 1, 2 * log(2), 1),
            ("C", "a", 1, 1, log(2), 2),
            ("C", "b", 1, 1, log(2), 3),
            ("C", "c", 1, 1, log(2), 4),
            ("C", "d", 1, 1, log(2), 5),
            ("D", "all", 2, 2, 0.0, 1),
        ],
    )


def test_polar_words_per_category(run):
    reviews = [
        *[make_review_row("1", "b a the")] * 5,
        *[make_review_row("2", "cold rare", sentiment=BAD)] * 4,
    ]
    reviews += [
        make_review_row("3", "cold"),
        make_review_row("4", "rare", sentiment=None),
        make_review_row(None, "rare"),
    ]
    positive_score = log(6 / 15) - log(1 / 12)
    negative_score = log(2 / 15) - log(5 / 12)
    assert_same_rows(
        run(queries.polar_words_per_category, reviews),
        [
            ("C", GOOD, "a", 5, 0, positive_score, 1),
            ("C", GOOD, "b", 5, 0, positive_score, 2),
            ("C", GOOD, "cold", 1, 4, negative_score, 3),
            ("C", BAD, "cold", 1, 4, negative_score, 1),
            ("C", BAD, "a", 5, 0, positive_score, 2),
            ("C", BAD, "b", 5, 0, positive_score, 3),
        ],
    )


def test_compound_word_candidates(run):
    reviews = [
        make_review_row(str(i), "Sea, view the sea the view") for i in range(5)
    ] * 2
    reviews += [
        make_review_row("5", "so so so so so"),
        make_review_row("6", "sea air"),
        make_review_row(None, "so so"),
    ]
    expected = [("sea", "view", 5, log(5 * 10 / (6 * 5)))]
    assert_same_rows(run(queries.compound_word_candidates, reviews), expected)


def test_word_spelling_variants(run):
    text = "caf\u00e9 cafe\u0301 cafe ... !? Good. good. good"
    reviews = [make_review_row("1", text), make_review_row(None, "cafe.")]
    expected = [("caf\u00e9", 2, 2, "cafe\u0301", 1), ("good", 2, 3, "good.", 2)]
    assert_same_rows(run(queries.word_spelling_variants, reviews), expected)


def test_stopword_candidates(run):
    reviews = [
        make_review_row(str(i), "hotel", aspect="A" if i < 15 else "B")
        for i in range(20)
    ]
    reviews += [
        make_review_row("0", "once twice"),
        make_review_row("1", "twice"),
        make_review_row("2", "once", "C", None),
    ]
    reviews += [make_review_row("20", "the"), make_review_row(None, "once")]
    expected = [("hotel", 20, 1.0, 0.0), ("twice", 2, 0.1, 0.25)]
    assert_same_rows(run(queries.stopword_candidates, reviews * 2), expected)


def test_representative_reviews(run):
    reviews = [
        make_review_row(review_id, "the pool")
        for review_id in ("9", "10", "11", "12", "13", "14")
    ]
    reviews += [
        make_review_row("7", "bar", None),
        make_review_row("8", "the"),
        make_review_row(None, "pool"),
    ]
    score = log(1 + 1.5 / 6.5)
    assert_same_rows(
        run(queries.representative_reviews, reviews),
        [
            ("C", "10", score, 1),
            ("C", "11", score, 2),
            ("C", "12", score, 3),
            ("C", "13", score, 4),
            ("C", "14", score, 5),
        ],
    )
