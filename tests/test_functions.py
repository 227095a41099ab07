"""Tests for column expressions against hand-computed values. Malformed inputs are synthetic."""

from datetime import date

import pytest
from pyspark.sql.functions import col, concat, transform

from starword.functions import formatting, movies, parsing, people, text, times
from tests.support import create_df, collect_tuples


@pytest.fixture
def check(spark):
    def assert_column_values(column_fn, expected: dict, input_type: str = "string"):
        input_df = create_df(
            spark, [(value,) for value in expected], f"value {input_type}"
        )
        assert (
            dict(collect_tuples(input_df.select("value", column_fn(col("value")))))
            == expected
        )

    return assert_column_values


def test_trim_removes_control_characters_but_not_unicode_spaces(check):
    unchanged = "\N{NO-BREAK SPACE}a\x7f"
    check(
        parsing.trim,
        {"\t a b\x00\x1f ": "a b", unchanged: unchanged, " ": "", None: None},
    )


def test_trailing_commas_add_no_fields(check):
    check(
        parsing.comma_fields,
        {"1,2,,\t": ["1", "2"], "1,, ,": ["1", "", " "], ",1": ["", "1"]},
    )


def test_integer_parsing(check):
    rejected = dict.fromkeys(
        ["7.0", "7.", "1e2", "", "+", "7 7", "7\x7f", "\u0667", str(2**63)]
    )
    check(
        parsing.to_integer, {"+7": 7, "\t007 ": 7, str(-(2**63)): -(2**63), **rejected}
    )


def test_number_parsing(check):
    rejected = dict.fromkeys(
        ["4/5", '"4"', "NaN", "Infinity", "1e999", "4d", "0x1p2", ".", "1e"]
    )
    check(
        parsing.to_number,
        {"4": 4.0, " .5": 0.5, "4.": 4.0, "-35E-1\t": -3.5, **rejected},
    )


def test_genre_entries(check):
    expected = {
        "A|A": ["A", "A"],
        " A | b|": ["A", "b"],
        "A||B": ["A", "", "B"],
        "A| |": ["A", ""],
        " ": [""],
        "||": [],
        None: [],
    }
    check(movies.genre_entries, expected)


def test_release_decade_requires_trailing_year(check):
    without_year = dict.fromkeys(["A (1999) B", "A (19999)", None])
    expected = {"A (1999) ": 1990, "(2000)": 2000, **without_year}
    check(movies.release_decade, expected)


def test_age_group_upper_bound_is_inclusive(check):
    groups = {
        "0-18": [-1, 18],
        "18-35": [19, 35],
        "35-50": [36, 50],
        "50+": [51],
        None: [None],
    }
    expected = {age: label for label, ages in groups.items() for age in ages}
    check(people.age_group, expected, "int")


def test_custom_age_bounds():
    assert people.age_group_labels((12, 64)) == ["0-12", "12-64", "64+"]
    with pytest.raises(ValueError, match="ascending"):
        people.age_group_labels((35, 18))


def test_gender_ignores_case_but_not_padding(check):
    check(
        people.gender_code, {"m": "M", "F": "F", " F": None, "Female": None, None: None}
    )


def test_dates_are_utc(check):
    expected = {
        86_399: date(1970, 1, 1),
        86_400: date(1970, 1, 2),
        -1: None,
        2**62: None,
    }
    check(times.utc_date, expected, "bigint")


def test_tokens_preserve_periods_tabs_and_accents(check):
    check(
        text.tokens,
        {' "ĐẸP",(a.)*b\tc  8': ["đẹp", "a.", "b\tc", "8"], ", ": [], None: None},
    )


def test_ngram_structs(check):
    def build_bigrams(column):
        return transform(
            text.ngram_structs(text.tokens(column), 2), lambda p: concat(p["0"], p["1"])
        )

    check(build_bigrams, {"a b c": ["ab", "bc"], "a": [], "": []})


def test_base_form_composes_accents_and_strips_surrounding_punctuation(check):
    check(
        text.base_form,
        {"«cafe\u0301»!": "café", "a.b.": "a.b", "?!": "", "8/10": "8/10"},
    )


def test_format_decimal_rounds_exact_binary_value_half_to_even(check):
    expected = {
        3.725: "3.73",
        3.775: "3.77",
        3.625: "3.62",
        1234.5: "1234.50",
        None: "N/A",
    }
    check(formatting.format_decimal, expected, "double")


def test_format_decimal_matches_python_formatting(check):
    means = {
        half_stars / 2 / count
        for count in range(1, 41)
        for half_stars in range(count, 10 * count)
    }
    check(formatting.format_decimal, {mean: f"{mean:.2f}" for mean in means}, "double")
