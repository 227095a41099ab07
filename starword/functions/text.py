"""Tokenization, n-grams and token normalization for review text."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrays_zip,
    greatest,
    lit,
    lower,
    pandas_udf,
    regexp_replace,
    size,
    split,
)

# The only token delimiters are space, double quote, comma, parentheses and asterisk.
TOKEN_SEPARATOR = '[ ",()*]'
# Any character that is not a letter, combining mark or number.
PUNCTUATION = r"[^\p{L}\p{M}\p{N}]"


def pieces(text: Column) -> Column:
    """Lowercase the text and split on every separator. Adjacent separators yield empty strings."""
    return split(lower(text), TOKEN_SEPARATOR)


def tokens(text: Column) -> Column:
    """Split text into lowercase tokens, preserving order, periods, digits and accents."""
    return array_remove(pieces(text), "")


def alphanumeric_tokens(text: Column) -> Column:
    """Split text into lowercase alphanumeric tokens, for models that treat punctuation as noise."""
    return array_remove(split(lower(text), PUNCTUATION), "")


def ngram_structs(items: Column, n: int) -> Column:
    """Return all n-grams of an array as structs with the fields ``0``, ``1``, ..."""
    num_ngrams = greatest(size(items) - (n - 1), lit(0))
    return arrays_zip(*[F.slice(items, start + 1, num_ngrams) for start in range(n)])


def strip_punctuation(word: Column) -> Column:
    """Remove punctuation from both ends of a word."""
    return regexp_replace(
        word, rf"\A{PUNCTUATION}+|(?<!{PUNCTUATION}){PUNCTUATION}++\z", ""
    )


def normalize_nfc(text: Column) -> Column:
    """Normalize text to Unicode NFC so that accented letters have a consistent representation.

    Uses a pandas UDF because Spark has no built-in for this.
    """

    @pandas_udf("string")
    def to_nfc(texts: pd.Series) -> pd.Series:
        return texts.str.normalize("NFC")

    return to_nfc(text)


def base_form(word: Column) -> Column:
    """Normalize a word to NFC and strip leading and trailing punctuation."""
    return strip_punctuation(normalize_nfc(word))


def normal_tokens(text: Column) -> Column:
    """Return NFC-normalized alphanumeric tokens, so Unicode variants of a word compare equal."""
    return alphanumeric_tokens(normalize_nfc(text))
