"""Detect spans in text columns with a scanner function, and mask them."""

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from starword.llm.texts import map_each_text

SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"


class Span(NamedTuple):
    """A range of code points in a text, from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


Scanner = Callable[[str], list[Span]]


def with_spans(docs: DataFrame, scanner: Scanner, text: str) -> DataFrame:
    """Add a ``spans`` column with the spans that the scanner detects in each text."""
    return docs.withColumn("spans", map_each_text(scanner, text, SPANS_TYPE))


def with_masked_text(docs: DataFrame, scanner: Scanner, text: str) -> DataFrame:
    """Mask the detected spans. Only modified texts are sent back from the Python worker."""

    def mask_or_none(original: str) -> str | None:
        spans = scanner(original)
        return mask_spans(original, spans) if spans else None

    return docs.withColumn(
        text, coalesce(map_each_text(mask_or_none, text, "string"), text)
    )


def mask_spans(text: str, spans: Iterable[Span]) -> str:
    """Replace each span with a placeholder such as ``<EMAIL>``, merging overlapping spans."""
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
