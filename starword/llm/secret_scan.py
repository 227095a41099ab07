"""Detect passwords and keys by assignment-aware lexing.

Each text is lexed into names and their assigned values (see ``parse_assignments``). A value is
scored by the sensitivity of its target name and by how much it looks like a secret. A high score
flags the literals that make up the value, including those propagated through non-sensitive names.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from starword.llm.assignments import Value, parse_assignments
from starword.llm.spans import SPANS_TYPE, Span, with_masked_text
from starword.llm.texts import map_texts

# Patterns that are always reported: values after a sensitive keyword, access key ids, hex strings.
SECRET_ASSIGNMENT_PATTERN = r"""(?i:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)"""
KEY_PATTERNS = {"access": r"AKIA[A-Z0-9]{16,}", "hex": r"[0-9a-f]{24,}"}
BASE_KINDS = ("assign", *KEY_PATTERNS)
# The lexer also reports literals assigned to a sensitive name, directly or through other names.
KINDS = (*BASE_KINDS, "literal", "propagated")
# Prefilter: a text that does not match this contains no assignment the lexer can parse.
ASSIGNMENT_HINT_PATTERN = r"""[:=]|</|#define|\(["']|(set|with)\w+\("""

# How strongly a word in a name suggests a secret.
SENSITIVITY_WEIGHTS = {
    **dict.fromkeys(
        ["credential", "credentials", "passphrase", "passwd", "password"], 1.0
    ),
    **dict.fromkeys(["apikey", "passwort", "pwd", "secret", "token"], 1.0),
    **dict.fromkeys(["auth", "authorization", "bearer", "pass", "passcode", "pw"], 0.8),
    **dict.fromkeys(["cookie", "key", "pin", "salt", "session", "signature"], 0.55),
}
# Words that indicate a secret when combined with "key".
KEY_QUALIFIERS = {
    "access",
    "api",
    "app",
    "client",
    "encryption",
    "master",
    "private",
    "signing",
}
# A name ending in one of these holds metadata about a secret, not the secret itself.
NON_SECRET_ATTRIBUTES = {
    *(
        "count",
        "dir",
        "endpoint",
        "field",
        "file",
        "format",
        "header",
        "hint",
        "id",
        "label",
    ),
    *(
        "length",
        "name",
        "path",
        "policy",
        "prompt",
        "size",
        "timeout",
        "type",
        "uri",
        "url",
    ),
}
PLACEHOLDER_PATTERN = re.compile(
    r"[<{$%].*|(.)\1*|\w*(change.?me|dummy|example|placeholder|redacted)\w*|your[\w -]*"
    r"|undefined|required|optional|string|password",
    re.IGNORECASE,
)
NAME_WORD_PATTERN = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
IDENTIFIER_PATTERN = re.compile(r"[^\W\d]+(?:[.-][^\W\d]+)*[.!?:]*")
MIN_SECRET_LENGTH = 6
# Total entropy, in bits, at which a value's randomness score saturates.
HIGH_ENTROPY_BITS = 48


def find_secrets(
    docs: DataFrame, text: str = "text", min_score: float = 0.5
) -> DataFrame:
    """Add a ``spans`` column with the kind (one of ``KINDS``), start and end of each secret.

    Offsets are in code points. Spans are sorted by start and then kind, and different kinds may
    overlap. Texts are never truncated; null or empty text has no spans. Rows are scanned
    independently without a shuffle, so duplicates are preserved and empty input returns an empty
    result. Other columns are preserved, but an existing ``spans`` column is overwritten.
    """

    def scan_batch(texts: pa.Array) -> list[list[Span]]:
        prefilter_pattern = "|".join([ASSIGNMENT_HINT_PATTERN, *KEY_PATTERNS.values()])
        spans = [[] for _ in range(len(texts))]
        for i in np.flatnonzero(pc.match_substring_regex(texts, prefilter_pattern)):
            spans[i] = secrets_in(texts[i].as_py(), min_score)
        return spans

    return docs.withColumn("spans", map_texts(scan_batch, text, SPANS_TYPE))


def mask_secrets(
    docs: DataFrame, text: str = "text", min_score: float = 0.5
) -> DataFrame:
    """Replace the spans detected by ``find_secrets`` with placeholders such as ``<LITERAL>``.

    All rows are preserved. Null texts, texts without secrets and other columns are unchanged.
    """
    return with_masked_text(
        docs, lambda raw_text: secrets_in(raw_text, min_score), text
    )


def secrets_in(text: str, min_score: float = 0.5) -> list[Span]:
    """Return the secret spans in a single text."""
    spans = [*_find_base_spans(text), *_find_assignment_spans(text, min_score)]
    return sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))


def _find_base_spans(text: str) -> Iterator[Span]:
    for match in re.finditer(SECRET_ASSIGNMENT_PATTERN, text, re.ASCII):
        if len(match[1]) >= MIN_SECRET_LENGTH:
            yield Span("assign", *match.span())
    for kind, pattern in KEY_PATTERNS.items():
        for match in re.finditer(pattern, text):
            yield Span(kind, *match.span())


def _find_assignment_spans(text: str, min_score: float) -> Iterator[Span]:
    visited = set()
    for name, value in parse_assignments(text):
        if (weight := _name_sensitivity(name)) and weight * _secret_value_score(
            value
        ) >= min_score:
            stack = [value]
            while stack:
                if (node := stack.pop()) not in visited:
                    visited.add(node)
                    stack += node.sources
                    kind = "literal" if node is value else "propagated"
                    yield from (Span(kind, *literal) for literal in node.literals)


def _name_sensitivity(name: str) -> float:
    """Score from 0 to 1 how likely an assignment target with this name is to hold a secret."""
    words = [word.lower() for word in NAME_WORD_PATTERN.findall(name)]
    if not words or words[-1] in NON_SECRET_ATTRIBUTES or "public" in words:
        return 0.0
    if "key" in words and KEY_QUALIFIERS.intersection(words):
        return 1.0
    return max(
        SENSITIVITY_WEIGHTS.get(word, float(word.endswith("password")))
        for word in words
    )


def _secret_value_score(value: Value) -> float:
    """Score from 0 to 1 how likely a value is a secret, not prose, an identifier or a placeholder."""
    text = value.preview
    if len(text) < MIN_SECRET_LENGTH or PLACEHOLDER_PATTERN.fullmatch(text):
        return 0.0
    if not value.is_quoted and IDENTIFIER_PATTERN.fullmatch(text):
        return 0.0
    entropy_bits = -sum(
        count * math.log2(count / len(text)) for count in Counter(text).values()
    )
    is_sentence = text.count(" ") >= 2 and text[0].isupper()
    return (0.5 + 0.5 * min(1.0, entropy_bits / HIGH_ENTROPY_BITS)) * (
        0.4 if is_sentence else 1.0
    )
