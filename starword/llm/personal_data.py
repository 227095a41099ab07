"""Detect personal data (PII) by anchor expansion.

A single Aho-Corasick pass finds every anchor in a text: at-signs, URI schemes, keywords and the
leading digits of numbers. The parser for the anchor's kind then expands it to the boundaries of the
match and validates the result. Each kind resumes after its last candidate, valid or not, so spans
of the same kind never overlap and the same text is not parsed repeatedly.
"""

import ipaddress
import re
import string
from collections import defaultdict
from collections.abc import Callable, Iterable
from functools import cache
from itertools import product
from typing import NamedTuple

import ahocorasick
from pyspark.sql import DataFrame

from starword.llm.spans import Span, with_masked_text, with_spans

# Kinds detected by format alone. Other kinds are reported only where these do not cover them.
BASE_KINDS = ("email", "ip", "card", "phone")

# Keywords that precede a number, and street name suffixes.
PHONE_KEYWORDS = (
    "callto",
    "fax",
    "mobile",
    "phone",
    "sms",
    "tel",
    "telefon",
    "telephone",
    "whatsapp",
)
ACCOUNT_KEYWORDS = (
    "account",
    "acct",
    "card",
    "customer",
    "konto",
    "passport",
    "routing",
    "tax",
)
SSN_KEYWORDS = ("social security", "ssn")
STREET_SUFFIXES = "Ave Avenue Blvd Boulevard Drive Lane Rd Road St. Street".split()

DIGITS = string.digits
EMAIL_LOCAL_PART_CHARS = string.ascii_letters + DIGITS + "._%+-"
MAX_STREET_LENGTH = 80

DOMAIN_PATTERN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
OBFUSCATED_DOMAIN_PATTERN = re.compile(
    r" ?[A-Za-z0-9-]++(?:(?:\.| ?[\[({](?i:dot)[\])}] ?)[A-Za-z0-9-]++)++"
)
IPV4_PATTERN = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
GROUPED_DIGITS_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
INTERNATIONAL_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
HEX_GROUPS_PATTERN = re.compile(r"[0-9A-Fa-f:]*+")
URL_CREDENTIALS_PATTERN = re.compile(r"[^\s/:@]++:[^\s/@]++(?=@)")
STREET_PREFIX_PATTERN = re.compile(
    r"(?<![\w.-])[0-9]{1,5}[A-Za-z]?(?: [A-Z0-9][\w'-]*+\.?){1,3}\Z"
)
# Text allowed between a keyword and its number, as in "account no.: ".
KEYWORD_SUFFIX_PATTERN = r"(?:[ _]?(?i:number|num|no|nr|id))?[ \t:=#.\"']{1,6}+"


class Candidate(NamedTuple):
    """The range matched by a parser, and whether it passed validation."""

    start: int
    end: int
    is_valid: bool = True


# Arguments: the text, the anchor's start and end offsets, and the first unconsumed offset.
Parser = Callable[[str, int, int, int], Candidate | None]


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add a ``spans`` column with the kind (one of ``KINDS``), start and end of each PII match.

    Offsets are in code points, and spans are sorted by start. Texts are never truncated; null or
    empty text has no spans. Rows are scanned independently without a shuffle, so duplicates are
    preserved and empty input returns an empty result. Other columns are preserved, but an existing
    ``spans`` column is overwritten.
    """
    return with_spans(docs, personal_data_in, text)


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace the spans detected by ``find_personal_data`` with placeholders such as ``<EMAIL>``.

    All rows are preserved. Null texts, texts without personal data and other columns are unchanged.
    """
    return with_masked_text(docs, personal_data_in, text)


def personal_data_in(text: str) -> list[Span]:
    """Return the personal data spans in a single text."""
    spans, next_offset = [], defaultdict(int)
    for last_index, (length, kind, parse) in _build_automaton().iter(text):
        start = last_index + 1 - length
        if start >= next_offset[kind] and (
            candidate := parse(text, start, last_index + 1, next_offset[kind])
        ):
            next_offset[kind] = candidate.end
            if candidate.is_valid:
                spans.append(Span(kind, candidate.start, candidate.end))
    return _drop_nested_spans(spans)


def _drop_nested_spans(spans: list[Span]) -> list[Span]:
    """Sort spans by start and drop those nested in another, unless they are of a base kind."""
    result, max_end = [], 0
    for span in sorted(
        spans, key=lambda span: (span.start, -span.end, KINDS.index(span.kind))
    ):
        if span.kind in BASE_KINDS or span.end > max_end:
            result.append(span)
            max_end = max(max_end, span.end)
    return result


def _find_run_start(text: str, end: int, allowed_chars: str, free: int) -> int:
    """Return the start of the run of ``allowed_chars`` ending at ``end``, stopping at ``free``."""
    while end > free and text[end - 1] in allowed_chars:
        end -= 1
    return end


def _extract_digits(text: str) -> str:
    return "".join(filter(DIGITS.__contains__, text))


def _parse_email(text: str, start: int, end: int, free: int) -> Candidate | None:
    local_start = _find_run_start(text, start, EMAIL_LOCAL_PART_CHARS, free)
    domain = DOMAIN_PATTERN.match(text, end)
    return (
        Candidate(local_start, domain.end()) if domain and local_start < start else None
    )


def _parse_obfuscated_email(
    text: str, start: int, end: int, free: int
) -> Candidate | None:
    start -= start > free and text[start - 1] == " "
    local_start = _find_run_start(text, start, EMAIL_LOCAL_PART_CHARS, free)
    domain = OBFUSCATED_DOMAIN_PATTERN.match(text, end)
    return (
        Candidate(local_start, domain.end()) if domain and local_start < start else None
    )


def _parse_ipv4(text: str, start: int, end: int, free: int) -> Candidate | None:
    if not (
        match := IPV4_PATTERN.match(text, _find_run_start(text, start, DIGITS, free))
    ):
        return None
    octets = [octet.lstrip("0") for octet in match[0].split(".")]
    return Candidate(
        *match.span(), all((len(octet), octet) <= (3, "255") for octet in octets)
    )


def _parse_ipv6(text: str, start: int, end: int, free: int) -> Candidate:
    span_start = _find_run_start(text, start, string.hexdigits + ":", free)
    span_end = HEX_GROUPS_PATTERN.match(text, end).end()
    address = text[span_start:span_end]
    adjacent_chars = (
        text[max(span_start - 1, 0) : span_start] + text[span_end : span_end + 1]
    )
    groups = list(filter(None, address.split(":")))
    if (
        len(groups) < 3
        or not _extract_digits(address)
        or any(map(str.isalnum, adjacent_chars))
    ):
        return Candidate(span_start, span_end, False)
    try:
        ipaddress.IPv6Address(address)
    except ValueError:
        return Candidate(span_start, span_end, False)
    return Candidate(span_start, span_end)


def _parse_card(text: str, start: int, end: int, free: int) -> Candidate:
    match = GROUPED_DIGITS_PATTERN.match(text, start)
    digits = _extract_digits(match[0])
    return Candidate(*match.span(), 16 <= len(digits) <= 19 and _passes_luhn(digits))


def _parse_phone(text: str, start: int, end: int, free: int) -> Candidate | None:
    match = INTERNATIONAL_PHONE_PATTERN.match(text, start)
    return match and Candidate(*match.span(), 8 <= len(_extract_digits(match[0])) <= 15)


def _parse_url_credentials(
    text: str, start: int, end: int, free: int
) -> Candidate | None:
    match = URL_CREDENTIALS_PATTERN.match(text, end)
    return match and Candidate(*match.span())


def _parse_street_address(
    text: str, start: int, end: int, free: int
) -> Candidate | None:
    if text[end : end + 1].isalnum():
        return None
    match = STREET_PREFIX_PATTERN.search(
        text, max(free, start - MAX_STREET_LENGTH), start
    )
    return match and Candidate(match.start(), end)


def _make_keyword_parser(value_pattern: str, is_valid: Callable[[str], bool]) -> Parser:
    """Build a parser that matches ``value_pattern`` after a keyword at the start of a word."""
    pattern = re.compile(rf"{KEYWORD_SUFFIX_PATTERN}({value_pattern})")

    def parse(text: str, start: int, end: int, free: int) -> Candidate | None:
        if start and text[start - 1].isalpha():
            return None
        match = pattern.match(text, end)
        return match and Candidate(*match.span(1), is_valid(match[1]))

    return parse


def _make_digit_count_validator(
    min_digits: int, max_digits: int
) -> Callable[[str], bool]:
    return lambda value: min_digits <= len(_extract_digits(value)) <= max_digits


def _passes_luhn(digits: str) -> bool:
    values = [int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits))]
    return sum(value // 10 + value % 10 for value in values) % 10 == 0


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def _is_ssn(value: str) -> bool:
    digits = _extract_digits(value)
    area = int(digits[:3])
    group = int(digits[3:5])
    serial = int(digits[5:])
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _spellings(*parts: Iterable[str]) -> list[str]:
    return ["".join(combination) for combination in product(*parts)]


def _case_variants(keywords: Iterable[str]) -> list[str]:
    return [
        variant
        for keyword in keywords
        for variant in (keyword, keyword.capitalize(), keyword.title(), keyword.upper())
    ]


_ANCHORS_AND_PARSERS: dict[str, tuple[list[str], Parser]] = {
    "email": (["@"], _parse_email),
    "ip": (_spellings(DIGITS, ".", DIGITS), _parse_ipv4),
    "card": (_spellings(DIGITS, ["", " ", "-"], DIGITS), _parse_card),
    "phone": (_spellings("+", DIGITS), _parse_phone),
    "spelt_email": (_case_variants(["[at]", "(at)", "{at}"]), _parse_obfuscated_email),
    "ipv6": (["::", *_spellings(DIGITS, ":")], _parse_ipv6),
    "login": (["://"], _parse_url_credentials),
    "address": (_spellings(" ", STREET_SUFFIXES), _parse_street_address),
    "local_phone": (
        _case_variants(PHONE_KEYWORDS),
        _make_keyword_parser(
            r"\(?[0-9][ ()./0-9-]+[0-9]", _make_digit_count_validator(7, 15)
        ),
    ),
    "iban": (
        _case_variants(["iban"]),
        _make_keyword_parser(
            r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?", _is_iban
        ),
    ),
    "ssn": (
        _case_variants(SSN_KEYWORDS),
        _make_keyword_parser(r"[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![0-9])", _is_ssn),
    ),
    "account": (
        _case_variants(ACCOUNT_KEYWORDS),
        _make_keyword_parser(
            rf"[A-Z]{{0,3}}{GROUPED_DIGITS_PATTERN.pattern}",
            _make_digit_count_validator(7, 24),
        ),
    ),
}
KINDS = tuple(_ANCHORS_AND_PARSERS)


@cache
def _build_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, (anchors, parse) in _ANCHORS_AND_PARSERS.items():
        for anchor in anchors:
            automaton.add_word(anchor, (len(anchor), kind, parse))
    automaton.make_automaton()
    return automaton
