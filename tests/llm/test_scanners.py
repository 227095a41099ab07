"""Test the PII and secret scanners. All addresses, numbers and credentials here are fake."""

import hashlib
import random
import re
import time

import pytest

from starword.llm import personal_data, queries, secret_scan
from starword.llm.personal_data import mask_personal_data, personal_data_in
from starword.llm.secret_scan import mask_secrets, secrets_in
from tests.conftest import read_sample_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    to_document_rows,
    generate_text,
    write_table,
)
from tests.support import assert_same_rows, create_df


def extract_digits(found: re.Match) -> list[int]:
    return [int(char) for char in found[0] if char.isdigit()]


def is_card(found: re.Match) -> bool:
    digits = extract_digits(found)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda found: max(map(int, found[0].split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda found: 8 <= len(extract_digits(found)) <= 15,
    ),
}
SECRET_RULES = {
    "assign": (
        r"""(?ai:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda found: len(found[1]) >= 6,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda found: len(found[0]) >= 20),
    "hex": ("[0-9a-f]+", lambda found: len(found[0]) >= 24),
}
PII_FRAGMENTS = [
    *"@@..+-( )a1 \u00e9\U0001f600",
    "x.y",
    "25",
    "256",
    "007",
    "1.2",
    "+49 30",
]
PII_FRAGMENTS += ["4111", "1111", "4111 1111 1111 1111", "10.0.0.1"]
PII_FRAGMENTS += ["tel:", "::", "://", " Street", "[at]"]
SECRET_FRAGMENTS = [
    *"\"'=: \n+(\\\u00e9\U0001f600",
    "token",
    "To\u212aen",
    "API_KEY",
    "passwd",
    "AKIA",
]
SECRET_FRAGMENTS += ["0123456789ab", "EXAMPLE1", "x", "${x}", "<a>", "</", "secret="]


def reference_scan(rules: dict, text: str | None) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]


def extract_matches(scanner, text: str) -> list[tuple[str, str]]:
    return [(kind, text[start:end]) for kind, start, end in scanner(text)]


def generate_random_texts(fragments: list[str], count: int) -> list[str]:
    rng = random.Random(1)
    return ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(count)]


@pytest.mark.parametrize(
    "scanner, rules, parts",
    [
        (personal_data_in, PII_RULES, PII_FRAGMENTS),
        (secrets_in, SECRET_RULES, SECRET_FRAGMENTS),
    ],
)
def test_base_spans_match_reference_regexes(scanner, rules, parts):
    kinds_seen = set()
    for text in generate_random_texts(parts, 20_000):
        expected = reference_scan(rules, text)
        assert sorted(span for span in scanner(text) if span.kind in rules) == sorted(
            expected
        )
        kinds_seen.update(kind for kind, *_ in expected)
    assert kinds_seen == rules.keys()


@pytest.mark.parametrize(
    "text, kind, value",
    [
        (
            "write to jo.doe [at] example [dot] org!",
            "spelt_email",
            "jo.doe [at] example [dot] org",
        ),
        ("from 2001:db8::8a2e:370:7334, twice", "ipv6", "2001:db8::8a2e:370:7334"),
        ("ftp://jo:made*up@intranet/", "login", "jo:made*up"),
        (
            "lives at 221B Invented Oak Street, upstairs",
            "address",
            "221B Invented Oak Street",
        ),
        ("Phone: (030) 555-0100.", "local_phone", "(030) 555-0100"),
        ("<a href='tel:5550100'>", "local_phone", "5550100"),
        (
            "IBAN DE89 3704 0044 0532 0130 00 please",
            "iban",
            "DE89 3704 0044 0532 0130 00",
        ),
        ("Social Security Number: 123-45-6789", "ssn", "123-45-6789"),
        ("account no. 0012345678", "account", "0012345678"),
        ("card 4111-1111-1111-1111", "card", "4111-1111-1111-1111"),
        ("mailto:jo@example.org?subject=hi", "email", "jo@example.org"),
    ],
)
def test_expands_anchors_to_entity_boundaries(text, kind, value):
    assert extract_matches(personal_data_in, text) == [(kind, value)]


@pytest.mark.parametrize(
    "text",
    [
        "Licensed under version 2.0. Built 2024-01-02 12:30:45 from std::add::face",
        "The hotel 12345678 is on Main Street; 3 days to Drive",
        "IBAN DE88 3704 0044 0532 0130 00, ssn 666-12-3456, account 12",
        "999.1.1.1 or 4111 1111 1111 1112 or https://example.org:8080/a@b",
    ],
)
def test_pii_scanner_avoids_false_positives(text):
    assert personal_data_in(text) == []


@pytest.mark.parametrize(
    "text, expected",
    [
        ("db_pass = 'm4de-up!x'", ["m4de-up!x"]),
        ('{"signingKey": "m4de-up!x", "user": "somebody"}', ["m4de-up!x"]),
        ('config["auth"] = "m4de-up!x"', ["m4de-up!x"]),
        ('const pwd: string = "m4de-up!x";', ["m4de-up!x"]),
        ('Note: pwd = "m4de-up!x"', ["m4de-up!x"]),
        ("export DB_PWD=m4de-up!x", ["m4de-up!x"]),
        ("private_key: |\n  m4de-up!x\n", ["m4de-up!x"]),
        ("<passphrase>m4de-up!x</passphrase>", ["m4de-up!x"]),
        ('<add key="DbPwd" value="m4de-up!x"/>', ["m4de-up!x"]),
        ("- name: DB_PWD\n  value: m4de-up!x", ["m4de-up!x"]),
        ('dsn = "Server=db;Pwd=m4de-up!x;"', ["m4de-up!x"]),
        ("url=https://example.org/?auth=m4de-up!x&page=2", ["m4de-up!x"]),
        ('os.getenv("DB_PWD", "m4de-up!x")', ["m4de-up!x"]),
        ('pool.setPassword("m4de-up!x");', ["m4de-up!x"]),
        ('#define WIFI_PASS "m4de-up!x"', ["m4de-up!x"]),
        ('pwd = """m4de\nup!x"""', ["m4de\nup!x"]),
        ('pwd = "m4d" + "e-up"', ["m4d", "e-up"]),
        ('pwd = "changeme"; auth = "${FROM_VAULT}"; pass = "********"', []),
        (
            'pwd = read_input("Your choice1"); auth = settings.value; if pwd == "abc123!x"',
            [],
        ),
        (
            'pwd_file = "/etc/app1.conf"; public_key = "m4de-up!x"; title = "m4de-up!x"',
            [],
        ),
        ("The key: patience. They pass: slowly.", []),
    ],
)
def test_scores_literals_by_assignment_target(text, expected):
    assert extract_matches(secrets_in, text) == [
        ("literal", value) for value in expected
    ]


@pytest.mark.parametrize(
    "text, expected",
    [
        ('a = "m4de-up!x"\nb = a\npwd = b', ["m4de-up!x"]),
        ('a = "m4d"; b = "e-up"; c = "unused1!"; pwd = a + b', ["m4d", "e-up"]),
        ('A=m4de-up!x\nAUTH="${A}"', ["m4de-up!x"]),
        ('a = "0ld-value"\na = "m4de-up!x"\npwd = a', ["m4de-up!x"]),
        ('a = "m4de-up!x"\na = load()\npwd = a', []),
    ],
)
def test_propagates_constants(text, expected):
    assert extract_matches(secrets_in, text) == [
        ("propagated", value) for value in expected
    ]


def test_lexer_captures_full_literal_when_base_pattern_matches_partially():
    matches = extract_matches(secrets_in, 'password = "m4de-up!x"')
    assert matches == [("assign", 'password = "m4de-up'), ("literal", "m4de-up!x")]


@pytest.mark.parametrize(
    "unit", [*"1a ", "1.", "+1", "1:", "a@", "a=", "a=a+a\n", 'a="', "a=("]
)
def test_scans_long_repetitive_texts_in_linear_time(unit):
    text = "pwd=" + unit * 50_000
    start = time.process_time()
    personal_data_in(text)
    secrets_in(text)
    assert time.process_time() - start < 10


@pytest.mark.parametrize(
    "query, scanner, rules, parts, order",
    [
        (
            queries.personal_data_findings,
            personal_data_in,
            PII_RULES,
            PII_FRAGMENTS,
            lambda span: (personal_data.KINDS.index(span[0]), span[1]),
        ),
        (
            queries.secret_findings,
            secrets_in,
            SECRET_RULES,
            SECRET_FRAGMENTS,
            lambda span: (span[1], secret_scan.KINDS.index(span[0])),
        ),
    ],
)
def test_findings_match_reference_on_sample_and_edge_case_documents(
    spark, tmp_path, query, scanner, rules, parts, order
):
    def format_spans(spans) -> str:
        return ",".join(":".join(map(str, span)) for span in sorted(spans, key=order))

    long_text = generate_text(1, 400_000) + " jo@example.org token=made-up"
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        *generate_random_texts(parts, 1000),
    ]
    rows = read_sample_rows("sf0.01", "documents") + to_document_rows(texts)
    expected = []
    for doc_id, text, *_ in rows:
        base_spans = reference_scan(rules, text)
        counts = [sum(span[0] == kind for span in base_spans) for kind in rules]
        checksum = hashlib.sha256(format_spans(base_spans).encode()).hexdigest()
        expected.append((doc_id, *counts, checksum, format_spans(scanner(text or ""))))
    assert_same_rows(query(spark, write_table(tmp_path, rows)), expected)


def test_masking_merges_overlapping_spans_and_preserves_other_text(spark):
    texts = [
        "\U0001f600 +1 555 0100 10.0.0.1, jo@example.org.",
        "pwd = 'm4de-up!x'",
        None,
        "",
    ]
    masked_df = mask_secrets(
        mask_personal_data(create_df(spark, enumerate(texts), TEXT_SCHEMA))
    )
    expected = ["\U0001f600 <PHONE>, <EMAIL>.", "pwd = '<LITERAL>'", None, ""]
    assert_same_rows(masked_df, enumerate(expected))
