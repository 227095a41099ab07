"""Test that fingerprints match a byte-by-byte reference and that similarity decreases with edits."""

import random
import string
from collections import Counter
from statistics import fmean

import pytest

from starword.llm.fingerprints import (
    edit_distance,
    fingerprint,
    fingerprint_similarity_column,
    fingerprint_similarity,
    with_fingerprints,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    apply_random_edits,
    generate_text,
)
from tests.support import assert_same_rows, create_df

UINT64_MODULUS = 2**64
FIRST = 0xBF58476D1CE4E5B9
SECOND = 0x94D049BB133111EB

# Synthetic low-entropy texts in which a few byte windows repeat hundreds of times.
REPETITIVE_TEXTS = {
    "one letter": "x" * 5000,
    "runs of words": "".join(f"{word} " * 150 for word in generate_text(1, 8).split()),
    "one line": f"{generate_text(2, 12)}\n" * 200,
    "two words in no order": " ".join(random.Random(3).choices("ab", k=3000)),
}


def reference_fingerprint(text: str) -> str:
    def mix64(value: int) -> int:
        mixed = value * FIRST % UINT64_MODULUS
        return (mixed ^ mixed >> 32) * SECOND % UINT64_MODULUS

    register, hashes = UINT64_MODULUS - 1, []
    for byte in text.encode():
        register = register >> 8 | byte << 56
        hashes.append(mix64(~register))

    def compute_triggers(width: int) -> list[int]:
        data = text.encode()
        occurrences = Counter()
        triggers = []
        for pos, value in enumerate(hashes, 1):
            window = data[max(pos - width, 0) : pos]
            triggers.append(value ^ mix64(occurrences[window]))
            occurrences[window] += 1
        return triggers

    def build_signature(block_size: int) -> str:
        symbols, chunk_hash = "", 0
        for pos, (value, trigger) in enumerate(zip(hashes, triggers), 1):
            chunk_hash += value
            if trigger < UINT64_MODULUS // block_size or pos == len(hashes):
                symbols += (string.ascii_letters + string.digits + "+/")[
                    chunk_hash * FIRST % UINT64_MODULUS >> 58
                ]
                chunk_hash = 0
        return symbols

    for width in (32, 8):
        triggers = compute_triggers(width)
        size = next(
            2**exponent
            for exponent in range(66)
            if len(build_signature(2**exponent)) <= 64
        )
        boundaries = [
            pos
            for pos, trigger in enumerate(triggers[:-1], 1)
            if trigger < UINT64_MODULUS // size
        ]
        chunk_lengths = [
            end - start
            for start, end in zip([0, *boundaries], [*boundaries, len(hashes)])
        ]
        if len(chunk_lengths) >= 16 and 4 * max(chunk_lengths) <= len(hashes):
            break
    return f"{size}:{build_signature(size)}:{build_signature(2 * size)}:{build_signature(4 * size)}"


def test_fingerprints_match_reference_on_edge_cases_and_duplicates(spark):
    rows = (
        list(
            enumerate(
                [
                    *EDGE_CASE_TEXTS,
                    "\x00" * 200,
                    *[generate_text(n, n**3) for n in range(1, 15)],
                ]
            )
        )
        * 2
    )
    fingerprints_df = with_fingerprints(create_df(spark, rows, TEXT_SCHEMA))
    result_df = fingerprints_df.withColumn(
        "likeness", fingerprint_similarity_column("fingerprint", "fingerprint")
    )
    assert_same_rows(
        result_df,
        [(n, text, reference_fingerprint(text or ""), 1.0) for n, text in rows],
    )


def test_similarity_decreases_with_edits_at_any_position():
    def mean_similarity(edit_fn) -> float:
        texts = [generate_text(seed, 600) for seed in range(30)]
        return fmean(
            fingerprint_similarity(fingerprint(text), fingerprint(edit_fn(text)))
            for text in texts
        )

    assert mean_similarity(lambda text: "A new first line.\n" + text) > 0.9
    assert 0.9 < mean_similarity(lambda text: text + " The end.") < 1
    assert 0.5 < mean_similarity(lambda text: apply_random_edits(text, 10, 1)) < 0.9
    assert (
        0.3
        < mean_similarity(lambda text: text[: len(text) // 2] + generate_text(99, 300))
        < 0.7
    )
    assert mean_similarity(lambda text: generate_text(99, 600)) < 0.01


@pytest.mark.parametrize("kind", REPETITIVE_TEXTS)
def test_repetitive_text_stays_similar_after_edits(kind):
    text = REPETITIVE_TEXTS[kind]
    baseline, half = fingerprint(text), len(text) // 2
    assert baseline == reference_fingerprint(text)
    assert 16 <= len(baseline.split(":")[1]) <= 64
    assert 0.9 < fingerprint_similarity(baseline, fingerprint(text + ".")) < 1
    assert (
        0.8
        < fingerprint_similarity(baseline, fingerprint("A new first line.\n" + text))
        < 1
    )
    assert (
        0.3
        < fingerprint_similarity(
            baseline, fingerprint(text[:half] + generate_text(99, 1000)[:half])
        )
        < 0.7
    )
    other_texts = [other for other in REPETITIVE_TEXTS.values() if other != text]
    assert all(
        fingerprint_similarity(baseline, fingerprint(other)) == 0
        for other in other_texts
    )


def test_only_compatible_block_sizes_are_compared(spark):
    assert fingerprint_similarity("4:x:y:abcdef", "16:abcdXf:y:z") == 1 - 2 / 12
    assert fingerprint_similarity("4:abcd:abcd:abcd", "32:abcd:abcd:abcd") == 0
    assert fingerprint_similarity(fingerprint(""), fingerprint("text")) == 0
    pairs_df = create_df(spark, [("1:::", None)], "a string, b string")
    assert_same_rows(
        pairs_df.select(fingerprint_similarity_column("a", "b")), [(None,)]
    )


def test_edit_distance_matches_dynamic_programming_reference():
    rng = random.Random(1)
    for _ in range(300):
        a, b = ("".join(rng.choices("abc", k=rng.randrange(70))) for _ in range(2))
        row = list(range(len(b) + 1))
        for i, char_a in enumerate(a, 1):
            prev_row, row = row, [i]
            for j, char_b in enumerate(b):
                row.append(
                    prev_row[j]
                    if char_a == char_b
                    else 1 + min(prev_row[j + 1], row[j])
                )
        assert edit_distance(a, b) == row[-1]
