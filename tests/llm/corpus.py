"""Synthetic test data and plain-Python reference implementations of the operators."""

import os
import random
import re
from functools import cache
from itertools import combinations
from pathlib import Path

import pyarrow.parquet as pq
from tokenizers import Tokenizer

from tests.support import create_arrow_table

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
TEXT_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "\n\n",
    "one",
    "It's  1,234.5!\n\n  Isn't it?\u00a0 \u3000yes\u2003\n",
    "caf\u00e9 cafe\u0301 \u0130stanbul \u039f\u0394\u039f\u03a3 \u1e9e \u4e2d\u6587 \U0001f600",
    "a\n\n<|endoftext|> b<|startoftext|>c <|ENDOFTEXT|>",
    "\x00\x1c \x85 x",
    "x" * 20_000,
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate random words. Texts with different seeds rarely share a bigram."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(num_words))


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    rng, tokens = random.Random(seed), text.split()
    for _ in range(num_edits):
        tokens[rng.randrange(len(tokens))] = f"e{rng.randrange(10**9)}"
    return " ".join(tokens)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text: str | None) -> set[tuple[bytes, ...]]:
    tokens = tuple(word.encode().lower() for word in words(text))
    return {tokens[i : i + 5] for i in range(max(1, len(tokens) - 4))} - {()}


def reference_duplicate_groups(
    texts: list[str | None], threshold_pct: int
) -> list[int]:
    """Return the lowest index in each text's connected component, by all-pairs Jaccard similarity."""
    shingle_sets, groups = list(map(shingles, texts)), list(range(len(texts)))
    for a, b in combinations(range(len(shingle_sets)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            low, high = sorted((groups[a], groups[b]))
            groups = (
                [low if group == high else group for group in groups]
                if low < high
                else groups
            )
    return groups


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))


def encode_text(name: str, text: str | None) -> list[int]:
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


def to_document_rows(texts: list[str | None]) -> list[tuple]:
    return [(doc_id, text, None, None, None) for doc_id, text in enumerate(texts)]


def write_table(
    data_dir: Path,
    rows: list[tuple],
    name: str = "documents",
    schema: str = DOCUMENT_SCHEMA,
) -> str:
    data_dir.mkdir(exist_ok=True)
    pq.write_table(create_arrow_table(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)
