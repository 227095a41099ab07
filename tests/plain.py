"""Pure Python dataset readers and helpers for brute-force reference checks."""

import math
import re
from collections import defaultdict
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq

TRIM_CHARS = "".join(map(chr, range(33)))


def table(data_dir: str, name: str) -> list[SimpleNamespace]:
    records = pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()
    return [SimpleNamespace(**record) for record in records]


def grouped(rows, field: str) -> dict[object, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[getattr(row, field)].append(row)
    return dict(groups)


def read_valid_ratings(data_dir: str) -> list[SimpleNamespace]:
    rows = [
        row
        for row in table(data_dir, "ratings")
        if None not in (row.movie_id, row.rating)
    ]
    return [row for row in rows if math.isfinite(row.rating)]


def read_ratings_with_user(data_dir: str) -> list[SimpleNamespace]:
    return [row for row in read_valid_ratings(data_dir) if row.user_id is not None]


def read_ratings_with_timestamp(data_dir: str) -> list[SimpleNamespace]:
    rows = [row for row in read_valid_ratings(data_dir) if row.ts is not None]
    return [row for row in rows if 0 <= row.ts <= 4_102_444_799]


def movies_by_user(data_dir: str) -> dict[int, set[int]]:
    by_user = grouped(read_ratings_with_user(data_dir), "user_id")
    return {user: {row.movie_id for row in rows} for user, rows in by_user.items()}


def genres_by_movie(data_dir: str) -> dict[int, set[str]]:
    genres = defaultdict(set)
    for movie in sorted(table(data_dir, "movies"), key=lambda row: row.line_no):
        text = "|" if movie.genres is None else movie.genres.strip(TRIM_CHARS)
        entries = [] if set(text) == {"|"} else text.rstrip("|").split("|")
        genres[movie.movie_id] = {entry.strip(TRIM_CHARS) for entry in entries}
    return genres


def stopwords(data_dir: str) -> set[str]:
    return {row.stopword for row in table(data_dir, "stopwords")}


def words(review: str | None, stopword_set: set[str]) -> list[str]:
    tokens = re.findall(r'[^ ",()*]+', (review or "").lower())
    return [token for token in tokens if token not in stopword_set]
