"""Language identification with a byte-level convolutional network.

Spark draws a bounded, class-balanced sample of labelled text to train ``byte_network``. For
inference, tasks split each text into fixed-length windows, classify them in batches, and average
the probabilities.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    create_map,
    greatest,
    lit,
    octet_length,
    pmod,
    substring,
    xxhash64,
)

from starword.llm.byte_network import (
    WINDOWS_PER_BATCH,
    STRIDE,
    ByteNetwork,
    extract_windows,
)
from starword.llm.texts import concat_text_bytes, map_texts

UNDETERMINED_LANGUAGE = "und"
LETTER_PATTERN = r"\p{L}"
EXCERPT_BYTES = 1024
MAX_LANGUAGES = 500
STEPS_PER_LANGUAGE = 100
MIN_STEPS = 400

# Each window is weighted by the number of its bytes that could be part of a letter.
_IS_LETTER_BYTE = np.array(
    [byte > 127 or chr(byte) in string.ascii_letters for byte in range(256)]
)


@dataclass(frozen=True)
class LanguageModel:
    """The language labels and the trained network, whose size is independent of corpus size."""

    languages: tuple[str, ...]
    network: ByteNetwork | None

    def predict(self, texts: pa.Array) -> list[tuple[str, float]]:
        """Return each text's most likely language and its weighted mean window probability."""
        if self.network is None:
            return [(UNDETERMINED_LANGUAGE, 0.0)] * len(texts)
        text_bytes, offsets = concat_text_bytes(texts)
        data = np.frombuffer(text_bytes.lower(), np.uint8)
        window_counts = -(-np.diff(offsets) // STRIDE)
        text_idx = np.repeat(np.arange(len(texts)), window_counts)
        window_idx = (
            np.arange(len(text_idx))
            - (np.cumsum(window_counts) - window_counts)[text_idx]
        )
        starts = offsets[text_idx] + STRIDE * window_idx
        ends = offsets[text_idx + 1]

        votes = np.zeros((len(texts), len(self.languages)))
        for batch_start in range(0, len(text_idx), WINDOWS_PER_BATCH):
            batch_slice = slice(batch_start, batch_start + WINDOWS_PER_BATCH)
            batch = extract_windows(data, starts[batch_slice], ends[batch_slice])
            letter_counts = _IS_LETTER_BYTE[batch[:, :STRIDE]].sum(
                axis=1, keepdims=True
            )
            np.add.at(
                votes,
                text_idx[batch_slice],
                self.network.probabilities(batch) * letter_counts,
            )

        scores = votes.max(axis=1) / np.maximum(votes.sum(axis=1), np.finfo(float).tiny)
        letter_mask = pc.match_substring_regex(texts, LETTER_PATTERN).to_pylist()
        return [
            (
                (self.languages[lang_idx], score)
                if has_letter
                else (UNDETERMINED_LANGUAGE, 0.0)
            )
            for lang_idx, score, has_letter in zip(
                votes.argmax(axis=1), scores.tolist(), letter_mask
            )
        ]


def train_language_model(
    labelled_df: DataFrame, max_texts: int = 8000, seed: int = 0
) -> LanguageModel:
    """Train a language classifier using only the ``text`` and ``lang`` columns.

    Collects at most ``max_texts`` excerpts of ``EXCERPT_BYTES``, with an equal quota per language.
    Texts and excerpt offsets are sampled by hash, and duplicates count once. Rows with no label or
    no letters are ignored; if no rows remain, the model has no languages. Training is deterministic
    regardless of how the input is partitioned.
    """
    non_null_df = labelled_df.select("lang", "text").dropna()
    counts_df = non_null_df.groupBy("lang").agg(count_distinct(xxhash64("text")))
    lang_counts = counts_df.limit(MAX_LANGUAGES + 1).collect()
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    if not lang_counts:
        return LanguageModel((), None)

    text_count = create_map(*[lit(value) for pair in lang_counts for value in pair])[
        col("lang")
    ]
    sample_key = pmod(xxhash64(lit(seed), "text"), text_count)
    max_offset = greatest(octet_length("text") - EXCERPT_BYTES, lit(0))
    start = pmod(F.hash(lit(seed), "text"), max_offset + 1) + 1
    excerpt = substring(col("text").cast("binary"), start, EXCERPT_BYTES)
    sample_df = (
        non_null_df.filter(
            (sample_key < max_texts / len(lang_counts))
            & col("text").rlike(LETTER_PATTERN)
        )
        .select(sample_key.alias("ticket"), "lang", excerpt.alias("excerpt"))
        .distinct()
        .orderBy("ticket", "lang", "excerpt")
        .limit(max_texts)
    )
    examples: dict[str, list[bytes]] = {}
    for row in sample_df.collect():
        examples.setdefault(row.lang, []).append(bytes(row.excerpt).lower())
    languages = tuple(sorted(examples))
    if not languages:
        return LanguageModel((), None)
    steps = max(MIN_STEPS, STEPS_PER_LANGUAGE * len(languages))
    network = ByteNetwork.train(
        [examples[language] for language in languages], steps, seed
    )
    return LanguageModel(languages, network)


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` (0 to 1), predicted solely from each row's full text.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model
    has no languages. Ties are broken alphabetically. Rows are scored independently without a
    shuffle, so duplicates are preserved and empty input gives empty output. Other columns are
    preserved unless they have the same name as an added column.
    """
    prediction = _predict_language(docs.sparkSession, model, text_col)
    return docs.withColumns({name: prediction[name] for name in ("lang_pred", "score")})


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: list[str] | None = None,
    min_score: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows, unchanged, whose text is in ``languages`` (default: all model languages).

    Drops texts that have no letters or whose top language scores below ``min_score``. A model with
    no languages cannot score texts, so in that case only texts with no letters are dropped.
    """
    if not model.languages:
        return docs.filter(col(text_col).rlike(LETTER_PATTERN))
    prediction = _predict_language(docs.sparkSession, model, text_col)
    allowed_languages = list(model.languages if languages is None else languages)
    return docs.filter(
        prediction["lang_pred"].isin(allowed_languages)
        & (prediction["score"] >= min_score)
    )


def _predict_language(
    spark: SparkSession, model: LanguageModel, text_col: str
) -> Column:
    broadcast_model = spark.sparkContext.broadcast(model)
    result_type = "struct<lang_pred: string, score: double>"
    return map_texts(
        lambda texts: broadcast_model.value.predict(texts), text_col, result_type
    )
