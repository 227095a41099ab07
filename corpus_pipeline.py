"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the table directory.
Every stage except the last returns the ``documents`` schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from starword.llm.cli import main
from starword.llm.language import filter_by_language, train_language_model
from starword.llm.mixing import assign_cyclic_weights, mix_documents
from starword.llm.near_duplicates import drop_near_duplicates
from starword.llm.personal_data import mask_personal_data
from starword.llm.queries import MAX_EPOCHS, WEIGHT_CYCLE, packing_manifest, read_table
from starword.runtime.scratch import materialize_to_parquet
from starword.runtime.sizing import repartition_small_input

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents identified as one of the languages learned from the labelled documents.

    Drops texts that are null, contain no letters or match no single language. A null ``lang`` alone
    does not drop a row. If no document is labelled, only texts without letters are dropped.
    """
    docs = docs.select(*COLUMNS)
    return filter_by_language(repartition_small_input(docs), train_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents sharing 80% of their 5-word shingles, keeping the smallest id.

    Duplicate rows collapse to one. Texts without words never match other texts and are kept.
    """
    return drop_near_duplicates(docs.select(*COLUMNS))


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Mask PII with placeholders such as ``<EMAIL>``. Keeps all rows and preserves nulls."""
    return _recompute_n_chars(mask_personal_data(docs.select(*COLUMNS)))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources with cyclic weights of 1, 2, 3, preserving the total word count.

    Each document appears zero to three times under the same id; those without words are dropped.
    At most one document per source is truncated. A null source sorts last.
    """
    docs = docs.select(*COLUMNS)
    weights = assign_cyclic_weights(docs, WEIGHT_CYCLE)
    return _recompute_n_chars(mix_documents(docs, weights, max_epochs=MAX_EPOCHS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign sequence positions to every row, including duplicates. Null text counts as empty."""
    return packing_manifest(docs)


STAGES = [
    ("language_id", filter_languages),
    ("near_dedup", remove_near_duplicates),
    ("personal_data", remove_personal_data),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each to Parquet in the shared directory.

    Columns outside the ``documents`` schema are dropped. Empty input yields an empty result.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir))
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long")).select(*COLUMNS)


if __name__ == "__main__":
    main({"run": run})
