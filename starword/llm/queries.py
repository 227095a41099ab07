"""Queries that run the corpus operators with production settings on a directory of Parquet tables.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id, url)
and ``embeddings`` (vec_id, embedding). Tokenizer files are loaded from ``$TOKENIZER_DIR``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from starword.llm import personal_data, secret_scan
from starword.llm.fingerprints import with_fingerprints
from starword.llm.language import identify_languages, train_language_model
from starword.llm.mixing import allocate_tokens, assign_cyclic_weights, word_count
from starword.llm.near_duplicates import near_duplicate_groups
from starword.llm.neighbours import nearest_neighbours
from starword.llm.packing import pack_pieces, tokenize_pieces
from starword.llm.shingles import SimilarityConfig
from starword.llm.token_counts import count_tokens
from starword.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from starword.runtime.filesystem import join_path
from starword.runtime.scratch import materialize_to_parquet
from starword.runtime.sizing import repartition_small_input

WEIGHT_CYCLE = (1, 2, 3)
MAX_EPOCHS = 3
COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
PACKING_TOKENIZER = "word_bpe_49k.json"
END_ID = 1
SEQUENCE_TOKENS = 4096
URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(join_path(str(data_dir), f"{table_name}.parquet"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the word count allocated to each document, with source weights cycling 1, 2, 3."""
    docs = read_table(spark, sf_dir, "documents")
    sizes_df = materialize_to_parquet(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    mix_df = allocate_tokens(
        sizes_df, assign_cyclic_weights(sizes_df, WEIGHT_CYCLE), max_epochs=MAX_EPOCHS
    )
    return mix_df.select("doc_id", "size", "source_size", "target", "taken", "source")


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the token limit."""
    return count_tokens(_read_texts(spark, sf_dir), COUNTING_TOKENIZER).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secret spans in text order, with counts and a checksum."""
    findings_df = secret_scan.find_secrets(_read_texts(spark, sf_dir))
    return _build_span_report(findings_df, secret_scan.BASE_KINDS)


def personal_data_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's personal data spans ordered by kind, with counts and a checksum."""
    findings_df = personal_data.find_personal_data(_read_texts(spark, sf_dir))
    spans_by_kind = concat(
        *[_filter_spans_by_kind(kind) for kind in personal_data.KINDS]
    )
    return _build_span_report(
        findings_df.withColumn("spans", spans_by_kind), personal_data.BASE_KINDS
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's placement in the training sequences; see ``packing_manifest``."""
    return packing_manifest(_read_texts(spark, sf_dir))


def packing_manifest(docs: DataFrame) -> DataFrame:
    """Return each piece's sequence id and offset, with its token ids replaced by a checksum."""
    pieces = tokenize_pieces(docs, PACKING_TOKENIZER, END_ID, SEQUENCE_TOKENS)
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate group at a Jaccard similarity threshold of 85%."""
    return near_duplicate_groups(
        _read_texts(spark, sf_dir), SimilarityConfig(percent=85)
    )


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a fingerprint for each document that can identify it after edits."""
    return with_fingerprints(_read_texts(spark, sf_dir)).drop("text")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, training on two thirds and holding out the rest."""
    is_held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)
    model = train_language_model(
        read_table(spark, sf_dir, "documents").filter(~is_held_out)
    )
    predictions_df = identify_languages(_read_texts(spark, sf_dir), model)
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, by rule or by similarity to rule-matched pages."""
    classified_df = classify_urls(
        read_table(spark, sf_dir, "pages").select("page_id", "url"), URL_RULES
    )
    return classified_df.select("page_id", "host", "path", "rule", "verdict", "score")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten nearest neighbours of each embedding whose id is divisible by 100."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(col("vec_id") % 100 == 0), k=10)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def _filter_spans_by_kind(*kinds: str) -> Column:
    return F.filter("spans", lambda span: span["kind"].isin(*kinds))


def _build_span_report(
    findings_df: DataFrame, base_kinds: tuple[str, ...]
) -> DataFrame:
    def serialize_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    return findings_df.select(
        "doc_id",
        *[
            size(_filter_spans_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(serialize_spans(_filter_spans_by_kind(*base_kinds)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(col("spans")).alias("spans"),
    )
