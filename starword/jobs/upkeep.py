"""Jobs that update stored tables incrementally, one delivery (a named input batch) at a time.

Updates are idempotent: a table applies each delivery name once, so resubmitting a delivery, for
example after an interrupted run, is a no-op.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starword.operators.aggregates import mean_and_count
from starword.plans import merges
from starword.plans.rating_steps import movie_totals, filter_valid_ratings
from starword.plans.review_words import clean_review_tokens, word_counts
from starword.runtime.filesystem import join_path, require_inputs
from starword.runtime.scratch import materialize, materialize_to_parquet
from starword.sources import text_files
from starword.sources.dataset import FILE_SCHEMA, Dataset
from starword.sources.stored_tables import AppendTable, KeyedTable

# Step name for the initial backfill from historical data.
HISTORY = "history"


def catalog_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of all movies, each with its change type from the latest delivery."""
    schema = "movie_id bigint, title string, genres string, change_kind string"
    return KeyedTable(spark, path, schema, ("movie_id",))


def start_catalog(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Initialize the catalog table from a dataset's movies."""
    catalog = catalog_table(spark, table)
    movies = Dataset(spark, data_dir).movies
    catalog.replace(HISTORY, movies.withColumn("change_kind", lit("inserted")))
    return catalog.read()


def merge_catalog(
    spark: SparkSession, movie_file: str, table: str, delivery: str
) -> DataFrame:
    """Upsert a movie file into the catalog table. Rows are never deleted."""
    require_inputs(spark, movie_file)
    catalog = catalog_table(spark, table)
    updates = text_files.read_movies(spark, movie_file)
    catalog.replace(delivery, merges.merge_catalogs(catalog.read(), updates))
    return catalog.read()


def current_ratings_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table holding the latest rating per user and movie."""
    schema = "user_id bigint, movie_id bigint, rating double, ts bigint, source string"
    return KeyedTable(
        spark, path, schema, ("user_id", "movie_id"), merges.latest_ratings
    )


def start_current_ratings(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Initialize the table of latest ratings per user and movie from a dataset's ratings."""
    current_ratings = current_ratings_table(spark, table)
    historical_ratings = merges.rating_candidates(
        Dataset(spark, data_dir).ratings, merges.STORED
    )
    current_ratings.merge(HISTORY, historical_ratings)
    return current_ratings.read()


def merge_current_ratings(
    spark: SparkSession, rating_files: Sequence[str], table: str, delivery: str
) -> DataFrame:
    """Upsert rating files into the table of latest ratings per user and movie."""
    require_inputs(spark, *rating_files)
    current_ratings = current_ratings_table(spark, table)
    updates = merges.rating_candidates(
        text_files.read_ratings(spark, rating_files), merges.DELIVERED
    )
    current_ratings.merge(delivery, updates)
    return current_ratings.read()


def movie_totals_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of per-movie totals across all shards applied so far."""
    schema = (
        "movie_id bigint, total_ratings bigint, rating_sum double, avg_rating double, "
        "num_shards bigint, last_shard int"
    )
    return KeyedTable(spark, path, schema, ("movie_id",), merges.pooled_shard_totals)


def update_movie_totals(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Merge a dataset's unprocessed rating shards into the per-movie totals, in shard order.

    New files are detected by name, size and modification time, and are read once; processed files
    are not opened. All files of a shard must arrive together.
    """
    dataset = Dataset(spark, data_dir)
    totals = movie_totals_table(spark, table)
    processed_files = AppendTable(spark, join_path(table, "_files"), FILE_SCHEMA)
    source_files = dataset.files("ratings")
    new_files = materialize(
        source_files.join(processed_files.read(), source_files.columns, "left_anti")
    )
    if paths := [file.path for file in new_files.collect()]:
        ratings = filter_valid_ratings(dataset.table("ratings", paths))
        shard_totals = materialize_to_parquet(
            mean_and_count(ratings, ["shard", "movie_id"])
        )
        for (shard,) in (
            shard_totals.select("shard").distinct().orderBy("shard").collect()
        ):
            _merge_shard_totals(
                totals, shard_totals.filter(col("shard") == shard), shard
            )
        processed_files.append(uuid.uuid4().hex, new_files)
    return totals.read()


def merge_movie_totals(
    spark: SparkSession, rating_file: str, table: str, shard: int
) -> DataFrame:
    """Merge a rating file into the per-movie totals under the given shard number."""
    require_inputs(spark, rating_file)
    totals = movie_totals_table(spark, table)
    _merge_shard_totals(
        totals, movie_totals(text_files.read_ratings(spark, rating_file)), shard
    )
    return totals.read()


def word_counts_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of word counts per category, before and after the latest delivery."""
    schema = "category string, word string, freq_before bigint, freq bigint"
    return KeyedTable(spark, path, schema, ("category", "word"))


def start_word_counts(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Initialize the table of word counts per category from a dataset's reviews."""
    dataset = Dataset(spark, data_dir)
    return _merge_word_counts(
        word_counts_table(spark, table),
        HISTORY,
        dataset.review_texts,
        dataset.stopwords,
    )


def merge_word_counts(
    spark: SparkSession, review_file: str, stopword_file: str, table: str, delivery: str
) -> DataFrame:
    """Merge a review file into the stored word counts per category."""
    require_inputs(spark, review_file, stopword_file)
    reviews = text_files.read_reviews(spark, review_file)
    stopwords = text_files.read_stopwords(spark, stopword_file)
    return _merge_word_counts(
        word_counts_table(spark, table), delivery, reviews, stopwords
    )


def _merge_shard_totals(
    totals: KeyedTable, shard_totals: DataFrame, shard: int
) -> None:
    step = f"shard-{shard}"
    if not totals.has_applied(step):
        lineage_columns = {"num_shards": lit(1), "last_shard": lit(shard)}
        totals.merge(step, shard_totals.withColumns(lineage_columns))


def _merge_word_counts(
    table: KeyedTable, step: str, reviews: DataFrame, stopwords: DataFrame
) -> DataFrame:
    """Add the reviews' word counts to the stored counts without retokenizing earlier reviews."""
    words = clean_review_tokens(reviews.filter(col("id").isNotNull()), stopwords)
    table.replace(
        step, merges.added_word_counts(table.read(), word_counts(words, "category"))
    )
    return table.read()
