"""Jobs that build serving tables from historical data: scorecard, inverted index and sketches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, lower, pmod, xxhash64

from starword.plans import estimates, rating_stats, retrieval
from starword.sources.dataset import Dataset
from starword.sources.sinks import write_table

# Number of word-hash partitions in the index. Changing it requires rebuilding the index.
INDEX_BUCKETS = 32
INDEX_SCHEMA = "word string, id string, freq bigint, positions array<int>, bucket int"


def movie_scorecard(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Write a wide table of each movie's mean rating overall, by gender and by age group."""
    dataset = Dataset(spark, data_dir).checked(["ratings", "users", "movies"], output)
    return write_table(
        rating_stats.movie_scorecard(dataset.ratings, dataset.users, dataset.movies),
        output,
    )


def genre_audience_sketches(
    spark: SparkSession, data_dir: str, output: str
) -> DataFrame:
    """Write distinct-user sketches per genre and year, mergeable over any range of years."""
    dataset = Dataset(spark, data_dir).checked(["ratings", "movies"], output)
    return write_table(
        estimates.genre_audience_sketches(dataset.ratings, dataset.movies), output
    )


def word_index(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Write an inverted index from each word to the reviews and positions where it occurs.

    The index is partitioned by word hash and sorted by word, so a lookup reads one partition and
    skips most of its data. Rebalancing splits buckets skewed by a common word into several files.
    """
    dataset = Dataset(spark, data_dir).checked(["reviews", "stopwords"], output)
    postings = retrieval.word_review_index(dataset.reviews, dataset.stopwords)
    bucketed = postings.withColumn("bucket", _word_bucket(col("word"))).hint(
        "rebalance", "bucket"
    )
    sorted_postings = bucketed.sortWithinPartitions("bucket", "word", "id")
    return write_table(sorted_postings, output, partition_by=["bucket"]).drop("bucket")


def find_word(spark: SparkSession, index_path: str, word: str) -> DataFrame:
    """Look up the reviews and positions of a word in a saved inverted index."""
    search_term = lower(lit(word))
    postings = spark.read.schema(INDEX_SCHEMA).parquet(index_path)
    bucket_postings = postings.filter(col("bucket") == _word_bucket(search_term)).drop(
        "bucket"
    )
    return bucket_postings.filter(col("word") == search_term)


def _word_bucket(word: Column) -> Column:
    return pmod(xxhash64(word), lit(INDEX_BUCKETS)).cast("int")
