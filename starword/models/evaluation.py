"""Train/test splits and evaluation metrics.

Rows are held out by the last digit of their ids, so the split is deterministic, independent of the
partitioning, and does not need to be stored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    sqrt,
    substring,
    try_divide,
)

from starword.operators.joins import lookup_join


def split(df: DataFrame, is_held_out: Column) -> tuple[DataFrame, DataFrame]:
    """Split the rows into training and test sets."""
    return df.filter(~is_held_out), df.filter(is_held_out)


def is_held_out_pair() -> Column:
    """Hold out 10% of pairs across all users and movies: those whose ids share a last digit."""
    return _last_digit("user_id") == _last_digit("movie_id")


def is_held_out_user() -> Column:
    """Hold out 10% of users to simulate cold-start users."""
    return _last_digit("user_id") == "0"


def is_held_out_review() -> Column:
    """Hold out 20% of reviews, each with all its annotations."""
    return _last_digit("id").isin("0", "5")


def rating_errors(predictions: DataFrame, training: DataFrame) -> DataFrame:
    """Compute the RMSE of the model and of a baseline that predicts each movie's training mean."""
    movie_means = training.groupBy("movie_id").agg(avg("rating").alias("movie_mean"))
    baseline = coalesce("movie_mean", training.agg(avg("rating")).scalar())
    with_means = lookup_join(predictions, movie_means, ["movie_id"], "left")
    with_baseline = with_means.withColumn("baseline", baseline)

    def rmse(prediction_col: str) -> Column:
        return sqrt(avg((col(prediction_col) - col("actual_rating")) ** 2))

    return with_baseline.agg(
        count("*").alias("held_out_pairs"),
        rmse("predicted_rating").alias("model_rmse"),
        rmse("baseline").alias("baseline_rmse"),
    )


def recommendation_hits(
    model: DataFrame, baseline: DataFrame, held_out: DataFrame
) -> DataFrame:
    """Count the held-out pairs found in the model's and in the baseline's recommendations."""
    recommendations = model.withColumn("by_model", lit(True)).unionByName(
        baseline.withColumn("by_model", lit(False))
    )
    return recommendations.join(held_out, ["user_id", "movie_id"], "left_semi").agg(
        count_if("by_model").alias("model_hits"),
        count_if(~col("by_model")).alias("baseline_hits"),
    )


def sentiment_recall(predictions: DataFrame) -> DataFrame:
    """Compute the row count and recall for each true sentiment."""
    is_correct = col("sentiment") == col("predicted_sentiment")
    by_sentiment = predictions.dropna(subset="sentiment").groupBy("sentiment")
    return by_sentiment.agg(
        count("*").alias("held_out_rows"), avg(is_correct.cast("int")).alias("recall")
    )


def tag_scores(predictions: DataFrame) -> DataFrame:
    """Compute precision, recall and F1 for each aspect. Undefined metrics are null."""
    true_positives = count_if(col("actual") & col("predicted"))
    num_actual = count_if("actual")
    num_predicted = count_if("predicted")
    return predictions.groupBy("aspect").agg(
        try_divide(true_positives, num_predicted).alias("precision"),
        try_divide(true_positives, num_actual).alias("recall"),
        try_divide(2 * true_positives, num_actual + num_predicted).alias("f1"),
    )


def _last_digit(column: str) -> Column:
    return substring(col(column).cast("string"), -1, 1)
