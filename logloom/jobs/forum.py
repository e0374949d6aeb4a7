"""Jobs that bin and summarize forum users, posts and comments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.times import parse_forum_time, utc_date
from logloom.jobs import Outcome
from logloom.operators import aggregates, forum
from logloom.operators.ordering import top_k
from logloom.operators.tagging import TagModel
from logloom.sinks import write_table
from logloom.sinks.bins import write_bins
from logloom.sinks.loads import read_loads, write_load_partition
from logloom.sinks.text import write_csv
from logloom.sources.datasets import read_forum
from logloom.storage import ScratchDirectory, scratch_scope


def _write_bins(
    rows: DataFrame, bin_column: str, output_path: str, tab_separated: bool = False
) -> Outcome:
    output_df = write_bins(rows, bin_column, output_path, tab_separated)
    return Outcome(
        output_df,
        report=aggregates.count_by(output_df, bin_column, bin_column, "row_count"),
    )


def _read_posts_and_users(
    spark: SparkSession, posts_path: str, users_path: str
) -> tuple[DataFrame, DataFrame]:
    return read_forum(spark, posts_path, "posts"), read_forum(
        spark, users_path, "users"
    )


def summarize_commenters(
    spark: SparkSession, input_path: str, output_path: str
) -> Outcome:
    """Write each commenter's first and last comment timestamps and comment count as TSV."""
    spans = forum.aggregate_comment_spans(
        forum.with_valid_date(read_forum(spark, input_path, "comments"))
    )
    return Outcome(write_csv(spans, output_path, separator="\t"))


def list_commenters(spark: SparkSession, input_path: str, output_path: str) -> Outcome:
    """Write the distinct user IDs of all commenters."""
    commenters = aggregates.distinct_values(
        read_forum(spark, input_path, "comments"), "user_id"
    )
    return Outcome(write_csv(commenters, output_path))


def average_comment_length(
    spark: SparkSession, input_path: str, output_path: str
) -> Outcome:
    """Write the comment count and mean comment length per hour of day as TSV."""
    hourly_means = forum.mean_comment_length(read_forum(spark, input_path, "comments"))
    return Outcome(write_csv(hourly_means, output_path, separator="\t"))


def median_comment_length(
    spark: SparkSession, input_path: str, output_path: str
) -> Outcome:
    """Write the exact median and the standard deviation of comment length per hour of day as TSV."""
    lengths = forum.extract_comment_lengths(read_forum(spark, input_path, "comments"))
    return Outcome(
        write_csv(
            aggregates.compute_median_stddev(lengths, *lengths.columns),
            output_path,
            separator="\t",
        )
    )


def count_users_by_state(spark: SparkSession, input_path: str) -> Outcome:
    """Report the number of users per US state, based on their location field."""
    counts = forum.count_by_state(read_forum(spark, input_path, "users"))
    return Outcome(counts, report=counts.orderBy("state"))


def top_users(
    spark: SparkSession, input_path: str, places: int = 10, keep_ties: bool = False
) -> Outcome:
    """Report the top users by reputation. Unless keep_ties is set, keep only the lowest user ID per reputation."""
    top_df = top_k(
        read_forum(spark, input_path, "users"),
        "reputation",
        "user_id",
        places,
        not keep_ties,
    )
    return Outcome(top_df, report=top_df)


def count_posts(spark: SparkSession, input_path: str, output_path: str) -> Outcome:
    """Write the post count per owner, along with the total post and owner counts, as TSV."""
    return Outcome(
        write_csv(
            forum.count_posts_by_owner(read_forum(spark, input_path, "posts")),
            output_path,
            separator="\t",
        )
    )


@scratch_scope()
def trace_replies(spark: SparkSession, input_path: str, output_path: str) -> Outcome:
    """Write each post's root question, if any, resolved by following its reply chain."""
    return Outcome(
        write_table(
            forum.resolve_question_roots(read_forum(spark, input_path, "posts")),
            output_path,
        )
    )


def summarize_tags(
    spark: SparkSession,
    posts_path: str,
    comments_path: str,
    users_path: str,
    output_path: str,
) -> Outcome:
    """Write question, answer and comment counts and the mean asker reputation per tag."""
    posts, users = _read_posts_and_users(spark, posts_path, users_path)
    comments = read_forum(spark, comments_path, "comments")
    return Outcome(
        write_table(
            forum.aggregate_activity_by_tag(posts, comments, users), output_path
        )
    )


@scratch_scope()
def rank_users(
    spark: SparkSession,
    posts_path: str,
    comments_path: str,
    users_path: str,
    output_path: str,
) -> Outcome:
    """Write a PageRank-style rank per user, based on responses to their posts from other highly ranked users."""
    posts, users = _read_posts_and_users(spark, posts_path, users_path)
    comments = read_forum(spark, comments_path, "comments")
    return Outcome(write_table(forum.rank_users(posts, comments, users), output_path))


def average_reputation(
    spark: SparkSession, input_path: str, output_path: str
) -> Outcome:
    """Write the count of users with a non-null reputation and their mean reputation as TSV."""
    summary = read_forum(spark, input_path, "users").agg(*forum.reputation_aggregates())
    output_df = write_csv(summary, output_path, separator="\t")
    return Outcome(output_df, report=output_df)


def bin_by_activity(
    spark: SparkSession, posts_path: str, users_path: str, output_path: str
) -> Outcome:
    """Write user, post count and reputation as TSV, partitioned by whether the post count is below the mean."""
    owners = forum.bin_by_activity(
        *_read_posts_and_users(spark, posts_path, users_path)
    )
    return _write_bins(owners, "bin_name", output_path, tab_separated=True)


def compare_activity_bins(
    spark: SparkSession,
    posts_path: str,
    users_path: str,
    below_output: str,
    above_output: str,
) -> Outcome:
    """Write the mean reputation separately for users with a below-average post count and for the rest."""
    owners = forum.bin_by_activity(
        *_read_posts_and_users(spark, posts_path, users_path)
    )
    summary = owners.groupBy("bin_name").agg(
        F.count("*").alias("user_count"), *forum.reputation_aggregates()
    )
    with ScratchDirectory(spark) as scratch:
        materialized_df = scratch.keep(summary)
        below_df = write_csv(
            materialized_df.filter(F.col("bin_name") == forum.BELOW_AVERAGE),
            below_output,
            separator="\t",
        )
        above_df = write_csv(
            materialized_df.filter(F.col("bin_name") == forum.ABOVE_AVERAGE),
            above_output,
            separator="\t",
        )
    output_df = below_df.union(above_df)
    return Outcome(output_df, report=output_df)


def bin_by_reputation(
    spark: SparkSession,
    posts_path: str,
    users_path: str,
    output_path: str,
    threshold: int = 5000,
) -> Outcome:
    """Write user, reputation and post count as TSV, partitioned by whether the reputation is below the threshold."""
    owners = forum.bin_by_reputation(
        *_read_posts_and_users(spark, posts_path, users_path), threshold
    )
    return _write_bins(owners, "bin_name", output_path, tab_separated=True)


def bin_by_tags(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    tags: Sequence[str] = forum.WATCHED_TAGS,
    keywords: Sequence[str] = forum.WATCHED_KEYWORDS,
) -> Outcome:
    """Write full posts as Parquet, with one partition per watched tag and one per keyword matched in the body."""
    return _write_bins(
        forum.bin_by_tags(read_forum(spark, input_path, "posts"), tags, keywords),
        "bin_name",
        output_path,
    )


def partition_users(spark: SparkSession, input_path: str, output_path: str) -> Outcome:
    """Write users as Parquet, partitioned by last access year. Users without a valid date are dropped."""
    access_year = F.year(utc_date(parse_forum_time("last_access_date")))
    users = read_forum(spark, input_path, "users").withColumn(
        "access_year", access_year
    )
    return _write_bins(users.dropna(subset="access_year"), "access_year", output_path)


def add_length_histograms(
    spark: SparkSession, input_path: str, histograms_path: str, load: str
) -> Outcome:
    """Write hourly comment length histograms to a load's partition, and return statistics across all loads.

    The median and standard deviation are exact and do not require rescanning earlier comments. Rerunning a load
    overwrites its histograms.
    """
    columns = ("hour_of_day", "text_length")
    new_histograms = aggregates.build_histogram(
        forum.extract_comment_lengths(read_forum(spark, input_path, "comments")),
        *columns,
    )
    write_load_partition(new_histograms, histograms_path, load)
    merged_histograms = aggregates.merge_histograms(
        read_loads(spark, histograms_path, new_histograms.schema), *columns
    )
    statistics = aggregates.summarize_histograms(merged_histograms, *columns)
    return Outcome(
        statistics, report=statistics.drop("histogram").orderBy("hour_of_day")
    )


def train_tag_model(
    spark: SparkSession,
    posts_path: str,
    model_path: str,
    tags: Sequence[str] = forum.WATCHED_TAGS,
) -> Outcome:
    """Train and save a tag classifier on the bodies of tagged questions, holding out every fifth question.

    The result has the saved model's predicted probability per question and tag, with the true label where known.
    """
    questions = forum.split_questions(read_forum(spark, posts_path, "posts"))
    model = TagModel.train(
        questions.filter(F.col("data_split") == "train"),
        "body",
        "labels",
        tags,
        model_path,
    )
    has_tag = F.when(
        F.col("data_split") != "untagged", F.array_contains("labels", F.col("tag"))
    )
    predictions = model.score(questions, "body")
    return Outcome(
        predictions.select(
            "post_id", "tag", "data_split", has_tag.alias("has_tag"), "probability"
        )
    )


def route_untagged(
    spark: SparkSession,
    posts_path: str,
    model_path: str,
    output_path: str,
    min_probability: float = 0.5,
) -> Outcome:
    """Write untagged questions to the Parquet partition of each tag a saved model scores at or above min_probability."""
    posts = read_forum(spark, posts_path, "posts")
    untagged_df = (
        forum.split_questions(posts)
        .filter(F.col("data_split") == "untagged")
        .select("post_id", "body")
    )
    predictions = (
        TagModel.load(spark, model_path)
        .score(untagged_df, "body")
        .filter(F.col("probability") >= min_probability)
    )
    bin_assignments = predictions.select(
        "post_id", "probability", F.concat("tag", F.lit("-tag")).alias("bin_name")
    )
    return _write_bins(posts.join(bin_assignments, "post_id"), "bin_name", output_path)
