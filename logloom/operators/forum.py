"""Reports over the forum's users, posts and comments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.functions import with_column_evaluated_once
from logloom.functions.text import parse_tags
from logloom.functions.times import parse_forum_time, utc_date, utc_hour
from logloom.operators import graphs
from logloom.operators.aggregates import (
    count_by,
    count_by_vocabulary,
    distinct_values,
    with_global_aggregates,
)
from logloom.operators.nesting import (
    PAGE_SIZE,
    merge_pages,
    nest_children,
    nest_in_pages,
)
from logloom.operators.skew import lookup_join
from logloom.schemas import QUESTION_POST_TYPE

# Postal abbreviations of the 50 US states.
US_STATES = (
    "AK AL AR AZ CA CO CT DE FL GA HI IA ID IL IN KS KY LA MA MD ME MI MN MO MS "
    "MT NC ND NE NH NJ NM NV NY OH OK OR PA RI SC SD TN TX UT VA VT WA WI WV WY"
).split()

# Default tags and post body keywords that each get their own bin.
WATCHED_TAGS = ("hadoop", "hive", "pig", "hbase")
WATCHED_KEYWORDS = ("hadoop",)

# Bin names for users whose post count is below the mean, and at or above it.
BELOW_AVERAGE = "belowavg"
ABOVE_AVERAGE = "aboveavg"


def is_question() -> Column:
    """Return true for questions, false for answers and null for posts without a type."""
    return F.col("post_type_id") == QUESTION_POST_TYPE


def thread_id() -> Column:
    """Return a post's thread id: ``post_id`` for a question and ``parent_id`` for an answer."""
    return F.when(is_question(), F.col("post_id")).when(
        ~is_question(), F.col("parent_id")
    )


def with_valid_date(comments: DataFrame) -> DataFrame:
    """Parse the creation date into a ``created_at`` timestamp and drop comments where it is invalid."""
    return with_column_evaluated_once(
        comments, "created_at", parse_forum_time("creation_date")
    ).dropna(subset="created_at")


def aggregate_comment_spans(dated_comments: DataFrame) -> DataFrame:
    """Compute each user's first and last ``created_at`` and comment count (batch or streaming)."""
    return (
        dated_comments.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
            F.count("*").alias("comment_count"),
        )
    )


def extract_comment_lengths(comments: DataFrame) -> DataFrame:
    """Return ``hour_of_day`` and ``text_length`` (in code points) for comments with non-null text and a valid date."""
    valid_comments = with_valid_date(comments.filter(F.col("comment_text").isNotNull()))
    return valid_comments.select(
        utc_hour("created_at").alias("hour_of_day"),
        F.length("comment_text").alias("text_length"),
    )


def mean_comment_length(comments: DataFrame) -> DataFrame:
    """Compute the comment count and mean comment length per hour of day."""
    by_hour = extract_comment_lengths(comments).groupBy("hour_of_day")
    return by_hour.agg(
        F.count("*").alias("comment_count"), F.avg("text_length").alias("mean_length")
    )


def anonymized_comments(comments: DataFrame) -> DataFrame:
    """Drop the comment and user ids and truncate the creation timestamp to a date."""
    with_day = comments.withColumn(
        "creation_day", utc_date(parse_forum_time("creation_date"))
    )
    return with_day.drop("comment_id", "user_id", "creation_date")


def count_by_state(users: DataFrame) -> DataFrame:
    """Count users per US ``state``, using the first state abbreviation found in their location."""
    return count_by_vocabulary(users, "user_location", US_STATES, "state", "user_count")


def reputation_aggregates() -> list[Column]:
    """Return aggregate expressions for the count and mean of non-null reputations."""
    return [
        F.count("reputation").alias("rated_users"),
        F.avg("reputation").alias("mean_reputation"),
    ]


def count_posts_by_owner(posts: DataFrame, owner_col: str = "user_id") -> DataFrame:
    """Compute each owner's ``post_count``, along with the global ``total_posts`` and ``total_owners``."""
    counts = count_by(posts, "owner_user_id", owner_col, "post_count")
    return with_global_aggregates(
        counts, total_posts=F.sum("post_count"), total_owners=F.count("*")
    )


def bin_by_activity(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Bin post owners by whether their post count is below the mean. Owners not in ``users`` get a null reputation."""
    is_below_mean = F.col("post_count").cast("decimal(19, 0)") * F.col(
        "total_owners"
    ) < F.col("total_posts")
    bin_name = F.when(is_below_mean, BELOW_AVERAGE).otherwise(ABOVE_AVERAGE)
    owners = count_posts_by_owner(posts).join(users, "user_id", "left")
    return owners.select(
        "user_id", "post_count", "reputation", bin_name.alias("bin_name")
    )


def bin_by_reputation(
    posts: DataFrame, users: DataFrame, threshold: int = 5000
) -> DataFrame:
    """Bin post owners with a non-null reputation by whether it is below ``threshold``, including their post count."""
    bin_name = F.when(F.col("reputation") < threshold, f"below{threshold}").otherwise(
        f"above{threshold}"
    )
    owners = users.filter(F.col("reputation").isNotNull()).join(
        count_posts_by_owner(posts), "user_id"
    )
    return owners.select(
        "user_id", "reputation", "post_count", bin_name.alias("bin_name")
    )


def bin_by_tags(
    posts: DataFrame,
    tags: Sequence[str] = WATCHED_TAGS,
    keywords: Sequence[str] = WATCHED_KEYWORDS,
) -> DataFrame:
    """Emit each post once per case-insensitive match, with ``bin_name`` ``<tag>-tag`` or ``<keyword>-post`` (body)."""
    conditions = {
        f"{tag.lower()}-tag": F.array_contains("_tags", tag.lower()) for tag in tags
    }
    conditions |= {
        f"{word.lower()}-post": F.lower("body").contains(word.lower())
        for word in keywords
    }
    bins = F.array(*[F.when(condition, name) for name, condition in conditions.items()])
    with_tags = with_column_evaluated_once(posts, "_tags", parse_tags("tags"))
    return with_tags.select(*posts.columns, F.explode(bins).alias("bin_name")).dropna(
        subset="bin_name"
    )


def with_comments(
    posts: DataFrame, comments: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Nest each post's ``comments`` in an array sorted by id. Posts with many comments span multiple pages."""
    return nest_in_pages(posts, comments, "post_id", "post_id", "comments", page_size)


def build_thread_outlines(pages: DataFrame) -> DataFrame:
    """Turn :func:`with_comments` output into one row per question with its ``answers`` and the ``comment_ids`` of both."""
    posts = merge_pages(
        pages.withColumn("comment_ids", F.col("comments.comment_id")).drop("comments"),
        "comment_ids",
    )
    questions = posts.filter(is_question()).select(
        "post_id", "owner_user_id", "body", "tags", "comment_ids"
    )
    answers = posts.filter(~is_question()).select(
        "parent_id", "post_id", "owner_user_id", "body", "comment_ids"
    )
    return nest_children(questions, answers, "post_id", "parent_id", "answers")


def resolve_question_roots(posts: DataFrame) -> DataFrame:
    """Traverse each post's parent chain, returning the ``outcome`` and, if found, the root question and depth."""
    nodes = posts.select("post_id", "parent_id", is_question()).toDF(
        "node", "parent", "is_root"
    )
    resolved = graphs.find_roots(nodes).toDF("post_id", "outcome", "root_id", "depth")
    return resolved.withColumn("depth", F.col("depth").cast("int"))


def aggregate_activity_by_tag(
    posts: DataFrame, comments: DataFrame, users: DataFrame
) -> DataFrame:
    """Count questions, unanswered questions, answers and distinct comments per tag, with the mean asker reputation.

    Comments are pre-aggregated per post, and posts per thread, so that large threads do not skew the joins.
    """
    comment_counts = count_by(
        distinct_values(comments, "comment_id", "post_id"),
        "post_id",
        "post_id",
        "comments",
    )
    thread_counts = (
        posts.join(comment_counts, "post_id", "left")
        .groupBy(thread_id().alias("post_id"))
        .agg(
            F.count_if(~is_question()).alias("answers"),
            F.sum(F.coalesce("comments", F.lit(0))).alias("comments"),
        )
    )
    questions = posts.filter(is_question()).join(thread_counts, "post_id")
    return (
        lookup_join(questions, users, F.col("owner_user_id") == F.col("user_id"))
        .withColumn("tag", F.explode(parse_tags("tags")))
        .groupBy("tag")
        .agg(
            F.count("*").alias("question_count"),
            F.count_if(F.col("answers") == 0).alias("unanswered_count"),
            F.sum("answers").alias("answer_count"),
            F.sum("comments").alias("comment_count"),
            F.avg("reputation").alias("mean_asker_reputation"),
        )
    )


def rank_users(
    posts: DataFrame, comments: DataFrame, users: DataFrame, iterations: int = 20
) -> DataFrame:
    """Run PageRank on the commenter-to-post-owner graph and return each user's ``rank_score`` and reputation."""
    comment_counts = (
        distinct_values(comments, "comment_id", "post_id", "user_id")
        .groupBy("post_id", "user_id")
        .count()
    )
    edges = (
        lookup_join(
            comment_counts, posts.select("post_id", "owner_user_id"), "post_id", "inner"
        )
        .filter(F.col("user_id") != F.col("owner_user_id"))
        .groupBy(
            F.col("user_id").alias("source"), F.col("owner_user_id").alias("target")
        )
        .agg(F.sum("count").alias("weight"))
    )
    scores = graphs.page_rank(edges, iterations).toDF("user_id", "rank_score")
    return scores.join(users.select("user_id", "reputation"), "user_id", "left")


def split_questions(posts: DataFrame, test_every: int = 5) -> DataFrame:
    """Return questions with ``labels`` and a ``data_split``: untagged, test (id divisible by ``test_every``) or train."""
    split = (
        F.when(F.coalesce("tags", F.lit("")) == "", "untagged")
        .when(F.col("post_id") % test_every == 0, "test")
        .otherwise("train")
    )
    questions = posts.filter(is_question())
    return questions.select(
        "post_id", "body", parse_tags("tags").alias("labels"), split.alias("data_split")
    )
