"""Queries that summarize, bin and rank the forum's users, posts and comments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logloom.jobs import forum as jobs
from logloom.jobs import search
from logloom.operators import aggregates, forum, ordering, sketches
from logloom.plans import sql_terms as sql
from logloom.plans.workspace import Workspace
from logloom.sources.datasets import read_table

_LENGTH_STATISTICS = {"median": "median_length", "stddev": "stddev_length"}
_LENGTHS = f"""(
    SELECT hour({sql.parse_forum_time("creation_date")})::INT AS hour_of_day, length(comment_text)::INT AS text_length
    FROM forum_comments WHERE hour_of_day IS NOT NULL AND comment_text IS NOT NULL
)"""
_POST_COUNTS = """(
    SELECT owner_user_id AS user_id, count(*) AS post_count FROM forum_posts WHERE user_id IS NOT NULL GROUP BY ALL
)"""


def _read_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forum_users")


def _read_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forum_posts")


def _read_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forum_comments")


def user_comment_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each commenter's first and last comment timestamps and comment count."""
    return forum.aggregate_comment_spans(
        forum.with_valid_date(_read_comments(spark, data_dir))
    )


USER_COMMENT_SPAN_SQL = f"""
SELECT user_id, min(created) AS first_at, max(created) AS last_at, count(*) AS comment_count
FROM (SELECT user_id, {sql.parse_forum_time("creation_date")} AS created FROM forum_comments)
WHERE user_id IS NOT NULL AND created IS NOT NULL GROUP BY user_id
"""


def comment_length_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the comment count and mean comment length by hour of day."""
    return forum.mean_comment_length(_read_comments(spark, data_dir))


COMMENT_LENGTH_MEAN_SQL = f"""
SELECT hour_of_day, count(*) AS comment_count, avg(text_length) AS mean_length FROM {_LENGTHS} GROUP BY hour_of_day
"""


def comment_length_median_stddev(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and sample standard deviation of comment length by hour of day."""
    lengths = forum.extract_comment_lengths(_read_comments(spark, data_dir))
    return aggregates.compute_median_stddev(
        lengths, "hour_of_day", "text_length"
    ).withColumnsRenamed(_LENGTH_STATISTICS)


COMMENT_LENGTH_MEDIAN_STDDEV_SQL = f"""
SELECT hour_of_day, median(text_length) AS median_length, stddev_samp(text_length) AS stddev_length
FROM {_LENGTHS} GROUP BY hour_of_day
"""


def comment_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store mergeable histograms of comment length by hour of day and return them with their statistics."""
    workspace = Workspace(spark, data_dir)
    result = jobs.add_length_histograms(
        spark,
        workspace.input("forum_comments"),
        workspace.folder("histograms"),
        "archive",
    )
    return result.rows.withColumnsRenamed(_LENGTH_STATISTICS)


COMMENT_LENGTH_HISTOGRAM_SQL = f"""
WITH histograms AS (
    SELECT hour_of_day, list(struct_pack(text_length, frequency) ORDER BY text_length) AS histogram
    FROM (SELECT hour_of_day, text_length, count(*) AS frequency FROM {_LENGTHS} GROUP BY ALL) GROUP BY hour_of_day
)
SELECT * FROM histograms JOIN ({COMMENT_LENGTH_MEDIAN_STDDEV_SQL}) USING (hour_of_day)
"""


def approx_comment_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of comment length by hour of day."""
    lengths = forum.extract_comment_lengths(_read_comments(spark, data_dir))
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = sketches.approximate_quantiles(
        lengths, "hour_of_day", "text_length", quantiles
    )
    return estimates.withColumnRenamed("count", "comment_count")


def users_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users by the US state parsed from their free-text location."""
    return forum.count_by_state(_read_users(spark, data_dir))


USERS_BY_STATE_SQL = f"""
SELECT CASE WHEN coalesce(user_location, '') = '' THEN 'Null or Empty' ELSE coalesce([
        word FOR word IN regexp_split_to_array(upper(user_location), '[[:space:]]') IF word IN {tuple(forum.US_STATES)}
    ][1], 'Unknown') END AS state,
    count(*) AS user_count
FROM forum_users GROUP BY state
"""


def distinct_commenters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct IDs of users who have written a comment."""
    return aggregates.distinct_values(_read_comments(spark, data_dir), "user_id")


DISTINCT_COMMENTERS_SQL = (
    "SELECT DISTINCT user_id FROM forum_comments WHERE user_id IS NOT NULL"
)


def top_ten_reputations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one user for each of the ten highest distinct reputations, breaking ties by lowest user ID."""
    return ordering.top_k(_read_users(spark, data_dir), "reputation", "user_id", k=10)


TOP_TEN_REPUTATIONS_SQL = """
SELECT (dense_rank() OVER (ORDER BY reputation DESC))::INT AS place, * FROM forum_users WHERE reputation IS NOT NULL
QUALIFY place <= 10 AND user_id = min(user_id) OVER (PARTITION BY reputation)
"""


def posts_per_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts per owner, along with the total numbers of posts and owners."""
    return forum.count_posts_by_owner(_read_posts(spark, data_dir), "owner_user_id")


POSTS_PER_OWNER_SQL = f"""
SELECT user_id AS owner_user_id, post_count,
    (sum(post_count) OVER ())::BIGINT AS total_posts, count(*) OVER () AS total_owners
FROM {_POST_COUNTS}
"""


def mean_reputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of users with a non-null reputation and their mean reputation."""
    workspace = Workspace(spark, data_dir)
    return jobs.average_reputation(
        spark, workspace.input("forum_users"), workspace.folder()
    ).rows


MEAN_REPUTATION_SQL = "SELECT count(reputation) AS rated_users, avg(reputation) AS mean_reputation FROM forum_users"


def activity_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin post owners by post count: below the mean, or at or above it."""
    workspace = Workspace(spark, data_dir)
    return jobs.bin_by_activity(
        spark,
        workspace.input("forum_posts"),
        workspace.input("forum_users"),
        workspace.folder(),
    ).rows


ACTIVITY_BINS_SQL = f"""
SELECT user_id, post_count, reputation,
    CASE WHEN post_count < avg(post_count) OVER () THEN 'belowavg' ELSE 'aboveavg' END AS bin_name
FROM {_POST_COUNTS} LEFT JOIN forum_users USING (user_id)
"""


def activity_bin_reputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean reputation of post owners below the mean post count with those at or above it."""
    workspace = Workspace(spark, data_dir)
    input_paths = workspace.input("forum_posts"), workspace.input("forum_users")
    return jobs.compare_activity_bins(
        spark, *input_paths, workspace.folder("below"), workspace.folder("above")
    ).rows


ACTIVITY_BIN_REPUTATION_SQL = f"""
SELECT bin_name, count(*) AS user_count, count(reputation) AS rated_users, avg(reputation) AS mean_reputation
FROM ({ACTIVITY_BINS_SQL}) GROUP BY bin_name
"""


def reputation_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join users to their post counts and bin them at a reputation threshold of 5000."""
    workspace = Workspace(spark, data_dir)
    return jobs.bin_by_reputation(
        spark,
        workspace.input("forum_posts"),
        workspace.input("forum_users"),
        workspace.folder(),
    ).rows


REPUTATION_BINS_SQL = f"""
SELECT user_id, reputation, post_count, CASE WHEN reputation < 5000 THEN 'below5000' ELSE 'above5000' END AS bin_name
FROM forum_users JOIN {_POST_COUNTS} USING (user_id) WHERE reputation IS NOT NULL
"""


def tag_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route posts to one directory per watched tag plus one for a keyword, and return the post IDs in each."""
    workspace = Workspace(spark, data_dir)
    return jobs.bin_by_tags(
        spark, workspace.input("forum_posts"), workspace.folder()
    ).rows.select("bin_name", "post_id")


TAG_BINS_SQL = f"""
SELECT tag || '-tag' AS bin_name, post_id FROM (SELECT post_id, unnest({sql.TAG_LIST}) AS tag FROM forum_posts)
WHERE tag IN {forum.WATCHED_TAGS}
UNION ALL
SELECT 'hadoop-post', post_id FROM forum_posts WHERE contains(lower(body), 'hadoop')
"""


def users_by_access_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write users partitioned by year of last access and return the stored rows."""
    workspace = Workspace(spark, data_dir)
    return jobs.partition_users(
        spark, workspace.input("forum_users"), workspace.folder()
    ).rows


USERS_BY_ACCESS_YEAR_SQL = f"""
SELECT *, year({sql.parse_forum_time("last_access_date")})::INT AS access_year FROM forum_users WHERE access_year IS NOT NULL
"""


def tag_thread_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate question, answer and comment counts and mean asker reputation by tag."""
    return forum.aggregate_activity_by_tag(
        _read_posts(spark, data_dir),
        _read_comments(spark, data_dir),
        _read_users(spark, data_dir),
    )


TAG_THREAD_ACTIVITY_SQL = f"""
WITH members AS (
    SELECT post_id, post_type_id, CASE WHEN post_type_id = 1 THEN post_id ELSE parent_id END AS question
    FROM forum_posts WHERE post_type_id IS NOT NULL
), tagged AS (
    SELECT unnest({sql.TAG_LIST}) AS tag, reputation,
        (SELECT count(*) FROM members m WHERE question = q.post_id AND m.post_type_id <> 1) AS answers,
        (SELECT count(DISTINCT comment_id) FROM members JOIN forum_comments USING (post_id) WHERE question = q.post_id)
            AS comments
    FROM forum_posts q LEFT JOIN forum_users ON user_id = owner_user_id WHERE post_type_id = 1
)
SELECT tag, count(*) AS question_count, count(*) FILTER (answers = 0) AS unanswered_count,
    sum(answers)::BIGINT AS answer_count, sum(comments)::BIGINT AS comment_count,
    avg(reputation) AS mean_asker_reputation
FROM tagged WHERE tag <> '' GROUP BY tag
"""


def reply_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each post's root question by following parent links, flagging orphans and cycles."""
    return forum.resolve_question_roots(_read_posts(spark, data_dir))


REPLY_ROOTS_SQL = """
WITH RECURSIVE traced(post_id, outcome, root_id, depth) AS (
    SELECT post_id, if(post_type_id = 1, 'rooted', 'orphan'),
        if(post_type_id = 1, post_id, NULL), if(post_type_id = 1, 0, NULL)
    FROM forum_posts p WHERE post_type_id = 1 OR NOT EXISTS (FROM forum_posts WHERE post_id = p.parent_id)
    UNION ALL
    SELECT p.post_id, outcome, root_id, depth + 1
    FROM forum_posts p JOIN traced ON parent_id = traced.post_id WHERE post_type_id IS DISTINCT FROM 1
)
SELECT post_id, coalesce(outcome, 'loop') AS outcome, root_id, depth FROM forum_posts LEFT JOIN traced USING (post_id)
"""


def forum_user_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's weighted PageRank in the commenter-to-post-owner graph, along with their reputation."""
    return forum.rank_users(
        _read_posts(spark, data_dir),
        _read_comments(spark, data_dir),
        _read_users(spark, data_dir),
    )


FORUM_USER_RANK_SQL = """
WITH RECURSIVE links AS (
    SELECT user_id AS source, owner_user_id AS target, count(*) / sum(count(*)) OVER (PARTITION BY user_id) AS share
    FROM (SELECT DISTINCT * FROM forum_comments) JOIN forum_posts USING (post_id)
    WHERE user_id <> owner_user_id GROUP BY user_id, owner_user_id
), nodes AS (
    SELECT node, count(*) OVER () AS n FROM (SELECT source AS node FROM links UNION SELECT target FROM links)
), ranks(step, node, n, score) AS (
    SELECT 0, node, n, 1 / n FROM nodes
    UNION ALL
    SELECT step + 1, node, n, 0.15 / n + 0.85 * (coalesce(inflow, 0) + (
        SELECT coalesce(sum(score), 0) FROM ranks WHERE node NOT IN (SELECT source FROM links)
    ) / n)
    FROM ranks LEFT JOIN (
        SELECT target AS node, sum(score * share) AS inflow FROM ranks JOIN links ON source = ranks.node GROUP BY target
    ) USING (node)
    WHERE step < 20
)
SELECT node AS user_id, score AS rank_score, reputation
FROM ranks LEFT JOIN forum_users ON forum_users.user_id = node WHERE step = 20
"""


def question_tag_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on tagged questions and predict the probability of each watched tag for every question."""
    workspace = Workspace(spark, data_dir)
    return jobs.train_tag_model(
        spark, workspace.input("forum_posts"), workspace.folder("model")
    ).rows


def untagged_question_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify untagged questions by their text with the saved model and route them to per-tag directories."""
    workspace = Workspace(spark, data_dir)
    posts_path = workspace.input("forum_posts")
    model_dir = workspace.folder("model")
    jobs.train_tag_model(spark, posts_path, model_dir)
    return jobs.route_untagged(
        spark, posts_path, model_dir, workspace.folder()
    ).rows.select("bin_name", "post_id", "probability")


def post_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten posts by BM25 score for each watch list entry, using a stored inverted index."""
    workspace = Workspace(spark, data_dir)
    index_dir = workspace.folder("index")
    search.index_posts(spark, workspace.input("forum_posts"), index_dir)
    return search.search_posts(
        spark, index_dir, workspace.input("watch_words"), workspace.folder()
    ).rows


POST_SEARCH_SQL = r"""
WITH posts AS (
    SELECT post_id, regexp_extract_all(body, '[\pL\pM\pN]+') AS words FROM forum_posts WHERE len(words) > 0
), postings AS (
    SELECT post_id, size, lower(word) AS word, count(*) AS f, count(*) OVER (PARTITION BY lower(word)) AS n
    FROM (SELECT post_id, len(words) AS size, unnest(words) AS word FROM posts) GROUP BY post_id, size, lower(word)
), asked AS (
    SELECT DISTINCT word AS search_text, lower(unnest(regexp_extract_all(word, '[\pL\pM\pN]+'))) AS word
    FROM watch_words
), finds AS (
    SELECT search_text, post_id, sum(
        ln(1 + ((SELECT count(*) FROM posts) - n + 0.5) / (n + 0.5))
        * 2.2 * f / (f + 0.3 + 0.9 * size / (SELECT avg(len(words)) FROM posts))
    ) AS relevance
    FROM asked JOIN postings USING (word) GROUP BY search_text, post_id
)
SELECT search_text, row_number() OVER (own ORDER BY round(relevance, 9) DESC, post_id)::INT AS place, post_id,
    relevance, count(*) OVER own AS hit_count
FROM finds WINDOW own AS (PARTITION BY search_text) QUALIFY place <= 10
"""
