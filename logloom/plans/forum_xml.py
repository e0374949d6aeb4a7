"""Queries that ingest the forum's XML exports and write XML output."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom import schemas
from logloom.jobs import forum_xml as jobs
from logloom.operators.nesting import merge_pages
from logloom.plans import sql_terms as sql
from logloom.plans.workspace import Workspace, with_file_id

SEED = 42


def _number(name: str, kind: str = "BIGINT") -> str:
    return sql.parse_integer(sql.xml_attribute(name), kind)


def _feed_rows_sql(feed: str, columns: str) -> str:
    return f"""(
    SELECT file_id, line_no, feed, {_number("Id")} AS row_id, {columns}
    FROM {sql.XML_ROWS} JOIN log_files USING (file_id) WHERE feed = '{feed}'
    )"""


def _latest_per_key_sql(rows: str, key: str) -> str:
    return f"""(
    SELECT row_id AS {key}, * EXCLUDE (file_id, line_no, feed, row_id) FROM {rows} WHERE row_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY file_id DESC, line_no DESC) = 1
    )"""


_USER_ROWS = _feed_rows_sql(
    "users",
    f"""{_number("Reputation", "INT")} AS reputation, {sql.xml_attribute("Location")} AS user_location,
    {sql.xml_attribute("LastAccessDate")} AS last_access_date""",
)
_POST_ROWS = _feed_rows_sql(
    "posts",
    f"""{_number("PostTypeId", "INT")} AS post_type_id, {_number("ParentId")} AS parent_id,
    {_number("OwnerUserId")} AS owner_user_id, {sql.xml_attribute("Body")} AS body, {sql.xml_attribute("Tags")} AS tags""",
)
_COMMENT_ROWS = _feed_rows_sql(
    "comments",
    f"""{_number("PostId")} AS post_id, {_number("Score", "INT")} AS score, {sql.xml_attribute("Text")} AS comment_text,
    {sql.xml_attribute("CreationDate")} AS creation_date, {_number("UserId")} AS user_id""",
)


def forum_xml_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the XML exports of users, posts and comments into typed tables and union them by column name."""
    workspace = Workspace(spark, data_dir)
    tables = []
    for feed, landing_dir in zip(
        schemas.FORUM_FEEDS,
        workspace.restore_feeds("forum_lines", *schemas.FORUM_FEEDS),
    ):
        table = jobs.ingest_forum(spark, feed, landing_dir, workspace.folder(feed)).rows
        tables.append(
            table.withColumnRenamed(table.columns[0], "row_id").select(
                F.lit(feed).alias("feed"), "*"
            )
        )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tables)


FORUM_XML_INGEST_SQL = f"""
SELECT * EXCLUDE (file_id, line_no) REPLACE (
    {sql.parse_forum_time("last_access_date")} AS last_access_date, {sql.parse_forum_time("creation_date")} AS creation_date
)
FROM (FROM {_USER_ROWS} UNION ALL BY NAME FROM {_POST_ROWS} UNION ALL BY NAME FROM {_COMMENT_ROWS})
"""


def forum_xml_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the row attributes of each XML export without a predefined schema."""
    return with_file_id(
        jobs.profile_attributes(
            spark, Workspace(spark, data_dir).restore("forum_lines")
        ).rows
    )


FORUM_XML_ATTRIBUTES_SQL = f"""
SELECT file_id, attribute_name, count(*) AS row_count, count(*) FILTER (text = '') AS empty_count,
    count(DISTINCT text) AS distinct_values, max(length(text))::INT AS max_length
FROM (SELECT file_id, unnest(names) AS attribute_name, unnest(texts) AS text FROM {sql.XML_ROWS})
GROUP BY file_id, attribute_name
"""


def forum_users_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the newer XML exports into the user table, labeling each user as inserted, updated or kept."""
    workspace = Workspace(spark, data_dir)
    (exports_dir,) = workspace.restore_feeds("forum_lines", "users", in_order=True)
    return jobs.upsert_users(
        spark, exports_dir, workspace.folder("users"), workspace.input("forum_users")
    ).rows


FORUM_USERS_UPSERT_SQL = f"""
WITH changes AS {_latest_per_key_sql(_USER_ROWS, "user_id")}
SELECT *, if(user_id IN (SELECT user_id FROM forum_users), 'updated', 'inserted') AS change_kind FROM changes
UNION ALL
SELECT *, 'kept' FROM forum_users ANTI JOIN changes USING (user_id)
"""


def comments_xml_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the comments as one XML element per line and read them back."""
    workspace = Workspace(spark, data_dir)
    return jobs.export_comments(
        spark, workspace.input("forum_comments"), workspace.folder()
    ).rows


COMMENTS_XML_EXPORT_SQL = f"""
SELECT * REPLACE (
    regexp_replace(comment_text, '[{sql.FORBIDDEN_XML_CHARS}]', chr(65533), 'g') AS comment_text,
    regexp_replace(creation_date, '[{sql.FORBIDDEN_XML_CHARS}]', chr(65533), 'g') AS creation_date
) FROM forum_comments
"""


def comments_anonymize_and_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Produce an anonymized, shuffled copy of the comments and a separate list of distinct commenters in one scan."""
    workspace = Workspace(spark, data_dir)
    return jobs.anonymize_comments(
        spark, workspace.input("forum_comments"), workspace.folder(), SEED
    ).rows


COMMENTS_ANONYMIZE_AND_DISTINCT_SQL = f"""
SELECT 'anonymize' AS output_name, post_id, score, comment_text,
    ({sql.parse_forum_time("creation_date")})::DATE AS creation_day
FROM forum_comments
UNION ALL BY NAME
SELECT DISTINCT 'distinct' AS output_name, user_id FROM forum_comments WHERE user_id IS NOT NULL
"""


def random_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate ten random comments per forum user from the watch words and write them as XML rows for load testing."""
    workspace = Workspace(spark, data_dir)
    user_count = workspace.table("forum_users").count()
    return jobs.write_random_comments(
        spark, 10, user_count, workspace.input("watch_words"), workspace.folder(), SEED
    ).rows


def posts_with_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nest comments under their posts, write one XML document per post and return the nested rows."""
    workspace = Workspace(spark, data_dir)
    pages = jobs.nest_comments(
        spark,
        workspace.input("forum_posts"),
        workspace.input("forum_comments"),
        workspace.folder(),
    ).rows
    return merge_pages(pages, "comments")


_COMMENT = "struct_pack(comment_id, score, comment_text, creation_date, user_id)"
POSTS_WITH_COMMENTS_SQL = f"""
SELECT * REPLACE (coalesce(comments, []) AS comments) FROM forum_posts LEFT JOIN (
    SELECT post_id, list({_COMMENT} ORDER BY comment_id) AS comments FROM forum_comments GROUP BY post_id
) USING (post_id)
"""


def post_comment_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nest each post's comments in pages of twenty to bound row, XML line and task size for large posts."""
    workspace = Workspace(spark, data_dir)
    input_paths = workspace.input("forum_posts"), workspace.input("forum_comments")
    return jobs.nest_comments(
        spark, *input_paths, workspace.folder(), page_size=20, paged=True
    ).rows


POST_COMMENT_PAGES_SQL = f"""
WITH numbered AS (
    SELECT *, (row_number() OVER (PARTITION BY post_id ORDER BY comment_id) - 1) // 20 + 1 AS page FROM forum_comments
), pages AS (
    SELECT post_id, page, list({_COMMENT} ORDER BY comment_id) AS comments FROM numbered GROUP BY post_id, page
)
SELECT forum_posts.*, coalesce(page, 1) AS page_no, count(*) OVER (PARTITION BY post_id) AS page_count,
    coalesce(comments, []) AS comments
FROM forum_posts LEFT JOIN pages USING (post_id)
"""


def question_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one XML thread per question, containing its answers and the comment IDs of both."""
    workspace = Workspace(spark, data_dir)
    return _build_threads(
        workspace, workspace.input("forum_posts"), workspace.input("forum_comments")
    )


def _build_threads(workspace: Workspace, posts: str, comments: str) -> DataFrame:
    return jobs.build_threads(
        workspace.spark,
        posts,
        comments,
        workspace.folder("posts"),
        workspace.folder("threads"),
    ).rows


def _threads_sql(posts: str, comments: str) -> str:
    return f"""
    WITH commented AS (
        SELECT * REPLACE (coalesce(comment_ids, []) AS comment_ids) FROM {posts} LEFT JOIN (
            SELECT post_id, list(comment_id ORDER BY comment_id) AS comment_ids FROM {comments} GROUP BY post_id
        ) USING (post_id)
    ), replies AS (
        SELECT parent_id AS question,
            list(struct_pack(post_id, owner_user_id, body, comment_ids) ORDER BY post_id) AS answers
        FROM commented WHERE post_type_id <> 1 GROUP BY parent_id
    )
    SELECT post_id, owner_user_id, body, tags, comment_ids, coalesce(answers, []) AS answers
    FROM commented LEFT JOIN replies ON question = post_id WHERE post_type_id = 1
    """


QUESTION_THREADS_SQL = _threads_sql("forum_posts", "forum_comments")


def threads_from_xml_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build question threads directly from the raw XML exports of posts and comments."""
    workspace = Workspace(spark, data_dir)
    return _build_threads(
        workspace,
        *workspace.restore_feeds("forum_lines", "posts", "comments", in_order=True),
    )


THREADS_FROM_XML_EXPORT_SQL = _threads_sql(
    _latest_per_key_sql(_POST_ROWS, "post_id"),
    f"(SELECT row_id AS comment_id, post_id FROM {_COMMENT_ROWS} WHERE row_id IS NOT NULL)",
)
