"""Write forum data as XML with one element per line and no XML declaration.

Comments are sorted and rendered in parallel, page by page. Spark's text writer treats a line as one value, so a single
task then concatenates all pages of a large post or thread, and that task's memory limits the document size. To avoid
this limit, ``paged`` output writes each page on its own line, so that task memory does not grow with post size.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.functions.xml import (
    encode_attribute_value,
    closing_tag,
    empty_element,
    opening_tag,
)
from logloom.operators.forum import is_question, thread_id
from logloom.operators.nesting import PAGE_SIZE
from logloom.operators.skew import broadcast_if_small
from logloom.schemas import FORUM_ATTRIBUTES, FORUM_FEEDS
from logloom.sinks.text import write_lines


def write_xml_rows(
    df: DataFrame,
    path: str,
    attribute_names: Mapping[str, str] | None = None,
    tag: str = "row",
) -> None:
    """Write each row as an element with one attribute per column, optionally renamed through ``attribute_names``."""
    name_mapping = attribute_names or {}
    attributes = {
        name_mapping.get(field.name, field.name): encode_attribute_value(
            field.name, field.dataType
        )
        for field in df.schema
    }
    write_lines(df, empty_element(tag, attributes), path)


def _build_attributes(record: Column, feed: str) -> dict[str, Column]:
    name_mapping = FORUM_ATTRIBUTES[feed]
    return {
        name_mapping[field.name]: encode_attribute_value(
            record[field.name], field.dataType
        )
        for field in FORUM_FEEDS[feed]
    }


def _build_opening_tag(tag: Column, paged: bool = False) -> Column:
    page_attributes = (
        {"Page": F.col("page_no"), "Pages": F.col("page_count")} if paged else {}
    )
    post_attributes = _build_attributes(F.struct(*FORUM_FEEDS["posts"].names), "posts")
    return opening_tag(
        tag,
        post_attributes
        | {name: value.cast("string") for name, value in page_attributes.items()},
    )


def _build_comment_elements() -> Column:
    def render_comment(comment: Column) -> Column:
        return empty_element(
            "comments",
            _build_attributes(
                comment.withField("post_id", F.col("post_id")), "comments"
            ),
        )

    return F.transform("comments", render_comment)


def _render_page(tag: Column, end_tag: Column) -> Column:
    """Render one page of a post's comments, with the opening tag on the first page and ``end_tag`` on the last."""
    is_first = F.col("page_no") == 1
    is_last = F.col("page_no") == F.col("page_count")
    return F.concat_ws(
        "",
        F.when(is_first, _build_opening_tag(tag)),
        _build_comment_elements(),
        F.when(is_last, end_tag),
    ).alias("text")


def _concat_ordered_text(*sort_cols: str) -> Column:
    return F.concat_ws(
        "", F.sort_array(F.collect_list(F.struct(*sort_cols, "text")))["text"]
    )


def build_post_documents(pages_df: DataFrame, paged: bool = False) -> DataFrame:
    """Render each post from ``forum.with_comments`` into ``text``, as a ``post`` element with ``comments`` children.

    With ``paged``, each page is its own element with extra ``Page`` and ``Pages`` attributes, and there is no shuffle.
    Otherwise only multi-page posts are shuffled.
    """
    tag, end_tag = F.lit("post"), closing_tag("post")
    if paged:
        return pages_df.select(
            F.concat_ws(
                "", _build_opening_tag(tag, paged), _build_comment_elements(), end_tag
            ).alias("text")
        )
    rendered_df = pages_df.select(
        "post_id", "page_no", "page_count", _render_page(tag, end_tag)
    )
    multi_page_df = (
        rendered_df.filter(F.col("page_count") > 1)
        .groupBy("post_id")
        .agg(_concat_ordered_text("page_no").alias("text"))
    )
    return (
        rendered_df.filter(F.col("page_count") == 1)
        .select("text")
        .union(multi_page_df.select("text"))
    )


def build_thread_documents(
    pages_df: DataFrame, paged: bool = False, max_elements: int = PAGE_SIZE
) -> DataFrame:
    """Render each question from ``forum.with_comments`` as an element with an extra ``answers`` child per answer.

    With ``paged``, threads with more than ``max_elements`` posts and comments are not aggregated into one document.
    Each question page is rendered as in :func:`build_post_documents`, and each answer page is wrapped in a ``post``
    element with the question's ``Id``.
    """
    thread_pages_df = pages_df.withColumns(
        {"thread": thread_id(), "is_answer": ~is_question()}
    ).dropna(subset="thread")
    tag = F.when(F.col("is_answer"), "answers").otherwise("post")
    end_tag = F.when(F.col("is_answer"), closing_tag("answers"))
    has_question = ~F.bool_and("is_answer")

    def render_full_threads(df: DataFrame) -> DataFrame:
        sort_cols = "is_answer", "post_id", "page_no"
        by_thread = df.select("thread", *sort_cols, _render_page(tag, end_tag)).groupBy(
            "thread"
        )
        threads_df = by_thread.agg(
            _concat_ordered_text(*sort_cols).alias("text"),
            has_question.alias("is_asked"),
        ).filter("is_asked")
        return threads_df.select(F.concat("text", closing_tag("post")).alias("text"))

    if not paged:
        return render_full_threads(thread_pages_df)
    element_count = F.sum(F.size("comments.comment_id") + 1).alias("size")
    thread_sizes_df = thread_pages_df.groupBy("thread").agg(
        element_count, has_question.alias("is_asked")
    )
    large_threads_df = broadcast_if_small(
        thread_sizes_df.filter(F.col("size") > max_elements), store=True
    )
    wrapper_tag = F.when(
        F.col("is_answer"), opening_tag("post", {"Id": F.col("thread").cast("string")})
    )
    page_xml = F.concat_ws(
        "",
        wrapper_tag,
        _build_opening_tag(tag, paged),
        _build_comment_elements(),
        end_tag,
        closing_tag("post"),
    )
    paged_threads_df = (
        thread_pages_df.join(large_threads_df, "thread")
        .filter("is_asked")
        .select(page_xml)
    )
    return render_full_threads(
        thread_pages_df.join(large_threads_df, "thread", "left_anti")
    ).union(paged_threads_df)
