"""Table schemas and the mappings from column names to raw file attributes."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
UTC_CLOCK = TimestampNTZType()


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


ACCESS = _build_schema(
    stop_time=TEXT,
    start_time=TEXT,
    client_ip=TEXT,
    access_unit=TEXT,
    hostname=TEXT,
    input_bytes=LONG,
    output_bytes=LONG,
    called_st_id=LONG,
    session_id=TEXT,
    load_day=TEXT,
)
SUBSCRIBER_FIELDS = _build_schema(user_id=LONG, full_name=TEXT, birth_date=TEXT)
SUBSCRIBERS = StructType([StructField("row_no", LONG), *SUBSCRIBER_FIELDS])
ACCOUNTING_FIELDS = _build_schema(
    status=TEXT,
    event_epoch=LONG,
    duration=LONG,
    hostname=TEXT,
    msisdn=TEXT,
    unit=TEXT,
    ip=TEXT,
    input_octets=LONG,
    output_octets=LONG,
    session_id=TEXT,
)
ACCOUNTING_EVENTS = StructType(
    [*_build_schema(event_id=LONG, received_at=UTC_CLOCK), *ACCOUNTING_FIELDS]
)
USERS = _build_schema(
    user_id=LONG, reputation=INT, user_location=TEXT, last_access_date=TEXT
)
POSTS = _build_schema(
    post_id=LONG,
    post_type_id=INT,
    parent_id=LONG,
    owner_user_id=LONG,
    body=TEXT,
    tags=TEXT,
)
COMMENTS = _build_schema(
    comment_id=LONG,
    post_id=LONG,
    score=INT,
    comment_text=TEXT,
    creation_date=TEXT,
    user_id=LONG,
)
WORDS = _build_schema(word=TEXT)
FILE_LISTING = _build_schema(
    file_id=LONG, file_path=TEXT, feed=TEXT, modified_at=UTC_CLOCK
)
ARCHIVED_LINES = _build_schema(file_id=LONG, line_no=LONG, line_text=TEXT)

TABLES = {
    "access_records": ACCESS,
    "subscribers": SUBSCRIBERS,
    "accounting_events": ACCOUNTING_EVENTS,
    "forum_users": USERS,
    "forum_posts": POSTS,
    "forum_comments": COMMENTS,
    "watch_words": WORDS,
    "log_files": FILE_LISTING,
    "access_lines": ARCHIVED_LINES,
    "accounting_lines": ARCHIVED_LINES,
    "call_lines": ARCHIVED_LINES,
    "forum_lines": ARCHIVED_LINES,
}

FORUM_FEEDS = {"users": USERS, "posts": POSTS, "comments": COMMENTS}

# Maps each column to its XML attribute in the forum exports.
FORUM_ATTRIBUTES = {
    "users": {
        "user_id": "Id",
        "reputation": "Reputation",
        "user_location": "Location",
        "last_access_date": "LastAccessDate",
    },
    "posts": {
        "post_id": "Id",
        "post_type_id": "PostTypeId",
        "parent_id": "ParentId",
        "owner_user_id": "OwnerUserId",
        "body": "Body",
        "tags": "Tags",
    },
    "comments": {
        "comment_id": "Id",
        "post_id": "PostId",
        "score": "Score",
        "comment_text": "Text",
        "creation_date": "CreationDate",
        "user_id": "UserId",
    },
}

# The value of post_type_id that marks a question.
QUESTION_POST_TYPE = 1
