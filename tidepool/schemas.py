"""Schemas of the lake and declarative descriptions of its entities.

An :class:`Entity` says where an entity sits inside a page, which columns it
has in silver and curated form, how duplicates of one id are ranked and which
character limits the curated table declares.  Posts and users therefore share
one flatten / dedup / merge code path.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# ---------------------------------------------------------------------------
# Bronze: one search result page per line.
# ---------------------------------------------------------------------------

PUBLIC_METRICS = T.StructType([
    T.StructField("like_count", T.LongType()),
    T.StructField("quote_count", T.LongType()),
    T.StructField("reply_count", T.LongType()),
    T.StructField("retweet_count", T.LongType()),
])

PAGE_POST = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("author_id", T.StringType()),
    T.StructField("conversation_id", T.StringType()),
    T.StructField("in_reply_to_user_id", T.StringType()),
    T.StructField("public_metrics", PUBLIC_METRICS),
])

PAGE_USER = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("created_at", T.StringType()),
])

PAGE = T.StructType([
    T.StructField("data", T.ArrayType(PAGE_POST)),
    T.StructField("includes", T.StructType([T.StructField("users", T.ArrayType(PAGE_USER))])),
    T.StructField("meta", T.StructType([
        T.StructField("next_token", T.StringType()),
        T.StructField("result_count", T.LongType()),
    ])),
])

# Landed lines as the lake keeps them: the batch folder, file, line and text.
FEED_LINES = T.StructType([
    T.StructField("exported_date", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("body", T.StringType()),
])

# ---------------------------------------------------------------------------
# Silver / staging and curated tables.
# ---------------------------------------------------------------------------

SILVER_POSTS = T.StructType([
    T.StructField("author_id", T.StringType()),
    T.StructField("conversation_id", T.StringType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("in_reply_to_user_id", T.StringType()),
    T.StructField("like_count", T.LongType()),
    T.StructField("quote_count", T.LongType()),
    T.StructField("reply_count", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("processed_at", T.StringType()),
])

SILVER_USERS = T.StructType([
    T.StructField("created_at", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("processed_at", T.StringType()),
])

CURATED_POSTS = T.StructType([
    T.StructField("id", T.StringType(), False),
    T.StructField("text", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("author_id", T.StringType()),
    T.StructField("conversation_id", T.StringType()),
    T.StructField("in_reply_to_user_id", T.StringType()),
    T.StructField("like_count", T.LongType()),
    T.StructField("quote_count", T.LongType()),
    T.StructField("reply_count", T.LongType()),
    T.StructField("processed_at", T.StringType()),
    T.StructField("updated_at", T.TimestampNTZType(), False),
])

CURATED_USERS = T.StructType([
    T.StructField("id", T.StringType(), False),
    T.StructField("name", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("processed_at", T.StringType()),
    T.StructField("updated_at", T.TimestampNTZType(), False),
])


@dataclass(frozen=True)
class Entity:
    """How one entity is found in pages and kept in the lake."""

    name: str
    # Dotted path of the array inside a page.
    array_path: str
    # Silver column -> dotted field path inside one array element.
    fields: tuple[tuple[str, str], ...]
    silver: T.StructType
    curated: T.StructType
    # Ranking of rows of one id inside one batch: (column, descending).
    # Nulls always sort last; strings compare by code point.
    tie_break: tuple[tuple[str, bool], ...]
    # Declared character limits of the curated table (VARCHAR(n)).
    limits: tuple[tuple[str, int], ...]
    key: str = "id"
    version: str = "processed_at"
    required: tuple[str, ...] = field(default=("id", "updated_at"))

    @property
    def silver_columns(self) -> list[str]:
        return [f.name for f in self.silver.fields]

    @property
    def curated_columns(self) -> list[str]:
        return [f.name for f in self.curated.fields]


POSTS = Entity(
    name="posts",
    array_path="data",
    fields=(
        ("author_id", "author_id"),
        ("conversation_id", "conversation_id"),
        ("created_at", "created_at"),
        ("id", "id"),
        ("in_reply_to_user_id", "in_reply_to_user_id"),
        ("like_count", "public_metrics.like_count"),
        ("quote_count", "public_metrics.quote_count"),
        ("reply_count", "public_metrics.reply_count"),
        ("text", "text"),
    ),
    silver=SILVER_POSTS,
    curated=CURATED_POSTS,
    # Highest counters first, then the smallest payload strings.
    tie_break=(
        ("like_count", True), ("quote_count", True), ("reply_count", True),
        ("text", False), ("created_at", False), ("author_id", False),
        ("conversation_id", False), ("in_reply_to_user_id", False),
    ),
    # Character limits of the curated posts table.
    limits=(
        ("id", 20), ("author_id", 20), ("conversation_id", 20),
        ("in_reply_to_user_id", 20), ("text", 10000), ("processed_at", 30),
    ),
)

USERS = Entity(
    name="users",
    array_path="includes.users",
    fields=(
        ("created_at", "created_at"),
        ("id", "id"),
        ("name", "name"),
        ("username", "username"),
    ),
    silver=SILVER_USERS,
    curated=CURATED_USERS,
    tie_break=(("username", False), ("name", False), ("created_at", False)),
    # Character limits of the curated users table.
    limits=(("id", 20), ("name", 50), ("username", 15), ("processed_at", 30)),
)

ENTITIES = {"posts": POSTS, "users": USERS}

# Batch ids are the logical run time written as yyyyMMdd'T'HHmmss.
BATCH_ID_PATTERN = r"[0-9]{8}T[0-9]{6}"
