"""Declared schemas of the bronze, silver and gold layers.

Struct members that are inferred from JSON come out in alphabetical order,
so the declared schemas use that order too; a declared schema makes quiet
days (no posts, no reply targets) produce the full set of columns instead of
failing on a field that inference never saw.
"""

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()

METRICS = ["like_count", "quote_count", "reply_count", "retweet_count"]

PUBLIC_METRICS = T.StructType([T.StructField(m, L) for m in METRICS])

POST = T.StructType(
    [
        T.StructField("author_id", S),
        T.StructField("conversation_id", S),
        T.StructField("created_at", S),
        T.StructField("id", S),
        T.StructField("in_reply_to_user_id", S),
        T.StructField("public_metrics", PUBLIC_METRICS),
        T.StructField("text", S),
    ]
)

USER = T.StructType(
    [
        T.StructField("created_at", S),
        T.StructField("id", S),
        T.StructField("name", S),
        T.StructField("username", S),
    ]
)

META = T.StructType(
    [
        T.StructField("newest_id", S),
        T.StructField("next_token", S),
        T.StructField("oldest_id", S),
        T.StructField("result_count", L),
    ]
)

PAGE = T.StructType(
    [
        T.StructField("data", T.ArrayType(POST)),
        T.StructField("includes", T.StructType([T.StructField("users", T.ArrayType(USER))])),
        T.StructField("meta", META),
    ]
)

# The same page with every public metric and every member of an author's profile, whatever their names.
OPEN_PAGE = T.StructType(
    [
        T.StructField("data", T.ArrayType(T.StructType([f for f in POST.fields if f.name != "public_metrics"] + [T.StructField("public_metrics", T.MapType(S, T.VariantType()))]))),
        T.StructField("includes", T.StructType([T.StructField("users", T.ArrayType(T.MapType(S, S)))])),
    ]
)

# Silver post table, in written order; process_date is the partition column.
SILVER_POST_COLUMNS = [
    "author_id",
    "conversation_id",
    "created_at",
    "id",
    "in_reply_to_user_id",
    *METRICS,
    "text",
]
SILVER_POST = T.StructType(
    [T.StructField(c, L if c in METRICS else S) for c in SILVER_POST_COLUMNS]
    + [T.StructField("process_date", T.DateType())]
)

SILVER_USER_COLUMNS = ["created_at", "id", "name", "username"]
SILVER_USER = T.StructType(
    [T.StructField(c, S) for c in SILVER_USER_COLUMNS] + [T.StructField("process_date", T.DateType())]
)

GOLD = T.StructType(
    [
        T.StructField("created_date", T.DateType()),
        T.StructField("n_tweets", L),
        T.StructField("n_conversation", L),
        T.StructField("brand_conversation", L),
        T.StructField("reply_brand", L),
        T.StructField("weekday", S),
    ]
)

# Raw landed lines: one JSON page per line of a file.
BRONZE_LINE = T.StructType(
    [
        T.StructField("extract_date", T.DateType()),
        T.StructField("file_name", S),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", S),
    ]
)
