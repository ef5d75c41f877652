"""Declared schemas of every table the jobs read or write.

Nothing is inferred: each boundary states its columns, so a changed file
fails loudly instead of silently changing types.
"""

from pyspark.sql import types as T

# The canonical typed record of one page creation, in arrival order (seq).
PAGE_CREATIONS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("domain", T.StringType()),
        T.StructField("rev_timestamp", T.TimestampType()),
        T.StructField("page_title", T.StringType()),
        T.StructField("page_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("user_is_bot", T.BooleanType()),
    ]
)

# The message log as its consumer reads it; (log_partition, log_offset)
# identifies a record.
TOPIC_RECORDS = T.StructType(
    [
        T.StructField("log_partition", T.IntegerType()),
        T.StructField("log_offset", T.LongType()),
        T.StructField("log_time", T.TimestampType()),
        T.StructField("msg_key", T.BinaryType()),
        T.StructField("msg_value", T.BinaryType()),
    ]
)

# Raw captured lines of the server-sent event feed.
FEED_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("connection_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("line_text", T.StringType()),
    ]
)

# The flat JSON value of one log record. Ids are read as text: a quoted id
# such as "12" would not load into a numeric field. Every field is text so
# that no value can fail conversion; typing happens afterwards.
TOPIC_VALUE = T.StructType(
    [
        T.StructField("domain", T.StringType()),
        T.StructField("rev_timestamp", T.StringType()),
        T.StructField("page_title", T.StringType()),
        T.StructField("page_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("user_is_bot", T.StringType()),
        T.StructField("user_name", T.StringType()),
    ]
)

# The fields of one feed event payload that the jobs use. The event's id is
# kept as a JSON value, because only text identifies an event.
FEED_PAYLOAD = T.StructType(
    [
        T.StructField(
            "meta",
            T.StructType(
                [
                    T.StructField("domain", T.StringType()),
                    T.StructField("id", T.VariantType()),
                ]
            ),
        ),
        T.StructField("page_id", T.StringType()),
        T.StructField("page_title", T.StringType()),
        T.StructField("rev_timestamp", T.StringType()),
        T.StructField(
            "performer",
            T.StructType(
                [
                    T.StructField("user_id", T.StringType()),
                    T.StructField("user_text", T.StringType()),
                    T.StructField("user_is_bot", T.StringType()),
                ]
            ),
        ),
    ]
)

# Keyed page tables: key columns, then the columns each table stores.
PAGES_BY_DOMAIN_KEY = ["page_id", "domain"]
PAGES_BY_DOMAIN = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("domain", T.StringType()),
        T.StructField("rev_timestamp", T.TimestampType()),
        T.StructField("page_title", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("user_is_bot", T.BooleanType()),
        T.StructField("seq", T.LongType()),
    ]
)

PAGES_BY_USER_KEY = ["page_id", "user_id"]
PAGES_BY_USER = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("domain", T.StringType()),
        T.StructField("rev_timestamp", T.TimestampType()),
        T.StructField("user_is_bot", T.BooleanType()),
        T.StructField("seq", T.LongType()),
    ]
)

PAGES_BY_TIMESTAMP_KEY = ["page_id", "rev_timestamp"]
PAGES_BY_TIMESTAMP = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("rev_timestamp", T.TimestampType()),
        T.StructField("page_title", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("seq", T.LongType()),
    ]
)

# Rendering of event times in log values and JSON reports.
EVENT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"
