"""Column expressions that type the raw text fields of an event.

All are built-in Spark expressions, so they run inside whole-stage codegen
and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Event times arrive as text such as 2026-02-27T13:31:42Z (UTC).
EVENT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"
EVENT_TIME_PARSE_FORMAT = "yyyy-MM-dd'T'HH:mm:ssX"


def parse_event_time(text: Column) -> Column:
    """Text ``yyyy-MM-ddTHH:mm:ssZ`` as a UTC timestamp, else null.

    The shape is checked first so that near misses (one-digit months,
    trailing text) are rejected, then the calendar is checked by parsing.
    The ``X`` offset makes the result independent of the session zone.
    """
    return F.when(
        text.rlike(EVENT_TIME_PATTERN),
        F.try_to_timestamp(text, F.lit(EVENT_TIME_PARSE_FORMAT)),
    )


def parse_id(text: Column) -> Column:
    """A JSON integer read as text as BIGINT, else null."""
    return F.when(text.rlike(r"^-?[0-9]+\z"), text.try_cast("bigint"))


def parse_bot_flag(text: Column) -> Column:
    """A JSON boolean or the text true/false in any case; anything else is false."""
    return F.coalesce(F.lower(text) == F.lit("true"), F.lit(False))


def text_value(value: Column) -> Column:
    """A JSON value as text if it is JSON text, else null."""
    return F.when(F.schema_of_variant(value) == F.lit("STRING"), F.try_variant_get(value, "$", "string"))


def integer_value(value: Column) -> Column:
    """A JSON value as BIGINT if it is written as an integer that fits, else null."""
    return F.when(F.schema_of_variant(value) == F.lit("BIGINT"), F.try_variant_get(value, "$", "bigint"))


JSON_WHITESPACE = " \t\n\r"
#: Field of the object that is put behind each text to show that all of it was read.
END = "_end_of_text"


def json_objects(text: Column, fields: T.StructType) -> Column:
    """All objects of ``text``, read as the items of one JSON array, and a last one that marks the end.

    The JSON reader stops after the first value and ignores what follows. In
    an array nothing can follow unnoticed: a second object is a second item,
    and anything else makes the array unreadable, which gives null. A bracket
    that closes the array early hides the end mark, which holds the text's hash.
    """
    array = F.concat(F.lit("["), text, F.lit(f',{{"{END}":"'), F.xxhash64(text).cast("string"), F.lit('"}]'))
    items = T.StructType([*fields.fields, T.StructField(END, T.StringType())])
    return F.from_json(array, T.ArrayType(items), {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})


def is_one_json_object(text: Column, objects: Column) -> Column:
    """True when ``text`` is one complete JSON object, given its ``json_objects``."""
    bare = F.btrim(text, F.lit(JSON_WHITESPACE))
    ended = F.get(objects, F.lit(1))[END] == F.xxhash64(text).cast("string")
    one = (F.size(objects) == 2) & F.get(objects, F.lit(0)).isNotNull() & ended
    return F.coalesce(one, F.lit(False)) & bare.startswith("{") & bare.endswith("}")


def decode_once(frame: DataFrame, keep: list[str], fields: list[Column]) -> DataFrame:
    """Project ``fields`` (which share one parsed value) as rows that later
    filters cannot rewrite.

    A filter on a derived column is normally pushed below the projection by
    substituting the column's expression, which would parse each JSON value
    once per referenced field. Emitting the decoded fields through a
    one-element ``inline`` keeps the parse below the generator, where it
    runs once per record; filters stay above it.
    """
    return frame.select(*keep, F.inline(F.array(F.struct(*fields))))
