"""Feed and log parsing on hand-made lines and records, and the encode/decode law."""

from datetime import datetime, timezone

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pagepulse import schema
from pagepulse.functions import feed as FD
from pagepulse.functions import records as RC

# Feed lines made up for the test: a connection opening, an id line that
# mentions data:, valid payloads, a cut-off payload and invalid ones.
FEED = [
    ":ok",
    "event: message",
    'id: [{"note":"data: not a payload"}]',
    'data: {"meta":{"domain":"a.example.org"},"page_id":1,"page_title":"Alpha","rev_timestamp":"2024-01-01T21:00:00Z","performer":{"user_text":"u10","user_is_bot":false,"user_id":10}}',
    "",
    'data: {"meta":{"domain":"b.example.org"},"page_id":1,"page_title":"Caf\\u00e9_\\"B\\"","rev_timestamp":"2024-01-01T22:30:00Z","performer":{"user_text":"u20","user_is_bot":true,"user_id":20}}',
    'data:{"meta":{"domain":"a.example.org"},"page_id":2,"page_title":"Anon","rev_timestamp":"2024-01-02T02:59:59Z","performer":{"user_text":"192.0.2.1"}}',
    'data: {"meta":{"domain":"a.example.org"},"page_id":3,"page_ti',
    'data: {"meta":{"domain":"a.example.org"},"page_id":4,"page_title":"Bad_time","rev_timestamp":"soon"}',
    'data: {"page_id":5,"page_title":"No_domain","rev_timestamp":"2024-01-01T23:00:00Z"}',
    'data: {"meta":{"domain":"a.example.org"},"page_title":"No_id","rev_timestamp":"2024-01-01T23:00:00Z"}',
    'data: {"meta":{"domain":"a.example.org"},"page_id":6,"page_title":"Text_flag","rev_timestamp":"2024-01-01T23:00:00Z","performer":{"user_is_bot":"FALSE","user_id":7}} trailing',
    'data: {"meta":{"domain":"a.example.org"},"page_id":7,"page_title":"Text_flag","rev_timestamp":"2024-01-01T23:00:00Z","performer":{"user_is_bot":"TRUE","user_id":7}}',
    'data: {"meta":{"domain":""},"page_id":8,"rev_timestamp":"2024-01-01T23:00:00Z"}',
    'data: {"meta":{"domain":"a.example.org"},"page_id":9,"rev_timestamp":"2024-02-30T23:00:00Z"}',
]


def feed_lines(spark):
    t = datetime(2024, 1, 2, tzinfo=timezone.utc)
    return spark.createDataFrame([(i + 1, 0, t, x) for i, x in enumerate(FEED)], schema.FEED_LINES)


def test_payload_lines(spark):
    got = sorted(r.line_id for r in FD.feed_payloads(feed_lines(spark)).collect())
    assert got == [4, 6, 7, 8, 9, 10, 11, 12, 13, 14, 15]


def test_parse_and_rejects(spark):
    parsed = {r.line_id: r for r in FD.parse_feed_payloads(feed_lines(spark)).collect()}
    assert set(parsed) == {4, 6, 7, 13}
    assert (parsed[4].user_id, parsed[4].user_is_bot) == (10, False)
    assert parsed[6].page_title == 'Café_"B"' and parsed[6].user_is_bot
    assert parsed[7].user_id is None and parsed[7].user_is_bot is False and parsed[7].user_name == "192.0.2.1"
    assert parsed[13].user_is_bot is True
    rejects = {r.line_id: r.reason for r in FD.feed_rejects(feed_lines(spark)).collect()}
    assert rejects == {
        8: "malformed_json",
        9: "bad_timestamp",
        10: "missing_domain",
        11: "missing_page_id",
        12: "malformed_json",
        14: "missing_domain",
        15: "bad_timestamp",
    }


def test_salvaged_fields(spark):
    payloads = FD.feed_payloads(feed_lines(spark))
    text = {r.line_id: r for r in FD.extract_text_fields(payloads, ["domain", "page_title", "user_text"]).collect()}
    assert text[8].domain == "a.example.org" and text[8].page_title is None
    assert text[6].page_title == "Caf\\u00e9_\\"
    assert text[14].domain is None
    scalar = {r.line_id: r for r in FD.extract_scalar_fields(payloads, ["page_id", "user_id", "user_is_bot"]).collect()}
    assert (scalar[4].page_id, scalar[4].user_id, scalar[4].user_is_bot) == ("1", "10", "false")
    assert scalar[8].page_id == "3" and scalar[8].user_id is None
    assert scalar[12].user_is_bot is None


# Log values made up for the test: valid, retried, damaged and empty records.
VALUES = [
    '{"domain":"a","rev_timestamp":"2026-02-27T00:00:01Z","page_title":"T","page_id":"12","user_id":"7","user_is_bot":false,"user_name":"n"}',
    '{"domain": "a", "rev_timestamp": "2026-02-27T00:00:01Z", "page_title": "\\u00e9", "page_id": "13", "user_id": null, "user_is_bot": true}',
    '{"domain":"a","rev_timestamp":"2026-02-27T00:00:01Z","page_id":14,"user_id":8,"user_is_bot":"True"}',
    '{"domain":"a","rev_timestamp":"2026-02-27T00:00:01Z","page_id":"15}"}',
    '{"domain":"a","rev_timestamp":"2026-02-27 00:00:01","page_id":"16"}',
    '{"rev_timestamp":"2026-02-27T00:00:01Z","page_id":"17"}',
    '{"domain":"a","rev_timestamp":"2026-02-27T00:00',
    None,
    "[1, 2]",
]


def log_records(spark):
    t = datetime(2026, 2, 27, tzinfo=timezone.utc)
    rows = [(0, i, t, None, None if v is None else v.encode()) for i, v in enumerate(VALUES)]
    return spark.createDataFrame(rows, schema.TOPIC_RECORDS)


def test_decode_and_reasons(spark):
    rows = {r.log_offset: r for r in RC.decode_records(log_records(spark)).collect()}
    assert set(rows) == {0, 1, 2}
    assert rows[1].page_title == "é" and rows[1].user_id is None and rows[1].user_name is None and rows[1].user_is_bot
    assert rows[2].page_id == 14 and rows[2].user_id == 8 and rows[2].user_is_bot
    reasons = {r.log_offset: r.reason for r in RC.topic_rejects(log_records(spark)).collect()}
    assert reasons == {3: "missing_page_id", 4: "bad_timestamp", 5: "missing_domain", 6: "malformed_json", 7: "empty_value", 8: "malformed_json"}


text = st.one_of(st.none(), st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=30))


@settings(max_examples=25, deadline=None)
@given(
    st.lists(
        st.tuples(
            text.filter(lambda x: x is not None),
            st.integers(0, 2_000_000_000),
            text,
            st.integers(0, 2**62),
            st.one_of(st.none(), st.integers(0, 2**62)),
            text,
            st.booleans(),
        ),
        min_size=1,
        max_size=8,
    )
)
def test_encode_then_decode_gives_the_row_back(spark, rows):
    data = [
        (i, d, datetime.fromtimestamp(ts, timezone.utc), title, pid, uid, name, bot)
        for i, (d, ts, title, pid, uid, name, bot) in enumerate(rows)
    ]
    events = spark.createDataFrame(data, schema.PAGE_CREATIONS)
    encoded = RC.encode_records(events).select(
        F.lit(0).alias("log_partition"), F.col("seq").alias("log_offset"), F.current_timestamp().alias("log_time"),
        "msg_key", "msg_value",
    )
    back = {r.log_offset: r for r in RC.decode_records(encoded).collect()}
    for r in events.collect():
        b = back[r.seq]
        assert (b.domain, b.rev_timestamp, b.page_title, b.page_id, b.user_id, b.user_name, b.user_is_bot) == (
            r.domain, r.rev_timestamp, r.page_title, r.page_id, r.user_id, r.user_name, r.user_is_bot
        )
