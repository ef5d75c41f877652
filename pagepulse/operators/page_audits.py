"""Audits of the page tables: likely duplicates, and rows that outlived their page."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagepulse.operators.latest import latest_per_key
from pagepulse.operators.pages import BY_DOMAIN, BY_TIMESTAMP, BY_USER


def plain_title(title: Column) -> Column:
    """A title in lower case, with single spaces for its runs of underscores and spaces."""
    return F.lower(F.trim(F.regexp_replace(title, "[_ ]+", " ")))


def duplicate_titles(events: DataFrame) -> DataFrame:
    """Pages of one domain whose titles are the same but for case and spacing.

    Titles are counted before they are joined back, and only those of several
    pages are, so a title that very many pages share costs one row per task.
    """
    pages = latest_per_key(events.select("page_id", "domain", "page_title", "seq"), BY_DOMAIN.key, ["seq"]).where(F.col("page_title").isNotNull())
    titled = pages.select("domain", "page_id", "page_title", plain_title(F.col("page_title")).alias("plain"))
    shared = titled.groupBy("domain", "plain").agg(F.min("page_id").alias("first_page_id"), F.count(F.lit(1)).alias("pages")).where(F.col("pages") > 1)
    return titled.join(shared, ["domain", "plain"]).select("domain", "page_id", "page_title", "first_page_id", "pages")


def stale_rows(events: DataFrame) -> DataFrame:
    """Rows of the by-user and by-timestamp tables that no longer agree with the page they are about.

    A page that is created again replaces its row by domain, while rows under
    its former creator or time stay and are still found there.
    """
    events = events.select("seq", "page_id", "domain", "user_id", "rev_timestamp")
    current = latest_per_key(events, BY_DOMAIN.key, ["seq"]).select(
        F.col("page_id").alias("p"), F.col("domain").alias("d"), F.col("user_id").alias("u"), F.col("rev_timestamp").alias("t"), F.col("seq").alias("current_seq")
    )

    def stale(rows: DataFrame, key: list[str], name: str, differs: Column) -> DataFrame:
        joined = latest_per_key(rows, key, ["seq"]).join(current, (F.col("page_id") == F.col("p")) & (F.col("domain") == F.col("d")))
        return joined.where(differs).select(F.lit(name).alias("table_name"), "seq", "page_id", "domain", "user_id", "rev_timestamp", "current_seq")

    by_user = stale(events.where(F.col("user_id").isNotNull()), BY_USER.key, "by_user", ~F.col("user_id").eqNullSafe(F.col("u")))
    return by_user.unionByName(stale(events, BY_TIMESTAMP.key, "by_timestamp", F.col("rev_timestamp") != F.col("t")))
