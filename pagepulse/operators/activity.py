"""Activity statistics over the whole page-creation log.

Every statistic is a grouped aggregate over the log, replays included
unless stated otherwise. Grouped counts combine map-side, so the hot
domain (about a tenth of the log) or a hot account costs one row per task
in the shuffle. Distinct counts are planned by Spark as a two-level
aggregate: the (group, value) pairs are made distinct in parallel first,
so no single task sees all rows of a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagepulse.operators.ranking import top_dense_ranks
from pagepulse.operators.sequence import running_max_before
from pagepulse.session import to_utc

def _hour():
    return F.date_trunc("hour", F.col("rev_timestamp"))


def _day():
    return F.to_date(F.col("rev_timestamp"))


def _is_bot():
    return F.col("user_is_bot")


def _is_anon():
    return F.col("user_id").isNull()


def _count_if(cond):
    return F.count(F.when(cond, F.lit(1)))


def hourly_backfill(events: DataFrame) -> DataFrame:
    """Pages, bot pages and anonymous pages per hour and domain, every hour."""
    return events.groupBy(_hour().alias("hour"), "domain").agg(
        F.count(F.lit(1)).alias("page_count"),
        _count_if(_is_bot()).alias("bot_count"),
        _count_if(_is_anon()).alias("anonymous_count"),
    )


def bot_share_by_hour(events: DataFrame) -> DataFrame:
    """Share of pages created by bots per hour and domain."""
    return (
        events.groupBy(_hour().alias("hour"), "domain")
        .agg(F.count(F.lit(1)).alias("pages"), _count_if(_is_bot()).alias("bot_pages"))
        .withColumn("bot_share", F.col("bot_pages").cast("double") / F.col("pages"))
    )


def daily_domain_summary(events: DataFrame) -> DataFrame:
    """Per day and domain: records, distinct pages and creators, bots, anonymous."""
    return events.groupBy(_day().alias("day"), "domain").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("page_id").alias("pages"),
        F.count_distinct("user_id").alias("creators"),
        _count_if(_is_bot()).alias("bot_records"),
        _count_if(_is_anon()).alias("anonymous_records"),
    )


def domain_rank_by_day(events: DataFrame) -> DataFrame:
    """Dense rank of domains by records within each day.

    The window runs over the per-(day, domain) counts, a table with one row
    per domain and day, never over the log rows.
    """
    daily = events.groupBy(_day().alias("day"), "domain").agg(F.count(F.lit(1)).alias("records"))
    w = Window.partitionBy("day").orderBy(F.desc("records"))
    return daily.withColumn("rank", F.dense_rank().over(w).cast("int"))


def anonymous_share(events: DataFrame) -> DataFrame:
    """Share of records with an anonymous creator per domain."""
    return (
        events.groupBy("domain")
        .agg(F.count(F.lit(1)).alias("records"), _count_if(_is_anon()).alias("anonymous_records"))
        .withColumn("anonymous_share", F.col("anonymous_records").cast("double") / F.col("records"))
    )


def hourly_distinct_creators(events: DataFrame) -> DataFrame:
    """Exact distinct named creators and records per hour and domain."""
    return events.groupBy(_hour().alias("hour"), "domain").agg(
        F.count_distinct("user_id").alias("creators"),
        F.count(F.lit(1)).alias("records"),
    )


def user_activity_span(events: DataFrame) -> DataFrame:
    """Per known user: volume, reach, latest flag and name, first and last creation."""
    latest = F.max_by(F.struct("user_is_bot", "user_name"), "seq")
    return (
        events.where(~_is_anon())
        .groupBy("user_id")
        .agg(
            latest.alias("_latest"),
            F.count(F.lit(1)).alias("records"),
            F.count_distinct("page_id", "domain").alias("pages"),
            F.count_distinct("domain").alias("domains"),
            F.min("rev_timestamp").alias("first_time"),
            F.max("rev_timestamp").alias("last_time"),
        )
        .select(
            "user_id",
            F.col("_latest")["user_name"].alias("name"),
            F.col("_latest")["user_is_bot"].alias("is_bot"),
            "records",
            "pages",
            "domains",
            "first_time",
            "last_time",
        )
    )


def user_name_history(events: DataFrame) -> DataFrame:
    """Every (account, name) pair with its use span; the latest name is flagged.

    The latest name is found with a window over the per-(user, name) table,
    which has one row per name an account used.
    """
    named = events.where(~_is_anon() & F.col("user_name").isNotNull())
    per_name = named.groupBy("user_id", "user_name").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("rev_timestamp").alias("first_seen"),
        F.max("rev_timestamp").alias("last_seen"),
        F.max("seq").alias("_last_seq"),
    )
    top = F.max("_last_seq").over(Window.partitionBy("user_id"))
    return per_name.withColumn("is_latest", F.col("_last_seq") == top).drop("_last_seq")


def pages_in_several_domains(events: DataFrame) -> DataFrame:
    """Page ids found in two or more domains, with their sorted domain list.

    A page id's list holds distinct domains only, so it is bounded by the
    number of domains.
    """
    pairs = events.select("page_id", "domain").distinct()
    return (
        pairs.groupBy("page_id")
        .agg(
            F.count(F.lit(1)).alias("domains"),
            F.min("domain").alias("first_domain"),
            F.array_sort(F.collect_list("domain")).alias("domain_list"),
        )
        .where(F.col("domains") >= 2)
    )


REPLAY_COLUMNS = ["domain", "rev_timestamp", "page_title", "page_id", "user_id", "user_name", "user_is_bot"]


def replayed_records(events: DataFrame) -> DataFrame:
    """Groups of records equal in every column but seq (nulls equal nulls)."""
    return (
        events.groupBy(*REPLAY_COLUMNS)
        .agg(
            F.min("seq").alias("first_seq"),
            F.count(F.lit(1)).alias("copies"),
            F.max("seq").alias("last_seq"),
        )
        .where(F.col("copies") >= 2)
        .select("first_seq", "copies", "last_seq")
    )


def late_records(events: DataFrame, cutoff, allowance_hours: int = 7) -> DataFrame:
    """Records that arrived more than the allowance behind the newest earlier event.

    Times after ``cutoff`` (clock skew) are ignored entirely. The running
    maximum over arrival order is computed in ordered seq buckets, so it
    needs no single-task sort of the log.
    """
    kept = events.where(F.col("rev_timestamp") <= F.lit(to_utc(cutoff))).select("seq", "rev_timestamp")
    marked = running_max_before(kept, "seq", "rev_timestamp", name="high_mark")
    lag = F.unix_micros("high_mark") - F.unix_micros("rev_timestamp")
    return (
        marked.where(lag > F.lit(allowance_hours * 3600 * 1_000_000))
        .select("seq", "rev_timestamp", "high_mark", (lag / F.lit(1_000_000)).cast("bigint").alias("lag_seconds"))
    )


def creator_sessions(events: DataFrame, gap_seconds: int = 1800, bucket_seconds: int = 600) -> DataFrame:
    """Sessions of each creator: runs of rows at most ``gap_seconds`` apart.

    A session starts at a row whose previous row of the same user is more
    than the gap earlier. Rows of one user and second are counted first,
    so a group holds at most ``bucket_seconds`` of them. They are cut into (user, time bucket) groups, so a
    hot account is spread over many tasks: each group finds its previous
    rows inside the group, and a small table with one row per (user, bucket)
    carries the last time and the last session start over from earlier
    buckets. The final grouping by (user, session start) combines map-side.
    """
    gap = gap_seconds * 1_000_000
    width = bucket_seconds * 1_000_000
    rows = (
        events.where(~_is_anon())
        .groupBy("user_id", F.date_trunc("second", "rev_timestamp").alias("rev_timestamp"))
        .agg(F.count(F.lit(1)).alias("_n"), F.collect_set("domain").alias("_domains"))
        .withColumn("_t", F.unix_micros("rev_timestamp"))
        .withColumn("_b", F.floor(F.col("_t") / F.lit(width)))
    )
    in_bucket = Window.partitionBy("user_id", "_b").orderBy("_t")
    per_bucket = rows.groupBy("user_id", "_b").agg(F.max("_t").alias("_bmax"))
    before = per_bucket.select(
        "user_id",
        "_b",
        F.lag("_bmax").over(Window.partitionBy("user_id").orderBy("_b")).alias("_prev_bucket_t"),
    )
    flagged = (
        rows.withColumn("_prev_in", F.lag("_t").over(in_bucket))
        .join(before, ["user_id", "_b"])
        .withColumn("_prev", F.coalesce("_prev_in", "_prev_bucket_t"))
        .withColumn(
            "_start",
            F.when(F.col("_prev").isNull() | (F.col("_t") - F.col("_prev") > F.lit(gap)), F.col("_t")),
        )
    )
    upto = in_bucket.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    starts = flagged.groupBy("user_id", "_b").agg(F.max("_start").alias("_bstart"))
    carried = starts.select(
        "user_id",
        "_b",
        F.max("_bstart")
        .over(Window.partitionBy("user_id").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_carried"),
    )
    sessions = (
        flagged.withColumn("_start_in", F.max("_start").over(upto))
        .join(carried, ["user_id", "_b"])
        .withColumn("_session", F.coalesce("_start_in", "_carried"))
    )
    by_domain = sessions.select("user_id", "_session", "rev_timestamp", "_n", F.posexplode_outer("_domains").alias("_at", "domain"))
    return by_domain.groupBy("user_id", "_session").agg(
        F.max("rev_timestamp").alias("session_end"),
        F.sum(F.when(F.coalesce("_at", F.lit(0)) == 0, F.col("_n"))).alias("records"),
        F.count_distinct("domain").alias("domains"),
    ).select(
        "user_id",
        F.timestamp_micros("_session").alias("session_start"),
        "session_end",
        "records",
        "domains",
    )


def top_users_every_hour(events: DataFrame, first_end, last_end, hours: int = 6, k: int = 20) -> DataFrame:
    """For each whole hour ``e`` in the range, top ``k`` dense ranks over [e - hours, e).

    Rows are first counted per (user, hour); each hourly count then feeds
    the ``hours`` window ends that cover it, and the ranks per window end
    come from the distinct counts (see ``top_dense_ranks``).
    """
    first, last = to_utc(first_end), to_utc(last_end)
    lo = F.lit(first) - F.expr(f"INTERVAL {hours} HOURS")
    hourly = (
        events.where(~_is_anon() & (F.col("rev_timestamp") >= lo) & (F.col("rev_timestamp") < F.lit(last)))
        .groupBy("user_id", _hour().alias("_hour"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    ends = hourly.select(
        "user_id",
        "_n",
        F.explode(
            F.transform(
                F.sequence(F.lit(1), F.lit(hours)),
                lambda i: F.col("_hour") + F.make_dt_interval(hours=i),
            )
        ).alias("window_end"),
    ).where((F.col("window_end") >= F.lit(first)) & (F.col("window_end") <= F.lit(last)))
    counts = ends.groupBy("window_end", "user_id").agg(F.sum("_n").alias("page_count"))
    return top_dense_ranks(counts, "page_count", k, by=["window_end"]).select(
        "window_end", "user_id", "page_count", F.col("rank").cast("int").alias("rank")
    )


def domain_volume_spikes(events: DataFrame, start, min_count: int = 10, sigmas: float = 3.0) -> DataFrame:
    """Hours in which a domain created far more pages than in its preceding day.

    The baseline of hour ``h`` is the mean and population deviation of the
    24 hourly counts before it, hours without rows counting as 0. The sums
    come from a range window over the sparse hourly counts (a missing hour
    adds 0), so no zero rows are generated.
    """
    begin = to_utc(start)
    hourly = (
        events.where(F.col("rev_timestamp") >= F.lit(begin))
        .groupBy(_hour().alias("hour"), "domain")
        .agg(F.count(F.lit(1)).alias("page_count"))
        .withColumn("_h", F.unix_seconds("hour"))
    )
    day_before = Window.partitionBy("domain").orderBy("_h").rangeBetween(-24 * 3600, -3600)
    s = F.coalesce(F.sum("page_count").over(day_before), F.lit(0)).cast("double")
    ss = F.coalesce(F.sum(F.col("page_count").cast("double") * F.col("page_count")).over(day_before), F.lit(0.0))
    stats = hourly.withColumn("_s", s).withColumn("_ss", ss)
    mean = F.col("_s") / 24.0
    var = F.greatest((F.col("_ss") - F.col("_s") * F.col("_s") / 24.0) / 24.0, F.lit(0.0))
    return (
        stats.withColumn("baseline_mean", mean)
        .withColumn("baseline_stddev", F.sqrt(var))
        .where(F.col("hour") >= F.lit(begin) + F.expr("INTERVAL 24 HOURS"))
        .where(
            (F.col("page_count") >= F.lit(min_count))
            & (F.col("page_count") > F.col("baseline_mean") + F.lit(sigmas) * F.col("baseline_stddev"))
        )
        .select("hour", "domain", "page_count", "baseline_mean", "baseline_stddev")
    )


def title_prefix(title):
    """The namespace-like prefix of a title (``Draft`` in ``Draft:X``), '' for none."""
    return F.coalesce(F.regexp_extract(title, r"^([^:_][^:]*):", 1), F.lit(""))


def title_prefix_counts(events: DataFrame) -> DataFrame:
    """Records per day, domain and title prefix; a prefixless title counts under ''."""
    return events.groupBy(
        _day().alias("day"), "domain", title_prefix(F.col("page_title")).alias("prefix")
    ).agg(F.count(F.lit(1)).alias("records"))


def creator_retention(events: DataFrame) -> DataFrame:
    """Share of the accounts first seen on a day that create pages again on each later day.

    An account is reduced to its set of active days, which is combined in each
    task before the shuffle, so busy accounts weigh no more than others.
    """
    days = events.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.collect_set(F.to_date("rev_timestamp")).alias("days"))
    active = days.select(F.array_min("days").alias("cohort_day"), F.explode("days").alias("day"))
    counts = active.groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("day_number")).agg(F.count(F.lit(1)).alias("active_creators"))
    size = F.max(F.when(F.col("day_number") == 0, F.col("active_creators"))).over(Window.partitionBy("cohort_day"))
    return counts.select("cohort_day", "day_number", size.alias("cohort_size"), "active_creators", (F.col("active_creators") / size).alias("retention"))
