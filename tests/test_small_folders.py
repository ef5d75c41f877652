"""Dates with a row or two are written by all tasks, not by one."""

import glob
import os
from collections import Counter

from pyspark.sql import functions as F

from pagepulse import schema
from pagepulse.operators import pages as PG
from pagepulse.session import configure, new_run_dir


def log_with_stray_dates(spark):
    """Four busy days and 400 records of earlier days, as broken clocks give them, made up for the test."""
    n, day = F.col("seq"), 86400
    stray = F.lit(1_200_000_000) + n * day
    busy = F.lit(1_772_150_400) + n * 7919 % (4 * day)
    values = {
        "domain": F.lit("a.example"), "rev_timestamp": F.timestamp_seconds(F.when(n < 400, stray).otherwise(busy)),
        "page_title": F.concat(F.lit("T"), n), "page_id": n, "user_id": n % 50, "user_name": F.lit("u"), "user_is_bot": F.lit(False),
    }
    return spark.range(0, 400_000, 1, 4).withColumnRenamed("id", "seq").withColumns(values).select(*schema.PAGE_CREATIONS.fieldNames())


def test_files_of_stray_dates_are_shared_out(spark):
    configure(spark)
    events = log_with_stray_dates(spark)
    root = new_run_dir(spark, "stray_dates")
    kept = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.coalescePartitions.enabled", "spark.sql.shuffle.partitions")}
    try:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        PG.upsert(events, PG.BY_TIMESTAMP, root)
    finally:
        for k, v in kept.items():
            spark.conf.set(k, v)
    files = glob.glob(f"{root.removeprefix('file:')}/*/event_date=*/part-*.parquet")
    assert len({os.path.dirname(f) for f in files}) == 404
    assert len(files) < 404 + 16
    assert max(Counter(os.path.basename(f).split("-")[1] for f in files).values()) < 150
    stored = PG.read_table(spark, PG.BY_TIMESTAMP, root)
    expected = events.withColumn("event_date", F.to_date("rev_timestamp")).select(*stored.columns)
    assert stored.count() == 400_000 and stored.exceptAll(expected).isEmpty()
