"""Session settings and the shared working folder for written tables."""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timedelta, timezone

from pyspark.sql import SparkSession


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every job relies on.

    All event times are UTC, so the session clock is UTC: dates, hour
    truncation and rendered times then mean the same on every machine.
    Timestamps are written as INT64 microseconds so Parquet keeps min/max
    statistics that filters on event time can use. Tables have a folder for
    each date; a hundred tasks list them, not one task for each folder.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", "100")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for tables, sinks and checkpoints.

    It is the folder the cluster names in ``spark.checkpoint.dir``. Only a
    local session without that setting gets a fresh folder of its own; a
    cluster session must name one, because a machine-local folder is not
    visible to every executor and is lost with its machine.
    """
    sc = spark.sparkContext
    configured = (
        sc.getConf().get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
        or spark.conf.get("spark.checkpoint.dir", None)
    )
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by the cluster; "
            "jobs write their tables and checkpoints there"
        )
    folder = tempfile.mkdtemp(prefix="pagepulse-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder no earlier run has used, under the shared working folder."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def to_utc(value: datetime | str) -> datetime:
    """Parse a time given as text or datetime into an aware UTC datetime."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def hour_window(as_of: datetime | str, hours: int = 6) -> tuple[datetime, datetime]:
    """The last ``hours`` full hours before ``as_of``: ``[end - hours, end)``.

    ``end`` is ``as_of`` truncated to the hour, so the current, incomplete
    hour is left out.
    """
    end = to_utc(as_of).replace(minute=0, second=0, microsecond=0)
    return end - timedelta(hours=hours), end
