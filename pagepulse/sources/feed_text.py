"""Captured feed text files read as numbered lines.

A capture is one text file per feed connection, rotated at a bounded size,
holding the text exactly as received. A line is known by its file and its
number in it, so lines of two files can never be taken for copies of each
other. Text files carry no line numbers and a line-by-line scan splits a
file across tasks without keeping its order, so each file is read whole
(its size is bounded by the rotation) and split into lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.session import configure

#: What identifies a captured line.
CAPTURE_KEY = ["capture", "line_no"]
LINE_END = r"\r\n|\n|\r"


def _numbered_lines(files: DataFrame) -> DataFrame:
    text = F.regexp_replace("value", rf"({LINE_END})\z", "")
    lines = files.where(F.col("value") != "").select(F.col("_metadata.file_path").alias("capture"), F.posexplode(F.split(text, LINE_END)).alias("_n", "line_text"))
    return lines.select("capture", (F.col("_n") + 1).cast("long").alias("line_no"), "line_text")


def read_feed_text(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the capture files under ``path``: capture (the file), line_no (from 1), line_text.

    A line ends at a line feed, a carriage return or both together.
    """
    return _numbered_lines(configure(spark).read.option("recursiveFileLookup", "true").text(path, wholetext=True))


def stream_feed_text(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """The same lines as a stream: each capture file is read once it appears under ``path``.

    A file must appear whole, as when it is moved in after its rotation.
    """
    reader = configure(spark).readStream.option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return _numbered_lines(reader.text(path, wholetext=True))
