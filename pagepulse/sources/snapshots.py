"""Sets of tables that change together, and can be read as they were.

A *commit* names the folders by which one change adds rows to the tables of a
set. It is one small file that appears whole, after all those folders are
written, so a reader finds either all of a change or nothing of it. What a
failed attempt left behind is named nowhere and never read. Each set has one
writer, who numbers its commits upwards, with gaps below ``BLOCK``.

A *base* names folders that hold the tables as they stood after some commit.
It adds nothing, so it can be made beside a running writer, and readers who
come after it start from it. Older folders stay for readers of earlier states.
"""

from __future__ import annotations

import uuid
from itertools import count

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagepulse.operators.latest import latest_per_key
from pagepulse.operators.pages import KeyedTable, table_rows
from pagepulse.sources.keyed import write_rows

#: Commits whose files share a folder. Readers list only the folders after the newest base.
BLOCK = 200
ENTRIES = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("folder", T.StringType()),
    ]
)


def new_folder(root: str, table: str, version: int) -> str:
    """A folder for the rows that ``version`` adds to a table, unlike that of any other attempt."""
    return f"{root}/{table}/change={version:012d}-{uuid.uuid4().hex[:12]}"


def _entries(spark: SparkSession, path: str) -> list | None:
    """All entries below ``path``; None if there is no such folder."""
    try:
        return spark.read.schema(ENTRIES).option("recursiveFileLookup", "true").parquet(path).collect()
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise


def _publish(spark: SparkSession, path: str, version: int, folders: list[tuple[str, str]]) -> None:
    rows = [(version, None, None), *[(version, table, folder) for table, folder in folders]]
    spark.createDataFrame(rows, ENTRIES).coalesce(1).write.mode("errorifexists").parquet(path)


def _later(spark: SparkSession, root: str, version: int) -> list:
    """Entries of all commits after ``version``."""
    found, missing = [], 0
    for block in count((version + 1) // BLOCK):
        entries = _entries(spark, f"{root}/commits/{block:09d}")
        missing = missing + 1 if entries is None else 0
        found += [e for e in entries or [] if e["version"] > version]
        if missing == 2:
            return found


def commit(spark: SparkSession, root: str, version: int, folders: dict[str, str]) -> None:
    """Add the rows of ``folders``, one for each table that changes, all at once."""
    if _entries(spark, f"{root}/bases") is None:
        _publish(spark, f"{root}/bases/{version - 1:012d}", version - 1, [])
    _publish(spark, f"{root}/commits/{version // BLOCK:09d}/{version:012d}", version, list(folders.items()))


def versions(spark: SparkSession, root: str, since_base: bool = False) -> list[int]:
    """Numbers of all commits in order, or only of those after the newest base, which comes first then."""
    bases = sorted({e["version"] for e in _entries(spark, f"{root}/bases") or []})
    if not bases:
        return []
    start = bases[-1] if since_base else bases[0]
    return ([start] if since_base else []) + sorted({e["version"] for e in _later(spark, root, start)})


def folders_at(spark: SparkSession, root: str, version: int | None = None) -> dict[str, list[str]]:
    """The folders that make up each table after ``version``, by default the last one."""
    within = lambda e: version is None or e["version"] <= version
    bases = [e for e in _entries(spark, f"{root}/bases") or [] if within(e)]
    if not bases:
        return {}
    start = max(e["version"] for e in bases)
    later = [e for e in _later(spark, root, start) if within(e)]
    found: dict[str, list[str]] = {}
    for e in [e for e in bases if e["version"] == start] + later:
        if e["table_name"]:
            found.setdefault(e["table_name"], []).append(e["folder"])
    return found


def states_by_base(spark: SparkSession, root: str) -> list[tuple[list[int], dict[str, list[str]]]]:
    """All commits, grouped by the base that readers of their states start from.

    With each group come the folders of its last state, which hold those of the earlier ones.
    """
    bases = sorted({e["version"] for e in _entries(spark, f"{root}/bases") or []})
    found = versions(spark, root)
    groups = [[v for v in found if start <= v and (end is None or v < end)] for start, end in zip(bases, [*bases[1:], None])]
    return [(group, folders_at(spark, root, group[-1])) for group in groups if group]


def read_folders(spark: SparkSession, folders: list[str], struct: T.StructType) -> DataFrame:
    """All rows of some folders of a table; none gives an empty table."""
    if not folders:
        return spark.createDataFrame([], struct)
    table = folders[0].rpartition("/")[0]
    return spark.read.schema(struct).option("basePath", table).parquet(*folders).select(*struct.fieldNames())


def read_changes(spark: SparkSession, folders: list[str], struct: T.StructType) -> DataFrame:
    """All rows of some folders made by ``new_folder``, each with the ``version`` that its folder belongs to."""
    rows = read_folders(spark, folders, T.StructType([*struct.fields, T.StructField("change", T.StringType())]))
    return rows.withColumn("version", F.substring_index("change", "-", 1).cast("long")).drop("change")


def read_tables(spark: SparkSession, root: str, tables: list[KeyedTable], version: int | None = None) -> dict[str, DataFrame]:
    """All keyed tables of a set in one and the same state, each with its latest row per key."""
    at = folders_at(spark, root, version)
    found = {}
    for t in tables:
        rows = read_folders(spark, at.get(t.name, []), t.struct)
        found[t.name] = latest_per_key(rows, t.key, list(t.order)).select(*t.columns) if len(at.get(t.name, [])) > 1 else rows
    return found


def upsert_all(spark: SparkSession, root: str, version: int, tables: list[KeyedTable], events: DataFrame) -> None:
    """Merge canonical rows into all keyed tables of a set in one commit."""
    folders = {t.name: new_folder(root, t.name, version) for t in tables}
    for t in tables:
        rows = table_rows(events, t)
        write_rows(rows, folders[t.name], t.partition_by, t.sort_by, list(t.look_up), key=t.key, order=list(t.order))
    commit(spark, root, version, folders)


def set_base(spark: SparkSession, root: str, version: int, folders: dict[str, str]) -> None:
    """Let readers start from ``folders``, which hold what they need of the tables as they stood after ``version``."""
    _publish(spark, f"{root}/bases/{version:012d}", version, list(folders.items()))


def add_base(spark: SparkSession, root: str, tables: list[KeyedTable]) -> None:
    """Write the latest rows of all tables anew, for readers to start from; a writer may go on meanwhile."""
    found = versions(spark, root, since_base=True)
    if len(found) < 2:
        return
    folders = {t.name: new_folder(root, t.name, found[-1]) for t in tables}
    at = folders_at(spark, root, found[-1])
    for t in tables:
        stored = read_folders(spark, at.get(t.name, []), t.struct)
        if set(t.sort_by) <= set(t.key):
            write_rows(stored, folders[t.name], t.partition_by, t.sort_by, list(t.look_up), key=t.key, order=list(t.order))
        else:
            write_rows(read_tables(spark, root, [t], found[-1])[t.name], folders[t.name], t.partition_by, t.sort_by, list(t.look_up), stored)
    set_base(spark, root, found[-1], folders)
