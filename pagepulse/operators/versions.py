"""The history of keyed rows: which state held from which arrival to which.

A window over all rows of a key gathers them in one task, which a key with
much of the log makes endless. Keys with very many rows are therefore cut
into pieces by arrival order. Each piece finds its own changes, and a small
table with one row per piece tells it how the piece before it ended, how many
versions came earlier, and when the next one begins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagepulse.functions.ranges import range_bounds, range_of

#: Rows of one key that a single task may order.
PIECE_ROWS = 200_000


def _all_equal(pairs: list[tuple[Column, Column]]) -> Column:
    return reduce(Column.__and__, [a.eqNullSafe(b) for a, b in pairs])


def _pieces(rows: DataFrame, key: list[str], order: str, piece_rows: int) -> tuple[DataFrame, bool]:
    """Add ``_piece``, 0 for all rows of a key unless it has more than ``piece_rows``; also says whether any has."""
    large = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > piece_rows)
    most = large.agg(F.max("_rows")).first()[0]
    if most is None:
        return rows.withColumn("_piece", F.lit(0)), False
    names = [f"_of_{c}" for c in key]
    marked = rows.join(large.select(*[F.col(c).alias(n) for c, n in zip(key, names)], "_rows"), _all_equal([(F.col(c), F.col(n)) for c, n in zip(key, names)]), "left")
    bounds = range_bounds(marked.where("_rows is not null"), F.col(order), 2 * -(-most // piece_rows))
    return marked.withColumn("_piece", F.when(F.col("_rows").isNotNull(), range_of(F.col(order), bounds)).otherwise(0)).drop("_rows", *names), True


def state_versions(rows: DataFrame, key: list[str], order: str, state: list[str], piece_rows: int = PIECE_ROWS) -> DataFrame:
    """One row for each run of equal ``state`` among the rows of a ``key``, taken by ``order``.

    Columns: ``key``, version (from 1), ``state``, and the half-open range of
    ``order`` in which it held, from_ and until_ (null for the last). ``order``
    is a whole number, unique within a key; nulls equal nulls.
    """
    rows, cut = _pieces(rows.select(*key, order, *state), key, order, piece_rows)
    piece = Window.partitionBy(*key, "_piece")
    in_order = piece.orderBy(order)
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    marks = rows.select(
        "*",
        F.row_number().over(in_order).alias("_at"),
        _all_equal([(F.col(c), F.lag(c).over(in_order)) for c in state]).alias("_same"),
        F.last(F.struct(*state)).over(whole).alias("_last"),
    ).where((F.col("_at") == 1) | ~F.col("_same"))
    starts, until = F.row_number().over(in_order), F.lead(order).over(in_order)
    found = marks.select(*key, "_piece", *state, order, "_last", starts.alias("version"), until.alias("_until"), F.count(F.lit(1)).over(piece).alias("_count"))
    if cut:
        first = found.where("version = 1").select(*key, "_piece", F.struct(*state).alias("_first"), "_last", "_count", F.col(order).alias("_from"), F.col("_until").alias("_second"))
        pieces = Window.partitionBy(*key).orderBy("_piece")
        edges = first.withColumn("_goes_on", F.coalesce((F.col("_first") == F.lag("_last").over(pieces)), F.lit(False)))
        edges = edges.select(
            *[F.col(c).alias(f"_of_{c}") for c in [*key, "_piece"]],
            "_goes_on",
            F.sum(F.col("_count") - F.col("_goes_on").cast("int")).over(pieces.rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
            F.min(F.when(F.col("_goes_on"), F.col("_second")).otherwise(F.col("_from"))).over(pieces.rowsBetween(1, Window.unboundedFollowing)).alias("_next"),
        )
        found = found.join(edges, _all_equal([(F.col(c), F.col(f"_of_{c}")) for c in [*key, "_piece"]]))
        found = found.where(~(F.col("_goes_on") & (F.col("version") == 1)))
        found = found.withColumn("version", F.col("version") - F.col("_goes_on").cast("int") + F.coalesce("_before", F.lit(0)))
        found = found.withColumn("_until", F.coalesce("_until", "_next"))
    return found.select(*key, F.col("version").cast("long").alias("version"), *state, F.col(order).alias(f"from_{order}"), F.col("_until").alias(f"until_{order}"))
