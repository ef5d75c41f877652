"""Mix sources to target weights by entropy balancing, with Spark functions alone.

Of all ways to take a wanted number of words from a source, the one closest
to taking each document once is sought. Closeness is relative entropy, and a
document counts as much as its words and an average document together. The
best rates are then exponential in one number for each source, the tilt:

    rate = min(most, exp(tilt * size / (size + average size)))

Short documents cost few words and stay near one copy, so that the mix keeps
many different documents. The tilts solve a convex dual problem; each Newton
step sums over all documents, of which those of one source and size are
alike. Rates become whole copies at the end, to within a short document of the target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagepulse.llm.tables import stage

WORD = r"[^\x20\x09-\x0D]+"
#: Newton halves the bracket at worst, so this many steps always suffice.
STEPS = 60
NEAR = 1e-6
#: Documents of one source and size that are ranked together.
PART = 1000
CORRECTIONS = 3


def repeating_weights(sources: DataFrame, cycle: int = 3) -> DataFrame:
    """Weights 1 to ``cycle`` in turn for the distinct ``source`` values by code point, null last. One row for each source."""
    in_order = Window.orderBy(F.asc_nulls_last("source"))
    return sources.select("source").distinct().select("source", ((F.row_number().over(in_order) - 1) % cycle + 1).cast("double").alias("weight"))


def word_targets(spark: SparkSession, sources: DataFrame, most: float = 3.0) -> DataFrame:
    """Add ``target`` to one row for each source with its ``weight`` and ``source_size``.

    The targets share the sum of all sizes by weight. What lies above ``most``
    times a source's size goes to the others, until no target is above.
    """
    ceiling = most * F.col("source_size")
    level = 0.0
    while True:
        full = F.col("weight") * level >= ceiling
        free, taken, total = sources.agg(
            F.sum(F.when(~full, F.col("weight"))), F.sum(F.when(full, ceiling)), F.sum("source_size")
        ).first()
        share = ((total or 0) - (taken or 0.0)) / free if free else level
        if share <= level:
            return sources.withColumn("target", F.least(ceiling.cast("double"), F.col("weight") * level))
        level = share


def _tilted(most: float):
    return F.least(F.lit(most), F.exp(F.col("tilt") * F.col("pull")))


def tilts(spark: SparkSession, cells: DataFrame, targets: DataFrame, most: float = 3.0) -> DataFrame:
    """Solve for the ``tilt`` of each source; ``cells`` has source, size and n, the number of such documents.

    One pass over ``cells`` makes a Newton step for all sources at once. A
    step that leaves the bracket of the solution goes to its middle.
    """
    ratio = F.when(F.col("target") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    widest = 1 + F.col("average")
    state = targets.select(
        "source", "target", "average",
        F.when(ratio < 1, F.log(ratio) * widest).otherwise(0.0).alias("low"),
        F.when(ratio > 1, F.log(F.lit(most)) * widest).otherwise(0.0).alias("high"),
        F.when(ratio >= most * (1 - NEAR), F.log(F.lit(most)) * widest).otherwise(1.5 * F.log(ratio)).alias("tilt"),
    )
    state = stage(spark, state, "tilts")
    for _ in range(STEPS):
        at = cells.where("size > 0").alias("c").join(state.alias("s"), F.col("c.source").eqNullSafe(F.col("s.source")))
        rated = at.select("s.*", "size", "n", (F.col("size") / (F.col("size") + F.col("average"))).alias("pull")).withColumn("rate", _tilted(most))
        words = F.col("n") * F.col("size") * F.col("rate")
        sums = rated.groupBy("source", "target", "average", "low", "high", "tilt").agg(
            F.sum(words).alias("words"), F.sum(F.when(F.col("rate") < most, words * F.col("pull")).otherwise(0.0)).alias("slope")
        )
        below = F.col("words") < F.col("target")
        near = F.abs(F.col("words") - F.col("target")) <= NEAR * F.col("target")
        bracket = sums.select(
            "source", "target", "average", "tilt", near.alias("near"),
            F.when(below, F.greatest("low", "tilt")).otherwise(F.col("low")).alias("low"),
            F.when(below, F.col("high")).otherwise(F.least("high", "tilt")).alias("high"),
            (F.col("tilt") + F.try_divide(F.col("target") - F.col("words"), F.col("slope"))).alias("newton"),
        )
        inside = (F.col("newton") > F.col("low")) & (F.col("newton") < F.col("high"))
        step = F.when(F.col("near"), F.col("tilt")).when(inside, F.col("newton")).otherwise((F.col("low") + F.col("high")) / 2)
        state = stage(spark, bracket.select("source", "target", "average", "low", "high", step.alias("tilt"), "near"), "tilts")
        if not state.where("not near").head(1):
            break
        state = state.drop("near")
    return state.select("source", "tilt")


def _whole_copies(rated: DataFrame) -> DataFrame:
    """Turn the ``rate`` of each cell into ``copies``, whole copies for all its documents together.

    Fractions are carried from each size to the next smaller one of the
    source, which leaves an error of half the longest document at most. A
    copy more or less of a document about as long as the error then mends it,
    where that stays next to the rate.
    """
    of_source = Window.partitionBy("source")
    running = F.sum(F.col("n") * F.col("rate")).over(of_source.orderBy(F.desc("size")))
    sums = rated.withColumn("upto", F.round(running))
    cells = sums.withColumn("copies", (F.col("upto") - F.coalesce(F.lag("upto").over(of_source.orderBy(F.desc("size"))), F.lit(0.0))).cast("long"))
    for _ in range(CORRECTIONS):
        cells = cells.withColumn("lacking", F.col("target") - F.sum(F.col("copies") * F.col("size")).over(of_source))
        more = F.col("lacking") > 0
        can = F.when(more, F.col("copies") < F.ceil("rate") * F.col("n")).otherwise(F.col("copies") > F.floor("rate") * F.col("n"))
        miss = F.when(can & (F.col("size") > 0), F.abs(F.abs("lacking") - F.col("size")))
        cells = cells.withColumn("miss", miss)
        best = F.row_number().over(of_source.orderBy(F.asc_nulls_last("miss"), "size")) == 1
        cells = cells.withColumn("best", best & (F.col("miss") < F.abs("lacking")))
        cells = cells.withColumn("copies", F.col("copies") + F.when(F.col("best"), F.when(more, 1).otherwise(-1)).otherwise(0))
    return cells


def source_mix(spark: SparkSession, docs: DataFrame, weights: DataFrame | None = None, most: int = 3) -> DataFrame:
    """How many copies of each document a mix takes whose sources have the given weights.

    ``weights`` has a source and its weight (above 0) in each row; without it the
    sources weigh 1, 2, 3 in turn. No document is taken more than ``most`` times.
    Columns: doc_id, size (words), source_size, target (words of its source that
    the mix wants), taken (words it takes), source, copies. Null texts have no
    words; documents without words are taken once. A missing source is a source
    of its own, and one without a weight is not in the result. Which of several
    equally long documents get a copy more depends on their ids alone, so runs
    agree; rows without an id or with a shared one are told apart by nothing
    else and can change places. No documents give no rows.
    """
    own = F.coalesce(F.col("doc_id").cast("long"), F.monotonically_increasing_id())
    sized = docs.select(
        "doc_id", F.col("source").cast("string").alias("source"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"), F.xxhash64(own).alias("draw"),
    )
    sized = stage(spark, sized, "sized")
    cells = stage(spark, sized.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")), "sizes")
    totals = cells.groupBy("source").agg(F.sum(F.col("n") * F.col("size")).alias("source_size"), F.sum("n").alias("documents"))
    weights = (repeating_weights(totals) if weights is None else weights).select(F.col("source").alias("of"), F.col("weight").cast("double").alias("weight"))
    sources = totals.join(weights, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    sources = stage(spark, sources.withColumn("average", F.col("source_size") / F.col("documents")), "sources")
    targets = stage(spark, word_targets(spark, sources, most), "targets")
    solved = tilts(spark, cells, targets, most).select(F.col("source").alias("of"), "tilt")
    known = targets.join(solved, F.col("source").eqNullSafe(F.col("of")), "left").select(
        F.col("source").alias("of"), "source_size", "target", "average", F.coalesce("tilt", F.lit(0.0)).alias("tilt")
    )
    rated = (
        cells.join(known, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("pull", F.when(F.col("size") > 0, F.col("size") / (F.col("size") + F.col("average"))).otherwise(0.0))
        .select("source", "size", "n", "source_size", "target", _tilted(float(most)).alias("rate"))
    )
    plan = _whole_copies(rated).select(
        F.col("source").alias("of"), F.col("size").alias("long"), "source_size", "target", F.ceil(F.col("n") / PART).alias("parts"),
        F.floor(F.col("copies") / F.col("n")).alias("each"), (F.col("copies") % F.col("n")).alias("extra"),
    )
    plan = stage(spark, plan, "copies")

    # the first ``extra`` documents of a cell get a copy more; large cells are ranked in parts
    dealt = sized.join(plan, F.col("source").eqNullSafe(F.col("of")) & (F.col("size") == F.col("long"))).withColumn(
        "part", F.pmod("draw", "parts")
    )
    cell = ["source", "size"]
    before = Window.partitionBy(*cell).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = dealt.where("parts > 1 and extra > 0").groupBy(*cell, "part").agg(F.count(F.lit(1)).alias("rows"))
    firsts = counts.select(F.col("source").alias("of"), F.col("size").alias("long"), F.col("part").alias("at"), F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("before"))
    ranked = dealt.drop("of", "long").withColumn("rank", F.row_number().over(Window.partitionBy(*cell, "part").orderBy("draw", "doc_id")))
    same = F.col("source").eqNullSafe(F.col("of")) & (F.col("size") == F.col("long")) & (F.col("part") == F.col("at"))
    rank = F.coalesce("before", F.lit(0)) + F.col("rank")
    copies = (F.col("each") + F.when(rank <= F.col("extra"), 1).otherwise(0)).cast("int")
    return (
        ranked.join(firsts, same, "left")
        .withColumn("copies", copies)
        .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")
    )
