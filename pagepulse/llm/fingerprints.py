"""Document fingerprints by weighted votes, with Spark functions alone.

Each distinct word of a text votes on 128 bits with its hash: a set bit counts
for, a clear one against. Long words weigh double, as short ones say more
about the language than about the text. Fingerprints within a few bits of
each other are found through block tables: if two differ in at most ``r`` of
``r + 1`` blocks, one block is equal.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagepulse.functions.ranges import range_bounds, range_of
from pagepulse.llm.tables import stage

BITS = 128
#: Two counters of 32 bits share one long.
LANES = (1 << 32) | 1
FIRST = -(1 << 63)


def _vote_columns() -> tuple[list[Column], Column]:
    """Sums over the words of one text: votes for each bit, and all votes."""
    weight = F.when(F.col("word") == "", 0).when(F.length("word") > 4, 2).otherwise(1)
    first = F.xxhash64("word")
    sums = [
        F.sum(F.shiftrightunsigned(h, n).bitwiseAND(LANES) * weight).alias(f"votes_{name}_{n}")
        for name, h in (("a", first), ("b", F.xxhash64(first)))
        for n in range(32)
    ]
    return sums, F.sum(weight.cast("long")).alias("weight")


def _majority(name: str) -> Column:
    """64 bits from the sums of one hash: set where more than half of the votes are for it."""
    bits = []
    for n in range(32):
        votes = F.col(f"votes_{name}_{n}")
        for lane, count in ((n, votes.bitwiseAND((1 << 32) - 1)), (n + 32, F.shiftrightunsigned(votes, 32))):
            value = (1 << lane) - (1 << 64 if lane == 63 else 0)
            bits.append(F.when(count * 2 > F.col("weight"), F.lit(value).cast("long")).otherwise(F.lit(0).cast("long")))
    return reduce(Column.bitwiseOR, bits)


def fingerprints(texts: DataFrame, text: str, key: list[str]) -> DataFrame:
    """``key`` and the fingerprint of each text as two longs, ``a`` and ``b``; null and empty texts have zeros."""
    words = F.array_distinct(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"))
    sums, weight = _vote_columns()
    voted = texts.select(*key, F.explode(words).alias("word")).groupBy(*key).agg(weight, *sums)
    return voted.select(*key, _majority("a").alias("a"), _majority("b").alias("b"))


def shown(a: Column, b: Column) -> Column:
    """A fingerprint as 32 hexadecimal digits."""
    return F.lower(F.concat(F.lpad(F.hex(a), 16, "0"), F.lpad(F.hex(b), 16, "0")))


def likeness(a: Column, b: Column, other_a: Column, other_b: Column) -> Column:
    """The share of equal bits, 0 to 1."""
    return 1 - (F.bit_count(a.bitwiseXOR(other_a)) + F.bit_count(b.bitwiseXOR(other_b))) / F.lit(float(BITS))


def near_counts(marked: DataFrame, queries: DataFrame, radius: int = 3) -> DataFrame:
    """For each distinct fingerprint (a, b) of ``queries``: how many rows of ``marked`` lie within ``radius`` bits.

    Copies are counted before the search, so equal texts cost one row. Each
    fingerprint goes to ``radius + 1`` tables, keyed by one block of its bits.
    """
    width = BITS // (radius + 1)
    blocks = []
    for n in range(radius + 1):
        bits = ((1 << width) - 1) << n * width if n < radius else (1 << BITS) - (1 << n * width)
        low, high = bits & (1 << 64) - 1, bits >> 64
        blocks.append([F.lit(x - (x >> 63 << 64)).cast("long") for x in (low, high)])

    def tables(df: DataFrame) -> DataFrame:
        rows = [F.struct(F.lit(n).alias("block"), F.col("a").bitwiseAND(x).alias("ka"), F.col("b").bitwiseAND(y).alias("kb")) for n, (x, y) in enumerate(blocks)]
        return df.select("*", F.inline(F.array(*rows)))

    copies = tables(marked.groupBy("a", "b").agg(F.count(F.lit(1)).alias("copies"))).alias("m")
    asked = tables(queries.select("a", "b").distinct()).alias("q")
    apart = sum(F.bit_count(F.col(f"q.{c}").bitwiseXOR(F.col(f"m.{c}"))) for c in ("a", "b"))
    same = [F.col(f"q.{c}") == F.col(f"m.{c}") for c in ("block", "ka", "kb")]
    pairs = asked.join(copies, reduce(Column.__and__, [*same, apart <= radius]))
    found = pairs.select("q.a", "q.b", F.col("m.a").alias("ma"), F.col("m.b").alias("mb"), "copies").distinct()
    return found.groupBy("a", "b").agg(F.sum("copies").alias("n_near"))


def edited_likeness(spark: SparkSession, docs: DataFrame, every: int = 100, radius: int = 3) -> DataFrame:
    """How fingerprints tell a half-replaced text from an unrelated one, for every document.

    A document's edited text keeps its first half; the rest is replaced by as
    much of the next document, by descending doc_id (the last takes the first).
    Columns: doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next (likeness to the edited text and to the next
    document), n_near (for ids that ``every`` divides: documents within
    ``radius`` bits, itself included; else null). Null texts count as empty,
    documents without an id come last, and repeated rows follow each other.
    """
    ids = F.coalesce(F.col("doc_id").cast("long"), F.lit(FIRST))
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = range_bounds(docs, ids, parts) or [FIRST]
    # the first document of a range also ends the range before it, where only its text is read
    own = F.col("range")
    guest = F.when(F.array_contains(F.array(*map(F.lit, bounds)), F.col("id")), (own + 1) % len(bounds))
    ranged = docs.select("doc_id", ids.alias("id"), F.coalesce("text", F.lit("")).alias("text"), range_of(ids, bounds).alias("range"))
    homes = F.array(F.struct(own.alias("home"), F.lit(False).alias("guest")), F.struct(guest.alias("home"), F.lit(True).alias("guest")))
    ordered = Window.partitionBy("home").orderBy("guest", F.desc("id"), "text")
    placed = (
        ranged.select("doc_id", "id", "text", F.inline(homes))
        .where("home is not null")
        .select("*", F.row_number().over(ordered).alias("place"), F.coalesce(F.lead("text").over(ordered), F.lit("")).alias("next"))
    )
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.left("text", n - half), F.left("next", half))
    key = ["home", "place", "guest", "doc_id", "n_chars", "edited_sha256", "edited"]
    texts = placed.select(
        "home", "place", "guest", "doc_id", n.cast("long").alias("n_chars"),
        F.inline(F.array(*[F.struct(F.lit(which).alias("edited"), of.alias("of")) for which, of in ((False, F.col("text")), (True, edited))])),
    )
    texts = texts.select("*", F.when(F.col("edited"), F.sha2(F.col("of").cast("binary"), 256)).alias("edited_sha256"))
    both = fingerprints(texts, "of", key)
    pick = lambda c, which: F.max(F.when(F.col("edited") == which, F.col(c)))
    rows = both.groupBy("home", "place").agg(
        F.first("guest").alias("guest"), F.first("doc_id").alias("doc_id"), F.first("n_chars").alias("n_chars"), F.max("edited_sha256").alias("edited_sha256"),
        *[pick(c, which).alias(name) for c, which, name in (("a", False, "a"), ("b", False, "b"), ("a", True, "ea"), ("b", True, "eb"))],
    )
    after = Window.partitionBy("home").orderBy("place")
    rows = rows.select("*", F.lead("a").over(after).alias("na"), F.lead("b").over(after).alias("nb")).where("not guest").drop("guest", "home", "place")
    rows = stage(spark, rows, "fingerprints")
    near = near_counts(rows, rows.where(F.col("doc_id") % every == 0), radius)
    asked = rows.where(F.col("doc_id") % every == 0).join(near, ["a", "b"])
    rest = rows.where(F.coalesce(F.col("doc_id") % every != 0, F.lit(True))).withColumn("n_near", F.lit(None).cast("long"))
    c = F.col
    return asked.unionByName(rest).select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        shown(c("a"), c("b")).alias("fingerprint"),
        shown(c("ea"), c("eb")).alias("edited_fingerprint"),
        likeness(c("a"), c("b"), c("ea"), c("eb")).alias("near_edited"),
        likeness(c("a"), c("b"), c("na"), c("nb")).alias("near_next"),
        "n_near",
    )
