"""Deal documents into shards of nearly equal bytes by repeated differencing.

Equal texts form a group that no shard boundary may cut. Large groups are dealt
one by one, and small ones in bundles. Among partial partitions, the two with
the largest spread are combined over and over: the largest parts of one join
the smallest of the other. However many documents there are, only a bounded
number of groups is large and the number of bundles is fixed.
"""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.llm.tables import number_within, stage

#: Number of bundles. A group is large if it has more than an even bundle's bytes, so there are fewer large ones than this.
BUNDLES = 1 << 13


def difference(sizes: list[tuple[int, ...]], parts: int) -> tuple[np.ndarray, list[int]]:
    """Combine partial partitions into one.

    Each entry of ``sizes`` holds the sizes of up to ``parts`` indivisible
    pieces that must go to different parts. Returns the part of each piece, as
    a row for each entry, and the sizes of the parts.
    """
    whole = [tuple(sorted((*s, *[0] * (parts - len(s))))) for s in sizes]
    order = [sorted(range(parts), key=(*s, *[0] * (parts - len(s))).__getitem__) for s in sizes]
    heap = [(s[0] - s[-1], n) for n, s in enumerate(whole)]
    heapq.heapify(heap)
    # node: its two children, and which part of the second child each part of the first child joins
    joined: list[tuple[int, int, list[int]]] = []
    while len(heap) > 1:
        a, b = heapq.heappop(heap)[1], heapq.heappop(heap)[1]
        sums = [x + y for x, y in zip(whole[a], reversed(whole[b]))]
        rank = sorted(range(parts), key=sums.__getitem__)
        joined.append((a, b, rank))
        whole.append(tuple(sums[r] for r in rank))
        heapq.heappush(heap, (whole[-1][0] - whole[-1][-1], len(whole) - 1))
        whole[a] = whole[b] = ()
    # from the last node down: the final part of each node's parts, smallest part first
    final: list[list[int] | None] = [None] * len(whole)
    if whole:
        final[-1] = list(range(parts))
    for node in range(len(whole) - 1, len(sizes) - 1, -1):
        a, b, rank = joined[node - len(sizes)]
        of = [0] * parts
        for place, r in enumerate(rank):
            of[r] = final[node][place]
        final[a], final[b], final[node] = of, of[::-1], None
    out = np.zeros((len(sizes), parts), np.int32)
    for n in range(len(sizes)):
        out[n, order[n]] = final[n]
    return out, list(whole[-1]) if whole else [0] * parts


def balanced_shards(spark: SparkSession, docs: DataFrame, shards: int = 8) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, shard, slot.

    ``size`` is the text's UTF-8 bytes plus 1 and a null text counts as empty.
    Shards have nearly equal sums of ``size``, unless one group of equal texts is
    larger than a shard's share; such a group fills a shard alone. ``slot`` numbers
    the documents of a shard from 0. Repeated rows are dealt one by one.
    """
    text = F.coalesce("text", F.lit(""))
    sized = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("copies"),
    )
    sized = stage(spark, sized, "sizes")
    total = sized.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    bundle = F.pmod("copies", F.lit(BUNDLES))
    large = F.col("size") > total / BUNDLES
    groups = sized.groupBy("copies").agg(F.sum("size").alias("size"))
    entries = groups.groupBy(large.alias("large"), F.when(large, F.col("copies")).otherwise(bundle).alias("entry")).agg(F.sum("size").alias("size"))
    rows = sorted(map(tuple, entries.collect()))  # fewer than two for each bundle
    shard = difference([(size,) for _, _, size in rows], shards)[0][:, 0].tolist()
    places = spark.createDataFrame([(*row[:2], s) for row, s in zip(rows, shard)], "large boolean, entry long, shard int")
    alone = places.where("large").select(F.col("entry").alias("copies"), F.col("shard").alias("own"))
    bundled = places.where("not large").select(F.col("entry").alias("bundle"), "shard")
    placed = sized.withColumn("bundle", bundle).join(F.broadcast(alone), "copies", "left").join(F.broadcast(bundled), "bundle", "left")
    return number_within(spark, placed.select("doc_id", "size", "text_crc32", F.coalesce("own", "shard").alias("shard")), "shard", "slot")
