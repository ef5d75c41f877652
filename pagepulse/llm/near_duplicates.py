"""Near-duplicate groups by SimHash, found by meeting in the middle.

Every text gets a 64-bit fingerprint: each bit is the majority vote of the
hashes of its word shingles. Two texts are linked if their fingerprints
differ in at most three bits. To find all links without comparing pairs,
every distinct fingerprint emits all its variants with at most one flipped
bit, half the radius. Two fingerprints that share a variant differ in two
bits at most; two that have variants one bit apart differ in three at most.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pagepulse.llm.graph import components
from pagepulse.llm.tables import stage

SEED = 42
BITS = np.uint64(1) << np.arange(64, dtype=np.uint64)
#: The fingerprint's bits in three groups. Variants are shuffled without the bits of
#: one group, so that variants which differ in a bit of that group meet in one place.
GROUPS = (range(0, 22), range(22, 43), range(43, 64))
GROUP_MASKS = np.array([BITS[list(g)].sum() for g in GROUPS], np.uint64)


def fingerprint(text: str, shingle_words: int) -> int:
    """The SimHash of a text's shingles as an unsigned number; 0 for a text without words.

    A-Z count as a-z and words are runs of anything but ASCII white space. A
    text with fewer words than a shingle is one shingle.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    parts = zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, parts), repeat(SEED)), np.uint64)
    votes = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0)
    return int(BITS[votes * 2 > len(hashes)].sum())


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id and fingerprint (a signed long) of every document."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t or "", shingle_words) for t in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], names=["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, fingerprint long")


def _variants(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each group, a fingerprint without the group's bits, as it is and with one other bit flipped."""
    for batch in batches:
        own = batch["fingerprint"].to_numpy().view(np.uint64)
        for group, mask in enumerate(GROUP_MASKS):
            flips = np.concatenate(([np.uint64(0)], BITS[(BITS & mask) == 0]))
            keys = ((own & ~mask)[:, None] ^ flips[None, :]).ravel()
            yield pd.DataFrame({"slot": np.int8(group), "variant": keys.view(np.int64), "fingerprint": np.repeat(own, len(flips)).view(np.int64)})


def _linked(max_bits: int):
    """Turn the variants that met in one task into links between their fingerprints."""

    def link(group: int, variant: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mask = GROUP_MASKS[group]
        order = np.argsort(variant, kind="stable")
        variant, own = variant[order], own[order]
        same = variant[1:] == variant[:-1]
        met = np.concatenate((same, [False])) | np.concatenate(([False], same))
        variant, own = variant[met], own[met]
        # whole 64-bit variants; a flip inside the group needs no shuffle, so it is made here
        whole = variant | (own & mask)
        exact = whole == own
        inner = BITS[(BITS & mask) != 0]
        points = np.concatenate((whole, (own[exact][:, None] ^ inner[None, :]).ravel()))
        owners = np.concatenate((own, np.repeat(own[exact], len(inner))))
        order = np.argsort(points, kind="stable")
        points, owners = points[order], owners[order]
        new = np.concatenate(([True], points[1:] != points[:-1])) if len(points) else np.zeros(0, bool)
        first = np.flatnonzero(new)
        a, b = [owners], [owners[first][np.cumsum(new) - 1]]
        if max_bits == 3 and len(first):
            points, owners = points[first], owners[first]
            for bit in inner:
                low = np.flatnonzero((points & bit) == 0)
                at = np.minimum(np.searchsorted(points, points[low] | bit), len(points) - 1)
                hit = points[at] == points[low] | bit
                a.append(owners[low[hit]])
                b.append(owners[at[hit]])
        return np.concatenate(a), np.concatenate(b)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = [(b["slot"].to_numpy(), b["variant"].to_numpy(), b["fingerprint"].to_numpy()) for b in batches]
        if not rows:
            return
        slot, variant, own = (np.concatenate(x) for x in zip(*rows))
        del rows
        for group in range(len(GROUPS)):
            of = slot == group
            a, b = link(group, variant[of].view(np.uint64), own[of].view(np.uint64))
            close = (a != b) & (np.bitwise_count(a ^ b) <= max_bits)
            pairs = pd.DataFrame({"a": a[close].view(np.int64), "b": b[close].view(np.int64)})
            yield pairs.drop_duplicates()

    return run


def near_duplicate_groups(spark: SparkSession, docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits), component_id.

    ``component_id`` is the smallest doc_id reachable over links of at most
    ``max_bits`` (2 or 3) differing bits, the document's own id included.
    Documents without words, null texts among them, have fingerprint zero and
    are linked like any others. Documents without an id form no group of
    their own id: they get the smallest id of their component, or null.
    Equal fingerprints are one node, so copies cost one row each; only
    ``doc_id`` and ``text`` are read.
    """
    if max_bits not in (2, 3):
        raise ValueError("max_bits must be 2 or 3")
    marked = stage(spark, fingerprints(docs, shingle_words), "fingerprints")
    nodes = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("low"))
    # each fingerprint becomes many rows, so they are spread before that and not by their own small size;
    # by a hash, because Spark leaves out a second shuffle on the same column
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    met = (
        nodes.select("fingerprint")
        .repartition(parts, F.xxhash64("fingerprint"))
        .mapInPandas(_variants, "slot byte, variant long, fingerprint long")
        .repartition("slot", "variant")
        .mapInPandas(_linked(max_bits), "a long, b long")
    )
    linked = components(spark, met)
    nodes = nodes.join(linked, nodes["fingerprint"] == linked["node"], "left").select(
        "fingerprint", "low", F.coalesce("component", "fingerprint").alias("component")
    )
    nodes = stage(spark, nodes, "nodes")
    lowest = nodes.groupBy("component").agg(F.min("low").alias("component_id"))
    groups = nodes.join(lowest, "component").select("fingerprint", "component_id")
    return marked.join(groups, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )
