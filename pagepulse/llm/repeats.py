"""Remove passages that an earlier document has word for word.

A passage counts from a given number of words, the window. The documents are
indexed by blocks of half that length that do not overlap, and every run of as
many words anywhere is looked up in the index. Whatever window two documents
share holds a whole block of either, so each shared window has a hit; around
the hits, the windows themselves are compared, which extends each hit to the
longest common passage.

Lookups travel packed: each task sends the hashes that fall into a range of
values as one row, so a lookup costs a few bytes instead of a row.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.llm.tables import row_ids, stage, text_steps, with_row_numbers
from pagepulse.llm.words import NOT_SPACE, Words, words_of

WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Stands for a missing doc_id: such documents come after all others.
LAST = (1 << 63) - 1
#: Bytes of text for each range of hashes: one task compares a range at a time, so this bounds its memory.
RANGE_BYTES = 1 << 25
#: Places in one ``step`` of texts and their hashes, with the ids and first words of the documents that hold them.
#: ``slot`` is the range of the hashes. One row of each step has no hashes: it holds places that need no lookup, and
#: the row numbers and first words of all the step's documents, by which the answers find their rows.
PACKED = "slot int, step long, docs binary, first binary, gaps binary, hashes binary"
ANSWERED = "step long, docs binary, first binary, gaps binary"


def _planes(values: np.ndarray) -> bytes:
    """32-bit numbers byte by byte, lowest first: the upper bytes of small ones compress to nothing."""
    return values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unplaned(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel().astype(np.int64)


def _holders(of: np.ndarray, ids: np.ndarray, first: np.ndarray) -> tuple[bytes, bytes]:
    """Ids and first words of the documents ``of`` some places, each once; ``of`` is sorted."""
    one = of[np.flatnonzero(np.diff(of, prepend=-1))]
    return ids[one].astype("<i8").tobytes(), first[one].astype("<u4").tobytes()


def _packed(
    step: int, numbers: np.ndarray, ids: np.ndarray, words: Words, at: np.ndarray, hashes: np.ndarray, known: np.ndarray, slots: int, kind: str
) -> pa.RecordBatch:
    """A row for each range of hash values, and one for the ``known`` places and the row ``numbers``."""
    slot = ((hashes >> np.uint64(32)) * np.uint64(slots) >> np.uint64(32)).astype(np.int32)
    order = np.argsort(slot, kind="stable")
    cuts = np.searchsorted(slot[order], np.arange(slots + 1))
    rows = [(step % slots, step, *_holders(words.text, numbers, words.first), _planes(np.diff(known, prepend=0)), None)]
    for n, (a, b) in enumerate(zip(cuts, cuts[1:])):
        if b > a:
            places = at[order[a:b]]
            gaps = _planes(np.diff(places, prepend=0))
            rows.append((n, step, *_holders(words.text[places], ids, words.first), gaps, hashes[order[a:b]].astype(kind).tobytes()))
    types = (pa.int32(), pa.int64(), *[pa.binary()] * 4)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=["slot", "step", "docs", "first", "gaps", "hashes"])


def _runs(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order by key and id, the first row of each key in it, and the run of each row."""
    order = np.lexsort((ids, keys))
    keys = keys[order]
    new = np.concatenate(([True], keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, bool)
    return order, np.flatnonzero(new), np.cumsum(new) - 1


def _shared_blocks(keys: np.ndarray, ids: np.ndarray, places: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows whose block another document has, with an indexed block among them; and one row to stand for each such key."""
    order, first, run = _runs(keys, ids)
    if not len(first):
        return order, order
    indexed = places[order] % block == 0
    last = np.append(first[1:], len(order)) - 1
    shared = np.logical_or.reduceat(indexed, first) & (ids[order[first]] != ids[order[last]])
    hit = np.flatnonzero(shared[run])
    stands = hit[indexed[hit]]
    _, one = np.unique(run[stands], return_index=True)
    return order[hit], order[stands[one]]


def _later_windows(keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Rows whose key a smaller id has as well."""
    order, first, run = _runs(keys, ids)
    return order[ids[order] > ids[order[first]][run]] if len(first) else order


def _lookup(packed: DataFrame, kind: str, find) -> DataFrame:
    """Compare the hashes of each range; ``find`` picks rows by (keys, ids, places). Returns row numbers and their places."""

    def compare(table: pa.Table) -> pa.Table:
        rows = table.select(["step", "docs", "first", "gaps", "hashes"]).to_pylist()
        asked = [r for r in rows if r["hashes"] is not None]
        keys, ids, places, held = [np.zeros(0, kind)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], []
        for r in asked:
            at, first = np.cumsum(_unplaned(r["gaps"])), np.frombuffer(r["first"], "<u4").astype(np.int64)
            doc = np.searchsorted(first, at, side="right") - 1
            keys.append(np.frombuffer(r["hashes"], kind))
            ids.append(np.frombuffer(r["docs"], "<i8")[doc])
            places.append(at - first[doc])
            held.append(at)
        found = np.sort(find(*map(np.concatenate, (keys, ids, places))))
        ends = np.cumsum([0, *map(len, held)])
        cuts = np.searchsorted(found, ends)
        for r, at, start, a, b in zip(asked, held, ends, cuts, cuts[1:]):
            r["gaps"] = _planes(np.diff(at[found[a:b] - start], prepend=0))
            r["docs"] = r["first"] = None
        answers = [r for r in rows if r["gaps"] or r["hashes"] is None]
        return pa.table({c: pa.array([r[c] for r in answers], pa.int64() if c == "step" else pa.binary()) for c in ("step", "docs", "first", "gaps")})

    def gather(table: pa.Table) -> pa.Table:
        numbers, first = (np.frombuffer(b"".join(table.column(c).drop_null().to_pylist()), kind) for c, kind in (("docs", "<i8"), ("first", "<u4")))
        first = first.astype(np.int64)
        at = np.unique(np.concatenate([np.cumsum(_unplaned(g)) for g in table.column("gaps").to_pylist()]))
        of = np.searchsorted(first, at, side="right") - 1
        one = np.flatnonzero(np.diff(of, prepend=-1))
        cuts = np.append(one, len(at)).astype(np.int32)
        places = pa.array((at - first[of]).astype(np.int32))
        return pa.table({"row": pa.array(numbers[of[one]]), "places": pa.ListArray.from_arrays(cuts, places)})

    # answers go back packed by step, so that each document gets one row and not one for each range
    answers = packed.groupBy("slot").applyInArrow(compare, ANSWERED)
    return answers.groupBy("step").applyInArrow(gather, "row long, places array<int>")


def repeated_windows(spark: SparkSession, texts: DataFrame, window: int, slots: int) -> DataFrame:
    """``row`` and ``places``: the first words of windows that a text with a smaller ``doc`` has as well.

    ``texts`` has the columns row, doc and text; ``row`` is different in each row, ``doc`` need not be.
    """
    block = (window + 1) // 2

    def probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for step, batch in enumerate(text_steps(batches)):
            words, numbers, ids = words_of(batch.column(2), NOT_SPACE), batch.column(0).to_numpy(), batch.column(1).to_numpy()
            at, hashes = words.windows(block)
            of = words.text[at]
            # what documents of this batch share is known here; one block then asks for all
            known, one = _shared_blocks(hashes, ids[of], at - words.first[of], block)
            ask = np.ones(len(at), bool)
            ask[known] = False
            ask[one] = True
            yield _packed(row_ids(step, 1)[0], numbers, ids, words, at[ask], hashes[ask], np.sort(at[known]), slots, "<u4")

    hits = _lookup(texts.mapInArrow(probes, PACKED), "<u4", lambda keys, ids, places: _shared_blocks(keys, ids, places, block)[0])
    hits = stage(spark, hits, "hits")

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for step, batch in enumerate(text_steps(b.filter(b.column(3).is_valid()) for b in batches)):
            words, numbers, ids = words_of(batch.column(2), NOT_SPACE), batch.column(0).to_numpy(), batch.column(1).to_numpy()
            lists = batch.column(3)
            doc = np.repeat(np.arange(len(batch)), lists.value_lengths().to_numpy(zero_copy_only=False))
            hit = words.first[doc] + lists.flatten().to_numpy()
            # windows that hold a hit begin up to half a window before it
            edges = np.zeros(len(words.text) + 2, np.int64)
            np.add.at(edges, np.maximum(hit - (window - block), words.first[doc]), 1)
            np.add.at(edges, hit + 1, -1)
            at, hashes = words.windows(window)
            near = np.cumsum(edges)[at] > 0
            at, hashes = at[near], hashes[near]
            known = _later_windows(hashes, ids[words.text[at]])
            ask = np.ones(len(at), bool)
            ask[known] = False
            yield _packed(row_ids(step, 1)[0], numbers, ids, words, at[ask], hashes[ask], np.sort(at[known]), slots, "<u8")

    # a left join, so that its shuffle of the texts also serves the one that removes the words
    near = texts.join(hits, "row", "left").select("row", "doc", "text", "places")
    return _lookup(near.mapInArrow(windows, PACKED), "<u8", lambda keys, ids, places: _later_windows(keys, ids))


def without_repeats(spark: SparkSession, docs: DataFrame, window: int = 13, digest: bool = False, slots: int | None = None) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed, kept.

    A word goes if it lies in a window of ``window`` words that also begins in a
    document with a smaller doc_id; what is removed elsewhere doesn't matter.
    ``kept`` has the other words, joined by one space, or with ``digest`` the
    SHA-256 of that text. Null texts have no words. Documents without an id come
    last and are compared with the others only, and so are rows that share an id;
    each row loses its own repeats alone. ``slots`` is the number of hash ranges,
    each compared in one task: by default one for each ``RANGE_BYTES`` of text,
    and no fewer than the session's shuffle partitions.
    """
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("doc"), "text")
    texts = with_row_numbers(spark, texts, "row").select("row", "doc", "text")
    if slots is None:
        size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        slots = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // RANGE_BYTES))
    removed = repeated_windows(spark, texts, window, slots)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from hashlib import sha256

        for batch in text_steps(batches):
            rows = []
            for doc, text, places in zip(*(batch.column(n).to_pylist() for n in range(3))):
                words = WORD.findall(text)
                total = len(words)
                if places:
                    gone = np.zeros(total + window + 1, np.int32)
                    np.add.at(gone, places, 1)
                    np.add.at(gone, np.array(places) + window, -1)
                    words = [w for w, g in zip(words, np.cumsum(gone).tolist()) if not g]
                kept = " ".join(words)
                kept = sha256(kept.encode("utf-8", "surrogatepass")).hexdigest() if digest else kept
                rows.append((None if doc == LAST else doc, total, total - len(words), kept))
            columns = zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.string()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in columns], names=["doc_id", "n_words", "n_removed", "kept"])

    return texts.join(removed, "row", "left").select("doc", "text", "places").mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string")
