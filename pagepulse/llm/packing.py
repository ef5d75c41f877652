"""Pack tokenized documents into as few fixed-length training sequences as possible.

Only the number of pieces of each length decides how well they can be packed,
and a sequence of 1024 tokens allows 1024 lengths. So the packing is planned
on that count table: large lengths are rounded up within groups of equally
many pieces, sequences are filled by combinations of the few rounded lengths,
the actual pieces take the places of the rounded ones, and small pieces go
where they fit best. The plan has runs of equal sequences, and its size does
not depend on the number of documents.
"""

from __future__ import annotations

import os
import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.llm.tables import number_within, text_steps

#: Ends each document.
END_ID = 2
#: Words whose ids a worker remembers. The first to come are the most frequent; later ones are forgotten after use.
CACHED_WORDS = 300_000


class Encoder:
    """Token ids of texts as little-endian 32-bit numbers; each distinct word is encoded once.

    The byte-level vocabulary never joins a space to what stands before it, so a
    text can be cut at its spaces, unless white space follows one. A text that
    spells out one of the vocabulary's marks, such as the end of a text, is
    encoded whole, and the mark gets its own id.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.marks = [mark.content for mark in self.tokenizer.get_added_tokens_decoder().values()]
        self.words: dict[str, bytes] = {}
        spaced = self.tokenizer.encode(" a", add_special_tokens=False).tokens[0][0]
        vocabulary = self.tokenizer.get_vocab()
        self.begins = np.zeros(max(vocabulary.values()) + 1, bool)
        self.begins[[n for token, n in vocabulary.items() if token[0] == spaced]] = True

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(f.ids, "<u4").tobytes() for f in found]

    def _learn(self, words: list[str]) -> None:
        """Encode new words, many to a text: the ids of each begin where a token begins with a space."""
        texts = [" " + " ".join(words[at : at + 500]) for at in range(0, len(words), 500)]
        for at, ids in zip(range(0, len(words), 500), self._encode(texts)):
            cuts = (4 * np.append(np.flatnonzero(self.begins[np.frombuffer(ids, "<u4")]), len(ids) // 4)).tolist()
            self.words.update(zip(words[at : at + 500], (ids[a:b] for a, b in zip(cuts, cuts[1:]))))

    def __call__(self, texts: list[str]) -> list[bytes]:
        whole = re.compile(r" \s")
        parts = [None if whole.search(t) or any(m in t for m in self.marks) else t.split(" ") for t in texts]
        self.words.setdefault("", self._encode([" "])[0])
        new = list({w for p in parts if p for w in p[1:]} - self.words.keys())
        self._learn(new)
        first = iter(self._encode([t if p is None else p[0] for t, p in zip(texts, parts)]))
        known = self.words.__getitem__
        found = [next(first) if p is None else next(first) + b"".join(map(known, p[1:])) for p in parts]
        if len(self.words) > CACHED_WORDS:
            for word in new:
                del self.words[word]
        return found


@cache
def _encoder(path: str) -> Encoder:
    """One encoder for each worker, which keeps its words from task to task."""
    return Encoder(path)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 1024) -> DataFrame:
    """doc_id, piece, start and ids (binary, 4 bytes each) of each document's pieces.

    A document is its text's ids and an end mark, so an empty or null text is
    one token. Longer documents than ``capacity`` are cut into full pieces, of
    which the first may be shorter.
    """
    end = np.array([END_ID], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(tokenizer)
        for batch in text_steps(batches):
            rows = []
            for doc, ids in zip(batch.column(0).to_pylist(), encode(batch.column(1).to_pylist())):
                ids += end
                total = len(ids) // 4
                cuts = [0, *range(total % capacity or capacity, total, capacity), total]
                rows += [(doc, n, a, ids[4 * a : 4 * b]) for n, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            columns = list(zip(*rows))
            types = (pa.int64(), pa.int32(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["doc_id", "piece", "start", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, "doc_id long, piece int, start long, ids binary")


@dataclass
class Plan:
    """Runs of pieces: from ``rank`` on, ``count`` pieces of a length go to as many sequences from ``sequence`` on."""

    capacity: int
    sequences: int = 0
    runs: list[tuple[int, int, int, int, int]] = field(default_factory=list)  # length, rank, count, sequence, offset
    free: dict[int, list[tuple[int, int]]] = field(default_factory=dict)  # free tokens: (sequence, count)
    used: dict[int, int] = field(default_factory=dict)  # pieces of each length placed so far

    def open(self, count: int) -> None:
        self.free.setdefault(self.capacity, []).append((self.sequences, count))
        self.sequences += count

    def put(self, length: int, space: int, limit: int) -> int:
        """One piece in each sequence of the last run with ``space`` free tokens, ``limit`` at most."""
        sequence, count = self.free[space].pop()
        n = min(count, limit)
        if n < count:
            self.free[space].append((sequence + n, count - n))
        if not self.free[space]:
            del self.free[space]
        rank = self.used.get(length, 0)
        self.runs.append((length, rank, n, sequence, self.capacity - space))
        self.used[length] = rank + n
        self.free.setdefault(space - length, []).append((sequence, n))
        return n


def _best_filling(sizes: list[int], counts: list[int], capacity: int) -> dict[int, int]:
    """The group that holds the largest length, and others that fill the sequence best: group: pieces."""
    first = next(n for n, c in enumerate(counts) if c)
    room = capacity - sizes[first]
    # sums that the groups from n on can reach, as bits
    reach = [1] * (len(sizes) + 1)
    limit = (1 << room + 1) - 1
    for n in range(len(sizes) - 1, first - 1, -1):
        reach[n] = reach[n + 1]
        for _ in range(min(counts[n] - (n == first), room // sizes[n])):
            reach[n] |= reach[n] << sizes[n] & limit
    left = reach[first].bit_length() - 1
    chosen = {first: 1}
    for n in range(first, len(sizes)):
        most = counts[n] - (n == first)
        while left >= sizes[n] and most and (reach[n] >> left & 1) and reach[n + 1] >> left & 1 == 0:
            chosen[n] = chosen.get(n, 0) + 1
            left -= sizes[n]
            most -= 1
    return chosen


def plan_packing(counts: dict[int, int], capacity: int = 1024, groups: int = 128, small: int = 96) -> Plan:
    """Plan sequences for ``counts`` pieces of each length from 1 to ``capacity``."""
    plan = Plan(capacity)
    large = sorted((length for length, n in counts.items() if n and length > small), reverse=True)
    share = max(1, -(-sum(counts[length] for length in large) // groups))
    # groups of equally many pieces; one length may fill several groups, which then are one
    members: list[deque[list[int]]] = []
    filled = share
    for length in large:
        if filled >= share:
            members.append(deque())
            filled = 0
        members[-1].append([length, counts[length]])
        filled += counts[length]
    sizes = [m[0][0] for m in members]
    left = [sum(n for _, n in m) for m in members]
    while any(left):
        chosen = _best_filling(sizes, left, capacity)
        times = min(left[n] // k for n, k in chosen.items())
        start = plan.sequences
        held = plan.free
        plan.free = {}
        plan.open(times)
        for group, k in chosen.items():
            left[group] -= k * times
            for _ in range(k):
                # the actual pieces of the group, one for each sequence of this run
                spaces = sorted((sequence, count, space) for space, runs in plan.free.items() for sequence, count in runs)
                plan.free = {}
                for sequence, count, space in spaces:
                    while count:
                        length, n = members[group][0]
                        plan.free[space] = [*plan.free.get(space, []), (sequence, count)]
                        n = plan.put(length, space, n)
                        rest = plan.free.get(space, [])
                        if n < count:
                            rest.pop()
                            if not rest:
                                plan.free.pop(space, None)
                        sequence, count = sequence + n, count - n
                        members[group][0][1] -= n
                        if not members[group][0][1]:
                            members[group].popleft()
        assert plan.sequences == start + times
        for space, runs in held.items():
            plan.free.setdefault(space, []).extend(runs)
    for length in range(min(small, capacity), 0, -1):
        n = counts.get(length, 0)
        while n:
            space = min((s for s in plan.free if s >= length), default=None)
            if space is None:
                plan.open(-(-n // (capacity // length)))
                continue
            n -= plan.put(length, space, n)
    return plan


def pack(spark: SparkSession, pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Add sequence_id and offset to ``pieces``, which have a ``length`` from 1 to ``capacity``.

    Sequences have no gaps and no overlaps. At most ``capacity`` counts reach the
    driver; the plan goes to the tasks.
    """
    numbered = number_within(spark, pieces, "length", "rank")
    counts = {int(length): n for length, n in numbered.groupBy("length").count().collect()}
    # planning takes a moment whatever the input, so the best of a few roundings is kept
    tried = [plan_packing(counts, capacity, groups, small) for groups in (128, capacity) for small in (capacity // 8, capacity // 3, capacity // 2)]
    plan = min(tried, key=lambda p: p.sequences)
    runs = np.array(sorted(plan.runs), np.int64).reshape(-1, 5)
    starts = (runs[:, 0] << 48) + runs[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(starts, (length.to_numpy(np.int64) << 48) + rank.to_numpy(), side="right") - 1
        return pd.DataFrame({"sequence_id": runs[at, 3] + rank.to_numpy() - runs[at, 1], "offset": runs[at, 4]})

    return numbered.select(*pieces.columns, place("length", "rank").alias("at")).select(*pieces.columns, "at.sequence_id", "at.offset")


def sequences(packed: DataFrame) -> DataFrame:
    """sequence_id and ids of each sequence, from packed pieces that still have their ``ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda done, part: F.concat(done, part["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))
