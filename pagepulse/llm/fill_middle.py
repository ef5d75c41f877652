"""Turn documents into fill-in-the-middle training texts, and back.

A text is cut into prefix, middle and suffix, which change places behind marks.
Whole batches of texts are moved at once: every byte of a part moves by the
same distance, so the distances are written where the parts begin, as
differences, and a running sum gives the distance of each byte. One numpy
scatter then builds all outputs. Restoring finds the marks, works out the same
distances and gathers the bytes from where they went.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagepulse.llm.tables import text_steps
from pagepulse.llm.words import NOT_SPACE

MARKS = [b"<P>", b"<S>", b"<M>"]
WIDTH = 3
#: In which order the parts (0 prefix, 1 suffix, 2 middle) follow each other; each has its mark in front.
ORDERS = {"psm": [0, 1, 2], "spm": [1, 0, 2]}


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a large_string array, and where each text begins, then their number."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), offsets - offsets[0]
    return np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def _texts_from(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data))


def _marks_in(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of the marks that lie inside one text: byte, text and which mark."""
    if len(data) < WIDTH:
        none = np.zeros(0, np.int64)
        return none, none, none
    at = np.flatnonzero((data[:-2] == MARKS[0][0]) & (data[2:] == MARKS[0][2]))
    kind = np.select([data[at + 1] == m[1] for m in MARKS], range(len(MARKS)), -1)
    text = np.searchsorted(offsets, at, "right") - 1
    found = (kind >= 0) & (at + WIDTH <= offsets[text + 1])
    return at[found], text[found], kind[found]


def _token_ends(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ends of all tokens, and the first of each text, then their number.

    A token is a word with the white space before it, or white space at the end of a text.
    """
    inside = NOT_SPACE[data]
    last = np.zeros(len(data), bool)
    last[offsets[1:][np.diff(offsets) > 0] - 1] = True
    follows = np.concatenate((inside[1:], [False]))[: len(data)]
    ends = np.flatnonzero(last | (inside & ~follows)) + 1
    return ends, np.searchsorted(ends, offsets, "right")


def _moves(starts: np.ndarray, distances: np.ndarray, size: int) -> np.ndarray:
    """The distance of each of ``size`` bytes, given that of each part; parts without bytes may share a start."""
    steps = np.zeros(size + 1, np.int64)
    np.add.at(steps, starts, np.diff(distances, prepend=0))
    return np.cumsum(steps[:size])


def rearrange(texts: pa.Array, draws: np.ndarray, fim_percent: int, spm_percent: int) -> dict[str, pa.Array]:
    """Cut and rearrange texts by four random numbers each: two cuts, whether to rearrange, and in which order."""
    data, offsets = _bytes_of(texts)
    ends, first = _token_ends(data, offsets)
    n = np.diff(first)
    low, high = (f(draws[:, 0] % (n + 1), draws[:, 1] % (n + 1)) for f in (np.minimum, np.maximum))
    reach = np.concatenate(([0], ends))
    cut = lambda tokens: np.where(tokens > 0, reach[first[:-1] + tokens], offsets[:-1])
    bounds = np.stack([offsets[:-1], cut(low), cut(high), offsets[1:]], 1)

    plain = (np.diff(offsets) == 0) | (draws[:, 2] % 100 >= fim_percent)
    plain[_marks_in(data, offsets)[1]] = True
    spm = draws[:, 3] % 100 < spm_percent

    lengths = np.diff(bounds, axis=1)
    prefix, middle, suffix = lengths.T
    grown = np.diff(offsets) + np.where(plain, 0, WIDTH * len(MARKS))
    goes = np.concatenate(([0], np.cumsum(grown)))
    here = goes[:-1]
    to_prefix = here + WIDTH + np.where(spm, suffix + WIDTH, 0)
    to_suffix = here + WIDTH + np.where(spm, 0, prefix + WIDTH)
    to_middle = here + 3 * WIDTH + prefix + suffix
    to = np.stack([to_prefix, to_middle, to_suffix], 1)
    distance = np.where(plain[:, None], (here - offsets[:-1])[:, None], to - bounds[:, :-1])
    moves = _moves(bounds[:, :-1].ravel(), distance.ravel(), len(data))

    out = np.empty(goes[-1], np.uint8)
    out[np.arange(len(data)) + moves] = data
    for mark, at in zip(MARKS, (to_prefix, to_suffix, to_middle)):
        for k in range(WIDTH):
            out[at[~plain] - WIDTH + k] = mark[k]

    letters = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    chars = np.diff(letters[bounds], axis=1)
    return {
        "n": pa.array(n, pa.int64()),
        "form": pa.array(np.where(plain, "plain", np.where(spm, "spm", "psm"))),
        "prefix_chars": pa.array(chars[:, 0], pa.int64(), mask=plain),
        "middle_chars": pa.array(chars[:, 1], pa.int64(), mask=plain),
        "output": _texts_from(out, goes),
    }


def restore(outputs: pa.Array, forms: np.ndarray) -> pa.Array:
    """The texts that ``rearrange`` was given, from its outputs and their forms alone."""
    data, offsets = _bytes_of(outputs)
    at, text, kind = _marks_in(data, offsets)
    moved = np.isin(forms, list(ORDERS))
    keep = moved[text]
    marks = np.zeros((len(forms), len(MARKS)), np.int64)
    marks[text[keep], kind[keep]] = at[keep]
    sizes = np.diff(offsets) - np.where(moved, WIDTH * len(MARKS), 0)
    goes = np.concatenate(([0], np.cumsum(sizes)))

    p, s, m = (marks[:, k] + WIDTH for k in range(3))
    spm = forms == "spm"
    prefix = np.where(spm, m, s) - WIDTH - p
    middle = offsets[1:] - m
    starts = np.stack([goes[:-1], goes[:-1] + prefix, goes[:-1] + prefix + middle], 1)
    distance = np.stack([p, m, s], 1) - starts
    starts = np.where(moved[:, None], starts, goes[:-1, None])
    distance = np.where(moved[:, None], distance, (offsets[:-1] - goes[:-1])[:, None])
    back = np.arange(goes[-1]) + _moves(starts.ravel(), distance.ravel(), goes[-1])
    return _texts_from(data[back], goes)


def fill_in_middle(docs: DataFrame, seed: int = 42, fim_percent: int = 50, spm_percent: int = 80) -> DataFrame:
    """Rearrange every document for fill-in-the-middle training.

    Columns: doc_id, n (tokens: a word with the white space before it, or white
    space at the end), form, prefix_chars, middle_chars (null for plain texts),
    output. ``fim_percent`` of the documents are rearranged, ``spm_percent`` of
    those with the suffix first. The cuts follow from ``seed`` and doc_id, so
    reruns agree; rows that share an id draw the same numbers, as do all without
    one. Null and empty texts, and those that contain a mark, stay plain.
    """
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    numbers = [F.conv(F.substring(drawn, 8 * k + 1, 8), 16, 10).cast("long").alias(f"h{k}") for k in range(4)]
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *numbers)

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for step in text_steps(batches):
            draws = np.stack([step.column(k).to_numpy() for k in range(2, 6)], 1)
            made = rearrange(step.column(1), draws, fim_percent, spm_percent)
            made["output"] = made["output"].cast(pa.string())
            yield pa.RecordBatch.from_arrays([step.column(0), *made.values()], names=["doc_id", *made])

    return rows.mapInArrow(move, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: Column, form: Column) -> Column:
    """The original text of a rearranged one."""

    @F.pandas_udf("string")
    def back(outputs: pd.Series, forms: pd.Series) -> pd.Series:
        texts = restore(pa.array(outputs, pa.large_string()), forms.to_numpy(object))
        return pd.Series(texts.to_pylist(), dtype=object)

    return back(output, form)
