"""Words of whole batches of texts as numpy arrays: places, hashes and window hashes.

Hashes are polynomials over 64-bit integers. The hash of any word or window
is the difference of two prefix sums, divided by the power at its start, so
one pass over the bytes serves every word of a batch.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

WORD_BASE = 0x9E3779B97F4A7C15
WINDOW_BASE = 0xD6E8FEB86659FD93


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A table that is true for the bytes of the given inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


#: Everything but the space and the controls from tab to carriage return.
NOT_SPACE = ~byte_class((0x20, 0x20), (0x09, 0x0D))
#: ASCII letters and digits, and every character beyond ASCII.
LETTERS = byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))

_CODES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(WORD_BASE))
_FOLDED = _CODES.copy()
_FOLDED[0x41:0x5B] = _CODES[0x61:0x7B]
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, count: int) -> np.ndarray:
    have = _POWERS.get(base)
    if have is None or len(have) < count:
        steps = np.full(max(count, 1 << 16), base, np.uint64)
        steps[0] = 1
        have = _POWERS[base] = np.cumprod(steps)
    return have[:count]


def _span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(base, len(values)), out=sums[1:])
    inverse = pow(base, -1, 1 << 64)
    return mixed((sums[ends] - sums[starts]) * _powers(inverse, len(values) + 1)[starts])


@dataclass
class Words:
    """The words of some texts, one after the other."""

    hashes: np.ndarray  #: one number for each word
    first: np.ndarray  #: the first word of each text, then the number of all words
    text: np.ndarray  #: the text of each word
    starts: np.ndarray  #: first byte of each word, counted over all the texts
    ends: np.ndarray

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """First words and hashes of all windows of ``length`` words inside one text."""
        room = self.first[self.text + 1] - np.arange(len(self.text))
        at = np.flatnonzero(room >= length)
        return at, _span_hashes(self.hashes, at, at + length, WINDOW_BASE)


def words_of(texts: pa.Array, inside: np.ndarray, fold_case: bool = False) -> Words:
    """Find the runs of ``inside`` bytes in each text; ``fold_case`` takes A-Z as a-z."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    size = int(offsets[-1] - offsets[0])
    if not size:
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), np.zeros(len(texts) + 1, np.int64), none, none, none)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    edges = offsets[offsets < size]
    is_word = inside[data]
    before = np.concatenate(([False], is_word[:-1]))
    before[edges] = False
    starts = np.flatnonzero(is_word & ~before)
    after = np.concatenate((is_word[1:], [False]))
    after[offsets[offsets > 0] - 1] = False
    ends = np.flatnonzero(is_word & ~after) + 1
    hashes = _span_hashes((_FOLDED if fold_case else _CODES)[data], starts, ends, WORD_BASE)
    first = np.searchsorted(starts, offsets)
    return Words(hashes, first, np.repeat(np.arange(len(texts)), np.diff(first)), starts, ends)
