"""Words and word shingles of Arrow text columns as NumPy arrays of 64-bit hashes.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return; A-Z count as a-z. Texts are handled in slices of bounded size, so one batch of long
documents never needs more than a slice's worth of temporary arrays (a single longer text is a
slice of its own). A null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
STEP = np.uint64(0x9E3779B97F4A7C15)
_rng = np.random.default_rng(7)
_LETTER = _rng.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LETTER[65:91] = _LETTER[97:123]
_PLACE = _rng.integers(0, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_WHITE = np.zeros(256, bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True
_SYMBOL = np.arange(256) < 128
_SYMBOL[48:58] = _SYMBOL[65:91] = _SYMBOL[97:123] = False
_powers: dict[str, np.ndarray] = {}


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finalizer)."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers.get("up", ())) < size:
        room = max(size, SLICE_BYTES)
        base = int(STEP)
        for name, factor in (("up", base), ("down", pow(base, -1, 1 << 64))):
            table = np.full(room, factor, np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"], _powers["down"]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and each text's start in them (one more at the end)."""
    column = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive parts of a text column holding at most ``most`` bytes, with the first row of each."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start, done = 0, 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(sizes, done + most, "right")))
        yield start, texts.slice(start, stop - start)
        start, done = stop, int(sizes[stop - 1])


@dataclass
class Words:
    """The words of some texts in order: hash, text index and byte span; ``first`` is where each text begins."""

    hashes: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def words_of(texts: pa.Array, plain: bool = False) -> Words:
    """Every word of every text; ``plain`` splits at ASCII punctuation and symbols, too, and ignores the case of all letters."""
    data, offsets = text_bytes(pc.utf8_lower(texts) if plain else texts)
    inside = np.concatenate(([False], ~(_SYMBOL if plain else _WHITE)[data], [False]))
    before, after = inside[:-2].copy(), inside[2:].copy()
    cuts = offsets[1:-1]
    before[cuts[cuts < len(data)]] = False
    after[cuts[cuts > 0] - 1] = False
    start = np.flatnonzero(inside[1:-1] & ~before)
    end = np.flatnonzero(inside[1:-1] & ~after) + 1
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_LETTER[data] * up[:len(data)], out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))
    first = np.searchsorted(start, offsets)
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    return Words(hashes, text, start, end, first)


def sequence_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` consecutive words."""
    count = max(len(hashes) - size + 1, 0)
    total = np.zeros(count, np.uint64)
    for place in range(size):
        total += hashes[place:place + count] * _PLACE[place]
    return mix(total)


def shingles_of(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct ``size``-word shingles: text index and hash, sorted by both.

    A text with fewer words has its whole sequence as its only shingle, one without words none.
    """
    words = words_of(texts)
    counts = np.diff(words.first)
    runs = sequence_hashes(words.hashes, size)
    whole = words.text[:len(runs)] == words.text[size - 1:size - 1 + len(runs)]
    short = np.flatnonzero((counts > 0) & (counts < size))
    extra = np.array([mix((words.hashes[words.first[i]:words.first[i + 1]] * _PLACE[:counts[i]]).sum(keepdims=True)
                          + np.uint64(counts[i]))[0] for i in short], np.uint64)
    text = np.concatenate((words.text[:len(runs)][whole], short))
    hashes = np.concatenate((runs[whole], extra))
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    return text[new], hashes[new]
