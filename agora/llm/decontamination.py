"""Finding benchmark items inside documents.

A window of a document is as long as an item. Its SimHash, 64 signs of the weighted sums of its word shingles, differs from the item's in few
bits if both are similar. The fingerprints are searched by their eight bytes: where at most ``RADIUS`` bits differ, some byte
differs in at most two, so none within the radius is missed. At the threshold similarity about 15 % of the bits differ, and more than ``RADIUS`` do with
a chance of about one in a hundred thousand. Candidates are then compared exactly by their weighted shingles.
Words are compared without case, ASCII punctuation and symbols.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agora.llm.columns import add_text_columns, without
from agora.llm.words import mix, sequence_hashes, words_of

WORDS = 5
SIMILARITY = 0.8
ITEM_BYTES = 64 << 20
RADIUS = 23
COMPARED = 1 << 22   # pairs of windows and items looked up at a time
WINDOWS = 1 << 14    # fingerprinted at a time
_EVEN = 1e-6         # sums up to here count as zero, so that rounding doesn't decide a bit
_FILTER_BITS = 20
_BYTES = np.arange(256, dtype=np.uint8)
_CLOSE = np.bitwise_count(_BYTES[:, None] ^ _BYTES) <= RADIUS // 8
LEAK = T.StructType([T.StructField("item", T.LongType()), T.StructField("start_word", T.LongType()),
                     T.StructField("n_words", T.LongType()), T.StructField("similarity", T.DoubleType())])


def sign_sums(shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Running sums of the shingles' 64 signs, each times the shingle's weight, starting from zero."""
    signs = np.unpackbits(mix(shingles).view(np.uint8).reshape(-1, 8), axis=1).astype(np.float64) * 2 - 1
    return np.concatenate((np.zeros((1, 64)), np.cumsum(signs * weights[:, None], axis=0)))


class Fingerprints:
    """The SimHashes of items of one size, searched by their bytes."""

    def __init__(self, items: list[int], values: np.ndarray):
        self.items, self.values = np.array(items), values
        self.close = [_CLOSE[:, values[:, place]] for place in range(8)]

    def within_radius(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of a window and an item whose fingerprints differ in at most ``RADIUS`` bits."""
        found = []
        step = max(COMPARED // len(self.items), 1)
        for first in range(0, len(windows), step):
            part = windows[first:first + step]
            near = self.close[0][part[:, 0]]
            for place in range(1, 8):
                near = near | self.close[place][part[:, place]]
            window, item = np.nonzero(near)
            exact = np.bitwise_count(part[window] ^ self.values[item]).sum(1) <= RADIUS
            found.append((window[exact] + first, self.items[item[exact]]))
        return tuple(np.concatenate(each) for each in zip(*found))


class ItemIndex:
    """The items' shingles and their weights."""

    def __init__(self, items: list[tuple[int, str | None]]):
        words = words_of(pa.array([text for _, text in items], pa.large_string()), plain=True)
        self.ids = [item for item, _ in items]
        self.sizes = np.diff(words.first)
        self.shingles = [sequence_hashes(words.hashes[words.first[i]:words.first[i + 1]], min(WORDS, size))
                         for i, size in enumerate(self.sizes)]
        self.items_of: dict[int, list[int]] = defaultdict(list)
        for item, shingles in enumerate(self.shingles):
            for shingle in set(shingles.tolist()) if self.sizes[item] else ():
                self.items_of[shingle].append(item)
        self.sizes_of = {shingle: {int(self.sizes[item]) for item in held} for shingle, held in self.items_of.items()}
        self.known = np.array(sorted(self.items_of), np.uint64)
        self.weights = np.array([1 / len(self.items_of[shingle]) for shingle in self.known.tolist()])
        self.maybe = np.zeros(1 << _FILTER_BITS, bool)
        self.maybe[self.known >> np.uint64(64 - _FILTER_BITS)] = True
        self.by_size: dict[int, Fingerprints] = {}
        self.least: dict[int, float] = {}
        of_size = defaultdict(list)
        for item, size in enumerate(self.sizes.tolist()):
            of_size[size].append(item)
        for size, alike in of_size.items():
            if size:
                sums = np.array([sign_sums(self.shingles[item], self.weigh(self.shingles[item]))[-1] for item in alike])
                self.by_size[size] = Fingerprints(alike, np.packbits(sums > _EVEN, axis=1))
                self.least[size] = SIMILARITY * min(self.weigh(np.unique(self.shingles[item])).sum() for item in alike) - 1e-9

    def weigh(self, shingles: np.ndarray) -> np.ndarray:
        """A shingle's weight: one over the number of items that hold it, one if none does."""
        if not len(self.known):
            return np.ones(len(shingles))
        place = np.minimum(np.searchsorted(self.known, shingles), len(self.known) - 1)
        return np.where(self.known[place] == shingles, self.weights[place], 1.0)

    def similarity(self, item: int, shingles: np.ndarray) -> float:
        """The weight of the common distinct shingles over the weight of all."""
        own, other = np.unique(self.shingles[item]), np.unique(shingles)
        common = self.weigh(np.intersect1d(own, other, assume_unique=True)).sum()
        return float(common / (self.weigh(own).sum() + self.weigh(other).sum() - common))

    def leaks(self, hashes: np.ndarray, hits: dict[int, set[int]]) -> list[dict]:
        """The best window for each item found in one text, given the places of known shingles by the size of their items.

        Windows without enough known shingles for any item of the size are passed over.
        """
        best: dict[int, tuple[float, int]] = {}
        for full, held in sorted(hits.items()):
            size, width = min(full, len(hashes)), min(WORDS, full)
            count, places = size - width + 1, np.array(sorted(held))
            runs = sequence_hashes(hashes, width)
            if count < 1 or not len(runs):
                continue
            known = np.zeros(len(runs) + 1)
            known[places + 1] = self.weigh(runs[places])
            known = np.cumsum(known)
            starts = np.flatnonzero(known[count:] - known[:-count] >= self.least[full])
            cuts = np.union1d(np.flatnonzero(np.diff(starts) > count) + 1, np.arange(WINDOWS, len(starts), WINDOWS))
            for part in np.split(starts, cuts):
                if not len(part):
                    continue
                near = runs[part[0]:part[-1] + count]
                sums = sign_sums(near, self.weigh(near))
                offset = part - part[0]
                windows, items = self.by_size[full].within_radius(np.packbits(sums[offset + count] - sums[offset] > _EVEN, axis=1))
                for start, item in zip(part[windows].tolist(), items.tolist()):
                    best[item] = max(best.get(item, (0.0, 0)), (self.similarity(item, runs[start:start + count]), -start))
        return [{"item": self.ids[item], "start_word": -start, "n_words": min(int(self.sizes[item]), len(hashes)), "similarity": similarity}
                for item, (similarity, start) in sorted(best.items()) if similarity >= SIMILARITY]

    def find(self, texts: pa.Array) -> list[list[dict]]:
        """The leaks of each text."""
        words = words_of(texts, plain=True)
        hits: dict[int, dict[int, set[int]]] = defaultdict(lambda: defaultdict(set))
        for size in {min(WORDS, int(size)) for size in self.sizes if size}:
            runs = sequence_hashes(words.hashes, size)
            places = np.flatnonzero(self.maybe[runs >> np.uint64(64 - _FILTER_BITS)])
            places = places[words.text[places] == words.text[places + size - 1]]
            for place, shingle in zip(places.tolist(), runs[places].tolist()):
                text = int(words.text[place])
                for full in self.sizes_of.get(shingle, ()):
                    if min(WORDS, full) == size:
                        hits[text][full].add(place - int(words.first[text]))
        return [self.leaks(words.hashes[words.first[i]:words.first[i + 1]], hits[i]) if i in hits else []
                for i in range(len(texts))]


def find_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
               item_text: str = "text") -> DataFrame:
    """Add ``leaks``: the benchmark items that each whole text holds, with place, length and similarity.

    A window counts from ``SIMILARITY`` on; each item is reported once for a text, at its best window. Items with
    fewer than ``WORDS`` words must occur as they are; null and wordless ones never match. The items are
    compared in parts of at most about ``ITEM_BYTES``, so a task's index stays small for a benchmark of any size.
    """
    filled = benchmark.where(F.col(item_text).isNotNull() & F.col(item).isNotNull()).select(
        F.col(item).cast("bigint").alias("_item"), F.col(item_text).alias("_text")).distinct()
    total = filled.agg(F.sum(F.octet_length("_text"))).first()[0] or 0
    parts = total // ITEM_BYTES + 1
    found = without(docs, ["leaks"]).withColumn("leaks", F.array().cast(T.ArrayType(LEAK)))
    for part in range(parts):
        items = sorted(tuple(row) for row in filled.where(F.pmod(F.xxhash64("_item"), F.lit(parts)) == part).collect())

        def start(items=items):
            index = ItemIndex(items)
            return lambda texts: [index.find(texts)]

        found = (add_text_columns(found, text, T.StructType([T.StructField("_leaks", T.ArrayType(LEAK))]), start)
                 .withColumn("leaks", F.concat("leaks", "_leaks")).drop("_leaks"))
    return found
