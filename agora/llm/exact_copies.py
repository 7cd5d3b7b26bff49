"""Groups of equal texts, found by fingerprints and confirmed by comparing the texts themselves.

A fingerprint is the value of a polynomial whose coefficients are the text's bytes. Pieces of a text are hashed side by
side, and the pieces' values combine by shifting each by the number of bytes after it, so a text of any length
costs the same for each byte. Texts with equal fingerprints are then compared piece by piece: copies collapse where they are read, so
a text held by a third of all rows reaches the shuffle once for each task.
"""

from __future__ import annotations

from itertools import accumulate, count, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agora.llm.columns import bound_batches
from agora.llm.components import stored
from agora.llm.words import slices, text_bytes

PIECE = 1 << 14          # bytes hashed and compared at a time
PRIME = (1 << 31) - 1
FILTER_BITS = 26         # of the filter for repeated fingerprints, 8 MB; where it fills up, more texts are compared in vain


def evaluation_points(turn: int) -> tuple[int, int]:
    """Where the polynomials are evaluated in this turn."""
    return tuple(np.random.default_rng(turn).integers(1 << 20, PRIME, 2).tolist())


class Pieces:
    """The bytes of some texts cut into pieces; all pieces of a text but the first are full."""

    def __init__(self, texts: pa.Array):
        self.data, self.offsets = text_bytes(texts)
        self.count = np.maximum(-(-np.diff(self.offsets) // PIECE), 1)
        self.text = np.repeat(np.arange(len(texts)), self.count)
        self.first = np.cumsum(self.count) - self.count
        self.later = (self.first + self.count)[self.text] - 1 - np.arange(len(self.text))
        self.end = self.offsets[self.text + 1] - self.later * PIECE
        self.start = np.maximum(self.end - PIECE, self.offsets[self.text])

    def fingerprints(self, points: tuple[int, int]) -> np.ndarray:
        """One value for each text, from the polynomial's remainders at both points."""
        out = np.zeros(len(self.count), np.int64)
        behind = np.repeat(self.end, self.end - self.start) - 1 - np.arange(len(self.data))
        for point in points:
            powers = _powers(point, PIECE)
            sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(self.data * powers[behind])))
            values = (sums[self.end] - sums[self.start]) % np.uint64(PRIME)
            shifts = _powers(pow(point, PIECE, PRIME), int(self.count.max(initial=1)))
            shifted = values * shifts[self.later] % np.uint64(PRIME)
            out = out * (PRIME + 1) + (np.add.reduceat(shifted, self.first) % np.uint64(PRIME)).astype(np.int64)
        return out

    def column(self) -> pa.Array:
        """The pieces as binary values."""
        ends = np.concatenate((self.start[:1], self.end)).astype(np.int64)
        found = pa.Array.from_buffers(pa.large_binary(), len(self.end), [None, pa.py_buffer(ends), pa.py_buffer(self.data)])
        return found.cast(pa.binary())


def _powers(base: int, count: int) -> np.ndarray:
    return np.fromiter(accumulate(repeat(base, count - 1), lambda a, b: a * b % PRIME, initial=1), np.uint64, count)


def _repeated(groups: DataFrame) -> np.ndarray:
    """A bit for each cell of a fixed-size table to which a repeated fingerprint hashes."""
    bit = F.pmod("fingerprint", F.lit(1 << FILTER_BITS)) + 1
    parts = (groups.select(bit.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")).collect())
    bits = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for part, held in parts:
        bits[(part - 1) * len(held):part * len(held)] = np.frombuffer(held, np.uint8)
    return bits


def _texts_differ(texts: DataFrame, groups: DataFrame, points: tuple[int, int]) -> bool:
    """Whether differing texts share a size and a fingerprint: a piece at some place then has two values."""
    bits = _repeated(groups)

    def run(batches):
        for batch in batches:
            for _, part in slices(batch.column(0)):
                pieces = Pieces(part)
                value = pieces.fingerprints(points)
                cell = value % (1 << FILTER_BITS)
                asked = ((bits[cell >> 3] >> (cell & 7).astype(np.uint8)) & 1 == 1)[pieces.text]
                columns = [pa.array(value[pieces.text]), pa.array(np.diff(pieces.offsets)[pieces.text]), pa.array(pieces.later),
                           pieces.column()]
                yield pa.RecordBatch.from_arrays([column.filter(pa.array(asked)) for column in columns],
                                                 names=["fingerprint", "size", "place", "piece"])

    return not (texts.mapInArrow(run, "fingerprint bigint, size bigint, place bigint, piece binary")
                .groupBy("fingerprint", "size", "place").agg(F.min("piece").alias("low"), F.max("piece").alias("high"))
                .where("low != high").isEmpty())


def equal_text_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """Each row's group of equal texts: ``key``, the columns of ``keep``, ``keep_id``, ``group_size`` and ``kept``.

    Texts are equal when all their bytes are; a null text counts as an empty one. The row with the largest key stays, and
    ``keep_id`` is its key. A row without a key stays only where no row of its group has one. Rows that repeat a key stay or
    go together. Should differing texts share a fingerprint, all texts are fingerprinted anew at other points.
    """
    bound_batches(docs.sparkSession)
    plain = docs.select(F.col(key).alias("_key"), F.struct(F.lit(0).alias("_none"), *keep).alias("_keep"), F.col(text).alias("_text"))
    schema = T.StructType([*plain.schema.fields[:2], T.StructField("fingerprint", T.LongType()), T.StructField("size", T.LongType())])
    for turn in count():
        points = evaluation_points(turn)

        def digest(batches, points=points):
            for batch in batches:
                for first, part in slices(batch.column(2)):
                    pieces = Pieces(part)
                    yield pa.RecordBatch.from_arrays([*batch.slice(first, len(part)).columns[:2], pa.array(pieces.fingerprints(points)),
                                                      pa.array(np.diff(pieces.offsets))], names=schema.names)

        keyed = stored(plain.mapInArrow(digest, schema))
        groups = (keyed.groupBy("fingerprint", "size").agg(F.max("_key").alias("keep_id"), F.count("*").alias("group_size"))
                  .where("group_size > 1"))
        if not _texts_differ(plain.select("_text"), groups, points):
            break
    grouped = keyed.join(groups, ["fingerprint", "size"], "left")
    alone = F.col("group_size").isNull()
    stays = F.when(alone, F.col("_key")).otherwise(F.col("keep_id"))
    return grouped.select(F.col("_key").alias(key), *[F.col("_keep")[name].alias(name) for name in keep], stays.alias("keep_id"),
                          F.coalesce("group_size", F.lit(1)).alias("group_size"), stays.eqNullSafe(F.col("_key")).alias("kept"))
