"""Drawing documents that resemble a target collection (importance resampling over hashed word runs).

Runs of one to three words are hashed into a fixed number of buckets, which are counted over all documents and over the whole target.
A document's weight is the sum of its runs' log ratios, and the highest weights after adding seeded Gumbel noise are a draw
without replacement in proportion to the ratios. The texts of a batch are joined with a separator that no word holds, so one
regular expression finds all words at once; the texts' offsets then tell which runs would cross into the next text.
"""

from __future__ import annotations

import math
import re
from itertools import islice
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agora.llm.columns import bound_batches
from agora.llm.components import stored
from agora.llm.words import slices
from agora.operators.ids import assign_ids

LONGEST = 3          # words in a run
BUCKETS = 10_000
LEAST_WORDS = 20     # of a document that can be drawn
BLOCK_WORDS = 1 << 18
# Bytes of letters a-z, digits and all characters beyond ASCII.
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SEPARATOR = b"\x00"


def word_runs(texts: pa.Array):
    """Blocks of (text index, number of words in the run, bucket) over all runs of the texts; A-Z count as a-z, null texts as empty."""
    filled = [(text or "").encode().lower() for text in texts.to_pylist()]
    offsets = np.cumsum([0, *[len(text) + 1 for text in filled]])
    found = WORD.finditer(SEPARATOR.join(filled))
    starts, words = [], []
    while True:
        # The last words of a block open the next one, so that no run is lost between them.
        block = list(islice(found, BLOCK_WORDS))
        fresh = len(words)
        starts += [match.start() for match in block]
        words += [match[0] for match in block]
        owner = np.searchsorted(offsets, starts, "right") - 1
        spaced, hashes = [b" " + word for word in words], list(map(crc32, words))
        for size in range(1, LONGEST + 1):
            if size > 1:
                hashes = list(map(crc32, spaced[size - 1:], hashes))
            old = max(fresh - size + 1, 0)
            first = owner[old:len(hashes)]
            whole = first == owner[old + size - 1:]
            yield first[whole], size, np.fromiter(islice(hashes, old, None), np.int64, len(hashes) - old)[whole] % BUCKETS
        if len(block) < BLOCK_WORDS:
            return
        starts, words = starts[1 - LONGEST:], words[1 - LONGEST:]


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many runs of all texts fall into each bucket; each task sends one count for a bucket."""
    def run(batches):
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, part in slices(batch.column(0)):
                for _, _, buckets in word_runs(part):
                    counts += np.bincount(buckets, minlength=BUCKETS)
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], names=["bucket", "runs"])

    bound_batches(texts.sparkSession)
    out = np.zeros(BUCKETS, np.int64)
    for bucket, runs in texts.mapInArrow(run, "bucket bigint, runs bigint").groupBy("bucket").agg(F.sum("runs")).collect():
        out[bucket] = runs
    return out


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to its share in the documents, one run added to every bucket."""
    of_documents, of_target = int(documents.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1) * of_documents / ((s + 1) * of_target)))
                     for s, t in zip(documents.tolist(), target.tolist())], np.int64)


def gumbel_noise(key: Column, seed: int) -> Column:
    """Thousandths of a Gumbel variate, fixed by the seed and the key."""
    digits = F.substring(F.sha2(F.concat_ws(":", F.lit(str(seed)), key.cast("string")), 256), 1, 8)
    share = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000.0 * F.log(-F.log(share))).cast("bigint")


def draw_like_target(docs: DataFrame, target: DataFrame, percent: int, seed: int = 42, key: str = "doc_id", text: str = "text",
                     target_text: str = "text") -> DataFrame:
    """Each document's ``n_features`` (runs), ``weight``, ``score`` and ``rank`` among those drawn, null for the rest.

    ``percent`` of the documents with at least ``LEAST_WORDS`` words are drawn, the highest scores first, ties to the smaller key.
    A null or empty text has no runs and weight 0. Repeated rows count as rows of their own and share a score; other columns are left out.
    """
    plain = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    gains = bucket_gains(bucket_counts(plain.select("_text")), bucket_counts(target.select(target_text)))
    schema = T.StructType([plain.schema.fields[0], *[T.StructField(name, T.LongType()) for name in ("n_words", "n_features", "weight")]])

    def weigh(batches):
        for batch in batches:
            for first, part in slices(batch.column(1)):
                totals = np.zeros((3, len(part)), np.int64)
                for owner, size, buckets in word_runs(part):
                    runs = np.bincount(owner, minlength=len(part))
                    totals[0] += runs * (size == 1)
                    totals[1] += runs
                    np.add.at(totals[2], owner, gains[buckets])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(part)), *map(pa.array, totals)], names=schema.names)

    scored = stored(plain.mapInArrow(weigh, schema).withColumn("score", F.col("weight") + gumbel_noise(F.col("_key"), seed)))
    able = scored.where(F.col("n_words") >= LEAST_WORDS).withColumn("_from_top", -F.col("score"))
    drawn = able.count() * percent // 100
    ranked = assign_ids(able, "rank", ["_from_top", "_key"]).withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    columns = [F.col("_key").alias(key), "n_features", "weight", "score"]
    return ranked.select(*columns, "rank").unionByName(
        scored.where(F.col("n_words") < LEAST_WORDS).select(*columns, F.lit(None).cast("bigint").alias("rank")))
