"""Toxicity scores learned from confirmed toxic texts and unlabelled text.

Unlabelled text holds toxic texts too, in a share that is estimated from it. The classifier
therefore minimizes the non-negative positive-unlabelled risk: the unlabelled texts' loss as negatives,
less the share's part of the toxic texts' loss as negatives; when that estimate falls below
zero, its gradient is turned round. The features are the words that toxic texts hold clearly more often than unlabelled ones.
Labelled texts kept aside tell how many toxic and clean texts a limit marks. Together with the number of unlabelled texts that it marks,
that gives the share of toxic ones among them, and the limit with the fewest errors at that share, whatever share the labels have.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agora.llm.columns import add_text_columns, bound_batches
from agora.llm.samples import sample_by_class
from agora.llm.words import slices, words_of

BITS = 20
FEATURES = 1536
EVIDENCE = 20.0      # of a word, as a log-likelihood ratio (G-test)
TOXIC_ROWS = 2000
CLEAN_ROWS = 2000
UNLABELLED_ROWS = 6000
ROUNDS = 200
RATE = 0.03
WEIGHT_DECAY = 1e-4
FIRST_SHARE = 0.1
UNLABELLED, TOXIC, ASIDE_TOXIC, ASIDE_CLEAN = range(4)


def held_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct words of each text: text index and the cell that the word hashes to."""
    words = words_of(texts, plain=True)
    pairs = np.unique(words.text << BITS | (words.hashes >> np.uint64(64 - BITS)).astype(np.int64))
    return pairs >> BITS, pairs & ((1 << BITS) - 1)


def _sigmoid(value: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(value, -30, 30)))


@dataclass
class ToxicityModel:
    """A weight for each n-gram cell (zero for most) and the intercept."""

    weights: np.ndarray
    intercept: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        text, cell = held_words(texts)
        return _sigmoid(np.bincount(text, self.weights[cell], len(texts)) + self.intercept)


def fit(toxic: np.ndarray, unlabelled: np.ndarray, prior: float) -> tuple[np.ndarray, float]:
    """Weights and intercept of the logistic classifier with the least non-negative risk, if ``prior`` is the toxic share of unlabelled text."""
    toxic, unlabelled = toxic.astype(np.float32, copy=False), unlabelled.astype(np.float32, copy=False)
    weights, intercept = np.zeros(toxic.shape[1], np.float32), 0.0
    mean, square = np.zeros(len(weights) + 1), np.zeros(len(weights) + 1)
    for turn in range(1, ROUNDS + 1):
        on_toxic, on_rest = toxic @ weights + intercept, unlabelled @ weights + intercept
        negative_risk = np.logaddexp(0, on_rest).mean() - prior * np.logaddexp(0, on_toxic).mean()
        as_negative, rest = prior * _sigmoid(on_toxic) / len(toxic), _sigmoid(on_rest) / len(unlabelled)
        if negative_risk >= 0:
            push, pull = -prior / len(toxic) * (1 - _sigmoid(on_toxic)) - as_negative, rest
        else:
            push, pull = as_negative, -rest
        slope = np.append(push.astype(np.float32) @ toxic + pull.astype(np.float32) @ unlabelled
                          + WEIGHT_DECAY * weights, push.sum() + pull.sum())
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        step = RATE * mean / (1 - 0.9 ** turn) / (np.sqrt(square / (1 - 0.99 ** turn)) + 1e-8)
        weights, intercept = weights - step[:-1].astype(np.float32), intercept - step[-1]
    return weights, float(intercept)


def best_limit(toxic: np.ndarray, clean: np.ndarray, unlabelled: np.ndarray) -> tuple[float, float]:
    """The limit that makes the fewest errors among unlabelled texts, and their toxic share, from the scores of all three groups."""
    seen = np.unique(np.concatenate((toxic, clean)))
    limits = np.append((seen[1:] + seen[:-1]) / 2, seen[-1] + 1)
    hit, alarm, marked = (1 - np.searchsorted(np.sort(each), limits, "right") / len(each) for each in (toxic, clean, unlabelled))
    clearest = int((hit - alarm).argmax())
    share = (marked[clearest] - alarm[clearest]) / max(hit[clearest] - alarm[clearest], 1e-3)
    share = float(np.clip(share, 1 / len(unlabelled), 0.99))
    return float(limits[(share * (1 - hit) + (1 - share) * alarm).argmin()]), share


def _telling_words(picked: DataFrame, sizes: dict[int, int], text: str) -> np.ndarray:
    """The cells of at most ``FEATURES`` words with the clearest surplus in toxic texts of the sample."""
    def run(batches):
        counts = np.zeros((2, 1 << BITS), np.int64)
        for batch in batches:
            kinds = batch.column(1).to_numpy()
            for first, part in slices(batch.column(0)):
                owner, cell = held_words(part)
                np.add.at(counts, (kinds[first + owner], cell), 1)
        cells = np.flatnonzero(counts.any(0))
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(counts[TOXIC][cells]), pa.array(counts[UNLABELLED][cells])],
                                         names=["cell", "toxic", "rest"])

    n_toxic, n_rest = (F.lit(float(max(sizes.get(kind, 0), 1))) for kind in (TOXIC, UNLABELLED))
    rest = F.greatest("rest", F.lit(0.5))
    expected = (F.col("toxic") + rest) / (n_toxic + n_rest)
    evidence = 2 * (F.col("toxic") * F.log(F.col("toxic") / (expected * n_toxic)) + rest * F.log(rest / (expected * n_rest)))
    found = (picked.where(F.col("_class").isin(TOXIC, UNLABELLED)).select(text, "_class").mapInArrow(run, "cell bigint, toxic bigint, rest bigint")
             .groupBy("cell").agg(F.sum("toxic").alias("toxic"), F.sum("rest").alias("rest"))
             .where((F.col("toxic") > 1) & (F.col("toxic") / n_toxic > rest / n_rest) & (evidence > EVIDENCE))
             .orderBy(F.desc(evidence), "cell").limit(FEATURES))
    return np.array(sorted(row[0] for row in found.collect()), np.int64)


def train_toxicity_model(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                         toxic: str = "toxic") -> ToxicityModel:
    """Learn from the toxic rows of ``labels`` and from ``docs`` taken as unlabelled text.

    About ``TOXIC_ROWS`` toxic, ``CLEAN_ROWS`` clean and ``UNLABELLED_ROWS`` other documents are used; a third of the toxic and all clean ones
    are kept aside to set the limit. Without them the classifier's own limit holds. Without a toxic row, or a word that tells toxic texts, every text scores 0.
    """
    bound_batches(docs.sparkSession)
    marked = labels.where(F.col(toxic).isNotNull()).groupBy(key).agg(F.max(toxic).cast("int").alias("_toxic"))
    aside = F.pmod(F.xxhash64(F.lit("aside"), key), F.lit(3)) == 0
    kind = F.when(F.col("_toxic") == 0, ASIDE_CLEAN).when(aside, ASIDE_TOXIC).otherwise(TOXIC)
    confirmed = sample_by_class(marked, key, F.col("_toxic"), max(TOXIC_ROWS, CLEAN_ROWS)).select(key, kind.alias("_class"))
    plain = docs.select(key, text)
    picked = (plain.join(F.broadcast(confirmed), key)
              .unionByName(sample_by_class(plain, key, F.lit(UNLABELLED), UNLABELLED_ROWS)))
    sizes = {row["_class"]: row["count"] for row in picked.groupBy("_class").count().collect()}
    cells = _telling_words(picked, sizes, text) if TOXIC in sizes else np.zeros(0, np.int64)
    weights = np.zeros(1 << BITS, np.float32)
    if not len(cells):
        return ToxicityModel(weights, -30.0)
    place = np.full(1 << BITS, -1)
    place[cells] = np.arange(len(cells))

    def start():
        def compute(part: pa.Array) -> list:
            held, (owner, cell) = np.zeros((len(part), len(cells)), bool), held_words(part)
            known = place[cell] >= 0
            held[owner[known], place[cell[known]]] = True
            return [[row.tobytes() for row in np.packbits(held, axis=1)]]
        return compute

    held = add_text_columns(picked.select(F.col(key).alias("_key"), "_class", F.col(text).alias("_text")), "_text",
                            T.StructType([T.StructField("_held", T.BinaryType())]), start)
    rows = sorted(held.select("_class", "_key", "_held").collect(), key=lambda row: (row[0], str(row[1]), row[2]))
    packed = np.frombuffer(b"".join(row[2] for row in rows), np.uint8).reshape(len(rows), -1)
    kinds = np.array([row[0] for row in rows])
    groups = [np.unpackbits(packed[kinds == kind], axis=1, count=len(cells)).astype(np.float32)
              for kind in (TOXIC, ASIDE_TOXIC, ASIDE_CLEAN, UNLABELLED)]
    share = FIRST_SHARE
    for _ in range(2):  # the second time with the share that the first one finds
        weights[cells], intercept = fit(groups[0], groups[3], share)
        if len(groups[1]) and len(groups[2]):
            limit, share = best_limit(*[each @ weights[cells] for each in groups[1:]])
            intercept = -limit
    return ToxicityModel(weights, intercept)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1, higher for likelier toxic) and ``predicted`` (1 from 0.5 on) of each whole text.

    A null text scores as an empty one. Existing columns of these names are replaced.
    """
    def start():
        def compute(part: pa.Array) -> list:
            scores = model.scores(part)
            return [pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))]
        return compute

    return add_text_columns(docs, text, T.StructType([T.StructField("score", T.DoubleType()),
                                                      T.StructField("predicted", T.IntegerType())]), start)
