"""Language identification with a string kernel.

Two texts are as similar as the share of byte n-grams of one to four bytes that both hold (a blended
spectrum kernel on presence: common n-grams over the geometric mean of both counts). A bounded
labelled sample gives the landmarks of a Nyström approximation, and one-versus-rest kernel ridge
regression is solved in its feature space. Since the kernel is linear in a text's presence vector, the
landmarks and the regression fold into one matrix, and texts are scored by batched matrix products.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agora.llm.columns import add_text_columns
from agora.llm.samples import sample_by_class

UNDETERMINED = "und"
BITS = 15
LONGEST = 4
TRAIN_ROWS = 400
ALL_TRAIN_ROWS = 1200
LANDMARKS = 384
RIDGE = 1e-3
SHARPNESS = 6.0
BATCH = 64
UNPACKED = 128       # presence vectors held as numbers at a time while training
_ODD = np.uint32(2654435761)


def mark_ngrams(text: str, present: np.ndarray) -> None:
    """Set the cells of ``present`` that the text's n-grams of one to ``LONGEST`` bytes hash to."""
    data = np.frombuffer(text.lower().encode(), np.uint8).astype(np.uint32)
    code = np.zeros(len(data), np.uint32)
    for size in range(1, LONGEST + 1):
        if len(data) < size:
            break
        code = (code[:len(data) - size + 1] << np.uint32(8)) | data[size - 1:]
        present[((code ^ np.uint32(size * 0x01000193)) * _ODD) >> np.uint32(32 - BITS)] = True


@dataclass
class LanguageModel:
    """The classes and, for each n-gram cell, its weight for each class."""

    languages: list[str]
    weights: np.ndarray

    def scores(self, texts: list[str]) -> np.ndarray:
        """The share of belief in each language for each text."""
        out = np.zeros((len(texts), len(self.languages)))
        for first in range(0, len(texts), BATCH):
            part = texts[first:first + BATCH]
            present = np.zeros((len(part), 1 << BITS), bool)
            for row, text in enumerate(part):
                mark_ngrams(text, present[row])
            size = np.sqrt(np.maximum(present.sum(1), 1))[:, None]
            out[first:first + len(part)] = present.astype(np.float32) @ self.weights / size
        belief = np.exp(SHARPNESS * (out - out.max(1, keepdims=True))) if self.languages else out
        return belief / belief.sum(1, keepdims=True)


def _unit_rows(packed: np.ndarray) -> np.ndarray:
    """Presence vectors of length one, from their packed bits."""
    rows = np.unpackbits(packed, axis=1).astype(np.float32)
    rows /= np.sqrt(np.maximum(rows.sum(1, keepdims=True), 1))
    return rows


def fit(packed: np.ndarray, labels: list[str], landmarks: int = LANDMARKS) -> LanguageModel:
    """Kernel ridge regression, one language against the rest, on presence vectors given as packed bits.

    Only the landmarks are unpacked as a whole, so training takes little memory.
    """
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((1 << BITS, 0), np.float32))
    marks = _unit_rows(packed[np.unique(np.linspace(0, len(packed) - 1, min(landmarks, len(packed))).astype(int))])
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    good = values > 1e-6 * values.max()
    whiten = vectors[:, good] / np.sqrt(values[good])
    features = np.concatenate([_unit_rows(packed[i:i + UNPACKED]) @ marks.T for i in range(0, len(packed), UNPACKED)]) @ whiten
    target = np.array([[1.0 if label == name else 0.0 for name in languages] for label in labels])
    share = target.mean(0)
    balance = (target / np.maximum(share, 1e-9)).sum(1, keepdims=True)
    gram = features.T @ (features * balance) + RIDGE * len(packed) * np.eye(features.shape[1])
    solved = np.linalg.solve(gram, features.T @ (target * balance))
    folded, cells = whiten @ solved, marks.shape[1]
    weights = np.concatenate([marks[:, i:i + cells // 16].T @ folded for i in range(0, cells, cells // 16)])
    return LanguageModel(languages, weights.astype(np.float32))


def train_language_model(docs: DataFrame, usable: Column, key: str = "doc_id", text: str = "text",
                         lang: str = "lang", rows: int = TRAIN_ROWS) -> LanguageModel:
    """Learn from about ``rows`` documents of each language among the ``usable`` ones, ``ALL_TRAIN_ROWS`` together at most.

    Only fixed-size presence vectors of the sample reach the driver, however long its texts are.
    """
    picked = sample_by_class(docs.where(usable).where(F.col(text).isNotNull()), key, F.col(lang), rows, ALL_TRAIN_ROWS)

    def start():
        def compute(part: pa.Array) -> list:
            packed = []
            for value in part.to_pylist():
                present = np.zeros(1 << BITS, bool)
                mark_ngrams(value or "", present)
                packed.append(np.packbits(present).tobytes())
            return [packed]
        return compute

    vectors = add_text_columns(picked.select(F.col(key).alias("_key"), "_class", F.col(text).alias("_text")), "_text",
                               T.StructType([T.StructField("_present", T.BinaryType())]), start)
    found = sorted(vectors.select("_key", "_class", "_present").collect(), key=lambda row: (str(row[0]), row[1]))
    packed = np.frombuffer(b"".join(row[2] for row in found), np.uint8).reshape(-1, (1 << BITS) // 8)
    return fit(packed, [row[1] for row in found])


def identify_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) of each whole text.

    A text that is null or has no letter is ``und`` with score 0, as is every text when the model
    knows no language. Existing columns of these names are replaced.
    """
    def start():
        def compute(part: pa.Array) -> list:
            texts = [t or "" for t in part.to_pylist()]
            known = [bool(model.languages) and any(map(str.isalpha, t)) for t in texts]
            scores = model.scores([t for t, has in zip(texts, known) if has])
            best = iter(zip(scores.argmax(1), scores.max(1)) if len(scores) else ())
            pairs = [next(best) if has else None for has in known]
            return [[model.languages[p[0]] if p else UNDETERMINED for p in pairs],
                    [float(p[1]) if p else 0.0 for p in pairs]]
        return compute

    return add_text_columns(docs, text, T.StructType([T.StructField("lang_pred", T.StringType()),
                                                      T.StructField("score", T.DoubleType())]), start)
