"""SentencePiece encoding and decoding through a table of distinct marked words.

The BPE models handled here have no piece in which a white-space marker follows another character,
so no merge crosses into the next marked word. Each distinct marked word is therefore segmented
once for a task's table, and a text's ids are gathered from the table by position. The ids are those of
the library for the whole text.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from agora.llm.columns import add_text_columns

MARKER = "▁"
TABLE_WORDS = 300_000
_MARKED = re.compile(" +[^ ]*")
OUTPUTS = {
    "ids": T.ArrayType(T.IntegerType()), "decoded": T.StringType(), "n_tokens": T.LongType(),
    "ids_sha256": T.StringType(), "decoded_sha256": T.StringType(),
}


class PieceTable:
    """The ids of the distinct marked words seen so far; emptied when it holds ``TABLE_WORDS``."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.lone_marker = [self.library.piece_to_id(MARKER)]
        self._clear()

    def _clear(self) -> None:
        self.rows: dict[str, int] = {}
        self.ids, self.ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def encode(self, text: str) -> np.ndarray:
        """The ids of one text, without begin and end ids."""
        if not text:
            return np.zeros(0, np.int32)
        return self.encode_all([text])[0]

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        words = [_MARKED.findall(" " + text.replace(MARKER, " ")) if text else [] for text in texts]
        if len(self.rows) > TABLE_WORDS:
            self._clear()
        new = list({word for each in words for word in each if word not in self.rows})
        if new:
            # The library puts a marker of its own before a text, so the word's first one is left out.
            coded = [ids or self.lone_marker for ids in self.library.encode([word[1:] for word in new], num_threads=1)]
            self.rows.update(zip(new, range(len(self.rows), len(self.rows) + len(new))))
            sizes = np.fromiter(map(len, coded), np.int64, len(coded))
            self.ends = np.concatenate((self.ends, self.ends[-1] + np.cumsum(sizes)))
            self.ids = np.concatenate((self.ids, np.fromiter((i for ids in coded for i in ids), np.int32, sizes.sum())))
        return [self._gather(each) for each in words]

    def _gather(self, words: list[str]) -> np.ndarray:
        rows = np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))
        start, size = self.ends[rows], self.ends[rows + 1] - self.ends[rows]
        place = np.cumsum(size) - size
        return self.ids[np.repeat(start - place, size) + np.arange(size.sum())]


def crosses_words(model: bytes) -> bool:
    """Whether any piece of the model has a white-space marker after another character."""
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    return any(MARKER in library.id_to_piece(i).lstrip(MARKER) for i in range(library.get_piece_size()))


def encode_texts(docs: DataFrame, model_file: str, text: str = "text",
                 outputs: tuple[str, ...] = ("ids", "n_tokens")) -> DataFrame:
    """Add the chosen ``outputs`` of encoding each whole text, with begin and end ids, and decoding it again.

    ``ids`` are the token ids and ``n_tokens`` their number; ``decoded`` is the library's text for the
    ids; ``ids_sha256`` digests the ids as little-endian unsigned 32-bit integers, ``decoded_sha256`` the
    decoded text in UTF-8. A null text counts as an empty one, which has the begin and end ids only.
    Columns already named like an output are replaced. ``model_file`` is read once, by the caller.
    """
    with open(model_file, "rb") as file:
        model = file.read()
    if crosses_words(model):
        raise ValueError("this model has pieces that cross white-space markers")

    def start():
        table = PieceTable(model)
        begin, end = [table.library.bos_id()], [table.library.eos_id()]

        def compute(part: pa.Array) -> list:
            ids = [np.concatenate((begin, each, end)).astype("<u4")
                   for each in table.encode_all([t or "" for t in part.to_pylist()])]
            found = {"n_tokens": [len(each) for each in ids]}
            if "ids" in outputs:
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                flat = np.concatenate(ids).astype(np.int32) if ids else np.zeros(0, np.int32)
                found["ids"] = pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))
            if "ids_sha256" in outputs:
                found["ids_sha256"] = [hashlib.sha256(each.tobytes()).hexdigest() for each in ids]
            if {"decoded", "decoded_sha256"} & set(outputs):
                found["decoded"] = [table.library.decode(each.tolist()) for each in ids]
                found["decoded_sha256"] = [hashlib.sha256(t.encode()).hexdigest() for t in found["decoded"]]
            return [found[name] for name in outputs]

        return compute

    return add_text_columns(docs, text, T.StructType([T.StructField(name, OUTPUTS[name]) for name in outputs]), start)
