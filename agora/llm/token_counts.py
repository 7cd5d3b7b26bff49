"""Counting the tokens of texts under a unigram vocabulary without building the tokens.

An Aho-Corasick automaton lists every vocabulary piece ending at each character. Dynamic
programming keeps, for each position, the best total score and the number of pieces on its path.
Of equally good paths the one whose last piece is longest wins, as in the tokenizers. A character
that no piece covers scores ten less than the worst piece and becomes one token for each UTF-8 byte.
Scores are added in double precision.
"""

from __future__ import annotations

import re

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from agora.llm.columns import add_text_columns

MARKER = "▁"
UNKNOWN_PENALTY = 10.0
TABLE_WORDS = 500_000
_MARKED = re.compile(f"{MARKER}+[^{MARKER}]*")


def read_vocabulary(model_file: str) -> dict[str, float]:
    """Each piece that text can match, with its score, of a SentencePiece model file."""
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    return {library.id_to_piece(i): library.get_score(i) for i in range(library.get_piece_size())
            if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i) or library.is_unused(i))}


class PieceCounter:
    """Counts the pieces of the best segmentation."""

    def __init__(self, vocabulary: dict[str, float]):
        self.matches = ahocorasick.Automaton()
        for piece, score in vocabulary.items():
            self.matches.add_word(piece, (len(piece), score))
        self.matches.make_automaton()
        self.unknown = min(vocabulary.values()) - UNKNOWN_PENALTY
        self.by_word = not any(MARKER in piece.lstrip(MARKER) for piece in vocabulary)
        self.known: dict[str, int] = {}

    def count_marked(self, text: str) -> int:
        """The number of pieces of a text whose spaces are markers already."""
        best, pieces = [0.0], [0]
        found: list[list[tuple[int, float]]] = [[] for _ in text]
        for end, match in self.matches.iter(text):
            found[end].append(match)
        for end, matches in enumerate(found, 1):
            top, count = None, 0
            for size, score in matches:  # longest first
                total = best[end - size] + score
                if top is None or total > top:
                    top, count = total, pieces[end - size] + 1
            if not matches or matches[-1][0] != 1:
                total = best[end - 1] + self.unknown
                if top is None or total > top:
                    top, count = total, pieces[end - 1] + len(text[end - 1].encode())
            best.append(top)
            pieces.append(count)
        return pieces[-1]

    def count(self, text: str) -> int:
        """The number of pieces of a text; a marker is put before it, as the tokenizers do."""
        if not text:
            return 0
        marked = MARKER + text.replace(" ", MARKER)
        if not self.by_word:
            return self.count_marked(marked)
        words, known = _MARKED.findall(marked), self.known
        if len(known) > TABLE_WORDS:
            known.clear()
        for word in words:
            if word not in known:
                known[word] = self.count_marked(word)
        return sum(map(known.__getitem__, words))


def count_tokens(docs: DataFrame, vocabulary: dict[str, float], text: str = "text") -> DataFrame:
    """Add ``n_tokens``, the number of tokens of each whole text; a null or empty text has none.

    Where no piece has a marker after another character, the best segmentation of a text is that of
    its marked words, so repeated words are counted once for a task. An existing column of the name is replaced.
    """
    def start():
        counter = PieceCounter(vocabulary)
        return lambda part: [pa.array([counter.count(t or "") for t in part.to_pylist()], pa.int64())]

    return add_text_columns(docs, text, T.StructType([T.StructField("n_tokens", T.LongType())]), start)
