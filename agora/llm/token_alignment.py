"""Aligning the tokens of two tokenizers over the same texts.

Token lists are flattened with the index of their text, running sums of token lengths give each token's last byte, and
a hash join on text and last byte links the tokens that end together. Each linked pair of ids is then counted over all texts.
One of two linked tokens ends with the other's bytes, so the number of distinct pairs is at most the number of
bytes in both vocabularies, however many texts there are; the table of their counts therefore fits every task.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agora.llm.columns import add_text_columns
from agora.llm.pieces import MARKER, PieceTable
from agora.session import new_work_path

# How byte-level BPE tokenizers split a text before merging.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@dataclass
class Tokenizer:
    """The bytes of each token id and the function from texts to their lists of ids."""

    tokens: list[bytes]
    encode: Callable[[list[str]], list]


def byte_level_letters() -> dict[str, int]:
    """The byte that each printable stand-in of a byte-level vocabulary means."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in shown]
    return {chr(byte): byte for byte in shown} | {chr(256 + place): byte for place, byte in enumerate(hidden)}


@lru_cache(2)
def byte_level_tokenizer(definition: str) -> Tokenizer:
    """A byte-level BPE tokenizer from its JSON definition, whose ids follow the order of merges. Strings of special tokens are plain text."""
    model, letters = json.loads(definition)["model"], byte_level_letters()
    special = {token["content"] for token in json.loads(definition).get("added_tokens", ())}
    ranks = {bytes(map(letters.__getitem__, token)): number for token, number in model["vocab"].items() if token not in special}
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, number in ranks.items():
        tokens[number] = token
    library = tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return Tokenizer(tokens, lambda texts: [library.encode_to_numpy(" " + text, disallowed_special=()) for text in texts])


@lru_cache(2)
def piece_tokenizer(model: bytes) -> Tokenizer:
    """A SentencePiece tokenizer, which puts a space before a text by itself."""
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    names = [library.id_to_piece(number) for number in range(library.get_piece_size())]
    tokens = [bytes([int(name[3:5], 16)]) if library.is_byte(number) else name.replace(MARKER, " ").encode() for number, name in enumerate(names)]
    return Tokenizer(tokens, PieceTable(model).encode_all)


class Side:
    """One tokenizer's tokens of some texts, flattened: id, text index and last byte of each."""

    def __init__(self, ids: list, vocabulary: pa.Array):
        ends = np.cumsum([0, *map(len, ids)])
        flat = np.concatenate([np.zeros(0, np.int32), *ids]).astype(np.int32)
        nested = pa.LargeListArray.from_arrays(pa.array(ends), pa.array(flat))
        self.ids, self.text = pc.list_flatten(nested).to_numpy(), pc.list_parent_indices(nested).to_numpy()
        spelled = vocabulary.take(pa.array(self.ids))
        total = np.concatenate(([0], np.cumsum(pc.binary_length(spelled).to_numpy())))
        self.count, self.first = np.diff(ends), total[ends]
        self.last = total[1:] - self.first[self.text]
        self.joined = memoryview(spelled.buffers()[2] or b"").cast("B")

    def spells(self, place: int, text: bytes) -> bool:
        """Whether the text's tokens are its bytes."""
        return self.joined[self.first[place]:self.first[place + 1]] == text

    def keep(self, held: np.ndarray) -> None:
        """Forget the tokens of all other texts."""
        kept = held[self.text]
        self.ids, self.text, self.last, self.count = self.ids[kept], self.text[kept], self.last[kept], self.count * held


def tokens_ending_together(a: Side, b: Side) -> pa.Table:
    """The pairs of tokens with the same text and last byte, in that order."""
    tables = [pa.table({"text": side.text, "last": side.last, name: side.ids}) for side, name in ((a, "a"), (b, "b"))]
    return (tables[0].join(tables[1], keys=["text", "last"], join_type="inner", use_threads=False)
            .sort_by([("text", "ascending"), ("last", "ascending")]))


def written_groups(a: Side, b: Side, links: pa.Table, labels: pa.Array, texts: int) -> tuple[np.ndarray, list[memoryview]]:
    """Each text's number of groups and the groups themselves, as in ``1,2|3;4|5,6``: ids of both sides between common ends.

    ``labels`` holds every id followed by a comma, then by a bar, then by a semicolon.
    """
    place = lambda text, last: text.astype(np.int64) << 40 | last
    cuts = np.unique(place(links["text"].to_numpy(), links["last"].to_numpy()))
    of_a, of_b = (np.searchsorted(cuts, place(side.text, side.last)) for side in (a, b))
    ends_a, ends_b = (np.diff(of, append=-1) != 0 for of in (of_a, of_b))
    codes = np.zeros(len(of_a) + len(of_b), np.int64)
    size = len(labels) // 3
    codes[np.arange(len(of_a)) + np.searchsorted(of_b, of_a, "left")] = a.ids + size * ends_a
    codes[np.arange(len(of_b)) + np.searchsorted(of_a, of_b, "right")] = b.ids + 2 * size * ends_b
    spelled = labels.take(pa.array(codes))
    total = np.concatenate(([0], np.cumsum(pc.binary_length(spelled).to_numpy())))
    bounds = total[np.concatenate(([0], np.cumsum(a.count + b.count)))]
    joined = memoryview(spelled.buffers()[2] or b"").cast("B")
    return (np.bincount(cuts >> 40, minlength=texts),
            [joined[start:max(end - 1, start)] for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist())])


def link_tokens(docs: DataFrame, byte_level: str, pieces: bytes, outputs: tuple[str, ...] = ("groups",), text: str = "text") -> DataFrame:
    """Add each whole text's alignment: ``n_a``, ``n_b``, ``n_groups``, ``links`` and the chosen ``outputs``.

    ``a`` is the byte-level tokenizer given by its JSON definition, ``b`` the SentencePiece model; both read the text after a
    space. ``links`` holds a number for each linked pair, see :func:`pair_number`. ``groups`` lists the ids between common
    ends, ``groups_sha256`` digests that list. A null or empty text has no tokens, nor has one that a tokenizer
    doesn't give back byte for byte; its groups are empty, and so is their digest.
    """
    kinds = {"groups": T.StringType(), "groups_sha256": T.StringType()}

    def start():
        a, b = byte_level_tokenizer(byte_level), piece_tokenizer(pieces)
        spelled = [pa.array(each.tokens, pa.large_binary()) for each in (a, b)]
        size = max(len(a.tokens), len(b.tokens))
        labels = pa.array([f"{number}{mark}" for mark in ",|;" for number in range(size)], pa.large_string())

        def compute(part: pa.Array) -> list:
            texts = [value or "" for value in part.to_pylist()]
            sides = [Side(each.encode(texts), vocabulary) for each, vocabulary in zip((a, b), spelled)]
            held = np.array([value != "" and all(side.spells(place, f" {value}".encode()) for side in sides)
                             for place, value in enumerate(texts)], bool)
            for side in sides:
                side.keep(held)
            links = tokens_ending_together(*sides)
            n_groups, groups = written_groups(*sides, links, labels, len(texts))
            ends = np.searchsorted(links["text"].to_numpy(), np.arange(len(texts) + 1))
            pairs = pair_number(links["a"].to_numpy(), links["b"].to_numpy())
            found = {"groups": lambda: [bytes(each).decode() for each in groups],
                     "groups_sha256": lambda: [hashlib.sha256(each).hexdigest() if len(each) else "" for each in groups]}
            return [pa.array(sides[0].count), pa.array(sides[1].count), pa.array(n_groups),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(pairs)), *[found[name]() for name in outputs]]

        return compute

    counts = [T.StructField(name, T.LongType()) for name in ("n_a", "n_b", "n_groups")]
    return add_text_columns(docs, text, T.StructType([*counts, T.StructField("links", T.ArrayType(T.LongType())),
                                                      *[T.StructField(name, kinds[name]) for name in outputs]]), start)


def pair_number(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One number for a pair of ids: the first one above the lower 32 bits."""
    return a.astype(np.int64) << 32 | b


def count_pairs(linked: DataFrame) -> DataFrame:
    """How many links over all texts hold each pair of ids: ``pair`` and ``n``. Tasks count their own links first."""
    def run(batches):
        for batch in batches:
            found = pa.table({"pair": batch.column(0).flatten()}).group_by("pair", use_threads=False).aggregate([("pair", "count")])
            yield from found.select(["pair", "pair_count"]).rename_columns(["pair", "n"]).to_batches()

    return linked.select("links").mapInArrow(run, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))


def align_tokens(docs: DataFrame, byte_level_file: str, piece_file: str, outputs: tuple[str, ...] = ("groups",), text: str = "text") -> DataFrame:
    """The columns of :func:`link_tokens` with the links' counts over all texts in place of ``links``.

    ``n_links`` is the number of links, ``n_best`` that of links whose pair is the most frequent one of its second id (ties
    included), and ``count_sum`` adds up the pairs' counts over all links. Existing columns of these names are replaced.
    """
    spark = docs.sparkSession
    with open(byte_level_file, encoding="utf-8") as first, open(piece_file, "rb") as second:
        linked = link_tokens(docs, first.read(), second.read(), outputs, text)
    path = new_work_path(spark, "token-links")
    linked.drop(text).write.option("compression", "zstd").parquet(path)
    linked = spark.read.parquet(path)
    table = count_pairs(linked).toArrow().sort_by("pair")
    pairs, counts = (table[name].to_numpy() for name in ("pair", "n"))
    second = pairs & 0xFFFFFFFF
    most = np.zeros(int(second.max(initial=0)) + 1, np.int64)
    np.maximum.at(most, second, counts)
    best = counts == most[second]
    added = ["n_links", "n_best", "count_sum"]
    kept = [field for field in linked.schema.fields if field.name not in {"links", *added}]

    def run(batches):
        for batch in batches:
            links = batch.column("links")
            place = np.searchsorted(pairs, links.flatten().to_numpy())
            ends = np.concatenate(([0], np.cumsum(links.value_lengths().to_numpy())))
            sums = [np.concatenate(([0], np.cumsum(each[place].astype(np.int64))))[ends] for each in (best, counts)]
            yield pa.RecordBatch.from_arrays([*[batch.column(field.name) for field in kept], pa.array(np.diff(ends)), *[pa.array(np.diff(each)) for each in sums]],
                                             names=[*[field.name for field in kept], *added])

    return linked.mapInArrow(run, T.StructType([*kept, *[T.StructField(name, T.LongType()) for name in added]]))
