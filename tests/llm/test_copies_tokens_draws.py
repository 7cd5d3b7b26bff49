"""Exact copies, token alignment and importance resampling against plain versions, on rows made up for the tests."""

import hashlib
import json
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from agora.llm import exact_copies, importance, queries
from agora.llm.exact_copies import PIECE, Pieces, equal_text_groups
from agora.llm.importance import draw_like_target
from agora.llm.token_alignment import align_tokens, byte_level_letters

DOCS = "doc_id bigint, text string, group_size string, weight int"
ODD = ["", None, " ", "\x00", "a\x00b a\x00b", "▁x ▁ y", "<s> é\n日本😀 <|endoftext|>", "1 2 3", "word " * 9000, "word " * 9000, "word " * 8999 + "Word "]


def made_up_docs(spark, count=80, seed=5):
    """Random texts, some repeated, and odd rows; the last columns clash with those that operators add."""
    rng = random.Random(seed)
    texts = [" ".join(rng.choice(["The", "of", "ant", "bee's", "Cow-bell", "d-o-g", "élan", "fox"]) for _ in range(rng.randint(1, 60))) for _ in range(count)]
    texts += rng.choices(texts, k=30) + ODD
    return spark.createDataFrame([(i * 3, text, "x", 1) for i, text in enumerate(texts)], DOCS)


def expected_copies(docs):
    groups = defaultdict(list)
    for row in docs.collect():
        groups[row.text or ""].append(row.doc_id)
    return {(i, max(ids), len(ids), i == max(ids)) for ids in groups.values() for i in ids}


def test_copies_match_a_dictionary_of_texts(spark):
    docs = made_up_docs(spark)
    found = {tuple(row) for row in equal_text_groups(docs).collect()}
    assert found == expected_copies(docs)
    kept = equal_text_groups(docs, keep=("weight", "group_size")).columns
    assert kept[:3] == ["doc_id", "weight", "group_size"]


def test_differing_texts_with_one_fingerprint_stay_apart(spark, monkeypatch):
    turns = []
    monkeypatch.setattr(exact_copies, "evaluation_points",
                        lambda turn, real=exact_copies.evaluation_points: turns.append(turn) or ((0, 0) if turn < 2 else real(turn)))
    docs = made_up_docs(spark)  # at 0 a polynomial is its last byte
    assert {tuple(row) for row in equal_text_groups(docs).collect()} == expected_copies(docs)
    assert turns == [0, 1, 2]


def test_fingerprints_are_the_polynomials_remainders():
    texts = ["", "a", "ab" * PIECE, "x" * PIECE, None, "é" * (PIECE + 7)]
    points = (5, 1234567)
    found = Pieces(pa.array(texts)).fingerprints(points)
    for text, value in zip(texts, found.tolist()):
        rest = [0, 0]
        for byte in (text or "").encode():
            rest = [(r * point + byte) % exact_copies.PRIME for r, point in zip(rest, points)]
        assert value == rest[0] * (exact_copies.PRIME + 1) + rest[1]


def test_rows_without_an_id_and_repeated_rows(spark):
    docs = spark.createDataFrame([(None, "a"), (None, "b"), (1, "a"), (2, "a"), (2, "a")], "doc_id bigint, text string")
    found = Counter(tuple(row) for row in equal_text_groups(docs).collect())
    assert found == {(None, 2, 4, False): 1, (None, None, 1, True): 1, (1, 2, 4, False): 1, (2, 2, 4, True): 2}


def plain_alignment(texts):
    """The same figures by the tokenizers' own libraries and plain loops."""
    folder = os.path.dirname(queries.piece_model())
    definition = os.path.join(folder, queries.BYTE_LEVEL_MODEL)
    first, second = Tokenizer.from_file(definition), sentencepiece.SentencePieceProcessor(model_file=queries.piece_model())
    first.encode_special_tokens = True
    letters = byte_level_letters()
    names = {number: bytes(letters[c] for c in token) for token, number in json.load(open(definition))["model"]["vocab"].items() if number != 50256}

    def piece(number):
        name = second.id_to_piece(number)
        return bytes([int(name[3:5], 16)]) if second.is_byte(number) else name.replace("▁", " ").encode()

    found, counts = [], Counter()
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        spelled = [[names[i] for i in a], [piece(i) for i in b]]
        if not text or any(b"".join(each) != (" " + text).encode() for each in spelled):
            found.append(([], [], [], ""))
            continue
        ends = [np.cumsum([len(x) for x in each]).tolist() for each in spelled]
        at = dict(zip(ends[1], b))
        links = [(x, at[end]) for x, end in zip(a, ends[0]) if end in at]
        counts.update(links)
        groups, i, j = [], 0, 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            k, m = ends[0].index(end, i) + 1, ends[1].index(end, j) + 1
            groups.append(",".join(map(str, a[i:k])) + "|" + ",".join(map(str, b[j:m])))
            i, j = k, m
        found.append((a, b, links, ";".join(groups)))
    most = defaultdict(int)
    for (_, y), n in counts.items():
        most[y] = max(most[y], n)
    return [(len(a), len(b), groups.count(";") + (groups != ""), groups, len(links), sum(counts[p] == most[p[1]] for p in links), sum(counts[p] for p in links))
            for a, b, links, groups in found]


def test_aligned_tokens_match_the_libraries(spark):
    docs = made_up_docs(spark).orderBy("doc_id")
    rows = docs.collect()
    folder = os.path.dirname(queries.piece_model())
    got = align_tokens(docs, os.path.join(folder, queries.BYTE_LEVEL_MODEL), queries.piece_model(), outputs=("groups", "groups_sha256"))
    found = {row.doc_id: row for row in got.collect()}
    for row, expected in zip(rows, plain_alignment([row.text or "" for row in rows])):
        have = found[row.doc_id]
        assert (have.n_a, have.n_b, have.n_groups, have.groups, have.n_links, have.n_best, have.count_sum) == expected, row.text
        assert have.groups_sha256 == (hashlib.sha256(have.groups.encode()).hexdigest() if have.groups else "")


def plain_draw(docs, target, percent):
    def runs(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return len(words), [zlib.crc32(" ".join(words[i:i + n]).encode()) % 10000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    held = {key: runs(text) for key, text in docs}
    s, t = Counter(b for _, each in held.values() for b in each), Counter(b for text in target for b in runs(text)[1])
    all_s, all_t = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (all_s + 10000) / ((s[b] + 1) * (all_t + 10000))))
    out = {}
    for key, (words, each) in held.items():
        h = int(hashlib.sha256(f"42:{key}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, each))
        out[key] = [len(each), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    able = sorted((key for key in held if held[key][0] >= 20), key=lambda key: (-out[key][2], key))
    for rank, key in enumerate(able[:len(able) * percent // 100], 1):
        out[key][3] = rank
    return {(key, *values) for key, values in out.items()}


@pytest.mark.parametrize("block", [1 << 18, 7])
def test_word_runs_match_a_plain_version(spark, monkeypatch, block):
    monkeypatch.setattr(importance, "BLOCK_WORDS", block)
    texts = [row.text for row in made_up_docs(spark).where("length(text) < 900 OR text IS NULL").collect()]
    for part in (texts, texts[:1], []):
        words = Counter()
        for owner, size, buckets in importance.word_runs(pa.array(part, pa.string())):
            words.update(zip(owner.tolist(), [size] * len(owner), buckets.tolist()))
        plain = Counter()
        for i, text in enumerate(part):
            found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
            plain.update((i, n, zlib.crc32(" ".join(found[j:j + n]).encode()) % 10000) for n in (1, 2, 3) for j in range(len(found) - n + 1))
        assert words == plain


def test_drawn_documents_match_a_plain_version(spark):
    docs = made_up_docs(spark)
    target = ["the ant of the fox", None, "", "Cow bell élan élan"]
    found = draw_like_target(docs, spark.createDataFrame([(i, text) for i, text in enumerate(target)], "item_id int, text string"), 30)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert {tuple(row) for row in found.collect()} == plain_draw([(row.doc_id, row.text) for row in docs.collect()], target, 30)


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    folder = os.path.dirname(queries.piece_model())
    found = [equal_text_groups(none), draw_like_target(none, none, 5),
             align_tokens(none, os.path.join(folder, queries.BYTE_LEVEL_MODEL), queries.piece_model())]
    assert [each.count() for each in found] == [0, 0, 0]


def test_all_documents_have_their_row(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    total = queries.read(spark, root, "documents").count()
    for query in (queries.exact_copies, queries.token_alignment, queries.benchmark_like_documents):
        assert query(spark, root).select(F.count("*"), F.count_distinct("doc_id")).first() == (total, total)
