"""Corpus operators against brute-force versions, library results and exact round trips, on rows made up for the tests."""

import hashlib
import os
import random
import re
import tracemalloc
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer, models

import corpus_pipeline
from agora.llm import language, queries
from agora.llm.decontamination import ItemIndex, find_leaks
from agora.llm.neighbours import CentroidGraph, fit_centroids, lists_holding, nearest_neighbours
from agora.llm.pieces import encode_texts
from agora.llm.sharding import assign_shards
from agora.llm.token_counts import PieceCounter, count_tokens, read_vocabulary
from agora.llm.token_groups import similar_text_groups
from agora.llm.toxicity import best_limit, fit, score_toxicity, train_toxicity_model
from agora.llm.url_filter import judge_urls
from pyspark.sql import functions as F

DOCS = "doc_id bigint, text string, lang string, score string"
ODD = ["", None, " ", "  a  b ", "▁x ▁ y", "<s> é\n日本😀", "1 2 3", "word " * 3000]


def made_up_docs(spark, count=60, seed=5, longest=80):
    """Random texts with copies, near copies and odd rows, a null id and a repeated row."""
    rng = random.Random(seed)
    texts = [" ".join(rng.choice(["the", "of", "ant", "bee", "cow", "dog", "elk", "fox"]) + str(rng.randint(0, 9)) for _ in range(rng.randint(1, longest)))
             for _ in range(count)]
    for source in texts[:12]:
        for edits in (0, 1, 2, 5, longest // 40):
            words = source.split(" ")
            for _ in range(edits):
                words[rng.randrange(len(words))] = f"new{rng.randint(0, 99)}"
            texts.append(" ".join(words).upper())
    rows = [(i, text, "en", "kept") for i, text in enumerate(texts + ODD)]
    return spark.createDataFrame(rows + rows[:1], DOCS)


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


@pytest.mark.parametrize("words, percent, longest", [(4, 85, 80), (5, 80, 80), (5, 80, 900)])
def test_similar_groups_match_all_pairs(spark, words, percent, longest):
    docs = made_up_docs(spark, longest=longest)
    texts = {row.doc_id: shingles(row.text, words) for row in docs.collect()}
    parent = {key: key for key in texts}

    def root(key):
        while parent[key] != key:
            key = parent[key]
        return key

    for a in texts:
        for b in texts:
            if a < b and texts[a] and 100 * len(texts[a] & texts[b]) >= percent * len(texts[a] | texts[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    found = {(row.doc_id, row.n_shingles, row.component_id) for row in similar_text_groups(docs, words, percent).collect()}
    assert found == {(key, len(texts[key]), root(key)) for key in texts}


def test_token_ids_are_the_librarys(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=queries.piece_model())
    for row in encode_texts(made_up_docs(spark), queries.piece_model(), outputs=("ids", "decoded", "ids_sha256")).collect():
        ids = [1, *library.encode(row.text or ""), 2]
        assert row.ids == ids and row.decoded == library.decode(ids) and row.score == "kept"
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()


def test_token_counts_match_the_unigram_tokenizer(spark):
    vocabulary = read_vocabulary(queries.piece_model())
    library = sentencepiece.SentencePieceProcessor(model_file=queries.piece_model())
    pieces = [library.id_to_piece(i) for i in range(library.get_piece_size())]
    tokenizer = Tokenizer(models.Unigram([(p, vocabulary.get(p, min(vocabulary.values()))) for p in pieces], 0, True))
    for row in count_tokens(made_up_docs(spark).where("text IS NULL OR NOT text LIKE '%<%'"), vocabulary).collect():
        marked = "▁" + row.text.replace(" ", "▁") if row.text else ""
        assert row.n_tokens == (len(tokenizer.encode(marked).ids) if marked else 0)
    assert PieceCounter({"a": -1.0, "b": -1.0, "ab": -2.0}).count_marked("ab") == 1


def test_shards_are_even_whole_and_numbered(spark):
    rows = assign_shards(made_up_docs(spark), 4).join(made_up_docs(spark).distinct(), "doc_id").collect()
    loads, slots, homes = defaultdict(int), defaultdict(list), defaultdict(set)
    for row in rows:
        loads[row.shard] += row["size"]
        slots[row.shard].append(row.slot)
        homes[row.text].add(row.shard)
        assert row["size"] == len((row.text or "").encode()) + 16
    assert all(sorted(each) == list(range(len(each))) for each in slots.values())
    assert all(len(each) == 1 for each in homes.values())
    assert sorted(loads.values())[2] - min(loads.values()) < 600  # the long text fills one shard


def test_urls_follow_the_longest_rule_and_then_their_words(spark):
    urls = ["http://A.net/x", "https://www.example.net/en/1", "http://example.com/de/?q", "http://anet/x", None, "no scheme", "http://a.net",
            "http://cheap-pills.example.com/a", "http://cheappills.example.com/b"] + ["http://news.example.com/a"] * 20 + ["http://casino-pills.example.com/"] * 5
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    found = {r.page_id: r for r in judge_urls(pages, queries.URL_RULES).collect()}
    assert [found[i].rule for i in range(7)] == ["net/", "example.net/en/", "example.com/de/", None, None, None, None]
    assert [found[i].verdict for i in (0, 1, 2, 7, 8, 9)] == ["block", "allow", "block", "block", "block", "allow"]
    assert (found[0].host, found[0].path, found[4].host, found[5].path) == ("a.net", "/x", "", "")


def test_clean_urls_with_rare_words_are_allowed(spark):
    rng = random.Random(2)
    rare = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(60_000)]
    urls = ["http://{}.{}/{}/{}/{}/{}".format(*(rare[i - back] for back in range(6))) for i in range(len(rare))] + ["http://casino.com/play"] * 3000
    found = judge_urls(spark.createDataFrame([(url,) for url in urls], "url string"), {})
    counts = found.groupBy((F.col("host") == "casino.com").alias("unwanted"), "verdict").count().collect()
    assert {tuple(row) for row in counts} == {(False, "allow", 60_000), (True, "block", 3000)}


def test_neighbours_reach_nine_tenths_of_brute_force(spark):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(3000, 16)).round(4)
    points[100:160] = points[7]
    rows = [(i, point.tolist()) for i, point in enumerate(points)] + [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [None] * 16)]
    found = nearest_neighbours(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), F.col("vec_id") % 20 == 0).collect()
    got = defaultdict(dict)
    for row in found:
        got[row.query_id][row.rank] = row.vec_id
        assert abs(row.score - points[row.query_id] @ points[row.vec_id]) < 1e-9
    hits = 0
    for query in range(0, 3000, 20):
        order = [i for i in np.lexsort((np.arange(3000), -(points @ points[query]).round(9))) if i != query][:20]
        assert sorted(got[query]) == list(range(1, 21))
        hits += len(set(order) & set(got[query].values()))
    assert hits >= 0.9 * 150 * 20
    assert [got[100][rank] for rank in (1, 2)] != [100, 100] and 100 not in got[100].values()


def test_neighbours_are_reached_among_thousands_of_lists():
    rng = np.random.default_rng(4)
    points = rng.normal(size=(320_000, 64)).astype(np.float32)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    centroids = fit_centroids(points[:20_000], 2500)
    held = [lists_holding(part, centroids) for part in np.array_split(points, 80)]
    row = np.concatenate([rows + 4000 * part for part, (rows, _) in enumerate(held)])
    place = np.concatenate([places for _, places in held])
    graph = CentroidGraph(centroids, np.bincount(place, minlength=2500), 84)
    hits = 0
    for query in range(100):
        reached = np.zeros(len(points), bool)
        reached[row[np.isin(place, graph.search(points[query + 50_000]))]] = True
        hits += reached[np.argsort(-(points @ points[query + 50_000]))[1:21]].sum()
    assert hits >= 0.9 * 100 * 20, hits


def test_benchmark_items_are_found_in_any_case(spark):
    item = "Which of the seven small rivers crosses the old northern border twice before it meets the sea?"
    texts = [f"intro words {item.upper()} more text", item.replace(" ", "\n"), "the old northern border", None, "", item[:40]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    items = spark.createDataFrame([(5, item), (6, None), (7, "")], "item_id bigint, text string")
    found = {r.doc_id: [(leak["item"], leak["start_word"]) for leak in r.leaks] for r in find_leaks(docs, items).collect()}
    assert found == {0: [(5, 2)], 1: [(5, 0)], 2: [], 3: [], 4: [], 5: []}


def test_edited_benchmark_items_are_found_even_if_items_share_a_passage(spark):
    rng = random.Random(6)
    word = lambda: f"w{rng.randrange(10**6)}"
    items, holders = [], defaultdict(set)
    for _ in range(60):
        passage = [word() for _ in range(40)]
        items += [passage + [word() for _ in range(30)] for _ in range(4)]
    cut = lambda words: {tuple(words[i:i + 5]) for i in range(len(words) - 4)}
    for place, item in enumerate(items):
        for shingle in cut(item):
            holders[shingle].add(place)
    weight = lambda found: sum(1 / max(len(holders.get(shingle, ())), 1) for shingle in found)
    texts, expected = [], set()
    for place, item in enumerate(items):
        edited = [*item]
        edited[-rng.randint(1, 4)] = word()
        if weight(cut(item) & cut(edited)) / weight(cut(item) | cut(edited)) >= 0.8:
            expected.add((place, place))
        texts.append(" ".join([word(), *edited, word()]))
    found = find_leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"),
                       spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id int, text string"))
    assert len(expected) > 100 and expected <= {(row.doc_id, leak["item"]) for row in found.collect() for leak in row.leaks}


def test_leaks_are_those_of_a_plain_search(spark):
    rng = random.Random(9)
    passage = rng.choices("abcdefghij", k=12)
    items = [rng.choices("abcdefghijklmnop", k=rng.randint(3, 30)) + passage * (i % 3 == 0) for i in range(25)]
    texts = []
    for item in items * 3:
        edited = [*item]
        for _ in range(rng.randint(0, 3)):
            edited[rng.randrange(len(edited))] = rng.choice("abcdefghijklmnopz")
        texts.append(rng.choices("abcdefghijklmnop", k=rng.randint(0, 20)) + edited + rng.choices("abcdefghijklmnop", k=rng.randint(0, 20)))
    cut = lambda words, width: {tuple(words[i:i + width]) for i in range(len(words) - width + 1)}
    own = [cut(item, min(5, len(item))) for item in items]
    held = defaultdict(int)
    for each in own:
        for shingle in each:
            held[shingle] += 1
    weight = lambda shingles: sum(1 / max(held.get(shingle, 1), 1) for shingle in shingles)
    expected = {}
    for doc, text in enumerate(texts):
        for place, item in enumerate(items):
            size, width = min(len(item), len(text)), min(5, len(item))
            best = max((weight(own[place] & other) / weight(own[place] | other)
                        for other in (cut(text[i:i + size], width) for i in range(len(text) - size + 1)) if other), default=0)
            if best >= 0.8:
                expected[doc, place] = round(best, 9)
    found = find_leaks(spark.createDataFrame([(i, " ".join(text)) for i, text in enumerate(texts)], "doc_id int, text string"),
                       spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id int, text string"))
    assert {(row.doc_id, leak["item"]): round(leak["similarity"], 9) for row in found.collect() for leak in row.leaks} == expected


def test_a_very_long_item_takes_little_memory():
    rng = random.Random(1)
    item = " ".join(str(rng.randrange(10**6)) for _ in range(20_000))
    index = ItemIndex([(1, item), (2, "five plain words stand here")])
    tracemalloc.start()
    found = index.find(pa.array([f"before {item[:-30]} after", "nothing"]))
    assert tracemalloc.get_traced_memory()[1] < 200 << 20
    tracemalloc.stop()
    assert [[leak["item"] for leak in each] for each in found] == [[1], []]


@pytest.mark.parametrize("name, least", [("document_languages", 0.95), ("document_toxicity", 0.95)])
def test_held_out_accuracy(spark, name, least):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    found = getattr(queries, name)(spark, root).where("held_out")
    if name == "document_languages":
        right = found.join(queries.read(spark, root, "documents"), "doc_id").select((F.col("lang") == F.col("lang_pred")).cast("int"))
    else:
        right = found.join(queries.read(spark, root, "labels"), "doc_id").select((F.col("toxic") == F.col("predicted")).cast("int"))
    assert np.mean([row[0] for row in right.collect()]) >= least


def test_unlabelled_toxic_texts_are_still_found():
    rng = np.random.default_rng(1)
    toxic = rng.random((300, 20)) < np.r_[[0.9] * 3, [0.2] * 17]
    clean = rng.random((900, 20)) < np.r_[[0.02] * 3, [0.2] * 17]
    weights, intercept = fit(toxic[:150], np.vstack((toxic[150:250], clean)), 0.1)
    assert (toxic[250:] @ weights + intercept > 0).mean() > 0.9 and (clean @ weights + intercept > 0).mean() < 0.05


@pytest.mark.parametrize("labelled_toxic, labelled_clean", [(150, 150), (60, 600)])
def test_clean_texts_stay_where_labels_hold_more_toxic_texts_than_the_corpus(spark, labelled_toxic, labelled_clean):
    rng = random.Random(11)
    insults = [f"insult{i}" for i in range(10)]  # made-up words stand for abuse
    def text(toxic):
        words = [f"w{int(rng.paretovariate(0.7))}" for _ in range(rng.randint(20, 200))]
        return " ".join(rng.sample(words + rng.sample(insults, 3) * toxic, len(words) + 3 * toxic))
    rows = [(i, text(i % 100 == 0)) for i in range(5000)]
    extra = [(10_000 + i, text(i < labelled_toxic)) for i in range(labelled_toxic + labelled_clean)]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    labels = spark.createDataFrame([(key, int(key < 10_000 + labelled_toxic)) for key, _ in extra], "doc_id int, toxic int")
    model = train_toxicity_model(docs.union(spark.createDataFrame(extra, docs.schema)), labels)
    found = {row.doc_id for row in score_toxicity(docs, model).where("predicted = 1").collect()}
    toxic = set(range(0, 5000, 100))
    assert len(found & toxic) >= 45 and len(found - toxic) <= 50, (len(found & toxic), len(found - toxic))


def test_the_limit_follows_the_share_of_toxic_texts():
    toxic, clean = np.r_[np.full(90, 2.0), np.zeros(10)], np.r_[np.zeros(95), np.full(5, 1.0)]
    few = best_limit(toxic, clean, np.r_[np.zeros(9400), np.full(500, 1.0), np.full(100, 2.0)])
    assert few[0] == 1.5 and 0.005 < few[1] < 0.02


def test_pipeline_stages_keep_the_columns_and_drop_what_they_should(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = made_up_docs(spark)
    for name, stage in corpus_pipeline.STAGES[:4]:
        kept = stage(spark, docs, root)
        assert kept.columns == docs.columns, name
    left = corpus_pipeline.drop_near_copies(spark, docs, root)
    assert left.count() == similar_text_groups(docs).select("component_id").distinct().count()
    known = {row.text for row in corpus_pipeline.keep_known_languages(spark, docs, root).collect()}
    assert not known & {"", None, " ", "1 2 3"} and "  a  b " in known


def test_pipeline_keeps_documents_that_hold_only_a_short_benchmark_item(spark, tmp_path):
    long = "which river crosses the old border twice"
    spark.createDataFrame([(1, "Yes"), (2, long)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.createDataFrame([(1, "yes it rains"), (2, f"asked {long} today")], "doc_id int, text string")
    assert [row.doc_id for row in corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path)).collect()] == [1]


def test_language_training_holds_few_vectors_unpacked():
    """The presence vectors are made up for the test: two languages that differ in their first cells."""
    packed = np.packbits(np.random.default_rng(1).random((1200, 1 << language.BITS), np.float32) < 0.02, axis=1)
    packed[::2, :20], packed[1::2, :20] = 255, 0
    tracemalloc.start()
    model = language.fit(packed, ["a", "b"] * 600)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 150e6
    assert model.weights[:160, 0].min() > model.weights[:160, 1].max()
