"""URL verdicts by words: against a plain computation, and for ordinary words that also stand in unwanted names."""

import math
import random
import re
from collections import Counter

import pytest

from agora.llm.url_filter import DOUBT, SEED_SITES, SEED_WORDS, judge_urls


def plain_verdicts(urls):
    """Multinomial naive Bayes over the URLs' words, each counted once for a site and kind; names here are never split."""
    worded = [(re.match(r"\w+://([^/]*)", url).group(1), re.findall("[a-z]+", url.split("://")[1])) for url in urls]
    marked = [(host, words, any(word in SEED_WORDS for word in words)) for host, words in worded]
    seen = {(host, word, bad) for host, words, bad in marked for word in words}
    block, allow = (Counter(word for _, word, bad in seen if bad is kind) for kind in (True, False))
    share = (block.total() + 1) / (block.total() + allow.total() + 2)
    sites = Counter(bad for _, bad in {(host, bad) for host, _, bad in marked})
    prior = math.log((sites[True] + 1) / (sites[False] + 1))

    def weight(word):
        known = SEED_SITES if word in SEED_WORDS else 0
        return math.log((block[word] + known + DOUBT * share) / (allow[word] + DOUBT * (1 - share))) - math.log(share / (1 - share))
    return {url: "block" if prior + sum(map(weight, words)) > 0 else "allow" for url, (_, words) in zip(urls, worded)}


def test_verdicts_equal_a_plain_computation(spark):
    draw = random.Random(5)
    common = ["".join(draw.choices("abcdefghijklm", k=5)) for _ in range(40)]
    shady = ["".join(draw.choices("nopqrstuvwxyz", k=5)) for _ in range(6)]
    urls = []
    for _ in range(600):
        bad = draw.random() < 0.15
        host = draw.choices(common, k=2) + (draw.choices(shady, k=2) + draw.choice([["poker"], ["bingo"], []]) if bad else [])
        urls.append(f"http://{'-'.join(host)}.com/{draw.choice(common)}/{draw.randrange(99)}")
    urls = sorted(set(urls))
    found = {row.url: row.verdict for row in judge_urls(spark.createDataFrame([(url,) for url in urls], "url string"), {}).collect()}
    expected = plain_verdicts(urls)
    assert found == expected and set(expected.values()) == {"allow", "block"}
    # Unwanted sites without a seed word are known by the words that keep seed words company.
    assert any(verdict == "block" and not any(seed in url for seed in SEED_WORDS) for url, verdict in found.items())


@pytest.mark.parametrize("extra", ["_host", "Path", "judged", "page"])
def test_ordinary_words_of_an_unwanted_site_block_no_others(spark, extra):
    unwanted = ["http://spam-farm.example.com/", "http://ads-track.example.com/", "http://viagra.example.com/", "http://casinowin.example.com/a"]
    wanted = ["http://family-farm.example.com/eggs", "http://race-track.example.com/", "http://adult-education.example.com/"]
    news = [f"http://site{'abcdefghij'[i % 10]}-{'klmnopqrst'[i // 10]}.example.com/news" for i in range(100)]
    pages = spark.createDataFrame([(url, 1) for url in unwanted[:3] * 30 + unwanted[3:] + wanted + news + ["http://casino.example.com/", "http://win.example.com/"] * 2], f"url string, {extra} int")
    found = {row.url: row.verdict for row in judge_urls(pages, {}).collect()}
    assert {url for url, verdict in found.items() if verdict == "block"} == {*unwanted, "http://casino.example.com/"}
