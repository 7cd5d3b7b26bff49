"""Allowing and blocking URLs by the words in them.

Names run together in host names are split into words by the most probable path through a unigram model (Viterbi),
whose counts come from the URLs themselves. Multinomial naive Bayes then weighs the words of host and path. No URL has a
label, so a few words that hardly ever stand in a wanted URL come with prior evidence, and the URLs that hold one serve as
examples of unwanted ones. A word counts once for each site, so neither a large site nor a single unwanted one decides what its other
words mean. The counts of all words stay in Spark tables, which are joined to the distinct names and URLs.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agora.llm.columns import bound_batches, without
from agora.llm.components import stored

# Words of gambling, pharmacy spam, adult and advertising sites that have no common use elsewhere.
SEED_WORDS = ("ads", "bets", "bingo", "casino", "jackpot", "pills", "poker", "porn", "spam", "viagra", "xxx")
SEED_SITES = 50   # unwanted sites that a seed word counts as seen on beforehand
DOUBT = 5         # sites of average kind that every word counts as seen on beforehand; a word of fewer unwanted sites blocks nothing alone
LONGEST_WORD = 24
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host in lower case and the path of a URL; both empty where there is no ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    filled = F.coalesce(url, F.lit(""))
    return (F.translate(F.regexp_extract(filled, pattern, 1), UPPER, LOWER), F.regexp_extract(filled, pattern, 2))


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict, or nulls. A rule is a host, which stands for its subdomains too, and a path's beginning."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text in sorted(rules, key=lambda each: (len(each), each)):
        name, _, start = text.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, rules[text]).otherwise(verdict)
    return rule, verdict


def split_name(name: str, counts: dict[str, int], total: int) -> list[str]:
    """The likeliest words of a name; an unknown word costs more with every letter."""
    unknown = math.log(total / 10)
    best = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        best.append(min((best[start][0] + (math.log(total / counts[name[start:end]]) if name[start:end] in counts
                                           else unknown + (end - start) * math.log(10)), start)
                        for start in range(max(0, end - LONGEST_WORD), end)))
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1]:end])
        end = best[end][1]
    return words[::-1]


def split_names(names: DataFrame) -> DataFrame:
    """The ``words`` of each ``name``, given how often each distinct name was ``seen``.

    Every name of at most ``LONGEST_WORD`` letters is a word, unless it consists of two others, of three letters at least
    and no rarer than itself.
    """
    short = names.where(F.length("name") <= LONGEST_WORD)
    cuts = short.where(F.length("name") >= 6).select("name", "seen", F.explode(F.sequence(F.lit(3), F.length("name") - 3)).alias("cut"))
    front, back = (short.select(F.col("name").alias(side), F.col("seen").alias(f"{side}_seen")) for side in ("front", "back"))
    joined = (cuts.select("name", "seen", F.expr("substring(name, 1, cut)").alias("front"), F.expr("substring(name, cut + 1)").alias("back"))
              .join(front, "front").where("front_seen >= seen").join(back, "back").where("back_seen >= seen").select("name").distinct())
    words = stored(short.join(joined, "name", "left_anti").select(F.col("name").alias("piece"), "seen"))
    total = (words.agg(F.sum("seen")).first()[0] or 0) + 1

    keyed = names.select(F.xxhash64("name").alias("key"), "name")
    pieces = keyed.select("key", F.explode(F.expr(
        f"flatten(transform(sequence(1, length(name)), s -> transform(sequence(1, least({LONGEST_WORD}, length(name) - s + 1)), n -> substring(name, s, n))))"
    )).alias("piece"))
    known = pieces.join(words, "piece").groupBy("key").agg(F.collect_list("piece").alias("pieces"), F.collect_list("seen").alias("counts"))

    def split(batches):
        for batch in batches:
            columns = [column.to_pylist() for column in batch.columns]
            found = [split_name(name, dict(zip(pieces or (), counts or ())), total) for name, pieces, counts in zip(*columns)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.string()))], names=["name", "words"])

    return keyed.join(known, "key", "left").select("name", "pieces", "counts").mapInArrow(split, "name string, words array<string>")


def judge_urls(pages: DataFrame, rules: dict[str, str], url: str = "url", seeds: tuple[str, ...] = SEED_WORDS) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``) for every URL.

    ``rules`` maps texts like ``example.com/en/`` to a verdict; the longest that fits decides, and the classifier
    decides on the rest. A URL without words gets the more frequent verdict. A null URL has an empty host and path.
    Existing columns of the added names are replaced.
    """
    bound_batches(pages.sparkSession)
    host, path = host_and_path(F.col(url))
    letters = F.regexp_extract_all(F.lower(F.concat_ws(" ", "host", "path")), F.lit(r"(\p{L}+)"), 1)
    sites = stored(pages.select(host.alias("host"), path.alias("path")).groupBy("host", "path").agg(F.count("*").alias("seen")))
    named = sites.select("host", "path", "seen", F.explode(letters).alias("name"))
    names = stored(named.groupBy("name").agg(F.sum("seen").alias("seen")))
    blocked = F.arrays_overlap("words", F.array(*[F.lit(seed) for seed in seeds]).cast("array<string>"))
    worded = stored(named.join(stored(split_names(names)), "name").groupBy("host", "path", "seen")
                    .agg(F.flatten(F.collect_list("words")).alias("words")).withColumn("blocked", blocked))

    spelled = worded.select("host", "path", "blocked", F.explode("words").alias("word"))
    counts = stored(spelled.groupBy("word", "host", "blocked").agg(F.lit(1).alias("site")).groupBy("word")
                    .agg(F.count_if("blocked").alias("block"), F.count_if(~F.col("blocked")).alias("allow")))
    block, allow = (total or 0 for total in counts.agg(F.sum("block"), F.sum("allow")).first())
    unwanted, wanted = worded.select("host", "blocked").distinct().agg(F.count_if("blocked"), F.count_if(~F.col("blocked"))).first()
    prior = math.log((unwanted + 1) / (wanted + 1))
    share = (block + 1) / (block + allow + 2)
    known = F.when(F.col("word").isin(*seeds), SEED_SITES).otherwise(0)
    # What a word counts as seen on beforehand is shared out as all words are, so a new word has weight 0.
    weight = F.log((F.col("block") + known + DOUBT * share) / (F.col("allow") + DOUBT * (1 - share))) - math.log(share / (1 - share))
    judged = stored(sites.join(spelled.join(counts.select("word", weight.alias("weight")), "word").groupBy("host", "path")
                               .agg(F.sum("weight").alias("weight")), ["host", "path"], "left")
                    .select("host", "path", F.when(F.coalesce("weight", F.lit(0.0)) + prior > 0, "block").otherwise("allow").alias("judged")))

    kept = without(pages, ["host", "path", "rule", "verdict"])
    rule, verdict = longest_rule(F.col("host"), F.col("path"), rules)
    return (pages.select(F.struct(*kept.columns).alias("page"), host.alias("host"), path.alias("path")).join(judged, ["host", "path"])
            .select("page.*", "host", "path", rule.alias("rule"), F.coalesce(verdict, "judged").alias("verdict")))
