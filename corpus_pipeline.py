"""From raw documents to token ids, in stages that each read what the one before has kept.

Documents in no known language go, then toxic ones; one document of each group of near copies stays; documents that hold
benchmark items go; the rest is encoded. A stage takes (spark, docs, folder of the tables) and its result is written as
Parquet before the next one reads it. Every stage but the last returns the documents' own columns, whatever they are called.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.llm.decontamination import WORDS, find_leaks
from agora.llm.language import UNDETERMINED, identify_language, train_language_model
from agora.llm.pieces import encode_texts
from agora.llm.queries import piece_model, read
from agora.llm.token_groups import similar_text_groups
from agora.llm.toxicity import score_toxicity, train_toxicity_model
from agora.session import new_work_path


def keep_where(docs: DataFrame, judge: Callable[[DataFrame], DataFrame], condition: Column) -> DataFrame:
    """The documents for which ``condition`` holds on the columns that ``judge`` adds to their texts."""
    packed = docs.select(F.struct(*[name for name in docs.columns if name != "text"]).alias("kept"), "text")
    return judge(packed).where(condition).select("kept.*", "text").select(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without any text in a language: null, empty, or without a letter."""
    model = train_language_model(docs, F.lit(True))
    return keep_where(docs, lambda texts: identify_language(texts, model), F.col("lang_pred") != UNDETERMINED)


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that are likelier toxic than not, as learned from the labels table."""
    model = train_toxicity_model(docs, read(spark, root, "labels"))
    return keep_where(docs, lambda texts: score_toxicity(texts, model), F.col("predicted") == 0)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group sharing 80 % of five-word shingles; repeated rows count once.

    Documents without an id belong to no group.
    """
    copies = (similar_text_groups(docs.where("doc_id IS NOT NULL")).where("doc_id != component_id")
              .select("doc_id").distinct())
    return docs.join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark table; items of fewer than ``WORDS`` words occur in any text and don't count."""
    benchmark = read(spark, root, "benchmark")
    return keep_where(docs, lambda texts: find_leaks(texts, benchmark), ~F.exists("leaks", lambda leak: leak["n_words"] >= WORDS))


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Each document's token ids and the text that they decode to."""
    return encode_texts(docs.select("doc_id", "text"), piece_model(), outputs=("n_tokens", "ids", "decoded")).drop("text")


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark", drop_benchmark_leaks),
    ("token ids", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table of ``root``."""
    docs = read(spark, root, "documents")
    folder = new_work_path(spark, "corpus")
    for place, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{place}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
