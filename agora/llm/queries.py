"""The corpus jobs over a folder of tables: each reads whole tables and runs one operator."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.llm.decontamination import find_leaks
from agora.llm.exact_copies import equal_text_groups
from agora.llm.importance import draw_like_target
from agora.llm.language import identify_language, train_language_model
from agora.llm.neighbours import nearest_neighbours
from agora.llm.pieces import encode_texts
from agora.llm.sharding import assign_shards
from agora.llm.token_alignment import align_tokens
from agora.llm.token_counts import count_tokens, read_vocabulary
from agora.llm.token_groups import similar_text_groups
from agora.llm.toxicity import score_toxicity, train_toxicity_model
from agora.llm.url_filter import judge_urls
from agora.session import new_work_path
from agora.sources.store import table_path

SHARDS = 40
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
PIECE_MODEL = "piece_bpe_32k.model"
BYTE_LEVEL_MODEL = "byte_bpe_50k.json"
DRAWN_PERCENT = 5


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(root, table))


def fold(parts: int) -> Column:
    """The part of a fixed split of the documents by the checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def piece_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in 40 training shards of near-equal bytes, equal texts together."""
    docs = read(spark, root, "documents").select(
        "doc_id", "text", F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"))
    return assign_shards(docs, SHARDS, keep=("text_crc32",)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's language; a quarter of the documents is held out from training."""
    docs = read(spark, root, "documents").select("doc_id", "text", "lang")
    model = train_language_model(docs, fold(4) != 2)
    return (identify_language(docs.select("doc_id", "text", (fold(4) == 2).alias("held_out")), model)
            .select("doc_id", "held_out", "lang_pred", "score"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity score; a fifth of the labels is held out from training."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    model = train_toxicity_model(docs, read(spark, root, "labels").where(fold(5) != 0))
    return (score_toxicity(docs.withColumn("held_out", fold(5) == 0), model)
            .select("doc_id", "held_out", "score", "predicted"))


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    return encode_texts(docs, piece_model(), outputs=("n_tokens", "ids_sha256", "decoded_sha256")).drop("text")


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Every document's number of tokens when the piece vocabulary is read as a unigram model."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    return count_tokens(docs, read_vocabulary(piece_model())).drop("text")


def document_similarity_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's group of texts that share at least 85 % of their four-word shingles."""
    return similar_text_groups(read(spark, root, "documents"), words=4, percent=85)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """The documents that hold benchmark items: document, item, place in words and similarity."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    return (find_leaks(docs, read(spark, root, "benchmark")).select("doc_id", F.explode("leaks").alias("leak"))
            .select("doc_id", F.col("leak.item").alias("item_id"), "leak.start_word", "leak.n_words", "leak.similarity"))


def vector_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return nearest_neighbours(read(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every page's verdict by its URL."""
    return (judge_urls(read(spark, root, "pages").select("page_id", "url"), URL_RULES)
            .select("page_id", "host", "path", "rule", "verdict"))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document's group of equal texts, of which the newest document stays."""
    docs = read(spark, root, "documents").select(
        "doc_id", "text", F.sha2(F.coalesce(F.col("text"), F.lit("")).cast("binary"), 256).alias("text_sha256"))
    return equal_text_groups(docs, keep=("text_sha256",)).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def token_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer line up in every document."""
    folder = os.path.dirname(piece_model())
    docs = read(spark, root, "documents").select("doc_id", "text")
    return align_tokens(docs, os.path.join(folder, BYTE_LEVEL_MODEL), piece_model(), outputs=("groups_sha256",)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's likeness to the benchmark texts; one in twenty is drawn by it."""
    return draw_like_target(read(spark, root, "documents"), read(spark, root, "benchmark"), DRAWN_PERCENT)
