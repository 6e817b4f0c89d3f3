"""The operators with production parameters over whole tables.

Every function takes a session and a tables folder and returns one DataFrame; the
digest columns are derived from what the operators return.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.byte_bpe import encode_and_decode
from encore.llm.html_text import extract_text
from encore.llm.importance import resample_towards
from encore.llm.language import fit_languages, predict_languages
from encore.llm.near_duplicates import near_duplicate_classes
from encore.llm.packing import pack_best_fit, token_pieces
from encore.llm.quality import MEASURES, judge_documents, measure_texts
from encore.llm.sharding import shard_by_size
from encore.llm.token_counts import count_tokens
from encore.llm.top_products import top_products
from encore.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from encore.llm.vector_codes import code_vectors
from encore.session import ensure_checkpoint_dir

# How byte-level rank files split a text before merging.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
RECORD_OVERHEAD = 16
END_OF_DOCUMENT = 1
TOXIC_FROM = 0.3


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The text of a vocabulary file, which travels to the executors with the tasks."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 40 shards of near equal bytes."""
    text = F.coalesce("text", F.lit(""))
    records = table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + RECORD_OVERHEAD).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return shard_by_size(records, "text_crc32", "size", 40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """All documents as token pieces in as few sequences of 4096 tokens as best fit finds."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    return pack_documents(documents, tokenizers)


def pack_documents(documents: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Every column of ``documents`` but its text, with the place of each of its pieces."""
    pieces = token_pieces(documents, "text", tokenizer_file("word_bpe_49k.json", tokenizers), END_OF_DOCUMENT)
    return pack_best_fit(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict for every document, cutoffs certified per language."""
    ensure_checkpoint_dir(spark)
    documents = table(spark, tables_dir, "documents").select("doc_id", "lang", "text")
    measured = measure_texts(documents).drop("text").checkpoint()
    judged = judge_documents(documents, table(spark, tables_dir, "labels"), measured=measured)
    return judged.select("doc_id", *MEASURES, "base_failed", "kept")


def byte_round_trip(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's byte-level ids and of the bytes that they decode to."""
    encoded = encode_and_decode(table(spark, tables_dir, "documents"), "text",
                                tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizers), SPLIT_PATTERN, ["doc_id"])
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def held_out() -> Column:
    """A quarter of all documents by id, whose labels are never learnt from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def toxicity_model(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """The model learnt from the labelled documents that are not held out."""
    return fit_toxicity(documents, labels.where(~held_out()))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, and whether it counts as toxic."""
    documents = table(spark, tables_dir, "documents")
    model = toxicity_model(documents, table(spark, tables_dir, "labels"))
    return score_toxicity(documents, model, keep=["doc_id"]).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(table(spark, tables_dir, "pages"), "html", ["page_id", "url"])


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near copies that every document belongs to, named by its smallest id."""
    return near_duplicate_classes(table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five highest integer products of every fiftieth vector with all others."""
    vectors = table(spark, tables_dir, "embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = vectors.where(finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double")).alias("embedding"))
    return top_products(whole, whole.where(F.col("vec_id") % 50 == 0), 5)


def section_token_counts(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Byte-level tokens of every document by line."""
    return count_tokens(table(spark, tables_dir, "documents"), ["text"],
                        tokenizer_file("byte_bpe_50k.tiktoken", tokenizers), SPLIT_PATTERN, ["doc_id"])


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's weight by how much its words resemble the benchmark, and the tenth that is drawn."""
    return resample_towards(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language that every document's text is written in, learnt from those not held out."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "lang", "text")
    model = fit_languages(documents.where(~held_out()))
    return predict_languages(documents, model, keep=["doc_id"]).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector as four bytes, with the squared error of its code."""
    return code_vectors(table(spark, tables_dir, "embeddings"))
