"""Ready-made jobs over a folder of tables, one per operator.

Each takes ``(spark, folder)`` and reads ``<folder>/<table>.parquet`` whole.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stageline.llm import bpe, decontaminate, language, main_text, near_duplicates, quality, repeats, token_files, toxicity, warc
from stageline.plans.materialize import new_run_folder


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_and_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: token count, and digests of its ids and of the text they decode to."""
    path = tokenizer_file("byte_bpe_50k.json")
    encoded = bpe.encode_documents(table(spark, folder, "documents"), path)
    return bpe.decode_documents(encoded, path).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256")
    )


def write_and_read_token_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, read back from the token file: where its ids start, their number and checksum."""
    path = f"{new_run_folder(spark)}/tokens"
    token_files.write_token_file(table(spark, folder, "documents"), path, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return token_files.read_token_file(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: text statistics, the fixed rules' verdict and the final one."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang", "source")
    return quality.judge(docs).select(
        F.col("row.doc_id").alias("doc_id"), *quality.STATISTICS, "base_failed", "kept", "distance"
    )


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per benchmark passage found in a document: the document, the item and how much of it is equal."""
    return decontaminate.find_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the class of near copies that it belongs to."""
    return near_duplicates.classes(table(spark, folder, "documents"))


def extract_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Per page: the text of its article, and how long that is."""
    found = main_text.extract(table(spark, folder, "pages"))
    return found.select("row.page_id", "row.url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def write_and_read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Per page, read back from the web archive: payload size and digest, and what a revisit refers to."""
    path = f"{new_run_folder(spark)}/archive"
    warc.write_archive(table(spark, folder, "pages"), path)
    return warc.read_archive(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, those in passages of 20 words that occur earlier, and a digest of the rest."""
    cut = repeats.remove_repeats(table(spark, folder, "documents").select("doc_id", "text"))
    kept = F.trim(F.regexp_replace(F.coalesce("row.text", F.lit("")), "[\\x20\\x09-\\x0D]+", " "))
    return cut.select("row.doc_id", "n_words", "n_removed", F.sha2(kept.cast("binary"), 256).alias("kept_sha256"))


def held_out() -> Column:
    """A fifth of all documents, which models are not trained on."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its toxicity, by a model trained on the documents that are not held out."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = toxicity.train(docs.where(~held_out()), labels.where(~held_out()))
    scored = toxicity.score_documents(docs, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its language, by a model trained on the documents that are not held out."""
    docs = table(spark, folder, "documents")
    model = language.train(docs.where(~held_out()))
    return language.predict(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
