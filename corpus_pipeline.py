"""From raw documents to token ids: filter, deduplicate, decontaminate, encode.

Every stage takes ``(spark, docs, folder)`` and returns a DataFrame; all but
the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stageline.llm import bpe, decontaminate, near_duplicates, quality, repeats
from stageline.llm.queries import table, tokenizer_file
from stageline.llm.saved import Saved


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs)


def one_of_each_class(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_duplicates.keep_first(docs)


def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of 20 words that occur earlier."""
    cut = repeats.remove_repeats(docs).select("row.*")
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return decontaminate.remove_contaminated(docs, table(spark, folder, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Per document: its token ids, and the text that they decode to."""
    path = tokenizer_file("byte_bpe_50k.json")
    return bpe.decode_documents(bpe.encode_documents(docs, path), path)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", one_of_each_class),
    ("repeated passages", without_repeats),
    ("benchmark passages", without_benchmarks),
    ("token ids", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``<folder>/documents.parquet``; each result is written and read again."""
    saved, docs = Saved(spark), table(spark, folder, "documents")
    names = [name for name, _ in STAGES]
    for before, (name, stage) in zip([None, *names], STAGES):
        docs = saved.table(stage(spark, docs, folder), name.replace(" ", "_"))
        if before:
            saved.drop(before.replace(" ", "_"))
    return docs
