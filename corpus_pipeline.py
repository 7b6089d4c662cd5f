"""Prepare a document corpus for training: five stages, each working on all that the one before kept.

    python corpus_pipeline.py /data/tables /data/out

Documents whose language can't be told go; of equal texts and of near-duplicate groups the first
document stays; documents that hold benchmark questions go; the rest is encoded to token ids.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm import byte_bpe
from roadpulse.llm.decontamination import contaminated_documents
from roadpulse.llm.exact_dedup import exact_duplicates
from roadpulse.llm.language_id import identify_languages, train_languages
from roadpulse.llm.near_dedup import near_duplicates
from roadpulse.llm.queries import table, tokenizer_file
from roadpulse.llm.tables import stored


def without(documents: DataFrame, dropped: DataFrame) -> DataFrame:
    """Documents whose doc_id isn't among the dropped ones; rows without a doc_id stay."""
    return documents.join(dropped.select("doc_id").distinct(), "doc_id", "left_anti").select(documents.columns)


def known_language(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that language identification rejects."""
    found = identify_languages(documents, train_languages(documents))
    return without(documents, stored(found.where("rejected").select("doc_id"), "rejected"))


def distinct_texts(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each text."""
    return without(documents, exact_duplicates(documents).where("not kept"))


def distinct_contents(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group."""
    return without(documents, near_duplicates(documents).where("not kept"))


def without_benchmark(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold benchmark questions, also with other numbers and names."""
    return without(documents, contaminated_documents(documents, table(spark, tables_dir, "benchmark")))


def token_ids(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Encode what is left: doc_id, n_tokens, ids, and the decoded bytes for later checks."""
    ranks = byte_bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    return byte_bpe.round_trip(documents, ranks)


STAGES = [
    ("language identification", known_language),
    ("exact deduplication", distinct_texts),
    ("near deduplication", distinct_contents),
    ("benchmark decontamination", without_benchmark),
    ("byte-level BPE", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the stages to the documents table; each stage's result is written and read again."""
    documents = table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        documents = stored(stage(spark, documents, tables_dir), "pipeline")
    return documents


if __name__ == "__main__":
    from roadpulse.session import build_session

    run(build_session(app_name="corpus-pipeline"), sys.argv[1]).write.parquet(sys.argv[2])
