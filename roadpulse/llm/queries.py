"""Corpus jobs over a folder of tables: each function takes (spark, tables_dir) and returns a frame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm import byte_bpe, token_records
from roadpulse.llm.decontamination import contaminated_documents
from roadpulse.llm.exact_dedup import exact_duplicates
from roadpulse.llm.filter_audit import audit_filters
from roadpulse.llm.language_id import identify_languages, train_languages
from roadpulse.llm.near_dedup import near_duplicates
from roadpulse.llm.quality import score_quality, train_quality
from roadpulse.llm.repeated_passages import remove_repeated_passages
from roadpulse.llm.token_counts import count_prefixes, longest_prefix, read_pieces
from roadpulse.llm.warc import read_archive, write_archive
from roadpulse.session import run_folder


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(doc_id: str, folds: int) -> Column:
    """The part of the corpus a document falls in, for training and held-out scores."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the group of near-duplicates it belongs to."""
    return near_duplicates(table(spark, tables_dir, "documents"))


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    ranks = byte_bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    decoded = byte_bpe.round_trip(table(spark, tables_dir, "documents"), ranks)
    return decoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, learnt from three quarters of the labelled documents."""
    documents = table(spark, tables_dir, "documents")
    model = train_languages(documents.where(fold("doc_id", 4) != 2))
    return identify_languages(documents, model).select(
        "doc_id", F.coalesce(fold("doc_id", 4) == 2, F.lit(False)).alias("held_out"), "lang_pred", "score", "rejected")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score, learnt from two thirds of the labels."""
    documents = table(spark, tables_dir, "documents")
    model = train_quality(documents, table(spark, tables_dir, "labels").where(fold("doc_id", 3) != 1))
    return score_quality(documents, model).select(
        "doc_id", F.coalesce(fold("doc_id", 3) == 1, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def token_record_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus as token records, read them back and describe each document's ids."""
    path, folder = tokenizer_file("byte_bpe_50k.json"), run_folder(spark, "token-records")
    token_records.write_tokens(table(spark, tables_dir, "documents"), path, folder)
    records = token_records.with_starts(token_records.read_tokens(spark, path, folder), spark.read.parquet(f"{folder}/index"))
    return records.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"), "shard", "offset")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document after passages of earlier documents are removed."""
    cleaned = remove_repeated_passages(table(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the first document of equal text."""
    return exact_duplicates(table(spark, tables_dir, "documents"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to web archives and list the records that are read back."""
    folder = run_folder(spark, "web-archive")
    write_archive(table(spark, tables_dir, "pages"), folder, compression="gzip")
    return read_archive(spark, folder).select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"), "url")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark questions, with the questions."""
    return contaminated_documents(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each corpus filter removes and leaves to others, in every order of the filters."""
    return audit_filters(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def document_token_counts(spark: SparkSession, tables_dir: str, limit: int = 4096) -> DataFrame:
    """Every document's number of tokens, and how many of its characters fit into a context of `limit` tokens."""
    counted = count_prefixes(table(spark, tables_dir, "documents"), read_pieces(tokenizer_file("piece_bpe_32k.model")))
    return longest_prefix(counted, limit).select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"), "fitting_characters")
