"""Ready-to-run corpus jobs over a folder of tables; each takes (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightrank.llm.embedding_dedup import near_duplicate_vectors
from sightrank.llm.exact_duplicates import exact_duplicates
from sightrank.llm.fingerprints import fingerprint, likeness, with_next
from sightrank.llm.language_id import identify_languages
from sightrank.llm.line_dedup import drop_repeated_lines
from sightrank.llm.mixing import mix, word_count
from sightrank.llm.near_duplicates import near_duplicates
from sightrank.llm.packing import pack, token_pieces
from sightrank.llm.resharding import reshard
from sightrank.llm.secret_scan import find_secrets
from sightrank.llm.toxicity import score_toxicity
from sightrank.llm.whitening import whiten


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file() -> str:
    """The default tokenizer: lower-case words, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _held_out(folds: int, fold: int):
    """Column expression: whether a document belongs to the fold that models don't learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the languages of three quarters of them."""
    docs = _table(spark, tables_dir, "documents")
    held_out = _held_out(4, 2)
    return identify_languages(docs.select("doc_id", "text"), docs.where(~held_out)).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score")
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited one, whose last half comes from the next document."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pairs = with_next(docs.withColumn("fingerprint", fingerprint("text")), ["text", "fingerprint"])
    n_chars = F.char_length("text")
    half = F.floor(n_chars / 2).cast("int")
    edited = F.concat(F.substring("text", 1, n_chars - half), F.substring("next_text", 1, half))
    return (
        pairs.select(
            "doc_id", n_chars.cast("long").alias("n_chars"), "fingerprint", "next_fingerprint", edited.alias("edited")
        )
        .withColumn("edited_fingerprint", fingerprint("edited"))
        .select(
            "doc_id",
            "n_chars",
            F.sha2("edited", 256).alias("edited_sha256"),
            "fingerprint",
            "edited_fingerprint",
            likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
            likeness("fingerprint", "next_fingerprint").alias("near_next"),
        )
    )


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is toxic, learned from the labels of four fifths of them."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = _table(spark, tables_dir, "labels").select("doc_id", "toxic")
    held_out = _held_out(5, 0)
    return score_toxicity(docs, labels.where(~held_out)).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's tokens in sequences of at most 2048, with a checksum of each piece."""
    pieces = token_pieces(_table(spark, tables_dir, "documents"), tokenizer_file())
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def resharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents hashed over 16 shards, grown to 24 of nearly equal bytes with the fewest bytes moved."""
    return reshard(_table(spark, tables_dir, "documents"), 16, 24).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "old_shard",
    )


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many embeddings lie within a cosine of 0.95 of each one, and the group they form."""
    return near_duplicate_vectors(_table(spark, tables_dir, "embeddings"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to, and whether it is the one to keep."""
    return near_duplicates(_table(spark, tables_dir, "documents"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents after removing passages of three lines or more that occurred before."""
    return drop_repeated_lines(_table(spark, tables_dir, "documents")).select("doc_id", "text", "lines_removed")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of all sources, weighed 3, 1, 2 in turn, takes from each document.

    Within a source, texts of fewer than 100 words are half as welcome as longer ones.
    """
    welcome = F.when(word_count(F.col("text")) < 100, 0.5).otherwise(1.0)
    return mix(_table(spark, tables_dir, "documents").withColumn("prior", welcome)).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("copies")).alias("taken"),
        "source",
        "copies",
    )


def secrets_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials found in the documents, false positives sorted out."""
    return find_secrets(_table(spark, tables_dir, "documents"))


def equal_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of documents with exactly the same text that every document belongs to, and the one that stays."""
    return exact_duplicates(_table(spark, tables_dir, "documents"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's coordinates along the four directions in which all embeddings vary most."""
    return whiten(_table(spark, tables_dir, "embeddings"))
