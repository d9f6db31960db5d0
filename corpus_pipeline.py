"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before left, and is written as Parquet
before the next one starts, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightrank.llm.language_id import UNDETERMINED, has_letter, identify_languages
from sightrank.llm.line_dedup import drop_repeated_lines
from sightrank.llm.mixing import mix
from sightrank.llm.near_duplicates import near_duplicates
from sightrank.llm.packing import pack, token_pieces
from sightrank.llm.queries import tokenizer_file
from sightrank.llm.staging import ROW_ID, staged, with_row_id

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
#: Tells rows apart where doc_id is null or repeated. It is written with the documents of one
#: stage, so that it stays the same in the next.
ROW = "corpus_row"


def _with_rows(docs: DataFrame) -> DataFrame:
    return with_row_id(docs.select(*COLUMNS)).withColumnRenamed(ROW_ID, ROW)


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with the row numbers they were written with, or with new ones if they have none."""
    return docs.select(*COLUMNS, ROW) if ROW in docs.columns else staged(_with_rows(docs), "corpus-rows")


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents written in some language; texts without a letter go.

    lang becomes the predicted language, so that documents without one get it too. It stays
    as it is where nothing could be predicted, as when no document has a language to learn from.
    """
    found = identify_languages(docs.select(*COLUMNS), docs).where(has_letter("text"))
    predicted = F.when(F.col("lang_pred") != UNDETERMINED, F.col("lang_pred"))
    return found.withColumn("lang", F.coalesce(predicted, "lang")).select(*COLUMNS)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one holds; those left empty go."""
    rest = drop_repeated_lines(docs.select(*COLUMNS)).where("lines_removed = 0 OR trim(text) != ''")
    return _with_rows(rest.withColumn("n_chars", F.char_length("text").cast("long")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near copies: that with the smallest doc_id, or any if none has one."""
    rows = _numbered(docs)
    groups = near_duplicates(rows.select(F.col(ROW).alias("doc_id"), "text"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", ROW))[ROW].alias(ROW)
    kept = (
        rows.select("doc_id", ROW)
        .join(groups.select(F.col("doc_id").alias(ROW), "class_id"), ROW)
        .groupBy("class_id")
        .agg(first)
    )
    return rows.join(kept, ROW, "left_semi").select(*COLUMNS, ROW)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of all sources takes them, up to twice."""
    rows = _numbered(docs)
    copies = mix(rows, carried=(ROW,)).where("copies > 0").select(ROW, "copies")
    taken = rows.join(copies, ROW).withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    return taken.select(*COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, each piece with its place in a sequence of 2048."""
    return pack(token_pieces(docs, tokenizer_file()))


STAGES = [
    ("language", keep_identified),
    ("lines", cut_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
