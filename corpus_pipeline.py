"""From raw documents to token ids: the stages of one corpus, each written before the next reads it.

All stages but the last return the columns of `documents`. What a stage decides
takes effect in what it returns: rejected documents and repeated passages are
gone, and the mix is the order of the rows, which the last stage returns as a
column, since a table that is read again does not keep it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm import bpe_codec, near_duplicates, quality_rules, repeated_passages, source_mixing
from shelfline.session import checkpoint_dir


def _rows(docs: DataFrame) -> DataFrame:
    """Each row as one column, so that no column of `docs` clashes with those joined to it."""
    return docs.select(F.struct(*docs.columns).alias("row"))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    judged = quality_rules.quality_rules(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.join(judged.where("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 percent of its five-word shingles."""
    groups = near_duplicates.near_duplicates(docs)
    return docs.join(groups.where("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def cut_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one has; a document may end up empty."""
    cut = (repeated_passages.cut_repeated_passages(docs).where("n_removed > 0")
           .select("doc_id", "text_hash", F.col("text").alias("left")).dropDuplicates(["doc_id", "text_hash"]))
    same = (F.col("row.doc_id") == F.col("doc_id")) & (F.xxhash64("row.text") == F.col("text_hash"))
    shorter = F.col("row").withField("text", F.col("left")).withField(
        "n_chars", F.length("left").cast(docs.schema["n_chars"].dataType))
    return (_rows(docs).join(cut, same, "left")
            .select(F.when(F.col("left").isNull(), F.col("row")).otherwise(shorter).alias("row")).select("row.*"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents in the order of the source mix."""
    placed = source_mixing.mix_sources(docs).select("doc_id", "slot", "place").dropDuplicates(["doc_id"])
    return (_rows(docs).join(placed, F.col("row.doc_id") == F.col("doc_id"), "left")
            .orderBy("slot", "place", "row.doc_id").select("row.*"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, the text that they decode to, and `position`, by which the rows are sorted.

    docs: a table as Spark wrote it. Positions rise in the order in which its
    rows were written, with gaps between files.
    """
    tokenizer = bpe_codec.tokenizer_file()
    part = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("long")
    position = (F.shiftleft(part, 33) + F.col("_metadata.row_index")).alias("position")
    placed = docs.select(F.struct("doc_id", position).alias("doc"), "text")
    # Sorted between the two Python steps, so that no task runs both: an executor keeps the processes of each.
    coded = bpe_codec.encode(placed, tokenizer, "doc").orderBy("doc.position")
    return bpe_codec.decode(coded, tokenizer, "doc").select("doc.doc_id", "ids", "decoded", "doc.position")


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_passages),
    ("source mix", mix),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in `sf_dir`; each one's result is a table in the shared checkpoint folder."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
