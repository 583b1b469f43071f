"""From raw documents to training tokens, in five stages.

Each stage takes the documents that the stage before it kept.  ``run`` writes a
stage's result as Parquet in the shared work folder and reads it back for the
next one.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm import byte_pairs, line_dedup, mixing, near_duplicates, toxicity
from fleetlake.llm.shared import held_out, landed, table
from fleetlake.session import work_path


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a model learned from the labels doesn't find toxic."""
    model = toxicity.fit(docs, table(spark, folder, "labels"), ~held_out(F.col("doc_id"), 5))
    return toxicity.score_documents(docs, model).where("toxicity < 0.5").select(docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the long lines that many of them share."""
    left = line_dedup.drop_shared_lines(docs).select(docs.columns)
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near duplicates: that with the smallest id, once if its row is repeated.

    Documents without an id and different texts under one id all stay.  The ids
    to drop are written first: while they are few, Spark sends them to the texts.
    """
    classes = landed(near_duplicates.near_duplicate_classes(docs))
    others = landed(classes.where("doc_id != component_id").select("doc_id").distinct())
    left = docs.join(others, "doc_id", "left_anti").select(docs.columns)
    repeated = landed(classes.groupBy("doc_id").count().where("count > 1").select("doc_id"))
    return left.join(repeated, "doc_id", "left_anti").select(docs.columns).union(
        left.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id", "text"]))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents as often as their source's weight asks, in random order."""
    return mixing.mix(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id``, ``source`` and the byte-pair ``ids`` of every document."""
    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return docs.select("doc_id", "source", byte_pairs.BytePairs(ranks).encode("text").alias("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("byte-pair tokens", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The tokens of the training mix made from the folder's documents."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        path = work_path(spark, "corpus", uuid.uuid4().hex, name.replace(" ", "_"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
