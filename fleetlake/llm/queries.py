"""Ready-made jobs ``job(spark, folder)`` over the text and vector tables of a folder."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm import (byte_pairs, exact_duplicates, fingerprints, line_dedup, mixing, near_duplicates,
                           nearest, ngram_scoring, sequence_files, surrogates, toxicity, vector_codes)
from fleetlake.llm.shared import held_out, landed, stored, table
from fleetlake.session import work_path


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log10 probability under a model learned from nine tenths of them."""
    scored = ngram_scoring.score_texts(table(spark, folder, "documents"),
                                       ~held_out(F.col("doc_id"), 10))
    return scored.select("doc_id", held_out(F.col("doc_id"), 10).alias("held_out"), "n_tokens",
                         "n_known", "train_tokens", "base_score", "score")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of being toxic, learned from four fifths of the labels."""
    docs = table(spark, folder, "documents")
    model = toxicity.fit(docs, table(spark, folder, "labels"), ~held_out(F.col("doc_id"), 5))
    return toxicity.score_documents(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out(F.col("doc_id"), 5).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "toxic_passages")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix of all sources takes."""
    planned = mixing.plan_mix(table(spark, folder, "documents").select("doc_id", "text", "source"))
    return planned.select("doc_id", "_mix.size", "_mix.source_size", "_mix.target",
                          (F.col("_mix.size") * F.size("_mix.shards")).alias("taken"), "_mix.shards")


def personal_data_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data replaced by keyed surrogates."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return surrogates.replace_personal_data(docs, key="fleetlake")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    return nearest.nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def shared_lines_dropped(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's lines without those that many documents share."""
    left = line_dedup.drop_shared_lines(table(spark, folder, "documents").select("doc_id", "text"))
    return left.select("doc_id", F.col("_lines").alias("n_lines"), F.col("_dropped").alias("n_dropped"),
                       F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))


def version_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited version of it."""
    return fingerprints.compare_versions(table(spark, folder, "documents"))


def token_sequence_files(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's place and checksum, read back from the token files."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        tokenizer = f.read()
    target = work_path(spark, "token_sequences", uuid.uuid4().hex)
    files = stored(sequence_files.write_sequences(table(spark, folder, "documents"), target, tokenizer))
    return sequence_files.read_documents(files, target)


def byte_pair_digests(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's byte-pair ids and of the bytes they decode to."""
    ranks = byte_pairs.read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    coded = table(spark, folder, "documents").select("doc_id", byte_pairs.BytePairs(ranks).round_trip("text").alias("text"))
    return coded.select("doc_id", (F.octet_length("text.ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("text.ids", 256).alias("ids_sha256"), F.sha2("text.decoded", 256).alias("decoded_sha256"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of shingles and its class of near duplicates."""
    return near_duplicates.near_duplicate_classes(table(spark, folder, "documents"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of equal texts and which of them stays."""
    return exact_duplicates.mark_copies(table(spark, folder, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's code of four bytes, and how far the codes are from the vectors."""
    rows = vector_codes.whole_numbers(table(spark, folder, "embeddings"))
    books = vector_codes.learn_codebooks(rows)
    coded = landed(vector_codes.encode(rows, books))
    labels = landed(coded.groupBy("label").agg(F.sum("error").alias("label_error")))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.alias("l").join(labels.alias("r"), F.expr("l.label <=> r.label"), "left").select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(digest).alias("codebooks_sha256"))
