"""Jobs over a folder of Parquet tables: one function per operator, over whole tables."""

from __future__ import annotations

import hashlib
import os
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm import decontaminate, lattice, mixing, sharding, token_alignment, token_files, topk, toxicity
from fleetpulse.llm.fuzzy_lines import duplicate_lines
from fleetpulse.llm.near_duplicates import near_duplicate_groups
from fleetpulse.llm.repeated_passages import drop_repeated_passages
from fleetpulse.llm.text_rows import id_split
from fleetpulse.session import new_run_dir, read_table


def text_likelihoods(spark: SparkSession, tables_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Log probability of every document, learned from six sevenths of them.

    ``held_out`` marks the documents the model did not learn from. The subword
    vocabulary defaults to ``word_bpe_49k.json`` in the folder TOKENIZER_DIR names.
    """
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", "text", "lang", (id_split("doc_id", 7) != 2).alias("learn")
    )
    scored = lattice.score_texts(spark, docs, path)
    return scored.select(
        "doc_id", (id_split("doc_id", 7) == 2).alias("held_out"),
        "n_tokens", "n_known", "train_tokens", "base_score", "score",
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of 150% of the corpus takes, by source weights 3, 1, 2."""
    return mixing.mix_sources(spark, read_table(spark, tables_dir, "documents")).drop("source")


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes, equal texts together."""
    placed = sharding.shard_rows(spark, read_table(spark, tables_dir, "documents"), 16)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best partners, by inner product, of every vector whose id is divisible by 50."""
    vectors = read_table(spark, tables_dir, "embeddings").where(topk.usable("embedding")).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector")
    )
    return topk.exact_top_k(vectors, vectors.where(F.col("vec_id") % 50 == 0), 5)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, nearly or exactly, with the place of the match."""
    return decontaminate.contaminated(
        spark, read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from four fifths of the labels."""
    held_out = id_split("doc_id", 5) == 0
    labels = read_table(spark, tables_dir, "labels").where(~held_out)
    scored = toxicity.score_toxicity(spark, read_table(spark, tables_dir, "documents"), labels)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "hits"
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their five-word shingles; the first of each is kept."""
    grouped = near_duplicate_groups(spark, read_table(spark, tables_dir, "documents"), percent=85)
    return grouped.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document keeps once passages of 50 words that an earlier document holds are removed."""
    return drop_repeated_passages(read_table(spark, tables_dir, "documents")).drop("kept")


def fuzzy_duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of the documents with its group of near-equal lines; the first of each group is kept."""
    return duplicate_lines(spark, read_table(spark, tables_dir, "documents"))


def token_file_contents(spark: SparkSession, tables_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """All documents as token ids in packed files, each ended by id 2; what the files hold of every document.

    The vocabulary defaults to ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR names.
    """
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        vocabulary = file.read()
    files = token_files.write_token_files(
        spark, read_table(spark, tables_dir, "documents"), vocabulary, new_run_dir(spark, "tokens"), end_id=2
    )
    found = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])
    return token_files.map_token_files(
        files, lambda doc_id, start, ids: (doc_id, start, len(ids), zlib.crc32(ids.astype("<u4"))), found
    )


def token_alignment_links(
    spark: SparkSession, tables_dir: str, vocabulary_path: str | None = None, model_path: str | None = None
) -> DataFrame:
    """How the tokens of two vocabularies line up in every document, with a checksum of the groups.

    The files default to ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR names.
    """
    with open(vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        vocabulary = file.read()
    with open(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()

    def checksums(found: token_alignment.Alignment) -> list[str]:
        return [hashlib.sha256(g).hexdigest() if g else "" for g in token_alignment.write_groups(found)]

    docs = read_table(spark, tables_dir, "documents")
    linked = token_alignment.link_texts(spark, docs, vocabulary, model, describe=checksums)
    return linked.withColumnRenamed("described", "groups_sha256")
