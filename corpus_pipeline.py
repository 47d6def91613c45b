"""From raw documents to training shards, in five stages.

Each stage takes (spark, docs, tables_dir) and returns the documents it keeps.
``run`` writes the result of each stage as Parquet and gives it to the next.

Filters name the documents they reject by id, so a document without an id passes
them; rows that share an id are kept or dropped together. Other columns are kept as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.decontaminate import contaminated
from fleetpulse.llm.mixing import mix_sources
from fleetpulse.llm.near_duplicates import near_duplicate_groups
from fleetpulse.llm.sharding import with_shard
from fleetpulse.llm.toxicity import score_toxicity
from fleetpulse.session import new_run_dir, read_table

SHARDS = 16


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below one half."""
    scored = score_toxicity(spark, docs, read_table(spark, tables_dir, "labels"))
    return docs.join(scored.where("score >= 0.5").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares at least 80% of its five-word shingles."""
    groups = near_duplicate_groups(spark, docs, percent=80)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = contaminated(spark, docs, read_table(spark, tables_dir, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it: not at all, once or twice."""
    taken = mix_sources(spark, docs).where("times > 0").select(
        F.col("doc_id").alias("_taken_id"), F.col("source").alias("_taken_source"), F.col("times").alias("_taken_times")
    ).distinct()
    same = docs["doc_id"].eqNullSafe(taken["_taken_id"]) & docs["source"].eqNullSafe(taken["_taken_source"])
    copies = F.explode(F.sequence(F.lit(1), F.col("_taken_times"))).alias("_taken_copy")
    return docs.join(taken, same).select(*[docs[c] for c in docs.columns], copies).drop("_taken_copy")


def shard(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents with the number of their shard; all copies of a text share one."""
    return with_shard(spark, docs, SHARDS)[0]


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    folder = new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
