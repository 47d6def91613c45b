"""Near-duplicate documents: an inverted join on MinHash coordinates, confirmed on full word sets.

1. A document's set is its distinct SHINGLE_WORDS-word shingles. Documents with
   equal sets form one class, and one of them speaks for it from here on.
2. Each class is posted under every (coordinate, value) of its MinHash
   signature. Values that nobody shares are counted and then skipped: a class
   that shares too few values cannot reach the match threshold with anyone.
3. Two signatures that agree in at least t of COORDINATES places must meet
   under one of the COORDINATES - t + 1 rarest values of each. Only this prefix
   is merged, which avoids the long lists of common values.
4. Pairs that agree in at least t places are confirmed on their full sets.

A group of near copies may be huge, and its less similar members are hard to
tell apart from links by signature. What step 3 leaves undecided is therefore
searched by full sets: two sets that are similar enough share one of the rarest
shingles of each, early enough in both for the wanted overlap to follow.

t lies MARGIN standard deviations below the agreement expected at the wanted
similarity, so about one in 200,000 links right at the threshold is missed.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.linking import cross_pairs, linked_groups
from fleetpulse.llm.text_rows import plain, utf8
from fleetpulse.session import ensure_checkpoint_dir

SHINGLE_WORDS = 5
COORDINATES = 64
MARGIN = 4.4
COLUMNS_AT_ONCE = 16_384

STEP = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: bytes) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's shingles; a shorter text is one shingle, an empty one none."""
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    length = min(len(words), SHINGLE_WORDS)
    out = np.full(len(words) - length + 1, length, np.uint64)
    for start in range(length):
        out = out * STEP + hashes[start : start + len(out)]
        out ^= out >> np.uint64(29)
    return np.unique(out)


def signature(found: np.ndarray, multipliers: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The smallest value of each of the hash functions over the set."""
    parts = [
        (found[None, i : i + COLUMNS_AT_ONCE] * multipliers + offsets).min(axis=1)
        for i in range(0, len(found), COLUMNS_AT_ONCE)
    ]
    return np.minimum.reduce(parts).view(np.int64)


def match_threshold(similarity: float) -> int:
    """How many coordinates two sets of this similarity agree in, at least."""
    spread = math.sqrt(COORDINATES * similarity * (1 - similarity))
    return max(1, math.floor(COORDINATES * similarity - MARGIN * spread))


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    random = np.random.default_rng(7)
    multipliers = random.integers(1, 2**63, (COORDINATES, 1), np.uint64) * np.uint64(2) + np.uint64(1)
    offsets = random.integers(0, 2**63, (COORDINATES, 1), np.uint64)
    for batch in batches:
        sizes, prints, signed = [], [], []
        for text in batch.column("text").to_pylist():
            found = shingles(text)
            sizes.append(len(found))
            prints.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None)
            signed.append(signature(found, multipliers, offsets) if len(found) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()),
             pa.array(signed, pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "print", "signature"],
        )


def _confirmed(percent: int):
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: tuple[object, np.ndarray] = (None, np.empty(0, np.uint64))
        for batch in batches:
            keep = []
            for key, one, other in zip(*(batch.column(c).to_pylist() for c in ("a", "text_a", "text_b"))):
                if key != last[0]:
                    last = (key, shingles(one))
                other_set = shingles(other)
                both = len(np.intersect1d(last[1], other_set, assume_unique=True))
                keep.append(100 * both >= percent * (len(last[1]) + len(other_set) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return check


def _list_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for key, root, text in zip(*(batch.column(c).to_pylist() for c in ("id", "root", "text"))):
            found = shingles(text).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(found), v)) for v in (key, root, len(found))] + [pa.array(found)],
                ["id", "root", "size", "key"],
            )


def pairs_by_full_sets(texts: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of different roots that may reach the similarity, judged by their rarest shared shingles.

    ``texts`` has ``id``, ``root`` and ``text``. Shingles are ordered from rare to
    common. The first one that two sets share stands within the prefix of each
    that a sufficient overlap allows, and the overlap cannot exceed what follows it.
    """
    listed = texts.mapInArrow(_list_shingles, "id long, root long, size long, key long").repartition("key")
    shared = listed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    # One entry per shingle of a single text; shingles of no other text come first and are only counted.
    ordered = listed.join(shared, "key").groupBy("id", "root", "size").agg(
        F.sort_array(F.collect_list(F.struct("n", "key"))).alias("shared")
    )
    prefix = F.col("size") - F.ceil(F.col("size") * percent / 100) + 1
    posts = (
        ordered.select("id", "root", "size", (F.col("size") - F.size("shared")).alias("alone"), F.posexplode("shared"))
        .withColumn("place", F.col("alone") + F.col("pos")).where(F.col("place") < prefix)
        .select(F.col("col.key").alias("key"), "id", "root", "size", "place").checkpoint()
    )
    left_over = F.least(F.col("size") - F.col("place"), F.col("other_size") - F.col("other_place"))
    return cross_pairs(
        posts,
        lambda pairs: pairs.where(left_over * (100 + percent) >= percent * (F.col("size") + F.col("other_size"))),
    )


def near_duplicate_groups(
    spark: SparkSession, docs: DataFrame, *, percent: int = 80, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Documents are linked if their sets share at least ``percent`` percent of
    their union; ``component_id`` is the smallest id a document is linked with
    directly or through others, its own included. Texts without words are linked
    with nothing. Ids are unique whole numbers. An empty table gives no rows.
    """
    ensure_checkpoint_dir(spark)
    rows = plain(docs, doc_id=F.col(doc_id).cast("long"), text=utf8(text))
    signed = rows.mapInArrow(
        _sign, "doc_id long, n_shingles long, print binary, signature array<long>"
    ).checkpoint()
    classes = signed.where("n_shingles > 0").groupBy("print").agg(F.min("doc_id").alias("id"))
    speakers = signed.join(classes, signed.doc_id == classes.id).select("id", "signature")
    members = signed.select("doc_id", "n_shingles", "print").join(classes, "print", "left").select(
        "doc_id", "n_shingles", F.coalesce("id", "doc_id").alias("id")
    )

    least = match_threshold(percent / 100)
    listed = speakers.select("id", F.explode("signature").alias("value")).repartition("value")
    shared = listed.groupBy("value").agg(F.count("*").alias("n")).where("n > 1")
    # At most COORDINATES entries per id: the rarest come first, unshared ones (not listed) before them.
    prefix = (
        listed.join(shared, "value").groupBy("id")
        .agg(F.sort_array(F.collect_list(F.struct("n", "value"))).alias("values"))
        .where(F.size("values") >= least)
        .select("id", F.aggregate("values", F.lit(0.0), lambda total, v: total + F.log2(v["n"])).alias("weight"),
                F.expr(f"slice(values, 1, size(values) - {least} + 1)").alias("values"))
    ).checkpoint()
    posts = prefix.select("id", "weight", F.explode("values").alias("entry")).select(
        F.col("entry.value").alias("key"), "id", "weight"
    )
    involved = prefix.select("id")
    known = speakers.join(involved, "id", "left_semi").checkpoint()
    texts = rows.withColumnRenamed("doc_id", "id").join(involved, "id", "left_semi").checkpoint()

    def confirm(pairs: DataFrame) -> DataFrame:
        one = known.select(F.col("id").alias("a"), F.col("signature").alias("one"))
        other = known.select(F.col("id").alias("b"), F.col("signature").alias("other"))
        likely = pairs.join(one, "a").join(other, "b").where(
            F.size(F.array_intersect("one", "other")) >= least
        ).select("a", "b")
        return (
            likely.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
            .join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
            .select("a", "b", "text_a", "text_b")
            .mapInArrow(_confirmed(percent), "a long, b long")
        )

    def undecided(ids: DataFrame) -> DataFrame:
        return pairs_by_full_sets(texts.join(ids, "id").select("id", "root", "text"), percent)

    roots = linked_groups(posts.checkpoint(), confirm, undecided)
    return members.join(roots, "id", "left").select(
        "doc_id", "n_shingles", F.coalesce("root", "id").alias("component_id")
    )
