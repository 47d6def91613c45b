"""Equal-sized shards by longest-processing-time scheduling.

Rows with the same text form a group that stays in one shard. Groups, largest
first, go to the shard with the fewest bytes so far, kept in a heap.

The heap must not see every group of a corpus. Groups above a small share of
all bytes are scheduled one by one: there cannot be more of them than that
share allows. All smaller groups are first put into a fixed number of bundles
by a hash of their text, and a bundle is scheduled like one group. So the
driver schedules at most 2 * BUNDLES * shards items at any size of corpus, and
shards differ by no more than about one such item, unless a single group is
larger than a shard's fair part.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetpulse.llm.text_rows import plain, utf8

BUNDLES = 256
CHUNK_ROWS = 20_000


def schedule(items: Iterable[tuple[str, int]], shards: int) -> list[tuple[str, int]]:
    """(item, shard): items by falling size, each to the least-loaded shard; ties by name and number."""
    heap = [(0, shard) for shard in range(shards)]
    placed = []
    for name, size in sorted(items, key=lambda x: (-x[1], x[0])):
        load, shard = heap[0]
        heapq.heapreplace(heap, (load + size, shard))
        placed.append((name, shard))
    return placed


def with_shard(spark: SparkSession, docs: DataFrame, shards: int, *, text: str = "text") -> tuple[DataFrame, int]:
    """The rows as they are with a column ``shard``, and their number.

    Rows do not move: what the heap decides is a small table that every task gets.
    An existing column of that name is replaced.
    """
    content = utf8(text)
    groups = plain(docs, size=F.length(content) + 1, group=F.md5(content)).groupBy("group").agg(
        F.sum("size").alias("size"), F.count("*").alias("rows")
    )
    whole = groups.agg(F.coalesce(F.sum("size"), F.lit(0)).alias("size"),
                       F.coalesce(F.sum("rows"), F.lit(0)).alias("rows")).first()
    slots = BUNDLES * shards

    def bundle(group: Column) -> Column:
        return F.concat(F.lit("bundle-"), F.pmod(F.xxhash64(group), F.lit(slots)).cast("string"))

    large = F.col("size") * F.lit(slots) > F.lit(whole.size)
    items = groups.select(F.when(large, F.col("group")).otherwise(bundle(F.col("group"))).alias("item"), "size")
    placed = schedule(
        [(r.item, r.size) for r in items.groupBy("item").agg(F.sum("size").alias("size")).collect()], shards
    )
    # At most two items per slot, so the table is small at any size of corpus.
    homes = spark.createDataFrame(placed, "_item string, _home int")
    own = F.broadcast(homes.select(F.col("_item").alias("_group"), F.col("_home").alias("_own_home")))
    shared = F.broadcast(homes.select(F.col("_item").alias("_bundle"), F.col("_home").alias("_bundle_home")))
    rows = docs.drop("shard").withColumn("_group", F.md5(content)).withColumn("_bundle", bundle(F.col("_group")))
    located = rows.join(own, "_group", "left").join(shared, "_bundle", "left").withColumn(
        "shard", F.coalesce("_own_home", "_bundle_home")
    )
    return located.drop("_group", "_bundle", "_own_home", "_bundle_home"), whole.rows


def shard_rows(
    spark: SparkSession, docs: DataFrame, shards: int, *, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Where every row goes: ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    ``size`` is the text's UTF-8 bytes plus one, ``slot`` numbers a shard's rows
    from 0 without gaps. Null and empty texts are the same text. Rows that
    repeat an id are kept and placed like any other. An empty table gives no rows.
    """
    located, rows = with_shard(spark, plain(docs, doc_id=F.col(doc_id), text=utf8(text)), shards)
    placed = located.select(
        "doc_id", (F.length("text") + 1).cast("long").alias("size"), F.crc32("text").alias("text_crc32"), "shard"
    )
    return number_slots(placed, 4 * max(1, rows // (CHUNK_ROWS * shards)))


def number_slots(located: DataFrame, chunks: int) -> DataFrame:
    """Add ``slot``: rows of a shard are numbered within chunks, and chunks start where the last one ended."""
    dealt = located.withColumn("chunk", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(chunks)))
    ahead = Window.partitionBy("shard").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy("shard", "chunk").agg(F.count("*").alias("n"))
        .select("shard", "chunk", F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("start"))
    )
    place = Window.partitionBy("shard", "chunk").orderBy("doc_id", "text_crc32")
    return (
        dealt.withColumn("place", F.row_number().over(place) - 1).join(starts, ["shard", "chunk"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("place")).alias("slot"))
    )
