"""Mix sources to target weights with hash thresholds found from histograms.

Every document has a fixed point, a hash of its id. A source that needs only
part of its words takes the documents below a threshold, so a smaller budget
always takes a subset of a larger one, and no sort is needed. The threshold is
found level by level: sum the words per source and hash bucket, walk up to the
bucket in which the budget ends, and split only that bucket further, until it
holds a single document.

A source that needs more words than it has takes all of them whole as often as
they fit, and the threshold decides who is taken once more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetpulse.llm.text_rows import plain
from fleetpulse.session import ensure_checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
POINT_BITS = 63
LEVEL_BITS = 9


def numbered_sources(sizes: DataFrame) -> DataFrame:
    """Sources with ``number`` from 0 in code-point order, null last.

    Ranges of names are numbered side by side, so any number of sources works.
    """
    parts = max(1, sizes.sparkSession.sparkContext.defaultParallelism)
    order = [F.col("source").isNull(), F.col("source")]
    ranged = sizes.repartitionByRange(parts, *order).withColumn("part", F.spark_partition_id()).checkpoint()
    ahead = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("part").agg(F.count("*").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("start")
    )
    place = F.row_number().over(Window.partitionBy("part").orderBy(*order)) - 1
    return ranged.withColumn("place", place).join(starts, "part").select(
        "source", "source_size", (F.col("start") + F.col("place")).alias("number")
    )


def share_out(sources: DataFrame, share: float, most: float) -> DataFrame:
    """Add ``target``: ``share`` of all words by ``weight``, none above ``most`` times its source.

    What a full source cannot take goes to the others by weight. Only totals
    reach the driver; each round fills at least one more source.
    """
    room = F.col("source_size") * F.lit(most)
    whole = sources.agg(F.sum("source_size").alias("n"), F.sum("weight").alias("w")).first()
    if not whole.n:
        return sources.withColumn("target", F.lit(0.0))
    level, full = share * whole.n / whole.w, -1
    while True:
        is_full = F.col("weight") * F.lit(level) >= room
        found = sources.agg(
            F.count_if(is_full).alias("full"),
            F.coalesce(F.sum(F.when(is_full, room)), F.lit(0.0)).alias("held"),
            F.coalesce(F.sum(F.when(~is_full, F.col("weight"))), F.lit(0)).alias("open"),
        ).first()
        if found.full == full or not found.open:
            return sources.withColumn("target", F.least(room, F.col("weight") * F.lit(level)))
        full, level = found.full, (share * whole.n - found.held) / found.open


def thresholds(docs: DataFrame, budgets: DataFrame) -> DataFrame:
    """Per source ``number``, the ``threshold``: documents with smaller points are taken.

    ``docs`` has number, point and size; ``budgets`` has number and budget. The
    document in which a budget ends is taken if that comes closer to it.
    """
    state = budgets.select("number", F.lit(0).cast("long").alias("prefix"), "budget")
    bits = POINT_BITS
    while True:
        width = min(LEVEL_BITS, bits)
        inside = docs.join(state, "number").where(F.shiftright("point", bits) == F.col("prefix"))
        bits -= width
        # Source and bucket as one key: documents are added up before they are dealt out, not gathered by source.
        cell = F.struct("number", F.shiftright("point", bits).alias("bucket")).alias("cell")
        histogram = inside.groupBy(cell).agg(
            F.sum("size").alias("size"), F.min("point").alias("first"), F.max("point").alias("last"),
            F.first("budget").alias("budget"),
        ).select("cell.*", "size", "first", "last", "budget")
        upwards = Window.partitionBy("number").orderBy("bucket")
        up_to = F.sum("size").over(upwards)
        found = (
            histogram.withColumn("up_to", up_to).where(F.col("up_to") > F.col("budget"))
            .withColumn("nth", F.row_number().over(upwards)).where(F.col("nth") == 1)
            .select("number", F.col("bucket").alias("prefix"), "first", "last", "size",
                    (F.col("budget") - F.col("up_to") + F.col("size")).alias("budget"))
            .checkpoint()
        )
        if bits == 0 or not found.where(F.col("first") < F.col("last")).limit(1).count():
            takes = F.col("budget") * 2 > F.col("size")
            return found.select("number", (F.col("last") + takes.cast("long")).alias("threshold"))
        state = found.select("number", "prefix", "budget")


def mix_sources(
    spark: SparkSession,
    docs: DataFrame,
    *,
    weights: tuple[int, ...] = (3, 1, 2),
    share: float = 1.5,
    most: int = 2,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """How many words the mix takes of every document.

    Sources in code-point order, null last, weigh ``weights``, repeating. The mix
    holds ``share`` times all words, at most ``most`` times each source's own.
    Returns ``doc_id``, ``source``, ``size`` (words; a null text has none),
    ``source_size``, ``target`` (of the source) and ``taken`` (words, counting a
    document each time it is taken; at most ``most`` times its size) and ``times``.

    The same rows give the same mix on every run. Rows that repeat an id are taken
    or left together. An empty table gives no rows.
    """
    ensure_checkpoint_dir(spark)
    key = F.col(doc_id)
    rows = plain(
        docs, doc_id=key, source=F.col(source),
        size=F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long"),
        point=F.shiftrightunsigned(F.xxhash64(F.coalesce(key.cast("string"), F.lit(""))), 1),
    ).checkpoint()
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("number") % len(weights) + 1).cast("int"))
    sources = share_out(numbered_sources(sizes).withColumn("weight", weight).checkpoint(), share, most)
    whole_times = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    sources = sources.withColumn("times", whole_times).withColumn(
        "budget", F.col("target") - F.col("times") * F.col("source_size")
    ).checkpoint()
    known = sources.withColumnRenamed("source", "own_source")
    located = rows.join(known, rows.source.eqNullSafe(known.own_source)).drop("own_source")
    cuts = thresholds(located.select("number", "point", "size"), sources.select("number", "budget"))
    once_more = F.coalesce((F.col("point") < F.col("threshold")).cast("long"), F.lit(0))
    times = F.least(F.lit(most), F.col("times") + once_more).cast("int")
    return located.join(cuts, "number", "left").select(
        "doc_id", "source", "size", "source_size", "target", (F.col("size") * times).alias("taken"), times.alias("times")
    )
