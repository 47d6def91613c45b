"""Near-equal lines across documents, found with SimHash and confirmed by edit distance.

Lines are compared as lower-case words without white space and ASCII punctuation. A line's
SimHash has 64 bits; each bit is the majority of that bit over the hashes of its
words, so lines with nearly the same words differ in few bits. Where words are very
long, as in scripts without spaces, single characters stand in for words.

Lines meet if their hashes agree in two of BLOCKS blocks. A few edits can flip many bits
of a short line's hash, so lines also meet if all but one of their PARTS parts are equal,
which a change in the remaining part leaves alone. Pairs that meet are confirmed if no
more than a tenth of the longer line has to be edited. Everything runs as column
expressions, joins and aggregations.
"""

from __future__ import annotations

import string
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.llm.linking import linked_groups
from fleetpulse.llm.text_rows import plain
from fleetpulse.session import brief_shuffles, ensure_checkpoint_dir

BLOCKS = 4
PARTS = 4
BETWEEN_WORDS = "\t\v\f\r" + string.punctuation
LONG_WORDS = 12
LONG_LINE = 2_000
BROADCAST_LINES = 1_000_000
FEW_WORDS = 2 * PARTS
# Bit counts are summed in lanes of 31 bits, two to a whole number. A text of at most 2 GB has
# too few words to fill a lane.
LANES, LANE_BITS = 2, 31
SUMS = 64 - LANE_BITS * (LANES - 1)


def lines_of(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """``doc_id``, ``line_no`` from 0, ``id`` and ``line`` of every line with a word.

    The line is what it is compared by: its lower-case words with one space between them. The id is its hash.
    """
    lower = F.lower(F.coalesce(F.col(text), F.lit("")))
    spaced = F.regexp_replace(F.translate(lower, BETWEEN_WORDS, " " * len(BETWEEN_WORDS)), " {2,}", " ")
    split = F.split(spaced, "\n")
    # Here and below, outer explodes keep Spark from working out an array twice, first to see whether it is empty.
    rows = plain(docs, doc_id=F.col(doc_id), lines=split).select("doc_id", F.posexplode_outer("lines").alias("line_no", "line"))
    rows = rows.select("doc_id", "line_no", F.trim("line").alias("line")).where("line <> ''")
    return rows.select("doc_id", "line_no", F.xxhash64("line").alias("id"), "line")


def measured(lines: DataFrame) -> DataFrame:
    """Add ``letters`` (the line without spaces) and ``words`` (their number), which are worked out once a line."""
    letters = lines.withColumn("letters", F.replace(F.col("line"), F.lit(" "), F.lit("")))
    return letters.withColumn("words", F.length("line") - F.length("letters") + 1)


def all_but_one_part(lines: DataFrame) -> DataFrame:
    """Add ``keys``: hashes of each measured line without its first, second, ... part.

    Lines of few or very long words are parted by letters. The parts are also laid as if the line were one unit
    shorter, so that lines whose lengths differ by one can meet.
    """
    by_letters = (F.col("words") < FEW_WORDS) | (F.length("letters") > LONG_WORDS * F.col("words"))
    lines = lines.withColumn("by_letters", by_letters).withColumn(
        "units", F.when(F.col("by_letters"), F.length("line")).otherwise(F.col("words"))
    )
    keys = []
    for part in range(PARTS):
        for length in (F.col("units"), F.col("units") - 1):
            before = F.floor(length * part / PARTS).cast("int")
            after = F.floor(length * (PARTS - 1 - part) / PARTS).cast("int")
            start = F.when(F.col("by_letters"), F.left(F.col("line"), before)).otherwise(_words("line", before))
            end = F.when(F.col("by_letters"), F.right(F.col("line"), after)).otherwise(_words("line", -after))
            keys.append(F.xxhash64(F.lit(part), before, start, end))
    return lines.withColumn("keys", F.array_distinct(F.array(*keys)))


def _words(line: str, count: Column) -> Column:
    """The first ``count`` words, or the last ones if it is negative."""
    return F.call_function("substring_index", F.col(line), F.lit(" "), count)


def middles(one: str, other: str) -> list[Column]:
    """Both texts without the words they share at their start and end: as many edits apart, but soon compared."""
    a, b = F.split(one, " "), F.split(other, " ")
    for _ in range(2):  # cut the start off, turn round, and once more
        first = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False).cast("int")
        a, b = (F.reverse(F.slice(x, first, F.greatest(F.size(x) - first + 1, F.lit(0)))) for x in (a, b))
    return [F.concat_ws(" ", a), F.concat_ws(" ", b)]


def simhashes(lines: DataFrame) -> DataFrame:
    """``id``, ``weight`` and ``bits`` (the SimHash) of measured lines with an ``id`` each."""
    long = F.length("letters") > LONG_WORDS * F.col("words")
    units = F.when(long, F.split("letters", "")).otherwise(F.split("line", " "))
    hashes = lines.select("id", "weight", F.explode_outer(units).alias("word")).select("id", "weight", F.xxhash64("word").alias("hash"))
    ones = sum(1 << (LANE_BITS * lane) for lane in range(LANES))
    counted = hashes.groupBy("id", "weight").agg(
        F.count("*").alias("n"),
        *[F.sum(F.shiftrightunsigned("hash", s).bitwiseAND(F.lit(ones))).alias(f"sum_{s}") for s in range(SUMS)],
    )
    # Sum s holds in lane k the count of bit s + 31 k. With each lane's top bit set, taking
    # n + 1 from twice the count leaves that bit in place exactly where the count is a majority.
    tops = ones << (LANE_BITS - 1)
    less = (F.col("n") + 1) * F.lit(ones)
    bits = []
    for s in range(SUMS):
        twice = F.shiftleft(f"sum_{s}", 1)
        majority = (twice.bitwiseOR(F.lit(tops)) - less).bitwiseAND(F.lit(tops))
        bits.append(F.shiftleft(F.shiftrightunsigned(majority, LANE_BITS - 1), s))
    majority = reduce(lambda a, b: a.bitwiseOR(b), bits)
    return counted.select("id", "weight", majority.alias("bits"))


def meeting_lines(distinct: DataFrame) -> DataFrame:
    """``key``, ``id`` and ``weight`` for every key that at least two of the distinct lines share."""
    width = 64 // BLOCKS
    block = [F.shiftrightunsigned("bits", width * b).bitwiseAND(F.lit((1 << width) - 1)) for b in range(BLOCKS)]
    blocks = F.array(*[F.xxhash64(F.lit(f"{a}-{b}"), block[a], block[b]) for a, b in combinations(range(BLOCKS), 2)])
    distinct = measured(distinct)
    # A line under ten letters may only differ from a longer one, and from that by a letter.
    parted = all_but_one_part(distinct.where(F.length("line") >= 9)).select(F.explode_outer("keys").alias("key"), "id", "weight")
    hashed = simhashes(distinct).select(F.explode(blocks).alias("key"), "id", "weight")
    # Most keys belong to one line only. A line is listed once under a key and has many keys, so even a key that
    # every third line has is a small share of all.
    sharing = F.count("*").over(Window.partitionBy("key"))
    return parted.unionByName(hashed).withColumn("sharing", sharing).where("sharing > 1").drop("sharing")


def duplicate_lines(spark: SparkSession, docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``line_no``, ``group_id`` and ``kept`` of every line with a word.

    Lines of one group are equal or nearly equal, directly or through others; only
    the first, by document and line number, is kept. Other lines, and null or empty
    texts, are not listed. Rows that repeat an id are listed one by one; where they
    share the first place of a group, each of them is kept. An empty table gives no rows.
    """
    ensure_checkpoint_dir(spark)
    lines = lines_of(docs, doc_id, text)
    with brief_shuffles(spark):
        roots = _near_equal(lines)
        hashed = lines.select("doc_id", "line_no", "id").checkpoint()
    places = hashed.groupBy("id").agg(F.min(F.struct("doc_id", "line_no")).alias("first"))
    grouped = places.join(roots, "id", "left").select("id", "first", F.coalesce("root", "id").alias("group_id"))
    firsts = grouped.groupBy("group_id").agg(F.min("first").alias("first"))
    groups = grouped.select("id", "group_id").join(firsts, "group_id")
    return hashed.join(groups, "id").select(
        "doc_id", "line_no", "group_id", (F.struct("doc_id", "line_no") == F.col("first")).alias("kept")
    )


def _near_equal(lines: DataFrame) -> DataFrame:
    """``id`` and ``root`` of the lines that are nearly equal to others, directly or through others."""
    distinct = lines.groupBy("id").agg(F.first("line").alias("line"), F.count("*").alias("weight"))
    posts = meeting_lines(distinct).checkpoint()
    # Up to BROADCAST_LINES ids go to every task; more are joined by shuffling.
    involved = posts.select("id").distinct().checkpoint()
    if involved.count() <= BROADCAST_LINES:
        involved = F.broadcast(involved)
    known = lines.select("id", "line").join(involved, "id", "left_semi").dropDuplicates(["id"]).checkpoint()

    def confirm(pairs: DataFrame) -> DataFrame:
        one = known.select(F.col("id").alias("a"), F.col("line").alias("line_a"))
        other = known.select(F.col("id").alias("b"), F.col("line").alias("line_b"))
        allowed = F.floor(F.greatest(F.length("line_a"), F.length("line_b")) / 10).cast("int").alias("allowed")
        # Lengths alone rule out many pairs. The comparison takes time with the square of the length, so long lines
        # are shortened first.
        long = F.greatest(F.length("line_a"), F.length("line_b")) > LONG_LINE
        rest = F.when(long, F.array(*middles("line_a", "line_b"))).otherwise(F.array("line_a", "line_b"))
        compared = pairs.join(one, "a").join(other, "b").select("a", "b", allowed, rest.alias("rest"))
        near = compared.where("abs(length(rest[0]) - length(rest[1])) <= allowed")
        return near.where("levenshtein(rest[0], rest[1], allowed) >= 0").select("a", "b")

    return linked_groups(posts, confirm)
