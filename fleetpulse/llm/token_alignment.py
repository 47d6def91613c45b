"""How the tokens of two vocabularies line up over the same texts, and which of them belong together.

Both token sequences of a text cover the same bytes. Wherever a token of A and a token of B end at the same
byte, the text is cut; between two cuts lies a group, and every A token is linked with every B token of its group.

Finding the common ends is a merge of two sorted lists. Texts differ in length by orders of magnitude, so the
lists of many texts are laid end to end and cut by binary searches along the diagonals of the merge into pieces
of equal work, whatever texts they come from. Each piece finds its own common ends; one whose two tokens fall
on either side of a piece's border is added where the pieces are stitched together.

How many texts hold an id pair is counted over the whole corpus. To bring the counts back to the texts, each
worker gets the most frequent pairs, at most ``FREQUENT_PAIRS`` of them; all other pairs are joined.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.window import Window

from fleetpulse.llm.encoders import byte_level_encoder, piece_encoder
from fleetpulse.llm.text_rows import filled_batches, plain, small_batches, utf8
from fleetpulse.session import new_run_dir

PIECE = 1 << 16  # merged tokens per piece
RUN = 1 << 18  # tokens, or links, that are worked on at once
# Bytes of text encoded at once. The objects of a batch lie among the words that the encoders keep, so a worker holds
# on to much of the largest batch's memory.
ENCODED_AT_ONCE = 1 << 20
FREQUENT_PAIRS = 1 << 20
ID_BITS = 20  # an id pair is one number: A's id shifted by so many bits, plus B's id


def merge_splits(a: np.ndarray, b: np.ndarray, diagonals: np.ndarray) -> np.ndarray:
    """How many items of ``a`` are among the first k of the merged lists, for every k; equal items of ``a`` come first."""
    low, high = np.maximum(0, diagonals - len(b)), np.minimum(diagonals, len(a))
    while (open_ := low < high).any():
        middle = (low + high)[open_] // 2
        before = a[middle] <= b[diagonals[open_] - middle - 1]
        low[open_] = np.where(before, middle + 1, low[open_])
        high[open_] = np.where(before, high[open_], middle)
    return low


def common_ends(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``a`` and in ``b`` of the values that both strictly rising lists hold."""
    diagonals = np.append(np.arange(0, len(a) + len(b), piece), len(a) + len(b))
    in_a = merge_splits(a, b, diagonals)
    in_b = diagonals - in_a
    found_a, found_b = [], []
    for a0, a1, b0, b1 in zip(in_a, in_a[1:], in_b, in_b[1:]):
        if a0 and b0 < len(b) and a[a0 - 1] == b[b0]:  # the border runs between two equal ends
            found_a.append([a0 - 1])
            found_b.append([b0])
        if a0 < a1 and b0 < b1:
            first = min(a[a0], b[b0])
            marks = np.zeros(max(a[a1 - 1], b[b1 - 1]) - first + 1, np.uint8)
            marks[a[a0:a1] - first] = 1
            marks[b[b0:b1] - first] += 1
            found_a.append(a0 + np.flatnonzero(marks[a[a0:a1] - first] == 2))
            found_b.append(b0 + np.flatnonzero(marks[b[b0:b1] - first] == 2))
    if not found_a:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(found_a).astype(np.int64), np.concatenate(found_b).astype(np.int64)


@dataclass
class Alignment:
    """Some texts' tokens and groups, end to end: ``*_ends`` are token positions after each group, ``doc`` is its text."""

    a_ids: np.ndarray
    b_ids: np.ndarray
    a_ends: np.ndarray
    b_ends: np.ndarray
    doc: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray

    @property
    def a_sizes(self) -> np.ndarray:
        return np.diff(self.a_ends, prepend=0)

    @property
    def b_sizes(self) -> np.ndarray:
        return np.diff(self.b_ends, prepend=0)


def align(a_ids: np.ndarray, b_ids: np.ndarray, n_a: np.ndarray, n_b: np.ndarray,
          a_lengths: np.ndarray, b_lengths: np.ndarray) -> Alignment:
    """Groups of texts with ``n_a`` and ``n_b`` tokens each; the lengths tell how many bytes every id stands for."""
    in_a, in_b = common_ends(np.cumsum(a_lengths[a_ids]), np.cumsum(b_lengths[b_ids]))
    doc = np.searchsorted(np.cumsum(n_a), in_a, "right")
    return Alignment(a_ids, b_ids, in_a + 1, in_b + 1, doc, n_a, n_b)


def _counted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and how often each occurs."""
    keys = np.sort(keys)
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return keys[starts], np.diff(np.append(starts, len(keys)))


def _summed(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sum of each one's weights."""
    order = np.argsort(keys, kind="stable")
    keys, weights = keys[order], weights[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[starts], np.add.reduceat(weights, starts)


def stretches(sizes: np.ndarray, limit: int = RUN) -> Iterator[tuple[int, int]]:
    """Runs of neighbours whose sizes add up to ``limit`` at most; a larger one is a run of its own."""
    ends, at = np.cumsum(sizes), 0
    while at < len(sizes):
        done = ends[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(ends, done + limit, "right")))
        yield at, stop
        at = stop


def _pairs_of_groups(found: Alignment, first: int, last: int, base: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, id pair) keys of some groups, and their numbers of links."""
    a_sizes, b_sizes = found.a_sizes[first:last], found.b_sizes[first:last]
    a0, b0 = found.a_ends[first:last] - a_sizes, found.b_ends[first:last] - b_sizes
    texts = (found.doc[first:last] - base) << 2 * ID_BITS
    links = a_sizes * b_sizes
    if links[0] > RUN:  # a group of its own: pair its distinct ids instead of all its tokens
        a, a_times = _counted(found.a_ids[a0[0] : a0[0] + a_sizes[0]].astype(np.int64))
        b, b_times = _counted(found.b_ids[b0[0] : b0[0] + b_sizes[0]].astype(np.int64))
        return (texts[0] | a[:, None] << ID_BITS | b).ravel(), np.outer(a_times, b_times).ravel()
    group = np.repeat(np.arange(len(links)), links)
    place = np.arange(len(group)) - np.repeat(np.cumsum(links) - links, links)
    a = found.a_ids[a0[group] + place // b_sizes[group]].astype(np.int64)
    b = found.b_ids[b0[group] + place % b_sizes[group]].astype(np.int64)
    return _counted(texts[group] | a << ID_BITS | b)


def linked_pairs(found: Alignment) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(text, id pair, links): the distinct linked id pairs of every text; no text is split between two results."""
    links = found.a_sizes * found.b_sizes
    per_text = np.bincount(found.doc, links, len(found.n_a)).astype(np.int64)
    for base, end in stretches(per_text):
        first, last = np.searchsorted(found.doc, [base, end])
        parts = [_pairs_of_groups(found, first + g0, first + g1, base) for g0, g1 in stretches(links[first:last])]
        if parts:
            keys, times = parts[0] if len(parts) == 1 else _summed(*map(np.concatenate, zip(*parts)))
            yield base + (keys >> 2 * ID_BITS), keys & ((1 << 2 * ID_BITS) - 1), times


def encode_texts(spark: SparkSession, docs: DataFrame, vocabulary: str, model: bytes, *,
                 doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``row``, ``doc_id`` and the ids of every whole text, with a space before it, in both vocabularies.

    ``vocabulary`` is the content of a byte-level ``tokenizers`` file (A), ``model`` that of a ``sentencepiece``
    model (B), both with fewer than a million ids. Names of special tokens are ordinary text. A null or empty text, or one that
    either vocabulary cannot give back byte for byte, has no ids. Repeated and null ids stay rows of their own.
    """
    rows = plain(docs, doc_id=F.col(doc_id), text=utf8(text))
    known = spark.sparkContext.broadcast((vocabulary, model))
    kinds = encoded_schema(rows)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return encode_batches(batches, *known.value, kinds)

    return rows.mapInArrow(encode, from_arrow_schema(kinds)).withColumn("row", F.monotonically_increasing_id())


def encode_batches(batches: Iterator[pa.RecordBatch], vocabulary: str, model: bytes, kinds: pa.Schema) -> Iterator[pa.RecordBatch]:
    """The ids of all texts in both vocabularies, as ``encode_texts`` describes them."""
    a_encoder, b_encoder = byte_level_encoder(vocabulary, True), piece_encoder(model)
    a_encoder.share = b_encoder.share = 0.4
    for batch in filled_batches(batches, ENCODED_AT_ONCE):
        texts = batch["text"]
        texts = pc.if_else(pc.equal(pc.binary_length(texts), 0), b"", pc.binary_join_element_wise(b" ", texts, b""))
        (a_ids, n_a), (b_ids, n_b) = a_encoder.encode_all(texts), b_encoder.encode_all(texts)
        same = a_encoder.gives_back(texts, a_ids, n_a) & b_encoder.gives_back(texts, b_ids, n_b)
        lists = [_lists(ids[np.repeat(same, n)], n * same) for ids, n in ((a_ids, n_a), (b_ids, n_b))]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], *lists], schema=kinds)


def encoded_schema(rows: DataFrame) -> pa.Schema:
    ids = pa.string() if dict(rows.dtypes)["doc_id"] == "string" else pa.int64()
    return pa.schema([("doc_id", ids), ("a_ids", pa.list_(pa.int32())), ("b_ids", pa.list_(pa.int32()))])


def _lists(ids: np.ndarray, sizes: np.ndarray) -> pa.Array:
    ends = np.append(0, np.cumsum(sizes)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(ids.view(np.int32)))


def alignments(batch: pa.RecordBatch, a_lengths: np.ndarray, b_lengths: np.ndarray) -> Iterator[tuple[int, Alignment]]:
    """(first row, alignment) of runs of encoded texts."""
    a, b = batch["a_ids"], batch["b_ids"]
    a_at, b_at = a.offsets.to_numpy(), b.offsets.to_numpy()
    a_ids, b_ids = a.values.to_numpy(), b.values.to_numpy()
    for first, last in stretches(np.diff(a_at) + np.diff(b_at)):
        yield first, align(
            a_ids[a_at[first] : a_at[last]], b_ids[b_at[first] : b_at[last]],
            np.diff(a_at[first : last + 1]), np.diff(b_at[first : last + 1]), a_lengths, b_lengths,
        )


def count_pairs(encoded: DataFrame, lengths) -> DataFrame:
    """For every linked id pair the number of texts that hold it, and whether no other pair of its A id is in more."""
    kinds = pa.schema([("pair", pa.int64()), ("texts", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, found in alignments(batch, *lengths.value):
                for _, pairs, _ in linked_pairs(found):
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in _counted(pairs)], schema=kinds)

    counts = encoded.select("a_ids", "b_ids").mapInArrow(count, from_arrow_schema(kinds))
    counts = counts.groupBy("pair").agg(F.sum("texts").alias("texts"))
    # A window holds the pairs of one A id: no more than B has ids.
    most = F.max("texts").over(Window.partitionBy(F.shiftright("pair", ID_BITS)))
    return counts.withColumn("best", F.col("texts") == most)


def frequent_pairs(counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The pairs above the lowest power of two that leaves at most ``FREQUENT_PAIRS`` of them, and the rest."""
    level = F.floor(F.log2("texts"))
    held, floor = 0, 64
    for row in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        held += row["count"]
        if held > FREQUENT_PAIRS:
            break
        floor = row.level
    return counts.where(level >= floor), counts.where(level < floor)


def link_texts(
    spark: SparkSession, docs: DataFrame, vocabulary: str, model: bytes, *, doc_id: str = "doc_id",
    text: str = "text", describe: Callable[[Alignment], list[str]] | None = None,
) -> DataFrame:
    """Per text: its tokens, groups and links, and how common its links are in the corpus.

    Columns: ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``; ``n_best``, the links whose id pair is in as
    many texts as any pair of that A id; ``count_sum``, each link's number of texts, added up; ``described``, a
    text that ``describe`` makes from the alignment (null without it). Texts without ids (see ``encode_texts``)
    count zero. An empty table gives no rows; other columns are ignored.
    """
    folder = new_run_dir(spark, "alignment")
    with small_batches(spark):
        encode_texts(spark, docs, vocabulary, model, doc_id=doc_id, text=text).write.parquet(f"{folder}/encoded")
    encoded = spark.read.parquet(f"{folder}/encoded")
    lengths = spark.sparkContext.broadcast(
        (byte_level_encoder(vocabulary, True).token_lengths, piece_encoder(model).token_lengths)
    )
    with small_batches(spark):
        count_pairs(encoded, lengths).write.parquet(f"{folder}/pairs")
    frequent, rest = frequent_pairs(spark.read.parquet(f"{folder}/pairs"))
    table = frequent.toArrow().sort_by("pair")
    known = spark.sparkContext.broadcast([table[c].to_numpy() for c in ("pair", "texts", "best")])
    kinds = pa.schema([
        encoded_schema(encoded).field("doc_id"), ("row", pa.int64()), *((c, pa.int64()) for c in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")),
        ("described", pa.string()), ("pairs", pa.list_(pa.int64())), ("times", pa.list_(pa.int64())),
    ])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs_known, texts_known, best_known = known.value
        for batch in batches:
            for first, found in alignments(batch, *lengths.value):
                n = len(found.n_a)
                sums = np.zeros((2, n), np.int64)
                others: list[list[np.ndarray]] = [[], [], []]
                for doc, pairs, times in linked_pairs(found):
                    at = np.minimum(np.searchsorted(pairs_known, pairs), max(0, len(pairs_known) - 1))
                    hit = pairs_known[at] == pairs if len(pairs_known) else np.zeros(len(pairs), bool)
                    here, at, of = doc[hit], at[hit], times[hit]
                    np.add.at(sums[0], here, of * best_known[at])
                    np.add.at(sums[1], here, of * texts_known[at])
                    for kept, column in zip(others, (doc, pairs, times)):
                        kept.append(column[~hit])
                doc, pairs, times = (np.concatenate([np.zeros(0, np.int64), *x]) for x in others)
                ends = pa.array(np.searchsorted(doc, np.arange(n + 1)).astype(np.int32))
                links = np.bincount(found.doc, found.a_sizes * found.b_sizes, n).astype(np.int64)
                groups = np.bincount(found.doc, minlength=n)
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"].slice(first, n), batch["row"].slice(first, n),
                    *(pa.array(c.astype(np.int64)) for c in (found.n_a, found.n_b, groups, links, *sums)),
                    pa.array(describe(found) if describe else [None] * n, pa.string()),
                    pa.ListArray.from_arrays(ends, pa.array(pairs)), pa.ListArray.from_arrays(ends, pa.array(times)),
                ], schema=kinds)

    with small_batches(spark):
        encoded.mapInArrow(link, from_arrow_schema(kinds)).write.parquet(f"{folder}/linked")
    linked = spark.read.parquet(f"{folder}/linked")
    open_links = linked.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", "link.*")
    added = open_links.join(rest, open_links.pairs == rest.pair).groupBy("row").agg(
        F.sum(F.col("times") * F.col("best").cast("long")).alias("more_best"),
        F.sum(F.col("times") * F.col("texts")).alias("more_count"),
    )
    return linked.join(added, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more_count", F.lit(0))).alias("count_sum"), "described",
    )


def write_groups(found: Alignment) -> Iterator[bytes]:
    """Each text's groups as ``a1,a2|b1;a3|b2,b3``: decimal ids of A and B in order; empty without tokens."""
    # Every token is written with the sign after it; the last sign of a text is cut off.
    a_next, b_next = np.zeros(len(found.a_ids), np.int64), np.zeros(len(found.b_ids), np.int64)
    a_next[found.a_ends - 1] = b_next[found.b_ends - 1] = 1
    a_place = np.arange(len(a_next)) + np.repeat(found.b_ends - found.b_sizes, found.a_sizes)
    b_place = np.arange(len(b_next)) + np.repeat(found.a_ends, found.b_sizes)
    codes = np.zeros(len(a_next) + len(b_next), np.int64)
    codes[a_place] = found.a_ids.astype(np.int64) * 4 + a_next
    codes[b_place] = found.b_ids.astype(np.int64) * 4 + 2 + b_next
    used = np.bincount(codes) > 0
    written = [b"%d%s" % (code >> 2, (b",", b"|", b",", b";")[code & 3]) for code in np.flatnonzero(used).tolist()]
    joined = pa.array(written, pa.large_binary()).take(pa.array((np.cumsum(used) - 1)[codes]))
    if not len(joined):
        yield from [b""] * len(found.n_a)
        return
    _, places, content = joined.buffers()
    ends = np.frombuffer(places, np.int64)[np.append(0, np.cumsum(found.n_a + found.n_b))].tolist()
    for start, end in zip(ends, ends[1:]):
        yield content[start : max(start, end - 1)].to_pybytes()
