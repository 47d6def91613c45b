"""Remove passages that an earlier document already holds, by naming equal word sequences within small groups.

A window is ``WINDOW`` consecutive words. All windows of a corpus fit no memory, so
they are split into groups in which equal windows are sure to meet:

* A window goes to the group of its smallest word sequence of ``GRAM`` words (by
  hash). Equal windows have the same one, and neighbouring windows mostly do too,
  so a group gets stretches of text instead of one copy of the text per window.
* Groups of a single document hold no repeat and are never searched.
* A group of more than ``GROUP_WINDOWS`` windows would not fit a task. It is split
  by the whole window instead, and all that is left to tell is each window's
  smallest document: a plain minimum.

Within a group no suffix tree is built. Word sequences of 1, 2, 4 ... words get equal
names if the names of both halves are equal, up to ``WINDOW`` words. Windows with
equal names are the repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.text_rows import plain, utf8

WINDOW = 50
GRAM = 16
GROUP_WINDOWS = 50_000
BATCH_WORDS = 2_000_000
NO_ID = -(1 << 63)

STEP = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def sequence_hashes(hashes: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """One 64-bit hash for every run of ``length`` words."""
    out = np.full(max(0, len(hashes) - length + 1), seed, np.uint64)
    for start in range(length):
        out = (out + hashes[start : start + len(out)]) * STEP
        out ^= out >> np.uint64(31)
    return out


def group_keys(hashes: np.ndarray) -> np.ndarray:
    """For every window, the smallest hash of its word sequences of GRAM words."""
    least = sequence_hashes(hashes, GRAM)
    span, wanted = 1, WINDOW - GRAM + 1
    while span * 2 <= wanted:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    rest = wanted - span
    return np.minimum(least[: len(least) - rest], least[rest:]).view(np.int64) if len(least) > rest else least[:0].view(np.int64)


def runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of equal neighbours."""
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.empty(0, np.int64)
    return starts, np.r_[starts[1:], len(keys)].astype(np.int64) if len(keys) else starts


def deep_nodes(words: np.ndarray) -> np.ndarray:
    """Equal names for equal sequences of WINDOW words, one for each place where such a sequence fits."""
    names = np.unique(words, return_inverse=True)[1].astype(np.int64)
    span = 1

    def joined(names: np.ndarray, distance: int) -> np.ndarray:
        pairs = names[:-distance] * (int(names.max()) + 1) + names[distance:]
        return np.unique(pairs, return_inverse=True)[1].astype(np.int64)

    while span * 2 <= WINDOW:
        names = joined(names, span)
        span *= 2
    return joined(names, WINDOW - span) if span < WINDOW else names


def _count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, keys, counts = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
            words = text.split()
            if len(words) >= WINDOW:
                found, n = np.unique(group_keys(word_hashes(words)), return_counts=True)
                ids.append(np.full(len(found), doc, np.int64))
                keys.append(found)
                counts.append(n)
        yield pa.RecordBatch.from_pydict({
            "doc_id": np.concatenate(ids), "key": np.concatenate(keys), "windows": np.concatenate(counts)
        })


def _cut_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The stretches of text whose windows belong to the wanted groups."""
    for batch in batches:
        groups, docs, places, texts = [], [], [], []
        for doc, text, wanted in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "groups"))):
            words = text.split()
            keys = group_keys(word_hashes(words))
            starts, ends = runs(keys)
            chosen = np.isin(keys[starts], np.array(wanted, np.int64))
            groups += keys[starts[chosen]].tolist()
            docs += [doc] * int(chosen.sum())
            places += starts[chosen].tolist()
            texts += [b" ".join(words[a : b + WINDOW - 1]) for a, b in zip(starts[chosen].tolist(), ends[chosen].tolist())]
        yield pa.RecordBatch.from_arrays(
            [pa.array(groups, pa.int64()), pa.array(docs, pa.int64()), pa.array(places, pa.int64()),
             pa.array(texts, pa.binary())],
            ["key", "doc_id", "start", "stretch"],
        )


def _name_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each window of the wanted groups, named by two hashes of all its words."""
    for batch in batches:
        columns: list[list[np.ndarray]] = [[np.empty(0, np.int64)] for _ in range(4)]
        for doc, text, wanted in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "groups"))):
            hashes = word_hashes(text.split())
            places = np.flatnonzero(np.isin(group_keys(hashes), np.array(wanted, np.int64)))
            names = [sequence_hashes(hashes, WINDOW, seed)[places].view(np.int64) for seed in (1, 2)]
            for column, values in zip(columns, (*names, np.full(len(places), doc, np.int64), places)):
                column.append(values)
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in columns], ["one", "two", "doc_id", "start"])


def repeats_in(stretches: list[tuple[int, int, bytes]]) -> list[tuple[int, int, int]]:
    """(doc, start, end) of the words that repeat a window of a smaller document, from (doc, start, text) stretches."""
    hashes = [word_hashes(text.split()) for _, _, text in stretches]
    lengths = np.array([len(h) for h in hashes])
    ends = np.cumsum(lengths)
    nodes = deep_nodes(np.concatenate(hashes))
    owner = np.repeat(np.arange(len(stretches)), lengths)[: len(nodes)]
    place = np.arange(len(nodes))
    inside = place + WINDOW <= ends[owner]
    docs = np.array([doc for doc, _, _ in stretches])[owner]
    least = np.full(int(nodes.max()) + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, nodes[inside], docs[inside])
    repeated = place[inside & (docs > least[nodes])]
    offset = np.array([start for _, start, _ in stretches]) - (ends - lengths)
    found = []
    breaks = np.flatnonzero((np.diff(repeated) != 1) | (np.diff(owner[repeated]) != 0)) + 1
    for part in np.split(repeated, breaks) if len(repeated) else []:
        shift = offset[owner[part[0]]]
        found.append((int(docs[part[0]]), int(part[0] + shift), int(part[-1] + shift + WINDOW)))
    return found


def _search_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by key. Whole groups are searched together, as many as memory is planned for."""

    def search(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        found = repeats_in(rows) if rows else []
        return pa.RecordBatch.from_arrays(
            [pa.array([f[i] for f in found], pa.int64()) for i in range(3)], ["doc_id", "start", "end"]
        )

    waiting: list[tuple[int, int, bytes]] = []
    size, last = 0, None
    for batch in batches:
        for key, doc, start, text in zip(*(batch.column(c).to_pylist() for c in ("key", "doc_id", "start", "stretch"))):
            if key != last and size > BATCH_WORDS:
                yield search(waiting)
                waiting, size = [], 0
            waiting.append((doc, start, text))
            size += text.count(b" ") + 1
            last = key
    yield search(waiting)


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        totals, removed, prints, texts = [], [], [], []
        columns = (batch.column(c).to_pylist() for c in ("text", "is_copy", "spans"))
        for text, is_copy, spans in zip(*columns):
            words = text.split()
            totals.append(len(words))
            if is_copy and len(words) >= WINDOW:
                kept = []
            else:
                kept, at = [], 0
                for start, end in sorted((s["start"], s["end"]) for s in spans or []):
                    kept += words[at:start] if start > at else []
                    at = max(at, end)
                kept += words[at:]
            removed.append(len(words) - len(kept))
            texts.append(b" ".join(kept))
            prints.append(hashlib.sha256(texts[-1]).hexdigest())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()),
             pa.array(prints, pa.string()), pa.array(texts, pa.binary())],
            ["doc_id", "n_words", "n_removed", "kept_sha256", "kept"],
        )


def drop_repeated_passages(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document without the words of windows that also start in a document with a smaller id.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256`` and ``kept`` (the
    words that stay, joined by one space, as UTF-8 bytes). Windows are judged on
    the input, not on what is left of it. Texts shorter than a window, empty and
    null ones lose nothing. Ids are unique whole numbers; a null id counts as the smallest. An empty table gives no
    rows. Words are compared as they are, by 64-bit hashes.
    """
    # The texts are shuffled once. Spark reuses that shuffle only where its input is the same,
    # so ids must not be nullable: joins would filter nulls in some places and not in others.
    key = F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID))
    rows = plain(docs, doc_id=key, text=utf8(text)).repartition("doc_id")
    # A copy of an earlier document goes as a whole, and adds no window that the first one lacks.
    named = plain(docs, doc_id=key, text=F.md5(utf8(text)))
    firsts = named.groupBy("text").agg(F.min("doc_id").alias("first"))
    copies = named.join(firsts, "text").where("doc_id > first").select("doc_id", F.lit(True).alias("is_copy"))

    originals = rows.join(copies, "doc_id", "left_anti")
    listed = originals.mapInArrow(_count_keys, "doc_id long, key long, windows long")
    # Both readers of this list need all its columns and no null, so that it is shuffled once as well.
    listed = listed.where("key is not null and doc_id is not null").repartition("key")
    shared = listed.groupBy("key").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.sum("windows").alias("total")
    ).where("first < last").select("key", (F.col("total") > GROUP_WINDOWS).alias("is_large"))
    needed = listed.join(shared, "key")

    def texts_of(is_large: bool) -> DataFrame:
        groups = needed.where(F.col("is_large") == is_large).groupBy("doc_id").agg(
            F.collect_list("key").alias("groups"), F.sum("windows").alias("windows")
        )
        return rows.join(groups, "doc_id")

    from_groups = (
        texts_of(False).mapInArrow(_cut_stretches, "key long, doc_id long, start long, stretch binary")
        .repartition("key").sortWithinPartitions("key")
        .mapInArrow(_search_groups, "doc_id long, start long, end long")
    )
    windows = texts_of(True).mapInArrow(_name_windows, "one long, two long, doc_id long, start long")
    windows = windows.where("one is not null and two is not null").repartition("one", "two")
    nodes = windows.groupBy("one", "two").agg(F.min(F.struct("doc_id", "start")).alias("least"))
    from_windows = windows.join(nodes, ["one", "two"]).where("doc_id > least.doc_id").select(
        "doc_id", "start", (F.col("start") + WINDOW).alias("end")
    )
    # One entry per repeated stretch of a single document.
    spans = from_groups.unionByName(from_windows).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    kept = rows.join(copies, "doc_id", "left").join(spans, "doc_id", "left").mapInArrow(
        _remove, "doc_id long, n_words long, n_removed long, kept_sha256 string, kept binary"
    )
    return kept.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))
