"""Find benchmark items in documents, allowing for a share of edits.

Texts are compared as lower-case letters and digits with single spaces. An
item of n characters may differ by ERROR_SHARE * n edits. Cut into one piece
more than that, at least one piece of any such match is unchanged. So one pass
of an Aho-Corasick automaton over a document finds every place worth a look,
and Myers' bit-parallel distance decides each place.

The benchmark goes to the tasks in blocks of at most BLOCK_CHARS characters,
with one pass over the documents for each block.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from fleetpulse.llm.text_rows import plain, utf8

ERROR_SHARE = 0.06
BLOCK_CHARS = 2_000_000
GAP = re.compile(r"[\W_]+")
WORD = re.compile(r"[^\W_]+")


def comparable(text: str) -> str:
    """Lower-case words with one space between and around them."""
    return GAP.sub(" ", f" {text.lower()} ")


def pieces(item: str, errors: int) -> list[tuple[int, str]]:
    """The item cut into ``errors`` + 1 pieces of nearly equal length, with their offsets."""
    cuts = [len(item) * i // (errors + 1) for i in range(errors + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def best_match(pattern: str, text: str) -> tuple[int, int]:
    """(distance, end) of the stretch of ``text`` closest to ``pattern``; the first of equals.

    Myers' algorithm: bit i of ``up`` and ``down`` says whether the distance of
    the pattern's first i + 1 characters exceeds or falls below that of the first i.
    """
    size = len(pattern)
    full, last = (1 << size) - 1, 1 << (size - 1)
    where: dict[str, int] = defaultdict(int)
    for i, char in enumerate(pattern):
        where[char] |= 1 << i
    up, down, distance = full, 0, size
    best = (size, 0)
    for end, char in enumerate(text, 1):
        same = where.get(char, 0)
        vertical = same | down
        horizontal = (((same & up) + up) ^ up) | same
        more = down | (full & ~(horizontal | up))
        less = up & horizontal
        if more & last:
            distance += 1
        elif less & last:
            distance -= 1
            if distance < best[0]:
                best = (distance, end)
        more = (more << 1) & full
        less = (less << 1) & full
        up = less | (full & ~(vertical | more))
        down = more & vertical
    return best


def find_items(text: str, automaton, items: list[tuple[object, str, int]]) -> list[tuple[int, int, int, int]]:
    """(item, distance, start, end) of the best match of every item found; offsets count the given text's characters."""
    content = comparable(text)
    places: dict[int, set[int]] = defaultdict(set)
    for end, hits in automaton.iter(content):
        for item, offset_end in hits:
            places[item].add(end + 1 - offset_end)
    found = []
    for item, starts in places.items():
        _, pattern, errors = items[item]
        best = None
        covered = -1
        for start in sorted(starts):
            # Nearby hits of one item lie in the same stretch, which is compared once.
            if start + errors <= covered:
                continue
            low, high = max(0, start - errors), start + len(pattern) + 2 * errors
            covered = start + 2 * errors
            distance, end = best_match(pattern, content[low:high])
            if distance <= errors and (best is None or distance < best[0]):
                best = (distance, low, low + end)
        if best:
            distance, low, end = best
            _, length = best_match(pattern[::-1], content[low:end][::-1])
            found.append((item, distance, *original_span(text, content, end - length, end)))
    return found


def original_span(text: str, content: str, start: int, end: int) -> tuple[int, int]:
    """Offsets in ``text`` of the words that ``content[start:end]`` touches."""
    first = content.count(" ", 0, start + 1) - 1
    last = content.count(" ", 0, max(start + 1, end - 1)) - 1
    begin = stop = 0
    # Lower-casing can lengthen a text, so words are counted, not characters.
    for i, word in enumerate(WORD.finditer(text)):
        if i <= max(first, 0):
            begin = word.start()
        stop = word.end()
        if i >= last:
            break
    return begin, stop


def contaminated(
    spark: SparkSession,
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    error_share: float = ERROR_SHARE,
) -> DataFrame:
    """Every (document, benchmark item) pair in which the document holds the item.

    Returns ``doc_id``, ``item_id``, ``distance`` (edits) and ``start_char`` and
    ``end_char`` of the best match in the document. Items must stand between word
    boundaries; short items allow no edits. Items without letters or digits, null
    or empty texts and empty tables match nothing. Repeated documents are each
    reported; an item id that repeats is reported for each of its texts.
    """
    wanted = plain(benchmark, item_id=F.col(item_id), text=utf8(item_text))
    size = wanted.agg(F.coalesce(F.sum(F.length("text")), F.lit(0)).alias("n")).first().n
    blocks = max(1, math.ceil(size / BLOCK_CHARS))
    rows = plain(docs, doc_id=F.col(doc_id), text=utf8(text))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    item_type = wanted.schema["item_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, item_id {item_type}, distance int, start_char int, end_char int"
    item_arrow = to_arrow_type(wanted.schema["item_id"].dataType)
    result = None
    for block in range(blocks):
        part = wanted.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        items = []
        for row in part.collect():
            content = comparable(bytes(row.text).decode("utf-8", "replace"))
            if content.strip():
                items.append((row.item_id, content, int(len(content) * error_share)))
        found = rows.mapInArrow(_search(spark.sparkContext.broadcast(items), item_arrow), schema)
        result = found if result is None else result.unionByName(found)
    return result


def _search(shared, item_type: pa.DataType):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = shared.value
        hits = defaultdict(list)
        for number, (_, content, errors) in enumerate(items):
            for offset, piece in pieces(content, errors):
                hits[piece].append((number, offset + len(piece)))
        automaton = ahocorasick.Automaton()
        for piece, owners in hits.items():
            automaton.add_word(piece, owners)
        automaton.make_automaton()
        for batch in batches:
            out = []
            if items:
                for key, raw in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                    for item, *match in find_items(raw.decode("utf-8", "replace"), automaton, items):
                        out.append((key, items[item][0], *match))
            if out:
                keys, item_ids, *numbers = zip(*out)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, batch.schema.field("doc_id").type), pa.array(item_ids, item_type),
                     *(pa.array(n, pa.int32()) for n in numbers)],
                    ["doc_id", "item_id", "distance", "start_char", "end_char"],
                )

    return search
