"""Marginal likelihood of texts under a subword lattice language model.

A text is a sequence of words and one end token. A word's probability sums
over every way to build it: as one known word, or from the subword pieces of
an existing tokenizer vocabulary, over all its segmentations.

* Every word seen in training is an edge over the whole word, weighted by its
  count less a discount (estimated from how many words were seen once and
  twice). The discounted mass goes to the subword pieces.
* The subword pieces come with the vocabulary's own scores: pieces are listed
  by falling frequency, so rank gives a Zipf probability. One pass of expected
  counts over the training words (forward and backward over each lattice)
  refits them. A piece has one score inside a word and another at its end, so
  the probabilities of all words add up to one, and single bytes are pieces, so
  no word is impossible.
* Word counts are kept per group (language) and fall back on the counts of all
  groups. A text's probability is marginal over the groups as well.
* A forward recursion sums over segmentations, in log space where a word's
  probability is too small for a float. A lattice never crosses a word's end,
  so each distinct word is solved once for the corpus, however often it occurs.

Frequent words could put a large share of all rows under one key. A word that
makes up more than 1 / HEAD_SHARE of all words is therefore looked up from a
broadcast table, which cannot exceed HEAD_SHARE entries, whatever the corpus;
only rarer words are joined by key.
"""

from __future__ import annotations

import json
import math
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from math import exp, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.text_rows import plain, utf8
from fleetpulse.session import ensure_checkpoint_dir

HEAD_SHARE = 300_000
FLUSH_WORDS = 400_000
GROUPS = 7
ZIPF_OFFSET = 10.0
PRIOR_PIECES = 1_000.0

#: A word at least this probable loses nothing to rounding: any way to build it that counts stays far from zero.
SAFE_MASS = 1e-250

Pieces = tuple[dict[bytes, float], dict[bytes, float]]


def read_pieces(vocabulary_path: str) -> list[tuple[bytes, bool]]:
    """Pieces of a byte-level BPE file with word ends: (bytes, ends a word), most frequent first.

    Such files write each byte as a printable character: a printable Latin-1
    byte as itself, the others as the characters from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    to_byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    with open(vocabulary_path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    suffix = model.get("end_of_word_suffix") or "</w>"
    pieces = []
    for token in sorted(model["vocab"], key=model["vocab"].get):
        body = token.removesuffix(suffix)
        if body and all(c in to_byte for c in body):
            pieces.append((bytes(to_byte[c] for c in body), body != token))
    return pieces


def zipf_scores(pieces: list[tuple[bytes, bool]]) -> dict[tuple[bytes, bool], float]:
    """Log probabilities by rank; every piece and every single byte may stand inside or end a word."""
    singles = [(bytes([b]), ends) for ends in (False, True) for b in range(256)]
    merged = [(body, ends) for body in dict.fromkeys(p for p, _ in pieces if len(p) > 1) for ends in (False, True)]
    weights = {p: 1.0 / (rank + ZIPF_OFFSET) for rank, p in enumerate(merged)}
    weights |= {p: 1.0 / (len(merged) + ZIPF_OFFSET) for p in singles}
    total = math.log(sum(weights.values()))
    return {p: math.log(w) - total for p, w in weights.items()}


def lattice_edges(scores: dict[tuple[bytes, bool], float]) -> Pieces:
    """Probabilities as two tables: inner pieces with all their prefixes (zero), and word-ending pieces."""
    inner: dict[bytes, float] = {}
    final: dict[bytes, float] = {}
    for (piece, ends), score in scores.items():
        if ends:
            final[piece] = exp(score)
        else:
            inner[piece] = exp(score)
    for piece in list(inner):
        for end in range(1, len(piece)):
            inner.setdefault(piece[:end], 0.0)
    return inner, final


def _log_sum(terms: list[float]) -> float:
    if len(terms) == 1:
        return terms[0]
    top = max(terms)
    return top + log(sum([exp(t - top) for t in terms]))


def paths(word: bytes, edges: Pieces, longest: int) -> list[list[tuple[int, float, bytes]]]:
    """For each position, the pieces that start there: (end, probability, piece)."""
    inner, final = edges
    n = len(word)
    out = []
    for i in range(n):
        here = []
        for j in range(i + 1, min(n, i + longest + 1)):
            piece = word[i:j]
            chance = inner.get(piece)
            if chance is None:
                break
            if chance:
                here.append((j, chance, piece))
        if n - i <= longest:
            piece = word[i:]
            chance = final.get(piece)
            if chance is not None:
                here.append((n, chance, piece))
        out.append(here)
    return out


def word_score(word: bytes, edges: Pieces, longest: int) -> float:
    """The word's log probability, summed over all its segmentations."""
    inner, final = edges
    n = len(word)
    mass = [1.0] + [0.0] * n
    for i in range(n):
        here = mass[i]
        for j in range(i + 1, min(n, i + longest + 1)):
            chance = inner.get(word[i:j])
            if chance is None:
                break
            mass[j] += here * chance
        if n - i <= longest:
            mass[n] += here * final.get(word[i:], 0.0)
    return log(mass[n]) if mass[n] > SAFE_MASS else forward(paths(word, edges, longest))[n]


def forward(lattice: list[list[tuple[int, float, bytes]]]) -> list[float]:
    """Log mass of reaching each position from the start; the last is the word's log probability."""
    n = len(lattice)
    reach: list[list[float]] = [[] for _ in range(n + 1)]
    reach[0].append(0.0)
    alpha = []
    for i, here in enumerate(lattice):
        mass = _log_sum(reach[i])
        alpha.append(mass)
        for end, chance, _ in here:
            reach[end].append(mass + log(chance))
    alpha.append(_log_sum(reach[n]))
    return alpha


def expected_pieces(
    lattice: list[list[tuple[int, float, bytes]]], inside: dict[bytes, float], at_end: dict[bytes, float]
) -> None:
    """Add how often each piece is expected in the word, over all its segmentations."""
    n = len(lattice)
    alpha = [1.0] + [0.0] * n
    for here, mass in zip(lattice, alpha):
        for end, chance, _ in here:
            alpha[end] += mass * chance
    if alpha[n] <= SAFE_MASS:
        return _expected_in_logs(lattice, inside, at_end)
    beta = [0.0] * n + [1.0 / alpha[n]]
    for i in range(n - 1, -1, -1):
        reached, onward = alpha[i], 0.0
        for end, chance, piece in lattice[i]:
            rest = chance * beta[end]
            onward += rest
            tally = at_end if end == n else inside
            tally[piece] = tally.get(piece, 0.0) + reached * rest
        beta[i] = onward


def _expected_in_logs(
    lattice: list[list[tuple[int, float, bytes]]], inside: dict[bytes, float], at_end: dict[bytes, float]
) -> None:
    n = len(lattice)
    alpha = forward(lattice)
    total = alpha[n]
    beta = [0.0] * (n + 1)
    for i in range(n - 1, -1, -1):
        onward = []
        reached = alpha[i] - total
        for end, chance, piece in lattice[i]:
            rest = log(chance) + beta[end]
            onward.append(rest)
            tally = at_end if end == n else inside
            tally[piece] = tally.get(piece, 0.0) + exp(reached + rest)
        beta[i] = _log_sum(onward)


def _longest(scores: Iterable[tuple[bytes, bool]]) -> int:
    return max(len(piece) for piece, _ in scores)


def count_words(docs: DataFrame, groups: int) -> DataFrame:
    """(word, seen, trained_0 ... ): occurrences in all rows, and in the learning rows of each group.

    ``docs`` has ``text`` (binary) and ``group`` (int; null for rows not learned
    from). Tasks count words before the shuffle and pass their counts on
    whenever the table is full.
    """

    def rows(tallies: list[Counter]) -> Iterator[pa.RecordBatch]:
        for group, tally in enumerate(tallies):
            yield pa.RecordBatch.from_pydict({
                "word": pa.array(list(tally), pa.binary()),
                "group": pa.array(np.full(len(tally), group, np.int32)),
                "n": pa.array(list(tally.values()), pa.int64()),
            })
            tally.clear()

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tallies = [Counter() for _ in range(groups + 1)]
        for batch in batches:
            for text, group in zip(batch.column("text").to_pylist(), batch.column("group").to_pylist()):
                tallies[groups if group is None else group].update(text.lower().split())
                if sum(map(len, tallies)) > FLUSH_WORDS:
                    yield from rows(tallies)
        yield from rows(tallies)

    partial = docs.select("text", "group").mapInArrow(tally, "word binary, group int, n long")
    own = [F.sum(F.when(F.col("group") == g, F.col("n")).otherwise(0)).alias(f"trained_{g}") for g in range(groups)]
    return partial.groupBy("word").agg(F.sum("n").alias("seen"), *own)


def refit_scores(
    words: DataFrame, scores: dict[tuple[bytes, bool], float]
) -> dict[tuple[bytes, bool], float]:
    """Piece scores after one pass of expected counts over the distinct training words.

    What reaches the driver is one row per piece of the vocabulary. The old
    scores stay in as a prior worth PRIOR_PIECES pieces, so none drops to zero.
    """
    shared = words.sparkSession.sparkContext.broadcast(lattice_edges(scores))
    longest = _longest(scores)

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inside: dict[bytes, float] = {}
        at_end: dict[bytes, float] = {}
        for batch in batches:
            for word in batch.column("word").to_pylist():
                expected_pieces(paths(word, shared.value, longest), inside, at_end)
        yield pa.RecordBatch.from_pydict({
            "piece": pa.array([*inside, *at_end], pa.binary()),
            "ends": pa.array([False] * len(inside) + [True] * len(at_end), pa.bool_()),
            "n": pa.array([*inside.values(), *at_end.values()], pa.float64()),
        })

    found = (
        words.where("trained > 0").select("word")
        .mapInArrow(expect, "piece binary, ends boolean, n double")
        .groupBy("piece", "ends").agg(F.sum("n").alias("n"))
    )
    counts = {(bytes(r.piece), r.ends): r.n for r in found.collect()}
    total = math.log(sum(counts.values()) + PRIOR_PIECES)
    return {p: math.log(counts.get(p, 0.0) + PRIOR_PIECES * math.exp(s)) - total for p, s in scores.items()}


def score_texts(
    spark: SparkSession,
    docs: DataFrame,
    vocabulary_path: str,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    learn: str = "learn",
    group: str = "lang",
) -> DataFrame:
    """Score every whole text, with a model learned from the rows where ``learn`` is true.

    Returns one row per input row: ``doc_id``, ``n_tokens`` (words and one end),
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (a
    word unigram model with add-one smoothing) and ``score`` (the lattice
    model), both log10 probabilities of the whole text.

    ``group`` (a language, say) splits the learning rows into word models; a
    text's own group is never looked at, its probability sums over all groups.
    The GROUPS most common values are told apart and all others form one more.

    A null or empty text is the end token alone. Without learning rows the
    vocabulary's own scores apply. Ids must be unique; rows that repeat an id
    are scored as one text. Columns other than those named are ignored.
    """
    ensure_checkpoint_dir(spark)
    learning = F.coalesce(F.col(learn), F.lit(False))
    rows = plain(docs, doc_id=F.col(doc_id), text=utf8(text), learn=learning,
                 value=F.coalesce(F.col(group).cast("string"), F.lit("")))
    common = rows.where("learn").groupBy("value").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "value").limit(GROUPS)
    numbered = {r.value: i for i, r in enumerate(common.collect())}
    groups = len(numbered) + 1
    number = F.lit(groups - 1)
    for value, i in numbered.items():
        number = F.when(F.col("value") == F.lit(value), F.lit(i)).otherwise(number)
    rows = rows.select("doc_id", "text", F.when(F.col("learn"), number).alias("group"))
    names = [f"trained_{g}" for g in range(groups)]
    words = count_words(rows, groups).withColumn("trained", sum(map(F.col, names[1:]), F.col(names[0]))).checkpoint()

    ends_of = {r.group: r.n for r in rows.where("group is not null").groupBy("group").agg(F.count("*").alias("n")).collect()}
    ends = [ends_of.get(g, 0) for g in range(groups)]
    size = words.agg(
        F.count_if(F.col("trained") > 0).alias("types"),
        F.count_if(F.col("trained") == 1).alias("once"), F.count_if(F.col("trained") == 2).alias("twice"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("seen", "trained", *names)],
        *[F.count_if(F.col(c) > 0).alias(f"types_{c}") for c in names],
    ).first()
    train_tokens = size.trained + sum(ends)
    discount = (size.once + 1) / (size.once + 2 * size.twice + 2)
    base_total = math.log10(train_tokens + size.types + (sum(ends) > 0) + 1)
    spare = discount * size.types + 1.0
    group_spare = [discount * size[f"types_{c}"] + 1.0 for c in names]
    group_mass = [math.log10(size[c] + ends[g] + 2.0) for g, c in enumerate(names)]

    scores = refit_scores(words, zipf_scores(read_pieces(vocabulary_path)))
    longest = _longest(scores)
    edges = spark.sparkContext.broadcast(lattice_edges(scores))

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = edges.value
        for batch in batches:
            solved = []
            counts = zip(*(batch.column(c).to_pylist() for c in names))
            for word, trained, own in zip(batch.column("word").to_pylist(), batch.column("trained").to_pylist(), counts):
                subword = word_score(word, tables, longest)
                if not trained:
                    # Stays a logarithm, as the probability of a long word is too small for a float.
                    unseen = subword / math.log(10) + math.log10(spare / (size_trained + 1.0))
                    solved.append([unseen + math.log10(s) - m for s, m in zip(group_spare, group_mass)])
                    continue
                overall = (trained - discount + spare * math.exp(subword)) / (size_trained + 1.0)
                solved.append([
                    math.log10(max(c - discount, 0.0) + s * overall) - m for c, s, m in zip(own, group_spare, group_mass)
                ])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("word", "trained", "seen")), pa.array(solved, pa.list_(pa.float64()))],
                ["word", "trained", "seen", "word_scores"],
            )

    size_trained, size_seen = size.trained, size.seen
    solved = words.mapInArrow(solve, "word binary, trained long, seen long, word_scores array<double>").checkpoint()
    is_head = F.col("seen") * F.lit(HEAD_SHARE) > F.lit(size_seen)
    frequent = solved.where(is_head).collect()
    head = spark.sparkContext.broadcast((
        {bytes(r.word): i for i, r in enumerate(frequent)},
        np.array([(r.trained > 0, math.log10(r.trained + 1) - base_total, *r.word_scores) for r in frequent])
        .reshape(len(frequent), groups + 2),
    ))
    start = np.array([sum(ends) > 0, math.log10(sum(ends) + 1) - base_total,
                      *(math.log10(n + 1) - m for n, m in zip(ends, group_mass))])
    sums = ["known", "base", *(f"score_{g}" for g in range(groups))]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, sums_of = head.value
        for batch in batches:
            keys, found, counts, tokens, totals = [], [], [], [], []
            for key, content in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                own_words = Counter(content.lower().split())
                places, weights = [], []
                for word, times in own_words.items():
                    if word in place:
                        places.append(place[word])
                        weights.append(times)
                    else:
                        found.append(word)
                        counts.append(times)
                rare = len(own_words) - len(places)
                keys += [key] * rare
                tokens += [0] * rare
                totals += [nothing] * rare
                own = start + np.dot(weights, sums_of[places]) if places else start
                # The text's own sums travel under a key no word can equal, as it
                # holds a space; one key per text keeps them spread over all tasks.
                keys.append(key)
                found.append(b" %d" % zlib.crc32(str(key).encode()))
                counts.append(0)
                tokens.append(own_words.total() + 1)
                totals.append(own)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, batch.schema.field("doc_id").type), pa.array(found, pa.binary()),
                 pa.array(counts, pa.int64()), pa.array(tokens, pa.int64()), pa.array(totals, pa.list_(pa.float64()))],
                ["doc_id", "word", "times", "tokens", "own"],
            )

    nothing: list[float] = []
    id_type = rows.schema["doc_id"].dataType.simpleString()
    parts = rows.select("doc_id", "text").mapInArrow(
        look_up, f"doc_id {id_type}, word binary, times long, tokens long, own array<double>"
    )
    rest = solved.where(~is_head).select(
        "word",
        F.concat(
            F.array((F.col("trained") > 0).cast("double"), F.log10(F.col("trained") + 1) - F.lit(base_total)),
            F.col("word_scores"),
        ).alias("word_sums"),
    )
    joined = parts.join(rest, "word", "left").select(
        "doc_id", "tokens",
        *[F.coalesce(F.get("own", F.lit(i)), F.col("times") * F.get("word_sums", F.lit(i))).alias(c)
          for i, c in enumerate(sums)],
    )
    totals = joined.groupBy("doc_id").agg(F.sum("tokens").alias("n_tokens"), *[F.sum(c).alias(c) for c in sums])
    prior = [math.log10((n + 1) / (sum(ends) + groups)) for n in ends]
    terms = [F.col(f"score_{g}") + F.lit(p) for g, p in enumerate(prior)]
    top = F.greatest(*terms) if groups > 1 else terms[0]
    return totals.select(
        "doc_id", "n_tokens", F.round("known").cast("long").alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"), F.col("base").alias("base_score"),
        (top + F.log10(sum([F.pow(F.lit(10.0), t - top) for t in terms], F.lit(0.0)))).alias("score"),
    )
