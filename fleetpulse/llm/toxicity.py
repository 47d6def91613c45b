"""Toxicity scores from a learned lexicon that also catches misspelled terms.

Fitting reads a bounded sample of labelled texts and keeps the words and word
stems that toxic texts use far more often than clean ones. Scoring reads every
whole text and looks every word up in that lexicon, allowing one wrong,
missing or extra letter for each EDIT_LETTERS letters of the term.

The look-up is the intersection of two automata. The lexicon is a trie; a
Levenshtein automaton walks it letter by letter and keeps, for each place it
may have reached, the fewest edits used. The sets of places that occur are
numbered as they are met, so after a short while each letter of a word costs
one table look-up, and words unlike any term end after a few letters.

A term between quotation marks within a window of words is a quotation, which
counts separately from abuse. How much exact, misspelled and quoted terms say
about a text is learned from the sample.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.text_rows import plain, utf8

FIT_ROWS = 20_000
LEAST_TEXTS = 5
LEAST_ODDS = 30.0
SHORTEST_STEM = 3
LONGEST_STEM = 12
EDIT_LETTERS = 5
WINDOW = 12
MEMO_WORDS = 500_000
END = "\n"
OPENING, CLOSING = "\"'“‘«„‹", "\"'”’»“‘›"
EDGES = ".,;:!?()[]{}<>*_~-…" + OPENING + CLOSING


def bare(word: str) -> str:
    """The word in lower case without punctuation at its edges."""
    return word.lower().strip(EDGES)


class Lexicon:
    """A trie of terms, walked by a Levenshtein automaton. A term without END is a stem: any ending fits."""

    def __init__(self, terms: list[str]):
        self.terms = terms
        self.children: list[dict[str, int]] = [{}]
        self.term_at: dict[int, int] = {}
        self.allowed = [0]
        for number, term in enumerate(terms):
            node, edits = 0, len(term.removesuffix(END)) // EDIT_LETTERS
            self.allowed[0] = max(self.allowed[0], edits)
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.allowed.append(0)
                node = self.children[node][letter]
                self.allowed[node] = max(self.allowed[node], edits)
            self.term_at[node] = number
        self._numbers: dict[frozenset, int] = {}
        self._places: list[dict[int, int]] = []
        self._found: list[tuple[int, int] | None] = []
        self._steps: list[dict[str, int]] = []
        self._start = self._number({0: 0})

    def _number(self, reached: dict[int, int]) -> int:
        """The state for these places (node: edits), after letters of the term left out of the word."""
        places: dict[int, int] = {}
        open_places = list(reached.items())
        while open_places:
            node, edits = open_places.pop()
            if edits > self.allowed[node] or places.get(node, edits + 1) <= edits:
                continue
            places[node] = edits
            open_places += [(child, edits + 1) for letter, child in self.children[node].items() if letter != END]
        key = frozenset(places.items())
        if key not in self._numbers:
            self._numbers[key] = len(self._places)
            self._places.append(places)
            self._steps.append({})
            self._found.append(min(((e, self.term_at[n]) for n, e in places.items() if n in self.term_at), default=None))
        return self._numbers[key]

    def _step(self, state: int, letter: str) -> int:
        reached: dict[int, int] = {}
        for node, edits in self._places[state].items():
            if letter != END:
                reached[node] = min(reached.get(node, edits + 1), edits + 1)
            for own, child in self.children[node].items():
                if own == letter or END not in (own, letter):
                    cost = edits + (own != letter)
                    reached[child] = min(reached.get(child, cost), cost)
        after = self._steps[state][letter] = self._number(reached)
        return after

    def find(self, word: str) -> tuple[int, int] | None:
        """(edits, term) of the closest term the word may stand for, else None."""
        state, best = self._start, None
        for letter in word + END:
            after = self._steps[state].get(letter)
            state = self._step(state, letter) if after is None else after
            here = self._found[state]
            if here and (best is None or here < best):
                best = here
            if not self._places[state]:
                break
        return best


class Memo(dict):
    """Remembers what each word of the texts stands for; forgets all when full."""

    def __init__(self, lexicon: Lexicon):
        super().__init__()
        self.lexicon = lexicon

    def __missing__(self, word: str) -> tuple[int, int] | None:
        if len(self) >= MEMO_WORDS:
            self.clear()
        found = self[word] = self.lexicon.find(bare(word))
        return found


def is_quoted(words: list[str], at: int) -> bool:
    """Whether a quotation that opens and closes within WINDOW words holds the word."""
    before = words[max(0, at - WINDOW) : at + 1]
    after = words[at : at + WINDOW + 1]
    opened = next((i for i in range(len(before) - 1, -1, -1) if before[i][:1] in OPENING and before[i]), None)
    if opened is None or any(w[-1:] in CLOSING for w in before[opened:-1]):
        return False
    return any(w.rstrip(".,;:!?")[-1:] in CLOSING and w.rstrip(".,;:!?") for w in after)


def hits_in(text: str, memo: Memo) -> dict[tuple[int, bool, bool], int]:
    """How often each (term, misspelled, quoted) occurs in the text."""
    words = text.split()
    counts: dict[tuple[int, bool, bool], int] = defaultdict(int)
    for at, found in enumerate([memo[w] for w in words]):
        if found:
            counts[found[1], found[0] > 0, is_quoted(words, at)] += 1
    return counts


def choose_terms(toxic: Counter, clean: Counter, n_toxic: int, n_clean: int) -> list[str]:
    """Stems and words that mark toxic texts; a stem gives way to a longer one that covers nearly the same texts."""

    def odds(term: str) -> float:
        return (toxic[term] + 0.5) / (n_toxic + 1) / ((clean[term] + 0.5) / (n_clean + 1))

    marked = {t: n for t, n in toxic.items() if n >= LEAST_TEXTS and odds(t) >= LEAST_ODDS}
    longer: dict[str, list[str]] = defaultdict(list)
    for term in marked:
        longer[term[:-1]].append(term)
    chosen = []
    for term in marked:
        if term[:-1] in marked:
            continue
        while True:
            best = max(longer[term], key=lambda t: (marked[t], t), default=None)
            if best is None or marked[best] < 0.9 * marked[term]:
                break
            term = best
        chosen.append(term)
    return sorted(chosen)


def _count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = {0: Counter(), 1: Counter()}
    for batch in batches:
        for raw, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
            words = {bare(w) for w in raw.decode("utf-8", "replace").split()}
            stems = {w[:n] for w in words for n in range(SHORTEST_STEM, min(len(w), LONGEST_STEM) + 1)}
            stems.update(w + END for w in words if SHORTEST_STEM <= len(w) <= LONGEST_STEM)
            counts[label].update(stems)
    for label, tally in counts.items():
        yield pa.RecordBatch.from_pydict({
            "term": pa.array(list(tally), pa.string()),
            "label": pa.array(np.full(len(tally), label, np.int32)),
            "n": pa.array(list(tally.values()), pa.int64()),
        })


FEATURES = 4


def features(counts: dict[tuple[int, bool, bool], int], weights: dict[tuple[int, bool], float]) -> list[float]:
    """What a text's hits say: the strongest and the number of terms, in the writer's words and in quotations."""
    row = [0.0] * FEATURES
    for (term, misspelled, quoted), n in counts.items():
        weight = weights.get((term, misspelled), 0.0)
        if weight > 0:
            row[2 * quoted] = max(row[2 * quoted], weight)
            row[2 * quoted + 1] += n
    return [row[0], math.log1p(row[1]), row[2], math.log1p(row[3])]


def fit_logistic(rows: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Coefficients (intercept first) of a ridge logistic regression, by Newton's method with halved steps.

    The ridge pulls towards a prior in which own words count and quotations say little.
    """
    prior = np.array([-2.5, 0.8, 0.3, 0.2, 0.0])
    x = np.column_stack([np.ones(len(rows)), rows.reshape(len(rows), FEATURES)])
    weights = prior.copy()

    def loss(w: np.ndarray) -> float:
        z = x @ w
        return float(np.logaddexp(0, z).sum() - labels @ z + ((w - prior) ** 2).sum() / 2)

    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (labels - p) - (weights - prior)
        bend = (x * (p * (1 - p))[:, None]).T @ x + np.eye(len(prior))
        step = np.linalg.solve(bend, slope)
        while loss(weights + step) > loss(weights) and np.abs(step).max() > 1e-6:
            step = step / 2
        weights = weights + step
        if np.abs(step).max() <= 1e-6:
            break
    return weights


def fit_model(spark: SparkSession, docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS):
    """(terms, weights, coefficients) learned from at most ``fit_rows`` labelled texts.

    ``labels`` has ``doc_id`` and ``label`` (0 or 1). The sample is picked by a hash
    of the id. It bounds all that is broadcast or collected here. Equal texts with
    equal labels count once, so that copies do not turn a text's words into terms.
    """
    picked = labels.where(F.col("label").isin(0, 1)).orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(fit_rows)
    sample = docs.join(F.broadcast(picked), "doc_id").select("text", F.col("label").cast("int").alias("label")).distinct()
    size = {r.label: r.n for r in sample.groupBy("label").agg(F.count("*").alias("n")).collect()}
    n_toxic, n_clean = size.get(1, 0), size.get(0, 0)
    stems = (
        sample.mapInArrow(_count_stems, "term string, label int, n long").groupBy("term")
        .agg(F.sum(F.when(F.col("label") == 1, F.col("n")).otherwise(0)).alias("toxic"),
             F.sum(F.when(F.col("label") == 0, F.col("n")).otherwise(0)).alias("clean"))
        .where((F.col("toxic") >= LEAST_TEXTS)
               & (F.col("toxic") / (n_toxic + 1) * (n_clean + 1) >= LEAST_ODDS * F.col("clean")))
        .collect()
    )
    terms = choose_terms(Counter({r.term: r.toxic for r in stems}), Counter({r.term: r.clean for r in stems}),
                         n_toxic, n_clean)

    def read_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = Memo(Lexicon(terms))
        for batch in batches:
            found = [hits_in(raw.decode("utf-8", "replace"), memo) for raw in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_pydict({
                "label": batch.column("label"),
                "hits": pa.array([[[t, int(m), int(q), n] for (t, m, q), n in f.items()] for f in found],
                                 pa.list_(pa.list_(pa.int64()))),
            })

    seen = [
        (r.label, {(t, bool(m), bool(q)): n for t, m, q, n in r.hits})
        for r in sample.mapInArrow(read_hits, "label int, hits array<array<long>>").collect()
    ]
    texts = {0: Counter(), 1: Counter()}
    for label, counts in seen:
        texts[label].update({(t, m) for t, m, _ in counts})
    weights = {
        (t, m): math.log((texts[1][t, m] + 1) / (n_toxic + 2)) - math.log((texts[0][t, m] + 0.1) / (n_clean + 2))
        for t in range(len(terms)) for m in (False, True)
    }
    rows = np.array([features(counts, weights) for _, counts in seen], float).reshape(len(seen), FEATURES)
    return terms, weights, fit_logistic(rows, np.array([label for label, _ in seen], float))


def score_toxicity(
    spark: SparkSession,
    docs: DataFrame,
    labels: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    fit_rows: int = FIT_ROWS,
) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``hits`` (terms found) for every whole text.

    ``labels`` are the rows to learn from; null labels are ignored, and without
    labels every text gets the same low score. A null text counts as empty; an
    empty text scores like one without terms. Repeated rows score alike.
    """
    rows = plain(docs, doc_id=F.col(doc_id), text=utf8(text))
    terms, weights, coefficients = fit_model(
        spark, rows, plain(labels, doc_id=F.col(doc_id), label=F.col(label)), fit_rows
    )
    # No more terms than the bounded sample has words, and two weights for each.
    model = spark.sparkContext.broadcast((terms, weights, coefficients))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, weights, coefficients = model.value
        memo = Memo(Lexicon(terms))
        for batch in batches:
            found = [hits_in(raw.decode("utf-8", "replace"), memo) for raw in batch.column("text").to_pylist()]
            rows = np.array([features(f, weights) for f in found], float).reshape(len(found), FEATURES)
            scores = 1 / (1 + np.exp(-np.clip(coefficients[0] + rows @ coefficients[1:], -30, 30)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores, pa.float64()),
                 pa.array([sum(f.values()) for f in found], pa.int64())],
                ["doc_id", "score", "hits"],
            )

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(score, f"doc_id {id_type}, score double, hits long")
