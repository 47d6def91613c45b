"""The corpus operators against brute force, on small rows made up for these tests."""

from __future__ import annotations

import hashlib
import itertools
import math
import random
import time
from collections import Counter, defaultdict

import pytest

from fleetpulse.llm import decontaminate, fixity, fuzzy_lines, lattice, mixing, near_duplicates, repeated_passages
from fleetpulse.llm import sharding, topk, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, id string, key string, size string, shard string"


def frame(spark, texts, sources=None):
    """Documents with columns whose names the operators use themselves."""
    sources = sources or ["s"] * len(texts)
    return spark.createDataFrame(
        [(i, t, "en", s, None, "x", "y", None) for i, (t, s) in enumerate(zip(texts, sources))], SCHEMA
    )


def words(seed, n, kinds=400):
    rng = random.Random(seed)
    return [f"w{rng.randrange(kinds)}" for _ in range(n)]


ODD = [None, "", "   \n\t ", "a", "a b c", "é" * 3000, "Same text here", "Same text here", "x " * 3000]


def rows_of(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


@pytest.mark.parametrize("texts", [[], ODD])
def test_empty_tables_and_odd_texts(spark, vocabulary, texts):
    docs = frame(spark, texts)
    n = len(texts)
    learn = docs.selectExpr("doc_id", "text", "lang", "doc_id % 2 = 0 as learn")
    assert lattice.score_texts(spark, learn, vocabulary).count() == n
    assert repeated_passages.drop_repeated_passages(docs).count() == n
    assert near_duplicates.near_duplicate_groups(spark, docs).count() == n
    assert mixing.mix_sources(spark, docs).count() == n
    assert sharding.shard_rows(spark, docs, 3).count() == n
    assert fuzzy_lines.duplicate_lines(spark, docs).count() == (6 if n else 0)
    labels = docs.selectExpr("doc_id", "cast(null as int) as toxic")
    assert all(r.score < 0.5 for r in toxicity.score_toxicity(spark, docs, labels).collect())
    benchmark = spark.createDataFrame([(1, None), (2, ""), (3, "...")], "item_id long, text string")
    assert decontaminate.contaminated(spark, docs, benchmark).count() == 0


def test_word_probabilities_sum_over_all_segmentations():
    scores = {(b"a", False): 0.2, (b"b", False): 0.1, (b"ab", False): 0.2, (b"a", True): 0.1, (b"b", True): 0.15, (b"ab", True): 0.25}
    logs = {p: math.log(v) for p, v in scores.items()}
    word, total = b"abab", 0.0
    for cuts in itertools.product([0, 1], repeat=3):
        ends = [i + 1 for i, c in enumerate(cuts) if c] + [4]
        parts = [word[a:b] for a, b in zip([0, *ends], ends)]
        total += math.prod(scores.get((p, i == len(parts) - 1), 0.0) for i, p in enumerate(parts))
    found = lattice.forward(lattice.paths(word, lattice.lattice_edges(logs), 2))[-1]
    assert found == pytest.approx(math.log(total))


def test_words_too_improbable_for_floats_are_solved_in_logs(monkeypatch):
    edges = lattice.lattice_edges({(p, e): -3.0 - len(p) for p in (b"a", b"b", b"ab") for e in (False, True)})
    for word in (b"ab" * 3, b"ab" * 40):
        solved = []
        for safe in (1e-250, 1.0):  # with 1.0, no word is probable enough for floats
            monkeypatch.setattr(lattice, "SAFE_MASS", safe)
            inside, at_end = {}, {}
            lattice.expected_pieces(lattice.paths(word, edges, 2), inside, at_end)
            solved.append({"score": lattice.word_score(word, edges, 2), **inside, "end": sum(at_end.values())})
        assert solved[0] == pytest.approx(solved[1])
        assert solved[0]["end"] == pytest.approx(1.0)
    monkeypatch.setattr(lattice, "SAFE_MASS", 1e-250)
    one, two = (lattice.word_score(b"ab" * n, edges, 2) for n in (1000, 2000))
    assert math.isfinite(two) and two == pytest.approx(2 * one, rel=0.01)


def test_text_likelihoods_beat_nothing_seen(spark, vocabulary):
    texts = [" ".join(words(i, 60)) for i in range(40)]
    docs = frame(spark, texts).selectExpr("doc_id", "text", "lang", "doc_id >= 5 as learn")
    got = rows_of(lattice.score_texts(spark, docs, vocabulary))
    seen = Counter(w for t in texts[5:] for w in t.split())
    total = sum(seen.values()) + 35
    for i in range(5):
        base = sum(math.log10((c + 1) / (total + len(seen) + 2)) for c in [*(seen[w] for w in texts[i].split()), 35])
        assert got[i].base_score == pytest.approx(base)
        assert got[i].score < 0 and got[i].n_tokens == 61 and got[i].train_tokens == total


def test_long_unseen_words_cost_as_much_as_their_length(spark, vocabulary):
    docs = frame(spark, ["w1 w2 w3", "zq7" * 1000, "zq7" * 2000]).selectExpr("doc_id", "text", "lang", "doc_id = 0 as learn")
    got = rows_of(lattice.score_texts(spark, docs, vocabulary))
    assert got[2].score == pytest.approx(2 * got[1].score, rel=0.01)


def test_benchmark_items_with_edits_are_found(spark):
    item = "The quick brown fox, jumps over a lazy dog near the quiet river bank every single morning!"
    near = item.lower().replace("lazy", "lzy").replace("quiet", "quiett")
    docs = frame(spark, ["noise " * 50 + near + " more", item[:40] + " something else", "clean text", item])
    benchmark = spark.createDataFrame([(7, item)], "item_id long, text string")
    got = {r.doc_id: r for r in decontaminate.contaminated(spark, docs, benchmark).collect()}
    assert set(got) == {0, 3} and (got[0].distance, got[3].distance) == (2, 0)
    assert ("noise " * 50 + near + " more")[got[0].start_char : got[0].end_char] == near.rstrip("!")


def test_edit_distance_matches_the_plain_recurrence():
    rng = random.Random(3)
    for _ in range(200):
        pattern, text = ("".join(rng.choice("abc") for _ in range(rng.randint(1, n))) for n in (9, 20))
        row = [0] * (len(text) + 1)
        for i, p in enumerate(pattern, 1):
            before, row = row, [i]
            for j, t in enumerate(text, 1):
                row.append(min(before[j - 1] + (p != t), before[j] + 1, row[-1] + 1))
        assert decontaminate.best_match(pattern, text)[0] == min(row)


@pytest.mark.parametrize("largest_group", [50_000, 5])
def test_repeated_passages(spark, monkeypatch, largest_group):
    monkeypatch.setattr(repeated_passages, "GROUP_WINDOWS", largest_group)
    shared = words(99, 70)
    lists = [words(i, 120) for i in range(6)]
    lists = [w[:50] + shared[i : 60 + i] + w[50:] for i, w in enumerate(lists)] + [lists[0], ["same"] * 130, ["same"] * 60]
    got = rows_of(repeated_passages.drop_repeated_passages(frame(spark, [" ".join(w) for w in lists])))
    earlier: set = set()
    for i, own in enumerate(lists):
        windows = [tuple(own[k : k + 50]) for k in range(len(own) - 49)]
        gone = {k + j for k, w in enumerate(windows) if w in earlier for j in range(50)}
        earlier |= set(windows)
        kept = " ".join(w for k, w in enumerate(own) if k not in gone)
        assert (got[i].n_words, got[i].n_removed) == (len(own), len(gone))
        assert got[i].kept_sha256 == hashlib.sha256(kept.encode()).hexdigest()


def test_near_duplicates_in_a_large_group(spark):
    base = words(1, 150, 5000)
    rng = random.Random(5)
    lists = [base]
    for _ in range(120):
        copy = list(base)
        for _ in range(rng.randint(0, 6)):
            copy[rng.randrange(150)] = f"edit{rng.random()}"
        lists.append(copy)
    lists += [words(i, 80, 5000) for i in range(20)]
    got = rows_of(near_duplicates.near_duplicate_groups(spark, frame(spark, [" ".join(w) for w in lists]), percent=85))
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in lists]
    root = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and root[a] != root[b]:
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    assert [got[i].component_id for i in range(len(sets))] == root


def test_mix_meets_targets_and_smaller_budgets_nest(spark):
    docs = frame(spark, [" ".join(words(i, 5 + i % 40)) for i in range(900)], [f"s{i % 3}" if i % 10 else None for i in range(900)])
    got = mixing.mix_sources(spark, docs).collect()
    again = {r.doc_id: r.taken for r in mixing.mix_sources(spark, docs).collect()}
    less = {r.doc_id: r.taken for r in mixing.mix_sources(spark, docs, share=0.5).collect()}
    sums = defaultdict(int)
    for r in got:
        sums[r.source, r.target, r.source_size] += r.taken
        assert again[r.doc_id] == r.taken >= less[r.doc_id] and r.taken in (0, r.size, 2 * r.size)
    assert all(abs(n - target) <= 45 and target <= 2 * size for (_, target, size), n in sums.items())
    assert sum(t for _, t, _ in sums) == pytest.approx(1.5 * sum(r.size for r in got))


def test_shards_are_even_and_keep_copies_together(spark):
    texts = [" ".join(words(i % 700, 10 + i % 30)) for i in range(1000)]
    got = sharding.shard_rows(spark, frame(spark, texts), 4).collect()
    load, slots, home = Counter(), defaultdict(list), defaultdict(set)
    for r in got:
        load[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
        home[texts[r.doc_id]].add(r.shard)
    assert max(load.values()) - min(load.values()) < 500
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and all(len(h) == 1 for h in home.values())


def test_audit_finds_each_damaged_record(spark):
    pages = spark.createDataFrame([(i, f"http://h/{i}", "p" * (i * 37 % 900)) for i in range(2500)] + [(9000, None, None)],
                                  "page_id long, url string, html string")
    whole = fixity.lay_out(fixity.digests(fixity.warc_records(pages))).checkpoint()
    assert fixity.audit(whole, whole).count() == 0
    damaged = whole.where("sequence <> 1203").selectExpr("volume", "offset", "if(sequence in (5, 2400), 'bad', digest) as digest")
    found = fixity.audit(whole, damaged).join(whole, ["volume", "offset"]).collect()
    assert sorted((r.sequence, r.state) for r in found) == [(5, "changed"), (1203, "missing"), (2400, "changed")]
    assert {r.state for r in fixity.audit(damaged.limit(0), whole.limit(3)).collect()} == {"extra"}


def test_fuzzy_lines_keep_the_first(spark):
    long = " ".join(words(4, 200, 5000))
    docs = frame(spark, [f"{long}\nonly here", f"another line\n{long.upper()}!", "another line\n\n..."])
    got = {(r.doc_id, r.line_no): r.kept for r in fuzzy_lines.duplicate_lines(spark, docs).collect()}
    assert got == {(0, 0): True, (0, 1): True, (1, 0): True, (1, 1): False, (2, 0): False}


def test_fuzzy_lines_leave_no_shuffle_files_of_their_steps(spark):
    manager = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffle_files() -> set[str]:
        files = manager.getAllFiles()
        names = {files.apply(i).getName() for i in range(files.size())}
        return {name for name in names if name.startswith("shuffle_") and name.endswith(".data")}

    before = shuffle_files()
    fuzzy_lines.duplicate_lines(spark, frame(spark, ["one line of text here\nand another", "one line of text hero"]))
    until = time.monotonic() + 20
    while (left := shuffle_files() - before) and time.monotonic() < until:
        time.sleep(0.2)
    assert not left


def test_fuzzy_lines_link_edited_lines(spark):
    # Lines and typing errors are made up for this test.
    rng = random.Random(6)
    letters = "abcdefghijklmnopqrstuvwxyz"
    signs = [chr(0x4E00 + i) for i in range(2000)]
    lines = [" ".join("".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(8 + i % 60)) for i in range(300)]
    lines += ["".join(rng.choices(signs, k=20 + i)) for i in range(60)]
    lines += [" ".join("".join(rng.choices(letters, k=rng.randint(1, 4))) for _ in range(12)) for _ in range(40)]
    edited = []
    for line in lines:
        at = rng.choice([i for i, c in enumerate(line) if c != " "])
        edited.append(line[:at] + rng.choice(["", "q", "q" + line[at]]) + line[at + 1 :])
    got = fuzzy_lines.duplicate_lines(spark, frame(spark, ["\n".join(lines), "\n".join(edited)])).collect()
    group = {(r.doc_id, r.line_no): r.group_id for r in got}
    for kind in (range(300), range(300, 360), range(360, 400)):
        assert sum(group[0, i] == group[1, i] for i in kind) >= 0.95 * len(kind)
    assert len({group[0, i] for i in range(400)}) == 400


def test_fuzzy_lines_equal_comparing_all_pairs(spark):
    # Lines and typing errors are made up for this test: 1 to 10 words, and a crowd that shares its first half.
    rng = random.Random(8)
    letters = "abcdefghijklmnopqrstuvwxyz"

    def word(least):
        return "".join(rng.choices(letters, k=rng.randint(least, 12)))

    kinds = {n: [" ".join(word(10 if n == 1 else 5) for _ in range(n)) for _ in range(100)] for n in range(1, 11)}
    shared = " ".join(word(5) for _ in range(6))
    kinds["crowd"] = [f"{shared} {' '.join(word(5) for _ in range(6))}" for _ in range(1300)]
    lines = [line for found in kinds.values() for line in found]
    edited = []
    for line in lines:
        at = rng.choice([i for i, c in enumerate(line) if c != " "])
        edited.append(line[:at] + rng.choice(["", "q", "q" + line[at]]) + line[at + 1 :])
    got = fuzzy_lines.duplicate_lines(spark, frame(spark, ["\n".join(lines), "\n".join(edited)])).collect()
    group = {(r.doc_id, r.line_no): r.group_id for r in got}
    at = 0
    for kind, found in kinds.items():
        assert sum(group[0, i] == group[1, i] for i in range(at, at + len(found))) >= 0.95 * len(found), kind
        at += len(found)
    assert len({group[0, i] for i in range(at)}) == at


def test_lexicon_finds_what_edit_distance_allows():
    terms = ["grumble\n", "snort\n", "blorp"]
    lexicon = toxicity.Lexicon(terms)
    assert [lexicon.find(w) for w in ("grumble", "gumble", "grumbles", "grxmblx", "snort", "snrt", "srt", "calm")] == [
        (0, 0), (1, 0), (1, 0), None, (0, 1), (1, 1), None, None
    ]
    assert lexicon.find("blorpington") == (0, 2)


def test_toxicity_learns_terms_and_spares_clean_texts(spark):
    # The abusive words are made up for this test.
    texts = [" ".join(words(i, 60) + (["you", random.Random(i).choice(["grumblefink", "snortwaffle"])] if i % 4 == 0 else []))
             for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int")
    docs = frame(spark, [*texts, "you grumblefnk", "w1 w2"])
    got = rows_of(toxicity.score_toxicity(spark, docs, labels))
    assert all((got[i].score >= 0.5) == (i % 4 == 0) for i in range(400))
    assert got[400].score > got[401].score


def test_toxicity_learns_many_rare_terms_but_not_copied_words(spark):
    # The abusive words and the labels are made up for this test. Each term is in 10 of 1,200 toxic texts.
    rng = random.Random(2)
    terms = ["".join(rng.choice("bdfgklmnprstz") + rng.choice("aeiou") for _ in range(5)) for _ in range(120)]
    toxic = [" ".join([*words(i, 20), terms[i % 120]]) for i in range(1200)]
    clean = [" ".join(words(5000 + i, 20)) for i in range(2400)]
    copied = "harvest lantern meadow"
    docs = frame(spark, [*toxic, *clean, *[copied] * 40, *[f"w1 w2 {t}" for t in terms], "w1 lantern w2"])
    labels = spark.createDataFrame([(i, int(i < 1200 or i >= 3600)) for i in range(3640)], "doc_id long, toxic int")
    got = rows_of(toxicity.score_toxicity(spark, docs, labels))
    assert all(got[3640 + i].score >= 0.5 for i in range(120))
    assert got[3760].hits == 0


def test_exact_top_k_with_ties(spark):
    rng = random.Random(8)
    vectors = {i: [rng.randint(-9, 9) for _ in range(6)] for i in range(300)} | {i: [9] * 6 for i in range(300, 340)}
    df = spark.createDataFrame(list(vectors.items()), "vec_id long, vector array<long>")
    queries = df.where("vec_id % 50 = 0")
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in topk.exact_top_k(df, queries, 5, block_vectors=90, block_queries=3).collect()}
    for q in range(0, 340, 50):
        scored = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)[:5]
        assert [got[q, k] for k in range(1, 6)] == [(i, -s) for s, i in scored]
    assert topk.exact_top_k(df.limit(0), queries, 5).count() == 0
