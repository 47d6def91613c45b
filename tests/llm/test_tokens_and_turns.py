"""Encoders, token files, token alignment and conversation trees against brute force, on rows made up for these tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from fleetpulse.llm import encoders, prefix_trie, token_alignment, token_files

PIECES = ["a", "the ", " ", "  ", "\n", "\t", "　", "\xa0", "é", "中", "😀", "s'", "1", "▁", "<|endoftext|>", "</s>", "\x00", "\x1c"]


def odd_texts(n, longest=12):
    rng = random.Random(5)
    return ["".join(rng.choices(PIECES, k=rng.randrange(longest))) for _ in range(n)]


TEXTS = [None, "", " ", "x", "same text", "same text", "the cat " * 3000, "a" * 5000, *odd_texts(30, 60)]


@pytest.fixture(scope="module")
def vocabularies():
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as a, open(f"{folder}/piece_bpe_32k.model", "rb") as b:
        return a.read(), b.read()


def libraries(vocabularies, special_as_text):
    import sentencepiece
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(vocabularies[0])
    tokenizer.encode_special_tokens = special_as_text
    pieces = sentencepiece.SentencePieceProcessor(model_proto=vocabularies[1])
    return lambda t: tokenizer.encode(t, add_special_tokens=False).ids, pieces.encode


def frame(spark, texts):
    return spark.createDataFrame(
        [(i, t, "x", 1, None) for i, t in enumerate(texts)], "doc_id long, text string, pair string, row int, start string"
    )


def test_chunked_encoding_equals_that_of_whole_texts(vocabularies):
    for special_as_text in (True, False):
        whole_a, whole_b = libraries(vocabularies, special_as_text)
        a = encoders.byte_level_encoder(vocabularies[0], special_as_text)
        b = encoders.piece_encoder(vocabularies[1])
        for text in odd_texts(3000):
            assert a(text).tolist() == whole_a(text)
            assert not text or b(text).tolist() == whole_b(text)


def test_texts_encoded_together_keep_their_own_ids(vocabularies):
    texts = ["", "left out", *odd_texts(2000), " ", "a ", " b", "word", "", ""]
    whole_a, whole_b = libraries(vocabularies, False)
    for encoder, whole, before in (
        (encoders.byte_level_encoder(vocabularies[0], False), whole_a, ""), (encoders.piece_encoder(vocabularies[1]), whole_b, " ")
    ):
        batch = pa.array([(before + t).encode() if t else b"" for t in texts], pa.binary())[2:]
        ids, sizes = encoder.encode_all(batch)
        assert [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])] == [whole(t) if t else [] for t in texts[2:]]


def test_alignment_encodes_about_a_megabyte_at_once(vocabularies, monkeypatch):
    given = []
    encode_all = encoders.Encoder.encode_all

    def noted(self, texts):
        given.append(texts.nbytes)
        return encode_all(self, texts)

    monkeypatch.setattr(encoders.Encoder, "encode_all", noted)
    texts = [b"many words " * 9_000] * 40  # made up for this test: 4 MB
    rows = pa.RecordBatch.from_arrays([pa.array(range(40)), pa.array(texts, pa.binary())], ["doc_id", "text"])
    kinds = pa.schema([("doc_id", pa.int64()), ("a_ids", pa.list_(pa.int32())), ("b_ids", pa.list_(pa.int32()))])
    found = list(token_alignment.encode_batches(iter([rows]), *vocabularies, kinds))
    assert sum(map(len, found)) == 40
    assert max(given) < 1_100_000


def test_new_words_reach_the_tokenizer_in_one_text(vocabularies, monkeypatch):
    import tokenizers

    given = []

    class Counting:
        def __init__(self, tokenizer):
            self.inner = tokenizer

        def __getattr__(self, name):
            return getattr(self.inner, name)

        def encode_batch_fast(self, texts, **options):
            given.extend(texts)
            return self.inner.encode_batch_fast(texts, **options)

    made = tokenizers.Tokenizer.from_str(vocabularies[0])
    monkeypatch.setattr(tokenizers, "Tokenizer", type("Stub", (), {"from_str": staticmethod(lambda _: Counting(made))}))
    encoder = encoders.byte_level_encoder.__wrapped__(vocabularies[0], False)
    text = "".join(f" word{i}" for i in range(500))
    assert encoder(text).tolist() == made.encode(text, add_special_tokens=False).ids
    assert len(given) == 1


def test_forgetting_chunks_changes_no_ids(vocabularies, monkeypatch):
    monkeypatch.setattr(encoders, "CACHED_CHARACTERS", 100)
    whole, _ = libraries(vocabularies, True)
    encoder = encoders.byte_level_encoder.__wrapped__(vocabularies[0], True)
    assert all(encoder(t).tolist() == whole(t) for t in odd_texts(500, 40))


@pytest.mark.parametrize("bits", range(1, 33))
def test_packing_round_trip(bits):
    rng = np.random.default_rng(bits)
    for n in (0, 1, 7, 8, 9, 1001):
        ids = rng.integers(0, 1 << bits, n, dtype=np.uint64).astype(np.uint32)
        packed = token_files.pack(ids, bits)
        assert len(packed) == -(-n * bits // 8)
        assert token_files.unpack(packed, n, bits).tolist() == ids.tolist()


def test_token_file_random_access(scratch_dir):
    ids = np.random.default_rng(1).integers(0, 50_000, 300_000).astype(np.uint32)
    writer = token_files.TokenFileWriter(f"{scratch_dir}/one.tokens", 17)
    cuts = [0, 0, 5, 70_000, 70_000, 220_000, 300_000]
    for number, (start, end) in enumerate(zip(cuts, cuts[1:])):
        writer.add(number, ids[start:end])
    writer.close(pa.int64())
    file = token_files.TokenFile(f"{scratch_dir}/one.tokens")
    for start, n in ((0, 0), (0, 1), (65_535, 2), (131_072, 65_536), (299_999, 1), (0, 300_000)):
        assert file.read(start, n).tolist() == ids[start : start + n].tolist()
    assert [(i, len(x)) for i, x in file.documents()] == [(i, b - a) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    assert np.concatenate([x for _, x in file.documents()]).tolist() == ids.tolist()


@pytest.mark.parametrize("texts", [[], TEXTS])
def test_token_files_hold_every_document_in_order(spark, vocabularies, scratch_dir, texts):
    whole, _ = libraries(vocabularies, False)
    docs = frame(spark, texts).union(frame(spark, texts[3:4]).selectExpr("cast(null as long)", "text", "pair", "row", "start"))
    files = token_files.write_token_files(spark, docs.repartition(5), vocabularies[0], f"{scratch_dir}/out", end_id=2)
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.list_(pa.int64()))])
    read = token_files.map_token_files(files, lambda d, s, ids: (d, s, ids.tolist()), schema).orderBy("start").collect()
    expected, at = [], 0
    for doc_id, text in [*[(None, t) for t in texts[3:4]], *enumerate(texts)]:
        ids = [*whole(text or ""), 2]
        expected.append((doc_id, at, ids))
        at += len(ids)
    assert [tuple(r) for r in read] == expected


def test_pieces_of_any_size_find_the_same_common_ends():
    rng = np.random.default_rng(3)
    for n in (1, 2, 50, 1000):
        a, b = (np.unique(rng.integers(0, 3 * n, n)) for _ in "ab")
        both = np.intersect1d(a, b)
        for piece in (1, 2, 3, 17, 10_000):
            in_a, in_b = token_alignment.common_ends(a, b, piece)
            assert a[in_a].tolist() == b[in_b].tolist() == both.tolist()


def expected_links(texts, vocabularies):
    a_encode, b_encode = libraries(vocabularies, True)
    a_bytes, b_bytes = encoders.byte_level_encoder(vocabularies[0], True).token_bytes, encoders.piece_encoder(vocabularies[1]).token_bytes
    rows, held = [], Counter()
    for text in texts:
        a, b = (a_encode(" " + text), b_encode(text)) if text else ([], [])
        if not b"".join(a_bytes[i] for i in a) == b"".join(b_bytes[i] for i in b) == (" " + (text or "")).encode():
            a, b = [], []
        groups, ends_b, at, j = [([], [])], 0, 0, 0
        for i in a:
            groups[-1][0].append(i)
            at += len(a_bytes[i])
            while ends_b < at:
                groups[-1][1].append(b[j])
                ends_b, j = ends_b + len(b_bytes[b[j]]), j + 1
            if ends_b == at:
                groups.append(([], []))
        groups.pop()
        links = Counter((x, y) for ga, gb in groups for x in ga for y in gb)
        held.update(links.keys())
        written = ";".join(",".join(map(str, ga)) + "|" + ",".join(map(str, gb)) for ga, gb in groups)
        rows.append((len(a), len(b), len(groups), links, written))
    most = defaultdict(int)
    for (x, _), n in held.items():
        most[x] = max(most[x], n)
    return [
        (n_a, n_b, n_groups, sum(links.values()), sum(n for k, n in links.items() if held[k] == most[k[0]]),
         sum(n * held[k] for k, n in links.items()), written)
        for n_a, n_b, n_groups, links, written in rows
    ]


@pytest.mark.parametrize("texts", [[], TEXTS])
@pytest.mark.parametrize("frequent", [10, 1 << 20])
def test_links_equal_brute_force(spark, vocabularies, monkeypatch, texts, frequent):
    monkeypatch.setattr(token_alignment, "FREQUENT_PAIRS", frequent)  # the rest is joined
    linked = token_alignment.link_texts(
        spark, frame(spark, texts), *vocabularies, describe=lambda f: [g.decode() for g in token_alignment.write_groups(f)]
    )
    assert [tuple(r)[1:] for r in linked.orderBy("doc_id").collect()] == expected_links(texts, vocabularies)


def test_a_group_without_common_ends_is_counted_by_distinct_ids():
    # One text of 3000 A tokens of two bytes, shifted by one byte against the B tokens: a single group of 9 million links.
    a_ids, b_ids = np.arange(3000) % 3 + 2, np.concatenate([[1], np.arange(2999) % 2 + 2, [1]])
    lengths = np.array([0, 1, 2, 2, 2])
    found = token_alignment.align(a_ids, b_ids, np.array([3000]), np.array([3001]), lengths, lengths)
    (_, pairs, times), = token_alignment.linked_pairs(found)
    expected = Counter({(x, y): n * m for x, n in Counter(a_ids.tolist()).items() for y, m in Counter(b_ids.tolist()).items()})
    assert dict(zip(pairs.tolist(), times.tolist())) == {x << 20 | y: n for (x, y), n in expected.items()}


def expected_tree(conversations):
    members, children = defaultdict(list), defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    below = {}
    for path in sorted(members, key=len, reverse=True):
        own = (len(members[path]) - 1) * len(path[-1][1].encode()) if path else 0
        below[path] = (sum(below[c][0] for c in children[path]) or 1, own + sum(below[c][1] for c in children[path]))
    nodes = {
        (min(m), len(p), min(members[p[:-1]]) if p else None, len(m), len(children[p]), *below[p]) for p, m in members.items()
    }
    return nodes, {(c, min(members[tuple(t)]), len(t)) for c, t in conversations.items()}


@pytest.mark.parametrize("span", [1, 3, 32])
def test_conversation_tree_equals_brute_force(spark, span, monkeypatch):
    monkeypatch.setattr(prefix_trie, "NUMBERED_TOGETHER", 4)
    rng = random.Random(span)
    # Chat turns made up for the test: few texts, so that beginnings are shared; 7 copies; one long conversation.
    made = {c: [(rng.choice("ua"), rng.choice(["", "é", "yes", "no"])) for _ in range(rng.randrange(6))] for c in range(10, 60)}
    made |= {c: [("u", "yes"), ("a", "no"), ("u", "é")] for c in range(100, 107)} | {7: [("u", "yes")] * 90}
    rows = [(c, t * 2 if t else None, r or None, x or None, "k") for c, turns in made.items() for t, (r, x) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, block string").repartition(3)
    turns = turns.union(spark.createDataFrame([(None, 1, "u", "of no conversation", "k")], turns.schema))
    ids = spark.createDataFrame([(c,) for c in made], "conv_id long")
    nodes, ends = prefix_trie.conversation_tree(spark, turns, ids, span=span)
    expected_nodes, expected_ends = expected_tree(made)
    found = [tuple(r) for r in nodes.collect()]
    assert len(found) == len(expected_nodes) and set(found) == expected_nodes
    assert {tuple(r) for r in ends.collect()} == expected_ends
    groups = defaultdict(list)
    for member, conv_id, depth in sorted(expected_ends):
        groups[conv_id, depth].append(str(member))
    digests = {(r.conv_id, r.depth): r.ends_sha256 for r in prefix_trie.member_digests(ends).collect()}
    assert digests == {k: hashlib.sha256(",".join(v).encode()).hexdigest() for k, v in groups.items()}


def test_no_turns_give_no_tree(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    nodes, ends = prefix_trie.conversation_tree(spark, turns)
    assert nodes.count() == ends.count() == prefix_trie.member_digests(ends).count() == 0
