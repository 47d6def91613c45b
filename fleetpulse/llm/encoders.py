"""Token ids of whole texts from public vocabulary files, with repeated words encoded once.

Both kinds of vocabulary never join characters across certain places of a text, so a text can be cut
there and each distinct chunk be given to the tokenizer library once per Python worker:

* byte-level BPE splits a text before a space that a visible character follows, and where visible
  characters end;
* piece BPE has no piece in which a space follows a visible character.

Ids are the same as those of the uncut text. Vocabularies of another make are given whole texts.

The texts of a batch are cut and their chunks compared in Arrow and numpy, so that only distinct chunks become
Python objects. New words go to a byte-level tokenizer as one text, as each text it is given costs more than a
word; their ids are told apart by the space that each word starts with.
"""

from __future__ import annotations

import functools
import json
import re
from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: First bytes of the characters some of which are white space to the library's split pattern.
MAYBE_BLANK = rb"\t-\r \xc2\xe1-\xe3"
SPACED_WORD = re.compile(b" [^" + MAYBE_BLANK + b"][^ ]*")
VISIBLE = np.array([re.match(b"[^" + MAYBE_BLANK + b"]", bytes([b])) is not None for b in range(256)])
#: A worker keeps at most twice so many bytes of chunks, counting some for each entry itself.
CACHED_CHARACTERS, ENTRY = 20_000_000, 30


class Encoder:
    """Ids of texts as unsigned 32-bit integers. ``token_bytes[i]`` holds the bytes that id i stands for.

    ``cuts`` marks the bytes before which a text may be cut; texts with one of the names in ``special`` stay whole.
    ``before`` is what the library puts before each text.
    """

    def __init__(self, encode: Callable[[list[bytes]], list[bytes]], token_bytes: list[bytes],
                 cuts: Callable[[np.ndarray], np.ndarray], special: list[bytes] = (), before: bytes = b""):
        self.token_bytes = token_bytes
        self._token_table = pa.array(token_bytes, pa.binary())
        self.token_lengths = np.array([len(b) for b in token_bytes], np.int64)
        self._encode, self._cuts, self._special, self._before = encode, cuts, special, before
        self._known: dict[bytes, bytes] = {}
        self._older: dict[bytes, bytes] = {}
        self._characters = 0
        self.share = 1.0  # of the cache's size, for workers that hold several encoders

    def __call__(self, text: str) -> np.ndarray:
        return self.encode_all(pa.array([self._before + text.encode()], pa.binary()))[0]

    def encode_all(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, end to end, and how many each text has.

        The texts are UTF-8 bytes and start with what the library puts before them.
        """
        bounds = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset :][: len(texts) + 1]
        if bounds[0] == bounds[-1]:
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        content = texts.buffers()[2].slice(bounds[0], bounds[-1] - bounds[0])
        bounds = bounds - bounds[0]
        first = self._cuts(np.frombuffer(content, np.uint8))
        first[bounds[1:][bounds[1:] > 0] - 1] = False  # what follows a text's last byte is another text
        for name in self._special:
            for i in np.flatnonzero(pc.match_substring(texts, name)):
                first[bounds[i] : bounds[i + 1]] = False
        first[bounds[:-1][bounds[:-1] < len(first)]] = True
        starts = np.flatnonzero(first)
        ends = pa.py_buffer(np.append(starts, len(first)).astype(np.int32))
        chunks = pa.Array.from_buffers(pa.binary(), len(starts), [None, ends, content]).dictionary_encode()
        found = self._ids(chunks.dictionary.to_pylist())
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        which = chunks.indices.to_numpy()
        n = sizes[which]
        done = np.append(0, np.cumsum(n))
        place = np.repeat((np.cumsum(sizes) - sizes)[which] - done[:-1], n) + np.arange(done[-1])
        return np.frombuffer(b"".join(found), np.uint32)[place], np.diff(done[np.searchsorted(starts, bounds)])

    def gives_back(self, texts: pa.Array, ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Whether each text's ids stand for exactly its bytes."""
        decoded = self._token_table.take(pa.array(ids))
        ends = np.append(0, np.cumsum(self.token_lengths[ids]))[np.append(0, np.cumsum(sizes))]
        whole = pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(ends.astype(np.int32)), decoded.buffers()[2]])
        return pc.equal(whole, texts).to_numpy(zero_copy_only=False)

    def _ids(self, chunks: list[bytes]) -> list[bytes]:
        """The ids of distinct chunks."""
        found = list(map(self._known.get, chunks))
        missing = [i for i, ids in enumerate(found) if ids is None]
        if self._characters > CACHED_CHARACTERS * self.share:  # start anew, but take over what is asked for again
            self._older, self._known, self._characters = self._known, {}, 0
        new = []
        for i in missing:
            found[i] = self._older.get(chunks[i])
            if found[i] is None:
                new.append(i)
        for i, ids in zip(new, self._encode([chunks[i] for i in new]) if new else ()):
            found[i] = ids
        for i in missing:
            self._known[chunks[i]] = found[i]
            self._characters += len(chunks[i]) + ENTRY
        return found


def byte_symbols() -> dict[str, int]:
    """The characters by which byte-level vocabularies write bytes: visible ones stand for themselves, others follow U+0100."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(others)}


@functools.lru_cache(maxsize=4)
def byte_level_encoder(vocabulary: str, special_as_text: bool) -> Encoder:
    """Encoder for the text of a ``tokenizers`` JSON file with a byte-level vocabulary.

    ``special_as_text``: the names of special tokens, where a text holds them, are ordinary text.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.encode_special_tokens = special_as_text
    made = json.loads(vocabulary)
    special = [] if special_as_text else [t["content"].encode() for t in made["added_tokens"]]
    splits = made["pre_tokenizer"] or {}
    cut = (made["normalizer"] is None and splits.get("type") == "ByteLevel"
           and splits.get("use_regex") and not splits.get("add_prefix_space"))

    def cuts(text: np.ndarray) -> np.ndarray:
        if not cut:
            return np.zeros(len(text), bool)
        found = text == ord(" ")
        found[:-1] &= VISIBLE[text[1:]]
        found[1:] |= (text[1:] == ord("\n")) & VISIBLE[text[:-1]] & (text[:-1] < 0x80)
        return found

    symbols = byte_symbols()
    names = {i: name for name, i in tokenizer.get_vocab().items()}
    table = [bytes(symbols.get(c, 0x3F) for c in names.get(i, "")) for i in range(max(names) + 1)]
    spaced = np.array([b.startswith(b" ") for b in table])
    joins = cut and not any(b" " in name for name in special)

    def encode(chunks: list[bytes]) -> list[bytes]:
        words = [chunk for chunk in chunks if SPACED_WORD.fullmatch(chunk)] if joins else []
        found = {}
        if words:
            ids = np.array(ids_of([b"".join(words)])[0], np.uint32)
            starts = np.flatnonzero(spaced[ids])
            if len(starts) == len(words):
                data, places = ids.tobytes(), (4 * starts).tolist()
                found = {word: data[start:end] for word, start, end in zip(words, places, [*places[1:], len(data)])}
        others = [chunk for chunk in chunks if chunk not in found]
        found.update((chunk, array("I", ids).tobytes()) for chunk, ids in zip(others, ids_of(others)))
        return [found[chunk] for chunk in chunks]

    def ids_of(texts: list[bytes]) -> list[list[int]]:
        return [e.ids for e in tokenizer.encode_batch_fast([t.decode() for t in texts], add_special_tokens=False)]

    return Encoder(encode, table, cuts, special)


@functools.lru_cache(maxsize=4)
def piece_encoder(model: bytes) -> Encoder:
    """Encoder for the content of a ``sentencepiece`` model, which puts a space before each text."""
    import sentencepiece

    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    names = [pieces.id_to_piece(i) for i in range(len(pieces))]
    cut = not any(re.search("[^▁]▁", name) for name in names)
    table = [bytes([int(name[1:-1], 16)]) if pieces.is_byte(i) else name.replace("▁", " ").encode()
             for i, name in enumerate(names)]
    space = pieces.piece_to_id("▁")

    def encode(chunks: list[bytes]) -> list[bytes]:
        # The library puts the first space back, except before an empty text.
        found = pieces.encode([chunk[1:].decode() for chunk in chunks], num_threads=1)
        return [array("I", ids if len(chunk) > 1 else [space]).tobytes() for chunk, ids in zip(chunks, found)]

    def cuts(text: np.ndarray) -> np.ndarray:
        found = (text == ord(" ")) & cut
        found[1:] &= (text[:-1] != ord(" ")) & (text[:-1] != "▁".encode()[-1])
        return found

    return Encoder(encode, table, cuts, before=b" ")
