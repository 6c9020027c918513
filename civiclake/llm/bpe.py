"""Byte-level BPE as a streaming transducer: tokens leave as soon as no later text can change them.

Merges are applied in the order of the merge list, so unread text acts on a token only through
a chain of ever later merges. `lookahead` bounds the length of such chains; tokens that end
further than that from the end of the text read so far are stable. Every text longer than one
window is read that way. In a text that fits a window, the split pattern makes the tokens stable
at the end of each word, which lets equal words be encoded once. Where few words come again, such
texts are encoded whole, as looking up each word would take longer.
"""

from __future__ import annotations

import codecs
import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from civiclake.llm.frames import map_blocks, one_by_one
from civiclake.llm.textarrays import Block, span_hashes

#: How byte-level BPE splits a text before merging: contractions, words, numbers, other signs, blanks.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WINDOW, KNOWN_WORDS, IDS = 1 << 14, 50_000, 1 << 16
#: Words are encoded one by one if a block holds each of them at least so many times, on average.
SELDOM = 8


def _byte_of() -> dict[str, int]:
    """Vocabulary files write each byte as one visible character: itself, or the next one from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def lookahead(merges: list[tuple[bytes, bytes]]) -> int:
    """Most bytes before unread text whose tokens it can still change.

    If a token a may or may not be taken by what follows it, only a later merge (x, a) carries
    that on to x, and from then on x or xa is the doubtful token.
    """
    reach: dict[bytes, int] = {}
    for left, right in reversed(merges):
        here = len(left) + max(reach.get(left, 0), reach.get(left + right, 0))
        reach[right] = max(reach.get(right, 0), here)
    return max(reach.values(), default=0)


class Codec:
    """Encodes with a byte-level BPE file of the tokenizers library."""

    def __init__(self, path: str) -> None:
        byte = _byte_of()
        raw = lambda token: bytes(byte[c] for c in token)
        model, vocabulary, special = _read(path)
        pairs = [tuple(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
        order = [*(c for c in byte), *(a + b for a, b in pairs)]  # what is merged first has the lowest rank
        #: The id of each token, by its rank.
        self.id_of = np.array([*(vocabulary[t] for t in order), *special.values()], np.int32)
        ranks = {raw(t): i for i, t in enumerate(order)}
        self.bpe = tiktoken.Encoding("bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={t: len(order) + i for i, t in enumerate(special)})
        #: The number of bytes of each token, by its rank.
        self.size_of = np.array([*(len(t) for t in order), *(len(t.encode()) for t in special)])
        self.ahead = max([lookahead([(raw(a), raw(b)) for a, b in pairs]), *(len(t.encode()) for t in special)]) + 8
        self.safe = np.ones(256, bool)  # a blank before one of these bytes always begins a new piece
        self.safe[:0x21] = False
        self.safe[[0xC2, 0xE1, 0xE2, 0xE3, *(t.encode()[0] for t in special)]] = False  # other blanks begin with these
        self.special = tuple(t.encode() for t in special)
        self.known: dict[int, np.ndarray] = {}

    def tokens(self, data: bytes) -> np.ndarray:
        """Ranks of the tokens of a whole piece."""
        special = "all" if any(t in data for t in self.special) else set()
        return self.bpe.encode_to_numpy(data.decode(), allowed_special=special, disallowed_special=())

    def stream(self, data: bytes, window: int = WINDOW) -> Iterator[np.ndarray]:
        """Ranks of a text's tokens, in parts; holds one window at a time, whatever the length."""
        at, size = 0, max(window, 4 * self.ahead)
        while at < len(data):
            end = min(len(data), at + size)
            while end < len(data) and data[end] & 0xC0 == 0x80:
                end -= 1
            found = self.tokens(data[at:end]).astype(np.int64)
            if end < len(data):
                ends = at + np.cumsum(self.size_of[found])
                last = int(np.searchsorted(ends, end - self.ahead, "right"))
                stable = next((k for k in range(last, 0, -1) if data[ends[k - 1]] & 0xC0 != 0x80 and data[ends[k - 1]] != 0x27), 0)
                if not stable:  # nowhere to go on from: read more first
                    size *= 2
                    continue
                found, end = found[:stable], int(ends[stable - 1])
            yield found
            at, size = end, max(window, 4 * self.ahead)

    def _encode_rows(self, data: bytes, offsets: np.ndarray) -> pa.ListArray:
        """The ids of each row, made from whole texts or windows."""
        rows = [[*self.stream(data[a:b])] if b - a > WINDOW else [self.tokens(data[a:b])] for a, b in pairwise(offsets.tolist())]
        ends = np.cumsum([0, *(sum(map(len, parts)) for parts in rows)])
        return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(self.id_of[np.concatenate([*chain.from_iterable(rows)]).astype(np.int64)]))

    def encode(self, block: Block) -> pa.ListArray:
        """The ids of each row of a block."""
        if not len(block.data):
            return pa.array([[]] * (block.last - block.first), pa.list_(pa.int32()))
        begins = np.zeros(len(block.data) + 1, bool)
        begins[:-2] = (block.data[:-1] == 0x20) & self.safe[block.data[1:]]
        for row in np.flatnonzero(np.diff(block.offsets) > WINDOW):  # these are streamed
            begins[block.offsets[row] : block.offsets[row + 1]] = False
        begins[block.offsets] = True
        starts = np.flatnonzero(begins[:-1])
        keys, first, where = np.unique(span_hashes(block.data, starts), return_index=True, return_inverse=True)
        ends, data, words = np.append(starts[1:], len(block.data)), block.data.tobytes(), []
        if len(first) * SELDOM > len(starts):
            return self._encode_rows(data, block.offsets)
        plain = self.bpe.encode_ordinary if not any(t in data for t in self.special) else None
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        for key, a, b in zip(keys.tolist(), starts[first].tolist(), ends[first].tolist()):
            found = self.known.get(key)
            if found is None:
                if b - a > WINDOW:
                    found = np.concatenate([*self.stream(data[a:b])]).tolist()
                else:
                    found = plain(data[a:b].decode()) if plain else self.tokens(data[a:b]).tolist()
                if b - a < 64:
                    self.known[key] = found
            words.append(found)
        sizes = np.array([len(x) for x in words])
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.id_of[np.fromiter(chain.from_iterable(words), np.int64, offsets[-1])]
        count = sizes[where]
        before = np.concatenate([[0], np.cumsum(count)])
        ids = ids[np.arange(before[-1]) + np.repeat(offsets[where] - before[:-1], count)]
        return pa.ListArray.from_arrays(pa.array(before[np.searchsorted(starts, block.offsets)].astype(np.int32)), pa.array(ids))


def _read(path: str) -> tuple[dict, dict[str, int], dict[str, int]]:
    """The model of a tokenizers file, its vocabulary and its special tokens."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    return spec["model"], spec["model"]["vocab"], {t["content"]: t["id"] for t in spec["added_tokens"]}


class Decoder:
    """Gives back the text of token ids; needs the vocabulary only."""

    def __init__(self, path: str) -> None:
        byte = _byte_of()
        _, vocabulary, special = _read(path)
        self.bytes_of = {i: bytes(map(byte.__getitem__, t)) for t, i in vocabulary.items() if t not in special} | {i: t.encode() for t, i in special.items()}

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids; bytes that aren't UTF-8 become replacement characters."""
        state, parts = codecs.getincrementaldecoder("utf-8")("replace"), []
        for at in range(0, len(ids), IDS):
            parts.append(state.decode(b"".join(map(self.bytes_of.__getitem__, ids[at : at + IDS].tolist()))))
        return "".join(parts) + state.decode(b"", True)


@lru_cache(1)
def codec(path: str) -> Codec:
    """One codec for each Python worker."""
    return Codec(path)


@lru_cache(1)
def decoder(path: str) -> Decoder:
    return Decoder(path)


def default_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode(docs: DataFrame, key: str = "doc_id", text: str = "text", path: str | None = None) -> DataFrame:
    """(key, ids) for every document; null and empty texts have no ids.

    `path` is a tokenizers file that every worker can open. Special tokens written in a text
    count as such, as that library does. Repeated rows give repeated results; other columns are
    left behind.
    """
    path = path or default_file()
    return map_blocks(docs, key, text, "ids array<int>", lambda block: [codec(path).encode(block)])


def round_trip(docs: DataFrame, key: str = "doc_id", text: str = "text", path: str | None = None) -> DataFrame:
    """(key, ids, decoded): as `encode`, with the text that the ids stand for, made where they were."""
    path = path or default_file()

    def both(block: Block) -> list:
        ids = codec(path).encode(block)
        return [ids, pa.array((decoder(path).decode(x.values.to_numpy()) for x in ids), pa.string())]

    return map_blocks(docs, key, text, "ids array<int>, decoded string", both)


def decode(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Adds `decoded`, the text of the column `ids` (null: empty), to the other columns."""
    path, rest = path or default_file(), [c for c in rows.columns if c not in ("ids", "decoded")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in one_by_one(batches):
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = part.column(len(rest))
                texts = [decoder(path).decode(x.values.to_numpy()) if x.is_valid else "" for x in ids]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=[*rest, "ids", "decoded"])

    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.select(*rest, "ids").schema]
    return rows.select(*rest, "ids").mapInArrow(run, ", ".join([*kept, "decoded string"]))
