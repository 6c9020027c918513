import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from civiclake.llm import bpe
from civiclake.llm.textarrays import row_blocks

PIECES = ["a", "b", " ", "  ", "\n", "'s", "'", "<|endoftext|>", "<|endo", "é", "漢字", " ", "　", "1", "23", "!!", "-", "The", "ing", "\t", "\x85", "🙂", "½"]


@pytest.fixture(scope="module")
def both():
    return bpe.Codec(bpe.default_file()), Tokenizer.from_file(bpe.default_file())


def test_ids_and_texts_equal_the_library(both):
    codec, library = both
    rng = random.Random(3)
    texts = ["".join(rng.choices(PIECES, k=rng.randint(0, 30))) for _ in range(3000)] + [None, ""]
    ids = pa.concat_arrays([codec.encode(b) for b in row_blocks(pa.array(texts))]).to_pylist()
    assert ids == [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [bpe.decoder(bpe.default_file()).decode(np.array(i, int)) for i in ids] == [t or "" for t in texts]


@pytest.mark.parametrize("seldom", [0, 1 << 40])
def test_words_and_whole_texts_give_the_same_ids(both, monkeypatch, seldom):
    codec, library = both
    monkeypatch.setattr(bpe, "SELDOM", seldom)
    rng = random.Random(4)
    texts = [" ".join(rng.choices(PIECES, k=rng.choice([0, 3, 40, 9000]))) for _ in range(60)] + [None]
    ids = pa.concat_arrays([codec.encode(b) for b in row_blocks(pa.array(texts))]).to_pylist()
    assert ids == [library.encode(t or "", add_special_tokens=False).ids for t in texts]


@pytest.mark.parametrize("unit", ["ab", "=", " ", "\n", "'", "aaaa", "　", "the"])
def test_small_windows_give_the_same_ids(both, unit):
    codec, library = both
    text = unit * 3000 + "x"
    parts = codec.id_of[np.concatenate([*codec.stream(text.encode(), 64)])]
    assert parts.tolist() == library.encode(text, add_special_tokens=False).ids


def test_long_texts_go_through_the_transducer(both, monkeypatch):
    codec, library = both
    rng, seen = random.Random(6), []
    texts = [" ".join(rng.choices(PIECES, k=n)) for n in (9, 20_000, 3, 60_000)]
    monkeypatch.setattr(codec, "stream", lambda data, whole=codec.stream: seen.append(len(data)) or whole(data))
    ids = pa.concat_arrays([codec.encode(b) for b in row_blocks(pa.array(texts))]).to_pylist()
    assert ids == [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert sorted(seen) == sorted(len(t.encode()) for t in texts if len(t.encode()) > bpe.WINDOW)


def test_incomplete_characters_become_replacement_characters(both):
    codec, library = both
    ids = library.encode("漢", add_special_tokens=False).ids[:-1] + library.encode("a").ids
    assert bpe.decoder(bpe.default_file()).decode(np.array(ids)) == library.decode(ids, skip_special_tokens=False)


def test_odd_documents_round_trip(odd_documents):
    rows = bpe.decode(bpe.encode(odd_documents)).collect()
    texts = {r.doc_id: r.text or "" for r in odd_documents.collect()}
    assert len(rows) == 9 and all(r.decoded == texts[r.doc_id] for r in rows)
    assert sorted((r.doc_id, r.ids, r.decoded) for r in bpe.round_trip(odd_documents).collect()) == sorted((r.doc_id, r.ids, r.decoded) for r in rows)
