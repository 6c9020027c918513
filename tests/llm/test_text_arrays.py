import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from civiclake.llm import textarrays

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.mark.parametrize("piece", [7, 1 << 18])
@given(texts=st.lists(st.one_of(st.none(), st.text("ab é\n\t", max_size=30)), max_size=8))
@settings(max_examples=60, deadline=None)
def test_segments_are_the_words_of_each_row(piece, texts):
    before, textarrays.PIECE_BYTES = textarrays.PIECE_BYTES, piece
    try:
        seen: dict[bytes, int] = {}
        for block in textarrays.row_blocks(pa.array(texts, pa.string()), 20):
            found = textarrays.segments(block.data, block.offsets)
            words = [bytes(block.data[a:b]) for a, b in zip(found.starts, found.ends)]
            assert words == [w.encode() for t in texts[block.first : block.last] for w in WORD.findall(t or "")]
            assert np.diff(found.bounds).tolist() == [len(WORD.findall(t or "")) for t in texts[block.first : block.last]]
            assert all(seen.setdefault(w, h) == h for w, h in zip(words, found.hashes.tolist()))
        assert len(set(seen.values())) == len(seen)
    finally:
        textarrays.PIECE_BYTES = before
