"""Words of many texts at once, cut in Arrow buffers instead of one text after the other."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b" \t\n\v\f\r"
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def text_runs(texts: pa.Array, max_bytes: int = 4_000_000) -> Iterator[tuple[int, int]]:
    """Start and number of consecutive texts that hold at most ``max_bytes`` together, or of one longer text."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    ends, start = np.cumsum(sizes), 0
    while start < len(sizes):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
        yield start, stop - start
        start = stop


def cut_words(texts: pa.Array, blanks: bytes = WHITE_SPACE, breaks: bytes = b"") -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All words of ``texts`` in order, with A-Z in lower case; the text that each is from; and its piece.

    Words end at the ASCII characters of ``blanks`` and ``breaks``.  The
    latter also end a piece, as the end of a text does.  Piece numbers only
    tell neighbouring words apart.  A null text has no words.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    edges = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or edges[0] == edges[-1]:
        return pa.array([], pa.string()), np.empty(0, np.int64), np.empty(0, np.int64)
    chars = _LOWER[np.frombuffer(texts.buffers()[2], np.uint8)[edges[0]:edges[-1]]]
    edges = edges - edges[0]
    inside = np.ones(256, bool)
    inside[list(blanks + breaks)] = False
    inside = inside[chars]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    filled = np.flatnonzero(np.diff(edges))
    first[edges[filled]] = inside[edges[filled]]
    last[edges[filled + 1] - 1] = inside[edges[filled + 1] - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    offsets = np.concatenate(([0], np.cumsum(ends - starts))).astype(np.int32)
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(chars[inside]))
    owner = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(starts, edges)))
    piece = owner
    if breaks:
        is_break = np.zeros(256, bool)
        is_break[list(breaks)] = True
        piece = owner + np.searchsorted(np.flatnonzero(is_break[chars]), starts)
    return words, owner, piece
