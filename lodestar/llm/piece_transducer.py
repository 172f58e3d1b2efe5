"""Encoding and decoding with a subword model as a weighted finite-state transducer.

Three transducers are composed.  The first normalises: it marks spaces and
the start of the text.  The second maps stretches of characters to pieces;
its state is the piece just read, and an arc to the next piece costs nothing
if merging the two pieces' text by the model's scores gives exactly those
two again, and is barred (infinite cost) if not.  The third maps characters
that no piece holds to one piece per byte.  A text's encoding is the
cheapest path in the tropical semiring (costs are added along a path, the
least is taken over paths).  Exactly one path is not barred, and it is the
model's own merge order: a prefix of a text has one encoding, and the next
piece either fits its last one or not.
"""

from __future__ import annotations

import math
import os
import re
import zlib
from array import array
from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.context import table

SPACE = "▁"
#: Stretches remembered by a worker; the memory starts anew when it is full.
REMEMBERED = 900_000
_STRETCH = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
#: A longer stretch is not remembered.
_LONG = 64


class PieceTransducer(dict):
    """Piece ids of stretches (marked spaces and the characters up to the next one), as 32-bit integers.

    No piece holds a mark after another character, so stretches are encoded
    on their own, when first asked for.
    """

    def __init__(self, path: str):
        super().__init__()
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.pieces = [model.id_to_piece(i) for i in range(len(model))]
        self.bytes = {int(p[3:5], 16): i for i, p in enumerate(self.pieces) if model.is_byte(i)}
        plain = [i for i in range(len(model)) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self.ids = {self.pieces[i]: i for i in plain}
        self.scores = {self.pieces[i]: model.get_score(i) for i in plain}
        # For each two neighbouring characters of a piece, the lengths of the pieces that can end with them.
        self._lengths = {p[i - 2:i]: {1} for p in self.ids for i in range(2, len(p) + 1)}
        for p in self.ids:
            if len(p) > 1:
                self._lengths[p[-2:]].add(len(p))
        self._lengths = {pair: sorted(lengths, reverse=True) for pair, lengths in self._lengths.items()}
        self.outputs = [p.replace(SPACE, " ").encode() for p in self.pieces]
        for value, i in self.bytes.items():
            self.outputs[i] = bytes([value])
        self._fits: dict[tuple[str, str], bool] = {}
        self._edges: dict[tuple[str, int], list[tuple[str, float, float]]] = {}

    def _parts(self, piece: str) -> tuple[str, str] | None:
        """The two parts that the last merge of a piece joins; none for a character or a piece that merges never reach.

        Neighbours are joined into the piece of highest score, leftmost first.
        """
        parts = list(piece)
        while len(parts) > 2:
            score, at = max((self.scores.get(a + b, -math.inf), -i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if score == -math.inf:
                return None
            parts[-at:2 - at] = ["".join(parts[-at:2 - at])]
        return tuple(parts) if len(parts) == 2 else None

    def _edge(self, piece: str, side: int) -> list[tuple[str, float, float]]:
        """What stood at one side (0: left, 1: right) of a piece while it was merged, latest first.

        Each part comes with the scores at which it was made and used up;
        scores fall as merging goes on.
        """
        if (piece, side) not in self._edges:
            parts = self._parts(piece)
            made = self.scores[piece] if parts else math.inf
            earlier = [(part, born, max(used, made)) for part, born, used in self._edge(parts[side], side)] if parts else []
            self._edges[piece, side] = [(piece, made, -math.inf), *earlier]
        return self._edges[piece, side]

    def _arc(self, before: str, piece: str) -> bool:
        """Whether the arc from the state ``before`` over ``piece`` is open: nothing merges across their border.

        Two parts that meet there merge if their union scores higher than
        what next uses up either.  Of equal scores the left one goes first.
        """
        if len(self._fits) >= REMEMBERED:
            self._fits.clear()
        if not before:
            fits = len(piece) == 1 or self._parts(piece) is not None
        else:
            fits = not any(
                min(born, born_too) > max(used, used_too) and (union := self.scores.get(part + other, -math.inf)) > used
                and union >= used_too and union > -math.inf
                for part, born, used in self._edge(before, 1) for other, born_too, used_too in self._edge(piece, 0))
        self._fits[before, piece] = fits
        return fits

    def _path(self, text: str) -> list[int]:
        """The one open path over characters that all are pieces."""
        last = ["", text[0]]  # the piece that the path to each position ends with
        ids, fits = self.ids, self._fits
        for stop in range(2, len(text) + 1):
            for length in self._lengths[text[stop - 2:stop]]:
                if length <= stop and (piece := text[stop - length:stop]) in ids:
                    arc = (last[stop - length], piece)
                    if fits[arc] if arc in fits else self._arc(*arc):
                        last.append(piece)
                        break
        found, at = [], len(text)
        while at:
            found.append(self.ids[last[at]])
            at -= len(last[at])
        return found[::-1]

    def __missing__(self, stretch: str) -> bytes:
        # Two characters that stand together in no piece have a border between them.
        cuts = [0, *(i for i in range(1, len(stretch)) if stretch[i - 1:i + 1] not in self._lengths), len(stretch)]
        if len(cuts) > 2:
            found = b"".join([self[stretch[a:b]] for a, b in zip(cuts, cuts[1:])])
        elif stretch in self.ids or len(stretch) > 1:
            found = array("i", self._path(stretch)).tobytes()
        else:  # byte fallback
            found = array("i", [self.bytes[b] for b in stretch.encode()]).tobytes()
        if len(stretch) <= _LONG:
            if len(self) >= REMEMBERED:
                self.clear()
            self[stretch] = found
        return found

    def encode(self, text: str) -> bytes:
        if not text:
            return b""
        marked = SPACE + text.replace(" ", SPACE)
        return b"".join(map(self.__getitem__, _STRETCH.findall(marked)))

    def decode(self, ids) -> str:
        """The text of piece ids, without the mark at its start; broken byte sequences become U+FFFD."""
        return b"".join(map(self.outputs.__getitem__, ids)).decode(errors="replace").removeprefix(" ")


@lru_cache(maxsize=2)
def _transducer(path: str | None) -> PieceTransducer:
    return PieceTransducer(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def encode_pieces(text: str | Column, model: str | None = None) -> Column:
    """Piece ids of a text column; none for null and empty texts.

    ``model`` is the path of a byte-pair model with byte fallback and no
    normalisation but that of spaces; by default piece_bpe_32k.model in the
    folder that each worker's TOKENIZER_DIR names.
    """
    def of(texts: pa.Array) -> pa.Array:
        transducer = _transducer(model)
        found = [transducer.encode(t or "") for t in texts.to_pylist()]
        ends = array("i", [0])
        for f in found:
            ends.append(ends[-1] + len(f) // 4)
        offsets = pa.Array.from_buffers(pa.int32(), len(ends), [None, pa.py_buffer(ends)])
        joined = b"".join(found)
        return pa.ListArray.from_arrays(offsets, pa.Array.from_buffers(pa.int32(), len(joined) // 4, [None, pa.py_buffer(joined)]))

    return F.arrow_udf(of, "array<int>")(text)


def decode_pieces(ids: str | Column, model: str | None = None) -> Column:
    """The text of a column of piece ids; null for null."""
    def of(lists: pa.Array) -> pa.Array:
        transducer = _transducer(model)
        return pa.array([None if i is None else transducer.decode(i) for i in lists.to_pylist()], pa.string())

    return F.arrow_udf(of, "string")(ids)


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of pieces, a checksum of their ids, and whether they decode to the same text."""
    def coded(texts: pa.Array) -> pa.Array:
        transducer = _transducer(None)
        found = []
        for text in texts.to_pylist():
            ids = transducer.encode(text or "")
            found.append({"n_pieces": len(ids) // 4, "ids_crc32": zlib.crc32(ids),
                          "round_trip": transducer.decode(memoryview(ids).cast("i")) == (text or "")})
        return pa.array(found, pa.struct([("n_pieces", pa.int64()), ("ids_crc32", pa.int64()), ("round_trip", pa.bool_())]))

    pieces = F.arrow_udf(coded, "struct<n_pieces long, ids_crc32 long, round_trip boolean>")("text")
    return table(spark, tables_dir, "documents").select("doc_id", pieces.alias("pieces")).select("doc_id", "pieces.*")
