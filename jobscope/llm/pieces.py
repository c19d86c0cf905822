"""SentencePiece ids of texts, and texts of ids, with a given BPE model file.

Encoding composes the text with a weighted transducer. The normaliser turns each
space into the mark ``▁`` and puts one before the text; the pieces of the model
are paths that emit an id; a character outside the vocabulary emits the ids of
its bytes. A path's state is its last piece. An arc from one piece to the next
weighs nothing if BPE would leave the two side by side, and infinitely much if
it would join characters across their border. Under these weights exactly one
path has a finite weight, which is the BPE encoding: merging never crosses the
border of two pieces unless it does so for these two alone. The shortest path is
found from left to right; only one state is alive at each position.

No piece has a mark behind another character, so texts split before each run of
marks, and each distinct stretch is encoded once per worker.
"""

from __future__ import annotations

import math
import os
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from jobscope.llm.arrowtext import in_slices

MARK = "▁"
#: Encoded stretches, and arcs between pieces, that a worker remembers at most.
REMEMBERED, REMEMBERED_ARCS = 400_000, 1_000_000


def default_model() -> str:
    """``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class PieceTransducer:
    """The compiled normaliser, pieces and byte fallback of one model."""

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        rules, kinds = proto.normalizer_spec, sentencepiece_model_pb2.ModelProto.SentencePiece
        if proto.trainer_spec.model_type != proto.trainer_spec.BPE or not proto.trainer_spec.byte_fallback:
            raise ValueError("only BPE models with byte fallback are supported")
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.escape_whitespaces:
            raise ValueError("only models that keep every character are supported")
        self.prefix = " " if rules.add_dummy_prefix else ""
        self.ids, self.rank, self.output = {}, {}, {}
        spelled = [0] * 256
        for i, piece in enumerate(proto.pieces):
            if piece.type == kinds.BYTE:
                spelled[int(piece.piece[1:-1], 16)] = i
                self.output[i] = bytes([int(piece.piece[1:-1], 16)])
            elif piece.type == kinds.NORMAL:
                self.ids[piece.piece] = i
                self.rank[piece.piece] = -piece.score
                self.output[i] = piece.piece.replace(MARK, " ").encode()
            else:
                self.output[i] = b""
        if any(MARK in piece.lstrip(MARK) for piece in self.ids):
            raise ValueError("a piece of the model spans two words")
        self.arcs: dict[tuple[str, str], bool] = {}
        self.halves: dict[str, tuple[str, str]] = {}
        for piece in sorted(self.ids, key=len):
            if len(piece) > 1:
                self._split(piece)
        # The next shorter piece that begins each piece, and the longest one that
        # begins each beginning of a piece.
        self.shorter: dict[str, str] = {}
        self.prefixes: dict[str, str] = {}
        for piece in filter(self._formed, sorted(self.ids, key=len)):
            begins = [piece[:n] for n in range(1, len(piece)) if piece[:n] in self.shorter]
            self.shorter[piece] = begins[-1] if begins else ""
        for piece in self.shorter:
            longest = ""
            for n in range(1, len(piece) + 1):
                longest = piece[:n] if piece[:n] in self.shorter else longest
                self.prefixes[piece[:n]] = longest
        self.packed = {piece: array("i", [i]).tobytes() for piece, i in self.ids.items()}
        self.spelled = [array("i", [i]).tobytes() for i in spelled]
        self.known = _Stretches(self)

    def _split(self, piece: str) -> None:
        """Remember the two pieces whose joining makes ``piece``."""
        for cut in range(1, len(piece)):
            left, right = piece[:cut], piece[cut:]
            if self._formed(left) and self._formed(right) and self._stay_apart(left, right, piece):
                self.halves[piece] = left, right
                return

    def _formed(self, piece: str) -> bool:
        return piece in self.halves or len(piece) == 1 and piece in self.ids

    def _stay_apart(self, left: str, right: str, final: str = "") -> bool:
        """Whether joining characters of ``left + right`` ends with these two pieces.

        Goes back in time: undo the later of the two joins at the border, and see
        if what touched there would have been joined first. Equal scores join
        from left to right. ``final`` is allowed as the very last join.
        """
        left_gone = right_gone = math.inf
        while True:
            both = left + right
            if both in self.rank and both != final and self.rank[both] < left_gone and self.rank[both] <= right_gone:
                return False
            made_left = self.rank[left] if left in self.halves else -1.0
            made_right = self.rank[right] if right in self.halves else -1.0
            if made_left < 0 and made_right < 0:
                return True
            if made_left > made_right:
                left_gone, left = made_left, self.halves[left][1]
            else:
                right_gone, right = made_right, self.halves[right][0]

    def _longest(self, stretch: str, start: int) -> str:
        """The longest piece that begins at ``start``, or a character without a piece."""
        prefixes, end = self.prefixes, start + 2
        while end <= len(stretch) and stretch[start:end] in prefixes:
            end += 1
        return prefixes.get(stretch[start : end - 1]) or stretch[start]

    def _open(self, last: str, piece: str) -> bool:
        """Whether the arc from ``last`` to ``piece`` has a finite weight."""
        known = last in self.shorter and piece in self.shorter
        if len(self.arcs) >= REMEMBERED_ARCS:
            self.arcs.clear()
        weightless = self.arcs[last, piece] = not known or self._stay_apart(last, piece)
        return weightless

    def shortest_path(self, stretch: str) -> list[str]:
        """The pieces along the one path of finite weight through a stretch of text.

        Long pieces are tried first. A position that leads nowhere is closed for
        good, since it has only one state. A character without a piece stands for
        itself.
        """
        shorter, arcs, size = self.shorter, self.arcs, len(stretch)
        path, at, last, closed = [], 0, "", set()
        piece = self._longest(stretch, 0)
        while True:
            while piece:
                free = arcs.get((last, piece))
                if (self._open(last, piece) if free is None else free) and at + len(piece) not in closed:
                    break
                piece = shorter.get(piece, "")
            if piece:
                path.append(piece)
                at += len(piece)
                if at == size:
                    return path
                last, piece = piece, self._longest(stretch, at)
            else:
                closed.add(at)
                undone = path.pop()
                at -= len(undone)
                last, piece = path[-1] if path else "", shorter.get(undone, "")

    def packed_id(self, piece: str) -> bytes:
        """The id of a piece, or those of the bytes of a character without one."""
        return self.packed.get(piece) or b"".join(self.spelled[b] for b in piece.encode())

    def encode(self, text: str) -> bytes:
        """Ids as packed 32-bit numbers."""
        if not text:
            return b""
        marked = (self.prefix + text).replace(" ", MARK)
        # A stretch is a run of marks and what follows up to the next mark.
        parts = marked.split(MARK)
        out, marks = [self.known[parts[0]]] if parts[0] else [], 0
        if "" not in parts[1:]:
            return b"".join(out + [self.known[MARK + p] for p in parts[1:]])
        for part in parts[1:]:
            marks += 1
            if part:
                out.append(self.known[MARK * marks + part])
                marks = 0
        if marks:
            out.append(self.known[MARK * marks])
        return b"".join(out)

    def decode(self, ids: list[int]) -> str:
        text = b"".join(map(self.output.__getitem__, ids)).decode("utf-8", "replace")
        return text[len(self.prefix) :] if text.startswith(self.prefix) else text


class _Stretches(dict):
    """Encoded stretches, filled on demand and emptied when full."""

    def __init__(self, transducer: PieceTransducer):
        self.transducer = transducer

    def __missing__(self, stretch: str) -> bytes:
        ids = b"".join(map(self.transducer.packed_id, self.transducer.shortest_path(stretch)))
        if len(self) >= REMEMBERED:
            self.clear()
        if len(stretch) <= 64:
            self[stretch] = ids
        return ids


@lru_cache(maxsize=2)
def transducer_of(model: bytes) -> PieceTransducer:
    return PieceTransducer(model)


def _model_bytes(model: str | None) -> bytes:
    with open(model or default_model(), "rb") as file:
        return file.read()


def _encoded(transducer: PieceTransducer, texts: pa.Array) -> pa.Array:
    packed = [transducer.encode(t or "") for t in texts.to_pylist()]
    ends = np.cumsum([0] + [len(p) // 4 for p in packed]).astype(np.int32)
    ids = pa.array(np.frombuffer(b"".join(packed), np.int32))
    return pa.ListArray.from_arrays(pa.array(ends), ids, mask=texts.is_null())


def encode_pieces(text: Column | str, model: str | None = None) -> Column:
    """Ids of each text as an array of int; null for null, empty for empty text."""
    proto = _model_bytes(model)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        transducer = transducer_of(proto)
        return in_slices(lambda part: _encoded(transducer, part), texts)

    return encode(text)


def encode_and_check(text: Column | str, model: str | None = None) -> Column:
    """A struct of the ids of each text (``piece_ids``) and whether they decode to it (``round_trip``)."""
    proto = _model_bytes(model)

    @F.arrow_udf("piece_ids array<int>, round_trip boolean")
    def both(texts: pa.Array) -> pa.Array:
        transducer = transducer_of(proto)

        def checked(part: pa.Array) -> pa.Array:
            ids = _encoded(transducer, part)
            same = [t == (None if i is None else transducer.decode(i)) for t, i in zip(part.to_pylist(), ids.to_pylist())]
            return pa.StructArray.from_arrays([ids, pa.array(same, pa.bool_())], ["piece_ids", "round_trip"])

        return in_slices(checked, texts)

    return both(text)


def decode_pieces(ids: Column | str, model: str | None = None) -> Column:
    """The text of each array of ids; null for null.

    Null ids are left out. An id that the model lacks raises an error.
    """
    proto = _model_bytes(model)

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        transducer = transducer_of(proto)
        return pa.array([None if r is None else transducer.decode(r) for r in rows.to_pylist()], pa.string())

    return decode(F.filter(ids, F.isnotnull))
