"""Training sequences packed from tokenised examples by vector bin packing.

A sequence has three limits at once: its tokens, its segments (pieces of
examples) and its loss-bearing tokens.  An example asks for some of each, so it
is a vector, and so is the room that a sequence has left.  The sequence being
filled takes the example whose vector has the largest dot product with its
room, both as shares of the limits: examples that use what is plentiful go
first, and short ones fill the gaps beside long ones.

Each task packs the examples of its own partition from a pool of bounded size,
so nothing is shuffled and a partition of any length needs the same memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskroll.llm.token_files import row_ids

#: Examples among which a sequence chooses.
POOL = 1024
_COLUMNS = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]


class Limits(NamedTuple):
    """What one sequence holds at most."""

    tokens: int = 1024
    segments: int = 128
    loss_tokens: int = 1024


class Piece(NamedTuple):
    row: object  #: whatever names the example
    start: int  #: tokens of the example before this piece
    ids: np.ndarray


class Packer:
    """Fills one sequence after the other from a pool of examples.

    With ``cut`` an example may be split to fill a sequence, and a sequence that
    cannot be filled ends at a power of two, a length that needs no padding.
    Without it, only examples that exceed a limit by themselves are split.
    """

    def __init__(self, limits: Limits, cut: bool = True, pool: int = POOL):
        self.limits, self.cut, self.size = np.array(limits, np.int64), cut, pool
        slots = pool + limits.segments  # so many pieces can return from a sequence that is shortened
        self.pieces: list[Piece | None] = [None] * slots
        self.prompt = np.zeros(slots, np.int64)  # tokens ahead of the first loss-bearing one
        self.needs = np.zeros((slots, 3), np.int64)  # tokens, segments, loss-bearing tokens; zeros where free
        self.free = list(range(slots))

    def add(self, row: object, ids: np.ndarray, loss_from: int = 0) -> Iterator[list[Piece]]:
        """Take an example in; yields the sequences that it fills alone and those that had to be filled to make room."""
        start, prompt, whole = 0, max(0, loss_from), int(self.limits[0])
        while len(ids) - start >= whole and prompt + self.limits[2] >= whole:
            yield [Piece(row, start, ids[start : start + whole])]
            start, prompt = start + whole, max(0, prompt - whole)
        while len(self.pieces) - len(self.free) >= self.size:
            yield self.fill()
        self._put(Piece(row, start, ids[start:]), prompt)

    def finish(self) -> Iterator[list[Piece]]:
        """The sequences of all examples still in the pool."""
        while len(self.free) < len(self.pieces):
            yield self.fill()

    def _put(self, piece: Piece, prompt: int) -> None:
        if len(piece.ids):
            at = self.free.pop()
            self.pieces[at], self.prompt[at] = piece, prompt
            self.needs[at] = len(piece.ids), 1, max(0, len(piece.ids) - prompt)

    def _take(self, at: int, tokens: int) -> tuple[Piece, int]:
        """The first ``tokens`` of an example and their prompt; the rest stays in the pool."""
        piece, prompt = self.pieces[at], int(self.prompt[at])
        self.pieces[at], self.needs[at] = None, 0
        self.free.append(at)
        self._put(Piece(piece.row, piece.start + tokens, piece.ids[tokens:]), max(0, prompt - tokens))
        return Piece(piece.row, piece.start, piece.ids[:tokens]), min(prompt, tokens)

    def _next(self, room: np.ndarray) -> tuple[int, int] | None:
        """Which example goes next, and how many of its tokens."""
        used = self.needs[:, 0] > 0
        fits = used & (self.needs <= room).all(axis=1)
        value = self.needs @ (room / self.limits**2)
        if fits.any():
            at = int(np.argmax(np.where(fits, value, -1.0)))
            return at, int(self.needs[at, 0])
        if room[1] == 0 or not used.any():
            return None
        possible = np.minimum(room[0], self.prompt + room[2]) * used
        if not self.cut:
            possible[(self.needs <= self.limits).all(axis=1) | (room < self.limits).any()] = 0
        at = int(np.argmax(np.where(possible > 0, value, -1.0)))
        return (at, int(possible[at])) if possible[at] > 0 else None

    def fill(self) -> list[Piece]:
        """One sequence."""
        room = self.limits.copy()
        taken: list[tuple[Piece, int]] = []
        while room[0] > 0 and (choice := self._next(room)) is not None:
            piece, prompt = self._take(*choice)
            room -= (len(piece.ids), 1, len(piece.ids) - prompt)
            taken.append((piece, prompt))
        length = int(self.limits[0] - room[0])
        if self.cut and room[0] > 0:
            self._shorten(taken, length - (1 << (length.bit_length() - 1)))
        return [piece for piece, _ in taken]

    def _shorten(self, taken: list[tuple[Piece, int]], surplus: int) -> None:
        """Return the last ``surplus`` tokens to the pool."""
        while surplus > 0:
            piece, prompt = taken.pop()
            keep = max(0, len(piece.ids) - surplus)
            surplus -= len(piece.ids) - keep
            if keep:
                taken.append((Piece(piece.row, piece.start, piece.ids[:keep]), min(prompt, keep)))
            self._put(Piece(piece.row, piece.start + keep, piece.ids[keep:]), max(0, prompt - keep))


def pack(examples: DataFrame, limits: Limits = Limits(), cut: bool = True) -> DataFrame:
    """Pack ``examples`` (doc_id, wide, ids as ``token_files.encode`` gives them, loss_from) into sequences.

    Tokens from number ``loss_from`` on (null: 0) bear loss; those before it are
    the prompt.  Returns one row per piece: ``doc_id``, ``start`` (tokens of the
    example before it), ``length``, ``doc_tokens`` (of the whole example),
    ``sequence_id``, ``offset`` in the sequence and ``ids`` (little-endian
    unsigned 32-bit numbers).  Every token is in exactly one piece.  Rows are
    examples of their own, whatever their ids; one without tokens has no piece.
    """

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, made, part = Packer(limits, cut), 0, 0

        def rows(sequences: Iterator[list[Piece]]) -> Iterator[tuple]:
            nonlocal made
            for pieces in sequences:
                offset = 0
                for (doc_id, tokens), start, ids in pieces:
                    yield doc_id, start, len(ids), tokens, (part << 33) + made, offset, ids.astype("<u4").tobytes()
                    offset += len(ids)
                made += 1

        def batch_of(found: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*found, strict=True)) or [()] * len(_COLUMNS)
            types = [pa.int64()] * (len(_COLUMNS) - 1) + [pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], _COLUMNS)

        for batch in batches:
            found = []
            columns = [batch.column(name).to_pylist() for name in ("doc_id", "loss_from", "part")]
            for doc_id, loss_from, part, ids in zip(*columns, row_ids(batch), strict=True):
                found.extend(rows(packer.add((doc_id, len(ids)), ids, loss_from or 0)))
            yield batch_of(found)
        yield batch_of(list(rows(packer.finish())))

    given = examples.select("doc_id", "wide", "ids", F.col("loss_from").cast("long"), F.spark_partition_id().alias("part"))
    return given.mapInArrow(place, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")
