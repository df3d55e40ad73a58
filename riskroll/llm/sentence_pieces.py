"""SentencePiece encoding and decoding in batches of equal-length words.

For BPE models the best path through a word is the only one whose neighbours
are compatible: two pieces may stand side by side if merging their characters
in the model's order never joins anything across their border.  So a forward
pass as in Viterbi's algorithm finds it: for each end position it takes the
longest piece that is compatible with the best last piece before it, and keeps
a back-pointer.  All words of one length advance together; substring hashes
find pieces in the model's sorted keys.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskroll.llm.text_bytes import SpanHasher, chain, expand_ranges, mix_bits, text_slices
from riskroll.llm.unit_encoder import UnitCache, counts_by_text

#: The character that stands for a space in pieces.
GAP = 0x2581
#: Words of one length that advance together.
BATCH_WORDS = 50_000
#: Texts whose ids are turned back at a time.
DECODE_ROWS = 500
NEVER = np.iinfo(np.int64).max

_models: dict[str, PieceModel] = {}


def model(path: str) -> PieceModel:
    """This worker's copy of the model file at ``path``."""
    if path not in _models:
        _models[path] = PieceModel(path)
    return _models[path]


def _codes(characters: np.ndarray) -> np.ndarray:
    return mix_bits(characters.astype(np.uint64) + np.uint64(1))


class PieceModel:
    """Pieces of a BPE model with byte fallback, in the order in which merging makes them."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        reader = SentencePieceProcessor(model_file=path)
        ids = range(len(reader))
        special = [i for i in ids if reader.is_control(i) or reader.is_unknown(i) or reader.is_unused(i)]
        single = [i for i in ids if reader.is_byte(i)]
        plain = sorted(set(ids) - {*special, *single},
                       key=lambda i: (len(reader.id_to_piece(i)) > 1, -reader.get_score(i)))
        text = [reader.id_to_piece(i) for i in plain]
        self.longest = max(map(len, text))
        self.ids = np.array(plain)
        self.byte_ids = np.array(single)
        self.length = np.array([len(t) for t in text])
        letters = np.frombuffer("".join(text).encode("utf-32-le"), np.uint32)
        ends = np.cumsum(self.length)
        self.hash = SpanHasher(_codes(letters)).chained(ends - self.length, ends)
        self.sorted = np.argsort(self.hash)
        self.keys = self.hash[self.sorted]
        order = {t: i for i, t in enumerate(text)}
        self.parts = np.array([_last_merge(t, order) for t in text])

        shown = [b""] * len(reader)
        for i, t in zip(plain, text, strict=True):
            shown[i] = t.replace(chr(GAP), " ").encode()
        for value, i in enumerate(single):
            shown[i] = bytes([value])
        for i in special:
            shown[i] = " ⁇ ".encode() if reader.is_unknown(i) else b""
        self.shown_length = np.array([len(b) for b in shown])
        self.shown_first = np.cumsum(self.shown_length) - self.shown_length
        self.shown = np.frombuffer(b"".join(shown), np.uint8)
        self.cache = UnitCache()

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Merge order of the pieces with these hashes, -1 where there is none."""
        at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        return np.where(self.keys[at] == hashes, self.sorted[at], -1)

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging leaves the border between the pieces alone; -1 is a character without a piece.

        Undoes the merges of both pieces, latest first.  Whatever touches the
        border must not have been mergeable before the merge just undone.
        """
        fine = np.ones(len(left), bool)
        at = np.flatnonzero((left >= 0) & (right >= 0))
        left, right = left[at], right[at]
        limit = np.full(len(at), NEVER)
        while len(at):
            joined = self.find(chain(self.hash[left], self.length[left], self.hash[right]))
            broken = (joined >= 0) & (joined < limit)
            fine[at[broken]] = False
            # Of equal merges the left one comes first.
            undo_left = left > right
            whole = self.length[np.where(undo_left, left, right)] == 1
            limit = np.where(undo_left, left, right + 1)
            left, right = np.where(undo_left, self.parts[left, 1], left), np.where(undo_left, right, self.parts[right, 0])
            go_on = ~broken & ~whole
            at, left, right, limit = at[go_on], left[go_on], right[go_on], limit[go_on]
        return fine

    def segment(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Best last piece (merge order) and its length for each end position of words of one length.

        ``hashes`` has the running sums of a word in each row.
        """
        words, size = hashes.shape[0], hashes.shape[1] - 1
        inverse = SpanHasher(np.zeros(size, np.uint64)).powers[1]
        last, back = np.full((words, size + 1), -1), np.ones((words, size + 1), np.int64)
        for end in range(1, size + 1):
            open_ = np.arange(words)
            for length in range(min(end, self.longest), 0, -1):
                start = end - length
                piece = self.find((hashes[open_, end] - hashes[open_, start]) * inverse[start])
                fits = np.flatnonzero(piece >= 0)
                if start:
                    fits = fits[self.compatible(last[open_[fits], start], piece[fits])]
                last[open_[fits], end], back[open_[fits], end] = piece[fits], length
                open_ = np.delete(open_, fits)
                if not len(open_):
                    break
        return last, back

    def _learn(self, keys: np.ndarray, letters: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> None:
        """Encode the words at ``starts`` and remember them by their sorted ``keys``."""
        owner, place, found = [], [], []
        by_length = np.argsort(lengths, kind="stable")
        edges = np.flatnonzero(np.diff(lengths[by_length])) + 1
        for group in np.split(by_length, edges):
            for at in range(0, len(group), BATCH_WORDS):
                batch = group[at : at + BATCH_WORDS]
                size = int(lengths[batch[0]])
                word = letters[starts[batch][:, None] + np.arange(size)]
                powers = SpanHasher(np.zeros(size, np.uint64)).powers[0, :size]
                sums = np.zeros((len(batch), size + 1), np.uint64)
                np.cumsum(_codes(word) * powers, axis=1, out=sums[:, 1:])
                last, back = self.segment(sums)
                row, end = np.arange(len(batch)), np.full(len(batch), size)
                while len(row):
                    piece = last[row, end]
                    known = piece >= 0
                    owner.append(batch[row[known]])
                    place.append(end[known] * 8)
                    found.append(self.ids[piece[known]])
                    for r, e in zip(row[~known].tolist(), end[~known].tolist(), strict=True):
                        raw = chr(word[r, e - 1]).encode("utf-8", "replace")
                        owner.append(np.full(len(raw), batch[r]))
                        place.append(e * 8 + np.arange(len(raw)))
                        found.append(self.byte_ids[list(raw)])
                    end = end - back[row, end]
                    row, end = row[end > 0], end[end > 0]
        owner, place, found = map(np.concatenate, (owner, place, found))
        order = np.lexsort((place, owner))
        self.cache.learn(keys, found[order], np.bincount(owner, minlength=len(keys)))

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the number of each text's."""
        letters = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
        rows = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
        filled = np.diff(rows) > 0
        letters = np.insert(np.where(letters == ord(" "), GAP, letters), rows[:-1][filled], GAP)
        rows = rows + np.concatenate([[0], np.cumsum(filled)])
        gap = letters == GAP
        first = gap.copy()
        first[1:] &= ~gap[:-1]
        first[rows[:-1][filled]] = True
        starts = np.flatnonzero(first)
        ends = np.append(starts[1:], len(letters))[: len(starts)]
        keys, one, word = np.unique(SpanHasher(_codes(letters))(starts, ends), return_index=True, return_inverse=True)
        new = self.cache.missing(keys)
        if new.any():
            self._learn(keys[new], letters, starts[one[new]], (ends - starts)[one[new]])
        begin, length = (x[word] for x in self.cache.places(keys))
        return self.cache.ids[expand_ranges(begin, length)], counts_by_text(starts, length, rows)

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """Texts of the ids, of which ``counts`` go to each text."""
        length = self.shown_length[ids]
        raw = self.shown[expand_ranges(self.shown_first[ids], length)].tobytes()
        ends = np.concatenate([[0], np.cumsum(length)])[np.concatenate([[0], np.cumsum(counts)])].tolist()
        return [raw[a:b].removeprefix(b" ").decode("utf-8", "replace") for a, b in zip(ends, ends[1:], strict=False)]


def _last_merge(piece: str, order: dict[str, int]) -> tuple[int, int]:
    """The two pieces whose merge makes ``piece``; twice its own order for a character."""
    parts = list(piece)
    while len(parts) > 2:
        joined = [order.get(a + b, NEVER) for a, b in zip(parts, parts[1:], strict=False)]
        at = joined.index(min(joined))
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return order.get(parts[0], 0), order.get(parts[-1], 0)


def encode(docs: DataFrame, model_path: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with the column ``ids``: the piece ids of each ``text``, as the model's own library gives them.

    Null and empty texts give no ids.  A column of that name is replaced; all
    others stay as they are.  Every executor must be able to read the BPE model
    file at ``model_path``.
    """
    docs = docs.drop(ids)
    schema = T.StructType([*docs.schema.fields, T.StructField(ids, T.ArrayType(T.IntegerType()))])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = model(model_path)
        for batch in batches:
            for first, last, data, offsets in text_slices(batch.column(text)):
                found, counts = pieces.encode(data, offsets)
                ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(found.astype(np.int32)))
                part = batch.slice(first, last - first)
                yield pa.RecordBatch.from_arrays([*part.columns, lists], schema.names)

    return docs.mapInArrow(add, schema)


def decode(encoded: DataFrame, model_path: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """``encoded`` with the column ``text``: what the piece ids stand for; null ids give an empty text."""
    encoded = encoded.drop(text).withColumn(ids, F.coalesce(ids, F.array().cast("array<int>")))
    schema = T.StructType([*encoded.schema.fields, T.StructField(text, T.StringType())])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = model(model_path)
        for batch in batches:
            for at in range(0, batch.num_rows, DECODE_ROWS):
                part = batch.slice(at, DECODE_ROWS)
                lists = part.column(ids)
                texts = pieces.decode(lists.flatten().to_numpy(), lists.value_lengths().to_numpy())
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], schema.names)

    return encoded.mapInArrow(add, schema)
