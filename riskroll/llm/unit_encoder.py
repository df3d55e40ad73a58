"""Byte-level BPE encoding of whole texts that encodes each distinct unit once.

A unit is a run of white space with the word after it.  Byte-level tokenizers
split texts before tokenising and never join characters across the point
where white space follows a word, so encoding the units apart gives the ids of
the whole text.  Corpora repeat their words, so most units come from a cache
and a text is put together by numpy.
"""

from __future__ import annotations

import os
from typing import NamedTuple

import numpy as np

from riskroll.llm.text_bytes import SPACE, SpanHasher, expand_ranges

#: Distinct units that a worker remembers before it starts anew.
CACHE_UNITS = 1_500_000
#: Distinct units handed to the tokenizer at a time.
ENCODE_UNITS = 20_000

_encoders: dict[tuple[str, bool], UnitEncoder] = {}


class Encoded(NamedTuple):
    ids: np.ndarray  #: uint32 ids of all texts, one text after the other
    counts: np.ndarray  #: ids of each text
    starts: np.ndarray | None  #: byte where each id's text starts in the buffer, with spans only
    ends: np.ndarray | None


def encoder(path: str, spans: bool = False) -> UnitEncoder:
    """This worker's encoder for the tokenizer file at ``path``."""
    if (path, spans) not in _encoders:
        _encoders[path, spans] = UnitEncoder(path, spans)
    return _encoders[path, spans]


def unit_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where units start: at each non-empty text, and at ASCII white space after a character that is none.

    Unicode's other white space joins runs with ASCII white space, so no unit
    starts after a character whose UTF-8 form begins like one of those.
    """
    space = SPACE[data]
    first = np.zeros(len(data), bool)
    first[1:] = space[1:] & ~space[:-1]
    wide = np.isin(data, np.array([0xE1, 0xE2, 0xE3], np.uint8))
    first[2:] &= data[:-2] != 0xC2
    first[3:] &= ~wide[:-3]
    first[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(first)


class UnitCache:
    """Ids of the distinct units seen so far, found by the units' hashes."""

    def __init__(self):
        self.keys = np.zeros(0, np.uint64)
        self.slots = np.zeros(0, np.int64)
        self.first = np.zeros(0, np.int64)
        self.length = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)
        self.inside = np.zeros((2, 0), np.uint32)

    def missing(self, keys: np.ndarray) -> np.ndarray:
        """Which of the sorted, distinct ``keys`` are not held; a full cache starts anew."""
        if len(self.keys) > CACHE_UNITS:
            self.__init__()
        at = np.searchsorted(self.keys, keys)
        new = np.ones(len(keys), bool)
        known = at < len(self.keys)
        new[known] = self.keys[at[known]] != keys[known]
        return new

    def learn(self, keys: np.ndarray, ids: np.ndarray, length: np.ndarray, inside: np.ndarray | None = None) -> None:
        """Add units by their sorted ``keys``, with their ids in a row."""
        first = len(self.ids) + np.cumsum(length) - length
        slots = len(self.first) + np.arange(len(keys))
        self.first, self.length = np.concatenate([self.first, first]), np.concatenate([self.length, length])
        self.ids = np.concatenate([self.ids, ids.astype(np.uint32)])
        if inside is not None:
            self.inside = np.concatenate([self.inside, inside], axis=1)
        at = np.searchsorted(self.keys, keys)
        self.keys, self.slots = np.insert(self.keys, at, keys), np.insert(self.slots, at, slots)

    def places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First index in ``ids`` and number of ids of each key."""
        slot = self.slots[np.searchsorted(self.keys, keys)] if len(keys) else np.zeros(0, np.int64)
        return self.first[slot], self.length[slot]


def counts_by_text(starts: np.ndarray, length: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Ids of each text, from the ids of each unit and where units and texts start."""
    before = np.concatenate([[0], np.cumsum(length)])
    return np.diff(before[np.searchsorted(starts, offsets)])


class UnitEncoder:
    """Encodes with a tokenizer file; ``spans`` also tells which bytes each id stands for."""

    def __init__(self, path: str, spans: bool):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.spans = spans
        self.cache = UnitCache()

    def _learn(self, keys: np.ndarray, units: list[str]) -> None:
        ids, lengths, inside = [], [], []
        encode = self.tokenizer.encode_batch if self.spans else self.tokenizer.encode_batch_fast
        for at in range(0, len(units), ENCODE_UNITS):
            part = units[at : at + ENCODE_UNITS]
            for unit, found in zip(part, encode(part, add_special_tokens=False), strict=True):
                ids.extend(found.ids)
                lengths.append(len(found.ids))
                if self.spans:
                    inside.extend(_byte_spans(unit, found.offsets))
        within = np.array(inside, np.uint32).reshape(-1, 2).T if self.spans else None
        self.cache.learn(keys, np.array(ids, np.uint32), np.array(lengths, np.int64), within)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> Encoded:
        """Ids of the texts between ``offsets`` of the UTF-8 bytes ``data``."""
        starts = unit_starts(data, offsets)
        ends = np.append(starts[1:], len(data))[: len(starts)]
        keys, first, unit = np.unique(SpanHasher(data)(starts, ends), return_index=True, return_inverse=True)
        new = self.cache.missing(keys)
        if new.any():
            raw = data.tobytes()
            spans = zip(starts[first[new]].tolist(), ends[first[new]].tolist(), strict=True)
            self._learn(keys[new], [raw[a:b].decode("utf-8", "replace") for a, b in spans])
        begin, length = (x[unit] for x in self.cache.places(keys))
        source = expand_ranges(begin, length)
        counts = counts_by_text(starts, length, offsets)
        if not self.spans:
            return Encoded(self.cache.ids[source], counts, None, None)
        begins, ends = self.cache.inside[:, source].astype(np.int64) + np.repeat(starts, length)
        return Encoded(self.cache.ids[source], counts, begins, ends)


def _byte_spans(unit: str, offsets: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Character offsets in ``unit`` as byte offsets."""
    if unit.isascii():
        return offsets
    at = np.concatenate([[0], np.cumsum([len(c.encode("utf-8", "replace")) for c in unit])]).tolist()
    return [(at[a], at[b]) for a, b in offsets]
