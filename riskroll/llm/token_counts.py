"""Token counts by section of each document, from one encoding of the whole text.

The text is encoded once, and each token's span of characters is joined to the
section that holds it, so the sections' counts add up to the document's count.
A token that crosses a border goes by an explicit rule.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskroll.llm.text_bytes import text_slices
from riskroll.llm.unit_encoder import encoder

#: ``start``: the section of the token's first byte; ``most``: the one with most of its bytes, the earlier of equals.
RULES = ("start", "most")
NEW_LINE = 10


def line_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where sections start when each line, with the line break before it, is one."""
    first = data == NEW_LINE
    first[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(first)


def attribute(begins: np.ndarray, ends: np.ndarray, sections: np.ndarray, rule: str) -> np.ndarray:
    """Index of the section of each token; ``sections`` holds sorted starts, each section ends where the next starts."""
    at = np.searchsorted(sections, begins, "right") - 1
    if rule == "start":
        return at
    last = np.searchsorted(sections, np.maximum(ends - 1, begins), "right") - 1
    best, most = at.copy(), np.zeros(len(at), np.int64)
    borders = np.append(sections, np.iinfo(np.int64).max)
    crossing = np.flatnonzero(last > at)
    for step in range(int((last - at).max(initial=0)) + 1):
        on = crossing[at[crossing] + step <= last[crossing]]
        section = at[on] + step
        held = np.minimum(ends[on], borders[section + 1]) - np.maximum(begins[on], borders[section])
        better = held > most[on]
        best[on[better]], most[on[better]] = section[better], held[better]
    return best


def count_by_section(docs: DataFrame, tokenizer_path: str, rule: str = "most") -> DataFrame:
    """Tokens of every section of every text in ``docs`` (doc_id, text).

    Sections are lines; ``section`` counts them from 0 within a document, and
    ``n_bytes`` is the section's length in UTF-8.  Every row has at least
    section 0, with no tokens if the text is null or empty.  Repeated rows are
    counted each; other columns are ignored.  ``tokenizer_path`` names a
    byte-level BPE file of the tokenizers library that every executor can read.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_path, spans=True).encode
        for batch in batches:
            for first, last, data, offsets in text_slices(batch.column("text")):
                found = encode(data, offsets)
                starts = line_starts(data, offsets)
                held = np.bincount(attribute(found.starts, found.ends, starts, rule), minlength=len(starts))
                sizes = np.diff(np.append(starts, len(data)))
                per_row = np.diff(np.searchsorted(starts, offsets))
                # A text without bytes has no section of its own yet: it gets an empty one.
                before = np.repeat(np.cumsum(per_row) - per_row, per_row == 0)
                held, sizes = np.insert(held, before, 0), np.insert(sizes, before, 0)
                per_row = np.maximum(per_row, 1)
                row = np.repeat(np.arange(last - first), per_row)
                section = np.arange(len(row)) - np.repeat(np.cumsum(per_row) - per_row, per_row)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[first:last].take(pa.array(row)), pa.array(section, pa.int64()),
                     pa.array(sizes, pa.int64()), pa.array(held, pa.int64())],
                    ["doc_id", "section", "n_bytes", "n_tokens"])

    return docs.selectExpr("CAST(doc_id AS BIGINT) AS doc_id", "text").mapInArrow(
        count, "doc_id long, section long, n_bytes long, n_tokens long")
