"""Language identification by compression.

Each language has a dictionary of raw text.  Text compresses best with the
dictionary of its own language, since the dictionary already holds its words
and endings.  A text is compressed piece by piece, each piece afresh, so that
the dictionary counts along the whole text; the language with the fewest bytes
wins, and the text is rejected when the runner-up needs hardly more.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Result for texts without any letter.
UNDETERMINED = "und"
#: Labelled documents that make a language's dictionary, and characters taken from each.
DICTIONARY_DOCS, DICTIONARY_CHARS = 256, 512
#: Bytes compressed at a time, and the compression level.
PIECE_BYTES, LEVEL = 2048, 3
#: Texts are rejected when the runner-up needs less than this share more bytes.  Sizes are whole bytes, so the true
#: margin may be up to a byte wider than the one seen; a text goes only if even that is too narrow.
MIN_MARGIN = 0.002

LETTERS = re.compile(r"[^\W\d_]+")


def words_only(text: str) -> str:
    """``text`` in lower case, with one space for whatever stands between letters."""
    return " ".join(LETTERS.findall(text.lower()))


def learn_dictionaries(labelled: DataFrame) -> dict[str, bytes]:
    """A dictionary for each non-null ``lang`` of ``labelled`` (doc_id, text, lang).

    A bounded sample is enough: per language the ``DICTIONARY_DOCS`` documents
    with the smallest hashes, and from each a passage of ``DICTIONARY_CHARS``
    characters at a place that its hash chooses.
    """
    order = F.xxhash64("doc_id", "text")
    room = F.greatest(F.length("text") - DICTIONARY_CHARS, F.lit(0)) + 1
    passages = labelled.where("lang IS NOT NULL AND text IS NOT NULL AND lang != ''").select(
        "lang", order.alias("order"),
        F.substring("text", F.pmod(F.hash("doc_id", "text"), room) + 1, F.lit(DICTIONARY_CHARS)).alias("passage"))
    first = F.row_number().over(Window.partitionBy("lang").orderBy("order", "passage"))
    rows = passages.withColumn("n", first).where(F.col("n") <= DICTIONARY_DOCS).orderBy("lang", "n").collect()
    found: dict[str, list[str]] = {}
    for row in rows:
        found.setdefault(row["lang"], []).append(row["passage"])
    return {lang: words_only("\n".join(passages)).encode() for lang, passages in found.items()}


class LanguageSizer:
    """Compressed sizes of texts under each language's dictionary."""

    def __init__(self, dictionaries: list[bytes]):
        import zstandard as zstd

        options = zstd.ZstdCompressionParameters.from_level(
            LEVEL, write_content_size=False, write_checksum=False, write_dict_id=False)
        self.compressors = []
        for raw in dictionaries:
            prepared = zstd.ZstdCompressionDict(raw, dict_type=zstd.DICT_TYPE_RAWCONTENT)
            prepared.precompute_compress(compression_params=options)
            self.compressors.append(zstd.ZstdCompressor(dict_data=prepared, compression_params=options))

    def __call__(self, text: str) -> np.ndarray:
        raw = words_only(text).encode("utf-8", "replace")
        pieces = [raw[at : at + PIECE_BYTES] for at in range(0, len(raw), PIECE_BYTES)]
        return np.array([sum(len(c.compress(piece)) for piece in pieces) for c in self.compressors])


def identify(docs: DataFrame, dictionaries: dict[str, bytes], text: str = "text", out: str = "language") -> DataFrame:
    """``docs`` with the column ``out``: a struct of ``lang``, ``score`` (0 to 1) and ``rejected`` for each ``text``.

    The whole text is read.  Null texts, texts without a letter and all texts
    when there are no dictionaries get ``und`` with score 0 and are rejected.
    Equal sizes go to the first language in alphabetical order.  A column named
    ``out`` is replaced; all others stay as they are.
    """
    docs = docs.drop(out)
    langs = sorted(dictionaries)
    result = T.StructType().add("lang", T.StringType()).add("score", T.DoubleType()).add("rejected", T.BooleanType())
    schema = T.StructType([*docs.schema.fields, T.StructField(out, result)])

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes_of = LanguageSizer([dictionaries[lang] for lang in langs])

        def one(text: str | None) -> dict:
            if not langs or not any(map(str.isalpha, text or "")):
                return {"lang": UNDETERMINED, "score": 0.0, "rejected": True}
            sizes = sizes_of(text)
            best = int(sizes.argmin())
            more = np.delete(sizes, best) - sizes[best]
            narrow = len(more) > 0 and more.min() + 1 <= MIN_MARGIN * sizes[best]
            score = 1 / (1 + sum(math.exp(-min(x, 99) / 2) for x in more.tolist()))
            return {"lang": langs[best], "score": score, "rejected": bool(narrow)}

        kind = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("rejected", pa.bool_())])
        for batch in batches:
            found = pa.array([one(value.as_py()) for value in batch.column(text)], kind)
            yield pa.RecordBatch.from_arrays([*batch.columns, found], schema.names)

    return docs.mapInArrow(decide, schema)
