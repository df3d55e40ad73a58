"""Token encoders against their own libraries, on texts with odd characters made up for the test."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from riskroll.llm import sentence_pieces, token_counts, token_files
from riskroll.llm.text_bytes import text_slices
from riskroll.llm.unit_encoder import encoder

LETTERS = [*"abc eé ö\xa0　 \x85\x1c \n\n\t  .,'s12日本😀<|▁", "<|endoftext|>", "'re", "the ", "   ", "</s>", "<0x0A>", "tion"]


@pytest.fixture(scope="module")
def texts():
    choose = random.Random(4)
    return [None, "", " ", "a" * 90, "one  <|endoftext|>  two<|endoftext|> ", *["".join(choose.choices(LETTERS, k=choose.randint(1, 60))) for _ in range(3000)]]


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_units_give_the_ids_of_the_whole_text(texts):
    from tokenizers import Tokenizer

    path = tokenizer_file("byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    for first, last, data, offsets in text_slices(pa.array(texts), limit=10_000):
        found = encoder(path).encode(data, offsets)
        for ids, text in zip(np.split(found.ids, np.cumsum(found.counts)[:-1]), texts[first:last], strict=True):
            assert ids.tolist() == plain.encode(text or "", add_special_tokens=False).ids


def test_sentence_pieces_equal_the_library(texts):
    from sentencepiece import SentencePieceProcessor

    path = tokenizer_file("piece_bpe_32k.model")
    plain, model = SentencePieceProcessor(model_file=path), sentence_pieces.model(path)
    for first, last, data, offsets in text_slices(pa.array(texts), limit=10_000):
        ids, counts = model.encode(data, offsets)
        for found, text in zip(np.split(ids, np.cumsum(counts)[:-1]), texts[first:last], strict=True):
            assert found.tolist() == plain.encode(text or "")
        assert model.decode(ids, counts) == [(text or "").replace("▁", " ") for text in texts[first:last]]


def test_numbers_survive_packing():
    numbers = np.array([0, 1, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1], np.uint32)
    for n in range(len(numbers) + 1):
        assert token_files.unpack(*token_files.pack(numbers[:n]), n).tolist() == numbers[:n].tolist()


def test_corpus_files_keep_order_and_ids(spark, scratch):
    rows = [(5, "five five"), (1, None), (3, "three\n"), (3, "three\n"), (None, "no id"), (2, "")]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, n_tokens string")
    token_files.write_corpus(docs, f"{scratch}/corpus", tokenizer_file("byte_bpe_50k.json"), end_id=2)
    found = sorted(token_files.read_corpus(spark, f"{scratch}/corpus").collect(), key=lambda row: row["start"])
    assert [row["doc_id"] for row in found] == [None, 1, 2, 3, 3, 5]
    place = 0
    for row in found:
        assert (row["start"], row["checksum"]) == (place, zlib.crc32(row["ids"]))
        assert np.frombuffer(row["ids"], np.uint32)[-1] == 2
        place += row["n_tokens"]


@pytest.mark.parametrize("rule", token_counts.RULES)
def test_tokens_go_to_the_section_that_the_rule_names(rule):
    begins, ends = np.array([0, 2, 5, 6]), np.array([2, 5, 6, 12])
    sections = np.array([0, 3, 7])
    expected = {"start": [0, 0, 1, 1], "most": [0, 1, 1, 2]}[rule]
    assert token_counts.attribute(begins, ends, sections, rule).tolist() == expected


def test_section_counts_add_up(spark):
    docs = spark.createDataFrame([(1, "one two\nthree"), (2, None), (3, "\n\n")], "doc_id long, text string")
    path = tokenizer_file("byte_bpe_50k.json")
    rows = token_counts.count_by_section(docs, path).orderBy("doc_id", "section").collect()
    assert [(r["doc_id"], r["section"], r["n_bytes"]) for r in rows] == [(1, 0, 7), (1, 1, 6), (2, 0, 0), (3, 0, 1), (3, 1, 1)]
    assert sum(r["n_tokens"] for r in rows if r["doc_id"] == 1) == len(encoder(path).tokenizer.encode("one two\nthree").ids)
