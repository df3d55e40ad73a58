import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskroll.llm import token_files
from riskroll.llm.packing import Limits, Packer, pack


def packed(lengths, limits, cut=True, loss_from=None, pool=8):
    packer = Packer(limits, cut, pool)
    sequences = []
    for row, n in enumerate(lengths):
        sequences += packer.add(row, np.arange(n), loss_from[row] if loss_from else 0)
    return sequences + list(packer.finish())


def check_whole(sequences, lengths):
    """Every token of every example stands in exactly one piece."""
    found = {}
    for sequence in sequences:
        for piece in sequence:
            assert (piece.ids == np.arange(piece.start, piece.start + len(piece.ids))).all()
            found.setdefault(piece.row, []).extend(piece.ids.tolist())
    assert {row: sorted(ids) for row, ids in found.items()} == {row: list(range(n)) for row, n in enumerate(lengths) if n}


@pytest.mark.parametrize("cut", [True, False])
@pytest.mark.parametrize("limits", [Limits(64, 64, 64), Limits(64, 3, 64), Limits(64, 8, 20), Limits(5, 1, 1)])
def test_limits_hold_and_no_token_is_lost(limits, cut):
    rng = random.Random(5)
    lengths = [rng.choice([0, 1, 2, 7, 30, 63, 64, 65, 200]) for _ in range(120)]
    loss_from = [rng.randint(0, n) for n in lengths]
    sequences = packed(lengths, limits, cut, loss_from)
    check_whole(sequences, lengths)
    for sequence in sequences:
        size = sum(len(p.ids) for p in sequence)
        loss = sum(max(0, p.start + len(p.ids) - max(p.start, loss_from[p.row])) for p in sequence)
        assert 0 < size <= limits.tokens and len(sequence) <= limits.segments and loss <= limits.loss_tokens
        assert not cut or size == limits.tokens or size & (size - 1) == 0


def test_examples_stay_whole_without_cuts():
    lengths = [40, 30, 24, 34, 64, 10]
    sequences = packed(lengths, Limits(64, 8, 64), cut=False)
    check_whole(sequences, lengths)
    assert all(len(p.ids) == lengths[p.row] for s in sequences for p in s)
    assert len(sequences) == 4


def test_loss_bearing_tokens_are_spread():
    # Two long prompts with short answers and two examples that are all answer: each kind alone would break a limit.
    sequences = packed([50, 50, 14, 14], Limits(64, 8, 16), cut=False, loss_from=[48, 48, 0, 0])
    assert sorted(sorted(p.row for p in s) for s in sequences) in ([[0, 2], [1, 3]], [[0, 3], [1, 2]])


def test_documents_are_packed_as_the_tokenizer_encodes_them(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    long = "un texte très long, " * 900
    texts = ["", None, "one two three", "one two three", long, "<|endoftext|> is one id", "日本語 " * 50, "  \n\t "]
    docs = spark.createDataFrame([(i % 7, t, i) for i, t in enumerate(texts)], "doc_id long, text string, ids int")
    pieces = pack(token_files.encode(docs, path, end_id=0).withColumn("loss_from", F.lit(None))).collect()
    tokenizer = Tokenizer.from_file(path)
    expected = sorted([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for t in texts)
    rows, sequences = {}, {}
    for p in sorted(pieces, key=lambda p: p.start):
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
        if p.doc_id:
            assert len(rows.setdefault(p.doc_id, [])) == p.start
            rows[p.doc_id] += ids
        else:  # two rows share this id, the shorter one has one piece
            rows.setdefault((0, p.doc_tokens), []).extend(ids)
    assert sorted(rows.values()) == expected
    for parts in sequences.values():
        ends = np.cumsum([0, *(n for _, n in sorted(parts))])
        assert [at for at, _ in sorted(parts)] == ends[:-1].tolist() and ends[-1] <= 1024
    empty = docs.limit(0)
    assert pack(token_files.encode(empty, path, end_id=0).withColumn("loss_from", F.lit(0))).count() == 0
