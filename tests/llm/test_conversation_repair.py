import hashlib
import itertools
import random
import re

import pytest

from riskroll.llm import conversation_repair as repair
from riskroll.llm.conversation_repair import Costs

SOUND = re.compile("(s?(ua)+)?")


def brute_force(turns, costs):
    """The cheapest edits of all that there are, with at most two turns inserted before each turn and at the end."""
    best = None
    for inserted in itertools.product(["", "I", "II"], repeat=len(turns) + 1):
        for edits in itertools.product("DKR", repeat=len(turns)):
            letters = "".join(a + b for a, b in zip(inserted, [*edits, ""], strict=True))
            cost, left = 0, ""
            for (role, fault), edit in zip(turns, edits, strict=True):
                if edit != "D" and fault == repair.USELESS:
                    break
                cost += {"D": costs.delete, "K": costs.keep, "R": costs.rerole}[edit] + (costs.truncated if edit != "D" and fault else 0)
            else:
                cost += letters.count("I") * costs.insert
                if best is not None and (cost, letters) >= best:
                    continue
                at = iter(turns)
                for letter in letters:
                    role = None if letter == "I" else next(at)[0]
                    if letter == "K":
                        left += role
                    elif letter in "IR":
                        left += "?"
                if can_be_sound(left):
                    best = cost, letters
    return best[1]


def can_be_sound(left):
    """Whether user and assistant in place of each question mark can make the roles sound."""
    options = itertools.product(*[("u", "a") if c == "?" else (c,) for c in left])
    return any(SOUND.fullmatch("".join(o)) for o in options)


CODE = {"s": repair.SYSTEM, "u": repair.USER, "a": repair.ASSISTANT, "t": repair.NONE}


@pytest.mark.parametrize("costs", [Costs(), Costs(delete=20), Costs(rerole=9, delete=3, insert=1)])
@pytest.mark.parametrize("block", [64, 2, 1])
def test_edits_equal_brute_force(monkeypatch, costs, block):
    monkeypatch.setattr(repair, "BLOCK", block)
    rng = random.Random(3)
    samples = [[]] + [[(r, f)] for r in "suat" for f in range(3)]
    samples += [[(rng.choice("suuaat"), rng.choice([0, 0, 0, 1, 2])) for _ in range(rng.choice([2, 3, 3]))] for _ in range(40)]
    for turns in samples:
        letters = repair.cheapest_edits(bytes(4 * CODE[r] + f for r, f in turns), costs)
        assert letters == (brute_force(turns, costs) if turns else ""), turns


def test_blocks_of_any_width_agree(monkeypatch):
    rng = random.Random(4)
    for _ in range(30):
        turns = bytes(4 * rng.choice([1, 2, 2, 3, 3, 0]) + rng.choice([0, 0, 0, 1, 2]) for _ in range(150))
        found = set()
        for block in (1000, 64, 7, 1):
            monkeypatch.setattr(repair, "BLOCK", block)
            found.add(repair.cheapest_edits(turns))
        assert len(found) == 1


# Made-up chat turns.
CHAT = "conv_id long, turn long, role string, text string, step int"
TURNS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi."),
    (2, 0, "user", "One."), (2, 0, "user", "One."), (2, 4, "assistant", "Two"), (2, 6, "user", " \n"),
    (3, None, None, None), (3, 2, "user", "Only a question?"),
    (4, 5, "user", "A."), (4, 6, "user", "B."),
    (None, 1, "user", "No id."), (None, 2, "assistant", "None."),
]


def test_report_of_odd_conversations(spark):
    turns = spark.createDataFrame([(*t, 0) for t in TURNS], CHAT).repartition(4)
    among = spark.createDataFrame([(i,) for i in (1, 2, 2, 3, 4, 5, None)], "conv_id long")
    found = {r.conv_id: r for r in repair.report(turns, among).collect()}

    def row(conv_id, *numbers, audit="", text=""):
        assert tuple(found[conv_id])[1:] == (*numbers, audit, hashlib.sha256(text.encode()).hexdigest())

    assert len(found) == 6
    row(1, 0, 0, 0, 0, 0, 0, audit="KKK", text="system:Be kind.\nuser:Hello?\nassistant:Hi.")
    row(2, 4, 1, 1, 1, 1, 8, audit="DDDD")
    row(3, 0, 1, 0, 0, 1, 4, audit="DD")
    row(4, 0, 0, 0, 0, 1, 1, audit="KR", text="user:A.\nassistant:B.")
    row(5, 0, 0, 0, 0, 0, 0)
    row(None, 0, 0, 0, 0, 0, 0, audit="KK", text="user:No id.\nassistant:None.")
    assert repair.report(turns.limit(0), among.limit(0)).count() == 0


def test_inserted_turns_are_part_of_the_result(spark):
    turns = spark.createDataFrame([(*t, 0) for t in TURNS], CHAT)
    edits = repair.repair(turns.where("conv_id IN (3, 4)"), Costs(rerole=30, delete=40, insert=1)).orderBy("conv_id", "step").collect()
    assert [(r.conv_id, r.edit, r.role, r.text) for r in edits] == [
        (3, "D", "", ""), (3, "K", "user", "Only a question?"), (3, "I", "assistant", ""),
        (4, "K", "user", "A."), (4, "I", "assistant", ""), (4, "K", "user", "B."), (4, "I", "assistant", "")]


def test_one_long_conversation(spark):
    turns = spark.range(30_001).selectExpr("7L AS conv_id", "id AS turn", "IF(id % 2 = 0, 'user', 'assistant') AS role", "concat(id, '.') AS text")
    edits = repair.repair(turns)
    assert edits.where("edit = 'K'").count() == 30_000 and edits.where("edit = 'D'").count() == 1
    assert edits.agg({"cost": "sum"}).first()[0] == 2
