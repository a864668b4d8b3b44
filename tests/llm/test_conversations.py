import hashlib
import heapq
import re
from itertools import product

from lakeops.llm.conversations import cheapest_edits, conversation_digests, repair_plans, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, place string, audit int"


def brute_force(turns):
    """Cheapest edits by trying all of them in order of cost, then of their letters."""
    heap = [(0, "", 0, "")]
    while True:
        cost, letters, at, roles = heapq.heappop(heap)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, letters
        if not re.fullmatch("s?(ua)*u?", roles):
            continue
        for role in "ua":
            heapq.heappush(heap, (cost + 2, letters + "I", at, roles + role))
        if at < len(turns):
            initial, fault = turns[at]
            heapq.heappush(heap, (cost + 3, letters + "D", at + 1, roles))
            if fault not in (1, 2):
                heapq.heappush(heap, (cost + (fault == 3), letters + "K", at + 1, roles + (initial or "x")))
                for role in "ua":
                    heapq.heappush(heap, (cost + 2 + (fault == 3), letters + "R", at + 1, roles + role))


def test_edits_equal_brute_force():
    kinds = [("s", 0), ("u", 0), ("a", 0), ("u", 3), ("a", 1), ("t", 0)]
    for n in range(4):
        for turns in product(kinds, repeat=n):
            assert cheapest_edits(list(turns)) == brute_force(list(turns)), turns
    for turns in (["s", "a", "a", "u", "u", "s"], ["a", "a", "a", "a", "a"], ["s", "s", "u", "u", "a", "u"]):
        turns = [(t, 0) for t in turns]
        assert cheapest_edits(turns) == brute_force(turns)


def test_blocks_do_not_change_the_edits(monkeypatch):
    turns = [("suat"[i * i % 4 if i % 7 else 2], (i % 5 == 0) * 3) for i in range(200)]
    whole = cheapest_edits(turns)
    monkeypatch.setattr("lakeops.llm.conversations._BLOCK", 3)
    assert cheapest_edits(turns) == whole
    monkeypatch.setattr("lakeops.llm.conversations._BLOCK", 1000)
    assert cheapest_edits(turns) == whole


def test_plans_and_repaired_turns(spark):
    # made-up turns for this test, some damaged on purpose
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello."), (1, 2, "assistant", "Hi!"),
        (2, 0, "user", "One."), (2, 1, "user", "One."), (2, 4, "assistant", "Two"),
        (3, 5, "user", " \n"), (3, None, "assistant", None),
        (4, 7, "assistant", "Yes."), (4, 7, None, "No."),
        (None, 1, "user", "Lost."),
    ]
    turns = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    plans = repair_plans(turns)
    got = {r.conv_id: tuple(r)[1:] for r in plans.collect()}
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (2, 0, 1, 1, 1, 4, "KDK"),
        3: (0, 2, 0, 0, 0, 6, "DD"),
        4: (0, 0, 0, 0, 1, 2, "RK"),
        None: (0, 0, 0, 0, 0, 2, "KI"),
    }
    repaired = repaired_turns(turns, plans)
    kept = sorted((r.conv_id or 0, r.place, r.role, r.text, r.edit) for r in repaired.collect())
    assert kept == [
        (0, 0, "user", "Lost.", "K"), (0, 1, "assistant", "", "I"),
        (1, 0, "system", "Be kind.", "K"), (1, 1, "user", "Hello.", "K"), (1, 2, "assistant", "Hi!", "K"),
        (2, 0, "user", "One.", "K"), (2, 1, "assistant", "Two", "K"),
        (4, 0, "user", "No.", "R"), (4, 1, "assistant", "Yes.", "K"),
    ]
    digests = {r.conv_id: r.sha256 for r in conversation_digests(repaired).collect()}
    assert digests[2] == hashlib.sha256(b"user:One.\nassistant:Two").hexdigest()
    assert set(digests) == {None, 1, 2, 4}


def test_empty_table(spark):
    turns = spark.createDataFrame([], SCHEMA)
    plans = repair_plans(turns)
    assert plans.count() == 0 and repaired_turns(turns, plans).count() == 0


def test_a_long_conversation(spark):
    turns = spark.createDataFrame([(1, i, ("user", "assistant")[i % 2], f"Turn {i}.", "x", 1) for i in range(5_000)], SCHEMA)
    row = repair_plans(turns).first()
    assert row.audit == "K" * 5_000 and row.cost == 0
