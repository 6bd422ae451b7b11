"""Conversation repair against an exhaustive search.  All turns here are made up for the tests."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from strata.llm.conversations import BLANK, DUPLICATE, SOUND, TRUNCATED, apply_edits, cheapest_edits, repair_conversations

NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}


def plain_repair(initials, faults):
    """The least (cost, audit) by trying every edit at every turn, states merged only when equal."""
    def inserts(found):
        for _ in range(4):
            for state, (cost, audit) in list(found.items()):
                offer = (cost + 5, audit + "I")
                to = NEXT[state]
                if to not in found or offer < found[to]:
                    found[to] = offer
        return found

    found = inserts({"": (0, "")})
    for role, fault in zip(initials, faults):
        after = {}
        for state, (cost, audit) in found.items():
            offers = [(state, cost + 2, "D")]
            if fault in (SOUND, TRUNCATED):
                stay = 5 * (fault == TRUNCATED)
                offers.append((NEXT[state], cost + stay + 1, "R"))
                if role == NEXT[state] or (role == "s" and state == ""):
                    offers.append((role, cost + stay, "K"))
            for to, price, letter in offers:
                after[to] = min(after.get(to, (10**9, "")), (price, audit + letter))
        found = inserts(after)
    return min(found[s] for s in ("", "a") if s in found)


@settings(max_examples=600, deadline=None)
@given(st.lists(st.tuples(st.sampled_from("uuaas "), st.sampled_from([SOUND, SOUND, SOUND, BLANK, DUPLICATE, TRUNCATED])), max_size=14))
def test_edits_are_the_cheapest(turns):
    initials, faults = "".join(t[0] for t in turns), [t[1] for t in turns]
    assert cheapest_edits(initials, faults) == plain_repair(initials, faults)


def test_long_conversations_take_linear_time():
    rng = random.Random(1)
    for roles in ("u", "ua", "uas "):
        initials = "".join(rng.choice(roles) for _ in range(20_000))
        faults = [rng.choice([SOUND, SOUND, SOUND, BLANK, TRUNCATED]) for _ in initials]
        assert cheapest_edits(initials, faults) == plain_repair(initials, faults)


def test_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 3, "assistant", "Yes."),
        (2, 0, "user", "One."), (2, 0, "user", "One."), (2, 1, "user", " \t"), (2, None, "user", "Early."),
        (3, None, None, None), (None, 5, "assistant", "Only this"), (None, 7, None, "Word."),
        (4, 1, "user", "é" * 100_000 + "."), (4, 2, "assistant", "Fine.\n"),
    ]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id int, turn int, role string, text string, cost string")
    got = {r.conv_id: r for r in repair_conversations(turns).collect()}
    assert [got[1][c] for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")] == [1, 0, 0, 0, 0, 0, "KKK"]
    assert (got[2].gaps, got[2].blank, got[2].duplicate, got[2].illegal, got[2].cost, got[2].audit) == (0, 1, 1, 3, 5, "KRDD")
    assert [tuple(t) for t in got[2].turns] == [("user", "Early."), ("assistant", "One.")]
    assert (got[3].gaps, got[3].blank, got[3].audit, got[3].turns) == (0, 1, "D", [])
    assert (got[None].gaps, got[None].truncated, got[None].illegal, got[None].audit) == (1, 1, 1, "DD")
    assert got[4].audit == "KK" and len(got[4].turns[0].text) == 100_001
    assert repair_conversations(turns.limit(0)).count() == 0


def test_conversations_across_batches(spark):
    rows = [(c, t, "user" if t % 2 == 0 else "assistant", f"Turn {t} of {c}.") for c in range(40) for t in range(2 * c + 2)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    got = repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert {r.conv_id: (r.cost, r.audit) for r in got} == {c: (0, "K" * (2 * c + 2)) for c in range(40)}


def test_audit_rebuilds_the_turns():
    turns = [("system", "S."), ("user", "U."), ("user", "V.")]
    assert apply_edits(turns, "KKR") == [("system", "S."), ("user", "U."), ("assistant", "V.")]
    assert apply_edits(turns[1:2], "KI") == [("user", "U."), ("assistant", "")]
