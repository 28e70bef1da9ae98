"""Repair of conversations, against trying every repair.  All turns are made up for the tests."""

from __future__ import annotations

import re
from hashlib import sha256
from itertools import product
from random import Random

import pytest

from lodestone.llm import turns

FAULTS = (None, None, None, "truncated", "blank", "duplicate")


def _best_of_all(rows):
    """Cheapest edits by trial: every choice per turn, with up to two turns inserted in each gap."""
    found = []
    inserts = [[], ["user"], ["assistant"], ["user", "assistant"], ["assistant", "user"]]
    for edits in product("KRD", repeat=len(rows)):
        roles = [("user", "assistant") if e == "R" else (initial,) for e, (initial, _) in zip(edits, rows)]
        cost = sum({"K": 0, "R": 2, "D": 3}[e] + (fault == "truncated" and e != "D") for e, (_, fault) in zip(edits, rows))
        if any(e != "D" and fault in ("blank", "duplicate") for e, (_, fault) in zip(edits, rows)):
            continue
        for added in product(inserts, repeat=len(rows) + 1):
            extra = cost + 2 * sum(map(len, added))
            if found and extra > min(found)[0]:
                continue
            for chosen in product(*roles):
                said, letters = "", ""
                for gap, e, role in zip(added, edits, chosen):
                    said += "".join(x[0] for x in gap) + ("" if e == "D" else role[0])
                    letters += "I" * len(gap) + e
                said += "".join(x[0] for x in added[-1])
                if re.fullmatch("(s?(ua)+)?", said):
                    found.append((extra, letters + "I" * len(added[-1])))
    return min(found)


def test_cheapest_edits_equal_trying_all():
    random = Random(3)
    for _ in range(60):
        rows = [(random.choice("suax"), random.choice(FAULTS)) for _ in range(random.randrange(4))]
        assert turns.cheapest_edits(rows) == _best_of_all(rows), rows


@pytest.mark.parametrize("initials", ["u", "ua", "uuaa", "suxa"])
def test_settled_letters_change_nothing(initials):
    random = Random(initials)
    rows = [(random.choice(initials), random.choice(FAULTS)) for _ in range(700)]
    assert turns.cheapest_edits(rows, width=16) == turns.cheapest_edits(rows, width=4096)


def _report(spark, rows, ids=None):
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, step string")
    ids = spark.createDataFrame([(i,) for i in ids or sorted({r[0] for r in rows})], "conv_id long")
    return {r.conv_id: r for r in turns.repair_report(ids, df).collect()}


def test_report_of_small_conversations(spark):
    found = _report(spark, [
        (1, 0, "user", "Why?", None), (1, 1, "assistant", "So.", None),
        (2, 0, "user", "Why?", None), (2, 3, "user", "Why?", None), (2, 4, "assistant", "And", None),
        (3, None, "assistant", " \n", None)], ids=[1, 2, 3, 4])
    assert [tuple(found[i])[1:8] for i in (1, 2, 3, 4)] == [
        (0, 0, 0, 0, 0, 0, "KK"), (2, 0, 1, 1, 1, 4, "KDK"), (0, 1, 0, 0, 0, 3, "D"), (0, 0, 0, 0, 0, 0, "")]
    wanted = ["user:Why?\nassistant:So.", "user:Why?\nassistant:And", "", ""]
    assert [found[i].repaired_sha256 for i in (1, 2, 3, 4)] == [sha256(x.encode()).hexdigest() for x in wanted]


def test_repaired_turns_have_new_roles_and_inserted_ones(spark):
    rows = spark.createDataFrame([(1, 0, "assistant", "Hi."), (1, 1, "user", "Yes?"), (1, 2, "tool", "No.")],
                                 "conv_id long, turn long, role string, text string")
    numbered = turns.number_turns(rows)
    plans = turns.plan_repairs(numbered)
    said = turns.repaired_turns(numbered, plans).orderBy("step").collect()
    assert plans.first().audit == "IKKR"
    assert [(r.role, r.text) for r in said] == [("user", ""), ("assistant", "Hi."), ("user", "Yes?"), ("assistant", "No.")]


def test_empty_table(spark):
    assert _report(spark, [], ids=[7])[7].audit == ""
