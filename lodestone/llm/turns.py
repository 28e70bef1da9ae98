"""Repair of conversations whose turns are damaged, at the least cost.

A sound conversation may open with a system turn; then user and assistant take
turns, and the assistant has the last word.  Each turn is kept, given another
role or deleted, and empty turns are inserted, so that this holds at the least
cost.  Of equally cheap repairs the one whose edits, written as letters, come
first in the alphabet is taken.

Both aims are one number.  Its high digits are the cost, its low digits the
letters, one digit each from the left, zeros after the last.  A cheaper repair
is a smaller number, and so is an equally cheap one with earlier letters.
The repair is then a shortest path: per turn and role said last, keep
the smallest number.

Only a turn's role and its faults decide, so texts stay out of the search;
they meet the edits again afterwards, in order, and are never held together.
"""

from __future__ import annotations

import hashlib
from itertools import repeat
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestone.llm.arrow import single_groups
from lodestone.session import materialize

LETTERS = {"D": 1, "I": 2, "K": 3, "R": 4}
NAMES = {digit: letter for letter, digit in LETTERS.items()}
DIGIT_BITS = 3
COSTS = {"K": 0, "R": 2, "I": 2, "D": 3}
TRUNCATED_COST = 1
#: What was said last, and the initials that may follow.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
ENDS = ("", "a")
#: Letters in the numbers at first; settled letters leave them, and they widen if need be.
WIDTH = 512
BLANKS = " \t\n\x0b\x0c\r"


def _add(weight: int, at: int, letter: str, extra: int, width: int) -> int:
    """The number with one more letter, ``at`` that place, and its cost."""
    return (weight + (COSTS[letter] + extra << DIGIT_BITS * width)
            + (LETTERS[letter] << DIGIT_BITS * (width - 1 - at)))


def _spell(weight: int, length: int, width: int) -> str:
    low = weight >> DIGIT_BITS * (width - length)
    return "".join(NAMES[low >> DIGIT_BITS * k & 2 ** DIGIT_BITS - 1] for k in reversed(range(length)))


def cheapest_edits(turns, width: int = WIDTH) -> tuple[int, str]:
    """Cost and letters of the best repair of ``turns``: (initial of the role, fault) in order.

    ``fault`` is "blank" or "duplicate" (the turn must go), "truncated" or None.
    """
    settled: list[str] = []
    best = {"": (0, 0)}  # what was said last: number and its letters

    def inserted(now: dict) -> dict:
        """Also with one or two empty turns added; more never pay."""
        reached = dict(now)
        for _ in range(2):
            for last, (weight, length) in list(reached.items()):
                for role in FOLLOWS[last].replace("s", ""):
                    new = _add(weight, length, "I", 0, width), length + 1
                    reached[role] = min(reached.get(role, new), new)
        return reached

    for initial, fault in turns:
        if max(length for _, length in best.values()) + 6 > width:
            # Letters that all candidates share are settled and make room.
            words = {last: _spell(*x, width) for last, x in best.items()}
            shared = len(commonprefix(list(words.values())))
            settled.append(next(iter(words.values()))[:shared])
            wider = width if shared > width // 2 else 2 * width
            low = (1 << DIGIT_BITS * width) - 1
            best = {last: ((weight >> DIGIT_BITS * width << DIGIT_BITS * wider)
                           + ((weight & low) << DIGIT_BITS * shared & low) * (1 << DIGIT_BITS * (wider - width)),
                           length - shared) for last, (weight, length) in best.items()}
            width = wider
        after: dict[str, tuple[int, int]] = {}
        for last, (weight, length) in inserted(best).items():
            steps = [(last, "D", 0)]
            if fault not in ("blank", "duplicate"):
                extra = TRUNCATED_COST if fault else 0
                steps += [(role, "R", extra) for role in FOLLOWS[last].replace("s", "")]
                if initial and initial in FOLLOWS[last]:
                    steps.append((initial, "K", extra))
            for role, letter, extra in steps:
                new = _add(weight, length, letter, extra, width), length + 1
                after[role] = min(after.get(role, new), new)
        best = after
    weight, length = min(x for last, x in inserted(best).items() if last in ENDS)
    return weight >> DIGIT_BITS * width, "".join(settled) + _spell(weight, length, width)


def spoken_roles(letters: str, initials: str):
    """Per edit: the number of its turn (None for an inserted one) and the role it has
    afterwards: None if deleted, "" if its own."""
    last, at = "", 0
    for letter in letters:
        place = None if letter == "I" else at
        at += letter != "I"
        if letter == "D":
            yield place, None
            continue
        last = initials[place] if letter == "K" else FOLLOWS[last][-1]
        yield place, "" if letter == "K" else {"u": "user", "a": "assistant"}[last]


def number_turns(turns: DataFrame) -> DataFrame:
    """Conversations' turns (``conv_id``, ``turn``, ``role``, ``text``) with their ``place`` from 0.

    They go by ``turn``, nulls first, ties by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return turns.select("conv_id", "turn", "role", "text", (F.row_number().over(order) - 1).cast("long").alias("place"))


def plan_repairs(numbered: DataFrame) -> DataFrame:
    """One row per conversation: its faults by kind, ``illegal`` successions, and the
    ``cost``, ``audit`` letters and ``initials`` of the best repair.

    A turn counts under its first fault: blank, duplicate (role and text were
    there before) or truncated (it does not end with a full stop, exclamation
    or question mark).  Of each text, only a digest and its end are looked at.
    """
    schema = ("conv_id long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
              "initials string")

    def plan(batches):
        for turns in single_groups(batches, "conv_id"):
            seen, faults = set(), []
            roles = turns["initial"].to_pylist()
            for body, end in zip(turns["body"].to_pylist(), turns["end"].to_pylist()):
                faults.append("blank" if not end else "duplicate" if body in seen else
                              None if end in (".", "!", "?") else "truncated")
                seen.add(body)
            cost, audit = cheapest_edits(zip(roles, faults))
            illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
            yield pa.RecordBatch.from_pylist([{
                "conv_id": turns["conv_id"][0].as_py(), **{x: faults.count(x) for x in ("blank", "duplicate", "truncated")},
                "illegal": illegal, "cost": cost, "audit": audit,
                "initials": "".join(x or " " for x in roles)}], _PLAN)

    return (numbered.select(
        "conv_id", "place", F.substring("role", 1, 1).alias("initial"),
        F.unhex(F.sha2(F.concat("role", F.lit("\0"), "text"), 256)).alias("body"),
        F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1)).alias("end"))
        .repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(plan, schema))


_PLAN = pa.schema([(c, pa.int64()) for c in ("conv_id", "blank", "duplicate", "truncated", "illegal", "cost")]
                  + [("audit", pa.string()), ("initials", pa.string())])


def repaired_turns(numbered: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: ``conv_id``, ``step`` (their order), ``role``, ``text``."""
    def edits(batches):
        for rows in batches:
            for conv, audit, initials in zip(*(rows.column(c).to_pylist() for c in ("conv_id", "audit", "initials"))):
                said = [(step, place, role) for step, (place, role) in enumerate(spoken_roles(audit, initials))
                        if role is not None]
                yield pa.RecordBatch.from_pydict({
                    "conv_id": pa.array(list(repeat(conv, len(said))), pa.int64()),
                    "step": pa.array([x[0] for x in said], pa.int64()),
                    "place": pa.array([x[1] for x in said], pa.int64()),
                    "said_by": pa.array([x[2] for x in said], pa.string())})

    steps = (plans.select("conv_id", "audit", "initials")
             .mapInArrow(edits, "conv_id long, step long, place long, said_by string"))
    own = numbered.select("conv_id", "place", F.col("role").alias("own_role"), "text")
    return (steps.join(own, ["conv_id", "place"], "left")
            .select("conv_id", "step", F.when(F.col("said_by") == "", F.col("own_role")).otherwise(F.col("said_by")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text")))


def digest_turns(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's turns as lines ``role:text``, read one after the other."""
    def digest(batches):
        now, state = None, None
        for rows in batches:
            for conv, line in zip(rows.column("conv_id").to_pylist(), rows.column("line").to_pylist()):
                if conv != now:
                    if state:
                        yield _digested(now, state)
                    now, state = conv, hashlib.sha256()
                else:
                    state.update(b"\n")
                state.update(line)
        if state:
            yield _digested(now, state)

    lines = repaired.select("conv_id", "step", F.concat("role", F.lit(":"), "text").cast("binary").alias("line"))
    return (lines.repartition("conv_id").sortWithinPartitions("conv_id", "step")
            .mapInArrow(digest, "conv_id long, repaired_sha256 string"))


def _digested(conv: int, state) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"conv_id": pa.array([conv], pa.int64()),
                                       "repaired_sha256": pa.array([state.hexdigest()])})


def repair_report(conversations: DataFrame, turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` of ``conversations``: faults of its ``turns``, the best
    repair and a digest of the repaired text.

    ``turns`` has a non-null integer ``conv_id``, ``turn``, and non-null ``role``
    and ``text``; other columns are ignored.  ``gaps`` counts the numbers
    missing between the first and last turn; null numbers are left out of it.
    A conversation without turns has zeros, no letters and the digest of an
    empty text.  Repeated rows are duplicates and are deleted.
    """
    numbered = materialize(number_turns(turns))
    plans = materialize(plan_repairs(numbered))
    gaps = numbered.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn"), F.lit(0)).cast("long").alias("gaps"))
    found = (conversations.select("conv_id").distinct()
             .join(gaps, "conv_id", "left").join(plans.drop("initials"), "conv_id", "left")
             .join(digest_turns(repaired_turns(numbered, plans)), "conv_id", "left"))
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return found.select("conv_id", *(F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in counts),
                        F.coalesce("audit", F.lit("")).alias("audit"),
                        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
