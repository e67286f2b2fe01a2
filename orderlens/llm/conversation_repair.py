"""Repair of conversations with lost, repeated, empty, cut-off or mislabelled turns.

A sound conversation is an optional system turn followed by pairs of a user and an
assistant turn. The cheapest edits that make one are found by dynamic programming
over a conversation's turns, from the last to the first. A node's value is one
integer: its high digits are the cost so far, its low digits the letters of the
edits, one digit each in a field of fixed width, with zeros behind the last letter.
The least integer is therefore the cheapest repair and, among equally cheap ones,
the one whose letters come first in ASCII order. Its digits are the answer; no path
is followed back.

Edits: Keep a turn (free), Rerole it to user or assistant (2), Delete it (3), Insert
a turn without text (2). Blank turns and turns that repeat an earlier one must go. A
turn that stays although its text breaks off costs 1 more.

A null role or text counts as one space. Turns are taken by number, those without one
first, and equal numbers by role and text, so reruns agree. Rows without a
conversation id are one conversation. An empty table gives empty results. Texts may
have any length and stay out of the programming step, which sees one letter a turn;
its time grows with the square of a conversation's number of turns.
"""

from __future__ import annotations

from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .tables import stored

#: A character other than white space, and a sentence end that only white space follows.
FILLED = r"[^\x20\x09-\x0D]"
COMPLETE = r"[.!?][\x20\x09-\x0D]*\z"

#: Digits of the edit letters, in ASCII order. Zero is the end of the letters.
DIGITS = {"D": 1, "I": 2, "K": 3, "R": 4}
LETTERS = " DIKR"
DIGIT_BITS = 3
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1

#: The role of user and assistant that must follow the last one ("" before the first
#: turn). A system turn can only come first.
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
_IMPOSSIBLE = 1 << 40


@lru_cache(maxsize=100_000)
def cheapest_repair(outline: str) -> tuple[int, str]:
    """The cost and the edit letters of the cheapest repair.

    ``outline`` has a letter for each turn: its role's initial, in upper case if its
    text breaks off, ``x`` or ``X`` for an initial that no sound conversation has, and
    ``-`` if the turn must go.
    """
    width = DIGIT_BITS * 3 * (len(outline) + 1)
    letters = (1 << width) - 1

    def edit(letter: str, cost: int, rest: int) -> int:
        first = DIGITS[letter] << width - DIGIT_BITS
        return (rest >> width) + cost << width | first | (rest & letters) >> DIGIT_BITS

    def with_inserts(rest: dict[str, int]) -> dict[str, int]:
        # Two turns inserted in one place close any gap; more never help.
        for _ in range(2):
            rest = {last: min(rest[last], edit("I", INSERT_COST, rest[NEXT[last]])) for last in NEXT}
        return rest

    ends = {last: 0 if last in ("", "a") else _IMPOSSIBLE << width for last in NEXT}
    best = with_inserts(ends)
    for turn in reversed(outline):
        here = {}
        for last, following in NEXT.items():
            options = [edit("D", DELETE_COST, best[last])]
            if turn != "-":
                extra = TRUNCATED_COST * turn.isupper()
                options.append(edit("R", REROLE_COST + extra, best[following]))
                if turn.lower() == following or (last == "" and turn.lower() == "s"):
                    options.append(edit("K", extra, best[turn.lower()]))
            here[last] = min(options)
        best = with_inserts(here)
    answer = best[""]
    digits = ((answer & letters) >> shift & 7 for shift in range(width - DIGIT_BITS, -1, -DIGIT_BITS))
    return answer >> width, "".join(LETTERS[d] for d in digits).rstrip()


def repaired_outline(outline: str, audit: str) -> list[tuple[int | None, str, str | None]]:
    """The repaired turns: place of the original turn (from 1; null if inserted), edit, new role if any."""
    turns, place, last = [], 0, ""
    for letter in audit:
        place += letter != "I"
        if letter != "D":
            last = outline[place - 1].lower() if letter == "K" else NEXT[last]
            turns.append((None if letter == "I" else place, letter, None if letter == "K" else ROLES[last]))
    return turns


def turn_faults(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text) with each turn's place in its conversation, from 1, and its first
    fault: ``blank``, ``duplicate`` (role and text seen earlier), ``truncated`` or null."""
    filled = turns.select("conv_id", F.col("turn").cast("long").alias("turn"),
                          F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    placed = filled.withColumn("place", F.row_number().over(in_order))
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("place")) > 1
    return placed.withColumn("fault", F.when(~F.col("text").rlike(FILLED), "blank").when(seen, "duplicate")
                             .when(~F.col("text").rlike(COMPLETE), "truncated"))


def _outline_letter():
    initial = F.left("role", F.lit(1))
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    return (F.when(F.col("fault").isin("blank", "duplicate"), "-")
            .when(F.col("fault") == "truncated", F.upper(known)).otherwise(known))


def _repair(outlines: pd.Series) -> pd.DataFrame:
    found = [(outline, *cheapest_repair(outline)) for outline in outlines]
    return pd.DataFrame({
        "cost": [cost for _, cost, _ in found], "audit": [audit for _, _, audit in found],
        "turns": [[{"source": source, "edit": edit, "role": role} for source, edit, role in repaired_outline(outline, audit)]
                  for outline, _, audit in found]})


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(conv_id, turn, role, text) -> a report on every conversation and the repaired turns.

    The report has conv_id; the missing turn numbers (``gaps``); the numbers of blank,
    duplicate and truncated turns and of adjacent roles that may not follow each other
    (``illegal``); the ``cost`` and letters (``audit``) of the repair. The repaired
    turns have conv_id, place, edit, role and text.
    """
    faulty = stored(turn_faults(turns))
    before = Window.partitionBy("conv_id").orderBy("place")
    initials = F.concat(F.left(F.lag("role").over(before), F.lit(1)), F.left("role", F.lit(1)))
    compared = faulty.drop("text").select(
        "*", _outline_letter().alias("letter"), (~initials.isin("su", "ua", "au")).alias("illegal"),
        (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(before))).alias("new_turn"))
    reports = compared.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0)).alias("gaps"),
        *[F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")],
        F.count_if("illegal").alias("illegal"),
        F.expr("listagg(letter) WITHIN GROUP (ORDER BY place)").alias("outline"))
    repair = F.pandas_udf(_repair, "cost long, audit string, turns array<struct<source: int, edit: string, role: string>>")
    repairs = stored(reports.withColumn("repair", repair("outline")))
    edits = (repairs.select(F.col("conv_id").alias("of"), F.posexplode("repair.turns").alias("place", "new"))
             .select("of", (F.col("place") + 1).alias("new_place"), "new"))
    originals = faulty.select("conv_id", "place", F.col("role").alias("old_role"), "text")
    repaired = edits.join(originals, F.col("of").eqNullSafe(F.col("conv_id")) & (F.col("new.source") == F.col("place")), "left")
    return (repairs.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "repair.cost", "repair.audit"),
            repaired.select(F.col("of").alias("conv_id"), F.col("new_place").alias("place"), "new.edit",
                            F.coalesce("new.role", "old_role").alias("role"), F.coalesce("text", F.lit("")).alias("text")))
