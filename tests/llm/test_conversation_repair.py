"""Conversation repair against a search over all edits. All chat turns here are made up for the tests."""

import heapq
import re
from itertools import product

import pytest

from orderlens.llm.conversation_repair import cheapest_repair, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string"


def _search(outline: str) -> tuple[int, str]:
    """Try edits in order of cost and letters until a sound conversation comes out."""
    queue, seen = [(0, "", 0, "")], set()
    while queue:
        cost, audit, place, roles = heapq.heappop(queue)
        if place == len(outline) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit
        if (place, roles) in seen or len(roles) > len(outline) + 3:
            continue
        seen.add((place, roles))
        for role in "ua":
            heapq.heappush(queue, (cost + 2, audit + "I", place, roles + role))
        if place < len(outline):
            turn = outline[place]
            heapq.heappush(queue, (cost + 3, audit + "D", place + 1, roles))
            if turn != "-":
                extra = int(turn.isupper())
                heapq.heappush(queue, (cost + extra, audit + "K", place + 1, roles + turn.lower()))
                for role in "ua":
                    heapq.heappush(queue, (cost + extra + 2, audit + "R", place + 1, roles + role))


@pytest.mark.parametrize("length", range(5))
def test_cheapest_repair_is_the_least_of_all(length):
    for turns in product("suUax-" if length > 3 else "sSuUaAx-", repeat=length):
        outline = "".join(turns)
        assert cheapest_repair(outline) == _search(outline), outline


def test_long_conversation():
    assert cheapest_repair("ua" * 400 + "u") == (2, "K" * 801 + "I")


def test_report_and_repaired_turns(spark):
    rows = [
        (1, 0, "user", "Hello."), (1, 1, "assistant", "Hi!"),
        (2, 0, "user", "Why?"), (2, 1, "user", "Why?"), (2, 4, "assistant", "So and"),
        (3, None, None, None), (3, 2, "assistant", "\u00a0\t"),
        (None, 5, "system", "Be kind. \n"), (None, 5, "user", "Yes."),
    ]
    reports, turns = repair_conversations(spark.createDataFrame(rows, SCHEMA))
    found = {r["conv_id"]: tuple(r)[1:] for r in reports.collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KK"),
        2: (2, 0, 1, 1, 1, 4, "KDK"),
        3: (0, 1, 0, 1, 1, 6, "DD"),
        None: (0, 0, 0, 0, 0, 2, "KKI")}
    kept = [tuple(r) for r in turns.orderBy("conv_id", "place").collect()]
    assert kept == [
        (None, 1, "K", "system", "Be kind. \n"), (None, 2, "K", "user", "Yes."), (None, 3, "I", "assistant", ""),
        (1, 1, "K", "user", "Hello."), (1, 2, "K", "assistant", "Hi!"),
        (2, 1, "K", "user", "Why?"), (2, 2, "K", "assistant", "So and")]


def test_empty_table(spark):
    reports, turns = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert reports.isEmpty() and turns.isEmpty()
