"""Conversation repair against a search over all edits, on made-up turns."""

from __future__ import annotations

import random
import re
from functools import cache

from regiscope.llm.conversation_repair import SPACE, Parser, repair_plans, repaired_turns


def _least(turns: list[tuple[str, bool, bool]]) -> tuple[int, str]:
    """Cost and audit of the best edits, tried out one by one from each place and role."""

    @cache
    def rest(at: int, said: str, inserted: int) -> tuple[int, str]:
        found = [(0, "")] if at == len(turns) and said in ("", "a") else []
        following = {"": "su", "s": "u", "u": "a", "a": "u"}[said]

        def then(price: int, edit: str, *state) -> None:
            cost, audit = rest(*state)
            found.append((cost + price, edit + audit))

        if inserted < 3:  # more in a row lead nowhere new
            then(3, "I", at, following[-1], inserted + 1)
        if at < len(turns):
            role, unusable, truncated = turns[at]
            then(4, "D", at + 1, said, 0)
            for new in following if not unusable else "":
                if new == role:
                    then(3 * truncated, "K", at + 1, new, 0)
                if new != "s":
                    then(3 + 3 * truncated, "R", at + 1, new, 0)
        return min(found, default=(10**9, ""))

    return rest(0, "", 0)


def test_parser_equals_a_search_over_all_edits():
    rnd = random.Random(3)
    for _ in range(1500):
        turns = [(rnd.choice("suuaat"), rnd.random() < 0.2, rnd.random() < 0.2) for _ in range(rnd.randrange(8))]
        parser = Parser()
        for turn in turns:
            parser.read(*turn)
        assert parser.finish() == _least(turns), turns


def test_a_very_long_conversation():
    parser = Parser()
    for _ in range(50_000):
        parser.read("u", False, False)
    assert parser.finish() == (75_000, "KR" * 25_000)


def test_faults_edits_and_repaired_turns(spark):
    rows = [  # made-up turns, some with faults
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi!"), (1, 3, "assistant", "Hello.\n"), (1, 3, "assistant", "Hello.\n"), (1, 4, "user", " \t"), (1, 5, "user", "Why"),
        (2, None, "assistant", "Yes."), (2, 7, None, "No."), (3, None, None, None), (3, 4, None, None), (4, 1, "tool", None), (None, 1, "user", "lost")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").repartition(3)
    plans = repair_plans(turns)
    assert sorted(tuple(r) for r in plans.collect()) == [
        (1, 1, 1, 1, 1, 2, 12, "KKKDDD"), (2, 0, 0, 0, 0, 1, 6, "RR"), (3, 0, 0, 0, 0, 0, 0, ""), (4, 0, 1, 0, 0, 0, 4, "D")]
    got = [tuple(r) for r in repaired_turns(turns, plans).orderBy("conv_id", "turn").collect()]
    assert got == [(1, 1, "system", "Be brief."), (1, 2, "user", "Hi!"), (1, 3, "assistant", "Hello.\n"), (2, 1, "user", "Yes."), (2, 2, "assistant", "No.")]
    assert repaired_turns(turns.limit(0), repair_plans(turns.limit(0))).count() == 0


def test_white_space_is_ascii_only():
    assert re.fullmatch(r"[\x20\x09-\x0D]+", SPACE) and len(SPACE) == 6
