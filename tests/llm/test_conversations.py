"""Conversation repair against every possible way to edit a conversation. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from revscope.llm.conversations import audit_conversations, cheapest_edits, conversation_report, repair_conversations

SCHEMA = "conv_id bigint, turn bigint, role string, text string, conv string, fault int"
OTHER = {"": "user", "u": "assistant", "s": "user", "a": "user"}


def _by_hand(turns: list[tuple[str, str, str]]) -> tuple[int, str, list[tuple[str, str]]]:
    """Least (cost, letters) over all edits of (role, text, fault), and the turns that they leave."""
    best = None
    for inserts in itertools.product(range(3), repeat=len(turns) + 1):
        for letters in itertools.product("DKR", repeat=len(turns)):
            cost, audit, out = 0, "", []
            for n, letter, turn in itertools.zip_longest(inserts, letters, turns):
                for _ in range(n):
                    out.append((OTHER[out[-1][0][0] if out else ""], ""))
                    cost, audit = cost + 3, audit + "I"
                if turn is None:
                    continue
                role, text, fault = turn
                audit += letter
                if letter == "D":
                    cost += 4
                    continue
                cost += 3 * (letter == "R") + 3 * (fault == "t") + 1000 * (fault in "bd")
                out.append((role if letter == "K" else OTHER[out[-1][0][:1] if out else ""], text))
                if out[-1][0][:1] not in ("u", "a", "s"):
                    cost += 1000
                    break
            if re.fullmatch("(s?(ua)+)?", "".join(role[:1] for role, _ in out)) and (best is None or (cost, audit) < best[:2]):
                best = cost, audit, out
    return best


def _faults(turns: list[tuple[str, str]]) -> str:
    seen, out = set(), ""
    for role, text in turns:
        bare = text.strip(" \t\n\v\f\r")
        out += "b" if not bare else "d" if (role, text) in seen else "t" if bare[-1] not in ".!?" else "-"
        seen.add((role, text))
    return out


def test_cheapest_edits_equal_all_possible_ones():
    for length in range(4):
        for roles in itertools.product("uas ", repeat=length):
            for faults in {"-" * length, ("t" + "-" * length)[:length], ("-b" * length)[:length], ("dt-" * length)[:length]}:
                cost, audit, _ = _by_hand([(r, "", f) for r, f in zip(roles, faults, strict=True)])
                assert cheapest_edits("".join(roles), faults) == (cost, audit)


@pytest.fixture(scope="module")
def talks() -> dict[int | None, list[tuple]]:
    """Conversations of up to four turns with null, empty, blank and repeated values."""
    draw = random.Random(6)
    texts = ["Yes.", "No!", "cut", " \n", None, "", "Why? ", " ", "Yes."]
    roles = ["user", "assistant", "system", None, ""]
    made = {c: [(draw.choice([None, 0, 1, 2, 5]), draw.choice(roles), draw.choice(texts)) for _ in range(draw.randint(1, 4))] for c in range(60)}
    return made | {None: [(0, "user", "Who?"), (1, "assistant", "Me.")]}


def test_reports_equal_brute_force(spark, talks):
    rows = [(c, *turn, "x", 1) for c, turns in talks.items() for turn in turns]
    table = spark.createDataFrame(random.Random(1).sample(rows, len(rows)), SCHEMA)
    listed = spark.createDataFrame([*((c,) for c in talks), (77,), (77,)], "conv_id bigint")
    got = {r.conv_id: r for r in conversation_report(table, listed).collect()}
    assert set(got) == {*talks, 77}
    for c, turns in talks.items():
        ordered = sorted((-1 if t is None else t, " " if r is None else r, " " if x is None else x) for t, r, x in turns)
        plain = [(r, x) for _, r, x in ordered]
        faults, numbers = _faults(plain), {t for t, *_ in ordered if t >= 0}
        cost, audit, left = _by_hand([(r, x, f) for (r, x), f in zip(plain, faults, strict=True)])
        pairs = [a[:1] + b[:1] for (a, _), (b, _) in zip(plain, plain[1:], strict=False)]
        expected = (
            max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, faults.count("b"), faults.count("d"), faults.count("t"),
            sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, hashlib.sha256("\n".join(f"{r}:{x}" for r, x in left).encode()).hexdigest(),
        )
        assert tuple(got[c])[1:] == expected
    assert tuple(got[77])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())


def test_repaired_turns_and_empty_table(spark):
    rows = [(5, 0, "system", "Be kind."), (5, 1, "assistant", "Hello."), (5, 2, "user", "Hi!"), (5, 2, "user", "Hi!")]
    table = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    audits = audit_conversations(table)
    assert [(r.duplicate, r.cost, r.audit) for r in audits.collect()] == [(1, 10, "KIKKDI")]
    repaired = repair_conversations(table, audits).orderBy("turn").collect()
    left = [("system", "Be kind."), ("user", ""), ("assistant", "Hello."), ("user", "Hi!"), ("assistant", "")]
    assert [(r.turn, r.role, r.text) for r in repaired] == [(i, *turn) for i, turn in enumerate(left)]
    empty = table.where("false")
    assert audit_conversations(empty).count() == 0
    assert conversation_report(empty, empty).count() == 0


def test_long_conversation(spark):
    """Thousands of turns in one conversation, each second one missing its answer."""
    rows = [(1, i, "user", f"Question {i}?") for i in range(3000)]
    found = audit_conversations(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")).first()
    assert found.cost == 3 * 1500 and found.audit == "KR" * 1500
