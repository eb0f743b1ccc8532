"""Conversation repair against a plain search over all edits. All turns are made up
for the tests."""

import hashlib
import random
import re
from functools import lru_cache

import pytest

from pulsegraph.llm.dialogues import ConversationRepair, alignments, joined


def plain_repair(turns: list[tuple[str, bool, bool]]) -> tuple[int, str]:
    """Least (cost, edits) for turns (initial, must go, cut off), by trying every edit."""
    after = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}

    @lru_cache(None)
    def best(i: int, state: str, inserted: int) -> tuple[int, str]:
        options = [(0, "")] if i == len(turns) and state in ("", "a") else []
        if inserted < 2:
            options += [(3 + c, "I" + e) for new in after[state] if new != "s" for c, e in [best(i, new, inserted + 1)]]
        if i < len(turns):
            initial, gone, cut = turns[i]
            cost, edits = best(i + 1, state, 0)
            options.append((4 + cost, "D" + edits))
            for new in after[state]:
                if not gone and (new == initial or new != "s"):
                    cost, edits = best(i + 1, new, 0)
                    options.append((3 * cut + 3 * (new != initial) + cost, ("K" if new == initial else "R") + edits))
        return min(options, default=(10**9, ""))

    return best(0, "", 0)


def letter(turn: tuple[str, bool, bool]) -> str:
    return "-" if turn[1] else turn[0].upper() if turn[2] else turn[0]


@pytest.mark.parametrize("piece", [1, 3, 100])
def test_alignment_matches_a_search_over_all_edits(piece):
    rng = random.Random(piece)
    for _ in range(1500):
        turns = [(rng.choice("suauauao"), rng.random() < 0.15, rng.random() < 0.2) for _ in range(rng.randint(1, 11))]
        letters = "".join(map(letter, turns))
        cost, steps = joined([alignments(letters[i:i + piece]) for i in range(0, len(letters), piece)])
        assert (cost, "".join(edits for _, edits in steps)) == plain_repair(turns), letters


def expected(turns: list[tuple]) -> tuple:
    rows = sorted(((t, r or "", x or "") for t, r, x in turns), key=lambda r: (r[0] is not None, r))
    seen, faults = set(), []
    for _, role, text in rows:
        words = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else "")
        seen.add((role, text))
    roles = [r[:1] if r[:1] in tuple("sua") else "o" for _, r, _ in rows]
    cost, audit = plain_repair(tuple((i, f in ("blank", "duplicate"), f == "truncated") for i, f in zip(roles, faults)))
    out, queue = [], list(rows)
    for edit in audit:
        _, role, text = (None, None, "") if edit == "I" else queue.pop(0)
        if edit in "IR":
            role = "assistant" if out and out[-1][0][0] == "u" else "user"
        if edit != "D":
            out.append((role, text))
    numbers = {t for t, _, _ in rows if t is not None}
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])), cost, audit, out)


@pytest.mark.parametrize("piece", [4, 256])
def test_table_of_conversations(spark, piece):
    rng = random.Random(7)
    texts = ["Yes.", "No!", "Why?", "Cut off", "", " \t", None, "Two\nlines. ", "Ends so."]
    talks = {i: [(rng.choice([None, *range(9)]), rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None]),
                  rng.choice(texts) if rng.random() < 0.5 else f"Turn {rng.random()}.") for _ in range(rng.randint(1, 9))] for i in range(60)}
    talks[100] = [(t, ("user", "assistant")[t % 2], f"Long talk {t}.") for t in range(700) if t % 10 != 3]
    talks[101] = [(None, None, None)]
    rows = [(i, *t, "x") for i, own in talks.items() for t in own] + [(None, 1, "user", "No id.", "x")]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, piece string").repartition(5)
    repair = ConversationRepair(table, piece=piece)
    want = {i: expected(own) for i, own in talks.items() if i != 100}
    got = {r.conversation: tuple(r)[1:] for r in repair.report().collect()}
    assert {i: r for i, r in got.items() if i != 100} == {i: w[:-1] for i, w in want.items()}
    # Every tenth turn is missing; its neighbours have the same role.
    gaps, *faults, illegal, cost, audit = got[100]
    assert (gaps, faults, illegal) == (70, [0, 0, 0], 70) and cost == 70 * 3 and len(re.sub("I", "", audit)) == 630
    turns = repair.turns().orderBy("conversation", "piece", "place").collect()
    digests = {r.conversation: r.repaired_sha256 for r in repair.digests().collect()}
    for i in talks:
        own = [(r.role, r.text) for r in turns if r.conversation == i]
        if i != 100:
            assert own == want[i][-1]
        assert re.fullmatch("(s?(ua)+)?", "".join(r[0] for r, _ in own))
        assert digests[i] == hashlib.sha256("\n".join(f"{r}:{x}" for r, x in own).encode()).hexdigest()


def test_no_conversations(spark):
    repair = ConversationRepair(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert repair.report().collect() == repair.turns().collect() == repair.digests().collect() == []
