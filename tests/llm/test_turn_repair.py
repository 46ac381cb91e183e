"""Repair of conversations against a search over all edits.  All turns are made up."""

import hashlib
import random
import re
from itertools import product

from callboard.llm.turn_repair import repair_conversations, repair_reports

SCHEMA = "text string, cost string, conv_id bigint, role string, turn bigint"
SPACE = " \t\n\x0b\x0c\r"


def ordered(turns):
    return sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1] or "", t[2] or ""))


def faults(turns):
    seen, found = set(), []
    for _, role, text in turns:
        stripped = (text or "").strip(SPACE)
        found.append(
            "blank" if not stripped else "duplicate" if (role or "", text) in seen else "truncated" if stripped[-1] not in ".!?" else None
        )
        seen.add((role or "", text))
    return found


def cheapest(turns):
    """Every way to edit each turn, with up to two turns inserted between any."""
    best = None
    found = faults(turns)
    gaps = ["", "u", "a", "ua", "au"]
    for edits in product("KDR", repeat=len(turns)):
        if any(f in ("blank", "duplicate") and e != "D" for f, e in zip(found, edits)):
            continue
        for roles in product("ua", repeat=edits.count("R")):
            for inserted in product(gaps, repeat=len(turns) + 1):
                taken = iter(roles)
                cost, audit, initials, lines = 0, "", "", []
                for i, before in enumerate(inserted):
                    cost, audit, initials = cost + 3 * len(before), audit + "I" * len(before), initials + before
                    lines += [{"u": "user:", "a": "assistant:"}[x] for x in before]
                    if i < len(turns):
                        _, role, text = turns[i]
                        audit += edits[i]
                        if edits[i] == "D":
                            cost += 4
                            continue
                        if edits[i] == "R":
                            role = {"u": "user", "a": "assistant"}[next(taken)]
                            cost += 3
                        cost += 3 * (found[i] == "truncated")
                        initials += (role or "?")[0]
                        lines.append(f"{role}:{text}")
                if re.fullmatch("(s?(ua)+)?", initials) and (best is None or (cost, audit) < best[:2]):
                    best = cost, audit, "\n".join(lines)
    return best


def expected(conversations):
    rows = []
    for conv_id, turns in conversations.items():
        turns = ordered(turns)
        found = faults(turns)
        cost, audit, text = cheapest(turns)
        numbers = [t[0] for t in turns if t[0] is not None]
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        initials = [(t[1] or "")[:1] for t in turns]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        counts = [found.count(f) for f in ("blank", "duplicate", "truncated")]
        rows.append((conv_id, gaps, *counts, illegal, cost, audit, hashlib.sha256(text.encode()).hexdigest()))
    return sorted(rows)


def test_equals_a_search_over_all_edits(spark):
    rnd = random.Random(11)
    texts = ["Hi.", "Why?", "cut", "", " \n", None, "Done! \t"]
    conversations = {
        i: [
            (rnd.choice([k, k, k, k + 2, None]), rnd.choice(["user", "user", "assistant", "assistant", "system", "tool", None]), rnd.choice(texts))
            for k in range(1 + i % 4)
        ]
        for i in range(160)
    }
    rows = [(text, "x", c, role, turn) for c, turns in conversations.items() for turn, role, text in turns]
    rows.append(("No conversation.", "x", None, "user", 1))
    rnd.shuffle(rows)
    edits = repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert sorted(map(tuple, repair_reports(edits).collect())) == expected(conversations)


def test_undecided_turns_of_a_long_conversation(spark):
    """Whether each assistant turn gets a user turn or a new role stays open for long."""
    rows = [(f"Turn {i}.", "x", 1, "assistant", i) for i in range(20001)]
    report = repair_reports(repair_conversations(spark.createDataFrame(rows, SCHEMA))).first()
    assert (report.cost, report.illegal) == (3 * 10001, 20000)
    assert report.audit == min(report.audit, "IK" + "RK" * 10000)


def test_empty_table(spark):
    assert repair_reports(repair_conversations(spark.createDataFrame([], SCHEMA))).count() == 0
