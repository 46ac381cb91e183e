"""Chat formatting: conversations come back whole from a tree that holds each shared
opening once.  All turns are made up."""

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from callboard.llm import bpe
from callboard.llm import chat_forest as cf

SCHEMA = "text string, tokens string, turn bigint, conv_id bigint, role string"


@given(st.lists(st.sampled_from(["[", "<", "\\", "INST]", "/INST]", "/s>", "s>", "x"])).map("".join))
def test_escaping_is_reversible(text):
    escaped = cf.escape(text)
    assert not any(control in escaped for control in cf.CONTROLS)
    assert cf.unescape(escaped) == text


def _conversations():
    rnd = random.Random(4)
    openings = [[("system", "Be brief."), ("user", f"Question {i}?")] for i in range(3)]
    found = {}
    for c in range(60):
        turns = list(rnd.choice(openings))[: rnd.randint(1, 2)] if c % 4 else []
        turns += [(rnd.choice(["user", "assistant"]), rnd.choice(["Yes é.", "No </s>", "[\\INST]", ""])) for _ in range(rnd.randint(0, 4))]
        found[10 * c] = turns or [("user", "Alone.")]
    found[5] = found[10] = [("user", "Same."), ("assistant", "Copy.")]
    found[7] = found[5][:1]
    found[8] = [(None, None), ("assistant", None), ("tool", "x" * 200_000)]
    return found


@pytest.fixture(scope="module")
def forest(spark):
    found = _conversations()
    rows = [(text, "x", i - 2 if i > 1 else None, c, role) for c, turns in found.items() for i, (role, text) in enumerate(turns, 1)]
    rows = [r for r in rows if r[2] is not None or r[3] % 10 == 0] + [("No conversation.", "x", 1, None, "user")]
    random.Random(1).shuffle(rows)
    kept = {}
    for text, _, turn, c, role in sorted(rows, key=lambda r: (r[2] is not None, r[2] or 0)):
        if c is not None:
            kept.setdefault(c, []).append((role or "", text or ""))
    return kept, cf.chat_forest(spark.createDataFrame(rows, SCHEMA).repartition(6), bpe.default_rank_path())


def test_conversations_come_back(forest):
    kept, tree = forest
    expected = []
    for c, turns in kept.items():
        loss = "".join(text for role, text in turns if role == "assistant")
        formatted = "".join("".join(cf.format_turn(*turn)) for turn in turns)
        whole = "".join(f"{role}\n{text}\n" for role, text in turns)
        digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
        expected.append((c, len(turns), digest(whole), len(loss), digest(loss), len(formatted)))
    read = cf.read_conversations(tree, bpe.default_rank_path())
    assert sorted(map(tuple, cf.conversation_digests(read).collect())) == sorted(expected)


def test_layout_is_one_depth_first_tree(forest):
    kept, tree = forest
    rows = sorted(tree.alone.union(tree.shared).collect(), key=lambda r: r.start)
    openings = {tuple(turns[:n]) for turns in kept.values() for n in range(1, len(turns) + 1)}
    assert len(rows) == len(openings)  # every opening ends in one turn of the tree
    place, sequence, path, seen = 0, [], [], set()
    for row in rows:
        ids = np.frombuffer(row.token_ids, "<u4").tolist()
        assert row.start == place
        before = [t for a in row.attends for t in sequence[a.start : a.end]]
        assert row.position == len(before)
        # Depth-first: the turn continues a path that ends in the turn written last.
        while path and path[-1][1] > row.position:
            path.pop()
        assert (path[-1][1] if path else 0) == row.position
        path.append((row.start, row.position + len(ids)))
        sequence += ids
        place += len(ids)
        seen.add(tuple(before + ids))
        turns = kept[row.conv_id][: row.turn_no]
        expected = [t for turn in turns for piece in cf.format_turn(*turn) for t in bpe.encode(piece, bpe.default_rank_path())]
        assert before + ids == expected
    assert len(seen) == len(rows)


def test_empty_table(spark):
    tree = cf.chat_forest(spark.createDataFrame([], SCHEMA), bpe.default_rank_path())
    assert cf.conversation_digests(cf.read_conversations(tree, bpe.default_rank_path())).count() == 0
