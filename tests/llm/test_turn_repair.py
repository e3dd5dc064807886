"""Repair of conversations against trying all edits.  All turns are made up
for the tests."""

import functools
import hashlib
import random
from collections import defaultdict

from ordermart.llm import turn_repair

TURNS = "conv_id long, turn long, role string, text string, place string"
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
SPACE = " \t\n\x0b\x0c\r"


def cheapest(turns):
    """Cost and edits: the least of all (cost, edits), tried one by one."""

    @functools.lru_cache(None)
    def rest(i, last, inserted):
        found = [(0, "")] if i == len(turns) and last in ("", "a") else []
        if i < len(turns):
            role, fault = turns[i]
            found.append((3, "D", *rest(i + 1, last, 0)))
            price = 1 if fault == "truncated" else 0
            if fault in (None, "truncated"):
                if role and role in FOLLOWS[last]:
                    found.append((price, "K", *rest(i + 1, role, 0)))
                found += [(2 + price, "R", *rest(i + 1, r, 0)) for r in "ua" if r in FOLLOWS[last]]
        if inserted < 3:
            found += [(2, "I", *rest(i, r, inserted + 1)) for r in "ua" if r in FOLLOWS[last]]
        return min([(sum(f[::2]), "".join(f[1::2])) for f in found], default=(10 ** 6, ""))

    return rest(0, "", 0)


def expected(turns):
    """The report and the repaired lines of one conversation."""
    turns = sorted(((t is not None, t or 0, (r if r is not None else " "), (x if x is not None else " ")) for t, r, x in turns),
                   key=lambda t: (*t[:2], t[2].encode(), t[3].encode()))
    numbers, faults, seen = [t[1] for t in turns if t[0]], [], set()
    for _, _, role, text in turns:
        end = text.rstrip(SPACE)[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None)
        seen.add((role, text))
    first = [t[2][:1] for t in turns]
    cost, edits = cheapest(tuple(zip(first, faults)))
    lines, last, left = [], "", list(turns)
    for edit in edits:
        role = "a" if last == "u" else "u"
        _, _, own, text = left.pop(0) if edit != "I" else (0, 0, "", "")
        if edit != "D":
            last = own[:1] if edit == "K" else role
            lines.append(f"{own if edit == 'K' else {'u': 'user', 'a': 'assistant'}[role]}:{text}")
    return (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
            *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
            sum(a + b not in ("su", "ua", "au") for a, b in zip(first, first[1:])), cost, edits), "\n".join(lines)


def check(spark, rows):
    repaired, report = turn_repair.repair_turns(spark.createDataFrame([(*r, "x") for r in rows], TURNS), "test-turns")
    digests = {r.conv_id: r.repaired_sha256 for r in turn_repair.conversation_digests(repaired).collect()}
    turns = defaultdict(list)
    for conversation, *turn in rows:
        turns[conversation].append(tuple(turn))
    found = {r.conv_id: tuple(r)[1:] for r in report.collect()}
    assert set(found) == set(turns)
    for conversation, own in turns.items():
        want, lines = expected(own)
        assert found[conversation] == want, own
        empty = hashlib.sha256(b"").hexdigest()
        assert digests.get(conversation, empty) == hashlib.sha256(lines.encode()).hexdigest()


def test_random_conversations(spark):
    rng, rows = random.Random(4), []
    for c in range(600):
        for t in range(rng.randrange(1, 10)):
            rows.append((c, rng.choice([t, t, t, t // 2, None]), rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None]),
                         rng.choice([f"Turn {t}.", "Yes!", "cut off", "", " \n", None, f"say {t} ?\n\n", "a.\x85"])))
    check(spark, rows + rows[::7] + [(None, 1, "user", "No id.")])


def test_a_conversation_longer_than_a_segment(spark, monkeypatch):
    monkeypatch.setattr(turn_repair, "SEGMENT", 16)
    rng = random.Random(6)
    check(spark, [(1, t, rng.choice(["user", "assistant"]), rng.choice(["Same.", f"Turn {t}.", "cut"])) for t in range(300)]
          + [(1, 3, "user", "Same.")] * 50)


def test_no_turns(spark):
    repaired, report = turn_repair.repair_turns(spark.createDataFrame([], TURNS), "no-turns")
    assert repaired.collect() == [] and report.collect() == []
    assert turn_repair.conversation_digests(repaired).collect() == []
