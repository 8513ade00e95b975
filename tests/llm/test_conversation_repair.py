"""Conversation repair against a search over all edits. All turns are made up for the test."""

import hashlib
import random

from runledger.llm.conversation_repair import repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, audit int"
SPACE = " \t\n\v\f\r"


def cheapest(rows):
    """(cost, letters, repaired turns) of the best repair; rows are (role, text, fault).

    Works from the end: what the rest needs after each role that may have come last.
    """
    table = {}
    for i in range(len(rows), -1, -1):
        now = {}
        for last in ("", "s", "u", "a"):
            wanted = "assistant" if last == "u" else "user"
            found = [(0, "", ())] if i == len(rows) and last in ("", "a") else []
            if i < len(rows):
                role, text, fault = rows[i]
                later = table[i + 1]
                cost, letters, turns = later[last]
                found.append((4 + cost, "D" + letters, turns))
                if fault not in ("blank", "duplicate"):
                    extra = 3 * (fault == "truncated")
                    if role[:1] == wanted[0] or (role[:1] == "s" and last == ""):
                        cost, letters, turns = later[role[:1]]
                        found.append((extra + cost, "K" + letters, (f"{role}:{text}", *turns)))
                    cost, letters, turns = later[wanted[0]]
                    found.append((3 + extra + cost, "R" + letters, (f"{wanted}:{text}", *turns)))
            now[last] = min(found, default=(10**9, "", ()))
        for _ in range(4):
            for last in now:
                wanted = "assistant" if last == "u" else "user"
                cost, letters, turns = now[wanted[0]]
                now[last] = min(now[last], (3 + cost, "I" + letters, (f"{wanted}:", *turns)))
        table[i] = now
    return table[0][""]


def expected(rows):
    rows = sorted(((turn is not None, turn, " " if role is None else role, " " if text is None else text) for _, turn, role, text, _ in rows), key=lambda r: (r[0], r[1] or 0, r[2].encode(), r[3].encode()))
    seen, judged = set(), []
    for _, _, role, text in rows:
        core = text.strip(SPACE)
        fault = "blank" if not core else "duplicate" if (role, text) in seen else "truncated" if core[-1] not in ".!?" else ""
        seen.add((role, text))
        judged.append((role, text, fault))
    turns = [turn for there, turn, *_ in rows if there]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    faults = [f for *_, f in judged]
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(judged, judged[1:]))
    cost, letters, lines = cheapest(judged)
    return gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, letters, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_repairs_equal_a_full_search(spark):
    rng = random.Random(5)
    conversations = {}
    for conv_id in [None, *range(300)]:
        size = 150 if conv_id == 7 else rng.randrange(1, 12)
        rows = []
        for i in range(size):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", None, "tool", "", "ü"])
            text = rng.choice(["Yes.", "No", "Why?", "", None, " \t", "Fine!\n", "日本", f"Turn {i}.", f"Turn {i}.\x85 ", "a" * 9000])
            rows.append((conv_id, rng.choice([i, i, i, i + 3, None]), role, text, 1))
        conversations[conv_id] = rows + rows[: rng.randrange(3)]
    conversations[8] = conversations[8][:1] * 50
    table = spark.createDataFrame([r for rows in conversations.values() for r in rows], SCHEMA).repartition(5)
    got = {r[0]: tuple(r)[1:] for r in repair_conversations(table).collect()}
    assert got.keys() == conversations.keys()
    for conv_id, rows in conversations.items():
        assert got[conv_id] == expected(rows), conv_id


def test_no_rows(spark):
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
