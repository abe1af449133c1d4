"""Conversation repair against a search over all edits; the chat turns are made up."""

import hashlib
import heapq
import random
import re


from voltaic.llm import conversations as cv

SCHEMA = "conv_id long, turn long, role string, text string, step string, letter string"


def is_sound(initials):
    return re.fullmatch("(s?(ua)+)?", initials) is not None


def search(turns):
    """Cheapest edits of (role, text, fault) turns by trying all of them in order of cost."""
    heap, best = [(0, "", 0, "", ())], None
    while heap:
        cost, audit, at, initials, kept = heapq.heappop(heap)
        if best and cost > best[0]:
            return best
        if at == len(turns) and is_sound(initials) and (best is None or audit < best[1]):
            best = (cost, audit, kept)
        if not re.fullmatch("s?(ua)*u?", initials):
            continue
        ways = [(2, "I", 0, r, "") for r in ("user", "assistant")]
        if at < len(turns):
            role, text, fault = turns[at]
            ways.append((3, "D", 1, None, None))
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                ways += [(extra, "K", 1, role, text)] + [(2 + extra, "R", 1, r, text) for r in ("user", "assistant")]
        for more, edit, step, role, text in ways:
            if cost + more <= 3 * len(turns):
                heapq.heappush(heap, (cost + more, audit + edit, at + step, initials + ("" if role is None else role[:1] or "?"), kept + (((role, text),) if role else ())))
    return best


def expected(rows):
    turns = sorted(((t is not None, t or 0, r if r is not None else " ", x if x is not None else " ") for _, t, r, x, *_ in rows))
    seen, judged = set(), []
    for _, _, role, text in turns:
        shown = text.strip(cv.SPACE)
        fault = "blank" if not shown else "duplicate" if (role, text) in seen else "truncated" if shown[-1] not in ".!?" else None
        seen.add((role, text))
        judged.append((role, text, fault))
    cost, audit, kept = search(judged)
    numbers = {t for known, t, *_ in turns if known}
    initials = [r[:1] for r, _, _ in judged]
    return (
        max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *[sum(f == k for *_, f in judged) for k in ("blank", "duplicate", "truncated")],
        sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit,
        hashlib.sha256("\n".join(f"{r}:{x}" for r, x in kept).encode()).hexdigest())


def test_repairs_are_the_cheapest(spark):
    rng = random.Random(7)
    rows = []
    for conv in [None, *range(60)]:
        for turn in range(rng.randint(1, 6)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None, ""])
            text = rng.choice(["Yes.", "No!", "cut off", "Well?  ", "", None, " \n", "é.", "Long word " * 300 + "."])
            rows.append((conv, rng.choice([turn, turn, turn + 2, None]), role, text, "kept", "x"))
    found = cv.conversation_repairs(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len({r[0] for r in rows})
    for row in found:
        assert tuple(row)[1:] == expected([r for r in rows if r[0] == row.conv_id]), row


def test_an_ending_is_worked_out_once(monkeypatch):
    import pyarrow as pa

    made = []
    monkeypatch.setattr(cv, "_before", lambda letter, rest, real=cv._before: made.append(letter) or real(letter, rest))
    signatures = sorted(s[::-1] for s in ["suaua", "uaua", "uaua", "xua", "uua", "ua"])
    list(cv._repairs(iter([pa.RecordBatch.from_pydict({"backwards": signatures[i:i + 2]}) for i in range(0, len(signatures), 2)])))
    endings = {s[:i] for s in signatures for i in range(1, len(s) + 1)}
    assert len(made) == len(endings)


def test_a_sound_conversation_stays_and_an_empty_table_works(spark):
    rows = [(1, 0, "system", "Be kind.", "", ""), (1, 1, "user", "Hi!", "", ""), (1, 2, "assistant", "Hello.", "", "")]
    turns = cv.examined(spark.createDataFrame(rows, SCHEMA))
    after = cv.repaired(turns, cv.audits(turns)).orderBy("step").collect()
    assert [(r.edit, r.turn, r.role, r.text) for r in after] == [("K", *r[1:4]) for r in rows]
    assert cv.conversation_repairs(spark.createDataFrame([], SCHEMA)).count() == 0
