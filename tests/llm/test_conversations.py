"""The repair of conversations against trying every edit.  All turns are made up for the tests."""

import hashlib
import random
import re
from itertools import groupby

from martkit.llm.conversations import repair_conversations

SCHEMA = "conv_id long, note string, turn int, role string, text string"
SOUND = re.compile("(s?(ua)+)?")


def cheapest(rows):
    """Cost, audit and text of the best of all repairs, by trying them from the first turn on."""
    best = {("", ""): (0, "", [])}  # by role initials so far (their first and last two matter)
    seen = set()

    def insert(ways):
        for _ in range(2):
            for key, (cost, audit, lines) in list(ways.items()):
                for role in ("user", "assistant"):
                    offer(ways, key[0] + role[0], (cost + 2, audit + "I", [*lines, role + ":"]))

    def offer(ways, roles, way):
        if re.fullmatch("s?(ua)*u?", roles):
            roles = roles if len(roles) < 4 else roles[:-2]
            key = (roles, "")
            if key not in ways or way < ways[key]:
                ways[key] = way

    for role, text in rows:
        insert(best)
        after = {}
        gone = not text.strip(" \t\n\v\f\r") or (role, text) in seen
        cut = not re.search(r"[.!?][ \t\n\v\f\r]*\Z", text)
        seen.add((role, text))
        for (roles, _), (cost, audit, lines) in best.items():
            offer(after, roles, (cost + 3, audit + "D", lines))
            if not gone:
                offer(after, roles + (role[:1] or "x"), (cost + cut, audit + "K", [*lines, f"{role}:{text}"]))
                for new in ("user", "assistant"):
                    offer(after, roles + new[0], (cost + cut + 2, audit + "R", [*lines, f"{new}:{text}"]))
        best = after
    insert(best)
    return min(way for (roles, _), way in best.items() if SOUND.fullmatch(roles))


def test_repairs_are_the_cheapest(spark):
    rng = random.Random(4)
    texts = ["Hi.", "Yes!", "Well", "What? ", "", " ", None, "Long " * 50 + ".", "Ünd.\nso", "a.b"]
    rows = []
    for conversation in range(250):
        size = rng.choice([0, 1, 2, 3, 5, 8]) if conversation else 400
        same = rng.random() < 0.2
        for turn in range(size):
            role = "user" if same else rng.choice(["user", "assistant"] * 4 + ["system", None, "tool", ""])
            text = rng.choice(texts) if rng.random() < 0.6 else f"Number {rng.random()}."
            rows.append((conversation, "clash", rng.choice([turn, turn, turn, turn + 2, None]), role, text))
    rows += [(None, None, 0, "user", "No id."), (900, None, None, None, None)] + [(901, "x", 1, "user", "Same.")] * 3
    rows += [(902, "x", i, "user", f"Only users {i}.") for i in range(700)]
    found = {r.conv_id: r for r in repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    ordered = sorted(((c, t, r or " " if r is None else r, " " if x is None else x) for c, _, t, r, x in rows),
                     key=lambda r: (-1 if r[0] is None else r[0], r[1] is not None, r[1] or 0, r[2].encode(), r[3].encode()))
    count = 0
    for conversation, own in groupby(ordered, key=lambda r: r[0]):
        own = list(own)
        cost, audit, lines = cheapest([r[2:] for r in own])
        r = found[conversation]
        assert (r.cost, r.audit, r.repaired) == (cost, audit, "\n".join(lines)), own
        assert r.repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()
        turns = [t for _, t, _, _ in own if t is not None]
        assert r.gaps == (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0)
        blank = [not x.strip() for *_, x in own]
        again = [not b and own[i][2:] in [o[2:] for o in own[:i]] for i, b in enumerate(blank)]
        cut = [not re.search(r"[.!?]\s*\Z", x) and not b and not a for (*_, x), b, a in zip(own, blank, again)]
        assert (r.blank, r.duplicate, r.truncated) == (sum(blank), sum(again), sum(cut))
        initials = [o[2][:1] for o in own]
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        count += 1
    assert count == len(found)


def test_no_conversations(spark):
    assert repair_conversations(spark.createDataFrame([], SCHEMA), keep_text=False).collect() == []
