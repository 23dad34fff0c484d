"""Repairing the turn structure of conversations at least cost.

A sound conversation may start with a system turn and goes on with pairs of a user and an
assistant turn.  Every turn is kept, given another role or deleted, and empty turns may be
inserted.  The cheapest way is a shortest path through the turns and the four states that a
conversation can be in.  The weight of a path is one whole number: its high digits are the
cost, its low digits spell the edits, in places of fixed width with zeros behind the last
letter.  So the smallest number is the cheapest path, and the first by letters among equals.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.llm.common import SPACE

KEEP, REROLE, DELETE, INSERT = "KRDI"
KEEP_COST, REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 0, 2, 3, 2, 1

#: States: nothing yet, behind the system turn, behind a user turn, behind an assistant turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
#: The turn that can follow each state, and the state behind it.
_NEXT = {_START: ("user", _USER), _SYSTEM: ("user", _USER), _USER: ("assistant", _ASSISTANT), _ASSISTANT: ("user", _USER)}
#: Turns that are weighed together; longer conversations go on from the best paths to each state.
_BLOCK_TURNS = 128
#: A place holds the edits of one turn: up to two insertions and what happens to the turn.
_PLACE_BITS = 24


def _inserted(state: int) -> Iterator[tuple[str, int, int]]:
    """No, one and two insertions: their letters, their cost and the state behind them."""
    for count in range(3):
        yield INSERT * count, INSERT_COST * count, state
        state = _NEXT[state][1]


def _edits(state: int, turn: str) -> Iterator[tuple[str, int, int]]:
    """What can happen at a turn: letters, cost and next state.  ``turn`` is its role's initial, a capital if truncated.

    Insertions never come before a deletion: behind it they cost the same and spell an earlier word.
    """
    yield DELETE, DELETE_COST, state
    extra = TRUNCATED_COST if turn.isupper() else 0
    if turn in "sS" and state == _START:
        yield KEEP, KEEP_COST + extra, _SYSTEM
    for letters, cost, behind in _inserted(state):
        role, then = _NEXT[behind]
        fits = turn.lower() == role[0]
        yield letters + (KEEP if fits else REROLE), cost + extra + (KEEP_COST if fits else REROLE_COST), then


def _place(letters: str) -> int:
    return int.from_bytes(letters.encode().ljust(_PLACE_BITS // 8, b"\0"))


@lru_cache(4096)
def _steps(turn: str) -> list[tuple[int, int, int, int]]:
    return [(state, then, cost, _place(letters)) for state in _NEXT for letters, cost, then in _edits(state, turn)]


@lru_cache(2**16)
def cheapest_paths(turns: str, starts: tuple[tuple[int, int], ...]) -> dict[int, tuple[int, int, list[str]]]:
    """For each state behind ``turns``: the cost so far, which start the best path has and its edits by turn.

    ``starts`` are states and costs, the first by letters first.
    """
    digits = _PLACE_BITS * len(turns)
    one = 1 << (digits + 2)  # two bits tell the starts apart
    weights = {state: cost * one + (order << digits) for order, (state, cost) in enumerate(starts)}
    for turn in turns:
        digits -= _PLACE_BITS
        after: dict[int, int] = {}
        for state, then, cost, letters in _steps(turn):
            if state in weights:
                weight = weights[state] + cost * one + (letters << digits)
                if then not in after or weight < after[then]:
                    after[then] = weight
        weights = after
    size = _PLACE_BITS // 8
    found = {}
    for state, weight in weights.items():
        cost, low = divmod(weight, one)
        spelled = (low % (one >> 2)).to_bytes(size * len(turns))
        edits = [spelled[i:i + size].rstrip(b"\0").decode() for i in range(0, len(spelled), size)]
        found[state] = cost, low // (one >> 2), edits
    return found


@dataclass
class _Path:
    """The best way to a state: its edits and the repaired text so far."""

    cost: int = 0
    audit: str = ""
    state: int = _START
    texts: list[str] | None = None
    digest: object = field(default_factory=hashlib.sha256)
    begun: bool = False

    def extended(self, cost: int, edits: list[str], turns: list[tuple[str, str] | None]) -> _Path:
        """This path with the edits of more turns; a deleted turn may be None."""
        state, lines = self.state, []
        for letters, turn in zip(edits, turns, strict=True):
            for letter in letters:
                if letter == DELETE:
                    continue
                role, then = _NEXT[state]
                if letter == INSERT:
                    lines.append(f"{role}:")
                else:
                    own, text = turn
                    if letter == KEEP and own[:1] == "s":
                        then = _SYSTEM
                    lines.append(f"{own if letter == KEEP else role}:{text}")
                state = then
        digest = self.digest.copy()
        if lines:
            digest.update((("\n" if self.begun else "") + "\n".join(lines)).encode("utf-8", "replace"))
        return _Path(cost, self.audit + "".join(edits), state, None if self.texts is None else self.texts + lines,
                     digest, self.begun or bool(lines))


class _Repair:
    """One conversation, read turn by turn."""

    def __init__(self, keep_text: bool):
        self._paths = [_Path(texts=[] if keep_text else None)]
        self._pattern: list[str] = []
        self._turns: list[tuple[str, str] | None] = []
        self._deleted: list[int] = [0]
        self.blank = self.duplicate = self.truncated = self.illegal = self._distinct = 0
        self._first = self._last = self._initial = None

    def add(self, turn: int | None, role: str, text: str, fault: str | None) -> None:
        if turn is not None and turn != self._last:
            self._distinct += 1
            self._first = turn if self._first is None else self._first
            self._last = turn
        if self._initial is not None and self._initial + role[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        self._initial = role[:1]
        if fault in ("blank", "duplicate"):
            self.blank += fault == "blank"
            self.duplicate += fault == "duplicate"
            self._deleted[-1] += 1
            return
        self.truncated += fault == "truncated"
        initial = role[:1] if role[:1] in ("s", "u", "a") else "x"
        self._pattern.append(initial.upper() if fault == "truncated" else initial)
        self._turns.append((role, text))
        self._deleted.append(0)
        if len(self._pattern) == _BLOCK_TURNS:
            self._advance()

    def _advance(self) -> None:
        """Goes on to the best path to each state behind the turns at hand, in the order of their letters.

        Turns that must go are deleted on every path, before anything else there.
        """
        starts = tuple((p.state, p.cost) for p in self._paths)
        found = cheapest_paths("".join(self._pattern), starts)
        ordered = sorted(found.values(), key=lambda f: (f[1], f[2]))
        forced = [DELETE * n for n in self._deleted]
        self._paths = [self._paths[start].extended(cost, [d + e for d, e in zip(forced, [*edits, ""], strict=True)],
                                                   [*self._turns, None])
                       for cost, start, edits in ordered]
        self._pattern, self._turns, self._deleted = [], [], [0]

    def finish(self) -> _Path:
        """The cheapest path that ends behind an assistant turn or holds no turn at all, with the turns that must go."""
        starts = tuple((p.state, p.cost) for p in self._paths)
        found = cheapest_paths("".join(self._pattern), starts)
        ends = [(cost + more, start, edits, letters) for cost, start, edits, state in
                ((*f, state) for state, f in found.items())
                for letters, more, then in _inserted(state) if then in (_START, _ASSISTANT)]
        cost, start, edits, letters = min(ends)
        spelled = [DELETE * n + e for n, e in zip(self._deleted, [*edits, letters], strict=True)]
        return self._paths[start].extended(cost + DELETE_COST * (self.blank + self.duplicate), spelled, [*self._turns, None])

    @property
    def gaps(self) -> int:
        return 0 if self._first is None else self._last - self._first + 1 - self._distinct


def _faults(role: Column, text: Column) -> Column:
    """The first fault of a turn by itself."""
    return F.when(~text.rlike(f"[^{SPACE[1:-1]}]"), "blank") \
        .when(~text.rlike(rf"[.!?]{SPACE}*\z"), "truncated")


def repair_conversations(turns: DataFrame, keep_text: bool = True) -> DataFrame:
    """One row per ``conv_id`` of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``): its faults and cheapest repair.

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` and ``truncated`` count turns by their first
    fault; ``illegal`` counts neighbours whose roles can't follow each other.  ``cost`` and ``audit`` are the cost
    and the letters of the edits: keep, rerole, delete, insert.  ``repaired`` is the repaired conversation, a line
    ``role:text`` for each turn, and ``repaired_sha256`` its checksum; without ``keep_text`` only the checksum is
    made, and a conversation of any length takes little memory.

    A null role or text counts as one space; null turn numbers come first.  Turns of equal number are ordered by
    role and text.  Rows with a null ``conv_id`` form one conversation.  Other columns are ignored.

    All turns of a conversation are sorted into one task and pass through it in small batches: its checksum depends
    on every turn before.
    """
    # One exchange by conversation also serves the window, whose keys start with it.
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"),
                        F.coalesce("text", F.lit(" ")).alias("text")) \
        .withColumn("_text", F.xxhash64("text")).withColumn("_again", F.md5("text")).repartition("conv_id")
    first = F.expr("row_number() OVER (PARTITION BY conv_id, role, _text, _again ORDER BY turn)")
    rows = rows.withColumn("_nth", first).withColumn("fault", _faults(F.col("role"), F.col("text"))) \
        .withColumn("fault", F.when((F.col("_nth") > 1) & F.coalesce(F.col("fault") != "blank", F.lit(True)), "duplicate")
                    .otherwise(F.col("fault"))) \
        .select("conv_id", "turn", "role", "text", "fault").sortWithinPartitions("conv_id", "turn", "role", "text")
    conv_type = turns.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {conv_type}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, " \
             "audit string, repaired string, repaired_sha256 string"

    def turns_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                yield from zip(*(c.to_pylist() for c in batch.slice(at, 1024).columns), strict=True)

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, names = [], [part.split()[0] for part in schema.split(", ")]
        for conversation, own in groupby(turns_of(batches), key=lambda row: row[0]):
            state = _Repair(keep_text)
            for _, *turn in own:
                state.add(*turn)
            best = state.finish()
            done.append((conversation, state.gaps, state.blank, state.duplicate, state.truncated, state.illegal, best.cost,
                         best.audit, None if best.texts is None else "\n".join(best.texts), best.digest.hexdigest()))
            if len(done) == 512:
                yield _batch(done, names)
                done = []
        if done:
            yield _batch(done, names)

    result = rows.mapInArrow(repair, schema)
    return result if keep_text else result.drop("repaired")


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    columns = [pa.array(c) for c in zip(*rows, strict=True)]
    columns = [c.cast(pa.string()) if pa.types.is_null(c.type) else c for c in columns]
    return pa.RecordBatch.from_arrays(columns, names)
