"""Repair of conversations whose turns are out of order, missing or broken.

A sound conversation is an optional system turn and then user and assistant turns in
pairs. The cheapest edits that make a conversation sound come from aligning its turns
with that pattern at every length it can have.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby, zip_longest

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from pulsegraph.functions.state import RunFolder

DELETE, INSERT, REROLE, CUT_OFF = 4, 3, 3, 3
_SPACES = " \t\n\x0b\x0c\r"
# What a repaired conversation holds so far: nothing, a system turn, or a last turn by the user or the assistant.
_FRESH, _SYSTEM, _USER, _ASSISTANT = range(4)
_AFTER = {"s": _SYSTEM, "u": _USER, "a": _ASSISTANT}
_NEXT = {_FRESH: "user", _SYSTEM: "user", _ASSISTANT: "user", _USER: "assistant"}
_FAR = 1 << 60


class _Alignment:
    """Wagner-Fischer alignment of turns with patterns that end with a given role.

    A turn is one letter: its role's initial (``o`` for any other), in capitals if its
    text is cut off, or ``-`` if it must go. Patterns of all lengths end alike, so the
    table is filled from the end and holds the cost of the turns from ``i`` on against the
    last ``k`` roles for every length at once. Only cells that can stay within ``limit``
    are filled: a surplus of roles needs as many insertions, a surplus of turns as many
    deletions.
    """

    def __init__(self, turns: str, last: str, limit: int):
        self.turns, self.roles = turns, (last, "a" if last == "u" else "u")
        n = len(turns)
        self.widest = n + limit // INSERT
        self.cost = [[_FAR] * (self.widest + 2) for _ in range(n + 1)]
        for i in range(n, -1, -1):
            row, below = self.cost[i], self.cost[i + 1] if i < n else None
            for k in range(max(0, n - i - limit // DELETE), min(self.widest, n - i + limit // INSERT) + 1):
                best = 0 if i == n and k == 0 else _FAR
                if below:
                    best = min(below[k] + DELETE, self.keep(i, k) + below[k - 1] if k else _FAR)
                row[k] = min(best, row[k - 1] + INSERT if k else _FAR)

    def keep(self, i: int, k: int) -> int:
        """Cost of keeping turn ``i`` as the ``k``-th role from the end."""
        turn = self.turns[i]
        if turn == "-":
            return _FAR
        return (0 if turn.lower() == self.roles[(k - 1) % 2] else REROLE) + (CUT_OFF if turn.isupper() else 0)

    def edits(self, i: int, k: int) -> str:
        """The first in ASCII order of the cheapest edits of the turns from ``i`` on."""
        out = []
        while i < len(self.turns) or k:
            here, below = self.cost[i][k], self.cost[i + 1] if i < len(self.turns) else None
            if below and below[k] + DELETE == here:
                out.append("D")
                i += 1
            elif k and self.cost[i][k - 1] + INSERT == here:
                out.append("I")
                k -= 1
            else:
                out.append("K" if self.turns[i].lower() == self.roles[(k - 1) % 2] else "R")
                i, k = i + 1, k - 1
        return "".join(out)

    def best(self, shortest: int, system: bool = False) -> tuple[int, str] | None:
        """Least cost and edits over the patterns of ``shortest`` roles, two more and so
        on, after a system turn if asked for."""
        found = {}
        for k in range(shortest, self.widest + 1, 2):
            if not system:
                found[k, 0] = self.cost[0][k]
                continue
            for i, turn in enumerate(self.turns):
                if turn in "sS":
                    found[k, i] = i * DELETE + (CUT_OFF if turn == "S" else 0) + self.cost[i + 1][k]
        least = min(found.values(), default=_FAR)
        if least >= _FAR:
            return None
        ties = [(k, i) for (k, i), cost in found.items() if cost == least]
        return least, min("D" * i + "K" + self.edits(i + 1, k) if system else self.edits(0, k) for k, i in ties)


def _greedy_cost(turns: str) -> int:
    """Cost of edits that look at one turn at a time, with room for a missing role at
    either end: no cheapest edits cost more."""
    cost, role = 2 * INSERT, "u"
    for turn in turns:
        keep = _FAR if turn == "-" else (REROLE * (turn.lower() != role)) + CUT_OFF * turn.isupper()
        cost += min(keep, DELETE)
        if keep < DELETE:
            role = "a" if role == "u" else "u"
    return cost


@lru_cache(maxsize=1 << 16)
def alignments(turns: str) -> dict[tuple[int, int], tuple[int, str]]:
    """Cheapest edits of some successive turns: {(state before, state after): (cost, edits)}."""
    limit = _greedy_cost(turns)
    nothing = len(turns) * DELETE, "D" * len(turns)
    found = {(_FRESH, _FRESH): nothing, (_SYSTEM, _SYSTEM): nothing}
    only = [(CUT_OFF * (turn == "S"), "D" * i + "K" + "D" * (len(turns) - 1 - i)) for i, turn in enumerate(turns) if turn in "sS"]
    if only:
        found[_FRESH, _SYSTEM] = (min(only)[0] + (len(turns) - 1) * DELETE, min(only)[1])
    for last, state in (("a", _ASSISTANT), ("u", _USER)):
        table = _Alignment(turns, last, limit)
        # An even number of roles that ends with the assistant begins with the user. At first and after a
        # system turn one role must follow at least, as otherwise the state would stay.
        after_user, after_other = (1, 0) if last == "a" else (0, 1)
        found[_USER, state] = table.best(after_user)
        found[_ASSISTANT, state] = table.best(after_other)
        found[_SYSTEM, state] = table.best(after_other or 2)
        found[_FRESH, state] = min(filter(None, (found[_SYSTEM, state], table.best(after_other or 2, system=True))))
    return found


def _letters(chain: tuple | None) -> Iterator[str]:
    while chain:
        yield from chain[0]
        chain = chain[3]


def _before(a: tuple, b: tuple) -> bool:
    """Whether the edits of chain ``a`` come before those of ``b``."""
    return next((x < y for x, y in zip_longest(_letters(a), _letters(b), fillvalue="") if x != y), False)


def joined(pieces: list[dict[tuple[int, int], tuple[int, str]]]) -> tuple[int, list[tuple[int, str]]]:
    """Cheapest edits of a whole conversation from those of its pieces: the cost, and for
    each piece the state before it and its edits."""
    # State before a piece: (cost from there on, (edits, state, state after, rest of the chain)).
    best: dict = {_FRESH: (0, None), _ASSISTANT: (0, None)}
    for options in reversed(pieces):
        now: dict = {}
        for (state, after), (cost, edits) in options.items():
            if after in best:
                total, chain = best[after][0] + cost, (edits, state, after, best[after][1])
                if state not in now or total < now[state][0] or (total == now[state][0] and _before(chain, now[state][1])):
                    now[state] = total, chain
        best = now
    cost, chain = best[_FRESH]
    steps = []
    while chain:
        steps.append((chain[1], chain[0]))
        chain = chain[3]
    return cost, steps


def _python_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[column.to_pylist() for column in batch.columns])


def _record_batches(rows: Iterator[tuple], schema: pa.Schema, most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Rows as batches of about ``most`` characters of text."""
    held, size = [], 0

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)

    for row in rows:
        held.append(row)
        size += 64 + sum(len(x) for x in row if isinstance(x, str))
        if size > most:
            yield batch()
            held, size = [], 0
    if held:
        yield batch()


def _map_rows(df: DataFrame, change: Callable[[Iterator[tuple]], Iterator[tuple]], kept: list[str], added: str) -> DataFrame:
    """Apply ``change`` to the rows of each partition as a stream. It returns the columns
    ``kept`` and those that ``added`` declares."""
    schema = T.StructType(df.select(*kept).schema.fields + T.DataType.fromDDL(added).fields)
    kinds = to_arrow_schema(schema)
    return df.mapInArrow(lambda batches: _record_batches(change(_python_rows(batches)), kinds), schema)


class ConversationRepair:
    """Faults of every conversation in ``turns`` and the cheapest edits that mend it.

    Turns are taken by ``turn`` (nulls first, then by role and text). The first of these
    faults counts for a turn: blank text, the role and text of an earlier turn, text
    whose last character is not a full stop, exclamation or question mark. Keeping a
    turn is free, another role costs 3, an inserted turn without text 3, a deletion 4, and
    keeping a cut-off turn 3 more. Blank and repeated turns are always deleted.
    Of equally cheap edits the first in ASCII order of their initials (D, I, K, R) is taken.

    A null role or text counts as empty; a role only fits the pattern by its first letter,
    in lower case. Rows without a conversation id are left out. An empty table gives no rows.

    The sorted turns are written once to the shared checkpoint folder. Long conversations
    are cut into pieces of at most ``piece`` turns that are aligned apart, for
    every state the conversation can have before and after them; only these results,
    a few letters a turn, meet in one task.
    """

    def __init__(self, turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text", piece: int = 256):
        self.run = RunFolder(turns.sparkSession, "conversations")
        own = turns.where(F.col(conversation).isNotNull()).select(
            F.col(conversation).alias("conversation"), F.col(turn).alias("turn"),
            F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
        order = [F.col("conversation"), F.col("turn").asc_nulls_first()]
        ordered = own.repartitionByRange(*order).sortWithinPartitions(*order, "role", "text")
        self.rows = self.run.write("turns", ordered.withColumn("at", F.monotonically_increasing_id()))
        self.rows = self.rows.withColumn("piece", F.expr(f"at div {piece}"))
        self.plan = self.run.write("plan", self._plan())

    def _plan(self) -> DataFrame:
        """(conversation, blank, duplicate, truncated, illegal, cost, steps)"""
        trimmed = F.rtrim(F.col("text"), F.lit(_SPACES))
        seen = Window.partitionBy("conversation", "role", F.md5("text")).orderBy("at")
        faults = self.rows.select(
            "conversation", "piece", "at", F.substring("role", 1, 1).alias("initial"), (trimmed == "").alias("blank"),
            (F.row_number().over(seen) > 1).alias("seen"), (~F.right(trimmed, F.lit(1)).isin(*".!?")).alias("open"))
        faults = (faults.withColumn("duplicate", ~F.col("blank") & F.col("seen"))
                  .withColumn("truncated", ~F.col("blank") & ~F.col("seen") & F.col("open")))
        initial = F.when(F.col("initial").isin(*"sua"), F.col("initial")).otherwise("o")
        letter = (F.when(F.col("blank") | F.col("duplicate"), "-")
                  .when(F.col("truncated"), F.upper(initial)).otherwise(initial))
        count = {name: F.sum(F.col(name).cast("long")).alias(name) for name in ("blank", "duplicate", "truncated")}
        pieces = (faults.groupBy("conversation", "piece")
                  .agg(F.sort_array(F.collect_list(F.struct("at", letter.alias("letter"), initial.alias("initial")))).alias("t"),
                       *count.values())
                  .select("conversation", "piece", *count, F.array_join("t.letter", "").alias("letters"),
                          F.array_join("t.initial", "").alias("initials")))

        def align(rows: Iterator[tuple]) -> Iterator[tuple]:
            for *own, letters, initials in rows:
                yield *own, initials, [(a, b, cost, edits) for (a, b), (cost, edits) in alignments(letters).items()]

        aligned = _map_rows(pieces, align, ["conversation", "piece", *count, "initials"],
                            "options array<struct<before:int, after:int, cost:long, edits:string>>")
        whole = aligned.groupBy("conversation").agg(
            *[F.sum(name).alias(name) for name in count],
            F.sort_array(F.collect_list(F.struct("piece", "initials", "options"))).alias("pieces"))

        def join(rows: Iterator[tuple]) -> Iterator[tuple]:
            for *own, pieces in rows:
                initials = "".join(p["initials"] for p in pieces)
                illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
                cost, steps = joined([{(o["before"], o["after"]): (o["cost"], o["edits"]) for o in p["options"]} for p in pieces])
                yield *own, illegal, cost, [(p["piece"], *step) for p, step in zip(pieces, steps)]

        return _map_rows(whole, join, ["conversation", *count],
                         "illegal long, cost long, steps array<struct<piece:long, state:int, edits:string>>")

    def report(self) -> DataFrame:
        """For each conversation: missing turn numbers (``gaps``), turns by first fault,
        neighbouring roles that may not follow each other (``illegal``), and the cost and
        initials of the cheapest edits (``audit``)."""
        gaps = self.rows.groupBy("conversation").agg(
            F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"))
        return self.plan.join(gaps, "conversation").select(
            "conversation", "gaps", "blank", "duplicate", "truncated", "illegal", "cost",
            F.array_join("steps.edits", "").alias("audit"))

    def _mended(self, *keys: str) -> DataFrame:
        """Edits and turns as one sorted stream, each piece's edits before its turns."""
        steps = self.plan.select("conversation", F.explode("steps").alias("s")).select(
            "conversation", "s.piece", F.lit(-1).cast("long").alias("at"), F.col("s.state").cast("string").alias("role"),
            F.col("s.edits").alias("text"))
        both = steps.unionByName(self.rows.select(*steps.columns))
        return both.repartition(*keys).sortWithinPartitions("conversation", "piece", "at")

    def turns(self) -> DataFrame:
        """The repaired turns, in order of ``piece`` and ``place`` within a conversation, with
        the edit (I, K or R) that each comes from."""
        stream = self._mended("conversation", "piece")
        return _map_rows(stream, lambda rows: (r for r in repaired(rows) if r[3]), ["conversation", "piece"],
                         "place int, edit string, role string, text string")

    def digests(self) -> DataFrame:
        """``repaired_sha256`` of each conversation: its repaired turns as ``role:text``, joined
        by line feeds. A digest needs a conversation's text in one pass, which never holds
        more than a batch of turns."""
        stream = self._mended("conversation")

        def digest(rows: Iterator[tuple]) -> Iterator[tuple]:
            for conversation, own in groupby(repaired(rows), lambda r: r[0]):
                sha, between = hashlib.sha256(), ""
                for *_, edit, role, text in own:
                    if edit:
                        sha.update(f"{between}{role}:{text}".encode())
                        between = "\n"
                yield conversation, sha.hexdigest()

        return _map_rows(stream, digest, ["conversation"], "repaired_sha256 string")


def repaired(stream: Iterator[tuple]) -> Iterator[tuple]:
    """Repaired turns (conversation, piece, place, edit, role, text) from a stream in which
    each piece's edits come before its turns. A row without an edit marks the start of a piece."""
    edits, at, place, state = "", 0, 0, _FRESH
    for conversation, piece, position, role, text in stream:
        if position < 0:
            edits, at, place, state = text, 0, 0, int(role)
            yield conversation, piece, -1, None, None, None
        kept = position >= 0
        # Insertions up to the next turn's edit; those after the last turn follow it at once.
        while at < len(edits) and (kept or edits[at] == "I"):
            edit = edits[at]
            at += 1
            if edit == "D":
                kept = False
                continue
            if edit == "K":
                new, words, state = role, text, _AFTER[role[0]]
            else:
                new, words = _NEXT[state], "" if edit == "I" else text
                state = _AFTER[new[0]]
            yield conversation, piece, place, edit, new, words
            place += 1
            kept = kept and edit == "I"
