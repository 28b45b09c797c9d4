"""Repairing the turn structure of conversations with a generalised LR parser.

A conversation should be a system turn or none, then pairs of a user turn and
an assistant turn.  Where its turns don't follow that grammar, they are
deleted, given another role or joined by new empty turns, as cheaply as
possible.  The parser follows all choices at once: its stacks form a graph that
shares what they have in common, and stacks with equal tops are merged into the
one with the smaller (cost, audit), since they can go on in the same ways.

Turns pass through a task in order and leave it as soon as all stacks agree on
them, so a conversation of any length needs little memory.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable, Iterator
from functools import cache
from itertools import count, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RETYPE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
ROLES = {"u": "user", "a": "assistant"}
SPACE = " \t\n\x0b\f\r"
BLANK, COPY, CUT = "blank", "duplicate", "truncated"

# dialogue -> [s] pairs | nothing;  pairs -> pairs u a | u a.  Roles that may follow each stack top:
_SHIFTS = {"start": "su", "s": "u", "u": "a", "pairs": "u"}
_ACCEPTS = {"start", "pairs"}

BATCH_ROWS = 1000

Stack = tuple[str, ...]
Edit = tuple[str, str | None, str | None]


def shift(stack: Stack, role: str) -> Stack | None:
    """The stack after a turn of ``role``, with complete pairs reduced, or None where the grammar has no such turn."""
    if not role or role not in _SHIFTS[stack[-1]]:
        return None
    if role != "a":
        return (*stack, role)
    below = stack[:-1]
    return below if below[-1] == "pairs" else (*below, "pairs")


def _with_inserts(stack: Stack) -> Iterator[tuple[Stack, str]]:
    """A stack after no, one, two... inserted turns, with their roles, until its top comes back."""
    tops, roles = set(), ""
    while stack[-1] not in tops:
        yield stack, roles
        tops.add(stack[-1])
        role = next(r for r in ROLES if shift(stack, r))
        stack, roles = shift(stack, role), roles + role


@cache
def moves(stack: Stack, role: str, must_go: bool) -> list[tuple[str, int, str, Stack]]:
    """Ways to take in one turn: edit letters, cost, roles of the turns written, next stack."""
    out = [("D", DELETE, "", stack)]
    if must_go:
        return out
    for after, new in _with_inserts(stack):
        edits, cost = "I" * len(new), INSERT * len(new)
        if kept := shift(after, role):
            out.append((edits + "K", cost, new + role, kept))
        out += [(edits + "R", cost + RETYPE, new + r, retyped) for r in ROLES if (retyped := shift(after, r))]
    return out


@cache
def ending(stack: Stack) -> tuple[str, int, str]:
    """The turns to insert so that the conversation may end: edit letters, cost, roles."""
    new = next(roles for after, roles in _with_inserts(stack) if after[-1] in _ACCEPTS)
    return "I" * len(new), INSERT * len(new), new


class Repair:
    """The cheapest repair of one conversation; of equally cheap ones that with the smallest audit in ASCII order.

    Edits come out in order as (edit, role, text): K kept, R given another
    role, I inserted, D deleted (without role and text).
    """

    def __init__(self):
        # By stack top: cost, rank of its audit among the others, last link of its edits, stack.
        # A link is [link before, edit letters, roles written, role, text]; stacks share their first links.
        self._tops = {"start": (0, 0, [None, "", "", None, None], ("start",))}

    def add(self, role: str, text: str | None, fault: str | None) -> list[Edit]:
        """Take in the next turn and return the edits that no later turn can change."""
        found: dict[str, tuple] = {}
        extra = TRUNCATED if fault == CUT else 0
        for cost, rank, link, stack in self._tops.values():
            for edits, more, roles, after in moves(stack, role[:1], fault in (BLANK, COPY)):
                key = (cost + more + (0 if edits == "D" else extra), rank, edits)
                top = after[-1]
                if top not in found or key < found[top][0]:
                    found[top] = key, link, roles, after
        ranks = {key: i for i, key in enumerate(sorted({key[1:] for key, *_ in found.values()}))}
        self._tops = {top: (key[0], ranks[key[1:]], [link, key[2], roles, role, text], after)
                      for top, (key, link, roles, after) in found.items()}
        links = [link[0] for _, _, link, _ in self._tops.values()]
        return _edits_up_to(links[0]) if all(link is links[0] for link in links) else []

    def finish(self) -> tuple[int, list[Edit]]:
        """The cost of the whole repair and the edits that haven't come out yet."""
        def total(top: tuple) -> tuple[int, int, str]:
            edits, cost, _ = ending(top[3])
            return top[0] + cost, top[1], edits

        best = min(self._tops.values(), key=total)
        edits, _, roles = ending(best[3])
        return total(best)[0], _edits_up_to([best[2], edits, roles, None, None])


def _edits_up_to(last: list) -> list[Edit]:
    """The edits of a chain of links, which is then cut."""
    chain, link = [], last
    while link is not None:
        chain.append(tuple(link))
        link = link[0]
    last[:] = [None, "", "", None, None]
    out = []
    for _, edits, roles, role, text in reversed(chain):
        written = iter(roles)
        for edit in edits:
            if edit == "D":
                out.append((edit, None, None))
            else:
                new = next(written)
                out.append((edit, role if edit == "K" else ROLES[new], "" if edit == "I" else text))
    return out


def ordered_turns(turns: DataFrame) -> DataFrame:
    """Turns with their first fault, each conversation in order within one partition.

    Order is by turn (null first), then role and text.  A turn is blank without
    a character other than white space, a duplicate if its role and text came
    earlier, and truncated if its last such character ends no sentence.
    """
    rows = turns.select(F.col("conv_id").cast("string"), F.col("turn").cast("long"),
                        *[F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")])
    parts = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    end = F.rtrim(F.col("text"), F.lit(SPACE))
    fault = (F.when(end == "", BLANK).when(F.col("copy") > 1, COPY)
             .when(~F.substring(end, -1, 1).isin(".", "!", "?"), CUT))
    return (rows.repartition(parts, "conv_id").withColumn("copy", F.row_number().over(same))
            .sortWithinPartitions("conv_id", "turn", "role", "text", "copy")
            .select("conv_id", "turn", "role", fault.alias("fault"), "text"))


def _by_conversation(turns: DataFrame, repair: Callable[[Iterator[tuple]], Iterator[tuple]], columns: str) -> DataFrame:
    """``repair`` of each conversation's rows (conv_id, turn, role, fault, text), as rows of conv_id and ``columns``."""
    fields = [column.split() for column in columns.split(", ")]
    schema = pa.schema([("conv_id", pa.string()), *(
        (name, pa.string() if kind == "string" else pa.int64()) for name, kind in fields)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        out = ((conversation, *row) for conversation, members in groupby(rows, key=itemgetter(0)) for row in repair(members))
        while part := list(islice(out, BATCH_ROWS)):
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, field.type) for field, values in zip(schema, zip(*part))], schema=schema)

    return ordered_turns(turns).mapInArrow(run, f"conv_id string, {columns}").withColumn(
        "conv_id", F.col("conv_id").cast(turns.schema["conv_id"].dataType))


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, position (from 0), edit, role, text.

    ``edit`` is K for a turn as it was, R for one with another role and I for
    a new empty one.  Null roles and texts count as one space; repeated rows are
    duplicates; a null conv_id is a conversation of its own; other columns are
    dropped.
    """
    def repair(members: Iterator[tuple]) -> Iterator[tuple]:
        parser, position = Repair(), count()
        for _, _, role, fault, text in members:
            yield from ((next(position), *edit) for edit in parser.add(role, text, fault) if edit[0] != "D")
        yield from ((next(position), *edit) for edit in parser.finish()[1] if edit[0] != "D")

    return _by_conversation(turns, repair, "position long, edit string, role string, text string")


def repair_report(turns: DataFrame) -> DataFrame:
    """Faults and repair of each conversation: gaps, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256.

    ``gaps`` counts turn numbers missing between the first and the last,
    ``illegal`` neighbours whose roles may not follow each other.  ``audit``
    has a letter for each edit, and the digest is that of the repaired
    conversation, one line ``role:text`` after the other.  Odd rows count as in
    `repaired_turns`; conversations without rows are not listed.
    """
    def repair(members: Iterator[tuple]) -> Iterator[tuple]:
        parser, audit, digest, lines = Repair(), [], hashlib.sha256(), count()

        def record(edits: list[Edit]) -> None:
            for edit, role, text in edits:
                audit.append(edit)
                if edit != "D":
                    digest.update(f"{chr(10) if next(lines) else ''}{role}:{text}".encode())

        faults, illegal, before = Counter(), 0, None
        first = last = None
        numbers = 0
        for _, turn, role, fault, text in members:
            record(parser.add(role, text, fault))
            faults[fault] += 1
            illegal += before is not None and before + role[:1] not in ("su", "ua", "au")
            before = role[:1]
            if turn is not None and turn != last:
                first, last, numbers = turn if first is None else first, turn, numbers + 1
        cost, rest = parser.finish()
        record(rest)
        yield (last - first + 1 - numbers if numbers else 0, faults[BLANK], faults[COPY], faults[CUT], illegal, cost,
               "".join(audit), digest.hexdigest())

    return _by_conversation(turns, repair, "gaps long, blank long, duplicate long, truncated long, illegal long, "
                                           "cost long, audit string, repaired_sha256 string")
