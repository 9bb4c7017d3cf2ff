"""Repair of conversations whose turns are missing, doubled, cut or out of order.

A conversation should be an optional system turn followed by pairs of a user's
and an assistant's turn, or nothing. Of the edits that make it so (keep,
rerole, delete, insert) the cheapest are chosen.

Whether and how a turn can stay depends only on its role and its fault, so a
conversation is reduced to a signature of one letter for each turn. What the
turns from some point on cost depends only on the letters from there on. All
distinct signatures therefore form one automaton that shares equal endings: a
node is a letter followed by another node, and it gets its cheapest edits once
for each state of the grammar, for all conversations that end that way. The
signatures are sorted from their ends, so a task builds the automaton while it
reads them and holds only the nodes of one conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.storage import stored

SPACES = " \t\n\x0b\f\r"

# What came last: nothing, a system, a user's or an assistant's turn.
START, SYSTEM, USER, ASSISTANT = range(4)
COMPLETE = (START, ASSISTANT)
# Where a kept role leads, by its initial; it cannot stay in any other state.
KEPT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
# The only turn that can be inserted in each state, or that a turn can become.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
NAMES = {USER: "user", ASSISTANT: "assistant"}
RIGHT_PAIRS = ("su", "ua", "au")
REROLE_COST, DELETE_COST, INSERT_COST, CUT_COST = 2, 3, 2, 1
# The signature's letter of turns that must go; others have their role's
# initial, as a capital if the text is cut off.
GONE, OTHER = "d", "x"

#: For each state, the cost from here on and the next edit's initial.
Node = tuple[tuple[int, str], ...]


def _with_inserts(plain: list[tuple[int, str]]) -> Node:
    """Two turns can be inserted in a row at most; more only repeat the state."""
    best = list(plain)
    for _ in range(2):
        best = [min(plain[s], (INSERT_COST + best[NEXT[s]][0], "I")) for s in range(4)]
    return tuple(best)


END = _with_inserts([(0, "") if s in COMPLETE else (1 << 60, "") for s in range(4)])


def node(letter: str, after: Node) -> Node:
    """The node of a turn that is followed by ``after``. Edits of equal cost
    begin with different initials, so the least initial is the least string."""
    if letter == GONE:
        return _with_inserts([(DELETE_COST + after[s][0], "D") for s in range(4)])
    cut = CUT_COST if letter.isupper() else 0
    kept = KEPT.get(letter.lower(), {})
    plain = []
    for s in range(4):
        ways = [(DELETE_COST + after[s][0], "D"), (REROLE_COST + cut + after[NEXT[s]][0], "R")]
        if s in kept:
            ways.append((cut + after[kept[s]][0], "K"))
        plain.append(min(ways))
    return _with_inserts(plain)


def _walk(letters: str, nodes: list[Node]) -> str:
    """The edits of a signature, whose nodes are given from the last to the first."""
    state, at, edits = START, 0, []
    while True:
        edit = nodes[len(letters) - at][state][1]
        if not edit:
            return "".join(edits)
        edits.append(edit)
        if edit in "IR":
            state = NEXT[state]
        elif edit == "K":
            state = KEPT[letters[at].lower()][state]
        at += edit != "I"


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(signature, cost, audit) of signatures that come sorted from their ends."""
    nodes, before = [END], ""
    for batch in batches:
        costs, audits = [], []
        for letters in batch.column(0).to_pylist():
            reverse, same = letters[::-1], 0
            while same < min(len(before), len(reverse)) and before[same] == reverse[same]:
                same += 1
            del nodes[same + 1:]
            for letter in reverse[same:]:
                nodes.append(node(letter, nodes[-1]))
            before = reverse
            costs.append(nodes[-1][START][0])
            audits.append(_walk(letters, nodes))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(costs, pa.int64()), pa.array(audits, pa.string())],
                                         ["signature", "cost", "audit"])


_COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal")


class _Reader:
    """Collects one conversation's turns, which come in order."""

    def __init__(self, conv_id):
        self.conv_id, self.letters, self.seen, self.initial = conv_id, [], set(), None
        self.counts = dict.fromkeys(_COUNTS, 0)
        self.last = None

    def add(self, turn, initial: str, blank: bool, cut: bool, mark: bytes) -> None:
        counts = self.counts
        if turn is not None and turn != self.last:
            counts["gaps"] += turn - self.last - 1 if self.last is not None else 0
            self.last = turn
        if self.initial is not None and self.initial + initial not in RIGHT_PAIRS:
            counts["illegal"] += 1
        self.initial = initial
        letter = initial if initial in KEPT else OTHER
        if blank or mark in self.seen:
            counts["blank" if blank else "duplicate"] += 1
            letter = GONE
        elif cut:
            counts["truncated"] += 1
            letter = letter.upper()
        self.seen.add(mark)
        self.letters.append(letter)

    def row(self) -> dict:
        return {"conv_id": self.conv_id, "signature": "".join(self.letters), **self.counts}


def _signatures(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    reader = None
    for batch in batches:
        done = []
        for conv_id, *turn in zip(*(c.to_pylist() for c in batch.columns)):
            if reader is None or conv_id != reader.conv_id:
                if reader:
                    done.append(reader.row())
                reader = _Reader(conv_id)
            reader.add(*turn)
        yield pa.RecordBatch.from_pylist(done, schema)
    if reader:
        yield pa.RecordBatch.from_pylist([reader.row()], schema)


def _plain(turns: DataFrame) -> DataFrame:
    space = F.lit(" ")
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", space).alias("role"),
                        F.coalesce("text", space).alias("text"))


def audit(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation of ``turns`` (conv_id, turn, role,
    text), and its cheapest repair.

    Returns ``conv_id``; ``gaps``, the turn numbers missing between the first
    and the last; how many turns are ``blank``, else ``duplicate`` (role and
    text were there before), else ``truncated`` (the last visible character
    ends no sentence); ``illegal``, the neighbours whose roles cannot follow
    each other; the repair's ``cost`` and its edits' initials as ``audit``.

    Blank and duplicate turns are deleted. Of equally cheap repairs the one
    with the least initials counts. Turns are taken by turn number, those
    without one first, and equal ones by role and text. A null role or text is
    one space, and repeated rows are duplicate turns. Rows with a null conv_id
    are one conversation. An empty table has none. Other columns are ignored.
    """
    visible = F.rtrim(F.col("text"), F.lit(SPACES))
    mark = F.unhex(F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")))
    ordered = (_plain(turns).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
               .select("conv_id", "turn", F.left("role", F.lit(1)).alias("initial"), (visible == "").alias("blank"),
                       (~F.right(visible, F.lit(1)).isin(".", "!", "?")).alias("cut"), mark.alias("mark")))
    schema = turns.select("conv_id", F.lit("").alias("signature"), *[F.lit(0).cast("long").alias(c) for c in _COUNTS]).schema
    arrow = turns.select("conv_id").limit(0).toArrow().schema
    for name in ("signature", *_COUNTS):
        arrow = arrow.append(pa.field(name, pa.string() if name == "signature" else pa.int64()))
    found = stored(ordered.mapInArrow(lambda batches: _signatures(batches, arrow), schema))
    from_end = F.reverse("signature")
    edits = (found.select("signature").distinct().repartitionByRange(from_end).sortWithinPartitions(from_end)
             .mapInArrow(_edits, "signature string, cost long, audit string"))
    return found.join(edits, "signature").select("conv_id", *_COUNTS, "cost", "audit")


def _apply(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """The turns that the edits leave; a conversation's edits come before its turns."""
    edits, at, state, position = "", 0, START, 0
    for batch in batches:
        rows = []

        def put(role: str, text: str, edit: str) -> None:
            nonlocal position
            rows.append({"conv_id": conv_id, "position": position, "role": role, "text": text, "edit": edit})
            position += 1

        def insert() -> None:
            nonlocal at, state
            while edits[at:at + 1] == "I":
                state, at = NEXT[state], at + 1
                put(NAMES[state], "", "insert")

        for conv_id, head, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "head", "role", "text"))):
            if head is not None:
                edits, at, state, position = head, 0, START, 0
                insert()
                continue
            edit, at = edits[at], at + 1
            if edit == "K":
                state = KEPT[role[0]][state]
                put(role, text, "keep")
            elif edit == "R":
                state = NEXT[state]
                put(NAMES[state], text, "rerole")
            insert()
        yield pa.RecordBatch.from_pylist(rows, schema)


def repair(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The repaired conversations: (conv_id, position, role, text, edit).

    ``audits`` is what :func:`audit` returns for the same ``turns``. The turns
    of a conversation are adjacent and in order, and are never held together.
    Inserted turns have an empty text. Conversations that are deleted whole
    have no rows.
    """
    none = F.lit(None).cast("string")
    heads = audits.select("conv_id", F.lit(None).cast("long").alias("turn"), none.alias("role"), none.alias("text"),
                          F.col("audit").alias("head"))
    ordered = (heads.unionByName(_plain(turns).withColumn("head", none)).repartition("conv_id")
               .sortWithinPartitions("conv_id", F.col("head").isNull(), "turn", "role", "text"))
    arrow = turns.select("conv_id").limit(0).toArrow().schema
    for name, kind in (("position", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("edit", pa.string())):
        arrow = arrow.append(pa.field(name, kind))
    schema = turns.select("conv_id", F.lit(0).cast("long").alias("position"), *[F.lit("").alias(c) for c in ("role", "text", "edit")]).schema
    return ordered.mapInArrow(lambda batches: _apply(batches, arrow), schema)


def _sums(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    current, digest = None, None
    for batch in batches:
        done = []
        for conv_id, position, role, text in zip(*(batch.column(c).to_pylist() for c in range(4))):
            if position == 0:
                if digest:
                    done.append({"conv_id": current, "sha256": digest.hexdigest()})
                current, digest = conv_id, hashlib.sha256()
            digest.update(f"{chr(10) if position else ''}{role}:{text}".encode())
        yield pa.RecordBatch.from_pylist(done, schema)
    if digest:
        yield pa.RecordBatch.from_pylist([{"conv_id": current, "sha256": digest.hexdigest()}], schema)


def checksums(repaired: DataFrame) -> DataFrame:
    """(conv_id, sha256) over the ``role:text`` lines of each conversation that
    :func:`repair` returned; its rows must still be in the order given there."""
    arrow = repaired.select("conv_id").limit(0).toArrow().schema.append(pa.field("sha256", pa.string()))
    return repaired.mapInArrow(lambda batches: _sums(batches, arrow),
                               repaired.select("conv_id", F.lit("").alias("sha256")).schema)


def audited(turns: DataFrame) -> DataFrame:
    """:func:`audit` with ``repaired_sha256``, the checksum of each repaired
    conversation (that of no text if nothing is left)."""
    audits = stored(audit(turns))
    sums = checksums(repair(turns, audits)).withColumnRenamed("conv_id", "_id")
    return (audits.join(sums, F.col("conv_id").eqNullSafe(F.col("_id")), "left")
            .select(*audits.columns, F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")))
