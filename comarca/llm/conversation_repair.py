"""Finding the cheapest repair of conversations whose turns are damaged or out of order.

A sound conversation has an optional system turn, then user and assistant in
turn, each at least once; or no turn at all. A turn that is blank or repeats an
earlier one has to go. What else is kept, given another role, deleted or
inserted follows from costs, so that the whole conversation is repaired as
cheaply as possible.

What matters of a turn is a letter: its role and its fault. Conversations that
end in the same letters share these nodes of one automaton, read from the end.
A node tells, for each place in the grammar, the best next edit. It is worked
out once, from the node after it, however many conversations pass through it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from comarca.llm.lineage import cut

BLANKS = " \t\n\x0b\x0c\r"
COSTS = {"K": 0, "R": 1, "D": 2, "I": 5}
TRUNCATED_COST = 5
#: The letter of a turn that has to go. Others have the initial of their role ("o": no known role), a truncated one as a capital.
GONE = "-"

#: Places in the grammar: nothing said yet, after the system, after the user, after the assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
#: The only place that a turn of a chosen role (user or assistant) can lead to.
CHOSEN = (USER, USER, ASSISTANT, USER)
#: Costs after the last turn: a lone system turn lacks two turns, a lone user turn one.
AT_END = (0, 10, 5, 0)
ROLES = {USER: "user", ASSISTANT: "assistant"}


@lru_cache(maxsize=1 << 16)
def node(letter: str, after: tuple[int, ...]) -> tuple[tuple[int, ...], str]:
    """Costs from each place on, less the smallest, and the edit to make there, given the costs after this turn.

    The edits at one place begin with different letters, so the least letter of the cheapest ones also gives the
    least audit.
    """
    options = []
    for place, follows in enumerate(FOLLOWS):
        ways = {"D": COSTS["D"] + after[place]}
        if letter != GONE:
            damage = TRUNCATED_COST * letter.isupper()
            ways["R"] = damage + COSTS["R"] + after[CHOSEN[place]]
            if letter.lower() in follows:
                ways["K"] = damage + COSTS["K"] + after[follows[letter.lower()]]
        options.append(ways)
    costs = [min(ways.values()) for ways in options]
    for _ in FOLLOWS:
        costs = [min(cost, COSTS["I"] + costs[CHOSEN[place]]) for place, cost in enumerate(costs)]
    for place, ways in enumerate(options):
        ways["I"] = COSTS["I"] + costs[CHOSEN[place]]
    edits = "".join(min(edit for edit, cost in ways.items() if cost == costs[place]) for place, ways in enumerate(options))
    return tuple(cost - min(costs) for cost in costs), edits


def audits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The cheapest edits of every signature; those that end alike come one after another, so a path holds their nodes."""
    path, last = [(AT_END, "")], ""
    for batch in batches:
        repairs = []
        for signature in batch.column("signature").to_pylist():
            backwards = signature[::-1]
            shared = next((i for i, (a, b) in enumerate(zip(last, backwards, strict=False)) if a != b), min(len(last), len(backwards)))
            del path[shared + 1 :]
            for letter in backwards[shared:]:
                path.append(node(letter, path[-1][0]))
            repairs.append(cheapest_edits(signature, path))
            last = backwards
        yield pa.RecordBatch.from_pydict(
            {
                "signature": batch.column("signature"),
                "cost": pa.array([cost for cost, _ in repairs], pa.int64()),
                "audit": pa.array([audit for _, audit in repairs], pa.string()),
            }
        )


def cheapest_edits(signature: str, path: list[tuple[tuple[int, ...], str]]) -> tuple[int, str]:
    place, cost, edits = START, 0, []
    for at, letter in enumerate(signature):
        edit = ""
        while edit in ("", "I"):
            edit = path[len(signature) - at][1][place]
            edits.append(edit)
            cost += COSTS[edit] + TRUNCATED_COST * (edit in "KR" and letter.isupper())
            place = place_after(place, edit, letter)
    while AT_END[place]:
        edits.append("I")
        cost += COSTS["I"]
        place = CHOSEN[place]
    return cost, "".join(edits)


def place_after(place: int, edit: str, letter: str) -> int:
    return place if edit == "D" else FOLLOWS[place][letter.lower()] if edit == "K" else CHOSEN[place]


def turns_with_letters(conversations: DataFrame) -> DataFrame:
    """Every turn with its letter; ``same`` tells turns of one text from others."""
    said = F.rtrim("text", F.lit(BLANKS))
    rows = conversations.select(
        "conv_id",
        "turn",
        F.coalesce("role", "text").isNotNull().alias("there"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    rows = rows.select(
        "conv_id",
        "there",
        "turn",
        "role",
        F.xxhash64("text").alias("same"),
        (said == "").alias("blank"),
        (~F.substring(said, -1, 1).isin(".", "!", "?")).alias("truncated"),
    )
    earlier = Window.partitionBy("conv_id", "role", "same", "there").orderBy("turn")
    rows = rows.withColumn("repeats", F.row_number().over(earlier) > 1)
    initial = F.substring("role", 1, 1)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    letter = F.when(F.col("blank"), "b").when(F.col("repeats"), "d").when(F.col("truncated"), F.upper(known)).otherwise(known)
    return rows.select("conv_id", "there", "turn", "role", "same", F.when(F.col("there"), letter).alias("letter"), initial.alias("initial"))


IN_ORDER = ["turn", "role", "same"]  # Spark sorts nulls first
COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal")


def signatures(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The faults and the letters of every conversation, from its turns in order. Only a letter a turn is held."""
    for conv_id, turns in groupby(rows_of(batches), itemgetter(0)):
        letters, illegal, known, before = bytearray(), 0, [], None
        for _, turn, letter, initial in turns:
            if letter is None:
                continue
            letters += letter.encode()
            illegal += before is not None and before + initial not in ("su", "ua", "au")
            before = initial
            if turn is not None:
                known = [known[0], turn, known[2] + (turn != known[1])] if known else [turn, turn, 1]
        found = letters.decode()
        gaps = known[1] - known[0] + 1 - known[2] if known else 0
        faults = [found.count("b"), found.count("d"), sum(map(found.count, "SUAO"))]
        yield conv_id, gaps, *faults, illegal, found.replace("b", GONE).replace("d", GONE)


def over_rows(frame: DataFrame, work: Callable[[Iterable[pa.RecordBatch]], Iterator[tuple]], types: dict[str, str]) -> DataFrame:
    """``frame`` with ``work`` done on each of its partitions as one stream; ``types`` names the columns of its rows."""
    schema = ", ".join(f"{name} {kind}" for name, kind in types.items())
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(work(batches), 500):
            columns = [pa.array(column, field.type) for column, field in zip(zip(*rows, strict=True), arrow, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, schema=arrow)

    return frame.mapInArrow(run, schema)


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def diagnose(conversations: DataFrame) -> DataFrame:
    """One row for each conversation: its faults, and the cheapest edits that repair it with their cost.

    ``audit`` has a letter for each edit in order: K keeps a turn, R gives it another role, D deletes it, I inserts
    an empty one. Turns are taken by ``turn``, nulls first, then by role and text. A turn's first fault counts: blank
    (also null), duplicate of an earlier turn, truncated (its last character ends no sentence). A row with neither
    role nor text is no turn: it only tells that the conversation exists. Rows without ``conv_id`` are one
    conversation. Other columns are ignored; no rows give no rows.
    """
    rows = turns_with_letters(conversations).repartition("conv_id").sortWithinPartitions("conv_id", *IN_ORDER)
    types = {"conv_id": dict(rows.dtypes)["conv_id"], **dict.fromkeys(COUNTS, "long"), "signature": "string"}
    found = cut(over_rows(rows.select("conv_id", "turn", "letter", "initial"), signatures, types))
    by_end = found.select("signature").distinct().withColumn("backwards", F.reverse("signature"))
    by_end = by_end.repartitionByRange("backwards").sortWithinPartitions("backwards")
    repairs = by_end.select("signature").mapInArrow(audits, "signature string, cost long, audit string")
    return found.join(repairs, "signature").select("conv_id", *COUNTS, "cost", "audit")


def edited(audit: str, turns: Iterator[tuple]) -> Iterator[tuple]:
    """(edit, turn, role, text) of every turn that is left, from the turns in order."""
    place = START
    for edit in audit:
        turn, role, text = (None, "", "") if edit == "I" else next(turns)
        letter = role[:1]
        if edit != "D":
            place = place_after(place, edit, letter)
            yield edit, turn, role if edit == "K" else ROLES[place], text


def with_turns(conversations: DataFrame, diagnosed: DataFrame) -> DataFrame:
    """Each conversation's diagnosis, followed by its turns in order."""
    turns = conversations.where("role is not null or text is not null").select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    turns = turns.withColumn("same", F.xxhash64("text"))
    heads = diagnosed.select("conv_id", F.struct(*COUNTS, "cost", "audit").alias("head"))
    both = heads.unionByName(turns, allowMissingColumns=True).repartition("conv_id")
    both = both.sortWithinPartitions("conv_id", F.col("head").isNull(), *IN_ORDER)
    return both.select("conv_id", "head", "turn", "role", "text")


def repaired(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for conv_id, rows in groupby(rows_of(batches), itemgetter(0)):
        head = next(rows)[1]
        yield conv_id, head, edited(head["audit"], (row[2:] for row in rows))


def repair(conversations: DataFrame) -> DataFrame:
    """The turns of all conversations once repaired: ``position`` from 0, ``edit`` (K, R or I), ``turn``, ``role``, ``text``.

    Faults, order and odd rows are as in ``diagnose``. An inserted turn has no ``turn`` and an empty text.
    """

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, _, turns in repaired(batches):
            for position, turn in enumerate(turns):
                yield conv_id, position, *turn

    known = dict(conversations.dtypes)
    types = {"conv_id": known["conv_id"], "position": "long", "edit": "string", "turn": known["turn"], "role": "string", "text": "string"}
    return over_rows(with_turns(conversations, diagnose(conversations)), write, types)


def fingerprint(conversations: DataFrame) -> DataFrame:
    """``diagnose`` with ``repaired_sha256``, the hash of the repaired turns as lines ``role:text``.

    The turns of a conversation run through the hash one by one and are never held together.
    """

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, head, turns in repaired(batches):
            digest = hashlib.sha256()
            for position, (_, _, role, text) in enumerate(turns):
                digest.update(f"{chr(10) if position else ''}{role}:{text}".encode())
            yield conv_id, *head.values(), digest.hexdigest()

    diagnosed = diagnose(conversations)
    return over_rows(with_turns(conversations, diagnosed), write, {**dict(diagnosed.dtypes), "repaired_sha256": "string"})
