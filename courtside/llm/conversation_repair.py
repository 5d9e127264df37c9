"""Repair of damaged conversations by the cheapest edits.

A conversation should be an optional system turn and then pairs of a user's and an
assistant's turn. The edits that get it there are paths through a lattice of turns
read and roles reached, with whole-number costs. An auction finds the shortest: a path
grows along arcs that its nodes' prices pay for exactly, and where there is none, the
last node raises its price and the path shrinks. In the end every price is the cost
that remains from its node, so the arcs of all cheapest repairs are those that are paid
for exactly, and the first of them in alphabetical order are followed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby, islice, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

DELETE, INSERT, REROLE, COMPLETE = 4, 3, 3, 3  # costs; a kept turn that breaks off must be completed
SPACE = r"\x20\x09-\x0D"
# What has been read ends with nothing, a system, a user's or an assistant's turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
COMPLETE_ENDS = (NOTHING, ASSISTANT)
ROLES = {USER: "user", ASSISTANT: "assistant"}


def reply(state: int) -> int:
    """The turn to write after ``state`` where a role can be chosen."""
    return ASSISTANT if state == USER else USER


@lru_cache(maxsize=10_000)
def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and edits (Delete, Insert, Keep, Rerole) for turns given by their roles'
    initials: upper case if the turn breaks off, ``-`` if it must be deleted."""
    n = len(turns)

    def arcs(node: int) -> Iterator[tuple[str, int, int]]:
        at, state = divmod(node, 4)
        if at < n:
            yield "D", DELETE, node + 4
        yield "I", INSERT, 4 * at + reply(state)
        if at < n and turns[at] != "-":
            role, extra = turns[at].lower(), COMPLETE * turns[at].isupper()
            if (state, role) in FOLLOWS:
                yield "K", extra, 4 * at + 4 + FOLLOWS[state, role]
            yield "R", REROLE + extra, 4 * at + 4 + reply(state)

    prices, settled = [0] * (4 * n + 4), [False] * (4 * n + 4)
    for state in COMPLETE_ENDS:
        settled[4 * n + state] = True
    for origin in reversed(range(4 * n + 4)):
        if origin % 4 == 3 and origin < 4 * n:
            # No repair from here costs less than the cheapest one turn later.
            prices[origin - 3:origin + 1] = [min(prices[origin + 1:origin + 5])] * 4
        path = [] if settled[origin] else [origin]
        while path:
            price, following = min((cost + prices[to], to) for _, cost, to in arcs(path[-1]))
            if prices[path[-1]] < price:
                prices[path[-1]] = price
                del path[max(1, len(path) - 1):]
            elif settled[following]:
                for node in path:
                    settled[node] = True
                path = []
            else:
                path.append(following)

    node, edits = NOTHING, []
    while node // 4 < n or node % 4 not in COMPLETE_ENDS:
        edit, node = next((edit, to) for edit, cost, to in arcs(node) if prices[node] == cost + prices[to])
        edits.append(edit)
    return prices[NOTHING], "".join(edits)


@dataclass
class Report:
    gaps: int
    blank: int
    duplicate: int
    truncated: int
    illegal: int
    cost: int
    audit: str


def survey(turns: Iterable[tuple]) -> Report:
    """Faults and repair of a conversation from its turns' number, role's initial,
    digest, and whether they are blank or break off."""
    numbers, initials, codes, seen, faults = [], [], [], set(), [0, 0, 0]
    for number, initial, digest, blank, open_end in turns:
        fault = 0 if blank else 1 if digest in seen else 2 if open_end else None
        seen.add(digest)
        if fault is not None:
            faults[fault] += 1
        if number is not None and (not numbers or numbers[-1] != number):
            numbers.append(number)
        role = initial if initial in ("s", "u", "a") else "o"
        codes.append("-" if fault in (0, 1) else role.upper() if fault == 2 else role)
        initials.append(initial)
    illegal = sum(pair not in (("s", "u"), ("u", "a"), ("a", "u")) for pair in pairwise(initials))
    gaps = numbers[-1] - numbers[0] + 1 - len(numbers) if numbers else 0
    return Report(gaps, *faults, illegal, *cheapest_edits("".join(codes)))


def edited(audit: str, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str | None, str | None]]:
    """Each edit with the role and text that it leaves; nulls for a deleted turn."""
    state = NOTHING
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(turns)
        if edit == "D":
            yield edit, None, None
            continue
        state = FOLLOWS[state, role[0]] if edit == "K" else reply(state)
        yield edit, role if edit == "K" else ROLES[state], text


def conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Id, report and edited turns of each conversation. Its turns come twice, first
    without their texts, so that the texts pass by and are never held together."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    report = None
    for (conversation, with_text), turns in groupby(rows, itemgetter(0, 1)):
        if with_text:
            yield conversation, report, edited(report.audit, map(itemgetter(7, 8), turns))
        else:
            report = survey(map(itemgetter(2, 3, 4, 5, 6), turns))


def in_order(turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """Every turn twice, sorted for ``conversations``."""
    role, text = (F.coalesce(F.col(c), F.lit(" ")) for c in (role_col, text_col))
    read = turns.select(F.col(id_col).alias("id"), F.col(turn_col).alias("turn"), role.alias("role"), text.alias("text"))
    digest = F.unhex(F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")))

    def entry(with_text: bool, *values: Column) -> Column:
        names = ("initial", "digest", "blank", "open_end", "own_role", "own_text")
        return F.struct(F.lit(with_text).alias("with_text"), *[v.alias(name) for v, name in zip(values, names)])

    no_text, no_flag = F.lit(None).cast("string"), F.lit(None).cast("boolean")
    short = entry(False, F.substring("role", 1, 1), digest, ~F.col("text").rlike(f"[^{SPACE}]"),
                  ~F.col("text").rlike(rf"[.!?][{SPACE}]*\z"), no_text, no_text)
    full = entry(True, no_text, F.lit(None).cast("binary"), no_flag, no_flag, F.col("role"), F.col("text"))
    # Turns of one number are ordered by role and text, so that copies lie together.
    order = [F.col("role").alias("by_role"), F.substring("text", 1, 50).alias("by_text"), digest.alias("by_digest")]
    twice = read.select("id", "turn", *order, F.explode(F.array(short, full)).alias("e")).select("id", "turn", "by_role", "by_text", "by_digest", "e.*")
    return (twice.repartition("id").sortWithinPartitions("id", "with_text", "turn", "by_role", "by_text", "by_digest")
            .select("id", "with_text", "turn", "initial", "digest", "blank", "open_end", "own_role", "own_text"))


def _map(turns: DataFrame, rows: Callable[[Iterator[tuple]], Iterator[tuple]], columns: str, id_col: str,
         turn_col: str, role_col: str, text_col: str) -> DataFrame:
    names = ["id", *(c.split()[0] for c in columns.split(", "))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = rows(conversations(batches))
        while part := list(islice(made, 1000)):
            yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in part], schema)

    ids = turns.schema[id_col].dataType.simpleString()
    spark_schema = turns.sparkSession.createDataFrame([], f"id {ids}, {columns}").schema
    schema = to_arrow_schema(spark_schema)
    return in_order(turns, id_col, turn_col, role_col, text_col).mapInArrow(run, spark_schema).withColumnRenamed("id", id_col)


def repaired_turns(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                   text_col: str = "text") -> DataFrame:
    """The repaired conversations: id, ``place`` (from 0), ``edit``, ``role`` and
    ``text`` of each turn that stays, was given another role or was inserted. The
    docstring of ``repair_reports`` says how they are repaired."""
    def rows(found: Iterator[tuple]) -> Iterator[tuple]:
        for conversation, _, result in found:
            for place, turn in enumerate(turn for turn in result if turn[0] != "D"):
                yield conversation, place, *turn

    return _map(turns, rows, "place long, edit string, role string, text string", id_col, turn_col, role_col, text_col)


def repair_reports(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                   text_col: str = "text") -> DataFrame:
    """One row per conversation: id, ``gaps`` (turn numbers missing between the first
    and the last), turns that are ``blank``, ``duplicate`` or ``truncated`` (the first
    that applies), ``illegal`` (neighbours whose roles may not follow one another),
    ``cost`` and ``audit`` of the cheapest repair, and ``repaired_sha256`` of its lines
    ``role:text``.

    ``audit`` has a letter for each edit: K keeps a turn, R gives it the role user or
    assistant, D deletes it, I inserts an empty one. Blank turns and later copies must be
    deleted. Of equally cheap repairs, the alphabetically first is taken. Null roles and
    texts count as one space; turns without a number come first. Turns without an id are
    one conversation.

    A conversation is repaired by one task, as its audit and digest are single values over
    all turns. That task keeps some hundred bytes a turn, and no texts.
    """
    def rows(found: Iterator[tuple]) -> Iterator[tuple]:
        for conversation, report, result in found:
            digest, between = hashlib.sha256(), ""
            for edit, role, text in result:
                if edit != "D":
                    digest.update(f"{between}{role}:{text}".encode())
                    between = "\n"
            yield (conversation, *vars(report).values(), digest.hexdigest())

    return _map(turns, rows, "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
                "audit string, repaired_sha256 string", id_col, turn_col, role_col, text_col)
