"""Cheapest repairs against a search through all of them."""

import hashlib
import heapq
import itertools
import re

from courtside.llm.conversation_repair import cheapest_edits, repair_reports, repaired_turns

VALID = re.compile("(s?(ua)+)?")


def first_repair(turns: str) -> tuple[int, str]:
    """The cheapest and then alphabetically first edits, found by trying all."""
    heap, best = [(0, "", 0, "")], None
    while heap:
        cost, edits, at, roles = heapq.heappop(heap)
        if best and cost > best[0]:
            return best
        if at == len(turns) and VALID.fullmatch(roles):
            best = min(best or (cost, edits), (cost, edits))
            continue
        steps = [(3, "I", 0, role) for role in "ua"]
        if at < len(turns):
            steps.append((4, "D", 1, ""))
            if turns[at] != "-":
                extra = 3 * turns[at].isupper()
                steps += [(extra, "K", 1, turns[at].lower()), *((3 + extra, "R", 1, role) for role in "ua")]
        for price, edit, read, role in steps:
            heapq.heappush(heap, (cost + price, edits + edit, at + read, roles + role))
    return best


def test_edits_equal_a_search_through_all():
    for n in range(3):
        for turns in itertools.product("suaoSUA-", repeat=n):
            assert cheapest_edits("".join(turns)) == first_repair("".join(turns)), turns
    for turns in ("uaau", "su-a", "asua", "Uua-", "aaas"):
        assert cheapest_edits(turns) == first_repair(turns), turns


def test_long_conversations_take_time_in_proportion():
    cost, edits = cheapest_edits("uaau" * 5000)
    assert cost == 3 * 10_000 and len(edits) == 30_000


# Made-up conversations with the faults that the repair looks for.
TURNS = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
         (2, 5, "user", "One?"), (2, 5, "user", "One?"), (2, 8, "assistant", "Two, thr"), (2, 9, None, " \n"),
         (3, None, "assistant", None), (None, 1, "user", "Alone.")]


def test_faults_and_repairs(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string").selectExpr("*", "1 cost", "2 place")
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    found = {r.conv_id: tuple(r)[1:] for r in repair_reports(turns).collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK", sha("system:Be kind.\nuser:Hi!\nassistant:Hello.")),
        2: (2, 1, 1, 1, 2, 11, "KDKD", sha("user:One?\nassistant:Two, thr")),
        3: (0, 1, 0, 0, 0, 4, "D", sha("")),
        None: (0, 0, 0, 0, 0, 3, "KI", sha("user:Alone.\nassistant:"))}
    rows = sorted(map(tuple, repaired_turns(turns).where("conv_id = 2 or conv_id is null").collect()), key=str)
    assert rows == [(2, 0, "K", "user", "One?"), (2, 1, "K", "assistant", "Two, thr"),
                    (None, 0, "K", "user", "Alone."), (None, 1, "I", "assistant", "")]
    assert repair_reports(turns.limit(0)).isEmpty()
