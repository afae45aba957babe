import hashlib
import heapq
import random
import re

import pytest

from churnlens.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string, extra int"
LETTERS = "sua-"


def _cheapest_by_search(codes):
    """Every edit sequence in order of cost and then of its letters, until one ends well-formed."""
    queue, done = [(0, "", 0, "")], set()
    while True:
        cost, audit, at, roles = heapq.heappop(queue)
        if at == len(codes) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit
        if (at, roles) in done or cost > 60:
            continue
        done.add((at, roles))
        if not re.fullmatch("s?(ua)*u?", roles):
            continue
        heapq.heappush(queue, (cost + 3, audit + "I", at, roles + "u"))
        heapq.heappush(queue, (cost + 3, audit + "I", at, roles + "a"))
        if at < len(codes):
            fault, role = divmod(codes[at], 4)
            heapq.heappush(queue, (cost + 4, audit + "D", at + 1, roles))
            if fault < repair.BLANK:
                more = 3 if fault == repair.TRUNCATED else 0
                heapq.heappush(queue, (cost + more, audit + "K", at + 1, roles + LETTERS[role]))
                for to in "ua":
                    heapq.heappush(queue, (cost + 3 + more, audit + "R", at + 1, roles + to))


def test_edits_equal_a_search_of_all_edits():
    dice = random.Random(3)
    for _ in range(400):
        codes = bytes(dice.choices(range(16), weights=[2, 9, 9, 1, 1, 2, 2, 1, 0, 1, 1, 1, 0, 1, 1, 0], k=dice.randrange(8)))
        cost, edits = repair.cheapest_edits(codes)
        assert (cost, "".join(edits)) == _cheapest_by_search(codes), codes


def test_a_long_conversation_keeps_its_good_turns():
    codes = bytes([repair.USER, repair.ASSISTANT] * 50_000)
    assert repair.cheapest_edits(codes) == (0, ["K"] * 100_000 + [""])


# Chat turns made up for the test.
TURNS = [
    (1, 0, "system", "Be brief.", 1), (1, 1, "user", "Hello?", 1), (1, 2, "assistant", "Hello.", 1),
    (2, 0, "user", "One.", 1), (2, 0, "user", "One.", 1), (2, 3, "user", "Two.", 1), (2, 4, "assistant", " \n", 1),
    (3, None, None, None, None), (3, None, "user", "", None),
    (4, 7, "assistant", "Cut off in the", 1), (4, 9, "user", "Why? ", 1),
    (5, 1, "user", "long. " * 100_000, 1), (5, 2, "assistant", "Fine!", 1),
]


@pytest.fixture(scope="module")
def repaired(spark):
    report, turns = repair.repairs(spark.createDataFrame(TURNS, SCHEMA).repartition(3))
    return {r.conv_id: r for r in report.collect()}, turns


def test_report(repaired):
    report = {i: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for i, r in repaired[0].items()}
    assert report == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (2, 1, 1, 0, 2, 11, "KDRD"),
        3: (0, 2, 0, 0, 1, 8, "DD"),
        4: (1, 0, 0, 1, 0, 7, "DKI"),
        5: (0, 0, 0, 0, 0, 0, "KK"),
    }


def test_repaired_turns_and_digests(spark, repaired):
    lines = {}
    for r in repaired[1].orderBy("conv_id", "position", "part").collect():
        lines.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert lines[2] == ["user:One.", "assistant:Two."] and lines[4] == ["user:Why? ", "assistant:"] and 3 not in lines
    digests = {r.conv_id: r.digest for r in repair.conversation_digests(repaired[1]).collect()}
    assert digests == {i: hashlib.sha256("\n".join(said).encode()).hexdigest() for i, said in lines.items()}


def test_no_turns(spark):
    report, turns = repair.repairs(spark.createDataFrame([], SCHEMA))
    assert report.count() == turns.count() == repair.conversation_digests(turns).count() == 0
