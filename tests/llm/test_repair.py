import heapq
import random
import re

from urbanlake.llm.repair import EditAuction, faults_of, repair_conversations, repair_report, repaired

LEGAL = re.compile("(s?(ua)+)?")


def cheapest(turns, faults):
    """Every edit of every prefix, the cheapest and first in ASCII order first."""
    todo, done = [(0, "", 0, "")], set()
    while True:
        cost, audit, row, roles = heapq.heappop(todo)
        if row == len(turns) and LEGAL.fullmatch(roles):
            return cost, audit
        if (row, roles[-1:], len(roles) == 1) in done or not any(LEGAL.fullmatch(roles + end) for end in ("", "a", "ua")):
            continue
        done.add((row, roles[-1:], len(roles) == 1))
        for role in "ua":
            heapq.heappush(todo, (cost + 2, audit + "I", row, roles + role))
        if row < len(turns):
            heapq.heappush(todo, (cost + 3, audit + "D", row + 1, roles))
            if faults[row] in ("", "truncated"):
                cost += faults[row] == "truncated"
                if turns[row][0]:
                    heapq.heappush(todo, (cost, audit + "K", row + 1, roles + turns[row][0][0]))
                for role in "ua":
                    heapq.heappush(todo, (cost + 2, audit + "R", row + 1, roles + role))


def test_repairs_are_the_cheapest_and_first_in_order():
    # Made-up turns of every kind of role and fault.
    rng = random.Random(3)
    for _ in range(4000):
        texts = ["Yes.", "No", " ", "", f"{rng.random()}!", f"{rng.random()}", "Fine?\n"]
        turns = [(rng.choice(["user", "assistant", "user", "assistant", "system", "tool", " ", ""]), rng.choice(texts)) for _ in range(rng.randrange(9))]
        faults = faults_of(turns)
        assert EditAuction(turns, faults).cheapest() == cheapest(turns, faults)


def test_long_conversations_are_repaired_in_one_piece():
    turns = [("user" if i % 3 else "assistant", f"{i}.") for i in range(30_000)]
    cost, audit = EditAuction(turns, faults_of(turns)).cheapest()
    roles = "".join(role[0] for role, _ in repaired(turns, audit))
    assert LEGAL.fullmatch(roles) and cost == 2 * audit.count("R") + 2 * audit.count("I") + 3 * audit.count("D")


def test_counts_and_repaired_turns(spark):
    # Made-up conversations with gaps, copies, empty and cut texts.
    rows = [
        (1, 1, "user", "Hi."), (1, 4, "assistant", "Hello"), (1, 4, "assistant", "Hello"), (1, 5, "user", "\t\x0b"),
        (2, None, None, "x."), (2, None, "user", None),
        (3, 9, "system", "Rules."),
    ]
    table = spark.createDataFrame([(*r, "z") for r in rows], "conv_id long, turn int, role string, text string, audit string").repartition(3)
    expected = spark.createDataFrame([(1, 0), (4, 0), (4, 1)], "conv_id long, turn int")
    got = {r.conv_id: r for r in repair_conversations(table, expected).collect()}
    assert sorted(got) == [1, 2, 3, 4]
    assert got[1][1:8] == (2, 1, 1, 1, 1, 7, "KKDD") and [tuple(t) for t in got[1].repaired] == [("user", "Hi."), ("assistant", "Hello")]
    assert got[2][1:8] == (0, 1, 0, 0, 1, 6, "DD") and got[3][1:8] == (0, 0, 0, 0, 0, 3, "D")
    assert got[4][1:8] == (0, 0, 0, 0, 0, 0, "") and got[4].repaired == []
    digest = {r.conv_id: r.repaired_sha256 for r in repair_report(repair_conversations(table, expected)).collect()}
    assert digest[4] == digest[2] == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
    assert repair_conversations(table.limit(0)).isEmpty()
