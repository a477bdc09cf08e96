"""Repair of conversation structure with the fewest edits.

A repaired conversation is empty, or an optional system turn and then pairs of a user and an
assistant turn. The edits form a lattice of small integer costs: a node is a row of the
conversation and the role that came last. The cheapest path is found by an auction: nodes carry
prices, and a path is extended where a price allows it and contracted where it has to rise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanlake.llm.common import map_columns

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1
_BLANKS = "\x20\x09\x0a\x0b\x0c\x0d"

#: The role that came last (none, system, user, assistant) and the roles that may follow, by initial.
_NEXT = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
#: The role that an inserted or renamed turn gets.
_WANTED = {"": "user", "s": "user", "u": "assistant", "a": "user"}


def faults_of(turns: list[tuple[str, str]]) -> list[str]:
    """The first fault of each (role, text) turn: blank, duplicate, truncated or none ("")."""
    seen, out = set(), []
    for turn in turns:
        text = turn[1].rstrip(_BLANKS)
        out.append("blank" if not text else "duplicate" if turn in seen else "truncated" if text[-1] not in ".!?" else "")
        seen.add(turn)
    return out


class EditAuction:
    """Prices of the nodes (row, last role) of one conversation's edit lattice.

    A price never exceeds the cost of an edit plus the price behind it. Where an auction has
    ended, it is the exact cost from there to the end, so the edits that keep to it are the cheapest.
    """

    def __init__(self, turns: list[tuple[str, str]], faults: list[str]):
        self.turns, self.faults = turns, faults
        self.price: dict[tuple[int, str], int] = {}
        self.settled = {(len(turns), ""), (len(turns), "a")}

    def edits(self, node: tuple[int, str]) -> list[tuple[str, int, tuple[int, str]]]:
        """The edits possible at ``node`` by initial: their cost and the node behind them."""
        row, last = node
        wanted = _WANTED[last][0]
        if row == len(self.turns):
            return [("I", INSERT, (row, wanted))]
        out = [("D", DELETE, (row + 1, last)), ("I", INSERT, (row, wanted))]
        fault, role = self.faults[row], self.turns[row][0]
        if fault in ("", "truncated"):
            extra = TRUNCATED if fault else 0
            if role[:1] in _NEXT[last]:
                out.append(("K", KEEP + extra, (row + 1, role[:1])))
            out.append(("R", REROLE + extra, (row + 1, wanted)))
        return out

    def settle(self, node: tuple[int, str]) -> int:
        """The exact price of ``node``: bid along a path from it until a settled node is reached."""
        path, price = [node], self.price
        while path[-1] not in self.settled:
            end = path[-1]
            bid, _, behind = min((cost + price.get(to, 0), i, to) for i, (_, cost, to) in enumerate(self.edits(end)))
            if price.get(end, 0) < bid:
                price[end] = bid
                if len(path) > 1:
                    path.pop()
            else:
                path.append(behind)
        self.settled.update(path)
        return price.get(node, 0)

    def cheapest(self) -> tuple[int, str]:
        """The least total cost and, of the cheapest edits, the initials that come first in ASCII order.

        Nodes are settled from the last row back, so no path has to contract over many rows. A
        row's prices start at the least price of the row behind it, as every path leads there;
        so few bids are needed, however long the conversation is.
        """
        for row in reversed(range(len(self.turns) + 1)):
            behind = min(self.price.get((row + 1, last), 0) for last in _NEXT)
            self.price.update(((row, last), behind) for last in _NEXT)
            for last in _NEXT:
                self.settle((row, last))
        node, audit = (0, ""), []
        while node[0] < len(self.turns) or node[1] not in ("", "a"):
            initial, node = next((i, to) for i, cost, to in self.edits(node) if self.price.get(node, 0) == cost + self.price.get(to, 0))
            audit.append(initial)
        return self.price.get((0, ""), 0), "".join(audit)


def repaired(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """``turns`` after the edits whose initials ``audit`` holds."""
    out, rest, last = [], iter(turns), ""
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(rest)
        if edit == "D":
            continue
        out.append((role if edit == "K" else _WANTED[last], text))
        last = out[-1][0][:1]
    return out


def repair_conversations(conversations: DataFrame, expected: DataFrame | None = None) -> DataFrame:
    """One row for each conversation: what is wrong with it and its cheapest repair.

    ``conversations`` has a row for each turn (``conv_id``, ``turn``, ``role``, ``text``), ordered by
    number, then role and text; null numbers come first, null roles and texts are empty. A turn is
    blank, a duplicate of an earlier one (role and text), or truncated (it ends without ``.!?``).
    Blank and duplicate turns are deleted (cost 3); others are kept (0), get the role user or
    assistant (2), or are deleted; empty turns may be inserted (2); each truncated turn that stays
    costs 1. ``audit`` holds the initials of the cheapest edits, the first in ASCII order of equally
    cheap ones, and ``repaired`` the turns they give.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles may not follow each
    other. Conversations of ``expected`` (``conv_id``) without any turn are reported with zeros.
    A conversation is repaired in one piece.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = conversations.select("conv_id", turn.alias("t"))
    if expected is not None:
        rows = rows.unionByName(expected.select("conv_id", F.lit(None).cast(rows.schema["t"].dataType).alias("t")))
    whole = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("turns"))

    def one(rows: list[dict]) -> tuple:
        turns = [(r["role"], r["text"]) for r in rows]
        numbers = {r["turn"] for r in rows} - {None}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        faults = faults_of(turns)
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        cost, audit = EditAuction(turns, faults).cheapest()
        return gaps, faults.count("blank"), faults.count("duplicate"), faults.count("truncated"), illegal, cost, audit, repaired(turns, audit)

    names = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired")

    def start():
        def work(ids, conversations):
            for a in range(0, len(ids), 500):
                yield {"conv_id": ids[a : a + 500], **dict(zip(names, zip(*map(one, conversations[a : a + 500]))))}

        return work

    counts = ", ".join(f"{name} long" for name in names[:6])
    return map_columns(whole, f"conv_id long, {counts}, audit string, repaired array<struct<role: string, text: string>>", start)


def repair_report(repairs: DataFrame) -> DataFrame:
    """``repairs`` with the SHA-256 of the repaired turns (``role:text``, one after another in lines) instead of these."""
    lines = F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    return repairs.withColumn("repaired_sha256", F.sha2(F.array_join(lines, "\n"), 256)).drop("repaired")
