import heapq
import random

from pyspark.sql import functions as F

from sluice.llm.repair import parse_span, repair_conversations, repair_report

STEPS = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}


def cheapest(kinds):
    """The cheapest repair by a search over turns and states: (cost, audit)."""
    heap, done = [(0, "", 0, 0)], set()
    while heap:
        cost, audit, at, state = heapq.heappop(heap)
        if (at, state) in done:
            continue
        done.add((at, state))
        if at == len(kinds) and state in (0, 3):
            return cost, audit
        options = [(2, "I", role, 0) for role in "ua"]
        if at < len(kinds):
            heapq.heappush(heap, (cost + 3, audit + "D", at + 1, state))
            if kinds[at] != "-":
                short = kinds[at].isupper()
                options += [(short, "K", kinds[at].lower(), 1)] + [(2 + short, "R", role, 1) for role in "ua"]
        for more, edit, role, used in options:
            if (state, role) in STEPS:
                heapq.heappush(heap, (cost + more, audit + edit, at + used, STEPS[state, role]))


def test_parse_equals_cheapest_path():
    rnd = random.Random(3)
    for size in [0, 1, 2, 3] * 8 + [5, 8, 13, 21] * 10:
        kinds = "".join(rnd.choices("suaUAx-", weights=[1, 5, 5, 1, 1, 1, 1], k=size))
        cell = parse_span(kinds)
        assert min(cell[0, end] for end in (0, 3) if (0, end) in cell) == cheapest(kinds), kinds


def test_repair_of_odd_conversations_in_one_or_many_blocks(spark):
    # Made-up turns with deliberate faults: (conversation, turn, role, text).
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "user", "Hi!"), (1, 4, "assistant", "cut sho"),
            (2, 0, "assistant", "Yes."), (3, 0, "user", "  "), (4, None, None, None), (4, 7, "tool", "ok."),
            (None, 1, "user", "One."), (None, 2, "assistant", "Two.")]
    rows += [(5, i, "ua"[i % 2] + "ser", f"Text {i}.") for i in range(40) if i % 9]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("block", F.lit(0))
    reports = []
    for size in (512, 3):
        found = repair_report(repair_conversations(turns, block_turns=size)).collect()
        reports.append({r.conv_id: tuple(r)[1:] for r in found})
    assert reports[0] == reports[1]
    assert reports[0][1] == (1, 0, 1, 1, 1, 4, "KKDK", "system:Be kind.\nuser:Hi!\nassistant:cut sho")
    assert reports[0][2] == (0, 0, 0, 0, 0, 2, "IK", "user:\nassistant:Yes.")
    assert reports[0][3] == (0, 1, 0, 0, 0, 3, "D", "")
    assert reports[0][None][5:7] == (0, "KK") and len(reports[0]) == 6
    assert repair_report(repair_conversations(turns.limit(0))).count() == 0
