import hashlib
import re
from itertools import product

import pytest

from tripwright.llm import conversations as c


def brute_force(codes):
    """All edits with two inserted turns at most at each place, the cheapest and alphabetically first."""
    best = (4 * len(codes) + 1, "")
    ways = [(0, "", "")]
    inserts = [(3 * len(x), "I" * len(x), "".join(x)) for n in range(3) for x in product("ua", repeat=n)]
    for code in codes:
        initial, fault = "sua-"[code // 4], code % 4
        more = 3 if fault == 3 else 0
        options = [(4, "D", "")]
        if fault not in (1, 2):
            options += [(more, "K", initial), (3 + more, "R", "u"), (3 + more, "R", "a")]
        ways = [(w[0] + i[0] + o[0], w[1] + i[1] + o[1], w[2] + i[2] + o[2]) for w in ways for i in inserts for o in options if w[0] + i[0] + o[0] < best[0]]
    ends = [(w[0] + i[0], w[1] + i[1]) for w in ways for i in inserts if re.fullmatch("(s?(ua)+)?", w[2] + i[2])]
    return min(ends)


def cost_and_audit(codes):
    return c._judge(bytes(codes))[-2:]


@pytest.mark.parametrize("n", [1, 2])
def test_cheapest_edits_of_all_short_conversations(n):
    for codes in product(range(16), repeat=n):
        assert cost_and_audit(codes) == brute_force(codes), codes


def test_cheapest_edits_of_longer_conversations():
    sound = {"s": 0, "u": 4, "a": 8, "-": 12}
    for roles in ("uuua", "aauu", "sasa", "ssua", "a-au", "-uas", "uauu", "suas"):
        for broken in range(4):
            codes = [sound[r] + (3 if i == broken else 0) for i, r in enumerate(roles)]
            assert cost_and_audit(codes) == brute_force(codes), (roles, broken)


def test_long_conversations_equal_a_table_of_whole_strings():
    codes = bytes((i * i + i // 7) % 16 for i in range(300))
    best = {0: (0, "")}
    for code in codes:
        after = {}
        for state, (cost, audit) in best.items():
            for target, (more, edits) in c._WAYS[code][state].items():
                way = (cost + more, audit + edits)
                after[target] = min(after.get(target, way), way)
        best = after
    assert cost_and_audit(codes) == min((cost + 3 * c._MISSING[s], audit + "I" * c._MISSING[s]) for s, (cost, audit) in best.items())


# Invented turns, with faults made for the test.
ROWS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hi?"), (1, 1, "user", "Hi?"), (1, 4, "assistant", "Yes."),
    (2, None, "user", "And"), (2, 3, "assistant", " \t"), (2, 3, None, None), (2, 5, "assistant", "Done! \n"),
    (None, 7, "assistant", "Alone."),
    (3, 1, "user", "x"),
]


def test_turns_are_judged_and_repaired(spark):
    df = spark.createDataFrame([(*row, 5) for row in ROWS], "conv_id long, turn long, role string, text string, audit int").repartition(3)
    judged = c.judge_conversations(df)
    found = {row.id: tuple(row)[1:] for row in judged.collect()}
    assert found == {
        1: (2, 0, 1, 0, 1, 4, "KKDK"),
        2: (1, 2, 0, 1, 3, 11, "KDDK"),
        None: (0, 0, 0, 0, 0, 3, "IK"),
        3: (0, 0, 0, 1, 0, 4, "D"),
    }
    repaired = c.repair_conversations(df, judged)
    turns = {}
    for row in repaired.collect():
        turns.setdefault(row.id, []).append((row.position, f"{row.role}:{row.text}"))
    lines = {
        1: ["system:Be brief.", "user:Hi?", "assistant:Yes."],
        2: ["user:And", "assistant:Done! \n"],
        None: ["user:", "assistant:Alone."],
    }
    assert turns == {key: list(enumerate(value)) for key, value in lines.items()}
    digests = {row.id: row.sha256 for row in c.digest_conversations(repaired).collect()}
    assert digests == {key: hashlib.sha256("\n".join(value).encode()).hexdigest() for key, value in lines.items()}
    assert c.repair_conversations(df.limit(0), c.judge_conversations(df.limit(0))).count() == 0


def test_a_conversation_of_many_batches(spark):
    df = spark.range(30_000).selectExpr("7 as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "concat(id, '.') as text")
    judged = c.judge_conversations(df)
    row = judged.first()
    assert (row.gaps, row.cost, row.audit) == (0, 0, "K" * 30_000)
    expected = "\n".join(f"{'assistant' if i % 2 else 'user'}:{i}." for i in range(30_000))
    assert c.digest_conversations(c.repair_conversations(df, judged)).first().sha256 == hashlib.sha256(expected.encode()).hexdigest()
