import hashlib
import random
import re
from itertools import product

from skyfold.llm.turn_repair import cheapest_repair, repair_report, repair_turns

ROLES = {"u": "user", "a": "assistant", "s": "system"}


def tried_out(codes):
    """The cheapest repair among all edits of every turn with up to three insertions around each."""
    inserted = [(2 * n, "I" * n, "".join(roles)) for n in range(4) for roles in product("ua", repeat=n)]
    found = {"": (0, "")}

    def extend(choices):
        nonlocal found
        more = {}
        for roles, (cost, audit) in found.items():
            for extra, edits, new in choices:
                if re.fullmatch("s?(ua)*u?", roles + new):
                    more[roles + new] = min(more.get(roles + new, (99, "")), (cost + extra, audit + edits))
        found = more

    extend(inserted)
    for code in codes:
        late, role = int(code.isupper()), code.lower()
        kept = [] if role == "x" else [(late, "K", role), (2 + late, "R", "u"), (2 + late, "R", "a")]
        extend([(3, "D", ""), *kept])
        extend(inserted)
    return min(repair for roles, repair in found.items() if re.fullmatch("(s?(ua)+)?", roles))


def test_cheapest_repair_equals_trying_all_edits():
    for codes in ["", *map("".join, product("suaoxUA", repeat=2)), *("".join(random.Random(n).choices("suaoxSUAO", k=random.Random(n).randrange(3, 7))) for n in range(60))]:
        assert cheapest_repair(codes) == tried_out(codes), codes


def test_long_conversation():
    assert cheapest_repair("ua" * 50_000) == (0, "K" * 100_000)
    assert cheapest_repair("u" * 999)[0] == 2 * 500


# The conversations are made up for the test.
CONVERSATIONS = {
    1: [(0, "user", "Hi."), (1, "assistant", "Hello!")],
    2: [(0, "user", "Hi."), (0, "user", "Hi."), (5, "assistant", "cut off"), (6, None, " \n"), (None, "system", "Be kind.")],
    3: [(4, "user", None), (4, "user", "")],
    4: [(None, None, "?"), (None, "tool", "é.")],
    None: [(0, "assistant", "So?"), (2, "user", "Yes. ")],
}


def test_report_and_repaired_turns(spark):
    rows = [(conv, *turn, "x") for conv, turns in CONVERSATIONS.items() for turn in turns]
    frame = spark.createDataFrame(rows, "conv_id int, turn long, role string, text string, part string").repartition(3)
    report = {r.conv_id: r for r in repair_report(frame).collect()}
    assert {conv: tuple(r)[1:-1] for conv, r in report.items()} == {
        1: (0, 0, 0, 0, 0, 0, "KK"),
        2: (4, 1, 1, 1, 2, 7, "KKDKD"),
        3: (0, 2, 0, 0, 1, 6, "DD"),
        4: (0, 0, 0, 0, 1, 4, "RR"),
        None: (1, 0, 0, 0, 0, 4, "IKKI"),
    }
    repaired = {}
    for r in sorted(repair_turns(frame).collect(), key=lambda r: r.place):
        repaired.setdefault(r.conv_id, []).append(r)
    for conv, r in report.items():
        turns = repaired.get(conv, [])
        assert [t.place for t in turns] == list(range(len(turns)))
        assert "".join(t.edit for t in turns) == r.audit.replace("D", "")
        assert r.repaired_sha256 == hashlib.sha256("\n".join(f"{t.role}:{t.text}" for t in turns).encode()).hexdigest()
        assert re.fullmatch("(s?(ua)+)?", "".join(t.role[0] for t in turns))
    assert [(t.turn, t.role, t.text) for t in repaired[2]] == [(None, "system", "Be kind."), (0, "user", "Hi."), (5, "assistant", "cut off")]
    assert repair_report(frame.limit(0)).collect() == [] == repair_turns(frame.limit(0)).collect()
