"""Conversation repair against all possible edits, on chats made up for the tests."""

import hashlib
import itertools
import random
import re

from shoreline.llm import conversation_repair
from shoreline.llm.conversation_repair import FAULTS, ROLES, edits, price

SOUND = re.compile(r"(s?(ua)+)?")


def every_repair(codes):
    """Cheapest (cost, letters) over all edits with at most two inserts in one place."""
    gaps = ["", "I", "II"]
    best = None
    for before in itertools.product(gaps, repeat=len(codes) + 1):
        for letters in itertools.product("DKR", repeat=len(codes)):
            script = "".join(g + c for g, c in zip(before, letters)) + before[-1]
            cost, parts = 0, []
            for gap, letter, code in zip(before, letters, codes):
                role, fault = ROLES[code // 4], FAULTS[code % 4]
                parts += ["[ua]"] * len(gap)
                cost += 5 * len(gap) + {"D": 2, "K": 0, "R": 1}[letter]
                if letter == "D":
                    continue
                if fault in ("blank", "duplicate"):
                    cost = None
                    break
                cost += 5 * (fault == "truncated")
                parts.append("[ua]" if letter == "R" else role[0])
            if cost is None:
                continue
            parts += ["[ua]"] * len(before[-1])
            cost += 5 * len(before[-1])
            free = [p == "[ua]" for p in parts]
            fits = any(SOUND.fullmatch("".join(next(chosen) if f else p for f, p in zip(free, parts)))
                       for chosen in map(iter, itertools.product("ua", repeat=sum(free))))
            if fits and (best is None or (cost, script) < best):
                best = cost, script
    return best


def test_edits_are_the_cheapest_and_first_of_all():
    rng = random.Random(2)
    chats = [bytes(c) for n in range(3) for c in itertools.product(range(16), repeat=n)]
    chats += [bytes(rng.choice([0, 4, 4, 8, 8, 12, 7, 11, 5]) for _ in range(3)) for _ in range(60)]
    for codes in chats:
        letters = edits(codes)
        assert (price(codes, letters), letters) == every_repair(codes), codes


def test_long_chats_equal_a_table_of_all_prefixes():
    rng = random.Random(4)
    for n in (7, 40, 333):
        codes = bytes(rng.choice([0, 4, 4, 4, 8, 8, 8, 12, 7, 11, 5]) for _ in range(n))
        best = {0: (0, "")}
        for code in codes + bytes([conversation_repair.END]):
            after = {}
            for (x, y), (cost, letters) in conversation_repair.MOVES[code].items():
                if x in best:
                    after[y] = min(after.get(y, (1 << 40, "")), (best[x][0] + cost, best[x][1] + letters))
            best = after
        assert (price(codes, edits(codes)), edits(codes)) == best[0]


def test_chats_are_audited_and_repaired(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi?"), (1, 2, "assistant", "Hello."),
        (2, 3, "user", "Where?"), (2, 5, "user", "There."), (2, 5, "user", "There."), (2, 9, "assistant", " \t"),
        (3, None, "assistant", None), (3, None, None, "Lost."),
        (4, 1, "user", "It broke off in the"), (4, 2, "assistant", "Here!"), (4, 4, "user", "Thanks."), (4, 5, "assistant", "Done.\n"),
        (None, 1, "user", "Who?"), (None, 2, "assistant", "You."),
    ]
    chats = spark.createDataFrame([(*r, 7, "x") for r in rows], "conv_id long, turn long, role string, text string, cost int, audit string")
    audits = conversation_repair.audit(chats)
    found = {r["conv_id"]: tuple(r)[1:] for r in audits.collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (4, 1, 1, 0, 2, 5, "KRDD"),
        3: (0, 1, 0, 0, 1, 4, "DD"),
        4: (1, 0, 0, 1, 0, 4, "DDKK"),
        None: (0, 0, 0, 0, 0, 0, "KK"),
    }
    repaired = conversation_repair.repair(chats, audits)
    texts = {}
    for r in repaired.orderBy("conv_id", "position").collect():
        texts.setdefault(r["conv_id"], []).append(f"{r['role']}:{r['text']}")
    assert texts == {1: ["system:Be brief.", "user:Hi?", "assistant:Hello."], 2: ["user:Where?", "assistant:There."],
                     4: ["user:Thanks.", "assistant:Done.\n"], None: ["user:Who?", "assistant:You."]}
    assert {r[0]: r[1] for r in conversation_repair.digests(repaired).collect()} == {
        i: hashlib.sha256("\n".join(t).encode()).hexdigest() for i, t in texts.items()}
    assert conversation_repair.audit(chats.limit(0)).count() == 0


def test_inserts_are_written_where_they_stand(spark):
    # A cut chat keeps only truncated or single messages, so that inserting is cheapest; costs favour it in no short chat.
    chats = spark.createDataFrame([(1, 1, "user", "A."), (1, 2, "user", "B.")], "conv_id long, turn long, role string, text string")
    audits = spark.createDataFrame([(1, "KIKI")], "conv_id long, audit string")
    rows = conversation_repair.repair(chats, audits).orderBy("position").collect()
    assert [(r["role"], r["text"], r["edit"]) for r in rows] == [
        ("user", "A.", "K"), ("assistant", "", "I"), ("user", "B.", "K"), ("assistant", "", "I")]
