"""Repair of chats whose turns went missing, were repeated or lost their role.

A sound chat is an optional system message followed by pairs of a user and an assistant
message.  Each chat gets the cheapest edits that make it sound: K keeps a message, R gives
it the role user or assistant, D deletes it, I inserts an empty message.  Of equally cheap
edits the first in alphabetical order count.

The edits are found by Hirschberg's divide and conquer.  A chat read so far is in one of four
states; costs carried forward from its start and backward from its end meet in the middle,
where the cheapest state splits it into two smaller chats.  So only four costs are kept
besides one byte per message, however long the chat is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, TRUNCATED_KEPT = 1, 2, 5, 5
#: A message is coded as 4 x its role + its fault.  Once written, the first three roles lead to states 1 to 3.
ROLES, FAULTS = ("s", "u", "a", "other"), ("none", "blank", "duplicate", "truncated")
#: States: nothing written yet, and system, user or assistant written last.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
NAMES = {USER: "user", ASSISTANT: "assistant"}
#: A code after the last message, which leads every state to a sound end.
END = 16
SPACES = " \t\n\x0b\x0c\r"
NEVER = 1 << 60


def _moves(code: int) -> dict[tuple[int, int], tuple[int, str]]:
    """The cheapest edits of one message, inserts before it included, for each pair of states before and after."""
    role, fault = divmod(code, 4)
    found: dict[tuple[int, int], tuple[int, str]] = {}
    for before in range(4):
        state = before
        for inserts in range(3):
            choices = []
            if code == END:
                choices = [(START, 0, "")] if state in (START, ASSISTANT) else []
            else:
                choices = [(state, DELETE, "D")]
                if fault in (0, 3):
                    extra = TRUNCATED_KEPT if fault else 0
                    choices.append((FOLLOWS[state], REROLE + extra, "R"))
                    written = role + 1
                    if written == FOLLOWS[state] or (written == SYSTEM and state == START):
                        choices.append((written, extra, "K"))
            for after, cost, letter in choices:
                move = (inserts * INSERT + cost, "I" * inserts + letter)
                found[before, after] = min(found.get((before, after), (NEVER, "")), move)
            state = FOLLOWS[state]
    return found


MOVES = [_moves(code) for code in range(END + 1)]
_LETTERS = sorted({letters for moves in MOVES for _, letters in moves.values()})
#: For each code and state after it: the states before it, with cost and alphabetical place of the edits as one number.
_STEPS = [[[(x, cost << 8 | _LETTERS.index(letters)) for (x, z), (cost, letters) in moves.items() if z == y] for y in range(4)]
          for moves in MOVES]


def _forward(codes: bytes, state: int) -> tuple[list[int], list[int]]:
    """Least cost of reaching each state, and the alphabetical place of its first cheapest edits among the four.

    Edits of different states differ before the shorter ends, since each message has exactly
    one letter besides inserts, which stand before it.  So earlier places decide first.
    """
    costs, places = [NEVER] * 4, [0] * 4
    costs[state] = 0
    for code in codes:
        best = [min([(costs[x] << 8) + (places[x] << 4) + step for x, step in steps], default=NEVER << 8) for steps in _STEPS[code]]
        order = sorted(key & 255 for key in best)
        costs, places = [min(key >> 8, NEVER) for key in best], [order.index(key & 255) for key in best]
    return costs, places


def _backward(codes: bytes, state: int) -> list[int]:
    """Least cost of reaching ``state`` from each state."""
    costs = [NEVER] * 4
    costs[state] = 0
    for code in reversed(codes):
        before = [NEVER] * 4
        for (x, y), (cost, _) in MOVES[code].items():
            before[x] = min(before[x], cost + costs[y])
        costs = before
    return costs


def _between(codes: bytes, first: int, last: int) -> str:
    if len(codes) == 1:
        return MOVES[codes[0]][first, last][1]
    middle = len(codes) // 2
    (costs, places), rest = _forward(codes[:middle], first), _backward(codes[middle:], last)
    crossing = min(range(4), key=lambda state: (costs[state] + rest[state], places[state]))
    return _between(codes[:middle], first, crossing) + _between(codes[middle:], crossing, last)


def edits(codes: bytes) -> str:
    """The cheapest edits of a chat, given by one code per message."""
    return _between(codes + bytes([END]), START, START)


def price(codes: bytes, letters: str) -> int:
    kept = sum(code % 4 == 3 and letter != "D" for code, letter in zip(codes, letters.replace("I", "")))
    return (letters.count("R") * REROLE + letters.count("D") * DELETE + letters.count("I") * INSERT + kept * TRUNCATED_KEPT)


def _ordered(chats: DataFrame, conv_id: str, turn: str, role: str, text: str) -> DataFrame:
    """Messages with the columns that order them within a chat: turn, role, then text, of which a start and a hash stand in."""
    said = F.coalesce(F.col(text), F.lit(""))
    return chats.select(F.col(conv_id).cast("string").alias("chat"), F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"),
                        said.alias("text"), F.substring(said, 1, 40).alias("begins"), F.md5(said.cast("binary")).alias("hash"))


ORDER = ["chat", "turn", "role", "begins", "hash"]


def audit(chats: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Faults of every chat and the edits that repair it, one row per chat.

    Messages follow each other by turn, NULL first; within a turn by role and text.  A
    message's first fault counts: blank (white space only, or NULL), duplicate (role and text
    occurred earlier in the chat) or truncated (does not end with a full stop, exclamation or
    question mark).  Blank and duplicate messages are always deleted.

    Returns conv_id, gaps (missing turn numbers), blank, duplicate, truncated, illegal
    (neighbours whose roles may not follow each other), cost and audit (the edits' letters).
    A chat's letters are one value, so one task reads its messages, as a stream of codes.
    Chats with a NULL id count as one.  Other columns are ignored.
    """
    kind = dict(chats.dtypes)[conv_id]
    rows = _ordered(chats, conv_id, turn, role, text)
    trimmed = F.rtrim("text", F.lit(SPACES))
    initial = F.substring("role", 1, 1)
    rows = rows.select(*ORDER, initial.alias("initial"), (trimmed == "").alias("blank"),
                       F.substring(trimmed, -1, 1).isin(".", "!", "?").alias("closed")).repartition("chat")
    rows = rows.withColumn("copy", F.row_number().over(Window.partitionBy("chat", "role", "hash").orderBy("turn")))
    in_chat = Window.partitionBy("chat").orderBy("turn", "role", "begins", "hash", "copy")
    fault = F.when(F.col("blank"), 1).when(F.col("copy") > 1, 2).when(~F.col("closed"), 3).otherwise(0)
    coded = rows.select(
        *ORDER, "copy", (F.coalesce(F.array_position(F.array(*map(F.lit, ROLES[:3])), F.col("initial")), F.lit(0)).cast("int")).alias("known"),
        fault.alias("fault"), F.greatest(F.col("turn") - F.lag("turn").over(in_chat) - 1, F.lit(0)).cast("long").alias("gap"))
    coded = coded.sortWithinPartitions("chat", "turn", "role", "begins", "hash", "copy").select(
        "chat", (F.when(F.col("known") == 0, 3).otherwise(F.col("known") - 1) * 4 + F.col("fault")).alias("code"),
        F.coalesce("gap", F.lit(0)).alias("gap"))

    def finish(chat: str | None, codes: bytes, gaps: int, letters: str) -> tuple:
        faults, roles = np.frombuffer(codes, np.uint8) % 4, np.frombuffer(codes, np.uint8) // 4
        follows = (roles[:-1] == 0) & (roles[1:] == 1) | (roles[:-1] == 1) & (roles[1:] == 2) | (roles[:-1] == 2) & (roles[1:] == 1)
        return (chat, gaps, *(int((faults == f).sum()) for f in (1, 2, 3)), int((~follows).sum()), price(codes, letters), letters)

    columns = ["chat", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chat, codes, gaps = None, bytearray(), 0
        common = lru_cache(100_000)(edits)  # most chats are short and alike

        def finished() -> tuple:
            return finish(chat, bytes(codes), gaps, (common if len(codes) <= 64 else edits)(bytes(codes)))

        for batch in batches:
            names, part, gap = batch["chat"].tolist(), batch["code"].to_numpy(np.uint8).tobytes(), batch["gap"].to_numpy()
            edges = [0, *(i for i in range(1, len(names)) if names[i] != names[i - 1]), len(names)]
            rows = []
            for lo, hi in zip(edges, edges[1:]):
                if codes and names[lo] != chat:
                    rows.append(finished())
                    codes, gaps = bytearray(), 0
                chat = names[lo]
                codes += part[lo:hi]
                gaps += int(gap[lo:hi].sum())
            yield pd.DataFrame(rows, columns=columns)
        if codes:
            yield pd.DataFrame([finished()], columns=columns)

    found = coded.mapInPandas(run, "chat string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")
    return found.select(F.col("chat").cast(kind).alias(conv_id), *columns[1:])


def repair(chats: DataFrame, audits: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
           text: str = "text") -> DataFrame:
    """The messages of all chats after the edits that :func:`audit` found for them.

    Returns conv_id, position (from 0 in each chat), role, text and edit (K, R or I).  Chats
    of which nothing is left have no row.  Each partition holds whole chats in order.  The
    messages of a chat pass one task as a stream, next to its edits.
    """
    kind = dict(chats.dtypes)[conv_id]
    rows = _ordered(chats, conv_id, turn, role, text).withColumn("audit", F.lit(None).cast("string"))
    plans = audits.select(F.col(conv_id).cast("string").alias("chat"), "audit")
    together = plans.unionByName(rows, allowMissingColumns=True).repartition("chat").sortWithinPartitions(
        "chat", F.col("audit").isNull(), *ORDER[1:]).select("chat", "audit", "role", "text")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        letters, left = iter(""), 0  # of the edits, and of the messages, of the present chat
        state, position = START, 0
        for batch in batches:
            out = []
            for chat, plan, role, text in zip(batch["chat"], batch["audit"], batch["role"], batch["text"]):
                if plan is not None:
                    letters, left, state, position = iter(plan), len(plan) - plan.count("I"), START, 0
                    continue
                left -= 1
                for letter in letters:
                    if letter != "D":
                        state = SYSTEM if letter == "K" and role[:1] == "s" else FOLLOWS[state]
                        out.append((chat, position, role if letter == "K" else NAMES[state], "" if letter == "I" else text, letter))
                        position += 1
                    if letter != "I" and left:  # after the last message, the inserts that close the chat follow
                        break
            yield pd.DataFrame(out, columns=["chat", "position", "role", "text", "edit"])

    found = together.mapInPandas(run, "chat string, position long, role string, text string, edit string")
    return found.select(F.col("chat").cast(kind).alias(conv_id), "position", "role", "text", "edit")


def digests(repaired: DataFrame, conv_id: str = "conv_id") -> DataFrame:
    """SHA-256 of every repaired chat's ``role:text`` lines, from the partitions that :func:`repair` returns."""
    kind = dict(repaired.dtypes)[conv_id]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chat, digest = None, None
        for batch in batches:
            out = []
            for name, position, role, text in batch.itertuples(index=False):
                if position == 0:
                    if digest:
                        out.append((chat, digest.hexdigest()))
                    chat, digest = name, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
            yield pd.DataFrame(out, columns=["chat", "repaired_sha256"])
        if digest:
            yield pd.DataFrame([(chat, digest.hexdigest())], columns=["chat", "repaired_sha256"])

    found = repaired.select(F.col(conv_id).cast("string").alias("chat"), "position", "role", "text").mapInPandas(
        run, "chat string, repaired_sha256 string")
    return found.select(F.col("chat").cast(kind).alias(conv_id), "repaired_sha256")
