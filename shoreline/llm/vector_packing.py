"""Packing instruction data into training sequences by vector bin packing.

A sequence is limited in tokens, in segments (pieces of examples, each attended to by
itself) and in tokens that bear loss.  The dot-product heuristic fills one sequence at a
time with the example whose demands point most in the direction of the room left.  An
example is cut only when none fits whole, to fill a sequence to the last token.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoreline.llm.common import slices
from shoreline.llm.word_ids import shipped_tokenizer

#: Examples of a task are packed together until they have about this many characters.
GROUP_CHARACTERS = 32 << 20
ENCODED_CHARACTERS = 4 << 20


@dataclass(frozen=True)
class Limits:
    """What a sequence may hold.  ``tokens`` is a power of two."""

    tokens: int = 4096
    segments: int = 256
    loss_tokens: int = 4096


class Pool:
    """Unplaced pieces of examples, grouped by demand.

    A piece is ``(example, start)``; its demand is the number of its tokens without loss,
    which come first, and of those with loss.
    """

    def __init__(self):
        self.kinds: dict[tuple[int, int], int] = {}
        self.pieces: list[list[tuple[int, int]]] = []
        self.demand = np.zeros((2, 64), np.int64)
        self.waiting = np.zeros(64, np.int64)

    def add(self, free: int, loss: int, piece: tuple[int, int]) -> None:
        kind = self.kinds.setdefault((free, loss), len(self.pieces))
        if kind == len(self.pieces):
            self.pieces.append([])
            if kind == len(self.waiting):
                self.demand = np.concatenate((self.demand, np.zeros_like(self.demand)), axis=1)
                self.waiting = np.concatenate((self.waiting, np.zeros_like(self.waiting)))
            self.demand[:, kind] = free + loss, loss
        self.pieces[kind].append(piece)
        self.waiting[kind] += 1

    def take(self, tokens: int, loss_tokens: int, limits: Limits) -> tuple[int, int, tuple[int, int], bool] | None:
        """The piece to place next, and whether it fits whole; None if no token can be placed.

        Every piece asks for one segment, so segments add the same to each dot product.
        """
        size, loss = self.demand
        score = size * (tokens / limits.tokens ** 2) + loss * (loss_tokens / limits.loss_tokens ** 2)
        fits = (self.waiting > 0) & (size <= tokens) & (loss <= loss_tokens)
        whole = bool(fits.any())
        if not whole:
            fits = (self.waiting > 0) & ((loss_tokens > 0) | (size > loss))
            if not fits.any():
                return None
        kind = int(np.argmax(np.where(fits, score, -1.0)))
        self.waiting[kind] -= 1
        size, loss = self.demand[:, kind].tolist()
        return size - loss, loss, self.pieces[kind].pop(), whole


def place(examples: list[tuple[int, int]], limits: Limits) -> list[tuple[int, int, int, int, int]]:
    """Pieces ``(example, start, length, sequence, offset)`` of examples given as numbers of tokens
    without and with loss.

    A sequence that cannot be filled is cut back to a power of two, a length that needs no
    padding; what is cut off goes to later sequences.
    """
    pool, out = Pool(), []
    for i, (free, loss) in enumerate(examples):
        pool.add(free, loss, (i, 0))
    sequence = 0
    while pool.waiting.any():
        placed: list[tuple[int, int, tuple[int, int]]] = []
        tokens, loss_tokens = limits.tokens, limits.loss_tokens
        while tokens and len(placed) < limits.segments:
            taken = pool.take(tokens, loss_tokens, limits)
            if taken is None:
                break
            free, loss, (example, start), whole = taken
            if not whole:
                head_free = min(free, tokens)
                head_loss = min(loss, tokens - head_free, loss_tokens) if head_free == free else 0
                pool.add(free - head_free, loss - head_loss, (example, start + head_free + head_loss))
                free, loss = head_free, head_loss
            placed.append((free, loss, (example, start)))
            tokens, loss_tokens = tokens - free - loss, loss_tokens - loss
        room, offset = 1 << (limits.tokens - tokens).bit_length() - 1, 0
        for free, loss, (example, start) in placed:
            kept = min(free + loss, room - offset)
            if kept:
                out.append((example, start, kept, sequence, offset))
            if kept < free + loss:
                pool.add(max(0, free - kept), loss - max(0, kept - free), (example, start + kept))
            offset += kept
        sequence += 1
    return out


def pack(docs: DataFrame, tokenizer_file: str, limits: Limits = Limits(), end_id: int = 2, doc_id: str = "doc_id",
         text: str = "text", prompt: str | None = None) -> DataFrame:
    """Pack all examples into sequences within ``limits``.

    An example is its ``prompt``, which bears no loss, its ``text`` and ``end_id``.  Without a
    prompt column every token bears loss.  NULL texts count as empty, so such an example is
    just its end id.  Repeated rows and NULL ids are packed like any other; other columns
    are ignored.

    Returns one row per piece: doc_id, start (ids of its example before it), length,
    ids_crc32 (of the ids as little-endian 32-bit values), doc_tokens (of the whole
    example), loss_tokens (of the piece), sequence_id and offset.  Each id lies in exactly
    one piece, and offsets in a sequence are gapless from 0.  Sequences are full or have a
    power of two of tokens, so none needs padding.

    Each task packs its own examples, in groups that fit its memory, so nothing is shuffled.
    A group adds at most a few short sequences.
    """
    tokenizer = shipped_tokenizer(docs.sparkSession, tokenizer_file)
    kind = dict(docs.dtypes)[doc_id]

    def encode(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        parts, lengths = [], []
        for lo, hi in slices([len(t) for t in texts], ENCODED_CHARACTERS):
            ids, stops = tokenizer().encode(texts[lo:hi], end_id)
            parts.append(ids)
            lengths.append(np.diff(stops, prepend=0))
        return np.concatenate(parts), np.concatenate(lengths)

    def packed(names: list, prompts: list[bytes], texts: list[bytes], first: int) -> tuple[pd.DataFrame, int]:
        ids, loss = encode(texts)
        free = np.zeros(len(texts), np.int64)
        if prompt:
            asked, size = encode(prompts)
            free = size - 1
            is_text = np.repeat(np.arange(2 * len(texts)) % 2 == 1, np.stack((free, loss), axis=1).ravel())
            both = np.empty(len(is_text), np.uint32)
            both[is_text], both[~is_text] = ids, np.delete(asked, np.cumsum(size) - 1)
            ids = both
        tokens = free + loss
        example, start, length, sequence, offset = np.array(place(list(zip(free.tolist(), loss.tolist())), limits)).T
        data, lo = memoryview(ids.astype("<u4", copy=False)).cast("B"), 4 * ((np.cumsum(tokens) - tokens)[example] + start)
        return pd.DataFrame({
            "doc_id": np.array(names, dtype=object)[example], "start": start, "length": length,
            "ids_crc32": [zlib.crc32(data[a:b]) for a, b in zip(lo.tolist(), (lo + 4 * length).tolist())],
            "doc_tokens": tokens[example], "loss_tokens": length - np.clip(free[example] - start, 0, length),
            "sequence_id": first + sequence, "offset": offset}), first + int(sequence.max()) + 1

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = TaskContext.get().partitionId() << 40
        names: list = []
        prompts: list[bytes] = []
        texts: list[bytes] = []
        size = 0
        for batch in batches:
            for name, asked, answer in zip(batch["doc_id"], batch["prompt"], batch["text"]):
                names.append(name)
                prompts.append(asked)
                texts.append(answer)
                size += len(asked) + len(answer)
                if size >= GROUP_CHARACTERS:
                    found, first = packed(names, prompts, texts, first)
                    yield found
                    names, prompts, texts, size = [], [], [], 0
        if names:
            yield packed(names, prompts, texts, first)[0]

    def content(column: str | None):
        return F.coalesce(F.col(column).cast("binary"), F.lit(b"")) if column else F.lit(b"")

    examples = docs.select(F.col(doc_id).cast("string").alias("doc_id"), content(prompt).alias("prompt"), content(text).alias("text"))
    pieces = examples.mapInPandas(run, "doc_id string, start long, length long, ids_crc32 long, doc_tokens long, "
                                       "loss_tokens long, sequence_id long, offset long")
    return pieces.withColumn("doc_id", F.col("doc_id").cast(kind)).withColumnRenamed("doc_id", doc_id)
