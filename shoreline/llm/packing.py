"""Packing tokenised documents into training sequences by best-fit decreasing.

Documents become token ids closed by an end id.  Only documents longer than a sequence
are cut.  Pieces are placed from longest to shortest, each in the open sequence where it
leaves the least room; a segment tree over the remaining capacities finds that sequence
in logarithmic time.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoreline.llm.common import slices, stored
from shoreline.llm.word_ids import WordIds, shipped_tokenizer

#: Pieces that are packed together; more pieces make more groups, each wasting at most part of a sequence.
GROUP_PIECES = 100_000
#: Bytes of text that are tokenised together; this takes some 60 times as much memory.
BYTES_TOGETHER = 1 << 20


def cut(names: list, texts: list[bytes], tokenizer: WordIds, length: int, end_id: int) -> Iterator[pd.DataFrame]:
    """The pieces of some documents, a few documents at a time."""
    for lo, hi in slices([len(t) for t in texts], BYTES_TOGETHER):
        ids, stops = tokenizer.encode(texts[lo:hi], end_id)
        data, start, rows = memoryview(ids.astype("<u4", copy=False)).cast("B"), 0, []
        for name, stop in zip(names[lo:hi], stops.tolist()):
            for piece, at in enumerate(range(start, stop, length)):
                past = min(stop, at + length)
                rows.append((name, piece, at - start, past - at, zlib.crc32(data[4 * at:4 * past])))
            start = stop
        yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])


def token_pieces(docs: DataFrame, tokenizer_file: str, length: int, end_id: int, doc_id: str, text: str) -> DataFrame:
    """Pieces of at most ``length`` ids: ``(doc_id, piece, start, length, ids_crc32)``.

    The file is shipped to the tasks, so only the driver needs to see it.
    """
    tokenizer = shipped_tokenizer(docs.sparkSession, tokenizer_file)
    kind = dict(docs.dtypes)[doc_id]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield from cut(batch["doc_id"].tolist(), batch["text"].tolist(), tokenizer(), length, end_id)

    texts = docs.select(F.col(doc_id).cast("string").alias("doc_id"), F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("text"))
    pieces = texts.mapInPandas(run, "doc_id string, piece int, start long, length long, ids_crc32 long")
    return pieces.withColumn("doc_id", F.col("doc_id").cast(kind))


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, placed in the given order.

    Leaves of the tree are the possible remaining capacities; a node counts the open
    sequences below it.  The tightest sequence with room for a piece is the first
    non-empty leaf at or after its length.
    """
    size = 1 << int(capacity).bit_length()
    tree = [0] * (2 * size)
    bins: list[list[int]] = [[] for _ in range(size)]
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    opened = 0

    def change(leaf: int, by: int) -> None:
        node = leaf + size
        while node:
            tree[node] += by
            node >>= 1

    for i, need in enumerate(lengths.tolist()):
        node = need + size
        while node > 1 and not tree[node]:
            while node & 1:
                node >>= 1
            node = node + 1 if node else 1
        if node > 1:
            while node < size:
                node = 2 * node if tree[2 * node] else 2 * node + 1
            room = node - size
            chosen = bins[room].pop()
            change(room, -1)
        else:
            room, chosen, opened = capacity, opened, opened + 1
        sequence[i], offset[i] = chosen, capacity - room
        if room > need:
            bins[room - need].append(chosen)
            change(room - need, 1)
    return sequence, offset


def pack(docs: DataFrame, tokenizer_file: str, length: int = 2048, end_id: int = 0,
         doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Pack all documents into sequences of at most ``length`` tokens.

    Returns one row per piece: doc_id, piece (from 0), start (ids of its document before
    it), length, ids_crc32 (of the ids as little-endian 32-bit values), sequence_id and
    offset.  Offsets in a sequence are gapless from 0.  A NULL or empty text is just its
    end id.  Repeated rows and NULL ids are packed like any other.

    Pieces are dealt at random into groups of about ``GROUP_PIECES``, so that each group
    has the same mix of lengths and fits one task whatever the number of documents.
    """
    pieces = stored(token_pieces(docs, tokenizer_file, length, end_id, doc_id, text), "pieces")
    groups = pieces.count() // GROUP_PIECES + 1

    def place(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True], ignore_index=True)
        sequence, offset = best_fit(rows["length"].to_numpy(), length)
        return rows.assign(sequence_id=sequence * groups + rows["group"], offset=offset).drop(columns="group")

    dealt = pieces.withColumn("group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))
    kind = dict(pieces.dtypes)["doc_id"]
    return dealt.groupBy("group").applyInPandas(
        place, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    ).withColumnRenamed("doc_id", doc_id)
