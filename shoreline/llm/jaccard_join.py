"""Similarity join of documents on word shingles, by PartEnum signatures.

Two documents link when their sets of distinct five-word shingles have a Jaccard
similarity of 0.75 or more.  The shingle domain is split into parts, and a signature is
what a set holds in a subset of them.  There are more parts than a linked pair has
differing shingles, so subsets of one part suffice: the pair agrees on one and shares its
signature.  No link is lost.

Every rare shingle is a part of its own.  Shingles that many documents hold (shared
passages, licence lines, large groups of near copies) share parts, sized for sets of similar
size.  They come last and only count for sets that hold little else.  The parts before the
first one that two sets share are known to differ; sets with too many of them never meet.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoreline.llm.common import connected, stored
from shoreline.llm.shingles import mix, shingle_sets

#: A shingle is frequent if one in so many documents is seen to hold it, and at least so many are.
FREQUENT_ONE_IN, FREQUENT_LEAST = 20_000, 6
SKETCH_BITS = 4096
FILTER_BITS = 1 << 25
#: Cells of a size class for each shingle of its largest sets: above 2/7, the most that linked sets differ in.
CELLS_PER_SHINGLE = 0.36


def set_key(shingles: np.ndarray) -> int:
    """One 64-bit value for a whole set; 0 for the empty set."""
    if not len(shingles):
        return 0
    total = np.uint64(len(shingles)) + np.sum(mix(shingles ^ np.uint64(0x5DEECE66D)), dtype=np.uint64)
    return int(mix(np.array([total], np.uint64)).view(np.int64)[0])


def sketch(shingles: np.ndarray) -> bytes:
    """Parities of the set over hashed positions.  Differing bits never exceed differing shingles."""
    odd = np.bincount((shingles >> np.uint64(13)).astype(np.int64) % SKETCH_BITS, minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def is_frequent(shingles: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    if not len(frequent):
        return np.zeros(len(shingles), bool)
    return frequent[np.minimum(np.searchsorted(frequent, shingles), len(frequent) - 1)] == shingles


def of_level(hashes: np.ndarray, level: int) -> np.ndarray:
    """Hashes whose last six bits name the size class, 0 for single shingles."""
    return hashes & ~np.uint64(63) | np.uint64(level)


def placed_signatures(shingles: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Signatures of one set, such that any two sets with Jaccard >= 0.75 share one.

    Linked sets have at least three quarters of either in common.  If they share a rare
    shingle, the first one comes after at most n/4 others, so later ones are not needed.
    If they share none, both have at most n/4 rare shingles and meet in the frequent ones.

    Two linked sets of a size class below ``top`` differ in at most 2 * top / 7 shingles,
    and in at most a third of either set; their rare shingles are among these.  The frequent
    ones are split into more cells than that, so some cell holds the same in both.  All sets
    take the contents of their cells in one order, and need no more than can differ, plus one.

    A set whose shingles fill too few cells may agree with its partner on none.  It adds
    single frequent shingles, up to n/4 + 1 with the rare ones.  If the partner fills too few
    cells as well, these meet; if not, the two agree on a cell after all.

    Also returns what differs from a partner that shares the signature but none before it:
    for each signature the shingles of this set that the partner lacks, and the cells passed.
    """
    n, often = len(shingles), is_frequent(shingles, frequent)
    rare, common = shingles[~often], shingles[often]
    out = [of_level(mix(rare[:n // 4 + 1] ^ np.uint64(0xA5A5A5A5)), 0)]
    cells = [np.zeros(len(out[0]), np.int32)]
    if len(common) and len(rare) <= n // 4:
        place, value, few = mix(common ^ np.uint64(0x2545F491)), mix(common), False
        for level in {n.bit_length(), (4 * n // 3).bit_length()}:
            top = 1 << level
            differing = min(n // 3, 2 * top // 7) - len(rare)
            cell = place % np.uint64(int(CELLS_PER_SHINGLE * top) + 2)
            order = np.argsort(cell, kind="stable")
            cell = cell[order]
            first = np.flatnonzero(np.concatenate(([True], cell[1:] != cell[:-1])))
            held = mix(np.add.reduceat(value[order], first) ^ mix(cell[first]))
            out.append(np.sort(of_level(held, level))[:differing + 1])
            cells.append(np.arange(len(out[-1]), dtype=np.int32))
            few |= len(first) <= differing
        if few:
            out.append(of_level(mix(common[:n // 4 + 1 - len(rare)] ^ np.uint64(0xA5A5A5A5)), 0))
            cells.append(np.zeros(len(out[-1]), np.int32))
    found = np.concatenate(out).view(np.int64)
    return found, np.minimum(np.arange(len(found), dtype=np.int32), np.int32(len(rare))), np.concatenate(cells)


def signatures(shingles: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    return placed_signatures(shingles, frequent)[0]


def may_link(n: str, before: str, n2: str, before2: str) -> str:
    """Condition on two sets of ``n`` shingles of which the other lacks at least ``before``.

    Linked sets have at least 3/7 of the sum of their sizes in common.
    """
    return f"7 * {before} <= 4 * {n} - 3 * {n2} and 7 * {before2} <= 4 * {n2} - 3 * {n}"


def _over_sets(docs: DataFrame, text: str, schema: str, row: Callable, keep: tuple[str, ...] = (),
               size: int = 512) -> DataFrame:
    """Apply ``row(sets, batch, seen)`` to batches; ``seen`` holds the set keys of this task so far."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()
        for batch in batches:
            for lo in range(0, len(batch), size):
                part = batch.iloc[lo:lo + size]
                yield row(shingle_sets(part[text].tolist()), part, seen)
    return docs.select(*keep, text).mapInPandas(run, schema)


def often_held(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The shingles that are frequent among some sets, and how many of them hold each."""
    held = np.concatenate(sets)
    held.sort()
    value, again = np.unique(held[1:][held[1:] == held[:-1]], return_counts=True)
    often = again + 1 >= max(2, len(sets) // FREQUENT_ONE_IN)
    return value[often].view(np.int64), again[often].astype(np.int64) + 1


def frequent_shingles(described: DataFrame) -> np.ndarray:
    """Shingles held by one in ``FREQUENT_ONE_IN`` documents or more, ascending.

    Each batch reports the shingles that are frequent in it, so any that is frequent
    overall is reported somewhere.  The result has at most ``FREQUENT_ONE_IN`` times the
    mean set size entries, however many documents there are.  It steers only how the
    domain is split: a shingle counted too low costs time, not links.
    """
    least = max(FREQUENT_LEAST, described.count() // FREQUENT_ONE_IN)
    found = (described.where("often is not null").select(F.explode(F.arrays_zip("often", "times")).alias("o"))
             .groupBy("o.often").agg(F.sum("o.times").alias("times")).where(F.col("times") >= least))
    return np.sort(found.select("often").toPandas()["often"].to_numpy(np.int64).view(np.uint64))


def _members(keys: DataFrame) -> np.ndarray:
    """A bit for each hashed key, in a fixed 4 MB: a filter without false negatives."""
    spot = F.pmod(F.col("key"), F.lit(FILTER_BITS))
    rows = (keys.select(spot.alias("p")).groupBy(F.expr("p div 32768").alias("bucket"))
            .agg(F.expr("bitmap_construct_agg(p % 32768)").alias("bits")).collect())
    out = np.zeros((FILTER_BITS // 32768, 4096), np.uint8)
    for r in rows:
        out[r["bucket"]] = np.frombuffer(bytes(r["bits"]), np.uint8)
    return out.reshape(-1)


def _verified(docs: DataFrame, text: str, pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` of set keys that link, compared exactly.

    Sketches discard most other pairs first; the sets of the rest are computed anew from
    their texts, so shingles are never stored for all documents.
    """
    near = pairs
    for side in "ab":
        near = near.join(sketches.select(F.col("key").alias(side), F.col("n").alias(f"n{side}"),
                                         F.col("sketch").alias(f"s{side}")), side)

    @F.pandas_udf("int")
    def differing(x: pd.Series, y: pd.Series) -> pd.Series:
        if not len(x):
            return pd.Series([], dtype="int32")
        rows = [np.frombuffer(b"".join(s), np.uint8).reshape(len(s), -1) for s in (x, y)]
        return pd.Series(np.bitwise_count(rows[0] ^ rows[1]).sum(1).astype(np.int32))

    near = stored(near.where("4 * least(na, nb) >= 3 * greatest(na, nb)")
                  .where(7 * differing("sa", "sb") <= F.col("na") + F.col("nb")).select("a", "b"), "near")
    members = docs.sparkSession.sparkContext.broadcast(
        _members(near.select(F.explode(F.array("a", "b")).alias("key")).distinct()))

    def wanted(sets, batch, seen):
        rows = []
        for s in sets:
            key = set_key(s)
            spot = key % FILTER_BITS
            if len(s) and key not in seen and members.value[spot >> 3] >> (spot & 7) & 1:
                seen.add(key)
                rows.append((key, s.view(np.int64)))
        return pd.DataFrame(rows, columns=["key", "items"])

    sets = stored(_over_sets(docs, text, "key long, items array<long>", wanted)
                  .groupBy("key").agg(F.first("items").alias("items")), "sets")
    for side in "ab":
        near = near.join(sets.select(F.col("key").alias(side), F.col("items").alias(f"i{side}")), side)

    @F.pandas_udf("boolean")
    def linked(x: pd.Series, y: pd.Series) -> pd.Series:
        def one(a, b):
            both = len(np.intersect1d(a, b, assume_unique=True))
            return 100 * both >= 75 * (len(a) + len(b) - both)
        return pd.Series([one(a, b) for a, b in zip(x, y)], dtype=bool)

    return stored(near.where(linked("ia", "ib")).select("a", "b"), "links")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents that are linked by shingle similarity, directly or through others.

    Returns one row per input row: the id, ``n_shingles`` (long) and ``component_id``, the
    smallest id reachable by links.  Texts that are NULL or have no words hold no shingles
    and are their own component.  Rows that repeat an id are kept and judged by their own
    text.  A NULL id stays NULL and never names a component, unless no other id is there.

    Equal sets take part once.  Every set that shares signatures is compared with the most
    central set it shares one with; sets that this leaves in different components but
    that share a signature and may link are then compared with each other.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    def describe(sets, batch, seen):
        often, times = often_held(sets)
        once = [None] * (len(sets) - 1)
        return pd.DataFrame({"doc_id": batch["doc_id"].tolist(), "key": [set_key(s) for s in sets], "n": [len(s) for s in sets],
                             "sketch": [sketch(s) for s in sets], "often": [often, *once], "times": [times, *once]})

    columns = "doc_id string, key long, n long, sketch binary, often array<long>, times array<long>"
    known = stored(_over_sets(docs.withColumn("doc_id", F.col("doc_id").cast("string")), "text", columns, describe,
                              ("doc_id",), 2048), "described")
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_shingles(known))

    def sign(sets, batch, seen):
        none = np.zeros(0, np.int32)
        found, keys, sizes = [(none.astype(np.int64), none, none)], [], []
        for s in sets:
            key = set_key(s)
            if len(s) and key not in seen:
                seen.add(key)
                found.append(placed_signatures(s, frequent.value))
                keys.append(key)
                sizes.append(len(s))
        times = [len(f[0]) for f in found[1:]]
        signature, before, cells = (np.concatenate(column) for column in zip(*found))
        return pd.DataFrame({"signature": signature, "key": np.repeat(np.array(keys, np.int64), times),
                             "n": np.repeat(np.array(sizes, np.int32), times), "before": before, "cells": cells})

    # The head of a signature is the set with the fewest shingles that others lack: the centre of a group of near copies.
    # Signatures of one size class that the same sets hold count once, at the place of the first.
    group = Window.partitionBy("signature")
    members = F.struct(F.min("key").over(group).alias("least"), F.max("key").over(group).alias("last"),
                       F.count("*").over(group).alias("rows"), F.sum(F.pmod("key", F.lit(1 << 32))).over(group).alias("sum"))
    shared = stored(_over_sets(docs, "text", "signature long, key long, n int, before int, cells int", sign)
                    .select("*", F.min(F.struct("before", "key", "n")).over(group).alias("head"), members.alias("members"))
                    .where("members.least <> members.last")
                    .groupBy(F.xxhash64("members", F.col("signature").bitwiseAND(63)).alias("signature"), "key", "n")
                    .agg(F.min(F.struct("before", "cells")).alias("place"), F.min("head").alias("head"),
                         F.first("members.rows").alias("rows"))
                    .select("signature", "key", "n", "place.*", "head", "rows"), "shared")
    sketches = stored(known.groupBy("key").agg(F.first("n").alias("n"), F.first("sketch").alias("sketch")), "sketches")

    # Of the heads of a set, the most central one and that of its largest group.
    heads = (shared.where("key <> head.key").where(may_link("n", "before", "head.n", "head.before"))
             .groupBy("key").agg(F.min("head").alias("h"), F.min(F.struct(-F.col("rows"), "head")).alias("l")))
    first = stored(heads.select(F.col("key").alias("b"), F.explode(F.array_distinct(F.array("h.key", "l.head.key"))).alias("a")),
                   "pairs")
    links = _verified(docs, "text", first, sketches)
    part = stored(connected(links), "parts")
    apart = stored(shared.join(part, shared["key"] == part["node"], "left")
                   .select("signature", "key", "n", "before", "cells", F.coalesce("component", "key").alias("part")), "apart")
    other = apart.select("signature", *[F.col(c).alias(f"{c}2") for c in ("key", "n", "before", "cells", "part")])
    rest = (apart.join(other, "signature")
            .where("key < key2 and part <> part2")
            .where(may_link("n", "before", "n2", "before2"))
            .where("7 * (before + before2 + greatest(cells, cells2)) <= n + n2")
            .select(F.col("key").alias("a"), F.col("key2").alias("b")).distinct())
    links = links.union(_verified(docs, "text", stored(rest, "pairs"), sketches))

    whole = stored(connected(links), "components")
    kind = dict(docs.dtypes)["doc_id"]
    own = stored(known.join(whole, known["key"] == whole["node"], "left")
                 .select(F.col("doc_id").cast(kind).alias("doc_id"), "n",
                         F.when(F.col("n") > 0, F.coalesce("component", "key")).alias("part")), "own")
    least = stored(own.where("part is not null").groupBy("part").agg(F.min("doc_id").alias("smallest")), "smallest")
    return own.join(least, "part", "left").select(
        F.col("doc_id").alias(doc_id), F.col("n").alias("n_shingles"),
        F.coalesce("smallest", "doc_id").alias("component_id"))
