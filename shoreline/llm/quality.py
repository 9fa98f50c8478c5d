"""Quality selection by importance resampling over hashed n-grams.

Two generative models are counted: one of target text (known good documents) and one of
all raw text.  Both are bags of hashed n-grams: byte trigrams, words, and a mark for a
word that repeats the one before.  A document's importance is the mean log ratio of the
two models over its n-grams.  Documents are then sampled without replacement in
proportion to their importance weights, as the top k of weights perturbed by Gumbel noise.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoreline.llm.common import slices, stored
from shoreline.llm.shingles import BASE, BASE_INVERSE, IS_SPACE, SEED, mix, powers

BUCKETS = 1 << 16
BATCH_BYTES = 1 << 20
#: Unlike the shingles' values, these tell capitals from small letters.
VALUE = SEED.integers(1, 2**63, 256, dtype=np.uint64)
REPEATED = BUCKETS - 1
#: Neutral n-grams added to every document, so that a few odd words don't condemn a short text.
NEUTRAL = 100
#: Target n-grams taken from the raw model, so that an unseen bucket isn't impossible.
PRIOR_PER_BUCKET = 0.5
#: Log weight per unit of importance, as for a text of so many n-grams.
SHARPNESS = 100.0


def _hashed(part: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The index of the text and the bucket of every n-gram; arrays are reused, as each has eight bytes per byte of text."""
    data = np.frombuffer(b" " + b"   ".join(part) + b"   ", np.uint8)
    stops = np.cumsum([len(r) + 3 for r in part])
    space, value = IS_SPACE[data], VALUE[data]
    at = np.flatnonzero(~(space[:-2] & space[1:-1] | space[1:-1] & space[2:]))
    three = value[:-2] * np.uint64(BASE)
    three += value[1:-1]
    three *= np.uint64(BASE)
    three += value[2:]
    half = np.uint64(BUCKETS // 2)
    three = (mix(three[at]) % half).astype(np.int64)
    edge = np.flatnonzero(np.diff(np.concatenate(([True], space)).astype(np.int8)))
    start, end = edge[::2], edge[1::2]
    value *= powers(BASE, len(data))
    np.cumsum(value, out=value)
    # The sum before a word ends with the space in front of it, which every word has.
    word = mix((value[end - 1] - value[start - 1]) * powers(BASE_INVERSE, len(data) + 1)[start])
    owner = np.searchsorted(stops, start, side="right")
    bucket = (half + word % (half - np.uint64(1))).astype(np.int64)
    again = (word[1:] == word[:-1]) & (owner[1:] == owner[:-1])
    bucket[1:][again] = REPEATED
    if len(start):
        three[np.concatenate(([False], again))[np.maximum(np.searchsorted(start, at, side="right") - 1, 0)]] = REPEATED
    return np.concatenate((np.searchsorted(stops, at, side="right"), owner)), np.concatenate((three, bucket))


def ngrams(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For bounded runs of texts: the index of the text and the bucket of every n-gram."""
    for lo, hi in slices([len(t.encode("utf-8", "replace")) + 3 for t in texts], BATCH_BYTES):
        owner, bucket = _hashed([t.encode("utf-8", "replace") for t in texts[lo:hi]])
        yield lo + owner, bucket


def count_ngrams(docs: DataFrame, text: str) -> np.ndarray:
    """How often each bucket occurs in all texts.

    Tasks add up their own counts first, so what is shuffled and returned is bounded by
    the number of buckets.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, bucket in ngrams([t for t in batch["text"] if t]):
                total += np.bincount(bucket, minlength=BUCKETS)
        at = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": at, "times": total[at]})

    rows = (docs.select(F.col(text).alias("text")).mapInPandas(count, "bucket long, times long")
            .groupBy("bucket").agg(F.sum("times").alias("times")).toPandas())
    out = np.zeros(BUCKETS)
    out[rows["bucket"].to_numpy(np.int64)] = rows["times"]
    return out


def log_ratios(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Log of the target model's probability over the raw model's, smoothed, per bucket."""
    if not target.sum():
        return np.zeros(BUCKETS)
    prior = (raw + 1) / (raw + 1).sum()
    added = PRIOR_PER_BUCKET * BUCKETS
    smoothed = (target + added * prior) / (target.sum() + added)
    return np.log(smoothed / prior)


def importance(docs: DataFrame, target: DataFrame, text: str = "text", column: str = "importance") -> DataFrame:
    """Add each document's mean log ratio of target to raw model.

    0 for NULL texts and texts without words, and for all when there is no target text.
    """
    ratio = docs.sparkSession.sparkContext.broadcast(log_ratios(count_ngrams(target, text), count_ngrams(docs, text)))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        total, n = np.zeros(len(texts)), np.zeros(len(texts))
        for owner, bucket in ngrams([t or "" for t in texts]):
            total += np.bincount(owner, ratio.value[bucket], len(texts))
            n += np.bincount(owner, minlength=len(texts))
        return pd.Series(total / (n + NEUTRAL))

    return docs.withColumn(column, score(F.col(text)))


def kth_largest(values: DataFrame, column: str, k: int) -> float:
    """The k-th largest value, found by counting in ever narrower ranges; no sort, no collect."""
    low, high = values.agg(F.min(column), F.max(column)).first()
    need = k
    while low is not None and low < high:
        step = (high - low) / 1000
        slot = F.least(F.floor((F.col(column) - low) / step), F.lit(999)) if step else F.lit(0)
        found = values.where(F.col(column).between(low, high)).groupBy(slot.alias("slot")).agg(
            F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high"))
        for r in sorted(found.collect(), key=lambda r: -r["slot"]):
            if r["n"] >= need:
                break
            need -= r["n"]
        if r["n"] == need:
            return r["low"]
        if (low, high) == (r["low"], r["high"]):
            break
        low, high = r["low"], r["high"]
    return high if high is not None else 0.0


def resample(docs: DataFrame, target: DataFrame, k: int | None = None, reject_below: float = -0.18,
             text: str = "text") -> DataFrame:
    """Add ``importance``, the Gumbel-perturbed ``sampling_key`` and ``selected`` to every row.

    Selects the ``k`` documents with the largest keys.  Without ``k``, as many are
    selected as have an importance of ``reject_below`` or more: text about as likely
    under the target model as under the raw one is wanted, junk lies far below.  The noise
    is a function of the text, so equal texts share a fate; ties with the last selected
    key are selected too.  NULL and empty texts have importance 0.  Columns of these
    names are replaced.
    """
    noise = -F.log(-F.log((F.pmod(F.xxhash64(F.coalesce(F.col(text), F.lit(""))), F.lit(1 << 40)) + 0.5) / (1 << 40)))
    scored = importance(docs, target, text).withColumn("sampling_key", SHARPNESS * F.col("importance") + noise)
    keys = stored(scored.select("importance", "sampling_key"), "keys")
    if k is None:
        k = keys.where(F.col("importance") >= reject_below).count()
    cut = kth_largest(keys, "sampling_key", k) if k else float("inf")
    return scored.withColumn("selected", F.col("sampling_key") >= cut)
