"""Document fingerprints from spot signatures (SpotSigs).

A spot is a very common word, an anchor, with the chain of content words that follows it.
Spots sit in running prose and are rare in menus and lists, and an edit changes only the
spots it touches.  A fingerprint holds the hashes of a text's distinct spots.  Likeness is
the Jaccard similarity of two spot sets; sets whose lengths differ too much are never
compared element by element.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections.abc import Iterator
from zlib import crc32

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoreline.llm.common import stored

#: Very common words of English, French, German and Spanish that start a chain.
ANCHORS = frozenset("""a an and are as at be by for from in is it of on or that the this to was with
au aux dans des du en est et la le les ou par pas pour que qui sur un une
als auf das dem den der die ein eine im ist mit nicht sich und von zu
al como con de el las los no para por se su una y""".split())
CHAIN = 2
WORD = re.compile(r"[^\W_]+")
CHARS = 8
#: Texts whose results leave a task together.
ROWS_TOGETHER = 256


def spots(text: str) -> list[str]:
    """The distinct spots of a text as ascending 8-digit hexadecimal hashes.

    Case and punctuation don't matter.  A text without a complete chain is represented by
    all its words; one without words by its characters.
    """
    words = WORD.findall(text.lower())
    found, chain = set(), ()
    for word in reversed(words):
        if word not in ANCHORS:
            chain = (word, *chain[:CHAIN - 1])
        elif len(chain) == CHAIN:
            found.add(" ".join((word, *chain)))
    return sorted({f"{crc32(s.encode('utf-8', 'replace')):08x}" for s in found or words or ([text] if text else [])})


def fingerprint(text: str | None) -> str:
    """The spot hashes in one string; empty for a NULL or empty text."""
    return "".join(spots(text or ""))


def likeness(a: str, b: str, least: float = 0.0) -> float:
    """Jaccard similarity of two fingerprints; two empty ones are equal.

    0 without looking at the spots if the lengths alone keep it below ``least``.
    """
    if a == b:
        return 1.0
    if min(len(a), len(b)) < least * max(len(a), len(b)) or not a or not b:
        return 0.0
    x, y = ({s[i:i + CHARS] for i in range(0, len(s), CHARS)} for s in (a, b))
    return len(x & y) / len(x | y)


def similar(docs: DataFrame, least: float = 0.75, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Pairs of distinct fingerprints with a likeness of ``least`` or more: ``(a, b, likeness)``.

    ``a < b`` are the smallest ids that have the two fingerprints.  Fingerprints are
    partitioned by length so that only neighbouring partitions can match; there, two sets
    are compared if they share one of their first spots, as many as a match may miss.
    """
    mark = F.pandas_udf(lambda t: t.map(fingerprint), "string")
    each = stored(docs.select(F.col(doc_id).alias("id"), mark(F.col(text)).alias("spots"))
                  .where("spots <> ''").groupBy("spots").agg(F.min("id").alias("id")), "fingerprints")
    n = F.expr(f"length(spots) div {CHARS}")
    band = F.floor(F.log(n.cast("double")) / F.log(F.lit(1 / least))).cast("int")
    first = F.expr(f"transform(sequence(0, cast(length(spots) div {CHARS} - ceil({least} * (length(spots) div {CHARS})) as int)),"
                   f" i -> substr(spots, 1 + {CHARS} * i, {CHARS}))")
    keyed = each.select("id", "spots", band.alias("band"), F.explode(first).alias("spot"))
    right = keyed.select(F.col("id").alias("b"), F.col("spots").alias("other"), "spot",
                         F.explode(F.expr("array(band - 1, band, band + 1)")).alias("band"))
    alike = F.pandas_udf(lambda x, y: pd.Series([likeness(a, b, least) for a, b in zip(x, y)], dtype=float), "double")
    return (keyed.withColumnRenamed("id", "a").join(right, ["band", "spot"]).where("a < b")
            .select("a", "b", alike("spots", "other").alias("likeness")).where(F.col("likeness") >= least).distinct())


def edited(text: str, following: str) -> str:
    """The text with its second half replaced by as much of the beginning of the following one."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def _place(name, text_hash: int) -> tuple:
    """Sorts like the rows: NULL ids first, then by id and text."""
    return (name is not None, 0 if name is None else name, text_hash)


def _row(name, text: str, own: str, following: str, next_own: str) -> tuple:
    changed = edited(text, following)
    new = own if changed == text else fingerprint(changed)
    return (name, len(text), hashlib.sha256(changed.encode("utf-8", "replace")).hexdigest(), own, new,
            likeness(own, new), likeness(own, next_own))


def robustness(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """How fingerprints react to heavy edits: each text against itself with its second half overwritten.

    The new half comes from the next document in ascending order of id; after the last
    comes the first.  Returns id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next.  NULL texts count as empty; rows with a NULL id come first
    and rows that repeat an id follow each other, ordered by text.

    The order is cut into one range per shuffle partition, by its keys alone.  Each range gets
    a copy of the first text of the next one at its end, so a single pass over the sorted
    texts finishes every row and stores nothing.
    """
    spark, kind = docs.sparkSession, docs.schema[doc_id].dataType.simpleString()
    rows = docs.select(F.col(doc_id).alias("id"), F.coalesce(text, F.lit("")).alias("text")).withColumn(
        "hash", F.xxhash64("text"))
    order = [F.col("id").asc_nulls_first(), F.col("hash")]
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    starts = (rows.select("id", "hash").repartitionByRange(parts, *order).groupBy(F.spark_partition_id())
              .agg(F.min(F.struct(F.col("id").isNotNull().alias("named"), "id", "hash")).alias("start"))
              .select("start.*").orderBy(*order).collect())
    bounds = [_place(r["id"], r["hash"]) for r in starts]

    @F.arrow_udf("int")
    def range_of(ids: pa.Array, hashes: pa.Array) -> pa.Array:
        return pa.array([bisect_right(bounds, _place(i, h)) - 1 for i, h in zip(ids.to_pylist(), hashes.to_pylist())], pa.int32())

    firsts = spark.createDataFrame([((i - 1) % len(starts), r["id"], r["hash"]) for i, r in enumerate(starts)],
                                   f"range int, first_id {kind}, first_hash long")
    ends = (rows.join(F.broadcast(firsts), F.col("id").eqNullSafe(F.col("first_id")) & (F.col("hash") == F.col("first_hash")))
            .groupBy("range").agg(F.first("text").alias("text")))
    sorted_rows = (rows.select(range_of("id", "hash").alias("range"), F.lit(False).alias("end"), "id", "hash", "text")
                   .unionByName(ends.withColumn("end", F.lit(True)), allowMissingColumns=True)
                   .repartitionById(max(1, len(starts)), "range").sortWithinPartitions("range", "end", *order)
                   .select("end", "id", "text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            for lo in range(0, len(batch), ROWS_TOGETHER):
                out = []
                for row in batch.slice(lo, ROWS_TOGETHER).to_pylist():
                    own = fingerprint(row["text"])
                    if before:
                        out.append(_row(*before, row["text"], own))
                    before = None if row["end"] else (row["id"], row["text"], own)
                columns = zip(*out) if out else [[]] * len(result)
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, result)], schema=result)

    schema = StructType.fromDDL(f"id {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string,"
                                " near_edited double, near_next double")
    result = to_arrow_schema(schema)
    return sorted_rows.mapInArrow(run, schema).withColumnRenamed("id", doc_id)
