"""How far the word use of each source is from that of its peers in the same language.

Every source is a sparse row of word counts.  Comparing each row with every other is a
product of sparse matrices, done by Gustavson's row accumulation: a source looks up its
terms in an index by term and adds what it finds to one dense row of sums, one per peer.
No pair of postings is ever written.  Smoothing gives absent terms a share too, so each sum
starts from what it would be if the two sources had no term in common.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoreline.llm.common import slices, stored

#: Maps every byte that cannot be part of a term to a space, and A-Z to a-z.
TERM_BYTES = bytes(b | 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
SHARE = 1_000_000_000
#: Distinct terms that a task counts before it passes them on.
COUNTED_TERMS = 500_000
#: Postings that are compared in one task, and at once.
BLOCK_POSTINGS = 1_000_000
SCATTERED = 4_000_000


def term_counts(docs: DataFrame, lang: str, source: str, text: str) -> DataFrame:
    """Occurrences of every term and documents that hold it: ``(lang, source, term, n, docs)``.

    Each group also has a row with an empty term, so that groups without terms are known.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def counted() -> pd.DataFrame:
            return pd.DataFrame([(*group, term, words.get(term, 0), n) for group, (words, having) in groups.items()
                                 for term, n in having.items()], columns=["lang", "source", "term", "n", "docs"])

        groups: dict[tuple[str, str], tuple[Counter, Counter]] = {}
        for batch in batches:
            for group_lang, group_source, said in zip(batch["lang"], batch["source"], batch["text"]):
                words, having = groups.setdefault((group_lang, group_source), (Counter(), Counter()))
                terms = said.translate(TERM_BYTES).split()
                words.update(terms)
                having.update({b"", *terms})
            if sum(len(having) for _, having in groups.values()) > COUNTED_TERMS:
                yield counted()
                groups = {}
        if groups:
            yield counted()

    def known(column: str):
        return F.coalesce(F.col(column).cast("string"), F.lit(""))

    found = docs.select(known(lang).alias("lang"), known(source).alias("source"), known(text).cast("binary").alias("text")).mapInPandas(
        run, "lang string, source string, term binary, n long, docs long")
    return found.groupBy("lang", "source", F.col("term").cast("string").alias("term")).agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


def compare_block(postings: pd.DataFrame, groups: pd.DataFrame) -> pd.DataFrame:
    """Sums over one block of terms of the distance of each source (row) from each other source.

    ``postings`` has ``(term, source, p)`` for the terms that a source has; ``groups`` has the
    share ``absent`` of any term that it has not.  The block holds ``terms`` terms.
    """
    groups = groups.sort_values("source", ignore_index=True)
    sources, absent = groups["source"].to_numpy(), groups["absent"].to_numpy()
    # The index by term: for each term its sources and their shares.
    term = pd.factorize(postings["term"])[0]
    source = np.searchsorted(sources, postings["source"].to_numpy())
    by_term = np.argsort(term, kind="stable")
    peer, share = source[by_term], postings["p"].to_numpy()[by_term]
    width = np.bincount(term) if len(term) else np.zeros(0, np.int64)
    first = np.cumsum(width) - width
    # A source's terms with their number for each share, as absent peers see nothing else of them.
    by_source = np.argsort(source, kind="stable")
    bounds = np.searchsorted(source[by_source], np.arange(len(sources) + 1))
    shares = [np.unique(postings["p"].to_numpy()[by_source[a:b]], return_counts=True) for a, b in zip(bounds, bounds[1:])]
    owner = np.repeat(np.arange(len(sources)), [len(p) for p, _ in shares])
    every, times = (np.concatenate([part[i] for part in shares]) for i in (0, 1))
    held = np.diff(bounds)

    parts = []
    for row, (a, b) in enumerate(zip(bounds, bounds[1:])):
        own = by_source[a:b]
        sums = (len(width) - held[row] - held) * distance(absent[row], absent)
        np.add.at(sums, owner, times * distance(absent[row], every))
        for p, n in zip(*shares[row]):
            sums += n * distance(p, absent)
        terms, p = term[own], postings["p"].to_numpy()[own]
        for lo, hi in slices(width[terms].tolist(), SCATTERED):
            size = width[terms[lo:hi]]
            at = np.arange(size.sum()) + np.repeat(first[terms[lo:hi]] - np.cumsum(size) + size, size)
            mine, theirs, h = np.repeat(p[lo:hi], size), share[at], peer[at]
            np.add.at(sums, h, distance(mine, theirs) - distance(mine, absent[h]) - distance(absent[row], theirs)
                      + distance(absent[row], absent[h]))
        others = np.arange(len(sources)) != row
        parts.append(pd.DataFrame({"source": sources[row], "item": sources[others], "value": sums[others]}))
    return pd.concat(parts, ignore_index=True)


def audit(docs: DataFrame, min_docs: int = 3, top_terms: int = 200, lang: str = "lang", source: str = "source",
          text: str = "text") -> DataFrame:
    """Divergence of every source from the others of its language, and the terms that set it apart.

    Terms are runs of letters A-Z, lower-cased, and characters beyond ASCII.  A language
    keeps the V terms that at least ``min_docs`` of its documents hold.  A group has the share
    ``p = 1 + floor(10^9 (n + 1) / (N + V))`` of a term that occurs n times among its N kept
    occurrences.  The distance of p from q is ``floor((p - q)^2 / q)``; all arithmetic is exact.

    Returns lang, source, part, item, value and rank.  In part ``pair`` the item is another source of
    the language and the value the sum of distances from its shares over all kept terms.  In part
    ``term`` the item is a term that the source has and uses more than its language does, the
    value its distance from the language's share; only the first ``top_terms`` are returned.
    NULL text, language or source count as empty.  Repeated rows count each time; other
    columns are ignored.
    """
    counts = term_counts(docs, lang, source, text)
    in_lang = Window.partitionBy("lang", "term")
    found = counts.withColumns({"lang_docs": F.sum("docs").over(in_lang), "lang_n": F.sum("n").over(in_lang),
                                "first": F.row_number().over(in_lang.orderBy("source")) == 1})
    found = stored(found.where((F.col("term") == "") | (F.col("lang_docs") >= min_docs)).drop("docs", "lang_docs"), "term-counts")

    kept = F.col("term") != ""
    langs = found.groupBy("lang").agg(F.sum(F.when(kept, F.col("n")).otherwise(0)).alias("lang_total"),
                                      F.count_if(kept & F.col("first")).alias("v"))
    groups = found.groupBy("lang", "source").agg(F.sum(F.when(kept, F.col("n")).otherwise(0)).alias("total")).join(langs, "lang")

    def share(n: str, total: str):
        return F.expr(f"1 + (cast({SHARE} as decimal(10,0)) * ({n} + 1)) div cast({total} + v as decimal(20,0))")

    postings = stored(found.where(kept).join(groups, ["lang", "source"]).select(
        "lang", "source", "term", share("n", "total").alias("p"), share("lang_n", "lang_total").alias("q")), "term-shares")
    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = postings.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                           F.expr("(p - q) * (p - q) div q").alias("value"))
    terms = terms.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top_terms)

    # Every block of terms meets all groups of its language, so its sums are whole by themselves.
    blocks = postings.count() // BLOCK_POSTINGS + 1
    dealt = postings.select("lang", F.expr(f"cast(pmod(xxhash64(term), {blocks}) as int)").alias("block"), "source", "term", "p")
    every = groups.select("lang", "source", F.when(F.col("v") == 0, 1).otherwise(F.expr(
        f"1 + cast({SHARE} as decimal(10,0)) div cast(total + v as decimal(20,0))")).alias("absent"),
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))

    def compare(key: tuple, block: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
        return compare_block(block, members).assign(lang=key[0])[["lang", "source", "item", "value"]]

    pairs = dealt.groupBy("lang", "block").cogroup(every.groupBy("lang", "block")).applyInPandas(
        compare, "lang string, source string, item string, value long")
    pairs = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).select(
        "lang", "source", F.lit("pair").alias("part"), "item", "value").withColumn("rank", F.row_number().over(ranked))
    return pairs.union(terms)
