"""Source divergences against plain loops, on documents made up for the tests."""

import random
import re
from collections import Counter

import pytest

from shoreline.llm import divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def by_plain_loops(rows, min_docs, top):
    small = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
    groups, having = {}, Counter()
    for text, lang, source in ((x or "" for x in row) for row in rows):
        terms = [t.translate(small) for t in TERM.findall(text)]
        groups.setdefault((lang, source), Counter()).update(terms)
        having.update({(lang, t) for t in terms})
    out = {}
    for (lang, source), counts in groups.items():
        kept = [t for (of, t), n in having.items() if of == lang and n >= min_docs]

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 1) // (total + len(kept)) for t in kept}

        p, whole = shares(counts), shares(sum((c for (of, _), c in groups.items() if of == lang), Counter()))
        pairs = []
        for (of, other), theirs in groups.items():
            if of == lang and other != source:
                q = shares(theirs)
                pairs.append((other, sum((p[t] - q[t]) ** 2 // q[t] for t in kept)))
        terms = [(t, (p[t] - whole[t]) ** 2 // whole[t]) for t in kept if counts[t] and p[t] > whole[t]]
        for part, found, most in (("pair", pairs, None), ("term", terms, top)):
            found.sort(key=lambda f: (-f[1], f[0].encode()))
            out |= {(lang, source, part, item): (value, i) for i, (item, value) in enumerate(found[:most], 1)}
    return out


@pytest.mark.parametrize("block,scattered", [(1_000_000, 4_000_000), (40, 7)])
def test_divergences_equal_plain_loops(spark, monkeypatch, block, scattered):
    monkeypatch.setattr(divergence, "BLOCK_POSTINGS", block)
    monkeypatch.setattr(divergence, "SCATTERED", scattered)
    rng = random.Random(6)
    stock = ["the", "The", "été", "Été", "x1y", "it's", "日本", "ÀB", *(f"w{'abcdefgh'[i % 8]}{'xyz'[i % 3]}" for i in range(24))]
    rows = [(" ".join(rng.choice(stock[rng.randrange(9):]) for _ in range(rng.randrange(40))), rng.choice(["en", "de", None]),
             rng.choice(["s1", "s2", "S3", "é", "", None])) for _ in range(150)]
    rows += [(None, "fr", "s1"), ("", "fr", "s2"), ("rare words", "fr", "s3"), ("1 2 3", "en", "digits"), rows[0], rows[0]]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "text string, lang string, source string, n long, term string")
    found = {(r["lang"], r["source"], r["part"], r["item"]): (r["value"], r["rank"]) for r in divergence.audit(docs, top_terms=9).collect()}
    assert found == by_plain_loops(rows, 3, 9)


def test_no_documents(spark):
    assert divergence.audit(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
