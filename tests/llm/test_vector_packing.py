"""Vector bin packing and batched word ids, on examples made up for the tests."""

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from shoreline.llm import vector_packing
from shoreline.llm.vector_packing import Limits, place
from shoreline.llm.word_ids import WordIds

ODD_TEXTS = ["", " ", ",", "a,", "a,,", "É.", "×.", "a×,", "it's, don't.", "12,5. 7", "a b. c", "x\x1cy z", "éa, é.",
             "«été». …. ¿que?", "a\x0bb\x85c", "ΑΣ. Σ", "İI.", "日本。 漢字,", "éa. ́", "Mixed CASE mixed case."]


def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_word_ids_equal_the_tokenizer():
    with open(tokenizer_file(), encoding="utf-8") as f:
        words = WordIds(f.read())
    rng = random.Random(3)
    texts = ODD_TEXTS + [" ".join(rng.choice(ODD_TEXTS) + str(rng.random()) for _ in range(60)) for _ in range(20)]
    for _ in range(2):  # the second time from what was learnt
        ids, stops = words.encode([t.encode() for t in texts], 7)
        for text, lo, hi in zip(texts, [0, *stops], stops):
            assert words.tokenizer.encode(text, add_special_tokens=False).ids + [7] == ids[lo:hi].tolist()
    assert words.encode([], 7)[0].size == 0


def check_placement(examples, limits):
    found = place(examples, limits)
    spans, sequences = {}, {}
    for example, start, length, sequence, offset in found:
        spans.setdefault(example, []).append((start, length))
        sequences.setdefault(sequence, []).append((offset, length, max(0, start + length - max(start, examples[example][0]))))
    for i, (free, loss) in enumerate(examples):
        at = 0
        for start, length in sorted(spans[i]):
            assert start == at and length > 0
            at += length
        assert at == free + loss
    for pieces in sequences.values():
        total = 0
        for offset, length, _ in sorted(pieces):
            assert offset == total
            total += length
        assert total <= limits.tokens and total & (total - 1) == 0
        assert len(pieces) <= limits.segments and sum(p[2] for p in pieces) <= limits.loss_tokens
    return len(sequences)


def test_every_token_is_placed_once_within_all_limits():
    rng = random.Random(5)
    for limits in (Limits(64, 1000, 64), Limits(64, 3, 64), Limits(64, 5, 20), Limits(1, 1, 1)):
        examples = [(rng.randrange(40), rng.randrange(1, 90)) for _ in range(200)] + [(0, 1)] * 50 + [(700, 1), (0, 64)]
        count = check_placement(examples, limits)
        if limits == Limits(64, 1000, 64):  # nothing but tokens binds: as few sequences as tokens allow, and a short tail
            assert count <= sum(map(sum, examples)) // 64 + 6
    assert place([], Limits()) == []


def test_the_dot_product_prefers_what_is_left():
    # Room for loss runs out after the first example, so the next one is mostly prompt.
    found = place([(0, 40), (30, 2), (0, 24)], Limits(64, 8, 44))
    assert [p[0] for p in sorted(found, key=lambda p: p[3:]) if p[3] == 0][:2] == [0, 1]


def test_packed_examples_hold_their_ids(spark):
    rng = random.Random(8)
    texts = [" ".join(rng.choice(["alpha", "beta,", "Gamma.", "x1"]) for _ in range(rng.randrange(300))) for _ in range(60)]
    texts += [None, "", "   ", texts[0], texts[0], "long " * 5000]
    prompts = [None if i % 3 else "please write" for i in range(len(texts))]
    ids = [*range(len(texts) - 1), None]
    rows = spark.createDataFrame([(i, t, p, 1, 2) for i, t, p in zip(ids, texts, prompts)],
                                 "doc_id long, text string, prompt string, start long, offset long")
    tokenizer = Tokenizer.from_file(tokenizer_file())
    for prompt in (None, "prompt"):
        found = vector_packing.pack(rows, tokenizer_file(), Limits(128, 50, 100), prompt=prompt).toPandas()
        assert (found.groupby("sequence_id")["length"].sum().map(lambda n: n & (n - 1)) == 0).all()
        assert found.groupby("sequence_id")["loss_tokens"].sum().max() <= 100
        found = {i: part.sort_values("start") for i, part in found.groupby(found["doc_id"].fillna(-1))}
        for i, text, asked in zip(ids, texts, prompts):
            whole = tokenizer.encode((asked or "") if prompt else "", add_special_tokens=False).ids
            free = len(whole)
            whole = whole + tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
            part = found[-1 if i is None else i]
            assert part["length"].sum() == len(whole) == part["doc_tokens"].iloc[0]
            assert part["loss_tokens"].sum() == len(whole) - free
            for start, length, crc in zip(part["start"], part["length"], part["ids_crc32"]):
                assert crc == zlib.crc32(np.array(whole[start:start + length], "<u4").tobytes())
    assert vector_packing.pack(rows.limit(0), tokenizer_file()).count() == 0
